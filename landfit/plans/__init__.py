"""End-to-end jobs over a folder holding the landing tables.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame.
Jobs that must leave tables behind write them below the job workspace
(see :mod:`landfit.sources.workspace`).
"""
