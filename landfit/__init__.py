"""landfit: supervised learning on landed CSV lines, as Spark jobs.

The package turns raw delimited lines (as they arrive from exporters, with
re-deliveries, header copies and broken rows) into typed tables, profiles
them, splits them repeatably, fits least-squares and logistic models, and
scores and evaluates models with R², exact ROC curves and AUC.  Every step is
a DataFrame transformation that Spark plans, partitions and runs; only model
coefficients, bucket bounds and single-row metrics reach the driver.

Subpackages:

- ``functions``: column expressions (line cleanup, field splitting, number
  parsing, ordinal and flag codes, split hashing).
- ``sources``: landing-table reads, CSV folders, keyed upsert tables and the
  job workspace.
- ``operators``: reusable DataFrame operators (current lines, parsing,
  profiling, binning, models, ROC/AUC).
- ``plans``: the end-to-end jobs over a folder of landing tables.
- ``streaming``: Structured Streaming versions of the landing jobs.
"""

__version__ = "0.1.0"
