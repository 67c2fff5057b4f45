"""Readers and writers: landing tables, CSV folders and keyed upsert tables."""
