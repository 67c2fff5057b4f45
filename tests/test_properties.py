"""Properties checked over generated inputs and whole test tables."""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from landfit.functions import text
from landfit.plans import cars, clients, prices

from table_checks import data_dir

# Python statement of a finite decimal literal, independent of the Spark code.
_NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def python_number(s):
    if s is None:
        return None
    core = s.strip(" \t\n\r\f\v")
    if not _NUMBER.fullmatch(core):
        return None
    value = float(core)
    return value if math.isfinite(value) else None


field_text = st.text(alphabet="0123456789+-.eE ?\tx,", max_size=12)


@settings(max_examples=5, deadline=None)
@given(st.lists(field_text, min_size=50, max_size=200))
def test_number_parsing_agrees_with_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(text.parse_number("v")).collect()]
    assert got == [python_number(v) for v in values]


def test_bin_counts_sum_to_rows(spark):
    tables = data_dir("sf0.01")
    n_cars = cars.clean_cars(spark, tables).count()
    grid = cars.scatter_grid_cars(spark, tables).groupBy("feature").agg(F.sum("n").alias("n")).collect()
    assert len(grid) == 5 and all(r.n == n_cars for r in grid)
    n_clients = clients.clean_clients(spark, tables).count()
    dist = clients.class_distribution_clients(spark, tables).groupBy("feature").agg(F.sum("n").alias("n")).collect()
    assert len(dist) == 6 and all(r.n == n_clients for r in dist)
    bins = clients.class_distribution_clients(spark, tables).agg(F.min("x_bin"), F.max("x_bin")).first()
    assert 0 <= bins[0] and bins[1] <= 19


def test_price_grid_uses_complete_pairs(spark):
    tables = data_dir("odd")
    clean = prices.clean_prices(spark, tables)
    grid = {r.feature: r.n for r in prices.scatter_grid_prices(spark, tables)
            .groupBy("feature").agg(F.sum("n").alias("n")).collect()}
    for feature in ("hp", "rpm", "mpg_city", "mpg_hwy"):
        assert grid[feature] == clean.where(F.col(feature).isNotNull() & F.col("price").isNotNull()).count()


def test_split_sets_are_disjoint_and_complete(spark):
    tables = data_dir("sf0.01")
    clean = clients.clean_clients(spark, tables).select("file_name", "line_no")
    split = clients.train_test_split_clients(spark, tables)
    assert split.count() == clean.count() == split.select("file_name", "line_no").distinct().count()
    assert clean.exceptAll(split.select("file_name", "line_no")).count() == 0
    counts = {r.split: r.n for r in clients.split_counts_clients(spark, tables).collect()}
    n = sum(counts.values())
    assert abs(counts["train"] - 0.7 * n) <= 3 * math.sqrt(n * 0.21) + 1
