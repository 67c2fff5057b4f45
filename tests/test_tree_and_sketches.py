"""Regression trees against a search of every split, quantiles from merged sketches, exact shares.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from landfit.operators import features, sketches, tree
from landfit.plans import cars

from table_checks import data_dir


def searched(x: np.ndarray, y: np.ndarray, node: int = 1, depth: int = 3) -> dict[int, tuple[str, float]]:
    tried = [(((y[x[:, f] <= t] - y[x[:, f] <= t].mean())**2).sum() + ((y[x[:, f] > t] - y[x[:, f] > t].mean())**2).sum(), f, t)
             for f in range(x.shape[1]) for t in np.unique(x[:, f])[:-1]]
    if not depth or not tried or np.ptp(y) == 0:
        return {}
    least = min(tried)[0]
    _, f, t = min((x for x in tried if x[0] <= least * (1 + 1e-9) + 1e-9), key=lambda x: x[1:])
    left = x[:, f] <= t
    return {node: (f"x{f}", float(t))} | searched(x[left], y[left], 2 * node, depth - 1) | searched(x[~left], y[~left], 2 * node + 1, depth - 1)


@pytest.mark.parametrize("seed, n", [(1, 400), (2, 60), (3, 5), (4, 1)])
def test_tree_equals_search_of_every_split(spark, seed, n):
    draw = np.random.default_rng(seed)
    x = np.column_stack([draw.integers(0, 6, n), np.round(draw.normal(size=n), 1), draw.integers(0, 2, n)]).astype(float)
    x[:, 2] = x[:, 0] > 2  # the same split in another feature: the first one wins
    y = np.round(3 * (x[:, 0] > 2) + x[:, 1] + draw.normal(size=n), 1)
    df = spark.createDataFrame([(*map(float, row), float(v)) for row, v in zip(x, y)], "x0 double, x1 double, x2 double, y double").repartition(3)
    assert tree.grow_tree(df, "y", ["x0", "x1", "x2"]) == searched(x, y)


def test_tree_needs_rows(spark):
    with pytest.raises(ValueError, match="at least one row"):
        tree.grow_tree(spark.createDataFrame([], "x double, y double"), "y", ["x"])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tree_job_counts_every_car_on_each_level(spark, folder):
    tables = data_dir(folder)
    nodes = {r.node: r for r in cars.mpg_tree_job(spark, tables).collect()}
    assert nodes[1].n_train + nodes[1].n_test == cars.clean_cars(spark, tables).count()
    for k, row in nodes.items():
        assert (row.feature is not None) == (2 * k in nodes) == (2 * k + 1 in nodes)
        if row.feature:
            assert row.n_train == nodes[2 * k].n_train + nodes[2 * k + 1].n_train and row.n_test == nodes[2 * k].n_test + nodes[2 * k + 1].n_test


def test_merged_sketches_keep_their_rank_error(spark):
    draw = np.random.default_rng(6)
    days = [dt.date(2026, 5, 1) + dt.timedelta(days=k) for k in range(20)]
    values = [(days[k % 20], float(v), None) for k, v in enumerate(np.sort(draw.lognormal(size=60_000)))]
    found = sketches.column_sketches(spark.createDataFrame(values, "day date, a double, b double").repartition(6), ["a", "b"], ["day"])
    assert found.count() == 20
    for low, high in ((0, 20), (3, 4), (5, 17)):
        own = np.sort([v for day, v, _ in values if days[low] <= day <= days[high - 1]])
        row = sketches.merged_quantiles(found.where(F.col("day").between(days[low], days[high - 1])), ["column_name"], {"p10": 0.1, "p50": 0.5, "p99": 0.99}).first()
        assert row.n == len(own)
        assert all(abs(np.searchsorted(own, row[name]) / len(own) - q) < 0.01 for name, q in (("p10", 0.1), ("p50", 0.5), ("p99", 0.99)))


def test_stored_quartiles_go_on_with_new_days(spark, scratch):
    line, schema = "{},4,100,90,2000,15,80,car", "file_name string, line_no bigint, line string, landed_at timestamp"
    day = lambda m, d: dt.datetime(2026, m, d, 12, tzinfo=dt.timezone.utc)
    rows = [("f", k, line.format(10 + k), day(1 + k // 20, 1 + k % 20)) for k in range(60)]
    path = f"{scratch}/mpg_lines.parquet"
    spark.createDataFrame(rows[:50], schema).write.parquet(path)
    cars.mpg_quartiles_by_month(spark, scratch).collect()
    spark.createDataFrame(rows[50:] + [("f", 0, line.format(99), day(3, 20))], schema).write.mode("append").parquet(path)
    got = {(r.month.month, r.column_name): (r.n, r.p50) for r in cars.mpg_quartiles_by_month(spark, scratch).collect()}
    assert len(got) == 21 and [got[m, "mpg"][0] for m in (1, 2, 3)] == [20, 20, 21]
    assert got[1, "mpg"][1] in (19, 20) and got[2, "mpg"][1] in (39, 40) and got[3, "mpg"][1] in (59, 60)


@pytest.mark.parametrize("share", [0.0, 0.3, 0.7, 1.0])
def test_exact_split_holds_in_each_group(spark, share):
    rows = [(k, "f", None if k % 10 == 0 else "ab"[k % 3 == 0]) for k in range(1001)]
    df = spark.createDataFrame(rows, "line_no long, file_name string, kind string")
    one, other = (sorted(features.exact_split(df.repartition(n), "kind", share).select("line_no", "split", "kind").collect()) for n in (1, 7))
    assert one == other
    for kind in ("a", "b", None):
        own = [r.split for r in one if r.kind == kind]
        assert own.count("train") == int(share * len(own) + 0.5)
    assert features.exact_split(df.where("false"), "kind", share).count() == 0
