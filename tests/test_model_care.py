"""Comparison, calibration and drift against brute-force versions.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from landfit.operators import calibration, drift, roc
from landfit.plans import clients, published

from table_checks import assert_same_rows, data_dir


def placements(score: np.ndarray, positive: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Share of negatives under each positive, and of positives over each negative; ties count half."""
    wins = (score[positive][:, None] > score[~positive]) + 0.5 * (score[positive][:, None] == score[~positive])
    return wins.mean(1), wins.mean(0)


def test_auc_comparison_equals_all_pairs(spark):
    draw = np.random.default_rng(3)
    positive = draw.random(700) < 0.3
    old = np.round(draw.normal(positive * 0.5), 1)
    new = np.round(old + draw.normal(positive * 0.3), 1)
    rows = [(float(a), float(b), float(p)) for a, b, p in zip(old, new, positive)]
    df = spark.createDataFrame([*rows, (None, 1.0, 1.0)], "old double, new double, label double").repartition(4)
    got = roc.compare_auc(df, "old", "new", "label").first()
    a, b = placements(old, positive), placements(new, positive)
    error = np.sqrt(sum(np.var(y - x, ddof=1) / len(x) for x, y in zip(a, b)))
    assert (got.n_pos, got.n_neg) == (positive.sum(), (~positive).sum())
    assert np.allclose([got.old_auc, got.new_auc, got.difference, got.std_error], [a[0].mean(), b[0].mean(), b[0].mean() - a[0].mean(), error], rtol=1e-9)


@pytest.mark.parametrize("labels, n", [([], (0, 0)), ([1.0, 1.0], (2, 0)), ([1.0, 0.0, 0.0], (1, 2))])
def test_auc_comparison_needs_two_rows_of_each_class(spark, labels, n):
    df = spark.createDataFrame([(float(k), float(-k), x) for k, x in enumerate(labels)], "old double, new double, label double")
    got = roc.compare_auc(df, "old", "new", "label").first()
    assert (got.n_pos, got.n_neg) == n and got.std_error is None and (got.old_auc is None) == (0 in n)


def isotonic(counts: list[tuple[float, int, int]]) -> list[list]:
    """The step function by its minimax formula, over (score, n, positives) in ascending order."""
    n, p = (np.array([0, *(x[k] for x in counts)]).cumsum() for k in (1, 2))
    size = len(counts)
    value = [max(min((p[b] - p[a]) / (n[b] - n[a]) for b in range(k + 1, size + 1)) for a in range(k + 1)) for k in range(size)]
    steps: list[list] = []
    for (score, rows, positives), v in zip(counts, value):
        if steps and abs(steps[-1][0] - v) < 1e-12:
            steps[-1][2:] = [score, steps[-1][3] + rows, steps[-1][4] + positives]
        else:
            steps.append([v, score, score, rows, positives])
    return steps


@pytest.mark.parametrize("trend", [0.02, 0.0, -0.02])
def test_calibration_equals_minimax_formula(spark, trend):
    draw = np.random.default_rng(8)
    rows = [(float(s), float(draw.random() < 0.5 + trend * (s - 20))) for s in draw.integers(0, 40, 900)]
    counts = sorted((s, n, int(sum(y for x, y in rows if x == s))) for s, n in Counter(x for x, _ in rows).items())
    df = spark.createDataFrame([*rows, (None, 1.0)], "score double, label double").repartition(5)
    steps = calibration.calibration_steps(df, "score", "label")
    want = isotonic(counts)
    got = sorted(steps.collect())
    assert [(r.step, r.from_score, r.to_score, r.n, r.positives) for r in got] == [(k, *x[1:]) for k, x in enumerate(want, 1)]
    value = {s: x[0] for s, *_ in counts for x in want if x[1] <= s <= x[2]}
    for row in calibration.with_calibrated(df, "score", steps).collect():
        assert row.calibrated is None if row.score is None else abs(row.calibrated - value[row.score]) < 1e-12


def test_calibration_of_nothing(spark):
    df = spark.createDataFrame([], "score double, label double")
    steps = calibration.calibration_steps(df, "score", "label")
    assert steps.count() == 0 and calibration.with_calibrated(df, "score", steps).count() == 0


def test_drift_equals_largest_gap_of_shares(spark):
    draw = np.random.default_rng(4)
    months = [dt.date(2026, m, 1) for m in (1, 2, 4, 5)]
    rows = [(months[k % 4], float(draw.integers(0, 9) + (k % 4 == 2) * 3), None if k % 7 == 0 else float(draw.normal())) for k in range(800)]
    got = drift.drift_by_month(spark.createDataFrame(rows, "month date, a double, b double").repartition(3), ["a", "b"]).collect()
    assert len(got) == 8
    for row in got:
        own, before = ([x[1 + "ab".index(row.feature)] for x in rows if (x[0] == row.month if now else x[0] < row.month)] for now in (True, False))
        own, before = ([x for x in values if x is not None] for values in (own, before))
        assert (row.n, row.n_before) == (len(own), len(before))
        if before:
            want = max(abs(np.mean([x <= v for x in own]) - np.mean([x <= v for x in before])) for v in {*own, *before})
            assert abs(row.distance - want) < 1e-12 and row.drifted == (want > 1.36 * (1 / len(own) + 1 / len(before)) ** 0.5)
        else:
            assert row.distance is None and not row.drifted
    assert {row.month for row in got if row.drifted} >= {months[2]}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_outcome_jobs_on_landed_contacts(spark, folder):
    tables = data_dir(folder)
    row = published.outcome_challenger_job(spark, tables).first()
    every = clients.auc_clients(spark, tables).first()
    assert 0 < row.n_pos < every.n_pos and row.n_train + row.n_pos + row.n_neg == every.n_pos + every.n_neg
    assert row.better == (row.difference > 1.96 * row.std_error) and abs(row.difference - row.challenger_auc + row.champion_auc) < 1e-12
    steps = sorted(published.outcome_calibration_job(spark, tables).collect())
    assert [r.step for r in steps] == list(range(1, len(steps) + 1)) and all(a.calibrated < b.calibrated for a, b in zip(steps, steps[1:]))
    assert (sum(r.positives for r in steps), sum(r.n for r in steps)) == (every.n_pos, every.n_pos + every.n_neg)
    found = published.feature_drift_by_month(spark, tables)
    seen = published.model_performance_by_month(spark, tables).select("model_name", "month", "n")
    assert_same_rows(found.select("model_name", "month", "n").distinct().collect(), seen.collect())
    assert found.where("distance < 0 or distance > 1").count() == 0 and found.groupBy("model_name", "month").agg(F.count("*")).where("`count(1)` not in (3, 6)").count() == 0
