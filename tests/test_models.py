"""Profiles, splits, fits, scores and curves against brute-force computations."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from landfit.operators import binning, features, linear, logistic, profile, roc
from landfit.operators.model_terms import validate_model_terms
from landfit.plans import cars, clients

from table_checks import data_dir


# --- profiles ---------------------------------------------------------------------------

def test_correlation_pairs_and_constants(spark):
    df = spark.createDataFrame([(1.0, 1.0, 5.0), (2.0, 2.0, 5.0), (3.0, 3.0, 5.0), (4.0, None, 5.0)],
                               "y double, x double, c double")
    got = {r.feature: r.correlation for r in profile.target_correlation(df, "y", ["y", "x", "c"]).collect()}
    assert got == {"y": 1.0, "x": pytest.approx(1.0), "c": None}


def test_correlation_needs_two_pairs(spark):
    df = spark.createDataFrame([(1.0, 2.0), (None, 3.0)], "y double, x double")
    got = profile.target_correlation(df, "y", ["x", "y"]).collect()
    assert [r.correlation for r in got] == [None, None]


def test_describe_interpolates_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "v double")
    r = profile.describe(df, ["v"]).first()
    assert (r.n, r.mean, r.min, r.max) == (4, 2.5, 1.0, 4.0)
    assert (r.p25, r.p50, r.p75) == (1.75, 2.5, 3.25)
    assert r.stddev == pytest.approx(np.std([1, 2, 3, 4], ddof=1))


def test_describe_empty_and_single(spark):
    df = spark.createDataFrame([(None, 7.0)], "a double, b double")
    got = {r.column_name: r for r in profile.describe(df, ["a", "b"]).collect()}
    assert got["a"].n == 0 and got["a"].mean is None and got["a"].p50 is None
    assert got["b"].n == 1 and got["b"].stddev is None and got["b"].p25 == 7.0


def test_approx_describe_rank_bound(spark):
    clean = clients.clean_clients(spark, data_dir("sf0.01"))
    approx = {r.column_name: r for r in profile.approx_describe(clean, ["age", "balance"]).collect()}
    for col in ("age", "balance"):
        values = np.sort(np.array([r[0] for r in clean.select(col).collect()]))
        n = len(values)
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            v = getattr(approx[col], name)
            assert v in values
            lo, hi = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right")
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_select_numeric_ignores_rows(spark):
    empty = cars.clean_cars(spark, data_dir("sf0.001")).limit(0)
    got = [(r.column_name, r.ordinal) for r in profile.select_numeric(empty).collect()]
    assert got == [(c, i) for i, c in enumerate(
        ["mpg", "cylinders", "displacement", "horsepower", "weight", "acceleration", "modelyear"])]


# --- binning ---------------------------------------------------------------------------

def test_bins_edges(spark):
    df = spark.createDataFrame([(0.0, 1.0, 3.0), (10.0, 2.0, 3.0), (5.0, None, 3.0), (9.99, 4.0, 3.0)],
                               "x double, y double, k double")
    got = sorted(tuple(r) for r in binning.joint_grid(df, ["x", "k"], "y").collect())
    # The row with a null y is left out; the maximum falls in bin 19; a constant gives bin 0.
    assert got == [("k", 0, 0, 1), ("k", 0, 6, 1), ("k", 0, 19, 1),
                   ("x", 0, 0, 1), ("x", 19, 6, 1), ("x", 19, 19, 1)]
    classes = sorted(tuple(r) for r in binning.class_grid(df, ["x"], "k").collect())
    assert classes == [("x", 0, 3.0, 1), ("x", 10, 3.0, 1), ("x", 19, 3.0, 2)]


# --- features and splits -----------------------------------------------------------------

def test_assemble_keeps_order_and_fails_on_null(spark):
    df = spark.createDataFrame([("f", 1, 3.0, 0.0, 0.0, 2.0)],
                               "file_name string, line_no long, y double, a double, b double, c double")
    r = features.assemble(df, ("file_name", "line_no"), "y", ("c", "a", "b")).first()
    assert r.label == 3.0 and r.features == [2.0, 0.0, 0.0]
    bad = spark.createDataFrame([("f", 1, 3.0, None)], "file_name string, line_no long, y double, a double")
    with pytest.raises(Exception, match="null value in feature column a"):
        features.assemble(bad, ("file_name", "line_no"), "y", ("a",)).collect()


def test_split_is_independent_of_partitioning(spark):
    rows = [(f"file-{i % 13}.csv", i) for i in range(2000)]
    df = spark.createDataFrame(rows, "file_name string, line_no long")
    one = {(r.file_name, r.line_no): r.split for r in features.assign_split(df.coalesce(1), 0.6).collect()}
    seven = {(r.file_name, r.line_no): r.split
             for r in features.assign_split(df.repartition(7).orderBy(F.rand(3)), 0.6).collect()}
    assert one == seven
    other_seed = {(r.file_name, r.line_no): r.split for r in features.assign_split(df, 0.6, seed=7).collect()}
    assert other_seed != one
    n = len(one)
    train = sum(1 for v in one.values() if v == "train")
    assert abs(train - 0.6 * n) <= 3 * math.sqrt(n * 0.24) + 1


def test_split_unit_matches_md5_rule(spark):
    import hashlib
    df = spark.createDataFrame([(5,), (123456,)], "id long")
    got = [r[0] for r in df.select(features.split_unit(42, ["id"])).collect()]
    expected = [int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) / 2 ** 32 for i in (5, 123456)]
    assert got == expected


# --- least squares ------------------------------------------------------------------------

def test_least_squares_exact_line(spark):
    df = spark.createDataFrame([(float(x), 2.0 * x + 1.0) for x in range(10)], "x double, y double")
    coef = dict(linear.fit_least_squares(df, "y", ["x"]))
    assert coef["x"] == pytest.approx(2.0, abs=1e-12) and coef["intercept"] == pytest.approx(1.0, abs=1e-12)


def test_least_squares_empty_input(spark):
    df = spark.createDataFrame([], "x double, y double")
    with pytest.raises(ValueError, match="empty"):
        linear.fit_least_squares(df, "y", ["x"])


def test_least_squares_matches_numpy(spark):
    clean = cars.clean_cars(spark, data_dir("sf0.01"))
    coef = linear.fit_least_squares(clean, "mpg", features.CAR_FEATURES)
    rows = np.array(clean.select("mpg", *features.CAR_FEATURES).collect())
    design = np.column_stack([np.ones(len(rows)), rows[:, 1:]])
    expected, *_ = np.linalg.lstsq(design, rows[:, 0], rcond=None)
    assert [v for _, v in coef] == pytest.approx(list(expected), rel=1e-8)


def test_r2_definition(spark):
    df = spark.createDataFrame([(1.0, 3.0), (2.0, 2.0), (3.0, 1.0)], "y double, p double")
    assert linear.r2(df, "y", "p").first().r2 == pytest.approx(-3.0)
    const = spark.createDataFrame([(2.0, 3.0), (2.0, 1.0)], "y double, p double")
    assert linear.r2(const, "y", "p").first().r2 is None
    empty = spark.createDataFrame([], "y double, p double")
    r = linear.r2(empty, "y", "p").first()
    assert r.n == 0 and r.r2 is None


def test_in_sample_r2_in_unit_interval(spark):
    r = cars.linreg_fit_r2_mpg(spark, data_dir("sf0.001")).first()
    assert 0.0 <= r.r2 <= 1.0


# --- logistic regression ----------------------------------------------------------------------

def _newton_reference(x, y, iters=60):
    design = np.column_stack([np.ones(len(x)), x])
    mu, sd = design[:, 1:].mean(0), design[:, 1:].std(0)
    z = np.column_stack([np.ones(len(x)), (design[:, 1:] - mu) / sd])
    beta = np.zeros(z.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-z @ beta))
        grad = z.T @ (y - p)
        hess = (z * (p * (1 - p))[:, None]).T @ z
        beta = beta + np.linalg.solve(hess, grad)
    w = beta[1:] / sd
    return np.concatenate([[beta[0] - np.sum(beta[1:] * mu / sd)], w])


def test_logistic_matches_newton_reference(spark):
    clean = clients.clean_clients(spark, data_dir("sf0.01"))
    coef = logistic.fit_logistic(clean, "outcome", features.CLIENT_FEATURES)
    rows = np.array(clean.select("outcome", *features.CLIENT_FEATURES).collect())
    expected = _newton_reference(rows[:, 1:], rows[:, 0])
    for (term, got), want in zip(coef, expected):
        assert got == pytest.approx(want, rel=1e-6, abs=1e-9), term


def test_logistic_one_class(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "y double, x double")
    with pytest.raises(ValueError, match="both classes"):
        logistic.fit_logistic(df, "y", ["x"])
    with pytest.raises(ValueError, match="empty"):
        logistic.fit_logistic(df.limit(0), "y", ["x"])


# --- ROC and AUC --------------------------------------------------------------------------

def _pairwise_auc(scores, labels):
    pos = [s for s, l in zip(scores, labels) if l == 1.0]
    neg = [s for s, l in zip(scores, labels) if l != 1.0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def _scored(spark, scores, labels):
    return spark.createDataFrame([(float(s), float(l)) for s, l in zip(scores, labels)], "s double, y double")


@pytest.mark.parametrize("buckets", [1, 5, 37])
def test_auc_matches_pairwise_count(spark, buckets):
    rnd = random.Random(buckets)
    scores = [round(rnd.gauss(0, 1), 1) for _ in range(600)]
    labels = [1.0 if rnd.random() < 0.3 + 0.1 * (s > 0) else 0.0 for s in scores]
    running = roc.running_counts(_scored(spark, scores, labels), "s", "y", buckets=buckets)
    r = roc.auc_from_running(running).first()
    assert (r.n_pos, r.n_neg) == (sum(labels), len(labels) - sum(labels))
    assert r.auc == pytest.approx(_pairwise_auc(scores, labels), abs=1e-12)


def test_auc_laws(spark):
    labels = [0.0, 0.0, 1.0, 1.0]
    assert roc.auc(_scored(spark, [1, 2, 3, 4], labels), "s", "y").first().auc == 1.0
    assert roc.auc(_scored(spark, [4, 3, 2, 1], labels), "s", "y").first().auc == 0.0
    assert roc.auc(_scored(spark, [5, 5, 5, 5], labels), "s", "y").first().auc == 0.5
    one = roc.auc(_scored(spark, [1, 2], [1.0, 1.0]), "s", "y").first()
    assert (one.n_pos, one.n_neg, one.auc) == (2, 0, None)
    rnd = random.Random(5)
    scores = [rnd.randint(0, 20) for _ in range(300)]
    lab = [float(rnd.random() < 0.4) for _ in scores]
    a = roc.auc(_scored(spark, scores, lab), "s", "y").first().auc
    b = roc.auc(_scored(spark, [-s for s in scores], lab), "s", "y").first().auc
    assert a + b == pytest.approx(1.0, abs=1e-12)


def test_roc_curve_shape(spark):
    rnd = random.Random(11)
    scores = [rnd.randint(0, 50) for _ in range(400)]
    labels = [float(rnd.random() < 0.5) for _ in scores]
    curve = roc.roc_curve(_scored(spark, scores, labels), "s", "y").collect()
    pts = [(r.threshold, r.fpr, r.tpr) for r in curve]
    origin = [p for p in pts if p[0] is None]
    assert origin == [(None, 0.0, 0.0)]
    rest = sorted([p for p in pts if p[0] is not None], key=lambda p: -p[0])
    assert len(rest) == len(set(scores))
    assert rest[-1][1:] == (1.0, 1.0)
    assert all(a[1] <= b[1] and a[2] <= b[2] for a, b in zip(rest, rest[1:]))
    area = sum((b[1] - a[1]) * (a[2] + b[2]) / 2 for a, b in zip([(None, 0.0, 0.0)] + rest, rest))
    assert area == pytest.approx(_pairwise_auc(scores, labels), abs=1e-12)
    assert roc.roc_curve(_scored(spark, [1, 2], [0.0, 0.0]), "s", "y").count() == 0


def test_thinned_curve_and_binned_auc(spark):
    rnd = random.Random(3)
    scores = [rnd.random() for _ in range(5000)]
    labels = [float(rnd.random() < 0.2 + 0.5 * s) for s in scores]
    df = _scored(spark, scores, labels)
    exact = [(r.threshold, r.fpr, r.tpr) for r in roc.roc_curve(df, "s", "y").collect()]
    thin = [(r.threshold, r.fpr, r.tpr) for r in roc.thinned_roc_curve(df, "s", "y").collect()]
    assert len(thin) <= 1001 and set(thin) <= set(exact)
    order = lambda p: (p[0] is not None, -(p[0] or 0.0))
    exact.sort(key=order)
    thin.sort(key=order)
    assert thin[0] == (None, 0.0, 0.0) and thin[-1][1:] == (1.0, 1.0)
    position = {p: i for i, p in enumerate(exact)}
    for a, b in zip(thin, thin[1:]):
        adjacent = position[b] == position[a] + 1
        assert adjacent or (b[1] - a[1] <= 0.01 and b[2] - a[2] <= 0.01)
    binned = roc.binned_auc(df, "s", "y").first()
    assert binned.auc == pytest.approx(_pairwise_auc(scores, labels), abs=0.005)


# --- published model terms -------------------------------------------------------------------

def test_model_terms_validation(spark):
    rows = [("mpg_linear_v1", "intercept", 0, 40.0), ("mpg_linear_v1", "acceleration", 1, 0.2),
            ("mpg_linear_v1", "weight", 2, -0.006), ("mpg_linear_v1", "horsepower", 3, 0.1),
            ("outcome_logistic_v1", "intercept", 0, -0.5), ("outcome_logistic_v1", "age", 1, -0.02),
            ("outcome_logistic_v1", "balance", 2, float("nan")), ("outcome_logistic_v1", "in_default", 3, 0.1),
            ("outcome_logistic_v1", "education", 4, 0.1), ("outcome_logistic_v1", "loan", 5, 0.1),
            ("outcome_logistic_v1", "married", 6, 0.1), ("other_v2", "intercept", 0, 1.0)]
    df = spark.createDataFrame(rows, "model_name string, term string, position int, coefficient double")
    got = {r.model_name: r for r in validate_model_terms(df).collect()}
    assert got["mpg_linear_v1"].missing == ["displacement"]
    assert got["mpg_linear_v1"].unexpected == ["horsepower"]
    assert not got["mpg_linear_v1"].valid
    assert got["outcome_logistic_v1"].missing == [] and not got["outcome_logistic_v1"].valid
    assert got["other_v2"].unexpected == ["intercept"] and not got["other_v2"].valid
    assert got["other_v2"].terms == 1


def test_grouped_auc_matches_each_group(spark):
    rnd = random.Random(21)
    rows = [(rnd.choice(["a", "b", "c"]), float(rnd.randint(0, 30)), float(rnd.random() < 0.4)) for _ in range(900)]
    rows += [("d", 1.0, 1.0), ("d", 2.0, 1.0)]          # a group with one class only
    df = spark.createDataFrame(rows, "g string, s double, y double")
    got = {r.g: r for r in roc.grouped_auc(df, "s", "y", ["g"]).collect()}
    for g in ("a", "b", "c"):
        scores = [s for gg, s, _ in rows if gg == g]
        labels = [y for gg, _, y in rows if gg == g]
        assert got[g].auc == pytest.approx(_pairwise_auc(scores, labels), abs=1e-12)
        assert got[g].n_pos + got[g].n_neg == len(scores)
    assert got["d"].auc is None and got["d"].n_pos == 2


@pytest.mark.parametrize("buckets", [1, 3, 16])
def test_exact_quantiles_match_numpy(spark, buckets):
    rnd = random.Random(buckets)
    # Made-up columns: many ties, a heavy single value, negatives and a constant.
    rows = [(float(rnd.randint(-20, 20)), 7.0 if rnd.random() < 0.4 else rnd.gauss(0, 3), 1.5)
            for _ in range(700)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {r.column_name: (r.q0, r.q1, r.q2) for r in
           profile.exact_quantiles(df, ["a", "b", "c"], buckets=buckets).collect()}
    for i, name in enumerate(["a", "b", "c"]):
        values = np.array([r[i] for r in rows])
        expected = np.quantile(values, [0.25, 0.5, 0.75], method="linear")
        assert got[name] == pytest.approx(tuple(expected), rel=1e-12, abs=1e-12)


def test_describe_moments_keep_precision_far_from_zero(spark):
    rnd = random.Random(5)
    values = [1e9 + rnd.randint(0, 9) * 0.5 for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    r = profile.describe(df, ["v"]).first()
    assert r.n == 500
    assert r.mean == pytest.approx(float(np.mean(values)), rel=1e-15)
    assert r.stddev == pytest.approx(float(np.std(values, ddof=1)), rel=1e-9)
    assert (r.min, r.max) == (min(values), max(values))
