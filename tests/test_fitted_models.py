"""Jobs that fit and test models, against fits made with numpy on the same rows."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from landfit.operators import features, gains, linear
from landfit.plans import cars, clients, prices, published
from landfit.sources.landing import read_model_terms
from landfit.sources.versions import read_latest
from landfit.sources.workspace import job_dir

from table_checks import data_dir


def _fit(rows):
    """Intercept and coefficients for rows of a label and features."""
    return np.linalg.lstsq(np.column_stack([np.ones(len(rows)), rows[:, 1:]]), rows[:, 0], rcond=None)[0]


def _r2(rows, fit):
    error = rows[:, 0] - fit[0] - rows[:, 1:] @ fit[1:]
    return 1 - np.sum(error ** 2) / np.sum((rows[:, 0] - rows[:, 0].mean()) ** 2)


def test_holdout_predictions_come_from_the_other_set(spark):
    tables = data_dir("sf0.01")
    found = cars.holdout_predictions_mpg(spark, tables)
    train = cars.clean_cars(spark, tables).join(found, ["file_name", "line_no"], "left_anti")
    fit = _fit(np.array(train.select("mpg", *features.CAR_FEATURES).collect()))
    rows = found.collect()
    assert {(r.file_name, r.line_no) for r in rows} == {
        (r.file_name, r.line_no) for r in cars.train_test_split_cars(spark, tables).where("split = 'test'").collect()}
    x, label = np.array([r.features for r in rows]), np.array([r.label for r in rows])
    np.testing.assert_allclose([r.prediction for r in rows], fit[0] + x @ fit[1:], rtol=1e-8)
    metrics = cars.regression_r2_test_mpg(spark, tables).first()
    assert metrics.n_test == len(rows) and metrics.r2 == pytest.approx(_r2(np.column_stack([label, x]), fit), rel=1e-8)


def test_training_curve_has_the_training_area(spark):
    tables = data_dir("sf0.01")
    points = sorted((r.fpr, r.tpr) for r in clients.roc_curve_train_clients(spark, tables).collect())
    assert points[0] == (0, 0) and points[-1] == (1, 1)
    area = np.trapezoid([p[1] for p in points], [p[0] for p in points])
    assert area == pytest.approx(clients.bank_classification_job(spark, tables).first().auc_train, abs=1e-6)


def test_feature_search_matches_a_fit_per_fold_and_subset(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(50, 5, (60, 3))
    rows = np.column_stack([x @ [1, -2, 0] + rng.normal(size=60), x])
    fold = np.arange(60) % 5
    df = spark.createDataFrame([(int(f), *map(float, r)) for f, r in zip(fold, rows)], "f int, y double, a double, b double, c double")
    found = dict(linear.cross_validated_r2(df, "y", ["a", "b", "c"], F.col("f")))
    assert len(found) == 7
    for size in (1, 2, 3):
        for subset in combinations(range(3), size):
            own, error = rows[:, [0, *(i + 1 for i in subset)]], 0
            for k in range(5):
                fit, test = _fit(own[fold != k]), own[fold == k]
                error += np.sum((test[:, 0] - fit[0] - test[:, 1:] @ fit[1:]) ** 2)
            expected = 1 - error / np.sum((rows[:, 0] - rows[:, 0].mean()) ** 2)
            assert found[tuple("abc"[i] for i in subset)] == pytest.approx(expected, rel=1e-8)
    assert set(dict(linear.cross_validated_r2(df.withColumn("y", F.lit(1.0)), "y", ["a"], F.col("f"))).values()) == {None}
    with pytest.raises(ValueError, match="empty"):
        linear.cross_validated_r2(df.limit(0), "y", ["a"], F.col("f"))
    assert cars.mpg_feature_search_job(spark, data_dir("sf0.001")).count() == 63


def test_text_files_hold_the_current_lines(spark):
    tables = data_dir("sf0.01")
    metrics, direct = cars.mpg_text_files_job(spark, tables).first(), cars.mpg_regression_job(spark, tables).first()
    lines = cars.mpg_current_lines(spark, tables)
    assert (metrics.n_files, metrics.n_lines) == (lines.select("file_name").distinct().count(), lines.count())
    assert (metrics.n_clean, metrics.n_bad) == (direct.n_clean, direct.n_bad)
    rows = read_latest(spark, job_dir(spark, tables, "mpg_text_files_job") + "/clean_cars")
    train, test = (np.array(rows.where(F.col("split") == s).select("mpg", *features.CAR_FEATURES).collect()) for s in ("train", "test"))
    assert (metrics.n_train, metrics.n_test) == (len(train), len(test))
    assert metrics.r2 == pytest.approx(_r2(test, _fit(train)), rel=1e-8)


def test_price_regression(spark):
    tables = data_dir("sf0.01")
    metrics = prices.price_regression_job(spark, tables).first()
    split = read_latest(spark, job_dir(spark, tables, "price_regression_job") + "/split")
    rows = prices.clean_prices(spark, tables).join(split, ["file_name", "line_no"]).fillna({"hp": 80})
    train, test = (np.array(rows.where(F.col("split") == s).select("price", *prices.SCATTER_FEATURES).collect(), float) for s in ("train", "test"))
    assert (metrics.n_train, metrics.n_test) == (len(train), len(test))
    assert metrics.n_clean == prices.clean_prices(spark, tables).count()
    assert metrics.r2 == pytest.approx(_r2(test, _fit(train)), rel=1e-7)


def test_refresh_writes_terms_of_better_models_only(spark):
    tables = data_dir("sf0.01")
    rows = {r.model_name: r for r in published.model_refresh_job(spark, tables).collect()}
    r2 = cars.regression_r2_test_mpg(spark, tables).first()
    area = clients.auc_test_clients(spark, tables).first()
    assert rows["mpg_linear_v1"].new_score == pytest.approx(r2.r2, rel=1e-9) and rows["mpg_linear_v1"].n_test == r2.n_test
    assert rows["outcome_logistic_v1"].new_score == pytest.approx(area.auc, abs=1e-6)
    written = read_latest(spark, job_dir(spark, tables, "model_refresh_job") + "/model_terms")
    known = {r.model_name for r in read_model_terms(spark, tables).select("model_name").distinct().collect()}
    names = {r.model_name for r in written.select("model_name").distinct().collect()}
    assert not names & known and len(names) == sum(r.replaced for r in rows.values())
    assert all(r.replaced == (r.new_score > r.published_score) for r in rows.values())


def test_gains_of_few_rows_and_none(spark):
    df = spark.createDataFrame([(i, i / 10, float(i == 2)) for i in range(3)], "id int, p double, y double")
    rows = sorted(gains.gains(df, [F.col("p").desc()], "p", "y").collect())
    assert [(r.group_no, r.n, r.positives, r.captured) for r in rows] == [(1, 1, 1, 1.0), (4, 1, 0, 1.0), (7, 1, 0, 1.0)]
    assert rows[0].lift == pytest.approx(3)
    assert gains.gains(df.limit(0), [F.col("p").desc()], "p", "y").count() == 0
    assert {r.lift for r in gains.gains(df.withColumn("y", F.lit(0.0)), [F.col("p").desc()], "p", "y").collect()} == {None}
