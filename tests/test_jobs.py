"""The end-to-end jobs agree with what they write: clean rows, split, fit and metrics."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from landfit.operators import features
from landfit.plans import cars, clients, pipeline
from landfit.sources.layouts import CARS, CLIENTS
from landfit.sources.versions import read_latest
from landfit.sources.workspace import job_dir

from table_checks import data_dir


def _pairwise_auc(scores, labels):
    scores, labels = np.asarray(scores), np.asarray(labels)
    pos, neg = scores[labels == 1.0], scores[labels != 1.0]
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    return wins / (len(pos) * len(neg))


def test_regression_job_matches_its_written_tables(spark):
    tables = data_dir("sf0.01")
    metrics = cars.mpg_regression_job(spark, tables).first()
    root = job_dir(spark, tables, "mpg_regression_job")
    clean = read_latest(spark, f"{root}/clean_cars")
    split = read_latest(spark, f"{root}/split")
    bad = read_latest(spark, f"{root}/bad_lines")
    data_lines = pipeline.data_lines(spark, tables, CARS).count()
    assert metrics.n_clean + metrics.n_bad == data_lines
    assert metrics.n_bad == bad.count() and metrics.n_train + metrics.n_test == metrics.n_clean
    assert split.count() == metrics.n_clean
    train = np.array(clean.join(split.where("split = 'train'"), ["file_name", "line_no"])
                     .select("mpg", *features.CAR_FEATURES).collect())
    design = np.column_stack([np.ones(len(train)), train[:, 1:]])
    solution, *_ = np.linalg.lstsq(design, train[:, 0], rcond=None)
    got = [metrics.intercept, metrics.acceleration, metrics.displacement, metrics.weight]
    assert got == pytest.approx(list(solution), rel=1e-8)
    test = np.array(clean.where("split = 'test'").select("mpg", *features.CAR_FEATURES).collect())
    pred = solution[0] + test[:, 1:] @ solution[1:]
    r2 = 1 - np.sum((test[:, 0] - pred) ** 2) / np.sum((test[:, 0] - test[:, 0].mean()) ** 2)
    assert metrics.r2 == pytest.approx(r2, rel=1e-9)
    # A rerun over the same input leaves the same outputs.
    again = cars.mpg_regression_job(spark, tables).first()
    assert tuple(again) == pytest.approx(tuple(metrics), rel=1e-12)


def test_classification_job_matches_its_written_tables(spark):
    tables = data_dir("sf0.01")
    metrics = clients.bank_classification_job(spark, tables).first()
    root = job_dir(spark, tables, "bank_classification_job")
    assert metrics.n_clean + metrics.n_bad == pipeline.data_lines(spark, tables, CLIENTS).count()
    coefficients = dict((r.term, r.coefficient) for r in read_latest(spark, f"{root}/coefficients").collect())
    clean = read_latest(spark, f"{root}/clean_clients")
    margin = F.lit(coefficients["intercept"])
    for name in features.CLIENT_FEATURES:
        margin = margin + F.lit(coefficients[name]) * F.col(name)
    for split, expected in (("train", metrics.auc_train), ("test", metrics.auc_test)):
        rows = clean.where(F.col("split") == split).select("outcome", margin.alias("m")).collect()
        labels = [r.outcome for r in rows]
        scores = [r.m for r in rows]
        assert len(rows) == (metrics.n_train if split == "train" else metrics.n_test)
        assert expected == pytest.approx(_pairwise_auc(scores, labels), abs=1e-12)
    test_scores = read_latest(spark, f"{root}/test_scores")
    assert test_scores.count() == metrics.n_test
