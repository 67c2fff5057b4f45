"""Comparison of logistic models with further columns.  All rows are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from landfit.plans import clients

from table_checks import data_dir


def area(x: np.ndarray, y: np.ndarray, train: np.ndarray, rows: np.ndarray) -> float:
    """AUC over ``rows`` of the penalised fit on ``train``, by Newton steps and all pairs."""
    x = x[:, x[train].std(0) > 0]
    x = np.c_[np.ones(len(x)), x / x[train].std(0, ddof=1)]
    penalty, w = np.diag([0.0] + [0.01] * (x.shape[1] - 1)), np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x[train] @ w))
        hessian = (x[train] * (p * (1 - p))[:, None]).T @ x[train] / train.sum() + penalty
        w -= np.linalg.solve(hessian, x[train].T @ (p - y[train]) / train.sum() + penalty @ w)
    margin = np.round(x[rows] @ w, 7)
    gap = margin[y[rows] == 1][:, None] - margin[y[rows] == 0]
    return ((gap > 0) + 0.5 * (gap == 0)).mean()


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01"])
def test_extra_fields_of_contacts(spark, tables):
    got = {r.added: r for r in clients.outcome_extra_fields_job(spark, data_dir(tables)).collect()}
    assert set(got) == {"none", "all", *clients.UNUSED_NUMBERS, *clients.UNUSED_TEXTS}
    split = clients.clean_clients(spark, data_dir(tables)).count()
    assert all(r.n_train + r.n_test == split and 0 <= r.auc_test <= 1 for r in got.values())
    assert got["all"].auc_train >= got["none"].auc_train
