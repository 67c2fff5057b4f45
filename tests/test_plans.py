"""Plan checks: no Python in the row path, pruned scans, filters pushed to parquet."""

from __future__ import annotations

import contextlib
import io

import pytest

from landfit.operators.model_terms import MPG_MODEL
from landfit.plans import cars, clients, landing, prices
from landfit.sources.landing import read_model_terms
from pyspark.sql import functions as F

from table_checks import data_dir

JOBS = [cars.clean_cars, cars.bad_lines_cars, cars.csv_scan_cars, cars.describe_cars, cars.scatter_grid_cars,
        cars.linreg_predict_mpg, clients.clean_clients, clients.class_distribution_clients,
        clients.logreg_predict_clients, clients.roc_curve_clients, clients.auc_clients,
        prices.clean_prices, landing.redelivery_report, landing.landing_file_audit,
        landing.landing_volume_by_day]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_in_the_row_path(spark, job):
    plan = plan_text(job(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_clean_scan_reads_only_landing_columns(spark):
    plan = plan_text(cars.clean_cars(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<file_name:string,line_no:bigint,line:string,landed_at:timestamp>" in plan


def test_model_filter_reaches_the_scan(spark):
    terms = read_model_terms(spark, data_dir("sf0.001")).where(F.col("model_name") == MPG_MODEL)
    plan = plan_text(terms.select("term", "coefficient"))
    assert "PushedFilters: [IsNotNull(model_name), EqualTo(model_name,mpg_linear_v1)]" in plan
    assert "ReadSchema: struct<model_name:string,term:string,coefficient:double>" in plan


def test_current_lines_shuffle_once_on_the_line_key(spark):
    plan = plan_text(cars.drop_header_cars(spark, data_dir("sf0.001")))
    assert plan.count("Exchange (") == 1
    assert "hashpartitioning(file_name" in plan and "line_no" in plan


def test_redelivery_counts_only_lines_that_landed_twice(spark):
    tree = plan_text(landing.redelivery_report(spark, data_dir("sf0.001"))).split("\n\n")[0]
    # Parents come first: rows are multiplied for the distinct counts after all others are gone.
    assert -1 < tree.find("Expand") < tree.find("LeftSemi")
