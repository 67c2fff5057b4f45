"""Every job with a fully fixed result agrees with its reference SQL (DuckDB)."""

from __future__ import annotations

import pytest

from landfit.plans import cars, clients, landing, prices, published
from landfit.plans import reference_sql as sql

from table_checks import assert_same_rows, data_dir, duck

CASES = {
    "mpg_current_lines": (cars.mpg_current_lines, sql.MPG_CURRENT_LINES),
    "bank_current_lines": (clients.bank_current_lines, sql.BANK_CURRENT_LINES),
    "price_current_lines": (prices.price_current_lines, sql.PRICE_CURRENT_LINES),
    "drop_header_cars": (cars.drop_header_cars, sql.DROP_HEADER_CARS),
    "drop_header_clients": (clients.drop_header_clients, sql.DROP_HEADER_CLIENTS),
    "drop_header_prices": (prices.drop_header_prices, sql.DROP_HEADER_PRICES),
    "split_fields_cars": (cars.split_fields_cars, sql.SPLIT_FIELDS_CARS),
    "split_fields_clients": (clients.split_fields_clients, sql.SPLIT_FIELDS_CLIENTS),
    "cast_numeric_cars": (cars.cast_numeric_cars, sql.CAST_NUMERIC_CARS),
    "cast_numeric_clients": (clients.cast_numeric_clients, sql.CAST_NUMERIC_CLIENTS),
    "impute_sentinel_horsepower": (cars.impute_sentinel_horsepower, sql.IMPUTE_SENTINEL_HORSEPOWER),
    "encode_ordinal_clients": (clients.encode_ordinal_clients, sql.ENCODE_ORDINAL_CLIENTS),
    "encode_flag_clients": (clients.encode_flag_clients, sql.ENCODE_FLAG_CLIENTS),
    "clean_cars": (cars.clean_cars, sql.CLEAN_CARS),
    "clean_clients": (clients.clean_clients, sql.CLEAN_CLIENTS),
    "clean_prices": (prices.clean_prices, sql.CLEAN_PRICES),
    "bad_lines_cars": (cars.bad_lines_cars, sql.BAD_LINES_CARS),
    "bad_lines_clients": (clients.bad_lines_clients, sql.BAD_LINES_CLIENTS),
    "bad_lines_prices": (prices.bad_lines_prices, sql.BAD_LINES_PRICES),
    "csv_roundtrip_cars": (cars.csv_roundtrip_cars, sql.CSV_ROUNDTRIP_CARS),
    "select_numeric_cars": (cars.select_numeric_cars, sql.SELECT_NUMERIC_CARS),
    "select_numeric_clients": (clients.select_numeric_clients, sql.SELECT_NUMERIC_CLIENTS),
    "target_correlation_cars": (cars.target_correlation_cars, sql.TARGET_CORRELATION_CARS),
    "target_correlation_clients": (clients.target_correlation_clients, sql.TARGET_CORRELATION_CLIENTS),
    "target_correlation_prices": (prices.target_correlation_prices, sql.TARGET_CORRELATION_PRICES),
    "describe_cars": (cars.describe_cars, sql.DESCRIBE_CARS),
    "describe_clients": (clients.describe_clients, sql.DESCRIBE_CLIENTS),
    "describe_prices": (prices.describe_prices, sql.DESCRIBE_PRICES),
    "scatter_grid_cars": (cars.scatter_grid_cars, sql.SCATTER_GRID_CARS),
    "scatter_grid_prices": (prices.scatter_grid_prices, sql.SCATTER_GRID_PRICES),
    "class_distribution_clients": (clients.class_distribution_clients, sql.CLASS_DISTRIBUTION_CLIENTS),
    "assemble_features_cars": (cars.assemble_features_cars, sql.ASSEMBLE_FEATURES_CARS),
    "assemble_features_clients": (clients.assemble_features_clients, sql.ASSEMBLE_FEATURES_CLIENTS),
    "roc_curve_clients": (clients.roc_curve_clients, sql.ROC_CURVE_CLIENTS),
    "bank_quarantine_summary": (clients.bank_quarantine_summary, sql.BANK_QUARANTINE_SUMMARY),
    "outcome_gains_clients": (clients.outcome_gains_clients, sql.OUTCOME_GAINS_CLIENTS),
    "model_performance_by_month": (published.model_performance_by_month, sql.MODEL_PERFORMANCE_BY_MONTH),
    "train_test_split_cars": (cars.train_test_split_cars, sql.TRAIN_TEST_SPLIT_CARS),
    "train_test_split_clients": (clients.train_test_split_clients, sql.TRAIN_TEST_SPLIT_CLIENTS),
    "split_counts_cars": (cars.split_counts_cars, sql.SPLIT_COUNTS_CARS),
    "split_counts_clients": (clients.split_counts_clients, sql.SPLIT_COUNTS_CLIENTS),
    "linreg_predict_mpg": (cars.linreg_predict_mpg, sql.LINREG_PREDICT_MPG),
    "regression_r2_mpg": (cars.regression_r2_mpg, sql.REGRESSION_R2_MPG),
    "preview_predictions_cars": (cars.preview_predictions_cars, sql.PREVIEW_PREDICTIONS_CARS),
    "logreg_predict_clients": (clients.logreg_predict_clients, sql.LOGREG_PREDICT_CLIENTS),
    "preview_predictions_clients": (clients.preview_predictions_clients, sql.PREVIEW_PREDICTIONS_CLIENTS),
    "auc_clients": (clients.auc_clients, sql.AUC_CLIENTS),
    "validate_model_terms": (landing.validate_model_terms, sql.VALIDATE_MODEL_TERMS),
    "redelivery_report": (landing.redelivery_report, sql.REDELIVERY_REPORT),
    "landing_volume_by_day": (landing.landing_volume_by_day, sql.LANDING_VOLUME_BY_DAY),
    "rank_correlation_cars": (cars.rank_correlation_cars, sql.RANK_CORRELATION_CARS),
    "rank_correlation_clients": (clients.rank_correlation_clients, sql.RANK_CORRELATION_CLIENTS),
    "stratified_split_clients": (clients.stratified_split_clients, sql.STRATIFIED_SPLIT_CLIENTS),
    "comparable_prices_cars": (prices.comparable_prices_cars, sql.COMPARABLE_PRICES_CARS),
    "landing_file_audit": (landing.landing_file_audit, sql.LANDING_FILE_AUDIT),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, folder):
    job, statement = CASES[name]
    tables = data_dir(folder)
    got = job(spark, tables)
    expected = duck(tables).execute(statement).fetchall()
    rows = got.collect()
    assert got.columns, name
    assert_same_rows(rows, expected, rel=1e-9)
