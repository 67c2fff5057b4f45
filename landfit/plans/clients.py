"""Bank marketing jobs: from landed contact lines to a fitted outcome model.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``bank_lines.parquet`` (and ``model_terms.parquet`` for published-model
scoring), and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfit.functions import text
from landfit.operators import added_fields, binning, cleaning, features, gains, linear, logistic, profile, roc
from landfit.operators.lines import csv_records
from landfit.operators.model_terms import OUTCOME_MODEL, published_coefficients
from landfit.plans import pipeline
from landfit.plans.holdout import auc_by_split
from landfit.sources.landing import read_model_terms
from landfit.sources.layouts import CLIENTS
from landfit.sources.versions import write_version
from landfit.sources.workspace import job_dir

TRAIN_SHARE = 0.7
CLIENT_NUMERIC = ("age", "balance", "in_default", "education", "loan", "married", "outcome")
#: Contact fields that the outcome model doesn't use.
UNUSED_NUMBERS = ("day", "duration", "campaign", "pdays", "previous")
UNUSED_TEXTS = ("job", "housing", "contact", "month", "poutcome")


def bank_current_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the landed contact lines into the table of current lines."""
    return pipeline.upsert_current_lines(spark, tables_dir, CLIENTS, "bank_current_lines")


def drop_header_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current contact lines without any copy of the header."""
    return pipeline.data_lines(spark, tables_dir, CLIENTS)


def csv_scan_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contact data lines read as CSV records into 17 text columns."""
    return csv_records(pipeline.data_lines(spark, tables_dir, CLIENTS), CLIENTS)


def split_fields_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contact data lines split at every comma, fields named by position."""
    return pipeline.fields(spark, tables_dir, CLIENTS)


def cast_numeric_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven numeric contact fields as doubles, null when not a number."""
    return cleaning.cast_numeric(pipeline.fields(spark, tables_dir, CLIENTS), cleaning.CLIENTS_NUMERIC)


def encode_ordinal_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marital status and education as fixed codes 1, 2, 3."""
    return cleaning.encode_ordinal(pipeline.fields(spark, tables_dir, CLIENTS))


def encode_flag_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default, loan and outcome as 0/1 flags."""
    return cleaning.encode_flag(pipeline.fields(spark, tables_dir, CLIENTS))


def clean_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed clients table of every parseable contact data line."""
    return pipeline.clean(spark, tables_dir, CLIENTS)


def bad_lines_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the rejected contact lines with their reason."""
    return pipeline.quarantine(spark, tables_dir, CLIENTS, "bad_lines_clients")


def select_numeric_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric columns of the clean clients table, in table order."""
    return profile.select_numeric(clean_clients(spark, tables_dir))


def target_correlation_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of the outcome with every numeric client column."""
    return profile.target_correlation(clean_clients(spark, tables_dir), "outcome", CLIENT_NUMERIC)


def describe_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of each numeric client column."""
    return profile.describe(clean_clients(spark, tables_dir), CLIENT_NUMERIC)


def approx_describe_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As describe_clients, with sketched quartiles for very large inputs."""
    return profile.approx_describe(clean_clients(spark, tables_dir), CLIENT_NUMERIC)


def class_distribution_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of clients per binned feature value and outcome, for six features."""
    return binning.class_grid(clean_clients(spark, tables_dir), features.CLIENT_FEATURES, "outcome")


def assemble_features_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label outcome and the six coded features as an ordered array."""
    return features.assemble(clean_clients(spark, tables_dir), ("file_name", "line_no"),
                             features.CLIENT_LABEL, features.CLIENT_FEATURES)


def split_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean clients with their set, 70% train and 30% test, as written."""
    return pipeline.split_rows(spark, tables_dir, CLIENTS, "train_test_split_clients", TRAIN_SHARE)


def train_test_split_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The written, repeatable 70/30 assignment of the clean clients."""
    return split_clients(spark, tables_dir).select("file_name", "line_no", "split")


def split_counts_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per set of the written client assignment."""
    return features.split_counts(train_test_split_clients(spark, tables_dir))


def _published(spark: SparkSession, tables_dir: str) -> linear.Coefficients:
    return published_coefficients(read_model_terms(spark, tables_dir), OUTCOME_MODEL)


def logreg_predict_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean client scored with the published outcome model."""
    coefficients = _published(spark, tables_dir)
    clients = clean_clients(spark, tables_dir)
    return clients.select("file_name", "line_no", "outcome",
                          *logistic.logistic_scores(coefficients))


def preview_predictions_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty first scored clients by key."""
    return pipeline.key_order(logreg_predict_clients(spark, tables_dir)).limit(20)


def rank_correlation_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank correlation of the outcome with every numeric client column."""
    return profile.target_rank_correlation(clean_clients(spark, tables_dir), "outcome", CLIENT_NUMERIC)


def stratified_split_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each clean client to train or test so that both outcomes are split 70/30 to the row."""
    clients = clean_clients(spark, tables_dir).select("file_name", "line_no", "outcome")
    return features.exact_split(write_version(clients, job_dir(spark, tables_dir, "stratified_split_clients")), "outcome", TRAIN_SHARE)


def _curve(scored: DataFrame, curve: Callable[..., DataFrame]) -> DataFrame:
    """A ROC curve over margins rounded to 9 decimals, with probabilities as thresholds.

    The rounding lets margins tie that differ only by floating-point error.
    """
    points = curve(scored.select("outcome", F.round("margin", 9).alias("score")), "score", "outcome")
    return points.withColumn("threshold", 1 / (1 + F.exp(-F.col("threshold"))))


def roc_curve_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC curve of the published model: origin plus one point per score."""
    return _curve(logreg_predict_clients(spark, tables_dir), roc.roc_curve)


def roc_curve_thinned_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At most about 400 exact ROC points, rates rising by at most 0.01 between them."""
    return _curve(logreg_predict_clients(spark, tables_dir), roc.thinned_roc_curve)


def roc_curve_train_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC curve of a model fitted on the training clients, over those same clients."""
    train = split_clients(spark, tables_dir).where("split = 'train'")
    return _curve(train.select("outcome", linear.linear_predictor(_fit(train)).alias("margin")), roc.roc_curve)


def outcome_gains_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Response, lift and captured positives per tenth of the clients, likeliest first."""
    scored = logreg_predict_clients(spark, tables_dir)
    order = [F.round("margin", 9).desc(), F.col("file_name").asc(), F.col("line_no").asc()]
    return gains.gains(scored, order, "probability", "outcome")


def auc_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact tie-aware AUC of the published model over all clean clients."""
    return roc.auc(logreg_predict_clients(spark, tables_dir), "margin", "outcome")


def auc_binned_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC from a curve of at most about 1,000 points (error at most 0.002)."""
    return roc.binned_auc(logreg_predict_clients(spark, tables_dir), "margin", "outcome")


def _fit(clients: DataFrame) -> linear.Coefficients:
    return logistic.fit_logistic(clients, features.CLIENT_LABEL, features.CLIENT_FEATURES)


def logreg_fit_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximum-likelihood logistic fit over all clean clients; writes the coefficients."""
    coefficients = _fit(clean_clients(spark, tables_dir))
    table = linear.coefficient_table(spark, coefficients)
    return write_version(table, job_dir(spark, tables_dir, "logreg_fit_clients"))


def auc_train_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC of the fitted model on the clients it was fitted on.

    The clean clients are cached for the fit and the scoring; the AUC's
    per-score counts are checkpointed, so the cache is released before return.
    """
    clients = clean_clients(spark, tables_dir).select("outcome", *features.CLIENT_FEATURES)
    clients = clients.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        coefficients = _fit(clients)
        scored = clients.select("outcome", linear.linear_predictor(coefficients).alias("margin"))
        return roc.auc(scored, "margin", "outcome")
    finally:
        clients.unpersist()


def auc_test_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on the written training clients, AUC of margins on the written test clients."""
    clients = split_clients(spark, tables_dir)
    coefficients = _fit(clients.where("split = 'train'"))
    test = clients.where("split = 'test'").select("outcome", linear.linear_predictor(coefficients).alias("margin"))
    return roc.auc(test, "margin", "outcome")


def bank_quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected contact lines per file and reason, to watch the exporters' quality."""
    bad = cleaning.bad_rows(pipeline.parsed(spark, tables_dir, CLIENTS))
    return bad.groupBy("file_name", "reason").agg(F.count("*").alias("n"))


def bank_classification_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bank classification job end to end, leaving its tables behind.

    Writes, below the job folder: ``clean_clients`` (partitioned by split),
    ``bad_lines``, ``split``, ``coefficients``, ``test_scores`` and
    ``metrics``.  Returns the metrics row.
    """
    root = job_dir(spark, tables_dir, "bank_classification_job")
    parsed = pipeline.parsed(spark, tables_dir, CLIENTS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        with_split = cleaning.clean_rows(parsed, CLIENTS).withColumn(
            "split", features.split_label(TRAIN_SHARE, features.DEFAULT_SEED, features.LINE_SPLIT_KEY))
        clients = write_version(with_split, f"{root}/clean_clients", "split")
        bad = write_version(cleaning.bad_rows(parsed), f"{root}/bad_lines")
    finally:
        parsed.unpersist()
    write_version(clients.select("file_name", "line_no", "split"), f"{root}/split")
    train = clients.where(F.col("split") == "train")
    test = clients.where(F.col("split") == "test")
    coefficients = _fit(train)
    write_version(linear.coefficient_table(spark, coefficients), f"{root}/coefficients")
    write_version(
        test.select("file_name", "line_no", "outcome", *logistic.logistic_scores(coefficients)),
        f"{root}/test_scores")
    margin = linear.linear_predictor(coefficients).alias("margin")
    n_train, n_test, auc_train, auc_test = auc_by_split(clients.select("split", "outcome", margin), "outcome")
    metrics = spark.createDataFrame(
        [(n_train + n_test, bad.count(), n_train, n_test, auc_train, auc_test)],
        "n_clean bigint, n_bad bigint, n_train bigint, n_test bigint, auc_train double, auc_test double")
    return write_version(metrics, f"{root}/metrics")


def outcome_extra_fields_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of the contact fields that the outcome model leaves out would improve it on unseen clients?

    Writes the model's input below the job folder.  Returns the AUC on training and
    test clients with no further field, with each one, and with all of them.
    """
    lines = cleaning.with_fields(pipeline.data_lines(spark, tables_dir, CLIENTS)).where(cleaning.reason_column(CLIENTS).isNull())
    field = lambda name: text.field(F.col("_f"), CLIENTS.position(name))
    rows = lines.select(features.split_label(TRAIN_SHARE, features.DEFAULT_SEED, ("file_name", "line_no")).alias("split"),
                        *cleaning.typed_columns(CLIENTS),
                        *[F.coalesce(text.parse_number(field(name)), F.lit(0.0)).alias(name) for name in UNUSED_NUMBERS],
                        *[text.unquote(field(name)).alias(name) for name in UNUSED_TEXTS])
    rows = write_version(rows, f"{job_dir(spark, tables_dir, 'outcome_extra_fields_job')}/clients", "split")
    return added_fields.compare_added_fields(added_fields.with_indicators(rows, UNUSED_TEXTS), features.CLIENT_LABEL,
                                             features.CLIENT_FEATURES, UNUSED_NUMBERS + UNUSED_TEXTS)


def bank_exploration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exploration of the contacts: summary, correlations and outcome-coloured counts.

    One long table: ``section`` is summary, correlation or class_distribution;
    ``statistic`` names the summary statistic; class rows fill ``x_bin`` and
    ``label`` and put the count in ``value``.
    """
    clients = clean_clients(spark, tables_dir)
    summary = profile.describe(clients, CLIENT_NUMERIC)
    stats = ("n", "mean", "stddev", "min", "p25", "p50", "p75", "max")
    summary_rows = summary.select(
        F.col("column_name").alias("feature"),
        F.inline(F.array(*[F.struct(F.lit(s).alias("statistic"), F.col(s).cast("double").alias("value"))
                           for s in stats])))
    empty_bin = F.lit(None).cast("int").alias("x_bin")
    empty_label = F.lit(None).cast("double").alias("label")
    part1 = summary_rows.select(F.lit("summary").alias("section"), "feature", "statistic",
                                empty_bin, empty_label, "value")
    part2 = profile.target_correlation(clients, "outcome", CLIENT_NUMERIC).select(
        F.lit("correlation").alias("section"), "feature", F.lit("correlation").alias("statistic"),
        empty_bin, empty_label, F.col("correlation").alias("value"))
    part3 = binning.class_grid(clients, features.CLIENT_FEATURES, "outcome").select(
        F.lit("class_distribution").alias("section"), "feature", F.lit("n").alias("statistic"),
        "x_bin", "label", F.col("n").cast("double").alias("value"))
    return part1.unionByName(part2).unionByName(part3)
