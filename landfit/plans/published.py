"""Care of the published models: how well they still predict, and when to replace them.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``mpg_lines.parquet``, ``bank_lines.parquet`` and ``model_terms.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfit.operators import calibration, cleaning, drift, features, linear, logistic, roc
from landfit.operators.lines import drop_header
from landfit.operators.model_terms import MPG_MODEL, OUTCOME_MODEL, published_coefficients
from landfit.plans import cars, clients, pipeline
from landfit.sources.landing import read_model_terms
from landfit.sources.layouts import CARS, CLIENTS, LineLayout
from landfit.sources.versions import write_version
from landfit.sources.workspace import job_dir


#: Contacts that landed from here on judge a refitted model.
CHALLENGE_FROM = "2026-10-01T00:00:00Z"


def _dated(spark: SparkSession, tables_dir: str, layout: LineLayout) -> DataFrame:
    """The clean rows with the landing time of their current delivery."""
    lines = drop_header(pipeline.current(spark, tables_dir, layout), layout, ("landed_at",))
    return cleaning.parse(lines, layout, ("landed_at",)).where("reason is null")


def _month() -> Column:
    """First day of the UTC month of landing."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds("landed_at") / 86400).cast("int")), "month")


def model_performance_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error, mean label and mean prediction of both published models per UTC month of landing."""
    terms = read_model_terms(spark, tables_dir)

    def scored(layout: LineLayout, model: str, label: str, score: Column) -> DataFrame:
        return _dated(spark, tables_dir, layout).select(
            F.lit(model).alias("model_name"), _month().alias("month"), F.col(label).alias("label"), score.alias("score"))

    rows = scored(CARS, MPG_MODEL, features.CAR_LABEL, linear.linear_predictor(published_coefficients(terms, MPG_MODEL))).unionByName(
        scored(CLIENTS, OUTCOME_MODEL, features.CLIENT_LABEL, logistic.logistic_columns(published_coefficients(terms, OUTCOME_MODEL))[1]))
    error = F.col("label") - F.col("score")
    return rows.groupBy("model_name", "month").agg(
        F.count("*").alias("n"), F.avg("label").alias("mean_label"), F.avg("score").alias("mean_score"),
        F.sqrt(F.avg(error * error)).alias("rmse"))


def model_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refit both published models and write new terms for those that do better on held-out rows.

    New terms go to ``model_terms`` below the job folder, under the model's next
    free version name; the published table stays as it is.  Returns one row per
    model with both scores.
    """
    terms = read_model_terms(spark, tables_dir)
    rows, better = [], []

    published = published_coefficients(terms, MPG_MODEL)
    data = cars.split_cars(spark, tables_dir)
    new = linear.fit_least_squares(data.where("split = 'train'"), features.CAR_LABEL, features.CAR_FEATURES)
    test = data.where("split = 'test'")
    old_r2, new_r2 = (linear.r2(test.select(features.CAR_LABEL, linear.linear_predictor(c).alias("prediction")),
                                features.CAR_LABEL, "prediction").first() for c in (published, new))
    rows.append((MPG_MODEL, "r2", old_r2["n"], old_r2["r2"], new_r2["r2"]))
    better.append(new)

    published = published_coefficients(terms, OUTCOME_MODEL)
    data = clients.split_clients(spark, tables_dir)
    new = logistic.fit_logistic(data.where("split = 'train'"), features.CLIENT_LABEL, features.CLIENT_FEATURES)
    both = data.where("split = 'test'").select(features.CLIENT_LABEL, F.inline(F.array(*[
        F.struct(F.lit(name).alias("model"), linear.linear_predictor(c).alias("margin")) for name, c in (("old", published), ("new", new))])))
    area = {row["model"]: row for row in roc.grouped_auc(both, "margin", features.CLIENT_LABEL, ["model"]).collect()}
    n_test = area["new"]["n_pos"] + area["new"]["n_neg"] if area else 0
    rows.append((OUTCOME_MODEL, "auc", n_test, *(area[name]["auc"] if area else None for name in ("old", "new"))))
    better.append(new)

    rows = [(*row, None not in row and row[4] > row[3]) for row in rows]
    added = [(_next_name(terms, row[0]), term, position, value)
             for row, model in zip(rows, better) if row[5] for position, (term, value) in enumerate(model)]
    added = spark.createDataFrame(added, "model_name string, term string, position int, coefficient double")
    write_version(added.withColumn("published_at", F.current_timestamp()), job_dir(spark, tables_dir, "model_refresh_job") + "/model_terms")
    return spark.createDataFrame(
        rows, "model_name string, metric string, n_test bigint, published_score double, new_score double, replaced boolean")


def _next_name(terms: DataFrame, model: str) -> str:
    """The model's name with a version number above all that are in use."""
    base = model.rsplit("_v", 1)[0]
    number = F.regexp_extract("model_name", rf"^{base}_v(\d{{1,9}})$", 1).try_cast("int")
    return f"{base}_v{terms.agg(F.max(number)).first()[0] + 1}"


def outcome_challenger_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Does an outcome model refitted on earlier contacts beat the published one on later ones?

    The refitted coefficients are written below the job folder; the published
    table stays as it is.  Returns one row with both AUCs, their difference and
    its standard error; ``better`` needs a difference beyond chance.
    """
    champion = published_coefficients(read_model_terms(spark, tables_dir), OUTCOME_MODEL)
    root = job_dir(spark, tables_dir, "outcome_challenger_job")
    split = F.when(F.col("landed_at") < F.lit(CHALLENGE_FROM).cast("timestamp"), "train").otherwise("test")
    contacts = write_version(_dated(spark, tables_dir, CLIENTS).select(split.alias("split"), features.CLIENT_LABEL, *features.CLIENT_FEATURES),
                             f"{root}/clients", "split")
    train = contacts.where("split = 'train'")
    challenger = logistic.fit_logistic(train, features.CLIENT_LABEL, features.CLIENT_FEATURES)
    write_version(linear.coefficient_table(spark, challenger), f"{root}/coefficients")
    # Rounded, so that margins tie that differ only by floating-point error.
    scored = contacts.where("split = 'test'").select(features.CLIENT_LABEL, *[
        F.round(linear.linear_predictor(c), 9).alias(name) for name, c in (("champion", champion), ("challenger", challenger))])
    found = roc.compare_auc(scored, "champion", "challenger", features.CLIENT_LABEL)
    better = F.coalesce(F.col("difference") > 1.96 * F.col("std_error"), F.lit(False))
    return found.select(F.lit(train.count()).cast("bigint").alias("n_train"), "n_pos", "n_neg", F.col("old_auc").alias("champion_auc"),
                        F.col("new_auc").alias("challenger_auc"), "difference", "std_error", better.alias("better"))


def outcome_calibration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turn the published outcome model's scores into probabilities that match the observed response.

    Returns the steps of the calibration, lowest first.  Every client's
    calibrated probability is written below the job folder.
    """
    scored = clients.logreg_predict_clients(spark, tables_dir).withColumn("score", F.round("margin", 9))
    steps = calibration.calibration_steps(scored, "score", features.CLIENT_LABEL)
    write_version(calibration.with_calibrated(scored, "score", steps).select("file_name", "line_no", "outcome", "probability", "calibrated"),
                  job_dir(spark, tables_dir, "outcome_calibration_job"))
    from_, to = (1 / (1 + F.exp(-F.col(x))) for x in ("from_score", "to_score"))
    return steps.select("step", "n", "positives", "calibrated", from_.alias("from_probability"), to.alias("to_probability"))


def feature_drift_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months in which newly landed cars or clients differ from all earlier ones in a model feature."""
    found = [drift.drift_by_month(_dated(spark, tables_dir, layout).select(_month().alias("month"), *names), names).select(F.lit(model).alias("model_name"), "*")
             for layout, model, names in ((CARS, MPG_MODEL, features.CAR_FEATURES), (CLIENTS, OUTCOME_MODEL, features.CLIENT_FEATURES))]
    return found[0].unionByName(found[1])
