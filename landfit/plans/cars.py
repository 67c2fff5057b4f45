"""Fuel-economy survey jobs: from landed survey lines to a fitted MPG model.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``mpg_lines.parquet`` (and ``model_terms.parquet`` for published-model
scoring), and returns a DataFrame.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfit.functions.text import drop_trailing_cr
from landfit.operators import binning, cleaning, features, linear, profile, tree
from landfit.operators.current import LINE_KEY, landing_day
from landfit.operators.fit_history import daily_sums, fit_from_sums, versions_by_day
from landfit.operators.lines import csv_records, drop_header
from landfit.operators.model_terms import MPG_MODEL, published_coefficients
from landfit.operators.sketches import column_sketches, merged_quantiles
from landfit.plans import pipeline
from landfit.sources import csv_files
from landfit.sources.landing import read_model_terms
from landfit.sources.layouts import CARS
from landfit.sources.text_files import read_text_lines
from landfit.sources.versions import latest_version, next_version, read_latest, version_path, write_version
from landfit.sources.workspace import job_dir

TRAIN_SHARE = 0.6
SCATTER_FEATURES = ("acceleration", "displacement", "weight", "cylinders", "horsepower")
SEARCHED_FEATURES = ("cylinders", "displacement", "horsepower", "weight", "acceleration", "modelyear")


def mpg_current_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the landed survey lines into the table of current lines."""
    return pipeline.upsert_current_lines(spark, tables_dir, CARS, "mpg_current_lines")


def drop_header_cars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current survey lines without any copy of the header."""
    return pipeline.data_lines(spark, tables_dir, CARS)


def csv_scan_cars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survey data lines read as CSV records into 8 text columns."""
    return csv_records(pipeline.data_lines(spark, tables_dir, CARS), CARS)


def split_fields_cars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survey data lines split at every comma, fields named by position."""
    return pipeline.fields(spark, tables_dir, CARS)


def cast_numeric_cars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven numeric survey fields as doubles, null when not a number."""
    return cleaning.cast_numeric(pipeline.fields(spark, tables_dir, CARS), cleaning.CARS_NUMERIC)


def impute_sentinel_horsepower(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Horsepower with the unknown token ? replaced by the fixed fill 80.0."""
    return cleaning.impute_sentinel(pipeline.fields(spark, tables_dir, CARS))


def clean_cars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed cars table of every parseable survey data line."""
    return pipeline.clean(spark, tables_dir, CARS)


def cast_numeric_strict_cars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean cars, or a failed job naming the first unparseable line."""
    return cleaning.clean_or_fail(pipeline.parsed(spark, tables_dir, CARS), CARS)


def bad_lines_cars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the rejected survey lines with their reason."""
    return pipeline.quarantine(spark, tables_dir, CARS, "bad_lines_cars")


def csv_roundtrip_cars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean cars as a CSV folder with a header and read it back."""
    folder = csv_files.new_folder(job_dir(spark, tables_dir, "csv_roundtrip_cars"))
    csv_files.write_csv(clean_cars(spark, tables_dir), folder)
    return csv_files.read_csv(spark, folder, csv_files.CLEAN_CARS_SCHEMA)


def select_numeric_cars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric columns of the clean cars table, in table order."""
    return profile.select_numeric(clean_cars(spark, tables_dir))


def target_correlation_cars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of mpg with every numeric column of the clean cars."""
    return profile.target_correlation(clean_cars(spark, tables_dir), "mpg", cleaning.CARS_NUMERIC)


def describe_cars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of each numeric car column."""
    return profile.describe(clean_cars(spark, tables_dir), cleaning.CARS_NUMERIC)


def approx_describe_cars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As describe_cars, with sketched quartiles for very large inputs."""
    return profile.approx_describe(clean_cars(spark, tables_dir), cleaning.CARS_NUMERIC)


def scatter_grid_cars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joint counts of mpg against five features on a 20 by 20 grid."""
    return binning.joint_grid(clean_cars(spark, tables_dir), SCATTER_FEATURES, "mpg")


def assemble_features_cars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label mpg and the feature array [acceleration, displacement, weight]."""
    return features.assemble(clean_cars(spark, tables_dir), ("file_name", "line_no"),
                             features.CAR_LABEL, features.CAR_FEATURES)


def split_cars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean cars with their set, 60% train and 40% test, as written."""
    return pipeline.split_rows(spark, tables_dir, CARS, "train_test_split_cars", TRAIN_SHARE)


def train_test_split_cars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The written, repeatable 60/40 assignment of the clean cars."""
    return split_cars(spark, tables_dir).select("file_name", "line_no", "split")


def split_counts_cars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per set of the written car assignment."""
    return features.split_counts(train_test_split_cars(spark, tables_dir))


def _published(spark: SparkSession, tables_dir: str) -> linear.Coefficients:
    return published_coefficients(read_model_terms(spark, tables_dir), MPG_MODEL)


def linreg_predict_mpg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean car scored with the published fuel-economy model."""
    coefficients = _published(spark, tables_dir)
    return clean_cars(spark, tables_dir).select(
        "file_name", "line_no", "mpg", linear.linear_predictor(coefficients).alias("prediction"))


def regression_r2_mpg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R² of the published model on all clean cars."""
    return linear.r2(linreg_predict_mpg(spark, tables_dir), "mpg", "prediction")


def preview_predictions_cars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty first cars by key with features, label and published prediction."""
    coefficients = _published(spark, tables_dir)
    scored = clean_cars(spark, tables_dir).select(
        "file_name", "line_no", "mpg", "acceleration", "displacement", "weight",
        linear.linear_predictor(coefficients).alias("prediction"))
    return pipeline.key_order(scored).limit(20)


def linreg_fit_mpg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares fit over all clean cars; writes and returns the coefficients."""
    coefficients = linear.fit_least_squares(clean_cars(spark, tables_dir),
                                            features.CAR_LABEL, features.CAR_FEATURES)
    table = linear.coefficient_table(spark, coefficients)
    return write_version(table, job_dir(spark, tables_dir, "linreg_fit_mpg"))


def linreg_fit_r2_mpg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-sample R² of the least-squares fit over all clean cars."""
    cars = clean_cars(spark, tables_dir).select("mpg", *features.CAR_FEATURES)
    cars = cars.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        coefficients = linear.fit_least_squares(cars, features.CAR_LABEL, features.CAR_FEATURES)
        scored = cars.select("mpg", linear.linear_predictor(coefficients).alias("prediction"))
        row = linear.r2(scored, "mpg", "prediction").first()
    finally:
        cars.unpersist()
    return spark.createDataFrame([(row["n"], row["r2"])], "n bigint, r2 double")


def holdout_predictions_mpg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the test cars with the prediction of a model fitted on the training cars."""
    cars = split_cars(spark, tables_dir)
    coefficients = linear.fit_least_squares(cars.where("split = 'train'"), features.CAR_LABEL, features.CAR_FEATURES)
    predictions = cars.where("split = 'test'").select(
        "file_name", "line_no", F.col(features.CAR_LABEL).alias("label"),
        F.array(*features.CAR_FEATURES).alias("features"), linear.linear_predictor(coefficients).alias("prediction"))
    return write_version(predictions, job_dir(spark, tables_dir, "holdout_predictions_mpg"))


def regression_r2_test_mpg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on the written training cars, R² on the written test cars."""
    return linear.r2(holdout_predictions_mpg(spark, tables_dir), "label", "prediction").withColumnRenamed("n", "n_test")


def mpg_feature_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validated R² of the least-squares fit for every subset of six car features, in five folds."""
    fold = F.floor(5 * features.split_unit(features.DEFAULT_SEED, ("file_name", "line_no")))
    found = linear.cross_validated_r2(clean_cars(spark, tables_dir), features.CAR_LABEL, SEARCHED_FEATURES, fold)
    return spark.createDataFrame([(",".join(names), len(names), value) for names, value in found],
                                 "features string, n_features int, cv_r2 double")


def mpg_text_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the current survey lines as text files, then fit and test a model from those files alone.

    Each exported file holds the lines of one ``file_name`` in order.  Lines of
    equal text are in the same set.  Rejected lines, coefficients and metrics
    are written below the job folder; the metrics row is returned.
    """
    root = job_dir(spark, tables_dir, "mpg_text_files_job")
    export = version_path(f"{root}/export", next_version(spark, f"{root}/export"))
    lines = pipeline.current(spark, tables_dir, CARS).select(
        F.coalesce("file_name", F.lit("")).alias("file"), "line_no", "line")
    lines.repartition("file").sortWithinPartitions("file", "line_no").select("file", "line").write.partitionBy("file").option(
        "lineSep", "\n").text(export)

    lines = read_text_lines(spark, export)
    read = lines.agg(F.count_distinct("file_name").alias("files"), F.count("*").alias("lines")).first()
    parsed = cleaning.parse(drop_header(lines, CARS), CARS)
    parsed = parsed.withColumn("text", drop_trailing_cr("line")).withColumn(
        "split", features.split_label(TRAIN_SHARE, features.DEFAULT_SEED, ("text",)))
    bad = write_version(cleaning.bad_rows(parsed), f"{root}/bad_lines")
    cars = write_version(parsed.where("reason is null").select("split", *cleaning.CARS_NUMERIC), f"{root}/clean_cars")
    coefficients = linear.fit_least_squares(cars.where("split = 'train'"), features.CAR_LABEL, features.CAR_FEATURES)
    write_version(linear.coefficient_table(spark, coefficients), f"{root}/coefficients")
    test = linear.r2(cars.where("split = 'test'").select("mpg", linear.linear_predictor(coefficients).alias("prediction")),
                     "mpg", "prediction").first()
    n_clean = cars.count()
    metrics = spark.createDataFrame(
        [(read["files"], read["lines"], n_clean, bad.count(), n_clean - test["n"], test["n"],
          *(value for _, value in coefficients), test["r2"])],
        "n_files bigint, n_lines bigint, n_clean bigint, n_bad bigint, n_train bigint, n_test bigint, intercept double, "
        "acceleration double, displacement double, weight double, r2 double")
    return write_version(metrics, f"{root}/metrics")


def rank_correlation_cars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank correlation of mpg with every numeric car column, which bends and outliers don't disturb."""
    return profile.target_rank_correlation(clean_cars(spark, tables_dir), "mpg", cleaning.CARS_NUMERIC)


def mpg_quartiles_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of the numeric columns of the cars delivered in each month, from a stored sketch for each day.

    A line counts on every day that it was delivered on.  The next run reads only
    what has landed since the last stored day, which may not have been over.
    """
    path = job_dir(spark, tables_dir, "mpg_quartiles_by_month")
    lines = pipeline.landing(spark, tables_dir, CARS).withColumn("day", landing_day("landed_at"))
    known = read_latest(spark, path) if latest_version(spark, path) else None
    last = known.agg(F.max("day")).first()[0] if known else None
    if last is not None:
        lines = lines.where(F.col("day") >= F.lit(last))
    rows = cleaning.parse(drop_header(versions_by_day(lines), CARS, ("day",)), CARS, ("day",)).where("reason is null")
    new = column_sketches(rows, cleaning.CARS_NUMERIC, ["day"])
    stored = write_version(new if last is None else known.where(F.col("day") < F.lit(last)).unionByName(new), path)
    return merged_quantiles(stored, [F.trunc("day", "month").alias("month"), "column_name"], {"p25": 0.25, "p50": 0.5, "p75": 0.75})


def mpg_tree_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable rules for fuel economy: a tree of three levels over all car features, checked on held-out cars.

    Writes the cars with their set and the prediction of every test car below
    the job folder.  Returns a row for each node, with its rows and mean mpg in
    both sets.
    """
    root = job_dir(spark, tables_dir, "mpg_tree_job")
    split = features.split_label(TRAIN_SHARE, features.DEFAULT_SEED, ("file_name", "line_no"))
    cars = write_version(clean_cars(spark, tables_dir).withColumn("split", split), f"{root}/cars", "split")
    splits = tree.grow_tree(cars.where("split = 'train'"), "mpg", SEARCHED_FEATURES)
    ends = cars.groupBy(tree.leaf(splits).alias("node"), "split").agg(F.count("*").alias("n"), F.sum("mpg").alias("total")).collect()  # two rows a leaf
    sums = {(node, of): [0, 0.0] for split_node in (0, *splits) for node in ((1,) if not split_node else (2 * split_node, 2 * split_node + 1)) for of in ("train", "test")}
    for row in ends:
        node = row.node
        while node:
            sums[node, row.split][0] += row.n
            sums[node, row.split][1] += row.total
            node //= 2
    means = {key: total / n if n else None for key, (n, total) in sums.items()}
    value = F.create_map(*[F.lit(x) for (node, of), mean in means.items() if of == "train" for x in (node, mean)])
    write_version(cars.where("split = 'test'").select("file_name", "line_no", "mpg", value[tree.leaf(splits)].alias("prediction")), f"{root}/predictions")
    rows = [(node, sums[node, "train"][0], means[node, "train"], *splits.get(node, (None, None)), sums[node, "test"][0], means[node, "test"])
            for node, of in sums if of == "train"]
    return spark.createDataFrame(rows, "node int, n_train bigint, mean_train double, feature string, threshold double, n_test bigint, mean_test double")


#: A usual car: acceleration, displacement, weight and mpg.  Sums are taken around it, which saves digits.
USUAL_CAR = (15.5, 190.0, 2970.0, 23.5)


def mpg_model_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fuel-economy fit as it stood at the end of each day on which lines landed.

    A line delivered again replaces its car from that day on.  The history is
    written as a table with the sums behind each fit.  The next run goes on from
    there: it reads the lines that have landed since and earlier deliveries of
    those same lines, and keeps the rows of earlier days.  The last day of the
    table may not have been over, so that one is worked out anew.
    """
    path = job_dir(spark, tables_dir, "mpg_model_history")
    known = read_latest(spark, path).orderBy("day").collect() if latest_version(spark, path) else []  # a row a day
    since, known = (known[-1].day if known else None), known[:-1]
    lines = pipeline.landing(spark, tables_dir, CARS).withColumn("day", landing_day("landed_at"))
    new = lines
    if since is not None:
        new = lines.where(F.col("day") >= F.lit(since))
        again = lines.where(F.col("day") < F.lit(since)).join(new.select(*LINE_KEY).distinct(), list(LINE_KEY), "left_semi")
        lines = new.unionByName(again)
    extra = ("day", "until")
    rows = cleaning.parse(drop_header(versions_by_day(lines), CARS, extra), CARS, extra).where("reason is null")
    columns = (*features.CAR_FEATURES, features.CAR_LABEL)
    gained = {row.day: row for row in daily_sums(rows, columns, USUAL_CAR, since).collect()}

    out = [tuple(row) for row in known]
    n, sums = (known[-1].n, np.array(known[-1].sums)) if known else (0, np.zeros(14))
    for day in sorted(row.day for row in new.select("day").distinct().collect()):
        if day in gained:
            n, sums = n + gained[day].n, sums + np.array(gained[day].sums)
        fit = fit_from_sums(n, sums, USUAL_CAR)
        out.append((day, n, *(fit[0] if fit else [None] * 4), fit[1] if fit else None, sums.tolist()))
    written = write_version(spark.createDataFrame(out, "day date, n bigint, intercept double, acceleration double, displacement double, weight double, r2 double, "
                                                       "sums array<double>"), path)
    return written.drop("sums")


def mpg_regression_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fuel-economy job end to end, leaving its tables behind.

    Writes, below the job folder: ``clean_cars`` (partitioned by split, so the
    training set is a partition read), ``bad_lines``, ``split`` (the written
    assignment), ``predictions`` on the test cars, ``coefficients`` and
    ``metrics``.  Returns the metrics row.
    """
    root = job_dir(spark, tables_dir, "mpg_regression_job")
    parsed = pipeline.parsed(spark, tables_dir, CARS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        with_split = cleaning.clean_rows(parsed, CARS).withColumn(
            "split", features.split_label(TRAIN_SHARE, features.DEFAULT_SEED, features.LINE_SPLIT_KEY))
        cars = write_version(with_split, f"{root}/clean_cars", "split")
        bad = write_version(cleaning.bad_rows(parsed), f"{root}/bad_lines")
    finally:
        parsed.unpersist()
    write_version(cars.select("file_name", "line_no", "split"), f"{root}/split")
    counts = {r["split"]: r["n"] for r in cars.groupBy("split").count().withColumnRenamed("count", "n").collect()}
    train = cars.where(F.col("split") == "train")
    coefficients = linear.fit_least_squares(train, features.CAR_LABEL, features.CAR_FEATURES)
    write_version(linear.coefficient_table(spark, coefficients), f"{root}/coefficients")
    predictions = write_version(
        cars.where(F.col("split") == "test").select(
            "file_name", "line_no", "mpg", linear.linear_predictor(coefficients).alias("prediction")),
        f"{root}/predictions")
    r2_value = linear.r2(predictions, "mpg", "prediction").first()["r2"]
    terms = dict(coefficients)
    n_train, n_test = counts.get("train", 0), counts.get("test", 0)
    metrics = spark.createDataFrame(
        [(n_train + n_test, bad.count(), n_train, n_test, terms["intercept"], terms["acceleration"],
          terms["displacement"], terms["weight"], r2_value)],
        "n_clean bigint, n_bad bigint, n_train bigint, n_test bigint, intercept double, "
        "acceleration double, displacement double, weight double, r2 double")
    return write_version(metrics, f"{root}/metrics")


def mpg_exploration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exploration of the survey: correlations with mpg and the scatter-chart counts.

    One long table: ``section`` is correlation or scatter; correlations fill
    ``value``; scatter rows fill ``x_bin``, ``y_bin`` and ``value`` (the count).
    """
    cars = clean_cars(spark, tables_dir)
    corr = profile.target_correlation(cars, "mpg", cleaning.CARS_NUMERIC).select(
        F.lit("correlation").alias("section"), "feature",
        F.lit(None).cast("int").alias("x_bin"), F.lit(None).cast("int").alias("y_bin"),
        F.col("correlation").alias("value"))
    grid = binning.joint_grid(cars, SCATTER_FEATURES, "mpg").select(
        F.lit("scatter").alias("section"), "feature", "x_bin", "y_bin",
        F.col("n").cast("double").alias("value"))
    return corr.unionByName(grid)
