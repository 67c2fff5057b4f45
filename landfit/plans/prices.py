"""Car price-list jobs: typed price table, its profile and price charts.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``price_lines.parquet``, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfit.functions import text
from landfit.operators import binning, cleaning, features, linear, profile
from landfit.operators.lines import csv_records
from landfit.plans import pipeline
from landfit.sources.layouts import CARS, PRICES
from landfit.sources.versions import write_version
from landfit.sources.workspace import job_dir

PRICE_NUMERIC = ("hp", "rpm", "mpg_city", "mpg_hwy", "price")
SCATTER_FEATURES = ("hp", "rpm", "mpg_city", "mpg_hwy")
TRAIN_SHARE = 0.6


def price_current_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the landed price-list lines into the table of current lines."""
    return pipeline.upsert_current_lines(spark, tables_dir, PRICES, "price_current_lines")


def drop_header_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current price-list lines without any copy of the header."""
    return pipeline.data_lines(spark, tables_dir, PRICES)


def csv_scan_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price-list data lines read as CSV records into 12 text columns."""
    return csv_records(pipeline.data_lines(spark, tables_dir, PRICES), PRICES)


def clean_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed price table of every parseable price-list data line."""
    return pipeline.clean(spark, tables_dir, PRICES)


def bad_lines_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the rejected price-list lines with their reason."""
    return pipeline.quarantine(spark, tables_dir, PRICES, "bad_lines_prices")


def target_correlation_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of price with every numeric price-list column."""
    return profile.target_correlation(clean_prices(spark, tables_dir), "price", PRICE_NUMERIC)


def describe_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of each numeric price column."""
    return profile.describe(clean_prices(spark, tables_dir), PRICE_NUMERIC)


def scatter_grid_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joint counts of price against hp, rpm and city and highway mileage."""
    return binning.joint_grid(clean_prices(spark, tables_dir), SCATTER_FEATURES, "price")


#: The English number words in which the price list gives cylinders.
NUMBER_WORDS = ("two", "three", "four", "five", "six", "seven", "eight", "nine", "ten", "eleven", "twelve")
#: How far the power of comparable cars may differ.
POWER_RANGE = 10


def comparable_prices_cars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each surveyed car may cost: the quartiles of listed prices for its make, cylinders and similar power.

    Surveyed cars that share the three are looked up once, and listed ones are
    counted by price.  Power is matched by ranges of ``POWER_RANGE``, of which
    three can hold a comparable car.
    """
    def plain(value: str) -> Column:
        return F.lower(text.trim_space(F.translate(value, '"', "")))

    key = ["car_make", "car_cylinders", "horsepower"]
    cars = pipeline.clean(spark, tables_dir, CARS).select(
        "file_name", "line_no", F.nullif(F.split(plain("name"), r"\s+")[0], F.lit("")).alias("car_make"), F.col("cylinders").alias("car_cylinders"), "horsepower")
    number = F.create_map(*[F.lit(x) for k, word in enumerate(NUMBER_WORDS, 2) for x in (word, float(k))])
    listed = clean_prices(spark, tables_dir).where("hp is not null and price is not null").groupBy(
        plain("make").alias("car_make"), number[plain("cylinders")].alias("car_cylinders"), "hp", "price").agg(F.count("*").alias("n"))
    listed = listed.withColumn("range", F.floor(F.col("hp") / POWER_RANGE))
    near = F.explode(F.array(*[F.floor(F.col("horsepower") / POWER_RANGE) + k for k in (-1, 0, 1)]))
    found = cars.select(*key).distinct().withColumn("range", near).join(listed, ["car_make", "car_cylinders", "range"])
    found = found.where(F.abs(F.col("hp") - F.col("horsepower")) <= POWER_RANGE).groupBy(*key).agg(
        F.sum("n").alias("comparables"), F.percentile("price", F.lit([0.25, 0.5, 0.75]), F.col("n")).alias("prices"))
    return cars.join(found, key, "left").select(
        "file_name", "line_no", F.coalesce("comparables", F.lit(0)).cast("bigint").alias("comparables"),
        *[F.col("prices")[k].alias(name) for k, name in enumerate(("p25_price", "median_price", "p75_price"))])


def price_regression_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the price on power, engine speed and mileage, and test it on held-out cars.

    Cars without a price are in neither set, and an unknown ``hp`` counts as the
    usual stand-in.  Writes, below the job folder: ``clean_prices``,
    ``bad_lines``, ``split``, ``predictions`` on the test cars, ``coefficients``
    and ``metrics``.  Returns the metrics row.
    """
    root = job_dir(spark, tables_dir, "price_regression_job")
    parsed = pipeline.parsed(spark, tables_dir, PRICES).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        clean = write_version(cleaning.clean_rows(parsed, PRICES), f"{root}/clean_prices")
        bad = write_version(cleaning.bad_rows(parsed), f"{root}/bad_lines")
    finally:
        parsed.unpersist()
    priced = clean.where("price is not null")
    split = features.split_label(TRAIN_SHARE, features.DEFAULT_SEED, ("file_name", "line_no"))
    write_version(priced.select("file_name", "line_no", split.alias("split")), f"{root}/split")
    priced = priced.select("file_name", "line_no", split.alias("split"), F.col("price").cast("double").alias("price"),
                           F.coalesce("hp", F.lit(cleaning.HORSEPOWER_FILL)).cast("double").alias("hp"),
                           *[F.col(c).cast("double").alias(c) for c in SCATTER_FEATURES if c != "hp"])
    coefficients = linear.fit_least_squares(priced.where("split = 'train'"), "price", SCATTER_FEATURES)
    write_version(linear.coefficient_table(spark, coefficients), f"{root}/coefficients")
    predictions = write_version(
        priced.where("split = 'test'").select("file_name", "line_no", "price", linear.linear_predictor(coefficients).alias("prediction")),
        f"{root}/predictions")
    test = linear.r2(predictions, "price", "prediction").first()
    metrics = spark.createDataFrame(
        [(clean.count(), bad.count(), priced.where("split = 'train'").count(), test["n"],
          *(value for _, value in coefficients), test["r2"])],
        "n_clean bigint, n_bad bigint, n_train bigint, n_test bigint, intercept double, hp double, rpm double, "
        "mpg_city double, mpg_hwy double, r2 double")
    return write_version(metrics, f"{root}/metrics")
