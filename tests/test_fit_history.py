"""The daily history of the fuel-economy fit against a full refit of each day.  All lines are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from landfit.operators import cleaning, features, linear
from landfit.plans import cars, pipeline
from landfit.sources.layouts import CARS

from table_checks import data_dir

HEADER = "MPG,CYLINDERS,DISPLACEMENT,HORSEPOWER,WEIGHT,ACCELERATION,MODELYEAR,NAME"


def landed(seed: int, days: range) -> list[tuple]:
    """Lines, some of them delivered again as another car, as junk or as a copy of the header."""
    draw, rows = random.Random(seed), []
    for day in days:
        for _ in range(12 if day % 5 else 1):
            line = HEADER if draw.random() < 0.1 else "junk" if draw.random() < 0.1 else (
                f"{draw.uniform(10, 40):.1f},4,{draw.randint(80, 400)},90,{draw.randint(1700, 5000)},{draw.uniform(9, 24):.1f},80,car")
            at = dt.datetime(2026, 3, 1, 12, 0, draw.randint(0, 59), tzinfo=dt.timezone.utc) + dt.timedelta(days=day)
            rows += [("f.csv", draw.randint(1, 60), line, at)] * draw.randint(1, 2)
    return rows


def refit(spark, lines, day: dt.date) -> tuple:
    own = lines.where(F.col("landed_at") < F.lit(dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)))
    own = cleaning.clean_rows(pipeline.parsed_lines(own, CARS), CARS)
    n = own.count()
    if n < 4:
        return n, None
    fit = linear.fit_least_squares(own, features.CAR_LABEL, features.CAR_FEATURES)
    return n, [value for _, value in fit] + [linear.r2(own.select("mpg", linear.linear_predictor(fit).alias("p")), "mpg", "p").first()["r2"]]


def agrees(row, want: tuple) -> bool:
    n, values = want
    got = [row.intercept, row.acceleration, row.displacement, row.weight, row.r2]
    return row.n == n and (got == [None] * 5 if values is None else n < 6 or got == pytest.approx(values, rel=1e-7, abs=1e-9))


def test_history_equals_refits_and_goes_on(spark, scratch):
    schema = "file_name string, line_no bigint, line string, landed_at timestamp"
    path = f"{scratch}/mpg_lines.parquet"
    spark.createDataFrame(landed(1, range(0, 8)), schema).write.parquet(path)
    first = sorted(cars.mpg_model_history(spark, scratch).collect())
    more = landed(2, range(7, 13))  # the last day goes on, later ones correct earlier lines
    spark.createDataFrame(more, schema).write.mode("append").parquet(path)
    second = sorted(cars.mpg_model_history(spark, scratch).collect())
    lines = spark.read.parquet(path)
    assert len(first) == 8 and len(second) == 13 and second[:7] == first[:7]
    assert all(agrees(row, refit(spark, lines, row.day)) for row in second)
    assert sorted(cars.mpg_model_history(spark, scratch).collect()) == second


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_last_day_equals_fit_over_all_cars(spark, folder):
    tables = data_dir(folder)
    last = max(cars.mpg_model_history(spark, tables).collect())
    fit = dict(map(tuple, cars.linreg_fit_mpg(spark, tables).collect()))
    assert [last.intercept, last.acceleration, last.displacement, last.weight] == pytest.approx([fit[x] for x in ("intercept", *features.CAR_FEATURES)], rel=1e-8)
    assert last.n == cars.clean_cars(spark, tables).count()
