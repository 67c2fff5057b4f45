"""Fits and metrics agree with Spark MLlib on the same rows."""

from __future__ import annotations

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from landfit.operators import features, linear, logistic, roc
from landfit.plans import cars, clients

from table_checks import data_dir


def test_least_squares_and_r2_agree_with_mllib(spark):
    clean = cars.clean_cars(spark, data_dir("sf0.01"))
    coef = linear.fit_least_squares(clean, "mpg", features.CAR_FEATURES)
    assembled = VectorAssembler(inputCols=list(features.CAR_FEATURES), outputCol="features").transform(clean)
    model = LinearRegression(featuresCol="features", labelCol="mpg", regParam=0.0, solver="normal").fit(assembled)
    assert coef[0][1] == pytest.approx(model.intercept, rel=1e-9)
    assert [v for _, v in coef[1:]] == pytest.approx(list(model.coefficients), rel=1e-9)
    scored = model.transform(assembled)
    ours = linear.r2(scored, "mpg", "prediction").first().r2
    theirs = RegressionEvaluator(labelCol="mpg", predictionCol="prediction", metricName="r2").evaluate(scored)
    assert ours == pytest.approx(theirs, rel=1e-9)


def test_logistic_fit_and_auc_agree_with_mllib(spark):
    clean = clients.clean_clients(spark, data_dir("sf0.01"))
    coef = logistic.fit_logistic(clean, "outcome", features.CLIENT_FEATURES)
    assembled = VectorAssembler(inputCols=list(features.CLIENT_FEATURES), outputCol="features").transform(clean)
    model = LogisticRegression(featuresCol="features", labelCol="outcome", regParam=0.0,
                               maxIter=500, tol=1e-12).fit(assembled)
    assert coef[0][1] == pytest.approx(model.intercept, rel=1e-4, abs=1e-6)
    assert [v for _, v in coef[1:]] == pytest.approx(list(model.coefficients), rel=1e-4, abs=1e-6)

    scored = assembled.select("outcome", linear.linear_predictor(coef).alias("margin"))
    ours = roc.auc(scored, "margin", "outcome").first().auc
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="margin", labelCol="outcome", numBins=0)
    assert ours == pytest.approx(evaluator.evaluate(scored), abs=1e-12)
