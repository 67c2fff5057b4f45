"""Document quality: the logistic workflow on labels nobody planted.

Documents with a quality label are described by three features: the log of
their length, and the shares of their characters that are spaces and full
stops.  A 70/30 hash split on doc_id, a logistic fit on train and the AUC on
both sets tell how much these cheap signals say about quality.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfit.plans.holdout import holdout_classification
from landfit.sources.landing import read_table

FEATURES = ("log_chars", "space_share", "stop_share")


def char_share(text_: F.Column, ch: str) -> F.Column:
    """Share of the characters of ``text_`` equal to ``ch``; 0 for empty text."""
    n = F.length(text_)
    hits = n - F.length(F.replace(text_, F.lit(ch), F.lit("")))
    return F.when(n > 0, hits / n.cast("double")).otherwise(F.lit(0.0))


def document_features(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, quality and the three features for every labelled document."""
    text_ = F.coalesce(F.col("text"), F.lit(""))
    n_chars = F.coalesce(F.col("n_chars"), F.length(text_).cast("bigint"))
    # Three numbers a document go through the join, not its text.
    docs = documents.select(
        "doc_id",
        F.log(n_chars + 1).alias("log_chars"),
        char_share(text_, " ").alias("space_share"),
        char_share(text_, ".").alias("stop_share"),
    )
    ratings = labels.select("doc_id", F.col("quality").cast("double").alias("quality"))
    return docs.join(ratings, "doc_id").select("doc_id", "quality", *FEATURES)


def document_quality_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n_train, n_test and training and test AUC of the document quality model."""
    data = document_features(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return holdout_classification(data, "quality", FEATURES, 0.7, key=("doc_id",))
