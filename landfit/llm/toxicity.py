"""Severity grades of toxic text by ordinal regression."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfit.llm.ordinal import OrdinalModel, fit, graded


def word_features(word: str) -> list[str]:
    """The word without its punctuation and its openings, which inflected forms share."""
    word = word.strip(" .,;:!?\"'()[]|#$%&*").lower()
    return [f"={word}", *(f"^{word[:n]}" for n in (4, 5, 6) if len(word) > n)]


def fit_severity(rated: DataFrame, text_column: str = "text", grade_column: str = "toxic", **settings) -> OrdinalModel:
    """Fit severity grades; see ``ordinal.fit`` for bounds and settings."""
    return fit(rated, text_column, grade_column, word_features, mean=False, **settings)


def with_severity(docs: DataFrame, model: OrdinalModel, text_column: str = "text", reject_from: float = 0.5) -> DataFrame:
    """Add ``severity`` (expected grade), ``p_toxic`` (above the lowest grade) and ``kept``.

    A document is kept while ``p_toxic`` is under ``reject_from``.  Texts that are
    null, empty or white space hold nothing toxic: lowest grade, probability 0,
    kept.  Columns of these names in ``docs`` are replaced, others stay.
    """
    rows = docs.select(F.struct(*(docs[x] for x in docs.columns if x not in ("severity", "p_toxic", "kept"))).alias("row"), graded(text_column, model).alias("graded"))
    tail = F.when(F.col("graded").isNotNull(), F.get("graded.tail", F.lit(0)))
    rows = rows.select("row.*", F.coalesce("graded.expected", F.lit(model.grades[0])).alias("severity"), F.coalesce(tail, F.lit(0.0)).alias("p_toxic"))
    return rows.withColumn("kept", F.col("p_toxic") < reject_from)
