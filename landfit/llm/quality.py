"""Text quality by ordinal regression on graded ratings."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfit.llm.ordinal import OrdinalModel, fit, graded


def word_features(word: str) -> list[str]:
    """What a word looks like: its shape, its punctuation, whether it repeats the one before, and the word itself."""
    again = word[0] == " "
    word = word.strip(" ")
    shape = re.sub(r"(.)\1+", r"\1", "".join("A" if c.isupper() else "a" if c.isalpha() else "9" if c.isdigit() else c for c in word[:40]))
    end = re.search(r"\W*$", word)[0]
    return [f"shape {shape}", f"end {end[:4]}", f"again {again}", f"length {min(len(word), 30) // 3}", f"={word.lower()}"]


def fit_quality(rated: DataFrame, text_column: str = "text", grade_column: str = "quality", **settings) -> OrdinalModel:
    """Fit quality grades; see ``ordinal.fit`` for bounds and settings."""
    return fit(rated, text_column, grade_column, word_features, mean=True, **settings)


def with_quality(docs: DataFrame, model: OrdinalModel, text_column: str = "text", keep_from: float = 0.5) -> DataFrame:
    """Add ``expected_grade``, ``p_good`` (above the lowest grade) and ``kept``.

    A document is kept from a ``p_good`` of ``keep_from`` on.  Texts that are null,
    empty or white space have the lowest grade and aren't kept.  If the ratings
    had a single grade, every other text has that grade and is kept.  Columns of
    these names in ``docs`` are replaced, others stay.
    """
    rows = docs.select(F.struct(*(docs[x] for x in docs.columns if x not in ("expected_grade", "p_good", "kept"))).alias("row"), graded(text_column, model).alias("graded"))
    good = F.when(F.col("graded").isNotNull(), F.coalesce(F.get("graded.tail", F.lit(0)), F.lit(1.0))).otherwise(0.0)
    rows = rows.select("row.*", F.coalesce("graded.expected", F.lit(model.grades[0])).alias("expected_grade"), good.alias("p_good"))
    return rows.withColumn("kept", F.col("p_good") >= keep_from)
