"""Probabilities that match what was observed: a rising step function of the score.

Pooling adjacent violators finds the non-decreasing function of the score that is
closest to the labels.  Ranges of scores are pooled on their own first.  What is
left of them are steps with rising shares of positives, of which n rows can make
no more than about n^(2/3), and usually make a few hundred; one task pools those.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfit.operators.roc import score_counts
from landfit.sources.workspace import ensure_checkpoint_dir

_STEPS = "step int, from_score double, to_score double, n long, positives long"


def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join neighbours, in ascending order of scores, until the share of positives rises with every step."""
    steps: list[tuple[float, float, int, int]] = []
    for batch in batches:
        for low, high, n, positives in zip(*(batch.column(x).to_pylist() for x in ("from_score", "to_score", "n", "positives"))):
            while steps and steps[-1][3] * n >= positives * steps[-1][2]:
                before = steps.pop()
                low, n, positives = before[0], n + before[2], positives + before[3]
            steps.append((low, high, n, positives))
    if steps:
        yield pa.RecordBatch.from_arrays([pa.array(range(1, len(steps) + 1), pa.int32()), *map(pa.array, zip(*steps))],
                                         ["step", "from_score", "to_score", "n", "positives"])


def calibration_steps(scored: DataFrame, score: str, label: str) -> DataFrame:
    """step (1 for the lowest), from_score, to_score, n, positives and calibrated, their share.

    Rows without a score are left out; label 1.0 is positive.  Without rows the
    result is empty.
    """
    ensure_checkpoint_dir(scored.sparkSession)
    counts = score_counts(scored, score, label).select(
        F.col("score").alias("from_score"), F.col("score").alias("to_score"), (F.col("pos") + F.col("neg")).alias("n"), F.col("pos").alias("positives"))
    ranges = counts.repartitionByRange("from_score").sortWithinPartitions("from_score").mapInArrow(pool, _STEPS).checkpoint()
    steps = ranges.repartition(1).sortWithinPartitions("from_score").mapInArrow(pool, _STEPS).checkpoint()
    return steps.withColumn("calibrated", F.col("positives") / F.col("n"))


def with_calibrated(scored: DataFrame, score: str, steps: DataFrame) -> DataFrame:
    """Add ``calibrated``: the share of the step that the score is in, or of the next lower one."""
    found = steps.orderBy("step").select("from_score", "calibrated").collect()
    if not found:
        return scored.withColumn("calibrated", F.lit(None).cast("double"))
    shares = F.lit([row.calibrated for row in found])
    if len(found) == 1:
        return scored.withColumn("calibrated", F.when(F.col(score).isNotNull(), shares[0]))
    splits = [float("-inf"), *(row.from_score for row in found[1:]), float("inf")]
    placed = Bucketizer(splits=splits, inputCol=score, outputCol="_step", handleInvalid="keep").transform(scored)
    return placed.withColumn("calibrated", F.get(shares, F.col("_step").cast("int"))).drop("_step")
