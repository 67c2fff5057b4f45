"""Small regression trees, grown a level at a time from counts of values.

Every node takes the split that leaves the smallest squared error.  The error of
every possible threshold follows from the number of rows and the sum of labels
up to it, so each level needs the rows once, reduced to a row for each node,
feature and distinct value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfit.operators.roc import running_sums

#: Node to the feature and the threshold up to which rows go left.  The root is 1, and k has the children 2k and 2k + 1.
Splits = dict[int, tuple[str, float]]

#: Errors closer than this share of each other are equal.
TIE = 1e-9


def leaf(splits: Splits, node: int = 1) -> Column:
    """The number of the node where a row ends up."""
    if node not in splits:
        return F.lit(node)
    feature, threshold = splits[node]
    return F.when(F.col(feature) <= F.lit(threshold), leaf(splits, 2 * node)).otherwise(leaf(splits, 2 * node + 1))


def grow_tree(rows: DataFrame, label: str, features: Sequence[str], depth: int = 3) -> Splits:
    """Split every node above ``depth`` that has different labels and a possible split.

    Of equal splits, that of the first feature wins, then the lowest threshold,
    which is always a value found in the node.  Rows are read once a level.
    Raises ValueError without rows.  Labels and features must not be null.
    """
    mean = rows.agg(F.avg(label)).first()[0]
    if mean is None:
        raise ValueError("a tree needs at least one row; the input is empty")
    splits: Splits = {}
    for level in range(depth):
        own = rows.select(leaf(splits).alias("node"), (F.col(label) - F.lit(mean)).alias("y"), *features).where(F.col("node") >= 2**level)
        nodes = {r.node: r for r in own.groupBy("node").agg(F.sum(F.col("y") * F.col("y")).alias("squares"), F.min("y").alias("low"), F.max("y").alias("high")).collect()}
        nodes = {k: r.squares for k, r in nodes.items() if r.low < r.high}
        if not nodes:
            break
        values = own.where(F.col("node").isin(*nodes)).select("node", "y", F.inline(F.array(*[
            F.struct(F.lit(k).alias("feature"), F.col(x).cast("double").alias("score")) for k, x in enumerate(features)])))
        sums = running_sums(values.groupBy("node", "feature", "score").agg(F.count("*").alias("pos"), F.sum("y").alias("neg")), groups=["node", "feature"])
        right, right_sum = F.col("cum_pos") - F.col("pos"), F.col("cum_neg") - F.col("neg")
        explained = right_sum**2 / right + (F.col("n_neg") - right_sum)**2 / (F.col("n_pos") - right)
        squares = F.create_map(*[F.lit(x) for pair in nodes.items() for x in pair])
        tried = sums.where(right > 0).select("node", "feature", "score", (squares[F.col("node")] - explained).alias("error"))
        least = {r.node: r.error for r in tried.groupBy("node").agg(F.min("error").alias("error")).collect()}
        if not least:
            break
        limits = F.create_map(*[F.lit(x) for k, error in least.items() for x in (k, max(error, 0.0) * (1 + TIE) + nodes[k] * 1e-13)])
        best = tried.where(F.col("error") <= limits[F.col("node")]).groupBy("node").agg(F.min(F.struct("feature", "score")).alias("split"))
        splits |= {r.node: (features[r.split.feature], r.split.score) for r in best.collect()}
    return splits
