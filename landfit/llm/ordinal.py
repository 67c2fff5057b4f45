"""Ordinal regression on hashed text: one weight per feature, ordered thresholds between grades.

The cumulative-link model gives P(grade > k) = sigmoid(score - threshold[k]) with
one score for all k, so neighbouring grades share what the text tells.  The score
is a sum over features of words, which every worker keeps per word.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

#: Weights of the model; features share them by hash.
WIDTH = 1 << 20
#: Words whose part of the score a worker remembers before it starts afresh.
REMEMBERED = 200_000

#: From a word and whether it repeats the one before, its features.
WordFeatures = Callable[[str], list[str]]


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model.  ``grades`` ascend, ``thresholds`` are one fewer and ascend too."""

    grades: tuple[float, ...]
    thresholds: np.ndarray
    weights: dict[int, float]
    features: WordFeatures
    mean: bool
    known: dict[str, float] = field(default_factory=dict, compare=False)

    def __reduce__(self):
        return OrdinalModel, (self.grades, self.thresholds, self.weights, self.features, self.mean)

    def score(self, text: str | None) -> float:
        """Sum over the distinct words of the text, or mean over all words."""
        words = (text or "").split()
        if not words:
            return 0.0
        if len(self.known) > REMEMBERED:
            self.known.clear()
        distinct = _counted(words) if self.mean else set(words)
        for word in distinct:
            if word not in self.known:
                self.known[word] = sum(self.weights.get(x, 0.0) for x in hashed(word, self.features))
        if self.mean:
            return sum(self.known[word] * n for word, n in distinct.items()) / len(words)
        return sum(map(self.known.__getitem__, distinct))

    def above(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > k) for each score (row) and each grade but the highest (column)."""
        return 1 / (1 + np.exp(-np.clip(scores[:, None] - self.thresholds, -500, 500)))


def _counted(words: list[str]) -> dict[str, int]:
    """Counts of the words; one that repeats its predecessor counts as another word, marked by a leading space."""
    counts: dict[str, int] = {}
    last = None
    for word in words:
        key = " " + word if word == last else word
        counts[key] = counts.get(key, 0) + 1
        last = word
    return counts


def hashed(word: str, features: WordFeatures) -> set[int]:
    """Places of a word's features among the weights."""
    return {xxhash.xxh3_64_intdigest(x.encode("utf-8", "surrogatepass")) % WIDTH for x in features(word)}


def fit(rated: DataFrame, text_column: str, grade_column: str, features: WordFeatures, mean: bool,
        max_rows: int = 8_000, max_features: int = 20_000,
        penalty: float = 3e-3, steps: int = 200) -> OrdinalModel:
    """Fit the model on at most ``max_rows`` rated texts.

    The texts are a random sample, repeatable because it is drawn by a hash of
    the text.  Copies of a text count once for each grade that they were given.
    The driver holds the features of these texts.  Of them, the
    ``max_features`` that alone tell grades apart best are fitted, and an L1
    penalty leaves a weight to fewer still.  Null grades are left out.  With
    one grade, every text gets it; without rated rows the only grade is 0.
    """
    @arrow_udf("struct<place: array<int>, value: array<float>>")
    def vector(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.to_pylist():
            words = (text or "").split()
            counts = _counted(words) if mean else dict.fromkeys(words, 1)
            total, value = sum(counts.values()), {}
            for word, n in counts.items():
                for x in hashed(word, features):
                    value[x] = value.get(x, 0.0) + (n / total if mean else 1.0)
            out.append({"place": list(value), "value": list(value.values())})
        return pa.array(out, pa.struct([("place", pa.list_(pa.int32())), ("value", pa.list_(pa.float32()))]))

    # Only hashes are sorted; the features are then made for the drawn texts alone.
    rated = rated.where(F.col(grade_column).isNotNull()).select(
        F.col(text_column).alias("text"), F.col(grade_column).cast("double").alias("grade"), F.xxhash64(text_column, F.lit(7)).alias("drawn"))
    last = rated.select("drawn").distinct().orderBy("drawn").limit(max_rows).agg(F.max("drawn")).first()[0]
    sample = rated.where(F.col("drawn") <= F.lit(last).cast("long")).dropDuplicates(["drawn", "grade"])
    rows = sample.select("grade", vector("text").alias("x")).toArrow()
    grade = rows["grade"].to_numpy()
    grades = np.unique(grade)
    if len(grades) < 2:
        return OrdinalModel(tuple(grades.tolist()) or (0.0,), np.empty(0), {}, features, mean)
    x = rows["x"].combine_chunks()
    x = x if isinstance(x, pa.StructArray) else x.chunk(0)
    place, value = x.field("place"), x.field("value").flatten().to_numpy().astype(float)
    row = np.repeat(np.arange(len(grade)), np.diff(place.offsets.to_numpy()))
    used, column = np.unique(place.flatten().to_numpy(), return_inverse=True)
    above = grade[:, None] > grades[:-1]
    balance = np.where(above, 0.5 / above.mean(0), 0.5 / (1 - above.mean(0)))  # both sides of a threshold weigh the same
    # Rare features are scaled up less than in full, as chance tells them apart.
    scale = np.sqrt(np.bincount(column, value**2) / len(grade)) + (1e-3 if mean else 0.1)
    alone = np.abs(np.bincount(column, value * (balance * (0.5 - above)).sum(1)[row])) / scale
    best = np.zeros(len(used), bool)
    best[np.argsort(-alone)[:max_features]] = True
    keep, renumber = best[column], np.cumsum(best) - 1
    used, row, column, scale = used[best], row[keep], renumber[column[keep]], scale[best]
    weights, thresholds = _descend(row, column, value[keep] / scale[column], len(used), above, balance, penalty, steps)
    weights /= scale
    on = np.flatnonzero(weights)
    return OrdinalModel(tuple(grades.tolist()), thresholds, dict(zip(used[on].tolist(), weights[on].tolist())), features, mean)


def _descend(row, column, value, width, above, balance, penalty, steps) -> tuple[np.ndarray, np.ndarray]:
    """Accelerated proximal gradient on the mean over texts of the binary losses 'above k'."""
    n, cuts = above.shape
    # The largest eigenvalue of the design, by power iteration, bounds the curvature.
    v = np.full(width, width ** -0.5)
    for _ in range(12):
        v = np.bincount(column, value * np.bincount(row, value * v[column], n)[row], width) / n
        top = np.linalg.norm(v)
        v /= top
    rate = 1 / (0.25 * balance.max() * cuts * (top + 1) * 1.1)
    w, cut, t = np.zeros(width), np.zeros(cuts), 1.0
    ahead_w, ahead_cut = w, cut
    for _ in range(steps):
        score = np.bincount(row, value * ahead_w[column], n)
        wrong = balance * (1 / (1 + np.exp(-np.clip(score[:, None] - ahead_cut, -500, 500))) - above)
        new = ahead_w - rate * np.bincount(column, value * wrong.sum(1)[row], width) / n
        new = np.sign(new) * np.maximum(np.abs(new) - rate * penalty, 0)
        new_cut = np.maximum.accumulate(ahead_cut + rate * wrong.mean(0))
        after = (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead_w, ahead_cut = new + (t - 1) / after * (new - w), new_cut + (t - 1) / after * (new_cut - cut)
        w, cut, t = new, new_cut, after
    return w, cut


def graded(text: Column | str, model: OrdinalModel) -> Column:
    """``struct<expected, tail>``: the expected grade and, for each grade but the lowest, P(that grade or more).

    Null for texts without words: null, empty or nothing but white space.
    """
    @arrow_udf("struct<expected: double, tail: array<double>>")
    def grade(texts: pa.Array) -> pa.Array:
        texts = texts.to_pylist()
        tail = model.above(np.array([model.score(text) for text in texts], float))
        expected = model.grades[0] + tail @ np.diff(model.grades)
        blank = pa.array([not text or text.isspace() for text in texts], pa.bool_())
        return pa.StructArray.from_arrays([pa.array(expected), pa.array(list(tail), pa.list_(pa.float64()))], ["expected", "tail"], mask=blank)

    return grade(text)
