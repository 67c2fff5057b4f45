"""Keep clean (and scored) tables current while lines land, with Structured Streaming.

A landing feed is read as a file stream.  Each micro-batch is parsed and
merged into a keyed state table (see :class:`KeyedTable`) that holds, per
(file_name, line_no), the latest delivery with its status (header, clean or
bad), the quarantine reason and the typed columns.  The clean table and the
quarantine are filters over that state.  Predictions are worked out when they
are read, so all lines have the scores of the model as it is then.

Why the result does not depend on batching: the merge keeps the greatest
landing time per key, so arrival order, weeks-late lines and a replayed batch
give the same state; a later delivery that no longer parses simply replaces
the row with status bad.  Progress lives in the streaming checkpoint, and a
batch that ran but was not committed is merged again without effect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfit.operators import cleaning, linear, logistic
from landfit.operators.lines import is_header
from landfit.operators.model_terms import MPG_MODEL, OUTCOME_MODEL, published_coefficients
from landfit.sources.keyed_table import KeyedTable
from landfit.sources.landing import LANDING_SCHEMA, read_model_terms, stream_path
from landfit.sources.layouts import CARS, CLIENTS, LineLayout
from landfit.sources.versions import write_version
from landfit.sources.workspace import job_dir

class LandingStream:
    """One landing feed merged into a state table by a streaming query."""

    def __init__(self, spark: SparkSession, layout: LineLayout, root: str,
                 scores: list[tuple[str, Column]] | None = None, buckets: int | None = None):
        self.spark = spark
        self.layout = layout
        self.root = root
        self.scores = scores or []
        empty = spark.createDataFrame([], LANDING_SCHEMA)
        schema = self._state(empty).schema
        n = buckets or max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
        self.table = KeyedTable(f"{root}/state", schema, buckets=n)

    def _state(self, lines: DataFrame) -> DataFrame:
        parsed = cleaning.PARSERS[self.layout.table](lines, extra=("landed_at",))
        header = is_header(F.col("line"), self.layout)
        status = (F.when(header, F.lit("header"))
                  .when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("bad")))
        parsed = parsed.select(
            *[c for c in parsed.columns if c != "reason"],
            F.when(header, F.lit(None).cast("string")).otherwise(F.col("reason")).alias("reason"),
            status.alias("status"))
        return parsed

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of landed rows into the state table."""
        self.table.upsert(self.spark, self._state(batch))

    def run(self, source: str, file_glob: str | None = None, available_now: bool = True,
            max_files_per_trigger: int | None = None):
        """Start the streaming query over the landing files in ``source``, a folder or path
        pattern, or over those of its files whose names match ``file_glob``.

        With ``available_now`` the query processes what has landed and stops;
        otherwise it keeps running and the caller owns the returned query.
        """
        reader = self.spark.readStream.schema(LANDING_SCHEMA)
        if file_glob:
            reader = reader.option("pathGlobFilter", file_glob)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        writer = (reader.parquet(source).writeStream
                  .foreachBatch(self.merge_batch)
                  .option("checkpointLocation", f"{self.root}/checkpoint"))
        if available_now:
            query = writer.trigger(availableNow=True).start()
            query.awaitTermination()
            return query
        return writer.start()

    def state(self) -> DataFrame | None:
        return self.table.read(self.spark)

    def _where(self, status: str, columns: tuple[str | Column, ...]) -> DataFrame:
        state = self.state()
        if state is None:
            empty = self.spark.createDataFrame([], LANDING_SCHEMA)
            state = self._state(empty)
        return state.where(F.col("status") == status).select(*columns)

    def clean(self) -> DataFrame:
        """The clean table: current, parseable, non-header lines."""
        return self._where("clean", cleaning.CLEAN_COLUMNS[self.layout.table])

    def quarantine(self) -> DataFrame:
        """Current lines rejected by the parser, with their reason."""
        return self._where("bad", cleaning.BAD_LINES_COLUMNS)

    def scored(self, columns: tuple[str, ...]) -> DataFrame:
        """The clean lines with the stream's scores."""
        scores = {name: score.alias(name) for name, score in self.scores}
        return self._where("clean", tuple(scores.get(name, name) for name in columns))


def _publish(stream: LandingStream, root: str, clean_name: str) -> DataFrame:
    """Write snapshots of the clean table and the quarantine; return the clean one."""
    write_version(stream.quarantine(), f"{root}/bad_lines")
    return write_version(stream.clean(), f"{root}/{clean_name}")


def mpg_landing_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean survey cars kept current by a stream over the landed survey lines."""
    root = job_dir(spark, tables_dir, "mpg_landing_stream")
    stream = LandingStream(spark, CARS, root)
    stream.run(stream_path(tables_dir, CARS.table))
    return _publish(stream, root, "clean_cars")


def bank_landing_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean bank contacts kept current by a stream over the landed contact lines."""
    root = job_dir(spark, tables_dir, "bank_landing_stream")
    stream = LandingStream(spark, CLIENTS, root)
    stream.run(stream_path(tables_dir, CLIENTS.table))
    return _publish(stream, root, "clean_clients")


def mpg_stream_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published fuel-economy predictions kept current as survey lines land."""
    coefficients = published_coefficients(read_model_terms(spark, tables_dir), MPG_MODEL)
    stream = LandingStream(spark, CARS, job_dir(spark, tables_dir, "mpg_stream_scoring"),
                           scores=[("prediction", linear.linear_predictor(coefficients))])
    stream.run(stream_path(tables_dir, CARS.table))
    return stream.scored(("file_name", "line_no", "mpg", "prediction"))


def bank_stream_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published outcome scores kept current as contact lines land."""
    coefficients = published_coefficients(read_model_terms(spark, tables_dir), OUTCOME_MODEL)
    margin, probability, prediction = logistic.logistic_columns(coefficients)
    scores = [("margin", margin), ("probability", probability), ("prediction", prediction)]
    stream = LandingStream(spark, CLIENTS, job_dir(spark, tables_dir, "bank_stream_scoring"), scores=scores)
    stream.run(stream_path(tables_dir, CLIENTS.table))
    return stream.scored(("file_name", "line_no", "outcome", "margin", "probability", "prediction"))
