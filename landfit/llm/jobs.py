"""Corpus jobs: functions of ``(spark, tables_dir)`` over whole tables.

Each applies one operation of this package with the settings meant for
production and returns its result per document, page or vector.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

from landfit.llm import (alignment, archives, byte_pairs, contamination, importance, minhash, mixing, order_sketch, pseudonyms, quality, token_files,
                         toxicity, vectors)
from landfit.llm.shared import Scratch

#: Key of the pseudonyms where ``PSEUDONYM_KEY`` sets none.  It is public, so set one of your own for real data.
PUBLIC_KEY = "public key for trials"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def pseudonym_key() -> str:
    return os.environ.get("PSEUDONYM_KEY", PUBLIC_KEY)


def rated_documents(spark: SparkSession, tables_dir: str, grade: str, most: int = 8_000) -> DataFrame:
    """Texts that people have graded, ``most`` of them at random, with their grade.

    The ids are drawn from the ratings alone and sent to the documents, which stay where they are.
    """
    drawn = table(spark, tables_dir, "labels").where(F.col(grade).isNotNull()).select("doc_id", grade).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return table(spark, tables_dir, "documents").select("doc_id", "text").join(F.broadcast(drawn), "doc_id")


@arrow_udf(StringType())
def _ids_digest(ids: pa.Array) -> pa.Array:
    return pa.array([hashlib.sha256(row.astype("<u4").tobytes()).hexdigest() for row in byte_pairs.rows_of(ids)], pa.string())


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of each document, and digests of its ids and of the text that they decode to."""
    ranks = byte_pairs.default_ranks()
    docs = table(spark, tables_dir, "documents")
    ids = docs.select("doc_id", byte_pairs.token_ids("text", ranks).alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), _ids_digest("ids").alias("ids_sha256"),
                      F.sha2(byte_pairs.text_bytes("ids", ranks), 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return minhash.near_duplicates(table(spark, tables_dir, "documents"), words=2)


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A training order of all documents in which small sources come up to twice."""
    mixed = mixing.mix(table(spark, tables_dir, "documents"), repeats=2.0)
    return mixed.select("doc_id", "source", "epoch", "position")


def pseudonymise_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts with their personal data replaced, and where."""
    docs = table(spark, tables_dir, "documents")
    new = docs.select("doc_id", pseudonyms.with_pseudonyms("text", pseudonym_key()).alias("new"))
    return new.select("doc_id", "new.text", F.size("new.spans").alias("n_replaced"), "new.spans")


def rate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected quality of each document and whether to keep it, from a model of the rated ones."""
    model = quality.fit_quality(rated_documents(spark, tables_dir, "quality"))
    return quality.with_quality(table(spark, tables_dir, "documents"), model).select("doc_id", "expected_grade", "p_good", "kept")


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and list the records as read back from the archives."""
    files = archives.write_archives(table(spark, tables_dir, "pages"), Scratch(spark))
    found = archives.read_archives(files)
    # The digest of a stored payload is taken anew; a revisit has that of the response it names.
    digest = F.coalesce(F.sha2("payload", 256), "digest")
    return found.select("page_id", "payload_bytes", digest.alias("payload_digest"), "record_type", "refers_to")


def grade_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of each document and whether to keep it, from a model of the rated ones."""
    model = toxicity.fit_severity(rated_documents(spark, tables_dir, "toxic"))
    return toxicity.with_severity(table(spark, tables_dir, "documents"), model).select("doc_id", "severity", "p_toxic", "kept")


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.93 or more."""
    return vectors.near_duplicate_vectors(table(spark, tables_dir, "embeddings"))


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of each document and of a copy whose second half is the start of the next document.

    ``near_edited`` and ``near_next`` say how alike the document's fingerprint
    is to that of the edited copy and to that of the next document.
    """
    docs = table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("sketch", order_sketch.fingerprint("text"))
    docs = order_sketch.with_next(docs, "doc_id", ["text", "sketch"]).withColumn("n_chars", F.length("text"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars") - half), F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half))
    docs = docs.select("doc_id", F.col("n_chars").cast("long"), "sketch", "next_sketch", edited.alias("edited"))
    docs = docs.select("doc_id", "n_chars", "sketch", "next_sketch", F.sha2("edited", 256).alias("edited_sha256"),
                       order_sketch.fingerprint("edited").alias("edited_sketch"))
    return docs.select("doc_id", "n_chars", "edited_sha256", order_sketch.as_text("sketch").alias("fingerprint"),
                       order_sketch.as_text("edited_sketch").alias("edited_fingerprint"),
                       order_sketch.likeness("sketch", "edited_sketch").alias("near_edited"),
                       order_sketch.likeness("sketch", "next_sketch").alias("near_next"))


def write_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token shards and list them as read back from the files."""
    shards = token_files.write_shards(table(spark, tables_dir, "documents"), token_files.default_tokenizer(), 2, Scratch(spark))
    found = token_files.read_shards(shards)
    return found.select(F.col("id").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.crc32("ids").alias("ids_crc32"))


def align_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer match in each document, and how common their links are."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = alignment.align(table(spark, tables_dir, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model", digest=True)
    return aligned.documents.withColumnRenamed("groups", "groups_sha256")


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold ten words in a row of a benchmark item, or a whole shorter item."""
    found = contamination.find_passages(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "longest", "spans")


def draw_benchmark_like(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A twentieth of the documents, drawn for wording like that of the benchmark items."""
    return importance.resample(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
