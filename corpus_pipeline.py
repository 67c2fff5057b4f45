"""From raw documents to token ids, ready for training.

Toxic documents go first, then all but one of each group of near duplicates.
Personal data in the rest is replaced, the sources are mixed to their weights,
and the texts are encoded.  Every stage's result is written before the next one
reads it, so a failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfit.llm import byte_pairs, jobs, minhash, mixing, pseudonyms, toxicity
from landfit.llm.shared import Scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that the severity model, fitted on the rated documents, doesn't reject.

    Documents without words stay, as do all of them where nothing has been rated.
    """
    model = toxicity.fit_severity(jobs.rated_documents(spark, tables_dir, "toxic"))
    graded = toxicity.with_severity(docs.select(F.struct("*").alias("doc"), "text"), model)
    return graded.where("kept").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the smallest id of each group of documents that share four fifths of their runs of five words.

    Documents without words are alike to none and stay.
    """
    groups = minhash.near_duplicates(docs)
    return docs.join(groups.where("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms, which leave the length in characters as it was.  Null texts stay null."""
    return docs.withColumn("text", pseudonyms.with_pseudonyms("text", jobs.pseudonym_key())["text"])


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Use every document once, and those of small sources up to twice, in the order of the mixture.

    Documents without a source are a source of their own.
    """
    mixed = mixing.mix(docs.select(F.struct("*").alias("doc"), "doc_id", "source", "text"), repeats=2.0)
    return mixed.repartitionByRange("position").sortWithinPartitions("position").select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each text, in the order of the mixture; null texts have none."""
    ids = docs.select("doc_id", "source", byte_pairs.token_ids("text", byte_pairs.default_ranks()).alias("token_ids"))
    return ids.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", replace_personal_data),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    scratch = Scratch(spark)
    docs = jobs.table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, tables_dir))
    return docs
