"""From raw documents to token ids for training, stage by stage.

Each stage takes the documents that the one before it kept.  Its result is stored and
read again, so a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import exact_copies, jobs, mixing, simhash
from vitrine.session import materialize
from vitrine.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    judged = jobs.judged_documents(docs, read_table(spark, tables_dir, "labels"))
    return judged.filter(F.col("score") >= jobs.GOOD_ENOUGH).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_copies.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put the documents in an order that evens out their sources."""
    return mixing.in_mixed_order(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Turn texts into token ids; ``decodes`` tells whether these give the text back.

    Stored rows have no order, so each gets its place in the mix, ``mix_order``, which follows from
    the documents' ids and sources.
    """
    docs = materialize(mixing.mix_sources(docs), "mixed")
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return jobs.encoded_documents(docs, store=True).select(
        "doc_id", "lang", "source", "mix_order", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids",
        (F.col("decoded") == text).alias("decodes"))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take all documents through all stages."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
