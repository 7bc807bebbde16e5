"""From raw documents to packed training sequences.

Each stage works on everything that the one before it kept. Stages are written
as Parquet and read back, so none repeats another's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vexillo.llm import jobs, mixing, packing, quality, simhash, substring_dedup
from vexillo.llm.storage import stored
from vexillo.llm.words import words_of
from vexillo.operators.lookup import broadcast_if_small
from vexillo.sources.tables import read_table

#: Ids sent to every executor to select documents; a longer list is joined by shuffling.
MAX_BROADCAST_IDS = 1_000_000


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the word rules or read unlike trusted text."""
    whole = docs.select("doc_id", "text", F.struct("*").alias("_document"))
    return quality.judge_quality(whole, jobs.trusted_documents(spark, sf_dir)).where("kept").select("_document.*")


def near_deduplication(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of every group of near copies: the one with the smallest id.

    Rows that repeat the id of a kept document are reduced to one. Rows without
    an id cannot be told apart by it and stay.
    """
    found = stored(simhash.near_duplicates(docs, shingle=3, max_distance=3).where("doc_id IS NOT NULL"))
    copies = found.where("doc_id <> component_id").select("doc_id").distinct()
    repeated = found.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1").select("doc_id")
    repeated = broadcast_if_small(stored(repeated), MAX_BROADCAST_IDS)
    originals = docs.join(broadcast_if_small(stored(copies), MAX_BROADCAST_IDS), "doc_id", "left_anti")
    once = originals.join(repeated, "doc_id", "left_anti")
    return once.unionByName(originals.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(*docs.columns)


def passage_deduplication(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes passages that an earlier document holds, and documents of which nothing is left."""
    cleaned = substring_dedup.remove_repeats(docs)
    left = cleaned.where((F.col("removed_words") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out and repeats documents so that every source meets its share of all words."""
    return mixing.mix_sources(docs)


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places every document in training sequences; lengths are in words."""
    return packing.pack(docs, F.size(words_of(F.col("text"))))


STAGES = [
    ("quality rules", quality_rules),
    ("near deduplication", near_deduplication),
    ("passage deduplication", passage_deduplication),
    ("source mixing", source_mixing),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
