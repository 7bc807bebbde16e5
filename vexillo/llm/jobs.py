"""One job per corpus operator: ``(spark, tables)`` reads ``<tables>/<name>.parquet`` and returns its full result."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vexillo.llm import (
    hard_negatives, html_extraction, line_dedup, mixing, packing, quality, repetitions, simhash, substring_dedup, successors, token_counts,
    url_reputation, warc,
)
from vexillo.llm.words import words_of
from vexillo.session import checkpoint_dir
from vexillo.sources.tables import read_table

URL_RULES = [
    url_reputation.Rule("allow", "org"),
    url_reputation.Rule("block", "example.org", "/es/"),
    url_reputation.Rule("block", "example.org", "/en/1"),
    url_reputation.Rule("allow", "com", "/fr/"),
    url_reputation.Rule("block", "com", "/de/"),
]
#: Tokens that a training sequence holds.
TOKEN_LIMIT = 2048
#: Every row whose id is a multiple of this is an anchor for which negatives are mined.
ANCHOR_STEP = 50


def document_tokens(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it overruns a training sequence.

    ``tokenizers`` is the folder of tokenizer files, by default the one that
    the environment variable TOKENIZER_DIR names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = token_counts.with_token_counts(read_table(spark, tables, "documents"), os.path.join(folder, "word_bpe_49k.json"))
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes")
    return docs.select("doc_id", n_bytes, "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def trusted_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Ids of the documents labelled good and free of toxic language."""
    return read_table(spark, tables, "labels").where("quality = 1 AND toxic = 0").select("doc_id")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Word measures, likeness to trusted text and the verdict for every document."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    judged = quality.judge_quality(docs, trusted_documents(spark, tables))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "target_score"
    )


def page_url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Host, path, deciding rule and verdict for the URL of every page."""
    pages = read_table(spark, tables, "pages").select("page_id", "url")
    return url_reputation.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document go into a mix that meets each source's target."""
    mixed = mixing.copies_for_targets(read_table(spark, tables, "documents"))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "source", "copies")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint of every document, and the group of near copies it belongs to."""
    found = simhash.near_duplicates(read_table(spark, tables, "documents"), shingle=3, max_distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where every document, or piece of a long one, lies in the training sequences. Lengths are in words."""
    return packing.pack(read_table(spark, tables, "documents"), F.size(words_of(F.col("text"))))


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Winnowing fingerprints of every document and of an edited copy, with their likeness."""
    return successors.fingerprints_with_successors(read_table(spark, tables, "documents"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archives every page in the checkpoint folder and lists the captures read back, by URL key and time."""
    folder = f"{checkpoint_dir(spark)}/archives-{uuid.uuid4()}"
    warc.write_archives(read_table(spark, tables, "pages"), folder)
    first = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    index = warc.read_index(spark, folder)
    return index.select(*first, *(c for c in index.columns if c not in first))


def page_texts(spark: SparkSession, tables: str, labelled: DataFrame) -> DataFrame:
    """The main text of every page, by a model trained on ``labelled`` pages (html, text)."""
    pages = read_table(spark, tables, "pages").select("page_id", "url", "html")
    texts = html_extraction.with_main_text(pages, html_extraction.train(labelled))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Every document, without the passages that an earlier one already holds."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return substring_dedup.remove_repeats(docs)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Per document its number of periodic runs, the longest of them, and digests of all runs and of the text without repetitions."""
    found = repetitions.with_periodic_runs(docs.select("doc_id", "text"))
    # The first of the longest: the greatest length, then the smallest start and period.
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = found.select("doc_id", "runs", "collapsed", longest.alias("longest"), F.array_join(lines, "").alias("listed"))
    length = -F.col("longest.shorter")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        length.alias("length"),
        "longest.period",
        F.floor(1000 * length / F.col("longest.period")).alias("exponent_milli"),
        F.sha2("listed", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def documents_without_common_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Lines of every document, how many of them ten or more documents share, and a digest of the text without those."""
    cleaned = line_dedup.remove_common_lines(read_table(spark, tables, "documents").select("doc_id", "text"), least_documents=10)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def mined_negatives(rows: DataFrame) -> DataFrame:
    """Hard negatives for every fiftieth row of a table of labelled embeddings."""
    return hard_negatives.hard_negatives(rows, F.col("vec_id") % ANCHOR_STEP == 0)
