"""Document quality: word measures, and a hashed n-gram likelihood ratio against trusted text.

Everything runs as built-in expressions. The ratio needs one pass over the
corpus that ends in a small fixed-size table of weights; judging is then a
second pass without any shuffle, whatever the lengths or copies in the corpus.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vexillo.llm.words import let, words_of

BUCKETS = 1 << 14
#: Mean log ratio per n-gram below which a document reads unlike the trusted text.
THRESHOLD = -0.5
#: Most trusted documents that the target distribution is fitted on.
MAX_TRUSTED = 200_000


def repeated_words(words: Column, window: int = 3) -> Column:
    """How many words lie in a ``window``-word run that the text holds at least twice, first occurrence included."""

    def hashes(w: Column) -> Column:
        return F.slice(
            F.transform(w, lambda x, i: F.xxhash64(x, *(F.get(w, i + k) for k in range(1, window)))),
            F.lit(1),
            F.greatest(F.size(w) - window + 1, F.lit(0)),
        )

    def covered(sorted_runs: Column) -> Column:
        repeats = F.filter(
            sorted_runs,
            lambda r, i: (r["run"] == F.get(sorted_runs, i - 1)["run"]) | (r["run"] == F.get(sorted_runs, i + 1)["run"]),
        )
        # Overlapping runs share words, so each run adds only what lies past the end of the one before.
        return F.aggregate(
            F.array_sort(F.transform(repeats, lambda r: r["at"])),
            F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda s, at: F.struct(
                (s["n"] + at + window - F.greatest(at, s["end"])).alias("n"), (at + window).alias("end")
            ),
            lambda s: s["n"],
        )

    def count(found: Column) -> Column:
        # Most texts repeat no run at all, which a set of hashes shows without sorting.
        placed = F.transform(found, lambda run, i: F.struct(run.alias("run"), i.alias("at")))
        return F.when(F.size(F.array_distinct(found)) < F.size(found), let(F.sort_array(placed), covered))

    return F.coalesce(let(let(words, hashes), count), F.lit(0)).cast("long")


def with_word_measures(df: DataFrame, text: str = "text") -> DataFrame:
    """Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words (long) and base_failed (boolean).

    ``base_failed`` marks texts of fewer than 50 words or with over half of
    their words in repeated three-word runs. A null text counts as empty.
    Columns of these names that ``df`` already has are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = df.withColumns({"_words": words_of(whole), "_lines": lines})
    measured = measured.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": (F.length(whole) - F.length(F.regexp_replace(whole, r"[#*$%&|<>]+", ""))).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": repeated_words(F.col("_words")),
        }
    ).drop("_words", "_lines")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.withColumn("base_failed", failed)


def ngram_buckets(text: Column, buckets: int = BUCKETS) -> Column:
    """A hash bucket for every gap between words: the last two characters before it and the first two after it.

    These character n-grams show a text's spelling, punctuation and casing, are
    common enough to be counted reliably, and cover the text from end to end.
    """

    def hashed(words: Column) -> Column:
        def bucket(word: Column, i: Column) -> Column:
            gap = F.xxhash64(F.substring(word, -2, 2), F.substring(F.get(words, i + 1), 1, 2))
            return F.pmod(gap, F.lit(buckets)).cast("int")

        return F.transform(words, bucket)

    return let(words_of(text), hashed)


def target_weights(
    docs: DataFrame, trusted: DataFrame, text: str = "text", key: str = "doc_id", max_trusted: int = MAX_TRUSTED
) -> list[float]:
    """Log ratio of trusted to raw frequency for every n-gram bucket.

    The raw distribution counts every n-gram of ``docs``. The target
    distribution counts those of the documents whose ``key`` is in
    ``trusted``; beyond ``max_trusted`` keys, those of smallest hash are
    taken, which bounds what is broadcast. Both are smoothed by one count per
    bucket. Without trusted documents every weight is 0.
    """
    keys = trusted.select(F.col(key).alias("_trusted")).where(F.col(key).isNotNull()).distinct()
    keys = F.broadcast(keys.orderBy(F.xxhash64("_trusted"), "_trusted").limit(max_trusted))
    counts = (
        docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
        .join(keys, F.col("_key") == F.col("_trusted"), "left")
        .select(F.col("_trusted").isNotNull().alias("trusted"), F.explode(ngram_buckets(F.col("_text"))).alias("bucket"))
        .groupBy("bucket", "trusted")
        .count()
        .collect()
    )
    raw, target = [1] * BUCKETS, [1] * BUCKETS
    for row in counts:
        raw[row["bucket"]] += row["count"]
        target[row["bucket"]] += row["count"] if row["trusted"] else 0
    if sum(target) == BUCKETS:
        return [0.0] * BUCKETS
    shift = math.log(sum(raw) / sum(target))
    return [math.log(t / r) + shift for t, r in zip(target, raw, strict=True)]


def with_target_score(df: DataFrame, weights: list[float], text: str = "text", out: str = "target_score") -> DataFrame:
    """Adds the mean weight over a text's n-grams (0 for a text without any): its log-likelihood ratio per n-gram."""
    table = F.split(F.lit(",".join(f"{w:.6g}" for w in weights)), ",").cast("array<double>")

    def mean(buckets: Column) -> Column:
        total = F.aggregate(buckets, F.lit(0.0), lambda s, b: s + F.get(table, b))
        return F.when(F.size(buckets) > 0, total / F.size(buckets)).otherwise(F.lit(0.0))

    return df.withColumn(out, let(ngram_buckets(F.col(text), len(weights)), mean))


def judge_quality(
    docs: DataFrame, trusted: DataFrame, text: str = "text", key: str = "doc_id", threshold: float = THRESHOLD
) -> DataFrame:
    """Adds the word measures, ``target_score`` and ``kept`` to every row of ``docs``.

    A document is kept if it passes the word rules and its mean log ratio is
    at least ``threshold``. Null and empty texts fail the word rules; rows with
    a null or repeated key are judged like any other, each by its own text.
    """
    scored = with_target_score(with_word_measures(docs, text), target_weights(docs, trusted, text, key), text)
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("target_score") >= threshold))
