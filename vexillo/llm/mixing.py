"""Mixing sources to target weights, by pivotal rounding of fractional copies.

A source whose target is 2.4 times its size needs 2 copies of every document
and a third one of some. Which ones is settled in pairs: chance moves words
from one document's expected extra copy to the other's until one of the two
is certain, which leaves the expected total unchanged. Bounded blocks of
documents are settled independently; what each leaves open is settled in the
next, much smaller level, down to one document per source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vexillo.llm.words import let, words_of
from vexillo.session import checkpoint_dir

#: Documents settled together in one block, on average.
BLOCK = 256
#: Sources that are sent to every executor; a longer list is joined by shuffling.
MAX_BROADCAST_SOURCES = 100_000


def source_targets(sizes: DataFrame, weights: int = 3, most: float = 3.0) -> DataFrame:
    """One row per source: source_size, documents and target, from rows of (source, size).

    Sources in code point order, null last, weigh 1, 2, ... ``weights``,
    repeating, and share the total size. A target stops at ``most`` times its
    source's size, and the excess goes to the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    # These windows run over one row per source, not over documents.
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    sources = sources.withColumn("weight", (position - 1) % weights + 1).withColumn("_stop", most * F.col("source_size"))
    # In the order in which sources reach their stop as the common level per
    # weight rises, each yields the level that would serve it and all later
    # ones; the true level is the largest of these.
    order = Window.orderBy(F.col("_stop") / F.col("weight"), "weight", F.col("source").asc_nulls_last())
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    later = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    level = (total - F.coalesce(F.sum("_stop").over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    sources = sources.withColumn("_level", level).withColumn("_level", F.max("_level").over(Window.partitionBy()))
    target = F.least(F.col("_stop"), F.col("_level") * F.col("weight"))
    return sources.select("source", "source_size", "documents", target.alias("target"))


def _chance(*columns: Column | str) -> Column:
    """A number from 0 up to 1 that depends only on the columns' values."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _settle(a: Column, b: Column, seed: int) -> Column:
    """Moves words between the extra copies of two documents until one is certain: (settled, open)."""

    def moved(m: Column) -> Column:
        to_a = _chance(a["id"], b["id"], F.lit(seed)) * (m["to_a"] + m["to_b"]) < m["to_b"]
        new_a = (
            F.when(to_a & (m["to_a"] >= (1 - a["p"]) * a["size"]), F.lit(1.0))
            .when(to_a, a["p"] + m["to_a"] / a["size"])
            .when(m["to_b"] >= a["p"] * a["size"], F.lit(0.0))
            .otherwise(a["p"] - m["to_b"] / a["size"])
        )
        new_b = (
            F.when(to_a & (m["to_a"] >= b["p"] * b["size"]), F.lit(0.0))
            .when(to_a, b["p"] - m["to_a"] / b["size"])
            .when(m["to_b"] >= (1 - b["p"]) * b["size"], F.lit(1.0))
            .otherwise(b["p"] + m["to_b"] / b["size"])
        )
        return F.struct(_with_chance(a, new_a).alias("a"), _with_chance(b, new_b).alias("b"))

    def split(pair: Column) -> Column:
        a_is_certain = pair["a"]["p"].isin(0.0, 1.0)
        return F.struct(
            F.when(a_is_certain, pair["a"]).otherwise(pair["b"]).alias("settled"),
            F.when(a_is_certain, pair["b"]).otherwise(pair["a"]).alias("open"),
        )

    room = F.struct(
        F.least((1 - a["p"]) * a["size"], b["p"] * b["size"]).alias("to_a"),
        F.least(a["p"] * a["size"], (1 - b["p"]) * b["size"]).alias("to_b"),
    )
    return let(let(room, moved), split)


def _with_chance(item: Column, p: Column) -> Column:
    return F.struct(item["order"].alias("order"), item["id"].alias("id"), item["size"].alias("size"), p.alias("p"))


def _settle_blocks(items: DataFrame, seed: int) -> DataFrame:
    """One row per (source, block): the settled documents and the one left open."""

    def fold(block: Column) -> Column:
        def step(state: Column, item: Column) -> Column:
            return let(
                _settle(state["open"], item, seed),
                lambda s: F.struct(
                    F.concat(state["settled"], F.array(s["settled"])).alias("settled"), s["open"].alias("open")
                ),
            )

        start = F.struct(F.slice(block, 1, 0).alias("settled"), F.get(block, F.lit(0)).alias("open"))
        return F.aggregate(F.slice(block, F.lit(2), F.size(block)), start, step)

    # Largest first, so that what a block leaves open is small.
    item = F.struct((-F.col("size")).alias("order"), "id", "size", "p")
    blocks = items.groupBy("source", "block").agg(F.sort_array(F.collect_list(item)).alias("items"))
    return blocks.select("source", "block", let(F.col("items"), fold).alias("state"))


def copies_for_targets(
    docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", seed: int = 7
) -> DataFrame:
    """One row per (source, key): size, source_size, target and copies, so that each source meets its target.

    The size of a document is its words. A source's copies times sizes differ
    from its target by at most its largest document. The result depends on
    the rows and ``seed`` only, not on their partitioning. Rows that share a
    source and key are taken together, and their sizes are added. A document
    without words gets the copies that chance gives it and changes no total.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    sizes = (
        docs.select(F.col(source).alias("source"), F.col(key).alias("id"), F.size(words_of(F.col(text))).cast("long").alias("size"))
        .groupBy("source", "id")
        .agg(F.sum("size").alias("size"))
        .checkpoint()
    )
    targets = source_targets(sizes).checkpoint()
    small = targets.limit(MAX_BROADCAST_SOURCES + 1).count() <= MAX_BROADCAST_SOURCES
    named = targets.withColumnRenamed("source", "_source")
    planned = sizes.join(F.broadcast(named) if small else named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    planned = planned.withColumn("_whole", F.floor(each)).withColumn("p", each - F.col("_whole"))

    blocks = F.ceil(F.col("documents") / BLOCK)
    items = planned.where("size > 0 AND p > 0").select(
        "source", "id", "size", "p", F.pmod(F.xxhash64("id", F.lit(seed + 1)), blocks).alias("block")
    )
    most = targets.agg(F.max("documents")).first()[0] or 0
    left, extra = -(-most // BLOCK), None
    while True:
        level = _settle_blocks(items, seed).checkpoint()
        settled = level.select("source", F.explode("state.settled").alias("item"))
        extra = settled if extra is None else extra.unionByName(settled)
        still_open = level.select("source", F.floor(F.col("block") / BLOCK).alias("block"), "state.open.*")
        if left <= 1:
            break
        items, left = still_open.drop("order"), -(-left // BLOCK)
    last = still_open.withColumn("p", (_chance("id", F.lit(seed + 2)) < F.col("p")).cast("double"))
    extra = extra.select("source", "item.id", "item.p").unionByName(last.select("source", "id", "p"))
    extra = extra.select(F.col("source").alias("_source"), F.col("id").alias("_id"), F.col("p").alias("_extra"))

    by_chance = (_chance("id", F.lit(seed + 3)) < F.col("p")).cast("double")
    copies = F.col("_whole") + F.coalesce(F.col("_extra"), by_chance)
    same = F.col("source").eqNullSafe(F.col("_source")) & F.col("id").eqNullSafe(F.col("_id"))
    return planned.join(extra, same, "left").select(
        F.col("source").alias(source), F.col("id").alias(key), "size", "source_size", "target", copies.cast("int").alias("copies")
    )


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", seed: int = 7) -> DataFrame:
    """``docs`` with every row as often as the mix takes it, from not at all up to three times."""
    copies = copies_for_targets(docs, key, text, source, seed).select(
        F.col(key).alias("_key"), F.col(source).alias("_source"), F.col("copies").alias("_copies")
    )
    same = F.col(key).eqNullSafe(F.col("_key")) & F.col(source).eqNullSafe(F.col("_source"))
    taken = docs.join(copies.where("_copies > 0"), same)
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)
