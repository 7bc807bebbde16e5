"""Removing passages that repeat across documents: common runs of words, and paragraphs alike by MinHash banding."""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vexillo.llm.components import connected_components
from vexillo.llm.passages import (
    LENGTH, SHINGLE, STRETCH, WINDOW, in_steps, runs_and_paragraphs, shingle_hashes, stretch_hashes, without_words, word_codes
)
from vexillo.llm.storage import stored
from vexillo.operators.lookup import broadcast_if_small

#: Marked runs, those with the words around them, and bands that are sent to every executor; longer lists are joined by shuffling.
MAX_BROADCAST_MARKS, MAX_BROADCAST_SURROUNDINGS, MAX_BROADCAST_BANDS = 1_000_000, 300_000, 1_000_000
#: Words that may differ between two repeats from one document if both together are still alike, and how far their places may differ.
LARGEST_GAP = 10
#: Room for rounding where likenesses are added up.
_ROUNDING = 1e-9


def tune_bands(similarity: float, recall: float = 0.97, rows: int = 3) -> int:
    """The fewest bands of ``rows`` MinHashes that bring paragraphs of this similarity together with chance ``recall``."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - similarity**rows)))


def find_passages(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """Every run and paragraph of ``docs`` (row, doc, text): the place of its first word, its words and its hash.

    Runs have a hash of their surroundings (``around``) and of all words up to
    the next run's end (``link``), paragraphs have ``bands``; the others are null.
    """

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for start, stop in in_steps(texts):
                runs, whole = runs_and_paragraphs(texts[start:stop])
                for found in (runs, whole):
                    own = batch.iloc[start + found.text]
                    yield pd.DataFrame(
                        {
                            "row": own["row"].to_numpy(),
                            "doc": own["doc"].to_numpy(),
                            "at": found.at,
                            "size": found.size,
                            "hash": found.hashes().view(np.int64),
                            "around": pd.array(found.surroundings().view(np.int64), "Int64") if found is runs else pd.array([None] * len(own), "Int64"),
                            "link": pd.array(found.links().view(np.int64), "Int64") if found is runs else pd.array([None] * len(own), "Int64"),
                            "bands": [None] * len(own) if found is runs else list(found.bands(bands, rows).view(np.int64)),
                        }
                    )

    return docs.mapInPandas(find, "row long, doc long, at int, size int, hash long, around long, link long, bands array<long>")


def _with_documents(docs: DataFrame, marks: DataFrame, how: str = "inner", most: int = MAX_BROADCAST_MARKS) -> DataFrame:
    """Joins ``marks`` (row, ...) of single passages to the texts, as an array ``marks`` per document."""
    columns = [c for c in marks.columns if c != "row"]
    each = stored(marks.groupBy("row").agg(F.sort_array(F.collect_list(F.struct(*columns))).alias("marks")))
    small = (each.agg(F.sum(F.size("marks"))).first()[0] or 0) <= most
    return docs.join(F.broadcast(each) if small else each, "row", how)


def _shingles(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The shingles of the ``wanted`` paragraphs (row, at, size, hash), read again from the texts."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, marks in zip(batch["text"], batch["marks"], strict=True):
                found = shingle_hashes(np.array(word_codes(text), dtype=np.uint64))
                for mark in marks:
                    own = found[mark["at"] : mark["at"] + mark["size"] - SHINGLE + 1]
                    out.append((mark["hash"], np.unique(own).view(np.int64)))
            yield pd.DataFrame(out, columns=["hash", "shingles"])

    return _with_documents(docs, wanted).select("text", "marks").mapInPandas(read, "hash long, shingles array<long>")


def _first_holders(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Where the repeats of each run (hash, around) are kept: one row per place ``kept`` (doc, row, at, link).

    That is the first document with the run, and for every stretch of words
    around it the first one with that whole stretch, so an earlier document
    that holds only a part of a passage does not hide the one that holds all.
    Equal surroundings count once, however many documents share them.
    """
    place = F.struct("doc", "row", "at", "link")
    around = stored(runs.groupBy("hash", "around").agg(F.min(place).alias("first"), F.max(place).alias("last")))
    classes = around.groupBy("hash").agg(F.min("first").alias("kept"), F.max("last").alias("_last"), F.count("*").alias("kinds"))
    classes = classes.where("kept.row <> _last.row").select("hash", "kept", "kinds")
    repeated = stored(around.join(classes, "hash"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, doc, text, marks in zip(batch["row"], batch["doc"], batch["text"], batch["marks"], strict=True):
                hashes, taken = stretch_hashes(np.array(word_codes(text), dtype=np.uint64))
                at = np.array([m["at"] for m in marks])
                first, last = np.searchsorted(taken, at), np.searchsorted(taken, at, "right")
                of = np.repeat(np.arange(len(at)), last - first)
                own = np.arange(len(of)) - np.repeat(np.cumsum(last - first) - (last - first), last - first) + first[of]
                ids = np.array([(m["hash"], m["around"], m["link"]) for m in marks], dtype=np.int64)[of]
                names = {"hash": ids[:, 0], "around": ids[:, 1], "link": ids[:, 2]}
                yield pd.DataFrame({"stretch": hashes[own].view(np.int64), "doc": doc, "row": row, "at": at[of], **names})

    several = repeated.where("kinds > 1").select("first.row", "first.at", "hash", "around", "first.link")
    read_again = _with_documents(docs, several).select("row", "doc", "text", "marks")
    stretches = stored(read_again.mapInPandas(read, "stretch long, doc long, row long, at int, hash long, around long, link long"))
    holders = stretches.groupBy("stretch").agg(F.min(place).alias("kept"), F.max(place).alias("_last"))
    holders = holders.where("kept.row <> _last.row").select("stretch", "kept")
    parts = [
        repeated.select("hash", "around", "kept"),
        repeated.where("first.row <> last.row").select("hash", "around", F.col("first").alias("kept")),
        stretches.join(holders, "stretch").select("hash", "around", "kept"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).distinct()


def _ends_of_runs(marks: DataFrame) -> DataFrame:
    """The first and last mark of every series that follows one passage of what is kept; ``follows`` tells all but the first.

    A run leads to the next one if all words up to that one's end are equal in both texts, so a series repeats as a whole.
    """
    order = Window.partitionBy("row", "kept_row").orderBy(F.col("at") - F.col("kept_at"), "at")

    def beside(side, first) -> Column:
        same = side("at") - side("kept_at") == F.col("at") - F.col("kept_at")
        near = F.abs(side("at") - F.col("at")) <= WINDOW
        return F.coalesce(same & near & (first("link") == first("kept_link")), F.lit(False))

    def earlier(column: str) -> Column:
        return F.lag(column).over(order)

    def later(column: str) -> Column:
        return F.lead(column).over(order)

    placed = marks.select("*", beside(earlier, earlier).alias("follows"), beside(later, F.col).alias("_leads"))
    return placed.where("NOT follows OR NOT _leads").drop("_leads", "link", "kept_link")


def _surroundings(codes: np.ndarray, at: int) -> tuple[bytes, bytes]:
    """Four bytes for each of the ``WINDOW`` words before and after a run, nearest first."""
    return codes[max(at - WINDOW, 0) : at][::-1].tobytes(), codes[at + LENGTH : at + LENGTH + WINDOW].tobytes()


def _with_surroundings(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """Adds to each mark the words around the run that is kept, ``before`` and ``after`` it."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row, text, kept in zip(batch["row"], batch["text"], batch["marks"], strict=True):
                codes = np.array(word_codes(text), dtype=np.uint32)
                out += [(row, k["at"], *_surroundings(codes, k["at"])) for k in kept]
            yield pd.DataFrame(out, columns=["kept_row", "kept_at", "before", "after"])

    kept = marks.select(F.col("kept_row").alias("row"), F.col("kept_at").alias("at")).distinct()
    around = _with_documents(docs, kept).select("row", "text", "marks")
    around = around.mapInPandas(read, "kept_row long, kept_at int, before binary, after binary")
    return marks.join(around.dropDuplicates(["kept_row", "kept_at"]), ["kept_row", "kept_at"])


class _Group(NamedTuple):
    """Paragraphs in one band that are like the ``first`` of them; of the others only what sets them apart is held.

    Each of the ``others`` has its hash, its likeness to the first, and the shingles that it has more and less.
    """

    first: int
    shingles: frozenset
    others: list[tuple[int, float, array, array]]


def links_to_groups(own: int, shingles: frozenset, groups: list[_Group], similarity: float) -> list[int]:
    """One paragraph of each of the ``groups`` that has any of this similarity; ``own`` joins the first such group or begins one.

    Distances (1 - Jaccard) obey the triangle inequality, so only those about
    as far from the first paragraph as the new one can be like the new one.
    """
    found, joined = [], False
    for group in groups:
        common = len(shingles & group.shingles)
        likeness = common / (len(shingles) + len(group.shingles) - common)
        if likeness >= similarity:
            found.append(group.first)
            if not joined:
                group.others.append((own, likeness, array("q", shingles - group.shingles), array("q", group.shingles - shingles)))
                joined = True
        elif likeness >= 2 * similarity - 1 - _ROUNDING:
            for other, to_first, more, less in group.others:
                if to_first <= likeness + 1 - similarity + _ROUNDING:
                    both = common + len(shingles.intersection(more)) - len(shingles.intersection(less))
                    if both / (len(shingles) + len(group.shingles) + len(more) - len(less) - both) >= similarity:
                        found.append(other)
                        break
    if not joined:
        groups.append(_Group(own, shingles, []))
    return found


def similar_paragraphs(docs: DataFrame, found: DataFrame, places: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) between hashes of different paragraphs whose shingle sets have this Jaccard similarity.

    Paragraphs that share a band are read in a stream. Each is linked to one
    paragraph of every earlier group that holds one like it, and begins a new
    group if there is none. That connects all that is alike without listing
    the pairs of a large group.
    """
    # A band's number is part of its value. Copies of a paragraph do no harm here and are dropped once few rows are left.
    keyed = found.select("hash", F.explode("bands").alias("value"))
    shared = keyed.groupBy("value").agg(F.min("hash").alias("least"), F.max("hash").alias("most"))
    shared = broadcast_if_small(stored(shared.where("least <> most").select("value")), MAX_BROADCAST_BANDS)
    members = stored(keyed.join(shared, "value").distinct())
    wanted = places.join(members.select("hash").distinct(), "hash").select("row", "at", "size", "hash")
    sets = stored(_shingles(docs, wanted))
    # Each band has an order of its own, so that others stand for a group there.
    together = members.join(sets, "hash").repartition("value").sortWithinPartitions("value", F.xxhash64("value", "hash"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bucket, groups = None, []
        for batch in batches:
            links = []
            for value, own, shingles in zip(batch["value"], batch["hash"], batch["shingles"], strict=True):
                if value != bucket:
                    bucket, groups = value, []
                links += [(own, other) for other in links_to_groups(own, frozenset(shingles.tolist()), groups, similarity)]
            yield pd.DataFrame(links, columns=["a", "b"])

    return together.select("value", "hash", "shingles").mapInPandas(compare, "a long, b long")


def _similar_to_earlier(docs: DataFrame, found: DataFrame, similarity: float) -> DataFrame:
    """The paragraphs (row, at, size) that are like one of an earlier document."""
    places = found.groupBy("hash").agg(F.min(F.struct("doc", "row", "at", "size")).alias("first"))
    places = stored(places.select("hash", "first.*"))
    groups = connected_components(similar_paragraphs(docs, found, places, similarity), "a", "b")
    groups = places.join(groups, F.col("hash") == F.col("node")).select("hash", "component", "doc", "row")
    kept = groups.groupBy("component").agg(F.min(F.struct("doc", "row")).alias("kept"))
    kept = broadcast_if_small(stored(groups.join(kept, "component").select("hash", "kept")), MAX_BROADCAST_MARKS)
    return found.join(kept, "hash").where("row <> kept.row").select("row", "at", "size").distinct()


def remove_repeats(
    docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = 0.8, shortest: int = STRETCH
) -> DataFrame:
    """``docs`` with each passage that repeats across documents left only in the first, and ``removed_words`` (long).

    Passages of ``shortest`` words or more are removed from their first to
    their last common word, wherever in the texts they stand. The first
    document that holds the whole of a passage keeps it, even if earlier ones
    hold a part; documents are ordered by ``key`` (long). Whole lines of at
    least 50 words also go if they share ``similarity`` of their five-word
    shingles, directly or through others, with a line of an earlier document.
    Repeats within one document stay. Texts without repeats are returned unchanged, and null texts stay
    null. Rows equal in key and text count as one document; a null key comes first.
    """
    bands = tune_bands(similarity)
    row = F.xxhash64(F.col(key), F.col(text))
    rows = docs.select(row.alias("row"), F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63))).alias("doc"), F.col(text).alias("text"))
    found = stored(find_passages(rows, bands, rows=3))
    runs, whole = found.where("around IS NOT NULL"), found.where("around IS NULL")
    kept = broadcast_if_small(stored(_first_holders(rows, runs)), MAX_BROADCAST_MARKS)
    marks = (
        runs.select("row", "at", "hash", "around", "link").join(kept, ["hash", "around"]).where("row <> kept.row")
        .select("row", "at", "link", F.col("kept.row").alias("kept_row"), F.col("kept.at").alias("kept_at"), F.col("kept.link").alias("kept_link"))
        .distinct()
    )
    marks = _with_surroundings(rows, stored(_ends_of_runs(marks)))
    marks = marks.select("row", "at", F.lit(LENGTH).alias("size"), "kept_row", "kept_at", "follows", "before", "after")
    marks = marks.unionByName(_similar_to_earlier(rows, whole, similarity), allowMissingColumns=True)

    others = F.struct(F.lit(0).alias("_"), *(F.col(f"`{c}`") for c in docs.columns if c != text)).alias("others")
    marked = _with_documents(docs.select(row.alias("row"), F.col(text).alias("text"), others), marks, "left", MAX_BROADCAST_SURROUNDINGS)

    @F.pandas_udf("text string, removed long")
    def cut(texts: pd.Series, marks: pd.Series) -> pd.DataFrame:
        ranges = [[] if t is None else _ranges(t, m, shortest, similarity) for t, m in zip(texts, marks, strict=True)]
        left = [None if t is None else without_words(t, r) for t, r in zip(texts, ranges, strict=True)]
        return pd.DataFrame({"text": left, "removed": [sum(last - first for first, last in r) for r in ranges]})

    # Only texts with repeats travel to Python.
    changed = marked.withColumn("cut", cut(F.when(F.col("marks").isNotNull(), F.col("text")), "marks"))
    result = {c: F.col(f"others.`{c}`") for c in docs.columns if c not in (text, "removed_words")}
    result[text] = F.when(F.col("marks").isNotNull(), F.col("cut.text")).otherwise(F.col("text"))
    kept_columns = (result[c].alias(c) for c in docs.columns if c in result)
    return changed.select(*kept_columns, F.coalesce("cut.removed", F.lit(0)).alias("removed_words"))


def _common(a: bytes, b: bytes) -> int:
    """How many four-byte codes agree before the first that differs."""
    if a == b:
        return len(a) // 4
    n = min(len(a), len(b))
    return next((i for i in range(n) if a[i] != b[i]), n) // 4


class _Stretch(NamedTuple):
    """Words from ``first`` up to ``last`` that repeat those from ``kept_first`` up to ``kept_last`` of what is kept.

    ``alike`` counts the shingles that both sides have, where single words between them differ.
    """

    first: int
    last: int
    kept_first: int
    kept_last: int
    alike: int

    def joined(self, later: _Stretch, similarity: float) -> _Stretch | None:
        """Both stretches with what lies between them, if their shingles have this Jaccard similarity."""
        if later.first - self.last > LARGEST_GAP or abs(later.kept_first - self.kept_last) > LARGEST_GAP:
            return None
        last, kept_last = max(self.last, later.last), max(self.kept_last, later.kept_last)
        own, kept = last - self.first - SHINGLE + 1, kept_last - self.kept_first - SHINGLE + 1
        alike = min(self.alike + later.alike, own, kept)
        return _Stretch(self.first, last, self.kept_first, kept_last, alike) if alike >= similarity * (own + kept - alike) else None


def _ranges(text: str, marks: list[dict], shortest: int, similarity: float) -> list[tuple[int, int]]:
    """Ranges of words that repeat what is kept elsewhere: marked paragraphs, and marked runs with all that agrees around them."""
    codes = np.array(word_codes(text), dtype=np.uint32)
    ranges: list[tuple[int, int]] = []
    series: dict[int, list[list[int]]] = {}
    latest: dict[tuple[int, int], list[int]] = {}
    for mark in marks:
        at, kept = mark["at"], mark["kept_row"]
        if kept is None:
            ranges.append((at, at + mark["size"]))
            continue
        before, after = _surroundings(codes, at)
        first, last = at - _common(before, mark["before"]), at + LENGTH + _common(after, mark["after"])
        shift = at - mark["kept_at"]
        if mark["follows"]:
            latest[kept, shift][1] = last
        else:
            latest[kept, shift] = [first, last, shift]
            series.setdefault(kept, []).append(latest[kept, shift])
    for found in series.values():
        whole = None
        for first, last, shift in sorted(found):
            own = _Stretch(first, last, first - shift, last - shift, last - first - SHINGLE + 1)
            both = whole and whole.joined(own, similarity)
            if whole and not both:
                ranges.append(whole[:2])
            whole = both or own
        ranges.append(whole[:2])
    joined: list[tuple[int, int]] = []
    for first, last in sorted((first, last) for first, last in ranges if last - first >= shortest):
        if joined and first <= joined[-1][1]:
            joined[-1] = joined[-1][0], max(last, joined[-1][1])
        else:
            joined.append((first, last))
    return joined
