"""Periodic runs of words: stretches of a text in which one sequence of words repeats again and again.

Inside a run, whatever is chosen by content alone is chosen again one period
later. At every scale the smallest hashed gram of each window is selected; two
successive selections of one gram, a fitting distance apart, seed a run that is
then extended word by word. Periods too short for the smallest scale are found
by comparing each word directly with the one that many words before.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Periods of up to this many words are found by direct comparison, longer ones by the scales 16, 32, 64 and so on.
DIRECT_PERIODS = 8
#: Bytes of text whose words are compared at a time; a longer text is taken by itself.
BYTES_PER_STEP = 1 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(0xFFFFFFFF)
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


class Runs(NamedTuple):
    """Runs by their first word, the word after their last, and their period."""

    start: np.ndarray
    end: np.ndarray
    period: np.ndarray


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values * _FACTOR
    return values ^ (values >> np.uint64(29))


def _direct_runs(codes: np.ndarray, period: int, shortest: int) -> list[np.ndarray]:
    """The maximal stretches of at least ``shortest`` words that equal those ``period`` words later."""
    same = np.zeros(max(len(codes) - period, 0) + 2, dtype=np.int8)
    np.equal(codes[: len(same) - 2], codes[period:], out=same[1:-1].view(bool))
    edges = np.flatnonzero(same[1:] != same[:-1])
    first, last = edges[::2], edges[1::2] + period
    long = last - first >= shortest
    return [first[long], last[long], np.full(int(long.sum()), period)]


def _selected(grams: np.ndarray, window: int) -> np.ndarray:
    """The place of the smallest gram in every window of ``window`` successive ones; of equal grams the last."""
    keys = (grams & ~_LOW) | (_LOW - np.arange(len(grams), dtype=np.uint64))
    span = 1
    while span * 2 <= window:
        keys = np.minimum(keys[:-span], keys[span:])
        span *= 2
    rest = window - span
    keys = np.minimum(keys[:-rest], keys[rest:]) if rest else keys
    return (_LOW - (keys[np.r_[True, keys[1:] != keys[:-1]]] & _LOW)).astype(np.int64)


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading values of ``a`` and ``b`` agree; looks at longer and longer pieces."""
    done, step, most = 0, 64, min(len(a), len(b))
    while done < most:
        end = min(done + step, most)
        differ = np.flatnonzero(a[done:end] != b[done:end])
        if len(differ):
            return done + int(differ[0])
        done, step = end, step * 2
    return most


def _seeded_runs(codes: np.ndarray, grams: np.ndarray, scale: int, repeats: int, shortest: int) -> list[tuple[int, int, int]]:
    """The runs with periods above half of ``scale`` and up to it, from pairs of equal selected grams of ``scale`` words.

    A gram as long as the period returns after exactly one period, and
    windows this small lie wholly in a run at least twice, one period apart.
    """
    window = (repeats - 3) * scale // 2 + 1
    if len(grams) < window:
        return []
    places = _selected(grams, window)
    chosen = grams[places]
    order = np.argsort(chosen, kind="stable")
    before, after = places[order[:-1]], places[order[1:]]
    lag = after - before
    seeds = (chosen[order[:-1]] == chosen[order[1:]]) & (lag > scale // 2) & (lag <= scale)
    found, reached = [], {}
    for at, period in sorted(zip(before[seeds].tolist(), lag[seeds].tolist())):
        if at < reached.get(period, 0):
            continue
        end = at + _agreeing(codes[at:], codes[at + period :])
        start = at - _agreeing(codes[:at][::-1], codes[: at + period][::-1])
        reached[period] = end
        if end + period - start >= max(shortest, repeats * period):
            found.append((start, end + period, period))
    return found


def periodic_runs(codes: np.ndarray, sizes: np.ndarray, repeats: int = 4, shortest: int = 6) -> Runs:
    """All runs in texts given as word numbers, in order of their start and period.

    ``codes`` holds the words of all texts, each text followed by a number
    that occurs nowhere else; ``sizes`` counts the words of each text. A run
    is a maximal stretch with smallest period p of at least ``shortest`` words
    and ``repeats`` times p.
    """
    if repeats < 3:
        raise ValueError("runs must repeat at least three times")
    found = [_direct_runs(codes, p, max(shortest, repeats * p)) for p in range(1, DIRECT_PERIODS + 1)]
    grams, length, scale = _mixed(codes.astype(np.uint64) + np.uint64(1)), 1, DIRECT_PERIODS * 2
    own = np.arange(len(codes))
    while (long := sizes >= repeats * (scale // 2 + 1)).any():
        # Only texts that can hold a run of this scale go on to it.
        if not long.all():
            kept = np.repeat(long, sizes + 1)
            codes, grams, own, sizes = codes[kept], grams[kept], own[kept], sizes[long]
        while length < scale:
            later = np.zeros_like(grams)
            later[:-length] = grams[length:]
            grams, length = _mixed(grams * _FACTOR + later), length * 2
        seeded = _seeded_runs(codes, grams, scale, repeats, shortest)
        if seeded:
            start, end, period = np.array(seeded).T
            found.append([own[start], own[start] + end - start, period])
        scale *= 2
    start, end, period = (np.concatenate(c).astype(np.int64) for c in zip(*found))
    # What repeats with a period also does with its multiples; the smallest one counts.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    smallest = np.r_[True, (start[1:] != start[:-1]) | (end[1:] != end[:-1])][: len(start)]
    start, end, period = start[smallest], end[smallest], period[smallest]
    order = np.lexsort((period, start))
    return Runs(start[order], end[order], period[order])


def _runs_and_rest(texts: list[bytes | None], repeats: int, shortest: int) -> tuple[list[list[dict]], list[bytes]]:
    """For each text (UTF-8) its runs, and its words without those that only repeat."""
    words = [(t or b"").split() for t in texts]
    numbers: dict[bytes, int] = {}
    sizes = np.array([len(w) for w in words], dtype=np.int64)
    codes = np.empty(int(sizes.sum()) + len(words), dtype=np.int64)
    at = 0
    for i, own in enumerate(words):
        codes[at : at + len(own)] = [numbers.setdefault(w, len(numbers)) for w in own]
        codes[at + len(own)] = -1 - i
        at += len(own) + 1
    runs = periodic_runs(codes, sizes, repeats, shortest)
    first = np.cumsum(sizes + 1) - sizes - 1
    text = np.searchsorted(first, runs.start, "right") - 1
    listed: list[list[dict]] = [[] for _ in texts]
    for i, start, end, period in zip(text.tolist(), runs.start.tolist(), runs.end.tolist(), runs.period.tolist()):
        listed[i].append({"start": start - int(first[i]), "length": end - start, "period": period})
    rest = []
    for own, found in zip(words, listed):
        if found:
            kept = np.ones(len(own), dtype=bool)
            for run in found:
                kept[run["start"] + run["period"] : run["start"] + run["length"]] = False
            own = [own[i] for i in np.flatnonzero(kept).tolist()]
        rest.append(b" ".join(own))
    return listed, rest


def with_periodic_runs(
    docs: DataFrame, text: str = "text", runs: str = "runs", rest: str = "collapsed", repeats: int = 4, shortest: int = 6
) -> DataFrame:
    """Adds the periodic ``runs`` of each row's whole text, and ``rest``, its words without the repetitions.

    A run is (start, length, period), in words from 0: a stretch in which every
    word equals the one ``period`` words before, with no smaller period, that
    no neighbouring word continues. It has at least ``shortest`` words and
    ``repeats`` (three or more) times its period. ``rest`` keeps the first
    period of each run unless another run covers it, and joins the words by
    single spaces. Null and empty texts have no runs and an empty rest. All
    other columns are kept; columns already called ``runs`` or ``rest`` are
    replaced.
    """

    @F.arrow_udf(f"runs {RUNS}, rest binary")
    def find(batch: pa.Array) -> pa.Array:
        texts = batch.to_pylist()
        listed, left, start, size = [], [], 0, 0
        for i, value in enumerate(texts):
            size += len(value or b"")
            if size >= BYTES_PER_STEP or i == len(texts) - 1:
                own = _runs_and_rest(texts[start : i + 1], repeats, shortest)
                listed += own[0]
                left += own[1]
                start, size = i + 1, 0
        kind = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))
        return pa.StructArray.from_arrays([pa.array(listed, kind), pa.array(left, pa.binary())], names=["runs", "rest"])

    found = docs.withColumn("_found_runs", find(F.col(text).cast("binary")))
    columns = {c: F.col(f"`{c}`") for c in docs.columns} | {runs: F.col("_found_runs.runs"), rest: F.col("_found_runs.rest").cast("string")}
    return found.select(*(c.alias(n) for n, c in columns.items()))
