"""The words of a text, and the runs and paragraphs by which repeated passages are recognised.

A run has ``LENGTH`` words. Of every ``WINDOW`` successive runs of a text, the
one whose middle has the smallest hash is taken. That depends on nothing but
the words, so texts that share a stretch of ``STRETCH`` words always share a
run, wherever in them the passage stands. Paragraphs are whole lines of at
least as many words; they are recognised also where single words differ.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np

#: Words per shingle and per run, and runs of which one is taken.
SHINGLE, LENGTH, WINDOW = 5, 18, 33
#: Words that hold one window of runs.
STRETCH = LENGTH + WINDOW - 1
#: Which of a run's shingles decides whether it is taken.
MIDDLE = (LENGTH - SHINGLE) // 2
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(0xFFFFFFFF)


def _mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    values = (values ^ np.uint64(seed * 0x632BE59BD9B4E019 & 0xFFFFFFFFFFFFFFFF)) * _FACTOR
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_codes(text: str | None) -> list[int]:
    """A 32-bit code for every word of a text; a null text has none."""
    return [crc32(word) for word in (text or "").encode("utf-8", "replace").split()]


def shingle_hashes(codes: np.ndarray) -> np.ndarray:
    """A hash of every ``SHINGLE`` successive word codes."""
    n = max(len(codes) - SHINGLE + 1, 0)
    shingles = codes[:n]
    for i in range(1, SHINGLE):
        shingles = _mix(shingles * _FACTOR + codes[i : n + i])
    return shingles


class Passages(NamedTuple):
    """Runs or paragraphs of several texts, each by its text's number, its first word's place in that text and its words.

    ``shingles`` are those of all the texts; a passage's begin at ``start``.
    ``begin`` and ``end`` bound the words of the passage's text among them.
    """

    text: np.ndarray
    at: np.ndarray
    size: np.ndarray
    start: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    shingles: np.ndarray

    def _sums(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        total = np.append(np.uint64(0), np.cumsum(_mix(self.shingles, 1)))
        return _mix(total[last - SHINGLE + 1] - total[first])

    def hashes(self) -> np.ndarray:
        """One hash per passage, equal for equal word sequences."""
        return self._sums(self.start, self.start + self.size)

    def surroundings(self) -> np.ndarray:
        """A hash of each passage with all the stretches that hold it."""
        first = np.maximum(self.start - WINDOW + 1, self.begin)
        last = np.minimum(self.start + self.size + WINDOW - 1, self.end)
        return _mix(self._sums(first, last) + (self.start - first).astype(np.uint64))

    def links(self) -> np.ndarray:
        """A hash of all words from each passage to the end of the next one in its text; 0 for the last."""
        if not len(self.at):
            return np.zeros(0, dtype=np.uint64)
        following = np.append(self.start[1:] + self.size[1:], 0)
        last = np.append(self.text[1:] != self.text[:-1], True)
        return np.where(last, np.uint64(0), self._sums(self.start, np.where(last, self.start + self.size, following)))

    def bands(self, bands: int, rows: int) -> np.ndarray:
        """MinHash bands (passages x bands): each joins the smallest shingle hashes under ``rows`` orders."""
        out = np.empty((len(self.at), bands), dtype=np.uint64)
        ranges = np.stack([self.start, self.start + self.size - SHINGLE + 1], axis=1).ravel()
        for band in range(bands if len(ranges) else 0):
            joined = np.full(len(self.at), band, dtype=np.uint64)
            for row in range(rows):
                order = np.append(_mix(self.shingles, 2 + band * rows + row), np.uint64(0))
                joined = _mix(joined * _FACTOR + np.minimum.reduceat(order, ranges)[::2])
            out[:, band] = joined
        return out


def _window_minima(keys: np.ndarray) -> np.ndarray:
    span = 1
    while span * 2 <= WINDOW:
        keys = np.minimum(keys[:-span], keys[span:])
        span *= 2
    rest = WINDOW - span
    return np.minimum(keys[: len(keys) - rest], keys[rest:]) if rest else keys


def _run_keys(shingles: np.ndarray) -> np.ndarray:
    """What decides which run of a window is taken, for the runs whose middle these shingles are."""
    return _mix(shingles, 99) & ~_LOW


def runs_and_paragraphs(texts: list[str | None]) -> tuple[Passages, Passages]:
    """The taken runs of whole texts, and their lines of at least ``STRETCH`` words."""
    lines = [[[crc32(w) for w in line.split()] for line in (t or "").encode("utf-8", "replace").split(b"\n")] for t in texts]
    line_text = np.repeat(np.arange(len(texts)), [len(t) for t in lines])
    line_size = np.array([len(line) for t in lines for line in t], dtype=np.int64)
    sizes = np.bincount(line_text, line_size, len(texts)).astype(np.int64)
    codes = np.fromiter((code for t in lines for line in t for code in line), dtype=np.uint64, count=int(sizes.sum()))
    shingles = shingle_hashes(codes)
    ends = np.cumsum(sizes)
    begins = ends - sizes

    def passages(text: np.ndarray, start: np.ndarray, size: np.ndarray) -> Passages:
        return Passages(text, start - begins[text], size, start, begins[text], ends[text], shingles)

    long = np.flatnonzero(line_size >= STRETCH)
    whole_lines = passages(line_text[long], (np.cumsum(line_size) - line_size)[long], line_size[long])
    runs = np.maximum(sizes - LENGTH + 1, 0)
    text = np.repeat(np.arange(len(texts)), runs)
    order = np.arange(len(text))
    at = order - (np.cumsum(runs) - runs)[text]
    start = begins[text] + at
    if not len(order):
        return passages(text, start, start), whole_lines
    # Room after each text's keys keeps every window within one text. Of equal hashes the last is taken.
    keys = np.full(len(order) + WINDOW * len(texts), np.iinfo(np.uint64).max, dtype=np.uint64)
    place = order + WINDOW * text
    keys[place] = _run_keys(shingles[start + MIDDLE]) | (_LOW - order.astype(np.uint64))
    whole = (at == 0) | (at + WINDOW <= runs[text])
    taken = np.unique(_LOW - (_window_minima(keys)[place[whole]] & _LOW)).astype(np.int64)
    return passages(text[taken], start[taken], np.full(len(taken), LENGTH)), whole_lines


def stretch_hashes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every ``STRETCH`` successive words of one text, and the place of the run taken from each."""
    n = len(codes) - STRETCH + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    shingles = shingle_hashes(codes)
    total = np.append(np.uint64(0), np.cumsum(_mix(shingles, 1)))
    order = np.arange(n + WINDOW - 1, dtype=np.uint64)
    taken = _window_minima(_run_keys(shingles[MIDDLE : MIDDLE + len(order)]) | (_LOW - order))
    return _mix(total[STRETCH - SHINGLE + 1 :] - total[:n]), (_LOW - (taken & _LOW)).astype(np.int64)


def in_steps(texts: list[str | None], characters: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` that hold about this many characters, or a single longer text."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= characters:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def without_words(text: str, removed: list[tuple[int, int]]) -> str:
    """``text`` without the words from ``first`` up to ``last`` of every range.

    White space before a removed range goes with it; everything else stays as it is.
    """
    if not removed:
        return text
    data = text.encode("utf-8", "replace")
    words = [w.span() for w in WORD.finditer(data)]
    kept, at = [], 0
    for first, last in removed:
        kept.append(data[at : words[first - 1][1] if first else 0])
        at = words[last - 1][1]
    rest = b"".join([*kept, data[at:]])
    return (rest.lstrip() if removed[0][0] == 0 else rest).decode("utf-8")
