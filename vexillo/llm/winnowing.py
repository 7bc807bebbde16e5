"""Document fingerprints by winnowing: the smallest k-gram hash of every window, with its position."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Characters per hashed gram, and grams per window. Equal passages of at least
#: ``GRAM + WINDOW - 1`` characters always leave a common hash.
GRAM, WINDOW = 32, 96
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Fingerprint(NamedTuple):
    """Selected hashes with their positions, and the distinct hashes."""

    selected: np.ndarray
    hashes: np.ndarray

    def __str__(self) -> str:
        """16 hexadecimal digits per selected gram: 8 of its hash, then 8 of its position."""
        return self.selected.astype(">u8").tobytes().hex()

    def likeness(self, other: Fingerprint) -> float:
        """Common share of both texts' distinct hashes; two texts without any are alike."""
        common = len(np.intersect1d(self.hashes, other.hashes, assume_unique=True))
        total = len(self.hashes) + len(other.hashes) - common
        return common / total if total else 1.0


def _gram_hashes(codes: np.ndarray, gram: int) -> np.ndarray:
    """A 32-bit hash of every run of ``gram`` characters, joining hashes of half the length."""
    hashes = (codes + np.uint64(1)) * _FACTOR
    hashes ^= hashes >> np.uint64(29)
    spans = {1: hashes}
    length, joined = 1, None
    done = 0
    while length <= gram:
        if gram & length:
            part = spans[length]
            if joined is None:
                joined = part
            else:
                later = part[done:]
                n = min(len(joined), len(later))
                joined = joined[:n] * _FACTOR + later[:n]
            done += length
        if length * 2 <= gram:
            half = spans.pop(length)
            both = half[:-length] * (_FACTOR + np.uint64(2 * length)) + half[length:]
            spans[length * 2] = both ^ (both >> np.uint64(31))
        length *= 2
    return (joined * _FACTOR) >> np.uint64(32)


def _window_minima(keys: np.ndarray, window: int) -> np.ndarray:
    span = 1
    while span * 2 <= window:
        keys = np.minimum(keys[:-span], keys[span:])
        span *= 2
    rest = window - span
    return np.minimum(keys[: len(keys) - rest], keys[rest:]) if rest else keys


def winnow(text: str | None, gram: int = GRAM, window: int = WINDOW) -> Fingerprint:
    """The fingerprint of a whole text.

    Of equal smallest hashes in a window the rightmost is selected. A text
    shorter than a gram is one gram, and one shorter than a window is one
    window. A null or empty text selects nothing.
    """
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    if not len(codes):
        nothing = np.zeros(0, dtype=np.uint64)
        return Fingerprint(nothing, nothing)
    hashes = _gram_hashes(codes, min(gram, len(codes)))
    # The position counts backwards in the low half, so the minimum prefers the rightmost of equal hashes.
    low = np.uint64(0xFFFFFFFF)
    keys = (hashes << np.uint64(32)) | (low - np.arange(len(hashes), dtype=np.uint64))
    minima = _window_minima(keys, min(window, len(keys)))
    minima = minima[np.r_[True, minima[1:] != minima[:-1]]]
    return Fingerprint(minima ^ low, np.unique(minima >> np.uint64(32)))
