"""Token counts by byte-pair merging, without producing token ids.

A text's count is its initial symbols minus the merges that apply. Each
word's symbols sit in a doubly linked list, and a heap gives the adjacent
pair of lowest rank, so a word of n symbols takes O(n log n) steps however
long it is.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Distinct space-separated pieces whose counts a Python worker remembers before it starts afresh.
REMEMBERED_PIECES = 1_000_000


class _PieceCounts(dict):
    """Token counts of space-free pieces of normalised text, filled in as pieces are asked for."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        self.ranks = {
            tuple(pair if isinstance(pair, list) else pair.split(" ")): rank
            for rank, pair in enumerate(spec["model"]["merges"])
        }
        self.word_end = spec["model"]["end_of_word_suffix"] or ""
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"])
        specials = [regex.escape(t["content"]) for t in spec["added_tokens"]]
        self.specials = regex.compile("|".join(specials) or r"(?!)")
        self.symbols = _byte_symbols()

    def __missing__(self, piece: str) -> int:
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        count = self[piece] = sum(map(self._merged_length, self.words.findall(piece)))
        return count

    def count(self, text: str) -> int:
        """Tokens of a whole text; each special string in it is one token."""
        parts = self.specials.split(text)
        return len(parts) - 1 + sum(sum(map(self.__getitem__, _normalised(p).split(" "))) for p in parts)

    def _merged_length(self, word: str) -> int:
        symbol = [self.symbols[b] for b in word.encode("utf-8", "replace")]
        symbol[-1] += self.word_end
        n = len(symbol)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        ranks = self.ranks
        heap = [
            (rank, i, symbol[i], symbol[i + 1])
            for i in range(n - 1)
            if (rank := ranks.get((symbol[i], symbol[i + 1]))) is not None
        ]
        heapq.heapify(heap)
        merges = 0
        while heap:
            _, i, left, right = heapq.heappop(heap)
            j = after[i]
            # An earlier merge may have used up either symbol of this pair.
            if symbol[i] != left or j >= n or symbol[j] != right:
                continue
            symbol[i], symbol[j] = left + right, None
            after[i] = after[j]
            if after[j] < n:
                before[after[j]] = i
            merges += 1
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (rank := ranks.get((symbol[a], symbol[b]))) is not None:
                    heapq.heappush(heap, (rank, a, symbol[a], symbol[b]))
        return n - merges


def _normalised(text: str) -> str:
    # Lower case goes character by character, so a final capital sigma becomes an ordinary small one.
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself if printable in Latin-1, else the next from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


@lru_cache(maxsize=2)
def _piece_counts(definition: str) -> _PieceCounts:
    return _PieceCounts(definition)


def with_token_counts(df: DataFrame, tokenizer_file: str, text: str = "text", out: str = "n_tokens") -> DataFrame:
    """Adds ``out``: the tokens (long) of each row's whole text under a word-end byte-pair tokenizer.

    ``tokenizer_file`` is a lower-casing tokenizer definition in JSON, read
    once and sent to the executors (a few megabytes). Begin, end and padding
    tokens are not counted; a special string inside a text counts as one
    token. A null or empty text has 0 tokens. Every other column is kept; a
    column already called ``out`` is replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = df.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = _piece_counts(definition.value)
        for texts in batches:
            yield pd.Series([counts.count(t) if t else 0 for t in texts], dtype="int64")

    return df.withColumn(out, tokens(F.col(text)))
