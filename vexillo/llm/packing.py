"""Packing documents into training sequences of several permitted lengths, by best fit."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vexillo.session import checkpoint_dir

#: Permitted sequence lengths, in the unit in which documents are measured.
LENGTHS = (512, 1024, 2048, 4096)
#: Pieces packed together in one task, on average.
PIECES_PER_GROUP = 20_000
#: Pieces looked ahead to when the length of a new sequence is chosen.
LOOK_AHEAD = 8


def sequence_cost(length: int) -> float:
    """Relative cost of training on a sequence: the layers grow with its length, attention with its square."""
    return length * (1 + length / 16_384)


class BestFit:
    """Places pieces, largest first, each into the open sequence that it fills best.

    ``room`` has a bit for every amount of free space that some open sequence
    has, and ``waiting`` one for every length still to be placed, so the
    tightest fit and the largest filler are each found by one bit operation.
    """

    def __init__(self, sizes: list[int], lengths: tuple[int, ...] = LENGTHS):
        self.lengths = sorted(lengths)
        self.length: list[int] = []  # by sequence
        self.used: list[int] = []
        self.by_room: dict[int, list[int]] = {}
        self.room = 0
        self.left = dict(pd.Series(sizes, dtype="int64").value_counts())
        self.waiting = sum(1 << int(size) for size in self.left)

    def place(self, size: int) -> tuple[int, int]:
        """The sequence and offset of a piece; pieces must come in order of falling size."""
        self.left[size] -= 1
        if not self.left[size]:
            self.waiting ^= 1 << size
        roomy = self.room >> size
        if roomy:
            room = size + (roomy & -roomy).bit_length() - 1
            sequence = self.by_room[room].pop()
            if not self.by_room[room]:
                self.room ^= 1 << room
        else:
            sequence, room = len(self.length), self._open_for(size)
            self.length.append(room)
            self.used.append(0)
        offset = self.used[sequence]
        self.used[sequence] += size
        if room > size:
            if not self.by_room.setdefault(room - size, []):
                self.room |= 1 << (room - size)
            self.by_room[room - size].append(sequence)
        return sequence, offset

    def _open_for(self, size: int) -> int:
        """The permitted length of least cost per unit that the waiting pieces could fill it with."""

        def cost_when_filled(length: int) -> float:
            free = length - size
            for _ in range(LOOK_AHEAD):
                largest = (self.waiting & ((2 << free) - 1)).bit_length() - 1
                if largest <= 0:
                    break
                free -= largest
            return sequence_cost(length) / (length - free)

        return min((length for length in self.lengths if length >= size), key=cost_when_filled)

    def final_length(self, sequence: int) -> int:
        """The smallest permitted length that holds what the sequence contains."""
        return next(length for length in self.lengths if length >= self.used[sequence])


def pack(
    docs: DataFrame, size: Column, key: str = "doc_id", lengths: tuple[int, ...] = LENGTHS
) -> DataFrame:
    """One row per piece of a document: where it lies in which training sequence.

    ``size`` measures a document. One larger than the largest permitted length
    is cut into pieces of that length and a rest. Returns the key, ``start``
    and ``length`` of the piece within its document, and ``sequence_id``,
    ``sequence_length`` and ``offset``. Documents of null or no size yield no
    piece; repeated rows are packed as often as they occur. Nothing is dropped
    or shortened, and no sequence is longer than its contents need.
    """
    checkpoint_dir(docs.sparkSession)
    longest = max(lengths)
    measured = docs.select(F.col(key).alias("key"), size.cast("long").alias("size")).where("size > 0")
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(longest).cast("long")))
    pieces = measured.select("key", "size", starts.alias("start"))
    pieces = pieces.select("key", "start", F.least(F.col("size") - F.col("start"), F.lit(longest)).alias("length")).checkpoint()
    groups = -(-pieces.count() // PIECES_PER_GROUP) or 1
    key_type = pieces.schema["key"].dataType.simpleString()

    def pack_group(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "key", "start"], ascending=[False, True, True], ignore_index=True)
        sizes = rows["length"].tolist()
        bins = BestFit(sizes, lengths)
        placed = [bins.place(s) for s in sizes]
        final = [bins.final_length(i) for i in range(len(bins.length))]
        first_id = int(group[0]) << 32
        rows["sequence_id"] = [first_id + i for i, _ in placed]
        rows["sequence_length"] = [final[i] for i, _ in placed]
        rows["offset"] = [offset for _, offset in placed]
        return rows[["key", "start", "length", "sequence_id", "sequence_length", "offset"]]

    packed = pieces.groupBy(F.pmod(F.xxhash64("key", "start"), F.lit(groups)).alias("group")).applyInPandas(
        pack_group,
        f"key {key_type}, start long, length long, sequence_id long, sequence_length int, offset long",
    )
    return packed.withColumnRenamed("key", key)
