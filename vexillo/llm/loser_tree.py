"""Merging sorted runs with a tournament tree of losers."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any


def merge_runs(runs: list[list], key: Callable[[Any], Any]) -> Iterator[Any]:
    """The items of all sorted ``runs`` in order; of equal keys, that of the earlier run comes first.

    Inner nodes remember who lost there, so replacing the winner replays only
    the matches on its way up: one comparison per level and item.
    """
    k = len(runs)
    taken = [0] * k
    # A run's head is (False, key, run); an exhausted run's (True,) comes last.
    heads = [(False, key(run[0]), i) if run else (True,) for i, run in enumerate(runs)]
    losers = [-1] * k

    def play(run: int) -> int:
        node = (run + k) // 2
        while node:
            other = losers[node]
            if other < 0:  # the first to arrive waits for its opponent
                losers[node] = run
                return -1
            if heads[other] < heads[run]:
                losers[node], run = run, other
            node //= 2
        return run

    winner = -1
    for run in range(k):
        winner = max(winner, play(run))
    while k and heads[winner] != (True,):
        run = runs[winner]
        yield run[taken[winner]]
        taken[winner] += 1
        heads[winner] = (False, key(run[taken[winner]]), winner) if taken[winner] < len(run) else (True,)
        winner = play(winner)
