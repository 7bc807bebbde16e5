"""A cover tree for largest inner products, over candidates that one more coordinate brings to equal length.

With equal lengths only directions matter. Every node covers its candidates
within an angle around its centre, and these covering radii shrink from level
to level. Centre and radius bound the inner products of everything below.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

#: Candidates in a leaf, and children of a node.
LEAF, CHILDREN = 1024, 8
#: Added to every radius, in radians, against rounding.
SLACK = 1e-6


class CoverTree(NamedTuple):
    """Candidates in tree order, and nodes that follow their parents.

    A node covers the candidates from ``begin`` to ``end``; its children are
    the nodes from ``child`` to ``last`` (none for a leaf).
    """

    length: float
    centres: np.ndarray
    radius: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    child: np.ndarray
    last: np.ndarray

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest inner product that each query (row) can have below each node (column)."""
        size = np.linalg.norm(queries, axis=1)[:, None] * self.length
        with np.errstate(invalid="ignore", divide="ignore"):
            cosine = np.nan_to_num(queries @ self.centres[:, :-1].T / size)
        angle = np.arccos(np.clip(cosine, -1, 1))
        return size * np.cos(np.minimum(angle + self.radius, np.pi)), size * np.cos(np.maximum(angle - self.radius, 0))

    def best_first(self, greatest: np.ndarray) -> Iterator[tuple[int, float]]:
        """Nodes with their ``greatest`` possible product, largest first. Send whether to look inside the last one."""
        heap = [(-greatest[0], 0)] if len(greatest) else []
        while heap:
            bound, node = heapq.heappop(heap)
            if (yield node, -bound) and self.last[node]:
                for child in range(self.child[node], self.last[node]):
                    heapq.heappush(heap, (-greatest[child], child))


def build(vectors: np.ndarray) -> tuple[CoverTree, np.ndarray]:
    """The tree over these vectors (rows), and their order in it.

    Centres are chosen one by one, each the candidate farthest from those
    before it: they lie at least as far apart as the radius that they cover.
    """
    squares = np.einsum("ij,ij->i", vectors, vectors)
    length = float(np.sqrt(squares.max(initial=0)))
    unit = np.column_stack([vectors, np.sqrt(np.maximum(length**2 - squares, 0))]) / (length or 1)
    order = np.arange(len(vectors))
    nodes = [[0, len(vectors), 0, 0, 0.0, 0]] if len(vectors) else []
    at = 0
    while at < len(nodes):
        begin, end = nodes[at][:2]
        own = order[begin:end]
        centre = nodes[at][5]
        nearness = unit[own] @ unit[centre]
        nodes[at][4] = float(np.arccos(np.clip(nearness.min(), -1, 1))) + SLACK
        if end - begin > LEAF and nearness.min() < 1 - 1e-12:
            centres, nearest = [centre], np.zeros(len(own), dtype=np.int64)
            while len(centres) < CHILDREN and nearness.min() < 1 - 1e-12:
                centres.append(int(own[nearness.argmin()]))
                closer = unit[own] @ unit[centres[-1]]
                nearest[closer > nearness] = len(centres) - 1
                nearness = np.maximum(nearness, closer)
            order[begin:end] = own[np.argsort(nearest, kind="stable")]
            sizes = np.bincount(nearest, minlength=len(centres))
            ends = begin + np.cumsum(sizes)
            nodes[at][2:4] = len(nodes), len(nodes) + int((sizes > 0).sum())
            nodes += [[int(e - s), int(e), 0, 0, 0.0, c] for s, e, c in zip(sizes, ends, centres) if s]
        at += 1
    begin, end, child, last, radius, centre = (np.array(c) for c in (zip(*nodes) if nodes else [[]] * 6))
    return CoverTree(length, unit[centre.astype(np.int64)] * length, radius, begin, end, child, last), order
