"""Exact largest inner products in a ball tree, by branch and bound.

A ball around each node's vectors limits the inner product that a query can
reach there.  Many queries descend together, and each visits its most promising
nodes first.  It skips the nodes that cannot beat its kth best match so far.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

LEAF = 256


@dataclass
class Matches:
    """The ``k`` best matches of each query so far: highest score, then smallest
    id.  A match must beat the query's ``score`` and ``id``, which others may
    have found for it elsewhere."""

    k: int
    score: np.ndarray
    id: np.ndarray
    found: np.ndarray = field(default_factory=lambda: np.empty((3, 0), np.int64))  # query, score, id

    def admits(self, query: np.ndarray, score: np.ndarray, id: np.ndarray) -> np.ndarray:
        least = self.score[query]
        return (score > least) | ((score == least) & (id <= self.id[query]))

    def add(self, parts: list[np.ndarray]) -> None:
        every = np.concatenate([self.found, *parts], axis=1)
        every = every[:, np.lexsort((every[2], -every[1], every[0]))]
        place = _places(every[0])
        self.found = every[:, place < self.k]
        query, score, id = every[:, place == self.k - 1]
        better = self.admits(query, score, id)
        self.score[query[better]], self.id[query[better]] = score[better], id[better]


def _places(groups: np.ndarray) -> np.ndarray:
    """0, 1, ... within each run of equal values."""
    place = np.arange(len(groups))
    return place - np.maximum.accumulate(np.where(np.diff(groups, prepend=-1) != 0, place, 0))


def exact_type(longest: float) -> type:
    """The fastest number type whose sums of products stay exact for vectors of
    whole numbers up to this length."""
    return np.float32 if longest**2 < 2**24 else np.float64 if longest**2 < 2**53 else np.int64


class BallTree:
    """A tree over vectors of whole numbers, the rows of ``vectors``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        points = vectors.astype(np.float64)
        self.spans, self.children, centers, radii, first_ids = [], [], [], [], []
        todo = [order]
        placed, start = [], {}
        # Breadth first; a node's rows get their final order when it is a leaf.
        for node, rows in enumerate(todo):
            center = points[rows].mean(axis=0)
            offsets = points[rows] - center
            away = np.sqrt(np.einsum("ij,ij->i", offsets, offsets))
            centers.append(center)
            radii.append(away.max())
            first_ids.append(ids[rows].min())
            if len(rows) <= LEAF:
                self.children.append(-1)
                start[node] = sum(map(len, placed))
                placed.append(rows)
                continue
            along = offsets @ offsets[away.argmax()]  # split across the longest way out
            sides = np.argsort(along, kind="stable")
            half = len(rows) // 2
            self.children.append(len(todo))
            todo += [np.sort(sides[:half]), np.sort(sides[half:])]
            todo[-2:] = [rows[side] for side in todo[-2:]]
        order = np.concatenate(placed)
        self.ids, self.vectors = ids[order], vectors[order]
        self.start = np.array([start.get(n, -1) for n in range(len(todo))])
        self.size = np.array([len(rows) for rows in todo])
        self.children = np.array(self.children)
        self.centers, self.radii, self.first_ids = np.array(centers), np.array(radii), np.array(first_ids)

    def search(self, queries: np.ndarray, own: np.ndarray, best: Matches) -> None:
        """Add to ``best`` the matches of each row of ``queries``, but for the
        vector whose id is in ``own``."""
        points = queries.astype(np.float64)
        length = np.sqrt(np.einsum("ij,ij->i", points, points))[:, None]
        limits = points @ self.centers.T + length * self.radii
        limits += 1e-9 * (1 + length * (self.radii + np.linalg.norm(self.centers, axis=1)))  # rounding
        limits = np.floor(limits)
        # The best leaf of each query gives it a first score to beat.
        leaves = np.flatnonzero(self.children < 0)
        every = np.arange(len(queries))
        home = leaves[limits[:, leaves].argmax(axis=1)]
        best.add(self._scores(queries, own, every, home, best))
        query, node, width = every, np.zeros(len(queries), np.int64), 1
        while len(query):
            order = np.lexsort((self.first_ids[node], -limits[query, node], query))
            query, node = query[order], node[order]
            now = _places(query) < width
            leaf = self.children[node] < 0
            new = now & leaf & (node != home[query])
            best.add(self._scores(queries, own, query[new], node[new], best))
            parents, left = query[now & ~leaf], self.children[node[now & ~leaf]]
            query = np.concatenate((query[~now], parents, parents))
            node = np.concatenate((node[~now], left, left + 1))
            open_ = best.admits(query, limits[query, node], self.first_ids[node])
            query, node, width = query[open_], node[open_], width * 2

    def _scores(
        self, queries: np.ndarray, own: np.ndarray, query: np.ndarray, node: np.ndarray, best: Matches
    ) -> list[np.ndarray]:
        """Admitted matches of the queries in the leaves they visit."""
        order = np.argsort(node, kind="stable")
        query, node = query[order], node[order]
        found = []
        cuts = np.flatnonzero(np.diff(node)) + 1
        for visitors, leaf in zip(np.split(query, cuts), node[np.concatenate(([0], cuts))] if len(node) else ()):
            rows = slice(self.start[leaf], self.start[leaf] + self.size[leaf])
            scores = queries[visitors] @ self.vectors[rows].T
            at, row = np.nonzero(scores >= best.score[visitors][:, None])
            matches = np.stack((visitors[at], scores[at, row].astype(np.int64), self.ids[rows][row]))
            keep = best.admits(*matches) & (own[matches[0]] != matches[2])
            found.append(matches[:, keep])
        return found
