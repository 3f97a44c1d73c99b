"""Nearest-centroid search on numpy blocks, run inside Spark tasks.

A vector is held as its leading values plus, per categorical column, the position of
the one further dimension that isn't zero (-1 for none).  The value at such a position
is the same for all rows (``tail``).  Of a centroid, only the category dimensions that
aren't zero are held.  So neither grows with the number of categories.

A block is compared with every distinct centroid through one matrix product
(``|x|^2 - 2 x.c + |c|^2``) and a term for each combination of categories, which is fast
but rounds differently from the plain sum of squared differences.  The product therefore
only shortlists: where several centroids lie within its rounding error, their distances are
measured exactly, and the smallest wins, ties going to the lowest cluster.  Identical
centroids are searched once and resolve to their lowest cluster id.  The result is the
exact nearest centroid, not an approximation.
"""

from __future__ import annotations

import numpy as np

# Values held at a time by the steps below, so that temporary arrays stay in a processor's cache.
CELLS = 1 << 16


class Block:
    """Vectors of one batch: leading values ``x`` (n, d) and category positions ``hot`` (n, b).

    Rows with the same positions share one row of ``combos``, whose number is in ``code``.
    """

    def __init__(self, x: np.ndarray, hot: np.ndarray | None = None):
        self.x = x
        self.code = np.zeros(x.shape[0], np.int64)
        if hot is None or not hot.size:
            self.combos = np.zeros((1, 0), np.int64)
            return
        for h in hot.T:
            _, self.code = np.unique(self.code * (h.max() + 2) + h + 1, return_inverse=True)
        self.combos = hot[np.unique(self.code, return_index=True)[1]]

    def full(self, rows: np.ndarray, tail: np.ndarray) -> np.ndarray:
        """The chosen rows with every dimension written out."""
        d = self.x.shape[1]
        out = np.zeros((rows.size, d + tail.size))
        out[:, :d] = self.x[rows]
        for h in self.combos[self.code[rows]].T:
            known = np.flatnonzero(h >= 0)
            out[known, d + h[known]] = tail[h[known]]
        return out

    def squares(self, tail: np.ndarray) -> np.ndarray:
        """Squared length of each row."""
        known = (self.combos >= 0) & (tail.size > 0)
        behind = np.zeros(known.shape)
        behind[known] = tail[self.combos[known]] ** 2
        return np.einsum("ij,ij->i", self.x, self.x) + behind.sum(axis=1)[self.code]


def _spread(start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The members of several ranges, one after the other: number of the range, and member."""
    owner = np.repeat(np.arange(size.size), size)
    return owner, np.arange(owner.size) + np.repeat(start - np.cumsum(size) + size, size)


class Centroids:
    """Centroids prepared for repeated searches; ``tail`` holds the values at category positions.

    ``distinct`` has the leading values of the different centroids; ``value`` has what isn't zero
    behind them, by centroid (``owner``) and position (``place``).
    """

    def __init__(self, centroids: np.ndarray, tail: np.ndarray | None = None):
        c = np.ascontiguousarray(centroids, dtype=np.float64)
        self.k = c.shape[0]
        self.tail = np.zeros(0) if tail is None else np.asarray(tail, dtype=np.float64)
        _, first = np.unique(c, axis=0, return_index=True)
        self.keep = np.sort(first).astype(np.int32)
        leading = c.shape[1] - self.tail.size
        self.distinct = np.ascontiguousarray(c[self.keep, :leading])
        behind = c[self.keep, leading:]
        self.owner, self.place = np.nonzero(behind)
        self.value = behind[self.owner, self.place]
        self.squares = (behind ** 2).sum(axis=1)
        self.norms = np.einsum("ij,ij->i", self.distinct, self.distinct) + self.squares
        self.by_place = np.argsort(self.place, kind="stable")
        self.band = 8 * (leading + 64) * np.finfo(np.float64).eps

    def products(self, combos: np.ndarray) -> np.ndarray:
        """Per combination of categories and centroid, the product of their category dimensions."""
        out = np.zeros((combos.shape[0], self.keep.size))
        place = self.place[self.by_place]
        for h in combos.T:
            start = np.searchsorted(place, h)
            row, at = _spread(start, np.where(h < 0, 0, np.searchsorted(place, h, "right") - start))
            at = self.by_place[at]
            out[row, self.owner[at]] += self.value[at] * self.tail[h[row]]
        return out

    def gaps(self, centers: Block) -> np.ndarray:
        """Per center and distinct centroid, how much farther that centroid is than the center's nearest one.

        The figures are never too large.  A vector within ``r`` of a center can't be nearest to a centroid
        with a gap over ``2 * r`` (triangle inequality).
        """
        own = centers.squares(self.tail)
        both = own[:, None] + self.norms
        square = both - 2.0 * (centers.x @ self.distinct.T + self.products(centers.combos)[centers.code])
        room = 2 * self.band * both
        farthest = np.sqrt(np.maximum(square + room, 0.0)).min(axis=1)
        return np.sqrt(np.maximum(square - room, 0.0)) - farthest[:, None]

    def category_distances(self, combos: np.ndarray, pos: np.ndarray) -> np.ndarray:
        """Squared distance over the category dimensions, for pairs of a combination and a centroid."""
        key, width = self.owner * self.tail.size + self.place, self.tail.size
        met, rest = np.zeros(pos.size), self.squares[pos]
        for h in combos.T:
            known = h >= 0
            want = pos * width + h
            at = np.minimum(np.searchsorted(key, want), max(key.size - 1, 0))
            held = np.where(known & (key[at] == want), self.value[at], 0.0) if key.size else np.zeros(pos.size)
            met += (np.where(known, self.tail[h], 0.0) - held) ** 2
            rest = rest - held ** 2
        # Where little is left of the squares, the subtraction has lost digits, so the others are added up.
        near = np.flatnonzero(rest < self.squares[pos] / 1024)
        start = np.searchsorted(self.owner, pos[near])
        row, at = _spread(start, np.searchsorted(self.owner, pos[near], "right") - start)
        other = (combos[near][row] != self.place[at][:, None]).all(axis=1)
        rest[near] = np.bincount(row[other], self.value[at[other]] ** 2, minlength=near.size)
        return rest + met


def exact_distances(block: Block, rows: np.ndarray, prep: Centroids, pos: np.ndarray) -> np.ndarray:
    """Squared distance of each chosen row to the distinct centroid paired with it: its leading
    dimensions are summed in order, then those of its categories are added."""
    out = np.empty(rows.size)
    step = max(1, CELLS // max(1, prep.distinct.shape[1]))
    for s in range(0, rows.size, step):
        diff = block.x[rows[s:s + step]] - prep.distinct[pos[s:s + step]]
        out[s:s + step] = np.ascontiguousarray((diff * diff).T).sum(axis=0)
    if prep.tail.size and rows.size:
        pairs, pair = np.unique(block.code[rows] * prep.keep.size + pos, return_inverse=True)
        out += prep.category_distances(block.combos[pairs // prep.keep.size], pairs % prep.keep.size)[pair]
    return out


def nearest_positions(block: Block, prep: Centroids, among: np.ndarray | None = None) -> np.ndarray:
    """Position among the distinct centroids of each row's nearest one.

    Only the positions ``among`` (ascending) are searched, if they are given.
    """
    n = block.x.shape[0]
    among = np.arange(prep.keep.size) if among is None else among
    if n == 0 or among.size == 1:
        return np.full(n, among[0], dtype=np.int64)
    norms = prep.norms[among]
    # Lower bounds of the distances, without the part that all centroids share.
    terms = norms * (1 - prep.band) - 2.0 * prep.products(block.combos)[:, among]
    room = 2 * prep.band * block.squares(prep.tail)
    turned = -2.0 * prep.distinct[among].T
    pos = np.zeros(n, dtype=np.int64)
    step = max(64, CELLS // among.size)
    for s in range(0, n, step):
        low = block.x[s:s + step] @ turned
        low += terms[block.code[s:s + step]]
        best = low.argmin(axis=1)
        limit = low[np.arange(best.size), best] + 2 * prep.band * norms[best] + room[s:s + step]
        close = low <= limit[:, None]
        if np.count_nonzero(close) > best.size:
            several = np.flatnonzero(close.sum(axis=1) > 1)
            row, cand = np.nonzero(close[several])
            dist = exact_distances(block, s + several[row], prep, among[cand])
            order = np.lexsort((cand, dist, row))
            first = np.flatnonzero(np.r_[True, row[order][1:] != row[order][:-1]])
            best[several] = cand[order][first]
        pos[s:s + step] = among[best]
    return pos


def nearest(block: Block, prep: Centroids, among: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Cluster of each row's nearest centroid (lowest on ties) and the exact squared distance."""
    pos = nearest_positions(block, prep, among)
    return prep.keep[pos], exact_distances(block, np.arange(pos.size), prep, pos)


class ClusterSums:
    """Weighted counts and vector sums of clusters, holding only the category dimensions that occur."""

    def __init__(self, k: int, leading: int, tail: np.ndarray):
        self.table = np.zeros((k, leading + 1))
        self.tail = tail
        self.keys, self.weights = [np.zeros(0, np.int64)], [np.zeros(0)]

    def add(self, idx: np.ndarray, block: Block, weight: np.ndarray) -> None:
        """Add a block's rows to their clusters."""
        if idx.size == 0:
            return
        order = np.argsort(idx.astype(np.int16 if len(self.table) < 1 << 15 else np.int64), kind="stable")
        found = idx[order]
        starts = np.flatnonzero(np.r_[True, found[1:] != found[:-1]])
        rows = block.x[order]
        rows *= weight[order][:, None]
        self.table[found[starts], 1:] += np.add.reduceat(rows, starts, axis=0)
        self.table[:, 0] += np.bincount(idx, weights=weight, minlength=len(self.table))
        if self.tail.size:
            pairs, pair = np.unique(idx * np.int64(len(block.combos)) + block.code, return_inverse=True)
            total = np.bincount(pair, weights=weight)
            for h in block.combos[pairs % len(block.combos)].T:
                known = h >= 0
                self.keys.append((pairs // len(block.combos) * self.tail.size + h)[known])
                self.weights.append(total[known])

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What isn't zero, as cluster, dimension (-1: the count) and value."""
        cluster, dim = np.nonzero(self.table)
        keys, key = np.unique(np.concatenate(self.keys), return_inverse=True)
        width = max(self.tail.size, 1)
        place = keys % width
        behind = np.bincount(key, weights=np.concatenate(self.weights), minlength=keys.size) * self.tail[place]
        return (np.concatenate([cluster, keys // width]),
                np.concatenate([dim - 1, place + self.table.shape[1] - 1]),
                np.concatenate([self.table[cluster, dim], behind]))
