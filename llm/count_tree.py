"""Quadtrees over a matrix of groups and terms, and the divergence of every pair of groups by one joint walk."""

from __future__ import annotations

import numpy as np

#: Quadrants are halved in both directions until they have this many rows and columns.
LEAF = 4
#: Pairs of leaves whose cells are priced at a time.
LEAF_PAIRS = 1 << 15


def price(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """(p - q)^2 / q in whole numbers, rounded down."""
    return (p - q) * (p - q) // q


def divergences(share: np.ndarray, absent: np.ndarray, across: int = 0) -> np.ndarray:
    """Sum over all terms of ``price(p, q)`` for every pair of groups: row p, column q.

    ``share[g, t]`` is the share of term ``t`` in group ``g``, or 0 where the group lacks the term and its share is
    ``absent[g]``. With ``across``, a power of two, only pairs of one of the first ``across`` groups and a later one
    are priced; all others get 0.

    The matrix is a row of squares, each the root of a tree that records which quadrants are all zero. A walk over
    pairs of nodes with the same terms stops where both are all zero: there each pair of groups has one price, which
    counts as often as there are terms. Only leaves with a count in one of the groups are priced cell by cell.
    """
    n, terms = share.shape
    side = max(LEAF, 1 << (n - 1).bit_length(), 2 * across)
    wide = -(-terms // side) * side
    full = np.ones((side, wide), dtype=np.int64)
    full[:n, :terms] = np.where(share > 0, share, absent[:, None])
    held = np.zeros((side, wide), dtype=bool)
    held[:n, :terms] = share > 0
    size = side // LEAF
    levels = [(held.reshape(size, LEAF, wide // LEAF, LEAF).any(axis=(1, 3)),
               np.minimum(np.maximum(terms - LEAF * np.arange(wide // LEAF), 0), LEAF))]
    while size > 1:
        below, width = levels[-1]
        size //= 2
        levels.append((below.reshape(size, 2, -1, 2).any(axis=(1, 3)), width.reshape(-1, 2).sum(axis=1)))

    zeros, total = np.zeros((side, side), dtype=np.int64), np.zeros((side // LEAF, side // LEAF, LEAF, LEAF), dtype=np.int64)
    column = np.arange(wide // side)
    p, q = np.zeros_like(column), np.zeros_like(column)
    for depth in range(len(levels) - 1, -1, -1):
        some, width = levels[depth]
        size = len(some)
        alive = some[p, column] | some[q, column]
        if not across or size >= side // across:
            alone = np.bincount((p * size + q)[~alive], width[column[~alive]], size * size).astype(np.int64)
            zeros += np.kron(alone.reshape(size, size), np.ones((side // size, side // size), dtype=np.int64))
        else:
            alive[:] = True   # these nodes still hold groups of both sides
        p, q, column = p[alive], q[alive], column[alive]
        if depth:
            step = np.arange(8)
            p, q, column = ((2 * x[:, None] + (step >> k & 1)).ravel() for k, x in enumerate((p, q, column)))
            rows = side // (2 * size)   # groups in a child
            real = (p * rows < n) & (q * rows < n) & (levels[depth - 1][1][column] > 0)
            if across and rows <= across:
                real &= (p * rows < across) != (q * rows < across)
            p, q, column = p[real], q[real], column[real]
    cells = full.reshape(side // LEAF, LEAF, wide // LEAF, LEAF).transpose(0, 2, 1, 3)
    for at in range(0, len(p), LEAF_PAIRS):
        a, b, c = (x[at:at + LEAF_PAIRS] for x in (p, q, column))
        np.add.at(total, (a, b), price(cells[a, c][:, :, None, :], cells[b, c][:, None, :, :]).sum(axis=3))
    return total.transpose(0, 2, 1, 3).reshape(side, side)[:n, :n] + zeros[:n, :n] * price(absent[:, None], absent[None, :])
