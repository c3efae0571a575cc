"""Cover trees over points held in one task, and a search that walks two of them together."""

from __future__ import annotations

import numpy as np

#: Points that a leaf holds at most, unless they are all equal.
LEAF = 256
#: Children that a node gets at most.
FANOUT = 8
#: Rows that are multiplied with a leaf of queries at a time.
BLOCK = 8192


class CoverTree:
    """Nested balls around points. ``order`` lists the points so that each node holds a run of it.

    Node ``i`` holds ``order[begin[i]:end[i]]``, all within ``radius[i]`` of ``centre[i]``. Its first child keeps its
    centre. The others start at the points farthest from all centres so far, until these cover the node with half its
    radius. Where nearly all points would stay with one child, the node is cut into a near and a far half instead, so
    the depth stays small whatever the points look like.
    """

    def __init__(self, points: np.ndarray, leaf: int = LEAF):
        self.order = np.arange(len(points))
        centre, begin, end, radius, self.children = [0], [0], [len(points)], [], []
        away = {0: np.linalg.norm(points - points[0], axis=1)} if len(points) else {0: np.zeros(0)}
        node = 0
        while node < len(centre):
            own, near = self.order[begin[node]:end[node]], away.pop(node)
            radius.append(near.max(initial=0.0))
            self.children.append(range(0))
            if len(own) > leaf and radius[node] > 0:
                owner, least, middles = np.zeros(len(own), dtype=np.int64), near.copy(), [centre[node]]
                while len(middles) < FANOUT and least.max() > radius[node] / 2:
                    far = own[least.argmax()]
                    to_far = np.linalg.norm(points[own] - points[far], axis=1)
                    closer = to_far < least
                    owner[closer], least[closer] = len(middles), to_far[closer]
                    middles.append(far)
                if np.bincount(owner).max() > 0.75 * len(own):
                    owner, least, middles = np.zeros(len(own), dtype=np.int64), near, [centre[node]] * 2
                    owner[np.argsort(near, kind="stable")[len(own) // 2:]] = 1
                sort = np.argsort(owner, kind="stable")
                self.order[begin[node]:end[node]] = own[sort]
                sizes = np.bincount(owner, minlength=len(middles))
                cuts = np.concatenate([[0], np.cumsum(sizes)])
                self.children[node] = range(len(centre), len(centre) + len(middles))
                for k, middle in enumerate(middles):
                    away[len(centre)] = least[sort[cuts[k]:cuts[k + 1]]]
                    centre.append(middle)
                    begin.append(begin[node] + cuts[k])
                    end.append(begin[node] + cuts[k + 1])
            node += 1
        self.begin, self.end, self.radius = np.array(begin), np.array(end), np.array(radius)
        self.centre = points[centre] if len(points) else np.zeros((1, points.shape[1]))
        self.length = np.linalg.norm(self.centre, axis=1)
        self.is_leaf = np.array([not len(c) for c in self.children])

    def opened(self, nodes: np.ndarray) -> np.ndarray:
        """The nodes with every inner one replaced by its children."""
        inner = [np.arange(c.start, c.stop) for c in (self.children[i] for i in nodes[~self.is_leaf[nodes]])]
        return np.concatenate([nodes[self.is_leaf[nodes]], *inner]).astype(np.int64)


def highest_product(centre: np.ndarray, length: float, radius: float, centres: np.ndarray, lengths: np.ndarray,
                    radii: np.ndarray) -> np.ndarray:
    """No point of a ball has a higher inner product than this with any point of each of the other balls."""
    most = centres @ centre + length * radii + lengths * radius + radii * radius
    return most + 1e-9 * np.abs(most) + 1e-3


def best_products(queries: np.ndarray, low: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, id, score) of the ``k`` highest inner products of each query, ties to the smaller id.

    Products under a query's ``low`` are left out. A pair of nodes is dropped as soon as no pair of their points can
    reach the worst ``k``-th score that the node's queries have so far.
    """
    low, best = low.astype(np.float64), (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    if not len(queries) or not len(points):
        return best
    asking, held, found = CoverTree(queries), CoverTree(points), []
    stack = [(0, np.zeros(1, dtype=np.int64))]

    def pruned(q: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        nodes = nodes[held.end[nodes] > held.begin[nodes]]
        most = highest_product(asking.centre[q], asking.length[q], asking.radius[q], held.centre[nodes],
                               held.length[nodes], held.radius[nodes])
        alive = most >= low[asking.order[asking.begin[q]:asking.end[q]]].min(initial=np.inf)
        return nodes[alive], most[alive]

    while stack:
        q, nodes = stack.pop()
        nodes, most = pruned(q, nodes)
        if not len(nodes):
            continue
        if not asking.is_leaf[q]:
            nodes = held.opened(nodes)
            stack += [(child, nodes) for child in asking.children[q]]
            continue
        while not held.is_leaf[nodes].all():
            nodes, most = pruned(q, held.opened(nodes))
        mine = asking.order[asking.begin[q]:asking.end[q]]
        runs = [held.order[held.begin[i]:held.end[i]] for i in nodes[np.argsort(-most)]]
        rows = np.concatenate(runs) if runs else np.zeros(0, np.int64)
        top = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        for at in range(0, len(rows), BLOCK):
            part = rows[at:at + BLOCK]
            score = queries[mine] @ points[part].T
            if len(part) >= k:
                low[mine] = np.maximum(low[mine], np.partition(score, len(part) - k, axis=1)[:, len(part) - k])
            r, c = np.nonzero(score >= low[mine][:, None])
            top = _leading(np.concatenate([top[0], r]), np.concatenate([top[1], ids[part[c]]]),
                           np.concatenate([top[2], score[r, c]]), k)
            full = np.flatnonzero(np.bincount(top[0], minlength=len(mine)) == k)
            last = np.searchsorted(top[0], full, side="right") - 1
            low[mine[full]] = np.maximum(low[mine[full]], top[2][last])
        found.append((mine[top[0]], top[1], top[2]))
    return tuple(np.concatenate(x) for x in zip(best, *found))


def _leading(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best entries of each query, by score and then smaller id, in this order."""
    sort = np.lexsort((ids, -score, query))
    query, ids, score = query[sort], ids[sort], score[sort]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return query[rank < k], ids[rank < k], score[rank < k]
