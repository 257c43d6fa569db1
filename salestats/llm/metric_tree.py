"""Metric trees over whole-number points, built from the middle out.

About the square root of n anchors first share out the points, each new anchor
taking what lies nearer to it than to its present one.  Anchors are then merged
upwards, always the pair that makes the smallest ball, and divided downwards the
same way until few points are left.  Every ball keeps the sum and number of its
points, so a ball that is nearest to one entry as a whole is counted in one step.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

LEAF_POINTS = 96
#: Relative room for rounding when balls are compared; a near tie is decided point by point in whole numbers.
ROOM = 1e-9


class MetricTree(NamedTuple):
    """Balls of a tree; ball 0 is the root, and ball i holds ``order[first[i]:last[i]]``."""

    order: np.ndarray
    first: np.ndarray
    last: np.ndarray
    left: np.ndarray  # -1 for a leaf
    right: np.ndarray
    sums: np.ndarray
    radius: np.ndarray


def _anchors(points: np.ndarray, count: int) -> list[np.ndarray]:
    """Rows of each anchor, which are nearer to it than to any other one."""
    distance = np.sqrt(((points - points[0]) ** 2).sum(1))
    owner, centres = np.zeros(len(points), np.int64), [points[0]]
    for new in range(1, count):
        far = int(distance.argmax())
        if distance[far] == 0:
            break
        half = np.sqrt(((np.array(centres) - points[far]) ** 2).sum(1)) / 2
        open_rows = np.flatnonzero(distance > half[owner])  # others are surely nearer to their own anchor
        nearer = np.sqrt(((points[open_rows] - points[far]) ** 2).sum(1))
        taken = nearer < distance[open_rows]
        owner[open_rows[taken]], distance[open_rows[taken]] = new, nearer[taken]
        centres.append(points[far])
    rows = np.argsort(owner, kind="stable")
    parts = np.split(rows, np.cumsum(np.bincount(owner, minlength=len(centres)))[:-1])
    return [part for part in parts if len(part)]


def _merged(points: np.ndarray, parts: list[np.ndarray]):
    """Nested pairs of part numbers, joined by the smallest common ball first."""
    middle = np.array([points[p].mean(0) for p in parts])
    radius = np.array([np.sqrt(((points[p] - m) ** 2).sum(1).max()) for p, m in zip(parts, middle)])
    size = np.array([len(p) for p in parts], float)
    trees: list = list(range(len(parts)))

    def common(i: int) -> np.ndarray:
        apart = np.sqrt(((middle - middle[i]) ** 2).sum(1))
        return np.maximum(np.maximum(radius, radius[i]), (apart + radius + radius[i]) / 2)

    cost = np.array([common(i) for i in range(len(parts))])
    np.fill_diagonal(cost, np.inf)
    for _ in range(len(parts) - 1):
        a, b = sorted(divmod(int(cost.argmin()), len(parts)))
        radius[a] = cost[a, b]
        middle[a] = (middle[a] * size[a] + middle[b] * size[b]) / (size[a] + size[b])
        size[a] += size[b]
        trees[a] = (trees[a], trees[b])
        gone = np.isinf(cost[a])
        cost[a] = common(a)
        cost[a, gone | (np.arange(len(parts)) == b)] = np.inf
        cost[:, a] = cost[a]
        cost[b], cost[:, b] = np.inf, np.inf
    return trees[0]


def build_tree(points: np.ndarray) -> MetricTree:
    """Tree over at least one point (rows of whole numbers)."""
    exact, points = points.astype(np.int64), points.astype(np.float64)
    order: list[np.ndarray] = []
    balls: list[list[int]] = []  # first, last, left, right
    placed = 0
    # A task is a set of rows to divide, or a nested pair of such sets, with the ball and side that await it.
    tasks: list = [(np.arange(len(points)), None, 0)]
    while tasks:
        tree, parent, side = tasks.pop()
        here = len(balls)
        if parent is not None:
            balls[parent][side] = here
        if isinstance(tree, np.ndarray) and len(tree) > LEAF_POINTS:
            parts = _anchors(points[tree], max(2, int(len(tree) ** 0.5)))
            if len(parts) > 1:
                rows = [tree[p] for p in parts]
                tree = _nested(_merged(points, rows), rows)
        if isinstance(tree, np.ndarray):
            balls.append([placed, placed + len(tree), -1, -1])
            order.append(tree)
            placed += len(tree)
        else:
            balls.append([placed, placed + _rows_of(tree), -1, -1])
            tasks += [(tree[1], here, 3), (tree[0], here, 2)]  # the left side is placed first
    rows = np.concatenate(order)
    first, last, left, right = np.array(balls, np.int64).T
    totals = np.concatenate([np.zeros((1, points.shape[1]), np.int64), exact[rows].cumsum(0)])
    sums = totals[last] - totals[first]
    middle = sums / (last - first)[:, None]
    sizes = last - first
    at = np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
    apart = ((points[rows][at] - np.repeat(middle, sizes, 0)) ** 2).sum(1)
    radius = np.sqrt(np.maximum.reduceat(apart, np.cumsum(sizes) - sizes)) * (1 + ROOM)
    return MetricTree(rows, first, last, left, right, sums, radius)


def _nested(tree, rows: list[np.ndarray]):
    return rows[tree] if isinstance(tree, int) else (_nested(tree[0], rows), _nested(tree[1], rows))


def _rows_of(tree) -> int:
    return len(tree) if isinstance(tree, np.ndarray) else _rows_of(tree[0]) + _rows_of(tree[1])


def nearest_entries(tree: MetricTree, points: np.ndarray, entries: np.ndarray,
                    codes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sum and number of the points nearest to each entry; ties go to the first entry.

    Walks down level by level.  A ball keeps only the entries that could be
    nearest to one of its points, and hands this list on to its halves.  Once
    one entry is left, it owns the ball.  ``codes``, if given, receives the
    entry of every point.
    """
    sums, counts = np.zeros(entries.shape, np.int64), np.zeros(len(entries), np.int64)
    _, distinct = np.unique(entries, axis=0, return_index=True)  # a later equal entry never wins a tie
    distinct.sort()
    real = entries.astype(np.float64)
    between = np.sqrt(((real[:, None] - real[None]) ** 2).sum(2))
    balls, open_entries = np.zeros(1, np.int64), distinct[None]
    allowed = np.ones(open_entries.shape, bool)
    while len(balls):
        size = tree.last[balls] - tree.first[balls]
        middle = tree.sums[balls] / size[:, None]
        apart = ((middle[:, None] - real[open_entries]) ** 2).sum(2)
        apart[~allowed] = np.inf
        best = apart.argmin(1)
        least = apart[np.arange(len(balls)), best]
        reach = 2 * tree.radius[balls, None] * between[open_entries[np.arange(len(balls)), best][:, None], open_entries]
        allowed &= apart - least[:, None] <= reach + ROOM * (1 + apart)
        owned = allowed.sum(1) == 1
        owners = open_entries[owned, best[owned]]
        np.add.at(sums, owners, tree.sums[balls[owned]])
        np.add.at(counts, owners, size[owned])
        if codes is not None:
            codes[_rows(tree, balls[owned])] = np.repeat(owners, size[owned])
        leaf = ~owned & (tree.left[balls] < 0)
        if leaf.any():
            rows = _rows(tree, balls[leaf])
            lists, marks = _shortened(open_entries[leaf], allowed[leaf])
            near = np.repeat(lists, size[leaf], 0)
            exact = ((points[rows][:, None] - entries[near]) ** 2).sum(2)
            exact[~np.repeat(marks, size[leaf], 0)] = np.iinfo(np.int64).max
            chosen = near[np.arange(len(rows)), exact.argmin(1)]
            np.add.at(sums, chosen, points[rows])
            counts += np.bincount(chosen, minlength=len(entries))
            if codes is not None:
                codes[rows] = chosen
        deeper = ~owned & ~leaf
        lists, marks = _shortened(open_entries[deeper], allowed[deeper])
        balls = np.concatenate([tree.left[balls[deeper]], tree.right[balls[deeper]]])
        open_entries, allowed = np.concatenate([lists, lists]), np.concatenate([marks, marks])
    return sums, counts


def _rows(tree: MetricTree, balls: np.ndarray) -> np.ndarray:
    """Rows of all points of the balls, ball after ball."""
    size = tree.last[balls] - tree.first[balls]
    return tree.order[np.arange(size.sum()) + np.repeat(tree.first[balls] - np.cumsum(size) + size, size)]


def _shortened(lists: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lists without the entries that are ruled out, in the same order, padded to the longest one."""
    if not len(lists):
        return lists, allowed
    width = int(allowed.sum(1).max())
    keep = np.argsort(~allowed, axis=1, kind="stable")[:, :width]
    return np.take_along_axis(lists, keep, 1), np.take_along_axis(allowed, keep, 1)
