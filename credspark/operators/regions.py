"""Regions of a space with about equally many points each, to search neighbours region by region."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Regions:
    """Halvings of a space. Part 0 is all of it; ``halves`` names the two parts of a part, which
    ``cut`` on ``axis`` divides (up to the cut, and beyond). Parts that are not halved have axis -1
    and are the regions, numbered by ``region``. ``low`` and ``high`` bound each part."""

    axis: np.ndarray
    cut: np.ndarray
    halves: np.ndarray
    region: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def holding(self, points: np.ndarray) -> np.ndarray:
        """The region of each point; one without the coordinate of a cut counts as below it."""
        part = np.zeros(len(points), int)
        moving = np.flatnonzero(self.axis[part] >= 0)
        while len(moving):
            at = part[moving]
            beyond = points[moving, self.axis[at]] > self.cut[at]
            part[moving] = self.halves[at, beyond.astype(int)]
            moving = moving[self.axis[part[moving]] >= 0]
        return self.region[part]

    def within(self, points: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of points beside each region that comes within their limit, a squared distance.
        Coordinates that a point lacks do not part it from any region."""
        who, part = np.arange(len(points)), np.zeros(len(points), int)
        found = []
        while len(who):
            whole = self.axis[part] < 0
            found.append((who[whole], self.region[part[whole]]))
            who, part = np.repeat(who[~whole], 2), self.halves[part[~whole]].ravel()
            gap = np.fmax(np.maximum(self.low[part] - points[who], points[who] - self.high[part]), 0.0)
            near = (gap * gap).sum(axis=1) <= limits[who]
            who, part = who[near], part[near]
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (who, part)


def fit_regions(points: np.ndarray, rows: float, first: int = 0) -> Regions:
    """Halve the widest coordinate of ``points`` until no part holds more than ``rows`` of them,
    or those it holds are alike. Regions are numbered from ``first``."""
    dims = points.shape[1]
    axis, cut, halves = [-1], [0.0], [(0, 0)]
    low, high = [np.full(dims, -np.inf)], [np.full(dims, np.inf)]
    todo = [(0, np.nan_to_num(points))]
    while todo:
        part, held = todo.pop()
        if len(held) <= max(rows, 1):
            continue
        tenth = len(held) // 10
        ordered = np.sort(held, axis=0)
        widths = ordered[len(held) - 1 - tenth] - ordered[tenth]
        if not widths.any():
            widths = ordered[-1] - ordered[0]
        along = int(widths.argmax())
        if widths[along] <= 0:
            continue
        x = ordered[:, along]
        middle = x[(len(x) - 1) // 2]
        if middle == x[-1]:
            middle = x[x < middle][-1]
        beyond = held[:, along] > middle
        axis[part], cut[part], halves[part] = along, middle, (len(axis), len(axis) + 1)
        for side in (held[~beyond], held[beyond]):
            todo.append((len(axis), side))
            axis.append(-1)
            cut.append(0.0)
            halves.append((0, 0))
            low.append(low[part].copy())
            high.append(high[part].copy())
        high[-2][along] = low[-1][along] = middle
    axis = np.array(axis)
    return Regions(axis, np.array(cut), np.array(halves), first + np.cumsum(axis < 0) - 1,
                   np.array(low), np.array(high))


def squared_distances(points: np.ndarray, others: np.ndarray, cells: int = 1 << 18):
    """Squared distances between points and others that all lack the same coordinates, some points
    at a time: their places and a row for each. Only coordinates that both have count; with s of d,
    the sum of squares is multiplied by d / s. Points that share none are left out."""
    dims = points.shape[1]
    shared = ~np.isnan(points) & ~np.isnan(others[:1])
    kind = shared @ (1 << np.arange(dims))
    columns = np.ascontiguousarray(others.T)
    step = max(1, cells // len(others))
    for code in np.unique(kind[kind > 0]):
        alike = np.flatnonzero(kind == code)
        along = [j for j in range(dims) if code >> j & 1]
        for at in range(0, len(alike), step):
            some = alike[at:at + step]
            total = np.zeros((len(some), len(others)))
            for j in along:
                gap = points[some, j, None] - columns[j]
                gap *= gap
                total += gap
            total *= dims / len(along)
            yield some, total
