"""Approximate nearest neighbours along several space-filling curves.

Vectors are rotated and cut into groups of coordinates. Each group orders all vectors along its
own shifted Hilbert curve, on which near points mostly stay near. The curves are cut into equal
ranges; a query looks through its own range and the neighbouring ones on every curve, scores the
vectors there by their true distance, and merges what it found.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credspark.llm.blocks import BLOCK_ROWS, first_copies, search_blocks, smallest, usable


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions along the Hilbert curve of points with integer coordinates below ``2**bits``.

    Works on all points at once: coordinates are turned and swapped from the highest bit down,
    Gray-coded, and their bits interleaved.
    """
    x = cells.astype(np.int64).T.copy()
    for low in ((1 << b) - 1 for b in range(bits - 1, 0, -1)):
        for axis in range(len(x)):
            high = (x[axis] & (low + 1)) != 0
            swap = np.where(high, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(high, low, swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    turn = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> b & 1, (1 << b) - 1, 0)
    x ^= turn
    keys = np.zeros(len(cells), dtype=np.int64)
    for b in range(bits - 1, -1, -1):
        for axis in x:
            keys = keys << 1 | (axis >> b & 1)
    return keys


class Curves(NamedTuple):
    """A rotation, each coordinate's quantiles and the keys that divide each curve."""

    rotation: np.ndarray
    edges: np.ndarray
    cuts: np.ndarray
    axes: int
    bits: int

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The range of each vector on each curve, one row a curve."""
        keys = curve_keys(vectors @ self.rotation, self.edges, self.axes, self.bits)
        return np.array([np.searchsorted(c, k, side="right") for c, k in zip(self.cuts, keys)])


def curve_keys(turned: np.ndarray, edges: np.ndarray, axes: int, bits: int) -> np.ndarray:
    """Every vector's key on every curve; each curve is shifted by its own part of a cell."""
    grid = np.array([np.searchsorted(e, x, side="right") for e, x in zip(edges, turned.T)]).T
    return np.array([hilbert_keys(grid[:, a:a + axes], bits)
                     for a in range(0, grid.shape[1], axes)])


def fit_curves(sample: np.ndarray, curves: int = 16, axes: int = 4, bits: int = 7,
               ranges: int = 36, seed: int = 0) -> Curves:
    """Fit curves to a sample of vectors: ``curves`` orderings of ``axes`` coordinates each.

    A range holds at least 64 of the sampled vectors, so small tables have fewer ranges.
    """
    random = np.random.default_rng(seed)
    size = sample.shape[1]
    turns = [np.linalg.qr(random.normal(size=(size, size)))[0]
             for _ in range(-(-curves * axes // size))]
    rotation = np.concatenate(turns, axis=1)[:, :curves * axes]
    turned = sample @ rotation
    shift = np.repeat(random.random(curves), axes) if len(sample) else np.zeros(curves * axes)
    marks = (np.arange(1, 1 << bits)[:, None] - shift * 0.5) / (1 << bits)
    edges = np.array([np.quantile(x, m) for x, m in zip(turned.T, marks.T)])
    keys = np.sort(curve_keys(turned, edges, axes, bits), axis=1)
    ranges = min(ranges, max(1, len(sample) // 64))
    cuts = keys[:, np.arange(1, ranges) * len(sample) // ranges]
    return Curves(rotation, edges, cuts, axes, bits)


def _nearest(top: int):
    def index(ids: np.ndarray, values: np.ndarray, offsets: np.ndarray):
        points = values.reshape(len(ids), -1)
        squares = (points * points).sum(axis=1)

        def search(own: int, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            square = float(query @ query)
            near = squares - 2 * (points @ query)
            near[ids == own] = np.inf
            slack = 1e-12 * (square + float(squares.max()))
            best = smallest(near, top, slack)
            best = best[ids[best] != own]
            far = np.sqrt(((points[best] - query) ** 2).sum(axis=1))
            order = np.argsort(far, kind="stable")[:top]
            return ids[best[order]], far[order]

        return search

    return index


def nearest(vectors: DataFrame, is_query: Column, top: int, sample_rows: int = 20_000,
            curves: int = 16, reach: int = 1, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``top`` nearest other rows found for each query, by Euclidean distance.

    ``vectors`` has ``id`` (long) and ``vector`` (array of numbers). Curves are fitted to at most
    ``sample_rows`` vectors, taken by a hash of their ids; every vector is indexed. A query visits
    its range and ``reach`` more on both sides of every curve. Returns ``query_id, rank, vec_id,
    score`` with ties to the smaller id. Vectors that are null, zero, hold null or non-finite
    components, or have another length than most, take no part.
    """
    rows = (vectors.where(usable(F.col("vector")) & F.col("id").isNotNull()
                          & F.exists("vector", lambda x: x != 0))
            .select("id", F.col("vector").cast("array<double>").alias("vector")))
    sizes = rows.groupBy(F.size("vector").alias("size")).count()
    common = sizes.orderBy(F.desc("count"), "size").first()
    if common is None:
        return rows.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == common["size"])
    distinct = first_copies(rows, top + 1)
    picked = (distinct.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("vector")
              .toArrow().column(0).combine_chunks())
    fitted = fit_curves(picked.flatten().to_numpy().reshape(len(picked), -1), curves)
    ranges = fitted.cuts.shape[1] + 1
    parts = max(1, -(-common["count"] // (ranges * block_rows)))

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch.column(1).flatten().to_numpy()
            found = fitted.cells(flat.reshape(batch.num_rows, -1)).T.astype(np.int32)
            found = pa.ListArray.from_arrays(
                np.arange(0, found.size + 1, found.shape[1], dtype=np.int32), found.ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), found],
                                             ["id", "vector", "cells"])

    def on_curves(own: DataFrame) -> DataFrame:
        placed = own.select("id", "vector").mapInArrow(
            cells, "id long, vector array<double>, cells array<int>")
        return placed.select("id", "vector", F.posexplode("cells").alias("curve", "cell"))

    def block(cell: Column, part: Column) -> Column:
        return (F.col("curve") * ranges + cell) * parts + part

    candidates = on_curves(distinct).withColumn(
        "block", block(F.col("cell"), F.pmod(F.hash("id"), F.lit(parts))))
    near = F.sequence(F.greatest(F.col("cell") - reach, F.lit(0)),
                      F.least(F.col("cell") + reach, F.lit(ranges - 1)))
    queries = (on_curves(rows.where(is_query))
               .withColumn("cell", F.explode(near))
               .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
               .withColumn("block", block(F.col("cell"), F.col("part"))))
    return search_blocks(candidates, queries, top, "double", _nearest(top), lowest=True)
