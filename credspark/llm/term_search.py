"""Exact top-k inner products, one term at a time.

Candidates are kept as postings: for each term, the rows that have it and their weights. A
query's terms scatter their weighted postings into a dense array of scores, from which the best
are selected. Every candidate is scored, so the result is exact.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credspark.llm.blocks import BLOCK_ROWS, first_copies, search_blocks, smallest, usable


def quantized(vector: Column, scale: int) -> Column:
    """Integer weights ``floor(scale * x)``, with ``x`` as a double."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale))))


def _postings(top: int):
    def index(ids: np.ndarray, weights: np.ndarray, offsets: np.ndarray):
        n = len(ids)
        lengths = np.diff(offsets)
        rows = np.repeat(np.arange(n), lengths)
        terms = np.arange(len(weights)) - np.repeat(offsets[:-1], lengths)
        there = weights != 0
        order = np.argsort(terms[there], kind="stable")
        rows, weights, terms = rows[there][order], weights[there][order], terms[there][order]
        starts = np.searchsorted(terms, np.arange(int(lengths.max(initial=0)) + 1))

        def search(own: int, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            scores = np.zeros(n, dtype=np.int64)
            for term in np.flatnonzero(query[:len(starts) - 1]):
                a, b = starts[term], starts[term + 1]
                at = slice(None) if b - a == n else rows[a:b]
                scores[at] += query[term] * weights[a:b]
            others = np.flatnonzero(ids != own)
            best = others[smallest(-scores[others], top)]
            best = best[np.argsort(-scores[best], kind="stable")[:top]]
            return ids[best], scores[best]

        return search

    return index


def top_products(vectors: DataFrame, is_query: Column, top: int,
                 block_rows: int = BLOCK_ROWS, slice_rows: int = 4 * BLOCK_ROWS) -> DataFrame:
    """The ``top`` largest inner products of each query with every other row.

    ``vectors`` has ``id`` (long) and ``vector`` (array of long). Returns ``query_id, rank,
    vec_id, score`` with ties to the smaller id. A missing component counts as zero; null
    vectors and null components take no part. With fewer candidates all are returned. A task
    compares about ``slice_rows`` queries with ``block_rows`` candidates.
    """
    rows = vectors.where(F.coalesce(
        F.forall("vector", lambda x: x.isNotNull()), F.lit(False)) & F.col("id").isNotNull())
    candidates = first_copies(rows, top + 1)
    blocks = max(1, -(-candidates.count() // block_rows))
    candidates = candidates.withColumn("block", F.pmod(F.hash("id"), F.lit(blocks)))
    asked = rows.where(is_query)
    slices = max(1, -(-asked.count() // slice_rows))
    queries = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    return search_blocks(candidates, queries, top, "long", _postings(top), lowest=False,
                         slices=slices)


def top_embedding_products(embeddings: DataFrame, scale: int, every: int, top: int) -> DataFrame:
    """``top_products`` over an embedding table's quantized vectors, for every ``every``-th id."""
    rows = embeddings.where(usable(F.col("embedding"))).select(
        F.col("vec_id").alias("id"), quantized(F.col("embedding"), scale).alias("vector"))
    return top_products(rows, F.pmod("id", F.lit(every)) == 0, top)
