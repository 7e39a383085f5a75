"""Searching vectors in blocks: each block's candidates are indexed once, then queries stream by.

Rows of one block reach the same task, candidates first. The task keeps an index of one block at
a time and one Arrow batch of queries, however many queries there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Candidates in a block. An index and its scores fit in a Python worker many times over.
BLOCK_ROWS = 8192


def usable(vector: Column) -> Column:
    """Whether a vector and all its components are there and finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def first_copies(rows: DataFrame, most: int) -> DataFrame:
    """Of equal vectors, the ``most`` with the smallest ids.

    Equal vectors tie in every search and ties go to the smaller id, so a search for fewer than
    ``most`` results never needs the others.
    """
    copies = Window.partitionBy("vector").orderBy("id")
    return rows.withColumn("_copy", F.row_number().over(copies)).where(
        F.col("_copy") <= most).drop("_copy")


def search_blocks(candidates: DataFrame, queries: DataFrame, top: int, value_type: str,
                  index: Callable, lowest: bool, slices: int = 1) -> DataFrame:
    """The ``top`` candidates of every query over all the blocks that it visits.

    Both tables have ``block, id, vector``; a query appears once for each of its blocks.
    ``index(ids, values, offsets)`` prepares a block (ids ascending) and returns a function from
    a query's id and vector to the positions and scores of its best candidates. With ``slices``,
    a block's queries are divided among so many tasks, each with its own index. Returns
    ``query_id, rank, vec_id, score``; ties go to the smaller ``vec_id``.
    """
    part = F.pmod(F.xxhash64("id"), F.lit(slices))
    copies = F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))
    rows = (candidates.select("block", copies.alias("part"), F.lit(0).alias("role"), "id", "vector")
            .unionByName(queries.select("block", part.cast("int").alias("part"),
                                        F.lit(1).alias("role"), "id", "vector"))
            .withColumn("block", F.col("block") * slices + F.col("part")).drop("part"))
    spread = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = ["query_id", "vec_id", "score"]
    kind = pa.int64() if value_type == "long" else pa.float64()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, parts, search = None, [], None
        for batch in batches:
            keys, roles = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            cuts = np.flatnonzero((np.diff(keys) != 0) | (np.diff(roles) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(keys)]):
                if a == b:
                    continue
                if keys[a] != block:
                    block, parts, search = keys[a], [], None
                part = batch.slice(a, b - a)
                if roles[a] == 0:
                    parts.append(part)
                    continue
                if search is None:
                    if not parts:
                        continue
                    ids = pa.concat_arrays([p.column(2) for p in parts]).to_numpy()
                    vectors = pa.concat_arrays([p.column(3) for p in parts])
                    search = index(ids, vectors.flatten().to_numpy(),
                                   vectors.offsets.to_numpy() - vectors.offsets[0].as_py())
                    parts = []
                found = [[], [], []]
                vectors = part.column(3)
                flat = vectors.flatten().to_numpy()
                at = vectors.offsets.to_numpy() - vectors.offsets[0].as_py()
                for i, query in enumerate(part.column(2).to_numpy()):
                    best, scores = search(query, flat[at[i]:at[i + 1]])
                    found[0].append(np.full(len(best), query))
                    found[1].append(best)
                    found[2].append(scores)
                columns = [np.concatenate(x) for x in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                     pa.array(columns[2], kind)], names)

    found = (rows.repartition(spread, "block").sortWithinPartitions("block", "role", "id")
             .mapInArrow(run, f"query_id long, vec_id long, score {value_type}").distinct())
    score = F.col("score").asc() if lowest else F.col("score").desc()
    order = Window.partitionBy("query_id").orderBy(score, "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))


def smallest(scores: np.ndarray, top: int, slack: float = 0) -> np.ndarray:
    """Positions of the ``top`` smallest scores and of all others within ``slack`` of the last."""
    if len(scores) <= top:
        return np.arange(len(scores))
    return np.flatnonzero(scores <= np.partition(scores, top - 1)[top - 1] + slack)
