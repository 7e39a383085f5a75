"""Dropping lines that many documents share, kept up to date as documents come and go.

An exact table counts the documents of every line. Lines that reach the threshold are also held
in cuckoo filters, one for each shard of line keys, which can forget a line again. Documents'
lines are checked against the small filters first; only the few that pass meet the exact table.
Adding or removing documents adds to the counts, and moves just those lines in or out of the
filters that cross the threshold, so every step can be taken back.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credspark.session import store

SLOTS = 4
#: Parts into which documents are divided when lines meet a filter, so that no task gets all
#: occurrences of a line that is everywhere.
SALTS = 16


class CuckooFilter:
    """A set of 16-byte keys that remembers a 16-bit mark of each, and can forget it.

    A mark stands in one of two buckets; each can be found from the other and the mark. Marks
    that find no place after many moves are kept in a list, so none is ever lost.
    """

    def __init__(self, marks: np.ndarray, spare: list[tuple[int, int]]) -> None:
        self.marks, self.spare = marks, spare

    @classmethod
    def sized(cls, n: int) -> CuckooFilter:
        """An empty filter with room for about ``n`` keys."""
        buckets = 1 << max(1, int(np.ceil(np.log2(max(n, 1) / SLOTS / 0.8))))
        return cls(np.zeros((buckets, SLOTS), dtype=np.uint16), [])

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = np.frombuffer(keys.tobytes(), dtype="<u8").reshape(-1, 2)
        marks = (words[:, 0] & np.uint64(0xFFFF)) | np.uint64(1)  # zero marks an empty slot
        mask = np.uint64(len(self.marks) - 1)
        first = words[:, 1] & mask
        return marks, first, first ^ (self._turn(marks) & mask)

    @staticmethod
    def _turn(marks: np.ndarray) -> np.ndarray:
        return (marks * np.uint64(0x5BD1E995)) >> np.uint64(7)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Whether each of the ``(n, 16)`` keys may be in the set; members always are."""
        marks, first, second = self._places(keys)
        found = ((self.marks[first] == marks[:, None]).any(axis=1)
                 | (self.marks[second] == marks[:, None]).any(axis=1))
        if self.spare:
            spare = set(self.spare)
            found |= [(int(b), int(m)) in spare or (int(c), int(m)) in spare
                      for m, b, c in zip(marks, first, second)]
        return found

    def insert(self, keys: np.ndarray) -> None:
        """Add keys that aren't in the set yet."""
        for mark, first, second in zip(*(x.tolist() for x in self._places(keys))):
            bucket = first if 0 in self.marks[first] else second
            for move in range(200):
                free = np.flatnonzero(self.marks[bucket] == 0)
                if len(free):
                    self.marks[bucket, free[0]] = mark
                    break
                slot = (mark + move) % SLOTS
                mark, self.marks[bucket, slot] = int(self.marks[bucket, slot]), mark
                turn = int(self._turn(np.array([mark], dtype=np.uint64))[0])
                bucket ^= turn & (len(self.marks) - 1)
            else:
                self.spare.append((bucket, mark))

    def delete(self, keys: np.ndarray) -> None:
        """Take out keys that are in the set."""
        for mark, first, second in zip(*(x.tolist() for x in self._places(keys))):
            for bucket in (first, second):
                there = np.flatnonzero(self.marks[bucket] == mark)
                if len(there):
                    self.marks[bucket, there[0]] = 0
                    break
                if (bucket, mark) in self.spare:
                    self.spare.remove((bucket, mark))
                    break

    def to_bytes(self) -> bytes:
        spare = np.array(self.spare, dtype="<u4").reshape(-1, 2)
        return np.uint32(len(self.marks)).tobytes() + self.marks.tobytes() + spare.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        n = int(np.frombuffer(data, "<u4", 1)[0])
        marks = np.frombuffer(data, np.uint16, n * SLOTS, 4).reshape(n, SLOTS).copy()
        spare = np.frombuffer(data, "<u4", offset=4 + 2 * n * SLOTS).reshape(-1, 2)
        return cls(marks, [tuple(x) for x in spare.tolist()])


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """The key of a line without surrounding ASCII white space and ASCII case; None for lines
    shorter than ``min_chars`` characters."""
    plain = line.strip().lower()
    if len(plain) < min_chars or len(plain) < 4 * min_chars and len(
            plain.decode("utf-8", "replace")) < min_chars:
        return None
    return blake2b(plain, digest_size=16).digest()


def document_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """``doc_id, key``: every distinct line key of each document, one row each."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys = [], []
            for i, text in enumerate(batch.column(1).cast(pa.binary()).to_pylist()):
                own = {line_key(line, min_chars) for line in (text or b"").split(b"\n")} - {None}
                rows.extend([i] * len(own))
                keys.extend(own)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(keys, pa.binary())],
                ["doc_id", "key"])

    return docs.select("doc_id", "text").mapInArrow(split, f"doc_id {kind}, key binary")


def _keys(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), dtype=np.uint8).reshape(-1, 16)


class LineIndex(NamedTuple):
    """Line counts ``key, n_docs`` and the filters ``shard, filter`` of lines to drop."""

    counts: DataFrame
    filters: DataFrame
    min_docs: int
    min_chars: int
    shards: int

    @classmethod
    def empty(cls, like: DataFrame, min_docs: int, min_chars: int = 1,
              shards: int = 64) -> LineIndex:
        """An index without documents. ``shards`` should grow with the number of shared lines."""
        spark = like.sparkSession
        return cls(spark.createDataFrame([], "key binary, n_docs long"),
                   spark.createDataFrame([], "shard int, filter binary"),
                   min_docs, min_chars, shards)

    def _shard(self):
        return F.pmod(F.hash("key"), F.lit(self.shards)).cast("int")

    def _changed(self, docs: DataFrame, sign: int) -> LineIndex:
        change = document_lines(docs, self.min_chars).select(
            "key", F.lit(0).cast("long").alias("old"), F.lit(sign).cast("long").alias("new"))
        before = self.counts.select("key", F.col("n_docs").alias("old"),
                                    F.col("n_docs").alias("new"))
        merged = store(before.unionByName(change).groupBy("key")
                       .agg(F.sum("old").alias("old"), F.sum("new").alias("n_docs"))
                       .where((F.col("n_docs") > 0) | (F.col("old") > 0)),
                       "line_counts", spread=False)
        was, now = F.col("old") >= self.min_docs, F.col("n_docs") >= self.min_docs
        # A filter that gets too full starts again, larger, with all its lines from the counts.
        slots = F.octet_length("filter") / 2
        full = F.broadcast(  # at most one row for each shard
            merged.where(now).groupBy(self._shard().alias("shard")).agg(F.count("*").alias("n"))
            .join(self.filters, "shard").where(F.col("n") > 0.9 * slots)
            .select("shard", F.lit(True).alias("full")))
        fresh = F.coalesce("full", F.lit(False))
        crossed = (merged.withColumn("shard", self._shard()).join(full, "shard", "left")
                   .where(F.when(fresh, now).otherwise(was != now))
                   .select("shard", "key", now.alias("enters")))
        usable = self.filters.join(full, "shard", "left_anti")

        def move(old: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
            own = (CuckooFilter.from_bytes(old["filter"].iloc[0]) if len(old)
                   else CuckooFilter.sized(2 * len(changes)))
            own.delete(_keys(changes["key"][~changes["enters"]]))
            own.insert(_keys(changes["key"][changes["enters"]]))
            shard = (old if len(old) else changes)["shard"].iloc[0]
            return pd.DataFrame({"shard": [shard], "filter": [own.to_bytes()]})

        filters = store(usable.groupBy("shard").cogroup(crossed.groupBy("shard"))
                        .applyInPandas(move, "shard int, filter binary"),
                        "line_filters", spread=False)
        return self._replace(counts=merged.where("n_docs > 0").select("key", "n_docs"),
                             filters=filters)

    def add(self, docs: DataFrame) -> LineIndex:
        """The index with the lines of ``docs`` counted in; every row is a document."""
        return self._changed(docs, 1)

    def remove(self, docs: DataFrame) -> LineIndex:
        """The index without ``docs``, which must have been added with the same texts."""
        return self._changed(docs, -1)

    def shared_lines(self, docs: DataFrame) -> DataFrame:
        """``doc_id, keys``: the lines of each document that are to be dropped, if any."""
        kind = docs.schema["doc_id"].dataType.simpleString()
        lines = document_lines(docs, self.min_chars).select(
            self._shard().alias("shard"), F.pmod(F.hash("doc_id"), F.lit(SALTS)).alias("salt"),
            F.lit(None).cast("binary").alias("filter"), "doc_id", "key")
        filters = self.filters.select(
            "shard", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"), "filter",
            F.lit(None).cast(kind).alias("doc_id"), F.lit(None).cast("binary").alias("key"))

        def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, shard = None, None
            for batch in batches:
                shards = batch.column(0).to_numpy()
                is_filter = batch.column(2).is_valid().to_numpy(zero_copy_only=False)
                cuts = np.flatnonzero((np.diff(shards) != 0) | is_filter[1:] | is_filter[:-1]) + 1
                for a, b in zip([0, *cuts], [*cuts, len(shards)]):
                    if a == b:
                        continue
                    if is_filter[a]:
                        own = CuckooFilter.from_bytes(batch.column(2)[a].as_py())
                        shard = shards[a]
                    elif shards[a] == shard:
                        part = batch.slice(a, b - a).select(["doc_id", "key"])
                        keys = _keys(part.column(1).to_pylist())
                        yield part.filter(pa.array(own.contains(keys)))

        order = ["shard", "salt", F.col("filter").isNull()]
        spread = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        passed = (filters.unionByName(lines).repartition(spread, "shard", "salt")
                  .sortWithinPartitions(*order).mapInArrow(check, f"doc_id {kind}, key binary"))
        exact = self.counts.where(F.col("n_docs") >= self.min_docs).select("key")
        return passed.join(exact, "key").groupBy("doc_id").agg(F.collect_set("key").alias("keys"))

    def drop_lines(self, docs: DataFrame) -> DataFrame:
        """``docs`` with the remaining lines as ``text``, and ``n_lines, n_dropped``.

        A null or empty text is one empty line. Lines are split at line feeds and joined by them
        again. ``doc_id`` may be null or repeated.
        """
        min_chars = self.min_chars

        @F.arrow_udf("text string, n_lines long, n_dropped long")
        def keep(texts: pa.Array, dropped: pa.Array) -> pa.Array:
            kept, n_lines, n_dropped = [], [], []
            for text, keys in zip(texts.cast(pa.binary()).to_pylist(), dropped.to_pylist()):
                lines = (text or b"").split(b"\n")
                keys = set(keys or ())
                left = [x for x in lines if line_key(x, min_chars) not in keys] if keys else lines
                kept.append(b"\n".join(left))
                n_lines.append(len(lines))
                n_dropped.append(len(lines) - len(left))
            return pa.StructArray.from_arrays(
                [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n_lines, pa.int64()),
                 pa.array(n_dropped, pa.int64())], ["text", "n_lines", "n_dropped"])

        shared = self.shared_lines(docs).select(F.col("doc_id").alias("_doc"), "keys")
        found = docs.join(shared, docs["doc_id"].eqNullSafe(F.col("_doc")), "left").withColumn(
            "_kept", keep("text", "keys"))
        columns = [F.col("_kept.text").alias("text") if c == "text" else docs[c]
                   for c in docs.columns if c not in ("n_lines", "n_dropped")]
        return found.select(*columns, "_kept.n_lines", "_kept.n_dropped")
