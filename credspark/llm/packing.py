"""Packing documents into training sequences of a fixed length, by patterns.

Documents become token pieces no longer than a sequence. How many pieces there are of each
length is all that the packing needs to know: a table of at most ``capacity`` counts. From it
the driver works out a packing plan: patterns of up to four documents that fill a sequence
are fitted to the counts by non-negative least squares and rounded down, each pattern is laid
out with actual lengths whose last member fits best, and the lengths left over go to the
fullest sequence that has room. The plan is a list of runs ("pieces 0 to 799 of length 731 go
to sequences 5000 to 5799 at offset 2048"), whose number depends on the number of distinct
lengths and not on the data, so every piece finds its place by its number among those of its
length. Nothing larger than the counts reaches the driver.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from credspark.llm.tokens import tokenizer
from credspark.session import store

#: Steps into which a sequence is divided when patterns are fitted.
STEPS = 64


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int,
                 keep_ids: bool = False, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Cut every document's token ids into pieces of at most ``capacity``.

    Returns ``doc_id, piece, start, length, ids_crc32`` plus ``task`` and ``nth``, which number
    the pieces of each length, and with ``keep_ids`` the ids themselves as little-endian
    unsigned 32-bit integers. A null or empty text has the end id alone. The result depends on
    how rows are dealt to tasks, so store it before using ``task`` and ``nth``.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    schema = (f"{id_col} {kind}, piece int, start long, length long, ids_crc32 long, "
              "task int, nth long") + (", ids binary" if keep_ids else "")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = tokenizer(tokenizer_path)
        task = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                row, piece, start, length, crc, nth, ids = [], [], [], [], [], [], []
                texts = part.column(1).cast(pa.binary()).to_pylist()
                for i, all_ids in enumerate(known.ids(texts, end_id)):
                    for k, begin in enumerate(range(0, len(all_ids), capacity)):
                        own = all_ids[begin:begin + capacity]
                        row.append(i)
                        piece.append(k)
                        start.append(begin)
                        length.append(len(own))
                        crc.append(zlib.crc32(own))
                        nth.append(seen[len(own)])
                        seen[len(own)] += 1
                        if keep_ids:
                            ids.append(own.tobytes())
                columns = [part.column(0).take(pa.array(row, pa.int64())),
                           pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                           pa.array(length, pa.int64()), pa.array(crc, pa.int64()),
                           pa.array([task] * len(row), pa.int32()), pa.array(nth, pa.int64())]
                names = [id_col, "piece", "start", "length", "ids_crc32", "task", "nth"]
                if keep_ids:
                    columns.append(pa.array(ids, pa.binary()))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select(id_col, text_col).mapInArrow(cut, schema)


def nonnegative_fit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The ``x >= 0`` with the smallest ``|a x - b|``, by active sets."""
    x = np.zeros(a.shape[1])
    free = np.zeros(a.shape[1], dtype=bool)
    for _ in range(3 * len(b)):
        pull = a.T @ (b - a @ x)
        pull[free] = -np.inf
        best = int(pull.argmax()) if len(pull) else -1
        if best < 0 or pull[best] <= 1e-9 * max(1.0, np.abs(b).max()):
            break
        free[best] = True
        while free.any():
            trial = np.zeros_like(x)
            trial[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            low = free & (trial <= 1e-12)
            if not low.any():
                x = trial
                break
            gap = np.maximum(x[low] - trial[low], 1e-300)
            x = x + (x[low] / gap).min() * (trial - x)
            free &= x > 1e-12
            x[~free] = 0
    return x


def patterns(steps: int = STEPS) -> list[tuple[int, ...]]:
    """Every way to fill ``steps`` with two to four documents, largest first."""
    found = [(a, steps - a) for a in range(steps // 2 + steps % 2, steps)]
    for a in range(1, steps):
        for b in range(1, min(a, steps - a) + 1):
            c = steps - a - b
            if 1 <= c <= b:
                found.append((a, b, c))
            for c in range(1, min(b, steps - a - b) + 1):
                if 1 <= steps - a - b - c <= c:
                    found.append((a, b, c, steps - a - b - c))
    return found


class _Layout:
    """Runs of pieces placed so far, and the pieces of each length that still wait."""

    def __init__(self, counts: np.ndarray) -> None:
        self.left = counts.astype(np.int64).copy()
        self.used = np.zeros_like(self.left)
        self.runs: list[tuple[int, int, int, int]] = []
        self.sequences = 0
        self.room: dict[int, list[tuple[int, int]]] = {}

    def place(self, length: int, n: int, sequence: int, offset: int) -> None:
        self.runs.append((length, int(self.used[length]), sequence, offset))
        self.used[length] += n
        self.left[length] -= n

    def longest(self, most: int, least: int = 1) -> int:
        """The longest waiting length from ``least`` to ``most``, or 0."""
        at = np.flatnonzero(self.left[least:most + 1]) if most >= least else []
        return int(at[-1]) + least if len(at) else 0

    def open(self, lengths: list[int], n: int) -> None:
        """``n`` new sequences that hold ``lengths``."""
        offset = 0
        for length in lengths:
            self.place(length, n, self.sequences, offset)
            offset += length
        self.room.setdefault(len(self.left) - 1 - offset, []).append((self.sequences, n))
        self.sequences += n


def packing_plan(counts: np.ndarray) -> np.ndarray:
    """Runs ``(length, first, sequence, offset)`` that place every piece.

    ``counts[l]`` is the number of pieces of length ``l``; its last index is the capacity.
    Piece number ``r`` of length ``l`` belongs to the last run of that length with
    ``first <= r``, in sequence ``sequence + r - first``. Runs come in order of length and
    first.
    """
    capacity = len(counts) - 1
    lay = _Layout(counts)
    if lay.left[capacity]:
        lay.open([capacity], int(lay.left[capacity]))
    width = -(-capacity // STEPS)
    binned = np.bincount(-(-np.arange(capacity + 1) // width), weights=lay.left,
                         minlength=STEPS + 1)[:STEPS + 1]
    forms = [f for f in patterns() if all(binned[part] for part in f)]
    uses = np.zeros((STEPS + 1, len(forms)))
    for k, form in enumerate(forms):
        np.add.at(uses[:, k], list(form), 1)
    repeats = np.floor(nonnegative_fit(uses, binned) + 1e-6).astype(np.int64)
    for k in sorted(np.flatnonzero(repeats), key=lambda k: forms[k], reverse=True):
        n = int(repeats[k])
        while n:
            lengths, room, taken = [], capacity, {}
            for j, part in enumerate(forms[k]):
                last = j == len(forms[k]) - 1
                length = lay.longest(min(room, capacity if last else part * width))
                while length and lay.left[length] <= taken.get(length, 0):
                    length = lay.longest(length - 1)
                if not length:
                    break
                lengths.append(length)
                taken[length] = taken.get(length, 0) + 1
                room -= length
            if len(lengths) < len(forms[k]) or room > width // 4:
                break  # the rest of this pattern's pieces wait for the best fit below
            now = min(n, *(int(lay.left[x]) // m for x, m in taken.items()))
            lay.open(lengths, now)
            n -= now
    while length := lay.longest(capacity):
        waiting = int(lay.left[length])
        fits = [r for r, groups in lay.room.items() if r >= length and groups]
        if fits:
            room = min(fits)
            sequence, n = lay.room[room].pop()
            now = min(n, waiting)
            lay.place(length, now, sequence, capacity - room)
            lay.room.setdefault(room - length, []).append((sequence, now))
            if n > now:
                lay.room[room].append((sequence + now, n - now))
        else:
            each = min(capacity // length, waiting)
            lay.open([length] * each, waiting // each)
    runs = np.array(lay.runs, dtype=np.int64).reshape(-1, 4)
    return runs[np.lexsort((runs[:, 1], runs[:, 0]))]


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every piece a ``sequence_id`` and the ``offset`` where it starts there.

    ``pieces`` is a stored result of ``token_pieces``; its other columns stay. Pieces of a
    sequence follow each other without gaps from offset 0. Repeated documents are packed each
    time; an empty table gives an empty result.
    """
    by_task = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]  # at most one row for each length up to capacity
    runs = packing_plan(counts)
    most = int(counts.max()) + 1
    keys = runs[:, 0] * most + runs[:, 1]

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(
        Window.unboundedPreceding, -1)
    before = by_task.select(
        "task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = (pieces.join(before, ["task", "length"])
              .withColumn("nth", F.col("nth") + F.col("before")).drop("before", "task"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, nth: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, length.to_numpy() * most + nth.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": runs[at, 2] + nth.to_numpy() - runs[at, 1],
                             "offset": runs[at, 3]})

    kept = [c for c in pieces.columns if c not in ("task", "nth")]
    return (placed.withColumn("place", place("length", "nth"))
            .select(*kept, "place.sequence_id", "place.offset"))


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int,
                   keep_ids: bool = False) -> DataFrame:
    """Tokenize, cut and pack documents; see ``token_pieces`` and ``pack``."""
    pieces = store(token_pieces(docs, tokenizer_path, end_id, capacity, keep_ids),
                   "token_pieces", spread=False)
    return pack(pieces, capacity)


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves, from pieces that kept their ids.

    Returns ``sequence_id, ids``: little-endian unsigned 32-bit ids, at most one capacity long.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda all_ids, part: F.concat(all_ids, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))
