"""Token ids kept as wavelet matrices: one compressed, searchable file for each shard.

A shard's ids are renumbered by the ids that occur in it and split into bit-planes. Each plane
is sorted stably by the plane before it, so that counting ones up to a position (rank) and
finding the n-th one (select) answer from the same few bits: which id stands at a position, how
often an id occurs before it, and where its n-th occurrence is. With fewer planes than an id has
bits, the file is also a fraction of the plain ids' size.
"""

from __future__ import annotations

import io
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credspark.functions.quantiles import running_totals
from credspark.llm.storage import open_folder
from credspark.llm.tokens import tokenizer
from credspark.session import store, table_path

MAGIC = b"WVMX0001"
#: Bits between two stored running counts of a plane.
BLOCK = 512


class WaveletMatrix:
    """A sequence of ids that answers access, rank and select from its bit-planes."""

    def __init__(self, symbols: np.ndarray, planes: np.ndarray, n: int) -> None:
        self.symbols, self.planes, self.n = symbols, planes, n
        padded = np.pad(planes, ((0, 0), (0, -planes.shape[1] % (BLOCK // 8))))
        by_block = np.bitwise_count(padded.view("<u8")).reshape(
            len(planes), -1, BLOCK // 64).sum(axis=2, dtype=np.int64)
        self._before = np.pad(np.cumsum(by_block, axis=1), ((0, 0), (1, 0)))
        self._zeros = n - self._before[:, -1]

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        """Build the matrix of a sequence of vocabulary ids."""
        present = np.zeros(int(ids.max()) + 1 if len(ids) else 0, dtype=bool)
        present[ids] = True
        symbols = np.flatnonzero(present)
        depth = max(1, (len(symbols) - 1).bit_length()) if len(symbols) else 1
        small = np.uint16 if depth <= 16 else np.uint32
        codes = (np.cumsum(present) - 1).astype(small)[ids]
        planes = np.zeros((depth, -(-len(ids) // 8)), dtype=np.uint8)
        for level in range(depth):
            bit = (codes & small(1 << (depth - 1 - level))) != 0
            planes[level] = np.packbits(bit, bitorder="little")
            codes = np.concatenate([np.compress(~bit, codes), np.compress(bit, codes)])
        return cls(symbols.astype("<u4"), planes, len(ids))

    def _ones(self, level: int, position: int) -> int:
        """Ones of a plane before a position."""
        block = position // BLOCK
        start = block * BLOCK // 8
        whole = self.planes[level, start:position // 8]
        ones = int(self._before[level, block]) + int(np.bitwise_count(whole).sum())
        if position % 8:
            ones += (int(self.planes[level, position // 8]) & ((1 << position % 8) - 1)).bit_count()
        return ones

    def _code(self, token: int) -> int | None:
        at = int(np.searchsorted(self.symbols, token))
        return at if at < len(self.symbols) and self.symbols[at] == token else None

    def access(self, position: int) -> int:
        """The id at a position."""
        if not 0 <= position < self.n:
            raise IndexError(position)
        code = 0
        for level in range(len(self.planes)):
            bit = self.planes[level, position // 8] >> (position % 8) & 1
            ones = self._ones(level, position)
            position = int(self._zeros[level]) + ones if bit else position - ones
            code = code << 1 | int(bit)
        return int(self.symbols[code])

    def _range(self, code: int, end: int) -> tuple[int, int]:
        """Where the occurrences before ``end`` of a code stand below the last plane."""
        start = 0
        for level in range(len(self.planes)):
            first, last = self._ones(level, start), self._ones(level, end)
            if code >> (len(self.planes) - 1 - level) & 1:
                start, end = int(self._zeros[level]) + first, int(self._zeros[level]) + last
            else:
                start, end = start - first, end - last
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """How often an id occurs before ``end`` (in the whole sequence without it)."""
        code = self._code(token)
        if code is None:
            return 0
        start, last = self._range(code, self.n if end is None else min(max(end, 0), self.n))
        return last - start

    def _select(self, level: int, bit: int, nth: int) -> int:
        """The position of the ``nth`` (from 0) bit of one kind in a plane."""
        before = self._before[level]
        if not bit:
            before = np.arange(len(before)) * BLOCK - before
        block = int(np.searchsorted(before, nth, side="right")) - 1
        bits = np.unpackbits(self.planes[level, block * BLOCK // 8:(block + 1) * BLOCK // 8],
                             bitorder="little")
        return block * BLOCK + int(np.flatnonzero(bits == bit)[nth - int(before[block])])

    def find(self, token: int, nth: int) -> int | None:
        """The position of the ``nth`` (from 0) occurrence of an id, or None."""
        code = self._code(token)
        if code is None or not 0 <= nth < self.count(token):
            return None
        position = self._range(code, self.n)[0] + nth
        for level in reversed(range(len(self.planes))):
            bit = code >> (len(self.planes) - 1 - level) & 1
            nth = position - int(self._zeros[level]) if bit else position
            position = self._select(level, bit, nth)
        return position

    def ids(self) -> np.ndarray:
        """The whole sequence."""
        codes = np.zeros(self.n, dtype=np.uint32)
        for level in reversed(range(len(self.planes))):
            bit = np.unpackbits(self.planes[level], count=self.n, bitorder="little").astype(bool)
            above = np.empty_like(codes)
            zeros = int(self._zeros[level])
            above[np.flatnonzero(~bit)] = codes[:zeros]
            above[np.flatnonzero(bit)] = codes[zeros:] | np.uint32(
                1 << (len(self.planes) - 1 - level))
            codes = above
        return self.symbols[codes] if self.n else np.zeros(0, dtype="<u4")


def write_shard(out, doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> None:
    """Write documents' ids as one shard: an Arrow table of document ids and lengths, the ids
    that occur, and the bit-planes."""
    matrix = WaveletMatrix.of(ids)
    table = io.BytesIO()
    docs = pa.RecordBatch.from_arrays([doc_ids, pa.array(lengths, pa.int64())],
                                      ["doc_id", "n_tokens"])
    with pa.ipc.new_stream(table, docs.schema) as stream:
        stream.write_batch(docs)
    head = table.getvalue()
    sizes = [len(head), len(matrix.symbols), len(matrix.planes), matrix.n]
    out.write(MAGIC + np.array(sizes, dtype="<u8").tobytes())
    out.write(head)
    out.write(matrix.symbols.tobytes())
    out.write(matrix.planes.tobytes())


def read_shard(data: bytes) -> tuple[pa.RecordBatch, WaveletMatrix]:
    """The documents and the matrix of a shard file."""
    if data[:8] != MAGIC:
        raise ValueError("not a token shard")
    head, symbols, depth, n = (int(x) for x in np.frombuffer(data, "<u8", 4, 8))
    at = 40 + head
    docs = pa.ipc.open_stream(data[40:at]).read_next_batch()
    planes = np.frombuffer(data, np.uint8, depth * -(-n // 8), at + 4 * symbols)
    return docs, WaveletMatrix(np.frombuffer(data, "<u4", symbols, at),
                               planes.reshape(depth, -1), n)


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int,
                 shard_tokens: int = 4_000_000) -> DataFrame:
    """Encode every text, append ``end_id`` and write shards in ascending order of ``doc_id``.

    Null ids come first; a null or empty text has the end id alone. A shard is closed once it
    holds ``shard_tokens`` ids, so a task's memory doesn't grow with its partition. Returns the
    stored list of shards, ``file, start, n_tokens``, where ``start`` counts the ids of all
    shards before. A task that runs again writes new files, and only listed files count.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = tokenizer(tokenizer_path)
        task, shard = TaskContext.get().partitionId(), 0
        where, folder = open_folder(path)
        where.create_dir(folder, recursive=True)
        doc_ids, ids, size = [], [], 0

        def close() -> pa.RecordBatch:
            name = f"{task:06d}-{shard:06d}-{uuid.uuid4().hex[:8]}.wvm"
            with where.open_output_stream(f"{folder}/{name}") as out:
                write_shard(out, pa.concat_arrays(doc_ids), np.array([len(x) for x in ids]),
                            np.concatenate(ids))
            return pa.RecordBatch.from_pydict(
                {"task": pa.array([task], pa.int32()), "shard": pa.array([shard], pa.int32()),
                 "file": [name], "n_tokens": [size]})

        for batch in batches:
            begin = 0
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            for i, own in enumerate(known.ids(texts, end_id)):
                ids.append(own)
                size += len(own)
                if size >= shard_tokens:
                    doc_ids.append(batch.column(0).slice(begin, i + 1 - begin))
                    yield close()
                    doc_ids, ids, size, begin, shard = [], [], 0, i + 1, shard + 1
            doc_ids.append(batch.column(0).slice(begin))
        if ids:
            yield close()

    ordered = (docs.select("doc_id", "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id"))
    shards = store(ordered.mapInArrow(encode, "task int, shard int, file string, n_tokens long"),
                   "token_shards", spread=False)
    return running_totals(shards, [], ["task", "shard"], ["n_tokens"], num_partitions=8).select(
        "file", (F.col("cum_n_tokens") - F.col("n_tokens")).alias("start"), "n_tokens")


def read_tokens(shards: DataFrame, path: str, id_type: str = "long",
                keep_ids: bool = False) -> DataFrame:
    """Read listed shards back: ``doc_id, start, n_tokens, ids_crc32`` for each document, and
    with ``keep_ids`` the ids as little-endian unsigned 32-bit integers."""
    schema = (f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long"
              + (", ids binary" if keep_ids else ""))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        where, folder = open_folder(path)
        for batch in batches:
            for row in batch.to_pylist():
                with where.open_input_stream(f"{folder}/{row['file']}") as data:
                    docs, matrix = read_shard(data.read())
                ids = matrix.ids()
                lengths = docs.column(1).to_numpy()
                ends = np.cumsum(lengths)
                starts = ends - lengths
                parts = [ids[a:b] for a, b in zip(starts, ends)]
                columns = [docs.column(0), pa.array(starts + row["start"]), docs.column(1),
                           pa.array([zlib.crc32(p) for p in parts], pa.int64())]
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                if keep_ids:
                    columns.append(pa.array([p.tobytes() for p in parts], pa.binary()))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    spread = int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (shards.select("file", "start").repartition(spread, "file")
            .mapInArrow(decode, schema))


def token_folder(spark: SparkSession) -> str:
    """A new folder for shards under the session's shared folder."""
    return table_path(spark, "wavelet")
