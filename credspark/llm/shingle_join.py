"""Joining documents whose sets of word shingles overlap, by adaptive multi-match prefixes.

Put every set in one order. Of two sets that overlap enough, the first few members must already
share some, and the longer these prefixes, the more members they must share. First every document
shows a short prefix. Most find too few members that any other document has, and are done. A
document that finds enough promises candidates, and costs more to compare; its prefix is
lengthened, up to the whole set, and it must share correspondingly more. What is left are copies,
near copies and texts put together from others.

These are grouped by the rarest members that they share, and compared inside their groups. Equal
sets count once from the start. A large group is divided into blocks, and each pair of blocks
compared as a product of two matrices that yields a spanning set of links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from credspark.llm.components import components
from credspark.session import store

#: Bounds of a block that is compared at once: documents, and members of their sets.
BLOCK_DOCS, BLOCK_MEMBERS = 1500, 1_000_000
#: Share of a set by which the first prefixes are lengthened, in percent.
FIRST_MATCHES = 5
#: Rows that a task hands on at once.
ROWS = 1 << 17
BASE = 0x9E3779B97F4A7C15
UNBASE = pow(BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.append(np.uint64(1), np.full(n, base, dtype=np.uint64)))


def mixed(x: np.ndarray) -> np.ndarray:
    """Numbers with every bit spread over all others."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


class Shingles:
    """Turns texts into sorted arrays of distinct 64-bit shingle hashes.

    Words are runs of anything but ASCII white space, A-Z lower-cased. A text with fewer words
    than a shingle is one shingle; one without words has none.
    """

    def __init__(self, words: int) -> None:
        self.words = words
        self.up, self.down = _powers(BASE, 1 << 16), _powers(UNBASE, 1 << 16)
        self.places = mixed(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)

    def of(self, text: bytes | None) -> np.ndarray:
        data = np.frombuffer((text or b"").lower(), dtype=np.uint8)
        if len(data) >= len(self.up):
            self.up, self.down = _powers(BASE, 2 * len(data)), _powers(UNBASE, 2 * len(data))
        inside = np.empty(len(data) + 2, dtype=bool)
        inside[0] = inside[-1] = False
        np.logical_and(data != 32, (data - np.uint8(9)) > 4, out=inside[1:-1])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        n = len(starts)
        if not n:
            return np.zeros(0, dtype=np.uint64)
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data + np.uint64(1)) * self.up[:len(data)], out=sums[1:])
        hashes = mixed((sums[ends] - sums[starts]) * self.down[starts])
        if n < self.words:
            return mixed((hashes * self.places[:n]).sum(keepdims=True) + np.uint64(n))
        own = hashes[:n - self.words + 1] * self.places[0]
        for i in range(1, self.words):
            own += hashes[i:n - self.words + 1 + i] * self.places[i]
        return np.unique(mixed(own))


def signature(members: np.ndarray) -> int:
    """One 64-bit number for a whole set."""
    total = mixed(members + np.uint64(len(members))).sum(keepdims=True)
    return int(mixed(total).view(np.int64)[0])


def least_overlap(n, percent: int):
    """Members that a set of size ``n`` must share with any set at ``percent`` similarity."""
    return -(-n * percent // 100)


def first_matches(n: int) -> int:
    """How many members the first prefix of a set of size ``n`` must share."""
    return max(1, n * FIRST_MATCHES // 100)


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, n_shingles, signature`` of every document; empty sets have no signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(words)
        for batch in batches:
            sets = [shingles.of(t) for t in batch.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([signature(s) if len(s) else None for s in sets], pa.int64())],
                ["doc_id", "n_shingles", "signature"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, "
             "signature long")


def _known_shared(names: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows of set name and member: which members several of these sets have, and which rows
    tell the rest of the corpus about them, two for each such member."""
    order = np.lexsort((names, members))
    first = np.diff(members[order].view(np.int64), prepend=0) != 0
    first[:1] = True
    last = np.append(first[1:], True)[:len(first)]
    shared, telling = np.empty(len(order), dtype=bool), np.zeros(len(order), dtype=bool)
    shared[order] = ~(first & last)
    telling[order] = (first | last) & ~(first & last)
    return shared, telling


def _promising(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Signatures of sets whose first prefix shares enough members with other sets' prefixes.

    A task counts the members that its own texts share and sends on two witnesses of each, so that
    a phrase found everywhere costs two rows a batch, not one a document.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, seen = Shingles(words), set()
        task = TaskContext.get().partitionId()
        for batch in batches:
            own, need, prefixes = [], [], []
            for text in batch.column(0).cast(pa.binary()).to_pylist():
                members = shingles.of(text)
                n = len(members)
                if not n or (name := signature(members)) in seen:
                    continue
                seen.add(name)
                own.append(name)
                # A partner may be smaller and have a shorter prefix.
                need.append(first_matches(int(least_overlap(n, percent))))
                prefixes.append(members[:n - least_overlap(n, percent) + first_matches(n)])
            if not own:
                continue
            sets = np.repeat(np.arange(len(own)), [len(p) for p in prefixes])
            flat, names = np.concatenate(prefixes), np.array(own, dtype=np.int64)
            shared, telling = _known_shared(names[sets], flat)
            more = np.array(need) - np.bincount(sets[shared], minlength=len(own))
            done = np.flatnonzero(more <= 0)  # rows under a key of their own keep these in
            at = np.concatenate([done, sets[~shared], sets[telling]])
            witness = np.arange(len(at)) >= len(at) - telling.sum()
            out = pa.RecordBatch.from_arrays(
                [pa.array(names[at]), pa.array(np.full(len(at), task, dtype=np.int32)),
                 pa.array(more[at].astype(np.int32), mask=witness),
                 pa.array(np.concatenate([names[done], flat[~shared].view(np.int64),
                                          flat[telling].view(np.int64)]))],
                ["signature", "task", "more", "member"])
            for begin in range(0, len(at), ROWS):
                yield out.slice(begin, ROWS)

    same = Window.partitionBy("member")
    return (docs.select("text")
            .mapInArrow(run, "signature long, task int, more int, member long")
            .withColumn("shared", F.min("signature").over(same) != F.max("signature").over(same))
            .where("more is not null and (shared or more <= 0)")
            .groupBy("signature", "task", "more").agg(F.count("*").alias("n"))
            .where("n >= more").select("signature").distinct())


def _members(docs: DataFrame, words: int) -> DataFrame:
    """``signature, n, members`` of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(words)
        for batch in batches:
            sets = [shingles.of(t) for t in batch.column(0).cast(pa.binary()).to_pylist()]
            offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            flat = np.concatenate([np.zeros(0, dtype=np.uint64), *sets]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([signature(s) for s in sets], pa.int64()),
                 pa.array(np.diff(offsets), pa.int64()), pa.ListArray.from_arrays(offsets, flat)],
                ["signature", "n", "members"])

    return docs.select("text").mapInArrow(run, "signature long, n long, members array<long>")


def _groups(sets: DataFrame, percent: int) -> DataFrame:
    """``node, root``: sets that share one of the rarest members of both, however indirectly.

    Members meet their counts in joins with stored tables, whose crowded keys Spark splits; it
    would not split a join with an aggregation.
    """
    every = sets.select("signature", "n", F.explode("members").alias("member"))
    counts = store(every.groupBy("member").agg(F.count("*").alias("sets")).where("sets > 1"),
                   "member_counts", spread=False)
    own = Window.partitionBy("signature")
    shared = (every.join(counts, "member")
              .withColumn("alone", F.col("n") - F.count("*").over(own))
              .withColumn("place", F.row_number().over(own.orderBy("sets", "member"))))
    # Members that no other set has come first in the order; what remains of the prefix counts.
    room = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - F.col("alone")
    rare = store(shared.where(F.col("place") <= room).select("signature", "member"),
                 "rare_members", spread=False)
    least = store(rare.groupBy("member").agg(F.min("signature").alias("b")), "least_sets",
                  spread=False)
    return components(rare.join(least, "member").select(F.col("signature").alias("a"), "b"))


def linked(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets of two lists are similar: a matrix of booleans."""
    lists = [*left, *right]
    sizes = np.array([len(s) for s in lists])
    rows = np.repeat(np.arange(len(lists)), sizes)
    _, columns, counts = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
    shared = counts[columns] > 1
    rows, columns = rows[shared], columns[shared]
    order = np.argsort(columns, kind="stable")
    rows = rows[order]
    columns = np.cumsum(np.diff(columns[order], prepend=-1) != 0) - 1
    both = np.zeros((len(left), len(right)), dtype=np.float32)
    for begin in range(0, int(columns[-1]) + 1 if len(columns) else 0, 2048):
        a, b = np.searchsorted(columns, [begin, begin + 2048])
        part = np.zeros((len(lists), min(2048, int(columns[-1]) + 1 - begin)), dtype=np.float32)
        part[rows[a:b], columns[a:b] - begin] = 1
        both += part[:len(left)] @ part[len(left):].T
    either = sizes[:len(left), None] + sizes[None, len(left):] - both
    return both * 100 >= either * percent


def spanning(links: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple:
    """Names of two lists with the least name that their links reach: few edges, same parts."""
    a, b = left.copy(), right.copy()
    most = np.iinfo(np.int64).max
    while True:
        new_a = np.minimum(a, np.where(links, b[None, :], most).min(axis=1))
        new_b = np.minimum(b, np.where(links, new_a[:, None], most).min(axis=0))
        if (new_a == a).all() and (new_b == b).all():
            return np.concatenate([left, right]), np.concatenate([a, b])
        a, b = new_a, new_b


def _links(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Edges ``a, b`` that connect all similar sets of each group."""
    grouped = sets.join(groups.select(F.col("node").alias("signature"), F.col("root")),
                        "signature")
    blocks = grouped.groupBy("root").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(F.sum("n") / BLOCK_MEMBERS)).alias("blocks"))
    own = F.pmod(F.xxhash64("signature"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    units = (grouped.join(blocks, "root").withColumn("own", own).withColumn("other", other)
             .select("root", F.least("own", "other").alias("i"),
                     F.greatest("own", "other").alias("j"), "own", "signature", "members"))

    def compare(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        names = np.concatenate([p.column(4).to_numpy() for p in parts])
        own = np.concatenate([p.column(3).to_numpy() for p in parts])
        members = []
        for p in parts:
            flat, at = p.column(5).flatten().to_numpy(), p.column(5).offsets.to_numpy()
            members += [flat[a - at[0]:b - at[0]] for a, b in zip(at[:-1], at[1:])]
        one = parts[0].column(1)[0] == parts[0].column(2)[0]
        first = np.ones(len(names), dtype=bool) if one else own == parts[0].column(1)[0].as_py()
        second = first if one else ~first
        left = [m for m, x in zip(members, first) if x]
        right = left if one else [m for m, x in zip(members, second) if x]
        if not left or not right:
            return pa.RecordBatch.from_pydict({"a": pa.array([], pa.int64()),
                                               "b": pa.array([], pa.int64())})
        a, b = spanning(linked(left, right, percent), names[first], names[second])
        return pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit, parts = None, []
        for batch in batches:
            keys = np.array([batch.column(c).to_numpy() for c in range(3)])
            cuts = np.flatnonzero((np.diff(keys, axis=1) != 0).any(axis=0)) + 1
            for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
                if a == b:
                    continue
                if parts and tuple(keys[:, a]) != unit:
                    yield compare(parts)
                    parts = []
                unit = tuple(keys[:, a])
                parts.append(batch.slice(a, b - a))
        if parts:
            yield compare(parts)

    spread = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (units.repartition(spread, "root", "i", "j").sortWithinPartitions("root", "i", "j")
            .mapInArrow(run, "a long, b long"))


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    Two documents are linked when their shingle sets' Jaccard similarity is at least ``percent``.
    ``component_id`` is the smallest ``doc_id`` that links reach. Texts without words are linked
    with nothing, and so are rows without ``doc_id``, whose component is null. Sets are told
    apart by 64-bit hashes.
    """
    named = docs.where(F.col("doc_id").isNotNull())
    sets = store(_sets(docs, words), "shingle_sets", spread=False)
    classes = (sets.where("doc_id is not null and signature is not null").groupBy("signature")
               .agg(F.min("doc_id").alias("first")))
    chosen = _promising(named, words, percent).join(classes, "signature")
    texts = named.select("doc_id", "text").join(
        chosen.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    # A repeated id may bring a set twice, which only makes it a more likely candidate.
    found = store(_members(texts, words).where("n > 0"), "promising_sets", spread=False)
    links = components(_links(found, _groups(found, percent), percent))
    roots = links.select(F.col("node").alias("signature"), "root")
    joined = classes.join(roots, "signature")
    least = joined.groupBy("root").agg(F.min("first").alias("component_id"))
    component = classes.join(roots, "signature", "left").join(least, "root", "left").select(
        "signature", F.coalesce("component_id", "first").alias("component_id"))
    return sets.join(component, "signature", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
        .alias("component_id"))
