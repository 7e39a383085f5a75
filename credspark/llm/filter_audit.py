"""What each of several quality filters removes, alone and in every order.

Filters overlap, so what one removes depends on those before it. Documents are counted once by
the set of filters that they fail. From these counts follows what every coalition of filters
removes together; the differences between coalitions give each step of each order, and the
filters' fair shares (Shapley values) solve a least-squares problem over all coalitions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import cache
from itertools import permutations
from math import comb, factorial

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Filters of web text in order of their letters; the last one needs the whole table.
FILTERS = "ABCDE"
_SPACE = r"[\x20\x09-\x0D]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def failed_text_filters(text: Column) -> Column:
    """Bits of the filters that a text fails by itself: 1 under 100 words, 2 fewer than 80%
    distinct words, 4 over 10% capitals (A-Z), 8 any of the characters ``#$%&*|``."""
    words = F.filter(F.split(text, _SPACE), lambda word: word != "")
    # One array for both counts; its words are split once.
    counts = F.transform(F.array(words), lambda w: F.struct(
        F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("distinct")))[0]
    capitals = F.length(text) - F.length(F.translate(text, _UPPER, ""))
    bits = F.transform(F.array(counts), lambda n: F.when(n["all"] < 100, 1).otherwise(0)
                       + F.when(n["distinct"] * 100 < n["all"] * 80, 2).otherwise(0))[0]
    return (bits + F.when(capitals * 100 > F.length(text) * 10, 4).otherwise(0)
            + F.when(text.rlike(r"[#$%&*|]"), 8).otherwise(0))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by language and failed filters: ``part, failed, docs, good, toxic``.

    ``failed`` holds the bits of :func:`failed_text_filters`, and 16 where a smaller ``doc_id``
    has the same text, wherever it stands in the table. A null text is an empty one, a null
    language the part ``''``. Rows of one ``doc_id`` count each. A null ``doc_id`` counts as the
    smallest. Several labels of a document count as one that is good or toxic if any of them is.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id", F.coalesce(F.col("lang"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text.cast("binary"), 256)).alias("same"),
        failed_text_filters(text).alias("failed"))
    marks = labels.where("quality = 1 or toxic = 1").groupBy("doc_id").agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
        F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"))
    marked = rows.join(marks, "doc_id", "left").na.fill(0, ["good", "toxic"])
    # Copies of a text fall into few kinds. Each kind needs its count and how often its smallest
    # id occurs, so equal rows of an id are counted first and a popular text shrinks early.
    kind = ["same", "part", "failed", "good", "toxic"]
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(-1 << 63))
    ids = (marked.groupBy("doc_id", *kind).agg(F.count("*").alias("n"))
           .withColumn("place", place))
    kinds = ids.groupBy(*kind).agg(F.sum("n").alias("n"), F.min("place").alias("first"),
                                   F.min_by("n", "place").alias("n_first"))
    first = kinds.groupBy("same").agg(F.min("first").alias("first_of_all"))
    split = kinds.join(first, "same").select(
        "part", "good", "toxic", F.explode(F.array(
            F.struct(F.col("failed").alias("failed"),
                     F.when(F.col("first") == F.col("first_of_all"), F.col("n_first"))
                     .otherwise(0).alias("n")),
            F.struct((F.col("failed") + 16).alias("failed"),
                     F.when(F.col("first") == F.col("first_of_all"), F.col("n") - F.col("n_first"))
                     .otherwise(F.col("n")).alias("n")))).alias("split"))
    n = F.col("split.n")
    return split.groupBy("part", "split.failed").agg(
        F.sum(n).alias("docs"), F.sum(n * F.col("good")).alias("good"),
        F.sum(n * F.col("toxic")).alias("toxic"))


@cache
def _normal_equations(filters: int) -> tuple[tuple[Fraction, ...], ...]:
    """The inverse of the least-squares problem's matrix, in exact rationals.

    Unknowns are the filters' shares and a multiplier that makes them add up to what all filters
    remove. A coalition of ``s`` filters weighs ``(n - 1) / (C(n, s) s (n - s))``.
    """
    n = filters
    size = n + 1
    matrix = [[Fraction(0)] * size + [Fraction(int(i == j)) for j in range(size)]
              for i in range(size)]
    for coalition in range(1, (1 << n) - 1):
        members = [i for i in range(n) if coalition >> i & 1]
        weight = _weight(n, len(members))
        for i in members:
            for j in members:
                matrix[i][j] += weight
    for i in range(n):
        matrix[i][n] = matrix[n][i] = Fraction(1)
    for column in range(size):
        pivot = next(r for r in range(column, size) if matrix[r][column])
        matrix[column], matrix[pivot] = matrix[pivot], matrix[column]
        head = matrix[column][column]
        matrix[column] = [x / head for x in matrix[column]]
        for r in range(size):
            if r != column and matrix[r][column]:
                factor = matrix[r][column]
                matrix[r] = [x - factor * y for x, y in zip(matrix[r], matrix[column])]
    return tuple(tuple(row[size:]) for row in matrix)


def _weight(n: int, size: int) -> Fraction:
    return Fraction(n - 1, comb(n, size) * size * (n - size))


def shares(removed: Sequence[int]) -> list[Fraction]:
    """Each filter's fair share of what all remove together (its Shapley value).

    ``removed[coalition]`` is what the filters of a bit set remove together. The shares are the
    additive model that fits all coalitions best by weighted least squares, and add up exactly.
    """
    n = (len(removed) - 1).bit_length()
    if n == 1:
        return [Fraction(removed[1])]
    right = [Fraction(0)] * n + [Fraction(removed[-1])]
    for coalition in range(1, len(removed) - 1):
        weighted = _weight(n, coalition.bit_count()) * removed[coalition]
        for i in range(n):
            if coalition >> i & 1:
                right[i] += weighted
    return [sum(a * b for a, b in zip(row, right)) for row in _normal_equations(n)[:n]]


def audit_orders(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Every step of every order of the filters, for each part of :func:`failure_counts`.

    Returns ``part, filter_order, step`` and, for the step's filter: ``kept`` after it,
    ``removed`` by it, ``redundant`` (fail it but were removed before), ``unique_fails`` (fail no
    other), ``good_lost`` and ``toxic_lost`` among the removed, and ``shapley``, the sum of
    ``removed`` over all orders.
    """
    sets = 1 << len(filters)
    names = ["docs", "good", "toxic"]

    def tabulate(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part, table in zip(frame["part"], frame["counts"]):
                yield steps(part, {row["failed"]: row for row in table})

    def steps(part: str, counted: dict[int, dict]) -> pd.DataFrame:
        gone = {name: [sum(int(row[name]) for failed, row in counted.items() if failed & coalition)
                       for coalition in range(sets)] for name in names}
        total = sum(int(row["docs"]) for row in counted.values())
        docs = gone["docs"]
        orders = factorial(len(filters))
        fair = [int(share * orders) for share in shares(docs)]
        rows = []
        for order in permutations(range(len(filters))):
            before = 0
            for step, i in enumerate(order, 1):
                after = before | 1 << i
                removed = docs[after] - docs[before]
                rows.append((part, "".join(filters[j] for j in order), step, total - docs[after],
                             removed, docs[1 << i] - removed,
                             docs[-1] - docs[sets - 1 - (1 << i)],
                             gone["good"][after] - gone["good"][before],
                             gone["toxic"][after] - gone["toxic"][before], fair[i]))
                before = after
        return pd.DataFrame(rows, columns=columns)

    columns = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
               "good_lost", "toxic_lost", "shapley"]
    # A part has at most one row for each set of filters, so its list is short.
    parts = counts.groupBy("part").agg(
        F.collect_list(F.struct("failed", *names)).alias("counts"))
    return parts.mapInPandas(tabulate, "part string, filter_order string, step int, "
                             + ", ".join(f"{name} long" for name in columns[3:]))
