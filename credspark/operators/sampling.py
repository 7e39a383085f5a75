"""Repeatable stratified splitting, folds and resampling as row weights.

Rows are put in a random order by a seeded key hash (independent of partitioning), and
ranked within their class by a distributed running count: a window partitioned by a
two-valued label would run in two tasks, so ranks are computed over range partitions
instead (:func:`credspark.functions.quantiles.running_totals`). Resampling is expressed
as a weight per original row, never by copying rows: draws are ``spark.range`` rows
hashed onto class ranks and counted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credspark.functions.hashing import hash_int
from credspark.functions.quantiles import running_totals


def class_ranks(df: DataFrame, key: str, label: str, seed: int = 42) -> DataFrame:
    """``df`` with ``_rank``: 0-based position of the row within its label class in a
    seeded random order (hash, then key)."""
    h = hash_int(seed, key)
    ordered = df.select("*", h.alias("_h"), F.lit(1).cast("long").alias("_one"))
    ranked = running_totals(ordered, [label], ["_h", key], ["_one"])
    return ranked.withColumn("_rank", F.col("cum__one") - 1).drop("_h", "_one", "cum__one")


def largest_remainder(counts: dict, total: int) -> dict:
    """Share ``total`` among classes in proportion to ``counts``; leftover units go to the
    largest fractional parts (ties to the smaller class value)."""
    n = sum(counts.values())
    if n == 0:
        return {k: 0 for k in counts}
    exact = {k: total * v / n for k, v in counts.items()}
    out = {k: math.floor(x) for k, x in exact.items()}
    left = total - sum(out.values())
    for k in sorted(counts, key=lambda k: (-(exact[k] - out[k]), k))[:left]:
        out[k] += 1
    return out


def class_counts(df: DataFrame, label: str) -> dict:
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def stratified_split(df: DataFrame, key: str, label: str, test_size: float = 0.2,
                     calibration_size: float | None = 0.15, seed: int = 42) -> DataFrame:
    """Assign each row to ``train``, ``calibration`` or ``test`` with the same class mix.

    The test set has ceil(test_size x N) rows shared among classes by largest remainder;
    of the rest, calibration takes ceil(calibration_size x M) the same way.
    """
    counts = class_counts(df, label)
    n = sum(counts.values())
    test = largest_remainder(counts, math.ceil(test_size * n - 1e-9))
    rest = {k: counts[k] - test[k] for k in counts}
    cal_total = math.ceil(calibration_size * sum(rest.values()) - 1e-9) if calibration_size else 0
    cal = largest_remainder(rest, cal_total) if cal_total else {k: 0 for k in counts}
    tq = F.create_map(*[x for k, v in test.items() for x in (F.lit(k), F.lit(v))])
    cq = F.create_map(*[x for k, v in cal.items() for x in (F.lit(k), F.lit(v))])
    ranked = class_ranks(df, key, label, seed)
    r, t_n, c_n = F.col("_rank"), tq[F.col(label)], cq[F.col(label)]
    split = F.when(r < t_n, "test").when(r < t_n + c_n, "calibration").otherwise("train")
    return ranked.withColumn("split", split).drop("_rank")


def stratified_folds(df: DataFrame, key: str, label: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Fold 0..k-1 per row; within each class fold sizes differ by at most one."""
    ranked = class_ranks(df, key, label, seed)
    return ranked.withColumn("fold", F.pmod(F.col("_rank"), F.lit(k)).cast("int")).drop("_rank")


def _draw_counts(spark, draws: int, pool: int, seed) -> DataFrame:
    """``(_rank, drawn)``: how often each of ``pool`` ranks is hit by ``draws`` draws."""
    d = spark.range(draws).select(F.pmod(hash_int(seed, F.col("id")), F.lit(pool)).alias("_rank"))
    return d.groupBy("_rank").agg(F.count(F.lit(1)).alias("drawn"))


def oversample_weights(df: DataFrame, key: str, label: str, ratio: float = 1.0,
                       seed: int = 42) -> DataFrame:
    """Minority rows get weight 1 + times drawn; extra draws total round(ratio x M) - m."""
    counts = class_counts(df, label)
    if len(counts) < 2:
        return df.withColumn("weight", F.lit(1).cast("long"))
    major = max(counts, key=lambda k: (counts[k], k))
    minor = min((k for k in counts if k != major), key=lambda k: (counts[k], k))
    extra = int(round(ratio * counts[major])) - counts[minor]
    if extra <= 0:
        return df.withColumn("weight", F.lit(1).cast("long"))
    spark = df.sparkSession
    minority = class_ranks(df.where(F.col(label) == minor), key, label, seed)
    drawn = _draw_counts(spark, extra, counts[minor], f"{seed}-oversample")
    weighted = (minority.join(drawn, "_rank", "left")
                .withColumn("weight", (1 + F.coalesce(F.col("drawn"), F.lit(0))).cast("long"))
                .drop("_rank", "drawn"))
    rest = df.where(F.col(label) != minor).withColumn("weight", F.lit(1).cast("long"))
    return rest.unionByName(weighted)


def bootstrap_weights(df: DataFrame, key: str, label: str, replace_class=1, keep_class=0,
                      seed: int = 42) -> DataFrame:
    """Rows of ``replace_class`` are replaced by as many draws with replacement as
    ``keep_class`` has rows: weight = times drawn (possibly 0); other rows weight 1."""
    counts = class_counts(df, label)
    r_n, m = counts.get(keep_class, 0), counts.get(replace_class, 0)
    keep = df.where(F.col(label) != replace_class).withColumn("weight", F.lit(1).cast("long"))
    if m == 0:
        return keep
    spark = df.sparkSession
    pool = class_ranks(df.where(F.col(label) == replace_class), key, label, seed)
    drawn = _draw_counts(spark, r_n, m, f"{seed}-bootstrap")
    weighted = (pool.join(drawn, "_rank", "left")
                .withColumn("weight", F.coalesce(F.col("drawn"), F.lit(0)).cast("long"))
                .drop("_rank", "drawn"))
    return keep.unionByName(weighted)


def expand_weights(df: DataFrame, weight: str = "weight", keep: Sequence[str] | None = None) -> DataFrame:
    """One row per unit of weight, for consumers that need repeated rows."""
    cols = keep or [c for c in df.columns if c != weight]
    return df.select(*cols, F.explode(F.array_repeat(F.lit(1), F.col(weight).cast("int"))).alias("_u")) \
             .drop("_u")
