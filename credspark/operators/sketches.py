"""Approximate quantiles of any grouping, answered from small stored summaries.

Each combination of all dimensions gets a mergeable sketch of each amount. A coarser grouping
merges sketches and never goes back to the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Items that a sketch keeps. The rank of a quantile is then off by about 0.1% of the rows.
SKETCH_ITEMS = 3200


def sketch_amounts(rows: DataFrame, dimensions: Sequence[str], amounts: Sequence[str],
                   items: int = SKETCH_ITEMS) -> DataFrame:
    """A sketch and the count of each amount for each combination of ``dimensions``.

    Returns the dimensions, ``amount``, ``n`` and ``sketch``. Nulls are skipped as amounts and
    are a value like any other as dimensions.
    """
    entries = F.array(*[F.struct(F.lit(a).alias("amount"), F.col(a).cast("double").alias("value"))
                        for a in amounts])
    return (rows.select(*dimensions, F.explode(entries).alias("e"))
            .where("e.value is not null and not isnan(e.value)")
            .groupBy(*dimensions, F.col("e.amount").alias("amount"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.kll_sketch_agg_double("e.value", F.lit(items)).alias("sketch")))


def grouped_quantiles(sketches: DataFrame, dimensions: Sequence[str],
                      quantiles: dict[str, float]) -> DataFrame:
    """Quantiles for every subset of ``dimensions``, from :func:`sketch_amounts` alone.

    Returns ``grouping`` (the subset's names), the dimensions (null outside the subset),
    ``amount``, ``n`` and a column for each quantile.
    """
    # A sketch goes to each grouping once; there are fewer sketches than combinations of values.
    groupings = F.array(*[F.array(*map(F.lit, chosen)).cast("array<string>")
                          for size in range(len(dimensions) + 1)
                          for chosen in combinations(dimensions, size)])
    spread = sketches.withColumn("grouping", F.explode(groupings)).select(
        "grouping", *[F.when(F.array_contains("grouping", d), F.col(d)).alias(d)
                      for d in dimensions], "amount", "n", "sketch")
    merged = spread.groupBy("grouping", *dimensions, "amount").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("sketch").alias("sketch"))
    return merged.select("grouping", *dimensions, "amount", "n", *[
        F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name)
        for name, q in quantiles.items()])
