"""Exact, distributed order statistics and running totals.

Spark's exact ``percentile`` keeps every distinct value of a group in one aggregation
buffer, and a window ordered over a whole group runs in one task. Both break when one
column holds billions of distinct values. Here the work is spread instead:

1. rows collapse to ``(group, value, count)`` with map-side partial aggregation;
2. those are range-partitioned on ``(group, value)`` and checkpointed, so partition
   boundaries are fixed;
3. per-partition totals (at most partitions + groups rows) give each partition's offset
   within its group;
4. a window partitioned by ``(group, partition)`` finishes the running count, so no task
   holds more than one range partition.

Order statistics are then picked by an equi-join on the group with a range condition, and
interpolated linearly between neighbouring order statistics: position ``h = p (n - 1)``,
value ``x[floor h] + (x[floor h + 1] - x[floor h]) * (h - floor h)``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from credspark.session import cut_lineage

_PID = "_rs_pid"


def _partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))


def running_totals(df: DataFrame, by: Sequence[str], order: Sequence[str],
                   measures: Sequence[str], descending: bool = False,
                   num_partitions: int | None = None) -> DataFrame:
    """Add ``cum_<m>`` = running total of each measure within ``by``, in ``order``.

    ``df`` must hold one row per ``by`` + ``order`` key (aggregate first). The running
    total is inclusive of the current row. With ``descending`` the order is reversed.
    """
    by, order = list(by), list(order)
    n = num_partitions or _partitions(df)
    sort_cols = [F.col(c) for c in by] + [
        (F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_first()) for c in order
    ]
    ranged = cut_lineage(df.repartitionByRange(n, *sort_cols))
    ranged = ranged.withColumn(_PID, F.spark_partition_id())
    part_tot = ranged.groupBy(*by, _PID).agg(*[F.sum(m).alias(f"_pt_{m}") for m in measures])
    w_off = Window.partitionBy(*by).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_tot.select(
        *by, _PID, *[F.coalesce(F.sum(f"_pt_{m}").over(w_off), F.lit(0)).alias(f"_off_{m}")
                     for m in measures]
    )
    # At most (partitions + groups) rows: bounded by the partition count and the caller's
    # group count, never by the row count.
    joined = ranged.join(F.broadcast(offsets), on=[*by, _PID], how="inner")
    order_exprs = [(F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_first())
                   for c in order]
    w_run = (Window.partitionBy(*by, _PID).orderBy(*order_exprs)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = joined.select(
        *[c for c in ranged.columns if c != _PID],
        *[(F.col(f"_off_{m}") + F.sum(m).over(w_run)).alias(f"cum_{m}") for m in measures],
    )
    return out


def ranked_values(df: DataFrame, value: str, by: Sequence[str] = (),
                  weight: str | None = None) -> DataFrame:
    """Distinct non-null values per group with ``cnt`` and inclusive running ``cum_cnt``."""
    w = F.col(weight) if weight else F.lit(1)
    vc = (df.where(F.col(value).isNotNull())
          .groupBy(*by, value).agg(F.sum(w).cast("long").alias("cnt")))
    return running_totals(vc, by, [value], ["cnt"])


def quantiles_long(df: DataFrame, columns: Mapping[str, Column] | Sequence[str],
                   probs: Sequence[float] | Mapping[str, Sequence[float]],
                   by: Sequence[str] = ()) -> DataFrame:
    """Exact interpolated quantiles of several columns at once.

    ``columns`` maps an output name to a numeric column expression (or is a list of column
    names). ``probs`` is one list for all columns or a list per name. Returns
    ``(by..., name, p_index, p, n, value)`` with one row per group, column and probability
    that has at least one non-null value; ``n`` is the group's non-null count.
    """
    if not isinstance(columns, Mapping):
        columns = {c: F.col(c) for c in columns}
    by = list(by)
    names = list(columns)
    entries = F.array(*[
        F.struct(F.lit(nm).alias("name"), columns[nm].cast("double").alias("x")) for nm in names
    ])
    long = df.select(*by, F.explode(entries).alias("_e")).select(*by, "_e.name", "_e.x")
    keys = by + ["name"]
    ranked = ranked_values(long, "x", keys)

    spark = df.sparkSession
    if isinstance(probs, Mapping):
        plist = [(nm, i, float(p)) for nm in names for i, p in enumerate(probs[nm])]
    else:
        plist = [(nm, i, float(p)) for nm in names for i, p in enumerate(probs)]
    grid = spark.createDataFrame(plist, "name string, p_index int, p double")
    totals = ranked.groupBy(*keys).agg(F.max("cum_cnt").alias("n"))
    h = F.col("p") * (F.col("n") - 1)
    targets = (totals.join(F.broadcast(grid), "name")
               .withColumn("_h", h)
               .withColumn("_lo", F.floor("_h").cast("long"))
               .withColumn("_hi", F.least(F.col("_lo") + 1, F.col("n") - 1))
               .withColumn("_frac", F.col("_h") - F.col("_lo")))
    picks = F.explode(F.array(F.struct(F.lit(0).alias("side"), F.col("_lo").alias("r")),
                              F.struct(F.lit(1).alias("side"), F.col("_hi").alias("r"))))
    want = (targets.select(*keys, "p_index", picks.alias("_t"))
            .select(*[F.col(k).alias(f"_w_{k}") for k in keys], "p_index", "_t.side", "_t.r"))
    # Targets: groups x probabilities x 2 rows, bounded by the caller, never by row count.
    hit = ranked.join(
        F.broadcast(want),
        on=[F.col(k).eqNullSafe(F.col(f"_w_{k}")) for k in keys]
        + [(F.col("cum_cnt") - F.col("cnt") <= F.col("r")), (F.col("r") < F.col("cum_cnt"))],
        how="inner",
    ).select(*keys, "p_index", "side", "x")
    sides = hit.groupBy(*keys, "p_index").agg(
        F.max(F.when(F.col("side") == 0, F.col("x"))).alias("_x_lo"),
        F.max(F.when(F.col("side") == 1, F.col("x"))).alias("_x_hi"),
    )
    return (targets.join(sides, on=[*keys, "p_index"], how="inner")
            .select(*keys, "p_index", "p", "n",
                    (F.col("_x_lo") + (F.col("_x_hi") - F.col("_x_lo")) * F.col("_frac"))
                    .alias("value")))


def quantile_edges(df: DataFrame, columns: Mapping[str, Column] | Sequence[str],
                   q: int | Mapping[str, int], by: Sequence[str] = ()) -> dict:
    """Fit de-duplicated quantile edges for banding; a small result brought to the driver.

    Returns ``{name: [edges]}`` (or ``{(by values..., name): [edges]}`` with ``by``).
    A column without non-null values maps to an empty list.
    """
    if not isinstance(columns, Mapping):
        columns = {c: F.col(c) for c in columns}
    qs = q if isinstance(q, Mapping) else {nm: q for nm in columns}
    probs = {nm: [i / qs[nm] for i in range(qs[nm] + 1)] for nm in columns}
    rows = quantiles_long(df, columns, probs, by).collect()
    out: dict = {}
    for r in rows:
        key = r["name"] if not by else tuple(r[b] for b in by) + (r["name"],)
        out.setdefault(key, []).append((r["p_index"], r["value"]))
    result = {k: sorted(set(v for _, v in sorted(vals))) for k, vals in out.items()}
    if not by:
        for nm in columns:
            result.setdefault(nm, [])
    return result


def medians(df: DataFrame, columns: Mapping[str, Column] | Sequence[str]) -> dict:
    """Exact medians (average of the two middle values for an even count)."""
    rows = quantiles_long(df, columns, [0.5]).collect()
    names = list(columns) if isinstance(columns, Mapping) else list(columns)
    out = {nm: None for nm in names}
    for r in rows:
        out[r["name"]] = r["value"]
    return out
