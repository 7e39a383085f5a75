"""Profiling: frequencies, null audits, per-class descriptions, rates by bucket and
category, histograms, kernel densities and normal quantile plots, all as tables.

Many columns are profiled in one scan by exploding each row into ``(column, value)``
entries; exact quantiles come from the distributed order statistics helper.
"""

from __future__ import annotations

import math
import statistics
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from credspark.functions.bins import cut_edges, spread_verdict
from credspark.functions.quantiles import quantile_edges, quantiles_long


def _long(df: DataFrame, columns: Mapping[str, Column], extra: Sequence[Column] = (),
          as_string: bool = False) -> DataFrame:
    entries = F.array(*[F.struct(F.lit(n).alias("column_name"),
                                 (c.cast("string") if as_string else c.cast("double")).alias("value"))
                        for n, c in columns.items()])
    wide = df.select(*extra, F.explode(entries).alias("e"))
    return wide.select(*[c for c in wide.columns if c != "e"], "e.column_name", "e.value")


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in exclude]


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Frequency and share of every value (null included) of each column, ranked."""
    total = df.agg(F.count(F.lit(1)).alias("all_rows"))
    long = _long(df, {c: F.col(c) for c in columns}, as_string=True)
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("column_name").orderBy(F.desc("n"), F.col("value").asc_nulls_last())
    return (counts.crossJoin(total)
            .select("column_name", "value", "n", (F.col("n") / F.col("all_rows")).alias("share"),
                    F.row_number().over(w).cast("int").alias("rank")))


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Type, null count and non-null count of every column (NaN counts as null)."""
    aggs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        missing = c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        aggs.append(F.sum(F.when(missing, 1).otherwise(0)).cast("long").alias(f.name))
    counts = df.agg(F.count(F.lit(1)).alias("_N"), *aggs)
    entries = F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                                 F.lit(f.dataType.simpleString()).alias("data_type"),
                                 F.col(f.name).alias("nulls")) for f in df.schema.fields])
    return counts.select(F.col("_N"), F.explode(entries).alias("e")).select(
        F.lit(table_name).alias("table_name"), "e.column_name", "e.data_type", "e.nulls",
        (F.col("_N") - F.col("e.nulls")).alias("non_nulls"))


def describe_by_outcome(df: DataFrame, columns: Sequence[str], target: str = "TARGET") -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per column and class."""
    long = _long(df, {c: F.col(c) for c in columns}, [F.col(target).cast("int").alias("target")])
    stats = (long.groupBy("column_name", "target")
             .agg(F.count("value").alias("n"), F.avg("value").alias("mean"),
                  F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
                  F.max("value").alias("max")))
    q = quantiles_long(long, ["value"], [0.25, 0.5, 0.75], by=["column_name", "target"])
    qw = (q.groupBy("column_name", "target")
          .agg(*[F.max(F.when(F.col("p_index") == i, F.col("value"))).alias(nm)
                 for i, nm in enumerate(["p25", "p50", "p75"])]))
    out = stats.join(qw, ["column_name", "target"], "left")
    return out.select("column_name", "target", "n", "mean",
                      F.when(F.col("n") >= 2, F.col("std")).alias("std"), "min", "p25", "p50", "p75", "max")


def distinct_count(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Exact number of distinct non-null values per column, from one scan.

    Strings compare exactly; equal numbers are one value (-0.0 and 0.0 included).
    """
    columns = list(columns or df.columns)
    counts = df.agg(*[F.count_distinct(F.col(c)).alias(c) for c in columns])
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("distinct"))
                        for c in columns])
    return counts.select(F.explode(entries).alias("e")).select("e.column_name", "e.distinct")


def base_rate(df: DataFrame, target: str = "TARGET") -> DataFrame:
    """Labelled rows, defaults and their share."""
    t = F.col(target)
    return df.agg(F.count(t).alias("labelled"),
                  F.sum(F.when(t == 1, 1).otherwise(0)).cast("long").alias("defaults")).select(
        "labelled", "defaults", F.try_divide(F.col("defaults").cast("double"), F.col("labelled")).alias("rate"))


def rate_by_quantile(labelled: DataFrame, columns: Sequence[str], target: str = "TARGET",
                     q: int = 10) -> DataFrame:
    """Rate, count and median per quantile band of each column, with spread and verdict."""
    edges = quantile_edges(labelled, columns, q)
    base = labelled.agg(F.avg(F.col(target).cast("double"))).first()[0]
    entries = []
    for c in columns:
        e = edges.get(c, [])
        if len(e) < 2:
            continue
        entries.append(F.struct(F.lit(c).alias("column_name"), cut_edges(F.col(c), e).alias("band"),
                                F.col(c).cast("double").alias("x")))
    schema = ("column_name string, band int, n bigint, rate double, median double, above boolean, "
              "spread double, verdict string")
    if not entries:
        return labelled.sparkSession.createDataFrame([], schema)
    long = (labelled.select(F.explode(F.array(*entries)).alias("e"),
                            F.col(target).cast("double").alias("_t"))
            .where(F.col("e.band").isNotNull()).select("e.column_name", "e.band", "e.x", "_t"))
    per = long.groupBy("column_name", "band").agg(F.count(F.lit(1)).alias("n"), F.avg("_t").alias("rate"))
    med = quantiles_long(long, ["x"], [0.5], by=["column_name", "band"]).select(
        "column_name", "band", F.col("value").alias("median"))
    w = Window.partitionBy("column_name")
    spread = F.max("rate").over(w) - F.min("rate").over(w)
    return (per.join(med, ["column_name", "band"], "left")
            .select("column_name", "band", "n", "rate", "median",
                    (F.col("rate") > F.lit(base)).alias("above"), spread.alias("spread"))
            .withColumn("verdict", spread_verdict("spread")))


def rate_by_category(labelled: DataFrame, columns: Mapping[str, Column], target: str = "TARGET",
                     min_count: int = 100) -> DataFrame:
    """Rate and count per non-null category; spread over categories with n > min_count."""
    long = (_long(labelled, columns, [F.col(target).cast("double").alias("_t")], as_string=True)
            .where(F.col("value").isNotNull()))
    per = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"), F.avg("_t").alias("rate"))
    w = Window.partitionBy("column_name")
    big = F.when(F.col("n") > min_count, F.col("rate"))
    spread = F.max(big).over(w) - F.min(big).over(w)
    return (per.select("column_name", "value", "n", "rate", spread.alias("spread"))
            .withColumn("verdict", spread_verdict("spread")))


def histogram(df: DataFrame, measures: Sequence[str], target: str = "TARGET", bins: int = 50) -> DataFrame:
    """Equal-width bins over each class's own range, as counts and densities."""
    long = (_long(df, {m: F.col(m) for m in measures}, [F.col(target).cast("int").alias("target")])
            .where(F.col("value").isNotNull()).withColumnRenamed("column_name", "measure"))
    rng = long.groupBy("measure", "target").agg(F.min("value").alias("lo"), F.max("value").alias("hi"),
                                                 F.count(F.lit(1)).alias("total"))
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    j = long.join(F.broadcast(rng), ["measure", "target"])
    near = F.floor((F.col("value") - F.col("lo")) / width)
    # The quotient may round across an edge; the edges themselves decide.
    raw = (near + (F.col("value") >= F.col("lo") + (near + 1) * width).cast("int")
           - (F.col("value") < F.col("lo") + near * width).cast("int"))
    b = F.when(width == 0, F.lit(0)).otherwise(F.least(raw, F.lit(bins - 1))).cast("int")
    counted = (j.select("measure", "target", b.alias("bin"), "lo", "hi", "total")
               .groupBy("measure", "target", "bin", "lo", "hi", "total").agg(F.count(F.lit(1)).alias("n")))
    w = (F.col("hi") - F.col("lo")) / F.lit(bins)
    return counted.select(
        "measure", "target", "bin", (F.col("lo") + F.col("bin") * w).alias("bin_lo"),
        (F.col("lo") + (F.col("bin") + 1) * w).alias("bin_hi"), "n",
        F.when(w > 0, F.col("n") / (F.col("total") * w)).alias("density"))


def density_curve(values: DataFrame, value: str, points: int = 201) -> DataFrame:
    """Gaussian kernel density on a fixed grid; bandwidth = sample deviation x n^(-1/5).

    Values are first collapsed to distinct values with counts; each contributes to every
    grid point through an explode over the grid, then contributions are summed per point.
    """
    spark = values.sparkSession
    x = F.col(value).cast("double")
    st = values.where(x.isNotNull()).agg(F.count(F.lit(1)).alias("n"), F.stddev_samp(x).alias("sd"),
                                         F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    schema = "j int, x double, density double"
    n, sd = st["n"], st["sd"]
    if n is None or n < 2 or sd is None or sd == 0:
        return spark.createDataFrame([], schema)
    h = sd * n ** (-0.2)
    lo, hi = st["lo"], st["hi"]
    step = (hi - lo) / (points - 1)
    vc = values.where(x.isNotNull()).groupBy(x.alias("v")).agg(F.count(F.lit(1)).alias("c"))
    grid = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("j")
    contrib = vc.select("v", "c", grid).select(
        "j", (F.col("c") * F.exp(-F.pow((F.lit(lo) + F.col("j") * F.lit(step) - F.col("v")) / F.lit(h), 2) / 2))
        .alias("k"))
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    return (contrib.groupBy("j").agg(F.sum("k").alias("s"))
            .select(F.col("j").cast("int"), (F.lit(lo) + F.col("j") * F.lit(step)).alias("x"),
                    (F.col("s") * F.lit(norm)).alias("density")))


def normal_qq(values: DataFrame, value: str, points: int = 99) -> DataFrame:
    """Sample quantiles at p_j = (j - 0.5) / points against standard normal quantiles, with
    the least-squares line of sample on normal."""
    spark = values.sparkSession
    probs = [(j - 0.5) / points for j in range(1, points + 1)]
    nd = statistics.NormalDist()
    normal = spark.createDataFrame([(j, nd.inv_cdf(p)) for j, p in zip(range(1, points + 1), probs)],
                                   "j int, normal double")
    q = quantiles_long(values, {"v": F.col(value)}, probs).select(
        (F.col("p_index") + 1).cast("int").alias("j"), F.col("value").alias("sample"))
    pts = normal.join(q, "j", "inner")
    fit = pts.agg(F.regr_slope("sample", "normal").alias("slope"),
                  F.regr_intercept("sample", "normal").alias("intercept"))
    return pts.crossJoin(fit).select("j", "normal", "sample", "slope", "intercept")


def population_drift(rows: DataFrame, features: Sequence[str], is_new: Column) -> DataFrame:
    """Population stability index of each feature between the rows where ``is_new`` holds and the
    others: ``feature, states, drift, top_state``.

    A null is a state of its own. Shares are raised to at least one in a million, so a state that
    one group lacks has a finite shift. ``top_state`` shifts most; ties go to the smallest text,
    null last. Without rows in either group there is nothing to compare and no row comes back.
    """
    entries = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("state"))
                        for f in features])
    counts = (rows.select(is_new.alias("new"), F.explode(entries).alias("e"))
              .groupBy("e.feature", "e.state")
              .agg(F.count_if("new").alias("new"), F.count_if(~F.col("new")).alias("old")))
    # From here on there is one row for each feature and state.
    everyone = Window.partitionBy("feature")
    share = {g: F.greatest(F.col(g) / F.nullif(F.sum(g).over(everyone), F.lit(0)), F.lit(1e-6))
             for g in ("new", "old")}
    shifts = (counts.withColumn("none", F.least(*[F.sum(g).over(everyone) for g in share]) == 0)
              .select("feature", "state", "none", share["new"].alias("new"), share["old"].alias("old"))
              .where("not none")
              .withColumn("shift", (F.col("new") - F.col("old")) * F.log(F.col("new") / F.col("old"))))
    order = F.struct(-F.col("shift"), F.col("state").isNull(), F.col("state"))
    return shifts.groupBy("feature").agg(
        F.count(F.lit(1)).cast("int").alias("states"), F.sum("shift").alias("drift"),
        F.min_by("state", order).alias("top_state"))
