"""Imputation and scaling of applicant columns.

* :func:`standardize` - z-scores from labelled applicants' mean and sample deviation.
* :func:`median_impute_employment` - fill a missing employment start with a median.
* :func:`mode_value` - the commonest value of a column, ties to the smallest.
* :func:`knn_impute` - exact k-nearest-neighbour fill of missing scores in a space with
  missing coordinates; regions of donors keep candidate pairs local.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from credspark.functions.quantiles import medians
from credspark.functions.hashing import hash_unit
from credspark.functions.scalars import EMPLOYED_SENTINEL, clip
from credspark.operators.regions import Regions, fit_regions, squared_distances
from credspark.session import cut_lineage

KEY = "SK_ID_CURR"
# Columns of the neighbour-search space, in order.
SEARCH_COLUMNS = ["EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3", "DAYS_BIRTH",
                  "AMT_INCOME_TOTAL", "AMT_CREDIT"]
SCORE_COLUMNS = ["EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3"]
# Income types whose missing employment start is left missing.
NOT_EMPLOYED_TYPES = ["Pensioner", "Unemployed"]
# Quantiles at which each coordinate of the donors is cut into boxes: closer together towards
# both ends, where the neighbours of outliers lie.
BOX_QUANTILES = [0.001, 0.01, 0.1, 0.5, 0.9, 0.99, 0.999]


def labelled(df: DataFrame, target: str = "TARGET") -> DataFrame:
    return df.where(F.col(target).isNotNull())


def fit_standardizer(df: DataFrame, columns: Sequence[str], fit_rows: DataFrame | None = None):
    """Mean and sample deviation per column over ``fit_rows``; a 0 or undefined deviation is 1.

    Returns a small ``{column: (mean, std)}`` dictionary.
    """
    rows = fit_rows if fit_rows is not None else df
    aggs = []
    for c in columns:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"),
                 F.stddev_samp(F.col(c).cast("double")).alias(f"s_{c}")]
    r = rows.agg(*aggs).first()
    out = {}
    for c in columns:
        s = r[f"s_{c}"]
        if s is None or s == 0 or math.isnan(s):
            s = 1.0
        out[c] = (r[f"m_{c}"], s)
    return out


def apply_standardizer(df: DataFrame, params: dict, prefix: str = "z_",
                       keep: Sequence[str] = (KEY,)) -> DataFrame:
    """z = (x - mean) / std; nulls stay null."""
    cols = [F.col(k) for k in keep]
    for c, (m, s) in params.items():
        z = (F.col(c).cast("double") - F.lit(m)) / F.lit(s) if m is not None else F.lit(None)
        cols.append(z.cast("double").alias(prefix + c))
    return df.select(*cols)


def standardize(applicant: DataFrame, columns: Sequence[str] = SEARCH_COLUMNS) -> DataFrame:
    """z-scores of ``columns`` for every applicant, fitted on labelled applicants."""
    params = fit_standardizer(applicant, columns, labelled(applicant))
    return apply_standardizer(applicant, params)


def employment_median(applicant: DataFrame) -> float | None:
    """Median employment start over labelled applicants, sentinel and nulls excluded."""
    x = F.col("DAYS_EMPLOYED")
    donors = labelled(applicant).where(x.isNotNull() & (x < EMPLOYED_SENTINEL))
    return medians(donors, {"DAYS_EMPLOYED": x})["DAYS_EMPLOYED"]


def median_impute_employment(applicant: DataFrame, median: float | None = None) -> DataFrame:
    """Replace a null DAYS_EMPLOYED by the labelled median, except for the not employed.

    Pensioners and the unemployed keep their null; the sentinel 365243 is kept as stored.
    Returns ``applicant`` with DAYS_EMPLOYED replaced.
    """
    m = employment_median(applicant) if median is None else median
    x = F.col("DAYS_EMPLOYED")
    fill = F.when(~F.coalesce(F.col("NAME_INCOME_TYPE").isin(NOT_EMPLOYED_TYPES), F.lit(False)),
                  F.lit(m).cast("double"))
    return applicant.withColumn("DAYS_EMPLOYED", F.when(x.isNotNull(), x).otherwise(fill))


def mode_value(df: DataFrame, column: str, exclude: Sequence[str] = ()):
    """Most frequent non-null value of ``column`` (ties to the smallest), ignoring ``exclude``.

    Counting is distributed; only the per-value counts reach the final ``min_by``.
    """
    c = F.col(column)
    keep = c.isNotNull()
    if exclude:
        keep = keep & ~c.isin(list(exclude))
    counts = df.where(keep).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    r = counts.agg(F.min_by(column, F.struct((-F.col("n")).alias("neg_n"),
                                             F.col(column).alias("v"))).alias("m")).first()
    return r["m"] if r else None


# ---------------------------------------------------------------------------
# k-nearest-neighbour imputation
# ---------------------------------------------------------------------------

def _points(column, dims: int) -> np.ndarray:
    """An Arrow column of coordinate lists as a matrix, with NaN for missing ones."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(flat), dims)


def _with(rows, **columns):
    """Arrow rows with more columns."""
    return type(rows).from_arrays([*rows.columns, *map(pa.array, columns.values())],
                                  names=[*rows.schema.names, *columns])


def fit_donor_regions(donors: DataFrame, n_dims: int, region_rows: int) -> dict[int, dict[int, Regions]]:
    """Regions of about ``region_rows`` donors ``(ci, did, dv, lacks)``, for each score and each set
    of missing coordinates, the most frequent set first.

    They are fitted on donors picked by a hash of their keys: 100,000, or one in 64 if that is more.
    """
    sizes = donors.groupBy("ci", "lacks").count().orderBy(F.desc("count"), "lacks").collect()
    share = min(1.0, max(1 / 64, 100_000 / max(1, sum(r["count"] for r in sizes))))
    picked = donors.where(hash_unit("knn-regions", F.col("did")) < share).select("ci", "lacks", "dv").toArrow()
    ci, lacks, points = picked["ci"].to_numpy(), picked["lacks"].to_numpy(), _points(picked["dv"], n_dims)
    found, first = {}, 0
    for r in sizes:
        own = points[(ci == r["ci"]) & (lacks == r["lacks"])]
        regions = fit_regions(own, region_rows * share, first)
        found.setdefault(r["ci"], {})[r["lacks"]] = regions
        first = int(regions.region[-1]) + 1
    return found


def donor_boxes(donors: DataFrame, own: Sequence[int | None], n_dims: int) -> tuple[DataFrame, DataFrame]:
    """Donors ``(ci, dv, ...)`` with their ``box``, and the boxes ``(ci, box, n, lo, hi)``.

    A box holds donors of one score that lie between the same quantiles on every coordinate and
    lack the same ones; ``lo`` and ``hi`` are its bounds. ``own[ci]`` is the score's own place
    among the coordinates, which no receiver has. There are at most 9 ** (n_dims - 1) boxes a
    score, however many donors there are.
    """
    edges = donors.agg(*[F.percentile_approx(F.col("dv")[j], BOX_QUANTILES, 10000).alias(str(j))
                         for j in range(n_dims)]).first()
    box = F.lit(0).cast("long")
    for j in range(n_dims):
        x, part = F.col("dv")[j], F.lit(1)
        for edge in sorted(set(edges[j] or [])):
            part = part + (x > edge).cast("int")
        skipped = x.isNull() | F.col("ci").isin([ci for ci, place in enumerate(own) if place == j])
        box = box * (len(BOX_QUANTILES) + 2) + F.when(skipped, 0).otherwise(part)
    placed = donors.withColumn("box", box)
    return placed, placed.groupBy("ci", "box").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.min(F.col("dv")[j]) for j in range(n_dims)]).alias("lo"),
        F.array(*[F.max(F.col("dv")[j]) for j in range(n_dims)]).alias("hi"))


def boxes_in_reach(receivers: DataFrame, boxes: DataFrame, k: int, n_dims: int) -> DataFrame:
    """Receivers ``(ci, rid, rv, ...)`` beside each ``box`` that can hold one of their ``k`` nearest
    donors, with its count ``n``.

    Boxes taken by their farthest corner until they hold ``k`` donors bound the k-th distance;
    a box whose nearest point is beyond that is out of reach.
    """
    shared, nearest, farthest = F.lit(0), F.lit(0.0), F.lit(0.0)
    for j in range(n_dims):
        r, lo, hi = F.col("rv")[j], F.col("lo")[j], F.col("hi")[j]
        both = r.isNotNull() & lo.isNotNull()
        shared = shared + both.cast("int")
        nearest = nearest + F.when(both, F.pow(F.greatest(lo - r, r - hi, F.lit(0.0)), 2)).otherwise(0.0)
        farthest = farthest + F.when(both, F.pow(F.greatest(hi - r, r - lo), 2)).otherwise(0.0)
    one = Window.partitionBy("ci", "rid")
    nearer = one.orderBy("_farthest", "box").rowsBetween(Window.unboundedPreceding, 0)
    # Dealt by receiver first, so that neither window moves the many pairs again.
    return (receivers.repartition("ci", "rid").join(F.broadcast(boxes), "ci")
            .withColumn("_shared", shared).where("_shared > 0")
            .select(*receivers.columns, "box", "n", (nearest / F.col("_shared")).alias("_nearest"),
                    (farthest / F.col("_shared")).alias("_farthest"))
            .withColumn("_held", F.sum("n").over(nearer))
            .withColumn("_reach", F.min(F.when(F.col("_held") >= k, F.col("_farthest"))).over(one))
            # The margin covers rounding; it can only let in a box too many.
            .where(F.col("_reach").isNull() | (F.col("_nearest") <= F.col("_reach") * (1 + 1e-9)))
            .drop("_nearest", "_farthest", "_held", "_reach"))


def knn_impute(applicant: DataFrame, k: int = 5, score_columns: Sequence[str] = SCORE_COLUMNS,
               search_columns: Sequence[str] = SEARCH_COLUMNS, region_rows: int = 2048,
               most_regions: int = 512) -> DataFrame:
    """Fill each null score with the mean of its k nearest labelled donors, clipped to [0, 1].

    Space: the z-scores of ``search_columns`` (labelled mean and sample deviation). Between
    a receiver and a donor only coordinates both have count; with s of them the squared
    distance is ``len(search_columns) / s`` times the sum of squared differences, and a
    donor sharing none is unusable. Ties at the k-th distance go to the smaller key. With
    fewer than k usable donors those are used; with none, the labelled mean of the score.
    Filled values are never donors.

    Exact search without forming all receiver-donor pairs. Donors are divided into regions of
    about ``region_rows``, however many donors there are. A receiver first meets the donors of one
    region, the one that holds it; its k-th distance there bounds the true one. It then meets the
    donors of the regions within that bound, and only those as near as the bound leave the task.

    Outliers are about as far from most regions as from their neighbours. Receivers that more than
    ``most_regions`` regions could serve are compared with the bounds of donor boxes instead, which
    are narrow where outliers look, and then only with the donors of boxes that can hold a neighbour.

    Returns ``(SK_ID_CURR, <score columns>)`` for every applicant.
    """
    spark = applicant.sparkSession
    dims = list(search_columns)
    n_dims = len(dims)
    params = fit_standardizer(applicant, dims, labelled(applicant))
    z = cut_lineage(apply_standardizer(applicant, params, prefix="z_", keep=[KEY, "TARGET", *score_columns]))
    means_row = labelled(applicant).agg(*[F.avg(c).alias(c) for c in score_columns]).first()

    recv_parts, donor_parts = [], []
    for ci, c in enumerate(score_columns):
        # Receivers lack the score itself, so that it counts for no donor either.
        coords = [F.lit(None).cast("double") if d == c else F.col(f"z_{d}") for d in dims]
        lacks = sum((x.isNull().cast("int") * (1 << j) for j, x in enumerate(coords)), F.lit(0))
        some = lacks < (1 << n_dims) - 1
        recv_parts.append(z.where(F.col(c).isNull() & some)
                          .select(F.lit(ci).alias("ci"), F.col(KEY).alias("rid"), F.array(*coords).alias("rv")))
        donor_parts.append(z.where(F.col(c).isNotNull() & F.col("TARGET").isNotNull() & some)
                           .select(F.lit(ci).alias("ci"), F.col(KEY).alias("did"), F.array(*coords).alias("dv"),
                                   F.col(c).alias("dval"), lacks.alias("lacks")))
    receivers, donors = reduce(DataFrame.unionByName, recv_parts), reduce(DataFrame.unionByName, donor_parts)
    # Of donors in one place only the k smallest keys can be among the nearest.
    alike = Window.partitionBy("ci", "dv").orderBy("did")
    donors = donors.withColumn("_copy", F.row_number().over(alike)).where(F.col("_copy") <= k).drop("_copy")
    donors = cut_lineage(donors)
    regions = fit_donor_regions(donors, n_dims, region_rows)

    def place(batches):
        """Donors with their region."""
        for batch in batches:
            ci, lacks, points = batch["ci"].to_numpy(), batch["lacks"].to_numpy(), _points(batch["dv"], n_dims)
            region = np.zeros(len(points), np.int64)
            for score, sets in regions.items():
                for lacking, parts in sets.items():
                    own = (ci == score) & (lacks == lacking)
                    region[own] = parts.holding(points[own])
            yield _with(batch, region=region)

    def settle(batches):
        """Receivers with the region of the most frequent kind of donors that holds them."""
        for batch in batches:
            ci, points = batch["ci"].to_numpy(), _points(batch["rv"], n_dims)
            region = np.full(len(points), -1)
            for score, sets in regions.items():
                region[ci == score] = next(iter(sets.values())).holding(points[ci == score])
            yield _with(batch, region=region).filter(pa.array(region >= 0))

    def bound(here: pa.Table, held: pa.Table) -> pa.Table:
        """Receivers with their k-th distance to the donors of a region."""
        kth = np.full(len(here), np.inf)
        if len(here) and len(held) >= k:
            for some, far in squared_distances(_points(here["rv"], n_dims), _points(held["dv"], n_dims)):
                kth[some] = np.partition(far, k - 1, axis=1)[:, k - 1]
        return _with(here.select(["ci", "rid", "rv"]), kth=kth)

    def reach(batches):
        """Receivers beside each region within their bound, or beside -1 if those are too many."""
        for batch in batches:
            for at in range(0, len(batch), 4096):
                rows = batch.slice(at, 4096)
                ci, kth, points = rows["ci"].to_numpy(), rows["kth"].to_numpy(), _points(rows["rv"], n_dims)
                who, region = [np.zeros(0, int)], [np.zeros(0, int)]
                for score, sets in regions.items():
                    own = np.flatnonzero(ci == score)
                    for lacking, parts in sets.items():
                        has = [j for j in range(n_dims) if not lacking >> j & 1]
                        shared = (~np.isnan(points[own][:, has])).sum(axis=1)
                        usable = own[shared > 0]
                        # The margin covers rounding; it can only let in a region too many.
                        limits = kth[usable] * shared[shared > 0] / n_dims * (1 + 1e-9)
                        found, names = parts.within(points[usable], limits)
                        who.append(usable[found])
                        region.append(names)
                who, region = np.concatenate(who), np.concatenate(region)
                many = np.bincount(who, minlength=len(rows)) > most_regions
                who, region = (np.concatenate([who[~many[who]], np.flatnonzero(many)]),
                               np.concatenate([region[~many[who]], np.full(many.sum(), -1)]))
                yield _with(rows.take(pa.array(who)), region=region)

    def meet(here: pa.Table, held: pa.Table) -> pa.Table:
        """The up to k nearest donors of a region for each receiver, if within its bound."""
        found = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
        if len(here) and len(held):
            kth, did = here["kth"].to_numpy(), held["did"].to_numpy()
            for some, far in squared_distances(_points(here["rv"], n_dims), _points(held["dv"], n_dims)):
                row, donor = np.nonzero(far <= kth[some, None])
                d2 = far[row, donor]
                order = np.lexsort((did[donor], d2, row))
                row, donor, d2 = row[order], donor[order], d2[order]
                best = np.arange(len(row)) - np.searchsorted(row, row) < k
                found.append((some[row[best]], donor[best], d2[best]))
        row, donor, d2 = (np.concatenate(x) for x in zip(*found))
        return _with(pa.Table.from_arrays([*here.select(["ci", "rid"]).take(row).columns,
                                           *held.select(["did", "dval"]).take(donor).columns],
                                          names=["ci", "rid", "did", "dval"]), d2=d2)

    # Dealt by region with an explicit count: work grows with pairs, not with the size of the rows.
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions", "8")), spark.sparkContext.defaultParallelism)
    donor_row, receiver_row = "ci int, did long, dv array<double>, dval double", "ci int, rid long, rv array<double>"
    by_region = (donors.mapInArrow(place, f"{donor_row}, lacks int, region long").drop("lacks")
                 .repartition(tasks, "region").groupBy("region"))
    bounded = cut_lineage(receivers.mapInArrow(settle, f"{receiver_row}, region long")
                          .repartition(tasks, "region").groupBy("region").cogroup(by_region)
                          .applyInArrow(bound, f"{receiver_row}, kth double"))
    probes = bounded.mapInArrow(reach, f"{receiver_row}, kth double, region long")
    near = (probes.where("region >= 0").repartition(tasks, "region").groupBy("region").cogroup(by_region)
            .applyInArrow(meet, "ci int, rid long, did long, dval double, d2 double"))

    own = [dims.index(c) if c in dims else None for c in score_columns]
    placed, boxes = donor_boxes(donors, own, n_dims)
    boxes = cut_lineage(boxes)
    pieces = F.ceil(F.col("n") / region_rows)  # full boxes are divided among tasks
    outliers = cut_lineage(probes.where("region < 0").select("ci", "rid", "rv"))
    probes = (boxes_in_reach(outliers, boxes, k, n_dims)
              .withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1))))
    held = (placed.join(F.broadcast(boxes.select("ci", "box", "n")), ["ci", "box"])
            .withColumn("piece", F.pmod(F.xxhash64("did"), pieces))
            .select("ci", "box", "piece", "did", "dv", "dval"))
    diffs = [F.when(F.col("rv")[j].isNotNull() & F.col("dv")[j].isNotNull(),
                    F.pow(F.col("rv")[j] - F.col("dv")[j], 2)) for j in range(n_dims)]
    shared = sum(F.when(d.isNotNull(), 1).otherwise(0) for d in diffs)
    sumsq = sum(F.coalesce(d, F.lit(0.0)) for d in diffs)
    far = (probes.join(held, ["ci", "box", "piece"])
           .select("ci", "rid", "did", "dval", shared.alias("s"), sumsq.alias("ss")).where(F.col("s") > 0)
           .select("ci", "rid", "did", "dval", (F.lit(float(n_dims)) / F.col("s") * F.col("ss")).alias("d2")))

    nearest = Window.partitionBy("ci", "rid").orderBy("d2", "did")
    settled = (near.unionByName(far).withColumn("rk", F.row_number().over(nearest)).where(F.col("rk") <= k)
               .groupBy("ci", "rid").agg(F.avg("dval").alias("fill")))
    wide = settled.groupBy("rid").pivot("ci", list(range(len(score_columns)))).agg(F.first("fill"))
    wide = wide.select(F.col("rid").alias(KEY),
                       *[F.col(str(ci)).alias(f"_fill_{ci}") for ci in range(len(score_columns))])
    out = applicant.select(KEY, *score_columns).join(wide, on=KEY, how="left")
    cols = [F.col(KEY)]
    for ci, c in enumerate(score_columns):
        fallback = F.lit(means_row[c]).cast("double")
        value = F.coalesce(clip(F.col(f"_fill_{ci}"), 0.0, 1.0), fallback)
        cols.append(F.when(F.col(c).isNotNull(), F.col(c)).otherwise(value).alias(c))
    # Stored once: callers read the filled scores several times (quantile and mode fits,
    # then the feature projection), and each read would otherwise repeat the search.
    return cut_lineage(out.select(*cols))
