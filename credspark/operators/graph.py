"""Applicant-hub graph features.

Applicants link to hubs for their organisation type, region-density quintile and
occupation. The graph is kept as an edge table ``(SK_ID_CURR, hub_type, hub)``; every
feature is a join or aggregation over it. Peer rates use inclusion-exclusion over hub
combinations, so no applicant pairs are ever formed, even when one hub holds a large
share of all applicants.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credspark.functions.bins import cut_edges
from credspark.functions.quantiles import quantile_edges
from credspark.session import cut_lineage, lookup_side

KEY = "SK_ID_CURR"
HUB_TYPES = ("organization", "region", "occupation")


def hub_columns(applicant: DataFrame, region_quantiles: int = 5) -> DataFrame:
    """``(SK_ID_CURR, TARGET, organization, region, occupation)``: one hub per attribute.

    The region hub is the quintile (0..4) of the region density, fitted on these rows.
    """
    edges = quantile_edges(applicant, {"region": F.col("REGION_POPULATION_RELATIVE")},
                           region_quantiles)["region"]
    return applicant.select(
        KEY, "TARGET",
        F.col("ORGANIZATION_TYPE").alias("organization"),
        cut_edges(F.col("REGION_POPULATION_RELATIVE"), edges).cast("string").alias("region"),
        F.col("OCCUPATION_TYPE").alias("occupation"),
    )


def attribute_edges(hubs: DataFrame) -> DataFrame:
    """One row per applicant and hub; a null attribute gives no row."""
    entries = F.array(*[F.struct(F.lit(t).alias("hub_type"), F.col(t).alias("hub")) for t in HUB_TYPES])
    return (hubs.select(KEY, F.explode(entries).alias("e"))
            .where(F.col("e.hub").isNotNull())
            .select(KEY, "e.hub_type", "e.hub"))


def hub_rates(hubs: DataFrame) -> DataFrame:
    """Members and mean label of every hub (each member's own label included)."""
    entries = F.array(*[F.struct(F.lit(t).alias("hub_type"), F.col(t).alias("hub")) for t in HUB_TYPES])
    return (hubs.select(F.explode(entries).alias("e"), F.col("TARGET").cast("double").alias("t"))
            .where(F.col("e.hub").isNotNull())
            .groupBy(F.col("e.hub_type").alias("hub_type"), F.col("e.hub").alias("hub"))
            .agg(F.count(F.lit(1)).alias("members"), F.avg("t").alias("default_rate")))


def graph_features(hubs: DataFrame, rates: DataFrame | None = None) -> DataFrame:
    """Per applicant: number of hubs and the default rates of its organisation and region."""
    rates = hub_rates(hubs) if rates is None else rates
    org = rates.where(F.col("hub_type") == "organization").select(
        F.col("hub").alias("organization"), F.col("default_rate").alias("org_default_rate"))
    reg = rates.where(F.col("hub_type") == "region").select(
        F.col("hub").alias("region"), F.col("default_rate").alias("region_default_rate"))
    degree = sum(F.when(F.col(t).isNotNull(), 1).otherwise(0) for t in HUB_TYPES)
    return (hubs.select(KEY, "organization", "region", degree.cast("int").alias("customer_degree"))
            .join(org, "organization", "left").join(reg, "region", "left")
            .select(KEY, "customer_degree", "org_default_rate", "region_default_rate"))


def _subsets(types: Sequence[str]):
    for r in range(1, len(types) + 1):
        yield from itertools.combinations(types, r)


def peer_rate(hubs: DataFrame) -> DataFrame:
    """Mean label over the other applicants sharing at least one hub with each applicant.

    Applicants with the same three hubs have the same peers, so the work is done once for each
    set of hubs: |peers| and their label sum follow from inclusion-exclusion over the
    combinations of its hubs. One join takes the sums back to the applicants, where the
    applicant itself is taken out.
    """
    sets = hubs.groupBy(*HUB_TYPES).agg(F.count(F.lit(1)).alias("n"),
                                        F.sum(F.col("TARGET").cast("long")).alias("t"))
    sets = cut_lineage(sets)
    entries = []
    for at, combination in enumerate(_subsets(HUB_TYPES)):
        values = [F.col(t) for t in combination]
        # An array with a null would never match another set's; such a combination is left out.
        present = ~F.exists(F.array(*values), lambda v: v.isNull())
        sign = 1 if len(combination) % 2 else -1
        entries.append(F.when(present, F.struct(F.lit(at).alias("at"), F.array(*values).alias("shared"),
                                                F.lit(sign).alias("sign"))))
    parts = (sets.select("*", F.explode(F.array_compact(F.array(*entries))).alias("e"))
             .select(*HUB_TYPES, "n", "t", "e.*"))
    groups = parts.groupBy("at", "shared").agg(F.sum("n").alias("members"), F.sum("t").alias("defaults"))
    sums = (parts.join(groups, ["at", "shared"])
            .groupBy(*[F.col(t).alias(f"_{t}") for t in HUB_TYPES])
            .agg(F.sum(F.col("sign") * F.col("members")).alias("members"),
                 F.sum(F.col("sign") * F.col("defaults")).alias("defaults")))
    same = [F.col(t).eqNullSafe(F.col(f"_{t}")) for t in HUB_TYPES]
    peers = F.coalesce(F.col("members") - 1, F.lit(0)).cast("long")
    rate = F.when(peers > 0, (F.col("defaults") - F.col("TARGET")) / peers)
    return hubs.join(lookup_side(sums), same, "left").select(
        KEY, peers.alias("peers"), rate.cast("double").alias("neighbor_default_rate"))


def neighbourhood(edges: DataFrame, labels: DataFrame, start: int | None, hops: int = 2) -> DataFrame:
    """Nodes within ``hops`` of applicant ``start`` in the applicant-hub graph.

    ``(node_type, node, distance, label)``: applicants as ``'applicant'`` with their key
    as text and their label; hubs under their hub type with a null label. One frontier
    join per hop, with visited nodes removed by an anti join.
    """
    spark = edges.sparkSession
    schema = "node_type string, node string, distance int, label int"
    if start is None:
        return spark.createDataFrame([], schema)
    e = edges.select(F.col(KEY).cast("string").alias("a"), "hub_type", "hub")
    frontier = (labels.where(F.col(KEY) == F.lit(start))
                .select(F.lit("applicant").alias("node_type"),
                        F.col(KEY).cast("string").alias("node"), F.lit(0).alias("distance")))
    visited = frontier
    for d in range(1, hops + 1):
        if d % 2 == 1:
            nxt = (frontier.join(e, frontier["node"] == e["a"], "inner")
                   .select(F.col("hub_type").alias("node_type"), F.col("hub").alias("node")))
        else:
            nxt = (frontier.join(e, (frontier["node_type"] == e["hub_type"]) & (frontier["node"] == e["hub"]),
                                 "inner")
                   .select(F.lit("applicant").alias("node_type"), F.col("a").alias("node")))
        nxt = (nxt.distinct().join(visited.select("node_type", "node"), ["node_type", "node"], "left_anti")
               .withColumn("distance", F.lit(d)))
        visited = visited.unionByName(nxt)
        frontier = nxt
    lab = labels.select(F.lit("applicant").alias("node_type"), F.col(KEY).cast("string").alias("node"),
                        F.col("TARGET").cast("int").alias("label"))
    return visited.join(lab, ["node_type", "node"], "left").select("node_type", "node", "distance", "label")


def spread_risk(applicant: DataFrame, tolerance: float = 5e-6, sweeps: int = 4) -> DataFrame:
    """Risk of applicants without an outcome, passed on through the hubs that they share.

    A labelled applicant's risk is its ``TARGET``, a hub's the mean risk of its applicants, an
    unlabelled applicant's the mean risk of its hubs. Region hubs are fitted on labelled
    applicants. Returns ``SK_ID_CURR, hubs, risk`` for unlabelled applicants, within
    ``tolerance``; risk is null where no chain of hubs leads to a labelled one.

    Messages only pass between hubs, over the unlabelled applicants that they share, as sums.
    They start once from risk 0 and once from risk 1. The two bound the solution from below and
    above, so their distance says when it is settled. ``sweeps`` rounds run in each Spark job.
    """
    known = F.col("TARGET").isNotNull()
    edges = quantile_edges(applicant.where(known), {"region": F.col("REGION_POPULATION_RELATIVE")},
                           5)["region"]
    density = F.col("REGION_POPULATION_RELATIVE")
    inside = F.least(F.greatest(density, F.lit(edges[0])), F.lit(edges[-1])) if edges else density
    hubs = applicant.select(
        KEY, "TARGET", F.array_compact(F.array(
            F.concat(F.lit("organization="), F.col("ORGANIZATION_TYPE")),
            F.concat(F.lit("region="), cut_edges(F.when(density.isNotNull(), inside), edges)
                     .cast("string")),
            F.concat(F.lit("occupation="), F.col("OCCUPATION_TYPE")))).alias("hubs"))
    # Applicants with the same hubs count together from here on.
    kinds = cut_lineage(hubs.groupBy("hubs").agg(
        F.count(F.lit(1)).alias("n"), F.sum("TARGET").alias("bad"),
        F.count_if(~known).alias("open")).na.fill(0))
    members = kinds.select(F.explode("hubs").alias("hub"), "*")
    base = members.groupBy("hub").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    links = cut_lineage(
        members.where("open > 0").select("hub", F.explode("hubs").alias("other"),
                                         (F.col("open") / F.size("hubs")).alias("part"))
        .groupBy("hub", "other").agg(F.sum("part").alias("part"))
        .join(base.select("hub", "n"), "hub").select("hub", "other", (F.col("part") / F.col("n"))
                                                     .alias("part")))
    own = cut_lineage(base.select("hub", (F.col("bad") / F.col("n")).alias("own")))
    risk = own.select("hub", F.lit(0.0).alias("low"), F.lit(1.0).alias("high"))
    unsettled = None
    while True:
        for _ in range(sweeps):
            sent = (links.join(risk.withColumnRenamed("hub", "other"), "other").groupBy("hub")
                    .agg(*[F.sum(F.col("part") * F.col(side)).alias(side) for side in ("low", "high")]))
            risk = own.join(sent, "hub", "left").select("hub", *[
                (F.col("own") + F.coalesce(side, F.lit(0.0))).alias(side) for side in ("low", "high")])
        risk = cut_lineage(risk)
        gap = F.col("high") - F.col("low")
        # Hubs that no label reaches stay at 0 and 1. Others leave these bounds in time.
        untouched = gap > 1 - 1e-12
        state = risk.agg(F.count_if((gap > tolerance) & ~untouched), F.count_if(untouched)).first()
        if state[0] == 0 and (state[1] == 0 or state[1] == unsettled):
            break
        unsettled = state[1]
    settled = risk.select("hub", F.when(~untouched, (F.col("low") + F.col("high")) / 2).alias("risk"))
    found = (kinds.where("open > 0").select("hubs", F.explode("hubs").alias("hub"))
             .join(settled, "hub").groupBy("hubs").agg(F.avg("risk").alias("risk")))
    # There may be as many kinds as applicants, so the join is left to Spark.
    return hubs.where(~known).join(found, "hubs", "left").select(
        KEY, F.size("hubs").alias("hubs"), "risk")
