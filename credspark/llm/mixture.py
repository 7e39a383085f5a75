"""Mixing documents of overlapping sources to target weights.

Documents that belong to the same sources form one pattern. The patterns' sizes flow to the
sources' quotas at the least cost, where taking a pattern's documents a second or third time
costs more each time. That problem has a node for each pattern and source and is solved on the
driver; Spark then takes whole documents in a seeded order until each pattern has given what the
flow asks of it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from heapq import heappop, heappush

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from credspark.session import store

#: Parts into which a pattern's seeded order is divided to find where taking stops.
PARTS = 1 << 16


def capped_targets(sizes: Mapping[str | None, int], weights: Mapping[str | None, float],
                   total: float, most: float) -> dict[str | None, float]:
    """Share ``total`` by weight, with no source above ``most`` times its size.

    What a source can't take is shared again among the others by weight.
    """
    targets: dict[str | None, float] = {}
    free = {s for s in sizes if weights[s] > 0}
    left = float(total)
    while free:
        unit = left / sum(weights[s] for s in free)
        full = {s for s in free if weights[s] * unit > most * sizes[s]}
        for s in full or free:
            targets[s] = float(most * sizes[s]) if full else weights[s] * unit
        left -= sum(targets[s] for s in full)
        free = free - full if full else set()
    return {s: targets.get(s, 0.0) for s in sizes}


def least_cost_flow(patterns: Sequence[tuple[tuple, int]], quotas: Mapping[str | None, float],
                    repeats: int) -> list[float]:
    """How much of each pattern ``(sources, size)`` to take, repeats counted.

    Sources that no pattern links, directly or over others, are solved apart, so thousands of
    sources with few overlaps take no longer than as many small problems.
    """
    leader = {s: s for s in quotas}

    def head(source: str | None) -> str | None:
        while leader[source] != source:
            leader[source] = source = leader[leader[source]]
        return source

    for members, _ in patterns:
        known = [head(s) for s in members if s in quotas]
        for s in known[1:]:
            leader[head(s)] = head(known[0])
    parts: dict = defaultdict(list)
    for p, (members, _) in enumerate(patterns):
        for s in members:
            if s in quotas:
                parts[head(s)].append(p)
                break
    own: dict = defaultdict(dict)
    for s, quota in quotas.items():
        own[head(s)][s] = quota
    taken = [0.0] * len(patterns)
    for first, places in parts.items():
        for p, amount in zip(places, _flow([patterns[p] for p in places], own[first], repeats)):
            taken[p] = amount
    return taken


def _flow(patterns: Sequence[tuple[tuple, int]], quotas: Mapping[str | None, float],
          repeats: int) -> list[float]:
    """The least-cost flow through linked sources.

    Each further use of a pattern costs one more than the one before. Flow goes along cheapest
    paths, found with node prices that keep all costs positive, until the quotas are full or
    every pattern is used up.
    """
    sources = {s: len(patterns) + 1 + i for i, s in enumerate(quotas)}
    sink = len(patterns) + len(sources) + 1
    heads: dict[int, list[int]] = defaultdict(list)
    edges: list[list[float]] = []  # to, room, cost; the edge after an even one leads back

    def link(a: int, b: int, room: float, cost: float) -> None:
        heads[a].append(len(edges))
        edges.append([b, room, cost])
        heads[b].append(len(edges))
        edges.append([a, 0.0, -cost])

    for p, (members, size) in enumerate(patterns, 1):
        for time in range(repeats):
            link(0, p, float(size), float(time))
        for s in members:
            if s in sources:
                link(p, sources[s], float("inf"), 0.0)
    for s, node in sources.items():
        link(node, sink, float(quotas[s]), 0.0)
    price = [0.0] * (sink + 1)
    while True:
        far = [float("inf")] * (sink + 1)
        far[0], by, queue = 0.0, [-1] * (sink + 1), [(0.0, 0)]
        while queue:
            d, a = heappop(queue)
            if d > far[a]:
                continue
            for e in heads[a]:
                b, room, cost = edges[e]
                near = d + cost + price[a] - price[int(b)]
                if room > 1e-6 and near < far[int(b)] - 1e-9:
                    far[int(b)], by[int(b)] = near, e
                    heappush(queue, (near, int(b)))
        if by[sink] < 0:
            break
        price = [p + min(d, far[sink]) for p, d in zip(price, far)]
        path, node = [], sink
        while node:
            path.append(by[node])
            node = int(edges[by[node] ^ 1][0])
        amount = min(edges[e][1] for e in path)
        for e in path:
            edges[e][1] -= amount
            edges[e ^ 1][1] += amount
    taken = [0.0] * len(patterns)
    for e in heads[0]:
        taken[int(edges[e][0]) - 1] += edges[e ^ 1][1]
    return taken


def mix(docs: DataFrame, quotas: Mapping[str | None, float], size: Column, members: Column,
        repeats: int = 3, seed: int = 0, key: str = "doc_id") -> DataFrame:
    """Say how many times to take each document so that every source gets near its quota.

    ``size`` is a document's size and ``members`` the array of its sources. Adds ``size`` and
    ``times`` (0 to ``repeats``) to ``docs``. Within a pattern all documents are used equally
    often, give or take one; the order in which they get one more follows from ``seed`` and
    ``key``, so a rerun gives the same mix. One last document may fill what is left. Documents of
    no quota's source, and those of size 0, are used as their pattern is.
    """
    sized = (docs.withColumn("size", size)
             .withColumn("_pattern", F.array_sort(F.array_distinct(members)))
             .withColumn("_order", F.xxhash64(F.lit(seed), F.col(key).cast("string")))
             .withColumn("_part", F.pmod("_order", F.lit(PARTS)).cast("int")))
    light = store(sized.select("_pattern", "_part", "_order", "size"), "sizes", spread=False)
    by_part = light.groupBy("_pattern", "_part").agg(F.sum("size").alias("n"))
    found = by_part.groupBy("_pattern").agg(F.sum("n").alias("n")).collect()  # one per pattern
    patterns = [(tuple(r["_pattern"]), r["n"]) for r in found]
    amounts = least_cost_flow(patterns, quotas, repeats)
    rows = []
    for (members_of, total), amount in zip(patterns, amounts):
        whole = min(int((amount + 0.5) // total), repeats) if total else 0
        rows.append((list(members_of), whole, max(0.0, amount - whole * total)))
    plan = docs.sparkSession.createDataFrame(
        rows, "_pattern array<string>, _whole int, _more double")

    before = Window.partitionBy("_pattern").orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    stops = (by_part.withColumn("_before", F.coalesce(F.sum("n").over(before), F.lit(0)))
             .join(plan, "_pattern")
             .where((F.col("_before") <= F.col("_more"))
                    & (F.col("_before") + F.col("n") > F.col("_more")))
             .select("_pattern", F.col("_part").alias("_stop"), "_before", "_more"))
    # One row for each pattern, of which the driver has just held a list.
    edge = light.join(F.broadcast(stops), "_pattern").where(F.col("_part") == F.col("_stop"))
    running = Window.partitionBy("_pattern").orderBy("_order").rangeBetween(
        Window.unboundedPreceding, 0)
    last = (edge.withColumn("_sum", F.col("_before") + F.sum("size").over(running))
            .groupBy("_pattern")
            .agg(F.max(F.when(F.col("_sum") <= F.col("_more"), F.col("_order"))).alias("_last"),
                 F.max(F.when(F.col("_sum") <= F.col("_more"), F.col("_sum"))).alias("_got"),
                 F.first("_stop").alias("_stop"), F.first("_before").alias("_before"),
                 F.first("_more").alias("_more"))
            .withColumn("_gap", F.col("_more") - F.coalesce("_got", "_before"))
            .select("_pattern", "_last", "_stop", "_gap"))
    first = (F.col("_part") < F.col("_stop")) | (
        (F.col("_part") == F.col("_stop")) & (F.col("_order") <= F.col("_last")))
    first = F.coalesce(first, F.lit(False))
    filler = (light.join(F.broadcast(last), "_pattern").where(~first & (F.col("size") <= 2 * F.col("_gap")))
              .groupBy("_pattern")
              .agg(F.min_by("_order", F.struct(F.abs(F.col("size") - F.col("_gap")), "_order"))
                   .alias("_filler")))
    plan = plan.join(last, "_pattern", "left").join(filler, "_pattern", "left")
    more = first | F.coalesce(F.col("_order") == F.col("_filler"), F.lit(False))
    more = F.when(F.col("_stop").isNull(), F.lit(False)).otherwise(more)
    return (sized.join(F.broadcast(plan), "_pattern", "left")
            .withColumn("times", F.least(F.col("_whole") + more.cast("int"), F.lit(repeats)))
            .select(*docs.columns, "size", "times"))
