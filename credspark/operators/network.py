"""Discrete Bayesian networks: conditional probability tables and exact posteriors.

Fitting counts every node's family in one scan. Scoring works on the distinct evidence of the
rows, whose number the model bounds, by joins with the tables and sums over missing states.
"""

from __future__ import annotations

from collections.abc import Sequence
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from credspark.session import lookup_side


def parents_of(edges: Sequence[tuple[str, str]], nodes: Sequence[str]) -> dict[str, list[str]]:
    """Parents of every node, sorted by name."""
    out = {n: [] for n in nodes}
    for p, c in edges:
        out.setdefault(c, [])
        out.setdefault(p, [])
        if p not in out[c]:
            out[c].append(p)
    return {n: sorted(ps) for n, ps in out.items()}


def network_nodes(edges: Sequence[tuple[str, str]]) -> list[str]:
    return sorted({x for e in edges for x in e})


def fit_cpts(df: DataFrame, edges: Sequence[tuple[str, str]], alpha: float = 0.01,
             weight: str | None = None, alone: Sequence[str] = ()) -> DataFrame:
    """``(node, parent_states, state, prob)`` for every node of the network, including those
    ``alone`` that no edge may name.

    For each seen parent combination and each state of the node seen in the rows:
    prob = (n + alpha) / (n(combination) + alpha S), S = number of seen states.
    Probabilities of each node and combination sum to 1.
    """
    nodes = sorted({*network_nodes(edges), *alone})
    parents = parents_of(edges, nodes)
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    entries = F.array(*[
        F.struct(F.lit(n).alias("node"),
                 F.array(*[F.col(p).cast("string") for p in parents[n]]).cast("array<string>")
                 .alias("parent_states"),
                 F.col(n).cast("string").alias("state"))
        for n in nodes])
    counts = (df.select(F.explode(entries).alias("e"), w.alias("_w"))
              .groupBy(F.col("e.node").alias("node"), F.col("e.parent_states").alias("parent_states"),
                       F.col("e.state").alias("state"))
              .agg(F.sum("_w").alias("n")))
    states = counts.select("node", "state").distinct()
    s_count = states.groupBy("node").agg(F.count(F.lit(1)).alias("S"))
    combos = counts.select("node", "parent_states").distinct()
    # Seen combinations x seen states of one node: sized by the model, not by the rows.
    grid = combos.join(states, "node").join(s_count, "node")
    full = grid.join(counts, ["node", "parent_states", "state"], "left").fillna({"n": 0.0})
    n_comb = F.sum("n").over(Window.partitionBy("node", "parent_states"))
    prob = (F.col("n") + alpha) / (n_comb + alpha * F.col("S"))
    return full.select("node", "parent_states", "state", prob.alias("prob"))


def node_states(cpts: DataFrame) -> dict[str, list[str]]:
    """The states of every node that its table knows, sorted."""
    return {r["node"]: sorted(r["states"]) for r in
            cpts.groupBy("node").agg(F.collect_set("state").alias("states")).collect()}


def posterior(rows: DataFrame, cpts: DataFrame, edges: Sequence[tuple[str, str]], target: str,
              positive: str, hidden: Sequence[str] = (), key: str = "SK_ID_CURR",
              keep: Sequence[str] = ()) -> DataFrame:
    """Exact P(target = positive | evidence) for every row.

    Evidence is every other network node. ``hidden`` nodes are summed out for all rows, and a
    node that is null or has a state that its table doesn't know is summed out for that row. A
    parent combination missing from a table counts as uniform over that node's states.

    Rows with equal evidence have equal posteriors, so each distinct evidence is worked out once
    and joined back. Nodes are visited parents first; one without a state takes each of its
    states in turn, and is summed out as soon as its children have been visited.
    """
    nodes = sorted({*network_nodes(edges), target})
    parents = parents_of(edges, nodes)
    states = node_states(cpts)
    evidence = [n for n in nodes if n != target and n not in hidden]
    seen = rows.select(key, *keep, *[
        F.when(F.col(n).cast("string").isin(states.get(n, [])), F.col(n).cast("string")).alias(f"_{n}")
        for n in evidence])
    lacking = seen.agg(*[F.coalesce(F.bool_or(F.col(f"_{n}").isNull()), F.lit(False)).alias(n)
                         for n in evidence], F.lit(True)).first()
    free = {target, *hidden, *[n for n in evidence if lacking[n]]}
    # The tables of all other nodes have the same value for every state of the free ones.
    factors = [n for n in TopologicalSorter(parents).static_order() if free & {n, *parents[n]}]
    given = sorted({m for n in factors for m in (n, *parents[n])} - {target, *hidden})
    evidence_key = F.to_json(F.struct(F.lit(0).alias("_"), *[F.col(f"_{n}") for n in given]))
    seen = seen.withColumn("_evidence", evidence_key)

    cur = seen.select("_evidence", *[f"_{n}" for n in given]).distinct().select(
        "*", *[F.lit(None).cast("string").alias(f"_{n}") for n in (target, *hidden)],
        F.lit(1.0).alias("_weight"))
    for at, node in enumerate(factors):
        uniform = F.lit(1.0 / max(1, len(states.get(node, []))))
        own = F.col(f"_{node}")
        if node in free:
            every = F.array(*[F.lit(s) for s in states.get(node, [])]).cast("array<string>")
            cur = cur.withColumn(f"_{node}", F.explode(F.when(own.isNull(), every).otherwise(F.array(own))))
        table = cpts.where(F.col("node") == node).select(
            F.col("parent_states").alias("_given"), F.col("state").alias("_state"), "prob")
        combination = F.array(*[F.col(f"_{p}") for p in parents[node]]).cast("array<string>")
        cur = (cur.withColumn("_given", combination).withColumn("_state", own)
               .join(lookup_side(table), ["_given", "_state"], "left")
               .withColumn("_weight", F.col("_weight") * F.coalesce("prob", uniform)))
        needed = {target, *factors[at + 1:], *[p for n in factors[at + 1:] for p in parents[n]]}
        live = [f"_{n}" for n in [*given, target, *hidden] if n in needed]
        cur = cur.groupBy("_evidence", *live).agg(F.sum("_weight").alias("_weight"))
    hit = F.sum(F.when(F.col(f"_{target}") == positive, F.col("_weight")).otherwise(0.0))
    scores = cur.groupBy("_evidence").agg(F.try_divide(hit, F.sum("_weight")).alias("score"))
    return seen.join(lookup_side(scores), "_evidence", "left").select(key, *keep, "score")
