"""Dependency discovery between categorical columns.

Every quantity here is a function of contingency counts. The counts for all features,
pairs or (pair, outcome) triples come from one scan each: rows are exploded into one
entry per column set and counted with map-side partial aggregation. The rest runs on
count tables whose size is bounded by the number of columns and states. Only
column-level scores (one number per feature or pair) reach the driver, for the short
greedy and graph steps at the end.

Conventions: natural logarithms; a null state is a state of its own; normalised mutual
information is ``MI / ((H(x) + H(y)) / 2)``, 1 when both columns are constant and 0 when
only one is.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NULL_STATE = "\u0000null"


def _state(c: str) -> F.Column:
    return F.coalesce(F.col(c).cast("string"), F.lit(NULL_STATE))


def joint_counts(df: DataFrame, pairs: Sequence[tuple[str, str]], weight: str | None = None,
                 given: str | None = None) -> DataFrame:
    """Counts of ``(pair_id, a, b[, y])`` for many column pairs in one scan.

    With ``given`` the outcome state is counted too, serving conditional measures.
    """
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    # Each column's state is computed once into an array; the pairs are a constant array
    # of (pair id, index, index) that Catalyst folds into one literal. Generated code then
    # grows with the number of columns, not with the number of pairs (378 for 28 columns
    # would overflow a method's 64 KB limit and fall back to interpreted evaluation).
    columns = sorted({c for p in pairs for c in p})
    pos = {c: i + 1 for i, c in enumerate(columns)}
    index = F.array(*[F.struct(F.lit(i).alias("pair_id"), F.lit(pos[a]).alias("ia"),
                               F.lit(pos[b]).alias("ib")) for i, (a, b) in enumerate(pairs)])
    cols = [F.array(*[_state(c) for c in columns]).alias("_s"), F.explode(index).alias("e"),
            w.alias("_w")]
    keys = [F.col("e.pair_id").alias("pair_id"), F.element_at("_s", F.col("e.ia")).alias("a"),
            F.element_at("_s", F.col("e.ib")).alias("b")]
    if given:
        cols.append(_state(given).alias("y"))
        keys.append(F.col("y"))
    return df.select(*cols).groupBy(*keys).agg(F.sum("_w").alias("n"))


def nmi_from_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """NMI of columns ``a`` and ``b`` within each ``by`` group of a count table.

    Returns ``(by..., tot, nmi)`` with ``tot`` the group's total count.
    """
    by = list(by)
    g = Window.partitionBy(*by)
    ga = Window.partitionBy(*by, "a")
    gb = Window.partitionBy(*by, "b")
    t = counts.select(*by, "a", "b", "n", F.sum("n").over(g).alias("tot"),
                      F.sum("n").over(ga).alias("na"), F.sum("n").over(gb).alias("nb"))
    t = t.withColumn("_a_first", F.row_number().over(ga.orderBy("b")) == 1) \
         .withColumn("_b_first", F.row_number().over(gb.orderBy("a")) == 1)
    p = F.col("n") / F.col("tot")
    mi_term = p * (F.log(F.col("n")) + F.log(F.col("tot")) - F.log(F.col("na")) - F.log(F.col("nb")))
    pa = F.col("na") / F.col("tot")
    pb = F.col("nb") / F.col("tot")
    agg = t.groupBy(*by).agg(
        F.first("tot").alias("tot"),
        F.sum(mi_term).alias("mi"),
        F.sum(F.when(F.col("_a_first"), -pa * F.log(pa)).otherwise(0.0)).alias("ha"),
        F.sum(F.when(F.col("_b_first"), -pb * F.log(pb)).otherwise(0.0)).alias("hb"),
        F.sum(F.when(F.col("_a_first"), 1).otherwise(0)).alias("ka"),
        F.sum(F.when(F.col("_b_first"), 1).otherwise(0)).alias("kb"),
    )
    mi = F.greatest(F.col("mi"), F.lit(0.0))
    nmi = (F.when((F.col("ka") == 1) & (F.col("kb") == 1), F.lit(1.0))
           .when((F.col("ka") == 1) | (F.col("kb") == 1) | (mi <= 0), F.lit(0.0))
           .otherwise(F.least(mi / ((F.col("ha") + F.col("hb")) / 2), F.lit(1.0))))
    return agg.select(*by, "tot", nmi.alias("nmi"))


def target_nmi(df: DataFrame, features: Sequence[str], target: str,
               weight: str | None = None) -> DataFrame:
    """NMI of each feature with the target, ranked (1 = strongest, ties by name)."""
    pairs = [(f, target) for f in features]
    counts = joint_counts(df, pairs, weight)
    names = F.create_map(*[x for i, f in enumerate(features) for x in (F.lit(i), F.lit(f))])
    out = nmi_from_counts(counts, ["pair_id"]).select(names[F.col("pair_id")].alias("feature"), "nmi")
    return out.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("nmi"), "feature")).cast("int"))


def pairwise_nmi(df: DataFrame, features: Sequence[str], weight: str | None = None) -> DataFrame:
    """NMI of every unordered feature pair, ``feature_a < feature_b`` by name."""
    names = sorted(features)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    counts = joint_counts(df, pairs, weight)
    fa = F.create_map(*[x for i, (a, _) in enumerate(pairs) for x in (F.lit(i), F.lit(a))])
    fb = F.create_map(*[x for i, (_, b) in enumerate(pairs) for x in (F.lit(i), F.lit(b))])
    return nmi_from_counts(counts, ["pair_id"]).select(
        fa[F.col("pair_id")].alias("feature_a"), fb[F.col("pair_id")].alias("feature_b"), "nmi")


def dependency_edges(nmi_pairs: DataFrame, features: Sequence[str], threshold: float = 0.002):
    """Pairs with NMI >= threshold, plus one row per isolated feature (feature_b null)."""
    spark = nmi_pairs.sparkSession
    kept = nmi_pairs.where(F.col("nmi") >= threshold)
    ends = kept.select(F.col("feature_a").alias("f")).unionByName(
        kept.select(F.col("feature_b").alias("f")))
    degree = ends.groupBy("f").agg(F.count(F.lit(1)).cast("int").alias("degree"))
    nodes = spark.createDataFrame([(f,) for f in features], "f string")
    isolated = (nodes.join(degree, "f", "left_anti")
                .select(F.col("f").alias("feature_a"), F.lit(None).cast("string").alias("feature_b"),
                        F.lit(None).cast("double").alias("nmi"), F.lit(0).alias("degree")))
    with_deg = kept.join(degree.withColumnRenamed("f", "feature_a"), "feature_a", "left")
    return with_deg.select("feature_a", "feature_b", "nmi", "degree").unionByName(isolated)


def conditional_nmi(df: DataFrame, features: Sequence[str], target: str,
                    weight: str | None = None, min_stratum: float = 10) -> DataFrame:
    """For every ordered pair (feature x, given z): sum over strata of z with at least
    ``min_stratum`` rows of (stratum rows / all rows) x NMI(x, target) in the stratum.

    Weights are not renormalised after small strata are skipped.
    """
    names = list(features)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    counts = joint_counts(df, pairs, weight, given=target).cache()
    total = counts.groupBy("pair_id").agg(F.sum("n").alias("all_rows"))
    parts = []
    for x_col, z_col, x_name_idx, z_name_idx in (("a", "b", 0, 1), ("b", "a", 1, 0)):
        strata = counts.select("pair_id", F.col(z_col).alias("z"), F.col(x_col).alias("a"),
                               F.col("y").alias("b"), "n")
        per = nmi_from_counts(strata, ["pair_id", "z"])
        per = per.join(F.broadcast(total), "pair_id").where(F.col("tot") >= min_stratum)
        cn = per.groupBy("pair_id").agg(F.sum(F.col("tot") / F.col("all_rows") * F.col("nmi")).alias("cnmi"))
        fx = F.create_map(*[x for i, p in enumerate(pairs) for x in (F.lit(i), F.lit(p[x_name_idx]))])
        fz = F.create_map(*[x for i, p in enumerate(pairs) for x in (F.lit(i), F.lit(p[z_name_idx]))])
        all_pairs = df.sparkSession.range(len(pairs)).select(F.col("id").cast("int").alias("pair_id"))
        parts.append(all_pairs.join(cn, "pair_id", "left").select(
            fx[F.col("pair_id")].alias("feature"), fz[F.col("pair_id")].alias("given"),
            F.coalesce(F.col("cnmi"), F.lit(0.0)).alias("cnmi")))
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------------------
# Driver-side steps over column-level scores (size depends on columns only)
# ---------------------------------------------------------------------------

def find_mediators(target_scores: dict[str, float], ranks: dict[str, int],
                   cnmi: dict[tuple[str, str], float], top_k: int = 10,
                   drop_fraction: float = 0.5, min_nmi: float = 1e-4):
    """For each of the ``top_k`` strongest predictors f1, the first weaker f2 (in rank
    order within the top k) with cnmi(f1 | f2) / nmi(f1) < drop_fraction."""
    top = sorted((f for f in ranks if ranks[f] <= top_k), key=lambda f: ranks[f])
    out = []
    for i, f1 in enumerate(top):
        base = target_scores[f1]
        if base < min_nmi:
            continue
        for f2 in top[i + 1:]:
            ratio = cnmi[(f1, f2)] / base
            if ratio < drop_fraction:
                out.append((f1, f2, ratio))
                break
    return out


def select_parents(candidates: Sequence[str], target_scores: dict[str, float],
                   cnmi: dict[tuple[str, str], float], max_parents: int = 4,
                   min_retention: float = 10.0):
    """Forward selection of outcome parents.

    Round 1 takes the highest NMI; later rounds take the highest mean cnmi given the
    chosen parents. Ties go to the earlier candidate. Selection stops after adding a
    candidate whose retention (100 x score / NMI) is below ``min_retention``.
    """
    worth = {c: target_scores[c] for c in candidates}
    given = dict.fromkeys(worth, 0.0)  # summed scores given the parents so far
    rows = []
    for place in range(1, min(max_parents, len(worth)) + 1):
        parent = max(worth, key=worth.get)
        score, alone = worth.pop(parent), target_scores[parent]
        kept = 100.0 if place == 1 else 100.0 * score / alone if alone > 0 else 0.0
        rows.append((place, parent, alone, score, round(kept, 1)))
        if kept < min_retention:
            break
        for other in worth:
            given[other] += cnmi[(other, parent)]
            worth[other] = given[other] / place
    return rows


def max_spanning_forest(edges: Sequence[tuple[str, str, float]], nodes: Sequence[str]):
    """Kruskal over edges with positive weight, strongest first (ties by names)."""
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    chosen = []
    for a, b, wgt in sorted((e for e in edges if e[2] > 0), key=lambda e: (-e[2], e[0], e[1])):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb
            chosen.append((a, b, wgt))
    return chosen


def greedy_modularity_groups(nodes: Sequence[str], edges: Sequence[tuple[str, str, float]]):
    """Weighted greedy modularity communities (Clauset, Newman and Moore, 2004).

    Repeatedly merges the two communities with the largest modularity gain while it is
    positive. Groups are numbered by size (largest first), ties by smallest member name.
    Without edges every node is in group 0.
    """
    if not edges:
        return {n: 0 for n in nodes}
    m2 = 2.0 * sum(w for _, _, w in edges)
    comm = {n: {n} for n in nodes}
    strength = {n: 0.0 for n in nodes}
    between: dict[tuple[str, str], float] = {}
    for a, b, w in edges:
        strength[a] += w
        strength[b] += w
        key = (a, b) if a < b else (b, a)
        between[key] = between.get(key, 0.0) + w
    deg = {n: strength[n] / m2 for n in nodes}
    while True:
        best, best_gain = None, 0.0
        for (i, j), w in sorted(between.items()):
            gain = 2.0 * (w / m2 - deg[i] * deg[j])
            if gain > best_gain + 1e-15:
                best, best_gain = (i, j), gain
        if best is None:
            break
        i, j = best
        comm[i] |= comm.pop(j)
        deg[i] += deg.pop(j)
        merged: dict[tuple[str, str], float] = {}
        for (a, b), w in between.items():
            a2 = i if a == j else a
            b2 = i if b == j else b
            if a2 == b2:
                continue
            key = (a2, b2) if a2 < b2 else (b2, a2)
            merged[key] = merged.get(key, 0.0) + w
        between = merged
    groups = sorted(comm.values(), key=lambda s: (-len(s), min(s)))
    return {n: gi for gi, members in enumerate(groups) for n in members}


def weighted_betweenness(nodes: Sequence[str], edges: Sequence[tuple[str, str, float]]):
    """Normalised betweenness with edge weights read as distances (Brandes, 2001)."""
    adj = {n: [] for n in nodes}
    for a, b, w in edges:
        adj[a].append((b, w))
        adj[b].append((a, w))
    bc = {n: 0.0 for n in nodes}
    for s in nodes:
        dist = {s: 0.0}
        sigma = {n: 0.0 for n in nodes}
        sigma[s] = 1.0
        preds = {n: [] for n in nodes}
        order = []
        heap = [(0.0, s)]
        seen = set()
        while heap:
            d, v = heapq.heappop(heap)
            if v in seen:
                continue
            seen.add(v)
            order.append(v)
            for u, w in adj[v]:
                nd = d + w
                if u not in dist or nd < dist[u] - 1e-12:
                    dist[u] = nd
                    sigma[u] = sigma[v]
                    preds[u] = [v]
                    heapq.heappush(heap, (nd, u))
                elif abs(nd - dist[u]) <= 1e-12 and u not in seen:
                    sigma[u] += sigma[v]
                    preds[u].append(v)
        delta = {n: 0.0 for n in nodes}
        for v in reversed(order):
            for p in preds[v]:
                delta[p] += sigma[p] / sigma[v] * (1.0 + delta[v])
            if v != s:
                bc[v] += delta[v]
    n = len(nodes)
    scale = 1.0 / ((n - 1) * (n - 2)) if n > 2 else 1.0
    return {k: v * scale for k, v in bc.items()}


# ---------------------------------------------------------------------------
# Score-based structure search
# ---------------------------------------------------------------------------

def count_sums(df: DataFrame, sets: Sequence[tuple[str, ...]], weight: str | None = None) -> dict:
    """The sum of n ln n over the joint states of each set of columns, in one job."""
    if not sets:
        return {}
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    columns = sorted({c for s in sets for c in s})
    place = {c: i + 2 for i, c in enumerate(columns)}
    width = max(map(len, sets))
    # Shorter sets are filled up with the empty first entry of the states.
    index = F.array(*[F.struct(F.lit(i).alias("id"), *[
        F.lit(place[s[k]] if k < len(s) else 1).alias(f"c{k}") for k in range(width)])
        for i, s in enumerate(sets)])
    states = F.array(F.lit(""), *[_state(c) for c in columns])
    keys = [F.element_at("_s", F.col(f"e.c{k}")).alias(f"s{k}") for k in range(width)]
    counts = (df.select(states.alias("_s"), F.explode(index).alias("e"), w.alias("_w"))
              .groupBy(F.col("e.id").alias("id"), *keys).agg(F.sum("_w").alias("n")))
    total = counts.groupBy("id").agg(F.sum(F.col("n") * F.log("n")).alias("total"))
    return {sets[r["id"]]: r["total"] or 0.0 for r in total.collect()}


def family_log_likelihoods(df: DataFrame, families: Sequence[tuple[str, tuple[str, ...]]],
                           weight: str | None = None, sums: dict | None = None) -> dict:
    """Sum over (x, parent states) of n ln(n / n_parents) for each family, in one job.

    It is the count sum of child and parents less that of the parents, so a pair of columns is
    counted once for both directions. ``sums`` keeps the count sums for later calls.
    """
    sums = {} if sums is None else sums
    parts = {f: (tuple(sorted({f[0], *f[1]})), tuple(sorted(f[1]))) for f in families}
    sums.update(count_sums(df, sorted({s for both in parts.values() for s in both} - set(sums)), weight))
    return {f: sums.get(both, 0.0) - sums.get(given, 0.0) for f, (both, given) in parts.items()}


def hill_climb(df: DataFrame, nodes: Sequence[str], cardinality: dict[str, int], n_rows: float,
               no_children: Sequence[str] = (), max_indegree: int = 3, max_iter: int = 10000,
               tabu_length: int = 100, epsilon: float = 1e-4, weight: str | None = None):
    """Greedy search over acyclic graphs by BIC, with add, remove and reverse moves.

    BIC of a family = log-likelihood - ln(N)/2 x (parent configurations) x (states - 1).
    Each step scores every not-yet-cached family the legal moves need in one Spark job.
    Nodes in ``no_children`` never become parents. Returns the edge list.
    """
    penalty = 0.5 * math.log(max(n_rows, 1.0))
    cache: dict = {}
    sums: dict = {}
    parents = {n: set() for n in nodes}
    forbidden_parent = set(no_children)
    tabu: list = []

    def bic(child, pa):
        q = 1
        for p in pa:
            q *= cardinality[p]
        return cache[(child, pa)] - penalty * q * (cardinality[child] - 1)

    def reaches(src, dst):
        stack, seen = [src], set()
        while stack:
            v = stack.pop()
            if v == dst:
                return True
            if v in seen:
                continue
            seen.add(v)
            stack.extend(c for c in nodes if v in parents[c])
        return False

    def fam(child, pa):
        return (child, tuple(sorted(pa)))

    for _ in range(max_iter):
        moves = []
        for u in nodes:
            for v in nodes:
                if u == v:
                    continue
                if u in parents[v]:
                    moves.append(("remove", u, v, [fam(v, parents[v] - {u})], [fam(v, parents[v])]))
                    if (u not in forbidden_parent and v not in forbidden_parent
                            and len(parents[u]) < max_indegree):
                        parents[v].discard(u)
                        ok = not reaches(u, v)
                        parents[v].add(u)
                        if ok:
                            moves.append(("reverse", u, v,
                                          [fam(v, parents[v] - {u}), fam(u, parents[u] | {v})],
                                          [fam(v, parents[v]), fam(u, parents[u])]))
                elif (u not in forbidden_parent and len(parents[v]) < max_indegree
                      and v not in parents[u] and not reaches(v, u)):
                    moves.append(("add", u, v, [fam(v, parents[v] | {u})], [fam(v, parents[v])]))
        need = sorted({f for m in moves for f in m[3] + m[4] if f not in cache})
        cache.update(family_log_likelihoods(df, need, weight, sums))
        best, best_gain = None, None
        for kind, u, v, new, old in sorted(moves, key=lambda m: (m[0], m[1], m[2])):
            if (kind, u, v) in tabu:
                continue
            gain = sum(bic(*f) for f in new) - sum(bic(*f) for f in old)
            if best_gain is None or gain > best_gain:
                best, best_gain = (kind, u, v), gain
        if best is None or best_gain < epsilon:
            break
        kind, u, v = best
        if kind == "add":
            parents[v].add(u)
            tabu.append(("remove", u, v))
        elif kind == "remove":
            parents[v].discard(u)
            tabu.append(("add", u, v))
        else:
            parents[v].discard(u)
            parents[u].add(v)
            tabu.append(("reverse", v, u))
        tabu = tabu[-tabu_length:]
    return sorted((p, c) for c in nodes for p in parents[c])
