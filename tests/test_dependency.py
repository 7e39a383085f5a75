"""NMI, conditional NMI, forward selection, spanning forests and structure search against
brute-force versions on rows built here."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from credspark.operators import dependency as DP
from credspark.plans import catalog
from credspark.plans import recipe as R


def _nmi(x, y):
    n = len(x)
    cx, cy, cxy = {}, {}, {}
    for a, b in zip(x, y):
        cx[a] = cx.get(a, 0) + 1
        cy[b] = cy.get(b, 0) + 1
        cxy[(a, b)] = cxy.get((a, b), 0) + 1
    if len(cx) == 1 and len(cy) == 1:
        return 1.0
    mi = sum(c / n * math.log(c * n / (cx[a] * cy[b])) for (a, b), c in cxy.items())
    if mi <= 0:
        return 0.0
    hx = -sum(c / n * math.log(c / n) for c in cx.values())
    hy = -sum(c / n * math.log(c / n) for c in cy.values())
    return mi / ((hx + hy) / 2)


def _rows(n=600, seed=5):
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        a = rnd.choice("abc")
        b = a if rnd.random() < 0.6 else rnd.choice("abcd")
        c = rnd.choice(["u", "v", None])
        y = "Defaulted" if (a == "a" and rnd.random() < 0.5) or rnd.random() < 0.1 else "Repaid"
        out.append((a, b, c, "k", y))
    return out


SCHEMA = "A string, B string, C string, K string, LoanOutcome string"


def test_target_and_pairwise_nmi_match_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    feats = ["A", "B", "C", "K"]
    got = {r["feature"]: r["nmi"] for r in DP.target_nmi(df, feats, "LoanOutcome").collect()}
    for i, f in enumerate(feats):
        assert got[f] == pytest.approx(_nmi([r[i] for r in rows], [r[4] for r in rows]), abs=1e-12)
    assert got["K"] == 0.0
    pairs = {(r["feature_a"], r["feature_b"]): r["nmi"] for r in DP.pairwise_nmi(df, feats).collect()}
    assert len(pairs) == 6
    for (a, b), v in pairs.items():
        assert v == pytest.approx(_nmi([r[feats.index(a)] for r in rows], [r[feats.index(b)] for r in rows]), abs=1e-12)
        assert 0.0 <= v <= 1.0


def test_conditional_nmi_small_strata_are_skipped_without_renormalising(spark):
    rows = [("z1", str(i % 2), "Defaulted" if i % 2 else "Repaid") for i in range(9)]
    rows += [("z2", str(i % 2), "Defaulted" if i % 2 else "Repaid") for i in range(11)]
    df = spark.createDataFrame(rows, "Z string, X string, LoanOutcome string")
    got = {(r["feature"], r["given"]): r["cnmi"] for r in DP.conditional_nmi(df, ["X", "Z"], "LoanOutcome").collect()}
    assert got[("X", "Z")] == pytest.approx(11 / 20)


def test_conditional_nmi_matches_brute_force(spark):
    rows = _rows(400, 9)
    df = spark.createDataFrame(rows, SCHEMA)
    feats = ["A", "B", "C"]
    got = {(r["feature"], r["given"]): r["cnmi"] for r in DP.conditional_nmi(df, feats, "LoanOutcome").collect()}
    for x, z in itertools.permutations(range(3), 2):
        total = 0.0
        for zv in {r[z] for r in rows}:
            st = [r for r in rows if r[z] == zv]
            if len(st) >= 10:
                total += len(st) / len(rows) * _nmi([r[x] for r in st], [r[4] for r in st])
        assert got[(feats[x], feats[z])] == pytest.approx(total, abs=1e-12)


def test_select_parents_and_mediators():
    nmi = {"a": 0.3, "b": 0.2, "c": 0.1}
    cn = {("b", "a"): 0.01, ("c", "a"): 0.08, ("c", "b"): 0.09, ("a", "b"): 0.29, ("a", "c"): 0.3,
          ("b", "c"): 0.2}
    rows = DP.select_parents(["b", "a", "c"], nmi, cn, max_parents=4)
    assert [r[1] for r in rows] == ["a", "c", "b"]
    assert rows[1][4] == round(100 * (0.08 / 0.1), 1)
    meds = DP.find_mediators(nmi, {"a": 1, "b": 2, "c": 3}, cn, top_k=3, drop_fraction=0.5)
    assert meds == []
    cn["a", "c"] = 0.1  # once c is known, a third of what a says is left
    assert DP.find_mediators(nmi, {"a": 1, "b": 2, "c": 3}, cn, top_k=3) == [("a", "c", 0.1 / 0.3)]


def test_spanning_forest_is_maximum_and_acyclic():
    rnd = random.Random(1)
    nodes = list("abcdef")
    edges = [(a, b, rnd.random()) for a, b in itertools.combinations(nodes, 2) if rnd.random() < 0.7]
    forest = DP.max_spanning_forest(edges, nodes)
    best = 0.0
    for k in range(len(nodes)):
        for sub in itertools.combinations(edges, k):
            parent = {n: n for n in nodes}

            def find(x):
                while parent[x] != x:
                    x = parent[x]
                return x
            ok = True
            for a, b, _ in sub:
                ra, rb = find(a), find(b)
                if ra == rb:
                    ok = False
                    break
                parent[ra] = rb
            if ok:
                best = max(best, sum(w for _, _, w in sub))
    assert sum(w for _, _, w in forest) == pytest.approx(best)


def test_groups_and_betweenness_on_two_cliques():
    nodes = list("abcdef")
    edges = [("a", "b", 1.0), ("a", "c", 1.0), ("b", "c", 1.0), ("d", "e", 1.0), ("d", "f", 1.0),
             ("e", "f", 1.0), ("c", "d", 0.1)]
    g = DP.greedy_modularity_groups(nodes, edges)
    assert g["a"] == g["b"] == g["c"] != g["d"] == g["e"] == g["f"]
    bc = DP.weighted_betweenness(nodes, edges)
    assert bc["c"] == pytest.approx(bc["d"]) and bc["c"] > bc["a"] == 0.0


def test_hill_climb_recovers_a_planted_edge_and_keeps_outcome_childless(spark):
    rnd = np.random.default_rng(0)
    rows = []
    for _ in range(3000):
        a = int(rnd.integers(0, 3))
        b = a if rnd.random() < 0.8 else int(rnd.integers(0, 3))
        y = "Defaulted" if (b == 0 and rnd.random() < 0.7) else "Repaid"
        rows.append((str(a), str(b), str(int(rnd.integers(0, 2))), y))
    df = spark.createDataFrame(rows, "A string, B string, N string, LoanOutcome string")
    nodes = ["A", "B", "N", "LoanOutcome"]
    card = {"A": 3, "B": 3, "N": 2, "LoanOutcome": 2}
    edges = DP.hill_climb(df, nodes, card, 3000.0, no_children=["LoanOutcome"], max_indegree=2)
    skeleton = {frozenset(e) for e in edges}
    assert frozenset(("A", "B")) in skeleton
    assert not any(p == "LoanOutcome" for p, _ in edges)
    assert frozenset(("B", "LoanOutcome")) in skeleton


def test_joint_counts_match_direct_counting(spark):
    # Pairs share columns and rows hold nulls; each pair's counts, with the outcome state,
    # must equal counting that pair alone, a null being a state of its own.
    rows = [("x", "p", 1, "D"), ("x", "p", 1, "D"), ("x", None, 2, "R"), ("y", "q", None, "R"),
            (None, "q", 2, "D"), ("y", "p", 1, None)]
    df = spark.createDataFrame(rows, "a string, b string, c int, t string")
    pairs = [("a", "b"), ("c", "a"), ("b", "c")]
    got = {(r["pair_id"], r["a"], r["b"], r["y"]): r["n"]
           for r in DP.joint_counts(df, pairs, given="t").collect()}
    want = {}

    def st(v):
        return DP.NULL_STATE if v is None else str(v)

    for a, b, c, t in rows:
        vals = {"a": a, "b": b, "c": c}
        for i, (x, z) in enumerate(pairs):
            key = (i, st(vals[x]), st(vals[z]), st(t))
            want[key] = want.get(key, 0.0) + 1.0
    assert got == want


def test_family_likelihoods_equal_counting_by_hand(spark):
    rnd = random.Random(8)
    rows = [(rnd.choice("ab"), rnd.choice(["x", "y", None]), rnd.choice("pq"), rnd.randrange(1, 4))
            for _ in range(200)]
    df = spark.createDataFrame(rows, "A string, B string, C string, w int")
    families = [("A", ()), ("A", ("B",)), ("B", ("A",)), ("C", ("A", "B"))]
    got = DP.family_log_likelihoods(df, families, "w")
    for child, parents in families:
        both, given = Counter(), Counter()
        for row in rows:
            state = tuple(row["ABC".index(p)] for p in parents)
            both[row["ABC".index(child)], state] += row[3]
            given[state] += row[3]
        expected = sum(n * math.log(n / given[state]) for (_, state), n in both.items())
        assert got[child, parents] == pytest.approx(expected)


def test_suggested_edges_take_the_first_evidence_of_each_pair(spark, monkeypatch):
    a, b, c, *others = R.MODEL_FEATURES
    nmi = {a: 0.5, b: 0.3, c: 0.001} | dict.fromkeys(others, 0.0)
    rank = {f: i + 1 for i, f in enumerate(R.MODEL_FEATURES)}
    kept = {(f, g): nmi[f] for f in nmi for g in nmi if f != g} | {(a, b): 0.1}  # b explains a
    monkeypatch.setattr(catalog, "_scores", lambda *_: (nmi, rank, kept))
    monkeypatch.setattr(catalog, "_pairs", lambda *_: [(a, b, 0.4), (b, c, 0.01)])
    assert [tuple(r) for r in catalog.suggest_edges(spark, "").collect()] == [
        (b, R.OUTCOME, "target", 0.3), (a, b, "mediator", 0.4), (b, c, "tree", 0.01)]
