"""Naive Bayes, network tables and posteriors, calibration and evaluation against
brute-force versions on rows built here."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from credspark.operators import calibration as CAL
from credspark.operators import evaluation as EV
from credspark.operators import naive_bayes as NB
from credspark.operators import network as NET


def _codes(n=500, seed=2):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        y = 1 if rnd.random() < 0.3 else 0
        a = rnd.choice([0, 1, 2]) if y == 0 else rnd.choice([1, 2, 2])
        b = rnd.choice([0, 1, 3])
        rows.append((i, y, a, b, 1 + i % 3))
    return rows


def test_naive_bayes_fit_and_score_match_numpy(spark):
    rows = _codes()
    df = spark.createDataFrame(rows, "SK_ID_CURR long, label int, A int, B int, w long")
    alpha = 0.5
    model = NB.fit(df, ["A", "B"], alpha=alpha, weight="w")
    lp = {(r["feature"], r["code"], r["label"]): r["log_prob"] for r in model.table(spark).collect()}
    arr = np.array([(y, a, b, w) for _, y, a, b, w in rows], dtype=float)
    for f, col in (("A", 1), ("B", 2)):
        k = int(arr[:, col].max()) + 1
        for c in (0, 1):
            nc = arr[arr[:, 0] == c, 3].sum()
            for code in range(k):
                n = arr[(arr[:, 0] == c) & (arr[:, col] == code), 3].sum()
                assert lp[(f, code, c)] == pytest.approx(math.log((n + alpha) / (nc + alpha * k)))
    scores = {r["SK_ID_CURR"]: r["score"] for r in model.score(df).collect()}
    prior = {c: math.log(arr[arr[:, 0] == c, 3].sum() / arr[:, 3].sum()) for c in (0, 1)}
    for i, y, a, b, w in rows[:50]:
        l0 = prior[0] + lp[("A", a, 0)] + lp[("B", b, 0)]
        l1 = prior[1] + lp[("A", a, 1)] + lp[("B", b, 1)]
        assert scores[i] == pytest.approx(math.exp(l1) / (math.exp(l0) + math.exp(l1)))


def test_smoothing_selection_matches_refitting_each_fold(spark):
    rows = [(i, y, a, b, i % 5) for i, y, a, b, _ in _codes(300, 4)]
    df = spark.createDataFrame(rows, "SK_ID_CURR long, label int, A int, B int, fold int")
    out = {r["alpha"]: r for r in NB.select_smoothing(df, ["A", "B"], [0.1, 1.0]).collect()}
    for alpha in (0.1, 1.0):
        accs = []
        for f in range(5):
            m = NB.fit(df.where(F.col("fold") != f), ["A", "B"], alpha=alpha)
            test = df.where(F.col("fold") == f)
            pred = m.score(test).withColumn("p", (F.col("score") > 0.5).cast("int")).collect()
            r1 = [p["p"] for p in pred if p["label"] == 1]
            r0 = [1 - p["p"] for p in pred if p["label"] == 0]
            accs.append((sum(r1) / len(r1) + sum(r0) / len(r0)) / 2)
        assert out[alpha]["mean_balanced_accuracy"] == pytest.approx(np.mean(accs))
        assert out[alpha]["std_balanced_accuracy"] == pytest.approx(np.std(accs))
    assert sum(r["chosen"] for r in out.values()) == 1


def test_missing_evidence_is_summed_out_for_its_row(spark):
    """Rows that lack different nodes, or have a state never trained, against enumeration."""
    edges = [*EDGES, ("C", "E"), ("H", "E")]
    rows = [(*r, "st"[(r[3] == "u") ^ (r[0] % 5 == 0)]) for r in _net_rows()]
    schema = "SK_ID_CURR long, A string, H string, C string, Y string, E string"
    cpts = NET.fit_cpts(spark.createDataFrame(rows, schema), edges, alpha=0.01)
    table = {(r["node"], tuple(r["parent_states"]), r["state"]): r["prob"] for r in cpts.collect()}
    states = {"A": "pq", "H": "xyz", "C": "uv", "Y": "DR", "E": "st"}
    parents = NET.parents_of(edges, list(states))
    asked = [(0, "p", "x", "u", None, "s"), (1, None, "x", "v", None, "s"), (2, "q", None, None, None, "t"),
             (3, None, None, None, None, None), (4, "p", "never", "u", None, None), (5, "p", "x", "u", None, "s")]
    found = {r["SK_ID_CURR"]: r["score"] for r in
             NET.posterior(spark.createDataFrame(asked, schema), cpts, edges, "Y", "D").collect()}
    for key, *values in asked:
        row = dict(zip("AHCYE", values))
        mass = {"D": 0.0, "R": 0.0}
        for combination in itertools.product(*states.values()):
            full = dict(zip(states, combination))
            if all(row[n] in (None, "never", full[n]) for n in full):
                mass[full["Y"]] += np.prod([table.get((n, tuple(full[p] for p in parents[n]), full[n]),
                                                      1 / len(states[n])) for n in full])
        assert found[key] == pytest.approx(mass["D"] / (mass["D"] + mass["R"]))


def test_reasons_are_the_largest_positive_weights(spark):
    rows = [(i, i % 2, (i % 2) * (i % 3 > 0), i % 3) for i in range(60)]
    train = spark.createDataFrame(rows, "SK_ID_CURR long, label int, a int, b int")
    model = NB.fit(train, ["b", "a"], alpha=0.01)
    asked = spark.createDataFrame([(1, 1, 0), (2, 0, 0), (3, 9, 1)], "SK_ID_CURR long, a int, b int")
    found = {(r["SK_ID_CURR"], r["reason"]): r for r in model.reasons(asked, 0.6).collect()}
    first = found[1, 1]
    assert (first["feature"], first["code"]) == ("a", 1)
    assert first["weight"] == pytest.approx(model.log_probs("a", 1)[1] - model.log_probs("a", 0)[1])
    assert all(r["weight"] > 0 and r["score"] >= 0.6 for r in found.values())
    assert not any(key == 2 for key, _ in found)


EDGES = [("A", "Y"), ("H", "Y"), ("H", "C"), ("A", "C")]


def _net_rows(n=800, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        a = rnd.choice("pq")
        h = rnd.choice("xyz")
        c = "u" if (h == "x") ^ (rnd.random() < 0.2) else "v"
        y = "D" if ((a == "p") + (h == "x") + rnd.random()) > 1.5 else "R"
        rows.append((i, a, h, c, y))
    return rows


def test_cpts_sum_to_one_and_posterior_equals_enumeration(spark):
    rows = _net_rows()
    df = spark.createDataFrame(rows, "SK_ID_CURR long, A string, H string, C string, Y string")
    cpts = NET.fit_cpts(df, EDGES, alpha=0.01)
    sums = cpts.groupBy("node", "parent_states").agg(F.sum("prob").alias("s")).collect()
    assert all(abs(r["s"] - 1) < 1e-12 for r in sums)
    table = {(r["node"], tuple(r["parent_states"]), r["state"]): r["prob"] for r in cpts.collect()}
    part = {r["SK_ID_CURR"]: r["score"]
            for r in NET.posterior(df, cpts, EDGES, "Y", "D", hidden=["H"]).collect()}
    full = {r["SK_ID_CURR"]: r["score"] for r in NET.posterior(df, cpts, EDGES, "Y", "D").collect()}
    for i, a, h, c, y in rows[:40]:
        num = den = 0.0
        for hh, yy in itertools.product("xyz", "DR"):
            p = table[("H", (), hh)] * table[("C", (a, hh), c)] * table[("Y", (a, hh), yy)]
            den += p
            num += p if yy == "D" else 0.0
        assert part[i] == pytest.approx(num / den)
        assert full[i] == pytest.approx(table[("Y", (a, h), "D")])


def test_isotonic_fit_equals_pool_adjacent_violators(spark):
    rnd = random.Random(8)
    rows = [(round(rnd.random(), 2), int(rnd.random() < 0.4)) for _ in range(300)]
    df = spark.createDataFrame(rows, "score double, label int")
    _, curve = CAL.fit_isotonic(df)
    got = {r["score"]: r["fitted"] for r in curve.collect()}
    xs = sorted(set(x for x, _ in rows))
    blocks = [[sum(y for x2, y in rows if x2 == x), sum(1 for x2, _ in rows if x2 == x), [x]] for x in xs]
    merged = []
    for b in blocks:
        merged.append(b)
        while len(merged) > 1 and merged[-2][0] / merged[-2][1] > merged[-1][0] / merged[-1][1]:
            s, n, m = merged.pop()
            merged[-1][0] += s
            merged[-1][1] += n
            merged[-1][2] += m
    for s, n, members in merged:
        for x in members:
            assert got[x] == pytest.approx(s / n)


def test_platt_matches_newton(spark):
    rnd = random.Random(5)
    rows = [(x, int(rnd.random() < x)) for x in (rnd.random() for _ in range(400))]
    coef, intercept = CAL.fit_platt(spark.createDataFrame(rows, "score double, label int"))
    x = np.array([r[0] for r in rows])
    y = np.array([r[1] for r in rows])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-(w[0] * x + w[1])))
        g = np.array([np.sum((p - y) * x) + w[0], np.sum(p - y)])
        h = np.array([[np.sum(p * (1 - p) * x * x) + 1, np.sum(p * (1 - p) * x)],
                      [np.sum(p * (1 - p) * x), np.sum(p * (1 - p))]])
        w = w - np.linalg.solve(h, g)
    assert coef == pytest.approx(w[0], abs=1e-4) and intercept == pytest.approx(w[1], abs=1e-4)


def test_report_golden_figures(spark):
    conf = spark.createDataFrame([(2836, 2129, 13046, 43492)], "tp long, fn long, fp long, tn long")
    rep = {r["row_name"]: r for r in EV.classification_report(conf).collect()}
    assert round(rep["1"]["precision"], 3) == 0.179 and round(rep["1"]["recall"], 3) == 0.571
    assert round(rep["1"]["f1"], 3) == 0.272 and round(rep["accuracy"]["f1"], 3) == 0.753
    assert round(rep["balanced"]["recall"], 4) == 0.6702


def test_auc_curve_and_bins_against_brute_force(spark):
    rnd = random.Random(11)
    rows = [(i, int(rnd.random() < 0.3), round(rnd.random(), 1)) for i in range(300)]
    df = spark.createDataFrame(rows, "SK_ID_CURR long, label int, score double")
    pos = [s for _, y, s in rows if y == 1]
    neg = [s for _, y, s in rows if y == 0]
    u = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
    assert EV.roc_auc(df).first()["auc"] == pytest.approx(u)
    curve = sorted(EV.roc_curve(df).collect(), key=lambda r: r["point"])
    area = sum((b["fpr"] - a["fpr"]) * (b["tpr"] + a["tpr"]) / 2 for a, b in zip(curve, curve[1:]))
    assert area == pytest.approx(u) and curve[-1]["fpr"] == 1.0 == curve[-1]["tpr"]
    edges = spark.createDataFrame([(0.1, 0), (0.3, 1), (0.5, 0), (1.0, 1)], "score double, label int")
    left = {r["bin"] for r in edges.select(EV._bin(F.col("score"), False).alias("bin")).collect()}
    right = {r["bin"] for r in edges.select(EV._bin(F.col("score"), True).alias("bin")).collect()}
    assert left == {1, 2, 5, 9} and right == {0, 2, 4, 9}
    sweep = {r["threshold"]: r for r in EV.threshold_sweep(df, [0.2, 0.6]).collect()}
    tp = sum(1 for _, y, s in rows if y == 1 and s >= 0.6)
    assert sweep[0.6]["tp"] == tp
