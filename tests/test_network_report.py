"""The report on a network's scores, and whole network runs on a small table."""

import random

import pytest

from credspark.plans import recipe as R
from credspark.plans.models import expert_network_run, learned_network_run, network_report


def test_report_figures_by_hand(spark):
    scored = spark.createDataFrame([(1, 0.12), (1, 0.05), (0, 0.5), (0, 0.0), (0, 0.1)],
                                   "label int, score double")
    got = {(r["threshold"], r["metric"]): r["value"]
           for r in network_report(scored, [0.05, 0.6]).collect()}
    assert [got[0.12, c] for c in ("tp", "fn", "fp", "tn")] == [1, 1, 1, 2]
    assert got[0.12, "1_precision"] == 0.5 and got[0.12, "0_recall"] == pytest.approx(2 / 3)
    assert got[0.12, "0_support"] == 3 and got[0.12, "accuracy_f1"] == pytest.approx(3 / 5)
    assert got[0.05, "sweep_tp"] == 2 and got[0.6, "sweep_precision"] == 0
    assert got[None, "brier"] == pytest.approx((0.88 ** 2 + 0.95 ** 2 + 0.25 + 0.01) / 5)
    assert got[None, "median"] == 0.1 and got[None, "max"] == 0.5 and got[None, "n_ge_02"] == 1
    assert got[None, "auc"] == pytest.approx(3 / 6)


def test_network_runs_report_on_every_network(spark):
    rnd = random.Random(4)
    rows = []
    for i in range(600):
        bad = rnd.random() < 0.3
        states = [("high" if rnd.random() < (0.8 if bad else 0.2) else "low") if j == 0
                  else rnd.choice("ab") for j in range(len(R.MODEL_FEATURES))]
        rows.append((i, R.OUTCOME_STATES[bad], *states))
    table = spark.createDataFrame(rows, ["SK_ID_CURR", R.OUTCOME, *R.MODEL_FEATURES])
    edges = [(R.MODEL_FEATURES[0], R.OUTCOME), (R.MODEL_FEATURES[1], R.MODEL_FEATURES[2])]
    for run, models in ((expert_network_run, {"expert"}), (learned_network_run, {"expert", "learned"})):
        got = {(r["model"], r["scores"], r["threshold"], r["metric"]): r["value"]
               for r in run(table, edges).collect()}
        assert {k[0] for k in got} == models
        for model in models:
            for scores in ("raw", "calibrated"):
                assert got[model, scores, None, "auc"] > 0.65
                assert sum(got[model, scores, 0.12, c] for c in ("tp", "fn", "fp", "tn")) == 120
            assert got[model, "calibrated", None, "brier"] < 0.21
