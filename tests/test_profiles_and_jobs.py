"""Profiles, screens and model steps against plain Python and figures worked out by hand."""

import math
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from credspark.operators import dependency as DP
from credspark.operators import naive_bayes as NB
from credspark.operators import profiling as PR
from credspark.plans import catalog
from credspark.plans import recipe as R
from credspark.plans import screens as SC
from credspark.plans.models import encode, naive_bayes_run
from credspark.session import published
from credspark.sources.loan_tables import LOAN_TABLES, read_tables
from credspark.sources.results import read_result, write_result


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_results_are_read_back_as_written(spark, tmp_path, fmt):
    rows = spark.createDataFrame([("a", 0.5), ("b, c", None)], "state string, rate double")
    write_result(rows, str(tmp_path / "out"), fmt)
    found = read_result(spark, str(tmp_path / "out"), rows.schema, fmt)
    assert sorted(map(tuple, found.collect())) == [("a", 0.5), ("b, c", None)]


def test_loaded_tables_can_be_found_later(spark, odd):
    counts = {r["table"]: r["rows"] for r in catalog.load_loan_tables(spark, odd).collect()}
    assert set(counts) == set(LOAN_TABLES)
    raw = read_tables(spark, odd)
    for name in ("applicant", "card_balance"):
        stored = published(spark, f"loans_{name}")
        assert stored.columns == raw[name].columns
        assert stored.count() == counts[name] == raw[name].count()
        assert stored.exceptAll(raw[name]).isEmpty()


def test_rates_by_quantile(spark):
    # 1..8 cut at 4.5: one of four defaults below, three of four above.
    rows = [(float(i), int(i in (2, 5, 6, 8))) for i in range(1, 9)] + [(None, 1)]
    found = {r["band"]: r for r in PR.rate_by_quantile(
        spark.createDataFrame(rows, "x double, TARGET int"), ["x"], q=2).collect()}
    low, high = (found[b] for b in sorted(found))
    assert (low["n"], low["rate"], low["median"], low["above"]) == (4, 0.25, 2.5, False)
    assert (high["n"], high["rate"], high["median"], high["above"]) == (4, 0.75, 6.5, True)
    assert low["spread"] == high["spread"] == 0.5


def test_density_is_a_sum_of_bells(spark):
    values = [0.1, 0.4, 0.4, 0.9]
    found = PR.density_curve(spark.createDataFrame([(v,) for v in [*values, None]], "x double"),
                             "x", points=5).collect()
    h = statistics.stdev(values) * len(values) ** -0.2
    assert len(found) == 5
    for r in found:
        bells = [math.exp(-((r["x"] - v) / h) ** 2 / 2) for v in values]
        assert r["x"] == pytest.approx(0.1 + 0.2 * r["j"])
        assert r["density"] == pytest.approx(sum(bells) / (4 * h * math.sqrt(2 * math.pi)))


def test_normal_quantiles_and_their_line(spark):
    values = [3.0, 1.0, 4.0, 1.5, 9.0, 2.6]
    found = sorted(PR.normal_qq(spark.createDataFrame([(v,) for v in values], "x double"), "x",
                                points=4).collect(), key=lambda r: r["j"])
    at = [0.125, 0.375, 0.625, 0.875]
    normal, sample = [statistics.NormalDist().inv_cdf(p) for p in at], np.quantile(values, at)
    slope, intercept = np.polyfit(normal, sample, 1)
    assert [r["normal"] for r in found] == pytest.approx(normal)
    assert [r["sample"] for r in found] == pytest.approx(list(sample))
    assert (found[0]["slope"], found[0]["intercept"]) == pytest.approx((slope, intercept))


# What each numeric candidate is, in plain Python; a quotient without a divisor is null.
CANDIDATES = {
    "ratios": {"DebtToIncome": lambda r: r["AMT_CREDIT"] / r["AMT_INCOME_TOTAL"],
               "AnnuityToIncome": lambda r: r["AMT_ANNUITY"] / r["AMT_INCOME_TOTAL"],
               "LoanToValue": lambda r: r["AMT_CREDIT"] / r["AMT_GOODS_PRICE"],
               "IncomePerFamilyMember": lambda r: r["AMT_INCOME_TOTAL"] / r["CNT_FAM_MEMBERS"]},
    "demographics": {"Age": lambda r: -r["DAYS_BIRTH"]},
    "installments": {c: lambda r, c=c: r[c] for c in
                     ("avg_days_late", "avg_shortfall", "missed_payment_rate", "payment_trend")},
    "bureau": {"OverdueRatio": lambda r: r["overdue_cnt"] / r["total_credits"],
               "CreditAgeYears": lambda r: r["avg_credit_age"],
               "ClosedRatio": lambda r: r["closed_credits"] / r["total_credits"]},
    "prior_applications": {"ApprovalRate": lambda r: r["prior_approved"] / r["prior_total"]},
}


def test_screens_equal_information_value_of_quartiles(spark, sf001):
    stored = SC.screening_rows(read_tables(spark, sf001))
    compared = 0
    rows = stored.collect()
    bad = sum(r["TARGET"] for r in rows)
    for section, candidates in CANDIDATES.items():
        found = {r["candidate"]: r for r in SC.run_screen(stored, section).collect()}
        for name, value in candidates.items():
            pairs = []
            for r in rows:
                try:
                    pairs.append((float(value(r)), r["TARGET"]))
                except (TypeError, ZeroDivisionError):
                    continue
            edges = np.unique(np.quantile([x for x, _ in pairs], [0, 0.25, 0.5, 0.75, 1]))
            states = np.searchsorted(edges[1:-1], [x for x, _ in pairs], side="left")
            assert found[name]["n_states"] == len(set(states)), name
            counts = [(sum(t for s, (_, t) in zip(states, pairs) if s == k),
                       sum(1 - t for s, (_, t) in zip(states, pairs) if s == k)) for k in set(states)]
            if all(d and g for d, g in counts):
                iv = sum((g / (len(rows) - bad) - d / bad)
                         * math.log((g / (len(rows) - bad)) / (d / bad)) for d, g in counts)
                assert found[name]["iv"] == pytest.approx(iv, abs=2e-3), name
                compared += 1
    assert compared >= 8


def test_edges_reach_the_threshold_and_lonely_features_stay(spark):
    pairs = spark.createDataFrame([("a", "b", 0.002), ("a", "c", 0.3), ("b", "c", 0.0019)],
                                  "feature_a string, feature_b string, nmi double")
    found = {tuple(r) for r in DP.dependency_edges(pairs, ["a", "b", "c", "d"]).collect()}
    assert found == {("a", "b", 0.002, 2), ("a", "c", 0.3, 2), ("d", None, None, 0)}


def test_equal_smoothing_constants_choose_the_first(spark):
    rows = [(i % 5, i // 5 % 2, i // 5 % 2) for i in range(40)]  # the feature is the outcome
    found = NB.select_smoothing(spark.createDataFrame(rows, "fold int, f int, label int"), ["f"],
                                [0.5, 0.1, 1.0]).collect()
    assert {r["alpha"]: r["chosen"] for r in found} == {0.5: True, 0.1: False, 1.0: False}
    assert {r["mean_balanced_accuracy"] for r in found} == {1.0}


def test_spread_ranks_features_by_their_codes(spark):
    logs = [(f, code, label, math.log(p)) for f, ps in {
        "weak": ((0.5, 0.5), (0.4, 0.6)), "strong": ((0.8, 0.2), (0.2, 0.8)),
        "also strong": ((0.2, 0.8), (0.8, 0.2))}.items()
        for label, p_of in enumerate(ps) for code, p in enumerate(p_of)]
    found = NB.feature_spread(spark.createDataFrame(
        logs, "feature string, code int, label int, log_prob double"), top_n=2).collect()
    assert [(r["rank"], r["feature"], r["top_code"], r["bottom_code"]) for r in found] == [
        (1, "also strong", 0, 1), (2, "strong", 1, 0)]
    assert found[0]["spread"] == pytest.approx(2 * math.log(4))


@pytest.fixture(scope="module")
def model_rows(spark):
    """Made-up model rows: the first feature follows the outcome, the others are noise."""
    rnd = random.Random(8)
    rows = []
    for i in range(500):
        bad = rnd.random() < 0.3
        first, *others = R.NAIVE_BAYES_FEATURES
        states = R.CODE_ORDER[first]
        rows.append((i, R.OUTCOME_STATES[bad], states[int(bad == (rnd.random() < 0.85))],
                     *[rnd.choice(R.CODE_ORDER[f][:2]) for f in others]))
    return spark.createDataFrame(rows, ["SK_ID_CURR", R.OUTCOME, *R.NAIVE_BAYES_FEATURES])


def test_codes_follow_the_declared_order(model_rows):
    first = R.NAIVE_BAYES_FEATURES[0]
    odd_states = F.when(F.col("SK_ID_CURR") == 0, "no such state").otherwise(F.col(first))
    found = {r["SK_ID_CURR"]: r for r in encode(model_rows.withColumn(first, odd_states)).collect()}
    assert found[0][first] == 0
    for row in model_rows.where("SK_ID_CURR > 0").collect():
        code = found[row["SK_ID_CURR"]]
        assert code["label"] == R.OUTCOME_STATES.index(row[R.OUTCOME])
        assert all(R.CODE_ORDER[f][code[f]] == row[f] for f in R.NAIVE_BAYES_FEATURES)


def test_a_naive_bayes_run_reports_on_held_out_rows(model_rows):
    got = {r["metric"]: r["value"] for r in naive_bayes_run(model_rows).collect()}
    assert got["alpha"] in R.ALPHAS and got["threshold"] in R.NAIVE_BAYES_THRESHOLDS
    assert sum(got[c] for c in ("tp", "fn", "fp", "tn")) == pytest.approx(100, abs=1)
    assert got["1_precision"] == pytest.approx(got["tp"] / (got["tp"] + got["fp"]))
    assert got["roc_auc"] > 0.7


def test_feature_table_keeps_every_applicant_once(spark, sf0001):
    tables = read_tables(spark, sf0001)
    found = {r["SK_ID_CURR"]: r for r in catalog.loan_feature_table(spark, sf0001).collect()}
    assert len(found) == tables["applicant"].count()
    paid = {r["SK_ID_CURR"] for r in
            tables["installment_payment"].select("SK_ID_CURR").distinct().collect()}
    assert {k for k, r in found.items() if r["on_time_rate"] is not None} <= paid
    assert all(r[f] is not None for r in found.values() for f in R.MODEL_FEATURES)
