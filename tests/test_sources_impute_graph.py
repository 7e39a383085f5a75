"""Declared-schema reading, imputation edge cases and graph features on rows built here."""

import math

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from credspark.operators import graph as G
from credspark.operators.impute import (SEARCH_COLUMNS, boxes_in_reach, donor_boxes, knn_impute,
                                         median_impute_employment, mode_value)
from credspark.operators.profiling import population_drift
from credspark.operators.regions import fit_regions, squared_distances
from credspark.operators.rollups import roll_rates
from credspark.session import publish, published
from credspark.sources.loan_tables import SCHEMAS, SchemaError, conform

APP = SCHEMAS["applicant"]


def _app(spark, rows):
    """Applicant rows from dictionaries; missing columns are null."""
    names = [f.name for f in APP.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], APP)


def test_conform_turns_nan_into_null_and_names_missing_columns(spark):
    df = spark.createDataFrame([(1, float("nan"))], "SK_ID_CURR long, AMT_BALANCE double")
    with pytest.raises(SchemaError, match="card_balance.*SK_ID_PREV"):
        conform(df, "card_balance")
    full = spark.createDataFrame([(1, 2, 3, float("nan"), 5.0, "Active", 0)], SCHEMAS["card_balance"])
    assert conform(full, "card_balance").first()["AMT_BALANCE"] is None
    bad = spark.createDataFrame([(1, "y")], "parent long, child string")
    with pytest.raises(SchemaError, match="network_edge.*parent"):
        conform(bad, "network_edge")


def test_knn_uses_shared_coordinates_ties_by_key_and_falls_back_to_mean(spark):
    rows = []
    # donors: labelled, EXT_SOURCE_1 present
    for i, (e1, birth) in enumerate([(0.2, -10000), (0.4, -10010), (0.6, -10020), (0.9, -20000)]):
        rows.append({"SK_ID_CURR": 10 + i, "TARGET": 0, "EXT_SOURCE_1": e1, "EXT_SOURCE_2": 0.5,
                     "DAYS_BIRTH": birth, "AMT_INCOME_TOTAL": 1000.0, "AMT_CREDIT": 5000.0})
    # receiver near the first three donors; unlabelled receivers are filled too
    rows.append({"SK_ID_CURR": 1, "TARGET": None, "EXT_SOURCE_2": 0.5, "DAYS_BIRTH": -10010,
                 "AMT_INCOME_TOTAL": 1000.0, "AMT_CREDIT": 5000.0})
    # receiver sharing no coordinate with any donor: labelled mean
    rows.append({"SK_ID_CURR": 2, "TARGET": 1})
    out = {r["SK_ID_CURR"]: r for r in knn_impute(_app(spark, rows), k=3).collect()}
    assert out[1]["EXT_SOURCE_1"] == pytest.approx((0.2 + 0.4 + 0.6) / 3)
    assert out[2]["EXT_SOURCE_1"] == pytest.approx((0.2 + 0.4 + 0.6 + 0.9) / 4)
    assert out[10]["EXT_SOURCE_1"] == 0.2


def test_employment_median_skips_pensioners_and_keeps_sentinel(spark):
    rows = [{"SK_ID_CURR": 1, "TARGET": 0, "DAYS_EMPLOYED": -100.0, "NAME_INCOME_TYPE": "Working"},
            {"SK_ID_CURR": 2, "TARGET": 1, "DAYS_EMPLOYED": -300.0, "NAME_INCOME_TYPE": "Working"},
            {"SK_ID_CURR": 3, "TARGET": 0, "DAYS_EMPLOYED": 365243.0, "NAME_INCOME_TYPE": "Pensioner"},
            {"SK_ID_CURR": 4, "TARGET": None, "DAYS_EMPLOYED": -9999.0, "NAME_INCOME_TYPE": "Working"},
            {"SK_ID_CURR": 5, "TARGET": 0, "NAME_INCOME_TYPE": "Pensioner"},
            {"SK_ID_CURR": 6, "TARGET": None, "NAME_INCOME_TYPE": "Working"}]
    out = {r["SK_ID_CURR"]: r["DAYS_EMPLOYED"] for r in median_impute_employment(_app(spark, rows)).collect()}
    assert out[5] is None and out[6] == -200.0 and out[3] == 365243.0


def test_mode_ties_take_smallest(spark):
    df = spark.createDataFrame([("M",), ("M",), ("F",), ("F",), ("XNA",), (None,)], "g string")
    assert mode_value(df, "g", ["XNA"]) == "F"


def test_peer_rate_equals_self_join_with_a_crowded_hub(spark):
    rows = []
    for i in range(60):
        rows.append({"SK_ID_CURR": i, "TARGET": i % 3 == 0 and 1 or 0,
                     "ORGANIZATION_TYPE": "XNA" if i < 30 else f"org{i % 4}",
                     "REGION_POPULATION_RELATIVE": 0.01 * (i % 7),
                     "OCCUPATION_TYPE": None if i % 5 == 0 else f"job{i % 2}"})
    hubs = G.hub_columns(_app(spark, rows))
    edges = G.attribute_edges(hubs).collect()
    member = {}
    for e in edges:
        member.setdefault((e["hub_type"], e["hub"]), set()).add(e["SK_ID_CURR"])
    target = {r["SK_ID_CURR"]: r["TARGET"] for r in rows}
    got = {r["SK_ID_CURR"]: r for r in G.peer_rate(hubs).collect()}
    for i in target:
        peers = set().union(*[m for m in member.values() if i in m]) - {i}
        assert got[i]["peers"] == len(peers)
        if peers:
            assert got[i]["neighbor_default_rate"] == pytest.approx(sum(target[p] for p in peers) / len(peers))
        else:
            assert got[i]["neighbor_default_rate"] is None
    degree = {r["SK_ID_CURR"]: r["customer_degree"] for r in G.graph_features(hubs).collect()}
    assert degree[0] == 2 and degree[1] == 3


def test_neighbourhood_two_hops(spark):
    rows = [{"SK_ID_CURR": 1, "TARGET": 0, "ORGANIZATION_TYPE": "a"},
            {"SK_ID_CURR": 2, "TARGET": 1, "ORGANIZATION_TYPE": "a", "OCCUPATION_TYPE": "j"},
            {"SK_ID_CURR": 3, "TARGET": 0, "OCCUPATION_TYPE": "j"}]
    app = _app(spark, rows)
    hubs = G.hub_columns(app)
    out = {(r["node_type"], r["node"]): r for r in
           G.neighbourhood(G.attribute_edges(hubs), app.select("SK_ID_CURR", "TARGET"), 1).collect()}
    assert out[("applicant", "1")]["distance"] == 0 and out[("organization", "a")]["distance"] == 1
    assert out[("applicant", "2")]["distance"] == 2 and out[("applicant", "2")]["label"] == 1
    assert ("applicant", "3") not in out
    assert G.neighbourhood(G.attribute_edges(hubs), app, None).count() == 0


def test_roll_rates_bridge_no_gap_and_merge_repeated_months(spark):
    rows = [(1, -5, 0), (1, -4, 12), (1, -4, 45), (1, -4, None), (1, -3, 0), (1, -1, 90), (1, None, 7),
            (2, -2, None), (2, -1, 3), (3, -2, 0), (3, -1, 0), (4, -3, -1), (4, -2, 60), (4, -1, 61)]
    balance = spark.createDataFrame(rows, "SK_ID_PREV long, MONTHS_BALANCE int, SK_DPD int")
    found = {(r["from_band"], r["to_band"]): (r["moves"], r["share"]) for r in roll_rates(balance).collect()}
    assert found == {("None", "Medium"): (2, 2 / 3), ("None", "None"): (1, 1 / 3),
                     ("Medium", "None"): (1, 0.5), ("Medium", "High"): (1, 0.5)}


def test_drift_is_symmetric_and_counts_null_as_a_state(spark):
    rows = spark.createDataFrame([(i < 4, "a" if i % 2 else None, "same") for i in range(9)],
                                 "new boolean, f string, g string")
    found = {r["feature"]: r for r in population_drift(rows, ["f", "g"], F.col("new")).collect()}
    swapped = {r["feature"]: r for r in population_drift(rows, ["f", "g"], ~F.col("new")).collect()}
    shift = (0.5 - 0.4) * math.log(0.5 / 0.4), (0.5 - 0.6) * math.log(0.5 / 0.6)
    assert found["f"]["drift"] == pytest.approx(sum(shift)) == pytest.approx(swapped["f"]["drift"])
    assert (found["f"]["states"], found["f"]["top_state"]) == (2, "a")
    assert (found["g"]["states"], found["g"]["drift"]) == (1, 0.0)
    assert population_drift(rows.where("new"), ["f"], F.col("new")).count() == 0


def test_the_newest_published_table_is_found(spark):
    for n in (3, 5):
        publish(spark.range(n), "numbers")
    assert published(spark, "numbers").count() == 5


def test_a_table_without_rows_is_published(spark):
    for n in (0, 4, 0):
        assert publish(spark.range(n), "findings").count() == n
        newest = published(spark, "findings")
        assert newest.columns == ["id"] and newest.count() == n


def _crowd(n=1500):
    """Made-up applicants: a crowd, one in 300 with an absurd income, scores missing at random."""
    rnd = random.Random(5)
    rows = []
    for i in range(n):
        odd_one = i % 300 == 7
        rows.append({"SK_ID_CURR": i, "TARGET": None if i % 9 == 0 else i % 2,
                     "EXT_SOURCE_1": rnd.random() if rnd.random() < 0.5 and not odd_one else None,
                     "EXT_SOURCE_2": rnd.random() if rnd.random() < 0.9 else None,
                     "EXT_SOURCE_3": rnd.random() if rnd.random() < 0.8 and not odd_one else None,
                     "DAYS_BIRTH": -rnd.randrange(7000, 25000),
                     "AMT_INCOME_TOTAL": 1.17e8 + i if odd_one else rnd.lognormvariate(12, 0.5),
                     "AMT_CREDIT": rnd.lognormvariate(13, 0.7)})
    return rows


def _assert_filled_from_nearest(rows, filled):
    """Compare filled scores with the means of the five nearest donors, found among all."""
    table = np.array([[np.nan if r[c] is None else r[c] for c in SEARCH_COLUMNS] for r in rows])
    known = np.array([r["TARGET"] is not None for r in rows])
    z = (table - np.nanmean(table[known], axis=0)) / np.nanstd(table[known], axis=0, ddof=1)
    got = {r["SK_ID_CURR"]: r for r in filled.collect()}
    for column in ("EXT_SOURCE_1", "EXT_SOURCE_3"):
        at = SEARCH_COLUMNS.index(column)
        donors = np.flatnonzero(known & ~np.isnan(table[:, at]))
        for i in np.flatnonzero(np.isnan(table[:, at])):
            gaps = (z[donors] - z[i]) ** 2
            far = len(SEARCH_COLUMNS) / (~np.isnan(gaps)).sum(axis=1) * np.nansum(gaps, axis=1)
            best = donors[np.lexsort((donors, far))[:5]]
            assert got[i][column] == pytest.approx(table[best, at].mean()), (column, i)


def test_knn_equals_brute_force_with_absurd_incomes(spark):
    rows = _crowd()
    _assert_filled_from_nearest(rows, knn_impute(_app(spark, rows)))


def test_knn_equals_brute_force_over_many_regions(spark):
    rows = _crowd()
    _assert_filled_from_nearest(rows, knn_impute(_app(spark, rows), region_rows=30, most_regions=15))


def test_neighbours_lie_in_few_regions_however_many_there_are():
    rnd = np.random.default_rng(4)
    met = []
    for n in (8_000, 64_000):
        donors, receivers = rnd.normal(size=(n, 3)), rnd.normal(size=(50, 3))
        receivers[::7, 1] = np.nan
        regions = fit_regions(donors, 50)
        kth, near = np.zeros(50), {}
        for some, far in squared_distances(receivers, donors):
            kth[some] = np.sort(far, axis=1)[:, 4]
            near |= {i: set(np.argsort(row)[:5]) for i, row in zip(some, far)}
        shared = (~np.isnan(receivers)).sum(axis=1)
        who, region = regions.within(receivers, kth * shared / 3 * (1 + 1e-9))
        home = regions.holding(donors)
        for i in range(50):
            assert {home[j] for j in near[i]} <= set(region[who == i])
        met.append(len(np.flatnonzero(shared[who] == 3)) / (shared == 3).sum())
    assert max(met) < 10 and met[1] < 1.5 * met[0], met


def test_an_outlier_meets_few_donors(spark):
    rnd = random.Random(3)
    donors = spark.createDataFrame(
        [(0, i, [None, rnd.gauss(0, 1), rnd.gauss(0, 0.1)]) for i in range(20000)],
        "ci int, did long, dv array<double>")
    outliers = spark.createDataFrame([(0, 1, [None, 0.2, 70.0]), (0, 2, [None, -40.0, 0.0])],
                                     "ci int, rid long, rv array<double>")
    _, boxes = donor_boxes(donors, [0], 3)
    met = boxes_in_reach(outliers, boxes, 5, 3).groupBy("rid").agg(F.sum("n").alias("n")).collect()
    assert len(met) == 2 and all(5 <= r["n"] <= 400 for r in met), met
