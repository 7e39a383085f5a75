"""Binning, exact quantiles, running totals and hashing on small rows built here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from credspark.functions.bins import cut_edges, cut_fixed, iv_rating, risk_label, spread_verdict
from credspark.functions.hashing import hash_int
from credspark.functions.quantiles import quantile_edges, quantiles_long, running_totals
from credspark.functions.scalars import clip, guarded_ratio, safe_ratio, state_key


def test_fixed_bins_are_right_closed_and_out_of_range_is_null(spark):
    df = spark.createDataFrame([(0.0,), (0.5,), (0.51,), (1.01,), (1.02,), (None,)], "x double")
    got = [r[0] for r in df.select(cut_fixed("x", [0, 0.5, 0.8, 1.01], ["Low", "Medium", "High"])).collect()]
    assert got == [None, "Low", "Medium", "High", None, None]


def test_quantile_edges_interpolate_and_bands_drop_repeated_edges(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 2, 2, 3, 4, 5, 100]], "x double")
    edges = quantile_edges(df, ["x"], 4)["x"]
    assert edges == pytest.approx([1, 2, 2.5, 4.25, 100])
    bands = [r[0] for r in df.select(cut_edges(F.col("x"), edges)).collect()]
    assert bands == [0, 0, 0, 0, 2, 2, 3, 3]


def test_constant_column_has_one_edge_and_no_bands(spark):
    df = spark.createDataFrame([(7.0,)] * 5 + [(None,)], "x double")
    edges = quantile_edges(df, ["x"], 4)["x"]
    assert edges == [7.0]
    assert {r[0] for r in df.select(cut_edges(F.col("x"), edges, ["a", "b"])).collect()} == {None}


def test_mostly_zero_column_keeps_one_band(spark):
    df = spark.createDataFrame([(0.0,)] * 8 + [(1.0,), (2.0,)], "x double")
    edges = quantile_edges(df, ["x"], 4)["x"]
    assert len(edges) == 2


def test_quantiles_match_numpy_per_group_with_a_hot_group(spark):
    rng = np.random.default_rng(3)
    rows = [("hot", float(v)) for v in rng.integers(0, 50, 3000)]
    rows += [("cold", float(v)) for v in rng.normal(size=101)] + [("cold", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    got = {(r["g"], r["p_index"]): r["value"] for r in quantiles_long(df, ["x"], probs, by=["g"]).collect()}
    for g in ("hot", "cold"):
        vals = np.array([x for gg, x in rows if gg == g and x is not None])
        for i, p in enumerate(probs):
            assert got[(g, i)] == pytest.approx(np.quantile(vals, p), rel=1e-12, abs=1e-12)


def test_running_totals_match_cumulative_sums_across_partitions(spark):
    rows = [(g, float(v), 1 + (v % 3)) for g in ("a", "b") for v in range(200)]
    df = spark.createDataFrame(rows, "g string, x double, w long").repartition(5)
    got = {(r["g"], r["x"]): r["cum_w"] for r in running_totals(df, ["g"], ["x"], ["w"], num_partitions=7).collect()}
    for g in ("a", "b"):
        total = 0
        for v in range(200):
            total += 1 + (v % 3)
            assert got[(g, float(v))] == total
    desc = {r["x"]: r["cum_w"] for r in running_totals(df.where("g = 'a'"), [], ["x"], ["w"], descending=True).collect()}
    assert desc[199.0] == 1 + 199 % 3 and desc[0.0] == sum(1 + (v % 3) for v in range(200))


def test_null_safe_scalars(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, None), (None, 2.0), (3.0, 2.0), (4.0, -1.0)], "a double, b double")
    rows = df.select(safe_ratio("a", "b").alias("s"), guarded_ratio("a", "b").alias("g"),
                     clip(F.col("a") - 2, 0.0, 1.0).alias("c"), state_key("a", "b").alias("k")).collect()
    assert [r["s"] for r in rows] == [None, None, None, 1.5, -4.0]
    assert [r["g"] for r in rows] == [0.0, 0.0, None, 1.5, 0.0]
    assert [r["c"] for r in rows] == [0.0, 0.0, None, 1.0, 1.0]
    assert rows[3]["k"] == "3.0 | 2.0" and rows[2]["k"] is None


def test_ladders(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 0.02, 0.0999, 0.3, 0.5, None]], "v double")
    assert [r[0] for r in df.select(iv_rating("v")).collect()] == [
        "Useless", "Weak", "Weak", "Strong", "Suspicious", None]
    assert [r[0] for r in df.select(spread_verdict("v")).collect()] == [
        "Drop", "Skip", "Moderate", "Strong", "Strong", "Drop"]
    deltas = spark.createDataFrame([(v,) for v in [0.05, 0.03, 0.01, -0.01, -0.03, -0.05, -0.06]], "d double")
    assert [r[0] for r in deltas.select(risk_label("d")).collect()] == [
        "VeryHigh", "High", "MedHigh", "Medium", "MedLow", "Low", "VeryLow"]


def test_hash_is_stable_and_independent_of_partitioning(spark):
    df = spark.createDataFrame([(7,)], "k long")
    assert df.select(hash_int(42, "k")).first()[0] == 1409445407
    a = {r[0]: r[1] for r in spark.range(500).select("id", hash_int(1, "id")).collect()}
    b = {r[0]: r[1] for r in spark.range(500).repartition(13).select("id", hash_int(1, "id")).collect()}
    assert a == b
