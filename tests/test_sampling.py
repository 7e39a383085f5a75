"""Splits, folds and resampling weights: sizes, balance, repeatability."""

import math

from pyspark.sql import functions as F

from credspark.operators import sampling as SP


def _labelled(spark, n0=913, n1=87):
    rows = [(i, 0) for i in range(n0)] + [(10_000 + i, 1) for i in range(n1)]
    return spark.createDataFrame(rows, "SK_ID_CURR long, TARGET int")


def test_largest_remainder_matches_published_split():
    assert SP.largest_remainder({0: 282686, 1: 24825}, math.ceil(0.2 * 307511)) == {0: 56538, 1: 4965}


def test_split_sizes_and_repeatability(spark):
    df = _labelled(spark)
    out = SP.stratified_split(df, "SK_ID_CURR", "TARGET")
    counts = {(r["TARGET"], r["split"]): r["n"] for r in out.groupBy("TARGET", "split").agg(F.count("*").alias("n")).collect()}
    test = SP.largest_remainder({0: 913, 1: 87}, 200)
    assert counts[(0, "test")] == test[0] and counts[(1, "test")] == test[1]
    cal = SP.largest_remainder({0: 913 - test[0], 1: 87 - test[1]}, math.ceil(0.15 * 800))
    assert counts[(0, "calibration")] == cal[0] and counts[(1, "calibration")] == cal[1]
    again = SP.stratified_split(df.repartition(7), "SK_ID_CURR", "TARGET")
    assert sorted(out.collect()) == sorted(again.collect())


def test_folds_balanced_within_class(spark):
    out = SP.stratified_folds(_labelled(spark), "SK_ID_CURR", "TARGET")
    for t in (0, 1):
        sizes = [r["n"] for r in out.where(F.col("TARGET") == t).groupBy("fold").agg(F.count("*").alias("n")).collect()]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def test_oversample_and_bootstrap_weights(spark):
    df = _labelled(spark)
    over = SP.oversample_weights(df, "SK_ID_CURR", "TARGET", 1.0)
    tot = {r["TARGET"]: r["w"] for r in over.groupBy("TARGET").agg(F.sum("weight").alias("w")).collect()}
    assert tot == {0: 913, 1: 913} and over.count() == 1000
    assert over.where((F.col("TARGET") == 1) & (F.col("weight") < 1)).count() == 0
    boot = SP.bootstrap_weights(df, "SK_ID_CURR", "TARGET")
    tot = {r["TARGET"]: r["w"] for r in boot.groupBy("TARGET").agg(F.sum("weight").alias("w")).collect()}
    assert tot == {0: 913, 1: 913} and boot.count() == 1000
