"""Evaluation figures worked out by hand on eight scores."""

import pytest

from credspark.operators import evaluation as EV


@pytest.fixture(scope="module")
def scored(spark):
    rows = [(1, 0.9), (1, 0.6), (1, 0.25), (0, 0.6), (0, 0.25), (0, 0.1), (0, 0.1), (0, 0.0)]
    return spark.createDataFrame(rows, "label int, score double")


def test_decisions_at_a_threshold_and_their_counts(scored):
    decided = EV.classify(scored, 0.6)
    assert sum(r["predicted"] for r in decided.collect()) == 3  # the threshold itself declines
    assert tuple(EV.confusion_matrix(decided).first()) == (2, 1, 1, 4)


def test_best_threshold_takes_the_lowest_of_equals(spark):
    sweep = spark.createDataFrame([(0.2, 0.5), (0.3, 0.7), (0.4, 0.7)], "threshold double, f1 double")
    assert EV.best_threshold(sweep).first()["threshold"] == 0.3


def test_brier_score(scored):
    errors = [0.1, 0.4, 0.75, 0.6, 0.25, 0.1, 0.1, 0]
    row = EV.brier_score(scored).first()
    assert (row["n"], row["brier"]) == (8, pytest.approx(sum(e * e for e in errors) / 8))


def test_calibration_error_over_left_closed_bins(scored):
    # Bins: 0.0 | 0.1, 0.1 | 0.25, 0.25 | 0.6, 0.6 | 0.9
    gaps = [1 * 0, 2 * 0.1, 2 * 0.25, 2 * 0.1, 1 * 0.1]
    assert EV.calibration_error(scored).first()["ece"] == pytest.approx(sum(gaps) / 8)


def test_reliability_over_right_closed_bins(scored):
    rows = {r["bin"]: tuple(r)[1:] for r in EV.reliability_table(scored).collect()}
    assert sum(n for n, _, _ in rows.values()) == 8
    assert rows[0] == (3, pytest.approx(0.2 / 3), 0)  # 0.1 closes the first bin
    assert rows[2] == (2, 0.25, 0.5)
    assert rows[8] == (1, 0.9, 1)


def test_score_summary(scored):
    row = EV.score_summary(scored).first()
    assert tuple(row) == (0.0, 0.9, pytest.approx(0.35), pytest.approx(0.25), 5, 3, 3)
