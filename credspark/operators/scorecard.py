"""A credit scorecard: logistic regression over the weights of evidence of features' states.

The fit takes Newton steps. Spark sums each step's gradient and curvature over all rows; only
these sums, whose size is that of the model, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credspark.session import store


def _newton_sums(rows: DataFrame, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log-loss, its gradient and its curvature at ``weights`` over ``x array<double>, label``."""
    size = len(weights)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 + size + size * size)
        for batch in batches:
            if batch.num_rows:
                x = batch.column(0).flatten().to_numpy().reshape(batch.num_rows, size)
                y = batch.column(1).to_numpy()
                z = x @ weights
                p = 1 / (1 + np.exp(-z))
                loss = np.logaddexp(0, z) - y * z
                total += np.concatenate([[loss.sum()], x.T @ (p - y),
                                         (x.T * (p * (1 - p)) @ x).ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()),
                                          pa.array(total)], ["at", "value"])

    parts = rows.mapInArrow(sums, "at int, value double").groupBy("at").agg(F.sum("value"))
    total = np.array([value for _, value in sorted(parts.collect())])
    return total[0], total[1:1 + size], total[1 + size:].reshape(size, size)


def fit_logistic(rows: DataFrame, size: int, penalty: float = 1.0, tolerance: float = 1e-9,
                 max_steps: int = 50) -> np.ndarray:
    """Coefficients that minimise log-loss plus half of ``penalty`` times their squares.

    ``rows`` has ``x``, an array of ``size`` values of which the last is 1 and whose coefficient,
    the intercept, isn't penalised, and a ``label`` of 0 or 1.
    """
    ridge = np.full(size, penalty)
    ridge[-1] = 0
    weights, step = np.zeros(size), None
    loss, slope, curve = _newton_sums(rows, weights)
    for _ in range(max_steps):
        step = np.linalg.solve(curve + np.diag(ridge), -(slope + ridge * weights))
        if np.abs(step).max() < tolerance:
            return weights + step
        cost = loss + ridge @ weights ** 2 / 2
        while True:  # a full step can overshoot while far from the optimum
            loss, slope, curve = _newton_sums(rows, weights + step)
            if loss + ridge @ (weights + step) ** 2 / 2 <= cost + 1e-9 * abs(cost):
                break
            step = step / 2
        weights = weights + step
    raise ArithmeticError(f"no convergence in {max_steps} steps; the last moved by {step}")


def fit_scorecard(model_rows: DataFrame, features: Sequence[str], woe: DataFrame) -> DataFrame:
    """What each state of each feature adds to an applicant's log-odds of default.

    ``model_rows`` has ``features`` and a 0/1 ``label``; ``woe`` has ``feature, state, woe``. A
    null state, or one without a weight, counts as weight 0. Returns ``feature, state,
    coefficient, points`` and a row ``intercept``; without both outcomes there are no rows.
    """
    spark = model_rows.sparkSession
    schema = "feature string, state string, coefficient double, points double"
    table = woe.select("feature", "state", "woe").collect()  # one row for each state of a feature
    if model_rows.select("label").distinct().count() < 2:
        return spark.createDataFrame([], schema)
    weight = F.broadcast(spark.createDataFrame(
        [({f"{r['feature']}={r['state']}": r["woe"] for r in table},)], "_woe map<string,double>"))
    values = [F.coalesce(F.col("_woe")[F.concat(F.lit(f"{f}="), F.col(f))], F.lit(0.0))
              for f in features]
    rows = store(model_rows.crossJoin(weight).select(  # one row
        F.array(*values, F.lit(1.0)).alias("x"), F.col("label").cast("double").alias("label")),
        "scorecard_rows")
    fitted = fit_logistic(rows, len(features) + 1)
    coefficient = dict(zip(features, map(float, fitted)))
    intercept = float(fitted[-1])
    return spark.createDataFrame(
        [(r["feature"], r["state"], coefficient[r["feature"]],
          coefficient[r["feature"]] * r["woe"]) for r in table]
        + [("intercept", "", intercept, intercept)], schema)
