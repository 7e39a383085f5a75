"""Probability calibration with MLlib.

Equal scores are pooled first (one weighted row per distinct score and label), so the
fits see a table sized by distinct scores, not by rows.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_isotonic(scored: DataFrame, score: str = "score", label: str = "label",
                 weight: str | None = None) -> tuple[IsotonicRegressionModel, DataFrame]:
    """Non-decreasing least-squares fit of label on score; returns the model and the curve
    ``(score, n, fitted)`` with one row per distinct score."""
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    pooled = (scored.groupBy(F.col(score).alias("score"))
              .agg(F.sum(w).alias("n"), (F.sum(w * F.col(label)) / F.sum(w)).alias("y")))
    model = IsotonicRegression(featuresCol="score", labelCol="y", weightCol="n",
                               predictionCol="fitted", isotonic=True).fit(pooled)
    curve = model.transform(pooled).select("score", F.col("n").cast("long").alias("n"), "fitted")
    return model, curve


def apply_isotonic(model: IsotonicRegressionModel, df: DataFrame, score: str = "score",
                   out: str = "calibrated") -> DataFrame:
    """Map scores through the curve: linear between knots, constant outside their range."""
    tmp = "_iso_in"
    m = model.copy()
    m.setFeaturesCol(tmp).setPredictionCol(out)
    return m.transform(df.withColumn(tmp, F.col(score).cast("double"))).drop(tmp)


def fit_platt(scored: DataFrame, score: str = "score", label: str = "label",
              weight: str | None = None, max_iter: int = 1000, tol: float = 1e-12) -> tuple[float, float]:
    """Logistic regression of label on the raw score with an L2 penalty of 1/2 coef^2 on
    the summed log-loss; the intercept is not penalised. Returns (coef, intercept)."""
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    pooled = (scored.groupBy(F.col(score).alias("x"), F.col(label).cast("double").alias("y"))
              .agg(F.sum(w).alias("w")))
    n = pooled.agg(F.sum("w")).first()[0] or 0.0
    feats = VectorAssembler(inputCols=["x"], outputCol="features").transform(pooled)
    lr = LogisticRegression(featuresCol="features", labelCol="y", weightCol="w",
                            regParam=(1.0 / n) if n else 0.0, elasticNetParam=0.0,
                            standardization=False, fitIntercept=True, maxIter=max_iter, tol=tol)
    model = lr.fit(feats)
    return float(model.coefficients[0]), float(model.intercept)


def apply_platt(df: DataFrame, coef: float, intercept: float, score: str = "score",
                out: str = "calibrated") -> DataFrame:
    z = F.lit(coef) * F.col(score) + F.lit(intercept)
    return df.withColumn(out, F.lit(1.0) / (F.lit(1.0) + F.exp(-z)))
