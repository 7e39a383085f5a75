"""Categorical naive Bayes over integer-coded features.

Fitting is one weighted count of ``(feature, code, label)`` on Spark; the fitted model
holds features x codes x 2 numbers. Scoring turns it into array literals indexed by code,
so each row is scored in one projection, with no shuffle and no join. Cross-validation
counts every fold in one pass and derives each training set as total minus fold; all
alphas and folds are then scored in one more pass.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from credspark.session import cut_lineage

PRIOR = "prior"


def _codes(df: DataFrame, features: Sequence[str], label: str, weight: str | None,
           extra: Sequence[str] = ()) -> DataFrame:
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    entries = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("int").alias("code"))
                        for f in features])
    return (df.select(*extra, F.col(label).cast("int").alias("label"), w.alias("_w"),
                      F.explode(entries).alias("e"))
            .select(*extra, "label", "_w", "e.feature", "e.code"))


@dataclass
class NaiveBayesModel:
    """Fitted parameters: per feature and class the count of every code, and class totals."""

    features: list
    alpha: float
    class_n: dict  # label -> total weight
    counts: dict  # (feature, label) -> list of counts indexed by code, length K

    def k(self, f: str) -> int:
        return len(self.counts[(f, 0)])

    def log_probs(self, f: str, c: int) -> list[float]:
        d = self.class_n.get(c, 0.0) + self.alpha * self.k(f)
        return [math.log((n + self.alpha) / d) for n in self.counts[(f, c)]]

    def unseen(self, f: str, c: int) -> float:
        """Smoothed zero-count log-probability, used for codes above the training range."""
        return math.log(self.alpha / (self.class_n.get(c, 0.0) + self.alpha * self.k(f)))

    def log_prior(self, c: int) -> float:
        total = sum(self.class_n.values())
        n = self.class_n.get(c, 0.0)
        return math.log(n / total) if n > 0 else -math.inf

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [(f, i, c, lp) for f in self.features for c in (0, 1)
                for i, lp in enumerate(self.log_probs(f, c))]
        rows += [(PRIOR, 0, c, self.log_prior(c)) for c in (0, 1)]
        return spark.createDataFrame(rows, "feature string, code int, label int, log_prob double")

    def log_likelihood(self, c: int) -> Column:
        total = F.lit(self.log_prior(c))
        for f in self.features:
            arr = F.lit([float(v) for v in self.log_probs(f, c)])
            total = total + F.coalesce(F.try_element_at(arr, F.col(f).cast("int") + 1),
                                       F.lit(self.unseen(f, c)))
        return total

    def probability(self) -> Column:
        """P(class 1 | codes) = exp(L1) / (exp(L0) + exp(L1))."""
        return F.lit(1.0) / (F.lit(1.0) + F.exp(self.log_likelihood(0) - self.log_likelihood(1)))

    def score(self, df: DataFrame, keep: Sequence[str] = ("SK_ID_CURR", "label")) -> DataFrame:
        return df.select(*keep, self.probability().alias("score"))

    def reasons(self, df: DataFrame, threshold: float, n: int = 4, key: str = "SK_ID_CURR") -> DataFrame:
        """The features that speak most for class 1, for rows that score at least ``threshold``.

        A feature's weight is the log-probability of its code in class 1 minus that in class 0.
        Returns up to ``n`` rows with positive weights for each key: ``reason`` (1 for the
        largest, ties by feature name), ``feature, code, weight, score``.
        """
        weights, last = [], {}
        for f in self.features:
            known = [a - b for a, b in zip(self.log_probs(f, 1), self.log_probs(f, 0))]
            # The code after the last one trained stands for all beyond.
            known.append(self.unseen(f, 1) - self.unseen(f, 0))
            weights += [(f, at, w) for at, w in enumerate(known)]
            last[f] = len(known) - 1
        table = df.sparkSession.createDataFrame(weights, "feature string, at int, weight double")
        entries = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("int").alias("code"),
                                     F.least(F.col(f).cast("int"), F.lit(last[f])).alias("at"))
                            for f in self.features])
        # Checkpointed, so that the filter is planned over a column instead of the whole model.
        scored = cut_lineage(df.select(key, *self.features, self.probability().alias("score")))
        declined = scored.where(F.col("score") >= threshold).withColumn("codes", entries)
        order = Window.partitionBy(key).orderBy(F.desc("weight"), "feature")
        return (declined.select(key, "score", F.inline("codes"))
                .join(F.broadcast(table), ["feature", "at"]).where("weight > 0")
                .withColumn("reason", F.row_number().over(order)).where(F.col("reason") <= n)
                .select(key, "reason", "feature", "code", "weight", "score"))


def code_counts(df: DataFrame, features: Sequence[str], label: str = "label",
                weight: str | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Weighted counts of ``(by..., feature, code, label)``."""
    return (_codes(df, features, label, weight, by)
            .groupBy(*by, "feature", "code", "label").agg(F.sum("_w").alias("n")))


def _model_from_counts(rows, features, alpha) -> NaiveBayesModel:
    k = {f: 0 for f in features}
    class_n = {0: 0.0, 1: 0.0}
    cells = {}
    for feature, code, lab, n in rows:
        if feature == features[0]:
            class_n[lab] = class_n.get(lab, 0.0) + n
        if n <= 0 or code is None:
            continue
        k[feature] = max(k[feature], code + 1)
        cells[(feature, code, lab)] = n
    counts = {(f, c): [cells.get((f, i, c), 0.0) for i in range(k[f])] for f in features for c in (0, 1)}
    return NaiveBayesModel(list(features), alpha, class_n, counts)


def fit(df: DataFrame, features: Sequence[str], label: str = "label", alpha: float = 0.01,
        weight: str | None = None) -> NaiveBayesModel:
    """Fit on Spark counts. K per feature = highest code seen + 1; prior = class share;
    P(code | class) = (n(code, class) + alpha) / (n(class) + alpha K)."""
    rows = [(r["feature"], r["code"], r["label"], r["n"])
            for r in code_counts(df, features, label, weight).collect()]
    return _model_from_counts(rows, features, alpha)


def select_smoothing(df: DataFrame, features: Sequence[str], alphas: Sequence[float],
                     fold: str = "fold", label: str = "label", weight: str | None = None,
                     n_folds: int = 5) -> DataFrame:
    """Mean and population deviation over folds of balanced accuracy for each alpha.

    For every fold, a model is fitted on the other folds (total counts minus the fold's)
    and class 1 is predicted where its posterior exceeds class 0's. ``chosen`` marks the
    first alpha with the highest mean.
    """
    spark = df.sparkSession
    rows = [(r[fold], r["feature"], r["code"], r["label"], r["n"])
            for r in code_counts(df, features, label, weight, [fold]).collect()]
    totals: dict = {}
    for fo, f, code, lab, n in rows:
        totals[(f, code, lab)] = totals.get((f, code, lab), 0.0) + n
    models = {}
    for fo in range(n_folds):
        own = {(f, code, lab): n for g, f, code, lab, n in rows if g == fo}
        train = [(f, code, lab, totals[(f, code, lab)] - own.get((f, code, lab), 0.0))
                 for (f, code, lab) in totals]
        for a in alphas:
            models[(fo, a)] = _model_from_counts(train, features, a)
    # One pass: rows are exploded over the alphas; each (fold, alpha) model lives in one
    # flat array indexed by (fold, alpha, class, feature, code), with the smoothed
    # zero-count value for codes a fold never saw.
    n_a, n_f = len(alphas), len(features)
    k_max = max([max(m.k(f) for f in features) for m in models.values()] + [1])
    code_k = max(k_max, 1 + max((code for _, _, code, _, _ in rows if code is not None), default=0))
    flat, priors = [], []
    for fo in range(n_folds):
        for a in alphas:
            m = models[(fo, a)]
            for c in (0, 1):
                priors.append(m.log_prior(c))
                for f in features:
                    lp = m.log_probs(f, c)
                    flat.extend(lp + [m.unseen(f, c)] * (code_k - len(lp)))
    # The parameters travel as one broadcast row (fold x alpha x class x feature x code
    # doubles, bounded by the model, not the data). Array literals of that size would
    # put one expression node per value into the plan, for every feature of both classes.
    params = F.broadcast(spark.createDataFrame(
        [([float(v) for v in flat], [float(v) for v in priors])],
        "_tab array<double>, _pri array<double>"))
    ai = F.col("_ai")

    def lik(c):
        block = (F.col(fold) * n_a + ai) * 2 + c
        total = F.element_at(F.col("_pri"), block + 1)
        for fi, f in enumerate(features):
            idx = (block * n_f + fi) * code_k + F.least(F.col(f).cast("int"), F.lit(code_k - 1))
            total = total + F.element_at(F.col("_tab"), idx + 1)
        return total

    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    exploded = (df.select(fold, *features, F.col(label).cast("int").alias("y"), w.alias("_w"),
                          F.explode(F.sequence(F.lit(0), F.lit(n_a - 1))).alias("_ai"))
                .crossJoin(params))
    long = exploded.select(F.col(fold).alias("fold"), "y", "_w", F.col("_ai").alias("ai"),
                           (lik(1) > lik(0)).cast("int").alias("pred"))
    conf = (long.groupBy("ai", "fold").agg(
        F.sum(F.when((F.col("y") == 1) & (F.col("pred") == 1), F.col("_w")).otherwise(0.0)).alias("tp"),
        F.sum(F.when(F.col("y") == 1, F.col("_w")).otherwise(0.0)).alias("p1"),
        F.sum(F.when((F.col("y") == 0) & (F.col("pred") == 0), F.col("_w")).otherwise(0.0)).alias("tn"),
        F.sum(F.when(F.col("y") == 0, F.col("_w")).otherwise(0.0)).alias("p0")))
    recall1 = F.coalesce(F.try_divide(F.col("tp"), F.col("p1")), F.lit(0.0))
    recall0 = F.coalesce(F.try_divide(F.col("tn"), F.col("p0")), F.lit(0.0))
    bal = conf.select("ai", ((recall0 + recall1) / 2).alias("ba"))
    per_alpha = bal.groupBy("ai").agg(F.avg("ba").alias("mean_balanced_accuracy"),
                                      F.stddev_pop("ba").alias("std_balanced_accuracy"))
    alpha_of = spark.createDataFrame([(i, float(a)) for i, a in enumerate(alphas)], "ai int, alpha double")
    out = alpha_of.join(per_alpha, "ai", "left")
    # Folds are added in any order, so equal means may differ in their last digits.
    best = out.agg(F.min_by("ai", F.struct((-F.round("mean_balanced_accuracy", 12)).alias("m"),
                                           F.col("ai").alias("i"))).alias("best"))
    return (out.crossJoin(best)
            .select("alpha", "mean_balanced_accuracy", "std_balanced_accuracy",
                    (F.col("ai") == F.col("best")).alias("chosen")))


def feature_spread(model_table: DataFrame, top_n: int = 10) -> DataFrame:
    """Per feature: spread of log P(code | 1) - log P(code | 0) over codes, the codes with
    the largest and smallest difference, ranked by spread (ties by name)."""
    m = model_table.where(F.col("feature") != PRIOR)
    d = (m.groupBy("feature", "code")
         .agg((F.sum(F.when(F.col("label") == 1, F.col("log_prob")))
               - F.sum(F.when(F.col("label") == 0, F.col("log_prob")))).alias("d")))
    per = d.groupBy("feature").agg(
        (F.max("d") - F.min("d")).alias("spread"),
        F.min_by("code", F.struct((-F.col("d")).alias("nd"), F.col("code").alias("c"))).alias("top_code"),
        F.min_by("code", F.struct(F.col("d").alias("d"), F.col("code").alias("c"))).alias("bottom_code"))
    ranked = per.orderBy(F.desc("spread"), "feature").limit(top_n)
    return ranked.select(F.row_number().over(Window.orderBy(F.desc("spread"), "feature")).cast("int")
                         .alias("rank"), "feature", "spread", "top_code", "bottom_code")
