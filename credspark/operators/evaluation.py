"""Evaluation of scores and decisions against 0/1 labels.

Everything is an aggregation over ``(label, score)`` rows. The ROC curve needs a running
count over distinct scores in descending order; that uses the range-partitioned running
total, so no single task sees every distinct score.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from credspark.functions.quantiles import quantiles_long, running_totals


def _div(a, b) -> Column:
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def classify(scored: DataFrame, threshold: float, score: str = "score",
             out: str = "predicted") -> DataFrame:
    """Predict 1 where the score reaches the threshold."""
    return scored.withColumn(out, F.when(F.col(score) >= F.lit(threshold), 1).otherwise(0))


def confusion_matrix(decided: DataFrame, label: str = "label", predicted: str = "predicted",
                     weight: str | None = None) -> DataFrame:
    """One row ``(tp, fn, fp, tn)``."""
    w = F.col(weight) if weight else F.lit(1)
    y, p = F.col(label), F.col(predicted)

    def cnt(cond):
        return F.coalesce(F.sum(F.when(cond, w).otherwise(0)), F.lit(0)).cast("long")

    return decided.agg(cnt((y == 1) & (p == 1)).alias("tp"), cnt((y == 1) & (p == 0)).alias("fn"),
                       cnt((y == 0) & (p == 1)).alias("fp"), cnt((y == 0) & (p == 0)).alias("tn"))


def classification_report(confusion: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support; macro and weighted means; accuracy and
    balanced accuracy. Any division by zero gives 0."""
    tp, fn, fp, tn = (F.col(c) for c in ("tp", "fn", "fp", "tn"))
    p1, r1 = _div(tp, tp + fp), _div(tp, tp + fn)
    p0, r0 = _div(tn, tn + fn), _div(tn, tn + fp)
    f1_1, f1_0 = _div(2 * p1 * r1, p1 + r1), _div(2 * p0 * r0, p0 + r0)
    s1, s0 = tp + fn, tn + fp
    total = s0 + s1
    acc = _div(tp + tn, total)
    bal = (r0 + r1) / 2
    rows = [
        ("0", p0, r0, f1_0, s0),
        ("1", p1, r1, f1_1, s1),
        ("macro", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, total),
        ("weighted", _div(p0 * s0 + p1 * s1, total), _div(r0 * s0 + r1 * s1, total),
         _div(f1_0 * s0 + f1_1 * s1, total), total),
        ("accuracy", acc, acc, acc, total),
        ("balanced", bal, bal, bal, total),
    ]
    entries = F.array(*[F.struct(F.lit(n).alias("row_name"), p.alias("precision"), r.alias("recall"),
                                 f.alias("f1"), s.cast("long").alias("support")) for n, p, r, f, s in rows])
    return confusion.select(F.explode(entries).alias("e")).select("e.*")


def threshold_sweep(scored: DataFrame, thresholds: Sequence[float], score: str = "score",
                    label: str = "label", places: int | None = 3, by: Sequence[str] = ()) -> DataFrame:
    """Precision, recall, F1 of class 1 and balanced accuracy at each threshold (score >= t),
    from one scan: rows are exploded over the thresholds and counted."""
    ts = F.explode(F.array(*[F.lit(float(t)) for t in thresholds])).alias("threshold")
    long = scored.select(*by, F.col(label).alias("_y"), F.col(score).alias("_s"), ts)
    pred = F.col("_s") >= F.col("threshold")
    y = F.col("_y")
    c = long.groupBy(*by, "threshold").agg(
        F.sum(F.when(pred & (y == 1), 1).otherwise(0)).cast("long").alias("tp"),
        F.sum(F.when(pred & (y == 0), 1).otherwise(0)).cast("long").alias("fp"),
        F.sum(F.when(~pred & (y == 1), 1).otherwise(0)).cast("long").alias("fn"),
        F.sum(F.when(~pred & (y == 0), 1).otherwise(0)).cast("long").alias("tn"))
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    prec, rec = _div(tp, tp + fp), _div(tp, tp + fn)
    f1 = _div(2 * prec * rec, prec + rec)
    bal = (rec + _div(tn, tn + fp)) / 2

    def rnd(x):
        return F.bround(x, places) if places is not None else x

    return c.select(*by, "threshold", "tp", "fp", rnd(prec).alias("precision"), rnd(rec).alias("recall"),
                    rnd(f1).alias("f1"), rnd(bal).alias("balanced_accuracy"))


def best_threshold(sweep: DataFrame) -> DataFrame:
    """The sweep row with the highest (rounded) F1; ties go to the lowest threshold."""
    return sweep.orderBy(F.desc("f1"), F.asc("threshold")).limit(1)


def roc_curve(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """``(point, threshold, fpr, tpr)``: point 0 is (0, 0); then one point per distinct
    score in descending order with the rates of rows scoring at or above it."""
    spark = scored.sparkSession
    per = (scored.groupBy(F.col(score).alias("threshold"))
           .agg(F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("pos"),
                F.sum(F.when(F.col(label) == 0, 1).otherwise(0)).cast("long").alias("neg"),
                F.lit(1).cast("long").alias("one")))
    tot = per.agg(F.sum("pos").alias("P"), F.sum("neg").alias("Q"))
    run = running_totals(per, [], ["threshold"], ["pos", "neg", "one"], descending=True)
    pts = run.crossJoin(tot).select(
        F.col("cum_one").alias("point"), "threshold",
        F.try_divide(F.col("cum_neg").cast("double"), F.col("Q")).alias("fpr"),
        F.try_divide(F.col("cum_pos").cast("double"), F.col("P")).alias("tpr"),
        "pos", "neg", "P", "Q")
    origin = spark.createDataFrame([(0, None, 0.0, 0.0)], "point bigint, threshold double, fpr double, tpr double")
    return pts.select("point", "threshold", "fpr", "tpr").unionByName(origin)


def roc_auc(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Probability that a label-1 row outscores a label-0 row (ties count one half);
    the trapezoid area under :func:`roc_curve`. Null when a class is empty."""
    per = (scored.groupBy(F.col(score).alias("s"))
           .agg(F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("pos"),
                F.sum(F.when(F.col(label) == 0, 1).otherwise(0)).cast("long").alias("neg")))
    run = running_totals(per, [], ["s"], ["pos"], descending=True)
    # Each distinct score adds neg x (positives strictly above + half the tied positives).
    term = F.col("neg") * ((F.col("cum_pos") - F.col("pos")) + F.col("pos") / 2.0)
    return run.agg(F.sum(term).alias("u"), F.sum("pos").alias("P"), F.sum("neg").alias("Q")).select(
        F.when((F.col("P") > 0) & (F.col("Q") > 0), F.col("u") / (F.col("P") * F.col("Q"))).alias("auc"))


def brier_score(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    return scored.agg(F.count(F.lit(1)).alias("n"),
                      F.avg(F.pow(F.col(score) - F.col(label), 2)).alias("brier"))


# Inner edges of ten equal-width probability bins, as doubles i * 0.1.
INNER_EDGES = [i * 0.1 for i in range(1, 10)]


def _bin(score: Column, right_closed: bool) -> Column:
    parts = [F.when((score > F.lit(e)) if right_closed else (score >= F.lit(e)), 1).otherwise(0)
             for e in INNER_EDGES]
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total.cast("int")


def calibration_error(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Expected calibration error over ten left-closed bins (1.0 in the last)."""
    b = scored.select(_bin(F.col(score), False).alias("bin"), F.col(score).alias("s"),
                      F.col(label).cast("double").alias("y"))
    per = b.groupBy("bin").agg(F.count(F.lit(1)).alias("n"), F.avg("y").alias("my"), F.avg("s").alias("ms"))
    return per.agg((F.sum(F.col("n") * F.abs(F.col("my") - F.col("ms"))) / F.sum("n")).alias("ece"))


def reliability_table(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Mean score and event share per non-empty right-closed bin."""
    b = scored.select(_bin(F.col(score), True).alias("bin"), F.col(score).alias("s"),
                      F.col(label).cast("double").alias("y"))
    return b.groupBy("bin").agg(F.count(F.lit(1)).alias("n"), F.avg("s").alias("mean_score"),
                                F.avg("y").alias("event_share"))


def score_summary(scored: DataFrame, score: str = "score", levels=(0.2, 0.3, 0.4),
                  inclusive: bool = True) -> DataFrame:
    """Min, max, mean, exact median and counts of scores beyond each level."""
    s = F.col(score)
    names = [f"n_ge_{str(lv).replace('.', '')}" for lv in levels]
    basic = scored.agg(F.min(s).alias("min"), F.max(s).alias("max"), F.avg(s).alias("mean"),
                       *[F.sum(F.when((s >= lv) if inclusive else (s > lv), 1).otherwise(0)).cast("long")
                         .alias(nm) for lv, nm in zip(levels, names)])
    med = quantiles_long(scored, {"s": s}, [0.5]).agg(F.max("value").alias("median"))
    return basic.crossJoin(med).select("min", "max", "mean", "median", *names)


def fairness_report(decisions: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """How decisions fall on the states of each attribute.

    ``decisions`` has ``label`` and ``predicted`` (1: declined) and the attributes. Returns
    ``attribute, state, n, declined_share, wrongly_declined_share`` (of those who repaid),
    ``missed_share`` (not declined, of those who defaulted) and ``approval_ratio``, the approved
    share over the attribute's highest. A share of nobody is null. A null state has its own row.
    """
    declined = F.col("predicted") == 1
    entries = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("state"))
                        for a in attributes])
    states = (decisions.select("label", declined.cast("int").alias("declined"),
                               F.inline(entries))
              .groupBy("attribute", "state").agg(
                  F.count(F.lit(1)).alias("n"), F.avg("declined").alias("declined_share"),
                  F.avg(F.when(F.col("label") == 0, F.col("declined")))
                  .alias("wrongly_declined_share"),
                  F.avg(F.when(F.col("label") == 1, 1 - F.col("declined"))).alias("missed_share")))
    approved = 1 - F.col("declined_share")
    best = F.max(approved).over(Window.partitionBy("attribute"))  # one row for each state
    return states.withColumn("approval_ratio", F.when(best > 0, approved / best))
