"""Model jobs over the stored model table: encoding, the expert and learned Bayesian
networks, and the naive-Bayes run, each from split to evaluation.

Every step that touches rows is a Spark job: splits and weights are columns, fits are
counts, scores are projections or broadcast lookups, and evaluation is aggregation.
Scored sets are stored once and reused by every threshold of a sweep.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credspark.operators import calibration as CAL
from credspark.operators import dependency as DP
from credspark.operators import evaluation as EV
from credspark.operators import naive_bayes as NB
from credspark.operators import network as NET
from credspark.operators import sampling as SP
from credspark.operators.impute import SCORE_COLUMNS
from credspark.operators.recodes import ordinal_code, outcome_code
from credspark.plans import recipe as R
from credspark.session import publish, store

KEY = "SK_ID_CURR"


def with_label(model_table: DataFrame) -> DataFrame:
    """Model table with ``label`` = 1 for Defaulted and 0 for Repaid."""
    return model_table.withColumn("label", outcome_code(R.OUTCOME, R.OUTCOME_STATES))


def encode(model_table: DataFrame) -> DataFrame:
    """Integer codes of the naive-Bayes features: position in the declared state list,
    a null read as 'Unknown', an undeclared state coded 0."""
    return model_table.select(
        KEY, outcome_code(R.OUTCOME, R.OUTCOME_STATES).alias("label"),
        *[ordinal_code(f, R.CODE_ORDER[f]).alias(f) for f in R.NAIVE_BAYES_FEATURES])


def read_edges(edge_table: DataFrame) -> list[tuple[str, str]]:
    """The (parent, child) edges of a network table; repeated rows count once."""
    return sorted({(r["parent"], r["child"]) for r in edge_table.select("parent", "child").collect()})


def learn_network(rows: DataFrame, weight: str | None = None, max_indegree: int = 3) -> DataFrame:
    """Acyclic network over the model features and the outcome by BIC hill climbing;
    the outcome never gets children. Returns ``(parent, child)``."""
    nodes = [*R.MODEL_FEATURES, R.OUTCOME]
    card_row = rows.agg(*[F.count_distinct(F.coalesce(F.col(n).cast("string"), F.lit(DP.NULL_STATE)))
                          .alias(n) for n in nodes],
                        (F.sum(F.col(weight)) if weight else F.count(F.lit(1))).alias("_n")).first()
    card = {n: max(1, card_row[n]) for n in nodes}
    edges = DP.hill_climb(rows, nodes, card, float(card_row["_n"]), no_children=[R.OUTCOME],
                          max_indegree=max_indegree, weight=weight)
    return rows.sparkSession.createDataFrame(edges, "parent string, child string")


def _network_eval(name: str, train: DataFrame, cal: DataFrame, test: DataFrame,
                  edges: list[tuple[str, str]], alpha: float) -> DataFrame:
    cpts = store(NET.fit_cpts(train, edges, alpha=alpha, weight="weight", alone=[R.OUTCOME]),
                 f"cpts_{name}")
    pos = R.OUTCOME_STATES[1]
    # A search may link nothing to the outcome, which then keeps its prior.
    cal_scores = NET.posterior(cal, cpts, edges, R.OUTCOME, pos, keep=["label"])
    iso, _ = CAL.fit_isotonic(cal_scores)
    scores = NET.posterior(test, cpts, edges, R.OUTCOME, pos, keep=["label"])
    scores = store(CAL.apply_isotonic(iso, scores, out="calibrated"), f"scores_{name}")
    return network_report(scores.select("label", F.col("calibrated").alias("score")),
                          R.CALIBRATED_THRESHOLDS).select(
        F.lit(name).alias("model"), F.lit("calibrated").alias("scores"), "*").unionByName(
        network_report(scores.select("label", "score"), R.RAW_THRESHOLDS).select(
            F.lit(name).alias("model"), F.lit("raw").alias("scores"), "*"))


def network_report(scored: DataFrame, thresholds: list[float],
                   decline_at: float = R.DECLINE_THRESHOLD) -> DataFrame:
    """Everything that tells how good ``(label, score)`` rows are: ``threshold, metric, value``.

    Without a threshold: Brier score, calibration error, area under the ROC curve, and the
    scores' range, mean, median and counts from three levels up. At ``decline_at``: the confusion
    matrix, and precision, recall, F1 and support of each class and their means (``0_recall``,
    ``macro_f1``). At each of ``thresholds``: the sweep's figures (``sweep_f1``).
    """
    def long(figures: DataFrame, threshold, prefix) -> DataFrame:
        entries = F.array(*[F.struct(F.concat(prefix, F.lit(c)).alias("metric"),
                                     F.col(c).cast("double").alias("value"))
                            for c in figures.columns if c not in ("threshold", "row_name")])
        return figures.select(threshold.cast("double").alias("threshold"), F.inline(entries))

    nothing, at = F.lit(None), F.lit(decline_at)
    confusion = EV.confusion_matrix(EV.classify(scored, decline_at))
    parts = [long(f, nothing, F.lit("")) for f in (
        EV.brier_score(scored), EV.calibration_error(scored), EV.roc_auc(scored),
        EV.score_summary(scored))]
    parts += [long(confusion, at, F.lit("")),
              long(EV.classification_report(confusion), at, F.concat("row_name", F.lit("_"))),
              long(EV.threshold_sweep(scored, thresholds, places=None), F.col("threshold"),
                   F.lit("sweep_"))]
    return reduce(DataFrame.unionByName, parts)


def _prepared(model_table: DataFrame, seed: int = 42):
    labelled = with_label(model_table)
    split = store(SP.stratified_split(labelled, KEY, "label", 0.2, 0.15, seed), "network_split")
    train = SP.oversample_weights(split.where(F.col("split") == "train"), KEY, "label", 1.0, seed)
    cal = split.where(F.col("split") == "calibration")
    test = split.where(F.col("split") == "test")
    return store(train, "network_train"), cal, test


def expert_network_run(model_table: DataFrame, edges: list[tuple[str, str]]) -> DataFrame:
    """Expert network: split 20% test and 15% calibration, oversample defaulters in the
    training set, fit the tables (smoothing 0.01), calibrate on the calibration set with
    an isotonic curve, and report on raw and calibrated test scores: ``model, scores,
    threshold, metric, value`` (see :func:`network_report`)."""
    train, cal, test = _prepared(model_table)
    return _network_eval("expert", train, cal, test, edges, alpha=0.01)


def learned_network_run(model_table: DataFrame, expert_edges: list[tuple[str, str]]) -> DataFrame:
    """Learned network beside the expert one: the structure is searched on the weighted
    training set (BIC, at most three parents, outcome childless), fitted with smoothing
    0.1 and evaluated exactly like the expert network."""
    train, cal, test = _prepared(model_table)
    learned = [(r["parent"], r["child"]) for r in learn_network(train, weight="weight").collect()]
    return _network_eval("expert", train, cal, test, expert_edges, alpha=0.01).unionByName(
        _network_eval("learned", train, cal, test, learned, alpha=0.1))


def score_new_applicants(banded: DataFrame, applicant: DataFrame,
                         edges: list[tuple[str, str]]) -> DataFrame:
    """Probability of default of applicants without an outcome: ``SK_ID_CURR, score, missing``.

    The network is fitted on the labelled applicants, published as ``expert_network`` and read
    back from there. ``missing`` names the nodes that are no evidence for an applicant and are
    summed out: null ones, states never seen in training, and outside scores that were imputed.
    """
    tables = publish(NET.fit_cpts(banded.where(F.col(R.OUTCOME).isNotNull()), edges, alpha=0.01,
                                  alone=[R.OUTCOME]), "expert_network")
    imputed = {name: F.col(spec[0]).isNull() for name, spec in R.APPLICATION_BANDS.items()
               if spec[0] in SCORE_COLUMNS}
    states = NET.node_states(tables)
    nodes = [n for n in NET.network_nodes(edges) if n != R.OUTCOME]
    new = banded.where(F.col(R.OUTCOME).isNull()).join(applicant.select(KEY, *SCORE_COLUMNS), KEY)
    usable = {n: F.col(n).isin(states.get(n, [])) & ~imputed.get(n, F.lit(False)) for n in nodes}
    rows = new.select(KEY, *[F.when(usable[n], F.col(n)).alias(n) for n in nodes])
    missing = F.array_compact(F.array(*[F.when(F.col(n).isNull(), n) for n in nodes]))
    return NET.posterior(rows.withColumn("missing", missing), tables, edges, R.OUTCOME,
                         R.OUTCOME_STATES[1], keep=["missing"]).select(KEY, "score", "missing")


def naive_bayes_run(model_table: DataFrame, seed: int = 42) -> DataFrame:
    """Naive Bayes: encode, hold out 20% for testing, replace training defaulters by a
    bootstrap sample as large as the repayers (weights), pick the smoothing constant by
    five-fold balanced accuracy, fit, sweep thresholds and report at the best one.

    Returns ``(metric, value)`` rows.
    """
    spark = model_table.sparkSession
    enc = encode(model_table)
    split = store(SP.stratified_split(enc, KEY, "label", 0.2, None, seed), "nb_split")
    train = SP.bootstrap_weights(split.where(F.col("split") == "train"), KEY, "label", seed=seed)
    train = store(SP.stratified_folds(train, KEY, "label", 5, seed), "nb_train")
    tuning = NB.select_smoothing(train, R.NAIVE_BAYES_FEATURES, R.ALPHAS, weight="weight")
    alpha = tuning.where(F.col("chosen")).first()["alpha"]
    model = NB.fit(train, R.NAIVE_BAYES_FEATURES, alpha=alpha, weight="weight")
    scored = store(model.score(split.where(F.col("split") == "test")), "nb_test_scores")
    sweep = EV.threshold_sweep(scored, R.NAIVE_BAYES_THRESHOLDS)
    best = EV.best_threshold(sweep).first()
    t = best["threshold"]
    conf = EV.confusion_matrix(EV.classify(scored, t))
    report = EV.classification_report(conf).collect()
    c = conf.first()
    auc = EV.roc_auc(scored).first()["auc"]
    brier = EV.brier_score(scored).first()["brier"]
    metrics = [("alpha", alpha), ("threshold", t), ("roc_auc", auc), ("brier", brier),
               ("tp", c["tp"]), ("fn", c["fn"]), ("fp", c["fp"]), ("tn", c["tn"])]
    for r in report:
        for m in ("precision", "recall", "f1"):
            metrics.append((f"{r['row_name']}_{m}", r[m]))
    return spark.createDataFrame([(k, float(v) if v is not None else None) for k, v in metrics],
                                 "metric string, value double")
