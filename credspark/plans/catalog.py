"""Named jobs over a folder of loan tables.

Each function takes a SparkSession and the folder holding the loan tables as Parquet
(``<folder>/<table>.parquet``) and returns a DataFrame. The model table, which most jobs
start from, is stored once per session and folder and read back by later jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credspark.operators import calibration as CAL
from credspark.operators import dependency as DP
from credspark.operators import evaluation as EV
from credspark.operators import graph as G
from credspark.operators import naive_bayes as NB
from credspark.operators import network as NET
from credspark.operators import rollups
from credspark.operators import sampling as SP
from credspark.operators.impute import (
    SEARCH_COLUMNS,
    knn_impute,
    median_impute_employment,
    standardize as standardize_columns,
)
from credspark.operators.recodes import outcome_code, outcome_label as label_of, union_by_name
from credspark.operators.profiling import (
    base_rate as base_rate_of,
    density_curve as density_of,
    describe_by_outcome as describe_of,
    distinct_count as distinct_of,
    histogram as histogram_of,
    normal_qq as normal_qq_of,
    null_profile as null_profile_of,
    numeric_columns,
    population_drift as drift_of,
    rate_by_category as rate_by_category_of,
    rate_by_quantile as rate_by_quantile_of,
    value_counts as value_counts_of,
)
from credspark.operators.screening import (
    auto_bin as auto_bin_of,
    feature_iv as iv_of,
    quantile_buckets,
    rate_breakpoints as breakpoints_of,
    woe_extremes as extremes_of,
    woe_table as woe_of,
)
from credspark.plans import features as FE
from credspark.plans import models as NJ
from credspark.plans import recipe as R
from credspark.plans import screens as SC
from credspark.session import publish, store
from credspark.sources.loan_tables import HISTORY_TABLES, read_tables, store_tables

KEY = "SK_ID_CURR"
_BANDS: dict = {}


def tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return read_tables(spark, folder)


def _applicant(spark, folder) -> DataFrame:
    return read_tables(spark, folder, ["applicant"])["applicant"]


def stored_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome and model features of all applicants of ``folder``, built and stored on first use
    in this session."""
    key = (spark.sparkContext.applicationId, folder)
    if key not in _BANDS:
        _BANDS[key] = store(FE.banded_applicants(tables(spark, folder)), "banded_applicants")
    return _BANDS[key]


def stored_model_table(spark: SparkSession, folder: str) -> DataFrame:
    """The model table: the stored rows of labelled applicants."""
    return stored_bands(spark, folder).where(F.col(R.OUTCOME).isNotNull())


# ---------------------------------------------------------------------------
# Loading and application-level jobs
# ---------------------------------------------------------------------------

def load_loan_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Read the seven raw loan files with declared schemas and publish them as ``loans_<table>``."""
    return store_tables(spark, folder)


def union_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Stack a labelled and an unlabelled application batch into one table by name."""
    app = _applicant(spark, folder)
    labelled = app.where(F.col("TARGET").isNotNull())
    unlabelled = app.where(F.col("TARGET").isNull()).drop("TARGET")
    return union_by_name(labelled, unlabelled).select(KEY, "TARGET")


def outcome_label(spark: SparkSession, folder: str) -> DataFrame:
    """0/1 targets as Repaid/Defaulted and back."""
    app = _applicant(spark, folder)
    lab = label_of("TARGET")
    return app.select(KEY, lab.alias("LoanOutcome"), outcome_code(lab).alias("back"))


def employment_median_impute(spark: SparkSession, folder: str) -> DataFrame:
    """Missing employment start filled with the labelled median (not for the not employed)."""
    return median_impute_employment(_applicant(spark, folder)).select(KEY, "DAYS_EMPLOYED")


def standardize(spark: SparkSession, folder: str) -> DataFrame:
    """z-scores of the six neighbour-search columns."""
    return standardize_columns(_applicant(spark, folder), SEARCH_COLUMNS)


def ext_source_knn_impute(spark: SparkSession, folder: str) -> DataFrame:
    """Outside scores filled from the five nearest labelled donors."""
    return knn_impute(_applicant(spark, folder))


def applicant_risk_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Fixed bands of imputed outside scores, loan amount, goods price and enquiries."""
    imputed = FE.imputed_applicant(_applicant(spark, folder))
    return imputed.select(KEY, *FE.risk_band_columns())


def application_recodes(spark: SparkSession, folder: str) -> DataFrame:
    """Collapsed income type and occupation, mode-filled categories, age x education."""
    filled = median_impute_employment(_applicant(spark, folder))
    return filled.select(KEY, *FE.recode_columns(FE.fit_application_stats(filled)))


def quantile_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Quantile bands of income, age and years employed over all applicants."""
    filled = median_impute_employment(_applicant(spark, folder))
    return filled.select(KEY, *FE.quantile_band_columns(FE.fit_application_stats(filled)))


def application_features(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome label and the 15 application-level features of every applicant."""
    return FE.application_features(_applicant(spark, folder))


# ---------------------------------------------------------------------------
# History roll-ups and bands
# ---------------------------------------------------------------------------

def installment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Instalment punctuality and completeness per applicant."""
    return rollups.installment_summary(read_tables(spark, folder, ["installment_payment"])
                                       ["installment_payment"])


def utilization_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Average and peak card utilisation per applicant."""
    return rollups.utilization_summary(read_tables(spark, folder, ["card_balance"])["card_balance"])


def delinquency_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Worst days past due and active snapshots per applicant."""
    return rollups.delinquency_summary(read_tables(spark, folder, ["pos_balance"])["pos_balance"])


def bureau_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Figures from credits reported by other lenders per applicant."""
    return rollups.bureau_summary(read_tables(spark, folder, ["bureau_credit"])["bureau_credit"])


def prior_application_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Earlier approved and refused applications per applicant."""
    return rollups.prior_application_summary(
        read_tables(spark, folder, ["prior_application"])["prior_application"])


def delinquency_roll_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly moves between delinquency bands of card loans and of other loans."""
    t = read_tables(spark, folder, ["pos_balance", "card_balance"])
    pos, card = (rollups.roll_rates(t[f"{p}_balance"]).select(F.lit(p).alias("product"), "*")
                 for p in ("pos", "card"))
    return pos.unionByName(card)


def repayment_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Banded repayment features of every applicant."""
    t = tables(spark, folder)
    return FE.repayment_bands(t["applicant"], FE.history_summaries(t))


def bureau_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Banded bureau features of every applicant."""
    t = tables(spark, folder)
    return FE.bureau_bands(t["applicant"], rollups.bureau_summary(t["bureau_credit"]))


def bureau_quantile_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Quartile bands of bureau credit age and closed share of every applicant."""
    t = tables(spark, folder)
    return FE.bureau_quantile_bands(t["applicant"], rollups.bureau_summary(t["bureau_credit"]))


def loan_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """One wide, filled row per applicant from all six loan tables."""
    return FE.loan_feature_table(tables(spark, folder))


def model_table(spark: SparkSession, folder: str) -> DataFrame:
    """The stored 28-feature model table of labelled applicants."""
    return stored_model_table(spark, folder)


def payment_history_woe(spark: SparkSession, folder: str) -> DataFrame:
    """Weight of evidence of the repayment-punctuality band over labelled applicants."""
    t = read_tables(spark, folder, ["applicant", "installment_payment"])
    app = t["applicant"].where(F.col("TARGET").isNotNull()).select(KEY, "TARGET")
    inst = rollups.installment_summary(t["installment_payment"]).select(KEY, "on_time_rate")
    spec = R.REPAYMENT_BANDS["PaymentHistory"]
    rows = app.join(inst, KEY, "left").select(
        "TARGET", FE._band(F.col("on_time_rate"), spec).alias("PaymentHistory"))
    woe = woe_of(rows, ["PaymentHistory"], F.col("TARGET"))
    return woe.select("state", "n_defaults", "n_repaid", "woe", "iv_contribution")


def _event(df: DataFrame) -> F.Column:
    return (F.col(R.OUTCOME) == R.OUTCOME_STATES[1]).cast("int")


def woe_table(spark: SparkSession, folder: str) -> DataFrame:
    """Weight of evidence of every state of every model feature."""
    mt = stored_model_table(spark, folder)
    return woe_of(mt, R.MODEL_FEATURES, _event(mt))


def feature_iv(spark: SparkSession, folder: str) -> DataFrame:
    """Information value and rating of each model feature."""
    mt = stored_model_table(spark, folder)
    iv = iv_of(woe_of(mt, R.MODEL_FEATURES, _event(mt)), R.MODEL_FEATURES)
    return iv.select("feature", "iv", "rating")


# ---------------------------------------------------------------------------
# Candidate screens
# ---------------------------------------------------------------------------

def screen_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Quartile information value of four affordability ratios."""
    rows = SC.screening_rows(tables(spark, folder))
    return SC.run_screen(rows, "ratios")


def screen_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Quartile information value of age and years employed."""
    return SC.run_screen(SC.screening_rows(tables(spark, folder)), "demographics")


def screen_categoricals(spark: SparkSession, folder: str) -> DataFrame:
    """Information value of raw gender, education and family status."""
    return SC.run_screen(SC.screening_rows(tables(spark, folder)), "categoricals")


def screen_installments(spark: SparkSession, folder: str) -> DataFrame:
    """Quartile information value of instalment lateness, shortfall, misses and trend."""
    return SC.run_screen(SC.screening_rows(tables(spark, folder)), "installments")


def screen_bureau(spark: SparkSession, folder: str) -> DataFrame:
    """Quartile information value of bureau overdue share, credit age and closed share."""
    return SC.run_screen(SC.screening_rows(tables(spark, folder)), "bureau")


def screen_prior_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Quartile information value of approval rate and years since the last application."""
    return SC.run_screen(SC.screening_rows(tables(spark, folder)), "prior_applications")


def interaction_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate pairs whose crossed states carry more information value than the two alone."""
    pairs, _ = SC.run_interactions(SC.screening_rows(tables(spark, folder)))
    return pairs


def woe_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Five riskiest and five safest crossed states of each top interaction pair."""
    _, pair_woe = SC.run_interactions(SC.screening_rows(tables(spark, folder)))
    return extremes_of(pair_woe)


def feature_screening_report(spark: SparkSession, folder: str) -> DataFrame:
    """All candidate screens as one table, published as ``feature_screens``; diagnostics and
    interactions are published beside it as ``raw_diagnostics`` and ``interaction_screen``."""
    t = tables(spark, folder)
    rows = SC.screening_rows(t)
    publish(describe_of(t["applicant"].where(F.col("TARGET").isNotNull()),
                        numeric_columns(t["applicant"], [KEY, "TARGET"])), "raw_diagnostics")
    pairs, _ = SC.run_interactions(rows)
    publish(pairs, "interaction_screen")
    parts = [SC.run_screen(rows, sec).select(F.lit(f"screen_{sec}").alias("section"), "*")
             for sec in SC.SECTIONS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return publish(out, "feature_screens")


def rate_breakpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Turns and jumps of the default rate across 20 quantile buckets of the loan amount."""
    app = _applicant(spark, folder).where(F.col("TARGET").isNotNull())
    buckets = quantile_buckets(app, {"AMT_CREDIT": F.col("AMT_CREDIT")}, F.col("TARGET"))
    return breakpoints_of(buckets).drop("column_name")


def auto_bin(spark: SparkSession, folder: str) -> DataFrame:
    """Risk bands per numeric column from merged quantile buckets of similar default rate."""
    rows = SC.auto_bin_rows(tables(spark, folder))
    baseline = rows.agg(F.avg(F.col("TARGET").cast("double"))).first()[0]
    buckets = quantile_buckets(rows, {c: F.col(c) for c in SC.AUTO_BIN_COLUMNS}, F.col("TARGET"))
    return auto_bin_of(buckets, baseline)


# ---------------------------------------------------------------------------
# Profiling
# ---------------------------------------------------------------------------

CATEGORICAL_COLUMNS = ["NAME_INCOME_TYPE", "OCCUPATION_TYPE", "NAME_EDUCATION_TYPE",
                       "NAME_FAMILY_STATUS", "CODE_GENDER", "ORGANIZATION_TYPE", "NAME_HOUSING_TYPE"]


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of every value of each categorical application column, nulls included."""
    return value_counts_of(_applicant(spark, folder), CATEGORICAL_COLUMNS)


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Type, null and non-null count of every column of the six loan tables."""
    t = tables(spark, folder)
    parts = [null_profile_of(t[n], n) for n in ["applicant", *HISTORY_TABLES]]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def describe_by_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Per numeric application column and class: count, mean, deviation, quartiles, range."""
    app = _applicant(spark, folder)
    return describe_of(app.where(F.col("TARGET").isNotNull()), numeric_columns(app, [KEY, "TARGET"]))


def distinct_count(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct non-null values of each application column."""
    return distinct_of(_applicant(spark, folder))


def base_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Default rate of labelled applicants."""
    return base_rate_of(_applicant(spark, folder))


def rate_by_quantile(spark: SparkSession, folder: str) -> DataFrame:
    """Default rate, count and median per decile of each numeric application column."""
    app = _applicant(spark, folder)
    return rate_by_quantile_of(app.where(F.col("TARGET").isNotNull()), numeric_columns(app, [KEY, "TARGET"]))


def rate_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Default rate and count per category of each categorical application column."""
    app = _applicant(spark, folder).where(F.col("TARGET").isNotNull())
    cols = {c: F.col(c) for c in CATEGORICAL_COLUMNS}
    cols["REGION_RATING_CLIENT"] = F.col("REGION_RATING_CLIENT").cast("string")
    return rate_by_category_of(app, cols)


def population_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far applicants without an outcome differ from labelled ones, feature by feature."""
    return drift_of(stored_bands(spark, folder), R.MODEL_FEATURES, F.col(R.OUTCOME).isNull())


def _labelled_installments(spark, folder) -> DataFrame:
    t = read_tables(spark, folder, ["applicant", "installment_payment"])
    app = t["applicant"].where(F.col("TARGET").isNotNull()).select(KEY, "TARGET")
    return app.join(rollups.installment_summary(t["installment_payment"]), KEY, "inner")


def histogram(spark: SparkSession, folder: str) -> DataFrame:
    """50-bin histograms of instalment measures per outcome class."""
    return histogram_of(_labelled_installments(spark, folder),
                        ["on_time_rate", "avg_days_late", "avg_shortfall", "missed_payment_rate"])


def density_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Kernel density of on-time payment rates below 1."""
    inst = installment_summary(spark, folder).where(F.col("on_time_rate") < 1)
    return density_of(inst, "on_time_rate")


def normal_qq(spark: SparkSession, folder: str) -> DataFrame:
    """Quantiles of on-time payment rates against normal quantiles, with a fitted line."""
    return normal_qq_of(installment_summary(spark, folder), "on_time_rate")


# ---------------------------------------------------------------------------
# Dependency discovery over the model table
# ---------------------------------------------------------------------------

def target_nmi(spark: SparkSession, folder: str) -> DataFrame:
    """NMI of each model feature with the loan outcome, strongest first."""
    return DP.target_nmi(stored_model_table(spark, folder), R.MODEL_FEATURES, R.OUTCOME)


def pairwise_nmi(spark: SparkSession, folder: str) -> DataFrame:
    """NMI of every pair of model features."""
    return DP.pairwise_nmi(stored_model_table(spark, folder), R.MODEL_FEATURES)


def dependency_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Feature pairs with NMI >= 0.002, and isolated features."""
    return DP.dependency_edges(pairwise_nmi(spark, folder), R.MODEL_FEATURES, 0.002)


def conditional_nmi(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome information each feature keeps given each other feature."""
    return DP.conditional_nmi(stored_model_table(spark, folder), R.MODEL_FEATURES, R.OUTCOME)


def _scores(spark, folder):
    tn = target_nmi(spark, folder).collect()
    cn = conditional_nmi(spark, folder).collect()
    return ({r["feature"]: r["nmi"] for r in tn}, {r["feature"]: r["rank"] for r in tn},
            {(r["feature"], r["given"]): r["cnmi"] for r in cn})


def mediators(spark: SparkSession, folder: str) -> DataFrame:
    """For the ten strongest predictors, the first weaker feature that carries their link."""
    nmi, rank, cn = _scores(spark, folder)
    rows = DP.find_mediators(nmi, rank, cn, top_k=10, drop_fraction=0.5)
    return spark.createDataFrame(rows, "feature string, mediator string, ratio double")


def select_parents(spark: SparkSession, folder: str) -> DataFrame:
    """Forward selection of outcome parents among the given candidates."""
    nmi, _, cn = _scores(spark, folder)
    rows = DP.select_parents(R.PARENT_CANDIDATES, nmi, cn, max_parents=4)
    return spark.createDataFrame(rows, "round int, parent string, marginal_nmi double, "
                                       "conditional_nmi double, retention_pct double")


def _pairs(spark, folder):
    return [(r["feature_a"], r["feature_b"], r["nmi"]) for r in pairwise_nmi(spark, folder).collect()]


def dependency_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Maximum spanning forest over pairwise NMI."""
    rows = DP.max_spanning_forest(_pairs(spark, folder), R.MODEL_FEATURES)
    return spark.createDataFrame([(min(a, b), max(a, b), w) for a, b, w in rows],
                                 "feature_a string, feature_b string, nmi double")


def _groups(pairs, threshold=0.002):
    edges = [(a, b, w) for a, b, w in pairs if w >= threshold]
    return edges, DP.greedy_modularity_groups(R.MODEL_FEATURES, edges)


def feature_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per feature: modularity group, degree share and betweenness in the dependency graph."""
    edges, group = _groups(_pairs(spark, folder))
    between = DP.weighted_betweenness(R.MODEL_FEATURES, edges)
    degree = {f: 0 for f in R.MODEL_FEATURES}
    for a, b, _ in edges:
        degree[a] += 1
        degree[b] += 1
    n = len(R.MODEL_FEATURES)
    rows = [(f, group[f], degree[f] / (n - 1), between[f]) for f in R.MODEL_FEATURES]
    return spark.createDataFrame(rows, "feature string, grp int, degree_share double, betweenness double")


def suggest_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Suggested expert network from target, mediation, tree and group evidence, in this
    order. A score is the outcome information of a target edge, else the pair's own."""
    nmi, rank, cn = _scores(spark, folder)
    pairs = _pairs(spark, folder)
    meds = DP.find_mediators(nmi, rank, cn, top_k=10, drop_fraction=0.5)
    mediated = {f for f, _, _ in meds}
    tree = DP.max_spanning_forest(pairs, R.MODEL_FEATURES)
    edges, group = _groups(pairs)
    same = sorted([(a, b, w) for a, b, w in edges if group[a] == group[b]], key=lambda e: (-e[2], e[0], e[1]))[:20]

    def orient(a, b):
        return (a, b) if (nmi.get(a, 0), b) >= (nmi.get(b, 0), a) else (b, a)

    out, seen = [], set()
    cand = [(f, R.OUTCOME, "target", nmi[f]) for f in R.MODEL_FEATURES
            if f not in mediated and nmi[f] >= 0.002]
    pair_nmi = {frozenset((a, b)): w for a, b, w in pairs}
    cand += [(f, m, "mediator", pair_nmi[frozenset((f, m))]) for f, m, _ in meds]
    cand += [(*orient(a, b), "tree", w) for a, b, w in tree]
    cand += [(*orient(a, b), "group", w) for a, b, w in same]
    for p, c, src, score in cand:
        key = frozenset((p, c))
        if key in seen:
            continue
        seen.add(key)
        out.append((p, c, src, float(score)))
    order = ["target", "mediator", "tree", "group"]
    out.sort(key=lambda e: (order.index(e[2]), -e[3], e[0], e[1]))
    return spark.createDataFrame(out, "parent string, child string, source string, score double")


def learn_structure(spark: SparkSession, folder: str) -> DataFrame:
    """Acyclic network over the model table learned by BIC hill climbing (outcome childless,
    at most three parents)."""
    return NJ.learn_network(stored_model_table(spark, folder))


# ---------------------------------------------------------------------------
# Applicant-hub graph
# ---------------------------------------------------------------------------

def _hubs(spark, folder):
    app = _applicant(spark, folder).where(F.col("TARGET").isNotNull())
    return G.hub_columns(app)


def attribute_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Each labelled applicant's organisation, region-quintile and occupation hubs."""
    return G.attribute_edges(_hubs(spark, folder))


def hub_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Members and default rate of every hub."""
    return G.hub_rates(_hubs(spark, folder))


def graph_features(spark: SparkSession, folder: str) -> DataFrame:
    """Hub count and organisation and region default rates per labelled applicant."""
    return G.graph_features(_hubs(spark, folder))


def peer_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Default rate among other applicants sharing a hub with each applicant."""
    return G.peer_rate(_hubs(spark, folder))


def graph_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Banded peer, organisation and region risk and hub count per labelled applicant."""
    hubs = _hubs(spark, folder)
    j = G.graph_features(hubs).join(G.peer_rate(hubs), KEY, "inner")
    return j.select(KEY, *[FE._band(F.col(spec[0]), spec).alias(name)
                           for name, spec in R.GRAPH_BANDS.items()])


def neighbourhood(spark: SparkSession, folder: str) -> DataFrame:
    """Applicants and hubs within two hops of the labelled applicant with the smallest key."""
    app = _applicant(spark, folder).where(F.col("TARGET").isNotNull())
    start = app.agg(F.min(KEY)).first()[0]
    hubs = G.hub_columns(app)
    return G.neighbourhood(G.attribute_edges(hubs), app.select(KEY, "TARGET"), start, hops=2)


# ---------------------------------------------------------------------------
# Splits and resampling
# ---------------------------------------------------------------------------

def _labelled(spark, folder):
    return _applicant(spark, folder).where(F.col("TARGET").isNotNull()).select(KEY, "TARGET")


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Train, calibration and test sets with the same outcome mix."""
    return SP.stratified_split(_labelled(spark, folder), KEY, "TARGET").select(KEY, "split")


def oversample(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced classes by extra defaulter draws, as weights."""
    return SP.oversample_weights(_labelled(spark, folder), KEY, "TARGET", ratio=1.0).select(
        KEY, F.col("TARGET").alias("target"), "weight")


def bootstrap_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Defaulters replaced by a bootstrap sample as large as the repayers, as weights."""
    return SP.bootstrap_weights(_labelled(spark, folder), KEY, "TARGET").select(
        KEY, F.col("TARGET").alias("target"), "weight")


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Five folds balanced within each outcome class."""
    return SP.stratified_folds(_labelled(spark, folder), KEY, "TARGET").select(KEY, "fold")


# ---------------------------------------------------------------------------
# Naive Bayes and evaluation
# ---------------------------------------------------------------------------

def ordinal_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Integer codes of the 20 naive-Bayes features in their declared state order."""
    return NJ.encode(stored_model_table(spark, folder))


def naive_bayes_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of every code per class, with class log-priors."""
    return NB.fit(ordinal_encode(spark, folder), R.NAIVE_BAYES_FEATURES, alpha=0.01).table(spark)


def naive_bayes_score(spark: SparkSession, folder: str) -> DataFrame:
    """Naive-Bayes probability of default for every labelled applicant."""
    enc = ordinal_encode(spark, folder)
    return NB.fit(enc, R.NAIVE_BAYES_FEATURES, alpha=0.01).score(enc)


def select_smoothing(spark: SparkSession, folder: str) -> DataFrame:
    """Smoothing constant chosen by five-fold balanced accuracy."""
    enc = ordinal_encode(spark, folder)
    folds = SP.stratified_folds(enc, KEY, "label")
    return NB.select_smoothing(folds, R.NAIVE_BAYES_FEATURES, R.ALPHAS)


def feature_spread(spark: SparkSession, folder: str) -> DataFrame:
    """The ten features whose codes most separate defaulters from repayers."""
    return NB.feature_spread(naive_bayes_fit(spark, folder))


def calibrate_isotonic(spark: SparkSession, folder: str) -> DataFrame:
    """Monotone calibration curve of naive-Bayes scores."""
    return CAL.fit_isotonic(naive_bayes_score(spark, folder))[1]


def calibrate_platt(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic calibration of naive-Bayes scores on the raw probability."""
    coef, intercept = CAL.fit_platt(naive_bayes_score(spark, folder))
    return spark.createDataFrame([(coef, intercept)], "coef double, intercept double")


NB_THRESHOLD = 0.60


def classify(spark: SparkSession, folder: str) -> DataFrame:
    """Default predicted where the naive-Bayes score reaches 0.60."""
    return EV.classify(naive_bayes_score(spark, folder), NB_THRESHOLD).select(KEY, "label", "predicted")


def decline_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """The features that speak most for a default of each new applicant to be declined."""
    codes = NJ.encode(stored_bands(spark, folder))
    model = NB.fit(codes.where("label is not null"), R.NAIVE_BAYES_FEATURES, alpha=0.01)
    return model.reasons(codes.where("label is null"), NB_THRESHOLD)


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """True and false positives and negatives of the naive-Bayes decisions."""
    return EV.confusion_matrix(classify(spark, folder))


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class and averaged precision, recall and F1 of the naive-Bayes decisions."""
    return EV.classification_report(confusion_matrix(spark, folder))


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall, F1 and balanced accuracy over thresholds 0.20 to 0.60."""
    return EV.threshold_sweep(naive_bayes_score(spark, folder), R.NAIVE_BAYES_THRESHOLDS)


def best_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """The sweep threshold with the best defaulter F1."""
    return EV.best_threshold(threshold_sweep(spark, folder))


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """ROC points of the naive-Bayes score at every distinct score."""
    return EV.roc_curve(naive_bayes_score(spark, folder))


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Area under the ROC curve of the naive-Bayes score."""
    return EV.roc_auc(naive_bayes_score(spark, folder))


def brier_score(spark: SparkSession, folder: str) -> DataFrame:
    """Mean squared error of the naive-Bayes probability."""
    return EV.brier_score(naive_bayes_score(spark, folder))


# ---------------------------------------------------------------------------
# Bayesian networks
# ---------------------------------------------------------------------------

def _edges(spark, folder):
    return NJ.read_edges(read_tables(spark, folder, ["network_edge"])["network_edge"])


def network_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Conditional probability tables of the expert network, smoothing 0.01."""
    return NET.fit_cpts(stored_model_table(spark, folder), _edges(spark, folder), alpha=0.01)


def network_score(spark: SparkSession, folder: str) -> DataFrame:
    """P(default | all other nodes) of the expert network per labelled applicant."""
    mt = NJ.with_label(stored_model_table(spark, folder))
    edges = _edges(spark, folder)
    cpts = NET.fit_cpts(mt, edges, alpha=0.01)
    return NET.posterior(mt, cpts, edges, R.OUTCOME, R.OUTCOME_STATES[1], keep=["label"]).select(
        KEY, "label", "score")


def network_score_partial(spark: SparkSession, folder: str) -> DataFrame:
    """P(default) with ExtSource3Risk unobserved and summed out through its children."""
    mt = NJ.with_label(stored_model_table(spark, folder))
    edges = _edges(spark, folder)
    cpts = NET.fit_cpts(mt, edges, alpha=0.01)
    return NET.posterior(mt, cpts, edges, R.OUTCOME, R.OUTCOME_STATES[1], hidden=["ExtSource3Risk"],
                         keep=["label"]).select(KEY, "label", "score")


def score_new_applicants(spark: SparkSession, folder: str) -> DataFrame:
    """P(default) of applicants without an outcome, whatever evidence each one lacks."""
    return NJ.score_new_applicants(stored_bands(spark, folder), _applicant(spark, folder),
                                   _edges(spark, folder))


def calibration_error(spark: SparkSession, folder: str) -> DataFrame:
    """Expected calibration error of the expert-network scores."""
    return EV.calibration_error(network_score(spark, folder))


def reliability_table(spark: SparkSession, folder: str) -> DataFrame:
    """Mean score and event share per probability bin of the expert-network scores."""
    return EV.reliability_table(network_score(spark, folder))


def score_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Range, mean, median and counts above risk levels of the expert-network scores."""
    return EV.score_summary(network_score(spark, folder))


# ---------------------------------------------------------------------------
# Whole jobs
# ---------------------------------------------------------------------------

def expert_network_job(spark: SparkSession, folder: str) -> DataFrame:
    """Split, balance, fit the expert network, calibrate, evaluate at 0.12 and sweep."""
    return NJ.expert_network_run(stored_model_table(spark, folder), _edges(spark, folder))


def learned_network_job(spark: SparkSession, folder: str) -> DataFrame:
    """Learn a network by search, fit, calibrate and evaluate it beside the expert one."""
    return NJ.learned_network_run(stored_model_table(spark, folder), _edges(spark, folder))


def naive_bayes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Encode, split, bootstrap-balance, tune, fit, sweep and report on the test set."""
    return NJ.naive_bayes_run(stored_model_table(spark, folder))
