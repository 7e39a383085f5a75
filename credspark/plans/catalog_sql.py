"""DuckDB statements of what the catalog jobs return, over the raw loan tables registered as
views under their table names. They state results independently of the Spark plans:
nearest neighbours by brute force, quantiles with ``quantile_cont``, peers by self-join.
"""

from __future__ import annotations

from credspark.operators.rollups import (
    BUREAU_SUMMARY_SQL,
    DELINQUENCY_SUMMARY_SQL,
    INSTALLMENT_SUMMARY_SQL,
    PRIOR_APPLICATION_SUMMARY_SQL,
    UTILIZATION_SUMMARY_SQL,
)
from credspark.plans import recipe as R
from credspark.sources.loan_tables import SCHEMAS


def _lit(v) -> str:
    return repr(float(v))


def _band_sql(x: str, edges, labels, fill=None) -> str:
    whens = " ".join(f"WHEN {x} > {_lit(edges[i])} AND {x} <= {_lit(edges[i + 1])} THEN '{lab}'"
                     for i, lab in enumerate(labels))
    out = f"CASE {whens} END"
    return f"coalesce({out}, '{fill}')" if fill is not None else out


def _qband_sql(x: str, edges: str, labels) -> str:
    """Quantile band of x against a de-duplicated sorted edge list (right-closed, first band
    holding the lowest edge), named by ``labels``."""
    lab = "[" + ", ".join(f"'{v}'" for v in labels) + "]"
    return (f"CASE WHEN len({edges}) >= 2 AND {x} >= {edges}[1] AND {x} <= {edges}[len({edges})] "
            f"THEN {lab}[1 + len(list_filter({edges}[2:len({edges}) - 1], lambda e: e < {x}))] END")


def _edges_sql(x: str, q: int) -> str:
    probs = ", ".join(repr(i / q) for i in range(q + 1))
    return f"list_sort(list_distinct(quantile_cont({x}, [{probs}])))"


OUTCOME_LABEL_SQL = """
SELECT SK_ID_CURR,
  CASE WHEN TARGET = 0 THEN 'Repaid' WHEN TARGET = 1 THEN 'Defaulted' END AS LoanOutcome,
  CASE WHEN TARGET = 0 THEN 0 WHEN TARGET = 1 THEN 1 END::INTEGER AS back
FROM applicant
"""

UNION_APPLICATIONS_SQL = "SELECT SK_ID_CURR, TARGET FROM applicant"

BASE_RATE_SQL = """
SELECT count(TARGET)::BIGINT AS labelled, count(*) FILTER (WHERE TARGET = 1)::BIGINT AS defaults,
  (count(*) FILTER (WHERE TARGET = 1))::DOUBLE / count(TARGET) AS rate
FROM applicant
"""

_APP_COLUMNS = [f.name for f in SCHEMAS["applicant"].fields]
_NUMERIC_APP = [f.name for f in SCHEMAS["applicant"].fields
                if f.dataType.simpleString() in ("bigint", "int", "double") and f.name not in
                ("SK_ID_CURR", "TARGET")]

DISTINCT_COUNT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c})::BIGINT AS distinct FROM applicant"
    for c in _APP_COLUMNS)

NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
    f"(count(*) - count({f.name}))::BIGINT AS nulls, count({f.name})::BIGINT AS non_nulls FROM {t}"
    for t in ["applicant", "prior_application", "installment_payment", "card_balance", "pos_balance",
              "bureau_credit"]
    for f in SCHEMAS[t].fields)

_CATEGORICAL = ["NAME_INCOME_TYPE", "OCCUPATION_TYPE", "NAME_EDUCATION_TYPE", "NAME_FAMILY_STATUS",
                "CODE_GENDER", "ORGANIZATION_TYPE", "NAME_HOUSING_TYPE"]

VALUE_COUNTS_SQL = f"""
WITH long AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM applicant"
                                   for c in _CATEGORICAL)}),
c AS (SELECT column_name, value, count(*)::BIGINT AS n FROM long GROUP BY column_name, value)
SELECT column_name, value, n, n::DOUBLE / (SELECT count(*) FROM applicant) AS share,
  row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC NULLS LAST)::INTEGER AS rank
FROM c
"""

DESCRIBE_BY_OUTCOME_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS column_name, TARGET::INTEGER AS target, count({c})::BIGINT AS n,
  avg({c}::DOUBLE) AS mean, CASE WHEN count({c}) >= 2 THEN stddev_samp({c}::DOUBLE) END AS std,
  min({c})::DOUBLE AS min, quantile_cont({c}::DOUBLE, 0.25) AS p25, quantile_cont({c}::DOUBLE, 0.5) AS p50,
  quantile_cont({c}::DOUBLE, 0.75) AS p75, max({c})::DOUBLE AS max
FROM applicant WHERE TARGET IS NOT NULL GROUP BY TARGET""" for c in _NUMERIC_APP)

EMPLOYMENT_MEDIAN_IMPUTE_SQL = """
WITH m AS (SELECT median(DAYS_EMPLOYED) AS m FROM applicant
           WHERE TARGET IS NOT NULL AND DAYS_EMPLOYED IS NOT NULL AND DAYS_EMPLOYED < 365243)
SELECT SK_ID_CURR, CASE WHEN DAYS_EMPLOYED IS NOT NULL THEN DAYS_EMPLOYED
  WHEN NAME_INCOME_TYPE IN ('Pensioner', 'Unemployed') THEN NULL ELSE (SELECT m FROM m) END AS DAYS_EMPLOYED
FROM applicant
"""

_SEARCH = ["EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3", "DAYS_BIRTH", "AMT_INCOME_TOTAL", "AMT_CREDIT"]

_STATS_CTE = "stats AS (SELECT " + ", ".join(
    f"avg({c}::DOUBLE) AS m_{c}, CASE WHEN coalesce(stddev_samp({c}::DOUBLE), 0) = 0 THEN 1.0 "
    f"ELSE stddev_samp({c}::DOUBLE) END AS s_{c}" for c in _SEARCH) + \
    " FROM applicant WHERE TARGET IS NOT NULL)"

STANDARDIZE_SQL = f"""
WITH {_STATS_CTE}
SELECT SK_ID_CURR, {", ".join(f"({c}::DOUBLE - m_{c}) / s_{c} AS z_{c}" for c in _SEARCH)}
FROM applicant, stats
"""

# Brute-force nearest neighbours: every receiver against every usable labelled donor.
_KNN_CTES = f"""{_STATS_CTE},
z AS (SELECT SK_ID_CURR, TARGET, EXT_SOURCE_1 AS e1, EXT_SOURCE_2 AS e2, EXT_SOURCE_3 AS e3,
      {", ".join(f"({c}::DOUBLE - m_{c}) / s_{c} AS z{i}" for i, c in enumerate(_SEARCH))}
      FROM applicant, stats),
recv AS (SELECT t.c, z.* FROM z, (VALUES (1), (2), (3)) t(c)
         WHERE (t.c = 1 AND e1 IS NULL) OR (t.c = 2 AND e2 IS NULL) OR (t.c = 3 AND e3 IS NULL)),
pairs AS (
  SELECT r.c, r.SK_ID_CURR AS rid, d.SK_ID_CURR AS did,
    CASE r.c WHEN 1 THEN d.e1 WHEN 2 THEN d.e2 ELSE d.e3 END AS val,
    {" + ".join(f"CASE WHEN r.z{i} IS NOT NULL AND d.z{i} IS NOT NULL THEN 1 ELSE 0 END" for i in range(6))} AS s,
    {" + ".join(f"coalesce(pow(r.z{i} - d.z{i}, 2), 0.0)" for i in range(6))} AS ss
  FROM recv r JOIN z d ON d.TARGET IS NOT NULL
   AND (CASE r.c WHEN 1 THEN d.e1 WHEN 2 THEN d.e2 ELSE d.e3 END) IS NOT NULL),
ranked AS (SELECT c, rid, val, row_number() OVER (PARTITION BY c, rid ORDER BY 6.0 / s * ss, did) AS rk
           FROM pairs WHERE s > 0),
fill AS (SELECT c, rid, least(greatest(avg(val), 0.0), 1.0) AS f FROM ranked WHERE rk <= 5 GROUP BY c, rid),
means AS (SELECT avg(EXT_SOURCE_1) AS a1, avg(EXT_SOURCE_2) AS a2, avg(EXT_SOURCE_3) AS a3
          FROM applicant WHERE TARGET IS NOT NULL),
knn AS (SELECT a.SK_ID_CURR,
  coalesce(a.EXT_SOURCE_1, f1.f, means.a1) AS EXT_SOURCE_1,
  coalesce(a.EXT_SOURCE_2, f2.f, means.a2) AS EXT_SOURCE_2,
  coalesce(a.EXT_SOURCE_3, f3.f, means.a3) AS EXT_SOURCE_3
  FROM applicant a CROSS JOIN means
  LEFT JOIN fill f1 ON f1.c = 1 AND f1.rid = a.SK_ID_CURR
  LEFT JOIN fill f2 ON f2.c = 2 AND f2.rid = a.SK_ID_CURR
  LEFT JOIN fill f3 ON f3.c = 3 AND f3.rid = a.SK_ID_CURR)"""

EXT_SOURCE_KNN_IMPUTE_SQL = f"WITH {_KNN_CTES} SELECT * FROM knn"

_emp = """emp AS (SELECT a.SK_ID_CURR, CASE WHEN a.DAYS_EMPLOYED IS NOT NULL THEN a.DAYS_EMPLOYED
  WHEN a.NAME_INCOME_TYPE IN ('Pensioner', 'Unemployed') THEN NULL ELSE (
    SELECT median(DAYS_EMPLOYED) FROM applicant WHERE TARGET IS NOT NULL AND DAYS_EMPLOYED IS NOT NULL
      AND DAYS_EMPLOYED < 365243) END AS DAYS_EMPLOYED FROM applicant a)"""

_IMPUTED_CTES = f"""{_KNN_CTES}, {_emp},
imp AS (SELECT a.* EXCLUDE (EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3, DAYS_EMPLOYED),
  k.EXT_SOURCE_1, k.EXT_SOURCE_2, k.EXT_SOURCE_3, e.DAYS_EMPLOYED,
  abs(a.DAYS_BIRTH::DOUBLE) / 365.25 AS age_y,
  CASE WHEN e.DAYS_EMPLOYED < 365243 THEN abs(e.DAYS_EMPLOYED) / 365.25 END AS emp_y
  FROM applicant a JOIN knn k USING (SK_ID_CURR) JOIN emp e USING (SK_ID_CURR))"""

_RISK_COLS = ", ".join(f"{_band_sql(src, edges, labels, fill)} AS {name}"
                       for name, (src, edges, labels, fill) in R.APPLICATION_BANDS.items())

APPLICANT_RISK_BANDS_SQL = f"WITH {_IMPUTED_CTES} SELECT SK_ID_CURR, {_RISK_COLS} FROM imp"


def _mode(col: str, excl: str = "") -> str:
    where = f"{col} IS NOT NULL" + (f" AND {col} <> '{excl}'" if excl else "")
    return (f"(SELECT {col} FROM imp WHERE {where} GROUP BY {col} ORDER BY count(*) DESC, {col} ASC "
            f"LIMIT 1)")


_prof = ", ".join(f"'{p}'" for p in R.PROFESSIONAL_OCCUPATIONS)
_high = ", ".join(f"'{p}'" for p in R.HIGH_EDUCATION)
_RECODE_COLS = f"""
  CASE WHEN NAME_INCOME_TYPE IN ('Working', 'Commercial associate') THEN 'Stable' ELSE 'Unstable' END AS IncomeType,
  CASE WHEN OCCUPATION_TYPE IS NULL THEN 'Unknown' WHEN OCCUPATION_TYPE IN ({_prof}) THEN 'Professional'
       ELSE 'Laborer' END AS OccupationType,
  coalesce(NAME_EDUCATION_TYPE, {_mode("NAME_EDUCATION_TYPE")}) AS EducationLevel,
  CASE WHEN CODE_GENDER IS NULL OR CODE_GENDER = 'XNA' THEN {_mode("CODE_GENDER", "XNA")}
       ELSE CODE_GENDER END AS Gender,
  CASE WHEN NAME_FAMILY_STATUS IS NULL OR NAME_FAMILY_STATUS = 'Unknown'
       THEN {_mode("NAME_FAMILY_STATUS", "Unknown")} ELSE NAME_FAMILY_STATUS END AS FamilyStatus,
  CASE WHEN age_y IS NULL THEN 'OldLowEdu'
       WHEN age_y <= (SELECT median(age_y) FROM imp) AND NAME_EDUCATION_TYPE IN ({_high}) THEN 'YoungHighEdu'
       WHEN age_y <= (SELECT median(age_y) FROM imp) THEN 'YoungLowEdu'
       WHEN NAME_EDUCATION_TYPE IN ({_high}) THEN 'OldHighEdu' ELSE 'OldLowEdu' END AS AgeEducation"""

APPLICATION_RECODES_SQL = f"WITH {_IMPUTED_CTES} SELECT SK_ID_CURR, {_RECODE_COLS} FROM imp"

_QEDGES_CTE = (f"qe AS (SELECT {_edges_sql('AMT_INCOME_TOTAL', 3)} AS inc, {_edges_sql('age_y', 4)} AS age, "
               f"{_edges_sql('emp_y', 4)} AS emp FROM imp)")
_QBAND_COLS = f"""
  {_qband_sql("AMT_INCOME_TOTAL", "qe.inc", R.INCOME_BRACKET[1])} AS IncomeBracket,
  coalesce({_qband_sql("age_y", "qe.age", R.AGE_BANDS[1])}, '{R.AGE_BANDS[2]}') AS Age,
  coalesce({_qband_sql("emp_y", "qe.emp", R.EMPLOYMENT_BANDS[1])}, '{R.EMPLOYMENT_BANDS[2]}') AS EmploymentYears"""

QUANTILE_BANDS_SQL = f"WITH {_IMPUTED_CTES}, {_QEDGES_CTE} SELECT SK_ID_CURR, {_QBAND_COLS} FROM imp, qe"

APPLICATION_FEATURES_SQL = f"""WITH {_IMPUTED_CTES}, {_QEDGES_CTE}
SELECT SK_ID_CURR, CASE WHEN TARGET = 0 THEN 'Repaid' WHEN TARGET = 1 THEN 'Defaulted' END AS LoanOutcome,
  {_RISK_COLS}, {_RECODE_COLS}, {_QBAND_COLS} FROM imp, qe"""

_SUMMARY_CTES = f"""inst AS ({INSTALLMENT_SUMMARY_SQL}), util AS ({UTILIZATION_SUMMARY_SQL}),
dlq AS ({DELINQUENCY_SUMMARY_SQL}), bur AS ({BUREAU_SUMMARY_SQL}), pri AS ({PRIOR_APPLICATION_SUMMARY_SQL})"""

_b = R.REPAYMENT_BANDS
_REPAYMENT_COLS = f"""
  {_band_sql("inst.on_time_rate", *_b["PaymentHistory"][1:])} AS PaymentHistory,
  {_band_sql("util.avg_utilization", *_b["CreditUtilization"][1:])} AS CreditUtilization,
  {_band_sql("dlq.max_dpd", *_b["DPD"][1:])} AS DPD,
  CASE WHEN dlq.active_contracts > 0 THEN 'Active' ELSE 'Inactive' END AS ContractStatus,
  CASE WHEN pri.prior_approved > 0 THEN 'Yes' ELSE 'No' END AS PriorLoanApproved,
  {_band_sql("pri.prior_refused", *_b["PrevRejected"][1:])} AS PrevRejected"""
_HISTORY_JOINS = """FROM applicant a LEFT JOIN inst USING (SK_ID_CURR) LEFT JOIN util USING (SK_ID_CURR)
  LEFT JOIN dlq USING (SK_ID_CURR) LEFT JOIN bur USING (SK_ID_CURR) LEFT JOIN pri USING (SK_ID_CURR)"""

REPAYMENT_BANDS_SQL = f"WITH {_SUMMARY_CTES} SELECT SK_ID_CURR, {_REPAYMENT_COLS} {_HISTORY_JOINS}"

_BUREAU_COLS = ", ".join(f"{_band_sql('bur.' + src, edges, labels, fill)} AS {name}"
                         for name, (src, edges, labels, fill) in R.BUREAU_BANDS.items())

BUREAU_BANDS_SQL = f"WITH {_SUMMARY_CTES} SELECT SK_ID_CURR, {_BUREAU_COLS} {_HISTORY_JOINS}"

_BQ_CTE = (f"bq AS (SELECT {_edges_sql('avg_credit_age', 4)} AS age, "
           f"{_edges_sql('CASE WHEN total_credits > 0 THEN closed_credits::DOUBLE / total_credits END', 4)} AS cls "
           f"FROM bur)")
_BQ_COLS = f"""
  coalesce({_qband_sql("bur.avg_credit_age", "bq.age", R.CREDIT_AGE_BANDS[1])}, '{R.CREDIT_AGE_BANDS[2]}') AS CreditAge,
  coalesce({_qband_sql("CASE WHEN bur.total_credits > 0 THEN bur.closed_credits::DOUBLE / bur.total_credits END",
                       "bq.cls", R.CLOSED_SHARE_BANDS[1])}, '{R.CLOSED_SHARE_BANDS[2]}') AS ClosedVsActive"""

BUREAU_QUANTILE_BANDS_SQL = f"WITH {_SUMMARY_CTES}, {_BQ_CTE} SELECT SK_ID_CURR, {_BQ_COLS} {_HISTORY_JOINS}, bq"

MODEL_TABLE_SQL = f"""WITH {_IMPUTED_CTES}, {_QEDGES_CTE}, {_SUMMARY_CTES}, {_BQ_CTE},
appf AS (SELECT SK_ID_CURR, CASE WHEN TARGET = 0 THEN 'Repaid' WHEN TARGET = 1 THEN 'Defaulted' END AS LoanOutcome,
  {_RISK_COLS}, {_RECODE_COLS}, {_QBAND_COLS} FROM imp, qe WHERE TARGET IS NOT NULL),
hist AS (SELECT SK_ID_CURR, {_REPAYMENT_COLS}, {_BUREAU_COLS}, {_BQ_COLS} {_HISTORY_JOINS}, bq)
SELECT SK_ID_CURR, LoanOutcome, {", ".join(R.MODEL_FEATURES)} FROM appf JOIN hist USING (SK_ID_CURR)"""


def _woe_sql(source: str, feature_states: dict[str, str], event: str) -> str:
    """WoE and IV rows of several features of ``source``; totals include null states."""
    long = " UNION ALL ".join(f"SELECT '{f}' AS feature, ({s})::VARCHAR AS state, {event} AS ev FROM src"
                              for f, s in feature_states.items())
    return f"""src AS ({source}), long AS ({long}),
cnt AS (SELECT feature, state, count(*) FILTER (WHERE ev = 1)::BIGINT AS n_defaults,
               count(*) FILTER (WHERE ev = 0)::BIGINT AS n_repaid FROM long GROUP BY feature, state),
sh AS (SELECT *, greatest(n_defaults::DOUBLE / sum(n_defaults) OVER (PARTITION BY feature), 1e-6) AS e,
              greatest(n_repaid::DOUBLE / sum(n_repaid) OVER (PARTITION BY feature), 1e-6) AS g FROM cnt),
woe AS (SELECT feature, state, n_defaults, n_repaid, round_even(ln(e / g), 4) AS woe,
               round_even((e - g) * ln(e / g), 4) AS iv_contribution FROM sh WHERE state IS NOT NULL)"""


_MT_WOE = _woe_sql(MODEL_TABLE_SQL, {f: f for f in R.MODEL_FEATURES},
                   "CASE LoanOutcome WHEN 'Defaulted' THEN 1 WHEN 'Repaid' THEN 0 END")

WOE_TABLE_SQL = f"WITH {_MT_WOE} SELECT * FROM woe"

_RATING = ("CASE WHEN iv < 0.02 THEN 'Useless' WHEN iv < 0.10 THEN 'Weak' WHEN iv < 0.30 THEN 'Medium' "
           "WHEN iv < 0.50 THEN 'Strong' ELSE 'Suspicious' END")

FEATURE_IV_SQL = (f"WITH {_MT_WOE}, iv AS (SELECT feature, sum(iv_contribution) AS iv FROM woe GROUP BY feature) "
                  f"SELECT feature, iv, {_RATING} AS rating FROM iv")

PAYMENT_HISTORY_WOE_SQL = f"""WITH {_woe_sql(
    f"WITH inst AS ({INSTALLMENT_SUMMARY_SQL}) SELECT a.TARGET, {_band_sql('inst.on_time_rate', *_b['PaymentHistory'][1:])} AS ph "
    "FROM applicant a LEFT JOIN inst USING (SK_ID_CURR) WHERE a.TARGET IS NOT NULL",
    {"PaymentHistory": "ph"}, "TARGET")}
SELECT state, n_defaults, n_repaid, woe, iv_contribution FROM woe"""

SCREEN_CATEGORICALS_SQL = f"""WITH {_woe_sql(
    "SELECT * FROM applicant WHERE TARGET IS NOT NULL",
    {"Gender": "CASE WHEN CODE_GENDER = 'XNA' THEN NULL ELSE CODE_GENDER END",
     "Education": "NAME_EDUCATION_TYPE", "FamilyStatus": "NAME_FAMILY_STATUS"}, "TARGET")},
iv AS (SELECT feature, sum(iv_contribution) AS iv, count(*)::INTEGER AS n_states FROM woe GROUP BY feature)
SELECT feature AS candidate, iv, n_states, {_RATING} AS rating FROM iv"""

RATE_BY_CATEGORY_SQL = f"""
WITH long AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, {c}::VARCHAR AS value, TARGET FROM applicant WHERE TARGET IS NOT NULL"
                                   for c in _CATEGORICAL + ["REGION_RATING_CLIENT"])}),
per AS (SELECT column_name, value, count(*)::BIGINT AS n, avg(TARGET::DOUBLE) AS rate FROM long
        WHERE value IS NOT NULL GROUP BY column_name, value),
sp AS (SELECT column_name, max(rate) FILTER (WHERE n > 100) - min(rate) FILTER (WHERE n > 100) AS spread
       FROM per GROUP BY column_name)
SELECT column_name, value, n, rate, spread,
  CASE WHEN spread >= 0.10 THEN 'Strong' WHEN spread >= 0.05 THEN 'Moderate' WHEN spread >= 0.03 THEN 'Weak'
       WHEN spread > 0 THEN 'Skip' ELSE 'Drop' END AS verdict
FROM per JOIN sp USING (column_name)
"""

_HUBS_CTE = f"""lab AS (SELECT * FROM applicant WHERE TARGET IS NOT NULL),
re AS (SELECT {_edges_sql('REGION_POPULATION_RELATIVE', 5)} AS e FROM lab),
hubs AS (SELECT SK_ID_CURR, TARGET, ORGANIZATION_TYPE AS organization,
  ({_qband_sql("REGION_POPULATION_RELATIVE", "re.e", ["0", "1", "2", "3", "4"])}) AS region,
  OCCUPATION_TYPE AS occupation FROM lab, re),
edges AS (SELECT SK_ID_CURR, 'organization' AS hub_type, organization AS hub, TARGET FROM hubs WHERE organization IS NOT NULL
  UNION ALL SELECT SK_ID_CURR, 'region', region, TARGET FROM hubs WHERE region IS NOT NULL
  UNION ALL SELECT SK_ID_CURR, 'occupation', occupation, TARGET FROM hubs WHERE occupation IS NOT NULL),
rates AS (SELECT hub_type, hub, count(*)::BIGINT AS members, avg(TARGET::DOUBLE) AS default_rate FROM edges
          GROUP BY hub_type, hub)"""

ATTRIBUTE_EDGES_SQL = f"WITH {_HUBS_CTE} SELECT SK_ID_CURR, hub_type, hub FROM edges"
HUB_RATES_SQL = f"WITH {_HUBS_CTE} SELECT * FROM rates"

_GRAPH_FEATURES = f"""gf AS (SELECT h.SK_ID_CURR,
  ((organization IS NOT NULL)::INTEGER + (region IS NOT NULL)::INTEGER + (occupation IS NOT NULL)::INTEGER) AS customer_degree,
  o.default_rate AS org_default_rate, r.default_rate AS region_default_rate
  FROM hubs h LEFT JOIN rates o ON o.hub_type = 'organization' AND o.hub = h.organization
  LEFT JOIN rates r ON r.hub_type = 'region' AND r.hub = h.region)"""
_PEERS = """peers AS (SELECT DISTINCT a.SK_ID_CURR AS me, b.SK_ID_CURR AS peer, b.TARGET
  FROM edges a JOIN edges b ON a.hub_type = b.hub_type AND a.hub = b.hub AND a.SK_ID_CURR <> b.SK_ID_CURR),
pr AS (SELECT h.SK_ID_CURR, count(p.peer)::BIGINT AS peers, avg(p.TARGET::DOUBLE) AS neighbor_default_rate
  FROM hubs h LEFT JOIN peers p ON p.me = h.SK_ID_CURR GROUP BY h.SK_ID_CURR)"""

GRAPH_FEATURES_SQL = f"WITH {_HUBS_CTE}, {_GRAPH_FEATURES} SELECT * FROM gf"
PEER_RATE_SQL = f"WITH {_HUBS_CTE}, {_PEERS} SELECT * FROM pr"

_g = R.GRAPH_BANDS
GRAPH_SUMMARY_SQL = f"""WITH {_HUBS_CTE}, {_GRAPH_FEATURES}, {_PEERS}
SELECT gf.SK_ID_CURR,
  {_band_sql("pr.neighbor_default_rate", *_g["NeighborRisk"][1:])} AS NeighborRisk,
  {_band_sql("gf.org_default_rate", *_g["OrgRisk"][1:])} AS OrgRisk,
  {_band_sql("gf.region_default_rate", *_g["RegionRisk"][1:])} AS RegionRisk,
  {_band_sql("gf.customer_degree", *_g["CustomerHub"][1:])} AS CustomerHub
FROM gf JOIN pr USING (SK_ID_CURR)"""


def statements() -> dict[str, str]:
    """Job name -> DuckDB statement."""
    return {
        "installment_summary": INSTALLMENT_SUMMARY_SQL,
        "utilization_summary": UTILIZATION_SUMMARY_SQL,
        "delinquency_summary": DELINQUENCY_SUMMARY_SQL,
        "bureau_summary": BUREAU_SUMMARY_SQL,
        "prior_application_summary": PRIOR_APPLICATION_SUMMARY_SQL,
        "outcome_label": OUTCOME_LABEL_SQL,
        "union_applications": UNION_APPLICATIONS_SQL,
        "base_rate": BASE_RATE_SQL,
        "distinct_count": DISTINCT_COUNT_SQL,
        "null_profile": NULL_PROFILE_SQL,
        "value_counts": VALUE_COUNTS_SQL,
        "describe_by_outcome": DESCRIBE_BY_OUTCOME_SQL,
        "employment_median_impute": EMPLOYMENT_MEDIAN_IMPUTE_SQL,
        "standardize": STANDARDIZE_SQL,
        "ext_source_knn_impute": EXT_SOURCE_KNN_IMPUTE_SQL,
        "applicant_risk_bands": APPLICANT_RISK_BANDS_SQL,
        "application_recodes": APPLICATION_RECODES_SQL,
        "quantile_bands": QUANTILE_BANDS_SQL,
        "application_features": APPLICATION_FEATURES_SQL,
        "repayment_bands": REPAYMENT_BANDS_SQL,
        "bureau_bands": BUREAU_BANDS_SQL,
        "bureau_quantile_bands": BUREAU_QUANTILE_BANDS_SQL,
        "model_table": MODEL_TABLE_SQL,
        "woe_table": WOE_TABLE_SQL,
        "feature_iv": FEATURE_IV_SQL,
        "payment_history_woe": PAYMENT_HISTORY_WOE_SQL,
        "screen_categoricals": SCREEN_CATEGORICALS_SQL,
        "rate_by_category": RATE_BY_CATEGORY_SQL,
        "attribute_edges": ATTRIBUTE_EDGES_SQL,
        "hub_rates": HUB_RATES_SQL,
        "graph_features": GRAPH_FEATURES_SQL,
        "peer_rate": PEER_RATE_SQL,
        "graph_summary": GRAPH_SUMMARY_SQL,
    }
