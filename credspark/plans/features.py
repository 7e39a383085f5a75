"""Files to features: imputed applicants, banded application and history features, and
the 28-feature model table.

Statistics are fitted in few jobs: one exact-quantile pass for every quantile band and
median (application and bureau columns together), one pass for all modes, and one
distributed search for the imputed scores. Every applicant-level feature is then a single
projection of the imputed applicant table, and the five history summaries join on the
applicant key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credspark.functions.bins import cut_edges, cut_fixed
from credspark.functions.quantiles import quantile_edges, quantiles_long
from credspark.functions.scalars import EMPLOYED_SENTINEL, days_to_years, safe_ratio
from credspark.operators import rollups
from credspark.operators.impute import knn_impute, median_impute_employment
from credspark.operators.recodes import count_flag, modes, outcome_label, recode_membership
from credspark.plans import recipe as R
from credspark.session import cut_lineage

KEY = "SK_ID_CURR"


def _band(src, spec):
    _, edges, labels, fill = spec
    return F.coalesce(cut_fixed(src, edges, labels), F.lit(fill))


def imputed_applicant(applicant: DataFrame) -> DataFrame:
    """Applicants with outside scores filled by nearest neighbours and the employment
    start filled by the labelled median."""
    scores = knn_impute(applicant)
    base = median_impute_employment(applicant).drop("EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3")
    return base.join(scores, on=KEY, how="inner")


def employment_years(days_employed) -> F.Column:
    """Years employed from a day offset; the not-working sentinel and above become null."""
    d = F.col(days_employed) if isinstance(days_employed, str) else days_employed
    return days_to_years(F.when(d < EMPLOYED_SENTINEL, d))


def age_years() -> F.Column:
    return days_to_years("DAYS_BIRTH")


def _application_quantiles() -> dict:
    """Quantile count and value of each banded application column."""
    return {"income": (R.INCOME_BRACKET[0], F.col("AMT_INCOME_TOTAL")),
            "age": (R.AGE_BANDS[0], age_years()),
            "emp": (R.EMPLOYMENT_BANDS[0], employment_years("DAYS_EMPLOYED"))}


def _bureau_quantiles() -> dict:
    """Quantile count and value of each quartile-banded bureau column."""
    return {"age": (R.CREDIT_AGE_BANDS[0], F.col("avg_credit_age")),
            "closed": (R.CLOSED_SHARE_BANDS[0], closed_share())}


def _fit_quantiles(sources: list) -> dict:
    """Exact quantiles of several columns of several tables in one distributed pass.

    ``sources`` lists ``(prefix, table, {name: (q, column)})``. Returns
    ``{(prefix, name): {p: value}}`` at p = i / q for i = 0..q, each column over its own
    table's non-null values.
    """
    longs = []
    grids = {}
    for prefix, table, cols in sources:
        longs.append(table.select(F.explode(F.array(*[
            F.struct(F.lit(f"{prefix}.{nm}").alias("qname"), c.cast("double").alias("x"))
            for nm, (_, c) in cols.items()])).alias("_e")).select("_e.qname", "_e.x"))
        for nm, (q, _) in cols.items():
            grids[f"{prefix}.{nm}"] = [i / q for i in range(q + 1)]
    long = longs[0]
    for other in longs[1:]:
        long = long.unionByName(other)
    all_p = sorted({p for g in grids.values() for p in g})
    rows = quantiles_long(long, {"v": F.col("x")}, all_p, by=["qname"]).collect()
    out = {tuple(qn.split(".", 1)): {} for qn in grids}
    for r in rows:
        if r["p"] in grids[r["qname"]]:
            out[tuple(r["qname"].split(".", 1))][r["p"]] = r["value"]
    return out


def _application_stats(imputed: DataFrame, fitted: dict) -> dict:
    edges = {nm: sorted(set(fitted[("app", nm)].values())) for nm in _application_quantiles()}
    median_age = fitted[("app", "age")].get(0.5)
    mode_of = modes(imputed, {
        "edu": ("NAME_EDUCATION_TYPE", []),
        "gender": ("CODE_GENDER", ["XNA"]),
        "family": ("NAME_FAMILY_STATUS", ["Unknown"]),
    })
    return {"edges": edges, "median_age": median_age, "modes": mode_of}


def fit_model_statistics(imputed: DataFrame, bureau: DataFrame) -> tuple[dict, dict]:
    """Application statistics and bureau quartile edges, with one quantile pass for both."""
    fitted = _fit_quantiles([("app", imputed, _application_quantiles()),
                             ("bureau", bureau, _bureau_quantiles())])
    bureau_edges = {nm: sorted(set(fitted[("bureau", nm)].values())) for nm in _bureau_quantiles()}
    return _application_stats(imputed, fitted), bureau_edges


def fit_application_stats(imputed: DataFrame) -> dict:
    """All fitted statistics of the application features, over all applicants."""
    return _application_stats(imputed, _fit_quantiles([("app", imputed, _application_quantiles())]))


def risk_band_columns() -> list[F.Column]:
    return [_band(F.col(spec[0]), spec).alias(name) for name, spec in R.APPLICATION_BANDS.items()]


def recode_columns(stats: dict) -> list[F.Column]:
    m = stats["modes"]
    edu, gender, family = (F.col("NAME_EDUCATION_TYPE"), F.col("CODE_GENDER"),
                           F.col("NAME_FAMILY_STATUS"))
    age = age_years()
    young = age <= F.lit(stats["median_age"])
    high = F.coalesce(edu.isin(R.HIGH_EDUCATION), F.lit(False))
    age_edu = (F.when(age.isNull(), F.lit("OldLowEdu"))
               .when(young & high, "YoungHighEdu").when(young, "YoungLowEdu")
               .when(high, "OldHighEdu").otherwise("OldLowEdu"))
    return [
        recode_membership("NAME_INCOME_TYPE", R.STABLE_INCOME_TYPES, "Stable", "Unstable")
        .alias("IncomeType"),
        recode_membership("OCCUPATION_TYPE", R.PROFESSIONAL_OCCUPATIONS, "Professional",
                          "Laborer", null_label="Unknown").alias("OccupationType"),
        F.coalesce(edu, F.lit(m["edu"])).alias("EducationLevel"),
        F.when(gender.isNull() | (gender == "XNA"), F.lit(m["gender"])).otherwise(gender)
        .alias("Gender"),
        F.when(family.isNull() | (family == "Unknown"), F.lit(m["family"])).otherwise(family)
        .alias("FamilyStatus"),
        age_edu.alias("AgeEducation"),
    ]


def quantile_band_columns(stats: dict) -> list[F.Column]:
    e = stats["edges"]
    _, inc_labels, _ = R.INCOME_BRACKET
    _, age_labels, age_fill = R.AGE_BANDS
    _, emp_labels, emp_fill = R.EMPLOYMENT_BANDS
    return [
        cut_edges(F.col("AMT_INCOME_TOTAL"), e["income"], inc_labels).alias("IncomeBracket"),
        F.coalesce(cut_edges(age_years(), e["age"], age_labels), F.lit(age_fill)).alias("Age"),
        F.coalesce(cut_edges(employment_years("DAYS_EMPLOYED"), e["emp"], emp_labels),
                   F.lit(emp_fill)).alias("EmploymentYears"),
    ]


APPLICATION_FEATURES = ["ExtSource1Risk", "ExtSource2Risk", "ExtSource3Risk", "AmtCredit",
                        "AmtGoodsPrice", "AmtReqCreditBureauMon", "IncomeType", "OccupationType",
                        "EducationLevel", "Gender", "FamilyStatus", "AgeEducation",
                        "IncomeBracket", "Age", "EmploymentYears"]


def application_features(applicant: DataFrame, imputed: DataFrame | None = None,
                         stats: dict | None = None) -> DataFrame:
    """Outcome label and the 15 application features for every applicant, in one projection."""
    imputed = imputed_applicant(applicant) if imputed is None else imputed
    stats = fit_application_stats(imputed) if stats is None else stats
    return imputed.select(KEY, *application_columns(stats))


def application_columns(stats: dict) -> list[F.Column]:
    """The outcome label and the 15 application features of an imputed applicant row."""
    return [outcome_label("TARGET").alias(R.OUTCOME), *risk_band_columns(),
            *recode_columns(stats), *quantile_band_columns(stats)]


# ---------------------------------------------------------------------------
# History features
# ---------------------------------------------------------------------------

def history_summaries(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        "installment": rollups.installment_summary(tables["installment_payment"]),
        "utilization": rollups.utilization_summary(tables["card_balance"]),
        "delinquency": rollups.delinquency_summary(tables["pos_balance"]),
        "bureau": rollups.bureau_summary(tables["bureau_credit"]),
        "prior": rollups.prior_application_summary(tables["prior_application"]),
    }


def repayment_bands(applicant: DataFrame, s: dict[str, DataFrame]) -> DataFrame:
    """Banded repayment features per applicant, with fills for missing history."""
    keys = applicant.select(KEY)
    j = (keys.join(s["installment"].select(KEY, "on_time_rate"), KEY, "left")
         .join(s["utilization"].select(KEY, "avg_utilization"), KEY, "left")
         .join(s["delinquency"].select(KEY, "max_dpd", "active_contracts"), KEY, "left")
         .join(s["prior"].select(KEY, "prior_approved", "prior_refused"), KEY, "left"))
    return j.select(KEY, *repayment_columns())


def repayment_columns() -> list[F.Column]:
    b = R.REPAYMENT_BANDS
    return [
        _band(F.col("on_time_rate"), b["PaymentHistory"]).alias("PaymentHistory"),
        _band(F.col("avg_utilization"), b["CreditUtilization"]).alias("CreditUtilization"),
        _band(F.col("max_dpd"), b["DPD"]).alias("DPD"),
        count_flag("active_contracts", "Active", "Inactive").alias("ContractStatus"),
        count_flag("prior_approved", "Yes", "No").alias("PriorLoanApproved"),
        _band(F.col("prior_refused"), b["PrevRejected"]).alias("PrevRejected"),
    ]


def bureau_bands(applicant: DataFrame, bureau: DataFrame) -> DataFrame:
    """Banded bureau features per applicant; applicants without bureau rows take fills."""
    j = applicant.select(KEY).join(bureau, KEY, "left")
    return j.select(KEY, *bureau_columns())


def bureau_columns() -> list[F.Column]:
    return [_band(F.col(spec[0]), spec).alias(name) for name, spec in R.BUREAU_BANDS.items()]


def closed_share() -> F.Column:
    return safe_ratio("closed_credits", "total_credits")


def bureau_quantile_bands(applicant: DataFrame, bureau: DataFrame,
                          edges: dict | None = None) -> DataFrame:
    """Quartile bands of credit age and closed share, fitted on all bureau owners."""
    if edges is None:
        edges = quantile_edges(bureau, {"age": F.col("avg_credit_age"), "closed": closed_share()},
                               {"age": R.CREDIT_AGE_BANDS[0], "closed": R.CLOSED_SHARE_BANDS[0]})
    j = applicant.select(KEY).join(bureau.select(KEY, "avg_credit_age", "closed_credits",
                                                 "total_credits"), KEY, "left")
    return j.select(KEY, *bureau_quantile_columns(edges))


def bureau_quantile_columns(edges: dict) -> list[F.Column]:
    _, age_labels, age_fill = R.CREDIT_AGE_BANDS
    _, cls_labels, cls_fill = R.CLOSED_SHARE_BANDS
    return [
        F.coalesce(cut_edges(F.col("avg_credit_age"), edges["age"], age_labels),
                   F.lit(age_fill)).alias("CreditAge"),
        F.coalesce(cut_edges(closed_share(), edges["closed"], cls_labels),
                   F.lit(cls_fill)).alias("ClosedVsActive"),
    ]


def loan_feature_table(tables: dict[str, DataFrame]) -> DataFrame:
    """One wide row per applicant: imputed application fields, the derived features, the
    numeric history summaries and the banded history features, filled.

    Each history table is read once: its summary joins once, and its bands are columns of the
    joined row. The bureau summary, on which quartiles are fitted before, is checkpointed.
    """
    summaries = history_summaries(tables)
    summaries["bureau"] = cut_lineage(summaries["bureau"])
    imputed = imputed_applicant(tables["applicant"])
    stats, edges = fit_model_statistics(imputed, summaries["bureau"])
    wide = imputed
    for name in ("installment", "utilization", "delinquency", "bureau", "prior"):
        wide = wide.join(summaries[name], KEY, "left")
    history = [c for c in wide.columns if c not in imputed.columns]
    return wide.select(*imputed.columns, *application_columns(stats), *history, *repayment_columns(),
                       *bureau_columns(), *bureau_quantile_columns(edges))


def banded_applicants(tables: dict[str, DataFrame]) -> DataFrame:
    """The outcome (null while unknown) and the 28 model features of every applicant."""
    return loan_feature_table(tables).select(KEY, R.OUTCOME, *R.MODEL_FEATURES)


def model_table(tables: dict[str, DataFrame]) -> DataFrame:
    """The 28-feature model table: one row per labelled applicant with its outcome.

    Unlabelled applicants take part in every fitted quantile, median and mode.
    """
    return banded_applicants(tables).where(F.col(R.OUTCOME).isNotNull())
