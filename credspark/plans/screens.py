"""Screening recipe: candidate columns for the information-value screens, the interaction
screen and automatic binning, all derived from labelled applicants and their summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credspark.functions.scalars import days_to_years, null_if_equal, safe_ratio
from credspark.operators import rollups
from credspark.operators.impute import median_impute_employment
from credspark.operators.screening import candidate_states, interaction_screen, screen
from credspark.plans.features import employment_years
from credspark.session import store

KEY = "SK_ID_CURR"
EVENT = "TARGET"

# Screens in report order, each with its numeric and categorical candidates.
SECTIONS = ["ratios", "demographics", "categoricals", "installments", "bureau", "prior_applications"]


def _candidates():
    return {
        "ratios": ({
            "DebtToIncome": safe_ratio("AMT_CREDIT", "AMT_INCOME_TOTAL"),
            "AnnuityToIncome": safe_ratio("AMT_ANNUITY", "AMT_INCOME_TOTAL"),
            "LoanToValue": safe_ratio("AMT_CREDIT", "AMT_GOODS_PRICE"),
            "IncomePerFamilyMember": safe_ratio("AMT_INCOME_TOTAL", "CNT_FAM_MEMBERS"),
        }, {}),
        "demographics": ({
            "Age": days_to_years("DAYS_BIRTH"),
            "EmploymentYears": employment_years("DAYS_EMPLOYED"),
        }, {}),
        "categoricals": ({}, {
            "Gender": null_if_equal("CODE_GENDER", "XNA"),
            "Education": F.col("NAME_EDUCATION_TYPE"),
            "FamilyStatus": F.col("NAME_FAMILY_STATUS"),
        }),
        "installments": ({c: F.col(c) for c in
                          ["avg_days_late", "avg_shortfall", "missed_payment_rate", "payment_trend"]}, {}),
        "bureau": ({
            "OverdueRatio": safe_ratio("overdue_cnt", "total_credits"),
            "CreditAgeYears": F.col("avg_credit_age") / F.lit(365.25),
            "ClosedRatio": safe_ratio("closed_credits", "total_credits"),
        }, {}),
        "prior_applications": ({
            "ApprovalRate": safe_ratio("prior_approved", "prior_total"),
            "DaysSinceLastApp": days_to_years("days_last_app"),
        }, {}),
    }


def screening_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Labelled applicants (employment start imputed) with their instalment, bureau and
    earlier-application summaries; nulls where an applicant has no history.

    The rows are stored, since every screen passes over them for its quartiles and again for its
    counts, and would roll up the histories each time."""
    app = median_impute_employment(tables["applicant"]).where(F.col("TARGET").isNotNull())
    inst = rollups.installment_summary(tables["installment_payment"])
    bur = rollups.bureau_summary(tables["bureau_credit"])
    prior = rollups.prior_application_summary(tables["prior_application"])
    joined = app.join(inst, KEY, "left").join(bur, KEY, "left").join(prior, KEY, "left")
    return store(joined, "screening_rows")


def run_screen(rows: DataFrame, section: str) -> DataFrame:
    """``(candidate, iv, n_states, rating)`` for one screen."""
    numeric, categorical = _candidates()[section]
    return screen(rows, F.col(EVENT), numeric, categorical)


# Interaction candidates in list order: output name -> (screen, candidate).
INTERACTION_CANDIDATES = [
    ("Age", "demographics", "Age"),
    ("EmploymentYears", "demographics", "EmploymentYears"),
    ("CreditAge", "bureau", "CreditAgeYears"),
    ("ClosedVsActive", "bureau", "ClosedRatio"),
    ("LoanToValue", "ratios", "LoanToValue"),
    ("EducationLevel", "categoricals", "Education"),
    ("Gender", "categoricals", "Gender"),
    ("AvgDaysLate", "installments", "avg_days_late"),
    ("AvgShortfall", "installments", "avg_shortfall"),
    ("ApprovalRate", "prior_applications", "ApprovalRate"),
    ("FamilyStatus", "categoricals", "FamilyStatus"),
]


def run_interactions(rows: DataFrame, top_n: int = 20):
    """The top pairs of interaction candidates and the per-state WoE of those pairs."""
    cands = _candidates()
    numeric, categorical = {}, {}
    for name, sec, cand in INTERACTION_CANDIDATES:
        num, cat = cands[sec]
        if cand in num:
            numeric[name] = num[cand]
        else:
            categorical[name] = cat[cand]
    states = candidate_states(rows, numeric, categorical)
    ordered = {name: states[name] for name, _, _ in INTERACTION_CANDIDATES if name in states}
    return interaction_screen(rows, F.col(EVENT), ordered, top_n=top_n)


# Columns banded automatically, from the application and summary tables.
AUTO_BIN_COLUMNS = ["DAYS_BIRTH", "DAYS_EMPLOYED", "AMT_CREDIT", "AMT_ANNUITY", "AMT_INCOME_TOTAL",
                    "AMT_GOODS_PRICE", "DEF_30_CNT_SOCIAL_CIRCLE", "DEF_60_CNT_SOCIAL_CIRCLE",
                    "AMT_REQ_CREDIT_BUREAU_MON", "AMT_REQ_CREDIT_BUREAU_QRT", "on_time_rate",
                    "avg_utilization", "max_days_overdue", "prior_refused", "active_credits"]


def auto_bin_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Labelled applicants with their summary values (null where absent)."""
    app = tables["applicant"].where(F.col("TARGET").isNotNull())
    return (app.join(rollups.installment_summary(tables["installment_payment"]).select(KEY, "on_time_rate"),
                     KEY, "left")
            .join(rollups.utilization_summary(tables["card_balance"]).select(KEY, "avg_utilization"),
                  KEY, "left")
            .join(rollups.bureau_summary(tables["bureau_credit"])
                  .select(KEY, "max_days_overdue", "active_credits"), KEY, "left")
            .join(rollups.prior_application_summary(tables["prior_application"])
                  .select(KEY, "prior_refused"), KEY, "left"))
