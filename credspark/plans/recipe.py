"""The loan recipe: which columns feed which features, with their edges and labels.

Operators know nothing about loans; this module holds the loan-specific constants. Fixed
bands are right-closed ``(lo, hi]``; the labels are names, not an order of size.
"""

from __future__ import annotations

# Outside-score bands: edges and labels shared by the three outside scores.
SCORE_EDGES = [0, 0.2, 0.35, 0.5, 0.65, 0.8, 1.01]
SCORE_LABELS = ["VeryHigh", "High", "MedHigh", "Medium", "Low", "VeryLow"]

# Application bands: feature -> (source column, edges, labels, fill).
APPLICATION_BANDS = {
    "ExtSource1Risk": ("EXT_SOURCE_1", SCORE_EDGES, SCORE_LABELS, "Unknown"),
    "ExtSource2Risk": ("EXT_SOURCE_2", SCORE_EDGES, SCORE_LABELS, "Unknown"),
    "ExtSource3Risk": ("EXT_SOURCE_3", SCORE_EDGES, SCORE_LABELS, "Unknown"),
    "AmtCredit": ("AMT_CREDIT", [0, 252000, 270000, 675000, 1125000, 1350000, 4100000],
                  ["MedHigh", "Med", "High", "MedLow", "VeryLow", "Low"], "Unknown"),
    "AmtGoodsPrice": ("AMT_GOODS_PRICE", [0, 171000, 270000, 450000, 454500, 675000, 4100000],
                      ["High", "Medium", "VeryHigh", "Low", "MedHigh", "VeryLow"], "Unknown"),
    "AmtReqCreditBureauMon": ("AMT_REQ_CREDIT_BUREAU_MON", [0, 1, 27],
                              ["Medium", "VeryLow"], "Unknown"),
}

# History bands: feature -> (summary column, edges, labels, fill).
REPAYMENT_BANDS = {
    "PaymentHistory": ("on_time_rate", [0, 0.5, 0.8, 1.01], ["Low", "Medium", "High"], "Unknown"),
    "CreditUtilization": ("avg_utilization", [-0.01, 0.30, 0.60, 0.90, 999],
                          ["Low", "Medium", "High", "MaxedOut"], "Low"),
    "DPD": ("max_dpd", [-1, 0, 30, 60, 999999], ["None", "Low", "Medium", "High"], "None"),
    "PrevRejected": ("prior_refused", [-1, 0, 1, 2, 999999],
                     ["None", "Once", "Twice", "Multiple"], "None"),
}
BUREAU_BANDS = {
    "DaysOverdue": ("max_days_overdue", [-1, 0, 30, 90, 999999],
                    ["None", "Low", "Medium", "High"], "None"),
    "MaxOverdue": ("max_overdue_amt", [-1, 0, 1000, 10000, 999999999],
                   ["None", "Low", "Medium", "High"], "None"),
    "DebtLoad": ("total_debt", [-1, 0, 50000, 200000, 999999999],
                 ["None", "Low", "Medium", "High"], "None"),
    "CreditProlonged": ("total_prolonged", [-1, 0, 1, 3, 999],
                        ["Never", "Once", "Several", "Many"], "Never"),
    "ActiveCredits": ("active_credits", [-1, 0, 1, 3, 999], ["None", "One", "Few", "Many"], "None"),
}
# Graph bands: feature -> (graph column, edges, labels, fill).
GRAPH_BANDS = {
    "NeighborRisk": ("neighbor_default_rate", [-0.01, 0.10, 0.20, 0.30, 1.01],
                     ["Low", "Medium", "High", "VeryHigh"], "Unknown"),
    "OrgRisk": ("org_default_rate", [-0.01, 0.15, 0.25, 1.01], ["Low", "Medium", "High"], "Unknown"),
    "RegionRisk": ("region_default_rate", [-0.01, 0.15, 0.25, 1.01],
                   ["Low", "Medium", "High"], "Unknown"),
    "CustomerHub": ("customer_degree", [-1, 2, 4, 999], ["Low", "Medium", "High"], "Unknown"),
}

# Quantile bands: feature -> (number of bands, labels, fill or None).
INCOME_BRACKET = (3, ["Low", "Medium", "High"], None)
AGE_BANDS = (4, ["Young", "MidAge", "MidOld", "Senior"], "MidAge")
EMPLOYMENT_BANDS = (4, ["Short", "MidShort", "MidLong", "Long"], "Short")
CREDIT_AGE_BANDS = (4, ["Short", "MedShort", "MedLong", "Long"], "Short")
CLOSED_SHARE_BANDS = (4, ["Low", "MedLow", "MedHigh", "High"], "Low")

# Recodes of raw application text.
STABLE_INCOME_TYPES = ["Working", "Commercial associate"]
PROFESSIONAL_OCCUPATIONS = ["Managers", "Core staff", "High skill tech staff", "Medicine staff",
                            "Accountants"]
HIGH_EDUCATION = ["Higher education", "Academic degree"]

OUTCOME = "LoanOutcome"
OUTCOME_STATES = ("Repaid", "Defaulted")

# The 28 model features, in model-table order.
MODEL_FEATURES = [
    "ExtSource1Risk", "ExtSource2Risk", "ExtSource3Risk", "AmtCredit", "AmtGoodsPrice",
    "AmtReqCreditBureauMon", "PaymentHistory", "CreditUtilization", "DPD", "ContractStatus",
    "PriorLoanApproved", "PrevRejected", "DaysOverdue", "MaxOverdue", "DebtLoad",
    "CreditProlonged", "ActiveCredits", "IncomeBracket", "Age", "EmploymentYears", "CreditAge",
    "ClosedVsActive", "IncomeType", "OccupationType", "EducationLevel", "Gender", "FamilyStatus",
    "AgeEducation",
]

# Naive-Bayes features (the model features without the eight demographic ones).
NAIVE_BAYES_FEATURES = [
    "ExtSource1Risk", "ExtSource2Risk", "ExtSource3Risk", "AmtCredit", "AmtGoodsPrice",
    "AmtReqCreditBureauMon", "PaymentHistory", "CreditUtilization", "DPD", "ContractStatus",
    "PriorLoanApproved", "PrevRejected", "DaysOverdue", "MaxOverdue", "DebtLoad",
    "CreditProlonged", "ActiveCredits", "IncomeBracket", "IncomeType", "OccupationType",
]


def _declared(labels, fill):
    return (["Unknown"] if fill == "Unknown" else []) + list(labels)


# Declared state order of each naive-Bayes feature: the code is the position in this list.
CODE_ORDER = {
    **{f: _declared(labels, fill) for f, (_, _, labels, fill) in APPLICATION_BANDS.items()},
    **{f: _declared(labels, fill) for f, (_, _, labels, fill) in REPAYMENT_BANDS.items()},
    **{f: _declared(labels, fill) for f, (_, _, labels, fill) in BUREAU_BANDS.items()},
    "ContractStatus": ["Inactive", "Active"],
    "PriorLoanApproved": ["No", "Yes"],
    "IncomeBracket": ["Low", "Medium", "High"],
    "IncomeType": ["Stable", "Unstable"],
    "OccupationType": ["Unknown", "Laborer", "Professional"],
}

# Smoothing constants tried by cross-validation.
ALPHAS = [0.01, 0.05, 0.1, 0.5, 1.0, 2.0, 5.0]
# Decision thresholds swept for naive Bayes, calibrated networks and raw networks.
NAIVE_BAYES_THRESHOLDS = [0.20, 0.25, 0.30, 0.35, 0.40, 0.45, 0.50, 0.55, 0.60]
CALIBRATED_THRESHOLDS = [0.04, 0.06, 0.08, 0.10, 0.12, 0.14, 0.16, 0.18, 0.20]
# Probability of default from which the network runs decline an applicant.
DECLINE_THRESHOLD = 0.12
RAW_THRESHOLDS = [0.10, 0.15, 0.20, 0.30, 0.35, 0.40, 0.45, 0.50, 0.55, 0.60]

# Candidate outcome parents checked by forward selection, in order.
PARENT_CANDIDATES = ["AmtGoodsPrice", "ExtSource1Risk", "ExtSource2Risk", "ExtSource3Risk"]
