"""History roll-ups: one summary row per applicant present in a history table.

Each roll-up is a single ``groupBy(SK_ID_CURR).agg(...)`` over null-guarded expressions,
so Spark aggregates partially on the map side before the shuffle: an applicant who owns a
large share of the history rows arrives at the reducer as one partial row per map task,
not as all of its rows. Every row counts, repeated rows and split payments included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from credspark.functions.scalars import floor_at_zero, guarded_ratio, is_true

KEY = "SK_ID_CURR"
# Payments with a paid day at or after this offset count as recent.
RECENT_DAYS = -180


def _count_if(pred) -> F.Column:
    return F.sum(F.when(is_true(pred), 1).otherwise(0)).cast("long")


def installment_summary(installments: DataFrame, recent_days: int = RECENT_DAYS) -> DataFrame:
    """Punctuality and completeness of instalment payments per applicant.

    A row is on time when the paid day is on or before the due day; a null on either side
    counts as late. Lateness and shortfall are floored at 0 and skip null rows. A payment
    of exactly 0 is missed; a null payment is not. The recent rate covers rows paid on or
    after ``recent_days``; the trend is recent minus overall.
    """
    paid, due = F.col("DAYS_ENTRY_PAYMENT"), F.col("DAYS_INSTALMENT")
    on_time = F.when(is_true(paid <= due), 1.0).otherwise(0.0)
    recent = is_true(paid >= F.lit(recent_days))
    summary = installments.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("total_fills"),
        F.avg(on_time).alias("on_time_rate"),
        F.avg(floor_at_zero(paid - due)).alias("avg_days_late"),
        F.avg(floor_at_zero(F.col("AMT_INSTALMENT") - F.col("AMT_PAYMENT"))).alias("avg_shortfall"),
        F.avg(F.when(is_true(F.col("AMT_PAYMENT") == 0), 1.0).otherwise(0.0))
        .alias("missed_payment_rate"),
        F.avg(F.when(recent, on_time)).alias("recent_on_time_rate"),
    )
    return summary.select(
        KEY, "total_fills", "on_time_rate", "avg_days_late", "avg_shortfall",
        "missed_payment_rate", "recent_on_time_rate",
        (F.col("recent_on_time_rate") - F.col("on_time_rate")).alias("payment_trend"),
    )


def utilization_summary(cards: DataFrame) -> DataFrame:
    """Average and peak card utilisation (balance over limit) per applicant.

    A snapshot's ratio is balance / limit when the limit is positive, 0 when the limit is
    null, zero or negative, and null when the limit is positive but the balance is null.
    Ratios are not clipped.
    """
    ratio = guarded_ratio("AMT_BALANCE", "AMT_CREDIT_LIMIT_ACTUAL")
    return cards.groupBy(KEY).agg(
        F.avg(ratio).alias("avg_utilization"), F.max(ratio).alias("max_utilization")
    )


def delinquency_summary(pos: DataFrame) -> DataFrame:
    """Worst days past due and number of active monthly snapshots per applicant."""
    return pos.groupBy(KEY).agg(
        F.max("SK_DPD").cast("int").alias("max_dpd"),
        F.max("SK_DPD_DEF").cast("int").alias("max_dpd_def"),
        _count_if(F.col("NAME_CONTRACT_STATUS") == "Active").alias("active_contracts"),
    )


def bureau_summary(bureau: DataFrame) -> DataFrame:
    """Overdue, debt, prolongation and credit counts from other lenders per applicant.

    Debt and prolongation totals are 0, not null, when every value is null.
    """
    status = F.col("CREDIT_ACTIVE")
    return bureau.groupBy(KEY).agg(
        F.max("CREDIT_DAY_OVERDUE").cast("int").alias("max_days_overdue"),
        F.max("AMT_CREDIT_MAX_OVERDUE").alias("max_overdue_amt"),
        F.coalesce(F.sum("AMT_CREDIT_SUM_DEBT"), F.lit(0.0)).alias("total_debt"),
        F.coalesce(F.sum("CNT_CREDIT_PROLONG"), F.lit(0)).cast("long").alias("total_prolonged"),
        _count_if(status == "Active").alias("active_credits"),
        _count_if(status == "Closed").alias("closed_credits"),
        F.count(status).alias("total_credits"),
        _count_if(F.col("CREDIT_DAY_OVERDUE") > 0).alias("overdue_cnt"),
        F.avg(F.abs(F.col("DAYS_CREDIT").cast("double"))).alias("avg_credit_age"),
    )


def prior_application_summary(prior: DataFrame) -> DataFrame:
    """Approved, refused and total earlier applications and the latest decision day."""
    status = F.col("NAME_CONTRACT_STATUS")
    return prior.groupBy(KEY).agg(
        _count_if(status == "Approved").alias("prior_approved"),
        _count_if(status == "Refused").alias("prior_refused"),
        F.count(status).alias("prior_total"),
        F.max("DAYS_DECISION").cast("int").alias("days_last_app"),
    )


# DuckDB statements that state each roll-up over the raw tables.
INSTALLMENT_SUMMARY_SQL = """
SELECT SK_ID_CURR, count(*)::BIGINT AS total_fills,
  avg(CASE WHEN DAYS_ENTRY_PAYMENT <= DAYS_INSTALMENT THEN 1.0 ELSE 0.0 END) AS on_time_rate,
  avg(CASE WHEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT > 0 THEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT
           WHEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT <= 0 THEN 0.0 END) AS avg_days_late,
  avg(CASE WHEN AMT_INSTALMENT - AMT_PAYMENT > 0 THEN AMT_INSTALMENT - AMT_PAYMENT
           WHEN AMT_INSTALMENT - AMT_PAYMENT <= 0 THEN 0.0 END) AS avg_shortfall,
  avg(CASE WHEN AMT_PAYMENT = 0 THEN 1.0 ELSE 0.0 END) AS missed_payment_rate,
  avg(CASE WHEN DAYS_ENTRY_PAYMENT >= -180 THEN
      CASE WHEN DAYS_ENTRY_PAYMENT <= DAYS_INSTALMENT THEN 1.0 ELSE 0.0 END END) AS recent_on_time_rate,
  avg(CASE WHEN DAYS_ENTRY_PAYMENT >= -180 THEN
      CASE WHEN DAYS_ENTRY_PAYMENT <= DAYS_INSTALMENT THEN 1.0 ELSE 0.0 END END)
    - avg(CASE WHEN DAYS_ENTRY_PAYMENT <= DAYS_INSTALMENT THEN 1.0 ELSE 0.0 END) AS payment_trend
FROM installment_payment GROUP BY SK_ID_CURR
"""

UTILIZATION_SUMMARY_SQL = """
WITH r AS (SELECT SK_ID_CURR, CASE WHEN AMT_CREDIT_LIMIT_ACTUAL > 0
             THEN AMT_BALANCE / AMT_CREDIT_LIMIT_ACTUAL ELSE 0.0 END AS ratio FROM card_balance)
SELECT SK_ID_CURR, avg(ratio) AS avg_utilization, max(ratio) AS max_utilization
FROM r GROUP BY SK_ID_CURR
"""

DELINQUENCY_SUMMARY_SQL = """
SELECT SK_ID_CURR, max(SK_DPD)::INTEGER AS max_dpd, max(SK_DPD_DEF)::INTEGER AS max_dpd_def,
  count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Active')::BIGINT AS active_contracts
FROM pos_balance GROUP BY SK_ID_CURR
"""

BUREAU_SUMMARY_SQL = """
SELECT SK_ID_CURR, max(CREDIT_DAY_OVERDUE)::INTEGER AS max_days_overdue,
  max(AMT_CREDIT_MAX_OVERDUE) AS max_overdue_amt,
  coalesce(sum(AMT_CREDIT_SUM_DEBT), 0.0) AS total_debt,
  coalesce(sum(CNT_CREDIT_PROLONG), 0)::BIGINT AS total_prolonged,
  count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active')::BIGINT AS active_credits,
  count(*) FILTER (WHERE CREDIT_ACTIVE = 'Closed')::BIGINT AS closed_credits,
  count(CREDIT_ACTIVE)::BIGINT AS total_credits,
  count(*) FILTER (WHERE CREDIT_DAY_OVERDUE > 0)::BIGINT AS overdue_cnt,
  avg(abs(DAYS_CREDIT::DOUBLE)) AS avg_credit_age
FROM bureau_credit GROUP BY SK_ID_CURR
"""

PRIOR_APPLICATION_SUMMARY_SQL = """
SELECT SK_ID_CURR,
  count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved')::BIGINT AS prior_approved,
  count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused')::BIGINT AS prior_refused,
  count(NAME_CONTRACT_STATUS)::BIGINT AS prior_total,
  max(DAYS_DECISION)::INTEGER AS days_last_app
FROM prior_application GROUP BY SK_ID_CURR
"""


def monthly_bands(balance: DataFrame) -> DataFrame:
    """Each loan's delinquency band in each month: ``SK_ID_PREV, MONTHS_BALANCE, band``.

    The band is that of its most days past due in the month; rows whose month or days past due
    are null give none.
    """
    band = (F.when(F.col("dpd") <= 0, "None").when(F.col("dpd") <= 30, "Low")
            .when(F.col("dpd") <= 60, "Medium").otherwise("High"))
    return (balance.where("MONTHS_BALANCE is not null and SK_DPD is not null")
            .groupBy("SK_ID_PREV", "MONTHS_BALANCE").agg(F.max("SK_DPD").alias("dpd"))
            .select("SK_ID_PREV", "MONTHS_BALANCE", band.alias("band")))


def roll_rates(balance: DataFrame) -> DataFrame:
    """How loans move between delinquency bands from one month to the next.

    A move needs bands in two consecutive months. Returns ``from_band, to_band, moves, share``,
    the shares of each ``from_band`` summing to 1.
    """
    # One row for each month of a loan, so a window holds no more than the loan's term.
    loan = Window.partitionBy("SK_ID_PREV").orderBy("MONTHS_BALANCE")
    states = monthly_bands(balance).select(
        F.col("band").alias("from_band"), F.lead("band").over(loan).alias("to_band"),
        (F.lead("MONTHS_BALANCE").over(loan) - F.col("MONTHS_BALANCE")).alias("step"))
    moves = states.where("step = 1").groupBy("from_band", "to_band").agg(F.count(F.lit(1)).alias("moves"))
    share = F.col("moves") / F.sum("moves").over(Window.partitionBy("from_band"))
    return moves.withColumn("share", share)
