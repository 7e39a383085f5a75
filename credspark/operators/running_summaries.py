"""History summaries that grow with each delivery of new rows.

A summary's averages, sums and maxima are kept as parts that merge: sums, counts and maxima. A new
delivery is summed up alone and merged with what is stored; earlier rows are never read again.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from credspark.functions.scalars import floor_at_zero, guarded_ratio, is_true
from credspark.operators.rollups import KEY, RECENT_DAYS
from credspark.session import shared_dir


class Summary(NamedTuple):
    """How a summary is kept and read: parts to sum or maximise, and measures made of them."""

    sums: Mapping[str, Column]
    maxima: Mapping[str, Column]
    measures: Mapping[str, Column]


def _mean(part: str) -> Column:
    return F.when(F.col(f"{part}_n") > 0, F.col(part) / F.col(f"{part}_n"))


def _averaged(parts: Mapping[str, Column]) -> dict[str, Column]:
    """Each part's sum and the number of its values."""
    return {name: column for part, value in parts.items() for name, column in (
        (part, F.coalesce(value.cast("double"), F.lit(0.0))),
        (f"{part}_n", value.isNotNull().cast("long")))}


def _flag(test: Column) -> Column:
    return is_true(test).cast("long")


def summaries() -> dict[str, Summary]:
    """The five history summaries by table, with the measures of the roll-ups over whole tables."""
    paid, due = F.col("DAYS_ENTRY_PAYMENT"), F.col("DAYS_INSTALMENT")
    on_time = F.when(is_true(paid <= due), 1.0).otherwise(0.0)
    ratio = guarded_ratio("AMT_BALANCE", "AMT_CREDIT_LIMIT_ACTUAL")
    active, status = F.col("CREDIT_ACTIVE"), F.col("NAME_CONTRACT_STATUS")
    return {
        "installment_payment": Summary(
            {"rows": F.lit(1)} | _averaged({
                "on_time": on_time, "late": floor_at_zero(paid - due),
                "short": floor_at_zero(F.col("AMT_INSTALMENT") - F.col("AMT_PAYMENT")),
                "missed": F.when(is_true(F.col("AMT_PAYMENT") == 0), 1.0).otherwise(0.0),
                "recent": F.when(is_true(paid >= RECENT_DAYS), on_time)}), {},
            {"total_fills": F.col("rows"), "on_time_rate": _mean("on_time"),
             "avg_days_late": _mean("late"), "avg_shortfall": _mean("short"),
             "missed_payment_rate": _mean("missed"), "recent_on_time_rate": _mean("recent"),
             "payment_trend": _mean("recent") - _mean("on_time")}),
        "card_balance": Summary(
            _averaged({"used": ratio}), {"most_used": ratio},
            {"avg_utilization": _mean("used"), "max_utilization": F.col("most_used")}),
        "pos_balance": Summary(
            {"active": _flag(status == "Active")},
            {"dpd": F.col("SK_DPD"), "dpd_def": F.col("SK_DPD_DEF")},
            {"max_dpd": F.col("dpd"), "max_dpd_def": F.col("dpd_def"),
             "active_contracts": F.col("active")}),
        "bureau_credit": Summary(
            {"debt": F.coalesce("AMT_CREDIT_SUM_DEBT", F.lit(0.0)),
             "prolonged": F.coalesce("CNT_CREDIT_PROLONG", F.lit(0)),
             "active": _flag(active == "Active"), "closed": _flag(active == "Closed"),
             "known": active.isNotNull().cast("long"), "late": _flag(F.col("CREDIT_DAY_OVERDUE") > 0)}
            | _averaged({"days": F.abs("DAYS_CREDIT")}),
            {"overdue": F.col("CREDIT_DAY_OVERDUE"), "amount": F.col("AMT_CREDIT_MAX_OVERDUE")},
            {"max_days_overdue": F.col("overdue"), "max_overdue_amt": F.col("amount"),
             "total_debt": F.col("debt"), "total_prolonged": F.col("prolonged"),
             "active_credits": F.col("active"), "closed_credits": F.col("closed"),
             "total_credits": F.col("known"), "overdue_cnt": F.col("late"),
             "avg_credit_age": _mean("days")}),
        "prior_application": Summary(
            {"approved": _flag(status == "Approved"), "refused": _flag(status == "Refused"),
             "known": status.isNotNull().cast("long")}, {"day": F.col("DAYS_DECISION")},
            {"prior_approved": F.col("approved"), "prior_refused": F.col("refused"),
             "prior_total": F.col("known"), "days_last_app": F.col("day")}),
    }


class SummaryBook:
    """The stored summaries of one history table under a name that later sessions can open.

    Every delivery adds a version, kept under the delivery's own name. A delivery that is already
    in the book changes nothing.
    """

    def __init__(self, spark: SparkSession, name: str, summary: Summary) -> None:
        self._spark, self._summary = spark, summary
        self._path = f"{shared_dir(spark)}/summaries/{name}"

    def deliveries(self) -> list[str]:
        """The deliveries in the book, oldest first."""
        try:
            # Read from the names of folders; there is one for each delivery.
            rows = self._spark.read.parquet(self._path).select("place", "delivery").distinct()
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return [r["delivery"] for r in rows.orderBy("place").collect()]

    def _parts(self, delivery: str) -> DataFrame:
        rows = self._spark.read.parquet(self._path)
        return rows.where(F.col("delivery") == delivery).drop("place", "delivery")

    def add(self, rows: DataFrame, delivery: str) -> None:
        """Merge new rows into the newest version and store the result."""
        if not re.fullmatch(r"[A-Za-z][\w-]*", delivery):
            raise ValueError(f"a delivery is named by letters, digits, - and _: {delivery!r}")
        done = self.deliveries()
        if delivery in done:
            return
        sums, maxima = self._summary.sums, self._summary.maxima
        parts = rows.groupBy(KEY).agg(*[F.sum(c).alias(n) for n, c in sums.items()],
                                      *[F.max(c).alias(n) for n, c in maxima.items()])
        if done:
            parts = parts.unionByName(self._parts(done[-1])).groupBy(KEY).agg(
                *[F.sum(n).alias(n) for n in sums], *[F.max(n).alias(n) for n in maxima])
        parts.write.mode("append").parquet(
            f"{self._path}/place={len(done):06d}/delivery={delivery}")

    def measures(self, delivery: str | None = None) -> DataFrame:
        """The summary after a delivery, by default the newest."""
        if delivery is None:
            delivery = self.deliveries()[-1]
        return self._parts(delivery).select(
            KEY, *[column.alias(name) for name, column in self._summary.measures.items()])

    def changes(self, keys: DataFrame, before: str | None, after: str) -> DataFrame:
        """Each measure of the applicants in ``keys`` after two deliveries (``None``: none yet)."""
        names = list(self._summary.measures)

        def long(delivery: str, name: str) -> DataFrame:
            values = F.array(*[F.struct(F.lit(n).alias("measure"), F.col(n).cast("double").alias(name))
                               for n in names])
            wanted = self.measures(delivery).join(keys.select(KEY).distinct(), KEY, "left_semi")
            return wanted.select(KEY, F.inline(values))

        now = long(after, "after")
        if before is None:
            return now.select(KEY, "measure", F.lit(None).cast("double").alias("before"), "after")
        return now.join(long(before, "before"), [KEY, "measure"], "left").select(
            KEY, "measure", "before", "after")
