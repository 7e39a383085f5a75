"""Setting aside history rows that are repeated or belong to nobody known."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY, LOAN = "SK_ID_CURR", "SK_ID_PREV"
OWNER_RULES = ("repeated", "unknown_applicant")
LOAN_RULES = ("unknown_loan", "other_owner")


def broken_rules(rows: DataFrame, applicants: DataFrame, loans: DataFrame | None = None) -> DataFrame:
    """``rows`` with ``rules``, an array of the rules that each breaks.

    Of rows equal in every column all but one are ``repeated``. ``unknown_applicant``: the
    applicant is not in ``applicants``. With ``loans``, ``unknown_loan``: the loan is not there;
    ``other_owner``: it is, but belongs to others.
    """
    columns = rows.columns
    # Equal rows travel as one with their number, however many there are.
    counted = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    known = applicants.select(KEY, F.lit(True).alias("_known")).distinct()
    checked = counted.join(known, KEY, "left")
    broken = [F.when(F.col("_known").isNull(), "unknown_applicant")]
    if loans is not None:
        owners = loans.groupBy(LOAN).agg(F.collect_set(KEY).alias("_owners"))
        checked = checked.join(owners, LOAN, "left")
        broken += [F.when(F.col("_owners").isNull(), "unknown_loan"),
                   F.when(~F.array_contains("_owners", F.col(KEY)), "other_owner")]
    own = F.array_compact(F.array(*broken))
    copy = F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy")
    return checked.withColumn("_own", own).select(*columns, "_own", copy).select(
        *columns, F.when(F.col("_copy") > 1, F.concat(F.array(F.lit("repeated")), F.col("_own")))
        .otherwise(F.col("_own")).alias("rules"))


def rule_counts(checked: DataFrame, rules: tuple[str, ...]) -> DataFrame:
    """``rule, total_rows, bad_rows`` of :func:`broken_rules`, one row for each of ``rules``."""
    counts = checked.agg(F.count(F.lit(1)).alias("total_rows"), *[
        F.count_if(F.array_contains("rules", rule)).alias(rule) for rule in rules])
    return counts.select("total_rows", F.inline(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("bad_rows")) for rule in rules]))
    ).select("rule", "total_rows", "bad_rows")
