"""What loan histories say over time: as-of states, time to arrears, overlaps and courses.

Snapshots are first reduced to one row for each applicant or loan and month or day. What follows
works on such calendars, whose length does not grow with the number of rows, so an applicant or
loan with very many rows is no heavier than another.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from credspark.operators.rollups import monthly_bands

KEY, LOAN = "SK_ID_CURR", "SK_ID_PREV"


def _monthly_states(balance: DataFrame, prefix: str) -> DataFrame:
    """Each applicant's months as an array of ``month, loans, dpd``."""
    loans = (balance.where("MONTHS_BALANCE is not null").groupBy(KEY, "MONTHS_BALANCE", LOAN)
             .agg(F.max("SK_DPD").alias("dpd")))
    months = loans.groupBy(KEY, "MONTHS_BALANCE").agg(
        F.count(F.lit(1)).alias("loans"), F.max("dpd").alias("dpd"))
    return months.groupBy(KEY).agg(F.collect_list(F.struct(
        F.col("MONTHS_BALANCE").alias("month"), "loans", "dpd")).alias(f"_{prefix}"))


def state_at_application(prior: DataFrame, balances: dict[str, DataFrame]) -> DataFrame:
    """What monthly snapshots showed of an applicant's loans when each earlier application was
    decided.

    A snapshot of month ``m`` is known from day ``30 (m + 1)`` on. For each named balance table:
    ``<name>_month``, the latest month known by then, ``<name>_loans``, its loans, and
    ``<name>_dpd``, their most days past due. Without a known month or a day of decision, month
    and days are null and there are no loans.
    """
    known_month = F.floor(F.col("DAYS_DECISION") / 30) - 1
    rows = prior.select(LOAN, KEY, known_month.alias("_known"))
    for name, balance in balances.items():
        latest = F.array_max(F.filter(f"_{name}", lambda s: s["month"] <= F.col("_known")))
        rows = rows.join(_monthly_states(balance, name), KEY, "left").withColumn(f"_{name}", latest)
    return rows.select(LOAN, KEY, *[column for name in balances for column in (
        F.col(f"_{name}.month").alias(f"{name}_month"),
        F.coalesce(F.col(f"_{name}.loans"), F.lit(0)).cast("long").alias(f"{name}_loans"),
        F.col(f"_{name}.dpd").alias(f"{name}_dpd"))])


def time_to_arrears(balance: DataFrame, late_days: int = 30) -> DataFrame:
    """Share of loans still free of arrears by months since their first snapshot.

    A loan is in arrears from its first month of ``late_days`` or more past due; one that never
    is counts up to its last snapshot and then leaves (the Kaplan-Meier estimate). Returns
    ``age, at_risk, arrears, share_free`` for every age up to the highest.
    """
    month = F.col("MONTHS_BALANCE")
    loans = balance.where(month.isNotNull()).groupBy(LOAN).agg(
        F.min(month).alias("first"), F.max(month).alias("last"),
        F.min(F.when(F.col("SK_DPD") >= late_days, month)).alias("late"))
    ends = (loans.select((F.coalesce("late", "last") - F.col("first")).alias("age"),
                         F.col("late").isNotNull().cast("long").alias("late"))
            .groupBy("age").agg(F.count(F.lit(1)).alias("ended"), F.sum("late").alias("arrears")))
    ages = ends.agg(F.explode(F.sequence(F.lit(0), F.max("age"))).alias("age"))
    # From here on there is one row for each age in months.
    every = ages.join(ends, "age", "left").na.fill(0)
    later = Window.orderBy(F.desc("age"))
    sooner = Window.orderBy("age")
    risk = every.withColumn("at_risk", F.sum("ended").over(later))
    free = F.product(1 - F.col("arrears") / F.col("at_risk")).over(sooner)
    return risk.select("age", "at_risk", "arrears", free.alias("share_free"))


def open_credit_overlap(bureau: DataFrame) -> DataFrame:
    """The most credits, and the largest total credit, that an applicant had open on one day.

    A credit is open from ``DAYS_CREDIT`` to ``DAYS_CREDIT_ENDDATE``, both included: without end
    if that is null, for one day if it lies before the start. Credits without a start are left
    out, null amounts count as 0. Returns ``max_open``, the first such day and ``max_amount``.
    """
    start = F.col("DAYS_CREDIT")
    # Exact sums: what opening a credit adds, closing it takes away.
    amount = F.coalesce(F.col("AMT_CREDIT_SUM"), F.lit(0.0)).cast("decimal(28,4)")
    after = F.greatest(F.floor("DAYS_CREDIT_ENDDATE").cast("int"), start) + 1
    changes = F.array(
        F.struct(start.alias("day"), F.lit(1).alias("open"), amount.alias("amount")),
        F.struct(F.when(F.col("DAYS_CREDIT_ENDDATE").isNotNull(), after).alias("day"),
                 F.lit(-1).alias("open"), (-amount).cast("decimal(28,4)").alias("amount")))
    days = (bureau.where(start.isNotNull()).select(KEY, F.explode(changes).alias("c"))
            .where("c.day is not null").groupBy(KEY, "c.day")
            .agg(F.sum("c.open").alias("open"), F.sum("c.amount").alias("amount")))
    so_far = Window.partitionBy(KEY).orderBy("day")
    running = days.select(KEY, "day", F.sum("open").over(so_far).alias("open"),
                          F.sum("amount").over(so_far).alias("amount")).where("open > 0")
    most = F.max(F.struct("open", (-F.col("day")).alias("before")))
    return running.groupBy(KEY).agg(most.alias("most"), F.max("amount").alias("amount")).select(
        KEY, F.col("most.open").alias("max_open"), (-F.col("most.before")).alias("max_open_day"),
        F.col("amount").cast("double").alias("max_amount"))


#: A letter for each delinquency band, to write a loan's course as a word.
_LETTERS = {"None": "N", "Low": "L", "Medium": "M", "High": "H"}


def payment_patterns(balance: DataFrame, min_share: float = 0.01, longest: int = 4) -> DataFrame:
    """Sequences of delinquency bands that many loans pass through, others in between or not.

    A loan's course is its monthly bands in order, equal neighbours merged. Returns ``pattern``
    (2 to ``longest`` bands, neighbours different), ``loans`` that show it and their ``share``,
    from ``min_share`` on.
    """
    letter = F.create_map(*[F.lit(x) for pair in _LETTERS.items() for x in pair])
    courses = monthly_bands(balance).groupBy(LOAN).agg(F.array_sort(F.collect_list(
        F.struct("MONTHS_BALANCE", letter[F.col("band")].alias("letter")))).alias("months"))
    word = F.array_join(F.transform("months", lambda m: m["letter"]), "")
    # Few different courses remain; only these are compared with the patterns.
    counted = (courses.select(F.regexp_replace(word, r"(.)\1+", "$1").alias("course"))
               .groupBy("course").agg(F.count(F.lit(1)).alias("loans")))
    patterns = [p for n in range(2, longest + 1) for p in product(_LETTERS, repeat=n)
                if all(a != b for a, b in zip(p, p[1:]))]
    entries = F.array(*[F.struct(
        F.array(*map(F.lit, p)).alias("pattern"),
        F.lit("%" + "%".join(_LETTERS[b] for b in p) + "%").alias("like")) for p in patterns])
    shown = (counted.select("loans", "course", F.explode(entries).alias("e"))
             .where("course like e.like").groupBy(F.col("e.pattern").alias("pattern"))
             .agg(F.sum("loans").alias("loans")))
    total = counted.agg(F.sum("loans").alias("total"))
    return (shown.crossJoin(F.broadcast(total))  # one row
            .select("pattern", "loans", (F.col("loans") / F.col("total")).alias("share"))
            .where(F.col("share") >= min_share))
