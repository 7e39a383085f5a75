"""Named jobs over loan books: what histories say over time, segments, scorecards and audits.

Each function takes a SparkSession and the folder of the loan tables and returns a DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credspark.operators import evaluation, graph, histories
from credspark.operators.scorecard import fit_scorecard
from credspark.operators.segments import risk_segments as segments_of
from credspark.operators.sketches import grouped_quantiles, sketch_amounts
from credspark.plans import recipe as R
from credspark.plans.catalog import KEY, classify, stored_model_table, woe_table
from credspark.session import publish, store, table_path
from credspark.sources import row_audit
from credspark.sources.loan_tables import HISTORY_TABLES, SCHEMAS, read_tables
from credspark.streaming.arrears import current_arrears, watch_arrears


def state_at_application(spark: SparkSession, folder: str) -> DataFrame:
    """What was known of an applicant's running loans at each earlier application."""
    t = read_tables(spark, folder, ["prior_application", "card_balance", "pos_balance"])
    return histories.state_at_application(
        t["prior_application"], {"card": t["card_balance"], "pos": t["pos_balance"]})


def _by_product(spark: SparkSession, folder: str, report) -> DataFrame:
    t = read_tables(spark, folder, ["pos_balance", "card_balance"])
    parts = [report(t[f"{name}_balance"]).select(F.lit(name).alias("product"), "*")
             for name in ("pos", "card")]
    return parts[0].unionByName(parts[1])


def time_to_arrears(spark: SparkSession, folder: str) -> DataFrame:
    """Share of loans not yet 30 days late by months since their first snapshot."""
    return _by_product(spark, folder, histories.time_to_arrears)


def payment_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Sequences of delinquency bands that at least 1% of a product's loans pass through."""
    return _by_product(spark, folder, histories.payment_patterns)


def open_credit_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """The most bureau credits and the largest total credit open on one day."""
    return histories.open_credit_overlap(
        read_tables(spark, folder, ["bureau_credit"])["bureau_credit"])


def arrears_watch(spark: SparkSession, folder: str) -> DataFrame:
    """What each loan owes on its instalments, kept up while payments arrive as a stream."""
    # As a pattern, so that the table may be one file or a folder of files.
    payments = (spark.readStream.schema(SCHEMAS["installment_payment"])
                .parquet(f"{folder.rstrip('/')}/installment_payment.parquet*"))
    place = table_path(spark, "arrears")
    watch_arrears(payments, place, once=True).awaitTermination()
    return current_arrears(spark, place)


def risk_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Up to eight segments of applicants with different default rates, and their conditions."""
    return segments_of(stored_model_table(spark, folder), R.MODEL_FEATURES,
                       F.col(R.OUTCOME) == R.OUTCOME_STATES[1])


def scorecard_fit(spark: SparkSession, folder: str) -> DataFrame:
    """A scorecard over the model features, published as ``scorecard``."""
    defaulted = F.col(R.OUTCOME) == R.OUTCOME_STATES[1]
    rows = stored_model_table(spark, folder).withColumn("label", defaulted.cast("int"))
    return publish(fit_scorecard(rows, R.MODEL_FEATURES, woe_table(spark, folder)), "scorecard")


FAIRNESS_ATTRIBUTES = ("Gender", "Age", "EducationLevel", "FamilyStatus")


def fairness_report(spark: SparkSession, folder: str) -> DataFrame:
    """How the naive-Bayes decisions treat applicants by gender, age, education and family."""
    states = stored_model_table(spark, folder).select(KEY, *FAIRNESS_ATTRIBUTES)
    return evaluation.fairness_report(classify(spark, folder).join(states, KEY),
                                      FAIRNESS_ATTRIBUTES)


def hub_risk_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Risk of new applicants, passed on from labelled ones through shared hubs."""
    return graph.spread_risk(read_tables(spark, folder, ["applicant"])["applicant"])


SKETCH_DIMENSIONS = ("NAME_INCOME_TYPE", "NAME_EDUCATION_TYPE", "REGION_RATING_CLIENT")
SKETCH_AMOUNTS = ("AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY")


def amount_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """Quantiles of income, loan and annuity for every grouping, from published sketches."""
    applicant = read_tables(spark, folder, ["applicant"])["applicant"]
    sketches = publish(sketch_amounts(applicant, SKETCH_DIMENSIONS, SKETCH_AMOUNTS),
                       "amount_sketches")
    return grouped_quantiles(sketches, SKETCH_DIMENSIONS, {"p10": 0.1, "p50": 0.5, "p90": 0.9})


def audit_loan_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each history table that are repeated or belong to nobody known.

    Publishes the good rows as ``clean_<table>`` and the others, with the rules that each breaks,
    as ``set_aside_<table>``.
    """
    t = read_tables(spark, folder, ["applicant", *HISTORY_TABLES])
    counts = []
    for name in HISTORY_TABLES:
        has_loan = name in ("installment_payment", "card_balance", "pos_balance")
        rules = row_audit.OWNER_RULES + (row_audit.LOAN_RULES if has_loan else ())
        checked = store(row_audit.broken_rules(
            t[name], t["applicant"], t["prior_application"] if has_loan else None),
            f"audited_{name}", spread=False)
        good = F.size("rules") == 0
        publish(checked.where(good).drop("rules"), f"clean_{name}")
        publish(checked.where(~good), f"set_aside_{name}")
        counts.append(row_audit.rule_counts(checked, rules).select(
            F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, counts)
