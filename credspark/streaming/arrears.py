"""Watching what loans owe while payments arrive.

The stream keeps the distinct payment rows of each loan as its state. A row that is sent again
finds itself there, so repeats, order and batches make no difference to what a loan owes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

LOAN = "SK_ID_PREV"
INSTALMENT = ("NUM_INSTALMENT_VERSION", "NUM_INSTALMENT_NUMBER")
#: Amounts that differ by no more than this are settled.
SETTLED = 0.005


def loan_arrears(rows: DataFrame) -> DataFrame:
    """What each loan owes, from its distinct payment rows.

    An instalment may be paid in several rows: its due amount is their largest, its paid amount
    their sum, nulls counting as 0. Overpaying one instalment does not settle another.
    """
    zero = F.lit(0.0)
    parts = rows.groupBy(LOAN, *INSTALMENT).agg(
        F.max(F.coalesce("AMT_INSTALMENT", zero)).alias("due"),
        F.sum(F.coalesce("AMT_PAYMENT", zero)).alias("paid"),
        F.max("DAYS_ENTRY_PAYMENT").alias("day"))
    owed = F.col("due") - F.col("paid")
    return parts.groupBy(LOAN).agg(
        F.count(F.lit(1)).alias("instalments"), F.sum("due").alias("due"),
        F.sum("paid").alias("paid"),
        F.sum(F.when(owed > SETTLED, owed).otherwise(zero)).alias("arrears"),
        F.count_if(owed > SETTLED).alias("open_instalments"), F.max("day").alias("last_payment_day"))


def watch_arrears(payments: DataFrame, folder: str, once: bool = False) -> StreamingQuery:
    """Follow a stream of payment rows and store what loans owe under ``folder``.

    Each batch adds the new state of the loans that it touched; :func:`current_arrears` reads the
    latest of each. The query can be started again after a stop or a failure and goes on where it
    was. With ``once`` it ends when all rows that have arrived are done.

    For more loans than fit in the executors' memory, keep the state on disk: set
    ``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB provider.
    """
    columns = [c for c in payments.columns if c != LOAN]
    state = payments.groupBy(LOAN).agg(F.collect_set(F.struct(*columns)).alias("rows"))

    def keep(touched: DataFrame, batch: int) -> None:
        rows = touched.select(LOAN, F.inline("rows"))
        # A batch that runs again after a failure adds the same rows once more, which is harmless.
        loan_arrears(rows).write.mode("append").parquet(f"{folder}/arrears/batch={batch}")

    writer = (state.writeStream.outputMode("update").foreachBatch(keep)
              .option("checkpointLocation", f"{folder}/progress"))
    return (writer.trigger(availableNow=True) if once else writer).start()


def current_arrears(spark: SparkSession, folder: str) -> DataFrame:
    """What each loan owed after the last batch that touched it."""
    states = spark.read.parquet(f"{folder}/arrears")
    values = [c for c in states.columns if c not in (LOAN, "batch")]
    latest = states.groupBy(LOAN).agg(F.max_by(F.struct(*values), "batch").alias("last"))
    return latest.select(LOAN, "last.*")
