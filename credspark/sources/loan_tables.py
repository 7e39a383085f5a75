"""Declared schemas and readers for the seven loan tables.

Every table is read with its published column names and types. A required column that
is missing, or stored with a type that cannot be widened to the declared one, fails the
read with a message naming the table and the column. Floating NaN becomes SQL null on
entry, so every later operator has one notion of "missing". Text is kept as stored.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from credspark.session import publish

L, I, D, S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# Published column names and types of the loan tables, in stored order.
SCHEMAS: dict[str, T.StructType] = {
    "applicant": _schema(
        ("SK_ID_CURR", L), ("TARGET", I), ("NAME_INCOME_TYPE", S), ("OCCUPATION_TYPE", S),
        ("AMT_INCOME_TOTAL", D), ("AMT_CREDIT", D), ("AMT_GOODS_PRICE", D), ("AMT_ANNUITY", D),
        ("EXT_SOURCE_1", D), ("EXT_SOURCE_2", D), ("EXT_SOURCE_3", D),
        ("AMT_REQ_CREDIT_BUREAU_MON", D), ("AMT_REQ_CREDIT_BUREAU_QRT", D),
        ("CNT_FAM_MEMBERS", D), ("DAYS_BIRTH", I), ("DAYS_EMPLOYED", D),
        ("NAME_EDUCATION_TYPE", S), ("NAME_FAMILY_STATUS", S), ("CODE_GENDER", S),
        ("ORGANIZATION_TYPE", S), ("REGION_POPULATION_RELATIVE", D), ("REGION_RATING_CLIENT", I),
        ("DEF_30_CNT_SOCIAL_CIRCLE", D), ("DEF_60_CNT_SOCIAL_CIRCLE", D), ("NAME_HOUSING_TYPE", S),
    ),
    "prior_application": _schema(
        ("SK_ID_PREV", L), ("SK_ID_CURR", L), ("NAME_CONTRACT_TYPE", S), ("AMT_APPLICATION", D),
        ("AMT_CREDIT", D), ("AMT_ANNUITY", D), ("CNT_PAYMENT", D), ("NAME_CONTRACT_STATUS", S),
        ("DAYS_DECISION", I), ("CODE_REJECT_REASON", S),
    ),
    "installment_payment": _schema(
        ("SK_ID_PREV", L), ("SK_ID_CURR", L), ("NUM_INSTALMENT_VERSION", D),
        ("NUM_INSTALMENT_NUMBER", I), ("DAYS_INSTALMENT", D), ("DAYS_ENTRY_PAYMENT", D),
        ("AMT_INSTALMENT", D), ("AMT_PAYMENT", D),
    ),
    "card_balance": _schema(
        ("SK_ID_PREV", L), ("SK_ID_CURR", L), ("MONTHS_BALANCE", I), ("AMT_BALANCE", D),
        ("AMT_CREDIT_LIMIT_ACTUAL", D), ("NAME_CONTRACT_STATUS", S), ("SK_DPD", I),
    ),
    "pos_balance": _schema(
        ("SK_ID_PREV", L), ("SK_ID_CURR", L), ("MONTHS_BALANCE", I), ("CNT_INSTALMENT", D),
        ("CNT_INSTALMENT_FUTURE", D), ("NAME_CONTRACT_STATUS", S), ("SK_DPD", I), ("SK_DPD_DEF", I),
    ),
    "bureau_credit": _schema(
        ("SK_ID_BUREAU", L), ("SK_ID_CURR", L), ("CREDIT_ACTIVE", S), ("CREDIT_CURRENCY", S),
        ("CREDIT_TYPE", S), ("DAYS_CREDIT", I), ("CREDIT_DAY_OVERDUE", I),
        ("DAYS_CREDIT_ENDDATE", D), ("AMT_CREDIT_MAX_OVERDUE", D), ("CNT_CREDIT_PROLONG", I),
        ("AMT_CREDIT_SUM", D), ("AMT_CREDIT_SUM_DEBT", D),
    ),
    "network_edge": _schema(("parent", S), ("child", S)),
}

HISTORY_TABLES = ("installment_payment", "card_balance", "pos_balance", "bureau_credit",
                  "prior_application")
LOAN_TABLES = tuple(SCHEMAS)

# Stored types that may be read as a wider declared type without loss.
_WIDENINGS = {
    T.LongType: (T.LongType, T.IntegerType, T.ShortType, T.ByteType),
    T.IntegerType: (T.IntegerType, T.ShortType, T.ByteType),
    T.DoubleType: (T.DoubleType, T.FloatType, T.LongType, T.IntegerType, T.ShortType, T.ByteType),
    T.StringType: (T.StringType,),
}


class SchemaError(ValueError):
    """A loan table lacks a declared column or stores it with an unreadable type."""


def conform(df: DataFrame, table: str, source: str | None = None) -> DataFrame:
    """Project ``df`` onto the declared schema of ``table``.

    Columns are selected by name in declared order and cast to their declared types;
    floating NaN becomes null. Extra stored columns are dropped. Errors name ``source``, the
    file that the rows come from, if it is given.
    """
    where = f"table {table}" + (f" ({source})" if source else "")
    declared = SCHEMAS[table]
    stored = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in declared.fields:
        if field.name not in stored:
            raise SchemaError(f"{where}: required column {field.name} is missing")
        have = stored[field.name]
        allowed = _WIDENINGS[type(field.dataType)]
        if not isinstance(have, allowed):
            raise SchemaError(
                f"{where}: column {field.name} is stored as {have.simpleString()}, "
                f"which cannot be read as {field.dataType.simpleString()}"
            )
        c = F.col(field.name)
        if isinstance(have, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c)
        cols.append(c.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one loan table from ``path`` (Parquet, or headed CSV) with its declared schema.

    CSV columns are found by name, in any order and among others. Applications without a
    ``TARGET`` column are those whose outcome isn't known yet. Quoted fields may hold commas,
    doubled quotes and line breaks, so a file is read by one task; empty fields are null.
    """
    if fmt == "csv":
        quoting = {"header": True, "quote": '"', "escape": '"', "multiLine": True, "lineSep": "\n"}
        names = spark.read.csv(path, **quoting).columns
        declared = {f.name: f for f in SCHEMAS[table]}
        schema = T.StructType([declared.get(n, T.StructField(n, T.StringType())) for n in names])
        raw = spark.read.csv(path, schema=schema, mode="FAILFAST", **quoting)
        raw = raw.select(*[F.nullif(F.col(f.name), F.lit("")).alias(f.name)
                           if isinstance(f.dataType, T.StringType) else f.name for f in schema])
        if table == "applicant" and "TARGET" not in names:
            raw = raw.withColumn("TARGET", F.lit(None).cast("int"))
    elif fmt == "parquet":
        raw = spark.read.parquet(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return conform(raw, table, path)


def read_tables(spark: SparkSession, folder: str, names=LOAN_TABLES,
                fmt: str = "parquet") -> dict[str, DataFrame]:
    """Read the named loan tables from ``folder``/<name>.<fmt>."""
    ext = "parquet" if fmt == "parquet" else "csv"
    return {n: read_table(spark, f"{folder.rstrip('/')}/{n}.{ext}", n, fmt) for n in names}


def import_files(spark: SparkSession, files: Mapping[str, Sequence[str]]) -> dict[str, DataFrame]:
    """Import headed CSV files and publish each table under ``loans_<table>``.

    A table may come in several files, which are stacked by column name. Returns the published
    tables, which later sessions find by :func:`credspark.session.published`.
    """
    stored = {}
    for table, paths in files.items():
        parts = [read_table(spark, path, table, "csv") for path in paths]
        stored[table] = publish(reduce(DataFrame.unionByName, parts), f"loans_{table}")
    return stored


def store_tables(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """Read the seven raw loan files, normalise them and publish each under ``loans_<table>``.

    Returns one row per table with the number of rows and columns stored. Every row is
    kept, repeated rows included; labelled and unlabelled applicants stay in one table.
    """
    counts = []
    for name, df in read_tables(spark, folder, fmt=fmt).items():
        stored = publish(df, f"loans_{name}")
        counts.append(stored.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows", F.lit(len(df.columns)).cast("int").alias("columns")))
    return reduce(DataFrame.unionByName, counts)
