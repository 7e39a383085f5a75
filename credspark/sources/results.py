"""Result tables: reports are stored as tables, not printed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_result(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Store a result table as Parquet, or as headed CSV for people to read."""
    writer = df.write.mode("errorifexists")
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")


def read_result(spark: SparkSession, path: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """Read a stored result table back."""
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        return spark.read.csv(path, header=True, schema=schema, inferSchema=schema is None)
    raise ValueError(f"unsupported format {fmt!r}")
