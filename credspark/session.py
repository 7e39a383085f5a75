"""Session helpers: a shared folder for stored tables and lineage cuts."""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Stored result tables and checkpoints go here, so every executor can read them back.
    On a cluster the setting is required: a machine-local folder would not survive the
    loss of an executor. A local-mode session, which runs on one machine, gets a fresh
    temporary folder when the setting is missing.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
            )
        path = tempfile.mkdtemp(prefix="credspark-")
        spark.conf.set("spark.checkpoint.dir", path)
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the SparkContext at ``spark.checkpoint.dir`` when only the conf is set."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def table_path(spark: SparkSession, name: str) -> str:
    """A fresh location for a stored table under the shared folder."""
    return f"{shared_dir(spark)}/tables/{name}-{uuid.uuid4().hex[:12]}"


def store(df: DataFrame, name: str, spread: bool = True) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and return the stored table.

    Reading the written files back cuts the lineage: later jobs start from the table,
    and a lost executor re-reads files instead of recomputing the whole plan. The plan runs
    once. With ``spread`` its rows are dealt evenly over the session's shuffle partitions,
    since later jobs that explode each row many times (pair counts, fold scoring) would
    otherwise run in as few tasks as a small result arrives in; large tables that only need
    to be kept go without it and save the shuffle.
    """
    spark = df.sparkSession
    path = table_path(spark, name)
    if spread:
        df = df.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder (never a local checkpoint)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def lookup_side(df: DataFrame, rows: int = 200_000) -> DataFrame:
    """``df`` checkpointed, and marked for broadcasting if it has at most ``rows`` rows. A longer
    one is joined by a shuffle, in which Spark splits crowded keys."""
    df = cut_lineage(df)
    return F.broadcast(df) if df.count() <= rows else df


def publish(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as the newest version of a named table and return it. Later sessions with the
    same shared folder find it by :func:`published`; earlier versions stay."""
    version = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    # A folder of its own, so that a table without rows is stored too, with its columns.
    df.write.parquet(f"{shared_dir(df.sparkSession)}/published/{name}/version={version}")
    return published(df.sparkSession, name, version)


def published(spark: SparkSession, name: str, version: str | None = None) -> DataFrame:
    """A version of a named table, by default the newest."""
    folder = f"{shared_dir(spark)}/published/{name}"
    if version is None:
        files = spark.read.parquet(folder).inputFiles()
        version = max(file.rsplit("/version=", 1)[1].split("/")[0] for file in files)
    return spark.read.parquet(f"{folder}/version={version}")
