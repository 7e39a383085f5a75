"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns the documents that go on, with the columns
of ``documents``; the last one returns the packed pieces. ``run`` applies them in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credspark.llm import jobs
from credspark.llm.line_dedup import LineIndex
from credspark.llm.packing import pack_documents
from credspark.llm.shingle_join import similar_documents
from credspark.llm.toxicity import fit_toxicity, score_toxicity
from credspark.session import store


def _with_row(docs: DataFrame, *columns: str) -> DataFrame:
    """The columns that a stage works on, and the whole row beside them, so that columns of any
    name come through unchanged."""
    return docs.select(*columns, F.struct("*").alias("_row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, fitted on all labels, finds likelier clean."""
    model = fit_toxicity(docs, jobs.table(spark, folder, "labels"))
    return score_toxicity(_with_row(docs, "text"), model).where("toxicity < 0.5").select("_row.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that ten or more of them have. A text may become empty."""
    own = _with_row(docs, "doc_id", "text")
    kept = LineIndex.empty(own, min_docs=10).add(own).drop_lines(own)
    row = F.col("_row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("text").cast("long"))
    return kept.select(row.alias("_row")).select("_row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80% of five-word shingles: the one with the
    smallest id. Of several rows of an id the one with the first text stays, nulls first; rows
    without an id all stay."""
    others = similar_documents(docs, words=5, percent=80).where(
        "component_id <> doc_id").select("doc_id")
    named = _with_row(docs.where("doc_id is not null"), "doc_id", "text").join(
        others, "doc_id", "left_anti")
    order = F.struct(F.col("text").isNotNull(), F.coalesce("text", F.lit("")), F.xxhash64("_row"))
    return (named.groupBy("doc_id").agg(F.min_by("_row", order).alias("_row")).select("_row.*")
            .unionByName(docs.where("doc_id is null")))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The weighted mix of sources. A document that it takes several times is repeated."""
    taken = jobs.weighted_mix(_with_row(docs, "doc_id", "source", "text")).where("times > 0")
    return taken.select("_row", F.explode(F.sequence(F.lit(1), "times"))).select("_row.*")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences."""
    return pack_documents(docs, jobs.tokenizer_path(), jobs.PACK_END, jobs.CAPACITY)


STAGES = [("toxicity", drop_toxic), ("line_dedup", drop_shared_lines),
          ("near_duplicates", drop_near_duplicates), ("source_mix", mix_sources),
          ("packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to a folder's documents, each stored before the next begins."""
    docs = jobs.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), name, spread=False)
    return docs
