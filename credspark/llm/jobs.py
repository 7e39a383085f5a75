"""The operators applied to whole tables of a folder, one function ``(spark, folder)`` each.

Tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from credspark.llm.curve_search import nearest
from credspark.llm.filter_audit import audit_orders, failure_counts
from credspark.llm.line_dedup import LineIndex
from credspark.llm.mixture import capped_targets, mix
from credspark.llm.packing import pack_documents
from credspark.llm.shard_tree import Shard, place_documents
from credspark.llm.shingle_join import similar_documents
from credspark.llm.term_search import top_embedding_products
from credspark.llm.toxicity import fit_toxicity, score_toxicity
from credspark.llm.url_templates import Rule, judge_urls
from credspark.llm.warc import archive_pages, archived_pages
from credspark.llm.wavelet import read_tokens, token_folder, write_tokens
from credspark.session import table_path

SITE_RULES = (Rule("allow", "org/"), Rule("block", "example.org/es/"),
              Rule("block", "example.org/en/1"), Rule("allow", "com/fr/"),
              Rule("block", "com/de/"))
#: Weights that sources take in turn, and how often a document may be used.
MIX_WEIGHTS, MIX_REPEATS = (5, 2, 1), 3
CAPACITY, PACK_END, STORE_END = 4096, 1, 2
#: Two regions of two racks with four shards each, and a new shard that gets a region of its own.
SHARDS = [Shard(region, rack, 8 * r + 4 * k + i) for r, region in enumerate(("north", "south"))
          for k, rack in enumerate(("a", "b")) for i in range(4)]
NEW_SHARD = Shard("annex", "a", len(SHARDS))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path() -> str:
    """The default tokenizer, in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's url by site rules and learned path templates."""
    return judge_urls(table(spark, folder, "pages"), SITE_RULES)


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page as WARC, repeated contents as revisits, and list the archive."""
    path = table_path(spark, "warc")
    archive_pages(table(spark, folder, "pages"), path)
    return archived_pages(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, on which models are judged and never fitted."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(5)) == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, by a model that saw no held-out label."""
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    scored = score_toxicity(docs.select("doc_id", "text"), fit_toxicity(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to searchable shards and list what these hold."""
    docs, path = table(spark, folder, "documents"), token_folder(spark)
    shards = write_tokens(docs, path, tokenizer_path(), STORE_END)
    return read_tokens(shards, path)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document's tokens into as few training sequences as possible."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_path(), PACK_END, CAPACITY)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth one."""
    vectors = table(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest(vectors, F.pmod("id", F.lit(100)) == 0, 10)


def unshared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines found in ten documents or more, and digest what remains of each document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    kept = LineIndex.empty(docs, min_docs=10).add(docs).drop_lines(docs)
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def embedding_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest quantized inner products of every fiftieth vector."""
    return top_embedding_products(table(spark, folder, "embeddings"), 256, 50, 5)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share 85% of their four-word shingles."""
    return similar_documents(table(spark, folder, "documents"), words=4, percent=85)


def word_count(text: Column) -> Column:
    """Words between ASCII white space; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def weighted_mix(docs: DataFrame, weights: Sequence[float] = MIX_WEIGHTS,
                 repeats: int = MIX_REPEATS) -> DataFrame:
    """Mix documents so that sources, in code point order with null last, get shares by
    ``weights`` in turn of the corpus's own size.

    Adds ``size``, ``times``, ``source_size`` and ``target`` to ``docs``. No source's target
    exceeds ``repeats`` times its size.
    """
    counted = docs.select("source", word_count(F.col("text")).alias("size"))
    rows = counted.groupBy("source").agg(F.sum("size").alias("size")).collect()
    sizes = {r["source"]: r["size"] for r in rows}  # one row for each source
    order = sorted(sizes, key=lambda s: (s is None, s))
    shares = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets = capped_targets(sizes, shares, sum(sizes.values()), repeats)
    goals = docs.sparkSession.createDataFrame(
        [(s, sizes[s], targets[s]) for s in order],
        "_source string, source_size long, target double")
    mixed = mix(docs, targets, word_count(F.col("text")), F.array("source"), repeats)
    return mixed.join(F.broadcast(goals), mixed["source"].eqNullSafe(goals["_source"]), "left").drop("_source")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the weighted mix takes, repeats counted."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "text")
    return weighted_mix(docs).select("doc_id", "size", "source_size", "target",
                                     (F.col("size") * F.col("times")).alias("taken"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document stands on 16 shards, and where it would with one more."""
    placed = place_documents(table(spark, folder, "documents"), SHARDS, [*SHARDS, NEW_SHARD])
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
                         F.col("planned_shard").alias("grown_shard"))


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each language in every order."""
    return audit_orders(failure_counts(table(spark, folder, "documents"),
                                       table(spark, folder, "labels")))
