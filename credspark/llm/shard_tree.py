"""Placing documents on storage shards by a tree of weighted hash draws.

Shards stand in racks and racks in regions. A key goes down level by level: every child of a node
draws an exponential number from the key's and its own name's hash, divided by the child's weight,
and the smallest draw wins, so children get keys in proportion to their weights. A draw depends on
nothing else. When a weight grows, keys only move towards the subtrees that hold it, at every
level; all others stay. A shard that arrives with a region of its own takes keys into itself
alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credspark.functions.quantiles import running_totals

LEVELS = 3


class Shard(NamedTuple):
    """A shard and where it stands. One of weight 2 gets twice the keys of one of weight 1."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


def shard_of(key: Column, shards: Sequence[Shard]) -> Column:
    """The number of the shard that holds ``key``. All nulls count as one key.

    The expression holds the whole tree, whose size is that of the fleet, not of the data.
    """
    weights: dict[str, dict[str, float]] = {}
    for shard in shards:
        if "/" in shard.region + shard.rack:
            raise ValueError(f"region and rack names must not hold '/': {shard}")
        if shard.weight < 0:
            raise ValueError(f"negative weight: {shard}")
        if shard.weight > 0:
            node = ""
            for part in (shard.region, shard.rack, str(shard.number)):
                child = f"{node}/{part}"
                children = weights.setdefault(node, {})
                children[child] = children.get(child, 0.0) + shard.weight
                node = child
    if not weights:
        raise ValueError("no shard has a weight")

    def child(name: str, weight: float) -> Column:
        return F.struct(F.lit(name).alias("name"), F.lit(weight).alias("weight"))

    tree = F.create_map(*chain.from_iterable(
        (F.lit(node), F.array(*[child(n, w) for n, w in children.items()]))
        for node, children in weights.items()))

    def draw(child: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key.cast("string"), child["name"]), 11)
        return F.struct((-F.ln((bits + 0.5) / float(1 << 53)) / child["weight"]).alias("draw"),
                        child["name"].alias("name"))

    node = F.lit("")
    for _ in range(LEVELS):
        node = F.array_min(F.transform(F.element_at(tree, node), draw))["name"]
    return F.substring_index(node, "/", -1).cast("int")


def place_documents(docs: DataFrame, shards: Sequence[Shard],
                    planned: Sequence[Shard] | None = None) -> DataFrame:
    """Where every document stands: ``doc_id, size, text_crc32, shard, slot, planned_shard``.

    ``size`` is the text's UTF-8 bytes plus one. ``slot`` numbers a shard's documents from 0
    without gaps, in order of ``doc_id`` (null first). ``planned_shard`` is the shard that the
    document would have under ``planned``, null without such a plan. A null text counts as empty.
    Rows of one ``doc_id`` share a shard, each with its own slot. Other columns are ignored; an
    empty table gives no rows.
    """
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select("doc_id", (F.octet_length(data) + 1).cast("long").alias("size"),
                       F.crc32(data).alias("text_crc32"))
    # Equal rows are counted first, so that an id with very many of them is still one row.
    counted = rows.groupBy("doc_id", "size", "text_crc32").agg(F.count("*").alias("copies"))
    later = F.lit(None).cast("int") if planned is None else shard_of(F.col("doc_id"), planned)
    placed = counted.select("*", shard_of(F.col("doc_id"), shards).alias("shard"),
                            later.alias("planned_shard"))
    numbered = running_totals(placed, ["shard"], ["doc_id", "size", "text_crc32"], ["copies"])
    end = F.col("cum_copies")
    return numbered.select(
        "doc_id", "size", "text_crc32", "shard",
        F.explode(F.sequence(end - F.col("copies"), end - 1)).alias("slot"), "planned_shard")
