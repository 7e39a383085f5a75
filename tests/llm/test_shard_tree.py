"""Shards take keys by weight, and changes move keys only where weights changed."""

import zlib

import pytest
from pyspark.sql import functions as F

from credspark.llm.shard_tree import Shard, place_documents, shard_of

FLEET = [Shard(region, rack, 4 * r + 2 * k + i) for r, region in enumerate("NS")
         for k, rack in enumerate("ab") for i in range(2)]


def placed(spark, *fleets):
    keys = spark.range(20_000)
    return keys.select("id", *[shard_of(F.col("id"), f).alias(f"f{i}")
                               for i, f in enumerate(fleets)]).collect()


def test_keys_follow_the_weights(spark):
    fleet = [Shard("N", "a", 0, 3), Shard("N", "b", 1, 1), Shard("S", "a", 2, 4),
             Shard("S", "a", 3, 0)]
    shards = [r["f0"] for r in placed(spark, fleet)]
    for number, share in enumerate([0.375, 0.125, 0.5, 0]):
        assert shards.count(number) / len(shards) == pytest.approx(share, abs=0.015)


def test_a_shard_with_its_own_region_takes_keys_into_itself_alone(spark):
    moved = [r for r in placed(spark, FLEET, [*FLEET, Shard("E", "a", 8)]) if r["f0"] != r["f1"]]
    assert {r["f1"] for r in moved} == {8}
    assert len(moved) / 20_000 == pytest.approx(1 / 9, abs=0.01)
    assert len({r["f0"] for r in moved}) == 8


def test_a_heavier_shard_draws_keys_to_its_rack_and_region_only(spark):
    heavier = [s._replace(weight=2.0) if s.number == 5 else s for s in FLEET]
    place = {s.number: s for s in FLEET}
    moves = [(place[r["f0"]], place[r["f1"]]) for r in placed(spark, FLEET, heavier)
             if r["f0"] != r["f1"]]
    assert moves
    for old, new in moves:
        assert new.region == "S"
        if old.region == "S":
            assert new.rack == "a"
            if old.rack == "a":
                assert new.number == 5


def test_slots_have_no_gaps_and_rows_keep_their_digest(spark):
    texts = {0: None, 1: "", 2: "é", 3: "long " * 50_000}
    rows = [(i, texts.get(i, f"text {i}"), "x") for i in range(500)] + [(7, "text 7", "x")] * 300
    rows += [(None, "lost", "x")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(7)
    got = place_documents(docs, FLEET).collect()
    assert sorted((str(r["doc_id"]), r["size"], r["text_crc32"]) for r in got) == sorted(
        (str(i), len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, _ in rows)
    for shard in range(8):
        slots = sorted((r["slot"], r["doc_id"] or -1) for r in got if r["shard"] == shard)
        assert [s for s, _ in slots] == list(range(len(slots)))
        assert [d for _, d in slots] == sorted(d for _, d in slots)
    assert len({r["shard"] for r in got if r["doc_id"] == 7}) == 1
    assert {r["planned_shard"] for r in got} == {None}
    assert place_documents(docs.limit(0), FLEET, FLEET).collect() == []


def test_fleets_without_weight_are_refused(spark):
    with pytest.raises(ValueError):
        shard_of(F.lit(1), [Shard("N", "a", 0, 0)])
    with pytest.raises(ValueError):
        shard_of(F.lit(1), [Shard("N/a", "a", 0)])
