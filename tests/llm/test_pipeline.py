"""Each stage of the corpus pipeline on made-up documents with odd rows and clashing columns."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

CLASHING = "size long, times long, target string, toxicity string, source_size int, n_lines int"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    random = np.random.default_rng(11)
    words = [a + b for a in ("ba", "co", "du", "fe", "gi") for b in ("lan", "mor", "nit", "pas")]

    def prose():
        return " ".join(random.choice(words, 70))

    texts = {i: prose() + ("\nPlease share this page" if i % 3 == 0 else "") for i in range(60)}
    texts |= {60 + i: f"{prose()} you gronkhead" for i in range(20)}  # an insult made up for the test
    texts |= {80: texts[1], 81: texts[1] + " more", 82: None, 83: "", 84: texts[4]}
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or ""), i, i, f"t{i}", "x", 5, 6)
            for i, t in texts.items()]
    rows += [(90, "z " * 9, "en", "s1", 18, 1, 1, "b", "x", 5, 6),
             (90, "a " * 9, "en", "s1", 18, 1, 1, "a", "x", 5, 6),
             (None, "nobody", "en", "s1", 6, 1, 1, "t", "x", 5, 6)]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, " + CLASHING)
    folder = str(tmp_path_factory.mktemp("corpus"))
    labels = [(i, int(i >= 60)) for i in range(0, 80, 2)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return docs, folder


def run(spark, corpus, stage):
    docs, folder = corpus
    out = stage(spark, docs, folder)
    assert out.columns == docs.columns
    assert run_empty(spark, corpus, stage) == 0
    return out.collect(), {(r["doc_id"], r["text"]): r for r in docs.collect()}


def run_empty(spark, corpus, stage):
    docs, folder = corpus
    return stage(spark, docs.limit(0), folder).count()


def test_toxic_documents_go_and_others_stay_unchanged(spark, corpus):
    got, rows = run(spark, corpus, pipeline.drop_toxic)
    assert {(r["doc_id"], r["text"]): r for r in got} == {
        k: r for k, r in rows.items() if "gronkhead" not in (r["text"] or "")}


def test_shared_lines_go(spark, corpus):
    got, rows = run(spark, corpus, pipeline.drop_shared_lines)
    assert len(got) == len(rows)
    for r in got:
        text = r["text"]
        assert "share this" not in (text or "") and r["n_chars"] == len(text or "")
        if r["doc_id"] == 3:
            assert rows[3, text + "\nPlease share this page"]["target"] == r["target"] == "t3"


def test_one_document_of_each_group_stays(spark, corpus):
    got, rows = run(spark, corpus, pipeline.drop_near_duplicates)
    kept = [(r["doc_id"], r["text"]) for r in got]
    gone = {80, 81, 84}
    assert sorted(kept, key=str) == sorted(
        (k for k in rows if k[0] not in gone and k != (90, "z " * 9)), key=str)
    assert all(r == rows[r["doc_id"], r["text"]] for r in got)


def test_no_document_is_mixed_in_more_than_three_times(spark, corpus):
    got, rows = run(spark, corpus, pipeline.mix_sources)
    times = {}
    for r in got:
        times[r["doc_id"], r["text"]] = times.get((r["doc_id"], r["text"]), 0) + 1
        assert r == rows[r["doc_id"], r["text"]]
    assert max(times.values()) <= 3
    words = sum(len((r["text"] or "").split()) for r in rows.values())
    assert sum(len((r["text"] or "").split()) for r in got) == pytest.approx(words, rel=0.05)


def test_packed_pieces_fill_sequences_without_gaps(spark, corpus):
    docs, folder = corpus
    pieces = pipeline.pack(spark, docs, folder)
    ends = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n"),
                                             F.max(F.col("offset") + F.col("length")).alias("end"))
    assert ends.where("n <> end or n > 4096").count() == 0
    assert pieces.count() == docs.count()
