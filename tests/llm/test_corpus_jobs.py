"""Corpus operators against brute force over small rows that each test makes up."""

import hashlib
import itertools
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from credspark.llm import jobs
from credspark.llm.curve_search import hilbert_keys, nearest
from credspark.llm.line_dedup import CuckooFilter, LineIndex
from credspark.llm.mixture import capped_targets, least_cost_flow, mix
from credspark.llm.packing import pack_documents, packing_plan, sequences
from credspark.llm.shingle_join import similar_documents
from credspark.llm.term_search import top_products
from credspark.llm.toxicity import fit_toxicity, score_toxicity
from credspark.llm.url_templates import Rule, judge_urls, path_templates
from credspark.llm.warc import archive_pages, archived_pages, register
from credspark.session import table_path

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
WORDS = [a + b for a in ("ba", "co", "du", "fe", "gi") for b in ("lan", "mor", "nit", "pas")]


def prose(random, n):
    return " ".join(random.choice(WORDS, n))


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: near copies, a repeated line, nulls, empty and long texts."""
    random = np.random.default_rng(3)
    base = [prose(random, 80) for _ in range(6)]
    rows = {i: t for i, t in enumerate(base)}
    for i in range(6, 40):
        words = base[i % 6].split()
        for at in random.integers(0, 80, i % 4):
            words[at] = "changed"
        rows[i] = " ".join(words) + ("\n  Share THIS page\t\n" if i % 2 else "")
    return rows | {50: None, 51: "", 52: " \t\n", 53: "one two", 54: "One  two",
                   55: prose(random, 9000), 56: "É é\nshare this page", 57: base[0]}


def frame(spark, texts):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, t, "a", 1) for k, t in texts.items()],
                                 "doc_id long, text string, source string, size int")


def test_similar_documents_match_comparing_all_pairs(spark, texts):
    sets = {}
    for k, text in texts.items():
        words = [w for w in re.split(r"[ \t-\r]+", (text or "").lower()) if w]
        sets[k] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    root = {k: k for k in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    found = similar_documents(frame(spark, texts), 4, 85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {
        k: (len(s), root[k]) for k, s in sets.items()}
    none = spark.createDataFrame([(None, "a b c d e"), (None, "a b c d e")],
                                 "doc_id long, text string")
    assert [r["component_id"] for r in similar_documents(none).collect()] == [None, None]
    assert similar_documents(none.limit(0)).count() == 0


def kept_lines(texts, least):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))

    lines = {k: (t or "").split("\n") for k, t in texts.items()}
    docs = Counter(x for own in lines.values() for x in {key(line) for line in own})
    return {k: "\n".join(x for x in own if not key(x) or docs[key(x)] < least)
            for k, own in lines.items()}


def test_shared_lines_go_and_come_back_with_removed_documents(spark, texts):
    docs = frame(spark, texts)
    index = LineIndex.empty(docs, min_docs=10, shards=4).add(docs)
    assert {r["doc_id"]: r["text"] for r in index.drop_lines(docs).collect()} == kept_lines(
        texts, 10)
    fewer = {k: t for k, t in texts.items() if k % 3}
    index = index.remove(docs.where("doc_id % 3 = 0"))
    rest = docs.where("doc_id % 3 <> 0")
    assert {r["doc_id"]: r["text"] for r in index.drop_lines(rest).collect()} == kept_lines(
        fewer, 10)


def test_filters_grow_with_the_number_of_shared_lines(spark):
    index = LineIndex.empty(frame(spark, {0: ""}), min_docs=2, shards=1)
    for first, lines in ((0, 20), (10, 3000)):
        own = {first + i: "\n".join(f"line {first} {n}" for n in range(lines)) for i in range(2)}
        index = index.add(frame(spark, own | {first + 5: f"only once {first}"}))
    stored = CuckooFilter.from_bytes(index.filters.first()["filter"])
    assert len(stored.spare) < 10
    left = index.drop_lines(frame(spark, {1: "line 0 7\nnew\nline 10 2999\nonly once 10"})).first()
    assert left["text"] == "new\nonly once 10"


def test_cuckoo_filter_keeps_members_and_forgets_deleted_keys():
    keys = np.random.default_rng(0).integers(0, 256, (3000, 16), dtype=np.uint8)
    own = CuckooFilter.sized(1000)  # too small on purpose
    own.insert(keys[:2000])
    own = CuckooFilter.from_bytes(own.to_bytes())
    assert own.contains(keys[:2000]).all()
    own.delete(keys[:1000])
    assert own.contains(keys[1000:2000]).all() and own.contains(keys[:1000]).mean() < 0.05


def test_packed_sequences_hold_every_piece_without_gaps(spark, texts):
    packed = pack_documents(frame(spark, texts), PATH, 1, 256, keep_ids=True)
    rows = packed.collect()
    assert {r["doc_id"] for r in rows} == set(texts)
    total = sum(r["length"] for r in rows)
    filled = sequences(packed).collect()
    assert all(len(r["ids"]) <= 4 * 256 for r in filled)
    assert sum(len(r["ids"]) for r in filled) == 4 * total  # no piece covers another
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]


def test_packing_plan_comes_near_the_least_number_of_sequences():
    lengths = np.random.default_rng(0).lognormal(6.5, 1, 20_000).astype(int).clip(1, 4096)
    counts = np.bincount(lengths, minlength=4097)
    runs = packing_plan(counts)
    ends = np.append(runs[1:, 1], 0)
    last = np.append(runs[1:, 0] != runs[:-1, 0], True)
    n = np.where(last, counts[runs[:, 0]], ends) - runs[:, 1]
    assert n.sum() == len(lengths)
    assert (runs[:, 2] + n).max() <= 1.005 * lengths.sum() / 4096
    assert len(packing_plan(np.zeros(4097))) == 0


def test_inner_products_are_exact_with_ties(spark):
    random = np.random.default_rng(5)
    own = random.integers(-3, 4, (90, 6))
    own[40:60] = own[0]
    rows = [(i, v.tolist()) for i, v in enumerate(own)] + [(100, None), (101, [1, None])]
    found = top_products(spark.createDataFrame(rows, "id long, vector array<long>"),
                         F.col("id") % 10 == 0, 5, block_rows=16, slice_rows=2).collect()
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in found}
    for q in range(0, 90, 10):
        best = sorted((-int(own[q] @ own[i]), i) for i in range(90) if i != q)[:5]
        assert [got[q, k + 1] for k in range(5)] == [(i, -s) for s, i in best]


def test_nearest_reaches_high_recall_and_skips_unusable_vectors(spark):
    random = np.random.default_rng(6)
    own = random.normal(size=(3000, 16))
    bad = [(9000, None), (9100, [0.0] * 16), (9200, [float("nan")] * 16), (9300, [1.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(own)] + bad
    found = nearest(spark.createDataFrame(rows, "id long, vector array<double>"),
                    F.col("id") % 100 == 0, 10).collect()
    hits = Counter()
    for r in found:
        far = np.sqrt(((own - own[r["query_id"]]) ** 2).sum(axis=1))
        assert r["score"] == pytest.approx(far[r["vec_id"]], abs=1e-12)
        hits[r["query_id"]] += far[r["vec_id"]] <= np.sort(far)[10]
    assert len(found) == 300 and sum(hits.values()) >= 0.9 * 300


def test_hilbert_curve_visits_neighbours():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    walk = cells[np.argsort(hilbert_keys(cells, 3))]
    assert (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()


def test_toxicity_is_learnt_from_characters(spark):
    # The insults are made up for the test.
    random = np.random.default_rng(7)
    rows = [(i, prose(random, 60) + (" you gronkhead" if i % 5 == 0 else "")) for i in range(400)]
    docs = spark.createDataFrame(rows + [(500, None), (501, "")], "doc_id long, text string")
    labels = docs.where("doc_id < 300").select(
        "doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))
    scores = {r["doc_id"]: r["toxicity"]
              for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()}
    assert all((scores[i] >= 0.5) == (i % 5 == 0) for i in range(300, 400))
    assert scores[500] == scores[501] < 0.5
    assert fit_toxicity(docs, labels.limit(0)).score("any") == 0.5


def test_mix_meets_quotas_and_repeats_cheapest_first(spark):
    assert capped_targets({"a": 10, "b": 90}, {"a": 9, "b": 1}, 100, 3) == {"a": 30, "b": 70}
    both = least_cost_flow([(("a", "b"), 10), (("a",), 10), (("b",), 10)], {"a": 15, "b": 15}, 3)
    assert both == pytest.approx([10, 10, 10])
    rows = [(i, "a" if i % 3 else None, i % 7 + 1) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n int")
    quotas = {"a": 5000.0, None: 300.0}
    mixed = mix(docs, quotas, F.col("n").cast("long"), F.array("source"))
    taken = {r["source"]: r["n"] for r in mixed.groupBy("source").agg(
        F.sum(F.col("size") * F.col("times")).alias("n")).collect()}
    assert all(abs(taken[s] - quotas[s]) <= 7 for s in quotas)
    assert mixed.agg(F.max("times")).first()[0] == 3


def test_archive_round_trip_with_revisits_and_pushed_filters(spark):
    page = "<p>é</p>" * 20
    html = {1: page, 2: "short", 3: "short", 4: None, 5: page, 0: "x" * 300, 9: page}
    pages = spark.createDataFrame([(k, f"http://a/{k}\r\nX: y", h) for k, h in html.items()],
                                  "page_id long, url string, html string")
    path = table_path(spark, "warc")
    archive_pages(pages, path)
    rows = {r["page_id"]: r for r in archived_pages(spark, path).collect()}
    for k, h in html.items():
        data = (h or "").encode()
        again = k in (5, 9)
        assert (rows[k]["payload_bytes"], rows[k]["payload_digest"]) == (
            len(data), hashlib.sha256(data).hexdigest())
        assert (rows[k]["record_type"], rows[k]["refers_to"]) == (
            ("revisit", 1) if again else ("response", None))
        assert rows[k]["payload"] == (None if again else data)
    register(spark)
    records = spark.read.format("warc").option("payload", "false").load(path)
    assert records.where("type = 'revisit'").count() == 2


def test_urls_follow_the_longest_rule_and_learned_templates(spark):
    urls = {"http://a.ORG/x": ("allow", "org/"), "http://example.org/es/1": ("block", "example.org/es/"),
            "x://b.example.org/en/12?q": ("block", "example.org/en/1"), "http://org": ("allow", None),
            "no url": ("allow", None), "http://example.organic/es/": ("allow", None)}
    shop = {f"http://shop.com/de/{i}": ("block", "com/de/") for i in range(40)}
    pages = spark.createDataFrame(
        [(i, u) for i, u in enumerate([*urls, *shop, "http://shop.com/it/7", None])],
        "page_id long, url string")
    rows = judge_urls(pages, jobs.SITE_RULES).orderBy("page_id").collect()
    assert [(r["verdict"], r["rule"]) for r in rows[:-2]] == [*urls.values(), *shop.values()]
    assert (rows[-2]["verdict"], rows[-2]["rule"]) == ("block", None)  # like the rest of its host
    assert (rows[-1]["host"], rows[-1]["path"], rows[-1]["verdict"]) == ("", "", "allow")


def test_a_learned_template_blocks_its_pages_and_no_siblings(spark):
    rules = [Rule("block", "shop.com/item/1"), Rule("allow", "shop.com/news/1"),
             Rule("block", "shop.com/a/b/c/d/e/f/bad"), Rule("allow", "shop.com/a/b/c/d/e/f/good")]
    paths = [f"{kind}/{i}" for kind in ("item", "news") for i in range(200)]
    paths += [f"a/b/c/d/e/f/{kind}/{i}" for kind in ("bad", "good") for i in range(50)]
    pages = spark.createDataFrame([(i, f"http://shop.com/{p}") for i, p in enumerate(paths)],
                                  "page_id long, url string")
    rows = judge_urls(pages, rules).collect()
    assert {(r["path"].split("/")[1], r["verdict"]) for r in rows if r["rule"] is None} == {
        ("item", "block"), ("news", "allow")}
    deep = {r["path"]: r["template"] for r in rows if "/f/" in r["path"]}
    assert len(set(deep.values())) == 2  # what differs late in a path still counts


def test_branches_that_are_alike_share_their_labels(spark):
    # Made-up sections: in three of them one page in ten is labelled, and nearly all are bad.
    urls = [("s.com", f"/{section}/page/{i}", None if i % 10 else int(section != "fine"))
            for section in ("one", "two", "three", "fine") for i in range(100)]
    urls += [("s.com", f"/new/page/{i}", None) for i in range(100)]
    found = path_templates(spark.createDataFrame(urls, "host string, path string, bad int"))
    shares = {r["shape"][0]: (r["template"], r["labelled"], r["bad_share"]) for r in found.collect()}
    assert shares["one"] == shares["two"] == shares["three"] == shares["new"]
    assert shares["one"][1] == 30 and shares["one"][2] > 0.9
    assert shares["fine"][2] < 0.5


def test_many_separate_sources_are_mixed_apart():
    patterns = [((f"s{i}",), 10 + i) for i in range(5000)] + [(("s1", "s2"), 50)]
    quotas = {f"s{i}": 20.0 for i in range(5000)}
    taken = least_cost_flow(patterns, quotas, 3)
    assert taken[0] == 20 and taken[4999] == 20 and taken[1] + taken[2] + taken[5000] == 40


def test_near_copies_are_found_although_every_text_shares_a_phrase(spark):
    """Made-up texts over many partitions: a phrase in all of them, and pairs that differ by a word."""
    random = np.random.default_rng(11)
    phrase = "this phrase stands at the end of every single page"
    rows = {}
    for i in range(0, 120, 2):
        words = prose(random, 90).split()
        rows[i] = f"{' '.join(words)} {phrase}"
        words[40] = "changed"
        rows[i + 1] = f"{' '.join(words)} {phrase}"
    found = similar_documents(frame(spark, rows).repartition(13), 5, 80).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {k: k - k % 2 for k in rows}
