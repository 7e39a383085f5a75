"""The filter audit against applying the filters one after another. Texts are made up."""

import re
from collections import Counter
from itertools import permutations

from credspark.llm.filter_audit import audit_orders, failure_counts, shares

PLAIN = " ".join(f"word{i}" for i in range(120))
TEXTS = [PLAIN, PLAIN.upper(), PLAIN + " #", "a b c", "", None, " \t", "same " * 130, "AB", "é É",
         "SAME & " * 40, PLAIN.replace(" ", " "), "x" * 100_000 + " " + PLAIN]


def failed(text, doc_id, first):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {name for name, fails in {
        "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": re.search(r"[#$%&*|]", text), "E": first[text] < doc_id}.items() if fails}


def test_steps_match_applying_the_filters(spark):
    rows = [(i, TEXTS[i * 7 % len(TEXTS)], ["en", "de", None][i % 3]) for i in range(80)]
    rows += [rows[3], rows[60]]
    labels = [(i, i % 2, None if i % 5 else 1) for i in range(0, 80, 3)] + [(3, 0, 1)]
    docs = spark.createDataFrame([(*r, 9) for r in rows],
                                 "doc_id long, text string, lang string, failed int")
    got = audit_orders(failure_counts(docs.repartition(5), spark.createDataFrame(
        labels, "doc_id long, quality int, toxic int"))).collect()

    first = {}
    for doc_id, text, _ in rows:
        first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    good = {i for i, quality, _ in labels if quality == 1}
    toxic = {i for i, _, mark in labels if mark == 1}
    expected = {}
    for part in ("en", "de", ""):
        own = [(i, failed(t or "", i, first)) for i, t, lang in rows if (lang or "") == part]
        removed_by = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                gone = [i for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                removed_by[name] += len(gone)
                expected[part, order, step] = [
                    len(left), len(gone), sum(name in f for _, f in own) - len(gone),
                    sum(f == {name} for _, f in own), sum(i in good for i in gone),
                    sum(i in toxic for i in gone)]
        for (own_part, order, step), values in expected.items():
            if own_part == part:
                values.append(removed_by[order[step - 1]])
    assert {tuple(r)[:3]: list(r)[3:] for r in got} == expected


def test_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "same", "en"), (4, "same", "en"), (None, None, None)],
                                 "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    counts = {(r["part"], r["failed"]): r["docs"] for r in failure_counts(docs, labels).collect()
              if r["docs"]}
    assert counts == {("en", 1): 1, ("en", 17): 1, ("", 1): 1}
    assert audit_orders(failure_counts(docs.limit(0), labels)).count() == 0


def test_shares_are_averages_over_all_orders():
    removed = [0, 5, 3, 6, 10, 12, 11, 13]
    for i, share in enumerate(shares(removed)):
        steps = []
        for order in permutations(range(3)):
            before = sum(1 << j for j in order[:order.index(i)])
            steps.append(removed[before | 1 << i] - removed[before])
        assert share * 6 == sum(steps)
    assert shares([0, 4]) == [4]
