"""Conversation repair against a search over all edits. All turns are made up for the tests."""

import hashlib
import heapq
import random
import re

import pytest

from credspark.llm.conversation_repair import cheapest_edits, repair_report

SCHEMA = "conv_id long, turn long, role string, text string"
FULL = {"u": "user", "a": "assistant"}


def expected(turns):
    """Faults and the cheapest repair of one conversation, by trying edits in order of cost."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    seen, faults = set(), ""
    for _, role, text in turns:
        ink = text.strip(" \t\n\v\f\r")
        faults += ("b" if not ink else "d" if (role, text) in seen
                   else "t" if ink[-1] not in ".!?" else ".")
        seen.add((role, text))
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, out = heapq.heappop(heap)
        if at == len(turns) and last in ("", "a"):
            break
        if (at, last) in done:
            continue
        done.add((at, last))
        then = "a" if last == "u" else "u"
        ways = [(2, "I", at, then, [f"{FULL[then]}:"])]
        if at < len(turns):
            _, role, text = turns[at]
            ways.append((3, "D", at + 1, last, []))
            if faults[at] not in "bd":
                late = faults[at] == "t"
                ways.append((2 + late, "R", at + 1, then, [f"{FULL[then]}:{text}"]))
                if role[:1] == then or (role[:1] == "s" and last == ""):
                    ways.append((late, "K", at + 1, role[:1], [f"{role}:{text}"]))
        for more, letter, after, now, lines in ways:
            heapq.heappush(heap, (cost + more, audit + letter, after, now, (*out, *lines)))
    digest = hashlib.sha256("\n".join(out).encode()).hexdigest()
    return (gaps, *(faults.count(f) for f in "bdt"), illegal, cost, audit, digest)


def test_edits_of_long_runs_end_well_formed():
    draw = random.Random(5)
    speakers = "".join(draw.choice("suax") for _ in range(700))
    faults = "".join(draw.choice("...tbd") for _ in speakers)
    edits, state = cheapest_edits(speakers, faults)
    said, turns = "", iter(zip(speakers, faults))
    for edit in edits + ("", "II", "I", "")[state]:
        speaker, fault = (None, ".") if edit == "I" else next(turns)
        if edit != "D":
            assert fault not in "bd"
            said += speaker if edit == "K" else "a" if said.endswith("u") else "u"
    assert re.fullmatch("(s?(ua)+)?", said)


@pytest.mark.parametrize("piece_turns", [1, 3, 4096])
def test_report_matches_a_search_over_all_edits(spark, piece_turns):
    draw = random.Random(piece_turns)
    texts = ["Yes.", "No", "Why?", " \n", "", "Fine! ", "é…", "Yes."]
    talks = {conv: [(draw.choice([None, 0, 1, 2, 3, 5, 8]),
                     draw.choice(["user", "assistant", "system", "tool", ""]), draw.choice(texts))
                    for _ in range(draw.choice([1, 2, 3, 5, 9]))] for conv in range(60)}
    talks[60] = [(t, "user" if t % 2 else "assistant", f"{t}.") for t in range(90)]
    rows = [(conv, *turn) for conv, turns in talks.items() for turn in turns]
    talks[61] = []
    got = repair_report(spark.createDataFrame(rows, SCHEMA).repartition(5),
                        spark.createDataFrame([(c,) for c in talks], "conv_id long"),
                        piece_turns).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == {c: expected(t) for c, t in talks.items()}


def test_nulls_clashing_columns_and_empty_tables(spark):
    turns = spark.createDataFrame([(None, None, None, None, "x"), (None, 1, "user", "Hi.", "y")],
                                  SCHEMA + ", audit string")
    rows = repair_report(turns, turns).collect()
    assert [(r["conv_id"], r["blank"], r["audit"]) for r in rows] == [(None, 1, "DKI")]
    nothing = turns.limit(0)
    assert repair_report(nothing, nothing).collect() == []
    report = repair_report(nothing, turns).collect()
    assert [tuple(r) for r in report] == [(None, *expected([]))]
