"""Segments, scorecards, spread risk, sketches and stored summaries on small or odd tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from credspark.operators import rollups
from credspark.operators.evaluation import fairness_report
from credspark.operators.graph import spread_risk
from credspark.operators.running_summaries import SummaryBook, summaries
from credspark.operators.segments import risk_segments
from credspark.operators.sketches import grouped_quantiles, sketch_amounts
from credspark.sources.loan_tables import SchemaError, import_files, read_tables
from credspark.sources.row_audit import LOAN_RULES, OWNER_RULES, broken_rules, rule_counts
from credspark.session import published


def test_segments_are_found_by_their_conditions(spark):
    # Made-up rows: b matters most, then a among those with b = y; c repeats b under another name.
    rows = [(a, b, b, int(b == "y" and (a is None or i % 4 == 0)))
            for a in ("p", "q", None) for b in ("x", "y") for i in range(40)]
    frame = spark.createDataFrame(rows, "a string, b string, c string, bad int")
    got = {tuple(r["rule"]): (r["n"], r["defaults"], r["rate"])
           for r in risk_segments(frame, ["c", "b", "a"], F.col("bad") == 1, rounds=2).collect()}
    assert got == {("b = x",): (120, 0, 0.0), ("b <> x", "a = (null)"): (40, 40, 1.0),
                   ("b <> x", "a <> (null)"): (80, 20, 0.25)}
    whole = risk_segments(frame, ["a"], F.lit(True)).collect()
    assert [tuple(r) for r in whole] == [([], 240, 240, 1.0)]
    assert risk_segments(frame.limit(0), ["a"], F.col("bad") == 1).collect() == []


def test_spread_risk_solves_the_equations(spark):
    # Made-up applicants: "lone" is linked to nobody labelled, "far" over another hub only.
    kinds = [("a", 0.1, "x", 1), ("a", 0.1, "y", 0), ("b", 0.2, "x", 0), ("b", 0.3, "z", None),
             ("a", 9.0, None, None), ("far", None, "z", None), ("far", None, None, None),
             ("lone", None, "lone", None), (None, None, None, None), ("c", 0.3, "y", 1)]
    rows = [(i, *kind) for i, kind in enumerate(kinds * 3)]
    frame = spark.createDataFrame(rows, "SK_ID_CURR long, ORGANIZATION_TYPE string, "
                                  "REGION_POPULATION_RELATIVE double, OCCUPATION_TYPE string, "
                                  "TARGET int")
    got = {r[0]: tuple(r)[1:] for r in spread_risk(frame).collect()}
    region = {0.1: 0, 0.2: 1, 0.3: 2, 9.0: 2}  # quintile edges 0.1, 0.14..., 0.3 by value
    hubs = {i: [h for h in (o and "o" + o, d and f"r{region[d]}", j and "j" + j) if h]
            for i, o, d, j, _ in rows}
    risk = {h: 0.5 for own in hubs.values() for h in own}
    own = {r[0]: r[4] for r in rows}
    for _ in range(3000):
        for i in own:
            if rows[i][4] is None:
                own[i] = np.mean([risk[h] for h in hubs[i]]) if hubs[i] else None
        risk = {h: np.mean([own[i] for i in own if h in hubs[i]]) for h in risk}
    assert set(got) == {i for i, *_, t in rows if t is None}
    for i, (n, value) in got.items():
        lost = not hubs[i] or rows[i][1] == "lone"
        assert n == len(hubs[i])
        assert value is None if lost else value == pytest.approx(own[i], abs=1e-5)


def test_sketched_quantiles_are_within_their_error(spark, odd):
    rows = read_tables(spark, odd, ["applicant"])["applicant"]
    rows = rows.crossJoin(spark.range(12)).withColumn("AMT", F.col("AMT_CREDIT") + F.col("id") * 7)
    dims = ["CODE_GENDER", "REGION_RATING_CLIENT"]
    got = grouped_quantiles(sketch_amounts(rows, dims, ["AMT"]), dims, {"q1": 0.1, "q5": 0.5})
    values = rows.select(*dims, "AMT").where("AMT is not null").toPandas()
    checked = 0
    for r in got.collect():
        own = values
        for d in dims:
            if d in r["grouping"]:
                own = own[own[d].isna() if r[d] is None else own[d] == r[d]]
        amounts = own["AMT"].to_numpy()
        assert r["n"] == len(amounts)
        for name, q in (("q1", 0.1), ("q5", 0.5)):
            assert r[name] in amounts
            assert (amounts < r[name]).sum() <= (q + 0.01) * r["n"] + 1
            assert (amounts <= r[name]).sum() >= (q - 0.01) * r["n"] - 1
        checked += 1
    assert checked == sum(len(values.drop_duplicates(d)) if d else 1
                          for d in ([], ["CODE_GENDER"], ["REGION_RATING_CLIENT"], dims))


def test_summaries_grow_to_those_of_the_whole_table(spark, odd, tmp_path):
    whole = {"installment_payment": rollups.installment_summary,
             "card_balance": rollups.utilization_summary, "pos_balance": rollups.delinquency_summary,
             "bureau_credit": rollups.bureau_summary,
             "prior_application": rollups.prior_application_summary}
    tables = read_tables(spark, odd, list(whole))
    for name, summary in summaries().items():
        book = SummaryBook(spark, f"{tmp_path.name}/{name}", summary)
        assert book.deliveries() == []
        parts = tables[name].randomSplit([0.5, 0.3, 0.2], seed=1)
        for i in (0, 1, 1, 2, 0):
            book.add(parts[i], f"part{i}")
        again = SummaryBook(spark, f"{tmp_path.name}/{name}", summary)
        assert again.deliveries() == ["part0", "part1", "part2"]
        expected = {r[0]: r for r in whole[name](tables[name]).collect()}
        got = again.measures().collect()
        assert len(got) == len(expected)
        for row in got:
            for measure, value in expected[row[0]].asDict().items():
                assert row[measure] == (value if value is None else pytest.approx(value, abs=1e-9))
        moved = again.changes(parts[2], "part1", "part2").collect()
        keys = {r[0] for r in parts[2].select("SK_ID_CURR").collect()}
        assert len(moved) == len(keys) * len(summary.measures)
        with pytest.raises(ValueError):
            book.add(parts[0], "a/b")


def test_audit_names_every_broken_rule(spark):
    rows = [(1, 10, "a"), (1, 10, "a"), (1, 10, "a "), (2, 10, None), (2, 10, None), (9, 10, "x"),
            (1, 99, "x"), (1, 99, "x"), (8, 99, "x")]
    frame = spark.createDataFrame(rows, "SK_ID_PREV long, SK_ID_CURR long, note string")
    applicants = spark.createDataFrame([(10,), (10,), (11,)], "SK_ID_CURR long")
    loans = spark.createDataFrame([(1, 10), (2, 11)], "SK_ID_PREV long, SK_ID_CURR long")
    checked = broken_rules(frame, applicants, loans)
    assert sorted(map(str, (tuple(r)[:3] for r in checked.collect()))) == sorted(map(str, rows))
    found = sorted((r[0], r[1], ",".join(r["rules"])) for r in checked.collect())
    assert found == sorted([
        (1, 10, ""), (1, 10, "repeated"), (1, 10, ""), (2, 10, "other_owner"),
        (2, 10, "repeated,other_owner"), (9, 10, "unknown_loan"),
        (1, 99, "unknown_applicant,other_owner"), (1, 99, "repeated,unknown_applicant,other_owner"),
        (8, 99, "unknown_applicant,unknown_loan")])
    counts = {r["rule"]: (r["total_rows"], r["bad_rows"])
              for r in rule_counts(checked, OWNER_RULES + LOAN_RULES).collect()}
    assert counts == {"repeated": (9, 3), "unknown_applicant": (9, 3), "unknown_loan": (9, 2),
                      "other_owner": (9, 4)}
    assert [r["bad_rows"] for r in rule_counts(broken_rules(frame.limit(0), applicants),
                                               OWNER_RULES).collect()] == [0, 0]


def test_fairness_shares_by_hand(spark):
    rows = [("F", 0, 0), ("F", 0, 1), ("F", 1, 1), ("F", 1, 0), ("M", 0, 0), (None, 1, 1)]
    frame = spark.createDataFrame(rows, "Gender string, label int, predicted int")
    got = {r["state"]: tuple(r)[2:] for r in fairness_report(frame, ["Gender"]).collect()}
    assert got == {"F": (4, 0.5, 0.5, 0.5, 0.5), "M": (1, 0.0, 0.0, None, 1.0),
                   None: (1, 1.0, None, 0.0, 0.0)}


def test_csv_files_keep_quotes_breaks_and_blanks(spark, tmp_path):
    # Made-up files: columns in another order, one that no table declares, odd text.
    texts = [' a, "b" ', "line\nbreak\r\nx\ry", "NA", "None", "é中", "'", "\\", '"', "#x"]
    quoted = "".join('%d,"%s",NaN,zzz\n' % (i, t.replace('"', '""')) for i, t in enumerate(texts))
    (tmp_path / "edges.csv").write_text("parent,remark,child\n" + "a,1,b\n" + '"",2,\n', newline="")
    names = ["SK_ID_CURR", "ORGANIZATION_TYPE", "AMT_CREDIT", "remark"]
    from credspark.sources.loan_tables import SCHEMAS
    rest = [f.name for f in SCHEMAS["applicant"] if f.name not in names + ["TARGET"]]
    lines = (",".join(names + rest) + "\n"
             + quoted.replace("zzz\n", "zzz" + "," * len(rest) + "\n"))
    (tmp_path / "new.csv").write_text(lines, newline="")
    tables = import_files(spark, {"applicant": [str(tmp_path / "new.csv")],
                                  "network_edge": [str(tmp_path / "edges.csv")]})
    got = {r["SK_ID_CURR"]: r for r in published(spark, "loans_applicant").collect()}
    assert [got[i]["ORGANIZATION_TYPE"] for i in range(len(texts))] == texts
    assert {(r["TARGET"], r["AMT_CREDIT"], r["CODE_GENDER"]) for r in got.values()} == {(None,) * 3}
    assert sorted(map(str, map(tuple, tables["network_edge"].collect()))) == [
        "('a', 'b')", "(None, None)"]
    with pytest.raises(SchemaError, match="edges.csv.*NAME_CONTRACT_TYPE|edges.csv.*SK_ID_PREV"):
        import_files(spark, {"prior_application": [str(tmp_path / "edges.csv")]})
