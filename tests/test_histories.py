"""Loan histories against plain Python over tables with nulls, repeated rows and repeated keys."""

from collections import Counter, defaultdict
from itertools import product

import pytest

from credspark.operators.histories import (open_credit_overlap, payment_patterns,
                                           state_at_application, time_to_arrears)
from credspark.sources.loan_tables import read_tables
from credspark.streaming.arrears import current_arrears, watch_arrears


@pytest.fixture(scope="module")
def tables(spark, odd):
    return read_tables(spark, odd)


def groups(rows, *keys):
    found = defaultdict(list)
    for row in rows.collect():
        found[tuple(row[k] for k in keys)].append(row)
    return found


def test_state_at_application(tables):
    snapshots = {name: groups(tables[f"{name}_balance"], "SK_ID_CURR") for name in ("card", "pos")}
    expected = Counter()
    for (loan, owner, day), rows in groups(tables["prior_application"], "SK_ID_PREV", "SK_ID_CURR",
                                           "DAYS_DECISION").items():
        state = []
        for own in snapshots.values():
            seen = [r for r in own[owner,] if day is not None and r["MONTHS_BALANCE"] is not None
                    and 30 * (r["MONTHS_BALANCE"] + 1) <= day]
            month = max((r["MONTHS_BALANCE"] for r in seen), default=None)
            last = [r for r in seen if r["MONTHS_BALANCE"] == month]
            state += [month, len({r["SK_ID_PREV"] for r in last}),
                      max((r["SK_DPD"] for r in last if r["SK_DPD"] is not None), default=None)]
        expected[loan, owner, *state] += len(rows)
    got = state_at_application(tables["prior_application"], {
        "card": tables["card_balance"], "pos": tables["pos_balance"]})
    assert Counter(map(tuple, got.collect())) == expected


def test_time_to_arrears(tables):
    ends = []
    for rows in groups(tables["pos_balance"].where("MONTHS_BALANCE is not null"),
                       "SK_ID_PREV").values():
        months = [r["MONTHS_BALANCE"] for r in rows]
        late = [r["MONTHS_BALANCE"] for r in rows if (r["SK_DPD"] or 0) >= 30]
        ends.append((min(late, default=max(months)) - min(months), bool(late)))
    share, expected = 1.0, {}
    for age in range(max(ends)[0] + 1):
        risk, arrears = sum(end >= age for end, _ in ends), sum(e == (age, True) for e in ends)
        share *= 1 - arrears / risk
        expected[age] = risk, arrears, pytest.approx(share)
    rows = time_to_arrears(tables["pos_balance"]).collect()
    assert {r[0]: tuple(r)[1:] for r in rows} == expected
    assert time_to_arrears(tables["pos_balance"].limit(0)).collect() == []


def test_open_credit_overlap(tables):
    expected = {}
    for (owner,), rows in groups(tables["bureau_credit"].where("DAYS_CREDIT is not null"),
                                 "SK_ID_CURR").items():
        spans = [(r["DAYS_CREDIT"], float("inf") if r["DAYS_CREDIT_ENDDATE"] is None else
                  max(r["DAYS_CREDIT"], r["DAYS_CREDIT_ENDDATE"]), r["AMT_CREDIT_SUM"] or 0)
                 for r in rows]
        # The number and the total may peak only where a credit starts or another has just ended.
        days = {d for a, b, _ in spans for d in (a, b + 1) if d < float("inf")}
        by_day = {d: [x for a, b, x in spans if a <= d <= b] for d in days}
        most = max(map(len, by_day.values()))
        expected[owner] = (most, min(d for d, x in by_day.items() if len(x) == most),
                           pytest.approx(max(sum(x) for x in by_day.values() if x)))
    got = open_credit_overlap(tables["bureau_credit"]).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == expected


def test_payment_patterns(tables):
    def band(days):
        return "None" if days <= 0 else "Low" if days <= 30 else "Medium" if days <= 60 else "High"

    found, loans = Counter(), 0
    known = tables["card_balance"].where("MONTHS_BALANCE is not null and SK_DPD is not null")
    for rows in groups(known, "SK_ID_PREV").values():
        worst = {}
        for r in rows:
            worst[r["MONTHS_BALANCE"]] = max(r["SK_DPD"], worst.get(r["MONTHS_BALANCE"], -1))
        course = [band(worst[m]) for m in sorted(worst)]
        loans += 1
        for n in (2, 3, 4):
            for pattern in product(["None", "Low", "Medium", "High"], repeat=n):
                rest = iter(course)
                if all(a != b for a, b in zip(pattern, pattern[1:])) and all(
                        b in rest for b in pattern):
                    found[pattern] += 1
    got = {tuple(r["pattern"]): r["loans"] for r in payment_patterns(tables["card_balance"]).collect()}
    assert got == {p: n for p, n in found.items() if n * 100 >= loans}


def test_arrears_do_not_depend_on_order_batches_or_repeats(spark, tables, tmp_path):
    payments = tables["installment_payment"].where("SK_ID_PREV % 10 = 0").repartition(1)
    expected = {}
    for (loan,), rows in groups(payments.distinct(), "SK_ID_PREV").items():
        parts = defaultdict(list)
        for r in rows:
            parts[r["NUM_INSTALMENT_VERSION"], r["NUM_INSTALMENT_NUMBER"]].append(r)
        owed = [(max(r["AMT_INSTALMENT"] or 0 for r in p), sum(r["AMT_PAYMENT"] or 0 for r in p))
                for p in parts.values()]
        late = [due - paid for due, paid in owed if due - paid > 0.005]
        days = [r["DAYS_ENTRY_PAYMENT"] for r in rows if r["DAYS_ENTRY_PAYMENT"] is not None]
        expected[loan] = (len(parts), *map(pytest.approx, map(sum, (*zip(*owed), late))), len(late),
                          max(days, default=None))
    (tmp_path / "arriving").mkdir()
    arriving = str(tmp_path / "arriving")
    stream = spark.readStream.schema(payments.schema).option("maxFilesPerTrigger", 2).parquet(arriving)
    first, second, third = payments.randomSplit([0.4, 0.3, 0.3], seed=3)
    for delivery in (third.repartition(3), first.unionByName(third), second.unionByName(first)):
        delivery.write.mode("append").parquet(arriving)
        watch_arrears(stream, str(tmp_path / "state"), once=True).awaitTermination()
    got = current_arrears(spark, str(tmp_path / "state")).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == expected
