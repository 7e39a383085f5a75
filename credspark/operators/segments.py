"""Segments of applicants with clearly different default rates, described by conditions.

A shallow decision tree over categorical features, grown level by level. Each level costs one
count of states and outcomes for all segments at once; only these counts reach the driver.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from math import log2
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_STATE = "(null)"
#: Gains of information that differ by less count as equal.
TIE = 1e-9


class Condition(NamedTuple):
    feature: str
    state: str
    holds: bool

    def __str__(self) -> str:
        return f"{self.feature} {'=' if self.holds else '<>'} {self.state}"


def _entropy(defaults: int, n: int) -> float:
    return -sum(k / n * log2(k / n) for k in (defaults, n - defaults) if k)


def _best_split(n: int, defaults: int, states: dict, least: float) -> tuple[str, str] | None:
    """The feature and state whose division gains most, by name where several do."""
    gains = {}
    for key, (k, bad) in states.items():
        rest, rest_bad = n - k, defaults - bad
        if min(k, rest) >= least and rest:
            gains[key] = (_entropy(defaults, n) - k / n * _entropy(bad, k)
                          - rest / n * _entropy(rest_bad, rest))
    best = max(gains.values(), default=0.0)
    return min(k for k, gain in gains.items() if gain >= best - TIE) if best > TIE else None


def risk_segments(rows: DataFrame, features: Sequence[str], event: Column, rounds: int = 3,
                  min_share: float = 0.01) -> DataFrame:
    """Divide ``rows`` in two by one state of one feature, and each part again, ``rounds`` times.

    A division must gain information about ``event`` and leave each part ``min_share`` of all
    rows. A null is a state of its own. Returns ``rule`` (conditions in order of division), ``n``,
    ``defaults`` and ``rate`` of each segment; no rows give no segments.
    """
    states = rows.select(event.cast("int").alias("_event"),
                         *[F.coalesce(F.col(f), F.lit(NULL_STATE)).alias(f) for f in features])

    def fits(rule: tuple[Condition, ...]) -> Column:
        test = F.lit(True)
        for condition in rule:
            same = F.col(condition.feature) == condition.state
            test = test & (same if condition.holds else ~same)
        return test

    final, growing = {}, [()]
    total = None
    for level in range(rounds + 1):
        segment = F.coalesce(*[F.when(fits(rule), i) for i, rule in enumerate(growing)])
        # Every row counts once in all and, while segments may still be divided, for each feature.
        cells = [F.struct(F.lit("").alias("f"), F.lit("").alias("s"))]
        if level < rounds:
            cells += [F.struct(F.lit(f).alias("f"), F.col(f).alias("s")) for f in features]
        counts = (states.select("_event", segment.alias("i"), F.explode(F.array(*cells)).alias("c"))
                  .where("i is not null").groupBy("i", "c.f", "c.s")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("_event").alias("bad")).collect())
        found = defaultdict(dict)
        for row in counts:
            found[row["i"]][row["f"], row["s"]] = row["n"], row["bad"]
        sizes = {i: cell.pop(("", "")) for i, cell in found.items()}
        total = sum(n for n, _ in sizes.values()) if total is None else total
        after = []
        for i, (n, bad) in sorted(sizes.items()):
            rule = growing[i]
            split = _best_split(n, bad, found[i], min_share * total) if level < rounds else None
            if split is None:
                final[rule] = n, bad
            else:
                after += [(*rule, Condition(*split, holds)) for holds in (True, False)]
        growing = after
        if not growing:
            break
    return rows.sparkSession.createDataFrame(
        [([str(c) for c in rule], n, bad, bad / n) for rule, (n, bad) in final.items()],
        "rule array<string>, n long, defaults long, rate double")
