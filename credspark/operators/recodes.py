"""Recodes of raw categories, outcome labels, ordinal codes and union by name."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credspark.functions.scalars import col


def recode_membership(c, members: Sequence[str], inside: str, outside: str,
                      null_label: str | None = None) -> Column:
    """``inside`` when the text is one of ``members`` (exact match), else ``outside``.

    A null gets ``null_label`` when given, otherwise ``outside``.
    """
    c = col(c)
    out = F.when(c.isin(list(members)), F.lit(inside)).otherwise(F.lit(outside))
    if null_label is not None:
        out = F.when(c.isNull(), F.lit(null_label)).otherwise(out)
    return out


def outcome_label(target, states: Sequence[str] = ("Repaid", "Defaulted")) -> Column:
    """0 -> states[0], 1 -> states[1], anything else (null included) -> null."""
    t = col(target)
    return F.when(t == 0, F.lit(states[0])).when(t == 1, F.lit(states[1]))


def outcome_code(label, states: Sequence[str] = ("Repaid", "Defaulted")) -> Column:
    """Inverse of :func:`outcome_label`: states[0] -> 0, states[1] -> 1, else null."""
    lab = col(label)
    return F.when(lab == states[0], F.lit(0)).when(lab == states[1], F.lit(1)).cast("int")


def count_flag(c, yes: str, no: str) -> Column:
    """``yes`` when the count is positive, else ``no`` (a null count included)."""
    return F.when(F.coalesce(col(c) > 0, F.lit(False)), F.lit(yes)).otherwise(F.lit(no))


def ordinal_code(c, states: Sequence[str], null_state: str = "Unknown") -> Column:
    """Position of the state in ``states``; null is read as ``null_state``; unknown -> 0."""
    mapping = F.create_map(*[x for i, s in enumerate(states) for x in (F.lit(s), F.lit(i))])
    return F.coalesce(F.try_element_at(mapping, F.coalesce(col(c), F.lit(null_state))),
                      F.lit(0)).cast("int")


def modes(df: DataFrame, specs: Mapping[str, tuple[str, Sequence[str]]]) -> dict:
    """Most frequent value of several columns in one job; ties go to the smallest text.

    ``specs`` maps a name to ``(column, excluded values)``. Nulls never count.
    """
    entries = []
    for name, (c, excl) in specs.items():
        v = F.col(c).cast("string")
        keep = v.isNotNull()
        if excl:
            keep = keep & ~v.isin(list(excl))
        entries.append(F.when(keep, F.struct(F.lit(name).alias("name"), v.alias("v"))))
    long = (df.select(F.explode(F.array(*entries)).alias("e"))
            .where(F.col("e").isNotNull()).select("e.name", "e.v"))
    counts = long.groupBy("name", "v").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("name").agg(
        F.min_by("v", F.struct((-F.col("n")).alias("neg_n"), F.col("v").alias("v"))).alias("m"))
    found = {r["name"]: r["m"] for r in best.collect()}
    return {name: found.get(name) for name in specs}


def union_by_name(*frames: DataFrame) -> DataFrame:
    """Stack frames by column name; a column missing on one side becomes null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
