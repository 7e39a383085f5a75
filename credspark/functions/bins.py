"""Binning and threshold-ladder expressions.

Fixed bins are right-closed, ``lo < x <= hi``; a value at or below the first edge, above
the last edge, or null gets no band (Spark's ``Bucketizer`` is left-closed and would
disagree). Quantile bins use edges fitted by :mod:`credspark.functions.quantiles` with the
same right-closed rule, except that the first band also holds its lowest edge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from credspark.functions.scalars import col


def cut_fixed(x, edges: Sequence[float], labels: Sequence[str],
              include_lowest: bool = False) -> Column:
    """Label ``x`` by the right-closed interval of ``edges`` it falls in, else null."""
    if len(labels) != len(edges) - 1:
        raise ValueError("need one label per interval")
    x = col(x)
    out = None
    for i, label in enumerate(labels):
        lo, hi = float(edges[i]), float(edges[i + 1])
        lower = (x >= F.lit(lo)) if (include_lowest and i == 0) else (x > F.lit(lo))
        cond = lower & (x <= F.lit(hi))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def cut_edges(x, edges: Sequence[float], labels: Sequence | None = None) -> Column:
    """Quantile-style banding with fitted, de-duplicated ``edges``.

    Band i holds ``edges[i] < x <= edges[i+1]``; band 0 also holds ``edges[0]``. With
    ``labels`` the first ``len(edges) - 1`` labels are used, otherwise the 0-based band
    number. Fewer than two edges give null everywhere.
    """
    edges = sorted(set(float(e) for e in edges))
    if len(edges) < 2:
        return F.lit(None).cast("string" if labels is not None else "int")
    names = list(labels[: len(edges) - 1]) if labels is not None else list(range(len(edges) - 1))
    return cut_fixed(x, edges, names, include_lowest=True)


def fill(c, value) -> Column:
    """Replace null by ``value``."""
    return F.coalesce(col(c), F.lit(value))


def ladder(x, steps: Sequence[tuple[float, str]], otherwise: str,
           strict: bool = False) -> Column:
    """Left-closed threshold ladder: the first step with ``x < bound`` wins.

    ``steps`` are (bound, label) in increasing order; the test is ``x < bound``, or
    ``x <= bound`` with ``strict=True``. Values past the last bound get ``otherwise``;
    a null x stays null.
    """
    x = col(x)
    out = None
    for bound, label in steps:
        cond = (x <= F.lit(bound)) if strict else (x < F.lit(bound))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.when(x.isNotNull(), out.otherwise(F.lit(otherwise)))


# Information-value rating: upper bounds (exclusive) and their ratings.
IV_RATING = [(0.02, "Useless"), (0.10, "Weak"), (0.30, "Medium"), (0.50, "Strong")]
IV_RATING_TOP = "Suspicious"


def iv_rating(iv) -> Column:
    """< 0.02 Useless, < 0.10 Weak, < 0.30 Medium, < 0.50 Strong, otherwise Suspicious."""
    return ladder(iv, IV_RATING, IV_RATING_TOP)


def spread_verdict(spread) -> Column:
    """>= 0.10 Strong, >= 0.05 Moderate, >= 0.03 Weak, > 0 Skip, zero or null Drop."""
    s = col(spread)
    return (F.when(s >= 0.10, "Strong").when(s >= 0.05, "Moderate").when(s >= 0.03, "Weak")
            .when(s > 0, "Skip").otherwise("Drop"))


def risk_label(rate_minus_baseline) -> Column:
    """Risk label of a rate relative to the baseline default rate."""
    d = col(rate_minus_baseline)
    return (F.when(d >= 0.05, "VeryHigh").when(d >= 0.03, "High").when(d >= 0.01, "MedHigh")
            .when(d >= -0.01, "Medium").when(d >= -0.03, "MedLow").when(d >= -0.05, "Low")
            .otherwise("VeryLow"))
