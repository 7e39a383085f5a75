"""Column expressions and small fitting helpers shared by the operators."""

from credspark.functions.bins import (
    cut_edges,
    cut_fixed,
    fill,
    iv_rating,
    ladder,
    risk_label,
    spread_verdict,
)
from credspark.functions.hashing import hash_int, hash_unit
from credspark.functions.quantiles import (
    medians,
    quantile_edges,
    quantiles_long,
    ranked_values,
    running_totals,
)
from credspark.functions.scalars import (
    clip,
    days_to_years,
    guarded_ratio,
    null_if_equal,
    safe_ratio,
    state_key,
)

__all__ = [
    "cut_edges", "cut_fixed", "fill", "iv_rating", "ladder", "risk_label", "spread_verdict",
    "hash_int", "hash_unit", "medians", "quantile_edges", "quantiles_long", "ranked_values",
    "running_totals", "clip", "days_to_years", "guarded_ratio", "null_if_equal", "safe_ratio",
    "state_key",
]
