"""Seeded, partition-independent pseudo-random numbers from keys.

``rand(seed)`` depends on how rows are partitioned, so repeatable sampling here draws from
the first eight hex digits of ``md5(seed:key)`` instead: the same key and seed give the
same number on any cluster layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from credspark.functions.scalars import col


def hash_int(seed, key) -> Column:
    """Unsigned 32-bit integer from ``md5(seed:key)``, as a long."""
    text = F.concat(F.lit(str(seed)), F.lit(":"), col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def hash_unit(seed, key) -> Column:
    """Uniform number in [0, 1) from ``md5(seed:key)``."""
    return hash_int(seed, key) / F.lit(4294967296.0)
