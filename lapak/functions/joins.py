"""Joins that adaptive execution can split on a hot key.

Adaptive execution splits a large partition only where an exchange stands
directly under the join. A side that was aggregated on the join key has none:
its partitioning is reused, and a hot key then stays in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPLITS = 1024


def splittable_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner", *,
                    null_safe: bool = True) -> DataFrame:
    """Join on ``keys``; a null matches a null unless ``null_safe`` is off.

    Both sides also carry a number derived from the keys. It changes no match,
    but no earlier partitioning covers it, so both sides get an exchange of
    their own and a hot key can be split over several tasks. The result has
    the left side's columns, then the right side's without the keys.
    """
    extra = [c for c in right.columns if c not in keys]
    split = F.pmod(F.xxhash64(*keys), F.lit(_SPLITS))
    a = left.withColumn("_split", split).alias("_l")
    b = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *extra).withColumn(
        "_r_split", F.pmod(F.xxhash64(*[F.col(f"_r_{k}") for k in keys]), F.lit(_SPLITS)))
    on = F.col("_split") == F.col("_r_split")
    for k in keys:
        a_key, b_key = F.col(f"_l.{k}"), F.col(f"_r_{k}")
        on = on & (a_key.eqNullSafe(b_key) if null_safe else a_key == b_key)
    joined = a.join(b, on, how)
    return joined.drop("_split", "_r_split", *[f"_r_{k}" for k in keys])
