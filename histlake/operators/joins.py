"""Joins of facts with versions on one key and a condition.

They are plain equi-joins: adaptive execution measures the shuffled partitions and
splits the one that holds a hot key, so no extra pass counts keys beforehand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keyed_join(left: DataFrame, right: DataFrame, key: str, how: str = "left", condition: Column | None = None) -> DataFrame:
    """`left` joined to `right` on `key` and `condition`: left's columns, then right's others.

    Columns of `right` other than the key must not clash with `left`'s; the
    condition refers to columns by their plain names.
    """
    others = [c for c in right.columns if c != key]
    named = right.select(F.col(key).alias("_rkey"), *others)
    on = F.col(key) == F.col("_rkey")
    return left.join(named, on if condition is None else on & condition, how).drop("_rkey")
