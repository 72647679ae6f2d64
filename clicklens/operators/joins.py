"""Joins whose large side may hold a few very hot keys.

``hot_key_join`` splits an inner equi-join in two:

* the ``max_hot_keys`` most frequent keys of the large side - a bounded set,
  found by a partial aggregation and a top-k - are joined by broadcasting the
  small side's rows for just those keys, so their rows are never shuffled;
* all other rows take the ordinary join, where no remaining key can hold more
  rows than the least frequent hot key.

Use it where adaptive execution cannot split a skewed partition, for example
when the small side is an aggregate already partitioned by the join key.  The
broadcast holds at most ``max_hot_keys`` keys times the small side's rows per
key, so pass a small side with one (or a few) rows per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(large: DataFrame, key: str, max_hot_keys: int) -> DataFrame:
    """The ``max_hot_keys`` keys with the most rows (at most that many rows)."""
    counts = large.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return counts.orderBy(F.desc("_rows"), F.asc(key)).limit(max_hot_keys).select(key)


def hot_key_join(large: DataFrame, small: DataFrame, key: str,
                 max_hot_keys: int = 1000) -> DataFrame:
    """Inner join on ``key``, hot keys of ``large`` joined without a shuffle."""
    hot = F.broadcast(hot_keys(large, key, max_hot_keys))
    small_hot = small.join(hot, key, "left_semi")
    hot_part = large.join(hot, key, "left_semi").join(F.broadcast(small_hot), key, "inner")
    cold_part = large.join(hot, key, "left_anti").join(small, key, "inner")
    return hot_part.unionByName(cold_part)
