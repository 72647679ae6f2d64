"""Connected components of a link table, without collecting links or nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.session import work_dir


def _to_larger(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node among it and its neighbours."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.filter(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _to_smaller(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    return (links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(least.select("a", F.col("m").alias("b"))).filter(F.col("a") != F.col("b")).distinct())


def connected(links: DataFrame) -> DataFrame:
    """``a, b``: every linked node ``a`` with the smallest node ``b`` that links lead to, itself left out.

    ``links`` has two node columns ``a`` and ``b``, in any order, repeated or
    not.  Rounds of the large-star and small-star steps end when a round changes
    nothing; each round is a checkpoint, so a lost executor repeats one round.
    """
    work_dir(links.sparkSession)
    links = (links.filter(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    state = lambda t: t.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    before, now = None, state(links)
    while before != now:
        links = _to_smaller(_to_larger(links)).checkpoint()
        before, now = now, state(links)
    return links
