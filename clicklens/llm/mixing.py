"""Mix sources to target weights by weighted sampling without replacement.

Every document draws an exponential key whose rate is its quality weight
(Efraimidis and Spirakis): taking documents in key order is a weighted sample
of any size.  Each source has a budget of words.  Whole epochs over the source
come first; the rest of the budget is filled in key order.

The running total over a source is taken in two steps, so no task ever holds a
whole source: totals per key range first, then the documents of the single
range in which the budget ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.llm.texts import without, word_array
from clicklens.session import work_dir

WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
KEY_RANGES = 1 << 16
# Up to this many sources, their budgets are sent to every task.
MAX_SHARED_SOURCES = 100_000
SYMBOLS = "#*$%&|<>"


def quality_weight(text: Column) -> Column:
    """Between 0.1 and 1: the share of a text's characters that are not markup symbols."""
    return F.greatest(F.length(without(text, SYMBOLS)) / F.greatest(F.length(text), F.lit(1)), F.lit(0.1))


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``source, source_size, target``: each source's share of the total size.

    Sources in code point order, null last, weigh ``weights`` in turn.  A target
    stops at ``max_epochs`` times its source's size and the excess goes to the
    others by weight.  The level at which that ends is found in one pass: with
    sources ordered by size per weight, the capped ones come first.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    w = F.element_at(F.array(*map(F.lit, weights)), ((order - 1) % len(weights) + 1).cast("int"))
    by_room = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    from_here = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = by_room.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levels = (totals.withColumn("weight", w.cast("double"))
              .withColumn("cap", (max_epochs * F.col("source_size")).cast("double"))
              .withColumn("level", (F.sum("source_size").over(everything)
                                    - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                          / F.sum("weight").over(from_here)))
    # The first source that its cap does not stop sets the level of all later ones.
    open_level = F.first(F.when(F.col("cap") >= F.col("weight") * F.col("level"), F.col("level")),
                         ignorenulls=True).over(by_room)
    return levels.select(
        "source", "source_size",
        F.coalesce(F.least("cap", F.col("weight") * open_level), F.col("cap")).alias("target"))


def mix_sources(docs: DataFrame, seed: int = 17, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often the mix takes each document: ``doc_id, size, source_size, target, copies, taken``.

    Size counts words; null and empty texts have none and are never taken.  A
    null source is a source of its own.  The document at which a budget ends is
    taken when that brings the source nearer to its target.  Keys depend on the
    id and the text only, so reruns agree; repeated rows share a key and are
    ordered by id, then taken alike.  Other columns are ignored.
    """
    work_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    # 53 random bits as a number strictly between 0 and 1.
    uniform = (F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    sized = docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
        F.size(word_array(text)).cast("long").alias("size"),
        (-F.log(uniform) / quality_weight(text)).alias("key")).checkpoint()
    targets = source_targets(sized, weights, max_epochs)
    ranged = sized.withColumn("range", F.floor((1 - F.exp(-F.col("key"))) * KEY_RANGES))

    quota = targets.withColumn(
        "epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    ).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    in_order = Window.partitionBy("source").orderBy("range")
    ranges = (ranged.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
              .withColumn("before", F.sum("range_size").over(in_order) - F.col("range_size")))
    same_source = lambda a, b: a["source"].eqNullSafe(b["source"])
    last = (ranges.join(quota, same_source(ranges, quota))
            .filter((F.col("before") < F.col("rest")) & (F.col("before") + F.col("range_size") >= F.col("rest")))
            .select(ranges["source"], F.col("range").alias("last_range"), "before"))
    plan = (quota.join(last, same_source(quota, last), "left")
            .select(quota["source"].alias("_source"), "source_size", "target", "epochs", "rest",
                    F.coalesce("last_range", F.when(F.col("rest") > 0, KEY_RANGES).otherwise(-1)).alias("last_range"),
                    F.coalesce("before", F.lit(0)).alias("before")).checkpoint())
    if plan.count() <= MAX_SHARED_SOURCES:  # else a plain join, which sends each source's rows together
        plan = F.broadcast(plan)
    joined = ranged.join(plan, F.col("source").eqNullSafe(F.col("_source")))
    whole = joined.filter(F.col("range") != F.col("last_range")).withColumn(
        "extra", (F.col("range") < F.col("last_range")).cast("long"))
    by_key = Window.partitionBy("source").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("before") + F.coalesce(F.sum("size").over(by_key), F.lit(0))
    partial = joined.filter(F.col("range") == F.col("last_range")).withColumn(
        "extra", (start + F.col("size") / 2 <= F.col("rest")).cast("long"))
    return (whole.unionByName(partial)
            .withColumn("copies", F.when(F.col("size") > 0, F.col("epochs") + F.col("extra")).otherwise(0).cast("long"))
            .select("doc_id", "size", "source_size", "target", "copies",
                    (F.col("size") * F.col("copies")).alias("taken")))
