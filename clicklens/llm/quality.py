"""Keep documents whose word n-grams look more like trusted text than like the raw corpus.

Word n-grams (single words and pairs) are hashed into buckets, whose number grows
with the square root of the corpus.  Two multinomials over the buckets are
counted over whole tables, one from trusted documents and one from all
documents.  A document's score is the mean, over its n-grams, of the
log-likelihood ratio of the two.

The threshold is part of the fit: every second trusted document is left out of
the counts, and documents that score far below these are rejected.  It thus
moves with the ratios when the corpus grows.  Plain counting rules run beside it.
"""

from __future__ import annotations

from math import isqrt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.llm.texts import WHITE_SPACE, characters_in, without, word_array
from clicklens.session import new_output_dir

SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_BUCKETS = 1 << 10
# N-grams of the raw corpus that are mixed into the trusted ones, so that no ratio rests on a handful of them.
PRIOR = 20_000
# Rejected documents score so many standard deviations below trusted ones.
DEVIATIONS = 3.0


class QualityModel(NamedTuple):
    """Log ratios of all buckets, comma-separated, and the least score to keep."""

    ratios: str
    threshold: float

    @property
    def buckets(self) -> int:
        return self.ratios.count(",") + 1


def _word_hashes(text: Column) -> Column:
    return F.transform(word_array(text), lambda w: F.xxhash64(w))


def _joined(hashes: Column, apart: int) -> Column:
    """Hash of every element together with the one ``apart`` places later."""
    return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + apart)))


def _bucket(value: Column, buckets: int) -> Column:
    return F.pmod(value, F.lit(buckets)).cast("int")


def _first(values: Column, n: Column) -> Column:
    return F.slice(values, F.lit(1), F.greatest(n, F.lit(0)))


def fit(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """Learn from all documents and the ids of trusted ones.

    Without trusted documents all ratios are 0 and nothing is rejected.  Repeated
    ids in ``trusted`` count once; repeated rows of ``docs`` count each.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    buckets = max(MIN_BUCKETS, 1 << (isqrt(size) // 2).bit_length())
    held_out = F.pmod(F.xxhash64("_id"), F.lit(2)) == 1
    # The ids grow with the corpus, so they are never sent to every task.
    ids = (trusted.select(F.col(id_col).alias("_id")).filter(F.col("_id").isNotNull()).distinct()
           .withColumn("_held_out", held_out))
    marked = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).join(ids.hint("merge"), "_id", "left")
    words = F.col("words")
    grams = (marked.select((~F.coalesce("_held_out", F.lit(True))).cast("long").alias("trusted"), _word_hashes(F.col("text")).alias("words"))
             .select("trusted", F.explode(F.arrays_zip(words.alias("one"), F.slice(words, F.lit(2), F.size(words)).alias("next")))
                     .alias("w"))
             .select("trusted", _bucket(F.col("w.one"), buckets).alias("single"),
                     F.when(F.col("w.next").isNotNull(), _bucket(F.xxhash64("w.one", "w.next"), buckets)).alias("pair")))
    folder = new_output_dir(spark, "ngram_counts")
    (grams.groupingSets([["single"], ["pair"]], "single", "pair")
     .agg(F.count("*").alias("raw"), F.sum("trusted").alias("trusted"))
     .select(F.coalesce("single", "pair").alias("bucket"), "raw", "trusted").filter(F.col("bucket").isNotNull())
     .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted")).write.parquet(folder))
    counts = spark.read.parquet(folder)
    total, good = counts.agg(F.sum("raw"), F.sum("trusted")).first()
    if not good:
        return QualityModel(",".join(["0"] * buckets), float("-inf"))
    share = F.col("raw") / total
    ratio = F.log((F.col("trusted") + PRIOR * share) / (good + PRIOR) / share)
    every = spark.range(buckets).withColumnRenamed("id", "bucket").join(counts, "bucket", "left")
    ratios = (every.select(F.struct("bucket", F.coalesce(F.round(ratio, 3), F.lit(0.0)).alias("ratio")).alias("r"))
              .agg(F.array_join(F.transform(F.array_sort(F.collect_list("r")), lambda r: r.ratio.cast("string")), ",")).first()[0])
    model = QualityModel(ratios, float("-inf"))
    left_out = marked.filter("_held_out").select(F.col("_id").alias("doc_id"), "text")
    mean, deviation = (score_quality(left_out, model).filter(F.col("n_words") > 0)
                       .agg(F.avg("score"), F.stddev_pop("score")).first())
    return model if mean is None else model._replace(threshold=mean - DEVIATIONS * deviation)


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counting rules, n-gram score and verdict, one row per document row.

    A null text counts as empty.  A text without words scores 0 and fails the
    minimum length.  Other columns of ``docs`` are ignored.
    """
    # A foldable string keeps the model one literal of the plan instead of thousands of expressions.
    ratios, buckets = F.split(F.lit(model.ratios), ",").cast("array<double>"), model.buckets
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda s: F.length(without(s, WHITE_SPACE)) > 0)
    base = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    counted = base.select(
        "doc_id", _word_hashes(text).alias("words"), characters_in(text).alias("word_chars"),
        (F.length(text) - F.length(without(text, SYMBOLS))).cast("long").alias("n_symbols"), lines.alias("lines"))
    # Hashes of 2, 4 and 8 words, each built from the one before.
    paired = counted.select(
        "doc_id", "words", "word_chars", "n_symbols", F.size("words").alias("n"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _joined(F.col("words"), 1).alias("pairs"))
    fours = paired.withColumn("fours", _joined(F.col("pairs"), 2))
    total = lambda hashes, start: F.aggregate(
        hashes, start, lambda s, h: s + F.get(ratios, _bucket(h, buckets)))
    measured = fours.select(
        "doc_id", "word_chars", "n_symbols", "n_dup_lines", F.col("n").cast("long").alias("n_words"),
        total(_first(F.col("pairs"), F.col("n") - 1), total(F.col("words"), F.lit(0.0))).alias("total"),
        _first(_joined(F.col("fours"), 4), F.col("n") - (WINDOW - 1)).alias("windows"))
    # Only texts with a repeated window pay for sorting the windows by hash and place.
    placed = measured.withColumn("placed", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda x, i, j: F.coalesce(x.h == F.get("placed", j).h, F.lit(False))
    repeats = placed.withColumn("places", F.sort_array(F.transform(
        F.filter("placed", lambda x, i: same(x, i, i + 1) | ((i > 0) & same(x, i, F.greatest(i - 1, F.lit(0))))),
        lambda x: x.i)))
    covered = F.aggregate(
        "places", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda s, i: F.struct((s.n + i + WINDOW - F.greatest(i, s.end)).alias("n"), (i + WINDOW).alias("end")),
        lambda s: s.n)
    ngrams = F.greatest(2 * F.col("n_words") - 1, F.lit(1))
    scored = repeats.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        (F.col("total") / ngrams).alias("score"))
    # Behind a generator, a filter on the result does not repeat the whole calculation.
    scored = scored.select(F.inline(F.array(F.struct(*scored.columns))))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (scored.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= model.threshold))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "score"))
