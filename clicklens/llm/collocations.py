"""Find phrases whose words occur together far more often than apart.

Counts of all phrases are kept as sorted streams instead of look-up tables.  A
phrase's first part comes from a merge join of the phrases in prefix order with
the counts, its last part from one in suffix order.  The same two joins tell
how often each phrase is extended by one word to the right or to the left, so a
phrase that mostly occurs within a longer one can be left out.

Tasks count phrases by sorting runs of word numbers and pass on each distinct
phrase once per run, so a phrase on a third of all lines is no hot key.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.llm.texts import small_batches
from clicklens.session import new_output_dir

MAX_WORDS = 3
MIN_COUNT = 10
WITHIN_PERCENT = 50
TOP = 2000
SCALE = 1_000_000
RUN_WORDS = 1_250_000
# Ranked apart before they are ranked together, so that no task ranks a whole language.
RANK_GROUPS = 64

# A byte that UTF-8 text never has marks where a phrase ends.
_END = b"\xff"
_SEPARATORS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", _END * 10)


class Run:
    """Words of one language as numbers; 0 stands between pieces of text."""

    def __init__(self):
        self.numbers: dict[bytes, int] = defaultdict(count(1).__next__, {_END: 0})
        self.parts: list[np.ndarray] = []
        self.size = 0

    def add(self, text: bytes) -> None:
        words = text.lower().translate(_SEPARATORS).replace(_END, b" \xff ").split()
        words.append(_END)
        self.parts.append(np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words)))
        self.size += len(words)

    def counts(self, max_words: int) -> Iterator[pa.RecordBatch]:
        """Distinct phrases and how often each occurs; the empty phrase counts all words.

        Those of ``max_words`` words stand with the phrase they extend: ``words``
        holds what follows it, between blanks, each with ``:`` and how often it
        does if more than once.
        """
        words, base = np.concatenate(self.parts), len(self.numbers)
        names = pa.array(self.numbers, pa.binary())
        phrases, times = pa.array([b""], pa.binary()), np.array([np.count_nonzero(words)])
        codes = np.where(words > 0, 0, -1)
        for length in range(1, max_words + 1):
            # ``codes`` numbers the phrase of ``length - 1`` words that starts at each place, -1 where none does.
            last = words[length - 1:]
            starts = np.flatnonzero((codes[:len(last)] >= 0) & (last > 0))
            found, place, n = np.unique(codes[starts] * base + last[starts], return_inverse=True, return_counts=True)
            begins, ends = pa.array(found // base), names.take(pa.array(found % base))
            if length < max_words:
                yield from _batches(phrases, times)
                phrases = ends if length == 1 else pc.binary_join_element_wise(phrases.take(begins), ends, b" ")
                times, codes = n, np.full(len(last), -1)
                codes[starts] = place
            else:
                edges = pa.array(np.searchsorted(found // base, np.arange(len(phrases) + 1)), pa.int32())
                often = pc.binary_join_element_wise(ends, pa.array(n).cast(pa.string()).cast(pa.binary()), b":")
                ends = pc.if_else(pa.array(n > 1), often, ends)
                yield from _batches(phrases, times, pc.binary_join(pa.ListArray.from_arrays(edges, ends), b" "))


def _batches(phrases: pa.Array, n: np.ndarray, words: pa.Array | None = None,
             rows: int = 1 << 16) -> Iterator[pa.RecordBatch]:
    words = pa.nulls(len(phrases), pa.binary()) if words is None else words
    table = pa.RecordBatch.from_arrays([phrases, pa.array(n), words], ["phrase", "n", "words"])
    return (table.slice(start, rows) for start in range(0, len(table), rows))


def phrase_counts(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, text_col: str = "text",
                  lang_col: str = "lang") -> DataFrame:
    """``lang, phrase, n``: phrases of up to ``max_words`` words that occur ``min_count`` times in a language.

    A-Z are lower-cased, words lie between blanks and tabs, and no phrase spans
    a mark of ``.,;:!?`` or a line end.  The empty phrase counts all words.
    Rows without a language form the language ``und``; null and empty texts
    have no phrases, and repeated rows count each.
    """

    def count_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(lang: str, run: Run) -> Iterator[pa.RecordBatch]:
            for counted in run.counts(max_words):
                yield counted.add_column(0, "lang", pa.repeat(lang, len(counted)))

        runs: dict[str, Run] = defaultdict(Run)
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                runs[lang].add(text.as_py())
                if sum(run.size for run in runs.values()) >= RUN_WORDS:
                    for done in list(runs):
                        yield from rows(done, runs.pop(done))
        for lang, run in runs.items():
            yield from rows(lang, run)

    texts = (docs.filter(F.length(text_col) > 0)
             .select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).cast("binary").alias("text")))
    counted = texts.mapInArrow(count_runs, "lang string, phrase binary, n long, words binary")
    # Phrases meet once, by their beginnings; those longer by a word are taken out of the lists behind the shuffle.
    # An empty entry stands for the phrase itself.
    entries = F.split(F.when(F.length("words") > 0, F.concat(F.lit(" "), F.col("words").cast("string"))).otherwise(""), " ")
    times = (F.when(F.col("entry") == "", F.col("n"))
             .when(F.col("entry").contains(":"), F.substring_index("entry", ":", -1).cast("long")).otherwise(1))
    return (counted.repartition("lang", "phrase").select("lang", "phrase", "n", F.explode(entries).alias("entry"))
            .select("lang", "phrase", F.substring_index("entry", ":", 1).alias("word"), times.alias("n"))
            .groupBy("lang", "phrase", "word").agg(F.sum("n").alias("n"))
            .filter((F.col("n") >= min_count) | (F.length("phrase") == 0))
            .select("lang", F.concat_ws(" ", F.col("phrase").cast("string"), F.nullif("word", F.lit(""))).alias("phrase"), "n"))


def collocations(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT,
                 within_percent: int = WITHIN_PERCENT, top: int = TOP, text_col: str = "text",
                 lang_col: str = "lang") -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the strongest phrases of two or more words in each language.

    ``a`` counts the phrase, ``l`` and ``r`` the parts on both sides of the cut
    that explains it best, and ``n`` all words of the language.  The score is
    ``a * a / (l * r)`` in millionths, rounded down.  A phrase is left out when
    at least ``within_percent`` of its occurrences lie within one longer
    phrase.  See ``phrase_counts`` for what counts as a phrase.
    """
    spark = docs.sparkSession
    folder = new_output_dir(spark, "phrase_counts")
    with small_batches(spark):
        phrase_counts(docs, max_words, min_count, text_col, lang_col).write.parquet(folder)
    counts = spark.read.parquet(folder)

    words = F.size(F.split("phrase", " "))
    part_of = lambda n: F.call_function("substring_index", F.col("phrase"), F.lit(" "), n)
    cuts = (counts.filter(words > 1)
            .select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), words - 1)).alias("k"))
            .select("*", part_of(F.col("k")).alias("left"), part_of(F.col("k") - words).alias("right")))
    part = lambda name, n: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(n)).hint("merge")
    # Sorted by first part, then by last part: phrases in prefix and in suffix order.
    joined = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    wide = lambda c: F.col(c).cast("decimal(15,0)")
    score = F.expr("square div parts").alias("score")
    scored = (joined.withColumn("square", wide("a") * wide("a") * F.lit(SCALE).cast("decimal(7,0)"))
              .withColumn("parts", wide("l") * wide("r"))
              .select("lang", "phrase", "a", "k", "l", "r", "left", "right", score))
    folder = new_output_dir(spark, "phrase_cuts")
    scored.write.parquet(folder)
    scored = spark.read.parquet(folder)

    # Whatever lies within a longer phrase also lies within one that is longer by a single word.
    inner = lambda side, n: (scored.filter(100 * F.col("a") >= within_percent * F.col(n))
                             .filter(F.size(F.split(side, " ")) > 1).select("lang", F.col(side).alias("phrase")))
    best = (scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
            .join(inner("left", "l").unionByName(inner("right", "r")), ["lang", "phrase"], "left_anti")
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    ranked = lambda rows, *by: (rows.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order)))
                                .filter(F.col("rank") <= top))
    grouped = best.withColumn("group", F.pmod(F.xxhash64("phrase"), F.lit(RANK_GROUPS)))
    totals = counts.filter(F.length("phrase") == 0).select("lang", "n")
    return (ranked(ranked(grouped, "lang", "group").drop("rank"), "lang").join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
