"""Words of document texts, inside Python workers and as Spark columns.

White space is the six ASCII characters space, tab, line feed, vertical tab,
form feed and carriage return; every other character belongs to a word.
Python code works on UTF-8 bytes, where only A-Z change when lower-cased and
every byte of a non-ASCII character counts as part of a word.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"

_LETTERS_AND_DIGITS = bytes(
    ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32
    for b in range(256))

# UTF-8 bytes of one character of a script written without blanks: Thai, Lao, Myanmar, Khmer, Kana and Han.
_UNSPACED = re.compile(rb"(?:\xe0[\xb8-\xbb]|\xe1[\x80\x81\x9e\x9f]|[\xe3-\xe9][\x80-\xbf]|\xf0[\xa0-\xb3][\x80-\xbf])[\x80-\xbf]")


def lower_words(text: bytes) -> list[bytes]:
    """Words between white space, A-Z lower-cased."""
    return text.lower().split()


def plain_words(text: bytes) -> list[bytes]:
    """Words of letters and digits, A-Z lower-cased; ASCII punctuation separates."""
    return text.translate(_LETTERS_AND_DIGITS).split()


def words_or_characters(text: bytes) -> list[bytes]:
    """``plain_words``, but every character of a script written without blanks is a word of its own."""
    return plain_words(text if text.isascii() else _UNSPACED.sub(rb" \g<0> ", text))


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                *more: str) -> DataFrame:
    """The columns an operator works on, as ``doc_id`` and UTF-8 ``body``; a null text is empty.

    Dropping the other columns first keeps them out of the scan and out of any
    clash with the names an operator adds.
    """
    return docs.select(F.col(id_col).alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("body"), *more)


def without(text: Column, characters: str) -> Column:
    """The text without any of the characters; byte search, faster than a regular expression."""
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), characters, text)


def word_array(text: Column) -> Column:
    """Words between white space as an array column; a null text has none."""
    spaced = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), WHITE_SPACE[1:], F.coalesce(text, F.lit("")))
    return F.array_remove(F.split(spaced, " "), "")


def characters_in(text: Column) -> Column:
    """How many characters of a text belong to words."""
    return F.length(without(text, WHITE_SPACE)).cast("long")


def per_label_sample(rows: DataFrame, label: str, limit: int, id_col: str = "doc_id") -> DataFrame:
    """At most ``limit`` rows of each label value, the same rows on every run.

    Used to bound what a model is fitted on; a rank limit is applied before
    the shuffle, so a large label value does not gather in one task.
    """
    from pyspark.sql import Window

    rank = F.row_number().over(Window.partitionBy(label).orderBy(F.xxhash64(id_col), id_col))
    return rows.withColumn("_rank", rank).filter(F.col("_rank") <= limit).drop("_rank")


@contextmanager
def small_batches(spark: SparkSession, size: str = "8m") -> Iterator[None]:
    """Hand rows to Python workers in batches of about ``size`` while the block runs.

    An executor holds each batch outside its heap, and so does the worker that
    reads it; with long texts, batches of Spark's usual size need hundreds of
    megabytes.  Only steps that run within the block are affected, such as
    checkpoints and writes.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, size)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def texts_of(batches: Iterable) -> Iterable[tuple[object, bytes]]:
    """``(doc_id, body)`` of every row of the Arrow batches."""
    for batch in batches:
        yield from zip(batch.column("doc_id").to_pylist(), batch.column("body"), strict=True)
