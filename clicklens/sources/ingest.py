"""Ingest jobs: raw export and log lines into typed tables.

Input rows are ``file_name, line_no, line`` (see ``read_text_lines``).  Each
parser returns one DataFrame with the typed columns, the original line, the
``reason`` a line is bad (NULL when good) and an ``is_good`` flag;
``good_rows`` and ``bad_rows`` split it.  The parsing is pure
column expressions, so it runs in whole-stage generated code on the executors
and needs no shuffle.

Article export lines hold, separated by white space: id, url, average views,
total, direct, internal, facebook and external views, zero or more section
tokens and the publication time last.  The section tokens are glued together
with no separator, so ``tv og medier`` becomes ``tvogmedier``; that is the form
the exported tables and the section filters use.

Click log lines hold article id, session, age in seconds and referrer;
further tokens carry no meaning and are ignored.

Profile lines are exported feature rows like ``[4,2,1,1,0]``: clicks,
facebook, direct, internal and external counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens import schemas
from clicklens.functions.parsing import (
    BLANK_CHARS, is_blank, parse_decimal, parse_int, tokens)

HEADER_LINE_NO = 1
QUARANTINE_COLUMNS = ("file_name", "line_no", "line", "reason")

ARTICLE_INGEST_COLUMNS = ("file_name", "line_no") + schemas.ARTICLE_COLUMNS
CLICK_INGEST_COLUMNS = ("file_name", "line_no") + schemas.CLICK_COLUMNS
PROFILE_INGEST_COLUMNS = ("file_name", "line_no") + schemas.PROFILE_FEATURES

# Fixed fields of an article line before the section, and the minimum tokens.
ARTICLE_FIXED_TOKENS = 8
ARTICLE_MIN_TOKENS = 9
CLICK_MIN_TOKENS = 4
PROFILE_FIELDS = 5


def _reason(n_tokens: Column, min_tokens: int, fields: list[tuple[str, Column]]) -> Column:
    """Why a line is bad, or NULL for a good line: the first failed check."""
    reason = F.when(n_tokens < F.lit(min_tokens), F.lit(f"fewer than {min_tokens} tokens"))
    for name, value in fields:
        reason = reason.when(value.isNull(), F.lit(f"bad {name}"))
    return reason


def _data_lines(lines: DataFrame, has_header: bool = True) -> DataFrame:
    """Drop the header line of each file and lines that are blank."""
    keep = ~is_blank("line")
    if has_header:
        keep = keep & (F.col("line_no") != F.lit(HEADER_LINE_NO))
    return lines.where(keep)


def parse_article_lines(lines: DataFrame) -> DataFrame:
    """Typed article rows with ``line`` and ``is_good`` for every data line."""
    t = F.col("_t")
    n = F.size(t)
    typed = {
        "article_id": parse_int(F.get(t, 0), 64),
        "url": F.get(t, 1),
        "avg_views": parse_decimal(F.get(t, 2)),
        "total_views": parse_int(F.get(t, 3), 32),
        "direct_views": parse_int(F.get(t, 4), 32),
        "internal_views": parse_int(F.get(t, 5), 32),
        "facebook_views": parse_int(F.get(t, 6), 32),
        "external_views": parse_int(F.get(t, 7), 32),
        "section": F.array_join(
            F.slice(t, ARTICLE_FIXED_TOKENS + 1,
                    F.greatest(n - F.lit(ARTICLE_MIN_TOKENS), F.lit(0))), ""),
        "published_at": F.when(n >= ARTICLE_MIN_TOKENS,
                               parse_int(F.element_at(t, -1), 64)),
    }
    tokenized = _data_lines(lines).select("file_name", "line_no", "line",
                                          tokens("line").alias("_t"))
    checks = [c for c in schemas.ARTICLE_COLUMNS if c not in ("url", "section")]
    reason = _reason(n, ARTICLE_MIN_TOKENS, [(c, typed[c]) for c in checks])
    return tokenized.select(
        "file_name", "line_no",
        *[typed[c].alias(c) for c in schemas.ARTICLE_COLUMNS],
        "line", reason.alias("reason"),
        reason.isNull().alias("is_good"))


def parse_click_lines(lines: DataFrame) -> DataFrame:
    """Typed click rows with ``line`` and ``is_good`` for every data line."""
    t = F.col("_t")
    n = F.size(t)
    typed = {
        "article_id": parse_int(F.get(t, 0), 64),
        "session_id": F.get(t, 1),
        "age_seconds": parse_int(F.get(t, 2), 64),
        "referrer": F.get(t, 3),
    }
    extra = [c for c in lines.columns if c not in schemas.LINES.fieldNames()]
    tokenized = _data_lines(lines).select("file_name", "line_no", "line", *extra,
                                          tokens("line").alias("_t"))
    reason = _reason(n, CLICK_MIN_TOKENS,
                     [("article_id", typed["article_id"]), ("age_seconds", typed["age_seconds"])])
    return tokenized.select(
        "file_name", "line_no",
        *[typed[c].alias(c) for c in schemas.CLICK_COLUMNS],
        "line", *extra, reason.alias("reason"),
        reason.isNull().alias("is_good"))


def parse_profile_lines(lines: DataFrame) -> DataFrame:
    """Feature rows as five doubles with ``line`` and ``is_good``.

    Brackets are removed, the rest is split at commas and each trimmed piece
    must be a decimal number; exactly five numbers make a good row.  There is
    no header line.
    """
    pieces = F.transform(
        F.split(F.translate(F.col("line"), "[]", ""), ","),
        lambda p: parse_decimal(F.trim(p, F.lit(BLANK_CHARS))))
    split = _data_lines(lines, has_header=False).select(
        "file_name", "line_no", "line", pieces.alias("_v"))
    v = F.col("_v")
    values = [F.get(v, i).alias(name) for i, name in enumerate(schemas.PROFILE_FEATURES)]
    reason = (F.when(F.size(v) != PROFILE_FIELDS, F.lit(f"not {PROFILE_FIELDS} values"))
              .when(~F.forall(v, lambda x: x.isNotNull()), F.lit("value not a number")))
    return split.select("file_name", "line_no", *values, "line", reason.alias("reason"),
                        reason.isNull().alias("is_good"))


def _parsed_once(parsed: DataFrame) -> DataFrame:
    """The parsed rows behind a one-row-per-row generator.

    A filter on ``is_good`` would otherwise be pushed below the parsing
    projection with the whole parse copied into its condition, tokenizing
    every line twice; Catalyst does not push filters through a generator.
    """
    return parsed.select(F.inline(F.array(F.struct(*parsed.columns))))


def good_rows(parsed: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """The typed rows of good lines."""
    return _parsed_once(parsed).where(F.col("is_good")).select(*columns)


def bad_rows(parsed: DataFrame) -> DataFrame:
    """The quarantined lines: ``file_name, line_no, line`` and the ``reason``."""
    return _parsed_once(parsed).where(~F.col("is_good")).select(*QUARANTINE_COLUMNS)


def store_parsed(parsed: DataFrame, columns: tuple[str, ...], table: str, quarantine: str) -> DataFrame:
    """Write parsed lines and, apart from them, the bad ones; return the typed rows of good lines.

    The raw lines are read and parsed once, into the folder ``table``, which
    marks each row with ``is_good`` and keeps the text of bad lines only.  The
    quarantine is taken from there.
    """
    parsed.withColumn("line", F.when(~F.col("is_good"), F.col("line"))).write.parquet(table)
    stored = parsed.sparkSession.read.parquet(table)
    stored.where(~F.col("is_good")).select(*QUARANTINE_COLUMNS).write.parquet(quarantine)
    return stored.where(F.col("is_good")).select(*columns)


def fail_on_bad_lines(parsed: DataFrame, what: str, columns: tuple[str, ...]) -> DataFrame:
    """Good rows, raising an error that names the first bad line met.

    The check sits in a filter, so column pruning cannot drop it; any action
    on the result (a write, a count) fails when a bad line exists.
    """
    message = F.concat(F.lit(f"bad {what} line "), F.col("file_name"), F.lit(":"),
                       F.col("line_no").cast("string"), F.lit(" ("), F.col("reason"), F.lit("): "),
                       F.col("line"))
    checked = _parsed_once(parsed).where(F.when(F.col("is_good"), F.lit(True))
                                         .otherwise(F.raise_error(message)))
    return checked.select(*columns)


def latest_per_article(records: DataFrame) -> DataFrame:
    """One record per article id: the one on the greatest ``(file_name, line_no)``.

    ``max_by`` is a partial aggregate, so repeated exports of a hot article are
    reduced on the map side before the shuffle.
    """
    cols = records.columns
    return (records.groupBy("article_id")
            .agg(F.max_by(F.struct(*cols), F.struct("file_name", "line_no")).alias("_r"))
            .select("_r.*"))
