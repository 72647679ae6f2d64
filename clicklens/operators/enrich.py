"""Joining clicks to their articles and deriving per-click fields.

A click has no absolute time of its own: ``clicked_at`` is the article's
``published_at`` plus the click's ``age_seconds``.  Joins are inner equi-joins
on ``article_id``: clicks on unknown articles drop out, and a click whose id is
on m article rows gives m rows.

Join strategy is left to Spark.  The article side is not forced into a
broadcast: adaptive execution measures it at run time and broadcasts it only
when it is below ``spark.sql.adaptive.autoBroadcastJoinThreshold``; otherwise
the join is a sort-merge join (or, under the measured local-map threshold, a
shuffled hash join) whose skewed partitions (the hot article) are split by
the adaptive skew-join rule.  Both join inputs are kept as plain shuffles,
which that rule requires.

The channel depends on the referrer only, so it is computed on the click side
before the join, as a one-byte code; reports that do not use the referrer
text then do not shuffle it.

Reports that only count rows use the *weighted* form: the article side is
first reduced to one row per ``(article_id, published_at)`` with ``weight`` =
number of article rows, so exact re-exports of an article do not multiply the
clicks in the join; a report sums ``weight`` where it would count rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens import schemas
from clicklens.functions.calendar import daypart, utc_date, utc_hour
from clicklens.functions.channel import channel_code, code_flags

WEIGHT = "weight"
CODE = "_channel"


def click_epoch(published_at: Column, age_seconds: Column) -> Column:
    """``published_at + age_seconds``; NULL when either is NULL or the sum overflows.

    ``try_add`` keeps one corrupt age from failing a whole job under ANSI mode.
    """
    return F.try_add(published_at, age_seconds)


def weight_of(df: DataFrame) -> Column:
    """Row weight: the ``weight`` column when present, else 1 per row."""
    return F.col(WEIGHT) if WEIGHT in df.columns else F.lit(1).cast("long")


def click_time(clicks: DataFrame, articles: DataFrame) -> DataFrame:
    """Clicks with ``clicked_at = published_at + age_seconds``.

    One row per pair of a click and an article row with equal id; NULL when
    either input is NULL; negative ages are kept.
    """
    published = articles.select("article_id", "published_at")
    return (clicks.join(published, "article_id", "inner")
            .select(*schemas.CLICK_COLUMNS,
                    click_epoch(F.col("published_at"), F.col("age_seconds")).alias("clicked_at")))


def with_channel_code(clicks: DataFrame, site: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Click columns (and those named in ``keep``) plus the channel code, computed on the click side.

    The channel depends on the referrer only, so it is computed before the
    join: a report that needs the channel but not the referrer then shuffles
    one small integer per click instead of the referrer text (column pruning
    drops the referrer from the exchange).
    """
    return clicks.select(*keep, *schemas.CLICK_COLUMNS, channel_code("referrer", site).alias(CODE))


def derived_fields(clicked_at: Column, midnight: str = "Night",
                   month_base: int = 1) -> list[Column]:
    """Calendar, daypart and channel flag columns of the enriched click table."""
    date = utc_date(clicked_at)
    flags = code_flags(CODE)
    return [
        F.year(date).alias("year"),
        (F.month(date) - F.lit(1 - month_base)).alias("month"),
        F.dayofmonth(date).alias("day"),
        daypart(utc_hour(clicked_at), midnight).alias("daypart"),
        *[flags[f"is_{name}"].alias(f"is_{name}") for name in ("direct", "internal", "facebook", "external")],
    ]


def enrich_clicks(clicks: DataFrame, articles: DataFrame, site: str,
                  midnight: str = "Night", month_base: int = 1, keep: tuple[str, ...] = ()) -> DataFrame:
    """The enriched click table: one row per click and article row.

    Columns: those of the click side named in ``keep``, the four click columns, ``clicked_at``, UTC ``year``, ``month``
    (1 to 12, or 0 to 11 with ``month_base=0``), ``day``, ``daypart`` and the
    four 0/1 channel flags.  Calendar fields and daypart are NULL when
    ``clicked_at`` is.
    """
    published = articles.select("article_id", "published_at")
    timed = (with_channel_code(clicks, site, keep).join(published, "article_id", "inner")
             .select(*keep, *schemas.CLICK_COLUMNS, CODE,
                     click_epoch(F.col("published_at"), F.col("age_seconds")).alias("clicked_at")))
    return timed.select(*keep, *schemas.CLICK_COLUMNS, "clicked_at",
                        *derived_fields(F.col("clicked_at"), midnight, month_base))


def article_weights(articles: DataFrame, *columns: str) -> DataFrame:
    """One row per ``(article_id, published_at)`` and ``columns`` with the number of article rows.

    The aggregate is deliberately keyed by both columns, so the join on
    ``article_id`` gets its own exchange on this (small) side.  Adaptive
    execution only splits a skewed sort-merge join partition when both join
    inputs are shuffles it planned itself; an aggregate already partitioned by
    ``article_id`` would block the split of the hot article's clicks.
    """
    return (articles.groupBy("article_id", "published_at", *columns)
            .agg(F.count(F.lit(1)).alias(WEIGHT)))


def article_multiplicity(articles: DataFrame) -> DataFrame:
    """One row per ``article_id`` with the number of article rows."""
    return articles.groupBy("article_id").agg(F.count(F.lit(1)).alias(WEIGHT))


def enrich_clicks_weighted(clicks: DataFrame, articles: DataFrame, site: str,
                           midnight: str = "Night", month_base: int = 1,
                           article_columns: tuple[str, ...] = ()) -> DataFrame:
    """The enriched click table in weighted form (see the module notes).

    Each row stands for ``weight`` identical rows of ``enrich_clicks``; counts
    are ``sum(weight)``, distinct counts are unchanged.  ``article_columns``,
    such as the section, are carried over from the article row.
    """
    timed = (with_channel_code(clicks, site).join(article_weights(articles, *article_columns), "article_id", "inner")
             .select(*schemas.CLICK_COLUMNS, CODE,
                     click_epoch(F.col("published_at"), F.col("age_seconds")).alias("clicked_at"),
                     WEIGHT, *article_columns))
    return timed.select(*schemas.CLICK_COLUMNS, "clicked_at",
                        *derived_fields(F.col("clicked_at"), midnight, month_base),
                        WEIGHT, *article_columns)


def known_clicks(clicks: DataFrame, articles: DataFrame) -> DataFrame:
    """Clicks whose article id is on at least one article row (a semi join).

    Enough for reports that only list distinct values: the multiplicity of
    article rows cannot change a set of values.
    """
    return clicks.join(articles.select("article_id"), "article_id", "left_semi")


def known_values(clicks: DataFrame, articles: DataFrame, column: str) -> DataFrame:
    """Distinct values of a click column over clicks of known articles.

    Clicks are first reduced to distinct ``(article_id, value)`` pairs - a
    partial aggregation that collapses the hot article's repeated values in
    every task - and only those pairs take part in the semi join.
    """
    pairs = clicks.select("article_id", column).distinct()
    return (pairs.join(articles.select("article_id"), "article_id", "left_semi")
            .select(column).distinct())


def click_detail(articles: DataFrame, clicks: DataFrame) -> DataFrame:
    """Every click with all fields of its article row (13 columns)."""
    return (articles.join(clicks, "article_id", "inner")
            .select(*schemas.CLICK_DETAIL_COLUMNS))
