"""Data-quality reports, quarantines and raw line counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens import schemas
from clicklens.functions.calendar import SECONDS_PER_DAY, floor_div
from clicklens.operators.joins import hot_key_join


def orphan_clicks(clicks: DataFrame, articles: DataFrame) -> DataFrame:
    """Clicks whose article id is on no article row (an anti join)."""
    return clicks.join(articles.select("article_id"), "article_id", "left_anti")


def duplicate_click_rows(clicks: DataFrame) -> DataFrame:
    """Click rows logged more than once, with their number of copies.

    Rows compare on all four columns, NULL equal to NULL (grouping semantics).
    """
    return (clicks.groupBy(*schemas.CLICK_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def duplicate_article_ids(articles: DataFrame) -> DataFrame:
    """Article ids on two or more rows: their rows and distinct versions.

    Two aggregations: identical rows are collapsed first (NULL equal to NULL),
    then counted per id, so no id's rows are ever gathered in one place.
    """
    versions = (articles.groupBy(*schemas.ARTICLE_COLUMNS)
                .agg(F.count(F.lit(1)).alias("n")))
    return (versions.groupBy("article_id")
            .agg(F.sum("n").cast("long").alias("rows"),
                 F.count(F.lit(1)).alias("versions"))
            .where(F.col("rows") >= 2))


def click_quality_report(clicks: DataFrame, articles: DataFrame) -> DataFrame:
    """Rows of the click log breaking each rule (``rule, rows``), six rows.

    Orphans are counted from clicks per article id (a partial aggregation, one
    row per id) anti-joined to the article ids, so the join never sees the hot
    article's clicks one by one.  The other rules come from one aggregation
    over identical rows collapsed to (row, copies).
    """
    rows = (clicks.groupBy(*schemas.CLICK_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies")))
    c = F.col("copies")

    def rows_where(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, c)), F.lit(0)).cast("long")

    per_article = clicks.groupBy("article_id").agg(F.count(F.lit(1)).alias("n"))
    orphans = (per_article.join(articles.select("article_id"), "article_id", "left_anti")
               .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("orphan_article")))
    totals = rows.agg(
        rows_where(F.col("session_id").isNull()).alias("null_session"),
        rows_where(F.col("age_seconds").isNull()).alias("null_age"),
        rows_where(F.col("referrer").isNull()).alias("null_referrer"),
        rows_where(F.col("age_seconds") < 0).alias("negative_age"),
        F.coalesce(F.sum(c - F.lit(1)), F.lit(0)).cast("long").alias("repeated_row"))
    names = ["null_session", "null_age", "null_referrer", "negative_age", "repeated_row"]
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return (orphans.select(F.lit("orphan_article").alias("rule"), F.col("orphan_article").alias("rows"))
            .unionByName(totals.select(F.expr(f"stack({len(names)}, {pairs}) as (rule, rows)"))))


def article_quality_report(articles: DataFrame, not_live_section: str) -> DataFrame:
    """Rows of the article table breaking each rule (``rule, rows``), six rows."""
    counters = ["total_views", "direct_views", "internal_views", "facebook_views", "external_views"]
    any_null = F.lit(False)
    for name in schemas.ARTICLE_COLUMNS:
        any_null = any_null | F.col(name).isNull()
    all_counters = F.lit(True)
    for name in counters:
        all_counters = all_counters & F.col(name).isNotNull()
    parts = (F.col("direct_views").cast("long") + F.col("internal_views")
             + F.col("facebook_views") + F.col("external_views"))
    flags = articles.select(
        "article_id",
        any_null.cast("long").alias("null_field"),
        (all_counters & (parts != F.col("total_views"))).cast("long").alias("counters_mismatch"),
        F.coalesce((F.col("section") == F.lit("")), F.lit(False)).cast("long").alias("empty_section"),
        F.coalesce((F.col("section") == F.lit(not_live_section)), F.lit(False)).cast("long").alias("not_live"),
        F.col("published_at").isNull().cast("long").alias("null_published_at"))
    names = ["null_field", "counters_mismatch", "empty_section", "not_live", "null_published_at"]
    per_id = flags.groupBy("article_id").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(n).alias(n) for n in names])
    totals = per_id.agg(
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("long").alias("repeated_id"),
        *[F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(n) for n in names])
    all_names = ["repeated_id"] + names
    pairs = ", ".join(f"'{n}', `{n}`" for n in all_names)
    return totals.select(F.expr(f"stack({len(all_names)}, {pairs}) as (rule, rows)"))


def article_counter_reconciliation(articles: DataFrame, clicks: DataFrame) -> DataFrame:
    """Per article id: largest exported ``total_views`` against logged clicks.

    Both sides are aggregated per id before the join, so the join has one row
    per id on each side whatever the skew of the click log.
    """
    counters = (articles.groupBy("article_id")
                .agg(F.max("total_views").cast("long").alias("counter_views")))
    logged = clicks.groupBy("article_id").agg(F.count(F.lit(1)).alias("logged_clicks"))
    joined = counters.join(logged, "article_id", "left")
    lc = F.coalesce(F.col("logged_clicks"), F.lit(0)).cast("long")
    return joined.select("article_id", "counter_views", lc.alias("logged_clicks"),
                         (F.col("counter_views") - lc).alias("difference"))


def count_lines_containing(lines: DataFrame, needle: str) -> DataFrame:
    """One row: the number of lines containing ``needle`` (case-sensitive)."""
    return lines.agg(F.count_if(F.col("line").contains(F.lit(needle))).alias("lines"))


def row_count(df: DataFrame, name: str = "lines") -> DataFrame:
    """One row: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def raw_file_stats(lines: DataFrame, needle: str) -> DataFrame:
    """Per raw file: all lines, and lines containing ``needle``."""
    return (lines.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("line").contains(F.lit(needle))).alias("not_live_lines")))


def click_arrival_delay(click_rows: DataFrame, articles: DataFrame) -> DataFrame:
    """Days between a click and the arrival of the log file holding it.

    ``click_rows`` are parsed click lines with ``file_name`` and
    ``received_at``; ``articles`` has one row per ``article_id`` with its
    ``published_at``.  ``delay_days`` is the UTC date of ``received_at`` minus
    the UTC date of the click (``published_at + age_seconds``); lines on
    unknown articles or without a click time are left out.  Per delay: the
    number of lines and of files holding such lines.  The distribution sizes
    the watermark of a streaming ingest and the window for reprocessing late
    files.

    The hot article's lines are joined through ``hot_key_join``: the article
    side here is an aggregate already partitioned by id, which adaptive
    execution cannot split.
    """
    timed = hot_key_join(click_rows.select("article_id", "file_name", "age_seconds", "received_at"),
                         articles.select("article_id", "published_at"), "article_id")
    clicked_at = F.try_add(F.col("published_at"), F.col("age_seconds"))
    received = F.unix_seconds(F.col("received_at"))
    delays = (timed.where(clicked_at.isNotNull() & received.isNotNull())
              .select("file_name",
                      (floor_div(received, SECONDS_PER_DAY)
                       - floor_div(clicked_at, SECONDS_PER_DAY)).cast("int").alias("delay_days")))
    return (delays.groupBy("delay_days")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("file_name").alias("files")))
