"""Traffic reports over the enriched clicks, the click log and the articles.

Reports over enriched clicks accept the plain table or its weighted form
(see ``clicklens.operators.enrich``); counts are sums of the row weight.

Every aggregation is a hash aggregate with a partial (map-side) step, so a
hot key - the front-page article, the ``.`` referrer, a crawler session - is
reduced inside each task before the shuffle.  Exact distinct counts are
planned by Spark as a first aggregation on (group key, value), which spreads a
hot group over many tasks, and a second one on the group key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions.calendar import (
    DAYPARTS, SECONDS_PER_HOUR, daypart, floor_div, utc_date, utc_hour)
from clicklens.functions.channel import CHANNELS, channel, channel_from_flags, referrer_host
from clicklens.operators.bounds import Bound, to_epoch_seconds
from clicklens.operators.enrich import weight_of


def _count(df: DataFrame) -> Column:
    """Row count honouring the weight column."""
    return F.sum(weight_of(df)).cast("long")


def _flag_sum(df: DataFrame, name: str) -> Column:
    return F.sum(F.col(f"is_{name}") * weight_of(df)).cast("long")


# -- sessions ---------------------------------------------------------------

def session_profiles(enriched: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per session: clicks and their split over the four channels.

    NULL session ids form one group.  Columns: ``session_id, total_views,
    facebook, direct, internal, external``; with ``by`` the profiles are
    keyed by ``(session_id, *by)`` and those columns follow ``session_id``.
    """
    return enriched.groupBy("session_id", *by).agg(
        _count(enriched).alias("total_views"),
        _flag_sum(enriched, "facebook").alias("facebook"),
        _flag_sum(enriched, "direct").alias("direct"),
        _flag_sum(enriched, "internal").alias("internal"),
        _flag_sum(enriched, "external").alias("external"))


def repeat_sessions(profiles: DataFrame, min_views: int = 2) -> DataFrame:
    """Session profiles with at least ``min_views`` clicks."""
    return profiles.where(F.col("total_views") >= F.lit(min_views))


def session_length_histogram(profiles: DataFrame) -> DataFrame:
    """Number of sessions per session length, the NULL session excluded."""
    return (profiles.where(F.col("session_id").isNotNull())
            .groupBy(F.col("total_views").alias("clicks"))
            .agg(F.count(F.lit(1)).alias("sessions")))


# -- reach ------------------------------------------------------------------

def monthly_reach(enriched: DataFrame, year: int) -> DataFrame:
    """Per click month of one UTC year: distinct sessions and distinct articles."""
    return (enriched.where(F.col("year") == F.lit(year))
            .groupBy("month")
            .agg(F.count_distinct("session_id").alias("sessions"),
                 F.count_distinct("article_id").alias("articles")))


def referrer_reach(enriched: DataFrame) -> DataFrame:
    """Per referrer (NULL as one group): distinct articles and sessions."""
    return (enriched.groupBy("referrer")
            .agg(F.count_distinct("article_id").alias("articles"),
                 F.count_distinct("session_id").alias("sessions")))


def _estimated(column: str) -> Column:
    """Distinct values of a column by a sketch with an error under one percent.

    The sketch grows with what it holds, so one-click groups stay small.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), F.lit(14)))


def referrer_reach_approx(enriched: DataFrame) -> DataFrame:
    """Per referrer: exact clicks and estimates of the distinct articles and sessions."""
    return (enriched.groupBy("referrer")
            .agg(_count(enriched).alias("clicks"),
                 F.coalesce(_estimated("article_id"), F.lit(0)).alias("articles_approx"),
                 F.coalesce(_estimated("session_id"), F.lit(0)).alias("sessions_approx")))


def daily_traffic(enriched: DataFrame) -> DataFrame:
    """Per UTC click date: clicks, distinct sessions and distinct articles."""
    return (enriched.where(F.col("clicked_at").isNotNull())
            .groupBy(utc_date("clicked_at").alias("click_date"))
            .agg(_count(enriched).alias("clicks"),
                 F.count_distinct("session_id").alias("sessions"),
                 F.count_distinct("article_id").alias("articles")))


def daily_sessions_approx(enriched: DataFrame) -> DataFrame:
    """Per UTC click date: exact clicks and an estimate of distinct sessions."""
    return (enriched.where(F.col("clicked_at").isNotNull())
            .groupBy(utc_date("clicked_at").alias("click_date"))
            .agg(_count(enriched).alias("clicks"),
                 F.coalesce(_estimated("session_id"), F.lit(0)).alias("sessions_approx")))


# -- parts of day and channels ----------------------------------------------

def daypart_share(enriched: DataFrame, midnight: str | None = None) -> DataFrame:
    """Each part of day's share of all clicks, in percent, unrounded.

    With ``midnight`` given the daypart is recomputed from ``clicked_at`` with
    that rule for hour 0 (``Morning`` for the notebook report); otherwise the
    table's own ``daypart`` is used.  NULL click times form a NULL group.  The
    window runs over at most five aggregated rows.
    """
    part = daypart(utc_hour("clicked_at"), midnight) if midnight else F.col("daypart")
    counts = enriched.groupBy(part.alias("daypart")).agg(_count(enriched).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("daypart", (F.col("n") * F.lit(100.0) / total).alias("percent_views"))


def daypart_by_channel(enriched: DataFrame) -> DataFrame:
    """Cross table of clicks by daypart and channel."""
    return enriched.groupBy("daypart").agg(
        _count(enriched).alias("clicks"),
        *[_flag_sum(enriched, name).alias(name) for name in CHANNELS])


def hourly_channel_traffic(enriched: DataFrame) -> DataFrame:
    """Clicks per UTC hour (epoch seconds of its start) and channel."""
    return (enriched.where(F.col("clicked_at").isNotNull())
            .groupBy((floor_div("clicked_at", SECONDS_PER_HOUR) * F.lit(SECONDS_PER_HOUR)).alias("hour_start"),
                     channel_from_flags().alias("channel"))
            .agg(_count(enriched).alias("clicks")))


def channel_share_by_month(enriched: DataFrame) -> DataFrame:
    """Per UTC click month: clicks and each channel's share in percent."""
    counted = (enriched.where(F.col("clicked_at").isNotNull())
               .groupBy("year", "month")
               .agg(_count(enriched).alias("clicks"),
                    *[_flag_sum(enriched, name).alias(name) for name in CHANNELS]))
    return counted.select(
        "year", "month", "clicks",
        *[(F.col(name) * F.lit(100.0) / F.col("clicks")).alias(f"{name}_pct") for name in CHANNELS])


# -- referrers ----------------------------------------------------------------

def referrer_clicks(enriched: DataFrame) -> DataFrame:
    """Clicks per referrer (NULL as one group)."""
    return enriched.groupBy("referrer").agg(_count(enriched).alias("clicks"))


def top_referrers(enriched: DataFrame, min_views: int = 30000) -> DataFrame:
    """Referrers with at least ``min_views`` clicks, largest first.

    "Top" is a threshold, not a row limit.  Ties are ordered by referrer.
    """
    return (referrer_clicks(enriched).where(F.col("clicks") >= F.lit(min_views))
            .orderBy(F.desc("clicks"), F.asc_nulls_first("referrer")))


def referrers_like(enriched: DataFrame, pattern: str = "%facebook.%") -> DataFrame:
    """Clicks per referrer matching a SQL ``LIKE`` pattern, largest first.

    The channel rule does not apply: the pattern alone decides.
    """
    matching = enriched.where(F.col("referrer").like(pattern))
    return (referrer_clicks(matching)
            .orderBy(F.desc("clicks"), F.asc("referrer")))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column, NULL included when present."""
    return df.select(column).distinct()


# -- articles -----------------------------------------------------------------

DAYPART_WINDOWS = (("Morning", 0, 43200), ("AfterNoon", 43200, 57600),
                   ("Evening", 57600, 72000), ("Night", 72000, 86400))


def views_by_publish_daypart(articles: DataFrame, day: Bound,
                             column: str = "total_views") -> DataFrame:
    """Sum of an article counter by the part of day of publication, one UTC day.

    Windows are ``[D, D+12h)``, ``[D+12h, D+16h)``, ``[D+16h, D+20h)`` and
    ``[D+20h, D+24h)``; a window without rows has 0.  One scan, one global
    aggregation with four conditional sums, then four rows.
    """
    d = to_epoch_seconds(day)
    pub = F.col("published_at")
    day_rows = articles.where((pub >= F.lit(d)) & (pub < F.lit(d + 86400)))
    sums = day_rows.agg(*[
        F.coalesce(F.sum(F.when((pub >= F.lit(d + lo)) & (pub < F.lit(d + hi)), F.col(column))),
                   F.lit(0)).cast("long").alias(name)
        for name, lo, hi in DAYPART_WINDOWS])
    stacked = ", ".join(f"'{name}', `{name}`" for name in DAYPARTS)
    return sums.select(F.expr(f"stack({len(DAYPARTS)}, {stacked}) as (daypart, views)"))


def article_views(articles: DataFrame, start: Bound, end: Bound) -> DataFrame:
    """``sum(total_views)`` per article id published in ``[start, end)``."""
    lo, hi = to_epoch_seconds(start), to_epoch_seconds(end)
    pub = F.col("published_at")
    return (articles.where((pub >= F.lit(lo)) & (pub < F.lit(hi)))
            .groupBy("article_id")
            .agg(F.sum("total_views").cast("long").alias("total_views")))


def publication_volume(articles: DataFrame) -> DataFrame:
    """Articles published per UTC day and section, with summed view counters."""
    return (articles.where(F.col("published_at").isNotNull())
            .groupBy(utc_date("published_at").alias("publish_date"), "section")
            .agg(F.count_distinct("article_id").alias("articles"),
                 F.sum("total_views").cast("long").alias("total_views")))


# -- click log ----------------------------------------------------------------

def article_reach(clicks: DataFrame) -> DataFrame:
    """Per article id of the click log: clicks and distinct sessions."""
    return (clicks.groupBy("article_id")
            .agg(F.count(F.lit(1)).alias("clicks"),
                 F.count_distinct("session_id").alias("sessions")))


def click_age_histogram(clicks: DataFrame) -> DataFrame:
    """Clicks per whole hour after publication (rounded toward minus infinity)."""
    return (clicks.where(F.col("age_seconds").isNotNull())
            .groupBy(floor_div("age_seconds", SECONDS_PER_HOUR).alias("age_hour"))
            .agg(F.count(F.lit(1)).alias("clicks")))


def article_click_age_quantiles(clicks: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per article: clicks and approximate 50th and 90th percentile of age.

    ``percentile_approx`` keeps a mergeable quantile sketch per group (partial
    aggregation), with rank error at most ``n / accuracy``.
    """
    q = F.percentile_approx("age_seconds", [0.5, 0.9], accuracy)
    return (clicks.where(F.col("age_seconds").isNotNull())
            .groupBy("article_id")
            .agg(F.count(F.lit(1)).alias("clicks"), q.alias("_q"))
            .select("article_id", "clicks",
                    F.col("_q")[0].cast("long").alias("p50_age"),
                    F.col("_q")[1].cast("long").alias("p90_age")))


def top_articles_by_clicks(clicks: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most clicked article ids, with their rank.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of
    at most ``k`` rows per partition; the rank is numbered over those k rows.
    """
    counted = clicks.groupBy("article_id").agg(F.count(F.lit(1)).alias("clicks"))
    top = counted.orderBy(F.desc("clicks"), F.asc("article_id")).limit(k)
    order = Window.orderBy(F.desc("clicks"), F.asc("article_id"))
    return top.select("article_id", "clicks", F.row_number().over(order).cast("int").alias("rank"))


def click_sample(clicks: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A Bernoulli sample: each row kept independently with ``fraction``."""
    return clicks.sample(withReplacement=False, fraction=fraction, seed=seed)


# -- click detail by section ------------------------------------------------------

def _clicks_per_article_channel(clicks: DataFrame, site: str) -> DataFrame:
    return (clicks.groupBy("article_id", channel("referrer", site).alias("channel"))
            .agg(F.count(F.lit(1)).alias("n")))


def channel_mix_by_section(articles: DataFrame, clicks: DataFrame, site: str) -> DataFrame:
    """Per section: click-detail pairs and their split over the channels.

    Clicks are first reduced to counts per (article, channel) - a partial
    aggregation that also absorbs the hot article - and only those counts are
    joined to the article rows, one pair count per article row.
    """
    per_article = _clicks_per_article_channel(clicks, site)
    joined = per_article.join(articles.select("article_id", "section"), "article_id", "inner")
    return joined.groupBy("section").agg(
        F.sum("n").cast("long").alias("clicks"),
        *[F.sum(F.when(F.col("channel") == F.lit(name), F.col("n")).otherwise(F.lit(0)))
          .cast("long").alias(name) for name in CHANNELS])


def section_path_rollup(articles: DataFrame, clicks: DataFrame) -> DataFrame:
    """Clicks and distinct sessions for every prefix of the section path.

    ``a/b/c`` counts for ``a``, ``a/b`` and ``a/b/c``.  Clicks are reduced to
    (article, session) counts before the join and to (section, session) counts
    before the prefixes are expanded, so the expansion multiplies a small table.
    """
    per_session = (clicks.groupBy("article_id", "session_id")
                   .agg(F.count(F.lit(1)).alias("n")))
    sections = articles.select("article_id", "section").where(
        F.col("section").isNotNull() & (F.col("section") != F.lit("")))
    by_section = (per_session.join(sections, "article_id", "inner")
                  .groupBy("section", "session_id").agg(F.sum("n").alias("n")))
    parts = F.split(F.col("section"), "/", -1)
    prefixes = F.transform(F.sequence(F.lit(1), F.size(parts)),
                           lambda k: F.struct(F.array_join(F.slice(parts, 1, k), "/").alias("p"),
                                              k.alias("d")))
    expanded = by_section.select("session_id", "n", F.explode(prefixes).alias("x"))
    return (expanded.groupBy(F.col("x.p").alias("section_prefix"))
            .agg(F.first(F.col("x.d")).cast("int").alias("depth"),
                 F.sum("n").cast("long").alias("clicks"),
                 F.count_distinct("session_id").alias("sessions"))
            .select("section_prefix", "depth", "clicks", "sessions"))


def top_articles_per_section(articles: DataFrame, clicks: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most clicked articles of each section, with their rank.

    Clicks are counted per article before the join.  Spark plans the rank
    filter with a partial per-partition group limit before the shuffle, so at
    most ``k`` rows per section and partition are exchanged.
    """
    per_article = clicks.groupBy("article_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = (per_article.join(articles.select("article_id", "section"), "article_id", "inner")
             .groupBy("section", "article_id").agg(F.sum("n").cast("long").alias("clicks")))
    order = Window.partitionBy("section").orderBy(F.desc("clicks"), F.asc("article_id"))
    return (pairs.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= F.lit(k)))


def referrer_host_traffic(enriched: DataFrame) -> DataFrame:
    """Clicks, sessions and channel split per normalized referrer host.

    Referrers are logged with mixed case, schemes, paths and query strings;
    this folds them to one lower-cased host (see
    ``functions.channel.referrer_host``).  The channel columns keep the channel of
    each click as logged, so ``WWW.NORDAVIS.EXAMPLE`` clicks count as external
    under the host ``www.nordavis.example``.
    """
    return (enriched.groupBy(referrer_host("referrer").alias("referrer_host"))
            .agg(_count(enriched).alias("clicks"),
                 F.count_distinct("session_id").alias("sessions"),
                 *[_flag_sum(enriched, name).alias(name) for name in CHANNELS]))


def article_freshness(clicks: DataFrame, window_seconds: int = 86400) -> DataFrame:
    """Per article id: clicks, clicks within ``window_seconds`` of publication, share.

    ``age_seconds`` is already relative to publication, so no join is needed;
    clicks with an unknown age count in ``clicks`` only.  ``first_day_share``
    is ``first_day_clicks / clicks``.
    """
    age = F.col("age_seconds")
    early = (age >= F.lit(0)) & (age < F.lit(window_seconds))
    counted = clicks.groupBy("article_id").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count_if(F.coalesce(early, F.lit(False))).alias("first_day_clicks"))
    return counted.withColumn("first_day_share", F.col("first_day_clicks") / F.col("clicks"))


def session_channel_segments(profiles: DataFrame) -> DataFrame:
    """Sessions grouped by their dominant channel, a rule-based segmentation.

    The dominant channel of a profile is the one with the most clicks, ties
    going to the earlier of direct, internal, facebook, external.  The NULL
    session is not a reader and is left out.  Per dominant channel: sessions,
    their clicks and the mean clicks per session.
    """
    best = F.greatest(*[F.col(name) for name in CHANNELS])
    dominant = F.lit(None).cast("string")
    for name in reversed(CHANNELS):
        dominant = F.when(F.col(name) == best, F.lit(name)).otherwise(dominant)
    return (profiles.where(F.col("session_id").isNotNull())
            .groupBy(dominant.alias("dominant_channel"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.sum("total_views").cast("long").alias("clicks"))
            .withColumn("avg_clicks", F.col("clicks") / F.col("sessions")))
