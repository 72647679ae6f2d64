"""One job per report: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` holds the Parquet tables ``article_reads``, ``click_log``,
``article_lines``, ``click_lines`` and ``profile_lines``.  Jobs that write a
table (enriched clicks, ingest, quarantines, exports) write under the shared
working folder of the session (``spark.checkpoint.dir``) and return the table
read back; all others return a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens import schemas
from clicklens.operators import enrich as E
from clicklens.operators import features as M
from clicklens.operators import quality as Q
from clicklens.operators import readers as V
from clicklens.operators import recommend as C
from clicklens.operators import reports as R
from clicklens.operators import sessions as S
from clicklens.operators import traffic as T
from clicklens.plans import site
from clicklens.session import bound_task_size, new_output_dir, work_dir
from clicklens.sources import ingest as I
from clicklens.sources import sinks
from clicklens.sources.tables import read_articles, read_clicks, read_table


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    bound_task_size(spark)
    return read_articles(spark, data_dir), read_clicks(spark, data_dir)


def _weighted(spark: SparkSession, data_dir: str, midnight: str = "Night") -> DataFrame:
    articles, clicks = _tables(spark, data_dir)
    return E.enrich_clicks_weighted(clicks, articles, site.SITE_HOST, midnight)


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.session_profiles(_weighted(spark, data_dir))


def _checkpointed_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session profiles computed once and stored in the working folder."""
    work_dir(spark)
    return _profiles(spark, data_dir).checkpoint(eager=True)


# -- enrichment -----------------------------------------------------------------

def enrich_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched click table partitioned by year and month; read it back."""
    articles, clicks = _tables(spark, data_dir)
    enriched = E.enrich_clicks(clicks, articles, site.SITE_HOST)
    out = new_output_dir(spark, "enriched_clicks")
    sinks.write_table(enriched, out, partition_by=("year", "month"))
    return spark.read.schema(schemas.ENRICHED_CLICKS).parquet(out).select(*schemas.ENRICHED_COLUMNS)


def click_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click with its absolute time, one row per click and article row."""
    articles, clicks = _tables(spark, data_dir)
    return E.click_time(clicks, articles)


def click_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click with all fields of its article row, the relation drill-downs filter."""
    articles, clicks = _tables(spark, data_dir)
    return E.click_detail(articles, clicks)


# -- drill-downs ------------------------------------------------------------------

def traffic_published_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks on articles published in the configured range (publication time, not click time)."""
    articles, clicks = _tables(spark, data_dir)
    return T.traffic_published_between(articles, clicks, site.PUBLISHED_FROM, site.PUBLISHED_UNTIL)


def traffic_with_facebook_counter(spark: SparkSession, data_dir: str) -> DataFrame:
    """All clicks on articles whose Facebook view counter is above zero."""
    articles, clicks = _tables(spark, data_dir)
    return T.traffic_with_channel(articles, clicks, "facebook")


def traffic_from_referrer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks whose referrer is exactly the site's own host."""
    articles, clicks = _tables(spark, data_dir)
    return T.traffic_from_referrer(articles, clicks, site.SITE_HOST)


def traffic_in_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks on articles of the not-live section: traffic to articles not yet live."""
    articles, clicks = _tables(spark, data_dir)
    return T.traffic_in_section(articles, clicks, site.NOT_LIVE_SECTION)


def distinct_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct referrers seen on clicks of known articles, all channels."""
    articles, clicks = _tables(spark, data_dir)
    return E.known_values(clicks, articles, "referrer")


def distinct_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct article sections, compared exactly."""
    return R.distinct_values(read_articles(spark, data_dir), "section")


# -- ingest -------------------------------------------------------------------------

def _ingest(spark: SparkSession, parsed: DataFrame, columns: tuple[str, ...],
            name: str) -> DataFrame:
    """Write the parsed lines and the quarantine to a new folder; return the typed rows."""
    out = new_output_dir(spark, name)
    return I.store_parsed(parsed, columns, f"{out}/table", f"{out}/quarantine")


def ingest_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse article export lines into the typed article table; quarantine bad lines."""
    parsed = I.parse_article_lines(read_table(spark, data_dir, "article_lines"))
    return _ingest(spark, parsed, I.ARTICLE_INGEST_COLUMNS, "articles")


def ingest_articles_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fails, naming a bad line, when any article line is bad; writes nothing then."""
    parsed = I.parse_article_lines(read_table(spark, data_dir, "article_lines"))
    checked = I.fail_on_bad_lines(parsed, "article", I.ARTICLE_INGEST_COLUMNS)
    out = new_output_dir(spark, "articles_strict")
    sinks.write_table(checked, out)
    return spark.read.parquet(out)


def ingest_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse daily click log lines into the typed click table; quarantine bad lines."""
    parsed = I.parse_click_lines(read_table(spark, data_dir, "click_lines").select(*schemas.LINES.fieldNames()))
    return _ingest(spark, parsed, I.CLICK_INGEST_COLUMNS, "clicks")


def ingest_profile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse exported feature rows into five numbers; quarantine other lines."""
    parsed = I.parse_profile_lines(read_table(spark, data_dir, "profile_lines"))
    return _ingest(spark, parsed, I.PROFILE_INGEST_COLUMNS, "profile_rows")


def merge_article_exports(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Upsert the parsed export records into an article table keyed by id.

    Merging the same records again, or file by file in file-name order, gives
    the same table (see ``sinks.upsert_latest``).  ``target`` is the table's
    folder, a new one by default.
    """
    parsed = I.parse_article_lines(read_table(spark, data_dir, "article_lines"))
    records = I.good_rows(parsed, schemas.ARTICLE_COLUMNS + ("file_name", "line_no"))
    table = target or new_output_dir(spark, "article_table")
    return sinks.upsert_latest(spark, records, table, "article_id", ("file_name", "line_no"))


# -- raw files ----------------------------------------------------------------------

def raw_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per raw article or click file, and lines mentioning the not-live section."""
    lines = (read_table(spark, data_dir, "article_lines").select("file_name", "line")
             .unionByName(read_table(spark, data_dir, "click_lines").select("file_name", "line")))
    return Q.raw_file_stats(lines, site.NOT_LIVE_SECTION)


def count_not_live_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw article lines mentioning the not-live section: articles not yet live."""
    return Q.count_lines_containing(read_table(spark, data_dir, "article_lines"), site.NOT_LIVE_SECTION)


def raw_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """All raw click log lines, headers and bad lines included."""
    return Q.row_count(read_table(spark, data_dir, "click_lines"), "lines")


# -- exports and quarantines ----------------------------------------------------------

def export_session_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``[clicks,facebook,direct,internal,external]`` lines to a folder."""
    out = new_output_dir(spark, "profile_export")
    sinks.write_bracketed_rows(_profiles(spark, data_dir), schemas.PROFILE_FEATURES, out)
    return spark.read.text(out).withColumnRenamed("value", "line")


def orphan_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clicks on unknown articles to a quarantine table."""
    articles, clicks = _tables(spark, data_dir)
    out = new_output_dir(spark, "orphan_clicks")
    sinks.write_table(Q.orphan_clicks(clicks, articles), out)
    return spark.read.parquet(out)


# -- quality --------------------------------------------------------------------------

def duplicate_article_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article ids on several rows, with their number of distinct versions."""
    return Q.duplicate_article_ids(read_articles(spark, data_dir))


def duplicate_click_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click rows logged more than once, with their number of copies."""
    return Q.duplicate_click_rows(read_clicks(spark, data_dir))


def click_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the click log breaking each data rule."""
    articles, clicks = _tables(spark, data_dir)
    return Q.click_quality_report(clicks, articles)


def article_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the article table breaking each data rule."""
    return Q.article_quality_report(read_articles(spark, data_dir), site.NOT_LIVE_SECTION)


def article_counter_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each article's exported view counter against the clicks logged for it."""
    articles, clicks = _tables(spark, data_dir)
    return Q.article_counter_reconciliation(articles, clicks)


# -- sessions ---------------------------------------------------------------------------

def session_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session, clicks and their split over the four channels (the flagship report)."""
    return _profiles(spark, data_dir)


def repeat_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles of sessions with more than one click."""
    return R.repeat_sessions(_profiles(spark, data_dir), site.REPEAT_MIN_VIEWS)


def session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session, clicks, distinct articles, first and last click and duration."""
    return S.session_stats(_weighted(spark, data_dir))


def session_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of sessions per session length."""
    return R.session_length_histogram(_profiles(spark, data_dir))


def session_first_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session, its first click and the channel it came through."""
    return S.session_first_touch(_weighted(spark, data_dir))


def article_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How readers move from one article to the next within a session."""
    return S.article_transitions(_weighted(spark, data_dir))


def co_read_article_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article pairs read together in at least the configured number of sessions.

    Only the distinct (session, article) reads matter, so clicks are reduced
    to those pairs before the semi join with the article ids, instead of
    enriching every click.
    """
    articles, clicks = _tables(spark, data_dir)
    reads = (clicks.where(F.col("session_id").isNotNull())
             .select("session_id", "article_id").distinct()
             .join(articles.select("article_id"), "article_id", "left_semi"))
    return S.co_read_article_pairs(reads, site.CO_READ_MIN_SESSIONS)


# -- traffic reports ----------------------------------------------------------------------

def monthly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of the configured year, distinct sessions and articles clicked."""
    return R.monthly_reach(_weighted(spark, data_dir), site.REACH_YEAR)


def referrer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per referrer, distinct articles and sessions it brought."""
    return R.referrer_reach(_weighted(spark, data_dir))


def referrer_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per referrer, exact clicks and estimated reach, cheap over the full log."""
    return R.referrer_reach_approx(_weighted(spark, data_dir))


def daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC click date, clicks, distinct sessions and distinct articles."""
    return R.daily_traffic(_weighted(spark, data_dir))


def daily_sessions_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC click date, exact clicks and estimated distinct sessions."""
    return R.daily_sessions_approx(_weighted(spark, data_dir))


def daypart_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares with hour 0 counted as Morning, the rule of the notebook report."""
    return R.daypart_share(_weighted(spark, data_dir), midnight="Morning")


def daypart_share_app_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares with hour 0 counted as Night, the rule of the batch application."""
    return R.daypart_share(_weighted(spark, data_dir))


def daypart_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks by part of day and channel."""
    return R.daypart_by_channel(_weighted(spark, data_dir))


def hourly_channel_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per UTC hour and channel, a time series of the traffic mix."""
    return R.hourly_channel_traffic(_weighted(spark, data_dir))


def channel_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per click month, clicks and each channel's share."""
    return R.channel_share_by_month(_weighted(spark, data_dir))


def top_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referrers bringing at least the configured number of clicks, largest first."""
    return R.top_referrers(_weighted(spark, data_dir), site.TOP_REFERRER_MIN_CLICKS)


def facebook_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per referrer matching the Facebook pattern, largest first."""
    return R.referrers_like(_weighted(spark, data_dir), site.FACEBOOK_PATTERN)


def channel_mix_by_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per section, clicks and their split over the channels."""
    articles, clicks = _tables(spark, data_dir)
    return R.channel_mix_by_section(articles, clicks, site.SITE_HOST)


def section_path_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and sessions for every level of the section tree."""
    articles, clicks = _tables(spark, data_dir)
    return R.section_path_rollup(articles, clicks)


def top_articles_per_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most clicked articles of each section."""
    articles, clicks = _tables(spark, data_dir)
    return R.top_articles_per_section(articles, clicks, site.TOP_ARTICLES_PER_SECTION)


# -- readers ----------------------------------------------------------------------------

def reader_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reader's visits: when, how they arrived and what they read."""
    return V.reader_visits(_weighted(spark, data_dir))


def reader_characteristics(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each reader reads, when, and how they arrive."""
    articles, clicks = _tables(spark, data_dir)
    return V.reader_characteristics(
        E.enrich_clicks_weighted(clicks, articles, site.SITE_HOST, article_columns=("section",)))


def reader_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the readers who first came in a month return in later ones."""
    return V.reader_retention(_weighted(spark, data_dir))


def most_read_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten articles with the most readers in the 24 hours before every full hour."""
    return V.most_read_lists(_weighted(spark, data_dir))


def _recommended(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Recommendations learned without the article each reader met last, and their measure."""
    out = new_output_dir(spark, "recommendations")
    sinks.write_table(C.hide_last_reads(C.article_reads(_weighted(spark, data_dir))), f"{out}/reads")
    reads = spark.read.parquet(f"{out}/reads")
    sinks.write_table(C.recommend(reads.where("NOT hidden")), f"{out}/articles")
    recommended = spark.read.parquet(f"{out}/articles")
    sinks.write_table(C.hit_report(recommended, reads), f"{out}/hits")
    return recommended, spark.read.parquet(f"{out}/hits")


def recommend_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unread articles for every reader; the share of hits is stored beside them (``recommendation_hits``)."""
    return _recommended(spark, data_dir)[0]


def recommendation_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the recommendations hold the article a reader met last, beside the most clicked articles."""
    return _recommended(spark, data_dir)[1]


# -- articles ---------------------------------------------------------------------------

def views_by_publish_daypart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article view counters by part of day of publication, for the configured day."""
    return R.views_by_publish_daypart(read_articles(spark, data_dir), site.DAYPART_DAY)


def article_views_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """View counter per article published in the configured range."""
    return R.article_views(read_articles(spark, data_dir), site.VIEWS_FROM, site.VIEWS_UNTIL)


def publication_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles published per UTC day and section, with their view counters."""
    return R.publication_volume(read_articles(spark, data_dir))


# -- click log ---------------------------------------------------------------------------

def article_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per article id of the click log, clicks and distinct sessions."""
    return R.article_reach(read_clicks(spark, data_dir))


def click_age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per whole hour after publication."""
    return R.click_age_histogram(read_clicks(spark, data_dir))


def article_click_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per article, approximate median and 90th percentile of click age."""
    return R.article_click_age_quantiles(read_clicks(spark, data_dir))


def top_articles_by_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most clicked article ids of the click log, ranked."""
    return R.top_articles_by_clicks(read_clicks(spark, data_dir), site.TOP_ARTICLES)


def click_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible one-percent Bernoulli sample of the click log."""
    return R.click_sample(read_clicks(spark, data_dir), site.SAMPLE_FRACTION, site.SAMPLE_SEED)


# -- segmentation ----------------------------------------------------------------------------

def profile_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of the five profile features before scaling."""
    return M.feature_summary(_profiles(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of profile features."""
    return M.correlations(_profiles(spark, data_dir))


def standardized_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session profiles scaled to zero mean and unit sample variance."""
    profiles = _checkpointed_profiles(spark, data_dir)
    model = M.fit_session_map(profiles)
    return model.standardizer.transform(profiles, keep=("session_id",))


def scaled_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of the standardized profile features, to check the scaling."""
    return M.feature_summary(standardized_profiles(spark, data_dir))


def profile_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loadings of the first two principal components of the standardized profiles."""
    return M.fit_session_map(_profiles(spark, data_dir)).loadings_frame(spark)


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eigenvalue and share of variance of each principal component."""
    return M.fit_session_map(_profiles(spark, data_dir)).explained_variance_frame(spark)


def session_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles computed once (checkpointed), fitted, then projected."""
    profiles = _checkpointed_profiles(spark, data_dir)
    model = M.fit_session_map(profiles)
    return model.transform(profiles, keep=("session_id",))


def session_map_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on clicks before 2024, store the model, place later profiles on it.

    Profiles of both periods come from one aggregation keyed by session and
    period, checkpointed and then split.
    """
    enriched = (_weighted(spark, data_dir).where(F.col("clicked_at").isNotNull())
                .withColumn("later", F.col("clicked_at") >= F.lit(site.MAP_FIT_BEFORE)))
    work_dir(spark)
    profiles = R.session_profiles(enriched, by=("later",)).checkpoint(eager=True)
    model = M.fit_session_map(profiles.where(~F.col("later")))
    path = new_output_dir(spark, "session_map_model")
    model.save(spark, path)
    stored = M.SessionMapModel.load(spark, path)
    return stored.transform(profiles.where(F.col("later")), keep=("session_id",))


def session_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reader segments: k-means over the session map coordinates."""
    points = session_map(spark, data_dir).checkpoint(eager=True)
    return M.cluster_points(points, k=site.SEGMENTS)


def segment_exported_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The notebook segmentation over exported feature rows.

    Writes the quarantined lines, the feature summaries before and after
    scaling and the row count of the feature matrix next to the result.
    """
    parsed = I.parse_profile_lines(read_table(spark, data_dir, "profile_lines"))
    out = new_output_dir(spark, "segmentation")
    work_dir(spark)
    rows = I.good_rows(parsed, I.PROFILE_INGEST_COLUMNS).checkpoint(eager=True)
    sinks.write_table(I.bad_rows(parsed), f"{out}/quarantine")
    sinks.write_table(M.feature_summary(rows), f"{out}/summary_before")
    model = M.fit_session_map(rows)
    scaled = model.standardizer.transform(rows, keep=("file_name", "line_no"))
    sinks.write_table(M.feature_summary(scaled), f"{out}/summary_after")
    sinks.write_table(Q.row_count(rows, "rows"), f"{out}/row_count")
    return model.transform(rows, keep=("file_name", "line_no"))


# -- added reports ------------------------------------------------------------------------

def referrer_host_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic per normalized referrer host (case, scheme and path folded)."""
    return R.referrer_host_traffic(_weighted(spark, data_dir))


def click_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days after the click its log line arrived, over the raw files.

    Click lines and article export lines are parsed as by the ingest jobs;
    each article id takes its latest exported record.
    """
    click_lines = read_table(spark, data_dir, "click_lines")
    clicks = I.good_rows(I.parse_click_lines(click_lines), I.CLICK_INGEST_COLUMNS + ("received_at",))
    records = I.good_rows(I.parse_article_lines(read_table(spark, data_dir, "article_lines")),
                          I.ARTICLE_INGEST_COLUMNS)
    return Q.click_arrival_delay(clicks, I.latest_per_article(records))


def article_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each article's traffic comes in its first day."""
    return R.article_freshness(read_clicks(spark, data_dir))


def first_touch_channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Through which channel new sessions arrive, month by month."""
    return S.first_touch_channel_mix(S.session_first_touch(_weighted(spark, data_dir)))


def session_channel_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readers segmented by the channel most of their clicks came through."""
    return R.session_channel_segments(_profiles(spark, data_dir))
