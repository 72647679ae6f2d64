"""The two end-to-end runs: the batch application and the notebook reports.

Both start from raw export and log lines, ingest them (dropping headers,
blank lines and bad lines, which go to quarantine tables), enrich the clicks
once and write every report to its own folder of the run.  The typed tables
and the enriched clicks are written as Parquet and read back, so a report reads
only the columns it needs and none runs the ingest or the join again.  Each run
returns one row per report: its name, the folder it was written to and its
number of rows.

The raw lines come from the Parquet tables ``article_lines`` and
``click_lines`` of the data folder or, with ``text_files``, from the text files
in its folders of these names.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from clicklens import schemas
from clicklens.operators import enrich as E
from clicklens.operators import reports as R
from clicklens.operators import traffic as T
from clicklens.plans import site
from clicklens.session import new_output_dir
from clicklens.sources import ingest as I
from clicklens.sources import sinks
from clicklens.sources.tables import read_lines


def _ingested(spark: SparkSession, data_dir: str, out: str, text_files: bool) -> tuple[DataFrame, DataFrame]:
    """Parse the raw lines once and store them in the run's folder, bad lines in quarantines as well."""
    parsed_articles = I.parse_article_lines(read_lines(spark, data_dir, "article_lines", text_files))
    parsed_clicks = I.parse_click_lines(read_lines(spark, data_dir, "click_lines", text_files))
    return (I.store_parsed(parsed_articles, schemas.ARTICLE_COLUMNS, f"{out}/_articles", f"{out}/_article_quarantine"),
            I.store_parsed(parsed_clicks, schemas.CLICK_COLUMNS, f"{out}/_clicks", f"{out}/_click_quarantine"))


def _stored(df: DataFrame, path: str) -> DataFrame:
    sinks.write_table(df, path)
    return df.sparkSession.read.parquet(path)


def _write_reports(spark: SparkSession, reports: dict[str, DataFrame], out: str,
                   parallel: int = 4) -> DataFrame:
    """Write every report to ``out/<report>``, several Spark jobs at a time.

    The reports are small next to the shared enriched table, so running their
    jobs side by side keeps the executors busy instead of idling between
    short jobs.
    """

    def write(item: tuple[str, DataFrame]) -> tuple[str, str, int]:
        report, df = item
        path = f"{out}/{report}"
        df.write.parquet(path)
        return report, path, spark.read.parquet(path).count()

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        summary = list(pool.map(write, reports.items()))
    return spark.createDataFrame(summary, "report string, path string, rows long")


def app_report_batch(spark: SparkSession, data_dir: str, text_files: bool = False) -> DataFrame:
    """The batch application's fourteen reports over the raw files.

    The four daypart sums of the publication day are four reports, as in the
    application; the other ten are drill-downs, distinct lists and reach
    reports.
    """
    out = new_output_dir(spark, "app_reports")
    articles, clicks = _ingested(spark, data_dir, out, text_files)
    enriched = _stored(E.enrich_clicks_weighted(clicks, articles, site.SITE_HOST), f"{out}/_enriched")
    dayparts = R.views_by_publish_daypart(articles, site.DAYPART_DAY)
    reports = {
        "traffic_published_between": T.traffic_published_between(
            articles, clicks, site.PUBLISHED_FROM, site.PUBLISHED_UNTIL),
        "traffic_with_facebook_counter": T.traffic_with_channel(articles, clicks, "facebook"),
        "distinct_referrers": R.distinct_values(enriched, "referrer"),
        "distinct_sections": R.distinct_values(articles, "section"),
        **{f"views_published_{part.lower()}": dayparts.where(dayparts.daypart == part)
           for part in ("Morning", "AfterNoon", "Evening", "Night")},
        "article_views_in_range": R.article_views(articles, site.VIEWS_FROM, site.VIEWS_UNTIL),
        "traffic_from_referrer": T.traffic_from_referrer(articles, clicks, site.SITE_HOST),
        "traffic_in_section": T.traffic_in_section(articles, clicks, site.NOT_LIVE_SECTION),
        "session_profiles": R.session_profiles(enriched),
        "monthly_reach": R.monthly_reach(enriched, site.REACH_YEAR),
        "referrer_reach": R.referrer_reach(enriched),
    }
    return _write_reports(spark, reports, out)


def notebook_traffic_reports(spark: SparkSession, data_dir: str, text_files: bool = False) -> DataFrame:
    """The notebook's four reports: top referrers, repeat sessions, daypart
    shares (hour 0 as Morning) and Facebook referrers."""
    out = new_output_dir(spark, "notebook_reports")
    articles, clicks = _ingested(spark, data_dir, out, text_files)
    enriched = _stored(E.enrich_clicks_weighted(clicks, articles, site.SITE_HOST, midnight="Morning"),
                       f"{out}/_enriched")
    reports = {
        "top_referrers": R.top_referrers(enriched, site.TOP_REFERRER_MIN_CLICKS),
        "repeat_sessions": R.repeat_sessions(R.session_profiles(enriched), site.REPEAT_MIN_VIEWS),
        "daypart_share": R.daypart_share(enriched),
        "facebook_referrers": R.referrers_like(enriched, site.FACEBOOK_PATTERN),
    }
    return _write_reports(spark, reports, out)
