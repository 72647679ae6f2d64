"""Streaming jobs run to completion over the tables of a data folder.

Each job reads ``click_log`` (or ``click_lines``) of the folder as a stream
with an available-now trigger and returns the table it maintains.  ``target``
is the folder that holds the table and the job's progress: run again with the
same target, a job picks up only what arrived since.  By default each run
starts anew in the shared working folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklens import schemas
from clicklens.plans import site
from clicklens.session import bound_task_size, new_output_dir
from clicklens.sources import ingest as I
from clicklens.sources.tables import read_articles, read_table
from clicklens.streaming import arrivals
from clicklens.streaming import clicks as SC


def stream_enrich_clicks(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Enrich the click log as a stream, appending to the enriched click table."""
    bound_task_size(spark)
    out = target or new_output_dir(spark, "stream_enriched")
    clicks = SC.read_table_stream(spark, data_dir, "click_log", schemas.CLICKS)
    enriched = SC.enrich_click_stream(clicks, read_articles(spark, data_dir), site.SITE_HOST)
    SC.start_enriched_sink(enriched, f"{out}/table", f"{out}/checkpoint").awaitTermination()
    return SC.read_enriched_table(spark, f"{out}/table")


def stream_ingest_click_files(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Ingest click log lines as a stream: typed rows and quarantined lines."""
    out = target or new_output_dir(spark, "stream_click_ingest")
    lines = SC.read_table_stream(spark, data_dir, "click_lines", schemas.CLICK_LINES)
    for query in SC.start_click_ingest(lines, f"{out}/table", f"{out}/quarantine",
                                       f"{out}/checkpoint"):
        query.awaitTermination()
    return spark.read.parquet(f"{out}/table").select(*("file_name", "line_no") + schemas.CLICK_COLUMNS)


def stream_session_profiles(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Keep session profiles up to date as clicks stream in."""
    bound_task_size(spark)
    out = target or new_output_dir(spark, "stream_profiles")
    clicks = SC.read_table_stream(spark, data_dir, "click_log", schemas.CLICKS)
    articles = read_articles(spark, data_dir)
    SC.start_totals(clicks, lambda batch: SC.batch_profiles(batch, articles, site.SITE_HOST),
                    f"{out}/table", f"{out}/checkpoint", keys=("session_id",)).awaitTermination()
    return SC.total_rows(spark, f"{out}/table", ("session_id",), SC.PROFILE_VALUES)


def stream_hourly_channel_counts(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Keep click counts per UTC hour and channel as clicks stream in, late clicks included."""
    bound_task_size(spark)
    out = target or new_output_dir(spark, "stream_hourly")
    clicks = SC.read_table_stream(spark, data_dir, "click_log", schemas.CLICKS)
    articles = read_articles(spark, data_dir)
    SC.start_totals(clicks, lambda batch: SC.batch_hourly_channels(batch, articles, site.SITE_HOST),
                    f"{out}/table", f"{out}/checkpoint", keys=("hour_start", "channel")).awaitTermination()
    return SC.total_rows(spark, f"{out}/table", ("hour_start", "channel"), ("clicks",))


def restate_daily_traffic(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load the click files that have arrived and restate the daily totals that their clicks change."""
    out = target or new_output_dir(spark, "daily_restatements")
    clicks = I.good_rows(I.parse_click_lines(read_table(spark, data_dir, "click_lines")),
                         I.CLICK_INGEST_COLUMNS + ("received_at",))
    records = I.good_rows(I.parse_article_lines(read_table(spark, data_dir, "article_lines")), I.ARTICLE_INGEST_COLUMNS)
    return arrivals.load_arrivals(clicks, I.latest_per_article(records), out)
