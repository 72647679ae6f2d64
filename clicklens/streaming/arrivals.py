"""Daily totals of a click log whose files arrive late, restated arrival by arrival.

A log file holds clicks of several days, most of them of the last one.  Each
arrival changes the totals of just the days it holds clicks for, and every
figure ever published is kept, so a report can say what was known when.

A target folder holds three append-only parts, each with a folder per load:

* ``sessions``: clicks per arrival, day and session, by day, from which distinct
  sessions are counted exactly;
* ``totals``: one row per arrival and day it changed;
* ``_commits``: the names of finished loads.  A load that fails leaves no name,
  so its rows are never read.

One writer at a time: two loads at once would both count the same sessions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.functions.calendar import utc_date
from clicklens.operators.enrich import click_epoch
from clicklens.sources.sinks import read_commits, write_commit

TOTALS = "received_at timestamp, click_date date, added_clicks long, clicks long, sessions long"
SESSIONS = "received_at timestamp, click_date date, session_id string, clicks long"


def _loaded(spark: SparkSession, target: str, part: str, schema: str) -> DataFrame:
    """All rows of one part of the finished loads."""
    loads = [f"{target}/{part}/load={name}" for name in read_commits(spark, target)]
    if not loads:
        return spark.createDataFrame([], schema)
    found = spark.read.schema(schema).option("basePath", f"{target}/{part}").parquet(*loads)
    return found.drop("load")


def restatements(spark: SparkSession, target: str) -> DataFrame:
    """``received_at, click_date, added_clicks, clicks, sessions``: every version of every day's totals."""
    return _loaded(spark, target, "totals", TOTALS)


def current_totals(spark: SparkSession, target: str) -> DataFrame:
    """``click_date, clicks, sessions``: each day's latest totals."""
    last = F.max_by(F.struct("clicks", "sessions"), "received_at").alias("last")
    return restatements(spark, target).groupBy("click_date").agg(last).select("click_date", "last.*")


def load_arrivals(clicks: DataFrame, articles: DataFrame, target: str) -> DataFrame:
    """Add the arrivals that are new to ``target`` and return all restatements.

    ``clicks`` are parsed click lines with ``received_at``, which all lines of
    an arrival share; ``articles`` has one row per ``article_id``.  Clicks on
    unknown articles and without a time drop out.  Arrivals can be loaded one
    by one or several at once; one that was loaded before changes nothing.
    They must come in order: a new arrival that is older than a loaded one is
    an error, as later totals are already published without it.
    """
    spark = clicks.sparkSession
    before, seen = restatements(spark, target), _loaded(spark, target, "sessions", SESSIONS)
    date = utc_date(click_epoch(F.col("published_at"), F.col("age_seconds")))
    timed = (clicks.select("article_id", "session_id", "age_seconds", "received_at")
             .join(before.select("received_at").distinct(), "received_at", "left_anti")
             .join(articles.select("article_id", "published_at"), "article_id")
             .select("received_at", date.alias("click_date"), "session_id").where(F.col("click_date").isNotNull()))
    load = uuid.uuid4().hex
    (timed.groupBy("received_at", "click_date", "session_id").agg(F.count("*").alias("clicks"))
     .write.partitionBy("click_date").parquet(f"{target}/sessions/load={load}"))
    new = spark.read.schema(SESSIONS).parquet(f"{target}/sessions/load={load}")
    first, last = new.agg(F.min("received_at")).first()[0], before.agg(F.max("received_at")).first()[0]
    if first is None:
        return before
    if last is not None and first < last:
        raise ValueError(f"the arrival of {first} is older than that of {last}, which is already loaded")

    added = new.groupBy("click_date", "received_at").agg(F.sum("clicks").alias("added_clicks"))
    # A session counts from the arrival that first holds it; only the days of this load are looked up.
    known = (seen.join(F.broadcast(added.select("click_date").distinct()), "click_date", "left_semi")
             .select("click_date", "session_id"))
    newcomers = (new.where(F.col("session_id").isNotNull()).groupBy("click_date", "session_id")
                 .agg(F.min("received_at").alias("received_at")).join(known, ["click_date", "session_id"], "left_anti")
                 .groupBy("click_date", "received_at").agg(F.count("*").alias("new_sessions")))
    published = current_totals(spark, target).toDF("click_date", "_clicks", "_sessions")
    so_far = Window.partitionBy("click_date").orderBy("received_at")
    total = lambda earlier, more: (F.coalesce(F.col(earlier), F.lit(0)) + F.sum(F.coalesce(F.col(more), F.lit(0))).over(so_far))
    (added.join(newcomers, ["click_date", "received_at"], "left").join(published, "click_date", "left")
     .select("received_at", "click_date", "added_clicks", total("_clicks", "added_clicks").alias("clicks"),
             total("_sessions", "new_sessions").alias("sessions"))
     .write.parquet(f"{target}/totals/load={load}"))
    write_commit(spark, target, load, load)
    return restatements(spark, target)
