"""Traffic drill-downs: filtered click-detail rows.

Each drill-down is ``click_detail`` with a filter on one side of the join.
The filter is applied before the join, so Catalyst pushes it into that side's
Parquet scan (``PushedFilters``) and the join only sees matching rows.
Values are bound as literals, never pasted into SQL text, so a value holding
a quote character is matched as a plain value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.operators.bounds import Bound, to_epoch_seconds
from clicklens.operators.enrich import click_detail

COUNTER_CHANNELS = ("direct", "internal", "facebook", "external")


def traffic_published_between(articles: DataFrame, clicks: DataFrame,
                              start: Bound, end: Bound) -> DataFrame:
    """Clicks on articles published in ``[start, end)``.

    The test is on publication time, not click time: later clicks count.
    """
    lo, hi = to_epoch_seconds(start), to_epoch_seconds(end)
    chosen = articles.where((F.col("published_at") >= F.lit(lo))
                            & (F.col("published_at") < F.lit(hi)))
    return click_detail(chosen, clicks)


def traffic_with_channel(articles: DataFrame, clicks: DataFrame,
                         channel: str) -> DataFrame:
    """All clicks on articles whose ``<channel>_views`` counter is above zero.

    The test is on the article counter, whatever the click's own referrer.
    """
    if channel not in COUNTER_CHANNELS:
        raise ValueError(f"channel must be one of {COUNTER_CHANNELS}")
    chosen = articles.where(F.col(f"{channel}_views") > F.lit(0))
    return click_detail(chosen, clicks)


def traffic_from_referrer(articles: DataFrame, clicks: DataFrame,
                          referrer: str) -> DataFrame:
    """Clicks whose referrer equals ``referrer`` exactly (case and spaces matter)."""
    chosen = clicks.where(F.col("referrer") == F.lit(referrer))
    return click_detail(articles, chosen)


def traffic_in_section(articles: DataFrame, clicks: DataFrame,
                       section: str) -> DataFrame:
    """Clicks on articles of exactly one section; no prefix match."""
    chosen = articles.where(F.col("section") == F.lit(section))
    return click_detail(chosen, clicks)
