"""Schemas of the tables the library reads and writes."""

from pyspark.sql.types import (
    DoubleType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampType)

ARTICLE_COLUMNS = (
    "article_id", "url", "avg_views", "total_views", "direct_views",
    "internal_views", "facebook_views", "external_views", "section",
    "published_at")

CLICK_COLUMNS = ("article_id", "session_id", "age_seconds", "referrer")

# The five features of a session profile, in the order of the exported rows.
PROFILE_FEATURES = ("total_views", "facebook", "direct", "internal", "external")

ARTICLES = StructType([
    StructField("article_id", LongType()),
    StructField("url", StringType()),
    StructField("avg_views", DoubleType()),
    StructField("total_views", IntegerType()),
    StructField("direct_views", IntegerType()),
    StructField("internal_views", IntegerType()),
    StructField("facebook_views", IntegerType()),
    StructField("external_views", IntegerType()),
    StructField("section", StringType()),
    StructField("published_at", LongType()),
])

CLICKS = StructType([
    StructField("article_id", LongType()),
    StructField("session_id", StringType()),
    StructField("age_seconds", LongType()),
    StructField("referrer", StringType()),
])

LINES = StructType([
    StructField("file_name", StringType()),
    StructField("line_no", IntegerType()),
    StructField("line", StringType()),
])

CLICK_LINES = StructType(LINES.fields + [StructField("received_at", TimestampType())])

ENRICHED_CLICKS = StructType(CLICKS.fields + [
    StructField("clicked_at", LongType()),
    StructField("year", IntegerType()),
    StructField("month", IntegerType()),
    StructField("day", IntegerType()),
    StructField("daypart", StringType()),
    StructField("is_direct", IntegerType()),
    StructField("is_internal", IntegerType()),
    StructField("is_facebook", IntegerType()),
    StructField("is_external", IntegerType()),
])

ENRICHED_COLUMNS = tuple(f.name for f in ENRICHED_CLICKS.fields)

CLICK_DETAIL_COLUMNS = ARTICLE_COLUMNS + ("session_id", "age_seconds", "referrer")
