"""Streaming enrichment, ingest and running reports.

Every query keeps its progress (and, for aggregations, its state) in a
checkpoint folder, so it can be stopped and restarted at any time without
losing or repeating a click:

* appends go to the Parquet file sink, whose commit log makes each micro-batch
  visible exactly once (files of a failed attempt stay unlisted);
* running totals aggregate every micro-batch by itself and append the result
  under ``batch_id=<id>``; the current value of a group is the sum over the
  batches (``total_rows``).  A batch replayed after a failure writes the same
  rows again, and they count once.  Every few batches are merged into one
  summary, so a read takes few summaries however long the stream has run;
* text files are parsed batch by batch into a folder each, which counts once it
  is recorded as written whole.

Nothing is overwritten or deleted by these sinks.  Totals need no state store
and no watermark: a click that arrives months late still counts in its hour or
session, and each batch is planned adaptively, so a hot article is split.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicklens import schemas
from clicklens.functions.channel import channel_from_flags
from clicklens.operators import enrich as E
from clicklens.operators import reports as R
from clicklens.sources import ingest as I
from clicklens.sources.sinks import read_commits, write_commit
from clicklens.sources.tables import line_blocks, number_lines, table_path

BATCH_ID = "batch_id"
# Merged summaries lie beside the batches, in a folder that readers of the table skip.
MERGED = "_merged"
MERGE_EVERY = 8


def read_table_stream(spark: SparkSession, data_dir: str, name: str, schema,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table of the data folder as a stream of its files.

    Works for a table stored as a single ``<name>.parquet`` file in the folder
    and for a table folder ``<name>.parquet/`` of part files.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, name)
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    status = location.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).getFileStatus(location)
    if status.isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def read_line_files_stream(spark: SparkSession, landing_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw text files landing in a folder, as ``file_name, line_no, line`` rows.

    Files are taken oldest first; each file is held as one string so its lines
    keep their numbers.  For large files, see ``start_text_ingest``.
    """
    reader = spark.readStream.format("text").option("wholetext", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.load(landing_dir).select(
        F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file_name"),
        F.regexp_replace("value", r"\n$", "").alias("value"))
    return (raw.select("file_name", F.posexplode(F.split("value", "\n")).alias("pos", "line"))
            .select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line"))


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# -- enrichment -------------------------------------------------------------------

def enrich_click_stream(clicks: DataFrame, articles: DataFrame, site: str) -> DataFrame:
    """Enriched clicks of a click stream, joined to the static article table."""
    return E.enrich_clicks(clicks, articles, site)


def start_enriched_sink(enriched: DataFrame, table: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Append enriched clicks to a Parquet table partitioned by year and month."""
    writer = (enriched.writeStream.format("parquet").outputMode("append")
              .option("path", table).partitionBy("year", "month"))
    return _start(writer, checkpoint, available_now)


def read_enriched_table(spark: SparkSession, table: str) -> DataFrame:
    return (spark.read.schema(schemas.ENRICHED_CLICKS).parquet(table)
            .select(*schemas.ENRICHED_COLUMNS))


# -- ingest -------------------------------------------------------------------------

def start_click_ingest(lines: DataFrame, table: str, quarantine: str, checkpoint: str,
                       available_now: bool = True) -> list[StreamingQuery]:
    """Parse streamed click log lines; append good rows and quarantine bad ones.

    Two queries over the same source, each with its own checkpoint and an
    exactly-once file sink: typed rows to ``table``, bad lines to
    ``quarantine``.  Every line lands exactly once in one of them.
    """
    parsed = I.parse_click_lines(lines.select("file_name", "line_no", "line"))
    outputs = ((I.good_rows(parsed, I.CLICK_INGEST_COLUMNS), table, "table"),
               (I.bad_rows(parsed), quarantine, "quarantine"))
    return [_start(rows.writeStream.format("parquet").outputMode("append").option("path", path),
                   f"{checkpoint}/{name}", available_now)
            for rows, path, name in outputs]


def start_text_ingest(spark: SparkSession, landing_dir: str, table: str, checkpoint: str, available_now: bool = True,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Parse click log files of any size as they land; read the result with ``ingested_clicks``.

    A file always arrives in one batch, but is read in blocks by several tasks.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def write_batch(blocks: DataFrame, batch_id: int) -> None:
        folder = f"batch-{batch_id}-{uuid.uuid4().hex}"
        parsed = I.parse_click_lines(number_lines(blocks))
        parsed.withColumn("line", F.when(~F.col("is_good"), F.col("line"))).write.parquet(f"{table}/{folder}")
        write_commit(spark, table, folder, f"{batch_id} {folder}")

    return _start(line_blocks(reader.load(landing_dir)).writeStream.foreachBatch(write_batch), checkpoint, available_now)


def ingested_clicks(spark: SparkSession, table: str) -> tuple[DataFrame, DataFrame]:
    """Typed clicks and bad lines of all batches that ``start_text_ingest`` wrote, a replayed batch once."""
    folders = dict(entry.split(" ") for entry in read_commits(spark, table))
    if not folders:
        raise FileNotFoundError(f"no finished batch in {table}")
    rows = spark.read.parquet(*[f"{table}/{folder}" for folder in folders.values()])
    return (rows.where(F.col("is_good")).select(*I.CLICK_INGEST_COLUMNS),
            rows.where(~F.col("is_good")).select(*I.QUARANTINE_COLUMNS))


# -- running aggregations ---------------------------------------------------------------

def _total(rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in rows.columns if c not in keys])


def _summaries(spark: SparkSession, table: str, keys: tuple[str, ...], first: int = 0, last: int | None = None) -> DataFrame:
    """Few summaries that together hold the batches from ``first`` to ``last`` once: merged ones, then single ones."""
    widest: dict[int, tuple[int, str]] = {}
    for entry in read_commits(spark, table):
        start, end, folder = entry.split(" ")
        if last is None or int(end) <= last:
            widest[int(start)] = max(widest.get(int(start), (-1, "")), (int(end), folder))
    merged = []
    while first in widest:
        end, folder = widest[first]
        merged.append(f"{table}/{MERGED}/{folder}")
        first = end + 1
    batches = spark.read.parquet(table).where(F.col(BATCH_ID) >= first)
    if last is not None:
        batches = batches.where(F.col(BATCH_ID) <= last)
    values = [c for c in batches.columns if c not in (BATCH_ID, *keys)]
    # A replayed batch has equal rows twice.
    once = batches.groupBy(BATCH_ID, *keys).agg(F.max(F.struct(*values)).alias("_v")).select(*keys, "_v.*")
    return once.unionByName(spark.read.parquet(*merged)) if merged else once


def batch_totals(summarize: Callable[[DataFrame], DataFrame], table: str,
                 keys: tuple[str, ...] = ()) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` writer: append a batch's summary under ``batch_id=<id>``.

    With the summary's ``keys`` given, every ``MERGE_EVERY`` batches are merged
    into one summary, every ``MERGE_EVERY`` of these into a larger one, and so on.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        (summarize(batch).withColumn(BATCH_ID, F.lit(batch_id)).write.mode("append")
         .partitionBy(BATCH_ID).parquet(table))
        size = MERGE_EVERY
        while keys and (batch_id + 1) % size == 0:
            first, folder = batch_id + 1 - size, uuid.uuid4().hex
            _total(_summaries(spark, table, keys, first, batch_id), keys).write.parquet(f"{table}/{MERGED}/{folder}")
            write_commit(spark, table, folder, f"{first} {batch_id} {folder}")
            size *= MERGE_EVERY

    return write_batch


def start_totals(clicks: DataFrame, summarize: Callable[[DataFrame], DataFrame], table: str, checkpoint: str,
                 available_now: bool = True, keys: tuple[str, ...] = ()) -> StreamingQuery:
    """Append the summary of each micro-batch of a click stream to ``table`` (see ``batch_totals``)."""
    return _start(clicks.writeStream.foreachBatch(batch_totals(summarize, table, keys)), checkpoint, available_now)


def total_rows(spark: SparkSession, table: str, keys: tuple[str, ...], values: tuple[str, ...]) -> DataFrame:
    """The totals of every group over all batches written by ``start_totals``."""
    return _total(_summaries(spark, table, keys).select(*keys, *values), keys)


def batch_profiles(clicks: DataFrame, articles: DataFrame, site: str) -> DataFrame:
    """Session profiles of a batch of clicks."""
    return R.session_profiles(E.enrich_clicks_weighted(clicks, articles, site))


def batch_hourly_channels(clicks: DataFrame, articles: DataFrame, site: str) -> DataFrame:
    """Click counts per UTC hour and channel of a batch of clicks."""
    enriched = E.enrich_clicks_weighted(clicks, articles, site).where(F.col("clicked_at").isNotNull())
    enriched = enriched.withColumn("_click_ts", F.timestamp_seconds("clicked_at"))
    counted = (enriched.groupBy(F.window("_click_ts", "1 hour").alias("w"),
                                channel_from_flags().alias("channel"))
               .agg(F.sum("weight").cast("long").alias("clicks")))
    return counted.select(F.unix_seconds(F.col("w.start")).alias("hour_start"), "channel", "clicks")


PROFILE_VALUES = ("total_views", "facebook", "direct", "internal", "external")
