"""Writers: Parquet tables, bracketed text rows and keyed upserts."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = (),
                mode: str = "errorifexists") -> None:
    """Write a Parquet table, optionally partitioned (enables partition pruning)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def bracketed_line(*cols: str) -> F.Column:
    """``[v1,v2,...]`` text of the given columns; NULL values are written ``null``."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in cols]
    return F.concat(F.lit("["), F.concat_ws(",", *parts), F.lit("]"))


def write_bracketed_rows(df: DataFrame, cols: tuple[str, ...], path: str) -> None:
    """Export rows as ``[v1,v2,...]`` text lines, one file per partition."""
    df.select(bracketed_line(*cols).alias("value")).write.text(path)


COMMITS = "_commits"
VERSION = "version"


def write_commit(spark: SparkSession, table_path: str, name: str, entry: str) -> None:
    """Record that something was written whole: one line in a file of its own."""
    spark.createDataFrame([(entry,)], "value string").coalesce(1).write.text(f"{table_path}/{COMMITS}/{name}")


def _commit_lines(spark: SparkSession, table_path: str) -> DataFrame | None:
    """Everything recorded for a table; None when there is nothing yet."""
    try:
        return spark.read.option("recursiveFileLookup", "true").text(f"{table_path}/{COMMITS}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_commits(spark: SparkSession, table_path: str) -> list[str]:
    """The recorded entries, one per write, in order of their text."""
    lines = _commit_lines(spark, table_path)
    return [] if lines is None else sorted(row.value for row in lines.collect())


def _committed(spark: SparkSession, table_path: str, version: int | None = None) -> tuple[int, str] | None:
    """Number and folder of a committed version, the greatest by default; None when there is none."""
    commits = _commit_lines(spark, table_path)
    if commits is None:
        return None
    parts = F.split("value", " ")
    commits = commits.select(parts[0].cast("int").alias("version"), parts[1].alias("folder"))
    if version is not None:
        commits = commits.where(F.col("version") == version)
    last = commits.agg(F.max(F.struct("version", "folder")).alias("last")).first()["last"]
    return None if last is None else (last["version"], last["folder"])


def committed_version(spark: SparkSession, table_path: str) -> int | None:
    """Greatest committed version of a versioned table, None when it has none."""
    last = _committed(spark, table_path)
    return last and last[0]


def read_versioned(spark: SparkSession, table_path: str, version: int | None = None) -> DataFrame:
    """One version of a versioned table (the latest committed one by default)."""
    found = _committed(spark, table_path, version)
    if found is None:
        raise FileNotFoundError(f"no committed version in {table_path}")
    return spark.read.parquet(f"{table_path}/{found[1]}")


def upsert_latest(spark: SparkSession, updates: DataFrame, table_path: str,
                  key: str, order_by: tuple[str, ...]) -> DataFrame:
    """Merge ``updates`` into the versioned Parquet table at ``table_path``.

    The table keeps one row per ``key``: the row with the greatest
    ``order_by`` values among the current version and the updates.  Merging
    the same updates again gives the same rows, and merging in batches in
    ``order_by`` order gives the same rows as merging all at once.

    Every merge writes a new folder ``version=<n>-<unique>`` and then records
    it in ``_commits``; readers take the greatest committed version.  Nothing
    is overwritten or deleted, so a merge that fails at any point leaves the
    previous version in place and does not stand in the way of the next merge.
    One writer at a time: of two merges at once, only one would be kept.
    """
    current = _committed(spark, table_path)
    combined = updates
    if current is not None:
        combined = spark.read.parquet(f"{table_path}/{current[1]}").select(*updates.columns).unionByName(updates)
    cols = combined.columns
    merged = (combined.groupBy(key)
              .agg(F.max_by(F.struct(*cols), F.struct(*order_by)).alias("_r"))
              .select("_r.*"))
    version = 1 if current is None else current[0] + 1
    folder = f"{VERSION}={version}-{uuid.uuid4().hex[:12]}"
    merged.write.parquet(f"{table_path}/{folder}")
    write_commit(spark, table_path, folder, f"{version} {folder}")
    return spark.read.parquet(f"{table_path}/{folder}")
