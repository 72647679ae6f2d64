"""Reading the typed tables and raw line feeds.

Tables are Parquet folders or files named ``<table>.parquet`` under one data
folder.  Reads are lazy and column-pruned: a report that needs two columns
reads two columns, and filters on them reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens import schemas


def table_path(data_dir: str, name: str) -> str:
    """Path of a table stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article table (``article_reads``), in the article column order."""
    return read_table(spark, data_dir, "article_reads").select(*schemas.ARTICLE_COLUMNS)


def read_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The click log (``click_log``), in the click column order."""
    return read_table(spark, data_dir, "click_log").select(*schemas.CLICK_COLUMNS)


def line_blocks(files: DataFrame) -> DataFrame:
    """``path, block, file_name, line`` of text files loaded with newlines as the only line ends."""
    return files.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
                        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))


def number_lines(blocks: DataFrame) -> DataFrame:
    """``file_name, line_no, line`` of whole files that were read in blocks.

    The 1-based line number, which the ingest jobs need to skip the header and to
    name bad lines, is a line's position in its block plus the lines of the
    file's earlier blocks.
    """
    lines = blocks.withColumn("position", F.monotonically_increasing_id())
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counts = (lines.groupBy("path", "block").agg(F.count("*").alias("lines"), F.min("position").alias("first"))
              .select("path", "block", "first", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before")))
    return lines.join(counts, ["path", "block"]).select(
        "file_name", (F.col("before") + F.col("position") - F.col("first") + 1).cast("int").alias("line_no"), "line")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw text files as ``file_name, line_no, line`` rows.

    Large files are read by several tasks, a block each.  A newline at the end
    of a file does not make an extra line, a blank last line is kept, and an
    empty file has no lines.  ``\\r`` endings are kept on the line, as the line
    parsers trim them.
    """
    return number_lines(line_blocks(spark.read.option("lineSep", "\n").text(path)))


def read_lines(spark: SparkSession, data_dir: str, name: str, text_files: bool = False) -> DataFrame:
    """A raw feed as ``file_name, line_no, line``: the Parquet table ``name``, or the text files in the folder ``name``."""
    if text_files:
        return read_text_lines(spark, f"{data_dir.rstrip('/')}/{name}")
    return read_table(spark, data_dir, name).select(*schemas.LINES.fieldNames())


def register_views(spark: SparkSession, cache: bool = False, **tables: DataFrame) -> None:
    """Publish DataFrames as temporary views for ad-hoc SQL.

    Registering a name again replaces the view.  With ``cache`` the tables
    are cached (memory, spilling to disk) so repeated queries skip the scan.
    """
    for name, df in tables.items():
        if cache:
            df = df.persist()
        df.createOrReplaceTempView(name)
