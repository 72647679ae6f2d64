"""Load the text logs of a news site: the start of every run on real files.

Files of any size are read in blocks by several tasks.  Each click keeps the
name and line number it came from, so every figure of a report can be traced to
the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklens import schemas
from clicklens.operators import enrich as E
from clicklens.plans import site
from clicklens.session import new_output_dir
from clicklens.sources import ingest as I
from clicklens.sources import sinks
from clicklens.sources.tables import read_text_lines

ORIGIN = ("file_name", "line_no")


def load_log_files(spark: SparkSession, article_files: str, click_files: str, out: str | None = None) -> DataFrame:
    """Load article exports and click logs from text files into the enriched click table.

    ``article_files`` and ``click_files`` are folders, files or patterns.  In
    ``out``, a new folder, this writes the typed tables ``articles`` and
    ``clicks``, the bad lines of both in ``article_quarantine`` and
    ``click_quarantine``, and ``enriched_clicks``, which is returned: one row per
    click line and article line with the same article id.  Clicks on articles
    in no file drop out; they stay in ``clicks``.
    """
    out = out or new_output_dir(spark, "loaded_logs")
    articles = I.store_parsed(I.parse_article_lines(read_text_lines(spark, article_files)),
                              ORIGIN + schemas.ARTICLE_COLUMNS, f"{out}/articles", f"{out}/article_quarantine")
    clicks = I.store_parsed(I.parse_click_lines(read_text_lines(spark, click_files)),
                            ORIGIN + schemas.CLICK_COLUMNS, f"{out}/clicks", f"{out}/click_quarantine")
    sinks.write_table(E.enrich_clicks(clicks, articles, site.SITE_HOST, keep=ORIGIN), f"{out}/enriched_clicks")
    return spark.read.parquet(f"{out}/enriched_clicks")
