"""Text jobs ``job(spark, data_dir) -> DataFrame`` over the tables of a data folder.

``documents`` holds ``doc_id, text, lang, source``; ``labels`` holds ``doc_id,
quality, toxic`` for some of them; ``pages`` holds raw web pages and
``benchmark`` the test items that training text must not contain.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm import (
    benchmarks, collocations, filters, jaccard, language, licenses, lines, mixing, packing, quality, spans, toxicity,
    web_archives)
from clicklens.session import new_output_dir
from clicklens.sources.tables import read_table


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License names and notices of every document."""
    return licenses.license_report(read_table(spark, data_dir, "documents"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counting rules and n-gram verdict of every document, with the labelled good documents as trusted text."""
    docs = read_table(spark, data_dir, "documents")
    good = read_table(spark, data_dir, "labels").filter(F.col("quality") == 1)
    return quality.score_quality(docs, quality.fit(docs, good))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from every document when sources are mixed to their target weights."""
    mixed = mixing.mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to compressed web archives, repeated payloads once, and list the records read back."""
    marked = web_archives.mark_revisits(read_table(spark, data_dir, "pages"))
    folder = new_output_dir(spark, "web_archives")
    web_archives.write_archives(marked).write.parquet(folder)
    page = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1)
    return web_archives.read_archives(spark.read.parquet(folder)).select(
        page("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.when(F.col("refers_to").isNotNull(), page("refers_to").cast("long")).alias("refers_to"))


def _fold(parts: int):
    """Which of ``parts`` equal folds a document belongs to, by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    model = language.fit(language.labelled_presence(docs.filter(_fold(4) != 2)))
    return language.identify(docs, model).select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    scored = toxicity.score_toxicity(docs, toxicity.learn(docs, labels.filter(_fold(5) != 0)))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "n_hits", "terms")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of sentences that an earlier document, or an earlier place in the same one, already has."""
    return spans.repeated_spans(spans.repeated_runs(read_table(spark, data_dir, "documents")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain test items, with the words that match and how well."""
    return benchmarks.find_test_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that repeat an earlier line, exactly or with one word changed."""
    return lines.repeated_lines(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose five-word runs are at least 80 percent the same."""
    return jaccard.similar_documents(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every piece of every document in training sequences of 2048 tokens, with checksums of its tokens.

    The tokenizer is a JSON file, by default the byte-level one in the folder
    that the environment variable ``TOKENIZER_DIR`` names.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Path(path).read_text(encoding="utf-8")
    return packing.piece_digests(packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest two- and three-word phrases of each language."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from each source in every order, and what good and toxic text they cost or spare."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    return filters.order_report(filters.failed_filters(docs), labels)
