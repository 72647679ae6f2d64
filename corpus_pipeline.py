"""Turn raw documents into a training mix, one written stage after another.

Each stage reads the documents its predecessor kept and returns documents with
the same columns; the last one adds how often the mix repeats each document.
Stages are stored as Parquet in the shared working folder, so a lost executor
repeats part of one stage and a finished stage is never computed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm import benchmarks, jaccard, lines, mixing, toxicity
from clicklens.session import new_output_dir
from clicklens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out abusive documents, as learned from the labelled ones among them."""
    return toxicity.drop_toxic(docs, toxicity.learn(docs, read_table(spark, sf_dir, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines out that an earlier document has.

    A document that loses four fifths of its characters or more was a near copy
    as a whole: it goes, so that no fragment of it stays.
    """
    sized = docs.withColumn("_before", F.length("text"))
    cleaned = (lines.remove_lines(sized, lines.repeated_lines(docs))
               .filter(F.col("text").isNull() | (F.col("_before") == 0) | (5 * F.length("text") > F.col("_before"))))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of similar ones.

    Of several rows with the same id and text, one stays.
    """
    copies = jaccard.similar_documents(docs).filter(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that contain a test item, edited copies included.

    Items of a few words, such as a lone "yes", are no reason to drop a document.
    """
    found = benchmarks.find_test_items(docs, read_table(spark, sf_dir, "benchmark"))
    leaks = found.filter(F.col("last_word") - F.col("first_word") + 1 >= benchmarks.MIN_WORDS).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the training mix, with ``copies``: how often each is repeated.

    A column of that name in the input is replaced.  Documents are told apart by
    id and text, so different texts under one id, or without any, are mixed as
    documents of their own; equal rows are taken alike.
    """
    keyed = docs.drop("copies").withColumn(
        "_key", F.struct(F.coalesce("doc_id", F.lit(0)).alias("id"), F.col("doc_id").isNull().alias("no_id"),
                         F.xxhash64("text").alias("hash")))
    taken = (mixing.mix_sources(keyed, id_col="_key").filter(F.col("copies") > 0)
             .groupBy(F.col("doc_id").alias("_key")).agg(F.max("copies").alias("copies")))
    return keyed.join(taken, "_key").drop("_key")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the ``documents`` table and return the training mix."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = new_output_dir(spark, name.replace(" ", "_"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
