"""Remove passages that repeat across documents, sentence by sentence.

Runs of consecutive sentences are hashed and the hashes are joined over the
whole corpus.  A run goes on until it is ``MIN_BYTES`` long, so short lines make
long runs and a long sentence is a run of its own.  The first occurrence of a
run stays, by document id and place; sentences covered by any later occurrence
are removed.

From every sentence one run leads forward and one leads back.  Together they
cover every repeated passage of at least ``MIN_BYTES`` to its last sentence.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate, pairwise

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.llm.texts import id_and_text, texts_of
from clicklens.session import work_dir

# Shorter passages, such as a greeting or two one-word sentences, recur by chance.
MIN_BYTES = 100

# A sentence ends after . ! or ? and blanks, after their full-width forms, or with its line.
# White space stays with the sentence before it.
_END = r"(?:[.!?][ \t]+|\n\s*|。|！|？)(?=\S)"
_SENTENCE = rf"(?s){_END}|.+?(?:{_END}|\z)"
_BREAK = re.compile(_END.encode())


def sentences(text: Column) -> Column:
    """The sentences of a text with the white space behind them; joined, they give the text back."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_SENTENCE), F.lit(0))


def sentence_runs(body: bytes, min_bytes: int = MIN_BYTES) -> Iterator[tuple[int, int, bytes]]:
    """First sentence, last sentence and wording of each run: the fewest sentences that are long enough together."""
    cuts = [0, *(m.end() for m in _BREAK.finditer(body)), len(body)]
    plain = [body[a:b].strip().lower() for a, b in pairwise(cuts)]
    ends = list(accumulate(len(s) + 1 for s in plain))
    joined = b"\n".join(plain)
    starts = [0, *ends[:-1]]
    runs = set()
    for i, start in enumerate(starts):
        if (last := bisect_left(ends, start + min_bytes + 1)) < len(ends):
            runs.add((i, last))
        if (first := bisect_right(starts, ends[i] - min_bytes - 1) - 1) >= 0:
            runs.add((first, i))
    for first, last in sorted(runs):
        yield first, last, joined[starts[first]:ends[last] - 1]


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  min_bytes: int = MIN_BYTES) -> DataFrame:
    """``doc_id, sentence, last, kept_doc_id``: runs, by their first and last sentence, that occur earlier.

    Sentences are compared without the case of A-Z and outer blanks.  Null,
    empty and short texts have no runs.  Rows without an id are ignored;
    repeated rows of one document count as one.
    """
    work_dir(docs.sparkSession)

    def hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, places, lasts, keys = [], [], [], []
            for doc_id, body in texts_of([batch]):
                for first, last, wording in sentence_runs(body.as_py(), min_bytes):
                    ids.append(doc_id)
                    places.append(first)
                    lasts.append(last)
                    # 128 bits: shorter hashes would meet by chance in a corpus of trillions.
                    keys.append(xxhash.xxh3_128_digest(wording))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(places, pa.int32()),
                                              pa.array(lasts, pa.int32()), pa.array(keys, pa.binary())],
                                             ["doc_id", "sentence", "last", "run"])

    texts = id_and_text(docs, id_col, text_col).filter(F.col("doc_id").isNotNull())
    placed = texts.mapInArrow(hashes, "doc_id long, sentence int, last int, run binary")
    first = (placed.groupBy("run").agg(F.min("doc_id").alias("kept_doc_id"), F.count("*").alias("n"))
             .filter(F.col("n") > 1).select("run", "kept_doc_id").checkpoint())
    again = placed.join(first, "run").checkpoint()
    # Within the document that keeps a run, only its first place stays.
    home = again.filter(F.col("doc_id") == F.col("kept_doc_id"))
    inner = (home.groupBy("run").agg(F.min("sentence").alias("_first"), F.max("sentence").alias("_last"))
             .filter(F.col("_first") < F.col("_last")))
    found = ["doc_id", "sentence", "last", "kept_doc_id"]
    return (again.filter(F.col("doc_id") != F.col("kept_doc_id")).select(found)
            .unionByName(home.join(inner, "run").filter(F.col("sentence") > F.col("_first")).select(found)).distinct())


def repeated_spans(runs: DataFrame) -> DataFrame:
    """``doc_id, first_sentence, last_sentence, kept_doc_id``: overlapping and touching runs joined into spans."""
    order = Window.partitionBy("doc_id").orderBy("sentence")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (runs.groupBy("doc_id", "sentence").agg(F.max("last").alias("last"), F.min("kept_doc_id").alias("kept_doc_id"))
            .withColumn("_start", F.coalesce((F.col("sentence") > reached + 1).cast("int"), F.lit(1)))
            .withColumn("_span", F.sum("_start").over(order)).groupBy("doc_id", "_span")
            .agg(F.min("sentence").alias("first_sentence"), F.max("last").alias("last_sentence"),
                 F.min("kept_doc_id").alias("kept_doc_id")).drop("_span"))


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """The documents without the sentences of their spans; all other text stays as it is."""
    gone = spans.groupBy("doc_id").agg(F.flatten(F.collect_list(F.sequence("first_sentence", "last_sentence"))).alias("_gone"))
    kept = F.array_join(F.filter(sentences(F.col("text")), lambda _, i: ~F.array_contains("_gone", i)), "")
    return (docs.join(gone, "doc_id", "left")
            .withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(kept)).drop("_gone"))
