"""Audit how document filters interact: what each one removes, in every order of applying them.

Four filters look at a document alone; the fifth removes texts that a document
with a smaller id already has.  Equal texts are found with radix trees that
hold whole texts and, where one ends, the smallest id it came with:

* every task first puts its own documents into trees, which settles most copies
  and leaves one text of each group to compare with other tasks, so a text that
  makes up a third of the corpus is no burden to any task;
* these texts are dealt out in ranges of their beginnings.  Where many texts
  begin alike, ranges part further along the text.

A document's failed filters form a bit mask.  Only the number of documents of
each mask is needed to tell what happens in any order.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.texts import id_and_text, small_batches
from clicklens.session import new_output_dir

FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2
COPY = 1 << FILTERS.index("E")

# Texts that one tree holds before its documents are passed on.
TREE_BYTES = 32 << 20
# A text's place among all: its first bytes, then hashes of longer and longer beginnings.
HEAD_BYTES = 16
DEEPER = (256, 4096, None)

_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_FOLLOWING_BYTES = bytes(range(0x80, 0xC0))
_SYMBOL = re.compile(rb"[#$%&*|]")


class Node:
    """A branch of the tree: its text, the branches behind it and the least id of the texts that end here."""

    __slots__ = ("branches", "label", "least")

    def __init__(self, label: bytes):
        self.label, self.branches, self.least = label, {}, None


def _shared(label: bytes, text: bytes, at: int) -> int:
    """How many bytes of ``label`` the text has at ``at``."""
    low, high = 0, len(label)
    while low < high:
        middle = (low + high + 1) // 2
        if text.startswith(label[low:middle], at + low):
            low = middle
        else:
            high = middle - 1
    return low


def insert(root: Node, text: bytes, doc_id: int) -> Node:
    """Put a text into the tree and return the node where it ends."""
    node, at = root, 0
    while at < len(text):
        branch = node.branches.get(text[at])
        if branch is None:
            branch = node.branches[text[at]] = Node(text[at:])
        elif not text.startswith(branch.label, at):
            fork = Node(branch.label[:_shared(branch.label, text, at)])
            branch.label = branch.label[len(fork.label):]
            fork.branches[branch.label[0]] = branch
            branch = node.branches[text[at]] = fork
        node, at = branch, at + len(branch.label)
    node.least = doc_id if node.least is None else min(node.least, doc_id)
    return node


def failed_alone(text: bytes) -> int:
    """Mask of the filters A to D that a text fails."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    characters = len(text.translate(None, _FOLLOWING_BYTES))
    return ((len(words) < MIN_WORDS)
            | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
            | (100 * capitals > MAX_CAPITALS_PERCENT * characters) << 2
            | (_SYMBOL.search(text) is not None) << 3)


def _place(text: bytes) -> bytes:
    return text[:HEAD_BYTES].ljust(HEAD_BYTES, b"\0") + b"".join(xxhash.xxh3_64_digest(text[:n]) for n in DEEPER)


def _settle_copies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Judge documents; only one text of each group of copies in this task stays open."""
    held: list[tuple[int | None, str | None, int, bytes, Node | None]] = []
    root, size = Node(b""), 0

    def judged() -> pa.RecordBatch:
        rows = []
        for doc_id, source, failed, text, node in held:
            still_open = node is not None and doc_id == node.least
            rows.append((doc_id, source, failed if still_open or node is None else failed | COPY,
                         *((text, _place(text)) if still_open else (None, None))))
        types = (pa.int64(), pa.string(), pa.int32(), pa.binary(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                          ["doc_id", "source", "failed", "text", "place"])

    for batch in batches:
        for doc_id, body, source in zip(batch.column("doc_id").to_pylist(), batch.column("body"),
                                        batch.column("source").to_pylist(), strict=True):
            text = body.as_py()
            node = None if doc_id is None else insert(root, text, doc_id)
            held.append((doc_id, source, failed_alone(text), text, node))
            size += len(text)
            if size >= TREE_BYTES:
                yield judged()
                held, root, size = [], Node(b""), 0
    if held:
        yield judged()


def _settle_range(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the open texts of a range, which come in order of their places."""
    held: list[tuple[int, str | None, int, Node]] = []
    root, size, last = Node(b""), 0, None

    def judged() -> pa.RecordBatch:
        ids, sources, failed, nodes = zip(*held, strict=True)
        marks = [f | COPY * (i > n.least) for i, f, n in zip(ids, failed, nodes, strict=True)]
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sources, pa.string()),
                                           pa.array(marks, pa.int32())], ["doc_id", "source", "failed"])

    for batch in batches:
        for doc_id, source, failed, body, place in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if size >= TREE_BYTES and place != last:
                yield judged()
                held, root, size = [], Node(b""), 0
            held.append((doc_id, source, failed, insert(root, body, doc_id)))
            size, last = size + len(body), place
    if held:
        yield judged()


def failed_filters(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   source_col: str = "source") -> DataFrame:
    """``doc_id, source, failed``: a bit mask of the filters that each document fails, A being bit 0.

    A: under 200 words.  B: fewer than half as many different words as words.
    C: over 2 percent of the characters are capitals A-Z.  D: has a character of
    ``#$%&*|``.  E: a document with a smaller id has the same text.  A null text
    is empty.  Rows without an id are judged by A to D only and are no
    original to others; repeated rows of one document are no copies of each other.
    """
    spark = docs.sparkSession
    folder = new_output_dir(spark, "judged_documents")
    with small_batches(spark):
        rows = id_and_text(docs, id_col, text_col, F.col(source_col).cast("string").alias("source"))
        rows.mapInArrow(_settle_copies, "doc_id long, source string, failed int, text binary, place binary").write.parquet(folder)
        stored = spark.read.parquet(folder)
        compared = new_output_dir(spark, "compared_documents")
        (stored.filter(F.col("text").isNotNull()).repartitionByRange("place").sortWithinPartitions("place")
         .mapInArrow(_settle_range, "doc_id long, source string, failed int").write.parquet(compared))
    return (stored.filter(F.col("text").isNull()).select("doc_id", "source", "failed")
            .unionByName(spark.read.parquet(compared)))


def _effects() -> tuple[list[tuple[str, int]], dict[str, np.ndarray]]:
    """For each order and step, which of the 32 masks count towards which column."""
    masks = np.arange(1 << len(FILTERS))
    steps, columns = [], {name: [] for name in ("kept", "removed", "redundant", "unique_fails")}
    for order in permutations(FILTERS):
        before = np.zeros(len(masks), bool)
        for step, name in enumerate(order, 1):
            fails = (masks >> FILTERS.index(name) & 1).astype(bool)
            steps.append(("".join(order), step))
            for column, counts in (("kept", ~before & ~fails), ("removed", fails & ~before), ("redundant", fails & before),
                                   ("unique_fails", masks == 1 << FILTERS.index(name))):
                columns[column].append(counts)
            before = before | fails
    return steps, {name: np.array(rows, np.int64) for name, rows in columns.items()}


COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def order_report(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of each order, for every source.

    ``part`` is the source (null: empty), ``filter_order`` the filters as
    letters, ``step`` counts from 1.  Documents are counted as ``kept`` after
    the step, ``removed`` by it, ``redundant`` (removed earlier, would fail here
    as well), ``unique_fails`` (fail this filter only), ``good_lost`` and
    ``toxic_lost`` (removed here, labelled ``quality`` 1 or ``toxic`` 1) and
    ``shapley``: what the filter removes, added up over all orders.  Documents
    without labels are neither good nor toxic; with several, any 1 counts.
    """
    marks = (labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                          F.max((F.col("toxic") == 1).cast("int")).alias("toxic")))
    total = lambda column: F.coalesce(F.sum(column), F.lit(0)).alias(column)
    masks = (failed.join(marks, "doc_id", "left").groupBy(F.coalesce("source", F.lit("")).alias("part"), "failed")
             .agg(F.count("*").alias("documents"), total("good"), total("toxic"))
             .groupBy("part").agg(F.collect_list(F.struct("failed", "documents", "good", "toxic")).alias("masks")))

    def report(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps, effects = _effects()
        letters = np.array([order[step - 1] for order, step in steps])
        for batch in batches:
            for row in batch.to_pylist():
                documents, good, toxic = np.zeros((3, 1 << len(FILTERS)), np.int64)
                for mask in row["masks"]:
                    documents[mask["failed"]], good[mask["failed"]], toxic[mask["failed"]] = (
                        mask["documents"], mask["good"], mask["toxic"])
                found = {name: rows @ documents for name, rows in effects.items()}
                found |= {"good_lost": effects["removed"] @ good, "toxic_lost": effects["removed"] @ toxic}
                sums = {letter: found["removed"][letters == letter].sum() for letter in FILTERS}
                found["shapley"] = np.array([sums[letter] for letter in letters])
                yield pa.RecordBatch.from_pydict({
                    "part": [row["part"]] * len(steps), "filter_order": [order for order, _ in steps],
                    "step": pa.array([step for _, step in steps], pa.int32()), **{name: found[name] for name in COUNTS}})

    return masks.mapInArrow(report, "part string, filter_order string, step int, "
                            + ", ".join(f"{name} long" for name in COUNTS))
