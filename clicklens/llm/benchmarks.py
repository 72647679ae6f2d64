"""Find training texts that contain test items, edited copies included.

Rare pairs of neighbouring words are the seeds that join texts to test items.
Smith-Waterman alignment then compares the two word by word.

Every edit costs an alignment at least one point for each word pair it breaks.
A copy that reaches the score asked for therefore keeps a known number of its
item's pairs, and all but one of that number may be left out of the seeds
without losing a copy: the pairs most common in the corpus are.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.texts import id_and_text, texts_of, words_or_characters

# Shorter items say too little for an edited copy to be told from chance; they count as a line of their own.
MIN_WORDS = 4
MATCH, MISMATCH, GAP = 2, -1, -1
MIN_SCORE = 0.6
# Texts are compared in stretches of at least twice this many words.
STRETCH = 256
# Test items are shared with all tasks in blocks of at most about this many characters.
BLOCK_CHARS = 8 << 20

SCHEMA = "doc_id long, item long, score double, first_word long, last_word long"


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class Items:
    """Test items as word codes, and which of them hold each pair of neighbouring words."""

    def __init__(self, texts: list[bytes], min_score: float = MIN_SCORE):
        self.codes: dict[bytes, int] = {}
        self.short: dict[tuple[bytes, ...], list[int]] = defaultdict(list)
        self.min_score = min_score
        coded = []
        for k, text in enumerate(texts):
            words = words_or_characters(text)
            if 0 < len(words) < MIN_WORDS:
                self.short[tuple(words)].append(k)
            coded.append([self.codes.setdefault(w, len(self.codes) + 1) for w in words] if len(words) >= MIN_WORDS else [])
        self.sizes = np.array([len(c) for c in coded], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.words = np.array([w for c in coded for w in c], np.int64)
        self.stretch = max(STRETCH, 2 * int(self.sizes.max(initial=0)))
        item = np.repeat(np.arange(len(coded)), self.sizes)
        inside = np.flatnonzero(item[1:] == item[:-1])
        self._index(self.pairs(self.words)[inside], item[inside])

    def _index(self, pairs: np.ndarray, owners: np.ndarray) -> None:
        order = np.argsort(pairs, kind="stable")
        self.owners = owners[order]
        self.seeds, self.first, self.counts = np.unique(pairs[order], return_index=True, return_counts=True)

    @staticmethod
    def pairs(words: np.ndarray) -> np.ndarray:
        return (words[:-1] << 32) | words[1:]

    def keep_rare(self, seen: dict[int, int]) -> None:
        """Leave out pairs that no text has, and each item's most common ones as far as no copy is lost."""
        pairs, owners = np.repeat(self.seeds, self.counts), self.owners
        times = np.array([seen.get(p, 0) for p in self.seeds.tolist()], np.int64).repeat(self.counts)
        order = np.lexsort((pairs, -times, owners))
        pairs, owners, times = pairs[order], owners[order], times[order]
        held = np.maximum(self.sizes - 1, 0)
        rank = np.arange(len(owners)) - (np.cumsum(held) - held)[owners]
        broken = np.floor(MATCH * self.sizes * (1 - self.min_score) + 1e-9).astype(np.int64)
        kept = (rank >= (held - broken - 1)[owners]) & (times > 0)
        self._index(pairs[kept], owners[kept])

    def hits(self, found: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word codes of a text (0: in no item), where seeds stand in it, and which."""
        words = np.fromiter(map(self.codes.get, found, [0] * len(found)), np.int64, len(found))
        at = np.flatnonzero((words[:-1] > 0) & (words[1:] > 0))
        if not len(at) or not len(self.seeds):
            return words, at[:0], at[:0]
        pairs = (words[at] << 32) | words[at + 1]
        seed = np.minimum(np.searchsorted(self.seeds, pairs), len(self.seeds) - 1)
        hit = self.seeds[seed] == pairs
        return words, at[hit], seed[hit]

    def find(self, body: bytes) -> dict[int, tuple[float, int, int]]:
        """Score, first and last word of the best copy of every item in a text."""
        best: dict[int, tuple[float, int, int]] = {}
        words, at, seeds = self.hits(words_or_characters(body))
        # Stretches overlap by half, so that every copy lies within one.
        part = at // self.stretch
        for c in sorted({*part.tolist(), *(part[part > 0] - 1).tolist()}):
            here = np.unique(seeds[np.searchsorted(part, c):np.searchsorted(part, c + 2)])
            items = np.unique(self.owners[_ranges(self.first[here], self.counts[here])])
            low = c * self.stretch
            passage = words[low:low + 2 * self.stretch]
            present = np.zeros(len(self.codes) + 1, bool)
            present[passage] = True
            # No alignment scores more than the share of the item's words that the passage has.
            sizes = self.sizes[items]
            shared = np.add.reduceat(present[self.words[_ranges(self.starts[items], sizes)]], np.cumsum(sizes) - sizes, dtype=np.int64)
            for k in items[shared >= self.min_score * sizes - 1e-9].tolist():
                n = int(self.sizes[k])
                score, end = align(self.words[self.starts[k]:self.starts[k] + n], passage)
                if score >= self.min_score and score > best.get(k, (0.0,))[0]:
                    best[k] = score, max(low + end - n + 1, 0), low + end
        if self.short:
            n = 0
            for line in body.split(b"\n"):
                words_here = tuple(words_or_characters(line))
                for k in self.short.get(words_here, ()):
                    best.setdefault(k, (1.0, n, n + len(words_here) - 1))
                n += len(words_here)
        return best


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """Best Smith-Waterman score of the item within the passage, as a share of a full match, and where it ends."""
    steps = -GAP * np.arange(len(passage))
    above, best, end = np.zeros(len(passage) + 1), 0.0, 0
    for word in item:
        row = np.maximum(above[:-1] + np.where(passage == word, MATCH, MISMATCH), above[1:] + GAP)
        row = np.maximum(row, 0)
        # Gaps along the passage: the best earlier cell less its distance.
        row = np.maximum.accumulate(row + steps) - steps
        above[1:] = row
        if (top := row.max()) > best:
            best, end = float(top), int(row.argmax())
    return best / (MATCH * len(item)), end


def _count_pairs(texts: DataFrame, items: Items) -> dict[int, int]:
    """How often the texts hold each word pair of the items; as bounded in size as a block of items is."""
    shared = texts.sparkSession.sparkContext.broadcast(items)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        total = np.zeros(len(known.seeds), np.int64)
        for _, body in texts_of(batches):
            np.add.at(total, known.hits(words_or_characters(body.as_py()))[2], 1)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(known.seeds[seen]), pa.array(total[seen])], ["pair", "n"])

    counted = texts.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    return {r.pair: r.n for r in counted.collect()}


def _search(texts: DataFrame, block: list[bytes], min_score: float) -> DataFrame:
    items = Items(block, min_score)
    if len(items.seeds):
        items.keep_rare(_count_pairs(texts, items))
    shared = texts.sparkSession.sparkContext.broadcast(items)

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc_id, k, *copy) for doc_id, body in texts_of([batch])
                    for k, copy in shared.value.find(body.as_py()).items()]
            columns = list(zip(*rows, strict=True)) or [()] * 5
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                                             ["doc_id", "item", "score", "first_word", "last_word"])

    return texts.mapInArrow(find, SCHEMA)


def find_test_items(docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id, item_id, score, first_word, last_word``: documents that hold a test item, whole or edited.

    ``items`` has ``item_id`` and ``text``.  Every text counts, whatever its id:
    two texts under one id, or without any, are two items.  Items of fewer than
    ``MIN_WORDS`` words are found where they make up a line; null and empty ones
    match nothing.  Scripts written without blanks are compared by character.
    Items are searched in blocks of bounded size, each against all documents, so
    their number is not limited.  One row per document row and item, with the
    best passage; words are counted from 0.
    """
    texts = id_and_text(docs, id_col, text_col)
    wanted = items.filter(F.col("text").isNotNull()).select(
        "item_id", F.col("text").cast("binary").alias("text")).distinct()
    chars = wanted.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    found = []
    for b in range(blocks):
        part = wanted if blocks == 1 else wanted.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == b)
        rows = sorted(((r.item_id, bytes(r.text)) for r in part.collect()), key=lambda r: (r[0] is None, r[0] or 0, r[1]))
        ids = docs.sparkSession.createDataFrame([(k, i) for k, (i, _) in enumerate(rows)], "item long, item_id long")
        found.append(_search(texts, [text for _, text in rows], min_score).join(F.broadcast(ids), "item")
                     .select("doc_id", "item_id", "score", "first_word", "last_word"))
    return reduce(DataFrame.unionByName, found)
