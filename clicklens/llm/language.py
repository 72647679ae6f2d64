"""Identify a text's language with string kernels.

Two texts are compared by the character n-grams that both contain, whatever
their number (a blended-spectrum presence kernel).  A sample of labelled texts
gives the landmarks of a Nystrom approximation; one kernel ridge regression per
language is fitted on it.  As the kernel is linear in n-gram presence, landmarks
and coefficients fold into one matrix, and a batch of texts is scored by a
single matrix product.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.texts import id_and_text, per_label_sample, texts_of

BITS = 16
LENGTHS = (1, 2, 3, 4)
PER_LANGUAGE = 400
LANDMARKS = 256
RIDGE = 1e-2
BATCH = 32
UNKNOWN = "und"

_LETTER = re.compile(r"[^\W\d_]")


def ngram_ids(text: str) -> np.ndarray:
    """Hashed ids, below ``2 ** BITS``, of the n-grams of a text in lower case; ids may repeat."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    found, mixed = [], np.zeros(len(points), np.uint32)
    for n in range(1, max(LENGTHS) + 1):
        if len(points) < n:
            break
        mixed = (mixed[:len(points) - n + 1] * np.uint32(0x01000193) ^ points[n - 1:]) * np.uint32(0x9E3779B1)
        if n in LENGTHS:
            found.append((mixed ^ np.uint32(n * 0x85EBCA6B & 0xFFFFFFFF)) * np.uint32(0xC2B2AE35) >> np.uint32(32 - BITS))
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


def presence(texts: list[str]) -> np.ndarray:
    """One row per text: 1 where it has the n-gram, scaled to length 1."""
    rows = np.zeros((len(texts), 1 << BITS), np.float32)
    for row, text in zip(rows, texts, strict=True):
        row[ngram_ids(text)] = 1
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


def labelled_presence(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      label_col: str = "lang") -> list[tuple[str, bytes]]:
    """Packed n-gram presence of at most ``PER_LANGUAGE`` documents of each language.

    The rows have a fixed size however long the texts are, so the sample fits the driver.
    """
    ids = per_label_sample(docs.select(F.col(id_col).alias("doc_id"), F.col(label_col).alias("label"))
                           .filter(F.col("label").isNotNull()), "label", PER_LANGUAGE)
    chosen = id_and_text(docs, id_col, text_col).join(F.broadcast(ids), "doc_id")

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label, body in zip(batch.column("label").to_pylist(), batch.column("body"), strict=True):
                flags = presence([body.as_py().decode("utf-8", "replace")])[0] > 0
                yield pa.RecordBatch.from_pydict({"label": [label], "flags": [np.packbits(flags).tobytes()]})

    rows = chosen.select("label", "body").mapInArrow(packed, "label string, flags binary").collect()
    return sorted((r.label, bytes(r.flags)) for r in rows)


def _unpacked(sample: list[tuple[str, bytes]]) -> np.ndarray:
    """Presence rows of packed texts, scaled to length 1."""
    rows = np.stack([np.unpackbits(np.frombuffer(flags, np.uint8)) for _, flags in sample]).astype(np.float32)
    rows /= np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))
    return rows


def fit(sample: list[tuple[str, bytes]]) -> tuple[list[str], np.ndarray]:
    """Languages and the matrix that turns n-gram presence into one score per language."""
    languages = sorted({label for label, _ in sample})
    if not languages:
        return [], np.zeros((1 << BITS, 0), np.float32)
    chosen = np.random.default_rng(7).permutation(len(sample))[:LANDMARKS]
    landmarks = _unpacked([sample[i] for i in chosen])
    # Batches keep the driver's memory at the landmarks, however many texts the sample has.
    to_landmarks = np.concatenate([_unpacked(sample[i:i + BATCH]) @ landmarks.T for i in range(0, len(sample), BATCH)])
    y = np.array([[label == c for c in languages] for label, _ in sample], np.float32)
    left = to_landmarks.T @ to_landmarks + RIDGE * to_landmarks[chosen] * len(sample) / len(chosen)
    weights = np.linalg.lstsq(left.astype(np.float64), (to_landmarks.T @ y).astype(np.float64), rcond=1e-8)[0]
    return languages, landmarks.T @ weights.astype(np.float32)


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray], id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score`` of every row; reads the text only.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text when no labelled document was there to learn from.  Ties go to
    the language that comes first in code point order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, matrix = shared.value
        for batch in batches:
            ids, found, scores = [], [], []
            rows = list(texts_of([batch]))
            for start in range(0, len(rows), BATCH):
                texts = [body.as_py().decode("utf-8", "replace") for _, body in rows[start:start + BATCH]]
                ids += [doc_id for doc_id, _ in rows[start:start + BATCH]]
                product = presence(texts) @ matrix
                for text, values in zip(texts, product, strict=True):
                    known = languages and _LETTER.search(text)
                    best = int(values.argmax()) if known else 0
                    found.append(languages[best] if known else UNKNOWN)
                    scores.append(float(min(max(values[best], 0), 1)) if known else 0.0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"])

    return id_and_text(docs, id_col, text_col).mapInArrow(predict, "doc_id long, lang_pred string, score double")
