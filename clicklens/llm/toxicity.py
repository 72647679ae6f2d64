"""Score texts for abusive language, misspelled terms included.

A lexicon of abusive word stems is learned from labelled documents.  Each word
of a text runs through an automaton that accepts every word starting with a
stem, or with a stem up to one edit away: the product of a Levenshtein automaton
and the trie of the lexicon, worked out state by state as texts reach them.  The
words around a hit tell quotation from abuse.  Words near a stem that harmless
documents use are words of their own, not misspellings.  A logistic model on the
weighted hits gives the score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Collection, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.texts import id_and_text, per_label_sample, plain_words, texts_of

# Labelled documents read per label value, and the size of the learned lexicon.
PER_LABEL = 10000
MAX_STEMS = 2000
STEM_LENGTHS = range(4, 9)
# Shorter stems have too many neighbours one edit away.
MIN_FUZZY = 5
CONTEXT = 4
# Assumed share of a term's uses that are misspelled; labelled documents may show none.
MISSPELLED = 0.1

# Words that show a term is reported rather than used, and words that aim it at the reader.
REPORTING = frozenset(b"said says called calls word term quote quoted wrote dit mot sagte wort dijo palabra".split())
ADDRESSING = frozenset("you your youre du dich dein ihr tu toi vous usted eres".encode().split())


class Model(NamedTuple):
    """Stem weights, logistic coefficients, weights of misspelled stems, and harmless words within an edit of one."""

    weights: dict[str, float]
    coefficients: list[float]
    misspelled: dict[str, float] = {}
    ordinary: frozenset[str] = frozenset()


class StemAutomaton:
    """Accepts words that begin with a stem, exactly or within one edit; ``ordinary`` words only exactly.

    An edit is a character replaced, added or left out, or two neighbours swapped.
    A state is a set of ``(trie node, edits, awaited)``, where ``awaited`` is the
    second character of a swap that has begun; following a character is one
    dictionary lookup once the state is known.
    """

    def __init__(self, stems: Iterable[str], ordinary: Collection[str] = frozenset()):
        self.ordinary = ordinary
        self.children: list[dict[str, int]] = [{}]
        self.stem_at: dict[int, str] = {}
        self.fuzzy: set[int] = set()  # nodes that lead to a stem long enough for edits
        for stem in stems:
            path = [0]
            for c in stem:
                after = self.children[path[-1]].setdefault(c, len(self.children))
                if after == len(self.children):
                    self.children.append({})
                path.append(after)
            self.stem_at[path[-1]] = stem
            if len(stem) >= MIN_FUZZY:
                self.fuzzy.update(path)
        self.alphabet = {c for node in self.children for c in node}
        self.start = self._with_omissions({(0, 0, "")})
        self.steps: dict[frozenset, dict[str, tuple[frozenset, tuple[str, int] | None]]] = {}

    def _with_omissions(self, states: set[tuple[int, int, str]]) -> frozenset:
        """Add the states reached by leaving out one character of a stem."""
        return frozenset(states | {(n, 1, "") for node, edits, _ in states if not edits
                                   for n in self.children[node].values() if n in self.fuzzy})

    def _after(self, states: frozenset, c: str) -> tuple[frozenset, tuple[str, int] | None]:
        found = set()
        for node, edits, awaited in states:
            if awaited:
                if c == awaited:
                    found.add((node, edits, ""))
                continue
            if (n := self.children[node].get(c)) is not None:
                found.add((n, edits, ""))
            if not edits and node in self.fuzzy:
                found.add((node, 1, ""))  # c is a character too many
                for other, n in self.children[node].items():
                    if n in self.fuzzy:
                        found.add((n, 1, ""))  # c replaces another
                        if (swapped := self.children[n].get(c)) in self.fuzzy:
                            found.add((swapped, 1, other))  # c stands before the other
        after = self._with_omissions(found)
        ends = sorted((edits, self.stem_at[node]) for node, edits, awaited in after
                      if node in self.stem_at and not awaited and (not edits or len(self.stem_at[node]) >= MIN_FUZZY))
        return after, (ends[0][1], ends[0][0]) if ends else None

    def match(self, word: str) -> tuple[str, int] | None:
        """``(stem, edits)`` of the first stem the word begins with, else of the first within an edit, or None."""
        states, near = self.start, None
        for c in word:
            known = self.steps.setdefault(states, {})
            key = c if c in self.alphabet else ""
            if key not in known:
                known[key] = self._after(states, c)
            states, hit = known[key]
            if hit and not hit[1]:
                return hit
            near = near or hit
            # Go on only while the word may still begin with a stem as it is written.
            if not states or near and all(edits for _, edits, _ in states):
                break
        return None if near and word in self.ordinary else near


def _is_quoted(words: list[bytes], i: int) -> bool:
    return not REPORTING.isdisjoint(words[max(0, i - CONTEXT):i])


def hit_features(words: list[bytes], automaton: StemAutomaton, weights: dict[str, float],
                 seen: dict[bytes, tuple[str, int] | None],
                 misspelled: dict[str, float] | None = None) -> tuple[list[float], list[str]]:
    """Features of a text for the logistic model, and the stems found in it.

    A misspelled stem weighs what ``misspelled`` says, by default as much as the stem.
    """
    total = 0.0
    stems = []
    for i, w in enumerate(words):
        if w not in seen:
            if len(seen) > 500_000:
                seen.clear()
            seen[w] = automaton.match(w.decode("utf-8", "replace"))
        if hit := seen[w]:
            stem, edits = hit
            weight = (misspelled or weights).get(stem, 0.0) if edits else weights[stem]
            if not weight:
                continue
            if _is_quoted(words, i):
                weight *= 0.3
            elif not ADDRESSING.isdisjoint(words[max(0, i - CONTEXT):i + CONTEXT + 1]):
                weight *= 1.5
            total += weight
            stems.append(stem)
    per_word = 100 * total / (len(words) + 20)
    return [math.log1p(total), math.log1p(per_word), float(total > 0)], stems


def _labelled_words(docs: DataFrame, labels: DataFrame) -> DataFrame:
    ids = per_label_sample(labels.select("doc_id", F.col("toxic").alias("label")).filter("label is not null").distinct(),
                           "label", PER_LABEL)
    return id_and_text(docs).join(F.broadcast(ids), "doc_id")


def _counted_stems(sample: DataFrame) -> list:
    """In how many toxic and other documents words with each beginning occur; frequent in toxic ones only."""

    def stems(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, clean = Counter(), Counter()
        for batch in batches:
            for label, body in zip(batch.column("label").to_pylist(), batch.column("body"), strict=True):
                words = {w.decode("utf-8", "replace") for w in set(plain_words(body.as_py()))}
                (toxic if label else clean).update({w[:n] for w in words for n in STEM_LENGTHS if len(w) >= n})
        keys = list(toxic | clean)
        for at in range(0, len(keys), 50_000):
            some = keys[at:at + 50_000]
            yield pa.RecordBatch.from_pydict({"stem": some, "toxic": [toxic[k] for k in some],
                                              "clean": [clean[k] for k in some]})

    counted = (sample.select("label", "body").mapInArrow(stems, "stem string, toxic long, clean long")
               .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    return (counted.filter((F.col("toxic") >= 3) & (F.col("toxic") > 2 * F.col("clean")))
            .orderBy(F.desc(F.col("toxic") - 2 * F.col("clean")), F.desc(F.length("stem")), "stem").limit(MAX_STEMS).collect())


def _near_words(sample: DataFrame, stems: Collection[str]) -> list:
    """Words of harmless documents within an edit of a stem: ``stem, word, toxic, clean`` with document counts."""

    def near(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, seen = StemAutomaton(stems), {}
        toxic, clean = Counter(), Counter()
        for batch in batches:
            for label, body in zip(batch.column("label").to_pylist(), batch.column("body"), strict=True):
                for w in set(plain_words(body.as_py())):
                    if w not in seen:
                        word = w.decode("utf-8", "replace")
                        hit = automaton.match(word)
                        seen[w] = (hit[0], word) if hit and hit[1] else None
                    if seen[w]:
                        (toxic if label else clean)[seen[w]] += 1
        keys = list(toxic | clean)
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.string()),
             pa.array([toxic[k] for k in keys], pa.int64()), pa.array([clean[k] for k in keys], pa.int64())],
            ["stem", "word", "toxic", "clean"])

    return (sample.select("label", "body").mapInArrow(near, "stem string, word string, toxic long, clean long")
            .groupBy("stem", "word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
            .filter("clean > 0").collect())


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Coefficients by Newton's method with a small ridge; the last one is the intercept."""
    x = np.c_[x, np.ones(len(x))]
    b = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        h = (x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(len(b))
        b += np.linalg.solve(h, x.T @ (y - p) - 0.05 * b)
    return b


def learn(docs: DataFrame, labels: DataFrame) -> Model:
    """A model from at most ``PER_LABEL`` documents of each label.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0; null rows are left out).
    Without toxic examples there are no stems and every text scores near 0.
    """
    sample = _labelled_words(docs, labels)
    totals = {r.label: r.n for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    n_toxic, n_clean = totals.get(1, 0), totals.get(0, 0)
    weights: dict[str, float] = {}
    covered: dict[str, int] = {}  # toxic documents of each beginning of a learned stem
    uses: dict[str, int] = {}
    for r in _counted_stems(sample):
        ratio = math.log((r.toxic + 0.5) / (n_toxic + 1)) - math.log((r.clean + 0.5) / (n_clean + 1))
        # A longer beginning adds nothing where a shorter one already tells the two apart and allows edits,
        # and a shorter one nothing where a longer one is in as many toxic documents.
        if (ratio > 1.5 and covered.get(r.stem, 0) < r.toxic
                and not any(r.stem[:n] in weights for n in range(MIN_FUZZY, len(r.stem)))):
            weights[r.stem] = round(ratio, 3)
            uses[r.stem] = r.toxic
            covered |= {r.stem[:n]: max(r.toxic, covered.get(r.stem[:n], 0)) for n in range(1, len(r.stem))}
    if not n_toxic or not n_clean:
        return Model(weights, [0.0, 0.0, 0.0, -4.0])
    near = _near_words(sample, list(weights))
    ordinary = frozenset(r.word for r in near if r.toxic * n_clean <= 2 * r.clean * n_toxic)
    # Harmless words near a stem that are still unseen turn up about as often as those seen once.
    once = Counter(r.stem for r in near if r.clean == 1)
    misspelled = {s: round(max(math.log(MISSPELLED * (n + 0.5) / (n_toxic + 1)) - math.log((once[s] + 0.5) / (n_clean + 1)), 0), 3)
                  for s, n in uses.items()}

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, seen = StemAutomaton(weights, ordinary), {}
        for batch in batches:
            rows = [hit_features(plain_words(body.as_py()), automaton, weights, seen, misspelled)[0]
                    for body in batch.column("body")]
            yield pa.RecordBatch.from_pydict({"label": batch.column("label").cast(pa.int32()),
                                              "x": pa.array(rows, pa.list_(pa.float64()))})

    rows = sample.select("label", "body").mapInArrow(features, "label int, x array<double>").collect()
    rows.sort(key=lambda r: (r.label, r.x))
    b = _logistic(np.array([r.x for r in rows]), np.array([r.label for r in rows], float))
    return Model(weights, [round(float(v), 6) for v in b], misspelled, ordinary)


def score_toxicity(docs: DataFrame, model: Model, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``doc_id, score, n_hits, terms`` of every row, read from the text only.

    ``terms`` lists the distinct stems found.  Null and empty texts have no hits
    and get the score of a text without any.
    """
    weights, b, misspelled, ordinary = model

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, seen = StemAutomaton(weights, ordinary), {}
        for batch in batches:
            ids, scores, hits, terms = [], [], [], []
            for doc_id, body in texts_of([batch]):
                x, stems = hit_features(plain_words(body.as_py()), automaton, weights, seen, misspelled)
                z = sum(v * c for v, c in zip(x, b, strict=False)) + b[-1]
                ids.append(doc_id)
                scores.append(1 / (1 + math.exp(-max(min(z, 30), -30))))
                hits.append(len(stems))
                terms.append(sorted(set(stems)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(scores, pa.float64()), pa.array(hits, pa.int64()),
                 pa.array(terms, pa.list_(pa.string()))], ["doc_id", "score", "n_hits", "terms"])

    return id_and_text(docs, id_col, text_col).mapInArrow(
        score, "doc_id long, score double, n_hits long, terms array<string>")


def drop_toxic(docs: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """The documents that score under ``threshold``, with all their columns; rows stay where they are."""
    weights, b, misspelled, ordinary = model

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, seen = StemAutomaton(weights, ordinary), {}
        limit = math.log(threshold / (1 - threshold))
        for batch in batches:
            mask = []
            for text in batch.column("text"):
                x, _ = hit_features(plain_words((text.as_py() or "").encode("utf-8", "replace")), automaton, weights, seen, misspelled)
                mask.append(sum(v * c for v, c in zip(x, b, strict=False)) + b[-1] < limit)
            yield batch.filter(pa.array(mask, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
