"""License notices, quality rules, languages and toxicity. All texts are made up for the tests."""

import math
import os
import re
from collections import Counter

import pytest

from clicklens.llm import language, licenses, quality, toxicity
from tests.conftest import data_root

TEXTS = [None, "", " \n ", "Released under the MIT License.", "mit-license, MIT License; cc by CC BY",
         "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
         "Public License as published by the Free Software Foundation", "the license mit, apache\nlicense é" * 3]


@pytest.fixture
def docs(spark):
    return spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_words int")


def test_license_names_match_a_plain_search(docs):
    found = {r.doc_id: r for r in licenses.license_report(docs).collect()}
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(p, label) for name, label in licenses.NAMES.items() for p in range(len(words))
                  if words[p:p + len(name.split())] == name.split()]
        starts = [p for p, _ in places]
        row = found[i]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == ((min(starts), max(starts)) if starts else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
    assert found[5].labels == "gpl" and found[5].score == 1.0
    assert found[4].score == 0.5 and found[0].score == 0.0


def test_template_markup():
    automaton = licenses.TemplateAutomaton([(("n", "x"), "use <<beginOptional>>and copy<<endOptional>> by <<var;2>> only")])
    fits = lambda text: bool(list(automaton.matches(text.encode().split())))
    assert fits("you may use by anna only") and fits("use and copy by anna b only") and fits("use by only")
    assert not fits("use and by anna only") and not fits("use by a b c only")


def brute_repeat_words(words):
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)})


def test_quality_counts_match_a_plain_count(spark):
    sentence = "one two three four five six seven eight nine"
    texts = [None, "", "a b\r\na b\n\n a b\na b", f"{sentence} x {sentence}\n{sentence}", "la " * 30, "é# $ü <b>|x|\x0by"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, words int")
    for r in quality.score_quality(docs, quality.QualityModel("0,0", 0.0)).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        repeats = brute_repeat_words(words)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeats)
        assert r.base_failed == (len(words) < 20 or 100 * repeats > 30 * len(words))


def test_quality_keeps_text_like_the_trusted(spark):
    good = [(i, f"the river runs past house {i % 5} and the mill by the old road " * 3) for i in range(30)]
    junk = [(i, f"buy### now### cheap### deal{i}### best### offer### today### " * 3) for i in range(30, 60)]
    docs = spark.createDataFrame(good + junk, "doc_id long, text string")
    model = quality.fit(docs, docs.filter("doc_id < 15").select("doc_id"))
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    assert min(scores[i] for i, _ in good) > model.threshold > max(scores[i] for i, _ in junk)


def test_quality_ratios_match_a_plain_count(spark):
    texts = ["a b a", "b c", None, "c c c", "a"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    held_out = {r.doc_id for r in docs.select("doc_id").filter("pmod(xxhash64(doc_id), 2) = 1").collect()}
    model = quality.fit(docs, docs.select("doc_id").union(docs.select("doc_id")))
    buckets = {(r.w, r.v): r.b for r in spark.sql(
        "SELECT w, v, pmod(if(v = '', xxhash64(w), xxhash64(xxhash64(w), xxhash64(v))), 1024) AS b "
        "FROM VALUES ('a'), ('b'), ('c') t(w) CROSS JOIN VALUES (''), ('a'), ('b'), ('c') u(v)").collect()}
    raw, good = Counter(), Counter()
    for i, text in enumerate(texts):
        words = (text or "").split()
        grams = [buckets[g] for g in [(w, "") for w in words] + list(zip(words, words[1:]))]
        raw.update(grams)
        good.update([] if i in held_out else grams)
    assert model.buckets == 1024
    for bucket, ratio in enumerate(map(float, model.ratios.split(","))):
        share = raw[bucket] / raw.total()
        smoothed = (good[bucket] + quality.PRIOR * share) / (good.total() + quality.PRIOR)
        assert ratio == pytest.approx(math.log(smoothed / share) if share else 0.0, abs=6e-4)


def test_quality_verdicts_hold_when_the_corpus_grows(spark):
    kept = []
    for name in ("sf0.001", "sf0.01", "sf0.1"):
        docs, labels = (spark.read.parquet(os.path.join(data_root(), name, f"{t}.parquet")) for t in ("documents", "labels"))
        model = quality.fit(docs, labels.filter("quality = 1"))
        same = spark.read.parquet(os.path.join(data_root(), "sf0.01", "documents.parquet"))
        kept.append({r.doc_id: r.kept for r in quality.score_quality(same, model).filter("NOT base_failed").collect()})
    for a, b in ((0, 1), (1, 2), (0, 2)):
        assert sum(kept[a][i] == kept[b][i] for i in kept[a]) >= 0.95 * len(kept[a])


def test_languages_of_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(data_root(), "sf0.001", "documents.parquet"))
    model = language.fit(language.labelled_presence(docs.filter("doc_id % 2 = 0")))
    pairs = language.identify(docs, model).join(docs, "doc_id").filter("doc_id % 2 = 1").select("lang", "lang_pred").collect()
    assert sum(a == b for a, b in pairs) >= 0.95 * len(pairs)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in language.identify(odd, model).collect()} == {("und", 0.0)}


def edits_to_prefix(stem, word):
    """Smallest edit distance between the stem, or the stem with two neighbours swapped, and any beginning of the word."""
    swapped = [stem[:i] + stem[i + 1] + stem[i] + stem[i + 2:] for i in range(len(stem) - 1)]
    if any(word.startswith(s) for s in swapped):
        return int(not word.startswith(stem))
    row = list(range(len(word) + 1))
    for i, a in enumerate(stem, 1):
        row = _next_row(row, i, a, word)
    return min(row)


def _next_row(above, i, a, word):
    row = [i]
    for j, b in enumerate(word, 1):
        row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (a != b)))
    return row


def test_automaton_accepts_exactly_words_within_one_edit():
    automaton = toxicity.StemAutomaton(["grumble", "snark"])
    words = ["grumble", "grumbler", "grumle", "grummble", "grambles", "gramole", "snark", "snarky", "snork", "snk",
             "sark", "sssnark", "g", "", "gru", "rumble", "xrumble", "agrumble", "rgumble", "gurmble", "grumbel", "rgumbel",
             "nark", "nsark", "snrak", "asnark", "ark", "ansrk"]
    for word in words:
        near = any(edits_to_prefix(s, word) <= 1 for s in ("grumble", "snark"))
        assert bool(automaton.match(word)) == near, word


def test_toxicity_learns_and_catches_misspelled_terms(spark):
    rows = [(i, f"you are a grumbler number {i} and we know it", 1) for i in range(20)]
    rows += [(i, f"a quiet day number {i} in the garden", 0) for i in range(20, 60)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(1, None)], "doc_id long, toxic int")
    model = toxicity.learn(docs, labels)
    fresh = spark.createDataFrame([(1, "what a grumblr you are"), (2, "a garden"), (3, None), (4, "")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(fresh, model).collect()}
    assert scores[1] > scores[2] and max(scores[2], scores[3], scores[4]) < 0.5
    assert {r.doc_id for r in toxicity.drop_toxic(docs, model).collect()} == set(range(20, 60))


def test_terms_misspelled_near_their_start_are_caught(spark):
    rows = [(i, f"you are a grumbler number {i} and we know it", 1) for i in range(20)]
    rows += [(i, f"a quiet day number {i} in the crumbled garden", 0) for i in range(20, 60)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    model = toxicity.learn(docs, spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int"))
    written = ["gurmbler", "rgumbler", "grrumbler", "gumbler", "rumbler", "brumbler"]
    texts = [f"what a {w} you are" for w in written] + ["what a crumbled wall"]
    fresh = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    hits = {r.doc_id: (r.n_hits > 0, r.score >= 0.5) for r in toxicity.score_toxicity(fresh, model).collect()}
    assert hits == {i: (i < len(written), i < len(written)) for i in range(len(texts))}


def test_quoted_terms_weigh_less():
    automaton, weights = toxicity.StemAutomaton(["grumble"]), {"grumble": 2.0}
    weigh = lambda text: toxicity.hit_features(text.encode().split(), automaton, weights, {})[0][0]
    assert weigh("the paper quoted grumble again") < weigh("some old grumble again") < weigh("you old grumble again")
