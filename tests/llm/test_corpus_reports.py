"""Filter audit, packed sequences and collocations against brute force. All texts are made up for the tests."""

import os
import random
import re
import struct
import zlib
from collections import Counter, defaultdict
from itertools import permutations, product

import pytest

from clicklens.llm import collocations, filters, packing


def odd_texts(rng, n):
    """Texts with copies, near copies, shared beginnings, capitals, symbols, repeated words and very long ones."""
    words = [a + b for a in ("ka", "lo", "mi", "été", "日本") for b in ("", "ra", "to", "ne", "su")]
    texts = [None, "", " ", "\t\n", "word", "word ", "\x1c", "a\x00b", "é" * 50_000, "ka lo " * 60_000]
    while len(texts) < n:
        text = " ".join(rng.choices(words, k=rng.choice([1, 5, 40, 250, 300])))
        texts += [text, text + rng.choice(["", "", ".", " #", " A" * 30]), "Shared beginning. " * 30 + text][:rng.choice([1, 2, 3])]
    return texts + [rng.choice(texts) for _ in range(n // 2)]


def fails(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text))}


@pytest.mark.parametrize("tree_bytes", [2000, 1 << 25])
def test_filter_orders_match_brute_force(spark, monkeypatch, tree_bytes):
    monkeypatch.setattr(filters, "TREE_BYTES", tree_bytes)
    rng = random.Random(2)
    rows = [(i, t, rng.choice(["a", "b", "", None]), 7) for i, t in enumerate(odd_texts(rng, 150))]
    rng.shuffle(rows)
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 200, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, failed int").repartition(5)
    report = filters.order_report(filters.failed_filters(docs), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))

    good, toxic = {i for i, q, _ in labels if q}, {i for i, _, t in labels if t}
    first: dict = {}
    for i, text, *_ in rows:
        first[text or ""] = min(i, first.get(text or "", i))
    failed = {i: {k for k, v in fails(text or "").items() if v} | ({"E"} if first[text or ""] < i else set())
              for i, text, *_ in rows}
    expected, shapley = {}, Counter()
    for part in ("a", "b", ""):
        for order in map("".join, permutations("ABCDE")):
            left = {i for i, _, source, _ in rows if (source or "") == part}
            gone = set()
            for step, name in enumerate(order, 1):
                out = {i for i in left if name in failed[i]}
                left -= out
                shapley[part, name] += len(out)
                expected[part, order, step] = [
                    len(left), len(out), sum(name in failed[i] for i in gone),
                    sum(failed[i] == {name} for i in left | gone | out), len(out & good), len(out & toxic)]
                gone |= out
    found = {(r.part, r.filter_order, r.step): list(r)[3:] for r in report.collect()}
    assert found == {(p, o, s): [*v, shapley[p, o[s - 1]]] for (p, o, s), v in expected.items()}


def test_rows_without_id_and_repeated_rows_are_no_copies(spark):
    docs = spark.createDataFrame([(1, "same", "a"), (1, "same", "a"), (None, "same", "a"), (2, "same", None)],
                                 "doc_id long, text string, source string")
    found = Counter((r.doc_id, bool(r.failed & filters.COPY)) for r in filters.failed_filters(docs).collect())
    assert found == {(1, False): 2, (None, False): 1, (2, True): 1}


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_ids_equal_those_of_the_whole_text(tokenizer):
    rng, encoder = random.Random(4), packing.Encoder(tokenizer)
    signs = ["a", "I'm", "it's", "é", "ß", " ", "  ", "\n", "\t", " ", "　", "\x1c", "\x85", ".", "'", "!?", "12", "½", "日", "́", "😀",
             "<|endoftext|>", "՘", "×"]
    for _ in range(3000):
        text = "".join(rng.choices(signs, k=12))
        assert encoder.ids(text) == encoder.encode(text), repr(text)


@pytest.mark.parametrize("merge_tokens", [3000, 1 << 20])
def test_sequences_give_every_document_back(spark, tokenizer, monkeypatch, merge_tokens):
    monkeypatch.setattr(packing, "MERGE_TOKENS", merge_tokens)
    texts = odd_texts(random.Random(6), 150)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x")],
                                 "doc_id long, text string, ids string").repartition(3)
    pieces = packing.pack_documents(docs, tokenizer, window=256, open_windows=4)
    encoder = packing.Encoder(tokenizer).tokenizer
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    digests = {(r.doc_id, r.start): r for r in packing.piece_digests(pieces).collect()}
    for r in pieces.collect():
        by_doc[r.doc_id].append((r.start, bytes(r.ids), r.doc_tokens))
        by_sequence[r.sequence_id].append((r.offset, bytes(r.ids)))
        assert (digests[r.doc_id, r.start].length, digests[r.doc_id, r.start].ids_crc32) == (len(r.ids) // 4, zlib.crc32(r.ids))
    for i, text in [*enumerate(texts), (None, "no id")]:
        ids = [*encoder.encode(text or "", add_special_tokens=False).ids, 1]
        parts = sorted(by_doc[i])
        assert b"".join(p for _, p, _ in parts) == struct.pack(f"<{len(ids)}I", *ids) and {n for *_, n in parts} == {len(ids)}
        assert [s for s, *_ in parts] == [sum(len(p) // 4 for _, p, _ in parts[:k]) for k in range(len(parts))]
    padding = total = 0
    sequences = {r.sequence_id: r for r in packing.token_sequences(pieces).collect()}
    for k, parts in by_sequence.items():
        whole = b"".join(p for _, p in sorted(parts))
        assert [o for o, _ in sorted(parts)] == [sum(len(p) // 4 for _, p in sorted(parts)[:j]) for j in range(len(parts))]
        assert bytes(sequences[k].ids) == whole and sequences[k].length == len(whole) // 4 <= 256
        total += len(whole) // 4
        padding += 0 if (len(whole) // 4).bit_count() == 1 else 256 - len(whole) // 4
    assert padding < 0.03 * total


def plain_collocations(rows, min_count, top):
    counts: dict = defaultdict(Counter)
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    for lang, f in counts.items():
        n = sum(v for k, v in f.items() if len(k) == 1)
        found = []
        for phrase, a in f.items():
            if len(phrase) == 1 or a < min_count:
                continue
            if any(len(p) > len(phrase) and v >= min_count and 100 * v >= 50 * a
                   and any(p[i:i + len(phrase)] == phrase for i in range(len(p))) for p, v in f.items()):
                continue
            score, _, left, right = min((10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]])
                                        for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, n, -score


@pytest.mark.parametrize("run_words", [50, 4_000_000])
def test_collocations_match_brute_force(spark, monkeypatch, run_words):
    monkeypatch.setattr(collocations, "RUN_WORDS", run_words)
    rng = random.Random(8)
    words = ["New", "york", "city", "hall", "été", "日本", "a b", "\x1c", "the", "of"]
    rows = [(None, "en"), ("", None), (" \t ", "en"), ("one", "fr"), ("new york city " * 400, "en")]
    rows += [("".join(rng.choices(words, k=1)[0] + rng.choice([" ", " ", "  ", "\t", ", ", "\r\n", "\x0b"]) for _ in range(60)),
              rng.choice(["en", "de", None, "und"])) for _ in range(80)]
    docs = spark.createDataFrame([(t, lang, 1) for t, lang in rows], "text string, lang string, n int").repartition(4)
    found = collocations.collocations(docs, min_count=4, top=50)
    assert sorted(map(tuple, found.collect())) == sorted(plain_collocations(rows, 4, 50))


def test_scores_stay_exact_beyond_64_bits(spark, monkeypatch):
    huge = [("en", "a", 3_000_000_007), ("en", "b", 2_999_999_999), ("en", "a b", 2_999_999_998), ("en", "", 9_000_000_000)]
    monkeypatch.setattr(collocations, "phrase_counts", lambda docs, *_: docs.sparkSession.createDataFrame(
        huge, "lang string, phrase string, n long"))
    row = collocations.collocations(spark.range(1)).first()
    assert row.score == 10**6 * 2_999_999_998**2 // (3_000_000_007 * 2_999_999_999)


def test_token_ids_with_any_white_space(tokenizer):
    """Blanks, line ends and separators in every order around words and marks."""
    encoder = packing.Encoder(tokenizer)
    pieces = ["word", "A.", "é,", "文", "12", "!", " ", "  ", "\n", "\t", "\r\n", "\x1c", "\xa0"]
    for parts in product(pieces, repeat=4):
        text = "".join(parts)
        assert encoder.ids(text) == encoder.encode(text), repr(text)
    assert "A." in encoder
