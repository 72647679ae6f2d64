"""Repeated passages, lines, documents and test items, against brute force. All texts are made up for the tests."""

import random

from clicklens.llm import benchmarks, jaccard, lines, spans
from clicklens.llm.components import connected


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, line string")


def words(rng, n):
    return [rng.choice("abcdefghijklmnop") + str(rng.randrange(60)) for _ in range(n)]


def test_similar_documents_match_brute_force(spark):
    rng, texts = random.Random(3), [None, "", "  ", "one two", "ONE two", "one two three"]
    for _ in range(12):
        base = words(rng, rng.choice([5, 12, 60, 200]))
        for _ in range(6):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = "new" + str(rng.randrange(1000))
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set())
    group = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_documents(frame(spark, texts)).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in range(len(texts))}


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 40), (40, 50), (7, 7)], "a long, b long")
    assert {tuple(r) for r in connected(links).collect()} == {(i, 0) for i in range(1, 31)} | {(50, 40)}


def one_word_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_repeated_lines_match_brute_force(spark):
    rng, texts = random.Random(5), [None, "", "\n", "short line\nshort line"]
    pool = [words(rng, rng.choice([6, 7, 8, 15])) for _ in range(12)]
    for _ in range(40):
        page = []
        for line in rng.sample(pool, 3):
            line = list(line)
            change = rng.randrange(5)
            if change == 1:
                line[rng.randrange(len(line))] = "new"
            elif change == 2:
                line.insert(rng.randrange(len(line) + 1), "more")
            elif change == 3:
                del line[rng.randrange(len(line))]
            page.append(" ".join(line))
        texts.append("\n".join(page))
    every = [((d, i), line.lower().split()) for d, t in enumerate(texts) for i, line in enumerate((t or "").split("\n"))]
    every = [(at, w) for at, w in every if w]
    expected = {b for i, (b, w) in enumerate(every) if any(
        v == w or min(len(v), len(w)) >= lines.MIN_WORDS and one_word_apart(v, w) for _, v in every[:i])}
    docs = frame(spark, texts)
    repeats = lines.repeated_lines(docs)
    assert {(r.doc_id, r.line) for r in repeats.collect()} == expected
    left = {r.doc_id: r.text for r in lines.remove_lines(docs, repeats).collect()}
    assert left[0] is None and left[1] == "" and left[3] == "short line"
    assert left.get(10, "") == "\n".join(x for i, x in enumerate(texts[10].split("\n")) if (10, i) not in expected)


def test_lines_of_repeated_words_match_brute_force(spark):
    rng = random.Random(11)
    rows = [[rng.choice("000015") for _ in range(rng.choice([6, 7, 8, 9]))] for _ in range(300)]
    rows += [["ka", "lo"] * 700, ["ka", "lo"] * 400 + ["mi"] + ["ka", "lo"] * 300, ["x"] * 600, ["x"] * 601]
    rng.shuffle(rows)
    expected = {i for i, w in enumerate(rows) if any(v == w or one_word_apart(v, w) for v in rows[:i])}
    found = lines.repeated_lines(frame(spark, [rng.choice([" ", "  ", "\t"]).join(w) for w in rows])).collect()
    assert {r.doc_id for r in found} == expected
    assert all(rows[r.doc_id] == rows[r.kept_doc_id] or one_word_apart(rows[r.doc_id], rows[r.kept_doc_id]) for r in found)


def test_short_lines_and_lines_without_blanks_are_compared(spark):
    texts = ["Share\n\n今天的天气很好我们去公园\n}", "a b\nshare \n\n今天的天气很好我们去公园", "今天的天气很坏我们去公园\na c\n \n}"]
    found = {(r.doc_id, r.line, r.kept_doc_id, r.kept_line, r.edits) for r in lines.repeated_lines(frame(spark, texts)).collect()}
    assert found == {(1, 1, 0, 0, 0), (1, 3, 0, 2, 0), (2, 0, 0, 2, 1), (2, 3, 0, 3, 0)}


PASSAGE = "The mill by the old road stands empty. Nobody has lived there for many years now. Birds nest in its roof."


def test_repeated_passages_stay_in_the_first_document(spark):
    texts = [None, "", "A quiet start. " + PASSAGE, "Something else entirely here. " + PASSAGE + " And an end of its own.",
             "No. Yes. No. Yes.", "Only one new sentence stands in this text", PASSAGE + "\n" + PASSAGE]
    docs = frame(spark, texts)
    found = spans.repeated_spans(spans.repeated_runs(docs))
    assert {(r.doc_id, r.first_sentence, r.last_sentence, r.kept_doc_id) for r in found.collect()} == {(3, 1, 3, 2), (6, 0, 5, 2)}
    left = {r.doc_id: r.text for r in spans.remove_spans(docs, found).collect()}
    assert left[3] == "Something else entirely here. And an end of its own."
    assert left[6] == "" and all(left[i] == texts[i] for i in (0, 1, 2, 4, 5))


def test_repeated_passages_match_brute_force(spark):
    rng = random.Random(4)
    pool = [" ".join(words(rng, rng.choice([1, 2, 4, 9, 30]))) + rng.choice([". ", ".  ", "! \t", "\n", "\n\n  ", "。"]) for _ in range(40)]
    texts = [None, "", ". ", "\n x", "! ! ? 。。"]
    for _ in range(50):
        at, n = rng.randrange(30), rng.randrange(1, 9)
        texts.append("".join([*rng.choices(pool, k=3), *pool[at:at + n], *rng.choices(pool, k=3)]))
    docs = frame(spark, texts)
    split = {r.doc_id: r.s for r in docs.select("doc_id", spans.sentences(docs.text).alias("s")).collect()}
    assert all("".join(split[i]) == (t or "") for i, t in enumerate(texts))
    seen, expected = set(), set()
    for d in range(len(texts)):
        plain = [s.strip().lower() for s in split[d]]
        for i in range(len(plain)):
            for j in range(i, len(plain)):
                stretch = "\n".join(plain[i:j + 1])
                if len(stretch.encode()) >= spans.MIN_BYTES:
                    if stretch in seen:
                        expected |= {(d, k) for k in range(i, j + 1)}
                    seen.add(stretch)
    found = spans.repeated_spans(spans.repeated_runs(docs)).collect()
    assert {(r.doc_id, k) for r in found for k in range(r.first_sentence, r.last_sentence + 1)} == expected
    left = {r.doc_id: r.text for r in spans.remove_spans(docs, spans.repeated_spans(spans.repeated_runs(docs))).collect()}
    assert all((left[d] or "") == "".join(s for k, s in enumerate(split[d]) if (d, k) not in expected) for d in split)


def test_passages_of_any_shape_are_found(spark):
    names = "\n".join(f"name {i}" for i in range(60))
    long = "a sentence of its own " * 16 + "ends."
    spaced = "It rained all night on the hills.  The river rose by two metres.  Nobody in the village slept well before the morning."
    texts = [t for passage in (names, long, spaced) for t in (f"One.\n{passage}", f"Another start.\n{passage}\nAn end.")]
    found = spans.repeated_spans(spans.repeated_runs(frame(spark, texts))).collect()
    assert {(r.doc_id, r.first_sentence, r.last_sentence) for r in found} == {(1, 1, 60), (3, 1, 1), (5, 1, 3)}


def test_edited_test_items_are_found(spark):
    rng = random.Random(9)
    items = [words(rng, n) for n in (12, 30, 60)]
    edited = list(items[2])
    edited[10], edited[31] = "other", "word"
    del edited[45]
    texts = [None, "", " ".join(words(rng, 300)), " ".join(words(rng, 40) + items[0] + words(rng, 40)),
             " ".join(words(rng, 500) + edited), " ".join(items[1][:8])]
    table = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)] + [(8, None), (9, "too short")],
                                  "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in benchmarks.find_test_items(frame(spark, texts), table).collect()}
    assert set(found) == {(3, 0), (4, 2)}
    assert found[3, 0].score == 1.0 and (found[3, 0].first_word, found[3, 0].last_word) == (40, 51)
    assert 0.8 < found[4, 2].score < 1


def test_test_items_with_a_word_changed_at_every_few_are_found(spark):
    rng = random.Random(13)
    items = [words(rng, n) for n in (16, 23, 40)]
    copies = [[f"other{i}" if i % step == step - 1 else w for i, w in enumerate(item)] for step in range(4, 9) for item in items]
    table = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)], "item_id long, text string")
    texts = [" ".join(words(rng, 30) + copy + words(rng, 30)) for copy in copies]
    expected = {(d, d % 3) for d in range(len(copies))}
    for whole in ([], [" ".join(item) for item in items]):  # an edited copy is found beside whole ones, too
        found = benchmarks.find_test_items(frame(spark, texts + whole), table).collect()
        assert {(r.doc_id, r.item_id) for r in found} == expected | {(len(texts) + k, k) for k in range(len(whole))}


def plain_align(item, text):
    """Smith-Waterman cell by cell, as a share of a full match."""
    above, best = [0] * (len(text) + 1), 0
    for a in item:
        row = [0]
        for j, b in enumerate(text):
            row.append(max(0, above[j] + (2 if a == b else -1), above[j + 1] - 1, row[j] - 1))
        above, best = row, max(best, *row)
    return best / (2 * len(item))


def test_test_items_match_aligning_every_pair(spark):
    rng = random.Random(21)
    common = "which of the following".split()
    items = [common + words(rng, rng.choice([4, 9, 20, 50])) for _ in range(12)]
    texts = []
    for n in range(60):
        copy = []
        for w in rng.choice(items):
            edit = rng.random() * 4
            copy += [w] if edit > n / 60 else [["x"], [], [w, "y"]][rng.randrange(3)]
        texts.append(common + words(rng, rng.choice([0, 20, 700])) + copy + common + words(rng, 10))
    texts.append([w for i, x in enumerate(items[3]) for w in ([x, "more"] if i % 2 else [x])])
    table = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)], "item_id long, text string")
    expected = {(d, k): s for d, t in enumerate(texts) for k, w in enumerate(items) if (s := plain_align(w, t)) >= 0.6}
    found = benchmarks.find_test_items(frame(spark, [" ".join(t) for t in texts]), table).collect()
    assert {(r.doc_id, r.item_id): round(r.score, 6) for r in found} == {k: round(s, 6) for k, s in expected.items()}
    assert (60, 3) in expected and len(expected) < 61 * 12


def test_items_of_every_script_id_and_length_are_found(spark):
    table = spark.createDataFrame([(1, "水在标准大气压下的沸点是多少度"), (1, "How many legs does a spider have"), (None, "Name the largest ocean on earth"),
                                   (2, "Forty two"), (3, ""), (4, None)], "item_id long, text string")
    texts = ["问题：水在标准大气压下的沸点是多少度？一百度。", "how many legs does a spider have? Eight.", "name the largest ocean on earth",
             "Answer:\nforty two.", "She was forty two then.", None]
    found = {(r.doc_id, r.item_id) for r in benchmarks.find_test_items(frame(spark, texts), table).collect()}
    assert found == {(0, 1), (1, 1), (2, None), (3, 2)}
