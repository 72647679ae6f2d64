"""Source mixing, web archives, and all jobs over odd and empty tables. All texts are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clicklens.llm import mixing, queries, web_archives
from tests.conftest import data_root


def plain_targets(sizes, weights=(5, 2, 1)):
    """Share by weight, cap, and share the excess again until no source is above its cap."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    target, free, rest = {}, set(order), sum(sizes.values())
    while free:
        share = {s: rest * weight[s] / sum(weight[f] for f in free) for s in free}
        over = {s for s in free if share[s] > 3 * sizes[s]}
        if not over:
            return target | share
        target |= {s: 3 * sizes[s] for s in over}
        rest -= sum(3 * sizes[s] for s in over)
        free -= over
    return target


def test_mix_reaches_its_targets(spark):
    rows = [(i, "w " * (1 + i % 40), s) for i, s in enumerate(["a"] * 30 + ["b"] * 2000 + ["é"] * 50 + [None] * 400)]
    rows += [(9000, None, "b"), (9001, "", "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs)
    by_id = {r.doc_id: r for r in mixed.collect()}
    sizes: dict = {}
    for i, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
        assert by_id[i].size == len((text or "").split()) and by_id[i].taken <= 3 * by_id[i].size
    targets = plain_targets(sizes)
    for source, size in sizes.items():
        own = [by_id[i] for i, _, s in rows if s == source]
        assert own[0].source_size == size and own[0].target == pytest.approx(targets[source])
        assert abs(sum(r.taken for r in own) - targets[source]) <= 40
    assert sorted(map(tuple, mixing.mix_sources(docs).collect())) == sorted(map(tuple, by_id.values()))


def test_archives_give_every_page_back(spark):
    rows = [(i, f"https://example.org/{i}?q=é x", f"<p>page {i % 7}</p>" * 20) for i in range(60)]
    rows += [(100, None, None), (101, "http://example.org/\r\nX: y", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    read = web_archives.read_archives(web_archives.write_archives(web_archives.mark_revisits(pages))).collect()
    found = {int(r.record_id[10:-1]): r for r in read}
    assert len(read) == len(rows)
    for i, _, html in rows:
        payload = (html or "").encode()
        keeper = max(j for j, _, h in rows if (h or "") == (html or ""))
        r = found[i]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), web_archives.digest(payload))
        assert (r.record_type, r.refers_to) == (("response", None) if i == keeper else ("revisit", f"<urn:page:{keeper}>"))
        assert r.payload == (payload if i == keeper else None)


def test_negative_page_ids_come_back(spark, scratch):
    rows = [(-3, "u", "<p>a</p>"), (-1, "u", "<p>a</p>"), (0, "u", "")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    found = {r.page_id: (r.record_type, r.refers_to) for r in queries.archive_pages(spark, scratch).collect()}
    assert found == {-3: ("revisit", -1), -1: ("response", None), 0: ("response", None)}


def test_damaged_archives_are_refused():
    record = web_archives._record(1, "u", b"text", None)
    assert web_archives.parse_record(record)["payload"] == b"text"
    for damaged in (record.replace(b"text", b"test"), record[:-1], record.replace(b"WARC-Type", b"Kind"), b"x"):
        with pytest.raises(ValueError):
            web_archives.parse_record(damaged)
    packed = web_archives.pack_archive([record] * 3)
    assert list(web_archives.read_frames(packed)) == [record] * 3
    with pytest.raises(ValueError):
        list(web_archives.read_frames(packed[:-9]))


JOBS = [queries.license_scan, queries.quality_rules, queries.source_mix, queries.archive_pages, queries.document_languages,
        queries.toxic_documents, queries.repeated_passages, queries.benchmark_leaks, queries.repeated_lines,
        queries.near_duplicates, queries.filter_interactions, queries.packed_sequences, queries.phrase_collocations,
        corpus_pipeline.run]


@pytest.mark.parametrize("job", JOBS, ids=lambda f: f.__name__)
def test_jobs_take_odd_and_empty_tables(spark, scratch, job):
    odd = os.path.join(data_root(), "odd")
    assert job(spark, odd).count() > 0
    for name in ("documents", "labels", "pages", "benchmark"):
        spark.read.parquet(f"{odd}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert job(spark, scratch).count() == 0


def test_stages_keep_the_columns(spark):
    folder = os.path.join(data_root(), "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("score", F.lit(1))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()


def test_pipeline_counts_repeated_rows_once_and_leaves_no_fragments(spark, scratch):
    line = lambda d, i: f"document {d} has line {i} about {d * i} things and {i * 7 + d} more of them"
    text = lambda d: "\n".join(line(d, i) for i in range(30))
    near = "\n".join([*text(1).split("\n")[:28], line(50, 1), line(50, 2)])
    rows = [(1, text(1)), (2, near), (3, text(3)), (3, text(3)), (None, text(4)), (5, text(5)), (5, text(6))]
    docs = spark.createDataFrame([(i, t, "a", 9) for i, t in rows], "doc_id long, text string, source string, copies int")
    docs.write.parquet(f"{scratch}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{data_root()}/odd/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    found = corpus_pipeline.run(spark, scratch)
    assert found.columns == ["doc_id", "text", "source", "copies"]
    assert sorted((r.doc_id or 0, r.copies) for r in found.collect()) == [(0, 1), (1, 1), (3, 1), (5, 1), (5, 1)]
