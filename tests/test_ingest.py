"""Ingest of raw lines: headers, blanks, white space, bad lines, round trips."""

import os

import pytest
from pyspark.errors import PySparkException

from clicklens import schemas
from clicklens.plans import jobs
from clicklens.sources import ingest as I
from clicklens.sources import sinks
from clicklens.sources.tables import read_text_lines
from tests.conftest import data_root

HEADER = "id url avg total direct internal facebook external section published"


def write_files(folder, files):
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", newline="") as fh:
            fh.write(text)


def test_article_lines_from_text_files(spark, scratch):
    write_files(scratch, {
        "a-1.txt": HEADER + "\n"
        "1 http://x/a 2.5 100 40 30 20 10 site/tv og medier 1407888000\n"
        "\n"
        "  2\thttp://x/b  1.0 50 20 20 0 10 site/news 1407931200  \r\n"
        "3 http://x/c 0.5 7 1 2 3 1 1407974399\n",
        "a-2.txt": HEADER + "\r\n"
        "4 http://x/d 0.0 5 5 0 0 0 1407974400\r\n"
        "abc7 http://x/e 0.0 5 5 0 0 0 s 1407974400\n"
        "5 http://x/f 0.0 5 5 0 0 n/a s 1407974400\n"
        "6 http://x/g 0.0 5 5 0 0 0 s 2024-01-01\n"
        "7 http://x/h 0.0 3000000000 5 0 0 0 s 1\n"
        "8 http://x/i 0.0 5 5 0 0 1\n",
    })
    lines = read_text_lines(spark, scratch)
    assert lines.count() == 12
    parsed = I.parse_article_lines(lines)
    good = {r.article_id: r for r in I.good_rows(parsed, I.ARTICLE_INGEST_COLUMNS).collect()}
    assert set(good) == {1, 2, 3, 4}
    assert good[1].section == "site/tvogmedier" and good[1].published_at == 1407888000
    assert good[2].section == "site/news" and good[2].line_no == 4
    assert good[3].section == "" and good[4].section == ""
    bad = {(r.file_name, r.line_no) for r in I.bad_rows(parsed).collect()}
    assert bad == {("a-2.txt", n) for n in (3, 4, 5, 6, 7)}
    with pytest.raises(PySparkException, match="bad article line a-2.txt:"):
        I.fail_on_bad_lines(parsed, "article", I.ARTICLE_INGEST_COLUMNS).count()


def test_lines_of_split_files_keep_their_numbers(spark, scratch):
    texts = {
        "long.txt": "".join(f"line {i} {'x' * (i % 90)}\n" for i in range(1, 400)),
        "blank-end.txt": "a\nb\r\n\n",
        "open-end.txt": "\n" * 5 + "é" * 700 + "\nlast",
        "empty.txt": "",
    }
    write_files(scratch, texts)
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "500")
    try:
        lines = read_text_lines(spark, scratch)
        found = sorted((r.file_name, r.line_no, r.line) for r in lines.collect())
        blocks = spark.read.text(scratch).select("_metadata.file_block_start").distinct().count()
    finally:
        spark.conf.set(name, before)
    assert blocks > 10
    assert found == sorted((file_name, n, line) for file_name, text in texts.items()
                           for n, line in enumerate(text.removesuffix("\n").split("\n") if text else [], 1))


def test_click_lines(spark):
    rows = [("c.txt", 1, "article session age referrer"),
            ("c.txt", 2, "1 s1 10 . extra tokens"),
            ("c.txt", 3, "\t2 s2 -5 www.Facebook.com\r"),
            ("c.txt", 4, "3 s3 120.0 ."),
            ("c.txt", 5, "x123 s3 1 ."),
            ("c.txt", 6, "4 s4 1"),
            ("c.txt", 7, "   "),
            ("d.txt", 1, "article session age referrer")]
    parsed = I.parse_click_lines(spark.createDataFrame(rows, schemas.LINES))
    good = sorted(tuple(r) for r in I.good_rows(parsed, I.CLICK_INGEST_COLUMNS).collect())
    assert good == [("c.txt", 2, 1, "s1", 10, "."), ("c.txt", 3, 2, "s2", -5, "www.Facebook.com")]
    assert sorted(r.line_no for r in I.bad_rows(parsed).collect()) == [4, 5, 6]


def test_profile_lines_round_trip(spark, scratch):
    rows = [("p.txt", 1, "[4,2,1,1,0]"), ("p.txt", 2, "[4.0, 2, 1,1 ,0]"), ("p.txt", 3, ""),
            ("p.txt", 4, "progress: report 8 of 14 started"), ("p.txt", 5, "[1,2,3]"),
            ("p.txt", 6, "[1,,2,3,4]")]
    parsed = I.parse_profile_lines(spark.createDataFrame(rows, schemas.LINES))
    good = [tuple(r)[2:] for r in I.good_rows(parsed, I.PROFILE_INGEST_COLUMNS).orderBy("line_no").collect()]
    assert good == [(4.0, 2.0, 1.0, 1.0, 0.0)] * 2
    assert sorted(r.line_no for r in I.bad_rows(parsed).collect()) == [4, 5, 6]

    profiles = spark.createDataFrame([("a", 4, 2, 1, 1, 0), (None, 10, 0, 0, 0, 10)],
                                     "session_id string, total_views long, facebook long, "
                                     "direct long, internal long, external long")
    out = os.path.join(scratch, "export")
    sinks.write_bracketed_rows(profiles, schemas.PROFILE_FEATURES, out)
    back = read_text_lines(spark, out).where("line != ''")
    assert sorted(r.line for r in back.collect()) == ["[10,0,0,0,10]", "[4,2,1,1,0]"]
    values = I.good_rows(I.parse_profile_lines(back), schemas.PROFILE_FEATURES).collect()
    assert sorted(tuple(r) for r in values) == [(4.0, 2.0, 1.0, 1.0, 0.0), (10.0, 0.0, 0.0, 0.0, 10.0)]


def test_strict_ingest_fails_and_writes_nothing(spark):
    folder = os.path.join(data_root(), "sf0.001")
    with pytest.raises(PySparkException, match=r"bad article line artread-\d+\.txt:\d+"):
        jobs.ingest_articles_strict(spark, folder)


def test_merge_is_idempotent_and_incremental(spark, scratch):
    folder = os.path.join(data_root(), "sf0.001")
    parsed = I.parse_article_lines(spark.read.parquet(f"{folder}/article_lines.parquet"))
    records = I.good_rows(parsed, schemas.ARTICLE_COLUMNS + ("file_name", "line_no")).cache()
    whole = os.path.join(scratch, "whole")
    first = sorted(sinks.upsert_latest(spark, records, whole, "article_id", ("file_name", "line_no")).collect())
    again = sorted(sinks.upsert_latest(spark, records, whole, "article_id", ("file_name", "line_no")).collect())
    assert first == again
    stepwise = os.path.join(scratch, "stepwise")
    for name in sorted(r.file_name for r in records.select("file_name").distinct().collect()):
        sinks.upsert_latest(spark, records.where(records.file_name == name), stepwise,
                            "article_id", ("file_name", "line_no"))
    assert sorted(sinks.read_versioned(spark, stepwise).select(*records.columns).collect()) == first
    assert len(first) == records.select("article_id").distinct().count()


def test_strict_write_leaves_no_files(spark, scratch):
    folder = os.path.join(data_root(), "sf0.001")
    parsed = I.parse_article_lines(spark.read.parquet(f"{folder}/article_lines.parquet"))
    out = os.path.join(scratch, "strict")
    with pytest.raises(PySparkException, match="bad article line"):
        sinks.write_table(I.fail_on_bad_lines(parsed, "article", I.ARTICLE_INGEST_COLUMNS), out)
    written = [f for _, _, files in os.walk(out) for f in files if not f.startswith((".", "_"))]
    assert written == []
