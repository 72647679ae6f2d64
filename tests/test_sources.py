"""Small source and sink helpers."""

import os

import pytest

from clicklens.sources import sinks
from clicklens.sources.tables import register_views


def test_register_views_replaces_and_caches(spark):
    first = spark.createDataFrame([(1,), (2,)], "x int")
    register_views(spark, numbers=first)
    assert spark.sql("SELECT sum(x) AS s FROM numbers").first().s == 3
    register_views(spark, cache=True, numbers=spark.createDataFrame([(5,)], "x int"))
    assert spark.sql("SELECT sum(x) AS s FROM numbers").first().s == 5


def test_versioned_table_without_commits(spark, scratch):
    table = os.path.join(scratch, "empty")
    assert sinks.committed_version(spark, table) is None
    with pytest.raises(FileNotFoundError):
        sinks.read_versioned(spark, table)


def test_bracketed_line_writes_null(spark, scratch):
    df = spark.createDataFrame([(1, None)], "a int, b int")
    out = os.path.join(scratch, "rows")
    sinks.write_bracketed_rows(df, ("a", "b"), out)
    assert [r.value for r in spark.read.text(out).collect()] == ["[1,null]"]


def test_merge_after_one_that_died(spark, scratch):
    table = os.path.join(scratch, "table")
    rows = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, 1, "c")], "id int, at int, name string")
    merge = lambda: sorted(map(tuple, sinks.upsert_latest(spark, rows, table, "id", ("at",)).collect()))
    expected = merge()
    # A merge that wrote its rows but did not live to commit them.
    rows.limit(1).write.parquet(f"{table}/version=2-0")
    assert sinks.committed_version(spark, table) == 1
    assert merge() == expected == [(1, 2, "b"), (2, 1, "c")]
    assert sinks.committed_version(spark, table) == 2
