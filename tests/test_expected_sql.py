"""Every report with expected SQL matches DuckDB running that SQL.

Run over the smallest scale and over the tables with nulls, repeated rows and
repeated keys.
"""

import os

import duckdb
import pytest

from clicklens.plans import jobs, streams
from clicklens.plans.expected import expected_sql, expected_sql_all
from tests.conftest import as_multiset, data_root

TABLES = ["article_reads", "click_log", "article_lines", "click_lines", "profile_lines"]
NAMES = sorted(expected_sql_all())


def job_for(name):
    for module in (jobs, streams):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    path = os.path.join(data_root(), request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return path, con


@pytest.mark.parametrize("name", NAMES)
def test_matches_expected_sql(spark, folder, name):
    path, con = folder
    df = job_for(name)(spark, path)
    expected = con.execute(expected_sql(name)).fetchall()
    columns = [d[0] for d in con.description]
    assert df.columns == columns
    assert as_multiset(df.collect()) == as_multiset(expected)
