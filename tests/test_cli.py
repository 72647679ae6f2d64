"""The command-line entry point runs a job and writes its result."""

import os

from clicklens.__main__ import available_jobs, main
from clicklens.plans import jobs
from clicklens.session import RECOMMENDED_CONF
from tests.conftest import as_multiset, data_root


def test_every_job_is_listed(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "session_profiles" in listed and "stream_enrich_clicks" in listed
    assert listed == sorted(available_jobs())


def test_runs_a_job(spark, scratch):
    folder = os.path.join(data_root(), "sf0.001")
    out = os.path.join(scratch, "out")
    # The job builds its session with getOrCreate, which applies the
    # recommended settings to the running test session; put them back after.
    saved = {key: spark.conf.get(key, None) for key in RECOMMENDED_CONF if key.startswith("spark.sql.")}
    try:
        assert main(["daily_traffic", folder, out]) == 0
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    written = spark.read.parquet(out).collect()
    assert as_multiset(written) == as_multiset(jobs.daily_traffic(spark, folder).collect())
