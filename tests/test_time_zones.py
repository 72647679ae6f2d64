"""Results do not depend on the session time zone: all times are UTC epoch seconds."""

import os

import pytest

from clicklens.plans import jobs, streams
from tests.conftest import as_multiset, data_root

JOBS = [jobs.enrich_clicks, jobs.daily_traffic, jobs.hourly_channel_traffic, jobs.publication_volume,
        jobs.click_arrival_delay, jobs.daypart_share, jobs.first_touch_channel_mix,
        streams.stream_hourly_channel_counts]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_rows_in_any_session_time_zone(spark, job):
    folder = os.path.join(data_root(), "sf0.001")
    old = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(as_multiset(job(spark, folder).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert results[0] == results[1] == results[2]
