"""Reports bound what one task takes, in sessions that were built without the library's settings."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from clicklens.plans import jobs, streams
from clicklens.session import TASK_SIZE_CONF
from tests.conftest import data_root

FOLDER = os.path.join(data_root(), "sf0.001")


@pytest.mark.parametrize("job", [
    jobs.referrer_host_traffic,
    jobs.most_read_lists,
    jobs.reader_characteristics,
    jobs.enrich_clicks,
    streams.stream_enrich_clicks,
    jobs.recommend_articles,
    jobs.recommendation_hits,
    jobs.first_touch_channel_mix,
    jobs.session_first_touch,
    jobs.session_map_apply,
    jobs.daily_traffic,
    jobs.export_session_profiles,
    jobs.pca_explained_variance,
    jobs.profile_feature_summary,
    jobs.profile_loadings,
    jobs.repeat_sessions,
    jobs.scaled_feature_summary,
    jobs.session_channel_segments,
    jobs.session_clusters,
    jobs.session_map,
], ids=lambda job: job.__name__)
def test_task_size_is_bounded(spark, job):
    session = spark.newSession()
    job(session, FOLDER)
    assert {key: session.conf.get(key) for key in TASK_SIZE_CONF} == TASK_SIZE_CONF


def test_own_sizes_stay(spark):
    session, size = spark.newSession(), "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    session.conf.set(size, "8m")
    jobs.session_profiles(session, FOLDER)
    assert session.conf.get(size) == "8m"


@pytest.fixture(scope="module")
def long_log(spark):
    """About 50 MB of session keys, made up for the test, in one file of small row groups."""
    folder = f"{tempfile.mkdtemp(prefix='clicklens-log-')}/log"
    keys = spark.range(0, 2_500_000, 1, 1).select(F.hex(F.xxhash64("id")).alias("session_id"))
    keys.write.option("parquet.block.size", 4 << 20).parquet(folder)
    return folder


@pytest.mark.parametrize("job", [
    jobs.reader_characteristics,
    jobs.enrich_clicks,
    streams.stream_enrich_clicks,
    jobs.first_touch_channel_mix,
    jobs.session_first_touch,
], ids=lambda job: job.__name__)
def test_long_log_is_read_in_parts(spark, long_log, job):
    session = spark.newSession()
    # As in a log with far more files than there are cores: only the size splits a file.
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    job(session, FOLDER)
    assert session.read.parquet(long_log).rdd.getNumPartitions() > 1
