"""Physical plans: pushed filters, pruned columns, no Python, no cartesian product."""

import os

import pytest

from clicklens.plans import jobs
from tests.conftest import data_root


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


@pytest.mark.parametrize("name", [
    "session_profiles", "referrer_reach", "article_transitions", "co_read_article_pairs",
    "session_first_touch", "channel_mix_by_section", "section_path_rollup", "daily_traffic",
    "top_articles_per_section", "click_quality_report", "session_stats"])
def test_no_python_and_no_cartesian(spark, folder, name):
    plan = plan_of(getattr(jobs, name)(spark, folder))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_drill_down_filters_reach_the_scan(spark, folder):
    plan = plan_of(jobs.traffic_in_section(spark, folder))
    assert "PushedFilters: [IsNotNull(section), EqualTo(section,nordavis/404)" in plan
    plan = plan_of(jobs.traffic_from_referrer(spark, folder))
    assert "EqualTo(referrer,www.nordavis.example)" in plan
    plan = plan_of(jobs.traffic_published_between(spark, folder))
    assert "GreaterThanOrEqual(published_at,1704844800)" in plan


def test_profiles_read_only_needed_columns(spark, folder):
    plan = plan_of(jobs.session_profiles(spark, folder))
    assert "ReadSchema: struct<article_id:bigint,published_at:bigint>" in plan
    assert "url" not in plan


def test_one_join_for_enrichment(spark, folder):
    df = jobs.session_profiles(spark, folder)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("SortMergeJoin") + plan.count("BroadcastHashJoin") + plan.count("ShuffledHashJoin") == 1


@pytest.fixture
def skew_settings(spark):
    """Broadcast off and skew thresholds low enough for the small tables."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


def final_plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def collected_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_per_section_limits_before_shuffle(spark, folder):
    df = jobs.top_articles_per_section(spark, folder)
    assert "WindowGroupLimit" in df._jdf.queryExecution().sparkPlan().toString()


def test_lines_are_tokenized_once(spark, folder):
    from clicklens.sources import ingest as I
    lines = spark.read.parquet(f"{folder}/click_lines.parquet").select("file_name", "line_no", "line")
    good = I.good_rows(I.parse_click_lines(lines), I.CLICK_INGEST_COLUMNS)
    assert good._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") == 1
