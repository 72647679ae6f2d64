"""End-to-end runs and clustering, checked against the operators they compose."""

import os
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from clicklens import schemas
from clicklens.operators import enrich as E
from clicklens.operators import reports as R
from clicklens.operators import traffic as T
from clicklens.plans import batch, jobs, site
from clicklens.sources import ingest as I
from tests.conftest import as_multiset, data_root


def ingested(spark, folder):
    articles = I.good_rows(I.parse_article_lines(spark.read.parquet(f"{folder}/article_lines.parquet")),
                           schemas.ARTICLE_COLUMNS)
    lines = spark.read.parquet(f"{folder}/click_lines.parquet").select("file_name", "line_no", "line")
    clicks = I.good_rows(I.parse_click_lines(lines), schemas.CLICK_COLUMNS)
    return articles, clicks


def test_app_report_batch(spark):
    folder = os.path.join(data_root(), "sf0.001")
    summary = {r.report: r for r in batch.app_report_batch(spark, folder).collect()}
    assert len(summary) == 14
    articles, clicks = ingested(spark, folder)
    enriched = E.enrich_clicks(clicks, articles, site.SITE_HOST)
    dayparts = R.views_by_publish_daypart(articles, site.DAYPART_DAY)
    expected = {
        "traffic_published_between": T.traffic_published_between(
            articles, clicks, site.PUBLISHED_FROM, site.PUBLISHED_UNTIL),
        "traffic_with_facebook_counter": T.traffic_with_channel(articles, clicks, "facebook"),
        "traffic_from_referrer": T.traffic_from_referrer(articles, clicks, site.SITE_HOST),
        "traffic_in_section": T.traffic_in_section(articles, clicks, site.NOT_LIVE_SECTION),
        "article_views_in_range": R.article_views(articles, site.VIEWS_FROM, site.VIEWS_UNTIL),
        "distinct_referrers": R.distinct_values(enriched, "referrer"),
        "session_profiles": R.session_profiles(enriched),
        "referrer_reach": R.referrer_reach(enriched),
        "monthly_reach": R.monthly_reach(enriched, site.REACH_YEAR),
        "distinct_sections": R.distinct_values(articles, "section"),
        **{f"views_published_{part.lower()}": dayparts.where(F.col("daypart") == part)
           for part in ("Morning", "AfterNoon", "Evening", "Night")},
    }
    assert set(expected) == set(summary)
    for name, df in expected.items():
        written = spark.read.parquet(summary[name].path)
        assert as_multiset(written.collect()) == as_multiset(df.collect())
        assert summary[name].rows == written.count()
    run = summary["session_profiles"].path.rsplit("/", 1)[0]
    lines = spark.read.parquet(f"{folder}/click_lines.parquet").select("file_name", "line_no", "line")
    quarantined = spark.read.parquet(f"{run}/_click_quarantine").collect()
    assert as_multiset(quarantined) == as_multiset(I.bad_rows(I.parse_click_lines(lines)).collect())
    parts = [spark.read.parquet(summary[f"views_published_{p}"].path).collect()
             for p in ("morning", "afternoon", "evening", "night")]
    assert [len(p) for p in parts] == [1, 1, 1, 1]


def expected_notebook_reports(articles, clicks):
    enriched = E.enrich_clicks(clicks, articles, site.SITE_HOST, midnight="Morning")
    return {
        "top_referrers": R.top_referrers(enriched, site.TOP_REFERRER_MIN_CLICKS),
        "repeat_sessions": R.repeat_sessions(R.session_profiles(enriched), site.REPEAT_MIN_VIEWS),
        "daypart_share": R.daypart_share(enriched),
        "facebook_referrers": R.referrers_like(enriched, site.FACEBOOK_PATTERN),
    }


def test_notebook_traffic_reports(spark, monkeypatch):
    monkeypatch.setattr(site, "TOP_REFERRER_MIN_CLICKS", 20)  # the small tables have no referrer above the site's own
    folder = os.path.join(data_root(), "sf0.001")
    summary = {r.report: r for r in batch.notebook_traffic_reports(spark, folder).collect()}
    expected = expected_notebook_reports(*ingested(spark, folder))
    assert set(summary) == set(expected)
    for name, df in expected.items():
        written = spark.read.parquet(summary[name].path).collect()
        assert written and as_multiset(written) == as_multiset(df.collect()), name
    shares = spark.read.parquet(summary["daypart_share"].path).collect()
    assert abs(sum(r.percent_views for r in shares) - 100) < 1e-9


def test_run_from_text_files_equals_run_from_tables(spark, tmp_path):
    folder = os.path.join(data_root(), "sf0.001")
    for name in ("article_lines", "click_lines"):
        (tmp_path / name).mkdir()
        files = {}
        for r in spark.read.parquet(f"{folder}/{name}.parquet").orderBy("file_name", "line_no").collect():
            files.setdefault(r.file_name, []).append(r.line)
        for file_name, lines in files.items():
            (tmp_path / name / file_name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    from_text = batch.notebook_traffic_reports(spark, str(tmp_path), text_files=True).collect()
    from_tables = {r.report: r for r in batch.notebook_traffic_reports(spark, folder).collect()}
    for r in from_text:
        assert (as_multiset(spark.read.parquet(r.path).collect())
                == as_multiset(spark.read.parquet(from_tables[r.report].path).collect())), r.report


def test_session_clusters_are_nearest_centre_assignments(spark):
    folder = os.path.join(data_root(), "sf0.001")
    rows = jobs.session_clusters(spark, folder).collect()
    points = np.array([(r.pc1, r.pc2) for r in rows])
    points = np.sign(points) * np.log1p(np.abs(points))
    labels = np.array([r.segment for r in rows])
    assert len(rows) == jobs.session_profiles(spark, folder).count()
    assert set(Counter(labels)) <= set(range(site.SEGMENTS))
    centres = {k: points[labels == k].mean(axis=0) for k in set(labels)}
    keys = sorted(centres)
    nearest = np.array([keys[int(np.argmin([np.sum((p - centres[k]) ** 2) for k in keys]))] for p in points])
    assert np.mean(nearest == labels) > 0.99
    assert min(Counter(labels).values()) > 0.02 * len(rows)  # no segment of crawlers only
