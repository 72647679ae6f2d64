"""Approximate reports and the sample, checked against exact values."""

import math
import os
from collections import Counter, defaultdict

from clicklens.operators import reports as R
from clicklens.plans import jobs
from tests.conftest import data_root


def within(estimate, exact):
    limit = 1 if exact < 20 else 0.05 * exact
    return abs(estimate - exact) <= limit


def test_daily_sessions_approx(spark):
    folder = os.path.join(data_root(), "odd")
    exact = {r.click_date: (r.clicks, r.sessions) for r in jobs.daily_traffic(spark, folder).collect()}
    approx = {r.click_date: (r.clicks, r.sessions_approx)
              for r in jobs.daily_sessions_approx(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    for day, (clicks, sessions) in exact.items():
        assert approx[day][0] == clicks
        assert within(approx[day][1], sessions)


def test_referrer_reach_approx(spark):
    folder = os.path.join(data_root(), "odd")
    exact = {r.referrer: (r.articles, r.sessions) for r in jobs.referrer_reach(spark, folder).collect()}
    approx = {r.referrer: r for r in jobs.referrer_reach_approx(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    clicks = {r.referrer: r.clicks for r in R.referrer_clicks(jobs._weighted(spark, folder)).collect()}
    for ref, (articles, sessions) in exact.items():
        assert approx[ref].clicks == clicks[ref]
        assert within(approx[ref].articles_approx, articles)
        assert within(approx[ref].sessions_approx, sessions)


def test_click_sample(spark):
    folder = os.path.join(data_root(), "odd")
    clicks = spark.read.parquet(f"{folder}/click_log.parquet")
    n = clicks.count()
    sample = jobs.click_sample(spark, folder).collect()
    assert abs(len(sample) - 0.01 * n) <= 5 * math.sqrt(0.0099 * n)
    assert not Counter(sample) - Counter(clicks.collect())
    assert Counter(jobs.click_sample(spark, folder).collect()) == Counter(sample)


def test_age_quantile_ranks(spark):
    folder = os.path.join(data_root(), "sf0.001")
    ages = defaultdict(list)
    for r in spark.read.parquet(f"{folder}/click_log.parquet").where("age_seconds is not null").collect():
        ages[r.article_id].append(r.age_seconds)
    for r in jobs.article_click_age_quantiles(spark, folder).collect():
        values = sorted(ages[r.article_id])
        n = len(values)
        assert r.clicks == n
        for q, got in ((0.5, r.p50_age), (0.9, r.p90_age)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1
