"""Reports over the small worked example, checked against hand-computed values."""

import numpy as np
import pytest

from clicklens.operators import enrich as E
from clicklens.operators import reports as R
from clicklens.operators import traffic as T
from tests.fixture_data import SITE, frames


@pytest.fixture(scope="module")
def tables(spark):
    return frames(spark)


@pytest.fixture(params=["plain", "weighted"])
def enriched(request, tables):
    articles, clicks = tables
    make = E.enrich_clicks if request.param == "plain" else E.enrich_clicks_weighted
    return make(clicks, articles, SITE)


def test_enriched_rows(tables):
    articles, clicks = tables
    rows = E.enrich_clicks(clicks, articles, SITE).orderBy("clicked_at", "article_id").collect()
    assert len(rows) == 10
    dayparts = [r.daypart for r in rows]
    assert dayparts == ["Night", "Morning", "Morning", "Morning", "AfterNoon", "Evening",
                        "Night", "Night", "Night", "Night"]
    channels = [("direct", "internal", "facebook", "external")[
        [r.is_direct, r.is_internal, r.is_facebook, r.is_external].index(1)] for r in rows]
    assert channels == ["direct", "facebook", "facebook", "internal", "internal", "facebook",
                        "external", "facebook", "external", "direct"]
    assert all(r.is_direct + r.is_internal + r.is_facebook + r.is_external == 1 for r in rows)
    first, last = rows[0], rows[-1]
    assert (first.year, first.month, first.day) == (2014, 8, 13)
    assert (last.year, last.month, last.day, last.clicked_at) == (2015, 1, 1, 1420070400)


def test_month_base_zero(tables):
    articles, clicks = tables
    months = {r.month for r in E.enrich_clicks(clicks, articles, SITE, month_base=0).collect()}
    assert months == {7, 11, 0}


def test_midnight_rule(tables):
    articles, clicks = tables
    rows = E.enrich_clicks(clicks, articles, SITE, midnight="Morning").collect()
    assert sum(r.daypart == "Morning" for r in rows) == 6


def test_drill_downs(tables):
    articles, clicks = tables
    assert E.click_detail(articles, clicks).count() == 10
    assert E.click_detail(articles, clicks).where("article_id = 4").count() == 0
    assert T.traffic_published_between(articles, clicks, "2014-08-13", "2014-08-14").count() == 8
    assert T.traffic_with_channel(articles, clicks, "facebook").count() == 7
    assert T.traffic_from_referrer(articles, clicks, "www.facebook.com").count() == 3
    assert T.traffic_in_section(articles, clicks, "site/404").count() == 1
    assert T.traffic_in_section(articles, clicks, "site/tvandmedia").count() == 3
    assert T.traffic_in_section(articles, clicks, "site/tv and media").count() == 0
    assert T.traffic_from_referrer(articles, clicks, "it's").count() == 0


def test_distinct_values(tables, enriched):
    articles, _ = tables
    sections = {r.section for r in R.distinct_values(articles, "section").collect()}
    assert sections == {"site/news", "site/tvandmedia", "site/404", ""}
    assert R.distinct_values(enriched, "referrer").count() == 7


def test_article_reports(tables):
    articles, _ = tables
    parts = {r.daypart: r.views for r in R.views_by_publish_daypart(articles, "2014-08-13").collect()}
    assert parts == {"Morning": 100, "AfterNoon": 50, "Evening": 0, "Night": 7}
    empty = {r.daypart: r.views for r in R.views_by_publish_daypart(articles, "2001-01-01").collect()}
    assert empty == {"Morning": 0, "AfterNoon": 0, "Evening": 0, "Night": 0}
    views = {r.article_id: r.total_views
             for r in R.article_views(articles, "2014-08-13", "2014-08-14").collect()}
    assert views == {1: 100, 2: 50, 3: 7}


def test_session_reports(enriched):
    profiles = {r.session_id: [r.total_views, r.facebook, r.direct, r.internal, r.external]
                for r in R.session_profiles(enriched).collect()}
    assert profiles == {"s1": [4, 2, 1, 1, 0], "s2": [3, 1, 1, 1, 0],
                        "s3": [2, 1, 0, 0, 1], "s4": [1, 0, 0, 0, 1]}
    repeat = {r.session_id for r in R.repeat_sessions(R.session_profiles(enriched)).collect()}
    assert repeat == {"s1", "s2", "s3"}


def test_reach(enriched):
    months = {r.month: (r.sessions, r.articles) for r in R.monthly_reach(enriched, 2014).collect()}
    assert months == {8: (3, 3), 12: (1, 1)}
    reach = {r.referrer: (r.articles, r.sessions) for r in R.referrer_reach(enriched).collect()}
    assert reach["."] == (2, 2) and reach["www.facebook.com"] == (2, 2)
    assert sorted(v for k, v in reach.items() if k not in (".", "www.facebook.com")) == [(1, 1)] * 5


def test_daypart_share(enriched):
    night = {r.daypart: r.percent_views for r in R.daypart_share(enriched).collect()}
    assert night == pytest.approx({"Morning": 30, "AfterNoon": 10, "Evening": 10, "Night": 50})
    morning = {r.daypart: r.percent_views for r in R.daypart_share(enriched, "Morning").collect()}
    assert morning == pytest.approx({"Morning": 60, "AfterNoon": 10, "Evening": 10, "Night": 20})


def test_referrer_rankings(enriched):
    top = [tuple(r) for r in R.top_referrers(enriched, 2).collect()]
    assert top == [("www.facebook.com", 3), (".", 2)]
    like = [tuple(r) for r in R.referrers_like(enriched).collect()]
    assert like == [("www.facebook.com", 3), ("www.news.example/facebook.html", 1)]


def test_repeated_article_rows(spark, tables):
    articles, clicks = tables
    doubled = articles.unionByName(articles.where("article_id = 1"))
    assert E.click_time(clicks, doubled).where("article_id = 1").count() == 8
    assert E.click_detail(doubled, clicks).where("article_id = 1").count() == 8
    views = {r.article_id: r.total_views
             for r in R.article_views(doubled, "2014-08-13", "2014-08-14").collect()}
    assert views[1] == 200
    plain = R.session_profiles(E.enrich_clicks(clicks, doubled, SITE))
    weighted = R.session_profiles(E.enrich_clicks_weighted(clicks, doubled, SITE))
    assert sorted(plain.collect()) == sorted(weighted.collect())
