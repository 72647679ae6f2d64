"""Daily totals restated arrival by arrival, on small made-up rows."""

import random
from datetime import datetime, timedelta

import pytest

from clicklens.streaming import arrivals


@pytest.fixture
def log(spark):
    rng, start = random.Random(3), datetime(2024, 1, 5, 3)
    articles = [(a, 1704067200 + 20000 * a) for a in range(8)]
    rows = []
    for day in range(5):
        for _ in range(60):
            age = rng.choice([0, 50_000, 90_000 * day, None, 2 ** 63 - 1])
            rows.append((rng.randrange(10), rng.choice([None, "a", "b", "c", "d", "A"]), age, start + timedelta(days=day)))
    clicks = spark.createDataFrame(rows, "article_id long, session_id string, age_seconds long, received_at timestamp")
    published, seen, expected = dict(articles), {}, set()
    for at in sorted({r[3] for r in rows}):
        added: dict = {}
        for article, session, age, received in rows:
            if received == at and article in published and age is not None and age < 2 ** 62:
                date = (datetime(1970, 1, 1) + timedelta(seconds=published[article] + age)).date()
                clicks_so_far, sessions = seen.setdefault(date, ([], set()))
                clicks_so_far.append(1)
                sessions.update({session} - {None})
                added[date] = added.get(date, 0) + 1
        expected |= {(at, d, n, len(seen[d][0]), len(seen[d][1])) for d, n in added.items()}
    return clicks, spark.createDataFrame(articles, "article_id long, published_at long"), expected


def test_one_by_one_equals_all_at_once(spark, log, scratch):
    clicks, articles, expected = log
    whole = arrivals.load_arrivals(clicks, articles, f"{scratch}/whole")
    assert sorted(map(tuple, whole.collect())) == sorted(expected)
    for (at,) in sorted(map(tuple, clicks.select("received_at").distinct().collect())):
        part = clicks.where(clicks.received_at == at)
        for _ in range(2):  # loading it again changes nothing
            rows = arrivals.load_arrivals(part, articles, f"{scratch}/parts")
            assert {tuple(r) for r in rows.collect()} == {r for r in expected if r[0] <= at}
            assert rows.count() == rows.distinct().count()
    latest = {d: (c, s) for _, d, _, c, s in sorted(expected)}
    for target in ("whole", "parts"):
        assert {r.click_date: (r.clicks, r.sessions)
                for r in arrivals.current_totals(spark, f"{scratch}/{target}").collect()} == latest


def test_arrivals_must_come_in_order(spark, log, scratch):
    clicks, articles, expected = log
    first, last = min(r[0] for r in expected), max(r[0] for r in expected)
    arrivals.load_arrivals(clicks.where(clicks.received_at == last), articles, scratch)
    with pytest.raises(ValueError, match="already loaded"):
        arrivals.load_arrivals(clicks.where(clicks.received_at == first), articles, scratch)
    assert {r.received_at for r in arrivals.restatements(spark, scratch).collect()} == {last}


def test_an_unfinished_load_does_not_count(spark, log, scratch, monkeypatch):
    clicks, articles, expected = log
    with monkeypatch.context() as broken:
        broken.setattr(arrivals, "write_commit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            arrivals.load_arrivals(clicks, articles, scratch)
    assert arrivals.restatements(spark, scratch).count() == 0
    assert {tuple(r) for r in arrivals.load_arrivals(clicks, articles, scratch).collect()} == expected
