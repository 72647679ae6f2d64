"""A small worked example: five articles, eleven clicks, site www.news.example.

The rows are made up for the tests.  1407888000 is 2014-08-13 00:00:00 UTC.
"""

from clicklens import schemas

SITE = "www.news.example"

ARTICLES = [
    (1, "http://www.news.example/a1", 2.5, 100, 40, 30, 20, 10, "site/news", 1407888000),
    (2, "http://sport.news.example/a2", 1.0, 50, 20, 20, 0, 10, "site/tvandmedia", 1407931200),
    (3, "http://www.news.example/a3", 0.5, 7, 1, 2, 3, 1, "site/404", 1407974399),
    (4, "http://news.example/a4", 0.0, 5, 5, 0, 0, 0, "", 1407974400),
    (5, "m.news.example/a5", 4.0, 9, 0, 0, 9, 0, "site/news", 1420070399),
]

CLICKS = [
    (1, "s1", 0, "."),
    (1, "s1", 3600, "www.facebook.com"),
    (1, "s1", 7200, "www.facebook.com"),
    (1, "s2", 43199, "www.news.example/facebook.html"),
    (2, "s1", 0, "www.news.example"),
    (2, "s2", 14400, "www.facebook.com"),
    (2, "s3", 28800, "www.Facebook.com"),
    (3, "s3", 1, "facebookapp"),
    (5, "s4", 0, "search.example"),
    (5, "s2", 1, "."),
    (99, "s5", 10, "."),
]


def frames(spark):
    return (spark.createDataFrame(ARTICLES, schemas.ARTICLES),
            spark.createDataFrame(CLICKS, schemas.CLICKS))
