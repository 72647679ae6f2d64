"""The hot-key join gives exactly the rows of a plain join."""

from collections import Counter

from clicklens.operators.joins import hot_key_join


def test_hot_key_join_equals_plain_join(spark):
    # Made-up rows: key 7 holds half of the large side; key 9 is missing on the small side.
    large = spark.createDataFrame(
        [(7, i) for i in range(300)] + [(k % 40, k) for k in range(300)] + [(9, -1), (None, 5)],
        "k long, v long")
    small = spark.createDataFrame([(k, f"s{k}") for k in range(40) if k != 9] + [(3, "again")],
                                  "k long, s string")
    plain = Counter(large.join(small, "k").collect())
    for limit in (1, 3, 100):
        split = hot_key_join(large, small, "k", max_hot_keys=limit)
        assert Counter(split.select("k", "v", "s").collect()) == plain
