"""Merges of stored totals, the versioned store, and serving order rules."""

from pyspark.sql import functions as F

from murmur.operators import serve

STATE = [(1, True, 5), (2, None, None), (3, False, 2)]
BATCH = [(2, 4), (3, 1), (9, 7)]


def _frames(spark):
    state = spark.createDataFrame(STATE, "tweet_id bigint, sentiment boolean, count bigint")
    batch = spark.createDataFrame(BATCH, "tweet_id bigint, n bigint")
    return state, batch


def test_top_popular_order_and_orphans(spark):
    # made-up totals and dimension rows: ties on count, authors differing only in case, a null author
    totals = spark.createDataFrame([(1, 5), (2, 5), (3, 5), (4, 9), (5, None), (6, 5)],
                                   "tweet_id bigint, count bigint").withColumn("sentiment", F.lit(True))
    dim = spark.createDataFrame([(1, "t", "bob", "u1"), (2, "t", "Bob", "u2"), (3, "t", None, None),
                                 (5, "t", "al", "u5"), (6, "t", "alice", None)],
                                "tweet_id bigint, tweet string, author string, profile_picture_url string")
    rows = serve.top_popular(totals, dim, x=4).collect()
    assert [(r.position, r.tweet_id) for r in rows] == [(1, 3), (2, 6), (3, 1), (4, 2)]


def test_events_ranked_and_series(spark):
    ec = spark.createDataFrame([("clicked", 3), ("Clicked", 3), ("", 1), ("x", None), ("streamed", 7)],
                               "event_type string, count bigint")
    ranked = [(r.position, r.event_type) for r in serve.events_ranked(ec).collect()]
    assert ranked == [(1, "streamed"), (2, "Clicked"), (3, "clicked"), (4, ""), (5, "x")]
    names = [r.name for r in serve.event_series(ec).orderBy("position").collect()]
    assert names == ["Streamed", "Clicked", "Clicked", "", "X"]


def test_tweet_by_id_missing_gives_no_rows(spark):
    dim = spark.createDataFrame([(1, "t", "a", None)],
                                "tweet_id bigint, tweet string, author string, profile_picture_url string")
    assert serve.tweet_by_id(dim, 2).count() == 0
    assert serve.tweet_by_id(dim, 1).first().author == "a"
