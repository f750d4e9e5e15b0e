"""Tags, daily growth and the jobs around the stored sentiment, against plain Python."""

import collections
import datetime as dt

from pyspark.sql import functions as F

from murmur.operators import decode, trends
from murmur.plans import common, models


def test_tags_of_texts(spark):
    texts = ["#A_b #a_B mail@host.org ##x http://h.io/#no @", "", None, "#é #1a"]
    df = spark.createDataFrame(list(enumerate(texts)), "k int, tweet string")
    found = [r.t for r in df.orderBy("k").select(trends.tags_of("tweet").alias("t")).collect()]
    assert found == [["#a_b", "@host", "#x"], [], None, ["#1a"]]


def test_tag_totals_add_up(spark):
    rows = [(1, "#a #A @b", 3, 1.0), (1, "#a", 2, 0.0), (2, "#a", 5, 1.0), (3, "none", 9, 1.0), (4, None, 1, None)]
    df = spark.createDataFrame(rows, "tweet_id long, tweet string, n long, prediction double")
    found = {r.tag: (r.views, r.texts, r.positive_views) for r in trends.tag_totals(df).collect()}
    assert found == {"#a": (10, 2, 8), "@b": (3, 1, 3)}


def test_trending_texts_equal_plain_python(spark, sf001):
    known = {r.tweet_id for r in common.tweets(spark, sf001).collect()}
    views = decode.decode_text_views(common.messages(spark, sf001), carry=("timestamp",)).where("ts <= timestamp")
    seen = views.select("tweet_id", F.unix_seconds("ts").alias("s")).collect()
    daily = collections.Counter((r.s // 86400, r.tweet_id) for r in seen if r.tweet_id in known)
    by_day = collections.defaultdict(list)
    for (day, tweet), n in daily.items():
        growth = n - daily.get((day - 1, tweet), 0)
        if growth > 0:
            by_day[day].append((-growth, tweet, n))
    want = {(dt.date(1970, 1, 1) + dt.timedelta(days=day), place): (tweet, n, -growth)
            for day, best in by_day.items() for place, (growth, tweet, n) in enumerate(sorted(best)[:10], 1)}
    found = models.trending_texts(spark, sf001).collect()
    assert {(r.day, r.position): (r.tweet_id, r.views, r.growth) for r in found} == want
    label = {r.tweet_id: r.prediction for r in models.score_tweets(spark, sf001).collect()}
    assert all(r.label == ("positive" if label.get(r.tweet_id) == 1.0 else "negative") for r in found)


def test_refreshed_sentiment_agrees_with_scores(spark, sf001):
    scores = {r.tweet_id: r.prediction == 1.0 for r in models.score_tweets(spark, sf001).collect()}
    want = {r.tweet_id: (scores.get(r.tweet_id, r.sentiment), r["count"]) for r in common.popular(spark, sf001).collect()}
    found = models.refresh_popular_sentiment(spark, sf001).collect()
    assert {r.tweet_id: (r.sentiment, r["count"]) for r in found} == want


def test_one_penalty_is_chosen(spark, sf0001):
    rows = models.tune_sentiment_model(spark, sf0001).collect()
    assert [r.penalty for r in rows] == [0.0, 0.01, 0.1]
    chosen = [r for r in rows if r.chosen]
    assert len(chosen) == 1 and chosen[0].auc == max(r.auc for r in rows) and 0 <= chosen[0].test_auc <= 1
    assert all(r.test_auc is None for r in rows if not r.chosen)
