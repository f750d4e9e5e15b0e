"""Jobs without an SQL form, checked by round trips, brute force and laws."""

import collections
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from murmur.operators import classifier, decode
from murmur.plans import batch, common, models
from murmur.sources.tables import DimensionError, load_tweet_dimension
from tests.streamkit import rows


def test_republish_round_trip_over_the_log(spark, sf001, scratch):
    out = batch.republish_messages(spark, sf001)
    again = out.select(F.lit(None).cast("binary").alias("key"), "value", "topic", "partition", "offset",
                       F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
    msgs = common.messages(spark, sf001)
    assert rows(decode.decode_text_views(again)) == rows(decode.decode_text_views(msgs))
    assert rows(decode.decode_events(again)) == rows(decode.decode_events(msgs))
    assert decode.quarantine(again).count() == 0


def test_class_distribution_matches_split(spark, sf001):
    split = models.corpus_split(spark, sf001).collect()
    want = collections.defaultdict(lambda: [0, 0, 0])
    for r in split:
        want[r.polarity][0] += 1
        want[r.polarity][1 if r.split == "train" else 2] += 1
    got = {r.polarity: [r.n_total, r.n_train, r.n_test] for r in models.corpus_class_distribution(spark, sf001).collect()}
    assert got == dict(want)


def test_scored_totals_and_windows(spark, sf001):
    model = models.sentiment_model(spark, sf001)
    views = decode.decode_text_views(common.messages(spark, sf001)).select(
        "tweet_id", "tweet", F.unix_micros(F.window("ts", "1 minute").start).alias("w")).collect()
    earliest = {}
    for v in views:
        key = (v.w, v.tweet is None, v.tweet or "")
        if v.tweet_id not in earliest or key < earliest[v.tweet_id][0]:
            earliest[v.tweet_id] = (key, v.tweet)
    texts = spark.createDataFrame([(k, t) for k, (_, t) in earliest.items()], "tweet_id bigint, tweet string")
    pred = {r.tweet_id: r.prediction for r in classifier.score_texts(texts, model).collect()}
    n_views = collections.Counter(v.tweet_id for v in views)
    got = {r.tweet_id: (r.views, r.sentiment) for r in models.tweet_totals_scored(spark, sf001).collect()}
    want = {k: (n_views[k], None if pred[k] is None else pred[k] == 1.0) for k in earliest}
    assert got == want

    scored = models.scored_text_window_counts(spark, sf001)
    plain = batch.text_window_counts(spark, sf001)
    assert rows(scored.drop("prediction")) == rows(plain)
    by_text = scored.groupBy("tweet").agg(F.count_distinct("prediction").alias("k"), F.count("prediction").alias("c"))
    assert by_text.where("k > 1").count() == 0
    assert by_text.where("tweet IS NULL AND c > 0").count() == 0


def test_top_popular_with_sentiment_labels(spark, sf001):
    top = models.top_popular_with_sentiment(spark, sf001).collect()
    plain = batch.top_popular_from_messages(spark, sf001).collect()
    assert [(r.position, r.tweet_id, r.views) for r in top] == [(r.position, r.tweet_id, r.views) for r in plain]
    scores = {r.tweet_id: r.prediction for r in models.score_tweets(spark, sf001).collect()}
    for r in top:
        assert r.label == ("positive" if scores.get(r.tweet_id) == 1.0 else "negative")


def test_dimension_load_rejects_bad_rows(spark, scratch):
    # made-up dimension rows: a repeated key and values over the declared lengths
    good = [(1, "a", "x", None), (2, None, None, "")]
    for bad in ([(1, "a", "x", None), (1, "b", "y", None)], [(3, "é" * 281, "x", None)], [(4, "t", "a" * 31, None)]):
        src = os.path.join(scratch, f"src{len(bad)}{bad[0][0]}.parquet")
        pq.write_table(pa.Table.from_pylist([dict(zip(["tweet_id", "tweet", "author", "profile_picture_url"], r))
                                             for r in bad]), src)
        target = os.path.join(scratch, f"out{bad[0][0]}")
        with pytest.raises(DimensionError):
            load_tweet_dimension(spark, src, target)
        assert not os.path.exists(target)
    src = os.path.join(scratch, "good.parquet")
    pq.write_table(pa.Table.from_pylist([dict(zip(["tweet_id", "tweet", "author", "profile_picture_url"], r))
                                         for r in good + [(5, "é" * 280, "a" * 30, "u" * 1000)]]), src)
    assert load_tweet_dimension(spark, src, os.path.join(scratch, "ok")).count() == 3


def test_serve_dashboard_sections(spark, sf001):
    page = batch.serve_dashboard(spark, sf001)
    counts = {r.section: r["count"] for r in page.groupBy("section").count().collect()}
    assert counts == {"tweets": common.tweets(spark, sf001).count(), "popular": 10,
                      "events": common.event_counts(spark, sf001).count()}
    labels = {r.label for r in page.where("section = 'popular'").collect()}
    assert labels <= {"positive", "negative"}


@pytest.mark.parametrize("step", ["decode_text_views", "decode_events", "decode_records", "quarantine", "topic_audit"])
def test_each_message_is_parsed_once(spark, sf0001, step):
    from murmur.operators import decode
    from murmur.plans import common

    plan = getattr(decode, step)(common.messages(spark, sf0001))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("parse_json") + plan.count("parseJson") == 1


def test_work_folder_stays_the_same(spark):
    from murmur.session import work_dir

    assert work_dir(spark) == work_dir(spark) == spark.conf.get("spark.checkpoint.dir")
