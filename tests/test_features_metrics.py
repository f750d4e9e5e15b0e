"""Vocabulary, IDF, term counts, split and exact metrics on small inputs."""

import math
import random

import pytest
from pyspark.ml.feature import IDF, CountVectorizer
from pyspark.sql import functions as F

from murmur.operators import features
from murmur.operators.metrics import binary_metrics, exact_auc
from murmur.operators.order import add_sum_before
from murmur.operators.serve import events_ranked


def _docs(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc int, text string")
    return features.tokenized(df, "text")


def test_idf_cutoff_case(spark):
    docs = _docs(spark, ["a b", "a", "a c"])
    vocab = features.vocabulary(docs, 10)
    got = {r.term: (r.df, r.idf) for r in features.idf_weights(vocab, 3, min_doc_freq=2).collect()}
    assert got == {"a": (3, 0.0), "b": (1, 0.0), "c": (1, 0.0)}


def test_vocabulary_order_ties_and_counts(spark):
    docs = _docs(spark, ["b a a", "c b", "d", " x"])
    rows = features.vocabulary(docs, 4).orderBy("position").collect()
    assert [(r.term, r.term_count, r.doc_count, r.position) for r in rows] == [
        ("a", 2, 1, 1), ("b", 2, 2, 2), ("", 1, 1, 3), ("c", 1, 1, 4)]


def test_idf_matches_ml_idf(spark):
    rng = random.Random(7)
    words = ["w%d" % i for i in range(40)]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 12))) for _ in range(300)]
    docs = _docs(spark, texts)
    vocab = features.vocabulary(docs, 1 << 15)
    ours = {r.term: r.idf for r in features.idf_weights(vocab, docs.count(), 5).collect()}
    cv = CountVectorizer(inputCol="tokens", outputCol="tf").fit(docs)
    idf = IDF(inputCol="tf", outputCol="f", minDocFreq=5).fit(cv.transform(docs))
    ml = dict(zip(cv.vocabulary, idf.idf.toArray()))
    assert set(ml) == set(ours)
    assert all(abs(ml[t] - ours[t]) < 1e-9 for t in ml)


def test_term_frequencies_and_tfidf(spark):
    docs = _docs(spark, ["a a b zz", None, "b"]).where(F.col("text").isNotNull()).withColumnRenamed("doc", "k")
    vocab = spark.createDataFrame([("a", 1), ("b", 2)], "term string, position int")
    tf = {(r.k, r.term): r.tf for r in features.term_frequencies(docs, vocab, "k").collect()}
    assert tf == {(0, "a"): 2, (0, "b"): 1, (2, "b"): 1}
    idf = spark.createDataFrame([("a", 0.5), ("b", 0.0)], "term string, idf double")
    w = {(r.k, r.term): r.weight for r in features.tfidf(features.term_frequencies(docs, vocab, "k"), idf, "k").collect()}
    assert w == {(0, "a"): 1.0, (0, "b"): 0.0, (2, "b"): 0.0}


@pytest.mark.parametrize("n_ids", [10, 57, 1000, 5003])
def test_hash_split_laws(spark, n_ids):
    rows = [(str(i * 7919 % 100003), i % 2 * 4) for i in range(n_ids)] + [("3", 0), ("3", 4)]
    df = spark.createDataFrame(rows, "id string, polarity int")
    a = features.hash_split(df, "id")
    b = features.hash_split(df.repartition(3), "id")
    side_a = {r.id: r.split for r in a.collect()}
    assert side_a == {r.id: r.split for r in b.collect()}
    per_id = a.groupBy("id").agg(F.count_distinct("split").alias("k"))
    assert per_id.where("k > 1").count() == 0
    test = sum(1 for r in a.collect() if r.split == "test")
    share = test / a.count()
    assert 0.08 <= share <= 0.12 or (n_ids < 100 and test >= 1)
    assert 0 < test < a.count()


def _brute_auc(labels, scores):
    pos = [s for y, s in zip(labels, scores) if y == 1.0]
    neg = [s for y, s in zip(labels, scores) if y == 0.0]
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return total / (len(pos) * len(neg))


def test_exact_auc_against_brute_force(spark):
    rng = random.Random(3)
    data = [(float(rng.random() < 0.45), round(rng.random(), 2)) for _ in range(700)]
    df = spark.createDataFrame(data, "label double, score double")
    got = exact_auc(df, per_range=7).first()
    assert abs(got.auc - _brute_auc(*zip(*data))) < 1e-12


def test_binary_metrics_against_brute_force(spark):
    data = [(1.0, 0.9, 1.0), (1.0, 0.4, 0.0), (0.0, 0.4, 0.0), (0.0, 0.7, 1.0), (1.0, 0.8, 1.0), (0.0, 0.1, 0.0)]
    df = spark.createDataFrame(data, "label double, score double, prediction double")
    r = binary_metrics(df).first()
    assert r.n == 6
    assert abs(r.accuracy - 4 / 6) < 1e-12 and abs(r.weighted_recall - 4 / 6) < 1e-12
    # precision: class 1 -> 2/3, class 0 -> 2/3; both classes hold half of the rows
    assert abs(r.weighted_precision - 2 / 3) < 1e-12
    assert abs(r.auc - _brute_auc([d[0] for d in data], [d[1] for d in data])) < 1e-12


def test_never_predicted_class_has_zero_precision(spark):
    df = spark.createDataFrame([(1.0, 0.2, 0.0), (0.0, 0.1, 0.0), (0.0, 0.3, 0.0)],
                               "label double, score double, prediction double")
    r = binary_metrics(df).first()
    assert abs(r.weighted_precision - (2 / 3) * (2 / 3)) < 1e-12
    assert math.isclose(r.accuracy, 2 / 3)


def test_sums_before_equal_a_sorted_table(spark):
    rng = random.Random(2)
    rows = [(k, rng.choice([None, rng.randrange(30)]), rng.randrange(-5, 9)) for k in range(500)]
    table = spark.createDataFrame(rows, "id long, size int, `a.b` long")
    order = [F.col("size").desc_nulls_last(), F.col("id")]
    found = {r["id"]: r["before"] for r in add_sum_before(table, order, F.col("`a.b`"), "before", per_range=60).collect()}
    total = 0
    for k, size, value in sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0])):
        assert found[k] == total
        total += value
    assert add_sum_before(table.limit(0), order, F.lit(1), "before").count() == 0


def test_ranked_events_need_no_single_task_window(spark):
    table = spark.createDataFrame([("b", 3), ("a", 3), ("c", None), ("d", 9)], "event_type string, count long")
    ranked = events_ranked(table)
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    assert [r["event_type"] for r in ranked.orderBy("position").collect()] == ["d", "a", "b", "c"]
