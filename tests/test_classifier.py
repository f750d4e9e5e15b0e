"""The sentiment model: quality, determinism, persistence and scoring rules."""

import math
import os

import pytest
from pyspark.sql import functions as F

from murmur.operators import classifier
from murmur.sources.tables import read_corpus


@pytest.fixture(scope="module")
def corpus(spark, sf001):
    return read_corpus(spark, os.path.join(sf001, "corpus.parquet"))


@pytest.fixture(scope="module")
def trained(corpus):
    return classifier.train(corpus)


def test_holdout_quality_and_sides(trained):
    m = trained.metrics.first()
    assert trained.n_test >= 300
    assert 0.08 <= trained.n_test / (trained.n_train + trained.n_test) <= 0.12
    assert m.auc >= 0.75 and m.accuracy >= 0.65
    assert math.isclose(m.weighted_recall, m.accuracy, rel_tol=1e-12)
    assert m.n == trained.n_test


def test_probability_is_of_the_positive_class(trained):
    means = {r.label: r.p for r in trained.predictions.groupBy("label").agg(F.avg("probability").alias("p")).collect()}
    assert means[1.0] > means[0.0]


def test_training_is_deterministic(corpus, trained):
    again = classifier.train(corpus)
    v1, w1, b1 = classifier.coefficients(trained.model)
    v2, w2, b2 = classifier.coefficients(again.model)
    assert v1 == v2 and b1 == pytest.approx(b2, abs=1e-9)
    assert max(abs(a - b) for a, b in zip(w1, w2)) < 1e-9


def test_save_load_scores_equal(spark, trained, scratch):
    path = os.path.join(scratch, "model")
    classifier.save_model(trained.model, path)
    loaded = classifier.load_model(path)
    texts = spark.createDataFrame([(1, "so happy today"), (2, "awful sad day"), (3, None), (4, ""), (5, "so happy today")],
                                  "k int, tweet string")
    a = {r.k: (r.probability, r.prediction) for r in classifier.score_texts(texts, trained.model).collect()}
    b = {r.k: (r.probability, r.prediction) for r in classifier.score_texts(texts, loaded).collect()}
    assert a == b
    assert a[3] == (None, None)
    assert a[1] == a[5]
    # a text without vocabulary terms scores like the empty feature vector
    _, _, intercept = classifier.coefficients(trained.model)
    no_terms = spark.createDataFrame([(9, "qqqzzzxx")], "k int, tweet string")
    p = classifier.score_texts(no_terms, trained.model).first().probability
    assert p == pytest.approx(1 / (1 + math.exp(-intercept)), abs=1e-12)


def test_load_or_train(spark, corpus, trained, scratch, monkeypatch):
    path = os.path.join(scratch, "saved")
    classifier.save_model(trained.model, path)

    def no_training(*args, **kwargs):
        raise AssertionError("an existing model must be loaded, not retrained")

    monkeypatch.setattr(classifier, "train", no_training)
    loaded = classifier.load_or_train(spark, path, corpus)
    assert classifier.coefficients(loaded)[0] == classifier.coefficients(trained.model)[0]
    broken = os.path.join(scratch, "broken")
    os.makedirs(broken)
    with open(os.path.join(broken, "metadata"), "w") as f:
        f.write("not a model")
    with pytest.raises(Exception):
        classifier.load_or_train(spark, broken, corpus)


def test_load_or_train_trains_when_absent(spark, scratch):
    # made-up labelled rows, enough for a five-iteration fit
    rows = [(4 if i % 2 else 0, str(i), "Mon Jan 1 00:00:00 UTC 2026", "NO_QUERY", "user%d" % (i % 7),
             ("lovely great day %d" if i % 2 else "awful bad day %d") % (i % 5)) for i in range(80)]
    small = spark.createDataFrame(rows, "polarity int, id string, date string, query string, author string, tweet string")
    path = os.path.join(scratch, "fresh")
    model = classifier.load_or_train(spark, path, small, classifier.TrainParams(max_iter=5))
    assert os.path.exists(os.path.join(path, "metadata"))
    assert len(model.stages) == 4
