"""Jobs of the sentiment model: corpus split, features, training, evaluation, scoring."""

from __future__ import annotations

import hashlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from murmur.functions.text import clean_text, sentiment_label
from murmur.operators import classifier, counts, decode, features, serve, trends
from murmur.operators.merge import VersionedTable
from murmur.operators.metrics import binary_metrics
from murmur.plans import common
from murmur.plans.batch import tweet_view_totals
from murmur.session import new_run_dir, stored, table_path, work_dir

PARAMS = classifier.TrainParams()


# Corpus ---------------------------------------------------------------------

def _kept_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.tokenized(features.filter_corpus(common.corpus(spark, tables_dir)))


def corpus_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """id, polarity, split for every kept corpus row."""
    kept = features.filter_corpus(common.corpus(spark, tables_dir))
    return features.hash_split(kept.select("id", "polarity"), "id", PARAMS.test_pct, PARAMS.seed).select(
        "id", "polarity", "split"
    )


def corpus_class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.class_distribution(corpus_split(spark, tables_dir))


def vocabulary_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 32768 most frequent terms of the whole kept corpus."""
    return features.vocabulary(_kept_tokens(spark, tables_dir), PARAMS.vocab_size).select(
        "term", "term_count", "doc_count", "position"
    )


def _idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    stats = stored(features.term_stats(_kept_tokens(spark, tables_dir)), "term-stats")
    documents = stats.where("term IS NULL").first()
    vocab = features.top_terms(stats, PARAMS.vocab_size)
    return features.idf_weights(vocab, documents["doc_count"] if documents else 0, PARAMS.min_doc_freq)


def idf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document frequency and IDF of each vocabulary term (cut-off 5)."""
    return _idf(spark, tables_dir)


def _tweet_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.tokenized(
        common.tweets(spark, tables_dir).where(F.col("tweet").isNotNull())
        .select("tweet_id", clean_text("tweet").alias("clean")),
        "clean",
    )


def term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary term counts per dimension text."""
    vocab = features.vocabulary(_kept_tokens(spark, tables_dir), PARAMS.vocab_size)
    return features.term_frequencies(_tweet_tokens(spark, tables_dir), vocab, "tweet_id")


def tfidf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """tf * corpus-fitted idf per dimension text and vocabulary term."""
    idf = stored(_idf(spark, tables_dir), "idf")
    tf = features.term_frequencies(_tweet_tokens(spark, tables_dir), idf, "tweet_id")
    return features.tfidf(tf, idf, "tweet_id")


def binary_metrics_fixed_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluation of a fixed stand-in score: (token count mod 10) / 10."""
    docs = features.with_label(_kept_tokens(spark, tables_dir))
    score = (F.size("tokens") % 10) / 10.0
    scored = docs.select("label", score.alias("score")).withColumn(
        "prediction", F.when(F.col("score") >= 0.5, 1.0).otherwise(0.0)
    )
    return binary_metrics(scored, "label", "score", "prediction")


# Model ----------------------------------------------------------------------

def _fingerprint(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files, found = fs.listFiles(p, True), []
    while files.hasNext():
        status = files.next()
        found.append(f"{status.getPath()}|{status.getLen()}|{status.getModificationTime()}")
    key = "\n".join([*sorted(found), PARAMS.fingerprint()])
    return hashlib.sha1(key.encode()).hexdigest()[:16]


def model_path(spark: SparkSession, tables_dir: str) -> str:
    """Where the model trained on this corpus is saved (one per corpus version)."""
    corpus_path = table_path(tables_dir, "corpus")
    return f"{work_dir(spark)}/models/sentiment-{_fingerprint(spark, corpus_path)}"


def sentiment_model(spark: SparkSession, tables_dir: str) -> PipelineModel:
    """The saved model for this corpus, trained and saved on first use."""
    return classifier.load_or_train(spark, model_path(spark, tables_dir), common.corpus(spark, tables_dir), PARAMS)


def train_sentiment_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the training side, evaluate on the test side, save (replacing)."""
    result = classifier.train(common.corpus(spark, tables_dir), PARAMS)
    classifier.save_model(result.model, model_path(spark, tables_dir))
    result.prepared.unpersist()  # the metrics come from a stored table
    return result.metrics.select(
        F.lit(result.n_train).cast("long").alias("n_train"),
        F.lit(result.n_test).cast("long").alias("n_test"),
        "auc", "accuracy", "weighted_precision", "weighted_recall",
    )


def tune_sentiment_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Choose the penalty by cross-validation, and save the model retrained with it beside the default one."""
    tuning = classifier.tune(common.corpus(spark, tables_dir), params=PARAMS)
    corpus_version = _fingerprint(spark, table_path(tables_dir, "corpus"))
    classifier.save_model(tuning.model, f"{work_dir(spark)}/models/tuned-{corpus_version}")
    rows = [(p, auc, p == tuning.chosen, tuning.test_auc if p == tuning.chosen else None) for p, auc in tuning.aucs.items()]
    return spark.createDataFrame(rows, "penalty double, auc double, chosen boolean, test_auc double")


def load_or_train_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream-job entry step; reports where the model lives and its size."""
    path = model_path(spark, tables_dir)
    model = sentiment_model(spark, tables_dir)
    vocab, _, _ = classifier.coefficients(model)
    schema = StructType([StructField("model_path", StringType()), StructField("n_terms", IntegerType()),
                         StructField("stages", IntegerType())])
    return spark.createDataFrame([(path, len(vocab), len(model.stages))], schema)


def holdout_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-side rows scored by the model fitted on the training side."""
    model = sentiment_model(spark, tables_dir)
    test = classifier.prepare_corpus(common.corpus(spark, tables_dir), PARAMS).where(F.col("split") == "test")
    return classifier.predict(model, test).select("id", "label", "probability", "prediction")


def holdout_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return binary_metrics(holdout_predictions(spark, tables_dir), "label", "probability", "prediction")


def score_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability and prediction of every dimension text with a text."""
    model = sentiment_model(spark, tables_dir)
    tweets = common.tweets(spark, tables_dir).where(F.col("tweet").isNotNull()).select("tweet_id", "tweet")
    return classifier.score_texts(tweets, model).select("tweet_id", "probability", "prediction")


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions of a freshly fitted model and of its saved-and-loaded copy."""
    result = classifier.train(common.corpus(spark, tables_dir), PARAMS)
    result.prepared.unpersist()
    model = result.model
    path = new_run_dir(spark, "model-copy")
    classifier.save_model(model, path)
    loaded = classifier.load_model(path)
    tweets = common.tweets(spark, tables_dir).where(F.col("tweet").isNotNull()).select("tweet_id", "tweet")
    before = classifier.score_texts(tweets, model).select("tweet_id", F.col("prediction").alias("prediction_before"))
    after = classifier.score_texts(tweets, loaded).select("tweet_id", F.col("prediction").alias("prediction_after"))
    return before.join(after, "tweet_id").withColumn(
        "same", F.col("prediction_before").eqNullSafe(F.col("prediction_after"))
    )


def logistic_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight of each vocabulary term, plus one intercept row (term null, position 0)."""
    vocab, weights, intercept = classifier.coefficients(sentiment_model(spark, tables_dir))
    rows = [(None, 0, intercept)] + [(t, i + 1, float(w)) for i, (t, w) in enumerate(zip(vocab, weights))]
    schema = StructType([StructField("term", StringType()), StructField("position", IntegerType()),
                         StructField("weight", DoubleType())])
    return spark.createDataFrame(rows, schema)


# Scored counts --------------------------------------------------------------

def tweet_totals_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per id with the sentiment of the text of its earliest window."""
    model = sentiment_model(spark, tables_dir)
    views = decode.decode_text_views(common.messages(spark, tables_dir))
    per_id = stored(counts.earliest_window_text(views), "text-totals")
    scored = classifier.score_texts(per_id, model, "first_text")
    return scored.select(
        "tweet_id", "views", (F.col("prediction") == 1.0).alias("sentiment")
    )


def scored_text_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per one-minute window, id and text, with the model's prediction."""
    model = sentiment_model(spark, tables_dir)
    views = decode.decode_text_views(common.messages(spark, tables_dir))
    groups = stored(counts.window_counts(views, ["tweet_id", "tweet"]), "text-windows")
    return classifier.score_texts(groups, model, "tweet").select(
        "window_start", "window_end", "tweet_id", "tweet", "n", "prediction"
    )


def top_popular_with_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten viewed texts of the log with a positive/negative label."""
    model = sentiment_model(spark, tables_dir)
    tweets = common.tweets(spark, tables_dir)
    top = stored(serve.top_popular(tweet_view_totals(spark, tables_dir), tweets, count_col="views", extra=()), "top-texts")
    texts = top.join(tweets.select("tweet_id", "tweet"), "tweet_id", "left")
    return classifier.score_texts(texts, model, "tweet").select(
        "position", "tweet_id", "views", "author", sentiment_label("prediction").alias("label")
    ).orderBy("position")


def tag_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hashtag and mention: views of texts that name it, and how many of them are positive."""
    model = sentiment_model(spark, tables_dir)
    views = decode.decode_text_views(common.messages(spark, tables_dir))
    texts = counts.key_totals(views, ["tweet_id", "tweet"]).where(F.size(trends.tags_of("tweet")) > 0)
    return trends.tag_totals(classifier.score_texts(stored(texts, "tagged-texts"), model))


def trending_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day the ten texts whose views grew most over the day before, labelled positive or negative."""
    model = sentiment_model(spark, tables_dir)
    tweets = common.tweets(spark, tables_dir).select("tweet_id", "tweet")
    views = decode.decode_text_views(common.messages(spark, tables_dir), text=False, carry=("timestamp",))
    known = views.join(tweets.select("tweet_id"), "tweet_id", "left_semi")
    top = stored(trends.fastest_growing(known, serve.TOP_X), "trending")
    return classifier.score_texts(top.join(tweets, "tweet_id"), model).select(
        "day", "position", "tweet_id", "views", "growth", sentiment_label("prediction").alias("label")
    )


def refresh_popular_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored totals with the current model's sentiment, committed as a new version of the table.

    An id without a text in the dimension keeps its stored sentiment.
    """
    model = sentiment_model(spark, tables_dir)
    texts = common.tweets(spark, tables_dir).select("tweet_id", "tweet")
    store = VersionedTable(spark, new_run_dir(spark, "popular-refreshed"), base=common.popular(spark, tables_dir))

    def refresh(state: DataFrame) -> DataFrame:
        scored = classifier.score_texts(state.join(texts, "tweet_id", "left"), model)
        sentiment = F.coalesce(F.col("prediction") == 1.0, "sentiment")
        return scored.select("tweet_id", sentiment.alias("sentiment"), "count")

    store.apply(0, refresh)
    return store.latest()
