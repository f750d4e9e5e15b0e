"""Batch jobs over the message log and the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions.text import clean_text, label_from_polarity, tokenize
from murmur.operators import counts, decode, serve
from murmur.operators.features import filter_corpus
from murmur.operators.merge import ACCUMULATE, REPLACE, VersionedTable, merge_counts
from murmur.plans import common
from murmur.session import new_run_dir, table_path
from murmur.sources.messages import write_messages
from murmur.sources.tables import load_tweet_dimension as _load_dimension


# Decoding -------------------------------------------------------------------

def decode_text_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct valid text views of the message log."""
    return decode.decode_text_views(common.messages(spark, tables_dir))


def decode_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct valid events of the message log."""
    return decode.decode_events(common.messages(spark, tables_dir))


def quarantine_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undecodable tracking records with a reason, written to their own folder."""
    out = new_run_dir(spark, "quarantine")
    decode.quarantine(common.messages(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def topic_record_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, records, copies and undecodable records per topic."""
    return decode.topic_audit(common.messages(spark, tables_dir))


def republish_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical re-encoding of every valid record, written to a folder for replay."""
    out = new_run_dir(spark, "republished")
    write_messages(decode.republish(common.messages(spark, tables_dir)), out, mode="overwrite")
    return spark.read.parquet(out)


def attach_tweet_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct text view with the dimension's text and author (left join)."""
    views = decode.decode_text_views(common.messages(spark, tables_dir), text=False)
    dim = common.tweets(spark, tables_dir).select(
        "tweet_id", F.col("tweet").alias("dim_tweet"), "author"
    )
    return views.join(dim, "tweet_id", "left").select(
        "partition", "offset", "tweet_id", "ts", "dim_tweet", "author"
    )


# Counting -------------------------------------------------------------------

def text_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per one-minute window, text id and text."""
    views = decode.decode_text_views(common.messages(spark, tables_dir))
    return counts.window_counts(views, ["tweet_id", "tweet"])


def event_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per one-minute window and event type."""
    events = decode.decode_events(common.messages(spark, tables_dir))
    return counts.window_counts(events, ["event_type"])


def event_sliding_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per ten-minute window sliding by five minutes, per type."""
    events = decode.decode_events(common.messages(spark, tables_dir))
    return counts.window_counts(events, ["event_type"], width="10 minutes", slide="5 minutes")


def text_sliding_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per ten-minute window sliding by five minutes, per text id."""
    views = decode.decode_text_views(common.messages(spark, tables_dir), text=False)
    return counts.window_counts(views, ["tweet_id"], width="10 minutes", slide="5 minutes")


def event_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per type over the whole log (the event sink's delta)."""
    events = decode.decode_events(common.messages(spark, tables_dir))
    return counts.key_totals(events, ["event_type"])


def tweet_view_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per text id over the whole log (the text sink's delta)."""
    views = decode.decode_text_views(common.messages(spark, tables_dir), text=False)
    return counts.key_totals(views, ["tweet_id"], name="views")


def top_popular_from_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most viewed texts of the log that have a dimension row."""
    totals = tweet_view_totals(spark, tables_dir)
    return serve.top_popular(totals, common.tweets(spark, tables_dir), count_col="views", extra=())


def orphan_view_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids with views or stored totals but no dimension row."""
    return serve.orphan_totals(
        tweet_view_totals(spark, tables_dir),
        common.popular(spark, tables_dir),
        common.tweets(spark, tables_dir),
    )


# Serving --------------------------------------------------------------------

def all_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serve.all_tweets(common.tweets(spark, tables_dir))


def top_popular_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serve.top_popular(common.popular(spark, tables_dir), common.tweets(spark, tables_dir))


def events_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serve.events_ranked(common.event_counts(spark, tables_dir))


def event_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serve.event_series(common.event_counts(spark, tables_dir))


def capitalize_event_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serve.capitalize_event_types(common.event_counts(spark, tables_dir))


def sentiment_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serve.sentiment_labels(common.popular(spark, tables_dir))


def tweet_by_id(spark: SparkSession, tables_dir: str, tweet_id: int | None = None) -> DataFrame:
    """Dimension row of one id; by default the smallest id of the dimension."""
    tweets = common.tweets(spark, tables_dir)
    if tweet_id is None:
        tweet_id = tweets.agg(F.min("tweet_id")).first()[0]
    return serve.tweet_by_id(tweets, tweet_id)


def load_tweet_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the dimension (key and lengths) and publish it as a table."""
    target = new_run_dir(spark, "dimension")
    return _load_dimension(spark, table_path(tables_dir, "tweets"), target)


# Text -----------------------------------------------------------------------

def clean_tweet_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return common.tweets(spark, tables_dir).select("tweet_id", clean_text("tweet").alias("clean"))


def tokenize_tweet_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        common.tweets(spark, tables_dir)
        .where(F.col("tweet").isNotNull())
        .select("tweet_id", tokenize(clean_text("tweet")).alias("tokens"))
    )


def tweet_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    cleaned = (
        common.tweets(spark, tables_dir)
        .where(F.col("tweet").isNotNull())
        .select("tweet_id", clean_text("tweet").alias("clean"))
    )
    return cleaned.select(
        "tweet_id",
        F.size(tokenize("clean")).cast("int").alias("n_tokens"),
        F.char_length("clean").cast("int").alias("n_chars"),
    )


# Corpus ---------------------------------------------------------------------

def corpus_filtered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete, non-neutral corpus rows with compat-cleaned text."""
    return filter_corpus(common.corpus(spark, tables_dir))


def corpus_size_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read, kept, and kept per class, in one pass over the corpus."""
    c = common.corpus(spark, tables_dir)
    complete = F.lit(True)
    for name in c.columns:
        complete = complete & F.col(name).isNotNull()
    kept = complete & F.col("polarity").isin(0, 4)
    return c.agg(
        F.count(F.lit(1)).alias("n_read"),
        F.sum(kept.cast("long")).alias("n_kept"),
        F.sum((kept & (F.col("polarity") == 0)).cast("long")).alias("n_negative"),
        F.sum((kept & (F.col("polarity") == 4)).cast("long")).alias("n_positive"),
    ).select(*[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n)
               for n in ("n_read", "n_kept", "n_negative", "n_positive")])


def label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed label per polarity value (null included) with its row count."""
    return (
        common.corpus(spark, tables_dir)
        .groupBy("polarity")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("polarity", label_from_polarity("polarity").alias("label"), "n")
    )


# Merges into the stored tables -----------------------------------------------

def _merge_into(spark: SparkSession, name: str, base: DataFrame, delta: DataFrame, keys: list[str],
                mode: str, keep: list[str], batch_id: int = 0) -> DataFrame:
    """Apply one batch to a versioned copy of a stored table; applying it again under the same id changes nothing."""
    store = VersionedTable(spark, new_run_dir(spark, name), base=base)

    def merge(state: DataFrame) -> DataFrame:
        return merge_counts(state, delta, keys, mode, batch_count="n", keep=keep)

    store.apply(batch_id, merge)
    return store.latest()


def upsert_popular_accumulate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored popular totals plus the log's per-id views, as one replay-safe batch."""
    delta = tweet_view_totals(spark, tables_dir).withColumnRenamed("views", "n")
    merged = _merge_into(spark, "popular-accumulate", common.popular(spark, tables_dir), delta,
                         ["tweet_id"], ACCUMULATE, ["sentiment"])
    return merged.select("tweet_id", "sentiment", "count")


def upsert_event_counts_accumulate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored event totals plus the log's per-type events, as one replay-safe batch."""
    delta = event_totals(spark, tables_dir)
    merged = _merge_into(spark, "event-counts-accumulate", common.event_counts(spark, tables_dir), delta,
                         ["event_type"], ACCUMULATE, [])
    return merged.select("event_type", "count")


def merge_popular_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored popular totals with the counts of the log's ids replaced by their views."""
    delta = tweet_view_totals(spark, tables_dir).withColumnRenamed("views", "n")
    merged = _merge_into(spark, "popular-replace", common.popular(spark, tables_dir), delta,
                         ["tweet_id"], REPLACE, ["sentiment"])
    return merged.select("tweet_id", "sentiment", "count")


def serve_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One page snapshot as a single frame with a ``section`` column:
    'tweets' (all texts by id), 'popular' (top ten with labels) and 'events'
    (display names and counts, ranked)."""
    page = serve.serve_snapshot(common.tweets(spark, tables_dir), common.popular(spark, tables_dir),
                                common.event_counts(spark, tables_dir))
    tweets = page["tweets"].select(
        F.lit("tweets").alias("section"), F.lit(None).cast("int").alias("position"), "tweet_id", "tweet",
        "author", F.lit(None).cast("string").alias("name"), F.lit(None).cast("bigint").alias("count"),
        F.lit(None).cast("string").alias("label"), F.lit(None).cast("string").alias("profile_picture_url"))
    popular = page["popular"].select(
        F.lit("popular").alias("section"), "position", "tweet_id", F.lit(None).cast("string").alias("tweet"),
        "author", F.lit(None).cast("string").alias("name"), "count", "label", "profile_picture_url")
    events = page["events"].select(
        F.lit("events").alias("section"), "position", F.lit(None).cast("bigint").alias("tweet_id"),
        F.lit(None).cast("string").alias("tweet"), F.lit(None).cast("string").alias("author"), "name", "count",
        F.lit(None).cast("string").alias("label"), F.lit(None).cast("string").alias("profile_picture_url"))
    return tweets.unionByName(popular).unionByName(events)


# Own audits --------------------------------------------------------------------

def arrival_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tracking topic: valid records, records later than one minute (what a
    one-minute watermark would drop) and delay percentiles, to choose a watermark."""
    records = decode.distinct_records(decode.decode_records(common.messages(spark, tables_dir), carry=("timestamp",)))
    return counts.arrival_delays(records)


def author_view_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per author over the whole log: texts of each author in the
    dimension, texts with views, and total views (authors compared exactly)."""
    totals = tweet_view_totals(spark, tables_dir)
    dim = common.tweets(spark, tables_dir).select("tweet_id", "author")
    return (
        dim.join(totals, "tweet_id", "left")
        .groupBy("author")
        .agg(
            F.count(F.lit(1)).alias("n_texts"),
            F.count("views").alias("n_viewed"),
            F.coalesce(F.sum("views"), F.lit(0)).cast("long").alias("views"),
        )
    )
