"""Serving queries of the dashboard: lists, top-k, lookups and chart series.

They read the latest committed tables. Top-k is ``orderBy(...).limit(k)`` kept
adjacent so Spark plans a TakeOrderedAndProject (a bounded heap per task, then a
merge of k rows per task) instead of a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmur.functions.text import capitalize_first, sentiment_label
from murmur.operators.order import add_sum_before

TOP_X = 10


def _with_position(df: DataFrame, order: list) -> DataFrame:
    """1-based place of each row of an already small, ordered frame."""
    return df.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def popularity_order(count_col: str) -> list:
    """Count descending (null last), author ignoring case (null first), then id."""
    return [
        F.col(count_col).desc_nulls_last(),
        F.lower(F.col("author")).asc_nulls_first(),
        F.col("tweet_id").asc(),
    ]


def all_tweets(tweets: DataFrame) -> DataFrame:
    """Every text of the dimension with its author, ordered by id."""
    return tweets.select("tweet_id", "tweet", "author").orderBy("tweet_id")


def tweet_by_id(tweets: DataFrame, tweet_id: int) -> DataFrame:
    """The dimension row of one id; no row when the id is unknown.

    The equality filter reaches the parquet scan, where row-group statistics
    skip most of the file.
    """
    return tweets.where(F.col("tweet_id") == F.lit(tweet_id).cast("bigint")).select(
        "tweet_id", "tweet", "author"
    ).limit(1)


def top_popular(totals: DataFrame, tweets: DataFrame, x: int = TOP_X, count_col: str = "count",
                extra: tuple[str, ...] = ("sentiment",)) -> DataFrame:
    """The x most viewed ids that have a dimension row, with author and picture.

    Inner join on tweet_id: ids without a dimension row are left out. Spark picks
    the join strategy by measured size (AQE), so the dimension is broadcast only
    when it is small enough.
    """
    dim = tweets.select("tweet_id", "author", "profile_picture_url")
    cols = ["tweet_id", *extra, count_col]
    order = popularity_order(count_col)
    top = totals.select(*cols).join(dim, "tweet_id", "inner").orderBy(*order).limit(x)
    return _with_position(top, order).select(
        "position", "tweet_id", *extra, count_col, "author", "profile_picture_url"
    )


def events_order() -> list:
    return [F.col("count").desc_nulls_last(), F.col("event_type").asc()]


def events_ranked(event_counts: DataFrame) -> DataFrame:
    """Stored event totals by count descending, ties by type."""
    ranked = add_sum_before(event_counts.select("event_type", "count"), events_order(), F.lit(1), "before")
    return ranked.select((F.col("before") + 1).cast("int").alias("position"), "event_type", "count")


def event_series(event_counts: DataFrame) -> DataFrame:
    """Chart series: display name (first letter upper-cased) and count, ranked."""
    return events_ranked(event_counts).select(
        "position", capitalize_first("event_type").alias("name"), "count"
    )


def capitalize_event_types(event_counts: DataFrame) -> DataFrame:
    """Display name of each stored event type."""
    return event_counts.select("event_type", capitalize_first("event_type").alias("display"))


def sentiment_labels(popular: DataFrame) -> DataFrame:
    """'positive' or 'negative' per stored text total."""
    return popular.select("tweet_id", sentiment_label("sentiment").alias("label"))


def orphan_totals(view_totals: DataFrame, popular: DataFrame, tweets: DataFrame) -> DataFrame:
    """Ids with views or a stored total but no dimension row.

    A full outer join of two per-id tables, then an anti join with the dimension
    ids; all three are keyed by tweet_id, so Spark can reuse one partitioning.
    """
    stored = popular.select("tweet_id", F.col("count").alias("stored_count"), F.lit(True).alias("_stored"))
    both = view_totals.select("tweet_id", "views").join(stored, "tweet_id", "full_outer")
    return both.join(tweets.select("tweet_id"), "tweet_id", "left_anti").select(
        "tweet_id", F.coalesce("views", F.lit(0)).cast("long").alias("views"), "stored_count"
    )


def serve_snapshot(tweets: DataFrame, popular: DataFrame, event_counts: DataFrame, x: int = TOP_X) -> dict[str, DataFrame]:
    """One page: all texts, the top x with sentiment labels, and the event series."""
    top = top_popular(popular, tweets, x).withColumn("label", sentiment_label("sentiment"))
    return {
        "tweets": all_tweets(tweets),
        "popular": top,
        "events": event_series(event_counts),
    }
