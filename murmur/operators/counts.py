"""Event-time window counts and per-key totals.

Windows are epoch-aligned and half-open, [window_start, window_end). A tumbling
window has slide == width; a sliding window puts each row into width/slide
windows. Counting is a hash aggregate with a partial (map-side) stage, so a hot
key (one text with a tenth of all views) is pre-summed in every task before the
shuffle and never lands whole on one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def window_column(ts: str, width: str = "1 minute", slide: str | None = None) -> Column:
    """Spark's time window struct(start, end) for a width and optional slide."""
    if slide is None or slide == width:
        return F.window(ts, width)
    return F.window(ts, width, slide)


def seconds(duration: str) -> int | None:
    """Length of a duration such as '5 minutes'; None for others, which have no fixed length or several parts."""
    lengths = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}
    number, _, unit = duration.strip().partition(" ")
    length = lengths.get(unit.strip().removesuffix("s"))
    return int(number) * length if length and number.isdecimal() else None


def has_panes(width: str, slide: str | None) -> bool:
    """True when windows are made of whole slides, so that counts per slide add up to counts per window."""
    whole, part = seconds(width), seconds(slide or width)
    return bool(whole and part and whole > part and whole % part == 0)


def windows_of_panes(panes: DataFrame, keys: Sequence[str], width: str, slide: str) -> DataFrame:
    """Add up the counts of panes (windows as long as ``slide``) to those of the sliding windows that hold them."""
    return (
        panes.groupBy(F.window("window_start", width, slide).alias("window"), *keys)
        .agg(F.sum("n").alias("n"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *keys, "n")
    )


def window_counts(
    df: DataFrame,
    keys: Sequence[str],
    ts: str = "ts",
    width: str = "1 minute",
    slide: str | None = None,
    watermark: str | None = None,
) -> DataFrame:
    """Rows per (window, *keys): window_start, window_end, *keys, n.

    Works on batch and streaming frames. In batch, sliding windows are added up from
    counts per slide, so rows are not copied for each window that holds them. With
    ``watermark`` set, a streaming query may evict closed windows and drop rows that
    arrive too late.
    """
    if watermark is not None:
        df = df.withWatermark(ts, watermark)
    if not df.isStreaming and has_panes(width, slide):
        return windows_of_panes(window_counts(df, keys, ts, slide), keys, width, slide)
    return (
        df.groupBy(window_column(ts, width, slide).alias("window"), *keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *keys, "n")
    )


def key_totals(df: DataFrame, keys: Sequence[str], count_col: str | None = None, name: str = "n") -> DataFrame:
    """Total per key: the number of rows, or the sum of ``count_col`` when given."""
    agg = F.count(F.lit(1)) if count_col is None else F.sum(count_col)
    return df.groupBy(*keys).agg(agg.alias(name))


def earliest_window_text(views: DataFrame, key: str = "tweet_id", width: str = "1 minute") -> DataFrame:
    """Per key: views and the text seen in its earliest window.

    Within the earliest window a non-null text wins over null, and the smallest
    text among several, so the choice does not depend on row order or batching.
    One hash aggregate; min over a struct has a partial stage, so it is skew-safe.
    """
    first = F.struct(
        F.col("window_start"), F.col("tweet").isNull().alias("text_missing"), F.col("tweet")
    )
    return (
        views.withColumn("window_start", window_column("ts", width).getField("start"))
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("views"), F.min(first).alias("first"))
        .select(key, "views", F.col("first.window_start").alias("first_window"),
                F.col("first.tweet").alias("first_text"))
    )


def arrival_delays(records: DataFrame, arrival: str = "timestamp", late_after_s: int = 60) -> DataFrame:
    """Per topic: how late valid records arrive after their event time.

    ``records`` are decoded records carrying the broker arrival time. Delay is
    arrival minus event time in seconds. The percentiles come from Spark's
    bounded quantile sketch (percentile_approx), so no topic's delays are ever
    gathered in one place; counts are exact.
    """
    delay = (F.unix_micros(F.col(arrival)) - F.unix_micros(F.col("ts"))) / 1e6
    valid = records.where(F.col("reason").isNull()).select("topic", delay.alias("delay"))
    q = F.percentile_approx("delay", [0.5, 0.99], 10_000)
    return valid.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum((F.col("delay") > late_after_s).cast("long")).alias("n_late"),
        q.getItem(0).alias("p50_delay_s"),
        q.getItem(1).alias("p99_delay_s"),
        F.max("delay").alias("max_delay_s"),
    )
