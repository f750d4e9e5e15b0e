"""Join text views with the events that the same requests sent to another topic.

Both records of a request carry the same event time, the view arrives first, and nothing else ties them together.
An event therefore belongs to the last view of its second that had arrived by then.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmur.operators.order import ROWS_PER_RANGE, deal_ranges
from murmur.session import stored


def _later(one: tuple | None, other: tuple | None) -> tuple | None:
    return max((v for v in (one, other) if v is not None), default=None)


def events_per_text(records: DataFrame, per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """tweet_id, event_type, n: how many events of each type belong to views of each text.

    ``records`` are distinct valid records: tweet_id (views), event_type (events), the event time ts and the arrival
    time timestamp. Of several views that arrived at once, the smallest tweet_id gets the event. Events without a
    view count under a null tweet_id.

    Records equal in both times are counted first. The rest is dealt to ranges of time, so a second with very many
    requests is split, and each range starts with the last view of the ranges before it.
    """
    moments = records.groupBy(
        F.unix_seconds("ts").alias("second"), F.unix_micros("timestamp").alias("arrival"), "event_type"
    ).agg(F.min("tweet_id").alias("tweet_id"), F.count(F.lit(1)).alias("n"))
    order = [F.col("second"), F.col("arrival"), F.col("event_type").asc_nulls_first()]
    view = F.when(F.col("event_type").isNull(), F.struct("second", "arrival", "tweet_id"))
    dealt = deal_ranges(stored(moments, "moments").withColumn("_view", view), order, per_range)

    last_views = sorted((r, tuple(v) if v else None) for r, v in dealt.groupBy("_range").agg(F.max("_view")).collect())
    before = accumulate([None, *(v for _, v in last_views)], _later)
    carried = records.sparkSession.createDataFrame(
        [(r, b) for (r, _), b in zip(last_views, before)],
        "_range int, _before struct<second: bigint, arrival: bigint, tweet_id: bigint>",
    )
    so_far = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = dealt.withColumn("_inside", F.last("_view", ignorenulls=True).over(so_far))
    seen = seen.where("event_type IS NOT NULL").join(F.broadcast(carried), "_range")  # one row per range
    last = F.coalesce("_inside", "_before")
    owner = F.when(last["second"] == F.col("second"), last["tweet_id"])
    return seen.groupBy(owner.alias("tweet_id"), "event_type").agg(F.sum("n").alias("n"))
