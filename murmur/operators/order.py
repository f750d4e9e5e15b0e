"""Running sums over a global order, without sorting a whole table in one task.

The rows are dealt to ranges of the order, each range is summed on its own, and the few range totals give what
lies before each range. Ranks are running sums of ones.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmur.session import stored

ROWS_PER_RANGE = 1_000_000


def deal_ranges(df: DataFrame, order: list[Column], per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Add ``_range``, the number of the range of ``order`` that a row is in, and store the rows.

    A range has about ``per_range`` rows, and rows equal in ``order`` share one. Every later step sees the same ranges.
    """
    ranges = max(1, -(-df.count() // per_range))
    return stored(df.repartitionByRange(ranges, *order).withColumn("_range", F.spark_partition_id()), "ordered")


def add_sum_before(df: DataFrame, order: list[Column], value: Column, name: str, per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Add ``name``: the sum of the integer ``value`` over all rows that come earlier in ``order``.

    The order should tell all rows apart: rows equal in it come in any order.
    """
    dealt = deal_ranges(df.withColumn("_value", value.cast("long")), order, per_range)
    totals = sorted(dealt.groupBy("_range").agg(F.sum("_value")).collect())
    before = accumulate((total or 0 for _, total in totals), initial=0)
    offsets = df.sparkSession.createDataFrame([(r, b) for (r, _), b in zip(totals, before)], "_range int, _before long")
    earlier = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum("_value").over(earlier), F.lit(0))
    summed = dealt.withColumn("_inside", inside).join(F.broadcast(offsets), "_range")  # one row per range
    return summed.select(*[F.col(f"`{c}`") for c in df.columns], (F.col("_before") + F.col("_inside")).alias(name))
