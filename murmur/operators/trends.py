"""What people look at: tags with their sentiment, and texts that gain views from day to day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmur.functions.text import strip_urls


def tags_of(text: str) -> Column:
    """The distinct hashtags and mentions of a text in lower case, links left out."""
    found = F.regexp_extract_all(strip_urls(text), F.lit("([#@][A-Za-z0-9_]+)"))
    return F.array_distinct(F.transform(found, lambda tag: F.lower(tag)))


def tag_totals(scored: DataFrame) -> DataFrame:
    """tag, views, texts and positive_views from rows with tweet_id, tweet, n (views) and prediction.

    Views are summed per tag and text id first, so that a common tag is spread over many tasks.
    """
    named = scored.select("tweet_id", "n", "prediction", F.explode(tags_of("tweet")).alias("tag"))
    positive = F.when(F.col("prediction") == 1.0, F.col("n")).otherwise(0)
    per_text = named.groupBy("tag", "tweet_id").agg(F.sum("n").alias("views"), F.sum(positive).alias("positive"))
    return per_text.groupBy("tag").agg(
        F.sum("views").alias("views"), F.count(F.lit(1)).alias("texts"), F.sum("positive").alias("positive_views")
    )


def fastest_growing(views: DataFrame, top: int) -> DataFrame:
    """Per UTC day the ids whose views grew most over the day before: day, position, tweet_id, views, growth.

    ``views`` has one row per view: tweet_id, its event time ts and its arrival time timestamp. A view
    dated after its arrival belongs to no known day and is left out. Equal growth is ordered by id.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ts") / 86400).cast("int"))
    daily = views.where("ts <= timestamp").groupBy(day.alias("day"), "tweet_id").agg(F.count(F.lit(1)).alias("views"))
    days = Window.partitionBy("tweet_id").orderBy("day")
    day_before = F.lag("day").over(days) == F.date_sub("day", 1)
    grown = daily.withColumn("growth", F.col("views") - F.when(day_before, F.lag("views").over(days)).otherwise(0))
    best = Window.partitionBy("day").orderBy(F.desc("growth"), "tweet_id")
    ranked = grown.where("growth > 0").withColumn("position", F.row_number().over(best)).where(F.col("position") <= top)
    return ranked.select("day", "position", "tweet_id", "views", "growth")
