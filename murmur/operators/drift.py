"""How far the texts people view have moved from what a sentiment model learned."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.functions.text import clean_text, tokenize
from murmur.operators.classifier import TEXT_COL, coefficients, predict
from murmur.session import stored


def unknown_tokens(texts: DataFrame, model: PipelineModel) -> DataFrame:
    """One row for each token of the cleaned texts that is not in the model's vocabulary, beside the other columns."""
    terms, _, _ = coefficients(model)
    known = texts.sparkSession.createDataFrame([(t,) for t in terms], "token string")
    others = [c for c in texts.columns if c != TEXT_COL]
    tokens = texts.select(*others, F.explode(tokenize(TEXT_COL)).alias("token"))
    return tokens.join(F.broadcast(known), "token", "left_anti")  # as many terms as the vocabulary size allows


def unknown_share(texts: DataFrame, model: PipelineModel) -> float | None:
    """Unknown tokens over all tokens of the cleaned texts; None if there are no tokens."""
    tokens = texts.agg(F.sum(F.size(tokenize(TEXT_COL)))).first()[0]
    return unknown_tokens(texts.select(TEXT_COL), model).count() / tokens if tokens else None


def daily_drift(views: DataFrame, model: PipelineModel) -> DataFrame:
    """Per UTC day of the event time: views, tokens, unknown_tokens and positive_views.

    ``views`` has one row per view: tweet, ts and the arrival time timestamp. Views without a text, and those dated after
    their arrival, are left out. Equal texts of a day are counted first, then tokenized and scored once.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ts") / 86400).cast("int"))
    dated = views.where("tweet IS NOT NULL AND ts <= timestamp").select(day.alias("day"), clean_text("tweet").alias(TEXT_COL))
    texts = stored(dated.groupBy("day", TEXT_COL).agg(F.count(F.lit(1)).alias("n")), "daily-texts")
    positive = F.when(F.col("prediction") == 1.0, F.col("n")).otherwise(0)
    totals = predict(model, texts).groupBy("day").agg(
        F.sum("n").alias("views"),
        F.sum(F.col("n") * F.size(tokenize(TEXT_COL))).alias("tokens"),
        F.sum(positive).alias("positive_views"),
    )
    unknown = unknown_tokens(texts, model).groupBy("day").agg(F.sum("n").alias("unknown_tokens"))
    return totals.join(unknown, "day", "left").select(
        "day", "views", "tokens", F.coalesce("unknown_tokens", F.lit(0).cast("long")).alias("unknown_tokens"), "positive_views"
    )
