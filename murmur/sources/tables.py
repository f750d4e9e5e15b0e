"""Readers of the corpus and of stored tables, and the dimension load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from murmur.schemas import CORPUS_SCHEMA, TWEET_MAX_LENGTHS, TWEET_SCHEMA


def read_corpus(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The labelled corpus with its declared six-column schema, never inferred.

    A headerless CSV is the source format; a parquet copy (faster: vectorized,
    prunes columns) is read with the same schema.
    """
    fmt = fmt or ("csv" if path.endswith(".csv") else "parquet")
    reader = spark.read.schema(CORPUS_SCHEMA)
    if fmt == "csv":
        return reader.option("header", "false").option("mode", "PERMISSIVE").csv(path)
    return reader.format(fmt).load(path)


def read_table(spark: SparkSession, path: str, schema: StructType | None = None, fmt: str = "parquet") -> DataFrame:
    """A stored table; with a schema the columns are cast to its declared types."""
    df = spark.read.format(fmt).load(path)
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class DimensionError(ValueError):
    """The dimension violates its primary key or declared lengths."""


def dimension_violations(tweets: DataFrame) -> DataFrame:
    """One-row summary of key and length violations of the text dimension.

    A single aggregation pass: null keys, repeated keys (rows minus distinct
    keys) and values longer than declared, counted in code points.
    """
    checks = [
        F.sum(F.col("tweet_id").isNull().cast("long")).alias("null_keys"),
        (F.count(F.lit(1)) - F.count_distinct("tweet_id")).alias("extra_rows"),
    ]
    for name, limit in TWEET_MAX_LENGTHS.items():
        checks.append(F.sum((F.char_length(name) > limit).cast("long")).alias(f"too_long_{name}"))
    return tweets.agg(*checks)


def validate_dimension(tweets: DataFrame) -> None:
    """Raise DimensionError unless every key is present and unique and every
    length within its limit."""
    row = dimension_violations(tweets).first()
    bad = {k: v for k, v in row.asDict().items() if v}
    if bad:
        raise DimensionError(f"text dimension rejected: {bad}")


def load_tweet_dimension(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Validate the text dimension and publish it as a parquet table.

    Nothing is written when validation fails. The published table is returned
    as read back from ``target``.
    """
    tweets = read_table(spark, source, TWEET_SCHEMA)
    validate_dimension(tweets)
    tweets.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
