"""Table access shared by the named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from murmur.schemas import CORPUS_SCHEMA, EVENT_COUNTS_SCHEMA, POPULAR_SCHEMA, TWEET_SCHEMA
from murmur.session import table_path
from murmur.sources.messages import read_messages
from murmur.sources.tables import read_corpus, read_table


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_messages(spark, table_path(tables_dir, "messages"))


def corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_corpus(spark, table_path(tables_dir, "corpus"))


def tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "tweets"), TWEET_SCHEMA)


def popular(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "popular"), POPULAR_SCHEMA)


def event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "event_counts"), EVENT_COUNTS_SCHEMA)


__all__ = ["messages", "corpus", "tweets", "popular", "event_counts", "CORPUS_SCHEMA"]
