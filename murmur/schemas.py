"""Declared schemas of every input and stored table. Nothing is inferred."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Topic names of the two tracking streams.
TEXT_TOPIC = "tracking-tweets"
EVENT_TOPIC = "tracking-events"
TRACKING_TOPICS = (TEXT_TOPIC, EVENT_TOPIC)

# Envelope of one message as a Kafka source (or a file copy of it) delivers it.
MESSAGE_SCHEMA = StructType(
    [
        StructField("key", BinaryType(), True),
        StructField("value", BinaryType(), True),
        StructField("topic", StringType(), True),
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("timestamp", TimestampType(), True),
        StructField("timestampType", IntegerType(), True),
    ]
)

# Labelled training corpus, a headerless CSV: polarity 0 negative, 2 neutral, 4 positive.
CORPUS_SCHEMA = StructType(
    [
        StructField("polarity", IntegerType(), True),
        StructField("id", StringType(), True),
        StructField("date", StringType(), True),
        StructField("query", StringType(), True),
        StructField("author", StringType(), True),
        StructField("tweet", StringType(), True),
    ]
)

# Text dimension: one row per text id.
TWEET_SCHEMA = StructType(
    [
        StructField("tweet_id", LongType(), False),
        StructField("tweet", StringType(), True),
        StructField("author", StringType(), True),
        StructField("profile_picture_url", StringType(), True),
    ]
)

# Declared column lengths of the dimension, in Unicode code points.
TWEET_MAX_LENGTHS = {"tweet": 280, "author": 30, "profile_picture_url": 1000}

# Stored per-text totals.
POPULAR_SCHEMA = StructType(
    [
        StructField("tweet_id", LongType(), False),
        StructField("sentiment", BooleanType(), True),
        StructField("count", LongType(), True),
    ]
)

# Stored per-event-type totals.
EVENT_COUNTS_SCHEMA = StructType(
    [
        StructField("event_type", StringType(), False),
        StructField("count", LongType(), True),
    ]
)

# Decoded text view and event, as the decoders return them.
TEXT_VIEW_SCHEMA = StructType(
    [
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("tweet_id", LongType(), True),
        StructField("tweet", StringType(), True),
        StructField("ts", TimestampType(), True),
    ]
)

EVENT_SCHEMA = StructType(
    [
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("event_type", StringType(), True),
        StructField("ts", TimestampType(), True),
    ]
)
