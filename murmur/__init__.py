"""murmur: popularity and sentiment of short texts on Spark.

The library turns a log of tracking messages (text views and usage events) into
per-window and per-key counts, scores texts with a logistic-regression sentiment
model trained on a labelled corpus, keeps exact per-key totals in replay-safe
versioned tables, and answers the lookups a dashboard needs. Every operator is a
DataFrame -> DataFrame function, so the same code runs in batch and in Structured
Streaming.
"""

__all__ = ["schemas", "session"]
