"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write a table to the shared folder and read it back, which also cuts its lineage."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connect(edges: DataFrame, path: str) -> DataFrame:
    """Map every node that has an edge (a, b) to the smallest node it can reach: rows (a, b), none for that node itself.

    Each step first ties a node's larger neighbours to its smallest one, then ties its smaller
    neighbours together, until only stars are left. No step gathers a node's neighbours in memory.
    """
    edges, before = edges.where("a <> b").select("a", "b"), None
    for step in count():
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(smaller.union(lowest).toDF("a", "b").distinct(), f"{path}/step-{step}")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges
        before = state
