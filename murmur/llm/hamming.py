"""Exact nearest binary codes by multi-index hashing.

A 64-bit code is cut into four segments, and every block of stored codes is indexed by the value of
each segment. A query looks up its own segments first, then all values one bit away, then two, and
so on. A code that differs in d bits has a segment that differs in at most d / 4, so the search of a
query ends once its k-th best verified distance lies within what the visited radii prove complete.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS = 64
SEGMENTS, SEGMENT_BITS = 4, 16
BLOCK_CODES = 1 << 16
BLOCK_QUERIES = 1 << 14


def sign_code(vector: Column) -> Column:
    """A 64-bit code: bit i is set where value i of the vector is above zero; null and missing values are not.

    A vector with more than 64 values raises an error, since a code of its beginning would give wrong neighbours.
    """
    one = F.lit(1).cast("long")
    bits = F.transform(
        F.slice(vector, 1, BITS), lambda v, i: F.when(v > 0, F.call_function("shiftleft", one, i)).otherwise(F.lit(0))
    )
    too_long = F.raise_error(F.concat(F.lit("a code holds 64 values, the vector has "), F.size(vector).cast("string")))
    return F.when(F.size(vector) > BITS, too_long.cast("long")).when(vector.isNotNull(), F.aggregate(bits, F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b)))


@lru_cache(maxsize=None)
def flips(radius: int) -> np.ndarray:
    """All segment values with ``radius`` set bits."""
    return np.array([sum(1 << b for b in chosen) for chosen in combinations(range(SEGMENT_BITS), radius)], np.int64)


class SegmentIndex:
    """Distinct codes, findable by the value of each segment."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.segments = codes.view("<u2").reshape(-1, SEGMENTS).astype(np.int64)
        self.order = [np.argsort(column, kind="stable") for column in self.segments.T]
        self.starts = [
            np.concatenate([[0], np.cumsum(np.bincount(column, minlength=1 << SEGMENT_BITS))]) for column in self.segments.T
        ]

    def nearest(self, query: np.uint64, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and distances of all codes up to the k-th best distance, ties included."""
        parts = np.array([query]).view("<u2").astype(np.int64)
        seen = np.zeros(len(self.codes), bool)
        places, distances = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for radius in range(SEGMENT_BITS + 1):
            for segment in range(SEGMENTS):
                values = parts[segment] ^ flips(radius)
                low, high = self.starts[segment][values], self.starts[segment][values + 1]
                sizes = high - low
                total = int(sizes.sum())
                if total:
                    at = np.arange(total) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)
                    new = self.order[segment][at]
                    new = new[~seen[new]]
                    seen[new] = True
                    places = np.concatenate([places, new])
                    distances = np.concatenate([distances, np.bitwise_count(self.codes[new] ^ query).astype(np.int64)])
                complete = SEGMENTS * radius + segment  # every code this near has been seen
                if len(distances) >= k and np.partition(distances, k - 1)[k - 1] <= complete:
                    within = distances <= np.partition(distances, k - 1)[k - 1]
                    return places[within], distances[within]
        return places, distances


def nearest_codes(rows: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k nearest rows of each query by Hamming distance: (query_id, rank, neighbor_id, distance).

    Both tables have id and code; a row is no neighbour of its own id, and equal distances are ordered by id.
    Rows and queries with a null id or code take no part. With fewer than k other rows all are returned.
    Equal codes are searched once: a code keeps its k + 1 smallest ids, which are all that can be needed.
    """
    rows, queries = (t.select("id", "code").where("id IS NOT NULL AND code IS NOT NULL") for t in (rows, queries))
    first = Window.partitionBy("code").orderBy("id")
    owners = rows.distinct().withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1)
    codes = owners.groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    wanted = queries.select("code").distinct()

    row_blocks = -(-rows.count() // BLOCK_CODES) or 1
    query_blocks = -(-queries.count() // BLOCK_QUERIES) or 1
    own_block = F.pmod(F.xxhash64("code"), F.lit(row_blocks)).cast("int")
    query_block = F.pmod(F.xxhash64("code"), F.lit(query_blocks)).cast("int")
    every_row_block = F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1)))
    every_query_block = F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))
    stored_side = codes.select("code", "ids", own_block.alias("row_block"), every_query_block.alias("query_block"))
    asking_side = wanted.select("code", query_block.alias("query_block"), every_row_block.alias("row_block"))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(held):
            index, ids = SegmentIndex(held["code"].to_numpy(np.int64).view(np.uint64)), held["ids"].to_numpy()
            for code in asked["code"].to_numpy(np.int64):
                places, distances = index.nearest(code.view(np.uint64), k + 1)
                best = sorted((int(d), int(i)) for p, d in zip(places, distances) for i in ids[p])[: k + 1]
                found += [(code, i, d) for d, i in best]
        return pd.DataFrame(found, columns=["code", "neighbor_id", "distance"])

    by = ["query_block", "row_block"]
    found = asking_side.groupBy(by).cogroup(stored_side.groupBy(by)).applyInPandas(
        search, "code long, neighbor_id long, distance int"
    )
    best = F.slice(F.sort_array(F.collect_list(F.struct("distance", "neighbor_id"))), 1, k + 1)
    answers = found.groupBy("code").agg(best.alias("best"))
    others = F.slice(F.filter("best", lambda b: b["neighbor_id"] != F.col("query_id")), 1, k)
    ranked = queries.distinct().withColumnRenamed("id", "query_id").join(answers, "code").select("query_id", F.posexplode(others))
    return ranked.select("query_id", (F.col("pos") + 1).alias("rank"), "col.neighbor_id", "col.distance")
