"""Helpers that several operators share: hold-outs, bounded samples, conversations in order."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEWEST_ROWS = 20


def remainder(doc_id: str, parts: int) -> Column:
    """crc32 of the id's decimal text, modulo ``parts``; a null id gives 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts, F.lit(0))


def sample_per_class(df: DataFrame, label: str, per_class: int, most_rows: int) -> DataFrame:
    """About ``per_class`` rows of each label, chosen by a hash of doc_id.

    Where that would be more than ``most_rows`` in all, each label gives fewer, but still ``FEWEST_ROWS``
    if it has them. The result never has more than twice the rows so allowed.
    """
    sizes = df.groupBy(label).count().collect()
    per_class = min(per_class, max(FEWEST_ROWS, most_rows // max(1, len(sizes))))
    shares = F.from_json(F.lit(json.dumps({str(r[label]): per_class / r["count"] for r in sizes})), "map<string,double>")
    draw = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    return df.where(draw < F.try_element_at(shares, F.col(label).cast("string"))).limit(2 * per_class * len(sizes))


def in_order(turns: DataFrame) -> DataFrame:
    """Conversations one after another, each whole and with its turns in order: conv_id, turn, role, text.

    Null turns come first, null roles and texts become empty, and rows without a conv_id are one conversation.
    """
    words = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    rows = turns.select("conv_id", F.col("turn").cast("long"), *words)
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")


def rows_to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
