"""Each batch job against its SQL form run on DuckDB over the same tables."""

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from murmur.plans import batch
from murmur.plans.sql_forms import QUARANTINE_KEYS_SQL

TABLES = ("messages", "corpus", "tweets", "popular", "event_counts")


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        raise AssertionError("timestamps must be compared as epoch numbers")
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x) for x in row)


def spark_rows(df):
    cols = [F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, TimestampType) else F.col(f.name)
            for f in df.schema.fields]
    return sorted((tuple(_norm(v) for v in r) for r in df.select(*cols).collect()), key=_key)


def duck_rows(con, sql):
    kinds = con.execute(f"DESCRIBE SELECT * FROM ({sql})").fetchall()
    cols = [f'epoch_us("{name}")' if typ.startswith("TIMESTAMP") else f'"{name}"' for name, typ, *_ in kinds]
    rows = con.execute(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall()
    return [n for n, *_ in kinds], sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return folder, con


def test_quarantine_keys_match_sql_form(spark, tables):
    folder, con = tables
    got = spark_rows(batch.quarantine_messages(spark, folder).drop("reason"))
    assert got == duck_rows(con, QUARANTINE_KEYS_SQL)[1]
    assert all(r.reason for r in batch.quarantine_messages(spark, folder).select("reason").collect())
