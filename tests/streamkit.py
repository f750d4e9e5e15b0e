"""Helpers that lay message files out for file-stream tests."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from murmur.schemas import MESSAGE_SCHEMA

ARROW_SCHEMA = pa.schema([
    ("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
    ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32()),
])


def write_batches(folder: str, batches: list, start_index: int = 0) -> list[str]:
    """Write each batch (an arrow table or a list of row dicts) as one parquet file
    with strictly rising modification times, so a file stream reads them in order."""
    os.makedirs(folder, exist_ok=True)
    paths = []
    base = 1_700_000_000
    for i, batch in enumerate(batches, start=start_index):
        table = batch if isinstance(batch, pa.Table) else pa.Table.from_pylist(batch, schema=ARROW_SCHEMA)
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(table.cast(ARROW_SCHEMA), path)
        os.utime(path, (base + 10 * i, base + 10 * i))
        paths.append(path)
    return paths


def split_table(path: str, parts: int) -> list[pa.Table]:
    """Cut a message table into ``parts`` consecutive slices (log order kept)."""
    table = pq.read_table(path)
    size = -(-table.num_rows // parts)
    return [table.slice(i * size, size) for i in range(parts)]


def text_view(offset: int, tweet_id: int, epoch: int, tweet: str | None = "x", partition: int = 0) -> dict:
    body = '{"tweet_id":%d,"tweet":%s,"timestamp":%d}' % (
        tweet_id, "null" if tweet is None else '"%s"' % tweet, epoch)
    return dict(key=None, value=body.encode(), topic="tracking-tweets", partition=partition, offset=offset,
                timestamp=dt.datetime.fromtimestamp(epoch, dt.timezone.utc), timestampType=0)


def event(offset: int, event_type: str, epoch: int, partition: int = 0) -> dict:
    body = '{"event_type":"%s","timestamp":%d}' % (event_type, epoch)
    return dict(key=None, value=body.encode(), topic="tracking-events", partition=partition, offset=offset,
                timestamp=dt.datetime.fromtimestamp(epoch, dt.timezone.utc), timestampType=0)


__all__ = ["MESSAGE_SCHEMA", "write_batches", "split_table", "text_view", "event"]


def rows(df):
    """Sorted rows with timestamps as epoch microseconds (far-future instants do
    not fit Python datetimes)."""
    from pyspark.sql import functions as F
    from pyspark.sql.types import TimestampType

    cols = [F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, TimestampType) else F.col(f.name)
            for f in df.schema.fields]
    return sorted(df.select(*cols).collect(), key=lambda r: tuple((v is None, v) for v in r))
