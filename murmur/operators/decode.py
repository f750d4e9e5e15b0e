"""Route, decode, de-duplicate and quarantine tracking messages; re-encode them.

A message is one row of the envelope schema (topic, partition, offset, value,
...). Copies of one record (equal topic, partition and offset, as a replay after
a restart produces) count once; a message re-sent under a new offset counts
again. Decoding happens row by row on the executors before the
de-duplication shuffle, so that shuffle only carries the few decoded columns
(and raw bytes for undecodable records only).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.functions import json as J
from murmur.schemas import EVENT_TOPIC, TEXT_TOPIC, TRACKING_TOPICS

RECORD_KEY = ["topic", "partition", "offset"]


def _parse(df: DataFrame) -> DataFrame:
    """Add the parsed value; later steps read its fields and never parse again."""
    parsed = df.withColumn("_parsed", J.parse_wrapped(F.col("value")))
    return parsed.withColumn("_v", J.unwrap(F.col("_parsed"), F.col("value")))


def _typed(parsed: DataFrame, keep: list[str], fields: dict[str, Column]) -> DataFrame:
    """Columns ``keep`` and the computed ``fields`` of each row.

    The fields come out of ``inline``, which filters cannot cross. A filter on them
    therefore reads the finished values instead of taking a copy of the JSON parse
    down to the scan.
    """
    return parsed.select(*keep, F.inline(F.array(F.struct(*[c.alias(n) for n, c in fields.items()]))))


def _text_fields(v: Column) -> dict[str, Column]:
    return {
        "tweet_id": J.integer_field(v, "tweet_id"),
        "tweet": J.string_field(v, "tweet"),
        "epoch": J.integer_field(v, "timestamp"),
    }


def _event_fields(v: Column) -> dict[str, Column]:
    return {
        "event_type": J.string_field(v, "event_type"),
        "epoch": J.integer_field(v, "timestamp"),
    }


def _checked(messages: DataFrame, keep: list[str], text: bool = False) -> DataFrame:
    """Columns ``keep``, value, the typed fields of both topics, and the reason why a tracking record cannot be decoded.

    The reason is null for valid records and for other topics. It reads the finished fields, and only a record
    that misses one is asked whether it is an object at all. The tweet comes only with ``text``.
    """
    parsed = _parse(messages.select(*keep, "value"))
    topic, value = F.col("topic"), F.col("value")
    own = {"tweet_id": TEXT_TOPIC, "tweet": TEXT_TOPIC, "event_type": EVENT_TOPIC}
    fields = _text_fields(F.col("_v")) | _event_fields(F.col("_v"))
    if not text:
        del fields["tweet"]
    fields = {name: F.when(topic == own[name], field) if name in own else field for name, field in fields.items()}
    found = _typed(parsed, [*keep, "value", "_v"], fields)
    field_bad = (
        F.when((topic == TEXT_TOPIC) & F.col("tweet_id").isNull(), "tweet_id missing or not an integer")
        .when((topic == EVENT_TOPIC) & F.col("event_type").isNull(), "event_type missing or not a string")
        .when(F.col("epoch").isNull(), "timestamp missing or not an integer")
        .when(~J.in_timestamp_range(F.col("epoch")), "timestamp out of range")
    )
    no_object = (
        F.when(value.isNull(), "null value")
        .when(F.length(value) == 0, "empty value")
        .when(~F.is_valid_utf8(value), "value is not UTF-8")
        .when(F.col("_v").isNull(), "value is not JSON")
        .when(~F.schema_of_variant("_v").startswith("OBJECT"), "JSON value is not an object")
    )
    reason = F.when(topic.isin(*TRACKING_TOPICS) & field_bad.isNotNull(), F.coalesce(no_object, field_bad))
    return found.withColumn("reason", reason).drop("_v")


def distinct_records(df: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per record: copies with an equal key collapse to one.

    Copies of a record are byte-identical, so their decoded columns are equal
    too, and de-duplicating on all columns equals de-duplicating on the key.
    ``distinct()`` plans a hash aggregate (no aggregate buffers, so string
    columns do not force a sort-based aggregate) with a map-side partial stage;
    its shuffle is keyed by columns that include the unique offset, so it
    spreads evenly.
    """
    if key is not None and not set(key) <= set(df.columns):
        raise ValueError(f"record key {key} not among {df.columns}")
    return df.distinct()


def decode_records(messages: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Decode every tracking record in one parse, before any shuffle.

    Columns: topic, partition, offset, tweet_id, tweet, event_type, ts, reason,
    value. reason is null for a valid record; value (the raw bytes) is kept only
    for invalid ones, so a later de-duplication shuffle moves the few decoded
    columns rather than whole messages. ``carry`` names envelope columns to keep
    (such as the broker timestamp).
    """
    topic, ok = F.col("topic"), F.col("reason").isNull()
    found = _checked(messages.where(topic.isin(*TRACKING_TOPICS)), [*RECORD_KEY, *carry], text=True)
    return found.select(
        *RECORD_KEY, *carry,
        *[F.when(ok, F.col(name)).alias(name) for name in ("tweet_id", "tweet", "event_type")],
        F.when(ok, F.timestamp_seconds("epoch")).alias("ts"),
        "reason",
        F.when(~ok, F.col("value")).alias("value"),
    )


def text_views_of(records: DataFrame) -> DataFrame:
    """Valid text views of decoded records: partition, offset, tweet_id, tweet, ts."""
    return records.where((F.col("topic") == TEXT_TOPIC) & F.col("reason").isNull()).select(
        "partition", "offset", "tweet_id", "tweet", "ts"
    )


def events_of(records: DataFrame) -> DataFrame:
    """Valid events of decoded records: partition, offset, event_type, ts."""
    return records.where((F.col("topic") == EVENT_TOPIC) & F.col("reason").isNull()).select(
        "partition", "offset", "event_type", "ts"
    )


def quarantine_of(records: DataFrame) -> DataFrame:
    """Invalid records: topic, partition, offset, value, reason."""
    return records.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "value", "reason")


def decode_text_views(
    messages: DataFrame, dedupe: bool = True, text: bool = True, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Valid text views: partition, offset, tweet_id, tweet, ts.

    Valid means the value is UTF-8 JSON, one object and nothing after it, with an
    integer tweet_id and an integer timestamp (epoch seconds). tweet is the JSON
    string, else null. ts does not depend on the session time zone.

    Each message is parsed once, and invalid ones leave before the de-duplication
    shuffle. With ``text=False`` the text is neither decoded nor shuffled (the column
    is left out), for jobs that only count views. ``carry`` names envelope columns to keep.
    """
    fields = _text_fields(F.col("_v"))
    if not text:
        del fields["tweet"]
    parsed = _parse(messages.where(F.col("topic") == TEXT_TOPIC).select("partition", "offset", *carry, "value"))
    out = _typed(parsed, ["partition", "offset", *carry], fields)
    out = out.where(F.col("tweet_id").isNotNull() & J.in_timestamp_range(F.col("epoch")))
    if dedupe:
        out = distinct_records(out, ["partition", "offset"])
    return out.select(
        "partition", "offset", *carry, "tweet_id", *(["tweet"] if text else []), F.timestamp_seconds("epoch").alias("ts")
    )


def decode_events(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Valid events: partition, offset, event_type (exactly as sent), ts."""
    parsed = _parse(messages.where(F.col("topic") == EVENT_TOPIC).select("partition", "offset", "value"))
    out = _typed(parsed, ["partition", "offset"], _event_fields(F.col("_v")))
    out = out.where(F.col("event_type").isNotNull() & J.in_timestamp_range(F.col("epoch")))
    if dedupe:
        out = distinct_records(out, ["partition", "offset"])
    return out.select("partition", "offset", "event_type", F.timestamp_seconds("epoch").alias("ts"))


def quarantine(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Tracking records that cannot be decoded: topic, partition, offset, value, reason.

    Other topics are ignored. Every distinct tracking record is either a valid
    text view, a valid event, or a row here. Only bad records reach the
    de-duplication shuffle.
    """
    tracked = messages.where(F.col("topic").isin(*TRACKING_TOPICS))
    out = _checked(tracked, RECORD_KEY).where(F.col("reason").isNotNull()).select(*RECORD_KEY, "value", "reason")
    return distinct_records(out) if dedupe else out


def topic_audit(messages: DataFrame) -> DataFrame:
    """Per topic: rows read, distinct records, replayed copies, undecodable records.

    One pass: records are de-duplicated on (topic, partition, offset) keeping the
    copy count, then summed per topic.
    """
    per_record = (
        _checked(messages, RECORD_KEY)
        .select(*RECORD_KEY, F.col("reason").isNotNull().alias("bad"))
        .groupBy(*RECORD_KEY)
        .agg(F.count(F.lit(1)).alias("copies"), F.max("bad").alias("bad"))
    )
    return (
        per_record.groupBy("topic")
        .agg(
            F.sum("copies").alias("n_rows"),
            F.count(F.lit(1)).alias("n_records"),
            F.sum(F.col("bad").cast("long")).alias("n_bad"),
        )
        .select(
            "topic", "n_rows", "n_records",
            (F.col("n_rows") - F.col("n_records")).alias("n_copies"), "n_bad",
        )
    )


def encode_text_views(views: DataFrame) -> DataFrame:
    """Canonical JSON message of each text view: topic, partition, offset, value.

    value holds exactly tweet_id, tweet (JSON null when null) and timestamp.
    """
    body = F.struct(
        F.col("tweet_id"), F.col("tweet"), F.unix_seconds(F.col("ts")).alias("timestamp")
    )
    return views.select(
        F.lit(TEXT_TOPIC).alias("topic"), "partition", "offset",
        F.to_json(body, {"ignoreNullFields": "false"}).cast("binary").alias("value"),
    )


def encode_events(events: DataFrame) -> DataFrame:
    """Canonical JSON message of each event: event_type and timestamp."""
    body = F.struct(F.col("event_type"), F.unix_seconds(F.col("ts")).alias("timestamp"))
    return events.select(
        F.lit(EVENT_TOPIC).alias("topic"), "partition", "offset",
        F.to_json(body, {"ignoreNullFields": "false"}).cast("binary").alias("value"),
    )


def republish(messages: DataFrame) -> DataFrame:
    """Every distinct valid record of both tracking topics, re-encoded canonically."""
    return encode_text_views(decode_text_views(messages)).unionByName(
        encode_events(decode_events(messages))
    )
