"""Decoding, quarantine, copies and re-encoding of tracking messages."""

import datetime as dt

from pyspark.sql import Row

from murmur.operators import decode
from murmur.schemas import MESSAGE_SCHEMA

TS = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _messages(spark, rows):
    """rows: (topic, partition, offset, value-as-text-or-bytes-or-None)."""
    data = []
    for topic, part, off, value in rows:
        raw = value.encode() if isinstance(value, str) else value
        data.append(Row(key=None, value=raw, topic=topic, partition=part, offset=off, timestamp=TS, timestampType=0))
    return spark.createDataFrame(data, MESSAGE_SCHEMA)


# made-up message values, some deliberately broken (bad JSON, wrong types, invalid UTF-8)
TEXT_CASES = [
    ('{"tweet_id":1,"tweet":"x","timestamp":1604325221}', (1, "x", 1604325221)),
    ('{"tweet_id":1,"tweet":"x","timestamp":1604325221.7}', None),
    ('{"tweet_id":1,"tweet":"x","timestamp":4102444800}', (1, "x", 4102444800)),
    ('{"tweet_id":"7","tweet":5,"timestamp":1}', None),
    ('{"tweet_id":1,"extra":2,"timestamp":0}', (1, None, 0)),
    ('{ "timestamp": 5, "tweet": "caf\\u00e9 \\n", "tweet_id": 2 }', (2, "café \n", 5)),
    ('{"tweet_id":3,"tweet":null,"timestamp":1772433524584}', (3, None, 1772433524584)),
    ('{"tweet_id":4,"tweet":{"a":1},"timestamp":1}', (4, None, 1)),
    ('{"tweet_id":99999999999999999999,"timestamp":1}', None),
    ('{"tweet_id":1e3,"timestamp":1}', None),
    ('{"tweet_id":9223372036854775807,"timestamp":-1}', (9223372036854775807, None, -1)),
    ("bad", None),
    ("[]", None),
    ("", None),
    (None, None),
    (b"\xff\xfe{", None),
]


def test_text_view_cases(spark):
    msgs = _messages(spark, [("tracking-tweets", 0, i, v) for i, (v, _) in enumerate(TEXT_CASES)])
    # far-future instants (milliseconds sent as seconds) do not fit Python datetimes
    views = decode.decode_text_views(msgs).selectExpr("offset", "tweet_id", "tweet", "unix_seconds(ts) AS s")
    got = {r.offset: r for r in views.collect()}
    bad = {r.offset: r.reason for r in decode.quarantine(msgs).collect()}
    for i, (value, want) in enumerate(TEXT_CASES):
        if want is None:
            assert i not in got and bad.get(i), value
        else:
            assert (got[i].tweet_id, got[i].tweet, got[i].s) == want, value
            assert i not in bad


def test_event_cases_and_exact_types(spark):
    # made-up event messages, some with deliberately wrong field types
    values = ['{"event_type":"clicked ","timestamp":1}', '{"event_type":"","timestamp":2}',
              '{"event_type":5,"timestamp":1}', '{"event_type":null,"timestamp":1}', '{"timestamp":1}',
              '{"event_type":"x","timestamp":"1"}', '{"event_type":"Clicked","timestamp":3,"path":"/a"}']
    msgs = _messages(spark, [("tracking-events", 1, i, v) for i, v in enumerate(values)])
    got = {r.offset: r.event_type for r in decode.decode_events(msgs).collect()}
    assert got == {0: "clicked ", 1: "", 6: "Clicked"}
    assert sorted(r.offset for r in decode.quarantine(msgs).collect()) == [2, 3, 4, 5]


def test_copies_count_once_and_resends_count_again(spark):
    v = '{"tweet_id":1,"tweet":"x","timestamp":10}'
    msgs = _messages(spark, [("tracking-tweets", 0, 5, v), ("tracking-tweets", 0, 5, v),
                             ("tracking-tweets", 0, 6, v), ("tracking-tweets", 1, 5, v),
                             ("tracking-heartbeat", 0, 5, "{}"), ("tracking-tweets", 0, 7, None),
                             ("tracking-tweets", 0, 7, None)])
    assert decode.decode_text_views(msgs).count() == 3
    assert decode.quarantine(msgs).count() == 1
    audit = {r.topic: r.asDict() for r in decode.topic_audit(msgs).collect()}
    assert audit["tracking-tweets"] == dict(topic="tracking-tweets", n_rows=6, n_records=4, n_copies=2, n_bad=1)
    assert audit["tracking-heartbeat"]["n_bad"] == 0


def test_time_does_not_depend_on_session_zone(spark):
    msgs = _messages(spark, [("tracking-events", 0, 0, '{"event_type":"a","timestamp":1604208600}'),
                             ("tracking-events", 0, 1, '{"event_type":"a","timestamp":1604212200}')])
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = decode.decode_events(msgs).selectExpr("unix_seconds(ts) AS s").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert sorted(r.s for r in rows) == [1604208600, 1604212200]


def test_republish_round_trip(spark):
    values = ['{"tweet_id":1,"tweet":"caf\\u00e9 \\ud83d\\ude00","timestamp":7}', '{"tweet_id":2,"timestamp":8}',
              '{"tweet_id":"3","timestamp":8}']
    msgs = _messages(spark, [("tracking-tweets", 0, i, v) for i, v in enumerate(values)]
                     + [("tracking-events", 0, 0, '{"timestamp":9,"event_type":"x"}')])
    out = decode.republish(msgs)
    assert out.count() == 3
    again = _messages(spark, [(r.topic, r.partition, r.offset, r.value) for r in out.collect()])
    a = sorted(decode.decode_text_views(msgs).collect())
    b = sorted(decode.decode_text_views(again).collect())
    assert a == b and a[0].tweet == "café 😀"
    assert decode.decode_events(again).first().event_type == "x"
    assert b'"tweet":null' in [r.value for r in out.collect() if r.offset == 1 and r.topic == "tracking-tweets"][0]


def test_write_and_read_messages_round_trip(spark, scratch):
    from murmur.sources.messages import read_messages, write_messages

    msgs = _messages(spark, [("tracking-events", 0, 0, '{"event_type":"a","timestamp":1}')])
    write_messages(msgs, f"{scratch}/out")
    back = read_messages(spark, f"{scratch}/out")
    assert [r.value for r in back.collect()] == [r.value for r in msgs.collect()]


def test_corpus_csv_reads_with_declared_schema(spark, scratch):
    from murmur.sources.tables import read_corpus

    # made-up corpus lines, no header; the second has an unparsable polarity
    path = f"{scratch}/corpus.csv"
    with open(path, "w") as f:
        f.write('"0","1","Fri May 30 22:03:48 PDT 2025","NO_QUERY","ann","sad day"\n')
        f.write('"x","2","Fri May 30 22:03:49 PDT 2025","NO_QUERY","bob","happy, very"\n')
    rows = read_corpus(spark, path).collect()
    assert [r.polarity for r in rows] == [0, None]
    assert rows[1].tweet == "happy, very"


def test_text_after_the_object_makes_a_message_invalid(spark):
    # values made up for the test
    good = b' {"tweet_id": 1, "timestamp": 1} \n'
    bad = [b'{"tweet_id":1,"timestamp":1} junk', b'{"tweet_id":1,"timestamp":1}{"tweet_id":1,"timestamp":1}',
           b'{"tweet_id":1,"timestamp":1}}', b'{"tweet_id":1,"timestamp":1},{}', b'{"tweet_id":1,"timestamp":1}],[',
           b'{"tweet_id":1,"timestamp":1},"end of value"', b'{"tweet_id":1,"timestamp":1},1],[{}']
    rows = [("tracking-tweets", 0, k, value) for k, value in enumerate([good, *bad])]
    messages = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")
    assert [r.offset for r in decode.decode_text_views(messages).collect()] == [0]
    quarantined = decode.quarantine(messages).collect()
    assert sorted((r.offset, r.reason) for r in quarantined) == [(k, "value is not JSON") for k in range(1, 8)]
    assert [r.offset for r in decode.decode_records(messages).where("reason IS NULL").collect()] == [0]
    assert decode.topic_audit(messages).first()["n_bad"] == 7
