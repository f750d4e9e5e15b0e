"""Own audits checked against brute force over the odd-rows table."""

import json
import os

import pyarrow.parquet as pq

from murmur.plans import batch


def _brute_delays(path):
    seen, out = set(), {}
    for r in pq.read_table(path).to_pylist():
        key = (r["topic"], r["partition"], r["offset"])
        if key in seen or r["topic"] not in ("tracking-tweets", "tracking-events"):
            continue
        seen.add(key)
        try:
            j = json.loads(r["value"].decode("utf-8"))
        except (AttributeError, UnicodeDecodeError, ValueError):
            continue
        if not isinstance(j, dict) or type(j.get("timestamp")) is not int:
            continue
        if r["topic"] == "tracking-tweets" and type(j.get("tweet_id")) is not int:
            continue
        if r["topic"] == "tracking-events" and type(j.get("event_type")) is not str:
            continue
        delay = r["timestamp"].timestamp() - j["timestamp"]
        n, late, mx = out.get(r["topic"], (0, 0, float("-inf")))
        out[r["topic"]] = (n + 1, late + (delay > 60), max(mx, delay))
    return out


def test_arrival_delay_profile_matches_brute_force(spark, data_root):
    folder = os.path.join(data_root, "odd")
    want = _brute_delays(os.path.join(folder, "messages.parquet"))
    got = {r.topic: r for r in batch.arrival_delay_profile(spark, folder).collect()}
    assert set(got) == set(want)
    for topic, (n, late, mx) in want.items():
        assert got[topic].n_records == n and got[topic].n_late == late
        assert abs(got[topic].max_delay_s - mx) < 1e-3
        assert got[topic].p50_delay_s <= got[topic].p99_delay_s <= got[topic].max_delay_s
