"""Interactions, influence, drift and topics, against plain Python."""

import collections
import datetime as dt
import random
import re

import numpy as np
import pytest

from murmur.operators import decode, interactions, network


def at(second, micro=0):
    return dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=second, microseconds=micro)


@pytest.mark.parametrize("per_range", [1, 3, 1000])
def test_events_go_to_the_last_view_before_them(spark, per_range):
    rng = random.Random(3)
    rows = [(rng.choice([None, 7, 8, 9]), at(rng.randrange(3)), at(10, rng.randrange(12))) for _ in range(80)]
    rows = [(tweet, None if tweet else rng.choice(["", "clicked"]), ts, arrival) for tweet, ts, arrival in rows]
    want = collections.Counter()
    for tweet, kind, ts, arrival in rows:
        if kind is not None:
            views = [(-v[3].timestamp(), v[0]) for v in rows if v[0] and v[2] == ts and v[3] <= arrival]
            want[min(views)[1] if views else None, kind] += 1
    records = spark.createDataFrame(rows, "tweet_id long, event_type string, ts timestamp, timestamp timestamp")
    found = interactions.events_per_text(records, per_range).collect()
    assert {(r.tweet_id, r.event_type): r.n for r in found} == want


def test_mentions(spark):
    rows = [("Ann", "@bob @BOB x@host.org @@cy @ann http://h.io/@no (@d_1)"), ("ann", "@Bob"), (None, "@bob"), ("eve", None), ("bob", "@é")]
    links = network.mention_links(spark.createDataFrame(rows, "author string, tweet string"))
    assert sorted(map(tuple, links.collect())) == [("ann", "bob"), ("ann", "cy"), ("ann", "d_1")]


def plain_ranks(links):
    handles = sorted({h for link in links for h in link})
    place, n = {h: i for i, h in enumerate(handles)}, len(handles)
    step = np.zeros((n, n))
    for source, target in links:
        step[place[target], place[source]] = 1
    degrees = step.sum(axis=0)
    step = np.where(degrees > 0, step / np.maximum(degrees, 1), 1 / max(n, 1))
    ranks = np.linalg.solve(np.eye(n) - 0.85 * step, np.full(n, 0.15 / max(n, 1)))
    return dict(zip(handles, ranks))


@pytest.mark.parametrize("links", [
    [],
    [("a", "b")],
    [("a", "b"), ("c", "b"), ("b", "d"), ("a", "e"), ("e", "b"), ("b", "a"), ("f", "g")],
])
def test_influence_solves_the_rank_equation(spark, links):
    found = network.influence(spark.createDataFrame(links, "source string, target string"), 1e-4).collect()
    assert {r.handle: r.rank for r in found} == pytest.approx(plain_ranks(links), rel=1e-3)
    assert {r.handle: r.mentioned_by for r in found} == {r.handle: sum(t == r.handle for _, t in links) for r in found}
