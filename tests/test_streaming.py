"""Streaming jobs: late rows per profile, stream equals batch, restart and replay."""

import os
import random

import numpy as np
import pytest

from murmur.operators import classifier, counts, decode
from murmur.plans import common
from murmur.sources.messages import read_messages
from murmur.streaming.replays import new_offsets
from tests.streamkit import rows, split_table, text_view, write_batches

B = 1604325240  # 2020-11-02 13:54:00 UTC
DRAIN = {"availableNow": True}


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def _stream(spark, folder):
    return read_messages(spark, folder, stream=True, max_files_per_trigger=1)


def _late_case_files(folder):
    batches = [[text_view(0, 1, B), text_view(1, 1, B + 1)], [text_view(2, 1, B + 600)],
               [text_view(3, 1, B + 3)], [text_view(4, 1, B + 4)]]
    write_batches(folder, batches)


def _by_window(df):
    return {r.window_start.strftime("%H:%M"): r.n for r in df.collect()}


@pytest.fixture(scope="module")
def log_files(sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("log"))
    parts = split_table(os.path.join(sf001, "messages.parquet"), 4)
    return folder, parts


@pytest.fixture(scope="module")
def small_model(spark, sf0001):
    corpus = common.corpus(spark, sf0001)
    return classifier.train(corpus, classifier.TrainParams(max_iter=10)).model


def test_offsets_are_remembered_as_intervals():
    rng = random.Random(6)
    for _ in range(200):
        seen, known = np.empty((0, 2), np.int64), set()
        for _ in range(rng.randrange(1, 12)):
            offsets = [rng.randrange(60) for _ in range(rng.randrange(0, 15))]
            places, seen = new_offsets(seen, np.array(offsets, np.int64))
            fresh = [k for k, o in enumerate(offsets) if o not in known and o not in offsets[:k]]
            known |= set(offsets)
            assert places.tolist() == fresh
            assert {o for first, last in seen for o in range(first, last + 1)} == known
            assert len(seen) == sum(o - 1 not in known for o in known)
