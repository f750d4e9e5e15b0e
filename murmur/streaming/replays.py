"""Drop replayed copies of records from a stream, remembering offsets as intervals.

A record is named by topic, partition and offset. Offsets have hardly any gaps, so those already seen form a few
intervals, which grow together as late records fill the holes between them. The state of a partition thus stays small
however many records it has had, and no record needs to arrive in order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from murmur.schemas import TEXT_TOPIC

# A block of offsets has a state of its own, so one busy partition is spread over tasks.
BLOCK_OFFSETS = 1_000_000
STATE = "intervals binary"


def new_offsets(seen: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the first row of each offset outside ``seen``, and the intervals with those offsets.

    ``seen`` has one row (first, last) per interval, in order and with a gap between any two.
    """
    distinct, places = np.unique(offsets, return_index=True)
    interval = np.searchsorted(seen[:, 0], distinct, side="right") - 1
    new = interval < 0
    new[~new] = distinct[~new] > seen[interval[~new], 1]
    added = distinct[new]
    bounds = np.concatenate([seen, np.stack([added, added], axis=1)])
    bounds = bounds[np.argsort(bounds[:, 0], kind="stable")]
    opens = np.ones(len(bounds), bool)
    opens[1:] = bounds[1:, 0] > bounds[:-1, 1] + 1
    closes = np.append(opens[1:], True)[: len(bounds)]
    return np.sort(places[new]), np.stack([bounds[opens, 0], bounds[closes, 1]], axis=1)


def keep_new(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Pass on the records of one block that have not been seen."""
    seen = np.frombuffer(state.get[0], np.int64).reshape(-1, 2) if state.exists else np.empty((0, 2), np.int64)
    for batch in batches:
        places, seen = new_offsets(seen, batch["offset"].to_numpy(np.int64))
        yield batch.iloc[places].drop(columns="block")
    state.update((seen.tobytes(),))


def drop_replays(records: DataFrame) -> DataFrame:
    """The records of a stream of ``decode_records`` without copies of earlier ones, whatever order they arrive in."""
    ok = F.col("reason").isNull()
    # Plain numbers keep all 64 bits on their way through the operator; which of them are null follows from the reason.
    plain = records.withColumns({
        "tweet_id": F.coalesce("tweet_id", F.lit(0)),
        "ts": F.coalesce(F.unix_micros("ts"), F.lit(0)),
        "block": F.floor(F.col("offset") / BLOCK_OFFSETS),
    })
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in plain.drop("block").schema.fields)
    kept = plain.groupBy("topic", "partition", "block").applyInPandasWithState(keep_new, fields, STATE, "append", "NoTimeout")
    return kept.withColumns({
        "tweet_id": F.when(ok & (F.col("topic") == TEXT_TOPIC), F.col("tweet_id")),
        "ts": F.when(ok, F.timestamp_micros("ts")),
    })
