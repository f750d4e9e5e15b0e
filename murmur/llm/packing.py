"""Pack tokenized documents into fixed-length training sequences by best-two-fit.

A sequence is first filled greedily with the longest pieces that still fit. Then its
smallest piece gives way to two waiting pieces if those fill the widened gap more
tightly. Pieces are dealt by a hash into groups of bounded size, which are packed
independently; a group wastes at most part of its last few sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from murmur.llm.vocab import library_encoder

SEQUENCE_TOKENS = 2048
GROUP_PIECES = 8192


def cut_lengths(n_tokens: int, capacity: int) -> list[int]:
    """Lengths of a document's pieces: full ones, with any shorter one first."""
    first = n_tokens % capacity
    return [first] * bool(first) + [capacity] * (n_tokens // capacity)


def tokenized_pieces(
    docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = 0, with_ids: bool = False
) -> DataFrame:
    """Encode each whole text, append ``end_id``, and cut only documents longer than ``capacity``.

    One row per piece: doc_id, piece (from 0), start (the document's tokens before it), length,
    ids_crc32, and with ``with_ids`` the ids themselves as little-endian unsigned 32-bit integers.
    A null or empty text is the single token ``end_id``. Other columns of ``docs`` are not read.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = library_encoder(tokenizer), end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                ids, start = encoder(text) + end, 0
                for piece, length in enumerate(cut_lengths(len(ids) // 4, capacity)):
                    own = ids[4 * start : 4 * (start + length)]
                    rows.append((doc, piece, start, length, zlib.crc32(own)) + (own,) * with_ids)
                    start += length
            columns = [c.split()[0] for c in schema.split(", ")]
            yield pd.DataFrame(rows, columns=columns)
        encoder.words.clear()  # the worker process goes on to other tasks, which need the room

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(encode, schema)


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign pieces of 1 to ``capacity`` tokens to sequences: (sequence number, offset) by piece."""
    order = np.argsort(lengths, kind="stable")
    waiting = np.bincount(lengths, minlength=capacity + 1)
    next_piece = np.concatenate([[0], np.cumsum(waiting)])[:-1]
    sizes = np.arange(capacity + 1)
    fitting = np.maximum.accumulate(np.where(waiting > 0, sizes, 0))  # longest waiting piece of at most that size
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)

    def take(size: int) -> None:
        nonlocal fitting
        waiting[size] -= 1
        if not waiting[size]:
            fitting = np.maximum.accumulate(np.where(waiting > 0, sizes, 0))

    left, number = len(lengths), 0
    while left:
        chosen, gap = [], capacity
        while gap and fitting[gap]:
            chosen.append(int(fitting[gap]))
            gap -= chosen[-1]
            take(chosen[-1])
        if gap and fitting[-1] and len(chosen) > 1:
            smallest, room = chosen[-1], gap + chosen[-1]
            one = np.flatnonzero(waiting[:room])
            two = fitting[room - one]
            alone = (two == one) & (waiting[one] == 1)
            two[alone] = fitting[one[alone] - 1]
            pair = np.where(two > 0, one + two, 0)
            if len(pair) and pair.max() > smallest:
                best = int(pair.argmax())
                chosen[-1:] = [int(one[best]), int(two[best])]
                take(chosen[-2])
                take(chosen[-1])
                waiting[smallest] += 1
                fitting = np.maximum.accumulate(np.where(waiting > 0, sizes, 0))
        at = 0
        for size in chosen:
            piece = order[next_piece[size]]
            next_piece[size] += 1
            sequence[piece], offset[piece] = number, at
            at += size
        left -= len(chosen)
        number += 1
    return sequence, offset


def pieces_at_most(docs: DataFrame, capacity: int = SEQUENCE_TOKENS) -> int:
    """An upper bound on the number of pieces: a token takes at least one byte of text."""
    size = docs.agg(F.count("*").alias("rows"), F.sum(F.octet_length(F.col("text").cast("string"))).alias("size")).first()
    return size["rows"] + ((size["size"] or 0) + size["rows"]) // capacity


def pack(pieces: DataFrame, at_most: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with doc_id, piece, start and a length of 1 to ``capacity``.

    ``at_most`` bounds the number of pieces and thereby sets the number of groups. Equal rows are
    packed one by one; other columns pass through, except earlier ones named sequence_id or offset.
    """
    pieces = pieces.drop("sequence_id", "offset")
    groups = max(1, -(-at_most // GROUP_PIECES))
    added = [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    schema = T.StructType([*pieces.schema.fields, *added])

    def pack_group(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop(columns="_group").sort_values(["doc_id", "piece"], kind="stable")
        sequence, offset = best_two_fit(group["length"].to_numpy(np.int64), capacity)
        return group.assign(sequence_id=sequence * groups + key[0], offset=offset)

    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece", "start"), F.lit(groups)))
    return dealt.groupBy("_group").applyInPandas(pack_group, schema)
