"""Store token ids as wavelet matrices: bit-planes that can be read, counted and searched in place.

A document folder is written as one Parquet file per shard, in ascending doc_id order.
Each row of a file is a block of about a million tokens: one plane of bits per id bit,
the zeros of each plane, and running counts of ones that make rank and select cheap.
The highest bit comes first; after each plane the tokens are ordered stably by that bit,
so the positions of equal tokens end up next to each other.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmur.llm.vocab import library_encoder

ID_BITS = 16
BLOCK_TOKENS = 1 << 20
STRIDE = 512  # bits between two running counts

BLOCK_SCHEMA = (
    "shard int, block int, shard_start long, first_doc long, n_tokens long, "
    "doc_ids binary, doc_lengths binary, zeros binary, planes binary, ones binary"
)


class WaveletMatrix:
    """One block of ids below 2**16 as bit-planes."""

    def __init__(self, size: int, zeros: np.ndarray, planes: np.ndarray, ones: np.ndarray):
        self.size, self.zeros, self.planes, self.ones = size, zeros, planes, ones

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        ids = ids.astype(np.uint16)
        zeros, planes, ones = [], [], []
        for bit in reversed(range(ID_BITS)):
            is_one = (ids & np.uint16(1 << bit)) != 0
            plane = np.packbits(np.concatenate([is_one, np.zeros(-len(ids) % STRIDE, bool)]))
            counts = np.bitwise_count(plane.view("<u8")).reshape(-1, STRIDE // 64).sum(axis=1, dtype=np.uint32)
            low = ids[~is_one]
            ids = np.concatenate([low, ids[is_one]])
            zeros.append(len(low))
            planes.append(plane)
            ones.append(np.concatenate([[0], np.cumsum(counts)]).astype("<u4"))
        return cls(len(ids), np.array(zeros, "<u4"), np.array(planes), np.array(ones))

    @classmethod
    def from_bytes(cls, size: int, zeros: bytes, planes: bytes, ones: bytes) -> WaveletMatrix:
        def rows(data: bytes, kind: str) -> np.ndarray:
            return np.frombuffer(data, kind).reshape(ID_BITS, -1)

        return cls(size, np.frombuffer(zeros, "<u4"), rows(planes, "u1"), rows(ones, "<u4"))

    def _ones_before(self, level: int, position: int) -> int:
        stride = position // STRIDE
        bits = np.unpackbits(self.planes[level, stride * STRIDE // 8 : -(-position // 8)], count=position - stride * STRIDE)
        return int(self.ones[level, stride]) + int(bits.sum())

    def _step(self, level: int, position: int, bit: int) -> int:
        """Where the tokens before ``position`` with this bit end on the next level."""
        ones = self._ones_before(level, position)
        return int(self.zeros[level]) + ones if bit else position - ones

    def access(self, position: int) -> int:
        """The token at a position."""
        token = 0
        for level in range(ID_BITS):
            bit = self.planes[level, position // 8] >> (7 - position % 8) & 1
            position, token = self._step(level, position, bit), token << 1 | int(bit)
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        start = 0
        for level in range(ID_BITS):
            bit = token >> (ID_BITS - 1 - level) & 1
            start, end = self._step(level, start, bit), self._step(level, end, bit)
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """How often a token occurs before position ``end`` (default: in the whole block)."""
        start, stop = self._range(token, self.size if end is None else end)
        return stop - start

    def find(self, token: int, occurrence: int) -> int:
        """The position of an occurrence, numbered from 0; -1 if there are fewer."""
        start, stop = self._range(token, self.size)
        position = start + occurrence
        if not start <= position < stop:
            return -1
        for level in reversed(range(ID_BITS)):
            bit = token >> (ID_BITS - 1 - level) & 1
            rank = position - int(self.zeros[level]) if bit else position
            running = self.ones[level].astype(np.int64)
            before = running if bit else np.arange(len(running)) * STRIDE - running
            stride = int(np.searchsorted(before, rank, side="right")) - 1
            bits = np.unpackbits(self.planes[level, stride * STRIDE // 8 : (stride + 1) * STRIDE // 8])
            position = stride * STRIDE + int(np.flatnonzero(bits == bit)[rank - before[stride]])
        return position

    def tokens(self) -> np.ndarray:
        """All tokens in order: undo the ordering of each plane from the last to the first."""
        ids = np.zeros(self.size, np.uint16)
        for level in reversed(range(ID_BITS)):
            is_one = np.unpackbits(self.planes[level], count=self.size).view(bool)
            before, zeros = np.empty_like(ids), int(self.zeros[level])
            before[~is_one] = ids[:zeros]
            before[is_one] = ids[zeros:] | np.uint16(1 << (ID_BITS - 1 - level))
            ids = before
        return ids


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Encode each whole text, append ``end_id``, and write all ids in ascending doc_id order.

    Null and empty texts are the end id alone. Rows with the same doc_id follow one another in any
    order, a null doc_id comes first, and other columns are not read. The vocabulary's ids must be
    below 2**16. An empty table gives files without blocks.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = library_encoder(tokenizer, 2), end_id.to_bytes(2, "little")
        shard, block, written = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int] = []
        parts: list[bytes] = []
        size = 0

        def row() -> pd.DataFrame:
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(parts), "<u2"))
            lengths = np.array([len(p) // 2 for p in parts], "<i8")
            values = (
                shard, block, written, doc_ids[0], matrix.size, np.array(doc_ids, "<i8").tobytes(), lengths.tobytes(),
                matrix.zeros.tobytes(), matrix.planes.tobytes(), matrix.ones.tobytes(),
            )
            return pd.DataFrame([values], columns=[c.split()[0] for c in BLOCK_SCHEMA.split(", ")])

        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"]):
                doc_ids.append(NO_ID if pd.isna(doc) else int(doc))
                parts.append(encoder(text) + end)
                size += len(parts[-1]) // 2
                if size >= BLOCK_TOKENS:
                    yield row()
                    block, written, size = block + 1, written + size, 0
                    doc_ids, parts = [], []
        if parts:
            yield row()

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(encode, BLOCK_SCHEMA).write.option("compression", "zstd").parquet(path)


NO_ID = -(1 << 63)  # stands for a null doc_id inside a block


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """Read token files back: doc_id, start, n_tokens and ids_crc32 of each document.

    ``start`` counts the ids of all documents before it over all shards. ids_crc32 covers the ids as
    little-endian unsigned 32-bit integers, which ``with_ids`` adds as the column ``ids``.
    """
    schema = "shard int, doc_id long, shard_start long, n_tokens long, ids_crc32 long" + ", ids binary" * with_ids

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples():
                ids = WaveletMatrix.from_bytes(b.n_tokens, b.zeros, b.planes, b.ones).tokens().astype("<u4")
                lengths = np.frombuffer(b.doc_lengths, "<i8")
                ends = np.cumsum(lengths)
                own = [ids[end - length : end].tobytes() for end, length in zip(ends, lengths)]
                docs = np.frombuffer(b.doc_ids, "<i8")
                yield pd.DataFrame(
                    {
                        "shard": b.shard,
                        "doc_id": pd.Series(docs, dtype="Int64").mask(docs == NO_ID),
                        "shard_start": b.shard_start + ends - lengths,
                        "n_tokens": lengths,
                        "ids_crc32": [zlib.crc32(x) for x in own],
                    }
                    | ({"ids": own} if with_ids else {})
                )

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    before = Window.orderBy("first_doc", "shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        blocks.groupBy("shard")
        .agg(F.min("first_doc").alias("first_doc"), F.sum("n_tokens").alias("tokens"))
        .select("shard", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("tokens_before"))
    )
    return (
        blocks.mapInPandas(decode, schema)
        .join(F.broadcast(starts), "shard")  # one row per writing task
        .withColumn("start", F.col("shard_start") + F.col("tokens_before"))
        .select("doc_id", "start", "n_tokens", "ids_crc32", *["ids"] * with_ids)
    )
