"""Byte-pair encoding by dynamic programming over the prefixes of a word, and decoding.

Every prefix of a word has exactly one last token in its encoding. The candidates are
the vocabulary entries that end where the prefix ends, which one automaton over the
vocabulary reports for all prefixes in a single pass. A candidate is the right one when
it can stand next to the last token of the prefix before it, i.e. when no merge would
cross the border between the two. Following the stored tokens back from the end of the
word gives the same ids as applying the merges in order of rank.
"""

from __future__ import annotations

from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from murmur.llm.vocab import TextEncoder, byte_letters, read_spec, spell

NEVER = 1 << 40
REMEMBERED_PAIRS = 2_000_000


class PrefixEncoder:
    """Encode single words of a byte-level vocabulary."""

    def __init__(self, spec: dict):
        vocab = spec["model"]["vocab"]
        self.automaton = ahocorasick.Automaton()
        for piece, token in vocab.items():
            self.automaton.add_word(piece, token)
        self.automaton.make_automaton()
        self.length = {token: len(piece) for piece, token in vocab.items()}
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(spec["model"]["merges"]):
            pair = vocab[left], vocab[right]
            self.rank[pair] = rank
            self.parts.setdefault(vocab[left + right], (*pair, rank))
        self.edges: tuple[dict, dict] = ({}, {})
        self.fits: dict[tuple[int, int], bool] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The pieces that touch one side of a token while it is being merged, each with the rank that uses it up."""
        known = self.edges[side]
        if token not in known:
            pieces, piece, used_at = [], token, NEVER
            while True:
                pieces.append((piece, used_at))
                if piece not in self.parts:
                    break
                left, right, used_at = self.parts[piece]
                piece = right if side else left
            known[token] = pieces
        return known[token]

    def adjacent(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives exactly these two tokens.

        A merge across the border happens when its rank comes before the ranks that use up the
        two pieces; of equal merges the leftmost goes first.
        """
        pair = left, right
        if pair not in self.fits:
            if len(self.fits) >= REMEMBERED_PAIRS:
                self.fits.clear()
            self.fits[pair] = not any(
                (rank := self.rank.get((a, b), NEVER)) < a_used and rank <= b_used and rank < NEVER
                for a, a_used in self._edge(left, 1)
                for b, b_used in self._edge(right, 0)
            )
        return self.fits[pair]

    def tokens(self, word: str) -> list[int]:
        """The ids of one word, from the last token of each of its prefixes."""
        spelled = spell(word)
        length, fits = self.length, self.fits
        last = [-1] * len(spelled)
        for end, token in self.automaton.iter(spelled):
            if last[end] < 0:
                before = end - length[token]
                if before < 0:
                    last[end] = token
                else:
                    known = fits.get((last[before], token))
                    if known or known is None and self.adjacent(last[before], token):
                        last[end] = token
        found, end = [], len(spelled) - 1
        while end >= 0:
            found.append(last[end])
            end -= length[last[end]]
        found.reverse()
        return found


@lru_cache(maxsize=2)
def prefix_text_encoder(path: str) -> TextEncoder:
    spec = read_spec(path)
    words = PrefixEncoder(spec)
    return TextEncoder(spec, lambda word: array("I", words.tokens(word)).tobytes())


@lru_cache(maxsize=2)
def token_bytes(path: str) -> list[bytes]:
    """The bytes of every token id of a byte-level vocabulary, special tokens included."""
    spec = read_spec(path)
    entries = {**spec["model"]["vocab"], **{t["content"]: t["id"] for t in spec["added_tokens"]}}
    letters = {letter: byte for byte, letter in enumerate(byte_letters())}
    table = [b""] * (max(entries.values()) + 1)
    for piece, token in entries.items():
        table[token] = bytes(map(letters.__getitem__, piece))
    return table


def decode_packed(ids: bytes | None, table: list[bytes]) -> str | None:
    if ids is None:
        return None
    return b"".join(map(table.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def encode_texts(df: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add ``ids``: the token ids of each whole text as little-endian unsigned 32-bit integers.

    Null and empty texts get no ids (zero bytes). Strings of special tokens in a text become
    those tokens. Every other column passes through; a column already named ``ids`` is replaced.
    No row leaves its partition.
    """

    def encode(texts: pd.Series) -> pd.Series:
        encoder = prefix_text_encoder(tokenizer)
        return pd.Series([encoder(t) for t in texts], dtype=object)

    return df.withColumn(ids, F.pandas_udf(encode, T.BinaryType())(F.col(f"`{text}`").cast("string")))


def decode_ids(df: DataFrame, tokenizer: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add ``text``: the text that packed ids stand for, with special tokens written out.

    Null ids give null. Bytes that are no valid UTF-8, as cut id lists can give, become U+FFFD.
    """

    def decode(packed: pd.Series) -> pd.Series:
        table = token_bytes(tokenizer)
        return pd.Series([decode_packed(p, table) for p in packed], dtype=object)

    return df.withColumn(text, F.pandas_udf(decode, T.StringType())(F.col(f"`{ids}`")))
