"""Group words with their misspellings: words one inserted, deleted or replaced letter apart.

A word's letters are a binary vector: one dimension for each letter and number of its occurrence. One edit changes two
dimensions at most. It also leaves one half of the word as it is. So the dimensions are dealt to four blocks,
of which two at least stay equal, and a word is signed once for each half and each pair of blocks, by a hash of the
intact half and of the other half's letters in those blocks. Words one edit apart share a signature. An equi-join on
the signatures finds all such pairs, and the edit distance confirms them.
"""

from __future__ import annotations

from itertools import combinations, count

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.llm.components import stored

WORD = r"[A-Za-zÀ-ÿ]+"
LEAST_LETTERS, LEAST_COUNT = 5, 3
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BLOCKS, ERRORS = 4, 2
INTACT = [sum(1 << block for block in kept) for kept in combinations(range(BLOCKS), BLOCKS - ERRORS)]


def word_occurrences(docs: DataFrame) -> DataFrame:
    """One row (doc_id, word) per word of the whole texts, with only A-Z lower-cased; none for null and empty texts."""
    text = F.translate(F.col("text").cast("string"), CAPITALS, CAPITALS.lower())
    return docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).alias("word"))


def count_words(words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """Rows (word, n) of all words that are long and frequent enough to be grouped."""
    long = words.where(F.length("word") >= least_letters)
    return long.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def sign(word: str, longest: int) -> list[int]:
    """The signatures by which a word meets words of at most ``longest`` letters, which is its own length or one more."""
    head = longest // 2
    tail = len(word) - (longest - head)
    signatures = []
    for side, half, rest in ((0, word[:head], word[head:]), (1, word[tail:], word[:tail])):
        letters, blocks, last, nth = sorted(rest), [], "", 0
        for letter in letters:
            nth = nth + 1 if letter == last else 0
            last = letter
            blocks.append(1 << (ord(letter) * 5 + nth * 3) % BLOCKS)
        for kept in INTACT:
            same = "".join(letter for letter, block in zip(letters, blocks) if block & kept)
            key = f"{longest} {side} {kept} {half} {same}".encode("utf-8", "surrogatepass")
            signatures.append(xxhash.xxh3_64_intdigest(key) - (1 << 63))
    return signatures


def signed(words: DataFrame) -> DataFrame:
    """Add two columns of signatures: longer, to meet words of at most the same length, and shorter, to meet longer ones."""

    def sign_all(batch: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            {
                "longer": [np.array(sign(word, len(word)), np.int64) for word in batch],
                "shorter": [np.array(sign(word, len(word) + 1), np.int64) for word in batch],
            }
        )

    signatures = F.pandas_udf(sign_all, "longer array<long>, shorter array<long>")
    return words.select("word", "n", signatures("word").alias("signatures")).select("word", "n", "signatures.*")


def near_pairs(words: DataFrame) -> DataFrame:
    """Rows (a, a_n, b, b_n) of all words (with longer and shorter) that are one edit apart; each pair comes once."""

    def by_signature(signatures: Column, name: str) -> DataFrame:
        return words.select(F.explode(signatures).alias("signature"), F.col("word").alias(name), F.col("n").alias(f"{name}_n"))

    one = by_signature(F.col("longer"), "a")
    other = by_signature(F.concat("longer", "shorter"), "b")
    in_turn = (F.length("a") > F.length("b")) | (F.col("a") < F.col("b"))
    one_edit = F.levenshtein("a", "b", 1) == 1
    return one.join(other, "signature").where(in_turn & one_edit).drop("signature").distinct()


def follow(forms: DataFrame, path: str) -> DataFrame:
    """Rows (word, root) from rows (word, form): the last word reached through forms. Each step doubles the way."""
    roots = stored(forms.toDF("word", "root"), f"{path}/0")
    for step in count(1):
        onward = roots.toDF("root", "beyond")
        further = roots.join(onward, "root", "left")
        moved = stored(further.select("word", F.coalesce("beyond", "root").alias("root"), "beyond"), f"{path}/{step}")
        roots = moved.select("word", "root")
        if moved.where("beyond IS NOT NULL").isEmpty():
            return roots


def group_variants(counts: DataFrame, path: str) -> DataFrame:
    """Find the usual form of each word of a vocabulary (word, n); intermediate tables go to the shared folder ``path``.

    Columns: word, form, root, n, n_near, form_n. form is the most frequent word that is one inserted, deleted or
    replaced letter away (of equally frequent ones the first in code-point order) if it is at least twice as frequent,
    else null. root is the end of the chain of forms, or the word itself. n_near counts all words one edit away.
    Words must be distinct and not null; an empty table gives an empty result.
    """
    words = stored(signed(counts), f"{path}/words")
    pairs = near_pairs(words)
    both = pairs.union(pairs.select("b", "b_n", "a", "a_n"))
    best = F.min(F.struct((-F.col("b_n")).alias("less"), F.col("b").alias("form")))
    near = both.groupBy(F.col("a").alias("word"), F.col("a_n").alias("n")).agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.less") >= 2 * F.col("n")
    near = stored(
        near.select(
            "word",
            "n_near",
            F.when(usual, F.col("best.form")).alias("form"),
            F.when(usual, -F.col("best.less")).alias("form_n"),
        ),
        f"{path}/near",
    )
    roots = follow(near.where("form IS NOT NULL").select("word", "form"), f"{path}/roots")
    grouped = words.select("word", "n").join(near, "word", "left").join(roots, "word", "left")
    return grouped.select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        "form_n",
    )
