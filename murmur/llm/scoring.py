"""Score texts with a log-bilinear language model and with unigram counts.

The neural model predicts a unit from the one before it: the score of a unit is the product of
its vector with the previous unit's vector, sent through one matrix, plus a bias. Units are the most
frequent words, the end of a text, and 256 classes of all other words by their last two bytes; a
word of a class is then weighted by its count. So every word has a probability, and all sum to one.
The number of units grows with the square root of the corpus, so that the pairs of units grow as the corpus does.

Training uses noise-contrastive estimation on the counts of all neighbouring units in the corpus,
read from a file one block of units at a time. The expectation over the noise is exact, as are the
normalised probabilities: each unit's sum over all that may follow it is computed once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from tempfile import TemporaryFile
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.llm.components import stored

UNITS = 2048  # at least
CLASSES = 256
BLOCK_UNITS = 256
HELD_PAIRS = 1 << 22  # pairs a task gathers before it counts them
LISTED_WORDS = 100_000  # counts every task holds; rarer words are looked up with a join
SIZE = 32
NOISE = 20  # noise words for each word of the corpus
SMOOTHING = 0.1
END = b"\n"  # no word can be this


def words_of(text: str | None) -> list[bytes]:
    """Runs of characters other than ASCII white space, A-Z in lower case, then the end."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]


def ending(word: bytes) -> int:
    return crc32(word[-2:]) % CLASSES


class Places(dict):
    """The rank of each listed word; other words give -1 less their class."""

    def __missing__(self, word: bytes) -> int:
        return -1 - ending(word)


def units_for(tokens: int) -> int:
    """The number of units for a corpus of so many tokens."""
    return max(UNITS, int(tokens**0.5))


class Pairs:
    """How often each unit follows each other one, in a temporary file.

    Block k has the units k, k + n, k + 2n and so on, where n is the number of blocks. It comes as the
    places (row * units + following unit, 32-bit integers) and the values (32-bit floats) of its counts above zero.
    """

    def __init__(self, units: int, blocks: Iterable[tuple[int, bytes, bytes]]):
        self.units, self.number = units, -(-units // BLOCK_UNITS)
        self.file, self.places = TemporaryFile(), {}
        for block, cells, counts in blocks:
            self.places[block] = self.file.tell(), len(cells)
            self.file.write(cells)
            self.file.write(counts)

    def block(self, k: int) -> np.ndarray:
        """The counts (unit of the block, following unit)."""
        found = np.zeros((len(range(k, self.units, self.number)), self.units), np.float32)
        if k in self.places:
            start, size = self.places[k]
            self.file.seek(start)
            cells = np.frombuffer(self.file.read(size), np.int32)
            found.ravel()[cells] = np.frombuffer(self.file.read(size), np.float32)
        return found


@dataclass
class PairModel:
    moved: np.ndarray  # (unit, SIZE): vectors of previous units, sent through the matrix
    target: np.ndarray  # (unit, SIZE)
    bias: np.ndarray
    log_sums: np.ndarray  # per previous unit, over all that may follow

    def log_chances(self, before: np.ndarray, units: np.ndarray) -> np.ndarray:
        """Natural log probability of each unit after the one before it."""
        found = self.bias[units] - self.log_sums[before]
        for at in range(0, len(units), 1 << 14):
            part = slice(at, at + (1 << 14))
            found[part] += np.einsum("ij,ij->i", self.moved[before[part]], self.target[units[part]])
        return found


def train(pairs: Pairs, steps: int = 100, seed: int = 3) -> PairModel:
    """Fit the vectors to the counts of neighbouring units."""
    rng = np.random.default_rng(seed)
    size, number = pairs.units, pairs.number
    often, following = np.zeros(size, np.float32), np.zeros(size)
    for k in range(number):
        block = pairs.block(k)
        often[k::number] = block.sum(axis=1)
        following += block.sum(axis=0)
    total = max(1.0, float(following.sum()))
    noise = ((following + SMOOTHING) / (total + SMOOTHING * size)).astype(np.float32)
    log_noise = np.log(NOISE * noise)
    context, target = (rng.normal(0, 0.1, (size, SIZE)).astype(np.float32) for _ in range(2))
    parts = [context, np.eye(SIZE, dtype=np.float32), target, np.log(noise)]
    first, second = ([np.zeros_like(p) for p in parts] for _ in range(2))
    for step in range(1, steps + 1):
        context, mix, target, bias = parts
        slopes = [np.zeros_like(p) for p in parts]
        for k in range(number):
            rows, counts = slice(k, None, number), pairs.block(k)
            moved = context[rows] @ mix
            wrong = moved @ target.T
            np.subtract(log_noise - bias, wrong, out=wrong)
            np.exp(wrong, out=wrong)
            wrong += 1
            np.divide(counts + (NOISE * often[rows])[:, None] * noise, wrong, out=wrong)  # times the chance that a unit is no noise
            wrong -= counts
            wrong /= np.float32(total)
            through = wrong @ target
            slopes[0][rows] = through @ mix.T
            slopes[1] += context[rows].T @ through
            slopes[2] += wrong.T @ moved
            slopes[3] += wrong.sum(axis=0)
        rate = 0.05 * (1 - 0.9 * step / steps) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        for part, slope, m, v in zip(parts, slopes, first, second):
            m += 0.1 * (slope - m)
            v += 0.001 * (slope * slope - v)
            part -= (rate * m / (np.sqrt(v) + 1e-9)).astype(np.float32)
    context, mix, target, bias = parts
    moved, log_sums = context @ mix, np.empty(size, np.float32)
    for at in range(0, size, BLOCK_UNITS):
        scores = moved[at : at + BLOCK_UNITS] @ target.T + bias
        highest = scores.max(axis=1)
        log_sums[at : at + BLOCK_UNITS] = highest + np.log(np.exp(scores - highest[:, None]).sum(axis=1))
    return PairModel(moved, target, bias, log_sums)


@dataclass
class Corpus:
    """What the training texts say: all word counts as a table, and the parts that every task holds."""

    counts: DataFrame  # word, ending, n
    tokens: int
    distinct: int
    own_units: int  # words that are units themselves
    places: Places
    listed: np.ndarray  # counts of the listed words
    endings: np.ndarray  # their classes
    class_sizes: np.ndarray  # smoothed count of each class, without the words that are units

    def units(self, places: np.ndarray) -> np.ndarray:
        """The unit of each word: its rank if that is low enough, else its class."""
        classes = np.where(places < 0, -1 - places, self.endings[np.maximum(places, 0)]) + self.own_units
        return np.where((places >= 0) & (places < self.own_units), places, classes)


def count_words(training: DataFrame, path: str) -> Corpus:
    """Count all words of all training texts; ``path`` is a new shared folder."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts: Counter = Counter()
            for text in batch["text"]:
                counts.update(words_of(text))
            yield pd.DataFrame({"word": list(counts), "ending": map(ending, counts), "n": counts.values()})

    found = training.select(F.col("text").cast("string")).mapInPandas(count, "word binary, ending int, n long")
    counts = stored(found.groupBy("word", "ending").agg(F.sum("n").alias("n")), f"{path}/counts")
    classes = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    tokens = sum(r["n"] for r in classes)
    own_units = units_for(tokens) - CLASSES
    listed = counts.orderBy(F.desc("n"), "word").limit(max(LISTED_WORDS, own_units)).toPandas()
    numbers, endings = listed["n"].to_numpy(np.int64), listed["ending"].to_numpy(np.int64)
    sizes = np.full(CLASSES, SMOOTHING)
    for row in classes:
        sizes[row["ending"]] += row["n"] + SMOOTHING * row["words"]
    np.subtract.at(sizes, endings[:own_units], numbers[:own_units] + SMOOTHING)
    places = Places({bytes(w): k for k, w in enumerate(listed["word"])})
    pad = 0 if len(numbers) else 1
    return Corpus(
        counts, tokens, sum(r["words"] for r in classes), own_units, places,
        np.pad(numbers, (0, pad)), np.pad(endings, (0, pad)), np.maximum(sizes, SMOOTHING),
    )


def count_pairs(training: DataFrame, corpus: Corpus) -> Pairs:
    """How often each unit follows each other one in all training texts; a text starts after an end."""
    places, units, size = corpus.places, held(corpus).units, corpus.own_units + CLASSES
    number = -(-size // BLOCK_UNITS)

    def counted(pairs: list[np.ndarray]) -> pd.DataFrame:
        pair, n = np.unique(np.concatenate(pairs), return_counts=True)
        return pd.DataFrame({"pair": pair, "n": n})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs, waiting = [], 0
        for batch in batches:
            for text in batch["text"]:
                words = [END, *words_of(text)]
                found = units(np.fromiter(map(places.__getitem__, words), np.int64, len(words)))
                pairs.append(found[:-1] * size + found[1:])
                waiting += len(words)
                if waiting > HELD_PAIRS:
                    yield counted(pairs)
                    pairs, waiting = [], 0
        if pairs:
            yield counted(pairs)

    def pack(block: pd.DataFrame) -> pd.DataFrame:
        before, after = np.divmod(block["pair"].to_numpy(), size)
        cells = (before // number * size + after).astype(np.int32).tobytes()
        return pd.DataFrame({"block": [before[0] % number], "cells": [cells], "counts": [block["n"].to_numpy(np.float32).tobytes()]})

    found = training.select(F.col("text").cast("string")).mapInPandas(count, "pair long, n long")
    summed = found.groupBy("pair").agg(F.sum("n").alias("n"))
    block = F.floor(F.col("pair") / size) % number
    packed = summed.groupBy(block.alias("part")).applyInPandas(pack, "block int, cells binary, counts binary")
    return Pairs(size, packed.toLocalIterator())


def held(corpus: Corpus) -> Corpus:
    """The corpus without its table, which tasks cannot hold."""
    return Corpus(None, *[getattr(corpus, f) for f in list(Corpus.__dataclass_fields__)[1:]])


def score_texts(docs: DataFrame, training: DataFrame, path: str) -> DataFrame:
    """Score all documents by models of the training texts: rows (doc_id, n_tokens, n_known, train_tokens, base_score, score).

    base_score sums log10((c + 0.1) / (N + 0.1 * (V + 1))) over a text's tokens; score is the
    log-bilinear model's log10 probability of the text. Null and empty texts are one end token. Equal rows are
    scored one by one; other columns are not read. ``path`` is a new shared folder.
    """
    corpus = count_words(training, path)
    light, shared = held(corpus), docs.sparkSession.sparkContext.broadcast(train(count_pairs(training, corpus)))
    schema = "row long, doc_id long, n_tokens long, n_known long, base double, score double, word binary, n long"

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        row, model = TaskContext.get().partitionId() << 40, shared.value
        logs, class_logs = np.log10(light.listed + SMOOTHING), np.log10(light.class_sizes)
        for batch in batches:
            rows, rare = [], []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                words = words_of(text)
                places = np.fromiter(map(light.places.__getitem__, words), np.int64, len(words))
                units = light.units(places)
                listed, in_class = places >= 0, units >= light.own_units
                base = logs[places[listed]].sum()
                before = np.append(light.places[END] if light.tokens else 0, units[:-1])
                own = model.log_chances(before, units).sum(dtype=float) / np.log(10)
                own -= class_logs[units[in_class] - light.own_units].sum()
                own += logs[places[listed & in_class]].sum()
                rows.append((row, doc, len(words), int(listed.sum()), base, own, b" %d" % row, 0))
                rare += [(row, words[k]) for k in np.flatnonzero(~listed)]
                row += 1
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])
            if rare:
                keys, words = zip(*rare)
                zeros = dict.fromkeys(["n_tokens", "n_known", "base", "score"], 0)
                yield pd.DataFrame({"row": keys, "doc_id": None, **zeros, "word": words, "n": 1})

    parts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(score, schema)
    rare_log = F.col("n") * F.log10(F.coalesce("c", F.lit(0)) + SMOOTHING)
    joined = parts.join(corpus.counts.select("word", F.col("n").alias("c")), "word", "left")
    sums = joined.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(F.col("c") > 0, F.col("n")).otherwise(0)).alias("n_known"),
        F.sum(F.col("base") + rare_log).alias("base"),
        F.sum(F.col("score") + rare_log).alias("score"),
    )
    scale = float(np.log10(corpus.tokens + SMOOTHING * (corpus.distinct + 1)))
    return sums.select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(corpus.tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * scale).alias("base_score"),
        "score",
    )
