"""Toxicity scores from a small convolutional network over hashed word embeddings.

A word's embedding is the sum of three hashed rows: one for the word and two for its beginnings,
so that inflected forms of a word look alike. Filters one, two and three words wide slide over the whole text,
the strongest response of each filter is kept, and a weighted sum of them gives the score.
Decision thresholds are chosen for each language, which is told from the words of the text.

Every labelled document is learned from, as a whole. Spark's tasks each go on from the same network over
their own documents, and the mean of their changes is the network of the next round. Word counts and
thresholds are sums over all labelled documents.
"""

from __future__ import annotations

import copy
import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.llm.samples import rows_to_batch
from murmur.session import stored_for_now

ROWS = 1 << 16
SIZE = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
SLAB_WORDS, SLAB_DOCS = 25_000, 200  # looked at together when scoring; this only bounds memory
HELD_WORDS = 4_000_000  # that a task holds and shuffles at a time when learning
STEP_DOCS = 32
LEAST_STEPS = 450  # of each task in all rounds; few documents are gone through more often
TASK_DOCS = 8000  # a task learns from at least so many, if there are
FEWEST_DOCS = 12  # words in fewer labelled documents keep a neutral embedding
FEWEST_PER_CLASS = 10  # languages with fewer examples of a class share a threshold
SHARE = 1 << 30  # a document's words in counts by language; whole numbers add up alike in any order
STRETCHES = 8  # of a sum over all tasks, each added up by one task
SUM_RANGE, SUM_PARTS = 128, 32  # thresholds lie within +-128, in steps of 1/32

BEGINNINGS = (None, 5, 4)  # bytes of a word that each table reads
PUNCTUATION = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256))


def word_rows(text: str | None) -> np.ndarray:
    """The table rows (word, table) of the whole text's words, without case and ASCII punctuation; row 0 stays free."""
    words = (text or "").lower().encode("utf-8", "replace").translate(PUNCTUATION).split()
    rows = np.empty((len(words), len(BEGINNINGS)), np.uint16)
    for table, size in enumerate(BEGINNINGS):
        parts = [w[:size] for w in words] if size else words
        rows[:, table] = np.fromiter(map(crc32, parts), np.uint32, len(parts)) % (ROWS - 1) + 1
    return rows


@dataclass
class ToxicityModel:
    tables: np.ndarray  # (table, ROWS, SIZE)
    kernels: list[np.ndarray]  # per width: (width, SIZE, FILTERS)
    kernel_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray  # one number
    languages: np.ndarray  # (ROWS, languages): log share of a hashed word
    thresholds: np.ndarray  # per language, in the scale of the weighted sum

    def learned(self) -> list[np.ndarray]:
        return [self.tables, *self.kernels, self.kernel_bias, self.weights, self.bias]

    def responses(self) -> np.ndarray:
        """What each table row adds to every filter at every place: a text then needs only look-ups and sums."""
        flat = np.concatenate([k.transpose(1, 0, 2).reshape(SIZE, -1) for k in self.kernels], axis=1)
        return self.tables @ flat


def strongest(found: np.ndarray, starts: np.ndarray, kernel_bias: np.ndarray) -> np.ndarray:
    """Per document the highest response of each filter; every document ends with two neutral words."""
    columns, at = [], 0
    for width in WIDTHS:
        total = found[:, at : at + FILTERS].copy()
        for place in range(1, width):
            total[:-place] += found[place:, at + place * FILTERS : at + (place + 1) * FILTERS]
        columns.append(np.maximum.reduceat(total, starts, axis=0))
        at += width * FILTERS
    return np.maximum(0, np.concatenate(columns, axis=1) + kernel_bias)


def with_gaps(docs: list[np.ndarray]) -> np.ndarray:
    """All documents' rows in one array, each followed by two neutral words."""
    gap = np.zeros((2, len(BEGINNINGS)), np.uint16)
    return np.concatenate([part for doc in docs for part in (doc, gap)])


def raw_scores(model: ToxicityModel, responses: np.ndarray, docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The weighted sum and the language number of each document."""
    sums, languages = np.zeros(len(docs)), np.zeros(len(docs), int)
    start = 0
    while start < len(docs):
        stop, size = start, 0
        while stop < len(docs) and (stop == start or size + len(docs[stop]) < SLAB_WORDS):
            size += len(docs[stop])
            stop += 1
        lengths = np.array([len(d) + 2 for d in docs[start:stop]])
        starts = np.cumsum(lengths) - lengths
        rows = with_gaps(docs[start:stop])
        found = sum(table[rows[:, k]] for k, table in enumerate(responses))
        sums[start:stop] = strongest(found, starts, model.kernel_bias) @ model.weights + model.bias
        languages[start:stop] = np.add.reduceat(model.languages[rows[:, 0]], starts, axis=0).argmax(axis=1)
        start = stop
    return sums, languages


def words_of(row: dict) -> np.ndarray:
    return np.frombuffer(row["words"], np.uint16).reshape(-1, len(BEGINNINGS))


def summed(examples: DataFrame, count: Callable[[int, Iterable[dict]], np.ndarray], finish: Callable = lambda total: total) -> np.ndarray:
    """The sum of the arrays that ``count`` makes of each partition (number, rows).

    Stretches of the last axis are added up and finished in tasks of their own, so that only the result leaves them.
    """
    schema = pa.schema([("stretch", pa.int32()), ("numbers", pa.binary())])

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for k, part in enumerate(np.array_split(count(TaskContext.get().partitionId(), rows), STRETCHES, axis=-1)):
            yield rows_to_batch([(k, pickle.dumps(part))], schema)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for k, numbers in ((k.as_py(), n.as_py()) for batch in batches for k, n in zip(*batch.columns)):
            part = pickle.loads(numbers)
            totals[k] = np.add(totals[k], part, dtype=np.result_type(part, np.int64)) if k in totals else part
        for k, total in totals.items():
            yield rows_to_batch([(k, pickle.dumps(finish(total)))], schema)

    columns = "stretch int, numbers binary"
    dealt = examples.mapInArrow(stretches, columns).repartitionById(STRETCHES, F.col("stretch"))
    totals = {r["stretch"]: pickle.loads(r["numbers"]) for r in dealt.mapInArrow(add, columns).collect()}
    return np.concatenate([totals[k] for k in range(STRETCHES)], axis=-1)


def count_words(examples: DataFrame, names: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """In how many documents each table row occurs, and the log share of each word in each language and in all others."""
    tables = len(BEGINNINGS)

    def count(_: int, rows: Iterable[dict]) -> np.ndarray:
        counts = np.zeros((tables + len(names) + 1, ROWS), np.int64)
        for row in rows:
            doc = words_of(row)
            for table, hashed in zip(counts, doc.T):
                table[np.unique(hashed)] += 1
            if row["lang"]:
                place = names.index(row["lang"]) if row["lang"] in names else len(names)
                np.add.at(counts[tables + place], doc[:, 0], SHARE // max(1, len(doc)))
        return counts

    counts = summed(examples, count)
    shares = counts[tables:].T / SHARE + 1
    return counts[:tables], np.log(shares / shares.sum(axis=0)).astype(np.float32) * (np.arange(ROWS) > 0)[:, None]


def held_together(rows: Iterable[dict]) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """Documents and their labels, about ``HELD_WORDS`` words at a time."""
    docs, toxic, size = [], [], 0
    for row in rows:
        docs.append(words_of(row))
        toxic.append(row["toxic"])
        size += len(docs[-1])
        if size >= HELD_WORDS:
            yield docs, np.array(toxic)
            docs, toxic, size = [], [], 0
    if docs:
        yield docs, np.array(toxic)


def train(examples: DataFrame, sizes: list[int], names: list[str], rounds: int, seed: int = 5) -> ToxicityModel:
    """Fit on rows (words, lang, toxic), of which ``sizes`` are not toxic and toxic; ``names`` are languages with thresholds.

    With examples of one class only, every text gets that class; without any, none is toxic.
    """
    rng = np.random.default_rng(seed)
    n_filters = FILTERS * len(WIDTHS)
    model = ToxicityModel(
        np.zeros((len(BEGINNINGS), ROWS, SIZE), np.float32),
        [rng.normal(0, 0.3, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS],
        np.zeros(n_filters, np.float32),
        np.abs(rng.normal(0, 0.3, n_filters)).astype(np.float32),
        np.full(1, -1, np.float32),
        np.zeros((ROWS, len(names) + 1), np.float32),
        np.zeros(len(names) + 1),
    )
    if not min(sizes):  # nothing tells the classes apart
        model.weights[:] = 0
        model.bias[:] = 1 if sizes[1] else -1
        return model
    in_docs, model.languages = count_words(examples, names)
    frequent = in_docs >= FEWEST_DOCS
    model.tables = (rng.normal(0, 0.1, model.tables.shape) * frequent[:, :, None]).astype(np.float32)
    squares = [np.full_like(p, 1e-3) for p in model.learned()]
    class_weights = sum(sizes) / (2 * np.array(sizes))
    repeats = max(1, -(-LEAST_STEPS * STEP_DOCS * examples.rdd.getNumPartitions() // (rounds * sum(sizes))))
    for number in range(rounds):
        learn_round(examples, model, squares, frequent, class_weights, repeats, [seed, number])
    calibrate(model, examples)
    return model


def learn_round(
    examples: DataFrame,
    model: ToxicityModel,
    squares: list[np.ndarray],
    frequent: np.ndarray,
    class_weights: np.ndarray,
    repeats: int,
    seed: list[int],
) -> None:
    """Let each task go on from the model over its documents, then change every number by the mean of the tasks that changed it."""
    start = examples.sparkSession.sparkContext.broadcast((model, squares, frequent))

    def changes(task: int, rows: Iterable[dict]) -> np.ndarray:
        rng = np.random.default_rng([*seed, task])
        own, own_squares, known = copy.deepcopy(start.value)
        for docs, toxic in held_together(rows):
            for _ in range(repeats):
                order = rng.permutation(len(docs))
                for at in range(0, len(order), STEP_DOCS):
                    step = order[at : at + STEP_DOCS]
                    learn(own, own_squares, known, [docs[k] for k in step], toxic[step], class_weights[toxic[step]], rng)
        before = zip(start.value[0].learned() + start.value[1], own.learned() + own_squares)
        change = np.concatenate([(new - old).ravel() for old, new in before]).reshape(2, -1)
        # multiples of a small power of two add up alike in any order
        return np.concatenate([np.round(change * 2.0**24) / 2.0**24, change[:1] != 0]).astype(np.float32)

    mean = summed(examples, changes, lambda total: (total[:2] / np.maximum(1, total[2])).astype(np.float32))
    start.destroy()
    at = 0
    for part, part_squares in zip(model.learned(), squares):
        change, square = mean[:, at : at + part.size]
        part += change.reshape(part.shape)
        part_squares += square.reshape(part.shape)
        at += part.size


def learn(
    model: ToxicityModel,
    squares: list,
    frequent: np.ndarray,
    docs: list[np.ndarray],
    toxic: np.ndarray,
    doc_weights: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """One Adagrad step; only the words under each filter's strongest response get a slope."""
    lengths = np.array([len(d) + 2 for d in docs])
    starts = np.cumsum(lengths) - lengths
    rows = with_gaps(docs)
    heard = rng.random((len(rows), 1)) < 0.7  # words left out at random let each telling word learn
    embedded = sum(table[rows[:, k]] for k, table in enumerate(model.tables)) * heard
    best, values = [], []
    for width, kernel in zip(WIDTHS, model.kernels):
        total = embedded @ kernel[0]
        for place in range(1, width):
            total[:-place] += embedded[place:] @ kernel[place]
        places = np.array([s + total[s : s + n - 2 if n > 2 else s + 1].argmax(axis=0) for s, n in zip(starts, lengths)])
        best.append(places)
        values.append(np.take_along_axis(total, places, axis=0))
    active = np.concatenate(values, axis=1) + model.kernel_bias
    features = np.maximum(0, active)
    chance = 1 / (1 + np.exp(-np.clip(features @ model.weights + model.bias, -60, 60)))
    wrong = (chance - toxic) * doc_weights / len(docs)
    through = np.outer(wrong, model.weights) * (active > 0)
    slopes = [np.zeros_like(k) for k in model.kernels]
    touched, by_word = [], []
    for k, (width, kernel) in enumerate(zip(WIDTHS, model.kernels)):
        part = through[:, k * FILTERS : (k + 1) * FILTERS]
        for place in range(width):
            at = np.minimum(best[k] + place, len(rows) - 1)
            slopes[k][place] = np.einsum("df,dfs->sf", part, embedded[at])
            touched.append(at.ravel())
            by_word.append((part[:, :, None] * kernel[place].T[None]).reshape(-1, SIZE))
    at, by_word = np.concatenate(touched), np.concatenate(by_word)
    at, by_word = at[heard[at, 0]], by_word[heard[at, 0]]
    for table, square, known, hashed in zip(model.tables, squares[0], frequent, rows[at].T):
        unique, where = np.unique(hashed, return_inverse=True)
        slope = np.zeros((len(unique), SIZE), np.float32)
        np.add.at(slope, where, by_word)
        slope *= known[unique][:, None]
        square[unique] += slope * slope
        table[unique] -= 0.1 * slope / np.sqrt(square[unique])
    dense = [*model.kernels, model.kernel_bias, model.weights]
    for part, square, slope in zip(dense, squares[1:], [*slopes, through.sum(axis=0), features.T @ wrong]):
        square += slope * slope
        part -= 0.05 * slope / np.sqrt(square)
    model.bias -= 0.3 * np.clip(wrong.sum(), -1, 1)


def calibrate(model: ToxicityModel, examples: DataFrame) -> None:
    """For each language the threshold with the fewest errors per class; languages with few examples share one."""
    start = examples.sparkSession.sparkContext.broadcast(model)

    def count(_: int, rows: Iterable[dict]) -> np.ndarray:
        counts = np.zeros((len(start.value.thresholds), 2, 2 * SUM_RANGE * SUM_PARTS), np.int64)
        responses = start.value.responses()
        for docs, toxic in held_together(rows):
            sums, languages = raw_scores(start.value, responses, docs)
            place = np.floor((sums + SUM_RANGE) * SUM_PARTS).clip(0, counts.shape[2] - 1).astype(int)
            np.add.at(counts, (languages, toxic, place), 1)
        return counts

    def threshold(good: np.ndarray, bad: np.ndarray) -> float | None:
        if min(good.sum(), bad.sum()) < FEWEST_PER_CLASS:
            return None
        good_above, bad_below = good.sum() - np.cumsum(good), np.cumsum(bad)
        errors = good_above / good.sum() + bad_below / bad.sum()
        least = np.flatnonzero(errors == errors.min())
        return float(least[len(least) // 2] + 1) / SUM_PARTS - SUM_RANGE

    counts = summed(examples, count)
    start.destroy()
    shared = threshold(*counts.sum(axis=0)) or 0.0
    for k, of_language in enumerate(counts):
        own = threshold(*of_language)
        model.thresholds[k] = shared if own is None else own


def labelled_words(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The word rows of every document that has a label, with lang and toxic, in an order that has nothing to do with its id."""

    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([word_rows(t).tobytes() for t in texts], dtype=object)

    known = labels.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int"))
    texts = docs.select("doc_id", F.col("text").cast("string"), F.col("lang").cast("string"))
    found = texts.join(known.hint("shuffle_hash"), "doc_id")  # there may be as many labels as documents
    words = F.pandas_udf(hashed, "binary")("text").alias("words")
    return found.select("doc_id", "lang", "toxic", words).sortWithinPartitions(F.xxhash64("doc_id"), "words").drop("doc_id")


def fit(docs: DataFrame, labels: DataFrame, rounds: int = 3) -> ToxicityModel:
    """Train on all documents (doc_id, text, lang) that labels (doc_id, toxic: 0 or 1) mark.

    lang only serves to learn how each language looks; scores never read it. Other columns are not read.
    The documents' hashed words are stored once in the session's shared folder, read in each round and removed after the last.
    """
    with stored_for_now(labelled_words(docs, labels), "toxicity-examples") as examples:
        by_language = examples.groupBy("lang").agg(F.count_if(F.col("toxic") == 0).alias("good"), F.count_if(F.col("toxic") == 1).alias("bad"))
        sizes = by_language.agg(F.sum("good"), F.sum("bad")).first()
        enough = by_language.where(F.least("good", "bad") >= FEWEST_PER_CLASS).where("lang <> ''")
        names = sorted(r["lang"] for r in enough.collect())
        sizes = [n or 0 for n in sizes]
        return train(examples.coalesce(max(1, sum(sizes) // TASK_DOCS)), sizes, names, rounds)


def add_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add score (0 to 1; 0.5 is the threshold of the text's language) and predicted (1 from 0.5 on).

    Null and empty texts get the score of a text without words. Columns of these names are replaced.
    """
    prepared: list = []

    def predict(texts: pd.Series) -> pd.Series:
        if not prepared:
            prepared.append(model.responses())
        scores = np.zeros(len(texts))
        for at in range(0, len(texts), SLAB_DOCS):
            sums, languages = raw_scores(model, prepared[0], [word_rows(t) for t in texts[at : at + SLAB_DOCS]])
            scores[at : at + SLAB_DOCS] = 1 / (1 + np.exp(np.clip(model.thresholds[languages] - sums, -60, 60)))
        return pd.Series(scores)

    score = F.pandas_udf(predict, "double")(F.col(f"`{text}`").cast("string"))
    return df.withColumn("score", score).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
