"""Language identification with a bidirectional gated recurrent network over bytes.

One recurrent layer reads the bytes of a text forwards and one backwards. Together they
give every byte position a probability for each language, and a document's probabilities
are the mean over all its positions. The network is trained with numpy by backpropagation
through time on a bounded sample of labelled documents; texts are read in windows of fixed
length, so that many windows advance side by side.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.llm.samples import sample_per_class

UNKNOWN = "und"
UNITS = 8
WINDOW = 128
SAMPLE_PER_LANGUAGE = 500
SAMPLE_ROWS = 32_000  # of all languages
SAMPLE_CHARS = 600
SLAB_BYTES = 1 << 18  # of text looked at together; this only bounds memory


@dataclass
class Direction:
    """Weights of one reading direction: update gate, reset gate and candidate state, stacked."""

    inputs: np.ndarray  # (3 * units, 256): what each byte adds
    state: np.ndarray  # (3 * units, units)
    output: np.ndarray  # (languages, units)

    def parts(self) -> list[np.ndarray]:
        return [self.inputs, self.state, self.output]


@dataclass
class LanguageModel:
    languages: list[str]
    forward: Direction
    backward: Direction
    bias: np.ndarray

    def parts(self) -> list[np.ndarray]:
        return [*self.forward.parts(), *self.backward.parts(), self.bias]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def run_direction(d: Direction, steps: np.ndarray, keep: list | None = None) -> np.ndarray:
    """Scores (step, language, window) of one direction over bytes (step, window); ``keep`` gets what training needs."""
    units = d.state.shape[1]
    h = np.zeros((units, steps.shape[1]), np.float32)
    scores = np.empty((len(steps), len(d.output), steps.shape[1]), np.float32)
    for t, column in enumerate(steps):
        add = np.take(d.inputs, column, axis=1)
        back = d.state @ h
        gates = sigmoid(add[: 2 * units] + back[: 2 * units])
        update, reset = gates[:units], gates[units:]
        new = np.tanh(add[2 * units :] + reset * back[2 * units :])
        before, h = h, new + update * (h - new)
        np.matmul(d.output, h, out=scores[t])
        if keep is not None:
            keep.append((before, update, reset, new, back[2 * units :], h))
    return scores


def position_probabilities(model: LanguageModel, steps: np.ndarray) -> np.ndarray:
    scores = run_direction(model.forward, steps)
    scores += run_direction(model.backward, steps[::-1])[::-1]
    return softmax(scores + model.bias[None, :, None])


def softmax(scores: np.ndarray) -> np.ndarray:
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def gradients(d: Direction, steps: np.ndarray, kept: list, wrong: np.ndarray) -> list[np.ndarray]:
    """Backpropagation through time; ``wrong`` is the loss's slope in the scores (step, language, window)."""
    units = d.state.shape[1]
    g_in, g_state, g_out = (np.zeros_like(p) for p in d.parts())
    slope = np.zeros((units, steps.shape[1]), np.float32)
    pre_all = np.empty((len(steps), 3 * units, steps.shape[1]), np.float32)
    for t in reversed(range(len(steps))):
        before, update, reset, new, back, h = kept[t]
        g_out += wrong[t] @ h.T
        slope += d.output.T @ wrong[t]
        pre_new = slope * (1 - update) * (1 - new * new)
        pre_update = slope * (before - new) * update * (1 - update)
        pre_reset = pre_new * back * reset * (1 - reset)
        through = np.concatenate([pre_update, pre_reset, pre_new * reset])
        pre_all[t] = np.concatenate([pre_update, pre_reset, pre_new])
        g_state += through @ before.T
        slope = slope * update + d.state.T @ through
    flat = steps.ravel()
    for row, values in enumerate(pre_all.transpose(1, 0, 2).reshape(3 * units, -1)):
        g_in[row] = np.bincount(flat, values, minlength=256)
    return [g_in, g_state, g_out]


def train(
    texts: list[bytes], labels: list[str], rounds: int = 240, batch: int = 384, length: int = 48, seed: int = 7
) -> LanguageModel:
    """Fit the network on windows drawn evenly over the languages, with Adam steps."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))

    def weights(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.3, shape).astype(np.float32)

    sides = [Direction(weights(3 * UNITS, 256), weights(3 * UNITS, UNITS), weights(len(languages), UNITS)) for _ in range(2)]
    model = LanguageModel(languages, *sides, np.zeros(len(languages), np.float32))
    by_language = [[t for t, label in zip(texts, labels) if label == name and t] for name in languages]
    usable = [k for k, own in enumerate(by_language) if own]
    if len(usable) < 2:
        return model
    first, second = ([np.zeros_like(p) for p in model.parts()] for _ in range(2))
    for step in range(1, rounds + 1):
        truth = rng.choice(usable, batch)
        steps = np.zeros((length, batch), np.uint8)
        for column, k in enumerate(truth):
            text = by_language[k][rng.integers(len(by_language[k]))]
            at = rng.integers(max(1, len(text) - length + 1))
            window = np.frombuffer(text[at : at + length], np.uint8)
            steps[: len(window), column] = window
        kept: tuple[list, list] = ([], [])
        scores = run_direction(model.forward, steps, kept[0])
        scores += run_direction(model.backward, steps[::-1], kept[1])[::-1]
        wrong = softmax(scores + model.bias[None, :, None])
        wrong[:, truth, np.arange(batch)] -= 1
        wrong *= (steps > 0)[:, None, :] / np.float32(steps.size)
        slopes = gradients(model.forward, steps, kept[0], wrong)
        slopes += gradients(model.backward, steps[::-1], kept[1], wrong[::-1])
        slopes.append(wrong.sum(axis=(0, 2)))
        rate = 0.03 * (1 - 0.9 * step / rounds) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        for part, slope, m, v in zip(model.parts(), slopes, first, second):
            m += 0.1 * (slope - m)
            v += 0.001 * (slope * slope - v)
            part -= rate * m / (np.sqrt(v) + 1e-8)
    return model


def document_probabilities(model: LanguageModel, texts: list[bytes]) -> np.ndarray:
    """Mean position probabilities of each non-empty text over all its bytes."""
    sums = np.zeros((len(texts), len(model.languages)))
    start = 0
    while start < len(texts):
        stop, size = start, 0
        while stop < len(texts) and (stop == start or size + len(texts[stop]) <= SLAB_BYTES):
            size += len(texts[stop])
            stop += 1
        slab = texts[start:stop]
        windows = [-(-len(t) // WINDOW) for t in slab]
        padded = b"".join(t.ljust(n * WINDOW, b"\0") for t, n in zip(slab, windows))
        columns = np.frombuffer(padded, np.uint8).reshape(-1, WINDOW)
        real = np.minimum(
            WINDOW, np.repeat([len(t) for t in slab], windows) - WINDOW * np.concatenate([np.arange(n) for n in windows])
        )
        owner = np.repeat(np.arange(start, stop), windows)
        at_once = max(1, SLAB_BYTES // WINDOW * 4 // max(4, len(model.languages)))  # scores take room for each language
        for at in range(0, len(columns), at_once):
            part = slice(at, at + at_once)
            steps = np.ascontiguousarray(columns[part].T)
            inside = np.arange(WINDOW)[:, None] < real[part]
            pooled = np.einsum("tlb,tb->bl", position_probabilities(model, steps), inside.astype(np.float32))
            np.add.at(sums, owner[part], pooled)
        start = stop
    return sums / np.maximum(1, [len(t) for t in texts])[:, None]


def fit(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Train on rows with doc_id, text and a lang that is neither null nor ``und``.

    Every lang is learned. About ``per_language`` documents of each are drawn, fewer if there are many languages, and of each
    a stretch of ``SAMPLE_CHARS`` characters at a place that its id decides.
    """
    rows = labelled.select("doc_id", F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    rows = rows.where(F.col("text").isNotNull() & (F.col("lang") != UNKNOWN))
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.lit(1), F.length("text") - SAMPLE_CHARS)).cast("int") + 1
    drawn = sample_per_class(rows, "lang", per_language, SAMPLE_ROWS)
    sample = drawn.select("doc_id", "lang", F.substring("text", start, F.lit(SAMPLE_CHARS)).alias("text")).collect()
    sample.sort(key=lambda r: (r["doc_id"], r["text"]))
    return train([r["text"].encode() for r in sample], [r["lang"] for r in sample])


def add_language(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add lang_pred and score (the mean probability of that language) for each whole text.

    Null texts and texts without a letter are ``und`` with score 0. Other texts have a null lang_pred and
    score 0 if the model knows no language. Columns of these names are replaced.
    """

    def predict(batch: pd.Series) -> pd.DataFrame:
        known = [k for k, t in enumerate(batch) if t and any(map(str.isalpha, t))]
        out = pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0}, index=range(len(batch)))
        if not model.languages:
            out["lang_pred"] = out["lang_pred"].astype(object)
            out.loc[known, "lang_pred"] = None
        elif known:
            probabilities = document_probabilities(model, [batch.iloc[k].encode("utf-8", "replace") for k in known])
            best = probabilities.argmax(axis=1)
            out.loc[known, "lang_pred"] = np.array(model.languages, object)[best]
            out.loc[known, "score"] = np.minimum(1.0, probabilities[np.arange(len(known)), best])
        return out

    predicted = F.pandas_udf(predict, "lang_pred string, score double")(F.col(f"`{text}`").cast("string"))
    kept = [c for c in df.columns if c not in ("lang_pred", "score", "_language")]
    return df.select(*[F.col(f"`{c}`") for c in kept], predicted.alias("_language")).select(
        *[F.col(f"`{c}`") for c in kept], "_language.*"
    )
