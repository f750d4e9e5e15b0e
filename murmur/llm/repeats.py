"""Remove word passages that already occur in an earlier document.

Every window of 13 words is the top of a suffix of its document. The suffixes are cut at
that depth and dealt by a prefix that starts at the window's anchor: the run of four words
with the smallest hash in the window. Equal windows have equal anchors, and neighbouring
windows mostly share theirs, so one row carries a whole run of them. Ranges of the prefix,
cut deeper where words are frequent, bring about equally many suffixes to each group. A prefix with
more suffixes than a group should have is cut by whole windows instead: each is dealt by its own hash. In a
group the suffixes below one prefix form a subtree; a node at full depth that suffixes of
several documents reach is a repeat, and all but the document with the smallest id give it up.

Repeats within one batch of rows are settled before anything is shuffled, so a passage that
a large part of all documents share sends one suffix per batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 13
PREFIX = 4
SPAN = WINDOW - PREFIX + 1  # prefixes in a window
GROUP_WINDOWS = 2_000_000
SAMPLE_TEXTS, SAMPLE_CHARS = 1000, 4000
HASH_BYTES = 6
SLICE_BYTES = 8_000_000  # of text looked at together; this bounds memory and never changes the result
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

RUNS = "area int, prefix long, doc_id long, place long, hashes binary"
# place holds the run's first word, its number of windows and a bit for each of them that is repeated.
WINDOWS_AT, START_AT = SPAN, SPAN + SPAN.bit_length()


@dataclass
class Dealing:
    """Which group a suffix goes to; this never changes the result."""

    groups: int
    bounds: np.ndarray  # prefixes at which groups begin
    frequent: np.ndarray  # prefixes with too many windows for one group


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of the texts, and the number of words of each text."""
    hashes = [np.zeros(0, np.uint64)]
    for text in texts:  # one at a time, since split words take ten times the room of their text
        words = (text or "").encode("utf-8", "surrogatepass").split()
        hashes.append(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)))
    return np.concatenate(hashes), np.array([len(h) for h in hashes[1:]], np.int64)


def window_hashes(words: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each window of consecutive words."""
    size = len(words) - WINDOW + 1
    total = np.zeros(size, np.uint64)
    for place in range(WINDOW):
        total *= MULTIPLIER
        total += words[place : place + size]
    return total ^ (total >> np.uint64(29))


def prefixes(words: np.ndarray) -> np.ndarray:
    """Sixteen bits of each of four consecutive words, first word highest, so that ranges are word prefixes."""
    size = len(words) - PREFIX + 1
    bits = words >> np.uint64(48)
    total = np.zeros(size, np.uint64)
    for place in range(PREFIX):
        total = total << np.uint64(16) | bits[place : place + size]
    return total


def anchors(keys: np.ndarray) -> np.ndarray:
    """For each window the place of its prefix with the smallest hash, the first of equal ones."""
    mixed = keys * MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    size = len(keys) - SPAN + 1
    least, where = mixed[:size].copy(), np.zeros(size, np.int64)
    for place in range(1, SPAN):
        other = mixed[place : place + size]
        lower = other < least
        np.copyto(least, other, where=lower)
        where[lower] = place
    return where + np.arange(size)


def runs_of_batch(doc_ids: np.ndarray, texts: list[str | None], dealing: Dealing) -> pa.RecordBatch | None:
    """The runs of windows with a common anchor; hashes only of windows that no smaller id of the batch has.

    Windows with a frequent prefix are runs of their own, and their hash takes the prefix's place.
    """
    order = np.argsort(doc_ids, kind="stable")
    doc_ids = doc_ids[order]
    words, counts = word_hashes([texts[k] for k in order])
    if counts.max(initial=0) < WINDOW:
        return None
    owner = np.repeat(np.arange(len(doc_ids)), counts)
    first_word = np.cumsum(counts) - counts
    inside = np.flatnonzero(owner[: len(words) - WINDOW + 1] == owner[WINDOW - 1 :])
    keys = prefixes(words)
    anchor = anchors(keys)[inside]
    alone = np.isin(keys[anchor], dealing.frequent)
    hashes = window_hashes(words)[inside]
    owner = owner[inside]
    _, earliest, group = np.unique(hashes, return_index=True, return_inverse=True)
    repeated = doc_ids[owner[earliest[group]]] < doc_ids[owner]
    opens = np.ones(len(inside), bool)
    opens[1:] = alone[1:] | (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1]) | (inside[1:] != inside[:-1] + 1)
    starts = np.flatnonzero(opens)
    sizes = np.diff(np.append(starts, len(inside)))
    bit = np.arange(len(inside)) - np.repeat(starts, sizes)
    mask = np.add.reduceat(np.where(repeated, 1 << bit, 0), starts)
    sent = np.ascontiguousarray(hashes[~repeated], "<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()
    ends = np.concatenate([[0], np.cumsum(np.add.reduceat(~repeated, starts, dtype=np.int64))]) * HASH_BYTES
    prefix = keys[anchor[starts]]
    area = np.searchsorted(dealing.bounds, prefix, side="right")
    alone, settled = alone[starts], repeated[starts]
    own = hashes[starts]
    own[settled] ^= doc_ids[owner[starts[settled]]].astype(np.uint64) * MULTIPLIER  # needs no comparison, so any group will do
    prefix = np.where(alone, own, prefix)
    area = np.where(alone, (own >> np.uint64(20)) % np.uint64(dealing.groups), area)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(area.astype(np.int32)),
            pa.array(prefix.view(np.int64)),
            pa.array(doc_ids[owner[starts]]),
            pa.array(inside[starts] - first_word[owner[starts]] << START_AT | sizes << WINDOWS_AT | mask),
            pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(sent)]),
        ],
        names=[c.split()[0] for c in RUNS.split(", ")],
    )


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch (doc_id, text) so that each part has ``SLICE_BYTES`` of text or a single document."""
    part = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // SLICE_BYTES
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    for start, stop in zip(starts, [*starts[1:], len(part)]):
        yield batch.slice(start, stop - start)


def deal(docs: DataFrame) -> Dealing:
    """Cut the suffixes into groups of about ``GROUP_WINDOWS``, judged by stretches of texts from the whole corpus."""
    size, number = docs.agg(F.sum(F.octet_length("text")), F.count("text")).first()
    windows = (size or 0) // 6
    groups, none = max(1, -(-windows // GROUP_WINDOWS)), np.zeros(0, np.uint64)
    if groups == 1:
        return Dealing(1, none, none)
    length, draw = F.length("text"), F.xxhash64("doc_id", F.length("text"))
    start = F.pmod(draw, F.greatest(F.lit(1), length - SAMPLE_CHARS)).cast("int") + 1
    drawn = docs.where(F.pmod(F.xxhash64(draw), F.lit(1 << 30)) < (SAMPLE_TEXTS + groups) / number * (1 << 30))
    sample = drawn.select(F.substring("text", start, F.lit(SAMPLE_CHARS)).alias("text"), length.alias("length")).collect()
    words, counts = word_hashes([r["text"] for r in sample])
    if len(words) < WINDOW:
        return Dealing(groups, none, none)
    keys = prefixes(words)
    prefix, place = np.unique(keys[anchors(keys)], return_inverse=True)
    weights = np.repeat([max(1, (r["length"] or 0) / SAMPLE_CHARS) for r in sample], counts)[: len(place)]
    share = np.bincount(place, weights) / weights.sum()
    frequent = share * windows > GROUP_WINDOWS / 2
    below = np.cumsum(np.where(frequent, 0, share))
    cuts = np.searchsorted(below, below[-1] * np.arange(1, groups) / groups)
    return Dealing(groups, np.unique(prefix[np.minimum(cuts, len(prefix) - 1)]), prefix[frequent])


def settle(batch: pd.DataFrame, seen: pd.DataFrame | None) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Mark repeated windows in rows ordered by (prefix, doc_id); ``seen`` has the nodes of the last open prefix."""
    place = batch["place"].to_numpy(np.int64)
    sizes, masks = batch["windows"].to_numpy(), place & (1 << WINDOWS_AT) - 1
    row = np.repeat(np.arange(len(batch)), sizes)
    bit = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    open_bits = (masks[row] >> bit & 1) == 0
    row, bit = row[open_bits], bit[open_bits]
    packed = np.zeros((len(row), 8), np.uint8)
    packed[:, :HASH_BYTES] = np.frombuffer(b"".join(batch["hashes"]), np.uint8).reshape(-1, HASH_BYTES)
    nodes = pd.DataFrame(
        {
            "prefix": batch["prefix"].to_numpy()[row],
            "hash": packed.view("<u8").ravel(),
            "doc_id": batch["doc_id"].to_numpy()[row],
        }
    )
    known = nodes if seen is None else pd.concat([seen, nodes], ignore_index=True)
    first = known.groupby(["prefix", "hash"], sort=False)["doc_id"].transform("min").to_numpy()
    repeated = first[len(known) - len(nodes) :] < nodes["doc_id"].to_numpy()
    masks = masks + np.bincount(row, np.where(repeated, 1 << bit, 0), minlength=len(batch)).astype(np.int64)
    last = known[known["prefix"] == batch["prefix"].iloc[-1]]
    marked = batch[["doc_id"]].assign(start=place >> START_AT, repeated=masks.astype(np.int32))[masks > 0]
    return marked, last.drop_duplicates(["prefix", "hash"])


def dealt_runs(docs: DataFrame) -> DataFrame:
    """The runs of all documents with their numbers of windows, each group in one partition and ordered by prefix and doc_id."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id IS NOT NULL")
    dealing = deal(texts)

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            found = runs_of_batch(batch["doc_id"].to_numpy(), batch["text"].to_pylist(), dealing)
            if found is not None:
                yield found

    runs = texts.mapInArrow(find_runs, RUNS).repartition(dealing.groups, "area").sortWithinPartitions("prefix", "doc_id")
    return runs.withColumn("windows", F.shiftright("place", WINDOWS_AT).bitwiseAND((1 << START_AT - WINDOWS_AT) - 1).cast("int"))


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, start, repeated): bit k of ``repeated`` marks the window that starts at word start + k."""

    def settle_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = None
        for batch in batches:
            if len(batch):
                marked, seen = settle(batch, seen)
                yield marked

    return dealt_runs(docs).mapInPandas(settle_all, "doc_id long, start long, repeated int")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Add n_words, n_removed and kept_text to documents with doc_id and text.

    Words are runs of characters other than ASCII white space. A word goes when a window of 13
    words that covers it also starts in a document with a smaller doc_id; windows are judged on the
    texts as given. kept_text has the other words, joined by single spaces. Null and empty texts have
    no words. Rows with a null doc_id keep all their words; rows that repeat a doc_id and its text get
    equal results. Other columns pass through, except earlier ones of these names.
    """
    added = ("n_words", "n_removed", "kept_text")
    docs = docs.drop(*added)
    marks = (
        repeated_windows(docs)
        .groupBy(F.col("doc_id").alias("_doc"))
        .agg(F.collect_list(F.struct("start", "repeated")).alias("_marks"))
        .select("_doc", F.col("_marks.start").alias("_starts"), F.col("_marks.repeated").alias("_masks"))
    )

    def cut(texts: pd.Series, starts: pd.Series, masks: pd.Series) -> pd.DataFrame:
        rows = []
        for text, start, mask in zip(texts, starts, masks):
            words = (text or "").encode("utf-8", "surrogatepass").split()
            removed = np.zeros(len(words) + WINDOW + 1, np.int64)
            if start is not None and len(words):
                at = (np.asarray(start)[:, None] + np.arange(SPAN))[(np.asarray(mask)[:, None] >> np.arange(SPAN) & 1) == 1]
                np.add.at(removed, at, 1)
                np.add.at(removed, at + WINDOW, -1)
            gone = np.cumsum(removed)[: len(words)] > 0
            kept = [w for w, g in zip(words, gone) if not g] if gone.any() else words
            rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "replace")))
        return pd.DataFrame(rows, columns=list(added))

    result = F.pandas_udf(cut, "n_words long, n_removed long, kept_text string")
    joined = docs.join(marks, docs["doc_id"] == marks["_doc"], "left")
    with_result = joined.withColumn("_result", result(F.col("text").cast("string"), "_starts", "_masks"))
    return with_result.select(*[docs[c] for c in docs.columns], "_result.*")
