"""Near-duplicate documents by b-bit MinHash.

A document is the set of its word shingles. Documents with equal sets are one class from
the start. Of the others, bands of minima propose candidate pairs; the low bits of the minima,
packed into a short signature, estimate a pair's similarity with chance matches taken out; and
pairs whose estimate is near enough are confirmed on their full sets.

Buckets of a band can be huge, so their pairs are never listed: members are compared with their
next neighbours in a bucket first. Where a bucket then still holds several components, members
outside its largest one are held against the whole bucket, block by block inside the tasks, and
only the links that join components leave a task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmur.llm.components import connect, stored

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
BANDS, BAND_ROWS, LOW_BITS = 24, 4, 4  # a pair at 80 % shares no band once in 300,000 times
HASHES = BANDS * BAND_ROWS
ESTIMATE_MARGIN = 0.2  # five standard deviations of the estimate at 80 %
REACH = 3
BLOCK_SHINGLES = 1_000_000  # 8 MB of hashes

_draw = np.random.default_rng(11)
FACTORS = (_draw.integers(0, 1 << 31, (HASHES, 1)) * 2 + 1).astype(np.uint32)
SHIFTS = _draw.integers(0, 1 << 32, (HASHES, 1)).astype(np.uint32)
ODD = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of ``width`` words; a shorter text is one shingle as a whole.

    Words are runs of characters other than ASCII white space, with A-Z in lower case.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(hashes))
    if width > 1:
        total = hashes[: len(hashes) - width + 1].copy()
        for place in range(1, width):
            total *= ODD
            total ^= total >> np.uint64(31)
            total += hashes[place : place + len(total)]
        hashes = (total ^ total >> np.uint64(30)) * ODD
    return np.unique(hashes)


def minima(shingles: np.ndarray) -> np.ndarray:
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(values), 4096):
        np.minimum(low, (FACTORS * values[at : at + 4096] + SHIFTS).min(axis=1), out=low)
    return low


def band_keys(low: np.ndarray) -> np.ndarray:
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in low.reshape(BANDS, BAND_ROWS).T:
        keys = (keys ^ column) * ODD
        keys ^= keys >> np.uint64(32)
    return keys.view(np.int64)


def pack_low_bits(low: np.ndarray) -> bytes:
    nibbles = (low & ((1 << LOW_BITS) - 1)).astype(np.uint8)
    return (nibbles[::2] << 4 | nibbles[1::2]).tobytes()


def estimate_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Similarity of packed signatures (pair, byte): the share of equal low bits less what chance gives."""
    differ = left ^ right
    differ |= differ >> 1 & 0x77
    differ |= differ >> 2 & 0x33
    unequal = np.bitwise_count(differ & 0x11).sum(axis=1)
    chance = 0.5**LOW_BITS
    return (1 - unequal / HASHES - chance) / (1 - chance)


def sign(docs: DataFrame, width: int) -> DataFrame:
    """Per document: n_shingles, a key that equal sets share, band keys and the packed signature."""

    def summarize(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            shingles = shingle_set(text, width)
            low = minima(shingles)
            rows.append((len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), band_keys(low), pack_low_bits(low)))
        return pd.DataFrame(rows, columns=["n_shingles", "set_key", "bands", "signature"])

    summary = F.pandas_udf(summarize, "n_shingles long, set_key binary, bands array<long>, signature binary")
    return docs.select("doc_id", summary(F.col("text").cast("string")).alias("s")).select("doc_id", "s.*")


def bucket_members(classes: DataFrame) -> DataFrame:
    """Rows (bucket, doc, n_shingles, following) of all buckets with two members at least."""
    rows = classes.select(F.explode("bands").alias("bucket"), F.col("doc_id").alias("doc"), "n_shingles")
    ordered = Window.partitionBy("bucket").orderBy("doc")
    following = F.array_compact(F.array(*[F.lead("doc", k).over(ordered) for k in range(1, REACH + 1)]))
    placed = rows.select("*", F.lag("doc").over(ordered).alias("before"), following.alias("following"))
    return placed.where("before IS NOT NULL OR size(following) > 0").drop("before")


def join_components(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) that join the components of each bucket; members have a column component.

    Members outside the largest component of a bucket are asked, and all are held against them. Both sides
    are cut into blocks of about ``BLOCK_SHINGLES``, and each block of one side meets each of the other.
    """
    weight = F.struct(F.sum("n_shingles").alias("weight"), "component")
    buckets = members.groupBy("bucket", "component").agg(F.count("*").alias("n"), weight.alias("part"))
    buckets = buckets.groupBy("bucket").agg(F.max("part").alias("main"), F.sum("part.weight").alias("weight"), F.sum("n").alias("n"))
    mixed = buckets.where((F.col("weight") > F.col("main.weight")) & (F.col("n") > REACH + 1)).select(
        "bucket",
        F.col("main.component").alias("main"),
        F.ceil(F.col("weight") / BLOCK_SHINGLES).alias("blocks"),
        F.ceil((F.col("weight") - F.col("main.weight")) / BLOCK_SHINGLES).alias("asked_blocks"),
    )
    rows = members.drop("following").join(mixed, "bucket")
    asked, draw = F.col("component") != F.col("main"), F.xxhash64("doc")
    own, own_asked = F.pmod(draw, "blocks"), F.pmod(draw, "asked_blocks")
    held_in = F.transform(F.sequence(F.lit(0), F.col("asked_blocks") - 1), lambda k: F.struct(k.alias("x"), own.alias("y")))
    asked_in = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(own_asked.alias("x"), k.alias("y")))
    cells = F.when(asked, F.array_union(held_in, asked_in)).otherwise(held_in)
    dealt = rows.select("bucket", "doc", "component", asked.alias("asked"), own_asked.alias("own"), F.explode(cells).alias("cell"))
    dealt = dealt.withColumn("asked", F.col("asked") & (F.col("cell.x") == F.col("own"))).drop("own")
    return (
        dealt.join(sets.withColumnRenamed("doc_id", "doc"), "doc").groupBy("bucket", "cell").applyInPandas(links_of_block, "a long, b long").distinct()
    )


def links_of_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Compare the asked rows with all rows of a block until each one's component is settled."""
    docs, component = rows["doc"].to_numpy(), rows["component"].to_numpy().copy()
    signatures = np.frombuffer(b"".join(rows["signature"]), np.uint8).reshape(len(rows), -1)
    sizes = rows["shingles"].map(len).to_numpy() // 8
    ends = np.cumsum(sizes)
    values, places = np.unique(np.frombuffer(b"".join(rows["shingles"]), np.uint64), return_inverse=True)
    marked, links = np.zeros(len(values), bool), []
    for row in np.flatnonzero(rows["asked"]):
        others = component != component[row]
        if not (others & may_be_similar(signatures, signatures[row])).any():
            continue
        own = places[ends[row] - sizes[row] : ends[row]]
        marked[own] = True
        common = np.add.reduceat(marked[places], ends - sizes, dtype=np.int64)
        marked[own] = False
        linked = others & (100 * common >= SIMILAR_PERCENT * (sizes + sizes[row] - common))
        joined, first = np.unique(component[linked], return_index=True)
        links += [(docs[row], other) for other in docs[linked][first]]
        component[np.isin(component, joined)] = component[row]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def may_be_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return estimate_similarity(left, right) >= SIMILAR_PERCENT / 100 - ESTIMATE_MARGIN


def confirm(pairs: DataFrame, classes: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full sets have an intersection of at least 80 % of their union."""

    def likely(left: pd.Series, right: pd.Series) -> pd.Series:
        both = [np.frombuffer(b"".join(side), np.uint8).reshape(len(side), -1) for side in (left, right)]
        return pd.Series(may_be_similar(*both))

    def linked(left: pd.Series, right: pd.Series) -> pd.Series:
        found = []
        for one, two in zip(left, right):
            common = len(np.intersect1d(np.frombuffer(one, np.uint64), np.frombuffer(two, np.uint64), assume_unique=True))
            found.append(100 * common >= SIMILAR_PERCENT * ((len(one) + len(two)) // 8 - common))
        return pd.Series(found, dtype=bool)

    def with_both(table: DataFrame, value: str) -> DataFrame:
        sides = [table.select(F.col("doc_id").alias(side), F.col(value).alias(f"of_{side}")) for side in "ab"]
        return pairs.join(sides[0], "a").join(sides[1], "b")

    pairs = with_both(classes, "signature").where(F.pandas_udf(likely, "boolean")("of_a", "of_b")).select("a", "b")
    return with_both(sets, "shingles").where(F.pandas_udf(linked, "boolean")("of_a", "of_b")).select("a", "b")


def near_duplicates(docs: DataFrame, path: str, width: int = SHINGLE_WORDS) -> DataFrame:
    """Rows (doc_id, n_shingles, component_id, kept) for documents with doc_id and text.

    Documents are linked when 100 * intersection >= 80 * union of their sets of ``width``-word shingles; component_id
    is the smallest doc_id reachable over links, and kept marks the document that has it. Null, empty and
    blank texts have no shingles and are linked with nothing. doc_id names a document: rows that repeat
    one are in the same component, and a null one is its own. ``path`` is a new shared folder for
    intermediate tables.
    """
    signed = stored(sign(docs.select(F.col("doc_id").cast("long"), "text"), width), f"{path}/signed")
    filled = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    equal = stored(filled.groupBy("set_key").agg(F.min("doc_id").alias("first")), f"{path}/equal")
    classes = filled.join(equal.select("set_key", F.col("first").alias("doc_id")), ["set_key", "doc_id"])
    classes = stored(classes.select("doc_id", "n_shingles", "bands", "signature").dropDuplicates(["doc_id"]), f"{path}/classes")
    members = stored(bucket_members(classes), f"{path}/members")

    pack = F.pandas_udf(lambda texts: pd.Series([shingle_set(t, width).tobytes() for t in texts], dtype=object), "binary")
    involved = classes.join(members.select(F.col("doc").alias("doc_id")), "doc_id", "left_semi").select("doc_id", "signature")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(involved, "doc_id")
    sets = texts.select("doc_id", "signature", pack("text").alias("shingles")).dropDuplicates(["doc_id"])
    sets = stored(sets, f"{path}/sets")

    pairs = members.select(F.col("doc").alias("a"), F.explode("following").alias("b")).distinct()
    stars = connect(stored(confirm(pairs, classes, sets), f"{path}/near-links"), f"{path}/near")
    labels = stars.select(F.col("a").alias("doc"), F.col("b").alias("root"))
    labelled = members.join(labels, "doc", "left").withColumn("component", F.coalesce("root", "doc")).drop("root")
    links = stored(join_components(labelled, sets), f"{path}/far-links")
    stars = connect(stars.union(links), f"{path}/all")

    roots = equal.join(stars.toDF("first", "root"), "first", "left").select("set_key", F.coalesce("root", "first").alias("root"))
    result = signed.join(roots, "set_key", "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("root", "doc_id")).otherwise(F.col("doc_id"))
    return result.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
