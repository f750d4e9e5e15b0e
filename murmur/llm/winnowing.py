"""Document fingerprints by winnowing, in SQL expressions only.

A rolling hash runs over every three consecutive words. Of each four consecutive hashes the
smallest is chosen, the rightmost of equal ones, and kept with its position. Any six words that
two texts share therefore put at least one equal hash into both fingerprints. In scripts that put no
blanks between words, each character counts as a word.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmur.llm.components import stored

POSITION_BITS = 28
BUCKET_DOCS = 1024
UNSPACED = "[\\p{IsHan}\\p{IsHiragana}\\p{IsKatakana}\\p{IsThai}\\p{IsLao}\\p{IsKhmer}\\p{IsMyanmar}\\p{IsTibetan}]"


def rotate(value: Column, bits: int) -> Column:
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits))


def smaller_of(values: str, apart: int) -> Column:
    """Each value or the one ``apart`` places later, whichever is smaller; a short array keeps its smallest."""
    size = F.size(values)
    paired = F.zip_with(
        F.slice(values, 1, F.greatest(F.lit(0), size - apart)),
        F.slice(values, apart + 1, F.greatest(F.lit(0), size - apart)),
        lambda a, b: F.least(a, b),
    )
    return F.when(size > apart, paired).when(size > 0, F.array(F.array_min(values))).otherwise(F.col(values))


def add_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add the fingerprint of a text column: an array of longs, 35 bits of hash above 28 bits that count positions down.

    Texts with fewer words than a window needs give the smallest hash they have; a text without
    words gives an empty array. Positions are exact for texts of up to 2**28 words. Each step is a
    column of its own, so that no step is computed more than once.
    """
    kept, last = df.columns, F.lit((1 << POSITION_BITS) - 1)
    spaced = F.when(F.col(text).rlike(UNSPACED), F.regexp_replace(text, f"({UNSPACED})", " $1 ")).otherwise(F.col(text))
    words = F.filter(F.split(spaced, "[ \\t-\\r]+"), lambda w: w != "")

    def gram(first: Column, place: Column) -> Column:
        second, third = (F.coalesce(F.get("_hashes", place + k), F.lit(0)) for k in (1, 2))
        rolled = rotate(first, 2).bitwiseXOR(rotate(second, 1)).bitwiseXOR(third)
        return F.shiftleft(F.shiftrightunsigned(rolled, 29), POSITION_BITS).bitwiseOR(last - place)

    first_words = F.slice("_hashes", 1, F.greatest(F.lit(1), F.size("_hashes") - 2))
    return (
        df.withColumn("_hashes", F.transform(words, lambda w: F.xxhash64(w)))
        .withColumn("_grams", F.transform(first_words, gram))
        .withColumn("_pairs", smaller_of("_grams", 1))
        .withColumn(name, smaller_of("_pairs", 2))
        .select(*kept, F.array_distinct(name).alias(name))
    )


def hashes_of(fingerprint: Column) -> Column:
    return F.transform(fingerprint, lambda v: F.shiftrightunsigned(v, POSITION_BITS))


def likeness(left: Column, right: Column) -> Column:
    """Shared share of all distinct hashes of two fingerprints; two empty ones are alike."""
    union = F.size(F.array_union(left, right))
    return F.when(union == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(left, right)) / union)


def as_text(fingerprint: Column) -> Column:
    """``hash@position`` in hexadecimal digits and decimal numbers, in text order."""
    last = (1 << POSITION_BITS) - 1
    return F.array_join(
        F.transform(
            fingerprint,
            lambda v: F.concat(
                F.lower(F.hex(F.shiftrightunsigned(v, POSITION_BITS))), F.lit("@"), (F.lit(last) - v.bitwiseAND(last)).cast("string")
            ),
        ),
        " ",
    )


def bucket_of(ids: DataFrame) -> Column:
    """Number buckets of about a thousand documents in the order of doc_id, however the ids are spread; a null id gives -1.

    The bounds are looked up in two steps, first among lists of bounds and then in one list.
    """
    buckets = -(-ids.count() // BUCKET_DOCS)
    if buckets < 2:
        return F.when(F.col("doc_id").isNull(), -1).otherwise(0).cast("long")
    shares = [k / buckets for k in range(1, buckets)]
    found = ids.agg(F.percentile_approx("doc_id", shares, max(10_000, 4 * buckets))).first()[0] or []
    bounds, side = sorted(set(found)), int(buckets**0.5) + 1
    lists = [bounds[at : at + side] for at in range(0, len(bounds), side)]
    starts = F.from_json(F.lit(json.dumps([own[0] for own in lists])), "array<bigint>")
    number = F.size(F.filter(starts, lambda b: b <= F.col("doc_id")))
    own = F.get(F.from_json(F.lit(json.dumps(lists)), "array<array<bigint>>"), number - 1)
    place = F.when(number > 0, number * side + F.size(F.filter(own, lambda b: b <= F.col("doc_id")))).otherwise(0)
    return F.when(F.col("doc_id").isNull(), -1).otherwise(place).cast("long")


def with_next(docs: DataFrame, path: str) -> DataFrame:
    """Add own, next_text and next_own: fingerprints, and the text of the document with the next higher doc_id.

    The last document is followed by the first. Ids are dealt into buckets of about a thousand, texts
    are shuffled once by bucket, and only the first text of each bucket travels to the bucket before it.
    ``path`` is a new shared folder.
    """
    ids = docs.select("doc_id")
    bucket = bucket_of(ids)

    firsts = ids.withColumn("bucket", bucket).groupBy("bucket").agg(F.min("doc_id").alias("first"))
    order = Window.orderBy("bucket")
    every = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.coalesce(F.lag("bucket").over(order), F.last("bucket").over(every))
    heads = stored(firsts.select("first", before.alias("bucket")), f"{path}/heads")
    head_texts = docs.join(heads, docs["doc_id"].eqNullSafe(heads["first"])).select("bucket", F.col("text").alias("head_text"))
    head_texts = add_fingerprint(stored(head_texts.dropDuplicates(["bucket"]), f"{path}/head-texts"), "head_text", "head_own")

    in_bucket = Window.partitionBy("bucket").orderBy("doc_id")
    placed = add_fingerprint(docs.withColumn("bucket", bucket).repartition("bucket"), "text", "own")
    placed = placed.select("*", F.lead("text").over(in_bucket).alias("after"), F.lead("own").over(in_bucket).alias("own_after"))
    return placed.join(head_texts, "bucket", "left").select(
        *docs.columns,
        "own",
        F.coalesce("after", "head_text").alias("next_text"),
        F.coalesce("own_after", "head_own").alias("next_own"),
    )


def compare_with_edits(docs: DataFrame, path: str) -> DataFrame:
    """Fingerprint each whole text, its edited text and the next document, and compare them.

    The edit replaces the last quarter of a text's characters by as many from the start of the next
    document, or all it has. A null text counts as empty. Returns doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next. Rows with equal doc_id follow each other
    in any order; a null doc_id comes first. Other columns are not read.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    followed = with_next(texts, path).withColumn("n_chars", F.length("text").cast("long"))
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    kept = F.col("n_chars").cast("int") - quarter
    edited = F.concat(F.substring("text", F.lit(1), kept), F.substring("next_text", F.lit(1), quarter))
    changed = add_fingerprint(followed.select("doc_id", "n_chars", "own", "next_own", edited.alias("edited")), "edited", "changed")
    compared = changed.select(
        "*", *[hashes_of(F.col(c)).alias(f"{c}_hashes") for c in ("own", "changed", "next_own")]
    )
    return compared.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own_hashes"), F.col("changed_hashes")).alias("near_edited"),
        likeness(F.col("own_hashes"), F.col("next_own_hashes")).alias("near_next"),
    )
