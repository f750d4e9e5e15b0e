"""The network of who mentions whom, and the influence of each handle in it."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.functions.text import strip_urls
from murmur.session import new_run_dir, stored

DAMPING = 0.85
TOLERANCE = 1e-12


def mention_links(texts: DataFrame) -> DataFrame:
    """Distinct links (source, target) from authors to the other handles that their texts mention, in lower case.

    A mention is @ and the ASCII word after it. Links to pages and mail addresses hold none. Rows without an author or a
    text are left out.
    """
    named = F.regexp_extract_all(strip_urls("tweet"), F.lit("(?<![A-Za-z0-9_])@([A-Za-z0-9_]+)"))
    handles = F.array_distinct(F.transform(named, lambda handle: F.lower(handle)))
    links = texts.where("author IS NOT NULL AND tweet IS NOT NULL").select(
        F.lower("author").alias("source"), F.explode(handles).alias("target")
    )
    return links.where("source <> target").distinct()


def influence(links: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """PageRank of distinct links (source, target): handle, mentioned_by, rank. The ranks sum to 1.

    All handles get the same share of the random jumps and of the handles that link to none. Ranks are therefore in
    proportion to the weights w(h) = 1 + 0.85 * sum of w(a) / (links of a) over all a linking to h, which need no such
    share. Only handles that link on can pass weight on, so the steps run over the links between those alone, until what
    is still to come is below ``tolerance`` of the whole.
    """
    spark, path = links.sparkSession, new_run_dir(links.sparkSession, "influence")
    links = stored(links, "mention-links")
    degrees = links.groupBy("source").agg((DAMPING / F.count(F.lit(1))).alias("share"))
    shares = stored(links.join(degrees, "source"), "mention-shares")
    inner = stored(shares.join(degrees.select(F.col("source").alias("target")), "target", "left_semi"), "inner-links")
    linking = degrees.count()

    gains = inner.groupBy(F.col("target").alias("source")).agg(F.sum("share").alias("gain"))
    for step in count():
        gains.write.parquet(f"{path}/step={step}")
        gains = spark.read.schema(gains.schema).parquet(f"{path}/step={step}")
        moved = gains.agg(F.sum("gain")).first()[0] or 0.0
        if moved * DAMPING / (1 - DAMPING) <= tolerance * linking:
            break
        passed = inner.join(gains, "source").select(F.col("target").alias("source"), (F.col("share") * F.col("gain")).alias("gain"))
        gains = passed.groupBy("source").agg(F.sum("gain").alias("gain"))
    gained = spark.read.schema(gains.schema).parquet(*[f"{path}/step={s}" for s in range(step + 1)])
    weights = gained.groupBy("source").agg(F.sum("gain").alias("gain"))

    weight = F.lit(1.0) + F.coalesce("gain", F.lit(0.0))
    received = shares.join(weights, "source", "left").select(
        F.col("target").alias("handle"), F.lit(1).alias("links"), (F.col("share") * weight).alias("received")
    )
    sources = degrees.select(F.col("source").alias("handle"), F.lit(0).alias("links"), F.lit(0.0).alias("received"))
    found = stored(
        received.union(sources).groupBy("handle").agg(
            F.sum("links").alias("mentioned_by"), (F.lit(1.0) + F.sum("received")).alias("weight")
        ),
        "influence-weights",
    )
    whole = found.agg(F.sum("weight")).first()[0] or 1.0
    return found.select("handle", "mentioned_by", (F.col("weight") / whole).alias("rank"))
