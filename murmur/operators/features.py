"""Corpus preparation and text features in SQL form.

Vocabulary, document frequency, IDF, term counts and TF-IDF are computed with
explode + hash aggregation, so every number is exact and every tie is broken the
same way on every run. They match what the classifier's feature stages compute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmur.functions.text import clean_text, label_from_polarity, tokenize

VOCAB_SIZE = 1 << 15
MIN_DOC_FREQ = 5

CORPUS_COLUMNS = ("polarity", "id", "date", "query", "author", "tweet")


def filter_corpus(corpus: DataFrame) -> DataFrame:
    """Rows with no null in the six columns and polarity 0 or 4; tweet cleaned.

    Repeated rows stay (a multiset), also repeats with the other polarity.
    """
    kept = corpus.dropna(how="any", subset=list(CORPUS_COLUMNS)).where(F.col("polarity").isin(0, 4))
    return kept.select(*[clean_text("tweet").alias("tweet") if c == "tweet" else F.col(c)
                         for c in CORPUS_COLUMNS])


def with_label(df: DataFrame, polarity: str = "polarity") -> DataFrame:
    return df.withColumn("label", label_from_polarity(polarity))


def hash_split(df: DataFrame, id_col: str = "id", test_pct: int = 10, seed: int = 42) -> DataFrame:
    """Add ``split`` = 'train' or 'test': every id on one side, about test_pct %
    of rows on the test side, the same on every run and cluster size.

    Ids fall into 65,536 slots by a seeded hash. The lowest slots that hold the test
    share of rows go to test, so the split itself is a filter on the hash, and new
    ids move only ids near the boundary. A slot too full for the share stays in training.
    """
    if not 0 < test_pct < 100:
        raise ValueError("test_pct must be between 0 and 100")
    slot = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 48)
    sizes = sorted((r["slot"], r["count"]) for r in df.groupBy(slot.alias("slot")).count().collect())
    wanted = sum(n for _, n in sizes) * test_pct / 100
    taken, last, skipped = 0, -1, []
    for number, n in sizes:
        if taken >= wanted:
            break
        if taken + n <= 1.2 * wanted:
            taken, last = taken + n, number
        else:
            skipped.append(number)
    if not taken and len(sizes) > 1:  # a few ids with many rows each
        last = min(sizes, key=lambda s: s[1])[0]
        is_test = slot == last
    else:
        is_test = (slot <= last) & ~slot.isin([s for s in skipped if s < last])
    return df.withColumn("split", F.when(is_test, "test").otherwise("train"))


def class_distribution(split_df: DataFrame, by: str = "polarity") -> DataFrame:
    """Rows per class, in total and per side of the split."""
    return split_df.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_total"),
        F.sum((F.col("split") == "train").cast("long")).alias("n_train"),
        F.sum((F.col("split") == "test").cast("long")).alias("n_test"),
    )


def tokenized(df: DataFrame, text_col: str = "tweet") -> DataFrame:
    """Add ``tokens`` from an already cleaned text column."""
    return df.withColumn("tokens", tokenize(text_col))


def term_stats(docs: DataFrame, tokens: str = "tokens") -> DataFrame:
    """term, term_count and doc_count of every term; the row with a null term counts the documents.

    Each document emits its tokens (term counts) and its distinct tokens
    (document counts) from one generator, so the corpus is read once; one hash
    aggregate with a partial stage absorbs frequent terms.
    """
    pairs = F.concat(
        F.transform(tokens, lambda t: F.struct(t.alias("term"), F.lit(1).alias("tc"), F.lit(0).alias("dc"))),
        F.transform(F.array_distinct(tokens), lambda t: F.struct(t.alias("term"), F.lit(0).alias("tc"), F.lit(1).alias("dc"))),
        F.array(F.struct(F.lit(None).cast("string").alias("term"), F.lit(0).alias("tc"), F.lit(1).alias("dc"))),
    )
    return docs.select(F.inline(pairs)).groupBy("term").agg(
        F.sum("tc").cast("long").alias("term_count"), F.sum("dc").cast("long").alias("doc_count")
    )


def top_terms(stats: DataFrame, size: int = VOCAB_SIZE) -> DataFrame:
    """The ``size`` terms with the highest total count (ties by term) and their positions from 1.

    The top-k is a bounded heap per task.
    """
    order = [F.col("term_count").desc(), F.col("term").asc()]
    top = stats.where("term IS NOT NULL").orderBy(*order).limit(size)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def vocabulary(docs: DataFrame, size: int = VOCAB_SIZE, tokens: str = "tokens") -> DataFrame:
    """The ``size`` most frequent terms of the documents: term, term_count, doc_count, position."""
    return top_terms(term_stats(docs, tokens), size)


def idf_weights(vocab: DataFrame, n_docs: int, min_doc_freq: int = MIN_DOC_FREQ) -> DataFrame:
    """term, df, idf = ln((m + 1) / (df + 1)), or 0.0 when df < min_doc_freq."""
    idf = F.log((F.lit(float(n_docs)) + 1.0) / (F.col("doc_count") + 1.0))
    return vocab.select(
        "term",
        F.col("doc_count").alias("df"),
        F.when(F.col("doc_count") >= min_doc_freq, idf).otherwise(F.lit(0.0)).alias("idf"),
    )


def term_frequencies(docs: DataFrame, vocab: DataFrame, key: str, tokens: str = "tokens") -> DataFrame:
    """key, term, tf for every vocabulary term occurring in a document.

    Spark broadcasts the vocabulary when it is small; then only the (key, term)
    count shuffles, after a map-side partial count.
    """
    exploded = docs.select(key, F.explode(tokens).alias("term"))
    in_vocab = exploded.join(vocab.select("term"), "term", "left_semi")
    return in_vocab.groupBy(key, "term").agg(F.count(F.lit(1)).alias("tf"))


def tfidf(tf: DataFrame, idf: DataFrame, key: str) -> DataFrame:
    """key, term, weight = tf * idf (zero weights kept)."""
    return tf.join(idf.select("term", "idf"), "term", "inner").select(
        key, "term", (F.col("tf") * F.col("idf")).alias("weight")
    )
