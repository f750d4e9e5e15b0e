"""Turn raw documents into packed training sequences, one stage after another.

Every stage takes (spark, docs, sf_dir) and returns a table; each result is written to the shared
folder and read back as the next stage's documents, so a lost executor costs one stage at most.
All stages but the last keep the columns of documents, whatever else those are called.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm import language, minhash, packing, repeats, toxicity
from murmur.llm.jobs import documents, tokenizer_file
from murmur.session import new_run_dir, stored, table_path


DOCUMENTS_PER_BATCH, BYTES_PER_BATCH = 2000, 8_000_000


def in_small_batches(stage: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable:
    """Let a stage hand few documents at a time to its Python workers, in place of the session's settings.

    Documents are long, so Spark's usual 10,000 rows or 64 MB would take much memory. A single longer text is a batch of its own.
    """

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", DOCUMENTS_PER_BATCH)
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BYTES_PER_BATCH)
        return stage(spark, docs, sf_dir)

    return run_stage


def set_apart(docs: DataFrame) -> DataFrame:
    """All columns but the text as one column, with doc_id and text beside it: results then clash with no column."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    return docs.select(F.struct(*others).alias("document"), "doc_id", "text")


def put_back(found: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` from documents set apart, with some of them changed."""
    changed = {"text": F.col("text")} | changed
    return found.select(*[changed.get(c, F.col("document")[c]).alias(c) for c in docs.columns])


@in_small_batches
def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language: those without a text or without a letter.

    Where no document has a lang to learn from, all others stay.
    """
    predicted = language.add_language(set_apart(docs), language.fit(docs))
    return put_back(predicted.where(~F.col("lang_pred").eqNullSafe(language.UNKNOWN)), docs)


@in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier of the labelled ones calls toxic."""
    model = toxicity.fit(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return put_back(toxicity.add_toxicity(set_apart(docs), model).where("predicted = 0"), docs)


@in_small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, and all without an id."""
    groups = minhash.near_duplicates(docs, new_run_dir(spark, "near-duplicates"))
    kept = docs.join(groups.where("kept").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id IS NULL"))


@in_small_batches
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages out of all but the first document that has them; other texts stay as they are."""
    cut = repeats.remove_repeats(set_apart(docs))
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return put_back(cut, docs, text=text, n_chars=F.length(text).cast("long"))


@in_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of at most 2048 tokens: one row per piece, with its ids."""
    pieces = packing.tokenized_pieces(docs, tokenizer_file("byte_bpe_50k.json"), with_ids=True)
    pieces = stored(pieces.withColumn("number", F.monotonically_increasing_id()), "token-pieces")
    packed = packing.pack(pieces.drop("ids"), packing.pieces_at_most(docs))
    return packed.join(pieces.select("number", "ids"), "number").drop("number")


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables and return the packed pieces."""
    docs, path = documents(spark, sf_dir), new_run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
