"""Named jobs of this package: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm import bpe, hamming, language, minhash, packing, repeats, scoring, toxicity, wavelet, winnowing
from murmur.llm.samples import remainder
from murmur.session import new_run_dir, table_path


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every text: digests of the ids and of the decoded text per document."""
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    texts = documents(spark, tables_dir).select("doc_id", "text")
    decoded = bpe.decode_ids(bpe.encode_texts(texts, tokenizer), tokenizer)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens: one row per piece."""
    docs = documents(spark, tables_dir)
    pieces = packing.tokenized_pieces(docs, tokenizer_file("byte_bpe_50k.json"))
    return packing.pack(pieces, packing.pieces_at_most(docs))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' ids as token files, read them back and report each document's place in them."""
    path = new_run_dir(spark, "token-files")
    wavelet.write_token_files(documents(spark, tables_dir), path, tokenizer_file("word_bpe_49k.json"))
    return wavelet.read_token_files(spark, path)


def learn_languages(docs: DataFrame) -> language.LanguageModel:
    """The language model of the documents outside the held-out fifth."""
    return language.fit(docs.where(remainder("doc_id", 5) != 0))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document with a model that never saw the held-out fifth."""
    docs = documents(spark, tables_dir)
    predicted = language.add_language(docs.select("doc_id", "text"), learn_languages(docs))
    return predicted.select("doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")


def learn_toxicity(spark: SparkSession, tables_dir: str) -> toxicity.ToxicityModel:
    """The toxicity model of the labelled documents outside the held-out fifth."""
    labels = spark.read.parquet(table_path(tables_dir, "labels")).select("doc_id", "toxic")
    learnable = remainder("doc_id", 5) != 0
    return toxicity.fit(documents(spark, tables_dir).where(learnable), labels.where(learnable))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model that never saw the labels of the held-out fifth."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    scored = toxicity.add_toxicity(docs, learn_toxicity(spark, tables_dir))
    return scored.select("doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove passages that occur in an earlier document and report what is left of each document."""
    cut = repeats.remove_repeats(documents(spark, tables_dir).select("doc_id", "text"))
    digest = F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")
    return cut.select("doc_id", "n_words", "n_removed", digest)


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that share 80 % of their word pairs and mark the one of each group that stays."""
    return minhash.near_duplicates(documents(spark, tables_dir), new_run_dir(spark, "near-duplicates"), width=2)


def fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and show how like it is to an edited copy and to its neighbour."""
    return winnowing.compare_with_edits(documents(spark, tables_dir), new_run_dir(spark, "fingerprints"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest binary codes, over all vectors, for every vector whose id is divisible by 20."""
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings"))
    codes = vectors.select(F.col("vec_id").alias("id"), hamming.sign_code(F.col("embedding")).alias("code"))
    return hamming.nearest_codes(codes, codes.where("id % 20 = 0"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with models that learned from all but the held-out tenth."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    learnable = docs.where(remainder("doc_id", 10) != 0)
    scored = scoring.score_texts(docs, learnable, new_run_dir(spark, "language-model"))
    return scored.withColumn("held_out", remainder("doc_id", 10) == 0)
