"""The sentiment classifier: train, evaluate, save, load and score.

The fitted model is a Spark ML PipelineModel of four JVM stages on the cleaned
text: Tokenizer (lower case, split at single blanks), CountVectorizerModel over
a fixed vocabulary, IDFModel, LogisticRegressionModel. Cleaning stays outside
the model as Column expressions (``clean_text``) and every entry point here
applies it, so training and scoring always agree.

The vocabulary is built in SQL form on the training side (top terms by count,
ties by term) and handed to the vectorizer, so one input always yields one
model. It is the only thing brought to the Spark driver, and it is bounded by the
vocabulary size.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import IDF, CountVectorizerModel, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions.text import clean_text
from murmur.operators.features import (
    MIN_DOC_FREQ,
    VOCAB_SIZE,
    filter_corpus,
    hash_split,
    tokenized,
    vocabulary,
    with_label,
)
from murmur.operators.merge import DeltaLog
from murmur.operators.metrics import binary_metrics, exact_auc

log = logging.getLogger(__name__)

TEXT_COL = "clean"
PENALTIES = (0.0, 0.01, 0.1)
FOLDS = 3


@dataclass(frozen=True)
class TrainParams:
    vocab_size: int = VOCAB_SIZE
    min_doc_freq: int = MIN_DOC_FREQ
    test_pct: int = 10
    seed: int = 42
    max_iter: int = 100
    reg_param: float = 0.0
    elastic_net_param: float = 0.0

    def fingerprint(self) -> str:
        return hashlib.sha1(repr(sorted(asdict(self).items())).encode()).hexdigest()[:10]


@dataclass
class TrainResult:
    model: PipelineModel
    metrics: DataFrame
    predictions: DataFrame
    n_train: int
    n_test: int
    prepared: DataFrame  # cached for metrics and predictions; unpersist it once they are read


def prepare_corpus(corpus: DataFrame, params: TrainParams = TrainParams()) -> DataFrame:
    """Kept, cleaned, labelled and split corpus: id, polarity, label, clean, split."""
    kept = with_label(filter_corpus(corpus)).withColumnRenamed("tweet", TEXT_COL)
    return hash_split(kept.select("id", "polarity", "label", TEXT_COL), "id", params.test_pct, params.seed)


def fit_features(train_df: DataFrame, params: TrainParams) -> PipelineModel:
    """Tokenizer, vocabulary and IDF, fitted on the given rows only."""
    vocab_rows = vocabulary(tokenized(train_df, TEXT_COL), params.vocab_size).orderBy("position").collect()
    vocab = [r["term"] for r in vocab_rows]
    if not vocab:
        raise ValueError("the training side holds no terms")
    return Pipeline(stages=[
        Tokenizer(inputCol=TEXT_COL, outputCol="words"),
        CountVectorizerModel.from_vocabulary(vocab, inputCol="words", outputCol="tf"),
        IDF(inputCol="tf", outputCol="features", minDocFreq=params.min_doc_freq),
    ]).fit(train_df)


def fit_regression(featured: DataFrame, params: TrainParams) -> LogisticRegressionModel:
    return LogisticRegression(
        featuresCol="features", labelCol="label", maxIter=params.max_iter,
        regParam=params.reg_param, elasticNetParam=params.elastic_net_param,
    ).fit(featured)


def fit(train_df: DataFrame, params: TrainParams = TrainParams()) -> PipelineModel:
    """Fit vocabulary, IDF and logistic regression on the training rows only."""
    features = fit_features(train_df, params)
    return PipelineModel([*features.stages, fit_regression(features.transform(train_df), params)])


def positive_probability(df: DataFrame) -> DataFrame:
    """Replace ML output vectors by a plain probability-of-positive column."""
    return df.withColumn("probability", vector_to_array("probability").getItem(1))


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Apply the model to rows holding a non-null cleaned text column ``clean``."""
    return positive_probability(model.transform(df)).drop("words", "tf", "features", "rawPrediction")


def train(corpus: DataFrame, params: TrainParams = TrainParams()) -> TrainResult:
    """Filter, clean, split, fit on train, evaluate on test.

    The prepared corpus is persisted once and reused by the split count, the
    vocabulary, IDF, the optimizer passes and the evaluation.
    """
    prepared = prepare_corpus(corpus, params).persist(StorageLevel.MEMORY_AND_DISK)
    sides = {r["split"]: r["n"] for r in prepared.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_train = sides.get("train", 0)
    train_df = prepared.where(F.col("split") == "train")
    test_df = prepared.where(F.col("split") == "test")
    model = fit(train_df, params)
    predictions = predict(model, test_df).select("id", "label", "probability", "prediction")
    metrics = binary_metrics(predictions, "label", "probability", "prediction")
    log.info("training rows per side: %s", sides)
    return TrainResult(model, metrics, predictions, n_train, sides.get("test", 0), prepared)


@dataclass
class Tuning:
    model: PipelineModel  # retrained with the chosen penalty
    aucs: dict[float, float]  # mean over the folds, by penalty
    chosen: float
    test_auc: float | None


def tune(corpus: DataFrame, penalties: tuple[float, ...] = PENALTIES, folds: int = FOLDS,
         params: TrainParams = TrainParams()) -> Tuning:
    """Choose the penalty on squared coefficients by cross-validation on the training side.

    An id is in one fold with all its rows, and vocabulary and IDF never see the fold they
    are judged on. The best penalty (the smallest of equal ones) is retrained on the whole
    training side and judged on the test side.
    """
    prepared = prepare_corpus(corpus, params).persist(StorageLevel.MEMORY_AND_DISK)
    train_side = prepared.where("split = 'train'")
    fold = F.pmod(F.xxhash64(F.lit(params.seed + 1), "id"), F.lit(folds))
    found: dict[float, list[float]] = {p: [] for p in penalties}
    for number in range(folds):
        rest = train_side.where(fold != number)
        features = fit_features(rest, params)
        seen, unseen = (
            features.transform(side).select("label", "features").persist(StorageLevel.MEMORY_AND_DISK)
            for side in (rest, train_side.where(fold == number))
        )
        for penalty in penalties:
            regression = fit_regression(seen, replace(params, reg_param=penalty))
            auc = _auc(regression.transform(unseen))
            found[penalty] += [] if auc is None else [auc]
        seen.unpersist()
        unseen.unpersist()
    aucs = {p: sum(a) / len(a) if a else 0.0 for p, a in found.items()}
    chosen = min(penalties, key=lambda p: (-aucs[p], p))
    model = fit(train_side, replace(params, reg_param=chosen))
    test_auc = _auc(model.transform(prepared.where("split = 'test'")))
    prepared.unpersist()
    return Tuning(model, aucs, chosen, test_auc)


def _auc(scored: DataFrame) -> float | None:
    return exact_auc(positive_probability(scored).select("label", "probability"), "label", "probability").first()["auc"]


def save_model(model: PipelineModel, path: str) -> None:
    """Save, replacing an older model at the same path."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def load_or_train(spark: SparkSession, path: str, corpus: DataFrame,
                  params: TrainParams = TrainParams()) -> PipelineModel:
    """Load the model saved at ``path``; train and save one only when nothing is
    there. A model that exists but cannot be loaded is an error, never a silent
    retrain."""
    if _exists(spark, path):
        return load_model(path)
    log.info("no sentiment model at %s; training one", path)
    result = train(corpus, params)
    save_model(result.model, path)
    result.prepared.unpersist()
    return result.model


def score_texts(df: DataFrame, model: PipelineModel, text_col: str = "tweet",
                score: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Add ``probability`` and ``prediction`` for the compat-cleaned ``text_col``.

    Each distinct cleaned text is scored once and joined back, so ``df`` is read
    twice: store it first when it is costly. Rows with a null text get null scores
    and never reach the tokenizer; a hash of the row spreads them over the join's tasks.
    ``score`` may add the scores to the distinct texts in place of the model, as ``RememberedScores`` does.
    """
    cleaned = df.withColumn("_clean", clean_text(text_col))
    texts = cleaned.where(F.col("_clean").isNotNull()).select(F.col("_clean").alias(TEXT_COL)).distinct()
    scored = (score(texts) if score else predict(model, texts)).select(
        F.col(TEXT_COL).alias("_clean"), F.lit(0).cast("long").alias("_spread"), "probability", "prediction"
    )
    spread = F.when(F.col("_clean").isNull(), F.xxhash64(*df.columns)).otherwise(F.lit(0).cast("long"))
    return cleaned.withColumn("_spread", spread).join(scored, ["_clean", "_spread"], "left").drop("_clean", "_spread")


class RememberedScores:
    """Scores of the texts that a stream has met, kept in the shared folder ``root``.

    Each text is scored once by each model, in the first batch that has it. A replayed batch looks up only what
    earlier batches scored and writes its own scores again.
    """

    def __init__(self, spark: SparkSession, root: str, model: PipelineModel):
        nothing = spark.createDataFrame([], "text_key string, probability double, prediction double")
        self.model = model
        self.log = DeltaLog(spark, f"{root}/{model.uid}", nothing, lambda rows: rows)  # no text comes twice

    def of_batch(self, batch_id: int) -> Callable[[DataFrame], DataFrame]:
        """A function that adds probability and prediction to the distinct texts of one batch."""

        def score(texts: DataFrame) -> DataFrame:
            keyed = texts.withColumn("text_key", F.md5(F.col(TEXT_COL).cast("binary")))
            unknown = keyed.join(self.log.read(before=batch_id), "text_key", "left_anti")
            self.log.append(predict(self.model, unknown), batch_id)
            return keyed.join(self.log.read(before=batch_id + 1), "text_key")

        return score


def coefficients(model: PipelineModel) -> tuple[list[str], list[float], float]:
    """Vocabulary terms, their logistic-regression weights and the intercept."""
    vectorizer = model.stages[1]
    lr = model.stages[-1]
    return list(vectorizer.vocabulary), lr.coefficients.toArray().tolist(), float(lr.intercept)
