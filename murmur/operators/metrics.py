"""Exact evaluation of a binary classifier: AUC, accuracy, weighted precision/recall.

AUC is the Mann-Whitney statistic with ties counting one half, computed exactly
and distributed: rows collapse to one row per distinct score, the distinct
scores are summed up in order, range by range. The number of ranges grows with
the distinct scores, no step sorts all rows in one task, and nothing is binned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.operators.order import ROWS_PER_RANGE, add_sum_before
from murmur.session import work_dir


def exact_auc(df: DataFrame, label: str = "label", score: str = "score", weight: str | None = None,
              per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """One row: n_pos, n_neg, auc (null when a class is missing).

    ``weight`` names a column of row multiplicities (rows already counted). A task
    orders about ``per_range`` distinct scores.
    """
    w = F.lit(1) if weight is None else F.col(weight)
    per_score = df.groupBy(F.col(score).alias("s")).agg(
        F.sum(F.when(F.col(label) == 1.0, w).otherwise(0)).cast("long").alias("pos"),
        F.sum(F.when(F.col(label) == 0.0, w).otherwise(0)).cast("long").alias("neg"),
    )
    ordered = add_sum_before(per_score, [F.col("s")], F.col("neg"), "neg_below", per_range)
    u = F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg")))
    return ordered.agg(
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"), u.alias("u")
    ).select(
        "n_pos", "n_neg",
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
               F.col("u") / (F.col("n_pos").cast("double") * F.col("n_neg"))).alias("auc"),
    )


def classification_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction",
                           weight: str | None = None) -> DataFrame:
    """One row: n, accuracy, weighted_precision, weighted_recall.

    Per-class precision and recall are weighted by each label's share of rows;
    a class that is never predicted has precision 0.
    """
    w = F.count(F.lit(1)) if weight is None else F.sum(weight)
    conf = df.groupBy(F.col(label).alias("l"), F.col(prediction).alias("p")).agg(w.alias("c"))
    by_label = conf.groupBy("l").agg(
        F.sum("c").alias("support"), F.sum(F.when(F.col("l") == F.col("p"), F.col("c")).otherwise(0)).alias("tp")
    )
    by_pred = conf.groupBy(F.col("p").alias("l")).agg(F.sum("c").alias("predicted"))
    per_class = by_label.join(by_pred, "l", "left")
    precision = F.coalesce(F.col("tp") / F.col("predicted"), F.lit(0.0))
    recall = F.col("tp") / F.col("support")
    return per_class.agg(
        F.sum("support").alias("n"),
        F.sum("tp").alias("tp"),
        F.sum(F.col("support") * precision).alias("wp"),
        F.sum(F.col("support") * recall).alias("wr"),
    ).select(
        F.col("n").cast("long").alias("n"),
        (F.col("tp") / F.col("n")).alias("accuracy"),
        (F.col("wp") / F.col("n")).alias("weighted_precision"),
        (F.col("wr") / F.col("n")).alias("weighted_recall"),
    )


def binary_metrics(df: DataFrame, label: str = "label", score: str = "score",
                   prediction: str = "prediction") -> DataFrame:
    """One row: n, auc, accuracy, weighted_precision, weighted_recall.

    The input is read once: rows collapse to counts per (score, label,
    prediction), that table is checkpointed to the session's shared folder,
    and both the AUC and the confusion matrix are computed from it.
    """
    work_dir(df.sparkSession)
    cells = (
        df.groupBy(F.col(score).alias("score"), F.col(label).alias("label"), F.col(prediction).alias("prediction"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .checkpoint()
    )
    auc = exact_auc(cells, "label", "score", weight="rows").select(F.lit(1).alias("_k"), "auc")
    cls = classification_metrics(cells, "label", "prediction", weight="rows").withColumn("_k", F.lit(1))
    # both sides hold exactly one row
    return cls.join(auc, "_k").select("n", "auc", "accuracy", "weighted_precision", "weighted_recall")
