"""Evaluating predictions: accuracy, per-class report, model comparison, fold summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def accuracy(predictions: DataFrame, label_col: str = "target") -> DataFrame:
    """One row: test rows, correct rows and their share."""
    correct = F.col("prediction") == F.col(label_col)
    return (predictions.agg(F.count(F.lit(1)).alias("n_test"),
                            F.count_if(correct).alias("n_correct"))
            .select(F.col("n_test").cast("bigint"), F.col("n_correct").cast("bigint"),
                    F.try_divide(F.col("n_correct"), F.col("n_test")).cast("double").alias("accuracy")))


def classification_report(predictions: DataFrame, label_col: str = "target") -> DataFrame:
    """Precision, recall, F1 and support per class, plus macro and weighted averages.

    Classes are the union of true and predicted labels; an undefined ratio is
    0; weighted means use true support. Predictions are counted once per (true,
    predicted) pair, and every row comes from that small table.
    """
    truth, guess, n = F.col(label_col), F.col("prediction"), F.col("n")
    none = F.lit(0).cast("bigint")
    pairs = predictions.groupBy(truth, guess).agg(F.count(F.lit(1)).alias("n"))
    sides = pairs.select(F.explode(F.array(
        F.struct(truth.cast("string").alias("label"), n.alias("support"), none.alias("predicted"),
                 F.when(truth == guess, n).otherwise(none).alias("correct")),
        F.struct(guess.cast("string").alias("label"), none.alias("support"), n.alias("predicted"),
                 none.alias("correct")))).alias("side")).select("side.*")
    counts = sides.groupBy("label").agg(*[F.sum(c).alias(c) for c in ("support", "predicted", "correct")])

    def ratio(part, whole):
        return F.coalesce(F.try_divide(part, whole), F.lit(0.0)).cast("double")

    p, r = F.col("precision"), F.col("recall")
    scores = ["precision", "recall", "f1"]
    per_class = (counts.withColumn("precision", ratio(F.col("correct"), F.col("predicted")))
                 .withColumn("recall", ratio(F.col("correct"), F.col("support")))
                 .withColumn("f1", ratio(2 * p * r, p + r)))
    total = F.sum("support")
    summary = per_class.agg(
        F.collect_list(F.struct("label", *scores, "support")).alias("classes"),
        F.struct(F.lit("macro avg").alias("label"), *[F.avg(s).alias(s) for s in scores],
                 total.alias("support")).alias("macro"),
        F.struct(F.lit("weighted avg").alias("label"),
                 *[F.try_divide(F.sum(F.col(s) * F.col("support")), total).alias(s) for s in scores],
                 total.alias("support")).alias("weighted"))
    return summary.select(F.explode(F.concat("classes", F.array("macro", "weighted"))).alias("row")).select("row.*")


def model_comparison(tree_accuracy: DataFrame, knn_accuracy: DataFrame) -> DataFrame:
    """Both test accuracies and the winner ('Decision Tree', 'KNN' or 'Tie')."""
    t = tree_accuracy.select(F.col("accuracy").alias("tree_accuracy"))
    k = knn_accuracy.select(F.col("accuracy").alias("knn_accuracy"))
    winner = (F.when(F.col("tree_accuracy") > F.col("knn_accuracy"), "Decision Tree")
              .when(F.col("tree_accuracy") < F.col("knn_accuracy"), "KNN").otherwise("Tie"))
    return t.crossJoin(k).select("tree_accuracy", "knn_accuracy", winner.alias("winner"))


def fold_accuracy(predictions: DataFrame, label_col: str = "target", fold_col: str = "fold") -> DataFrame:
    """Per fold: test rows and share predicted correctly."""
    return (predictions.groupBy(fold_col)
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_test"),
                 F.avg((F.col("prediction") == F.col(label_col)).cast("double")).alias("accuracy"))
            .select(F.col(fold_col).cast("int").alias("fold"), "n_test", "accuracy"))


def cv_summary(folds: DataFrame) -> DataFrame:
    """Plain mean of the fold accuracies and twice their population deviation."""
    return folds.agg(F.avg("accuracy").alias("mean_accuracy"),
                     (2 * F.stddev_pop("accuracy")).alias("spread"))
