"""Decision-tree classification with MLlib, and its node table.

The tree splits on single-feature thresholds by Gini impurity and grows until
leaves are pure or cannot be split: depth up to 30 (MLlib's limit), one row per
leaf allowed, no minimum gain, and enough bins that every distinct value of a
one-decimal measurement can serve as a threshold. MLlib aggregates split
statistics per tree level across the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def assemble(rows: DataFrame, features: Sequence[str], out_col: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol=out_col).transform(rows)


def fit_tree(train: DataFrame, features: Sequence[str], label_col: str = "target", max_depth: int = 30,
             max_bins: int = 1024, seed: int = 42) -> DecisionTreeClassificationModel:
    """Fit an unpruned Gini tree on the raw feature columns."""
    tree = DecisionTreeClassifier(featuresCol="features", labelCol=label_col, impurity="gini",
                                  maxDepth=max_depth, maxBins=max_bins, minInstancesPerNode=1,
                                  minInfoGain=0.0, seed=seed)
    return tree.fit(assemble(train.withColumn(label_col, F.col(label_col).cast("double")), features))


def predict_tree(model: DecisionTreeClassificationModel, rows: DataFrame, features: Sequence[str],
                 id_col: str = "sample_id", label_col: str = "target") -> DataFrame:
    """id, true label and predicted label of each row."""
    scored = model.transform(assemble(rows, features))
    return scored.select(id_col, label_col,
                         F.col("prediction").cast(rows.schema[label_col].dataType).alias("prediction"))


def tree_nodes(spark: SparkSession, model: DecisionTreeClassificationModel, features: Sequence[str],
               path: str) -> DataFrame:
    """One row per node of a fitted tree, read from the model's saved node table.

    MLlib stores a tree as a Parquet table of nodes (id, prediction, impurity,
    class counts, row count, split, children); saving the model to ``path``
    and reading that table keeps the nodes on the cluster.
    """
    model.write().save(path)
    names = F.array(*[F.lit(f) for f in features])
    data = spark.read.parquet(f"{path}/data")
    is_leaf = F.col("leftChild") < 0
    return data.select(
        F.col("id").alias("node_id"),
        F.when(~is_leaf, F.element_at(names, F.col("split.featureIndex") + 1)).alias("feature"),
        F.when(~is_leaf, F.element_at("split.leftCategoriesOrThreshold", 1)).alias("threshold"),
        F.col("impurity").alias("gini"),
        F.col("rawCount").alias("n_samples"),
        F.col("impurityStats").alias("class_counts"),
        F.col("prediction").cast("int").alias("predicted_class"),
        F.when(~is_leaf, F.col("leftChild")).alias("left_child"),
        F.when(~is_leaf, F.col("rightChild")).alias("right_child"),
        is_leaf.alias("is_leaf")).orderBy("node_id")
