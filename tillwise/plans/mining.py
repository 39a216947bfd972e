"""Mining jobs over the labelled measurement table ``flower_samples``.

Every function takes ``(spark, data_dir)`` and returns a lazy DataFrame
(model fits and the k-means starts run eagerly on the cluster; only centres,
costs and counts reach the driver).
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import classification, clustering, density, evaluation, features, neighbors, profiling
from tillwise.session import checkpointed, fresh_work_dir
from tillwise.sources.tables import FEATURE_COLUMNS, read_flower_samples

log = logging.getLogger(__name__)

SEED = 42
K_NEIGHBOURS = 5
N_FOLDS = 5
N_CLUSTERS = 3
N_STARTS = 10


def samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_flower_samples(spark, data_dir)


def complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples with all four measurements present."""
    return profiling.complete_rows(samples(spark, data_dir), FEATURE_COLUMNS)


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete samples with their seeded 'train' or 'test' mark, checkpointed for reuse."""
    return checkpointed(features.train_test_split(complete(spark, data_dir), SEED))


# -- profiling ---------------------------------------------------------------

def feature_table(spark, data_dir):
    return profiling.feature_table(samples(spark, data_dir), FEATURE_COLUMNS)


def label_decode(spark, data_dir):
    return profiling.label_decode(samples(spark, data_dir)).select("sample_id", "target", "species_name")


def melt_features(spark, data_dir):
    return profiling.melt(samples(spark, data_dir), FEATURE_COLUMNS, ["sample_id", "species"]).select(
        "sample_id", "species", "variable", "value")


def null_counts(spark, data_dir):
    return profiling.null_counts(samples(spark, data_dir))


def summary_stats(spark, data_dir):
    return profiling.summary_stats(samples(spark, data_dir), [*FEATURE_COLUMNS, "target"])


def approx_summary_stats(spark, data_dir):
    return profiling.approx_summary_stats(samples(spark, data_dir), FEATURE_COLUMNS)


def correlation_matrix(spark, data_dir):
    return profiling.correlation_matrix(samples(spark, data_dir), FEATURE_COLUMNS)


def boxplot_stats(spark, data_dir):
    return profiling.boxplot_stats(samples(spark, data_dir), FEATURE_COLUMNS)


def iqr_outliers(spark, data_dir):
    return profiling.iqr_outliers(samples(spark, data_dir), FEATURE_COLUMNS)


def class_histograms(spark, data_dir):
    return profiling.class_histograms(samples(spark, data_dir), FEATURE_COLUMNS)


def pair_density(spark, data_dir):
    return profiling.pair_density(samples(spark, data_dir), FEATURE_COLUMNS)


# -- preparation ---------------------------------------------------------------

def minmax_scale(spark, data_dir):
    return features.minmax_scale(samples(spark, data_dir), FEATURE_COLUMNS).select(
        "sample_id", *FEATURE_COLUMNS, "target")


def train_test_split(spark, data_dir):
    return split_rows(spark, data_dir).select("sample_id", "split")


def class_distribution(spark, data_dir):
    train = split_rows(spark, data_dir).where(F.col("split") == "train")
    return train.groupBy("target").agg(F.count(F.lit(1)).alias("n_rows")).orderBy("target")


# -- nearest neighbours ----------------------------------------------------------

def _knn(rows: DataFrame, feature_cols=FEATURE_COLUMNS, exact: bool = True) -> DataFrame:
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    return neighbors.knn_classify(train, test, feature_cols, K_NEIGHBOURS, exact=exact)


def knn_classify(spark, data_dir):
    return _knn(split_rows(spark, data_dir))


def approx_knn_classify(spark, data_dir):
    return _knn(split_rows(spark, data_dir), exact=False)


def knn_scaled_classify(spark, data_dir):
    """KNN on features min-max scaled with statistics of all samples, fitted before the split."""
    raw = samples(spark, data_dir)
    stats = features.minmax_fit(raw, FEATURE_COLUMNS)
    rows = split_rows(spark, data_dir)
    return _knn(features.minmax_apply(rows, stats, FEATURE_COLUMNS))


def accuracy(spark, data_dir):
    return evaluation.accuracy(knn_classify(spark, data_dir))


def classification_report(spark, data_dir):
    return evaluation.classification_report(knn_classify(spark, data_dir))


def folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpointed(features.stratified_folds(complete(spark, data_dir), N_FOLDS))


def knn_fold_predictions(rows: DataFrame) -> DataFrame:
    """Every fold predicted by KNN trained on the other folds, in one pass."""
    return neighbors.knn_classify(rows, rows, FEATURE_COLUMNS, K_NEIGHBOURS, group_col="fold")


def cross_validate(spark, data_dir):
    return evaluation.fold_accuracy(knn_fold_predictions(folds(spark, data_dir)))


def cv_summary(spark, data_dir):
    return evaluation.cv_summary(cross_validate(spark, data_dir))


# -- decision tree ---------------------------------------------------------------

def _tree_predictions(rows: DataFrame) -> DataFrame:
    train = rows.where(F.col("split") == "train")
    model = classification.fit_tree(train, FEATURE_COLUMNS, seed=SEED)
    return classification.predict_tree(model, rows.where(F.col("split") == "test"), FEATURE_COLUMNS)


def decision_tree(spark, data_dir):
    return _tree_predictions(split_rows(spark, data_dir))


def tree_nodes(spark, data_dir):
    rows = split_rows(spark, data_dir)
    model = classification.fit_tree(rows.where(F.col("split") == "train"), FEATURE_COLUMNS, seed=SEED)
    return classification.tree_nodes(spark, model, FEATURE_COLUMNS, fresh_work_dir(spark, "tree-model"))


def tree_fold_predictions(rows: DataFrame) -> DataFrame:
    """Each fold predicted by a tree fitted on the other four folds."""
    parts = []
    for fold in range(N_FOLDS):
        model = classification.fit_tree(rows.where(F.col("fold") != fold), FEATURE_COLUMNS, seed=SEED)
        scored = classification.predict_tree(model, rows.where(F.col("fold") == fold), FEATURE_COLUMNS)
        parts.append(scored.withColumn("fold", F.lit(fold)))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def tree_cross_validate(spark, data_dir):
    return evaluation.fold_accuracy(tree_fold_predictions(folds(spark, data_dir)))


def model_comparison(spark, data_dir):
    rows = split_rows(spark, data_dir)
    return evaluation.model_comparison(evaluation.accuracy(_tree_predictions(rows)),
                                       evaluation.accuracy(_knn(rows)))


# -- clustering ------------------------------------------------------------------

def scaled_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete samples, min-max scaled with statistics of all samples."""
    raw = samples(spark, data_dir)
    stats = features.minmax_fit(raw, FEATURE_COLUMNS)
    return features.minmax_apply(profiling.complete_rows(raw, FEATURE_COLUMNS), stats, FEATURE_COLUMNS).select(
        "sample_id", *FEATURE_COLUMNS, "target")


def _clusters(spark, data_dir):
    return clustering.kmeans_assign(scaled_complete(spark, data_dir), FEATURE_COLUMNS, N_CLUSTERS, N_STARTS)


def kmeans_assign(spark, data_dir):
    return _clusters(spark, data_dir)[0].select("sample_id", "cluster")


def kmeans_centroids(spark, data_dir):
    return clustering.centroid_table(_clusters(spark, data_dir)[0], FEATURE_COLUMNS)


def kmeans_elbow(spark, data_dir):
    curve = clustering.elbow(scaled_complete(spark, data_dir), FEATURE_COLUMNS, range(2, 11), N_STARTS)
    return spark.createDataFrame([(int(k), float(v)) for k, v in curve], "k int, inertia double")


def adjusted_rand_index(spark, data_dir):
    return clustering.adjusted_rand_index(_clusters(spark, data_dir)[0])


def cluster_vs_label(spark, data_dir):
    return clustering.cluster_vs_label(_clusters(spark, data_dir)[0])


# -- whole jobs --------------------------------------------------------------------

def feature_preprocessing_report(spark, data_dir):
    """Missing values, scaling, exploratory statistics and the split, with sets written out.

    Side outputs are computed on unscaled values and logged; training and test
    sets are written as Parquet under a new folder of the checkpoint root.
    """
    raw = samples(spark, data_dir)
    for name, table in (("missing values", profiling.null_counts(raw)),
                        ("summary statistics", summary_stats(spark, data_dir)),
                        ("correlations", profiling.correlation_matrix(raw, FEATURE_COLUMNS)),
                        ("box plots", profiling.boxplot_stats(raw, FEATURE_COLUMNS))):
        log.info("%s:\n%s", name, "\n".join(str(r) for r in table.collect()))
    stats = features.minmax_fit(raw, FEATURE_COLUMNS)
    scaled = features.minmax_apply(raw, stats, FEATURE_COLUMNS)
    marks = split_rows(spark, data_dir).select("sample_id", "split")
    result = scaled.join(marks, "sample_id", "left").select("sample_id", *FEATURE_COLUMNS, "target", "split")
    out = fresh_work_dir(spark, "feature-sets")
    for part in ("train", "test"):
        result.where(F.col("split") == part).write.parquet(f"{out}/{part}")
    return result


def feature_clustering_report(spark, data_dir):
    """k-means assignment, with agreement, elbow curve and centres logged.

    One pool of seeded fits serves every k of the elbow, including the k used
    for the assignment.
    """
    points = checkpointed(scaled_complete(spark, data_dir))
    best = clustering.best_kmeans_for(points, FEATURE_COLUMNS, list(range(2, 11)), N_STARTS)
    centres, cost = best[N_CLUSTERS]
    assigned = clustering.assign(points, FEATURE_COLUMNS, centres).drop("_distance2")
    assigned = checkpointed(assigned)
    ari = clustering.adjusted_rand_index(assigned).first()
    log.info("adjusted Rand index %.4f (%s); cost %.4f", ari.ari, ari.band, cost)
    log.info("elbow: %s", [(k, best[k][1]) for k in sorted(best)])
    log.info("centres: %s", clustering.centroid_table(assigned, FEATURE_COLUMNS).collect())
    log.info("cluster vs class: %s", clustering.cluster_vs_label(assigned).collect())
    return assigned.select("sample_id", "target", "cluster")


@dataclass
class ClassifierComparison:
    summary: DataFrame
    tree_report: DataFrame
    knn_report: DataFrame
    tree_folds: DataFrame
    knn_folds: DataFrame


def run_classifier_comparison(spark, data_dir) -> ClassifierComparison:
    rows = split_rows(spark, data_dir)
    tree_pred = checkpointed(_tree_predictions(rows))
    knn_pred = checkpointed(_knn(rows))
    fold_rows = folds(spark, data_dir)
    tree_folds = checkpointed(evaluation.fold_accuracy(tree_fold_predictions(fold_rows)))
    knn_folds = checkpointed(evaluation.fold_accuracy(knn_fold_predictions(fold_rows)))
    comparison = evaluation.model_comparison(evaluation.accuracy(tree_pred), evaluation.accuracy(knn_pred))
    t = evaluation.cv_summary(tree_folds).select(F.col("mean_accuracy").alias("tree_cv_mean"),
                                                 F.col("spread").alias("tree_cv_spread"))
    k = evaluation.cv_summary(knn_folds).select(F.col("mean_accuracy").alias("knn_cv_mean"),
                                                F.col("spread").alias("knn_cv_spread"))
    summary = comparison.crossJoin(t).crossJoin(k).select(
        "tree_accuracy", "knn_accuracy", "winner", "tree_cv_mean", "tree_cv_spread", "knn_cv_mean",
        "knn_cv_spread")
    return ClassifierComparison(summary, evaluation.classification_report(tree_pred),
                                evaluation.classification_report(knn_pred), tree_folds, knn_folds)


def classifier_comparison_report(spark, data_dir):
    """Both models, their per-class reports and per-fold accuracies (logged), and the winner."""
    result = run_classifier_comparison(spark, data_dir)
    for name, table in (("tree report", result.tree_report), ("knn report", result.knn_report),
                        ("tree folds", result.tree_folds), ("knn folds", result.knn_folds)):
        log.info("%s:\n%s", name, "\n".join(str(r) for r in table.collect()))
    return result.summary


def density_clusters(spark, data_dir):
    """Clusters of samples that lie within 0.45 cm of many others, and stray samples as noise."""
    rows = complete(spark, data_dir).select("sample_id", "target", *FEATURE_COLUMNS)
    found = density.density_clusters(rows, FEATURE_COLUMNS, reach2=0.2025, one_in=50)
    return found.select("sample_id", "target", "cluster", "is_core")
