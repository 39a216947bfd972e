"""K-means with several seeded starts, a stable final partition, and agreement scores.

MLlib's k-means (parallel k-means++ seeding, Lloyd iterations on the cluster)
runs once per seed; starts run concurrently from a thread pool because each
fit is a chain of small jobs. The best start (lowest cost) is then refined by
exact Lloyd steps over DataFrames until the assignment stops changing, so
every row ends no farther from the mean of its own cluster than from any
other mean. Only the k centres travel to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.session import checkpointed


def _distance2(features: Sequence[str], centre: Sequence[float]) -> Column:
    total = None
    for f, c in zip(features, centre):
        d = F.col(f) - F.lit(float(c))
        total = d * d if total is None else total + d * d
    return total


def assign(points: DataFrame, features: Sequence[str], centres: Sequence[Sequence[float]],
           out_col: str = "cluster") -> DataFrame:
    """Nearest centre per row (ties to the lower index), with its squared distance."""
    dists = [_distance2(features, c) for c in centres]
    nearest = F.least(*dists) if len(dists) > 1 else dists[0]
    with_d = points.withColumn("_best", nearest)
    idx = F.coalesce(*[F.when(d == F.col("_best"), F.lit(i)) for i, d in enumerate(dists)])
    return with_d.withColumn(out_col, idx.cast("int")).withColumnRenamed("_best", "_distance2")


def _means(assigned: DataFrame, features: Sequence[str], k: int) -> tuple[list[list[float]], list[int], float]:
    rows = (assigned.groupBy("cluster")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("_distance2").alias("cost"),
                 *[F.avg(f).alias(f) for f in features]).collect())
    by = {r.cluster: r for r in rows}
    return ([[by[i][f] for f in features] if i in by else None for i in range(k)],
            [by[i].n if i in by else 0 for i in range(k)],
            sum(r.cost for r in rows))


def refine(points: DataFrame, features: Sequence[str],
           centres: Sequence[Sequence[float]]) -> tuple[list[list[float]], float]:
    """Lloyd steps until the centres equal the means of their own members.

    Returns the final centres (means of a stable partition) and its cost. Each
    step lowers the cost, so the loop ends; centres count as equal up to the
    rounding of sums that were added in another order.
    """
    centres = [list(c) for c in centres]
    cost = float("inf")
    while True:
        means, sizes, _ = _means(assign(points, features, centres), features, len(centres))
        updated = [m if m is not None else c for m, c in zip(means, centres)]
        settled = all(math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)
                      for old, new in zip(centres, updated) for a, b in zip(old, new))
        centres = updated
        if settled:
            break
    _, _, cost = _means(assign(points, features, centres), features, len(centres))
    return centres, cost


def _fit_one(vectors: DataFrame, k: int, seed: int, max_iter: int) -> tuple[float, list[list[float]]]:
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=1e-10, initMode="k-means||",
                   featuresCol="_vec").fit(vectors)
    return model.summary.trainingCost, [list(map(float, c)) for c in model.clusterCenters()]


def _vectors(points: DataFrame, features: Sequence[str]) -> DataFrame:
    return (VectorAssembler(inputCols=list(features), outputCol="_vec").transform(points)
            .select("_vec").persist(StorageLevel.MEMORY_AND_DISK))


def best_kmeans_for(points: DataFrame, features: Sequence[str], ks: Sequence[int], n_starts: int = 10,
                    first_seed: int = 0, max_iter: int = 300, parallelism: int = 8
                    ) -> dict[int, tuple[list[list[float]], float]]:
    """For each k: centres of the best of ``n_starts`` seeded fits, refined to a stable partition.

    All (k, seed) fits share one pool of threads, and so do the refinements;
    each fit is a chain of small jobs, so running them side by side keeps the
    cluster busy. Centres are returned sorted, so cluster numbers do not
    depend on which start won.
    """
    vectors = _vectors(points, features)
    jobs = [(k, seed) for k in ks for seed in range(first_seed, first_seed + n_starts)]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        fits = list(pool.map(lambda job: (job[0], *_fit_one(vectors, job[0], job[1], max_iter)), jobs))
        vectors.unpersist()
        best = {}
        for k, cost, centres in fits:
            if k not in best or cost < best[k][0]:
                best[k] = (cost, centres)
        refined = dict(zip(best, pool.map(lambda k: refine(points, features, best[k][1]), list(best))))
    return {k: (sorted(centres), cost) for k, (centres, cost) in refined.items()}


def best_kmeans(points: DataFrame, features: Sequence[str], k: int, n_starts: int = 10,
                first_seed: int = 0, max_iter: int = 300) -> tuple[list[list[float]], float]:
    """Centres and cost of the best of ``n_starts`` starts for one k."""
    return best_kmeans_for(points, features, [k], n_starts, first_seed, max_iter)[k]


def kmeans_assign(points: DataFrame, features: Sequence[str], k: int = 3, n_starts: int = 10,
                  id_col: str = "sample_id") -> tuple[DataFrame, list[list[float]], float]:
    """Cluster per row for the best of ``n_starts`` starts; also returns centres and cost."""
    kept = checkpointed(points)
    centres, cost = best_kmeans(kept, features, k, n_starts)
    assigned = assign(kept, features, centres).drop("_distance2")
    return assigned, centres, cost


def centroid_table(assigned: DataFrame, features: Sequence[str]) -> DataFrame:
    """Mean of each feature over each cluster's members, and the cluster size."""
    return (assigned.groupBy("cluster").agg(*[F.avg(f).alias(f) for f in features],
                                            F.count(F.lit(1)).alias("size"))
            .select(F.col("cluster").cast("int"), *features, "size"))


def elbow(points: DataFrame, features: Sequence[str], ks: Sequence[int] = range(2, 11),
          n_starts: int = 10) -> list[tuple[int, float]]:
    """Within-cluster sum of squares of the best stable partition for each k."""
    cached = points.persist(StorageLevel.MEMORY_AND_DISK)
    best = best_kmeans_for(cached, features, list(ks), n_starts)
    cached.unpersist()
    return [(k, best[k][1]) for k in ks]


def adjusted_rand_index(pairs: DataFrame, a: str = "target", b: str = "cluster") -> DataFrame:
    """Chance-corrected agreement of two labellings (Hubert and Arabie), with a verbal band.

    Sums of C(n, 2) over the contingency cells, row totals and column totals
    come from three small aggregations; everything is in floating point, so
    large tables do not overflow.
    """
    def c2(x):
        return x.cast("double") * (x.cast("double") - 1) / 2

    cells = pairs.groupBy(a, b).agg(F.count(F.lit(1)).alias("n"))
    index = cells.agg(F.sum(c2(F.col("n"))).alias("i"), F.sum("n").alias("total"))
    rows = cells.groupBy(a).agg(F.sum("n").alias("n")).agg(F.sum(c2(F.col("n"))).alias("sa"))
    cols = cells.groupBy(b).agg(F.sum("n").alias("n")).agg(F.sum(c2(F.col("n"))).alias("sb"))
    j = index.crossJoin(rows).crossJoin(cols)
    expected = F.coalesce(F.try_divide(F.col("sa") * F.col("sb"), c2(F.col("total"))), F.lit(0.0))
    denominator = (F.col("sa") + F.col("sb")) / 2 - expected
    ari = F.when(denominator == 0, F.lit(1.0)).otherwise(F.try_divide(F.col("i") - expected, denominator))
    return j.select(ari.alias("ari")).select(
        "ari", F.when(F.col("ari") > 0.8, "excellent").when(F.col("ari") > 0.6, "good")
        .otherwise("moderate").alias("band"))


def cluster_vs_label(assigned: DataFrame, label_col: str = "target") -> DataFrame:
    """Rows per cluster and true class."""
    return (assigned.groupBy("cluster", label_col).agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("cluster").cast("int"), label_col, "n"))
