"""Measurement-table jobs against brute-force DuckDB SQL, plus invariants of fitted models."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark
from tillwise.operators import clustering, evaluation, neighbors, profiling
from tillwise.plans import mining, mining_sql

SQL_CASES = [
    "feature_table", "label_decode", "melt_features", "null_counts", "summary_stats", "correlation_matrix",
    "boxplot_stats", "iqr_outliers", "class_histograms", "pair_density", "minmax_scale", "train_test_split",
    "class_distribution", "knn_classify", "knn_scaled_classify", "accuracy", "classification_report",
    "cross_validate", "cv_summary",
]


@pytest.mark.parametrize("name", SQL_CASES)
def test_matches_reference_sql(spark, sf_medium, name):
    actual = rows_of_spark(getattr(mining, name)(spark, sf_medium))
    expected = rows_of_duck(duck(sf_medium), getattr(mining_sql, f"{name.upper()}_SQL"))
    assert_same_rows(actual, expected, ordered=name == "class_distribution")


@pytest.mark.parametrize("name", ["summary_stats", "knn_classify", "cross_validate"])
def test_odd_tables(spark, odd_dir, name):
    actual = rows_of_spark(getattr(mining, name)(spark, odd_dir))
    expected = rows_of_duck(duck(odd_dir), getattr(mining_sql, f"{name.upper()}_SQL"))
    assert_same_rows(actual, expected)


def test_approx_knn_agrees_with_exact(spark, sf_medium):
    exact = {r.sample_id: r.prediction for r in mining.knn_classify(spark, sf_medium).collect()}
    approx = {r.sample_id: r.prediction for r in mining.approx_knn_classify(spark, sf_medium).collect()}
    assert exact.keys() == approx.keys()
    assert sum(exact[k] == approx[k] for k in exact) >= 0.97 * len(exact)


def test_tree_is_accurate_and_repeatable(spark, sf_small):
    first = {r.sample_id: r.prediction for r in mining.decision_tree(spark, sf_small).collect()}
    again = {r.sample_id: r.prediction for r in mining.decision_tree(spark, sf_small).collect()}
    truth = {r.sample_id: r.target for r in mining.decision_tree(spark, sf_small).collect()}
    assert first == again
    assert sum(first[k] == truth[k] for k in first) >= 0.85 * len(first)


def test_tree_node_counts_add_up(spark, sf_small):
    nodes = {r.node_id: r for r in mining.tree_nodes(spark, sf_small).collect()}
    for n in nodes.values():
        if not n.is_leaf:
            assert n.n_samples == nodes[n.left_child].n_samples + nodes[n.right_child].n_samples


def test_kmeans_partition_is_stable(spark, sf_small):
    assigned = mining._clusters(spark, sf_small)[0].collect()
    feats = mining_sql.FEATURES
    centres = {}
    for c in {r.cluster for r in assigned}:
        members = [r for r in assigned if r.cluster == c]
        centres[c] = [sum(r[f] for r in members) / len(members) for f in feats]
    assert len(centres) == 3
    for r in assigned:
        d = {c: sum((r[f] - m[i]) ** 2 for i, f in enumerate(feats)) for c, m in centres.items()}
        assert d[r.cluster] <= min(d.values()) + 1e-9


def test_neighbours_with_outliers_and_a_dense_cluster(spark):
    """A dense cluster, repeated points and far outliers: exact answers from few comparisons."""
    features = ["x", "y"]
    rng = random.Random(7)
    dense = [(rng.gauss(0, 0.01), rng.gauss(0, 0.01)) for _ in range(3000)]
    repeated = [(0.5, 0.5)] * 300
    far = [(rng.uniform(-1e6, 1e6), rng.uniform(-1e6, 1e6)) for _ in range(40)]
    train = [(i, x, y, i % 3) for i, (x, y) in enumerate(dense + repeated + far)]
    asked = dense[:40] + [(0.5, 0.5)] + [(x + 1.0, y) for x, y in far]
    rows = spark.createDataFrame(train, "sample_id long, x double, y double, target int")
    queries = spark.createDataFrame(asked, "x double, y double")
    found = {}
    for r in neighbors.knn_neighbours(rows, queries, features).collect():
        found.setdefault((r.x, r.y), []).append((r.distance2, r.neighbour_id))
    for x, y in asked:
        nearest = sorted(((x - a) * (x - a) + (y - b) * (y - b), i) for i, a, b, _ in train)[:5]
        assert sorted(found[x, y]) == nearest

    cells, levels = neighbors.split_into_cells(rows.withColumn("_tid", rows.sample_id), features)
    points = queries.toDF("q_x", "q_y").distinct()
    pairs = neighbors.cells_in_reach(points, levels, features, k=5).join(cells.where("x <> 0.5"), "_cell").count()
    assert pairs < 0.1 * len(asked) * len(train)


def test_known_distance_keeps_a_query_to_the_cells_around_it(spark):
    # Made-up readings on a grid: each point repeats often enough to answer its own query.
    grid = [(6 * (20 * x + y) + i, float(x), float(y), x % 3) for x in range(20) for y in range(20) for i in range(6)]
    rows = spark.createDataFrame(grid, "sample_id long, x double, y double, target int")
    _, levels = neighbors.split_into_cells(rows, ["x", "y"])
    points = rows.selectExpr("x as q_x", "y as q_y").distinct()
    known = neighbors.cells_in_reach(points.selectExpr("*", "0D as _within"), levels, ["x", "y"], k=5)
    assert known.count() == len(grid) / 6
    start = neighbors.nearest_cells(points, levels, ["x", "y"], k=5)
    assert start.join(levels[-1], "_cell").where("q_x between lo_x and hi_x and q_y between lo_y and hi_y").count() == len(grid) / 6
    found = neighbors.knn_neighbours(rows, rows, ["x", "y"]).collect()
    assert len(found) == 5 * len(grid) / 6 and all(r.distance2 == 0 for r in found)


def test_search_within_known_distances_gathers_no_rows_per_query(spark):
    rows = spark.createDataFrame([(i, float(i), i % 3) for i in range(2000)], "sample_id long, x double, target int")
    _, levels = neighbors.split_into_cells(rows, ["x"])
    points = rows.selectExpr("x as q_x", "4D as _within")
    reached = neighbors.cells_in_reach(points, levels, ["x"], k=5)
    assert "Window" not in reached._jdf.queryExecution().toString()
    near = reached.join(levels[-1], "_cell").where("greatest(lo_x - q_x, q_x - hi_x, 0) <= 2").count()
    assert near == reached.count() >= 2000


def test_crowded_cell_is_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "QUERIES_AT_ONCE", 10)
    train = spark.createDataFrame([(1, 0.0, 0), (2, 5.0, 1), (3, 5.0, 1), (4, float("inf"), 2)],
                                  "sample_id long, x double, target int")
    asked = spark.createDataFrame([(i / 10,) for i in range(50)], "x double")
    found = {}
    for r in neighbors.knn_neighbours(train, asked, ["x"], k=2).collect():
        found.setdefault(r.x, []).append((r.distance2, r.neighbour_id))
    points = {1: 0.0, 2: 5.0, 3: 5.0, 4: float("inf")}
    assert {x: sorted(near) for x, near in found.items()} == {
        i / 10: sorted(((i / 10 - at) * (i / 10 - at), n) for n, at in points.items())[:2] for i in range(50)}


def test_neighbours_when_fewer_than_k_rows_are_eligible(spark):
    rows = spark.createDataFrame([(1, 0.0, 0, 1), (2, 1.0, 0, 2), (3, 2.0, 1, 2)],
                                 "sample_id long, x double, target int, fold int")
    found = neighbors.knn_neighbours(rows, rows, ["x"], group_col="fold").collect()
    assert sorted((r.x, r.neighbour_id) for r in found) == [(0.0, 2), (0.0, 3), (1.0, 1), (2.0, 1)]


def test_exact_quantiles_of_many_distinct_values(spark):
    """Skewed, constant, short and infinite columns, against numpy's linear interpolation."""
    rng = np.random.default_rng(3)
    columns = {"wide": rng.lognormal(0, 5, 5001), "ties": rng.integers(0, 4, 3000).astype(float), "one": np.array([7.5]),
               "two": np.array([-1.0, 2.0]), "constant": np.full(50, 3.25), "endless": np.array([-np.inf, 0.0, 1.0, 2.0, np.inf])}
    table = spark.createDataFrame([(name, float(v)) for name, values in columns.items() for v in values],
                                  "name string, value double")
    wanted = {"q10": 0.1, "q25": 0.25, "q50": 0.5, "q75": 0.75}
    spark_own = {r.name: r[1:] for r in profiling.exact_quantiles(table, "name", wanted, n_buckets=40).collect()}
    assert spark_own.keys() == columns.keys()
    for name in columns.keys() - {"endless"}:
        assert spark_own[name] == pytest.approx(np.quantile(columns[name], list(wanted.values())), rel=1e-12)
    assert spark_own["endless"][1:] == (0.0, 1.0, 2.0)
    assert profiling.exact_quantiles(table.where("false"), "name", wanted).count() == 0


def test_agreement_of_fixed_labellings(spark):
    """Labellings whose agreement is worked out by hand."""
    def agreement(pairs):
        return tuple(clustering.adjusted_rand_index(spark.createDataFrame(pairs, "target int, cluster int")).first())

    assert agreement([(0, 2), (0, 2), (1, 0), (1, 0)]) == (1.0, "excellent")
    # Cells 2, 1, 1, 2: 2 pairs agree, 3 + 3 of each side, 15 in all: (2 - 36/15) / (6 - 36/15).
    mixed = [(0, 0), (0, 0), (0, 1), (1, 0), (1, 1), (1, 1)]
    value, band = agreement(mixed)
    assert value == pytest.approx(-1 / 9) and band == "moderate"
    counts = clustering.cluster_vs_label(spark.createDataFrame(mixed, "target int, cluster int")).collect()
    assert {(r.cluster, r.target): r.n for r in counts} == {(0, 0): 2, (1, 0): 1, (0, 1): 1, (1, 1): 2}


def test_centres_are_the_means_of_separate_groups(spark):
    points = [(i, c + d, -c + d) for i, (c, d) in enumerate((c, d) for c in (0.0, 10.0, 50.0) for d in (-0.5, 0.0, 0.5))]
    table = spark.createDataFrame(points, "sample_id long, x double, y double")
    assigned, _, cost = clustering.kmeans_assign(table, ["x", "y"], k=3, n_starts=3)
    centres = clustering.centroid_table(assigned, ["x", "y"]).orderBy("x").collect()
    assert [tuple(r) for r in centres] == [(0, 0.0, 0.0, 3), (1, 10.0, -10.0, 3), (2, 50.0, -50.0, 3)]
    assert cost == pytest.approx(3.0)


@pytest.mark.parametrize("tree, knn, winner", [(0.9, 0.8, "Decision Tree"), (0.8, 0.9, "KNN"), (0.9, 0.9, "Tie")])
def test_model_comparison_names_the_winner(spark, tree, knn, winner):
    one, two = (spark.createDataFrame([(a,)], "accuracy double") for a in (tree, knn))
    assert tuple(evaluation.model_comparison(one, two).first()) == (tree, knn, winner)
