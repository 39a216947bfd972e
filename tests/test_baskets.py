"""Basket mining: brute-force SQL, golden rules, and threshold edge cases."""

from __future__ import annotations

import math

import pytest

from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark
from tillwise.operators import baskets as ops
from tillwise.plans import baskets, baskets_sql


@pytest.mark.parametrize("name", ["frequent_itemsets", "association_rules", "rule_metrics",
                                  "top_itemsets", "top_rules"])
def test_matches_brute_force_sql(spark, sf_medium, name):
    actual = rows_of_spark(getattr(baskets, name)(spark, sf_medium))
    expected = rows_of_duck(duck(sf_medium), getattr(baskets_sql, f"{name.upper()}_SQL"))
    assert_same_rows(actual, expected, ordered=name.startswith("top_"))


def test_odd_baskets(spark, odd_dir):
    actual = rows_of_spark(baskets.frequent_itemsets(spark, odd_dir))
    expected = rows_of_duck(duck(odd_dir), baskets_sql.FREQUENT_ITEMSETS_SQL)
    assert_same_rows(actual, expected)


def _frame(spark, rows):
    return spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "basket_id bigint, items array<string>")


def test_threshold_is_exact(spark):
    # 7 of 100 baskets sit exactly on a 0.07 support threshold.
    result = ops.frequent_itemsets(_frame(spark, [["a"]] * 7 + [["b"]] * 93), 0.07)
    assert sorted(tuple(r["items"]) for r in result.itemsets.collect()) == [("a",), ("b",)]


def test_repeated_item_counts_once(spark):
    rows = ops.frequent_itemsets(_frame(spark, [["a", "a"]]), 0.2).itemsets.collect()
    assert [(list(r["items"]), r.freq, r.support) for r in rows] == [(["a"], 1, 1.0)]


def test_all_splits_with_multi_item_consequents(spark):
    result = ops.frequent_itemsets(_frame(spark, [["a", "b", "c"]] * 2), 0.2)
    metrics = ops.rule_metrics(ops.association_rules(result, 0.5)).collect()
    assert len(metrics) == 12
    assert all(r.confidence == 1.0 and math.isinf(r.conviction) for r in metrics)


def test_empty_and_null_baskets_count(spark):
    frame = spark.createDataFrame([(1, ["x"]), (2, None), (3, []), (4, [None, "x"])],
                                  "basket_id bigint, items array<string>")
    result = ops.frequent_itemsets(frame, 0.5)
    rows = result.itemsets.collect()
    assert result.n_baskets == 4
    assert [(list(r["items"]), r.freq) for r in rows] == [(["x"], 2)]


def test_generated_baskets_follow_the_distribution(spark):
    ids = spark.range(20000).withColumnRenamed("id", "basket_id")
    rows = ops.generate_baskets(ids, seed=7).collect()
    sizes = [len(r["items"]) for r in rows]
    for k in range(3, 7):
        assert abs(sizes.count(k) / len(rows) - 0.25) < 0.02
    assert all(len(set(r["items"])) == len(r["items"]) or r["items"][-1] == "Butter" for r in rows)
    again = ops.generate_baskets(ids.repartition(3), seed=7).collect()
    assert sorted((r.basket_id, tuple(r["items"])) for r in rows) == sorted(
        (r.basket_id, tuple(r["items"])) for r in again)


# Fifty constructed baskets (repeat count, items) whose supports give a known set of 16 rules.
GOLDEN_BASKETS = [
    (3, "Apple"), (4, "Apple Banana"), (4, "Apple Banana Bread Butter Coffee"), (1, "Apple Banana Bread Coffee"),
    (1, "Apple Banana Butter"), (3, "Apple Banana Butter Coffee"), (1, "Apple Banana Coffee"),
    (3, "Apple Bread Butter"), (2, "Apple Bread Butter Coffee"), (1, "Apple Bread Coffee"), (2, "Apple Butter"),
    (1, "Apple Coffee"), (2, "Banana"), (1, "Banana Bread Butter Coffee"), (1, "Banana Coffee"), (3, "Bread"),
    (5, "Bread Butter"), (3, "Bread Butter Coffee"), (3, "Bread Coffee"), (1, "Butter"), (1, "Butter Coffee"),
    (4, "Coffee"),
]


def test_golden_rules(spark):
    rows = [items.split() for count, items in GOLDEN_BASKETS for _ in range(count)]
    assert len(rows) == 50
    result = ops.frequent_itemsets(_frame(spark, rows), 0.2)
    metrics = {(tuple(r.antecedents), tuple(r.consequents)): r
               for r in ops.rule_metrics(ops.association_rules(result, 0.5)).collect()}
    assert result.itemsets.count() == 14
    assert len(metrics) == 16
    for pair in ((("Apple",), ("Banana",)), (("Banana",), ("Apple",))):
        assert math.isclose(metrics[pair].lift, 1.495726495726496, rel_tol=1e-12)
    r = metrics[(("Bread",), ("Butter",))]
    assert (math.isclose(r.support, 0.36, rel_tol=1e-12) and math.isclose(r.confidence, 18 / 26, rel_tol=1e-12)
            and math.isclose(r.lift, 1.331360946745562, rel_tol=1e-12))
    r = metrics[(("Apple",), ("Banana",))]
    assert math.isclose(r.leverage, 0.0928, rel_tol=1e-9) and math.isclose(r.conviction, 1.386666666666667, rel_tol=1e-12)
    assert math.isclose(r.zhangs_metric, 0.6904761904761906, rel_tol=1e-12)
    assert math.isclose(r.jaccard, 0.46666666666666673, rel_tol=1e-12)
    assert math.isclose(r.certainty, 0.278846153846154, rel_tol=1e-12)
    assert math.isclose(r.kulczynski, 0.6581196581196582, rel_tol=1e-12)


def test_baskets_are_cut_to_items_with_a_frequent_partner(spark):
    # Made-up baskets: a and b are often together; c is frequent, but never beside the same item twice.
    baskets = _frame(spark, [["a", "b", "c"], ["b", "a"], ["c", "d"], ["c", "e"], ["a"], []])
    single = spark.createDataFrame([("a",), ("b",), ("c",)], "item string")
    found = sorted(tuple(sorted(r["items"])) for r in ops.linked_items(baskets, single, 2).collect())
    assert found == [("a", "b"), ("a", "b")]


def test_larger_itemsets_come_from_items_with_two_partners(spark):
    # Made-up baskets: a delivery charge is bought with everything, and a, b and c are often together.
    together = [["a", "b", "c", "delivery"]] * 3
    alone = [["delivery", x] for x in "abcde"] * 2 + [["delivery", "d", "e"]] + [["delivery", "a", "d", "e"]]
    baskets = _frame(spark, together + alone)
    sorted_baskets = baskets.selectExpr("array_sort(items) as items")
    pairs = ops.frequent_pairs(sorted_baskets, 3)
    assert {(r.pair.first, r.pair.second): r.freq for r in pairs.collect()} == {
        ("a", "b"): 3, ("a", "c"): 3, ("b", "c"): 3, ("a", "delivery"): 6, ("b", "delivery"): 5, ("c", "delivery"): 5,
        ("d", "delivery"): 4, ("delivery", "e"): 4}
    cut = [tuple(sorted(r["items"])) for r in ops.clustered_items(sorted_baskets, pairs).collect()]
    assert cut == [("a", "b", "c", "delivery")] * 3
    found = {tuple(r["items"]): r.freq for r in ops.frequent_itemsets(baskets, 0.2).itemsets.collect()}
    assert found["a", "b", "c", "delivery"] == 3 and found["a", "b", "c"] == 3 and found["a", "delivery"] == 6
    assert not any("d" in items and len(items) > 2 for items in found)


def test_pairs_of_baskets_are_not_shuffled(spark):
    baskets = _frame(spark, [["a", "b", "c"]] * 4)
    single = baskets.selectExpr("explode(items) as item").distinct()
    plan = ops.linked_items(baskets, single, 2)._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=broadcast" in plan
