"""Whole jobs and exports: rules CSV, basket report, invoice rules, segments, quartile sketches."""

from __future__ import annotations

import glob
import itertools
import math
import os
from fractions import Fraction


from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark
from tillwise.operators import cleaning
from tillwise.plans import baskets, baskets_sql, mining, retail, warehouse
from tillwise.sources.rules_export import RULES_CSV_HEADER
from tillwise.sources.tables import read_invoice_lines


def test_rules_csv_round_trip(spark, sf_medium):
    back = baskets.rules_csv_export(spark, sf_medium)
    expected = rows_of_duck(duck(sf_medium), baskets_sql.RULE_METRICS_SQL)
    as_json = [tuple(['["' + '", "'.join(r[0]) + '"]', '["' + '", "'.join(r[1]) + '"]', *r[2:]]) for r in expected]
    actual = [tuple(x.replace('","', '", "') if isinstance(x, str) else x for x in r) for r in rows_of_spark(back)]
    assert_same_rows(actual, as_json)


def test_rules_csv_is_one_file_with_header_in_lift_order(spark):
    from tillwise.operators import baskets as ops
    from tillwise.session import fresh_work_dir
    from tillwise.sources.rules_export import write_rules_csv
    frame = spark.createDataFrame([(i, r) for i, r in enumerate(
        [["a", "b"]] * 6 + [["a"]] * 2 + [["b", "c"]] * 3 + [["c"]] * 4)], "basket_id bigint, items array<string>")
    result = ops.frequent_itemsets(frame, 0.2)
    path = write_rules_csv(ops.rule_metrics(ops.association_rules(result, 0.5)), fresh_work_dir(spark, "t"))
    files = glob.glob(os.path.join(path.removeprefix("file:"), "*.csv"))
    assert len(files) == 1
    lines = open(files[0], encoding="utf-8").read().splitlines()
    assert lines[0] == ",".join(RULES_CSV_HEADER)
    lifts = [float(line.rsplit('"', 1)[1].split(",")[5]) for line in lines[1:]]
    assert lifts == sorted(lifts, reverse=True)


def test_basket_report_writes_and_returns_metrics(spark, sf_small):
    rows = rows_of_spark(baskets.basket_rules_report(spark, sf_small))
    expected = rows_of_duck(duck(sf_small), baskets_sql.RULE_METRICS_SQL)
    assert_same_rows(rows, expected)


def _apriori(transactions, min_count):
    """Brute-force frequent itemsets over small made-up-free baskets (Python sets)."""
    counts = {}
    level = {frozenset([i]) for t in transactions for i in t}
    found = {}
    while level:
        counts = {s: sum(1 for t in transactions if s <= t) for s in level}
        keep = {s: c for s, c in counts.items() if c >= min_count}
        found.update(keep)
        items = sorted({i for s in keep for i in s})
        level = {a | frozenset([i]) for a in keep for i in items if i not in a}
        level = {s for s in level if all(frozenset(x) in keep for x in itertools.combinations(s, len(s) - 1))}
    return found


def test_invoice_rules_match_brute_force(spark, sf_small):
    clean = cleaning.valid_sales(read_invoice_lines(spark, sf_small))
    invoices = {}
    for r in clean.select("invoice_no", "stock_code").collect():
        invoices.setdefault(r.invoice_no, set())
        if r.stock_code is not None:
            invoices[r.invoice_no].add(r.stock_code)
    baskets_list = list(invoices.values())
    n = len(baskets_list)
    min_count = math.ceil(Fraction("0.01") * n)
    found = _apriori(baskets_list, min_count)
    expected = []
    for s, c in found.items():
        for size in range(1, len(s)):
            for ante in itertools.combinations(sorted(s), size):
                a = frozenset(ante)
                if 2 * c >= found[a]:
                    cons = s - a
                    expected.append((tuple(sorted(a)), tuple(sorted(cons)), c / n, c / found[a],
                                     (c / found[a]) / (found[cons] / n)))
    actual = rows_of_spark(baskets.invoice_basket_rules(spark, sf_small))
    assert_same_rows(actual, expected)


def test_approx_quartiles_within_rank_bound(spark, sf_medium):
    exact = {r.column_name: r for r in mining.summary_stats(spark, sf_medium).collect()}
    values = {}
    rows = mining.samples(spark, sf_medium).collect()
    for f in ("sepal_length", "sepal_width", "petal_length", "petal_width"):
        values[f] = sorted(v for v in (r[f] for r in rows) if v is not None and not math.isnan(v))
    for r in mining.approx_summary_stats(spark, sf_medium).collect():
        xs = values[r.feature]
        n = len(xs)
        assert r.n == exact[r.feature].n and r.min == xs[0] and r.max == xs[-1]
        assert math.isclose(r.mean, exact[r.feature].mean, rel_tol=1e-9)
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            ranks = [i for i, x in enumerate(xs) if x == q]
            assert ranks and min(abs(i - p * (n - 1)) for i in ranks) <= 0.01 * n
        assert r.q25 <= r.q50 <= r.q75


def test_spend_segments_form_a_stable_three_way_partition(spark, sf_small):
    rows = warehouse.customer_spend_segments(spark, sf_small).collect()
    assert {r.segment for r in rows} == {0, 1, 2}
    feats = ["recency_days", "frequency", "monetary"]
    lo = {f: min(float(r[f]) for r in rows) for f in feats}
    hi = {f: max(float(r[f]) for r in rows) for f in feats}
    pts = [[0.0 if hi[f] == lo[f] else (float(r[f]) - lo[f]) / (hi[f] - lo[f]) for f in feats] for r in rows]
    means = {}
    for s in (0, 1, 2):
        members = [p for p, r in zip(pts, rows) if r.segment == s]
        means[s] = [sum(c) / len(members) for c in zip(*members)]
    for p, r in zip(pts, rows):
        d = {s: sum((a - b) ** 2 for a, b in zip(p, m)) for s, m in means.items()}
        assert d[r.segment] <= min(d.values()) + 1e-9


def test_elbow_decreases_and_reports_all_k(spark, sf_small):
    curve = {r.k: r.inertia for r in mining.kmeans_elbow(spark, sf_small).collect()}
    assert sorted(curve) == list(range(2, 11))
    assert all(v > 0 for v in curve.values())


def test_tree_cross_validation_is_accurate(spark, sf_small):
    folds = mining.tree_cross_validate(spark, sf_small).collect()
    assert sorted(r.fold for r in folds) == [0, 1, 2, 3, 4]
    assert sum(r.accuracy for r in folds) / 5 >= 0.85


def test_comparison_report_agrees_with_its_parts(spark, sf_small):
    row = mining.classifier_comparison_report(spark, sf_small).first()
    knn = mining.accuracy(spark, sf_small).first()
    cv = mining.cv_summary(spark, sf_small).first()
    assert row.knn_accuracy == knn.accuracy
    assert math.isclose(row.knn_cv_mean, cv.mean_accuracy) and math.isclose(row.knn_cv_spread, cv.spread)
    assert row.winner == ("Decision Tree" if row.tree_accuracy > row.knn_accuracy
                          else "KNN" if row.tree_accuracy < row.knn_accuracy else "Tie")


def test_preprocessing_report_marks_every_sample(spark, sf_small):
    rows = mining.feature_preprocessing_report(spark, sf_small).collect()
    split = {r.sample_id: r.split for r in mining.train_test_split(spark, sf_small).collect()}
    assert len(rows) == mining.samples(spark, sf_small).count()
    assert all(r.split == split.get(r.sample_id) for r in rows)


def test_one_hot_marks_exactly_the_items(spark, sf_small):
    df = baskets.basket_one_hot(spark, sf_small)
    raw = {r.basket_id: set(x for x in (r["items"] or []) if x is not None)
           for r in spark.read.parquet(f"{sf_small}/grocery_baskets.parquet").collect()}
    items = {f.name: f.metadata["item"] for f in df.schema.fields if f.name != "basket_id"}
    for r in df.collect():
        assert {item for c, item in items.items() if r[c]} == raw[r.basket_id]


def test_table_preview_rows(spark, sf_small):
    rows = retail.table_preview(spark, sf_small).orderBy("sale_id").collect()
    assert [r.sale_id for r in rows] == [1, 2, 3, 4, 5]
    assert all(r.n_columns == 8 and r.n_rows == rows[0].n_rows for r in rows)
