"""Physical-plan checks: work stays in the JVM and scans read only what they need."""

from __future__ import annotations

import pytest

from tillwise.operators import density
from tillwise.plans import baskets, mining, retail

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("job", [retail.valid_sales, retail.olap_rollup, retail.top_countries,
                                 retail.sales_fact, mining.summary_stats, mining.correlation_matrix,
                                 mining.class_histograms, mining.train_test_split, baskets.rule_metrics])
def test_no_python_in_plan(spark, sf_small, capsys, job):
    plan = _plan(job(spark, sf_small), capsys)
    assert not [n for n in PYTHON_NODES if n in plan]


def test_rollup_scan_is_pruned_and_filtered(spark, sf_small, capsys):
    plan = _plan(retail.olap_rollup(spark, sf_small), capsys)
    scans = [block for block in plan.split("\n\n") if "Scan parquet" in block and "invoice_lines" in block]
    assert scans
    for block in scans:
        read = next(line for line in block.splitlines() if line.startswith("ReadSchema"))
        assert "description" not in read and "stock_code" not in read and "ingested_at" not in read
        pushed = next(line for line in block.splitlines() if line.startswith("PushedFilters"))
        assert "IsNotNull(customer_id)" in pushed


def test_day_dimension_is_broadcast_in_star_join(spark, sf_small, capsys):
    plan = _plan(retail.star_join(spark, sf_small), capsys)
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_copies_are_removed_by_hashing(spark, sf_small, capsys):
    plan = _plan(retail.valid_sales(spark, sf_small), capsys)
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_density_clusters_send_no_table_to_every_machine(spark, capsys):
    points = spark.range(50).selectExpr("id AS sample_id", "id / 10D AS x")
    plan = _plan(density.density_clusters(points, ["x"], 0.04, 20), capsys)
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
