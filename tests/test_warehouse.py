"""Stored warehouse, staging, incremental loads, streaming and customer history."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark
from tillwise.operators import numbering
from tillwise.plans import warehouse, warehouse_sql
from tillwise.sources.tables import read_invoice_lines
from tillwise.streaming import invoice_streams

CASES = [
    ("warehouse_init", warehouse_sql.WAREHOUSE_INIT_SQL),
    ("retail_warehouse_build", warehouse_sql.STORED_FACT_SQL),
    ("warehouse_sql", warehouse_sql.ROLLUP_BY_QUARTER_SQL),
    ("invoice_line_staging", warehouse_sql.STAGING_SQL),
    ("incremental_line_load", warehouse_sql.STAGING_SQL),
    ("stream_line_dedup", warehouse_sql.STAGING_SQL),
    ("stream_country_day_sales", warehouse_sql.COUNTRY_DAY_SALES_SQL),
    ("customer_country_history", warehouse_sql.CUSTOMER_COUNTRY_HISTORY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_small, name, sql):
    actual = rows_of_spark(getattr(warehouse, name)(spark, sf_small))
    expected = rows_of_duck(duck(sf_small), sql)
    assert expected
    assert_same_rows(actual, expected)


def test_history_on_odd_tables(spark, odd_dir):
    actual = rows_of_spark(warehouse.customer_country_history(spark, odd_dir))
    expected = rows_of_duck(duck(odd_dir), warehouse_sql.CUSTOMER_COUNTRY_HISTORY_SQL)
    assert_same_rows(actual, expected)


def test_second_build_stores_identical_tables(spark, sf_small):
    first = rows_of_spark(warehouse.retail_warehouse_build(spark, sf_small))
    second = rows_of_spark(warehouse.retail_warehouse_build(spark, sf_small))
    assert_same_rows(first, second)


def test_load_rejects_values_that_do_not_fit(spark, sf_small):
    from tillwise.sources import warehouse as store
    star = warehouse.staged_star(spark, read_invoice_lines(spark, sf_small))
    tables = star.tables()
    tables["TimeDim"] = tables["TimeDim"].withColumn("time_id", F.lit(10 ** 12))
    store.init_warehouse(spark, "retail_dw_reject")
    with pytest.raises(Exception):
        store.load_warehouse(spark, tables, "retail_dw_reject")
    assert spark.table("retail_dw_reject.SalesFact").count() == 0


def _land(src_table: str, folder: str, name: str, keep) -> None:
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    table = pq.read_table(src_table)
    pq.write_table(table.filter(keep(table)) if keep else table, os.path.join(folder, name))


def test_stream_restart_counts_each_line_once(spark, sf_small):
    import pyarrow.compute as pc

    src_table = os.path.join(sf_small, "invoice_lines.parquet")
    root = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    sink, ckpt = os.path.join(root, "sink"), os.path.join(root, "ckpt")
    totals, ckpt2 = os.path.join(root, "totals"), os.path.join(root, "ckpt2")

    def run_both():
        invoice_streams.start_line_dedup(spark, landing, sink, ckpt).awaitTermination()
        invoice_streams.start_country_day_sales(spark, landing, totals, ckpt2).awaitTermination()

    _land(src_table, landing, "wave1.parquet", lambda t: pc.equal(pc.bit_wise_and(t["line_no"], 1), 0))
    run_both()
    # Second wave after a stop: every line again, so even lines arrive as late copies.
    _land(src_table, landing, "wave2.parquet", None)
    run_both()
    con = duck(sf_small)
    assert_same_rows(rows_of_spark(spark.read.parquet(sink)), rows_of_duck(con, warehouse_sql.STAGING_SQL))
    assert_same_rows(rows_of_spark(invoice_streams.read_latest_totals(spark, totals)
                                   .select("country", "sale_date", "total_sales", "n_lines")),
                     rows_of_duck(con, warehouse_sql.COUNTRY_DAY_SALES_SQL))


def test_query_suite_ranks_follow_each_report(spark, sf_small):
    import json

    from tillwise.sources import warehouse as wh
    rows = warehouse.warehouse_query_suite(spark, sf_small).collect()
    top = sorted((r.rank, json.loads(r.row)["country"]) for r in rows if r.report == "top_countries")
    stored = wh.stored_tables(spark, warehouse.DATABASE)
    sales = stored["SalesFact"].join(stored["CustomerDim"], "customer_id").toPandas().groupby("country").total_sales.sum()
    expected = [(i + 1, c) for i, (_, c) in enumerate(sorted((-v, c) for c, v in sales.items())[:10])]
    assert top == expected
    assert {r.report for r in rows} == {"olap_rollup", "olap_drilldown", "olap_slice", "top_countries",
                                        "top_country_quarters"}


def test_failed_refresh_keeps_the_previous_tables(spark, sf_small):
    from tillwise.sources import warehouse as store
    tables = warehouse.staged_star(spark, read_invoice_lines(spark, sf_small)).tables()
    store.refresh_warehouse(spark, tables, "retail_dw_refresh")
    before = rows_of_spark(spark.table("retail_dw_refresh.SalesFact"))
    tables["TimeDim"] = tables["TimeDim"].withColumn("time_id", F.lit(10 ** 12))
    with pytest.raises(Exception):
        store.refresh_warehouse(spark, tables, "retail_dw_refresh")
    assert_same_rows(rows_of_spark(spark.table("retail_dw_refresh.SalesFact")), before)
    assert before and spark.sql("SHOW TABLES IN retail_dw_refresh").where("not isTemporary").count() == 4


def test_codes_with_a_long_common_prefix_spread_over_buckets(spark):
    codes = spark.range(2000).select(F.format_string("gift_0000_%05d", "id").alias("stock_code"))
    bucket = numbering.text_bucket(codes, "stock_code", 10)
    sizes = [r["count"] for r in codes.groupBy(bucket.alias("bucket")).count().collect()]
    assert len(sizes) == 10 and max(sizes) < 600
    numbered = numbering.gapless_number(codes, ["stock_code"], "n", n_buckets=10).orderBy("stock_code").collect()
    assert [r.n for r in numbered] == list(range(1, 2001))
