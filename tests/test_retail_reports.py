"""Retail jobs against their DuckDB reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark
from tillwise.plans import retail, retail_sql

CASES = [
    ("drop_null_keys", retail_sql.DROP_NULL_KEYS_SQL, False),
    ("coerce_types", retail_sql.COERCE_TYPES_SQL, False),
    ("line_total", retail_sql.LINE_TOTAL_SQL, False),
    ("rebase_dates", retail_sql.REBASE_DATES_SQL, False),
    ("trailing_window", retail_sql.TRAILING_WINDOW_SQL, False),
    ("valid_sales", retail_sql.VALID_SALES_SQL, False),
    ("etl_audit", retail_sql.ETL_AUDIT_SQL, False),
    ("date_range", retail_sql.DATE_RANGE_SQL, False),
    ("surrogate_keys", retail_sql.SURROGATE_KEYS_SQL, False),
    ("key_lookup", retail_sql.KEY_LOOKUP_SQL, False),
    ("customer_dim", retail_sql.CUSTOMER_DIM_SQL, False),
    ("product_dim", retail_sql.PRODUCT_DIM_SQL, False),
    ("time_dim", retail_sql.TIME_DIM_SQL, False),
    ("sales_fact", retail_sql.SALES_FACT_SQL, False),
    ("star_join", retail_sql.STAR_JOIN_SQL, False),
    ("key_integrity", retail_sql.KEY_INTEGRITY_SQL, False),
    ("table_counts", retail_sql.TABLE_COUNTS_SQL, False),
    ("table_preview", retail_sql.TABLE_PREVIEW_SQL, True),
    ("olap_rollup", retail_sql.OLAP_ROLLUP_SQL, True),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_medium, name, sql, ordered):
    job = getattr(retail, name)
    actual = rows_of_spark(job(spark, sf_medium))
    expected = rows_of_duck(duck(sf_medium), sql)
    assert expected, "reference returned no rows"
    assert_same_rows(actual, expected, ordered=ordered)


@pytest.mark.parametrize("name", ["valid_sales", "sales_fact", "olap_rollup", "etl_audit"])
def test_odd_tables(spark, odd_dir, name):
    sql = getattr(retail_sql, f"{name.upper()}_SQL")
    actual = rows_of_spark(getattr(retail, name)(spark, odd_dir))
    expected = rows_of_duck(duck(odd_dir), sql)
    assert_same_rows(actual, expected, ordered=name == "olap_rollup")


def test_audit_adds_up(spark, sf_small):
    row = retail.etl_audit(spark, sf_small).first()
    assert row.rows_read == (row.redelivered_rows + row.null_customer_lines + row.outside_window_lines
                             + row.invalid_lines + row.lines_kept)
    assert row.lines_kept > 0


def test_sale_ids_are_gap_free(spark, sf_small):
    facts = retail.sales_fact(spark, sf_small)
    ids = sorted(r.sale_id for r in facts.select("sale_id").collect())
    assert ids == list(range(1, len(ids) + 1))
