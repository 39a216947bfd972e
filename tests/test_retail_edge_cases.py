"""Ten made-up invoice lines that exercise every cleaning and star-schema rule."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tillwise.operators import cleaning, olap
from tillwise.operators.star import StarSchema
from tillwise.plans import baskets, retail, warehouse
from tillwise.sources.tables import INVOICE_SCHEMA, read_invoice_lines

ARRIVED = dt.datetime(2012, 1, 1)
# Made-up lines: (line_no, invoice, code, description, qty, sale time, price, customer, country).
LINES = [
    (1, "1001", "B2", None, 2, "6/1/2011 10:00", "1.50", 1, "Spain"),
    (2, "1002", "B2", "Red Heart Mug", 1, "6/1/2011 15:00", "1.50", 1, "France"),
    (3, "1003", "A10", "HEART BOX", 3, "12/9/2010 12:00", "2.00", 2, "United Kingdom"),
    (4, "1004", "A10", "HEART BOX", 3, "12/9/2010 11:59", "2.00", 2, "United Kingdom"),
    (5, "C1005", "A10", "HEART BOX", -1, "12/9/2011 12:00", "2.00", 2, "United Kingdom"),
    (6, "1006", "A9", "PLATE", 5, "12/20/2011 9:00", "4.00", None, "United Kingdom"),
    (7, "1007", "A9", "PLATE", 0, "7/1/2011 12:00", "4.00", 2, "United Kingdom"),
    (8, "1008", "A9", "PLATE", 1, "7/1/2011 12:00", "0.00", 2, "United Kingdom"),
    (9, "1009", "A9", 'CAFÉ PLATE, 7"', 1, "12/9/2011 12:00", "4.00", 3, "Germany"),
    (10, "1010", None, "NO CODE", 1, "9/1/2011 12:00", "10.00", 2, "United Kingdom"),
]


def _raw(spark, lines=LINES):
    rows = [(n, inv, code, desc, q, when, Decimal(p), c, country, ARRIVED)
            for n, inv, code, desc, q, when, p, c, country in lines]
    return spark.createDataFrame(rows, INVOICE_SCHEMA)


def test_facts(spark):
    star = StarSchema(cleaning.valid_sales(_raw(spark)))
    facts = sorted((r.sale_id, r.invoice_no, r.customer_id, r.product_id, r.time_id, float(r.total_sales))
                   for r in star.facts.collect())
    assert facts == [(1, "1001", 1, 3, 20250201, 3.0), (2, "1002", 1, 3, 20250202, 1.5),
                     (3, "1003", 2, 1, 20240812, 6.0), (4, "1009", 3, 2, 20250812, 4.0),
                     (5, "1010", 2, None, 20250505, 10.0)]
    products = {r.stock_code: (r.product_id, r.description) for r in star.products.collect()}
    assert products == {"A10": (1, "HEART BOX"), "A9": (2, 'CAFÉ PLATE, 7"'), "B2": (3, "Red Heart Mug")}
    countries = {r.customer_id: r.country for r in star.customers.collect()}
    assert countries == {1: "Spain", 2: "United Kingdom", 3: "Germany"}


def test_reports(spark):
    clean = cleaning.valid_sales(_raw(spark))
    top = [(r.country, float(r.total_sales)) for r in olap.top_countries_from_lines(clean).collect()]
    assert top == [("United Kingdom", 16.0), ("Spain", 4.5), ("Germany", 4.0)]
    hearts = [(r.country, float(r.heart_items_sales)) for r in olap.slice_from_lines(clean).collect()]
    assert hearts == [("United Kingdom", 6.0), ("Spain", 4.5)]
    assert olap.drilldown_from_lines(clean, "United Kingdom", 2011).count() == 0


def test_a_return_still_sets_the_shift(spark):
    without_1009 = [line for line in LINES if line[1] != "1009"]
    star = StarSchema(cleaning.valid_sales(_raw(spark, without_1009)))
    assert sorted(r.time_id for r in star.facts.collect()) == [20240812, 20250201, 20250202, 20250505]


@pytest.mark.parametrize("job", [
    retail.sales_fact, retail.surrogate_keys, retail.olap_rollup, retail.etl_audit, retail.sales_cube,
    retail.customer_top_products, retail.customer_cohort_retention, warehouse.customer_country_history,
    baskets.invoice_basket_rules, baskets.rule_basket_coverage, baskets.customer_recommendations])
def test_a_table_without_rows(spark, sf_small, tmp_path, job):
    """Before the first sale arrives, jobs return no sales instead of failing."""
    read_invoice_lines(spark, sf_small).where("false").write.parquet(str(tmp_path / "invoice_lines.parquet"))
    found = job(spark, str(tmp_path)).collect()
    assert all(not value for row in found for value in row if isinstance(value, (int, float)))


def test_each_sale_time_text_is_read_once(spark):
    # Made-up lines: many share a minute, one text is no time, and the latest time is of no known customer.
    raw = spark.range(1000).selectExpr("IF(id = 7, NULL, id) AS customer_id", """CASE WHEN id = 7 THEN '6/3/2011 9:00'
        WHEN id = 8 THEN 'soon' ELSE concat('6/', id % 2 + 1, '/2011 10:00') END AS invoice_date""")
    times = {r.invoice_date: r.sale_ts for r in cleaning.sale_times(raw).collect()}
    assert cleaning.sale_times(raw).count() == 3
    assert times == {"6/1/2011 10:00": dt.datetime(2011, 6, 1, 10), "6/2/2011 10:00": dt.datetime(2011, 6, 2, 10), "soon": None}
    shifted = cleaning.shifted_customer_lines(raw, "2025-08-12 00:00:00")
    assert shifted.agg({"shifted_ts": "max"}).first()[0] == dt.datetime(2025, 8, 12)
