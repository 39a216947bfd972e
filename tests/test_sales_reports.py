"""Sales reports against the same figures worked out in pandas from the star tables or the raw lines."""

from __future__ import annotations

import pandas as pd
import pytest

from tillwise.functions.columns import with_sale_ts
from tillwise.operators import baskets as basket_ops
from tillwise.plans import baskets, retail, warehouse
from tillwise.sources.tables import read_invoice_lines


@pytest.fixture(scope="module")
def star(spark, sf_small):
    return {name: table.toPandas() for name, table in retail.retail_star(spark, sf_small).items()}


@pytest.fixture(scope="module")
def sales(star):
    return star["SalesFact"].merge(star["CustomerDim"][["customer_id", "country"]]).merge(star["TimeDim"])


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_top_countries(spark, sf_small, sales):
    totals = sales.groupby("country").total_sales.sum()
    assert rows(retail.top_countries(spark, sf_small)) == [
        (c, -v) for v, c in sorted((-v, c) for c, v in totals.items())[:10]]


def test_top_country_quarters(spark, sf_small, sales):
    groups = sales.groupby(["country", "year", "quarter"]).total_sales.agg(["sum", "size"])
    want = sorted((-r["sum"], *key, r["size"]) for key, r in groups.iterrows())[:10]
    got = [(-r.total_sales, r.country, r.year, r.quarter, r.num_transactions)
           for r in retail.top_country_quarters(spark, sf_small).collect()]
    assert got == want


def test_slice(spark, sf_small, star, sales):
    hearts = star["ProductDim"][star["ProductDim"].description.fillna("").str.upper().str.contains("HEART")].product_id
    totals = sales[sales.product_id.isin(hearts)].groupby("country").total_sales.sum()
    assert {r.country: r.heart_items_sales for r in retail.olap_slice(spark, sf_small).collect()} == totals.to_dict()


def test_drilldown(spark, sf_small, star, sales):
    picked = sales[(sales.country == "United Kingdom") & (sales.year == 2025)].merge(
        star["ProductDim"][["product_id", "description"]])
    groups = picked.groupby(["month", "day", "description"], dropna=False).quantity.sum()
    want = sorted((m, d, -q, "" if pd.isna(t) else t) for (m, d, t), q in groups.items())[:50]
    assert [(r.month, r.day, -r.total_quantity, r.description or "")
            for r in retail.olap_drilldown(spark, sf_small).collect()] == want


def test_cube_has_every_subtotal(spark, sf_small, sales):
    want = {}
    for mask in range(8):
        keys = [k for i, k in enumerate(("country", "year", "quarter")) if mask >> i & 1]
        for values, part in sales.groupby(keys) if keys else [((), sales)]:
            named = dict(zip(keys, values))
            want[tuple(named.get(k) for k in ("country", "year", "quarter"))] = (
                part.total_sales.sum(), part.customer_id.nunique(), part.invoice_no.nunique())
    assert {r[:3]: r[3:] for r in rows(retail.sales_cube(spark, sf_small))} == want


def test_cohorts(spark, sf_small):
    raw = with_sale_ts(read_invoice_lines(spark, sf_small)).where(
        "customer_id is not null and quantity > 0 and unit_price > 0").select("customer_id", "sale_ts").toPandas()
    raw["month"] = raw.sale_ts.dt.year * 12 + raw.sale_ts.dt.month - 1
    raw["first"] = raw.groupby("customer_id").month.transform("min")
    want = raw.groupby(["first", raw.month - raw["first"]]).customer_id.nunique().to_dict()
    got = retail.customer_cohort_retention(spark, sf_small).collect()
    assert {(r.cohort_month.year * 12 + r.cohort_month.month - 1, r.months_since): r.active_customers for r in got} == want
    assert all(r.retention == 1 for r in got if r.months_since == 0)


def test_stored_counts_and_product_quarters(spark, sf_small, star, sales):
    counts = {r.table_name: (r.built_rows, r.stored_rows) for r in warehouse.stored_table_counts(spark, sf_small).collect()}
    assert counts == {name: (len(table), len(table)) for name, table in star.items()}
    got = warehouse.product_quarter_sales(spark, sf_small).toPandas()
    want = sales.dropna(subset="product_id").groupby(["product_id", "country", "year", "quarter"]).total_sales.sum()
    assert got.set_index(["product_id", "country", "year", "quarter"]).total_sales.to_dict() == want.to_dict()
    totals = got.groupby(["product_id", "year", "quarter"])
    assert (totals.total_sales.transform("sum") == got.all_countries_sales).all()


def test_streams_read_files_and_folders(spark, sf_small, tmp_path):
    read_invoice_lines(spark, sf_small).repartition(3).write.parquet(str(tmp_path / "invoice_lines.parquet"))
    for job in (warehouse.stream_line_dedup, warehouse.stream_country_day_sales):
        one, many = (sorted(map(str, rows(job(spark, folder)))) for folder in (sf_small, str(tmp_path)))
        assert one == many and one


def test_one_hot_names_that_differ_in_case(spark, sf_small, tmp_path):
    # Made-up baskets whose items clash with each other and with the id column.
    table = spark.createDataFrame([(1, ["Tea", "tea"]), (2, ["TEA", "Basket_ID"])], "basket_id long, items array<string>")
    out = basket_ops.one_hot(table)
    out.write.parquet(str(tmp_path / "hot"))
    assert out.columns == ["basket_id", "Basket_ID_2", "TEA", "Tea_2", "tea_3"]
    assert [f.metadata.get("item") for f in out.schema.fields[1:]] == ["Basket_ID", "TEA", "Tea", "tea"]
    assert baskets.basket_one_hot(spark, sf_small).count() > 0


def test_customer_top_products(spark, sf_small, star, sales):
    want = set()
    for country, part in sales.groupby("country"):
        totals = part.groupby("customer_id").total_sales.sum()
        for rank, (spent, customer) in enumerate(sorted((-v, c) for c, v in totals.items())[:10], 1):
            bought = part[part.customer_id == customer].dropna(subset="product_id").groupby("product_id").total_sales.sum()
            want |= {(country, rank, customer, -spent, place, product, -value) for place, (value, product) in enumerate(
                sorted((-v, p) for p, v in bought.items())[:10], 1)}
    found = retail.customer_top_products(spark, sf_small).collect()
    assert {(*r[:6], r.product_sales) for r in found} == want and len(found) == len(want)
    codes = star["ProductDim"].set_index("product_id").stock_code
    assert all(codes[r.product_id] == r.stock_code for r in found)


def test_invoice_rules_at_work(spark, sf_small, star, sales):
    """Coverage and recommendations against plain loops over all baskets, customers and rules."""
    codes = sales.merge(star["ProductDim"][["product_id", "stock_code"]], how="left")
    held = {key: set(part.stock_code.dropna()) for key, part in codes.groupby("invoice_no", dropna=False)}
    rules = [(set(r.antecedents), set(r.consequents), r.confidence, r.lift)
             for r in baskets.invoice_basket_rules(spark, sf_small).collect()]
    assert rules

    def count(items):
        return sum(items <= basket for basket in held.values())

    high = [a | c for a, c, _, _ in rules if count(a | c) * len(held) > count(a) * count(c)]
    covered = sum(any(items <= basket for items in high) for basket in held.values())
    assert rows(baskets.rule_basket_coverage(spark, sf_small)) == [
        (len(high), len(held), covered, covered / len(held))]

    want = {}
    for customer, part in codes.groupby("customer_id"):
        owned = set(part.stock_code.dropna())
        for a, c, confidence, lift in rules:
            if len(c) == 1 and a <= owned and not c & owned:
                key = customer, *c
                want[key] = tuple(map(max, want.get(key, (0, 0)), (confidence, lift)))
    found = baskets.customer_recommendations(spark, sf_small).collect()
    assert {(r.customer_id, r.stock_code): (r.confidence, r.lift) for r in found} == want and len(found) == len(want)


def test_coverage_and_recommendations_of_made_up_baskets(spark):
    # Made-up baskets: tea and milk go together, salt goes with everything (lift 1).
    table = spark.createDataFrame([(1, ["milk", "salt", "tea"]), (2, ["milk", "salt", "tea"]), (3, ["salt"]), (4, ["salt"])],
                                  "basket_id long, items array<string>")
    rules = basket_ops.association_rules(basket_ops.frequent_itemsets(table, 0.5), 0.5)
    n_rules, n_baskets, n_covered, coverage = basket_ops.rule_coverage(table, rules, 4).first()
    assert (n_baskets, n_covered, coverage) == (4, 2, 0.5) and n_rules == 6
    bought = spark.createDataFrame([(7, "tea"), (7, "salt"), (7, "tea"), (8, "Tea"), (9, None)],
                                   "customer_id long, stock_code string")
    assert rows(basket_ops.recommendations(bought, rules)) == [(7, "milk", 1.0, 2.0)]
    none = basket_ops.frequent_itemsets(table.where("false"), 0.5)
    assert rows(basket_ops.rule_coverage(table.where("false"), basket_ops.association_rules(none), 0)) == [(0, 0, 0, 0.0)]
