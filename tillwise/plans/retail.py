"""Retail jobs: each reads ``invoice_lines`` from a folder and returns one report.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds
``invoice_lines.parquet``, and returns a lazy DataFrame.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.columns import with_sale_ts
from tillwise.operators import asof, cleaning, customers, olap, repurchase, seasonality, sequences, star
from tillwise.session import checkpointed, fresh_work_dir
from tillwise.sources.tables import read_invoice_lines

log = logging.getLogger(__name__)

# What every report sums, and the country that it reports by.
REPORT_COLUMNS = ["customer_id", "country", "quantity", "total_sales"]


def clean_lines(spark: SparkSession, data_dir: str,
                columns: Sequence[str] = cleaning.VALID_SALES_COLUMNS) -> DataFrame:
    return cleaning.valid_sales(read_invoice_lines(spark, data_dir), columns=columns)


def star_schema(spark: SparkSession, data_dir: str) -> star.StarSchema:
    """The star tables over clean lines that are checkpointed once.

    Dimensions, the fact and its numbering each read the clean lines; the
    checkpoint in the shared checkpoint folder makes the cleaning steps run
    once per job and cuts the lineage there.
    """
    raw = read_invoice_lines(spark, data_dir)
    return star.StarSchema(checkpointed(cleaning.valid_sales(raw)), raw=raw)


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lines that name a customer; nothing else is filtered."""
    raw = read_invoice_lines(spark, data_dir)
    return cleaning.distinct_lines(cleaning.drop_null_keys(raw).select(
        "line_no", "invoice_no", "customer_id", "quantity", "unit_price"))


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct line with its parsed sale time and integer customer number."""
    raw = read_invoice_lines(spark, data_dir).select("line_no", "invoice_date", "customer_id")
    return cleaning.coerce_types(cleaning.distinct_lines(raw))


def line_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of every distinct line, exact and unrounded."""
    raw = read_invoice_lines(spark, data_dir).select("line_no", "quantity", "unit_price")
    return cleaning.line_total(cleaning.distinct_lines(raw)).select("line_no", "total_sales")


def rebase_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer lines with their sale time shifted so the latest lands on the target."""
    raw = read_invoice_lines(spark, data_dir).select("line_no", "invoice_date", "customer_id")
    shifted = cleaning.shifted_customer_lines(raw)
    return cleaning.distinct_lines(shifted.select("line_no", "sale_ts", "shifted_ts"))


def trailing_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shifted customer lines inside the year up to the target, prices not yet checked."""
    raw = read_invoice_lines(spark, data_dir).select(
        "line_no", "invoice_date", "customer_id", "quantity", "unit_price")
    kept = cleaning.trailing_window(cleaning.shifted_customer_lines(raw))
    return cleaning.distinct_lines(kept.select("line_no", "shifted_ts", "quantity", "unit_price"))


def valid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean sales lines with their line total."""
    return clean_lines(spark, data_dir)


def etl_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts at each cleaning stage, adding up to the rows read."""
    return cleaning.etl_audit(read_invoice_lines(spark, data_dir))


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest original sale time used for the shift, and the clean lines' shifted date range."""
    return cleaning.date_range(read_invoice_lines(spark, data_dir))


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free product keys of the clean lines' stock codes, in code-point order."""
    raw = read_invoice_lines(spark, data_dir)
    return star.surrogate_keys(cleaning.valid_sales(raw, columns=["stock_code"]),
                               boundaries_from=raw.where(F.col("stock_code").isNotNull()))


def key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean line with its product key (null for a null stock code)."""
    s = star_schema(spark, data_dir)
    return star.key_lookup(s.clean, s.products).select("line_no", "stock_code", "product_id")


def customer_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_schema(spark, data_dir).customers


def product_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_schema(spark, data_dir).products


def time_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_schema(spark, data_dir).days


def sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_schema(spark, data_dir).facts


def retail_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales fact of :func:`retail_star`."""
    return retail_star(spark, data_dir)["SalesFact"]


def retail_star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four star tables, each built and kept in the shared checkpoint folder, by warehouse name."""
    return {name: checkpointed(table) for name, table in star_schema(spark, data_dir).tables().items()}


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, customers and invoices for every combination of country, year and quarter, with subtotals."""
    return olap.sales_cube(star_schema(spark, data_dir))


def customer_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each country its ten best customers, and the ten products each of them spends most on."""
    return olap.customer_top_products(star_schema(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the customers who first bought in a month, how many bought again in each later month."""
    return customers.cohort_retention(with_sale_ts(read_invoice_lines(spark, data_dir)))


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.star_join(star_schema(spark, data_dir))


def key_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.key_integrity(star_schema(spark, data_dir).tables())


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.table_counts(star_schema(spark, data_dir).tables())


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.table_preview(star_schema(spark, data_dir).facts)


# The reports read the clean lines once; see tillwise.operators.olap for why
# they equal the same reports over the star tables.

def olap_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return olap.rollup_from_lines(clean_lines(spark, data_dir, [*REPORT_COLUMNS, "shifted_ts"]))


def olap_drilldown(spark: SparkSession, data_dir: str, country: str = "United Kingdom",
                   year: int = 2025) -> DataFrame:
    return olap.drilldown_from_lines(clean_lines(
        spark, data_dir, [*REPORT_COLUMNS, "shifted_ts", "stock_code", "description"]), country, year)


def olap_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    return olap.slice_from_lines(clean_lines(spark, data_dir, [*REPORT_COLUMNS, "stock_code", "description"]))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return olap.top_countries_from_lines(clean_lines(spark, data_dir, REPORT_COLUMNS))


def top_country_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    return olap.top_country_quarters_from_lines(clean_lines(spark, data_dir, [*REPORT_COLUMNS, "shifted_ts"]))


def price_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sold line beside the price last charged for its product before it."""
    raw = read_invoice_lines(spark, data_dir).where(F.col("stock_code").isNotNull() & (F.col("quantity") > 0))
    lines = cleaning.distinct_lines(raw.select("line_no", "stock_code", "invoice_date", "quantity", "unit_price"))
    return asof.price_in_force(with_sale_ts(lines))


def product_sales(spark: SparkSession, data_dir: str, columns: Sequence[str] = ()) -> DataFrame:
    """Sales of known products to known customers, at their original time."""
    raw = read_invoice_lines(spark, data_dir).where(F.col("stock_code").isNotNull())
    return cleaning.valid_customer_sales(raw, ["stock_code", *columns])


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's forecast for the last three complete months, beside what was sold in them.

    The forecast for the three months after the last complete one is made in the
    same way and stored under the checkpoint folder, for the buyers.
    """
    units = checkpointed(seasonality.monthly_units(product_sales(spark, data_dir), ["stock_code"]))
    totals = {r["month"]: r["units"] for r in units.where(F.col("month").isNotNull()).groupBy("month").agg(
        F.sum("units").alias("units")).collect()}  # one row a month
    if not totals:
        return units.select("stock_code", "month", F.lit(0.0).alias("forecast_units"), F.col("units").alias("actual_units"))
    running = max(totals)
    path = f"{fresh_work_dir(spark, 'demand-forecast')}/upcoming"
    seasonality.forecast_units(units, totals, running).write.parquet(path)
    log.info("forecast for the three months from %s on: %s", running, path)
    tested = seasonality.forecast_units(units, totals, seasonality.month_after(running, -3))
    return tested.join(units, ["stock_code", "month"], "left").select(
        "stock_code", "month", "forecast_units", F.coalesce("units", F.lit(0)).cast("long").alias("actual_units"))


def sales_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which a product sold unusually much or little in a country, the common season aside."""
    return seasonality.sales_anomalies(product_sales(spark, data_dir, ["country"]))


def purchase_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """What at least a fifth of the customers buy after what, as patterns over their purchases."""
    return sequences.purchase_sequences(product_sales(spark, data_dir), min_support=0.2)


def customer_repurchase_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each customer was to buy in the last three complete months, beside whether they did.

    All customers are scored in the same way for the three months after the last
    complete one; these scores are stored under the checkpoint folder, for whoever
    approaches the customers that may not return.
    """
    sales = cleaning.valid_customer_sales(read_invoice_lines(spark, data_dir), ["invoice_no"])
    monthly = checkpointed(repurchase.monthly_invoices(sales))
    running = monthly.agg(F.max("month")).first()[0]
    if running is None:
        return monthly.select("customer_id", F.lit(0.0).alias("probability"), F.lit(False).alias("bought_again"))
    path = f"{fresh_work_dir(spark, 'repurchase-forecast')}/upcoming"
    upcoming = repurchase.repurchase_forecast(monthly.where(F.col("month") < F.lit(running)), running)
    upcoming.select("customer_id", "probability").write.parquet(path)
    log.info("scores for the three months from %s on: %s", running, path)
    return repurchase.repurchase_forecast(monthly, seasonality.month_after(running, -3))
