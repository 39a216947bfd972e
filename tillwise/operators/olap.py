"""Reports over the star schema: roll-up, drill-down, slice and top-k.

Each report first sums the fact at the grain of the dimension keys it needs
(for example customer and day), which collapses a hot customer to at most one
row per day before any join, then joins the small dimensions and sums again.
Sums of exact decimals are associative, so the two-step sum equals the direct
one. The day dimension is bounded by the days of the window and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.operators.star import StarSchema
from tillwise.session import checkpointed

# Sums of money are exact decimals with four places.
MONEY = "decimal(38,4)"


def _sales_by(facts: DataFrame, *keys: str) -> DataFrame:
    return facts.groupBy(*keys).agg(F.sum("total_sales").alias("total_sales"),
                                    F.count(F.lit(1)).alias("n_facts"))


def _quarters(star: StarSchema) -> DataFrame:
    return F.broadcast(star.days.select("time_id", "year", "quarter"))


def olap_rollup(star: StarSchema) -> DataFrame:
    """Sales per customer country, year and quarter; no subtotal rows."""
    per_customer_day = _sales_by(star.unnumbered_facts, "customer_id", "time_id")
    return (per_customer_day.join(star.customers.select("customer_id", "country"), "customer_id")
            .join(_quarters(star), "time_id")
            .groupBy("country", "year", "quarter")
            .agg(F.sum("total_sales").cast(MONEY).alias("total_sales"))
            .orderBy("country", "year", "quarter"))


def country_quarter_sales(star: StarSchema) -> DataFrame:
    """Per country, year and quarter: fact lines and exact sales."""
    per_customer_day = _sales_by(star.unnumbered_facts, "customer_id", "time_id")
    return (per_customer_day.join(star.customers.select("customer_id", "country"), "customer_id")
            .join(_quarters(star), "time_id")
            .groupBy("country", "year", "quarter")
            .agg(F.sum("n_facts").cast("bigint").alias("num_transactions"),
                 F.sum("total_sales").cast(MONEY).alias("total_sales")))


def top_country_quarters(star: StarSchema, n: int = 10) -> DataFrame:
    """The ``n`` country-quarters with the highest sales, with their fact line counts."""
    return (country_quarter_sales(star)
            .orderBy(F.desc("total_sales"), "country", "year", "quarter").limit(n)
            .select("country", "year", "quarter", "num_transactions", "total_sales"))


def country_sales(star: StarSchema) -> DataFrame:
    per_customer = _sales_by(star.unnumbered_facts, "customer_id")
    return (per_customer.join(star.customers.select("customer_id", "country"), "customer_id")
            .groupBy("country").agg(F.sum("total_sales").cast(MONEY).alias("total_sales")))


def top_countries(star: StarSchema, n: int = 10) -> DataFrame:
    """The ``n`` customer countries with the highest sales (ties by country)."""
    return country_sales(star).orderBy(F.desc("total_sales"), "country").limit(n)


def olap_drilldown(star: StarSchema, country: str = "United Kingdom", year: int = 2025,
                   n: int = 50) -> DataFrame:
    """Units and sales per day and product description for one country and year.

    Products sharing a description merge; a null description is its own group.
    Customers and days are filtered first, so only matching facts are summed.
    """
    customers = star.customers.where(F.col("country") == country).select("customer_id")
    days = F.broadcast(star.days.where(F.col("year") == year).select("time_id", "month", "day"))
    per_day_product = (star.unnumbered_facts.where(F.col("product_id").isNotNull())
                       .join(days, "time_id")
                       .join(customers, "customer_id", "left_semi")
                       .groupBy("month", "day", "product_id")
                       .agg(F.sum("quantity").alias("quantity"),
                            F.sum("total_sales").cast(MONEY).alias("total_sales")))
    return (per_day_product.join(star.products.select("product_id", "description"), "product_id")
            .groupBy("month", "day", "description")
            .agg(F.sum("quantity").cast("bigint").alias("total_quantity"),
                 F.sum("total_sales").cast(MONEY).alias("monthly_sales"))
            .orderBy("month", "day", F.desc("total_quantity"), F.asc_nulls_first("description"))
            .limit(n))


def olap_slice(star: StarSchema, pattern: str = "%heart%") -> DataFrame:
    """Sales per customer country for products whose description matches ``pattern``, any case."""
    products = star.products.where(F.col("description").ilike(pattern)).select("product_id")
    per_customer = _sales_by(
        star.unnumbered_facts.join(products, "product_id", "left_semi"), "customer_id")
    return (per_customer.join(star.customers.select("customer_id", "country"), "customer_id")
            .groupBy("country").agg(F.sum("total_sales").cast(MONEY).alias("heart_items_sales"))
            .orderBy(F.desc("heart_items_sales"), "country"))


# -- Reports straight from clean lines -----------------------------------------
#
# The same reports, computed from the clean lines in one aggregation at the
# report's grain. Each grain cell also carries the country of its first line
# and the first present description, so the customer's country (country of its
# first clean line) and the product's description (first present description)
# come from the cells themselves: no dimension is rebuilt, the cleaning steps
# run once, and a customer holding a third of all lines is a handful of cells
# before anything is joined. The results equal the star-schema versions above.

def _first(value: str):
    present = F.col(value).isNotNull()
    return (F.min(F.when(present, F.col("line_no"))).alias(f"_{value}_line"),
            F.min_by(F.col(value), F.when(present, F.col("line_no"))).alias(f"_{value}_first"))


def report_cells(clean: DataFrame, *keys, with_description: bool = False) -> DataFrame:
    """Sums per grain cell, plus each cell's first country (and first description)."""
    aggs = [F.sum("total_sales").alias("total_sales"), F.sum("quantity").alias("quantity"),
            F.count(F.lit(1)).alias("n_facts"), *_first("country")]
    if with_description:
        aggs += [*_first("description")]
    return clean.groupBy(*keys).agg(*aggs)


def customer_countries(cells: DataFrame) -> DataFrame:
    """Each customer's country: that of its first clean line."""
    return cells.groupBy("customer_id").agg(F.min_by("_country_first", "_country_line").alias("country"))


def product_descriptions(cells: DataFrame) -> DataFrame:
    """Each stock code's first present description."""
    return (cells.where(F.col("stock_code").isNotNull()).groupBy("stock_code")
            .agg(F.min_by("_description_first", "_description_line").alias("description")))


def _day(clean: DataFrame) -> DataFrame:
    return clean.withColumn("day", F.to_date("shifted_ts"))


def with_customer_country(cells: DataFrame) -> DataFrame:
    """Attach each customer's first country with a window over that customer's cells.

    Used where a customer has a bounded number of cells (one per day of the
    window, or per product of the catalogue), so the window partition stays
    small even for the largest customer, and the cells need no second branch.
    """
    first = F.min(F.when(F.col("_country_line").isNotNull(),
                         F.struct("_country_line", "_country_first"))).over(Window.partitionBy("customer_id"))
    return cells.withColumn("country", first["_country_first"])


def country_quarter_sales_from_lines(clean: DataFrame) -> DataFrame:
    cells = report_cells(_day(clean), "customer_id", "day")
    return (with_customer_country(cells)
            .groupBy("country", F.year("day").alias("year"), F.quarter("day").alias("quarter"))
            .agg(F.sum("n_facts").cast("bigint").alias("num_transactions"),
                 F.sum("total_sales").cast(MONEY).alias("total_sales")))


def rollup_from_lines(clean: DataFrame) -> DataFrame:
    """Sales per customer country, year and quarter; no subtotal rows."""
    return (country_quarter_sales_from_lines(clean).select("country", "year", "quarter", "total_sales")
            .orderBy("country", "year", "quarter"))


def top_country_quarters_from_lines(clean: DataFrame, n: int = 10) -> DataFrame:
    return (country_quarter_sales_from_lines(clean)
            .orderBy(F.desc("total_sales"), "country", "year", "quarter").limit(n))


def top_countries_from_lines(clean: DataFrame, n: int = 10) -> DataFrame:
    """Per customer, the sum and the first country come from one cell, so one join-free pass."""
    cells = report_cells(clean, "customer_id")
    return (cells.groupBy(F.col("_country_first").alias("country"))
            .agg(F.sum("total_sales").cast(MONEY).alias("total_sales"))
            .orderBy(F.desc("total_sales"), "country").limit(n))


def slice_from_lines(clean: DataFrame, pattern: str = "%heart%") -> DataFrame:
    # Cells feed two branches (product descriptions and sums), so they are
    # checkpointed once instead of repeating the cleaning steps per branch.
    cells = checkpointed(report_cells(clean, "customer_id", "stock_code", with_description=True))
    matching = product_descriptions(cells).where(F.col("description").ilike(pattern)).select("stock_code")
    per_customer = (cells.join(matching, "stock_code", "left_semi").groupBy("customer_id")
                    .agg(F.sum("total_sales").alias("total_sales")))
    return (per_customer.join(customer_countries(cells), "customer_id")
            .groupBy("country").agg(F.sum("total_sales").cast(MONEY).alias("heart_items_sales"))
            .orderBy(F.desc("heart_items_sales"), "country"))


def drilldown_from_lines(clean: DataFrame, country: str = "United Kingdom", year: int = 2025,
                         n: int = 50) -> DataFrame:
    cells = checkpointed(report_cells(_day(clean), "customer_id", "day", "stock_code", with_description=True))
    customers = customer_countries(cells).where(F.col("country") == country).select("customer_id")
    picked = (cells.where(F.col("stock_code").isNotNull() & (F.year("day") == year))
              .join(customers, "customer_id", "left_semi")
              .groupBy("day", "stock_code")
              .agg(F.sum("quantity").alias("quantity"), F.sum("total_sales").alias("total_sales")))
    return (picked.join(product_descriptions(cells), "stock_code")
            .groupBy(F.month("day").alias("month"), F.dayofmonth("day").alias("day"), "description")
            .agg(F.sum("quantity").cast("bigint").alias("total_quantity"),
                 F.sum("total_sales").cast(MONEY).alias("monthly_sales"))
            .orderBy("month", "day", F.desc("total_quantity"), F.asc_nulls_first("description"))
            .limit(n))


def sales_cube(star: StarSchema) -> DataFrame:
    """Totals for all eight subsets of country, year and quarter; a null column means all its values.

    Lines are summed per invoice first, so the eightfold expansion works on
    invoices and not on lines.
    """
    facts = star.unnumbered_facts.groupBy("customer_id", "time_id", "invoice_no").agg(F.sum("total_sales").alias("sales"))
    invoices = (facts.join(star.customers.select("customer_id", "country"), "customer_id")
                .join(star.days.select("time_id", "year", "quarter"), "time_id"))
    return invoices.cube("country", "year", "quarter").agg(
        F.sum("sales").cast("decimal(38,4)").alias("total_sales"),
        F.count_distinct("customer_id").alias("n_customers"), F.count_distinct("invoice_no").alias("n_invoices"))


def customer_top_products(star: StarSchema, n: int = 10) -> DataFrame:
    """The ``n`` best customers of each country, with the ``n`` products each of them spends most on.

    Facts are summed per customer and product first, and both rankings keep
    only their first ``n`` rows before the shuffle, so neither a country with
    most of the customers nor a customer with most of the sales fills a task.
    A customer's total includes facts without a product; those are never ranked.
    """
    cells = checkpointed(star.unnumbered_facts.groupBy("customer_id", "product_id").agg(
        F.sum("total_sales").cast(MONEY).alias("product_sales")))
    totals = cells.groupBy("customer_id").agg(F.sum("product_sales").cast(MONEY).alias("customer_sales"))
    in_country = Window.partitionBy("country").orderBy(F.desc("customer_sales"), "customer_id")
    best = (totals.join(star.customers.select("customer_id", "country"), "customer_id")
            .withColumn("customer_rank", F.row_number().over(in_country)).where(F.col("customer_rank") <= n))
    of_customer = Window.partitionBy("customer_id").orderBy(F.desc("product_sales"), "product_id")
    products = (cells.where(F.col("product_id").isNotNull()).join(best.select("customer_id"), "customer_id", "left_semi")
                .withColumn("product_rank", F.row_number().over(of_customer)).where(F.col("product_rank") <= n))
    return (best.join(products, "customer_id")
            .join(star.products.select("product_id", "stock_code", "description"), "product_id")
            .select("country", "customer_rank", "customer_id", "customer_sales", "product_rank", "product_id",
                    "stock_code", "description", "product_sales"))


def product_quarter_sales(tables: dict[str, DataFrame]) -> DataFrame:
    """Units and sales per product, country and quarter, with the product's sales in all countries beside them."""
    cells = tables["SalesFact"].groupBy("product_id", "customer_id", "time_id").agg(
        F.sum("quantity").alias("quantity"), F.sum("total_sales").alias("sales"))
    sold = (cells.join(tables["CustomerDim"].select("customer_id", "country"), "customer_id")
            .join(tables["TimeDim"].select("time_id", "year", "quarter"), "time_id")
            .groupBy("product_id", "country", "year", "quarter")
            .agg(F.sum("quantity").cast("bigint").alias("total_quantity"),
                 F.sum("sales").cast("decimal(38,4)").alias("total_sales")))
    everywhere = F.sum("total_sales").over(Window.partitionBy("product_id", "year", "quarter"))
    return sold.withColumn("all_countries_sales", everywhere.cast("decimal(38,4)")).join(
        tables["ProductDim"].select("product_id", "stock_code", "description"), "product_id").select(
        "product_id", "stock_code", "description", "country", "year", "quarter", "total_quantity",
        "total_sales", "all_countries_sales")
