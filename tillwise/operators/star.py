"""Star-schema building: customer, product and time dimensions and the sales fact.

All dimensions come from the clean sales lines only. "First" always means the
smallest ``line_no`` among rows where the value is present, computed with
``min_by`` so that it does not depend on shuffle order.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import yyyymmdd
from tillwise.operators.numbering import gapless_number

CUSTOMER_DIM_COLUMNS = ["customer_id", "source_customer_id", "name", "country", "city"]
PRODUCT_DIM_COLUMNS = ["product_id", "stock_code", "description", "category"]
TIME_DIM_COLUMNS = ["time_id", "full_date", "day", "month", "year", "quarter", "day_of_week"]
SALES_FACT_COLUMNS = [
    "sale_id", "customer_id", "product_id", "time_id", "invoice_no", "quantity", "unit_price",
    "total_sales",
]


def first_present(value: str, order: str = "line_no"):
    """Aggregate: ``value`` of the row with the smallest ``order`` among rows where it is not null."""
    return F.min_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order)))


def customer_dim(clean: DataFrame) -> DataFrame:
    """One row per customer with the country of its first clean line."""
    source_id = F.col("customer_id").cast("string")
    return (clean.groupBy("customer_id").agg(first_present("country").alias("country"))
            .select("customer_id", source_id.alias("source_customer_id"),
                    F.concat(F.lit("Customer "), source_id).alias("name"), "country",
                    F.lit(None).cast("string").alias("city")))


def surrogate_keys(clean: DataFrame, code_col: str = "stock_code", key_col: str = "product_id",
                   boundaries_from: DataFrame | None = None) -> DataFrame:
    """Number the distinct non-null codes 1..n in binary (code-point) order."""
    codes = clean.where(F.col(code_col).isNotNull()).select(code_col).distinct()
    return gapless_number(codes, [code_col], key_col,
                          boundaries_from=boundaries_from).select(code_col, key_col)


def product_dim(clean: DataFrame, boundaries_from: DataFrame | None = None) -> DataFrame:
    """One row per stock code with its first present description and its surrogate key."""
    products = (clean.where(F.col("stock_code").isNotNull()).groupBy("stock_code")
                .agg(first_present("description").alias("description")))
    return (gapless_number(products, ["stock_code"], "product_id", boundaries_from=boundaries_from)
            .select("product_id", "stock_code", "description", F.lit("General").alias("category")))


def time_dim(clean: DataFrame, ts_col: str = "shifted_ts") -> DataFrame:
    """One row per calendar day that has a clean line, with calendar fields."""
    days = clean.select(F.to_date(ts_col).alias("full_date")).distinct()
    d = F.col("full_date")
    return days.select(
        yyyymmdd(d).alias("time_id"), d.alias("full_date"), F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"), F.year(d).alias("year"), F.quarter(d).alias("quarter"),
        F.date_format(d, "EEEE").alias("day_of_week"))


def key_lookup(clean: DataFrame, products: DataFrame) -> DataFrame:
    """Attach ``product_id`` by exact stock code; lines with a null code keep a null key.

    A many-to-one left join: the product side has one row per code, so no line
    is repeated. Adaptive execution broadcasts it when its measured size allows.
    """
    return clean.join(products.select("stock_code", "product_id"), "stock_code", "left")


def fact_columns(lines_with_product: DataFrame) -> DataFrame:
    """Fact columns except ``sale_id``, from clean lines carrying ``product_id``."""
    return lines_with_product.select(
        "line_no", "customer_id", "product_id",
        yyyymmdd(F.to_date("shifted_ts")).alias("time_id"), "invoice_no", "quantity", "unit_price",
        F.col("total_sales").cast("decimal(18,4)").alias("total_sales"))


def sales_fact(clean: DataFrame, products: DataFrame,
               boundaries_from: DataFrame | None = None) -> DataFrame:
    """One fact per clean line; ``sale_id`` numbers clean lines 1..n by ``line_no``."""
    keyed = fact_columns(key_lookup(clean, products))
    return gapless_number(keyed, ["line_no"], "sale_id",
                          boundaries_from=boundaries_from).select(*SALES_FACT_COLUMNS)


@dataclass
class StarSchema:
    """The four star tables built lazily from one set of clean lines.

    ``raw``, when given, is the uncleaned line table; key numbering samples its
    bucket boundaries from it, which costs one narrow column scan instead of a
    pass over the cleaning steps.
    """

    clean: DataFrame
    raw: DataFrame | None = None

    @cached_property
    def customers(self) -> DataFrame:
        return customer_dim(self.clean)

    @cached_property
    def products(self) -> DataFrame:
        codes = None if self.raw is None else self.raw.where(F.col("stock_code").isNotNull())
        return product_dim(self.clean, boundaries_from=codes)

    @cached_property
    def days(self) -> DataFrame:
        return time_dim(self.clean)

    @cached_property
    def facts(self) -> DataFrame:
        return sales_fact(self.clean, self.products, boundaries_from=self.raw)

    @cached_property
    def unnumbered_facts(self) -> DataFrame:
        """Facts without ``sale_id``: enough for reports, and one numbering pass cheaper."""
        return fact_columns(key_lookup(self.clean, self.products))

    def tables(self) -> dict[str, DataFrame]:
        return {"CustomerDim": self.customers, "ProductDim": self.products,
                "TimeDim": self.days, "SalesFact": self.facts}


def star_join(star: StarSchema) -> DataFrame:
    """Facts joined to their customer, product and day; facts without a product drop out.

    The day dimension has at most one row per calendar day of the window, a
    fixed bound, so it is broadcast.
    """
    return (star.facts.join(star.customers.select("customer_id", "country"), "customer_id")
            .join(star.products.select("product_id", "description"), "product_id")
            .join(F.broadcast(star.days.select("time_id", "full_date")), "time_id")
            .select("sale_id", "country", "description", "full_date", "total_sales"))


def key_integrity(tables: dict[str, DataFrame]) -> DataFrame:
    """Duplicate primary keys per table and orphan foreign keys of the fact."""
    primary = {"CustomerDim": "customer_id", "ProductDim": "product_id", "TimeDim": "time_id",
               "SalesFact": "sale_id"}
    parts = []
    for table, key in primary.items():
        parts.append(tables[table].agg(
            (F.count(F.lit(1)) - F.count_distinct(key)).cast("bigint").alias("violations"))
            .select(F.lit(table).alias("table_name"), F.lit("duplicate_key").alias("check_name"),
                    "violations"))
    fact = tables["SalesFact"]
    for table, key in (("CustomerDim", "customer_id"), ("ProductDim", "product_id"),
                       ("TimeDim", "time_id")):
        orphans = (fact.where(F.col(key).isNotNull()).select(key)
                   .join(tables[table].select(key), key, "left_anti"))
        parts.append(orphans.agg(F.count(F.lit(1)).cast("bigint").alias("violations"))
                     .select(F.lit("SalesFact").alias("table_name"),
                             F.lit(f"orphan_{key}").alias("check_name"), "violations"))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each warehouse table."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def table_preview(facts: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` facts with the smallest ``sale_id``, with the fact's row and column counts.

    ``sale_id`` runs 1..n without gaps, so the first rows are a filter, not a sort.
    """
    total = facts.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    return (facts.where(F.col("sale_id") <= n).crossJoin(F.broadcast(total))
            .select("sale_id", "customer_id", "product_id", "time_id", "invoice_no", "total_sales",
                    "n_rows", F.lit(len(SALES_FACT_COLUMNS)).alias("n_columns")))
