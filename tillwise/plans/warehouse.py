"""Warehouse, staging, streaming and customer jobs over ``invoice_lines``.

Every function takes ``(spark, data_dir)``. Jobs that store tables write them
under new folders: the warehouse root for the star tables, and the checkpoint
root for staging, quarantine, streaming sinks and their checkpoints.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import wall_clock_seconds, with_sale_ts
from tillwise.operators import active_customers, cleaning, customers, olap
from tillwise.operators.cleaning import valid_customer_sales
from tillwise.operators.star import StarSchema, key_integrity
from tillwise.session import fresh_work_dir
from tillwise.sources import staging, warehouse
from tillwise.sources.incremental_star import IncrementalStar
from tillwise.sources.tables import read_invoice_lines, table_path
from tillwise.streaming import invoice_streams

log = logging.getLogger(__name__)

DATABASE = "retail_dw"

# Roll-up of sales by country and quarter, as an analyst would type it against the warehouse.
ROLLUP_BY_QUARTER_SQL = (
    "select c.country, t.year, t.quarter, sum(f.total_sales) as total_sales from SalesFact f "
    "join CustomerDim c on f.customer_id = c.customer_id join TimeDim t on f.time_id = t.time_id "
    "group by c.country, t.year, t.quarter")


def staged_star(spark: SparkSession, raw: DataFrame) -> StarSchema:
    """The star schema over clean lines written once to a work table.

    Every dimension, the fact and the integrity checks read the written clean
    lines instead of repeating the cleaning steps, and the lineage is cut there.
    """
    path = fresh_work_dir(spark, "clean-lines")
    cleaning.valid_sales(raw).write.parquet(path)
    return StarSchema(spark.read.parquet(path), raw=raw)


def warehouse_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset the warehouse and list the columns of its four empty tables."""
    warehouse.init_warehouse(spark, DATABASE)
    return warehouse.column_listing(spark, DATABASE)


def check_keys(tables: dict[str, DataFrame]) -> None:
    """Raise when any primary key repeats or any fact key has no dimension row."""
    bad = [r for r in key_integrity(tables).collect() if r.violations]
    if bad:
        raise ValueError("key violations: " + ", ".join(
            f"{r.table_name}.{r.check_name}={r.violations}" for r in bad))


@dataclass
class WarehouseBuild:
    facts: DataFrame
    audit: dict
    top_countries: list


def build_warehouse(spark: SparkSession, raw: DataFrame, database: str = DATABASE) -> WarehouseBuild:
    """Raw lines to the stored star: full refresh, integrity-checked, dimensions first.

    Reports the line counts of each cleaning stage and the ten countries with
    the highest sales after loading.
    """
    audit = cleaning.etl_audit(raw).first().asDict()
    log.info("lines read, dropped and kept: %s", json.dumps(audit))
    star = staged_star(spark, raw)
    tables = star.tables()
    check_keys(tables)
    warehouse.refresh_warehouse(spark, tables, database)
    stored = warehouse.stored_tables(spark, database)
    top = olap.top_countries(stored_star(stored)).collect()
    log.info("top countries after loading: %s", [(r.country, str(r.total_sales)) for r in top])
    return WarehouseBuild(stored["SalesFact"], audit, top)


def stored_star(tables: dict[str, DataFrame]) -> StarSchema:
    """A StarSchema view of stored tables, so the reports run over the warehouse."""
    star = StarSchema(clean=tables["SalesFact"])
    star.__dict__.update(customers=tables["CustomerDim"], products=tables["ProductDim"],
                         days=tables["TimeDim"], facts=tables["SalesFact"],
                         unnumbered_facts=tables["SalesFact"])
    return star


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored star by the one built; returns SalesFact as read back."""
    star = staged_star(spark, read_invoice_lines(spark, data_dir))
    warehouse.refresh_warehouse(spark, star.tables(), DATABASE)
    return spark.table(f"{DATABASE}.SalesFact")


def retail_warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_warehouse(spark, read_invoice_lines(spark, data_dir)).facts


def warehouse_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, then run the roll-up SQL text over its stored tables."""
    build_warehouse(spark, read_invoice_lines(spark, data_dir))
    result = warehouse.run_warehouse_sql(spark, ROLLUP_BY_QUARTER_SQL, DATABASE)
    return result.select("country", "year", "quarter", F.col("total_sales").cast("decimal(38,4)"))


def warehouse_query_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five reports over the loaded warehouse, as (report, rank, row as JSON).

    ``rank`` numbers each report's rows in that report's own order; every
    report is small (countries x quarters at most), so numbering it in one
    task is cheap.
    """
    build_warehouse(spark, read_invoice_lines(spark, data_dir))
    star = stored_star(warehouse.stored_tables(spark, DATABASE))
    reports = {
        "olap_rollup": (olap.olap_rollup(star), ["country", "year", "quarter"]),
        "olap_drilldown": (olap.olap_drilldown(star), ["month", "day", F.desc("total_quantity"),
                                                       F.asc_nulls_first("description")]),
        "olap_slice": (olap.olap_slice(star), [F.desc("heart_items_sales"), "country"]),
        "top_countries": (olap.top_countries(star), [F.desc("total_sales"), "country"]),
        "top_country_quarters": (olap.top_country_quarters(star),
                                 [F.desc("total_sales"), "country", "year", "quarter"]),
    }
    parts = []
    for name, (df, order) in reports.items():
        parts.append(df.select(F.lit(name).alias("report"),
                               F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"),
                               F.to_json(F.struct(*df.columns)).alias("row")))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def stored_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows found in each stored table after a load, against the rows built for it; raises if they differ."""
    built = staged_star(spark, read_invoice_lines(spark, data_dir)).tables()
    warehouse.refresh_warehouse(spark, built, DATABASE)
    stored = warehouse.stored_tables(spark, DATABASE)
    rows = [(name, built[name].count(), stored[name].count()) for name in warehouse.LOAD_ORDER]
    wrong = [row for row in rows if row[1] != row[2]]
    if wrong:
        raise RuntimeError(f"stored tables differ from what was built (table, built, stored): {wrong}")
    return spark.createDataFrame(rows, "table_name string, built_rows long, stored_rows long")


def product_quarter_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's units and sales per country and quarter, next to all countries, from the stored star."""
    build_warehouse(spark, read_invoice_lines(spark, data_dir))
    return olap.product_quarter_sales(warehouse.stored_tables(spark, DATABASE))


def invoice_line_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed staging table of distinct lines; unparseable rows go to quarantine."""
    root = fresh_work_dir(spark, "staging")
    return staging.stage_invoice_lines(spark, read_invoice_lines(spark, data_dir),
                                       f"{root}/staging", f"{root}/quarantine")


def arrival_cutoffs(lines: DataFrame, n_runs: int = 4) -> list[dt.datetime]:
    """Cutoffs that split arrivals into ``n_runs`` runs, the last at the latest arrival."""
    seconds = lines.select(wall_clock_seconds("ingested_at").alias("t"))
    cuts = seconds.approxQuantile("t", [i / n_runs for i in range(1, n_runs)], 0.01) if n_runs > 1 else []
    latest = lines.agg(F.max("ingested_at")).first()[0]
    stamps = [dt.datetime(1970, 1, 1) + dt.timedelta(seconds=c) for c in cuts]
    return sorted(set(stamps)) + [latest]


def incremental_line_load(spark: SparkSession, data_dir: str, n_runs: int = 4) -> DataFrame:
    """Staging built by repeated runs over arrival cutoffs; returns the final staging table."""
    lines = read_invoice_lines(spark, data_dir)
    root = fresh_work_dir(spark, "incremental")
    for cutoff in arrival_cutoffs(lines, n_runs):
        added = staging.incremental_load(spark, lines, f"{root}/staging", f"{root}/quarantine",
                                         f"{root}/state", cutoff)
        log.info("run up to %s added %d lines", cutoff, added)
    return spark.read.parquet(f"{root}/staging")


def incremental_star_load(spark: SparkSession, data_dir: str, n_runs: int = 3) -> DataFrame:
    """Sales of a star loaded in repeated runs, each with the country period, product and day it belongs to."""
    lines = read_invoice_lines(spark, data_dir)
    star = IncrementalStar(spark, fresh_work_dir(spark, "incremental-star"))
    for cutoff in arrival_cutoffs(lines, n_runs):
        star.load(lines, cutoff)
    return star.sales_with_dimensions()


def _line_files(data_dir: str) -> str:
    """The invoice table as a pattern, which a stream accepts for a single file and for a folder of parts alike."""
    return f"{table_path(data_dir, 'invoice_lines')[:-1]}[t]"


def stream_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the table once to a staging sink and return the sink's rows."""
    root = fresh_work_dir(spark, "line-stream")
    query = invoice_streams.start_line_dedup(spark, _line_files(data_dir), f"{root}/sink",
                                             f"{root}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{root}/sink")


def stream_country_day_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the table once and return the final running totals per country and sale date."""
    root = fresh_work_dir(spark, "country-day-stream")
    query = invoice_streams.start_country_day_sales(spark, _line_files(data_dir), f"{root}/totals",
                                                    f"{root}/checkpoint")
    query.awaitTermination()
    return invoice_streams.read_latest_totals(spark, f"{root}/totals").select(
        "country", "sale_date", "total_sales", "n_lines")


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the table once and return each customer's orders, grouped where they lie within a day of each other."""
    root = fresh_work_dir(spark, "session-stream")
    query = invoice_streams.start_customer_sessions(spark, _line_files(data_dir), f"{root}/sessions", f"{root}/checkpoint")
    query.awaitTermination()
    return invoice_streams.read_latest_totals(spark, f"{root}/sessions")


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers of the last 30 days for every day and country, answered from stored daily summaries."""
    sales = valid_customer_sales(read_invoice_lines(spark, data_dir), ["country"])
    path = f"{fresh_work_dir(spark, 'active-customers')}/daily"
    active_customers.daily_summaries(sales).write.parquet(path)
    return active_customers.rolling_active_customers(spark.read.parquet(path))


def customer_country_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which each customer's invoices name the same country."""
    raw = read_invoice_lines(spark, data_dir).where(F.col("customer_id").isNotNull())
    lines = with_sale_ts(cleaning.distinct_lines(raw.select("line_no", "customer_id", "invoice_date", "country")))
    return customers.country_history(lines).select(
        "customer_id", "first_line_no", "country", "valid_from", "valid_to", "is_current", "n_lines")


def customer_spend_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three customer segments by recency, frequency and spend of clean purchases."""
    return customers.spend_segments(cleaning.valid_sales(
        read_invoice_lines(spark, data_dir), columns=["customer_id", "invoice_no", "shifted_ts", "total_sales"]))
