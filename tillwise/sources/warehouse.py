"""The stored warehouse: four Parquet tables in the Spark catalog.

A reset drops and recreates only the four warehouse tables. Each generation
of the tables lives in a new folder under the warehouse root and is
registered as an external table, so dropping a table only unregisters it;
files of older generations are left for the storage retention policy.
Loads match columns by name, write dimensions before the fact and raise on
any value that does not fit the declared type.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared columns of the star tables, in load order (dimensions before the fact).
WAREHOUSE_SCHEMAS = {
    "CustomerDim": "customer_id BIGINT, source_customer_id STRING, name STRING, country STRING, city STRING",
    "ProductDim": "product_id BIGINT, stock_code STRING, description STRING, category STRING",
    "TimeDim": "time_id INT, full_date DATE, day INT, month INT, year INT, quarter INT, day_of_week STRING",
    "SalesFact": ("sale_id BIGINT, customer_id BIGINT, product_id BIGINT, time_id INT, invoice_no STRING, "
                  "quantity BIGINT, unit_price DECIMAL(18,4), total_sales DECIMAL(18,4)"),
}
LOAD_ORDER = ["CustomerDim", "ProductDim", "TimeDim", "SalesFact"]


def warehouse_root(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def _register(spark: SparkSession, database: str, generation: str, root: str | None, suffix: str = "") -> None:
    """Point the four tables (named with ``suffix``) at the folders of one generation."""
    root = (root or f"{warehouse_root(spark)}/{database}_tables").rstrip("/")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for table in LOAD_ORDER:
        spark.sql(f"DROP TABLE IF EXISTS {database}.{table}{suffix}")
        spark.sql(f"CREATE TABLE {database}.{table}{suffix} ({WAREHOUSE_SCHEMAS[table]}) USING parquet "
                  f"LOCATION '{root}/{table}/generation={generation}'")


def init_warehouse(spark: SparkSession, database: str = "retail_dw", root: str | None = None) -> None:
    """Drop and recreate the four star tables, empty, in a new folder generation."""
    _register(spark, database, uuid.uuid4().hex[:12], root)


def refresh_warehouse(spark: SparkSession, tables: dict[str, DataFrame], database: str = "retail_dw",
                      root: str | None = None) -> None:
    """Replace the contents of all four tables.

    The new generation is loaded under names of its own and takes the tables'
    names only when it is complete, so a load that fails leaves the previous
    tables readable.
    """
    generation = uuid.uuid4().hex[:12]
    suffix = f"_{generation}"
    _register(spark, database, generation, root, suffix)
    try:
        load_warehouse(spark, tables, database, suffix)
        _register(spark, database, generation, root)
    finally:
        for table in LOAD_ORDER:
            # Only the temporary name goes; the files belong to an external table and stay.
            spark.sql(f"DROP TABLE IF EXISTS {database}.{table}{suffix}")


def column_listing(spark: SparkSession, database: str = "retail_dw") -> DataFrame:
    """One row per warehouse table and column: position from 1, name and SQL type."""
    rows = []
    for table in LOAD_ORDER:
        for position, field in enumerate(spark.table(f"{database}.{table}").schema.fields, start=1):
            rows.append((table, position, field.name, field.dataType.simpleString().upper()))
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")


def load_warehouse(spark: SparkSession, tables: dict[str, DataFrame], database: str = "retail_dw",
                   suffix: str = "") -> None:
    """Append each table, dimensions first, matching columns by name.

    Columns outside the declared schema are not stored; a missing column or a
    value that does not fit its type raises, and the error is not swallowed.
    """
    for table in LOAD_ORDER:
        name = f"{database}.{table}{suffix}"
        target = spark.table(name)
        df = tables[table]
        missing = [f.name for f in target.schema.fields if f.name not in df.columns]
        if missing:
            raise ValueError(f"{table} lacks columns {missing}")
        df.select(*[F.col(f.name) for f in target.schema.fields]).write.insertInto(name)


def stored_tables(spark: SparkSession, database: str = "retail_dw") -> dict[str, DataFrame]:
    return {table: spark.table(f"{database}.{table}") for table in LOAD_ORDER}


def run_warehouse_sql(spark: SparkSession, sql: str, database: str = "retail_dw") -> DataFrame:
    """Run SQL text in which the star tables go by their warehouse names."""
    for table in LOAD_ORDER:
        spark.table(f"{database}.{table}").createOrReplaceTempView(table)
    return spark.sql(sql)
