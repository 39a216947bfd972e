"""Readers for the raw tables the jobs start from.

Each table is one Parquet dataset named ``<name>.parquet`` inside a folder.
Readers select the columns they declare, so a scan reads only those columns and
filters further down the plan reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INVOICE_COLUMNS = [
    "line_no", "invoice_no", "stock_code", "description", "quantity", "invoice_date",
    "unit_price", "customer_id", "country", "ingested_at",
]

INVOICE_SCHEMA = (
    "line_no BIGINT, invoice_no STRING, stock_code STRING, description STRING, quantity BIGINT, "
    "invoice_date STRING, unit_price DECIMAL(18,4), customer_id BIGINT, country STRING, "
    "ingested_at TIMESTAMP_NTZ"
)

FEATURE_COLUMNS = ["sepal_length", "sepal_width", "petal_length", "petal_width"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw invoice lines, re-delivered copies included."""
    return spark.read.schema(INVOICE_SCHEMA).parquet(table_path(data_dir, "invoice_lines")).select(*INVOICE_COLUMNS)


def read_flower_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled measurement table: id, four measurements, class code and name."""
    return read_table(spark, data_dir, "flower_samples").select(
        "sample_id", *FEATURE_COLUMNS, "target", "species")


def read_grocery_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per checkout basket with its scanned items."""
    return read_table(spark, data_dir, "grocery_baskets").select("basket_id", "items")
