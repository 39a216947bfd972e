"""Distinct customers over any days and countries, from small daily summaries.

Distinct counts don't add up: a customer who buys on two days, or in two
countries, counts once. Each day and country therefore keeps a HyperLogLog sketch
of its customers, of a few kilobytes at most, and sketches can be merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sketches have 2^12 registers, for a standard error of about 1.6 %.
LOG_REGISTERS = 12


def daily_summaries(sales: DataFrame) -> DataFrame:
    """``country, sale_date, customers``: one sketch per country and sale date; ``sales`` carry ``sale_ts``."""
    return sales.groupBy("country", F.to_date("sale_ts").alias("sale_date")).agg(
        F.hll_sketch_agg("customer_id", LOG_REGISTERS).alias("customers"))


def rolling_active_customers(summaries: DataFrame, days: int = 30) -> DataFrame:
    """Customers active in the ``days`` days up to each day, per country and (null country) in all of them.

    Follows from the summaries alone. Days run from the first to the last summary.
    """
    all_countries = summaries.groupBy("sale_date").agg(F.hll_union_agg("customers").alias("customers"))
    last = summaries.agg(F.max("sale_date").alias("last"))
    each = summaries.select("country", "sale_date", "customers").unionByName(
        all_countries.select(F.lit(None).cast("string").alias("country"), "sale_date", "customers"))
    windows = each.crossJoin(F.broadcast(last)).select(  # one row
        "country", "customers", F.explode(F.sequence(
            "sale_date", F.least(F.date_add("sale_date", days - 1), F.col("last")))).alias("day"))
    return windows.groupBy("day", "country").agg(
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("active_customers"))
