"""Patterns across a customer's successive purchases: what is bought after what.

A pattern is a list of sets of products. A customer shows it if the sets are part
of different purchases in this order. Patterns grow by one set at a time, and only
frequent ones grow on, since no pattern is more frequent than its beginning.

For each customer and pattern only the earliest time at which the pattern can be
complete is kept: whatever follows a later completion follows that one too. So a
customer with very many purchases adds one row to a pattern, as all others do.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.baskets import min_count_for
from tillwise.session import checkpointed


def frequent_sets(bought: DataFrame, min_count: int) -> DataFrame:
    """``last_set, customer_id, sale_ts``: each purchase with every set in it that ``min_count`` customers bought at once.

    ``bought`` has one row for each customer, time and product of a purchase.
    """
    def frequent(found: DataFrame) -> DataFrame:
        kept = found.groupBy("last_set").agg(F.count_distinct("customer_id").alias("n")).where(F.col("n") >= min_count)
        return checkpointed(found.join(kept.select("last_set"), "last_set"))

    level = frequent(bought.select(F.array("stock_code").alias("last_set"), "customer_id", "sale_ts"))
    products = level.select("customer_id", "sale_ts", F.col("last_set")[0].alias("stock_code"))
    levels = []
    while not level.isEmpty():
        levels.append(level)
        # Products join a set in ascending order, so each set comes about once.
        larger = level.join(products, ["customer_id", "sale_ts"]).where(
            F.col("stock_code") > F.element_at("last_set", -1)).select(
            F.concat("last_set", F.array("stock_code")).alias("last_set"), "customer_id", "sale_ts")
        level = frequent(checkpointed(larger))
    return reduce(DataFrame.unionByName, levels, level)


def purchase_sequences(sales: DataFrame, min_support: float = 0.2) -> DataFrame:
    """Every pattern of two or more sets that at least ``min_support`` of the customers show.

    ``sales`` have ``customer_id, stock_code, sale_ts``; what a customer buys at one
    time is one purchase. Returns ``pattern, n_customers, support, confidence``, the
    last being the share of customers who show the pattern among those who show it
    without its last set. Sales without a readable time belong to no purchase, but
    their customers count among all customers.
    """
    n_all = sales.agg(F.count_distinct("customer_id")).first()[0]
    min_count = min_count_for(min_support, n_all)
    sets = frequent_sets(checkpointed(sales.where(F.col("sale_ts").isNotNull()).select(
        "customer_id", "sale_ts", "stock_code").distinct()), min_count)
    spans = checkpointed(sets.groupBy("last_set", "customer_id").agg(
        F.min("sale_ts").alias("first_ts"), F.max("sale_ts").alias("last_ts")))
    counts = spans.groupBy("last_set").agg(F.count(F.lit(1)).alias("shown_by"))
    shown = spans.join(counts, "last_set").select(
        F.array("last_set").alias("start"), "shown_by", "customer_id", F.col("first_ts").alias("done_ts"))
    latest = spans.select("last_set", "customer_id", "last_ts")
    levels = []
    while True:
        # Whether a set follows shows in its last purchase; only frequent patterns look up the first that follows.
        longer = checkpointed(shown.join(latest, "customer_id").where("last_ts > done_ts")
                              .groupBy("start", "shown_by", "last_set").agg(F.count(F.lit(1)).alias("n_customers"))
                              .where(F.col("n_customers") >= min_count))
        levels.append(longer)
        if longer.isEmpty():
            break
        shown = checkpointed(
            shown.drop("shown_by").join(longer.drop("shown_by"), "start").join(sets, ["customer_id", "last_set"])
            .where("sale_ts > done_ts").groupBy("start", "last_set", "n_customers", "customer_id")
            .agg(F.min("sale_ts").alias("done_ts"))
            .select(F.concat("start", F.array("last_set")).alias("start"), F.col("n_customers").alias("shown_by"),
                    "customer_id", "done_ts"))
    return reduce(DataFrame.unionByName, levels).select(
        F.concat("start", F.array("last_set")).alias("pattern"), "n_customers",
        (F.col("n_customers") / F.lit(float(n_all))).alias("support"),
        (F.col("n_customers") / F.col("shown_by")).alias("confidence"))
