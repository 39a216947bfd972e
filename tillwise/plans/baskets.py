"""Market-basket jobs over ``grocery_baskets`` and over invoices of clean sales lines."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import baskets as ops
from tillwise.operators import cleaning
from tillwise.session import checkpointed, fresh_work_dir
from tillwise.sources.rules_export import read_rules_csv, write_rules_csv
from tillwise.sources.tables import read_grocery_baskets, read_invoice_lines

log = logging.getLogger(__name__)

MIN_SUPPORT = 0.2
MIN_CONFIDENCE = 0.5
INVOICE_MIN_SUPPORT = 0.01


def mine(baskets: DataFrame, min_support: float = MIN_SUPPORT) -> ops.ItemsetResult:
    """Frequent itemsets, checkpointed because rule generation reads them three times."""
    result = ops.frequent_itemsets(baskets, min_support)
    result.itemsets = checkpointed(result.itemsets)
    return result


def grocery_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    result = mine(read_grocery_baskets(spark, data_dir))
    return ops.association_rules(result, MIN_CONFIDENCE)


def basket_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.one_hot(read_grocery_baskets(spark, data_dir))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.frequent_itemsets(read_grocery_baskets(spark, data_dir), MIN_SUPPORT).itemsets


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return grocery_rules(spark, data_dir).select("antecedents", "consequents", "support", "confidence")


def rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.rule_metrics(grocery_rules(spark, data_dir))


def top_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_itemsets(frequent_itemsets(spark, data_dir))


def top_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_rules(rule_metrics(spark, data_dir))


def rules_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rules CSV into a new folder under the checkpoint root and read it back."""
    path = write_rules_csv(rule_metrics(spark, data_dir), fresh_work_dir(spark, "rules-csv"))
    return read_rules_csv(spark, path)


def basket_generate(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """One synthetic basket per grocery basket row, keeping its id."""
    return ops.generate_baskets(read_grocery_baskets(spark, data_dir).select("basket_id"), seed)


@dataclass
class BasketRulesReport:
    metrics: DataFrame
    itemset_count: int
    top_rules: list
    csv_path: str


def run_basket_rules_report(spark: SparkSession, baskets: DataFrame, out_dir: str,
                            min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE,
                            top_n: int = 5) -> BasketRulesReport:
    """The whole market-basket job: itemsets, rules, the CSV by lift and the best rules."""
    result = mine(baskets, min_support)
    metrics = checkpointed(ops.rule_metrics(ops.association_rules(result, min_confidence)))
    itemset_count = result.itemsets.count()
    csv_path = write_rules_csv(metrics, out_dir)
    best = ops.top_rules(metrics, top_n).collect()
    log.info("%d frequent itemsets; rules written to %s", itemset_count, csv_path)
    for row in best:
        log.info("rule %s -> %s lift %.4f", row.antecedents, row.consequents, row.lift)
    return BasketRulesReport(metrics, itemset_count, best, csv_path)


def basket_rules_report(spark: SparkSession, data_dir: str) -> DataFrame:
    report = run_basket_rules_report(spark, read_grocery_baskets(spark, data_dir),
                                     fresh_work_dir(spark, "basket-rules"))
    return report.metrics


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was bought by whom on which invoice, for every clean sales line."""
    return cleaning.valid_sales(read_invoice_lines(spark, data_dir), columns=["invoice_no", "customer_id", "stock_code"])


def invoice_baskets(clean: DataFrame) -> DataFrame:
    """One basket per invoice of clean lines: its distinct non-null stock codes.

    An invoice is one customer order, so its item list is small; an invoice
    whose codes are all null is an empty basket and still counts.
    """
    return clean.groupBy("invoice_no").agg(F.collect_set("stock_code").alias("items"))


def invoice_basket_rules(spark: SparkSession, data_dir: str, min_support: float = INVOICE_MIN_SUPPORT,
                         min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules between products bought on the same invoice of clean sales lines."""
    baskets = checkpointed(invoice_baskets(purchases(spark, data_dir)))
    rules = ops.association_rules(mine(baskets, min_support), min_confidence)
    return rules.select("antecedents", "consequents", "support", "confidence", ops.lift())


def rule_basket_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many invoices hold all products of at least one invoice rule with a lift above 1."""
    baskets = checkpointed(invoice_baskets(purchases(spark, data_dir)))
    found = mine(baskets, INVOICE_MIN_SUPPORT)
    rules = checkpointed(ops.association_rules(found, MIN_CONFIDENCE))
    return ops.rule_coverage(baskets, rules, found.n_baskets, id_col="invoice_no")


def customer_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that the invoice rules suggest to each customer and the customer never bought."""
    lines = checkpointed(purchases(spark, data_dir))
    found = mine(checkpointed(invoice_baskets(lines)), INVOICE_MIN_SUPPORT)
    rules = checkpointed(ops.association_rules(found, MIN_CONFIDENCE))
    return ops.recommendations(lines, rules)
