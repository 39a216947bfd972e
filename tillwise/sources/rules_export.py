"""Writing association rules to one CSV file and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Header of the rules file, as the rules are conventionally written: two names hold a space.
RULES_CSV_HEADER = [
    "antecedents", "consequents", "antecedent support", "consequent support", "support", "confidence",
    "lift", "representativity", "leverage", "conviction", "zhangs_metric", "jaccard", "certainty",
    "kulczynski",
]

RULES_CSV_SCHEMA = ", ".join(
    [f"{name.replace(' ', '_')} {'STRING' if i < 2 else 'DOUBLE'}" for i, name in enumerate(RULES_CSV_HEADER)])


def write_rules_csv(metrics: DataFrame, path: str) -> str:
    """Write every rule as one CSV file with a header, in descending lift order.

    Item lists become JSON array text, quoted with quotes doubled as CSV
    requires; infinite conviction is written as Infinity. Ties in lift are ordered by the
    antecedent text, then the consequent text. The rule table is bounded by
    the frequent itemsets, and one file is the point, so it is written by a
    single task. Returns the folder written.
    """
    text = metrics.select(
        F.to_json("antecedents").alias("antecedents"), F.to_json("consequents").alias("consequents"),
        *[F.col(name.replace(" ", "_")).alias(name) for name in RULES_CSV_HEADER[2:]])
    (text.repartition(1).sortWithinPartitions(F.desc("lift"), "antecedents", "consequents")
     .write.mode("errorifexists").option("header", True).option("quote", '"').option("escape", '"')
     .csv(path))
    return path


def read_rules_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a rules file back, with spaces in header names replaced by underscores."""
    return (spark.read.schema(RULES_CSV_SCHEMA).option("header", True)
            .option("quote", '"').option("escape", '"').csv(path))
