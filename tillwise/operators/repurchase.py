"""Which customers will buy again soon, learned from how earlier months went on.

For any month, what a customer did before it can be set against whether they bought
in the months that followed. A logistic regression learns from several such months
in the past and scores all customers as of a new one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.classification import assemble
from tillwise.operators.seasonality import month_after

FEATURES = ["invoices", "recent_invoices", "active_months", "months_since", "months_known"]
#: Months from one past month that is learned from to the next, and how many of them.
STEP_MONTHS, N_PAST = 3, 4


def monthly_invoices(sales: DataFrame) -> DataFrame:
    """``customer_id, month, invoices``: distinct invoices; ``sales`` carry ``invoice_no, sale_ts``."""
    return sales.where(F.col("sale_ts").isNotNull()).groupBy(
        "customer_id", F.trunc(F.to_date("sale_ts"), "month").alias("month")).agg(
        F.count_distinct("invoice_no").alias("invoices"))


def histories(monthly: DataFrame, starts: list[dt.date], n_months: int = 3) -> DataFrame:
    """Each customer as of each of ``starts``: ``FEATURES`` from earlier months, and ``bought_again`` in ``n_months`` from then on."""
    each = monthly.select("*", F.explode(F.array(*[F.struct(
        F.lit(s).alias("start"), F.lit(month_after(s, n_months)).alias("end")) for s in starts])).alias("at")).select("*", "at.*")
    earlier = F.col("month") < F.col("start")
    ago = F.months_between("start", "month")
    log_sum = lambda condition: F.log1p(F.coalesce(F.sum(F.when(condition, F.col("invoices"))), F.lit(0)).cast("double"))
    return each.where(F.col("month") < F.col("end")).groupBy("customer_id", "start").agg(
        log_sum(earlier).alias("invoices"), log_sum(earlier & (ago <= n_months)).alias("recent_invoices"),
        F.log1p(F.count_if(earlier).cast("double")).alias("active_months"),
        F.log1p(F.min(F.when(earlier, ago))).alias("months_since"),
        F.log1p(F.max(F.when(earlier, ago))).alias("months_known"),
        F.max(~earlier).alias("bought_again")).where(F.col("months_since").isNotNull())


def repurchase_forecast(monthly: DataFrame, start: dt.date, n_months: int = 3) -> DataFrame:
    """``customer_id, probability, bought_again`` for everyone who bought before ``start``.

    Only months before ``start`` are learned from. Without any history that long the
    probability is 0.5 for all.
    """
    past = [month_after(start, -n_months - STEP_MONTHS * i) for i in range(N_PAST)]
    known = histories(monthly.where(F.col("month") < F.lit(start)), past, n_months)
    scored = histories(monthly, [start], n_months)
    if known.isEmpty():
        return scored.select("customer_id", F.lit(0.5).alias("probability"), "bought_again")
    model = LogisticRegression(labelCol="label", regParam=0.01).fit(
        assemble(known.withColumn("label", F.col("bought_again").cast("double")), FEATURES))
    # A model of one outcome only has one class or two, depending on which outcome it is.
    again = F.get(vector_to_array("probability"), F.lit(1)) if model.numClasses > 1 else F.lit(0.0)
    return model.transform(assemble(scored, FEATURES)).select("customer_id", again.alias("probability"), "bought_again")
