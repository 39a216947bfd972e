"""Demand against the season that all products share: forecasts and unusual months.

Both jobs look at a product's share of all units sold in a month. The season, and
the growth of the whole business, cancel out of it. Sales are summed per month
first, so what is gathered for one product is one entry a month.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quantile(ordered: Column, share: float) -> Column:
    """Quantile of a sorted array by linear interpolation between the two nearest places."""
    place = (F.size(ordered) - 1) * F.lit(share)
    low = F.get(ordered, F.floor(place).cast("int"))
    high = F.coalesce(F.get(ordered, F.floor(place).cast("int") + 1), low)
    return low + (place - F.floor(place)) * (high - low)


def monthly_units(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Units per key and calendar month; ``sales`` carry ``sale_ts`` and ``quantity``."""
    return sales.groupBy(*keys, F.trunc(F.to_date("sale_ts"), "month").alias("month")).agg(
        F.sum("quantity").alias("units"))


def month_after(month: dt.date, n: int) -> dt.date:
    """The first day of the month ``n`` months later (earlier, if negative)."""
    at = month.year * 12 + month.month - 1 + n
    return dt.date(at // 12, at % 12 + 1, 1)


def forecast_units(units: DataFrame, totals: dict[dt.date, int], start: dt.date, n_months: int = 3) -> DataFrame:
    """``stock_code, month, forecast_units`` for ``n_months`` from ``start`` on, learned from earlier months alone.

    ``units`` has the units of each ``stock_code`` and ``month``, ``totals`` those of all
    products. A product's usual share lies halfway between the median and the mean of
    its monthly shares: the median alone would forecast nothing for products that sell
    now and then, and the mean alone follows single large orders. The forecast is that
    share of what all products sold in the same month a year before, or in the mean
    month where there was none.
    """
    past = {month: n for month, n in totals.items() if month < start and n > 0}
    if not past:
        return units.select("stock_code", F.lit(start).alias("month"), F.lit(0.0).alias("forecast_units")).limit(0)
    mean_month = sum(past.values()) / len(past)
    months = [month_after(start, i) for i in range(n_months)]
    total_of = F.create_map(*[F.lit(x) for pair in past.items() for x in pair])
    shares = units.where(F.col("month") < F.lit(start)).groupBy("stock_code").agg(
        F.array_sort(F.collect_list(F.col("units") / total_of[F.col("month")])).alias("sold"))
    every_month = F.concat(F.array_repeat(F.lit(0.0), F.lit(len(past)) - F.size("sold")), F.col("sold"))
    mean = F.aggregate("sold", F.lit(0.0), lambda total, x: total + x) / len(past)
    expected = F.explode(F.array(*[F.struct(
        F.lit(m).alias("month"), F.lit(float(past.get(month_after(m, -12), mean_month))).alias("total")) for m in months]))
    return (shares.select("stock_code", ((quantile(every_month, 0.5) + mean) / 2).alias("share"), expected.alias("of"))
            .select("stock_code", "of.month", (F.col("share") * F.col("of.total")).alias("forecast_units")))


def sales_anomalies(sales: DataFrame, reach: float = 1.5) -> DataFrame:
    """Months in which a product's share of a country's units lies beyond its own box-plot fences.

    ``sales`` carry ``country, stock_code, sale_ts, quantity``. Months in which the
    country sold anything count, with a share of 0 where the product wasn't sold.
    Products whose median share is 0 have no baseline and are left out.
    """
    units = monthly_units(sales, ["country", "stock_code"])
    totals = monthly_units(sales, ["country"]).groupBy("country").agg(
        F.collect_list(F.struct("month", F.col("units").alias("total"))).alias("months"))
    products = units.groupBy("country", "stock_code").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "units"))).alias("sold"))

    def month_of_product(m: Column) -> Column:
        n = F.coalesce(F.try_element_at(F.col("sold"), m["month"]), F.lit(0).cast("long"))
        return F.struct(m["month"].alias("month"), n.alias("units"), m["total"].alias("total"), (n / m["total"]).alias("share"))

    rows = products.join(totals, "country").select(
        "country", "stock_code", F.transform("months", month_of_product).alias("months"))
    rows = rows.withColumn("ordered", F.array_sort(F.transform("months", lambda m: m["share"])))
    rows = rows.select("country", "stock_code", "months", *[
        quantile(F.col("ordered"), share).alias(name) for name, share in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))])
    spread = F.col("q3") - F.col("q1")
    share = F.round("m.share", 12)
    return (rows.where(F.col("median") > 0)
            .withColumn("low", F.round(F.col("q1") - reach * spread, 12))
            .withColumn("high", F.round(F.col("q3") + reach * spread, 12))
            .withColumn("m", F.explode("months")).where((share < F.col("low")) | (share > F.col("high")))
            .select("country", "stock_code", "m.month", "m.units", (F.col("median") * F.col("m.total")).alias("expected_units")))
