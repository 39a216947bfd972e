"""Cleaning raw invoice lines into sales lines ready for the star schema.

The stages, in the order that decides the result:

1. collapse re-delivered copies (rows sharing ``line_no`` are one line);
2. keep lines that name a customer;
3. read the sale time and shift every customer line by one fixed offset so the
   latest one lands on the target time (returns and bad prices included);
4. keep the year up to the target, both ends included;
5. drop returns, zero quantities and non-positive prices; add the line total.

Copies are equal in every column, so each row-local filter gives the same
result before or after step 1. The jobs therefore filter first and collapse
copies last, which keeps the only shuffle (on ``line_no``) as small as possible.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions import columns as cols

# The reporting window ends at this time; all customer lines are shifted onto it.
DEFAULT_TARGET = "2025-08-12 00:00:00"


def ts_literal(text: str) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{text}'")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per line; re-delivered copies count once.

    Copies are equal in every column, so whole rows are compared: that is a hash
    aggregation, where keeping the first row of each ``line_no`` would sort.
    """
    return lines.distinct()


def valid_customer_sales(raw: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Sales to known customers at their original time, once each: ``line_no, customer_id, quantity, sale_ts``, ``columns``."""
    sales = raw.where(F.col("customer_id").isNotNull() & (F.col("quantity") > 0) & (F.col("unit_price") > 0))
    kept = ["line_no", "customer_id", "quantity", *columns]
    return cols.with_sale_ts(distinct_lines(sales.select(*kept, "invoice_date"))).select(*kept, "sale_ts")


def drop_null_keys(lines: DataFrame, key: str = "customer_id") -> DataFrame:
    """Keep lines whose ``key`` is present (lines that name a customer)."""
    return lines.where(F.col(key).isNotNull())


def with_sale_ts(lines: DataFrame, text_col: str = "invoice_date", out_col: str = "sale_ts") -> DataFrame:
    """Add the parsed sale time (null where the text does not parse)."""
    return cols.with_sale_ts(lines, text_col, out_col)


def coerce_types(lines: DataFrame) -> DataFrame:
    """Parsed sale time and an integer customer number for every line."""
    return with_sale_ts(lines).select("line_no", "sale_ts",
                                      F.col("customer_id").cast("bigint").alias("customer_id"))


def line_total(lines: DataFrame, out_col: str = "total_sales") -> DataFrame:
    """Add quantity * unit_price, exact in decimal and unrounded."""
    return lines.withColumn(out_col, F.col("quantity") * F.col("unit_price"))


def shift_offset(lines: DataFrame, target: str = DEFAULT_TARGET, ts_col: str = "sale_ts") -> Column:
    """The exact duration from the latest ``ts_col`` to ``target``, as a literal.

    The maximum is one global aggregate (partial maxima per task, one value to
    the driver). Using it as a literal keeps the shift and the window filter
    inside generated code instead of a per-row nested-loop join condition.
    """
    latest = lines.agg(F.max(ts_col)).first()[0]
    if latest is None:
        return F.lit(None).cast("interval day to second")
    target_ts = dt.datetime.fromisoformat(target)
    return F.lit(target_ts - latest)


def sale_times(raw: DataFrame) -> DataFrame:
    """The different sale times of customer lines, as text and parsed.

    Many lines share the minute of their sale, and reading the time from its text
    costs far more than comparing texts, so each different text is read once.
    """
    return with_sale_ts(drop_null_keys(raw).select("invoice_date").distinct())


def rebase_dates(lines: DataFrame, target: str = DEFAULT_TARGET, ts_col: str = "sale_ts",
                 out_col: str = "shifted_ts", times: DataFrame | None = None) -> DataFrame:
    """Shift ``ts_col`` by one exact duration so its maximum becomes ``target``.

    The duration keeps the time of day, so one source day can span two dates.
    ``times`` may name a shorter table with the same values of ``ts_col``.
    """
    return lines.withColumn(out_col, F.col(ts_col) + shift_offset(lines if times is None else times, target, ts_col))


def year_before(target: str) -> str:
    """The same wall-clock time one calendar year earlier (29 February becomes 28 February)."""
    end = dt.datetime.fromisoformat(target)
    try:
        start = end.replace(year=end.year - 1)
    except ValueError:
        start = end.replace(year=end.year - 1, day=28)
    return start.isoformat(sep=" ")


def in_window(ts: Column, start: str, end: str) -> Column:
    """start <= ts <= end on full TIMESTAMP_NTZ values, with ``ts`` referenced once.

    Written as |2(ts - start) - (end - start)| <= end - start in day-time
    intervals, which are exact and involve no time zone. Referencing ``ts``
    once matters because Spark pushes the filter below the projection that
    computes ``ts`` and inlines that expression into it.
    """
    span = ts_literal(end) - ts_literal(start)
    return F.abs((ts - ts_literal(start)) * 2 - span) <= span


def trailing_window(lines: DataFrame, target: str = DEFAULT_TARGET, ts_col: str = "shifted_ts") -> DataFrame:
    """Keep rows whose full timestamp lies in the calendar year up to ``target``, both ends included."""
    return lines.where(in_window(F.col(ts_col), year_before(target), target))


def valid_sales_filter(lines: DataFrame) -> DataFrame:
    """Drop returns, zero quantities and non-positive prices."""
    return lines.where((F.col("quantity") > 0) & (F.col("unit_price") > 0))


VALID_SALES_COLUMNS = [
    "line_no", "invoice_no", "stock_code", "description", "quantity", "unit_price",
    "customer_id", "country", "shifted_ts", "total_sales",
]


def shifted_customer_lines(raw: DataFrame, target: str = DEFAULT_TARGET) -> DataFrame:
    """Customer lines (copies not yet collapsed) with ``sale_ts`` and ``shifted_ts``."""
    return rebase_dates(with_sale_ts(drop_null_keys(raw)), target, times=sale_times(raw))


def valid_sales(raw: DataFrame, target: str = DEFAULT_TARGET,
                columns: Sequence[str] = VALID_SALES_COLUMNS) -> DataFrame:
    """The clean sales lines, one per ``line_no``, with their shifted time and line total.

    Removing copies compares every column that is kept, so all of them are read
    and shuffled. A job that needs few names them in ``columns``; ``line_no``,
    which tells lines apart, always stays.
    """
    kept = valid_sales_filter(trailing_window(shifted_customer_lines(raw, target), target))
    return distinct_lines(line_total(kept).select(*dict.fromkeys(["line_no", *columns])))


def etl_audit(raw: DataFrame, target: str = DEFAULT_TARGET) -> DataFrame:
    """One row counting invoice lines at each cleaning stage.

    Copies are collapsed by one aggregation that also counts them, so the
    raw table is scanned for the counts and once more for the shift's maximum.
    """
    lines = with_sale_ts(raw.groupBy("line_no").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.first("customer_id").alias("customer_id"),
        F.first("invoice_date").alias("invoice_date"),
        F.first("quantity").alias("quantity"),
        F.first("unit_price").alias("unit_price")))
    offset = shift_offset(sale_times(raw), target)
    shifted = F.col("sale_ts") + offset
    has_customer = F.col("customer_id").isNotNull()
    windowed = has_customer & in_window(shifted, year_before(target), target)
    valid = windowed & (F.col("quantity") > 0) & (F.col("unit_price") > 0)
    return (lines.agg(
        F.sum("_copies").cast("bigint").alias("rows_read"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("redelivered_rows"),
        F.count_if(~has_customer).cast("bigint").alias("null_customer_lines"),
        F.count_if(has_customer & ~F.coalesce(windowed, F.lit(False))).cast("bigint").alias("outside_window_lines"),
        F.count_if(windowed & ~valid).cast("bigint").alias("invalid_lines"),
        F.count_if(valid).cast("bigint").alias("lines_kept")))


def date_range(raw: DataFrame, target: str = DEFAULT_TARGET) -> DataFrame:
    """Latest original customer sale time, and first and last shifted dates of clean lines."""
    latest = sale_times(raw).agg(F.max("sale_ts").alias("source_max"))
    dates = valid_sales(raw, target, columns=["shifted_ts"]).agg(
        F.min(F.to_date("shifted_ts")).alias("first_date"),
        F.max(F.to_date("shifted_ts")).alias("last_date"))
    return latest.crossJoin(dates)
