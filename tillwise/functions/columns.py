"""Scalar column helpers built only from Spark's built-in functions.

They stay inside whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Till export format of the sale time: month/day/year hour:minute, where month,
# day and hour may have one digit and the clock runs 0-23.
SALE_TIME_FORMAT = "M/d/yyyy H:mm"


def parse_sale_ts(text: Column | str, fmt: str = SALE_TIME_FORMAT) -> Column:
    """Read ``M/d/yyyy H:mm`` text as a TIMESTAMP_NTZ; null when it does not parse.

    ``to_timestamp_ntz`` reads the wall-clock time exactly, with no time zone,
    but under ANSI mode one bad value would fail the job. ``try_to_timestamp``
    uses the same formatter and returns null instead, so it guards the exact
    parse: impossible dates (30 February) and text in another shape give null.
    Both are single native expressions, cheap to repeat when a filter on the
    parsed time is pushed below the projection that computes it.
    """
    c = F.col(text) if isinstance(text, str) else text
    pattern = F.lit(fmt)
    return F.when(F.try_to_timestamp(c, pattern).isNotNull(), F.to_timestamp_ntz(c, pattern))


def with_sale_ts(df: DataFrame, text_col: str = "invoice_date", out_col: str = "sale_ts") -> DataFrame:
    """Add the parsed sale time as ``out_col``."""
    return df.withColumn(out_col, parse_sale_ts(text_col))


def wall_clock_seconds(ts: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00 on the wall clock of a TIMESTAMP_NTZ, as a double.

    Built from the date and the time of day, so no session time zone takes
    part and the value never decreases as the timestamp grows.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date"))
    seconds = F.extract(F.lit("SECOND"), c).cast("double")  # with its fraction
    return days.cast("double") * 86400 + F.hour(c) * 3600 + F.minute(c) * 60 + seconds


def nan_to_null(c: Column | str) -> Column:
    """Turn floating NaN into null; Spark otherwise treats NaN as a large value."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)


def safe_ratio(numerator: Column, denominator: Column, default: Column | float | None = None) -> Column:
    """numerator / denominator, or ``default`` where the denominator is zero or null."""
    ratio = F.try_divide(numerator, denominator)
    if default is None:
        return ratio
    return F.coalesce(ratio, F.lit(default) if not isinstance(default, Column) else default)


def yyyymmdd(d: Column) -> Column:
    """Integer day key year*10000 + month*100 + day of a DATE column."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")
