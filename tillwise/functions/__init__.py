"""Column expressions shared by the operators."""

from tillwise.functions.columns import nan_to_null, parse_sale_ts, safe_ratio, with_sale_ts, yyyymmdd

__all__ = ["nan_to_null", "parse_sale_ts", "safe_ratio", "with_sale_ts", "yyyymmdd"]
