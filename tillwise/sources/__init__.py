"""Sources and sinks: raw tables, CSV extracts, the stored warehouse, staging and exports."""

from tillwise.sources.tables import (
    FEATURE_COLUMNS,
    INVOICE_COLUMNS,
    INVOICE_SCHEMA,
    read_flower_samples,
    read_grocery_baskets,
    read_invoice_lines,
    read_table,
    table_path,
)

__all__ = [
    "FEATURE_COLUMNS", "INVOICE_COLUMNS", "INVOICE_SCHEMA", "read_flower_samples",
    "read_grocery_baskets", "read_invoice_lines", "read_table", "table_path",
]
