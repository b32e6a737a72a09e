"""Readers and writers: raw text tables, CSV landing files and published tables."""

from salesmart.sources.raw import (
    CATEGORY_IMAGE_COLUMNS, CSV_OPTIONS, DISCOUNT_COLUMNS, INVENTORY_COLUMNS, SALES_COLUMNS,
    read_category_images, read_discount_log, read_part_inventory, read_raw_csv, read_sales_log,
    scan_table, text_schema,
)
from salesmart.sources.store import (
    add_column_if_missing, current_version, insert_select, publish_table, read_table,
    replace_table, tables_root,
)

__all__ = [
    "CATEGORY_IMAGE_COLUMNS", "CSV_OPTIONS", "DISCOUNT_COLUMNS", "INVENTORY_COLUMNS",
    "SALES_COLUMNS", "add_column_if_missing", "current_version", "insert_select",
    "publish_table", "read_category_images", "read_discount_log", "read_part_inventory",
    "read_raw_csv", "read_sales_log", "read_table", "replace_table", "scan_table",
    "tables_root", "text_schema",
]
