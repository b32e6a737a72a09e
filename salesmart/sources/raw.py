"""Raw table layouts and readers.

Landed tables hold text exactly as typed. They are read with a declared all-text schema,
never with type inference, so that '007', ' 3 ' and '3.0' reach the cleaning rules intact.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SALES_COLUMNS: tuple[str, ...] = (
    "Order_ID", "Product_ID", "Order_Date", "Customer_Type", "Country", "Units_Sold",
    "Shipping_Cost_USD", "Payment_Method", "Customs_Clearance", "Invoice_Approved",
    "Return_Status", "Agent", "Review_Score",
)
SALES_LANDING_COLUMNS: tuple[str, ...] = ("source_file", "ingested_at")

DISCOUNT_COLUMNS: tuple[str, ...] = (
    "Effective_Month", "Customer_Category", "Min_Discount", "Max_Discount",
    "Standard_Discount", "Promo_Discount", "Seasonal_Event", "Date_Approved", "Remarks",
    "Discount_Percent",
)

INVENTORY_COLUMNS: tuple[str, ...] = (
    "Product_ID", "Product_Name", "Brand", "Category", "Car_Model", "Year_Compatibility",
    "Cost_Price_USD", "Sales_Price_USD", "Stock_Level", "Country_of_Origin", "Supplier_Code",
    "Warranty_Months", "Weight_kg", "Discontinued", "Date_Added", "Last_Updated",
    "Performance_Tier",
)

CATEGORY_IMAGE_COLUMNS: tuple[str, ...] = ("Category", "Image_URL")

SALES_LANDED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in SALES_COLUMNS]
    + [T.StructField("source_file", T.StringType()), T.StructField("ingested_at", T.TimestampType())]
)


def text_schema(columns: Sequence[str]) -> T.StructType:
    """All-text schema for a raw table."""
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


# Options shared by the CSV reader and writer: RFC 4180 quoting, spaces kept as typed.
CSV_OPTIONS: dict[str, str] = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_raw_csv(spark: SparkSession, path: str | Sequence[str], columns: Sequence[str],
                 file_name_column: str | None = None) -> DataFrame:
    """Read CSV files with a header into an all-text table; empty fields become NULL.

    ``file_name_column`` adds the base name of each row's file, taken from the reader's
    file metadata.
    """
    df = (spark.read.format("csv").options(**CSV_OPTIONS)
          .option("enforceSchema", "false")
          .schema(text_schema(columns)).load(path))
    cols = [F.nullif(F.col(c), F.lit("")).alias(c) for c in columns]
    if file_name_column:
        cols.append(F.col("_metadata.file_name").alias(file_name_column))
    return df.select(*cols)


def scan_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a stored Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def files_fingerprint(spark: SparkSession, base_dir: str, names: Sequence[str]) -> str:
    """A digest of the paths, sizes and modification times of the tables' files.

    Spark lists the files, so this works on any storage, and no file is opened.
    """
    files = [
        spark.read.format("binaryFile").option("recursiveFileLookup", "true")
        .load(f"{base_dir.rstrip('/')}/{name}.parquet").select("path", "length", "modificationTime")
        for name in names
    ]
    digest = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)"))
    row = reduce(DataFrame.union, files).agg(F.count(F.lit(1)).alias("n"), digest.alias("digest")).first()
    return f"{row['n']}:{row['digest']}"


def read_sales_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return scan_table(spark, base_dir, "sales_log")


def read_discount_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return scan_table(spark, base_dir, "discount_log")


def read_part_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    return scan_table(spark, base_dir, "part_inventory")


def read_category_images(spark: SparkSession, base_dir: str) -> DataFrame:
    return scan_table(spark, base_dir, "category_images")
