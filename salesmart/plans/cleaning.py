"""Cleaning pipelines for the three landed tables.

Each pipeline is one projection over the raw table (plus, for sales, one lookup of the
per-customer-type review means), so Spark fuses all rules of a table into a single
code-generated pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import (
    blank_to_null, canonicalize_labels, capitalize_first, classify_by_keywords, format_iso_date,
    map_aliases, normalize_dashes, normalize_return_status, normalize_true_false, normalize_yes_no, parse_currency,
    parse_decimal, parse_double, parse_integer, parse_percent, parse_quantity, range_end_year,
    range_start_year, repair_dates, text_key, trim_spaces, zero_to_null,
)
from salesmart.operators.dedup import dedup_exact
from salesmart.operators.joins import materialize
from salesmart.sources.raw import DISCOUNT_COLUMNS
from salesmart.sources.store import add_column_if_missing

CLEAN_SALES_COLUMNS: tuple[str, ...] = (
    "Order_ID", "Product_ID", "Order_Date", "Customer_Type", "Country", "Units_Sold",
    "Shipping_Cost_USD", "Payment_Method", "Customs_Clearance", "Invoice_Approved",
    "Return_Status", "Agent", "Review_Score", "source_file", "ingested_at",
)

CLEAN_DISCOUNT_COLUMNS: tuple[str, ...] = DISCOUNT_COLUMNS

CLEAN_INVENTORY_COLUMNS: tuple[str, ...] = (
    "Product_ID", "Product_Name", "Brand", "Category", "Car_Model", "Year_Compatibility",
    "Start_Year", "End_Year", "Cost_Price_USD", "Sales_Price_USD", "Stock_Level",
    "Country_of_Origin", "Supplier_Code", "Warranty_Months", "Weight_kg", "Discontinued",
    "Date_Added", "Last_Updated", "Performance_Tier", "Image_URL",
)


def clean_sales_columns(sales: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Apply the per-row sales rules; the review score is parsed but not yet imputed.

    Adds ``_type_key`` (customer type comparison key) and ``_score_missing`` (raw score
    was NULL), which the imputation step consumes.
    """
    return sales.select(
        "Order_ID",
        "Product_ID",
        repair_dates("Order_Date").alias("Order_Date"),
        "Customer_Type",
        map_aliases("Country").alias("Country"),
        parse_quantity("Units_Sold").alias("Units_Sold"),
        parse_currency("Shipping_Cost_USD").alias("Shipping_Cost_USD"),
        canonicalize_labels("Payment_Method").alias("Payment_Method"),
        normalize_yes_no("Customs_Clearance").alias("Customs_Clearance"),
        normalize_yes_no("Invoice_Approved").alias("Invoice_Approved"),
        normalize_return_status("Return_Status").alias("Return_Status"),
        capitalize_first("Agent").alias("Agent"),
        parse_double("Review_Score").alias("Review_Score"),
        "source_file",
        "ingested_at",
        text_key("Customer_Type").alias("_type_key"),
        F.col("Review_Score").isNull().alias("_score_missing"),
        *keep,
    )


def review_score_sums(sales: DataFrame) -> DataFrame:
    """Per customer-type key: summed parseable scores and their count (mergeable partials)."""
    score = parse_double("Review_Score")
    return (
        sales.where(F.col("Customer_Type").isNotNull())
        .groupBy(text_key("Customer_Type").alias("_type_key"))
        .agg(F.sum(score).alias("_score_sum"), F.count(score).alias("_score_n"))
    )


def review_score_means(sales: DataFrame) -> DataFrame:
    """Mean parseable review score per customer-type key, over all rows; NULL key excluded."""
    sums = review_score_sums(sales)
    return sums.select("_type_key", (F.col("_score_sum") / F.col("_score_n")).alias("_type_mean"))


def impute_scores(cleaned: DataFrame, means: DataFrame) -> DataFrame:
    """Fill a NULL raw score with its customer type's mean; unparseable text stays NULL."""
    joined = cleaned.join(means, "_type_key", "left")
    filled = F.when(F.col("_score_missing"), F.col("_type_mean")).otherwise(F.col("Review_Score"))
    return joined.withColumn("Review_Score", filled)


def clean_sales(sales: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Clean and type the landed sales log (one output row per input row).

    ``keep`` names extra input columns to carry through unchanged. The means are stored first, so
    that Spark knows how few they are and brings them to the sales lines. Lines that were brought to
    their means would meet in one task for each customer type.
    """
    cleaned = clean_sales_columns(sales, keep)
    imputed = impute_scores(cleaned, materialize(review_score_means(sales)))
    return imputed.select(*CLEAN_SALES_COLUMNS, *keep)


def clean_discounts(discounts: DataFrame) -> DataFrame:
    """Deduplicate exact repeats, then clean the discount policy log."""
    unique = dedup_exact(discounts.select(*DISCOUNT_COLUMNS))
    return unique.select(
        "Effective_Month",
        trim_spaces("Customer_Category").alias("Customer_Category"),
        parse_decimal("Min_Discount", "decimal(9,4)").alias("Min_Discount"),
        parse_decimal("Max_Discount", "decimal(9,4)").alias("Max_Discount"),
        parse_decimal("Standard_Discount", "decimal(9,4)").alias("Standard_Discount"),
        zero_to_null("Promo_Discount", "decimal(9,4)").alias("Promo_Discount"),
        blank_to_null("Seasonal_Event").alias("Seasonal_Event"),
        format_iso_date("Date_Approved").alias("Date_Approved"),
        blank_to_null("Remarks").alias("Remarks"),
        parse_percent("Discount_Percent").alias("Discount_Percent"),
    )


def category_image_lookup(images: DataFrame) -> DataFrame:
    """Category key to picture link; one link per key (the smallest if spellings collide)."""
    return images.groupBy(text_key("Category").alias("_cat_key")).agg(F.min("Image_URL").alias("Image_URL"))


def clean_inventory_columns(inventory: DataFrame) -> DataFrame:
    """Apply the per-row product rules (everything except the picture link)."""
    return inventory.select(
        trim_spaces("Product_ID").alias("Product_ID"),
        trim_spaces("Product_Name").alias("Product_Name"),
        trim_spaces("Brand").alias("Brand"),
        classify_by_keywords("Product_Name", "Category").alias("Category"),
        trim_spaces("Car_Model").alias("Car_Model"),
        normalize_dashes("Year_Compatibility").alias("Year_Compatibility"),
        range_start_year("Year_Compatibility").alias("Start_Year"),
        range_end_year("Year_Compatibility").alias("End_Year"),
        parse_decimal("Cost_Price_USD", "decimal(18,2)").alias("Cost_Price_USD"),
        parse_decimal("Sales_Price_USD", "decimal(18,2)").alias("Sales_Price_USD"),
        parse_integer("Stock_Level").alias("Stock_Level"),
        trim_spaces("Country_of_Origin").alias("Country_of_Origin"),
        trim_spaces("Supplier_Code").alias("Supplier_Code"),
        parse_integer("Warranty_Months").alias("Warranty_Months"),
        parse_decimal("Weight_kg", "decimal(18,2)").alias("Weight_kg"),
        normalize_true_false("Discontinued").alias("Discontinued"),
        repair_dates("Date_Added").alias("Date_Added"),
        repair_dates("Last_Updated").alias("Last_Updated"),
        trim_spaces("Performance_Tier").alias("Performance_Tier"),
    )


def clean_inventory(inventory: DataFrame, images: DataFrame) -> DataFrame:
    """Rebuild the clean product table: one row per inventory row, picture link added.

    The picture column is added when the table lacks it, then filled from the category
    lookup; a category without a picture keeps the value it had (NULL on a fresh build).
    """
    products = add_column_if_missing(clean_inventory_columns(inventory), "Image_URL")
    lookup = category_image_lookup(images).withColumnRenamed("Image_URL", "_looked_up_url")
    joined = products.withColumn("_cat_key", text_key("Category")).join(lookup, "_cat_key", "left")
    return joined.withColumn("Image_URL", F.coalesce("_looked_up_url", "Image_URL")).select(*CLEAN_INVENTORY_COLUMNS)
