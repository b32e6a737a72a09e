"""The priced sales fact: clean sales joined to the policy in force and to the products."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import (
    band_discount, date_parts, discounted_revenue, in_years, line_financials, month_key, normalize_rate,
    resolve_discount, text_key,
)
from salesmart.functions import rules
from salesmart.operators.dedup import latest_per_key
from salesmart.operators.relational import enrich_products, join_monthly_policy
from salesmart.plans.dimension import current_row_order

FACT_COLUMNS: tuple[str, ...] = (
    "Order_ID", "Product_ID", "Product_Name", "Brand", "Category", "Sale_Price", "Cost_Price",
    "Image_URL", "Date", "Customer_Type", "Discount_Band", "Country", "Units_Sold", "revenue",
    "total_cost", "month", "year", "Applied_Discount", "Discount_revenue",
)

# Declared types of the fact columns.
FACT_TYPES: dict[str, str] = {
    "Order_ID": "string", "Product_ID": "string", "Product_Name": "string", "Brand": "string",
    "Category": "string", "Sale_Price": "decimal(18,2)", "Cost_Price": "decimal(18,2)",
    "Image_URL": "string", "Date": "date", "Customer_Type": "string", "Discount_Band": "string",
    "Country": "string", "Units_Sold": "int", "revenue": "decimal(29,2)", "total_cost": "decimal(29,2)",
    "month": "string", "year": "int", "Applied_Discount": "decimal(11,6)",
    "Discount_revenue": "decimal(38,6)",
}

POLICY_COLUMNS: tuple[str, ...] = (
    "Effective_Month", "Customer_Category", "Min_Rate", "Max_Rate", "Standard_Rate",
    "Promo_Rate", "Applied_Discount", "Discount_Band", "Date_Approved",
)


def effective_policies(clean_discounts: DataFrame, low_max: str = rules.BAND_LOW_MAX,
                       medium_max: str = rules.BAND_MEDIUM_MAX) -> DataFrame:
    """The one policy in force per month and customer category, with its applied rate.

    The latest approval wins (undated last); same-day ties go to the larger promo,
    standard, minimum and maximum, in that order, then to the greatest event name.
    Categories compare ignoring case and trailing spaces and show their smallest spelling.
    ``_cat_key`` is kept for joining, and ``Seasonal_Event`` as the policy has it.
    """
    cell = Window.partitionBy("Effective_Month", "_cat_key")
    keyed = clean_discounts.withColumn("_cat_key", text_key("Customer_Category")) \
        .withColumn("_shown", F.min("Customer_Category").over(cell))
    latest = latest_per_key(
        keyed, ["Effective_Month", "_cat_key"],
        [F.col("Date_Approved").desc_nulls_last(), F.col("Promo_Discount").desc_nulls_last(),
         F.col("Standard_Discount").desc_nulls_last(), F.col("Min_Discount").desc_nulls_last(),
         F.col("Max_Discount").desc_nulls_last(), F.col("Seasonal_Event").desc_nulls_last()],
    )
    rates = latest.select(
        "Effective_Month",
        F.col("_shown").alias("Customer_Category"),
        normalize_rate("Min_Discount").alias("Min_Rate"),
        normalize_rate("Max_Discount").alias("Max_Rate"),
        normalize_rate("Standard_Discount").alias("Standard_Rate"),
        normalize_rate("Promo_Discount").alias("Promo_Rate"),
        "Date_Approved",
        "_cat_key",
        "Seasonal_Event",
    )
    applied = rates.withColumn(
        "Applied_Discount", resolve_discount("Promo_Rate", "Standard_Rate", "Min_Rate", "Max_Rate"))
    return applied.withColumn("Discount_Band", band_discount("Applied_Discount", low_max, medium_max)) \
        .select(*POLICY_COLUMNS, "_cat_key", "Seasonal_Event")


def sales_with_policy(clean_sales: DataFrame, clean_discounts: DataFrame, years: Iterable[int], low_max: str,
                      medium_max: str) -> DataFrame:
    """Sales of ``years`` with their comparison keys and the discount of their month and customer type.

    The review score is not read, so the sales may come without its imputation.
    """
    sales = clean_sales.where(in_years("Order_Date", years)).select(
        "Order_ID", "Product_ID", "Order_Date", "Customer_Type", "Country", "Units_Sold",
        month_key("Order_Date").alias("_month"),
        text_key("Customer_Type").alias("_cat_key"),
        text_key("Product_ID").alias("_prod_key"),
    )
    policies = effective_policies(clean_discounts, low_max, medium_max).select(
        F.col("Effective_Month").alias("_month"), "_cat_key", "Applied_Discount",
        F.lit(True).alias("_policy_found"))
    return join_monthly_policy(sales, policies)


def product_prices(clean_inventory: DataFrame) -> DataFrame:
    """What the fact takes from a product row, with the key that sales are matched on."""
    return clean_inventory.select(
        text_key("Product_ID").alias("_prod_key"), "Product_Name", "Brand", "Category",
        F.col("Sales_Price_USD").alias("Sale_Price"), F.col("Cost_Price_USD").alias("Cost_Price"),
        "Image_URL", F.lit(True).alias("_product_found"), F.col("Last_Updated").alias("price_since"))


def price_lines(sales_and_products: DataFrame, low_max: str, medium_max: str) -> DataFrame:
    """Fact columns of sales joined to policies and products, two match flags, and ``price_since``."""
    money = line_financials("Sale_Price", "Cost_Price", "Units_Sold")
    parts = date_parts("Order_Date")
    revenue = money["revenue"]
    return sales_and_products.select(
        "Order_ID", "Product_ID", "Product_Name", "Brand", "Category", "Sale_Price", "Cost_Price",
        "Image_URL",
        F.col("Order_Date").alias("Date"),
        "Customer_Type",
        band_discount("Applied_Discount", low_max, medium_max).alias("Discount_Band"),
        "Country", "Units_Sold",
        revenue.alias("revenue"),
        money["total_cost"].alias("total_cost"),
        parts["month"].alias("month"),
        parts["year"].alias("year"),
        F.col("Applied_Discount").cast("decimal(11,6)").alias("Applied_Discount"),
        discounted_revenue(revenue, "Applied_Discount").alias("Discount_revenue"),
        F.coalesce("_policy_found", F.lit(False)).alias("_policy_found"),
        F.coalesce("_product_found", F.lit(False)).alias("_product_found"),
        "price_since",
    )


def priced_sales(clean_sales: DataFrame, clean_discounts: DataFrame, clean_inventory: DataFrame,
                 years: Iterable[int] = rules.FACT_YEARS, low_max: str = rules.BAND_LOW_MAX,
                 medium_max: str = rules.BAND_MEDIUM_MAX) -> DataFrame:
    """Fact rows with two match flags, ``_policy_found`` and ``_product_found``.

    Sales keep their rows through both left joins; a product id listed twice gives two
    fact rows.
    """
    sales = sales_with_policy(clean_sales, clean_discounts, years, low_max, medium_max)
    return price_lines(enrich_products(sales, product_prices(clean_inventory)), low_max, medium_max)


def product_revisions(clean_inventory: DataFrame) -> DataFrame:
    """One row per product and update date, in force from ``_from`` until before ``_until``.

    The first revision also holds for all days before it. An undated one comes before all
    dated ones. NULL bounds are open.
    """
    dated = latest_per_key(clean_inventory.where(F.col("Product_ID").isNotNull()),
                           [text_key("Product_ID"), "Last_Updated"], current_row_order())
    history = Window.partitionBy("_prod_key").orderBy(F.col("price_since").asc_nulls_first())
    return product_prices(dated).withColumns({
        "_from": F.when(F.row_number().over(history) > 1, F.col("price_since")),
        "_until": F.lead("price_since").over(history)})


def sales_at_price_in_force(clean_sales: DataFrame, clean_discounts: DataFrame, clean_inventory: DataFrame,
                            years: Iterable[int] = rules.FACT_YEARS) -> DataFrame:
    """Each sale once, priced by the product revision in force on its order date.

    The periods of a product's revisions don't overlap, so the join never multiplies a sale.
    ``price_since`` is the revision's date.
    """
    limits = rules.BAND_LOW_MAX, rules.BAND_MEDIUM_MAX
    sales = sales_with_policy(clean_sales, clean_discounts, years, *limits)
    products = product_revisions(clean_inventory).withColumnRenamed("_prod_key", "_revised_key")
    in_force = ((F.col("_prod_key") == F.col("_revised_key"))
                & (F.col("_from").isNull() | (F.col("Order_Date") >= F.col("_from")))
                & (F.col("_until").isNull() | (F.col("Order_Date") < F.col("_until"))))
    return price_lines(sales.join(products, in_force, "left"), *limits).select(*FACT_COLUMNS, "price_since")


def build_sales_fact(clean_sales: DataFrame, clean_discounts: DataFrame, clean_inventory: DataFrame,
                     years: Iterable[int] = rules.FACT_YEARS, low_max: str = rules.BAND_LOW_MAX,
                     medium_max: str = rules.BAND_MEDIUM_MAX) -> DataFrame:
    """The priced sales fact of ``years`` with applied discount, band and money per line."""
    return priced_sales(clean_sales, clean_discounts, clean_inventory, years, low_max,
                        medium_max).select(*FACT_COLUMNS)
