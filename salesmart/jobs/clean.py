"""Jobs that clean the landed tables and audit how the cleaning rules behave."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions import (
    blank_to_null, category_source, classify_by_keywords, keyword_rule_category_or_default,
    normalize_return_status, map_aliases, parse_double, parse_percent, range_end_year, range_start_year,
    repair_dates, parse_quantity, text_key,
)
from salesmart.jobs import reference_sql as ref
from salesmart.jobs.inputs import MartInputs
from salesmart.operators.dedup import dedup_exact, duplicate_keys, possibly_repeated
from salesmart.operators.quality import count_violations, preview, profile_parsing
from salesmart.plans import cleaning
from salesmart.plans.dimension import merge_product_dimension
from salesmart.sources.raw import DISCOUNT_COLUMNS, SALES_COLUMNS
from salesmart.sources.store import read_table, replace_table, current_version


def clean_sales_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean and type the sales log and publish it as table ``clean_sales``."""
    m = MartInputs(spark, base_dir)
    return replace_table(m.clean_sales, m.root, "clean_sales")


def clean_discount_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deduplicate and clean the discount log and publish it as table ``clean_discounts``."""
    m = MartInputs(spark, base_dir)
    return replace_table(m.clean_discounts, m.root, "clean_discounts")


def inventory_checks(clean_inventory: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The two checks run after every rebuild: duplicate product ids and prices below cost."""
    dupes = duplicate_keys(clean_inventory, text_key("Product_ID"), "Product_ID")
    below = count_violations(clean_inventory, {
        "Sales_Below_Cost": F.col("Sales_Price_USD") < F.col("Cost_Price_USD")})
    return dupes, below


def clean_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild the clean product table, replacing the previous one, then run its checks.

    The checks are published next to the table as ``inventory_duplicate_ids`` and
    ``inventory_below_cost``.
    """
    m = MartInputs(spark, base_dir)
    table = replace_table(m.clean_inventory, m.root, "clean_inventory")
    dupes, below = inventory_checks(table)
    replace_table(dupes, m.root, "inventory_duplicate_ids")
    replace_table(below, m.root, "inventory_below_cost")
    return table


def inventory_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten rows of the clean product table, as a quick look after a rebuild."""
    return preview(MartInputs(spark, base_dir).clean_inventory, 10)


def duplicate_product_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product ids occurring more than once in the clean product table, with their count."""
    return inventory_checks(MartInputs(spark, base_dir).clean_inventory)[0]


def products_below_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of clean product rows priced strictly below cost (always one row)."""
    return inventory_checks(MartInputs(spark, base_dir).clean_inventory)[1]


def review_score_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean review score per customer type (the fill values) with scored and filled rows."""
    sales = MartInputs(spark, base_dir).raw_sales
    score = parse_double("Review_Score")
    per_key = sales.groupBy(text_key("Customer_Type").alias("_key")).agg(
        F.min("Customer_Type").alias("Customer_Type"),
        F.avg(score).alias("mean_score"),
        F.count(score).alias("scored_rows"),
        F.count_if(F.col("Review_Score").isNull()).alias("_null_scores"),
    )
    filled = F.when(F.col("_key").isNull() | F.col("mean_score").isNull(), F.lit(0)) \
        .otherwise(F.col("_null_scores"))
    return per_key.select("Customer_Type", "mean_score", "scored_rows",
                          filled.cast("bigint").alias("filled_rows"))


def quarantine_unparseable_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Set aside landed sales rows without a usable date, quantity or product.

    The rejected rows (raw text, landing columns and reason codes) are published as
    ``quarantined_sales``; the clean rows of all other lines as ``clean_sales``.
    """
    m = MartInputs(spark, base_dir)
    sales = m.raw_sales
    reasons = F.filter(F.array(
        F.when(repair_dates("Order_Date").isNull(), F.lit("bad_date")),
        F.when(parse_quantity("Units_Sold").isNull(), F.lit("bad_units")),
        F.when(F.coalesce(F.trim("Product_ID"), F.lit("")) == "", F.lit("no_product")),
    ), lambda r: r.isNotNull())
    flagged = sales.select(*SALES_COLUMNS, "source_file", "ingested_at", reasons.alias("reasons"))
    quarantined = flagged.where(F.size("reasons") > 0)
    accepted = m.clean_sales.where(
        F.col("Order_Date").isNotNull() & F.col("Units_Sold").isNotNull()
        & (F.coalesce(F.trim("Product_ID"), F.lit("")) != ""))
    replace_table(accepted, m.root, "clean_sales")
    return replace_table(quarantined, m.root, "quarantined_sales")


def repeated_sales_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed rows occurring more than once on all business columns, with landing times."""
    sales = MartInputs(spark, base_dir).raw_sales
    return (
        possibly_repeated(sales, SALES_COLUMNS).groupBy(*SALES_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("source_file").alias("files"),
             F.min("ingested_at").alias("first_landed"), F.max("ingested_at").alias("last_landed"))
        .where(F.col("copies") > 1)
    )


def country_spelling_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each raw country spelling with its cleaned value and row count."""
    sales = MartInputs(spark, base_dir).raw_sales
    return sales.groupBy(F.col("Country").alias("raw_country")).agg(F.count(F.lit(1)).alias("rows")) \
        .select("raw_country", map_aliases("raw_country").alias("clean_country"), "rows")


def sales_quality_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cleaned sales column: raw values present, parsed, failed and imputed."""
    sales = MartInputs(spark, base_dir).raw_sales
    both = cleaning.clean_sales(
        sales.select("*", *[F.col(c).alias(f"_raw_{c}") for c in
                            ("Order_Date", "Units_Sold", "Shipping_Cost_USD", "Review_Score")]),
        keep=["_raw_Order_Date", "_raw_Units_Sold", "_raw_Shipping_Cost_USD", "_raw_Review_Score"])
    return profile_parsing(both, {
        c: (F.col(f"_raw_{c}"), F.col(c))
        for c in ("Order_Date", "Units_Sold", "Shipping_Cost_USD", "Review_Score")
    })


def category_fill_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each clean category was obtained: given, filled by keyword, or defaulted."""
    inv = MartInputs(spark, base_dir).raw_inventory
    return inv.groupBy(
        classify_by_keywords("Product_Name", "Category").alias("Category"),
        category_source("Product_Name", "Category").alias("source"),
    ).agg(F.count(F.lit(1)).alias("rows"))


def year_range_mapping(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct compatibility text with the start and end years it yields."""
    inv = MartInputs(spark, base_dir).raw_inventory
    return inv.groupBy("Year_Compatibility").agg(F.count(F.lit(1)).alias("rows")).select(
        "Year_Compatibility",
        range_start_year("Year_Compatibility").alias("Start_Year"),
        range_end_year("Year_Compatibility").alias("End_Year"),
        "rows",
    )


def discount_percent_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct raw discount-percent text with its parsed value and row count."""
    unique = dedup_exact(MartInputs(spark, base_dir).raw_discounts.select(*DISCOUNT_COLUMNS))
    return unique.groupBy(F.col("Discount_Percent").alias("raw_value")) \
        .agg(F.count(F.lit(1)).alias("rows")) \
        .select("raw_value", parse_percent("raw_value").alias("parsed"), "rows")


def stock_value_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units in stock and stock value at cost and at list price per clean category."""
    inv = MartInputs(spark, base_dir).clean_inventory
    return inv.groupBy("Category").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("Stock_Level").cast("bigint").alias("stock_units"),
        F.sum(F.col("Stock_Level") * F.col("Cost_Price_USD")).cast("decimal(38,2)").alias("value_at_cost"),
        F.sum(F.col("Stock_Level") * F.col("Sales_Price_USD")).cast("decimal(38,2)").alias("value_at_price"),
    )


def product_dimension(spark: SparkSession, base_dir: str, publish: bool = True) -> DataFrame:
    """Merge the clean product rows into the product dimension and return it.

    The dimension holds one current row per product id; merging is idempotent and the
    result does not depend on how the input was split into batches.
    """
    m = MartInputs(spark, base_dir)
    previous = None
    if current_version(spark, m.root, "product_dimension") is not None:
        previous = read_table(spark, m.root, "product_dimension")
    merged = merge_product_dimension(previous, m.clean_inventory)
    return replace_table(merged, m.root, "product_dimension") if publish else merged


def upsert_product_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Insert new and update changed products in the published product dimension."""
    return product_dimension(spark, base_dir, publish=True)


def supplier_product_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products, below-cost products and price range per supplier, over the product dimension."""
    dim = product_dimension(spark, base_dir, publish=False)
    return dim.groupBy("Supplier_Code").agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(F.col("Sales_Price_USD") < F.col("Cost_Price_USD")).alias("below_cost"),
        F.min("Sales_Price_USD").alias("min_price"),
        F.max("Sales_Price_USD").alias("max_price"),
        F.count_distinct("Category").alias("categories"),
    )


# Reference SQL of the jobs above (DuckDB dialect, over the raw tables as views).
CLEAN_SALES_LOG_SQL = f"WITH {ref.CLEAN_SALES_CTES} SELECT * FROM clean_sales"

CLEAN_DISCOUNT_LOG_SQL = f"WITH {ref.CLEAN_DISCOUNTS_CTES} SELECT * FROM clean_discounts"

CLEAN_INVENTORY_SQL = f"WITH {ref.CLEAN_INVENTORY_CTES} SELECT * FROM clean_inventory"

DUPLICATE_PRODUCT_IDS_SQL = f"""WITH {ref.CLEAN_INVENTORY_CTES}
SELECT min(Product_ID) AS Product_ID, count(*) AS dupes
FROM clean_inventory GROUP BY lower(rtrim(Product_ID, ' ')) HAVING count(*) > 1"""

PRODUCTS_BELOW_COST_SQL = f"""WITH {ref.CLEAN_INVENTORY_CTES}
SELECT count(*) FILTER (WHERE Sales_Price_USD < Cost_Price_USD) AS Sales_Below_Cost FROM clean_inventory"""

REVIEW_SCORE_MEANS_SQL = f"""WITH {ref.CLEAN_SALES_CTES}
SELECT min(Customer_Type) AS Customer_Type, avg(_score) AS mean_score, count(_score) AS scored_rows,
       CASE WHEN _type_key IS NULL OR avg(_score) IS NULL THEN 0
            ELSE count(*) FILTER (WHERE Review_Score IS NULL) END AS filled_rows
FROM clean_sales_base GROUP BY _type_key"""

QUARANTINE_UNPARSEABLE_SALES_SQL = f"""WITH {ref.CLEAN_SALES_CTES},
flagged AS (
    SELECT s.*, list_filter([
        CASE WHEN {ref._date('s.Order_Date')} IS NULL THEN 'bad_date' END,
        CASE WHEN (CASE WHEN lower(rtrim(s.Units_Sold, ' ')) IN ('one', 'two') THEN 1
                        ELSE {ref._int('s.Units_Sold')} END) IS NULL THEN 'bad_units' END,
        CASE WHEN coalesce(trim(s.Product_ID, ' '), '') = '' THEN 'no_product' END], lambda x: x IS NOT NULL) AS reasons
    FROM sales_log s
)
SELECT * FROM flagged WHERE len(reasons) > 0"""

REPEATED_SALES_ROWS_SQL = """
SELECT Order_ID, Product_ID, Order_Date, Customer_Type, Country, Units_Sold, Shipping_Cost_USD,
       Payment_Method, Customs_Clearance, Invoice_Approved, Return_Status, Agent, Review_Score,
       count(*) AS copies, count(DISTINCT source_file) AS files,
       min(ingested_at) AS first_landed, max(ingested_at) AS last_landed
FROM sales_log
GROUP BY ALL HAVING count(*) > 1"""

COUNTRY_SPELLING_AUDIT_SQL = """
SELECT Country AS raw_country,
       CASE WHEN lower(rtrim(Country, ' ')) IN ('u.s.a.', 'usa', 'united states of america')
            THEN 'United States' ELSE Country END AS clean_country,
       count(*) AS rows
FROM sales_log GROUP BY Country"""

SALES_QUALITY_PROFILE_SQL = f"""WITH {ref.CLEAN_SALES_CTES},
paired AS (
    SELECT b.Order_Date AS r1, {ref._date('b.Order_Date')} AS c1,
           b.Units_Sold AS r2, CASE WHEN lower(rtrim(b.Units_Sold, ' ')) = 'one' THEN 1
                                    WHEN lower(rtrim(b.Units_Sold, ' ')) = 'two' THEN 2
                                    ELSE {ref._int('b.Units_Sold')} END AS c2,
           b.Shipping_Cost_USD AS r3, {ref._num("replace(b.Shipping_Cost_USD, '$', '')", 'DECIMAL(10,2)')} AS c3,
           b.Review_Score AS r4, CASE WHEN b.Review_Score IS NULL THEN m._mean ELSE b._score END AS c4
    FROM clean_sales_base b LEFT JOIN clean_sales_means m ON b._type_key = m._type_key
)
""" + "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS column_name, count(r{i}) AS raw_present, count(c{i}) AS parsed,
       count(*) FILTER (WHERE r{i} IS NOT NULL AND c{i} IS NULL) AS failed,
       count(*) FILTER (WHERE r{i} IS NULL AND c{i} IS NOT NULL) AS imputed FROM paired"""
    for i, name in enumerate(["Order_Date", "Units_Sold", "Shipping_Cost_USD", "Review_Score"], start=1))

CATEGORY_FILL_AUDIT_SQL = f"""
SELECT CASE WHEN nullif(trim(Category, ' '), '') IS NOT NULL THEN trim(Category, ' ')
            ELSE {ref._keyword_case('Product_Name')} END AS Category,
       CASE WHEN nullif(trim(Category, ' '), '') IS NOT NULL THEN 'given'
            WHEN {ref._keyword_case('Product_Name')} <> 'Uncategorized' THEN 'keyword'
            ELSE 'default' END AS source,
       count(*) AS rows
FROM part_inventory GROUP BY 1, 2"""

YEAR_RANGE_MAPPING_SQL = f"""
SELECT Year_Compatibility, {ref._start_year('Year_Compatibility')} AS Start_Year,
       {ref._end_year('Year_Compatibility')} AS End_Year, count(*) AS rows
FROM part_inventory GROUP BY Year_Compatibility"""

DISCOUNT_PERCENT_AUDIT_SQL = f"""
SELECT Discount_Percent AS raw_value, {ref._percent('Discount_Percent')} AS parsed, count(*) AS rows
FROM (SELECT DISTINCT * FROM discount_log) GROUP BY Discount_Percent"""

STOCK_VALUE_BY_CATEGORY_SQL = f"""WITH {ref.CLEAN_INVENTORY_CTES}
SELECT Category, count(*) AS products, CAST(sum(Stock_Level) AS BIGINT) AS stock_units,
       CAST(sum(Stock_Level * Cost_Price_USD) AS DECIMAL(38,2)) AS value_at_cost,
       CAST(sum(Stock_Level * Sales_Price_USD) AS DECIMAL(38,2)) AS value_at_price
FROM clean_inventory GROUP BY Category"""

_DIM_ORDER = ", ".join(
    ["Last_Updated DESC NULLS LAST", "Sales_Price_USD DESC NULLS LAST"]
    + [f"CAST({c} AS VARCHAR) DESC NULLS LAST" for c in cleaning.CLEAN_INVENTORY_COLUMNS])

UPSERT_PRODUCT_DIMENSION_SQL = f"""WITH {ref.CLEAN_INVENTORY_CTES}
SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY lower(rtrim(Product_ID, ' ')) ORDER BY {_DIM_ORDER}) AS _rn
    FROM clean_inventory WHERE Product_ID IS NOT NULL
) WHERE _rn = 1"""

SUPPLIER_PRODUCT_SUMMARY_SQL = f"""WITH {ref.CLEAN_INVENTORY_CTES},
dim AS ({UPSERT_PRODUCT_DIMENSION_SQL.split(ref.CLEAN_INVENTORY_CTES, 1)[1]})
SELECT Supplier_Code, count(*) AS products,
       count(*) FILTER (WHERE Sales_Price_USD < Cost_Price_USD) AS below_cost,
       min(Sales_Price_USD) AS min_price, max(Sales_Price_USD) AS max_price,
       count(DISTINCT Category) AS categories
FROM dim GROUP BY Supplier_Code"""


def return_status_negation_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per raw return status: the cleaned status by the default rule and by the negation-aware rule.

    The default rule marks any text containing 'return' as returned, 'Not Returned'
    included; the negation-aware rule lets a leading 'not' or 'no' win. The row counts
    show how many lines the difference touches.
    """
    sales = MartInputs(spark, base_dir).raw_sales
    return sales.groupBy(F.col("Return_Status").alias("raw_status")).agg(F.count(F.lit(1)).alias("rows")).select(
        "raw_status",
        normalize_return_status("raw_status").alias("default_status"),
        normalize_return_status("raw_status", negations=("not", "no")).alias("negation_aware_status"),
        "rows",
    )


def percent_rule_strict_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per raw discount-percent text: its value by the default rule and by the strict rule.

    The default rule matches number words as substrings ('sixteen' reads as 6) and range-
    checks only plain numbers; the strict rule accepts a number word only as the whole
    value and range-checks every branch. Counted after removing exact repeat rows.
    """
    unique = dedup_exact(MartInputs(spark, base_dir).raw_discounts.select(*DISCOUNT_COLUMNS))
    return unique.groupBy(F.col("Discount_Percent").alias("raw_value")).agg(F.count(F.lit(1)).alias("rows")) \
        .select("raw_value", parse_percent("raw_value").alias("default_value"),
                parse_percent("raw_value", strict=True).alias("strict_value"), "rows")


def keyword_rule_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products whose keyword category differs between substring and whole-word matching.

    Only products whose category comes from the keyword rules (blank given category)
    are compared; one row per (substring category, whole-word category) pair that differ,
    with the number of products and one example name.
    """
    inv = MartInputs(spark, base_dir).raw_inventory.where(blank_to_null("Category").isNull())
    pairs = inv.select(
        "Product_Name",
        keyword_rule_category_or_default("Product_Name").alias("substring_category"),
        classify_by_keywords("Product_Name", F.lit(None).cast("string"), whole_words=True).alias("whole_word_category"),
    ).where(F.col("substring_category") != F.col("whole_word_category"))
    return pairs.groupBy("substring_category", "whole_word_category").agg(
        F.count(F.lit(1)).alias("products"), F.min("Product_Name").alias("example_name"))


# Reference SQL of the return-status audit (DuckDB dialect).
RETURN_STATUS_NEGATION_AUDIT_SQL = """
SELECT Return_Status AS raw_status,
       CASE WHEN contains(lower(Return_Status), 'return') THEN 'Returned' ELSE 'Not Returned' END AS default_status,
       CASE WHEN contains(lower(Return_Status), 'return')
                 AND NOT starts_with(ltrim(lower(Return_Status), ' '), 'not ')
                 AND NOT starts_with(ltrim(lower(Return_Status), ' '), 'no ')
            THEN 'Returned' ELSE 'Not Returned' END AS negation_aware_status,
       count(*) AS rows
FROM sales_log GROUP BY Return_Status"""
