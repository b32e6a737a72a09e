"""Jobs that explain the numbers: what discounts bring, implausible amounts, lasting changes of revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions import month_key, text_key
from salesmart.jobs.clean import UPSERT_PRODUCT_DIMENSION_SQL, product_dimension
from salesmart.jobs import reference_sql as ref
from salesmart.jobs.inputs import MartInputs
from salesmart.operators.effects import adjusted_effect
from salesmart.operators.joins import materialize
from salesmart.operators.levels import levels
from salesmart.operators.outliers import outlying_values


def discount_effect_on_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many more units a line has when the discount is higher, per category.

    ``effect`` is apart from what product, month and customer type explain: 0.5 means about 5 % more
    units for 10 points more discount.
    """
    fact = MartInputs(spark, base_dir).fact.where("Units_Sold >= 1")
    effects = adjusted_effect(fact, "Category", F.log("Units_Sold"), F.coalesce("Applied_Discount", F.lit(0)), text_key("Product_ID"),
                              [month_key("Date"), text_key("Customer_Type")])
    return effects.select("Category", "lines", "effect", "std_error")


def amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct price, cost, quantity and shipping cost of a product, with its number of ``rows``.

    Sales lines take the product's id and category from the product dimension; both are NULL for
    products that it doesn't have.
    """
    products = materialize(product_dimension(spark, base_dir, publish=False).select(
        text_key("Product_ID").alias("_key"), "Product_ID", "Category", "Sales_Price_USD", "Cost_Price_USD"))

    def measures(**columns: str) -> Column:
        return F.inline(F.array(*[F.struct(F.lit(name).alias("measure"), F.col(column).cast("decimal(18,2)").alias("value"))
                                  for name, column in columns.items()]))

    listed = products.select("Category", "Product_ID", measures(price="Sales_Price_USD", cost="Cost_Price_USD")).withColumn("rows", F.lit(1).cast("long"))
    sold = MartInputs(spark, base_dir).typed_sales.select(text_key("Product_ID").alias("_key"), measures(units="Units_Sold", shipping="Shipping_Cost_USD"))
    sold = sold.where("value > 0").groupBy("_key", "measure", "value").agg(F.count(F.lit(1)).alias("rows")).join(products, "_key", "left")
    return listed.unionByName(sold.select(listed.columns)).groupBy("measure", "Category", "Product_ID", "value").agg(F.sum("rows").alias("rows"))


def outlying_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prices, costs, quantities and shipping costs far from what is usual in their category."""
    found = outlying_values(materialize(amounts(spark, base_dir)), ["measure", "Category"], "value", "rows")
    return found.select("measure", "Category", "Product_ID", "value", "rows", "typical_value", "score")


def monthly_series(spark: SparkSession, base_dir: str) -> tuple[DataFrame, int]:
    """Revenue after discount of every month of the fact, per category and country, and the first month's number."""
    fact = MartInputs(spark, base_dir).fact
    sums = materialize(fact.groupBy("Category", "Country", (F.year("Date") * 12 + F.month("Date") - 1).alias("number")).agg(
        F.coalesce(F.sum("Discount_revenue"), F.lit(0)).cast("double").alias("revenue")))
    first, last = sums.agg(F.coalesce(F.min("number"), F.lit(0)), F.coalesce(F.max("number"), F.lit(0))).first()
    months = F.map_from_entries(F.collect_list(F.struct("number", "revenue")))
    series = F.transform(F.sequence(F.lit(first), F.lit(last)), lambda number: F.coalesce(F.try_element_at("months", number), F.lit(0.0)))
    return sums.groupBy("Category", "Country").agg(months.alias("months")).select("Category", "Country", series.alias("revenue")), first


def revenue_level_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The levels that a category's monthly revenue in a country kept for at least three months.

    ``change`` is the step from the level before. See ``operators.levels`` for where a series is cut.
    """
    series, first = monthly_series(spark, base_dir)
    found = series.select("Category", "Country", levels(F.col("revenue")).alias("levels"))
    rows = found.select("Category", "Country", "levels", F.posexplode("levels").alias("at", "level"))
    month = lambda number: F.format_string("%04d-%02d", F.floor((number + first) / 12), (number + first) % 12 + 1)
    mean = F.col("level.mean")
    return rows.select("Category", "Country", month(F.col("level.start")).alias("first_month"),
                       month(F.col("level.start") + F.col("level.size") - 1).alias("last_month"), mean.alias("mean_revenue"),
                       (mean - F.get("levels", F.col("at") - 1)["mean"]).alias("change"))


OUTLYING_AMOUNTS_SQL = f"""WITH {ref.CLEAN_SALES_CTES},
products AS ({UPSERT_PRODUCT_DIMENSION_SQL}),
sold AS (
    SELECT p.Category, p.Product_ID, s.Units_Sold, s.Shipping_Cost_USD
    FROM clean_sales s LEFT JOIN products p ON lower(rtrim(s.Product_ID, ' ')) = lower(rtrim(p.Product_ID, ' '))
),
amounts AS (
    SELECT 'price' AS measure, Category, Product_ID, CAST(Sales_Price_USD AS DECIMAL(18,2)) AS value FROM products
    UNION ALL SELECT 'cost', Category, Product_ID, CAST(Cost_Price_USD AS DECIMAL(18,2)) FROM products
    UNION ALL SELECT 'units', Category, Product_ID, CAST(Units_Sold AS DECIMAL(18,2)) FROM sold
    UNION ALL SELECT 'shipping', Category, Product_ID, CAST(Shipping_Cost_USD AS DECIMAL(18,2)) FROM sold
),
logs AS (
    SELECT *, ln(CAST(value AS DOUBLE)) AS log, median(ln(CAST(value AS DOUBLE))) OVER (PARTITION BY measure, Category) AS m
    FROM amounts WHERE value > 0
),
usual AS (SELECT *, median(abs(log - m)) OVER (PARTITION BY measure, Category) AS d FROM logs)
SELECT measure, Category, Product_ID, value, count(*) AS rows, exp(any_value(m)) AS typical_value,
       0.6745 * abs(any_value(log) - any_value(m)) / any_value(d) AS score
FROM usual WHERE d > 0 AND 0.6745 * abs(log - m) / d > 3.5
GROUP BY measure, Category, Product_ID, value"""
