"""Jobs for buyers and planners: growth effects, demand, reorders, vehicle fitment and bundles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions import rules, text_key
from salesmart.jobs.clean import product_dimension
from salesmart.jobs.inputs import MartInputs
from salesmart.operators.joins import materialize
from salesmart.operators.kpis import MONEY
from salesmart.plans.cleaning import clean_sales_columns
from salesmart.sources.raw import SALES_COLUMNS

#: Open-ended year ranges end here.
LAST_MODEL_YEAR = 2025


def revenue_bridge_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each year's revenue change as volume, price and product-mix effects.

    Volume is the change in units at last year's average revenue per unit. Price is the change in
    revenue per unit of the products sold in both years, at this year's units. Mix is the rest.
    """
    fact = MartInputs(spark, base_dir).fact.where("Units_Sold IS NOT NULL AND Discount_revenue IS NOT NULL")
    sold = materialize(fact.groupBy("year", text_key("Product_ID").alias("product")).agg(
        F.sum("Units_Sold").alias("units"), F.sum("Discount_revenue").cast(MONEY).alias("revenue")))
    before = sold.select((F.col("year") + 1).alias("year"), "product", F.col("units").alias("units_ly"),
                         F.col("revenue").alias("revenue_ly"))
    unit_price = lambda revenue, units: F.col(revenue).cast("double") / F.col(units)
    price = sold.where("units <> 0").join(before.where("units_ly <> 0"), ["year", "product"]).groupBy("year").agg(
        F.sum((unit_price("revenue", "units") - unit_price("revenue_ly", "units_ly")) * F.col("units")).alias("price_effect"))
    now = sold.groupBy("year").agg(F.sum("units").alias("units"), F.sum("revenue").cast(MONEY).alias("revenue"))
    prior = now.select((F.col("year") + 1).alias("year"), F.col("units").alias("units_ly"), F.col("revenue").alias("revenue_ly"))
    volume = F.try_divide((F.col("units") - F.col("units_ly")) * F.col("revenue_ly").cast("double"), F.col("units_ly"))
    bridge = now.join(prior, "year").join(price, "year", "left").withColumns({
        "volume_effect": volume, "price_effect": F.coalesce("price_effect", F.lit(0.0))})
    change = (F.col("revenue") - F.col("revenue_ly")).cast("double")
    return bridge.select("year", "revenue", "revenue_ly", "volume_effect", "price_effect",
                         (change - F.col("volume_effect") - F.col("price_effect")).alias("mix_effect"))


def forecast_lines(fact: DataFrame, year: int, months: int = 6) -> DataFrame:
    """Expected order lines per category in the first ``months`` of ``year``, from the years before.

    Total lines follow a straight trend of the yearly level, times the month's season. Categories
    share them as in the last two years: a trend for each one would follow chance in small categories.
    """
    counts = materialize(fact.where(F.col("year") < year).groupBy("year", F.month("Date").alias("month_number"), "Category").count())
    middle = F.col("year") - year + 0.5
    trend = counts.groupBy("year").agg((F.sum("count") / 12).alias("level")).agg(
        F.regr_slope("level", middle), F.regr_intercept("level", middle), F.avg("level"), F.count("level"), F.sum(middle)).first()
    slope, start, mean, years, middles = trend
    if slope is None:  # a single year has no trend
        slope, start = 0.0, mean or 0.0
    place = (F.col("month_number") - 6.5) / 12  # in years from the middle of the year
    expected = F.lit(years * start) + slope * (F.lit(middles or 0.0) + years * place)  # by the trend, over all years
    season = counts.groupBy("month_number").agg(F.sum("count").alias("lines")).select(
        "month_number", (F.col("lines") / expected * (F.lit(start) + slope * (place + 0.5))).alias("total"))
    recent = F.when(F.col("year") >= year - 2, F.col("count")).otherwise(0)
    shares = counts.groupBy("Category").agg(F.sum(recent).alias("recent"))
    all_recent = shares.agg(F.sum("recent")).first()[0]
    cells = shares.withColumn("month_number", F.explode(F.sequence(F.lit(1), F.lit(months)))).join(season, "month_number", "left")
    lines = F.greatest(F.lit(0.0), F.coalesce(F.try_divide("recent", F.lit(all_recent)) * F.col("total"), F.lit(0.0)))
    return cells.select(F.lit(year).alias("year"), "month_number", "Category", lines.alias("lines_forecast"))


def demand_forecast_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast of monthly order lines per category for the half year after the sales fact ends."""
    return forecast_lines(MartInputs(spark, base_dir).fact, max(rules.FACT_YEARS) + 1)


def reorder_plan(spark: SparkSession, base_dir: str, as_of: str = "2025-06-30", cover_days: int = 90) -> DataFrame:
    """Products whose stock doesn't cover ``cover_days`` at the sales of the last year, with what to order.

    Sales lines that were landed again count once.
    """
    m = MartInputs(spark, base_dir)
    lines = clean_sales_columns(m.raw_sales.dropDuplicates(list(SALES_COLUMNS)))
    recent = lines.where(F.col("Order_Date").between(F.date_sub(F.lit(as_of).cast("date"), 364), F.lit(as_of).cast("date")))
    sold = recent.groupBy(text_key("Product_ID").alias("_key")).agg(F.sum("Units_Sold").cast("bigint").alias("units_sold"))
    products = product_dimension(spark, base_dir, publish=False).where("Discontinued = 'False' AND Stock_Level IS NOT NULL")
    needed = F.floor((F.col("units_sold") * cover_days + 364) / 365)
    short = (products.withColumn("_key", text_key("Product_ID")).join(sold, "_key").where("units_sold > 0")
             .withColumn("reorder_units", (needed - F.col("Stock_Level")).cast("bigint")).where("reorder_units > 0"))
    return short.select("Supplier_Code", "Product_ID", "Stock_Level", "units_sold", "reorder_units",
                        (F.col("reorder_units") * F.col("Cost_Price_USD")).cast("decimal(38,2)").alias("reorder_cost"))


def vehicle_fitment_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which parts fit each car model and build year; a universal part has one row without a year.

    Understands ``1999``, ``1999-2002``, ``1999-02``, ``2005+`` and ``2005-Present``; other texts give no row.
    """
    text = F.lower(F.translate(F.regexp_replace("Year_Compatibility", " ", ""), "–—", "--"))
    first = F.regexp_extract(text, "^([0-9]{4})", 1).try_cast("int")
    end = F.regexp_extract(text, "^[0-9]{4}-([0-9]{4}|[0-9]{2})$", 1)
    short_end = first + F.pmod(end.try_cast("int") - first, F.lit(100))
    last = (F.when(text.rlike("^[0-9]{4}$"), first).when(F.length(end) == 4, end.try_cast("int")).when(F.length(end) == 2, short_end)
            .when(text.rlike(r"^[0-9]{4}(\+|-present)$"), F.lit(LAST_MODEL_YEAR)))
    years = F.when(text == "universal", F.array(F.lit(None).cast("int"))).when(last >= first, F.sequence(first, last))
    return product_dimension(spark, base_dir, publish=False).select(
        "Car_Model", F.explode(years).alias("model_year"), "Product_ID", "Category", "Sales_Price_USD",
        F.coalesce(F.col("Stock_Level") > 0, F.lit(False)).alias("in_stock"))


def products_bought_together(spark: SparkSession, base_dir: str, least_orders: int = 2) -> DataFrame:
    """Pairs of products that share orders more often than chance (lift above 1).

    Pairs are formed within an order only, so their number follows the orders' sizes.
    """
    products = product_dimension(spark, base_dir, publish=False).select(text_key("Product_ID").alias("_key"), "Product_ID")
    lines = MartInputs(spark, base_dir).raw_sales.select(text_key("Order_ID").alias("order"), text_key("Product_ID").alias("_key"))
    baskets = materialize(lines.where("trim(order) <> ''").distinct().join(products, "_key").select("order", "Product_ID"))
    held = baskets.groupBy("Product_ID").agg(F.count(F.lit(1)).alias("orders"))
    total = baskets.select("order").distinct().count()
    one, other = baskets.toDF("order", "product_a"), baskets.toDF("order", "product_b")
    pairs = (one.join(other, "order").where("product_a < product_b").groupBy("product_a", "product_b")
             .agg(F.count(F.lit(1)).alias("orders_together")).where(F.col("orders_together") >= least_orders))
    counted = pairs.join(held.toDF("product_a", "orders_a"), "product_a").join(held.toDF("product_b", "orders_b"), "product_b")
    together = F.col("orders_together")
    return counted.where(together * total > F.col("orders_a") * F.col("orders_b")).select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b",
        (together * F.lit(float(total)) / (F.col("orders_a") * F.col("orders_b"))).alias("lift"),
        (together / F.col("orders_a")).alias("share_a"), (together / F.col("orders_b")).alias("share_b"))
