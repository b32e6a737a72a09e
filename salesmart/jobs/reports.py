"""Report jobs over the sales fact and the clean sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions import normalize_return_status, text_key
from salesmart.jobs import clean
from salesmart.jobs import reference_sql as ref
from salesmart.jobs.clean import product_dimension
from salesmart.jobs.inputs import MartInputs
from salesmart.operators import kpis
from salesmart.operators.hotspots import concentrated_groups
from salesmart.operators.joins import materialize
from salesmart.plans.cleaning import clean_sales_columns


def top_products_by_revenue_per_year(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest revenue after discount in each year.

    Products are aggregated first; the per-year ranking then keeps only the top rows of
    each partition before its shuffle, so no year travels whole.
    """
    rows = kpis.add_kpi_inputs(MartInputs(spark, base_dir).fact).where(F.col("Product_ID").isNotNull())
    per_product = rows.groupBy("year", "Product_ID").agg(
        F.min("Product_Name").alias("Product_Name"),
        F.sum("_rev").cast(kpis.MONEY).alias("revenue"),
        F.sum("Units_Sold").cast("bigint").alias("units"),
        kpis.distinct_orders().alias("orders"),
    )
    w = Window.partitionBy("year").orderBy(F.col("revenue").desc_nulls_last(), F.col("Product_ID").asc())
    ranked = per_product.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("year", "rank", "Product_ID", "Product_Name", "revenue", "units", "orders")


def category_revenue_share_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each category's share of its year's revenue after discount."""
    fact = MartInputs(spark, base_dir).fact
    per_cat = materialize(fact.groupBy("year", "Category").agg(F.sum("Discount_revenue").cast(kpis.MONEY).alias("revenue")))
    per_year = per_cat.groupBy("year").agg(F.sum("revenue").cast(kpis.MONEY).alias("year_revenue"))
    out = per_cat.join(per_year, "year", "left")
    return out.select("year", "Category", "revenue", "year_revenue",
                      kpis.ratio(F.col("revenue"), F.col("year_revenue")).alias("share"))


def discount_given_by_band_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Discount money given away per band and month, with the mean applied rate."""
    fact = MartInputs(spark, base_dir).fact
    return fact.groupBy("year", F.month("Date").alias("month_number"), "Discount_Band").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("revenue").cast("decimal(38,2)").alias("list_revenue"),
        F.sum(F.col("revenue") - F.col("Discount_revenue")).cast(kpis.MONEY).alias("discount_amount"),
        F.avg(F.col("Applied_Discount").cast("double")).alias("avg_applied"),
    )


def loss_making_lines_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products sold at a negative unit contribution after discount, with the loss incurred."""
    rows = kpis.add_kpi_inputs(MartInputs(spark, base_dir).fact).where(F.col("_contribution") < 0)
    return rows.groupBy("year", "Product_ID").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("Units_Sold").cast("bigint").alias("units"),
        # decimal(27,8) times an int stays exact; wider operands would be rounded per term.
        F.sum(F.col("_contribution").cast("decimal(27,8)") * F.col("Units_Sold")).cast(kpis.MONEY).alias("loss"),
        F.min("_contribution").cast(kpis.MONEY).alias("worst_contribution"),
    )


def units_by_product_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units, lines and revenue per product and month (sales velocity)."""
    fact = MartInputs(spark, base_dir).fact
    return fact.groupBy("year", F.month("Date").alias("month_number"), "Product_ID").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("Units_Sold").cast("bigint").alias("units"),
        F.sum("Discount_revenue").cast(kpis.MONEY).alias("revenue"),
    )


def product_sales_span(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last sale, orders, units and active months per product."""
    fact = MartInputs(spark, base_dir).fact.where(F.col("Product_ID").isNotNull())
    keyed = fact.withColumn("_order_key", text_key("Order_ID"))
    return keyed.groupBy("Product_ID").agg(
        F.min("Date").alias("first_sale"),
        F.max("Date").alias("last_sale"),
        kpis.distinct_orders().alias("orders"),
        F.sum("Units_Sold").cast("bigint").alias("units"),
        F.count_distinct(F.year("Date"), F.month("Date")).alias("active_months"),
    )


def revenue_year_to_date_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year-to-date revenue after discount and units per day.

    Days are aggregated first, so the running window sorts at most one row per day of a year.
    """
    fact = MartInputs(spark, base_dir).fact
    daily = fact.groupBy("Date").agg(
        F.sum("Discount_revenue").cast(kpis.MONEY).alias("revenue"),
        F.sum("Units_Sold").cast("bigint").alias("_units"))
    w = Window.partitionBy(F.year("Date")).orderBy("Date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("Date", "revenue",
                        F.sum("revenue").over(w).cast(kpis.MONEY).alias("ytd_revenue"),
                        F.sum("_units").over(w).cast("bigint").alias("ytd_units"))


def discontinued_products_still_selling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Discontinued products that still sold after their last update."""
    m = MartInputs(spark, base_dir)
    dim = product_dimension(spark, base_dir, publish=False)
    stopped = dim.where((F.col("Discontinued") == "True") & F.col("Last_Updated").isNotNull()).select(
        F.col("Product_ID").alias("_dim_id"), text_key("Product_ID").alias("_key"), "Last_Updated")
    sales = m.fact.select(text_key("Product_ID").alias("_key"), "Date", "Units_Sold")
    joined = sales.join(stopped, "_key") \
        .where(F.col("Date") > F.col("Last_Updated"))
    return joined.groupBy("_dim_id", "Last_Updated").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("Units_Sold").cast("bigint").alias("units"),
        F.max("Date").alias("last_sale"),
    ).select(F.col("_dim_id").alias("Product_ID"), "Last_Updated", "lines", "units", "last_sale")


def return_rate_by_country_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of order lines marked returned per destination country and year."""
    s = MartInputs(spark, base_dir).dated_sales
    agg = s.groupBy(F.year("Order_Date").alias("year"), "Country").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("Return_Status") == "Returned").alias("returned"))
    return agg.withColumn("return_rate", kpis.ratio(F.col("returned"), F.col("lines")))


#: What may set groups of returned lines apart.
RETURN_FACTORS = ("Country", "Customer_Type", "Payment_Method", "Agent", "Brand", "Category")


def return_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sales line with its ``RETURN_FACTORS``, and whether it was ``returned``.

    "Not returned" and "No return" count as not returned here. Lines of unknown products have no brand and category.
    """
    m = MartInputs(spark, base_dir)
    status = normalize_return_status("Return_Status", negations=("not", "no"))
    sales = clean_sales_columns(m.raw_sales.withColumn("returned", status == "Returned"), keep=("returned",))
    products = product_dimension(spark, base_dir, publish=False).select(text_key("Product_ID").alias("_key"), "Brand", "Category")
    return sales.withColumn("_key", text_key("Product_ID")).join(products, "_key", "left").select(*RETURN_FACTORS, "returned")


def return_hotspots(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 combinations of up to three factors with most returned lines above the overall rate."""
    return concentrated_groups(return_factors(spark, base_dir), RETURN_FACTORS, F.col("returned"))


def shipping_cost_by_country_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shipping cost totals and averages per destination country and month."""
    s = MartInputs(spark, base_dir).dated_sales
    agg = s.groupBy(F.year("Order_Date").alias("year"), F.month("Order_Date").alias("month_number"),
                    "Country").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("Shipping_Cost_USD").alias("priced_lines"),
        F.sum("Shipping_Cost_USD").cast("decimal(38,2)").alias("shipping_total"))
    return agg.withColumn("shipping_avg", kpis.ratio(F.col("shipping_total"), F.col("priced_lines")))


def agent_activity_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, lines, units and mean review score per sales agent and year."""
    s = MartInputs(spark, base_dir).scored_sales.select(
        F.year("Order_Date").alias("year"), "Agent", text_key("Order_ID").alias("_order_key"), "Units_Sold", "Review_Score")
    measures = [F.count(F.lit(1)).alias("lines"), F.sum("Units_Sold").cast("bigint").alias("units"),
                F.avg("Review_Score").alias("mean_review")]
    return kpis.measures_with_orders(s, ["year", "Agent"], measures).select("year", "Agent", "orders", "lines", "units", "mean_review")


def payment_method_mix_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders per payment method and year, with each method's share of the year's orders.

    One rollup pass counts distinct orders per (year, method) and per year; an order with
    lines under two methods counts under each method but once in its year.
    """
    s = MartInputs(spark, base_dir).dated_sales.select(
        F.year("Order_Date").alias("year"), "Payment_Method", text_key("Order_ID").alias("_order_key"))
    counts = s.rollup("year", "Payment_Method").agg(
        kpis.distinct_orders().alias("orders"), F.grouping_id().alias("_gid"))
    per_method = counts.where(F.col("_gid") == 0).drop("_gid")
    per_year = counts.where(F.col("_gid") == 1).select("year", F.col("orders").alias("year_orders"))
    return per_method.join(per_year, "year", "left").select(
        "year", "Payment_Method", "orders", "year_orders",
        kpis.ratio(F.col("orders"), F.col("year_orders")).alias("share"))


def customs_invoice_status_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines cleared by customs, with approved invoices, and with both, per month."""
    s = MartInputs(spark, base_dir).dated_sales
    customs, invoice = F.col("Customs_Clearance") == "Yes", F.col("Invoice_Approved") == "Yes"
    return s.groupBy(F.year("Order_Date").alias("year"), F.month("Order_Date").alias("month_number")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(customs).alias("customs_yes"),
        F.count_if(invoice).alias("invoice_yes"),
        F.count_if(customs & invoice).alias("both_yes"))


def order_size_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, lines and units per order and share of multi-line orders, per year.

    An order belongs to the year of its earliest order date. Orders are aggregated first
    (map-side), so a very large order costs one row per task in the shuffle.
    """
    s = MartInputs(spark, base_dir).dated_sales.withColumn("_order_key", text_key("Order_ID")) \
        .where(F.col("_order_key").isNotNull())
    orders = s.groupBy("_order_key").agg(
        F.min("Order_Date").alias("_first"), F.count(F.lit(1)).alias("_lines"),
        F.sum("Units_Sold").alias("_units"))
    per_year = orders.groupBy(F.year("_first").alias("year")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("_lines").alias("_lines"),
        F.sum("_units").alias("_units"), F.count_if(F.col("_lines") > 1).alias("_multi"))
    return per_year.select(
        "year", "orders",
        kpis.ratio(F.col("_lines"), F.col("orders")).alias("lines_per_order"),
        kpis.ratio(F.col("_units"), F.col("orders")).alias("units_per_order"),
        kpis.ratio(F.col("_multi"), F.col("orders")).alias("multi_line_share"))


def review_score_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean cleaned review score per product category and year."""
    m = MartInputs(spark, base_dir)
    s = m.scored_sales.select(
        F.year("Order_Date").alias("year"), "Review_Score",
                             text_key("Product_ID").alias("_key"))
    products = m.clean_inventory.select(text_key("Product_ID").alias("_key"), "Category")
    joined = s.join(products, "_key", "left")
    return joined.groupBy("year", "Category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("Review_Score").alias("scored"),
        F.avg("Review_Score").alias("mean_review"))


def sales_by_seasonal_event(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales under each seasonal event against the same months and customer types a year earlier.

    A month and customer type has one policy and so one event at most. The first year has nothing
    to compare with and is left out.
    """
    m = MartInputs(spark, base_dir)
    cells = materialize(m.fact.groupBy("year", F.month("Date").alias("month"), text_key("Customer_Type").alias("_cat_key")).agg(
        F.sum("Units_Sold").alias("units"), F.sum("Discount_revenue").cast(kpis.MONEY).alias("revenue"),
        F.sum(F.col("revenue") - F.col("Discount_revenue")).cast(kpis.MONEY).alias("discount_given")))
    first_year = cells.agg(F.min("year")).first()[0]
    before = cells.select((F.col("year") + 1).alias("_year"), F.col("month").alias("_month"), F.col("_cat_key").alias("_type"),
                          F.col("revenue").alias("revenue_ly"))
    same = ((F.col("year") == F.col("_year")) & (F.col("month") == F.col("_month")) & F.col("_cat_key").eqNullSafe(F.col("_type")))
    events = m.policies.select("Effective_Month", "_cat_key", "Seasonal_Event")
    known = (cells.where(F.col("year") > F.lit(first_year)).join(before, same, "left")
             .withColumn("Effective_Month", F.format_string("%04d-%02d", "year", "month"))
             .join(events, ["Effective_Month", "_cat_key"], "left"))
    totals = known.groupBy("Seasonal_Event").agg(
        F.count(F.lit(1)).alias("cells"), F.sum("units").alias("units"),
        *[F.sum(name).cast(kpis.MONEY).alias(name) for name in ("revenue", "discount_given", "revenue_ly")])
    return totals.withColumn("revenue_yoy", kpis.ratio(F.col("revenue") - F.col("revenue_ly"), F.col("revenue_ly")))


# Reference SQL of the jobs above (DuckDB dialect, over the raw tables as views).
TOP_PRODUCTS_BY_REVENUE_PER_YEAR_SQL = f"""WITH {ref.KPI_ROW_CTES},
per_product AS (
    SELECT year, Product_ID, min(Product_Name) AS Product_Name, CAST(sum(_rev) AS DECIMAL(38,6)) AS revenue,
           CAST(sum(Units_Sold) AS BIGINT) AS units,
           CAST(count(DISTINCT _ok) + max(CASE WHEN _ok IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS orders
    FROM kpi_rows WHERE Product_ID IS NOT NULL GROUP BY year, Product_ID
)
SELECT year, CAST(rank AS INTEGER) AS rank, Product_ID, Product_Name, revenue, units, orders FROM (
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY revenue DESC NULLS LAST, Product_ID) AS rank
    FROM per_product) WHERE rank <= 10"""

CATEGORY_REVENUE_SHARE_BY_YEAR_SQL = f"""WITH {ref.FACT_CTES},
per_cat AS (SELECT year, Category, CAST(sum(Discount_revenue) AS DECIMAL(38,6)) AS revenue FROM fact GROUP BY ALL),
per_year AS (SELECT year, CAST(sum(revenue) AS DECIMAL(38,6)) AS year_revenue FROM per_cat GROUP BY year)
SELECT c.year, c.Category, c.revenue, y.year_revenue, {ref.ratio('c.revenue', 'y.year_revenue')} AS share
FROM per_cat c JOIN per_year y ON c.year = y.year"""

DISCOUNT_GIVEN_BY_BAND_MONTH_SQL = f"""WITH {ref.FACT_CTES}
SELECT year, CAST(month(Date) AS INTEGER) AS month_number, Discount_Band, count(*) AS lines,
       CAST(sum(revenue) AS DECIMAL(38,2)) AS list_revenue,
       CAST(sum(revenue - Discount_revenue) AS DECIMAL(38,6)) AS discount_amount,
       avg(CAST(Applied_Discount AS DOUBLE)) AS avg_applied
FROM fact GROUP BY ALL"""

LOSS_MAKING_LINES_BY_PRODUCT_SQL = f"""WITH {ref.KPI_ROW_CTES}
SELECT year, Product_ID, count(*) AS lines, CAST(sum(Units_Sold) AS BIGINT) AS units,
       CAST(sum(_contrib * Units_Sold) AS DECIMAL(38,6)) AS loss,
       CAST(min(_contrib) AS DECIMAL(38,6)) AS worst_contribution
FROM kpi_rows WHERE _contrib < 0 GROUP BY ALL"""

UNITS_BY_PRODUCT_MONTH_SQL = f"""WITH {ref.FACT_CTES}
SELECT year, CAST(month(Date) AS INTEGER) AS month_number, Product_ID, count(*) AS lines,
       CAST(sum(Units_Sold) AS BIGINT) AS units, CAST(sum(Discount_revenue) AS DECIMAL(38,6)) AS revenue
FROM fact GROUP BY ALL"""

PRODUCT_SALES_SPAN_SQL = f"""WITH {ref.KPI_ROW_CTES}
SELECT Product_ID, min(Date) AS first_sale, max(Date) AS last_sale,
       CAST(count(DISTINCT _ok) + max(CASE WHEN _ok IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS orders,
       CAST(sum(Units_Sold) AS BIGINT) AS units, count(DISTINCT strftime(Date, '%Y-%m')) AS active_months
FROM kpi_rows WHERE Product_ID IS NOT NULL GROUP BY Product_ID"""

REVENUE_YEAR_TO_DATE_DAILY_SQL = f"""WITH {ref.FACT_CTES},
daily AS (SELECT Date, CAST(sum(Discount_revenue) AS DECIMAL(38,6)) AS revenue, sum(Units_Sold) AS units
          FROM fact GROUP BY Date)
SELECT Date, revenue,
       CAST(sum(revenue) OVER (PARTITION BY year(Date) ORDER BY Date) AS DECIMAL(38,6)) AS ytd_revenue,
       CAST(sum(units) OVER (PARTITION BY year(Date) ORDER BY Date) AS BIGINT) AS ytd_units
FROM daily"""

_DATED_SALES = f"{ref.CLEAN_SALES_CTES}, dated AS (SELECT * FROM clean_sales WHERE Order_Date IS NOT NULL)"

RETURN_RATE_BY_COUNTRY_YEAR_SQL = f"""WITH {_DATED_SALES}
SELECT CAST(year(Order_Date) AS INTEGER) AS year, Country, count(*) AS lines,
       count(*) FILTER (WHERE Return_Status = 'Returned') AS returned,
       {ref.ratio("count(*) FILTER (WHERE Return_Status = 'Returned')", 'count(*)')} AS return_rate
FROM dated GROUP BY ALL"""

SHIPPING_COST_BY_COUNTRY_MONTH_SQL = f"""WITH {_DATED_SALES}
SELECT CAST(year(Order_Date) AS INTEGER) AS year, CAST(month(Order_Date) AS INTEGER) AS month_number, Country,
       count(*) AS lines, count(Shipping_Cost_USD) AS priced_lines,
       CAST(sum(Shipping_Cost_USD) AS DECIMAL(38,2)) AS shipping_total,
       {ref.ratio('sum(Shipping_Cost_USD)', 'count(Shipping_Cost_USD)')} AS shipping_avg
FROM dated GROUP BY ALL"""

AGENT_ACTIVITY_BY_YEAR_SQL = f"""WITH {_DATED_SALES}
SELECT CAST(year(Order_Date) AS INTEGER) AS year, Agent,
       CAST(count(DISTINCT lower(rtrim(Order_ID, ' '))) + max(CASE WHEN Order_ID IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS orders,
       count(*) AS lines, CAST(sum(Units_Sold) AS BIGINT) AS units, avg(Review_Score) AS mean_review
FROM dated GROUP BY ALL"""

PAYMENT_METHOD_MIX_BY_YEAR_SQL = f"""WITH {_DATED_SALES},
k AS (SELECT CAST(year(Order_Date) AS INTEGER) AS year, Payment_Method, lower(rtrim(Order_ID, ' ')) AS _ok FROM dated),
m AS (SELECT year, Payment_Method,
             CAST(count(DISTINCT _ok) + max(CASE WHEN _ok IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS orders
      FROM k GROUP BY ALL),
y AS (SELECT year, CAST(count(DISTINCT _ok) + max(CASE WHEN _ok IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS year_orders
      FROM k GROUP BY year)
SELECT m.year, m.Payment_Method, m.orders, y.year_orders, {ref.ratio('m.orders', 'y.year_orders')} AS share
FROM m JOIN y ON m.year = y.year"""

CUSTOMS_INVOICE_STATUS_BY_MONTH_SQL = f"""WITH {_DATED_SALES}
SELECT CAST(year(Order_Date) AS INTEGER) AS year, CAST(month(Order_Date) AS INTEGER) AS month_number, count(*) AS lines,
       count(*) FILTER (WHERE Customs_Clearance = 'Yes') AS customs_yes,
       count(*) FILTER (WHERE Invoice_Approved = 'Yes') AS invoice_yes,
       count(*) FILTER (WHERE Customs_Clearance = 'Yes' AND Invoice_Approved = 'Yes') AS both_yes
FROM dated GROUP BY ALL"""

ORDER_SIZE_BY_YEAR_SQL = f"""WITH {_DATED_SALES},
o AS (SELECT lower(rtrim(Order_ID, ' ')) AS _ok, min(Order_Date) AS first_date, count(*) AS lines,
             sum(Units_Sold) AS units
      FROM dated WHERE Order_ID IS NOT NULL GROUP BY 1)
SELECT CAST(year(first_date) AS INTEGER) AS year, count(*) AS orders,
       {ref.ratio('sum(lines)', 'count(*)')} AS lines_per_order,
       {ref.ratio('sum(units)', 'count(*)')} AS units_per_order,
       {ref.ratio('count(*) FILTER (WHERE lines > 1)', 'count(*)')} AS multi_line_share
FROM o GROUP BY 1"""

REVIEW_SCORE_BY_CATEGORY_SQL = f"""WITH {_DATED_SALES}, {ref.CLEAN_INVENTORY_CTES}
SELECT CAST(year(s.Order_Date) AS INTEGER) AS year, p.Category, count(*) AS lines,
       count(s.Review_Score) AS scored, avg(s.Review_Score) AS mean_review
FROM dated s LEFT JOIN clean_inventory p ON lower(rtrim(s.Product_ID, ' ')) = lower(rtrim(p.Product_ID, ' '))
GROUP BY ALL"""

DISCONTINUED_PRODUCTS_STILL_SELLING_SQL = f"""WITH {ref.FACT_CTES},
dim AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY lower(rtrim(Product_ID, ' ')) ORDER BY {clean._DIM_ORDER}) AS _rn
        FROM clean_inventory WHERE Product_ID IS NOT NULL) WHERE _rn = 1
),
stopped AS (SELECT Product_ID, Last_Updated FROM dim WHERE Discontinued = 'True' AND Last_Updated IS NOT NULL)
SELECT d.Product_ID, d.Last_Updated, count(*) AS lines, CAST(sum(f.Units_Sold) AS BIGINT) AS units,
       max(f.Date) AS last_sale
FROM fact f JOIN stopped d ON lower(rtrim(f.Product_ID, ' ')) = lower(rtrim(d.Product_ID, ' '))
WHERE f.Date > d.Last_Updated GROUP BY d.Product_ID, d.Last_Updated"""

MONTHLY_REVENUE_BY_CATEGORY_SQL = f"""WITH {ref.FACT_CTES}
SELECT year, CAST(month(Date) AS INTEGER) AS month_number, Category, count(*) AS lines,
       CAST(sum(Units_Sold) AS BIGINT) AS units, CAST(sum(Discount_revenue) AS DECIMAL(38,6)) AS revenue
FROM fact GROUP BY ALL"""

SALES_BY_SEASONAL_EVENT_SQL = f"""WITH {ref.FACT_CTES},
events AS (
    SELECT Effective_Month, _k, max(Seasonal_Event) AS Seasonal_Event
    FROM (SELECT *, rank() OVER (PARTITION BY Effective_Month, _k
                                 ORDER BY Date_Approved DESC NULLS LAST, Promo_Discount DESC NULLS LAST,
                                          Standard_Discount DESC NULLS LAST, Min_Discount DESC NULLS LAST,
                                          Max_Discount DESC NULLS LAST) AS _place FROM policy_ranked)
    WHERE _place = 1 GROUP BY 1, 2
),
cells AS (
    SELECT date_trunc('month', Date) AS _month, lower(rtrim(Customer_Type, ' ')) AS _type, sum(Units_Sold) AS units,
           sum(Discount_revenue) AS revenue, sum(revenue - Discount_revenue) AS discount_given
    FROM fact GROUP BY 1, 2
),
totals AS (
    SELECT e.Seasonal_Event, count(*) AS cells, CAST(sum(c.units) AS BIGINT) AS units, sum(c.revenue) AS revenue,
           sum(c.discount_given) AS discount_given, sum(p.revenue) AS revenue_ly
    FROM cells c
    LEFT JOIN cells p ON p._month = c._month - INTERVAL 1 YEAR AND p._type IS NOT DISTINCT FROM c._type
    LEFT JOIN events e ON e.Effective_Month = strftime(c._month, '%Y-%m') AND e._k = c._type
    WHERE year(c._month) > (SELECT min(year) FROM fact) GROUP BY 1
)
SELECT *, {ref.ratio('revenue - revenue_ly', 'revenue_ly')} AS revenue_yoy FROM totals"""

REFERENCE_CASES = {
    "sales_by_seasonal_event": (sales_by_seasonal_event, SALES_BY_SEASONAL_EVENT_SQL),
    "top_products_by_revenue_per_year": (top_products_by_revenue_per_year, TOP_PRODUCTS_BY_REVENUE_PER_YEAR_SQL),
    "category_revenue_share_by_year": (category_revenue_share_by_year, CATEGORY_REVENUE_SHARE_BY_YEAR_SQL),
    "discount_given_by_band_month": (discount_given_by_band_month, DISCOUNT_GIVEN_BY_BAND_MONTH_SQL),
    "loss_making_lines_by_product": (loss_making_lines_by_product, LOSS_MAKING_LINES_BY_PRODUCT_SQL),
    "units_by_product_month": (units_by_product_month, UNITS_BY_PRODUCT_MONTH_SQL),
    "product_sales_span": (product_sales_span, PRODUCT_SALES_SPAN_SQL),
    "revenue_year_to_date_daily": (revenue_year_to_date_daily, REVENUE_YEAR_TO_DATE_DAILY_SQL),
    "return_rate_by_country_year": (return_rate_by_country_year, RETURN_RATE_BY_COUNTRY_YEAR_SQL),
    "shipping_cost_by_country_month": (shipping_cost_by_country_month, SHIPPING_COST_BY_COUNTRY_MONTH_SQL),
    "agent_activity_by_year": (agent_activity_by_year, AGENT_ACTIVITY_BY_YEAR_SQL),
    "payment_method_mix_by_year": (payment_method_mix_by_year, PAYMENT_METHOD_MIX_BY_YEAR_SQL),
    "customs_invoice_status_by_month": (customs_invoice_status_by_month, CUSTOMS_INVOICE_STATUS_BY_MONTH_SQL),
    "order_size_by_year": (order_size_by_year, ORDER_SIZE_BY_YEAR_SQL),
    "review_score_by_category": (review_score_by_category, REVIEW_SCORE_BY_CATEGORY_SQL),
    "discontinued_products_still_selling": (discontinued_products_still_selling, DISCONTINUED_PRODUCTS_STILL_SELLING_SQL),
}
