"""Dashboard KPI jobs: the same measures at several grains and groupings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.jobs import reference_sql as ref
from salesmart.jobs.inputs import MartInputs
from salesmart.operators import kpis
from salesmart.operators.joins import materialize


def yearly_kpi_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, profit, units, orders, AOV, realized price, margin spread and growth per year."""
    return kpis.kpi_report(MartInputs(spark, base_dir).fact, "year")


def kpi_for_year(fact: DataFrame, year: int) -> DataFrame:
    """The yearly KPI row of one selected year, its prior-year values still from the year before.

    Only these two years are read from a fact partitioned by year. A year outside the fact's
    span has no row.
    """
    last = fact.agg(F.max("year")).first()[0]
    two_years = fact.where(F.col("year").isin(year - 1, year))
    return kpis.kpi_report(two_years, "year", last_year=last).where(F.col("year") == year)


def first_quarter_2024(day: Column) -> Column:
    """The dashboard's default selection."""
    return (F.year(day) == 2024) & (F.quarter(day) == 1)


def dashboard_for_selected_period(spark: SparkSession, base_dir: str,
                                  selected: Callable[[Column], Column] = first_quarter_2024) -> DataFrame:
    """KPIs per category and in total for any set of days, against the same days a year earlier."""
    return kpis.selected_period_report(MartInputs(spark, base_dir).fact, selected)


def kpi_for_selected_year(spark: SparkSession, base_dir: str, year: int = 2022) -> DataFrame:
    """Yearly KPIs for one selected year (default 2022)."""
    return kpi_for_year(MartInputs(spark, base_dir).fact, year)


def monthly_kpi_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """All KPIs per calendar month, against the same month a year earlier."""
    return kpis.kpi_report(MartInputs(spark, base_dir).fact, "month")


def quarterly_kpi_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """All KPIs per calendar quarter, against the same quarter a year earlier."""
    return kpis.kpi_report(MartInputs(spark, base_dir).fact, "quarter")


def daily_revenue_yoy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue and profit per day against the same date a year earlier (29 Feb uses 28 Feb)."""
    report = kpis.kpi_report(MartInputs(spark, base_dir).fact, "day")
    return report.select("Date", "revenue", "profit", "units", "orders", "revenue_ly",
                         "revenue_yoy", "profit_ly", "profit_yoy")


def kpi_by_category_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """KPIs per year and product category."""
    return kpis.kpi_report(MartInputs(spark, base_dir).fact, "year", ["Category"])


def kpi_by_country_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """KPIs per year and destination country."""
    return kpis.kpi_report(MartInputs(spark, base_dir).fact, "year", ["Country"])


def kpi_by_customer_type_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """KPIs per year and customer type."""
    return kpis.kpi_report(MartInputs(spark, base_dir).fact, "year", ["Customer_Type"])


def kpi_by_discount_band_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """KPIs per year and discount band."""
    return kpis.kpi_report(MartInputs(spark, base_dir).fact, "year", ["Discount_Band"])


def kpi_by_brand_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """KPIs per year and product brand."""
    return kpis.kpi_report(MartInputs(spark, base_dir).fact, "year", ["Brand"])


def kpi_rollup_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, profit, units, orders and AOV per year and category, with true subtotals."""
    return kpis.kpi_rollup(MartInputs(spark, base_dir).fact, "year", "Category")


def revenue_yoy_by_category_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue and profit growth per category and month against the same month a year earlier."""
    report = kpis.kpi_report(MartInputs(spark, base_dir).fact, "month", ["Category"])
    return report.select("year", "month_number", "Category", "revenue", "revenue_ly", "revenue_yoy",
                         "profit", "profit_ly", "profit_yoy")


def profit_yoy_by_country_quarter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profit per country and quarter against the same quarter a year earlier."""
    fact = MartInputs(spark, base_dir).fact
    agg = materialize(kpis.aggregate_kpis(fact, kpis.QUARTER, ["Country"]))
    out = kpis.period_over_period(agg, kpis.QUARTER, ["Country"], measures=("profit",))
    return out.select("year", "quarter", "Country", "profit", "profit_ly", "profit_yoy")


def realized_price_by_customer_type_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Realized price (revenue after discount over list revenue) per customer type and month."""
    rows = kpis.add_kpi_inputs(MartInputs(spark, base_dir).fact)
    agg = rows.groupBy(F.year("Date").alias("year"), F.month("Date").alias("month_number"),
                       "Customer_Type").agg(
        F.sum("_rev").cast(kpis.MONEY).alias("revenue"),
        F.sum("_list").cast("decimal(38,2)").alias("list_revenue"))
    return agg.withColumn("realized_price", kpis.ratio(F.col("revenue"), F.col("list_revenue")))


def growth_drivers_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split each category's yearly growth into volume (units) and price (realized price)."""
    fact = MartInputs(spark, base_dir).fact
    agg = materialize(kpis.with_ratios(kpis.aggregate_kpis(fact, kpis.YEAR, ["Category"])))
    out = kpis.period_over_period(agg, kpis.YEAR, ["Category"],
                                  measures=("revenue", "units", "realized_price"))
    return out.select(
        "year", "Category", "units", "units_yoy", "realized_price",
        (F.col("realized_price") - F.col("realized_price_ly")).alias("price_change"),
        "revenue", "revenue_yoy",
    )


def _kpi_sql(periods: list[tuple[str, str]], groups: list[str], prior: str, successor: str) -> str:
    """Reference SQL of a KPI table: measures per period and group, joined to the prior period.

    ``periods`` pairs output names with their expressions over ``Date``; ``prior`` and
    ``successor`` are join conditions between candidate ``c`` and aggregate ``p`` rows.
    """
    keys = [n for n, _ in periods] + groups
    key_list = ", ".join(keys)
    derived = ", ".join(f"{e} AS {n}" for n, e in periods)
    group_sel = "".join(f", {g}" for g in groups)
    null_safe = "".join(f" AND a.{g} IS NOT DISTINCT FROM c.{g}" for g in groups)
    null_safe_p = "".join(f" AND p.{g} IS NOT DISTINCT FROM c.{g}" for g in groups)
    cur = " AND ".join(f"a.{n} = c.{n}" for n, _ in periods)
    return f"""WITH {ref.KPI_ROW_CTES},
agg AS (SELECT {derived}{group_sel}, {ref.KPI_MEASURES} FROM kpi_rows GROUP BY ALL),
span AS (SELECT max(year(Date)) AS hi FROM fact),
cand AS (
    SELECT DISTINCT * FROM (
        SELECT {key_list} FROM agg
        UNION ALL
        SELECT {successor}
    )
)
SELECT {", ".join("c." + k for k in keys)}, {ref.KPI_OUTPUT}
FROM cand c CROSS JOIN span
LEFT JOIN agg a ON {cur}{null_safe}
LEFT JOIN agg p ON {prior}{null_safe_p}
WHERE {"year(c.Date)" if keys[0] == "Date" else "c.year"} <= span.hi"""


_YEAR = [("year", "CAST(year(Date) AS INTEGER)")]
_MONTH = _YEAR + [("month_number", "CAST(month(Date) AS INTEGER)")]
_QUARTER = _YEAR + [("quarter", "CAST(quarter(Date) AS INTEGER)")]


def _shift_years(keys: list[str]) -> str:
    return ", ".join("year + 1 AS year" if k == "year" else k for k in keys) + " FROM agg"


YEARLY_KPI_REPORT_SQL = _kpi_sql(_YEAR, [], "p.year = c.year - 1", _shift_years(["year"]))
MONTHLY_KPI_REPORT_SQL = _kpi_sql(_MONTH, [], "p.year = c.year - 1 AND p.month_number = c.month_number",
                                  _shift_years(["year", "month_number"]))
QUARTERLY_KPI_REPORT_SQL = _kpi_sql(_QUARTER, [], "p.year = c.year - 1 AND p.quarter = c.quarter",
                                    _shift_years(["year", "quarter"]))
KPI_BY_CATEGORY_YEAR_SQL = _kpi_sql(_YEAR, ["Category"], "p.year = c.year - 1", _shift_years(["year", "Category"]))
KPI_BY_COUNTRY_YEAR_SQL = _kpi_sql(_YEAR, ["Country"], "p.year = c.year - 1", _shift_years(["year", "Country"]))
KPI_BY_CUSTOMER_TYPE_YEAR_SQL = _kpi_sql(_YEAR, ["Customer_Type"], "p.year = c.year - 1",
                                         _shift_years(["year", "Customer_Type"]))
KPI_BY_DISCOUNT_BAND_YEAR_SQL = _kpi_sql(_YEAR, ["Discount_Band"], "p.year = c.year - 1",
                                         _shift_years(["year", "Discount_Band"]))
KPI_BY_BRAND_YEAR_SQL = _kpi_sql(_YEAR, ["Brand"], "p.year = c.year - 1", _shift_years(["year", "Brand"]))
DAILY_REVENUE_YOY_SQL = "SELECT Date, revenue, profit, units, orders, revenue_ly, revenue_yoy, profit_ly, profit_yoy FROM (" + _kpi_sql(
    [("Date", "Date")], [], "p.Date = CAST(c.Date - INTERVAL 1 YEAR AS DATE)",
    "Date FROM (SELECT unnest([CAST(Date + INTERVAL 1 YEAR AS DATE), "
    "CAST(Date + INTERVAL 1 YEAR + INTERVAL 1 DAY AS DATE)]) AS Date, Date AS _from FROM agg) "
    "WHERE CAST(Date - INTERVAL 1 YEAR AS DATE) = _from") + ")"
KPI_FOR_SELECTED_YEAR_SQL = f"SELECT * FROM ({YEARLY_KPI_REPORT_SQL}) WHERE year = 2022"

KPI_ROLLUP_TOTALS_SQL = f"""WITH {ref.KPI_ROW_CTES}
SELECT year, Category, CAST(CASE grouping(year, Category) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       CAST(sum(_rev) AS DECIMAL(38,6)) AS revenue, CAST(sum(_profit) AS DECIMAL(38,6)) AS profit,
       CAST(sum(Units_Sold) AS BIGINT) AS units,
       CAST(count(DISTINCT _ok) + max(CASE WHEN _ok IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS orders,
       {ref.ratio('sum(_rev)', 'count(DISTINCT _ok) + max(CASE WHEN _ok IS NULL THEN 1 ELSE 0 END)')} AS aov
FROM kpi_rows GROUP BY ROLLUP (year, Category)"""

REALIZED_PRICE_BY_CUSTOMER_TYPE_MONTH_SQL = f"""WITH {ref.KPI_ROW_CTES}
SELECT year, CAST(month(Date) AS INTEGER) AS month_number, Customer_Type,
       CAST(sum(_rev) AS DECIMAL(38,6)) AS revenue, CAST(sum(_list) AS DECIMAL(38,2)) AS list_revenue,
       {ref.ratio('sum(_rev)', 'sum(_list)')} AS realized_price
FROM kpi_rows GROUP BY ALL"""
