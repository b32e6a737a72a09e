"""Jobs over small raw tables made up for the test, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from salesmart.jobs import clean, kpis, planning, reports
from salesmart.sources import raw, store

PRODUCTS = [("P1", "Coilover Set", "Suspension & Handling", "10.00", "20.00", "1999-02", "1", "no"),
            ("P2", "Trailing Arm", None, "5.00", "10.00", " Universal ", None, "no"),
            ("P3", "Oil Filter", "Maintenance", "1.00", "2.00", "2024 – Present", "0", "yes")]
PRODUCT_KEYS = ("Product_ID", "Product_Name", "Category", "Cost_Price_USD", "Sales_Price_USD", "Year_Compatibility", "Stock_Level",
                "Discontinued")
SALES = [  # order, product, date, country, units
    ("O3", "P1", "2024-02-29", "Japan", "3"), ("O1", "P1", "2023-02-28", "Japan", "1"), ("O2", "P3", "2023-01-05", "Peru", "10"),
    (None, "P3", "2024-02-29", "Peru", "5"), ("O4", "", "2024-05-01", "Peru", "1"),
]


def write(folder: str, name: str, columns, rows: list[dict]) -> None:
    types = {"ingested_at": pa.timestamp("us", tz="UTC")}
    schema = pa.schema([(column, types.get(column, pa.string())) for column in columns])
    pq.write_table(pa.Table.from_pylist([{c: r.get(c) for c in columns} for r in rows], schema=schema), f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def folder():
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    keys = ("Order_ID", "Product_ID", "Order_Date", "Country", "Units_Sold")
    write(path, "sales_log", [*raw.SALES_COLUMNS, *raw.SALES_LANDING_COLUMNS],
          [dict(zip(keys, values), Customer_Type="Retail") for values in SALES])
    write(path, "part_inventory", raw.INVENTORY_COLUMNS, [dict(zip(PRODUCT_KEYS, values)) for values in PRODUCTS])
    write(path, "discount_log", raw.DISCOUNT_COLUMNS, [
        {"Effective_Month": "2024-02", "Customer_Category": "Retail", "Promo_Discount": "10", "Discount_Percent": "sixteen"},
        {"Effective_Month": "2024-03", "Customer_Category": "Retail", "Discount_Percent": "101"}])
    write(path, "category_images", raw.CATEGORY_IMAGE_COLUMNS, [{"Category": "Maintenance", "Image_URL": "pic"}])
    return path


def test_stored_years_have_plain_dashes(spark, folder):
    found = {r.Product_ID: r.Year_Compatibility for r in clean.clean_inventory(spark, folder).collect()}
    assert found == {"P1": "1999-02", "P2": "Universal", "P3": "2024 - Present"}


def reads_sales(df) -> bool:
    return any("sales_log" in name for name in df.inputFiles())


def test_dashboard_builds_the_fact_once(spark, folder):
    assert not reads_sales(kpis.dashboard_for_selected_period(spark, folder))


def test_revenue_shares_build_the_fact_once(spark, folder):
    assert not reads_sales(reports.category_revenue_share_by_year(spark, folder))


def test_profile_leaves_sales_lines_where_they_are(spark, folder):
    assert "hashpartitioning" not in clean.sales_quality_profile(spark, folder)._jdf.queryExecution().executedPlan().toString()


def test_agents_lines_stay_where_they_are_for_their_mean(spark, folder):
    plan = reports.agent_activity_by_year(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(_type_key" not in plan


def published_plans(monkeypatch, module) -> dict[str, str]:
    """The plans of the tables that jobs of the module publish, by name."""
    plans, publish = {}, module.replace_table

    def noted(df, root, name, *rest, **how):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return publish(df, root, name, *rest, **how)

    monkeypatch.setattr(module, "replace_table", noted)
    return plans


def test_quarantine_leaves_sales_lines_where_they_are(spark, folder, monkeypatch):
    plans = published_plans(monkeypatch, clean)
    clean.quarantine_unparseable_sales(spark, folder)
    assert "hashpartitioning" not in plans["clean_sales"]


def test_growth_by_category_month_quarter_and_driver(spark, folder):
    monthly = {(r.year, r.month_number, r.Category): r for r in kpis.revenue_yoy_by_category_month(spark, folder).collect()}
    row = monthly[2024, 2, "Suspension & Handling"]  # 3 * 20 less 10 %, against 1 * 20
    assert (float(row.revenue), float(row.revenue_ly), row.revenue_yoy) == (54, 20, pytest.approx(1.7))
    quarters = {(r.year, r.quarter, r.Country): r for r in kpis.profit_yoy_by_country_quarter(spark, folder).collect()}
    row = quarters[2024, 1, "Japan"]  # 54 - 30 against 20 - 10
    assert (float(row.profit), float(row.profit_ly), row.profit_yoy) == (24, 10, pytest.approx(1.4))
    drivers = {(r.year, r.Category): r for r in kpis.growth_drivers_by_category(spark, folder).collect()}
    row = drivers[2024, "Maintenance"]  # 5 units at 90 % against 10 at full price
    assert (row.units, row.units_yoy, row.price_change) == (5, pytest.approx(-0.5), pytest.approx(-0.1))


def test_dashboard_of_a_leap_day(spark, folder):
    leap_day = lambda day: day == dt.date(2024, 2, 29)
    found = {(r.revenue_basis, r.level, r.Category): r for r in kpis.dashboard_for_selected_period(spark, folder, leap_day).collect()}
    assert len(found) == 6
    net, gross = found["net", 1, None], found["gross", 1, None]
    assert (float(net.revenue), net.orders, float(net.revenue_ly), net.Image_URL) == (63, 2, 20, None)
    assert (float(gross.revenue), float(gross.profit), float(gross.max_margin)) == (70, 35, 10)
    filters = found["net", 0, "Maintenance"]
    assert (filters.Image_URL, filters.revenue_ly, filters.units) == ("pic", None, 5)


def test_default_dashboard_equals_the_quarterly_report(spark, small_dir):
    total = kpis.dashboard_for_selected_period(spark, small_dir).where("level = 1 AND revenue_basis = 'net'").first().asDict()
    quarter = kpis.quarterly_kpi_report(spark, small_dir).where("year = 2024 AND quarter = 1").first().asDict()
    assert {k: total[k] for k in quarter if k in total} == {k: v for k, v in quarter.items() if k in total}


def test_revenue_bridge(spark, folder):
    (row,) = planning.revenue_bridge_by_year(spark, folder).collect()
    assert (row.year, float(row.revenue), float(row.revenue_ly)) == (2024, 63, 40)
    assert row.volume_effect == pytest.approx((8 - 11) * 40 / 11)
    assert row.price_effect == pytest.approx((18 - 20) * 3 + (1.8 - 2) * 5)
    assert row.volume_effect + row.price_effect + row.mix_effect == pytest.approx(23)


def test_forecast_follows_trend_and_season(spark):
    # 12 lines more each month than in the same month a year earlier, half of them in each category.
    season = [1, 2, 3, 3, 2, 1] * 2
    rows = [(year, dt.date(year, month, 1), category) for year in (2022, 2023, 2024) for month in range(1, 13)
            for category in ("a", None) for _ in range(10 * (year - 2020) * season[month - 1])]
    fact = spark.createDataFrame([*rows, (2022, dt.date(2022, 1, 1), "gone")], "year int, Date date, Category string")
    found = {(r.month_number, r.Category): r.lines_forecast for r in planning.forecast_lines(fact, 2025).collect()}
    assert len(found) == 18 and all(found[month, "gone"] == 0 for month in range(1, 7))
    assert all(found[month, "a"] == pytest.approx(50 * season[month - 1], rel=0.1) for month in range(1, 7))
    assert planning.forecast_lines(fact.limit(0), 2025).count() == 0
    assert planning.forecast_lines(fact.where("year = 2024"), 2025).count() == 12


def test_reorder_plan(spark, folder):
    assert planning.reorder_plan(spark, folder, "2024-06-30").count() == 0
    (row,) = planning.reorder_plan(spark, folder, "2024-06-30", cover_days=365).collect()
    assert (row.Product_ID, row.units_sold, row.reorder_units, float(row.reorder_cost)) == ("P1", 3, 2, 20)


def test_vehicle_fitment(spark, folder):
    found = sorted((r.Product_ID, r.model_year or 0, r.in_stock) for r in planning.vehicle_fitment_table(spark, folder).collect())
    assert found == [*(("P1", year, True) for year in range(1999, 2003)), ("P2", 0, False), ("P3", 2024, False), ("P3", 2025, False)]


def test_products_bought_together(spark, folder):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    orders = [("O1", "P1"), ("O1", "p3 "), ("O1", "P3"), ("o2", "P1"), ("O2", "P3"), ("O3", "P1"), ("O3", "P2"), ("O4", "P2"), (" ", "P1"), ("O4", "X")]
    write(path, "sales_log", [*raw.SALES_COLUMNS, *raw.SALES_LANDING_COLUMNS], [{"Order_ID": o, "Product_ID": p} for o, p in orders])
    write(path, "part_inventory", raw.INVENTORY_COLUMNS, [dict(zip(PRODUCT_KEYS, values)) for values in PRODUCTS])
    write(path, "category_images", raw.CATEGORY_IMAGE_COLUMNS, [])
    (row,) = planning.products_bought_together(spark, path).collect()
    assert (row.product_a, row.product_b, row.orders_together, row.orders_a, row.orders_b) == ("P1", "P3", 2, 3, 2)
    assert (row.lift, row.share_a, row.share_b) == (pytest.approx(2 * 4 / 6), pytest.approx(2 / 3), 1)


def test_audits_and_preview(spark, folder):
    assert clean.inventory_preview(spark, folder).count() == 3
    conflicts = clean.keyword_rule_conflicts(spark, folder).collect()
    assert [(r.products, r.example_name) for r in conflicts] == [(1, "Trailing Arm")]
    audit = {r.raw_value: (r.default_value, r.strict_value) for r in clean.percent_rule_strict_audit(spark, folder).collect()}
    assert float(audit["sixteen"][0]) == 6 and audit["sixteen"][1] is None and audit["101"] == (None, None)


def test_unreadable_commit_log_is_an_error(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert store.current_version(spark, root, "t") is None
    first = store.replace_table(spark.range(3), root, "t")
    class Failing:
        """A session whose storage can't be read."""
        @property
        def read(self):
            raise AnalysisException("storage is down", errorClass="UNKNOWN")
    with pytest.raises(AnalysisException):
        store.current_version(Failing(), root, "t")
    store.replace_table(spark.range(5), root, "t")
    assert first.count() == 3 and store.read_table(spark, root, "t").count() == 5
