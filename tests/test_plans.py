"""Pipelines on small hand-built tables: imputation, deduplication, policies, the fact and KPIs.

Every row here is made up for the test.
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart.operators import kpis
from salesmart.operators.dedup import dedup_exact, possibly_repeated
from salesmart.plans import cleaning, fact
from salesmart.sources.raw import DISCOUNT_COLUMNS, INVENTORY_COLUMNS, SALES_COLUMNS


def sales_rows(spark, rows):
    """Raw sales rows from (order, product, date, type, units, score) tuples."""
    full = []
    for i, (order, product, date, ctype, units, score) in enumerate(rows):
        values = dict.fromkeys(SALES_COLUMNS)
        values.update(Order_ID=order, Product_ID=product, Order_Date=date, Customer_Type=ctype,
                      Units_Sold=units, Review_Score=score, Country="Japan")
        full.append(tuple(values[c] for c in SALES_COLUMNS) + (f"file_{i}.csv", None))
    schema = ", ".join(f"{c} string" for c in SALES_COLUMNS) + ", source_file string, ingested_at timestamp"
    return spark.createDataFrame(full, schema)


def test_review_scores_filled_with_type_mean(spark):
    raw = sales_rows(spark, [
        ("O1", "P1", "2021-01-01", "A", "1", "4"), ("O2", "P1", "2021-01-01", "A", "1", "5"),
        ("O3", "P1", "2021-01-01", "A", "1", None), ("O4", "P1", "2021-01-01", "A", "1", "bad"),
        ("O5", "P1", "2021-01-01", "B", "1", None), ("O6", "P1", "2021-01-01", None, "1", "3"),
        ("O7", "P1", "2021-01-01", None, "1", None), ("O8", "P1", "2021-01-01", "a ", "1", None),
    ])
    got = {r.Order_ID: r.Review_Score for r in cleaning.clean_sales(raw).collect()}
    assert got == {"O1": 4.0, "O2": 5.0, "O3": 4.5, "O4": None, "O5": None, "O6": 3.0, "O7": None, "O8": 4.5}


def test_sales_lines_stay_where_they_are_for_their_mean(spark):
    raw = sales_rows(spark, [("O1", "P1", "2021-01-01", "A", "1", "4"), ("O2", "P1", "2021-01-01", "A", "1", None)])
    plan = cleaning.clean_sales(raw)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_clean_sales_keeps_every_row(spark, tiny_dir):
    raw = spark.read.parquet(f"{tiny_dir}/sales_log.parquet")
    assert cleaning.clean_sales(raw).count() == raw.count()


def test_exact_dedup_keeps_spacing_variants(spark):
    rows = [("2021-03", "Retail", None, None, None, None, None, None, None, None)] * 2 + \
           [("2021-03", " Retail", None, None, None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in DISCOUNT_COLUMNS))
    assert dedup_exact(df).count() == 2


def test_repeated_rows_are_found_without_grouping_the_unique_ones(spark):
    unique = [(f"u{i}", None if i % 2 else "x", i) for i in range(2000)]
    repeated = [("a", None, 1), ("a", None, 2), (None, None, 3), (None, None, 3), ("b", "", 4), ("b", "", 5), ("b", "", 5)]
    df = spark.createDataFrame(unique + repeated, "id string, name string, landed int")
    found = [tuple(row) for row in possibly_repeated(df, ["id", "name"]).collect()]
    assert sorted(map(str, set(found) - set(unique))) == sorted(map(str, set(repeated)))
    assert len([row for row in found if row in repeated]) == len(repeated)
    assert len(found) < len(repeated) + 20


def policies(spark, rows):
    schema = ", ".join(f"{c} string" for c in DISCOUNT_COLUMNS)
    full = [(m, c, lo, hi, std, promo, None, appr, None, None) for (m, c, lo, hi, std, promo, appr) in rows]
    return cleaning.clean_discounts(spark.createDataFrame(full, schema))


def test_latest_policy_prefers_dated_and_survives_alone(spark):
    p = policies(spark, [
        ("2021-03", "Retail", "5", "15", "10", None, None),
        ("2021-03", "retail", "5", "15", "12", None, "2021-02-01"),
        ("2021-04", "Dealer", "5", "15", "8", None, None),
    ])
    got = {(r.Effective_Month, r.Customer_Category): r.Standard_Rate for r in fact.effective_policies(p).collect()}
    assert got == {("2021-03", "Retail"): Decimal("0.120000"), ("2021-04", "Dealer"): Decimal("0.080000")}


def products(spark, rows):
    schema = ", ".join(f"{c} string" for c in INVENTORY_COLUMNS)
    full = []
    for pid, price, cost in rows:
        values = dict.fromkeys(INVENTORY_COLUMNS)
        values.update(Product_ID=pid, Product_Name=f"{pid} Coilover", Category="Suspension & Handling",
                      Sales_Price_USD=price, Cost_Price_USD=cost)
        full.append(tuple(values[c] for c in INVENTORY_COLUMNS))
    images = spark.createDataFrame([("Suspension & Handling", "https://example.com/img/1.png")],
                                   "Category string, Image_URL string")
    return cleaning.clean_inventory(spark.createDataFrame(full, schema), images)


@pytest.fixture(scope="module")
def golden(spark):
    """The worked example: two products, four policy versions, seven sales."""
    inv = products(spark, [("P1", "100.00", "60.00"), ("P2", "50.00", "45.00")])
    disc = policies(spark, [
        ("2021-03", "Retail", "5", "15", "10", None, "2021-02-01"),
        ("2021-03", "Retail", "5", "15", "20", None, "2021-02-20"),
        ("2022-03", "Retail", "5", "15", "10", "0.2", "2022-02-01"),
        ("2024-02", "Dealer", "0.05", "0.15", "0.02", None, None),
    ])
    sales = cleaning.clean_sales(sales_rows(spark, [
        ("O0", "P1", "2020-12-31", "Retail", "1", "5"), ("O1", "P1", "2021-03-05", "Retail", "2", "5"),
        ("O1", "P2", "2021-03-05", "Retail", "4", "5"), ("O2", "P1", "2022-03-10", "Retail", "5", "5"),
        ("O3", "P2", "2022-04-01", "Retail", "1", "5"), ("O4", "P9", "2022-04-02", "Dealer", "3", "5"),
        ("O5", "P1", "2024-02-29", "Dealer", "1", "5"),
    ]))
    return fact.build_sales_fact(sales, disc, inv)


def test_golden_fact(golden):
    got = {(r.Order_ID, r.Product_ID): (r.Applied_Discount, r.Discount_Band, r.revenue, r.total_cost,
                                         r.Discount_revenue) for r in golden.collect()}
    D = Decimal
    assert got == {
        ("O1", "P1"): (D("0.15"), "Medium", D("200"), D("120"), D("170")),
        ("O1", "P2"): (D("0.15"), "Medium", D("200"), D("180"), D("170")),
        ("O2", "P1"): (D("0.2"), "High", D("500"), D("300"), D("400")),
        ("O3", "P2"): (None, "None", D("50"), D("45"), D("50")),
        ("O4", "P9"): (None, "None", None, None, None),
        ("O5", "P1"): (D("0.05"), "Low", D("100"), D("60"), D("95")),
    }
    assert golden.schema["Discount_revenue"].dataType.simpleString() == "decimal(38,6)"
    assert golden.schema["revenue"].dataType.simpleString() == "decimal(29,2)"


def _rounded(row):
    return tuple(round(v, 6) if isinstance(v, float) else v for v in row)


def test_golden_kpis_by_year(golden):
    report = kpis.kpi_report(golden, "year").orderBy("year")
    got = [_rounded((r.year, r.revenue, r.profit, r.units, r.orders, r.aov, r.realized_price, r.min_margin,
                     r.max_margin, r.margin_spread, r.revenue_yoy, r.profit_yoy)) for r in report.collect()]
    D = Decimal
    assert got == [
        (2021, D("340"), D("40"), 6, 1, 340.0, 0.85, D("-2.5"), D("25"), 1.1, None, None),
        (2022, D("450"), D("105"), 9, 3, 150.0, 0.818182, D("5"), D("20"), 0.75, 0.323529, 1.625),
        (2023, None, None, None, None, None, None, None, None, None, -1.0, -1.0),
        (2024, D("95"), D("35"), 1, 1, 95.0, 0.95, D("35"), D("35"), 0.0, None, None),
    ]


def test_selected_year_keeps_prior_year(golden):
    from salesmart.jobs.kpis import kpi_for_year

    full = {r.year: r for r in kpis.kpi_report(golden, "year").collect()}
    one = kpi_for_year(golden, 2022).collect()
    assert len(one) == 1 and one[0] == full[2022]
    assert kpi_for_year(golden, 2030).count() == 0


def test_day_grain_compares_leap_day_with_28_february(spark):
    rows = [("2023-02-28", "10.00"), ("2024-02-29", "20.00"), ("2024-02-28", "5.00")]
    df = spark.createDataFrame(rows, "d string, r string").select(
        F.col("d").cast("date").alias("Date"), F.col("r").cast("decimal(38,6)").alias("Discount_revenue"),
        F.lit(Decimal("0")).cast("decimal(29,2)").alias("total_cost"),
        F.col("r").cast("decimal(29,2)").alias("revenue"), F.lit(1).alias("Units_Sold"),
        F.lit("O").alias("Order_ID"), F.lit(Decimal("1")).cast("decimal(18,2)").alias("Sale_Price"),
        F.lit(Decimal("1")).cast("decimal(18,2)").alias("Cost_Price"),
        F.lit(None).cast("decimal(11,6)").alias("Applied_Discount"))
    out = {r.Date.isoformat(): r.revenue_ly for r in kpis.kpi_report(df, "day").collect()}
    assert out["2024-02-29"] == Decimal("10")
    assert out["2024-02-28"] == Decimal("10")


def test_distinct_orders_counts_blank_once(spark):
    df = spark.createDataFrame([("O1",), ("o1 ",), (None,), (None,)], "Order_ID string") \
        .withColumn("_order_key", F.lower(F.rtrim("Order_ID")))
    assert df.agg(kpis.distinct_orders()).first()[0] == 2


def test_duplicate_product_doubles_fact_rows(spark):
    inv = products(spark, [("P1", "10.00", "5.00"), ("P1 ", "10.00", "5.00")])
    sales = cleaning.clean_sales(sales_rows(spark, [("O1", "p1", "2022-01-01", "Retail", "1", "5")]))
    disc = policies(spark, [("2022-01", "Retail", "5", "15", "10", None, "2021-12-01")])
    assert fact.build_sales_fact(sales, disc, inv).count() == 2


def test_named_measures_agree_with_the_report(golden):
    report = {r.year: r for r in kpis.kpi_report(golden, "year").collect()}
    pairs = {"total_revenue": "revenue", "total_profit": "profit", "total_units_sold": "units",
             "total_orders": "orders", "realized_price": "realized_price", "average_order_value": "aov",
             "min_sku_margin": "min_margin", "max_sku_margin": "max_margin", "sku_margin_spread": "margin_spread",
             "revenue_yoy": "revenue_yoy", "profit_ly": "profit_ly"}
    for name, column in pairs.items():
        got = {r.year: r[name] for r in kpis.measure(golden, name, ["year"]).collect()}
        for year, value in got.items():
            expected = report[year][column]
            assert (round(value, 9) if isinstance(value, float) else value) == \
                (round(expected, 9) if isinstance(expected, float) else expected), (name, year)
    total = kpis.measure(golden, "total_revenue").first()[0]
    assert total == Decimal("885")
