"""Column rules on hand-picked values, including the awkward ones.

Every input here is made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart import functions as fn


def _apply(spark, values, expr_fn, type_name="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_name}")
    return [r[0] for r in df.select(expr_fn(F.col("v")).alias("out")).collect()]


def d(s):
    return dt.date.fromisoformat(s)


CASES = {
    "repair_dates": (fn.repair_dates, [
        ("2021-03-05", d("2021-03-05")), ("2021/3/5", d("2021-03-05")), ("03/05/2021", d("2021-03-05")),
        ("20210305", d("2021-03-05")), ("5-Mar-2021", d("2021-03-05")), ("Mar 5, 2021", d("2021-03-05")),
        ("March 5, 2021", d("2021-03-05")), ("2021-03-05 10:30:00", d("2021-03-05")), ("25/03/2021", None),
        ("2021-02-30", None), ("03/05/21", None), ("2021-03-05 junk", None), ("", None), (None, None),
        ("0000-00-00", None), ("n/a", None), (" 2024-02-29 ", d("2024-02-29")),
    ]),
    "map_aliases": (fn.map_aliases, [
        ("U.S.A.", "United States"), ("usa ", "United States"), (" USA", " USA"), ("US", "US"), (None, None),
        ("United States of America", "United States"), ("Türkiye", "Türkiye"),
    ]),
    "parse_quantity": (fn.parse_quantity, [
        ("One", 1), ("two", 2), ("Three", None), (" 3 ", 3), ("3.0", None), ("-1", -1), ("", None),
        ("99999999999", None), (None, None),
    ]),
    "parse_currency": (fn.parse_currency, [
        ("$12.50", Decimal("12.50")), ("12.345", Decimal("12.35")), ("$1,200.50", None), ("123456789", None),
        ("free", None), ("$ 9.90", Decimal("9.90")), ("USD 14.00", None), ("1e3", None),
    ]),
    "canonicalize_labels": (fn.canonicalize_labels, [
        ("Pay Pall", "PayPal"), ("store credit", "Credit Card"), ("Pay Pal", "Pay Pal"), (None, None),
        ("CREDIT CARD", "Credit Card"),
    ]),
    "normalize_yes_no": (fn.normalize_yes_no, [
        ("y", "Yes"), ("YES", "Yes"), ("true", "No"), (None, "No"), ("Yes  ", "Yes"), (" Yes", "No"),
    ]),
    "normalize_return_status": (fn.normalize_return_status, [
        ("return pending", "Returned"), ("Not Returned", "Returned"), ("Yes", "Not Returned"),
        (None, "Not Returned"),
    ]),
    "capitalize_first": (fn.capitalize_first, [
        ("mARY ANN", "Mary ann"), (" KIM", " kim"), (None, ""), ("", ""), ("jOHN   ", "John "), ("ANN ", "Ann "), ("  ", " "),
    ]),
    "format_iso_date": (fn.format_iso_date, [
        ("2021-03-05 10:30:00", "2021-03-05"), ("2021-03-05", "2021-03-05"), ("2021/03/05", None),
        ("unknown", None), ("2021-02-30", None),
    ]),
    "parse_percent": (fn.parse_percent, [
        ("Fifteen", 15.0), ("twenty five", 20.0), ("sixteen", 6.0), ("one hundred", 100.0), ("none", 1.0),
        ("twelve", None), ("10%", 10.0), ("150%", 150.0), ("7,5", 7.5), ("150,5", 150.5), ("7,5%", None),
        ("100", 100.0), ("101", None), ("-5", None), ("NaN", None), (None, None),
    ]),
    "blank_to_null": (fn.blank_to_null, [("  ", None), (" Sale ", "Sale"), (None, None)]),
    "range_start_year": (fn.range_start_year, [
        (" 1999–2002 ", 1999), ("2005+", 2005), ("99-02", None), ("199", None), ("Universal", None),
    ]),
    "range_end_year": (fn.range_end_year, [
        ("1999—2002", 2002), ("1999 - 2002", 200), ("1999-02", 2), ("2005", None), ("2005-", None),
        ("2005-Present", None),
    ]),
    "normalize_true_false": (fn.normalize_true_false, [
        (" YES ", "True"), ("1", "True"), ("Y", "False"), (None, "False"), ("false", "False"),
    ]),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_column_rule(spark, name):
    rule, cases = CASES[name]
    got = _apply(spark, [c[0] for c in cases], rule)
    assert got == [c[1] for c in cases]


def test_zero_promo_becomes_null(spark):
    got = _apply(spark, ["0", "0.00", "-5", "0.08"],
                 lambda c: F.nullif(fn.parse_decimal(c, "decimal(9,4)"), F.lit(0).cast("decimal(9,4)")))
    assert got == [None, None, Decimal("-5.0000"), Decimal("0.0800")]


def test_keyword_categories(spark):
    names = ["Turbo Oil Line", "Flywheel", "Coilover Kit", "Fuel Line", "Spark Plug", "Oil Cooler", "Oil Gauge",
             "Front Lip", "Trailing Arm", "Cabin Filter", "Filter", None]
    expected = ["Intake & Exhaust", "Transmission & Drivetrain", "Suspension & Handling", "Brakes & Rotors",
                "Wheels & Tires", "Cooling", "Electronics", "Exterior & Aerodynamics", "Fuel System",
                "Maintenance", "Uncategorized", "Uncategorized"]
    got = _apply(spark, names, lambda c: fn.classify_by_keywords(c, F.lit("  ")))
    assert got == expected
    kept = _apply(spark, ["Turbo Kit"], lambda c: fn.classify_by_keywords(c, F.lit(" Misc ")))
    assert kept == ["Misc"]


def test_normalize_rate(spark):
    got = _apply(spark, ["10", "0.5", "1", "1.0001", "-5"],
                 lambda c: fn.normalize_rate(c.cast("decimal(9,4)")))
    assert got == [Decimal("0.100000"), Decimal("0.500000"), Decimal("1.000000"), Decimal("0.010001"),
                   Decimal("-5.000000")]


def test_resolve_discount_and_band(spark):
    rows = [("0.3", "0.1", "0.05", "0.15"), ("0", "0.1", "0.05", "0.15"), (None, "0.02", "0.05", "0.15"),
            (None, "0.2", "0.05", "0.15"), (None, "0.2", None, "0.15"), (None, "0.1", "0.15", "0.05"),
            (None, None, "0.05", "0.15")]
    df = spark.createDataFrame(rows, "p string, s string, lo string, hi string").select(
        *[F.col(c).cast("decimal(11,6)").alias(c) for c in ("p", "s", "lo", "hi")])
    got = [r[0] for r in df.select(fn.resolve_discount("p", "s", "lo", "hi")).collect()]
    assert got == [Decimal("0.3"), Decimal("0"), Decimal("0.05"), Decimal("0.15"), Decimal("0.2"),
                   Decimal("0.15"), None]
    bands = _apply(spark, [None, "0", "-0.1", "0.05", "0.050001", "0.15", "0.150001"],
                   lambda c: fn.band_discount(c.cast("decimal(11,6)")))
    assert bands == ["None", "None", "None", "Low", "Medium", "Medium", "High"]


def test_small_relational_helpers(spark):
    from salesmart.operators.relational import project_rename, sort_dataset, update_where
    from salesmart.sources.store import retype_columns, trim_columns

    # Made-up rows.
    df = spark.createDataFrame([(" b ", "2", None), ("a", "x", "O2"), ("c", "1", None)],
                               "k string, n string, Order_ID string")
    assert project_rename(df, {"key": "k"}).columns == ["key"]
    assert project_rename(df, {"key": "k"}, keep_all=True).columns == ["k", "n", "Order_ID", "key"]
    swapped = update_where(df, F.col("k") == "a", {"k": F.col("n"), "n": F.col("k")}).collect()
    assert [(r.k, r.n) for r in swapped] == [(" b ", "2"), ("x", "a"), ("c", "1")]
    assert [r.n for r in retype_columns(df, {"n": "int"}).collect()] == [2, None, 1]
    assert [r.k for r in trim_columns(df, ["k"]).collect()] == ["b", "a", "c"]
    ordered = sort_dataset(df.withColumn("Date", F.lit("2021-01-01").cast("date")), ["Date", "Order_ID"])
    assert [r.Order_ID for r in ordered.collect()] == [None, None, "O2"]


def test_lookup_by_category_and_zero_to_null(spark):
    images = {"Intake & Exhaust": "u1", "Exhaust & Intake": "u1", "Cooling": "u2"}
    got = _apply(spark, ["intake & exhaust ", "Cooling", "Misc", None], lambda c: fn.lookup_by_category(c, images))
    assert got == ["u1", "u2", None, None]
    kept = _apply(spark, ["Misc"], lambda c: fn.lookup_by_category(c, images, F.lit("old")))
    assert kept == ["old"]
    assert _apply(spark, ["0", "0.0", "-5", "x"], fn.zero_to_null) == [None, None, Decimal("-5.0000"), None]


def test_strict_percent_rule(spark):
    values = ["Fifteen", "sixteen", "none", "150%", "150,5", "7,5", "101", "ten"]
    got = _apply(spark, values, lambda c: fn.parse_percent(c, strict=True))
    assert got == [15.0, None, None, None, None, 7.5, None, 10.0]
