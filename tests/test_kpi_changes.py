"""The KPI table kept current from changes equals one computed anew over the remaining sales."""

from __future__ import annotations

import random
import tempfile
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.jobs.inputs import MartInputs
from salesmart.operators import kpis
from salesmart.plans.fact import build_sales_fact
from salesmart.plans.cleaning import clean_sales_columns
from salesmart.plans.kpi_changes import KpiTable
from tests.compare import assert_same_rows


def rebuilt(sales, m):
    fact = build_sales_fact(clean_sales_columns(sales), m.clean_discounts, m.clean_inventory)
    return [tuple(row) for row in kpis.kpi_report(fact, "year", ["Category"]).collect()]


def yearly(table):
    return table.report().groupBy("year").agg(F.sum("revenue").alias("total"), F.sum("revenue_ly").alias("before")).collect()


def test_table_follows_additions_and_withdrawals(spark, odd_dir):
    m = MartInputs(spark, odd_dir)
    rows = [tuple(row) for row in m.raw_sales.limit(1500).collect()]
    rng = random.Random(4)
    rng.shuffle(rows)
    first, later = rows[:900], rows[900:]
    taken = rng.sample(first, 200) + rng.sample(later, 50)
    schema = T.StructType([*m.raw_sales.schema.fields, T.StructField("change", T.IntegerType())])
    frame = lambda found: spark.createDataFrame(found, schema)
    table = KpiTable(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert table.report().collect() == []
    apply = lambda name, changes: table.apply(name, changes, m.clean_discounts, m.clean_inventory)
    assert apply("first", frame([(*row, 1) for row in first]))
    assert_same_rows([tuple(row) for row in table.report().collect()], rebuilt(spark.createDataFrame(first, m.raw_sales.schema), m))
    # Some rows are withdrawn before they are added, and one batch comes twice.
    mixed = [(*row, -1) for row in taken]
    assert apply("withdrawn", frame(mixed))
    assert not apply("withdrawn", frame(mixed))
    assert apply("later", frame([(*row, 1) for row in later]))
    left = list((Counter(rows) - Counter(taken)).elements())
    assert_same_rows([tuple(row) for row in table.report().collect()], rebuilt(spark.createDataFrame(left, m.raw_sales.schema), m))


def test_only_touched_years_are_replaced(spark, tiny_dir):
    m = MartInputs(spark, tiny_dir)
    table = KpiTable(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    added = m.raw_sales.withColumn("change", F.lit(1))
    table.apply("all", added, m.clean_discounts, m.clean_inventory)
    before, revenue = table._versions(), {row["year"]: row["total"] for row in yearly(table)}
    of_2023 = added.where("Order_Date LIKE '2023-%'")
    table.apply("2023 withdrawn", of_2023.withColumn("change", F.lit(-1)), m.clean_discounts, m.clean_inventory)
    after = table._versions()
    assert {year for year in before if before[year] != after[year]} == {"2023"}
    left = {row["year"]: row for row in yearly(table)}
    # Lines of 2023 whose date is written in another way stay.
    assert left[2023]["total"] < revenue[2023] / 2 and left[2024]["before"] == left[2023]["total"]
    assert all(left[year]["total"] == revenue[year] for year in (2021, 2022, 2024))
