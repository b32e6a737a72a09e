"""Properties and plan shapes of the pipelines on the smallest test tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from salesmart.jobs.inputs import MartInputs
from salesmart.operators import kpis
from salesmart.plans import cleaning, fact


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaners_keep_row_counts(spark, tiny_dir):
    m = MartInputs(spark, tiny_dir)
    assert m.clean_sales.count() == m.raw_sales.count()
    assert m.clean_inventory.count() == m.raw_inventory.count()


def test_one_policy_per_key(spark, tiny_dir):
    p = MartInputs(spark, tiny_dir).policies
    assert p.count() == p.select("Effective_Month", "_cat_key").distinct().count()


def test_fact_unchanged_under_repartition(spark, tiny_dir):
    m = MartInputs(spark, tiny_dir)
    shuffled = cleaning.clean_sales(m.raw_sales.repartition(7, "Agent"))
    a = fact.build_sales_fact(m.clean_sales, m.clean_discounts, m.clean_inventory)
    b = fact.build_sales_fact(shuffled, m.clean_discounts, m.clean_inventory)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_group_sums_add_up_to_totals(spark, tiny_dir):
    f = MartInputs(spark, tiny_dir).fact
    by_year = kpis.kpi_report(f, "year").agg(F.sum("revenue"), F.sum("units")).first()
    by_cat = kpis.kpi_report(f, "year", ["Category"]).agg(F.sum("revenue"), F.sum("units")).first()
    total = f.agg(F.sum("Discount_revenue"), F.sum("Units_Sold")).first()
    assert by_year[0] == by_cat[0] == total[0]
    assert by_year[1] == by_cat[1] == total[1]


def test_rollup_totals_are_computed_from_rows(spark, tiny_dir):
    f = MartInputs(spark, tiny_dir).fact
    roll = kpis.kpi_rollup(f)
    grand = roll.where("level = 2").first()
    assert grand.orders == f.select(F.lower(F.rtrim("Order_ID"))).distinct().count()


def test_core_plans_stay_in_the_jvm(spark, tiny_dir):
    m = MartInputs(spark, tiny_dir)
    for df in (m.clean_sales, m.clean_inventory, m.built_fact(), kpis.kpi_report(m.built_fact(), "year")):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_policy_lookup_is_broadcast(spark, tiny_dir):
    plan = _plan(MartInputs(spark, tiny_dir).built_fact())
    assert "BroadcastHashJoin" in plan


def test_inventory_cleaning_needs_no_shuffle_of_products(spark, tiny_dir):
    m = MartInputs(spark, tiny_dir)
    rows = cleaning.clean_inventory_columns(m.raw_inventory)
    assert "Exchange" not in _plan(rows)


def test_shuffle_join_path_gives_the_same_fact(spark, odd_dir):
    m = MartInputs(spark, odd_dir)
    broadcast = fact.priced_sales(m.clean_sales, m.clean_discounts, m.clean_inventory)
    expected = broadcast.collect()
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = fact.priced_sales(m.clean_sales, m.clean_discounts, m.clean_inventory)
        assert "SortMergeJoin" in _plan(shuffled)
        got = shuffled.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert sorted(map(str, got)) == sorted(map(str, expected))


def test_adaptive_skew_handling_is_on(spark):
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"


def test_inventory_rebuild_broadcasts_the_pictures(spark, tiny_dir):
    m = MartInputs(spark, tiny_dir)
    assert "BroadcastHashJoin" in _plan(m.clean_inventory)
    assert m.clean_inventory.where("Image_URL IS NOT NULL").count() > 0
    assert m.clean_inventory.count() == m.raw_inventory.count()


def test_fact_and_plain_sales_reports_skip_the_review_means(spark, tiny_dir):
    m = MartInputs(spark, tiny_dir)
    for frame in (m.built_fact(), m.dated_sales):
        assert "_type_mean" not in frame._jdf.queryExecution().analyzed().toString()


def test_top_products_limit_each_year_before_the_shuffle(spark, tiny_dir):
    from salesmart.jobs.reports import top_products_by_revenue_per_year

    df = top_products_by_revenue_per_year(spark, tiny_dir)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_distinct_orders_aggregate_partially_before_exchange(spark, tiny_dir):
    agg = kpis.aggregate_kpis(MartInputs(spark, tiny_dir).fact, kpis.YEAR)
    plan = agg._jdf.queryExecution().executedPlan().toString()
    assert plan.count("HashAggregate") >= 3
