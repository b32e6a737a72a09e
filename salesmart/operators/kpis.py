"""Dashboard measures over the sales fact and their year-over-year comparison.

Per fact row the measures read four inputs (their bindings are arguments):

* ``Revenue``: revenue after discount (``Discount_revenue``);
* ``Profit``: revenue after discount minus total cost;
* ``List``: revenue at list price (``revenue``);
* ``Contribution``: unit price after discount minus unit cost.

Measures are aggregated to the reporting grain first and compared with the prior period
afterwards, by joining on the shifted period key. Comparing aggregates (rather than using
``lag`` over rows) stays right across gaps and across years without sales, and the join
runs over small aggregated tables, never over the fact itself.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.pricing import unit_contribution
from salesmart.functions.text import text_key
from salesmart.operators.joins import materialize

MONEY = "decimal(38,6)"
KPI_COLUMNS: tuple[str, ...] = (
    "revenue", "profit", "units", "orders", "aov", "realized_price", "min_margin",
    "max_margin", "margin_spread", "revenue_ly", "revenue_yoy", "profit_ly", "profit_yoy",
)


def add_kpi_inputs(fact: DataFrame, revenue: str = "Discount_revenue", list_revenue: str = "revenue",
                   cost: str = "total_cost", discount: str | None = "Applied_Discount") -> DataFrame:
    """Add the per-row measure inputs ``_rev``, ``_profit``, ``_list``, ``_contribution``, ``_order_key``.

    Without ``discount`` the unit contribution is at list price.
    """
    rate = discount if discount else F.lit(0).cast("decimal(11,6)")
    return fact.withColumns({
        "_rev": F.col(revenue).cast(MONEY),
        "_profit": (F.col(revenue) - F.col(cost)).cast(MONEY),
        "_list": F.col(list_revenue),
        "_contribution": unit_contribution("Sale_Price", rate, "Cost_Price"),
        "_order_key": text_key("Order_ID"),
    })


def ratio(num: Column, den: Column) -> Column:
    """num / den as double; NULL when either is NULL or den is zero."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def distinct_orders(key: Column | str = "_order_key") -> Column:
    """Distinct order keys, a NULL key counting once."""
    key = F.col(key) if isinstance(key, str) else key
    return (F.count_distinct(key) + F.coalesce(F.max(F.when(key.isNull(), 1).otherwise(0)), F.lit(0))).cast("bigint")


def summed_measures() -> list[Column]:
    """Aggregates that every KPI table needs besides its orders, over rows carrying ``add_kpi_inputs``."""
    return [
        F.sum("_rev").cast(MONEY).alias("revenue"),
        F.sum("_profit").cast(MONEY).alias("profit"),
        F.sum("Units_Sold").cast("bigint").alias("units"),
        F.sum("_list").alias("list_revenue"),
        F.min("_contribution").cast(MONEY).alias("min_margin"),
        F.max("_contribution").cast(MONEY).alias("max_margin"),
    ]


def base_measures() -> list[Column]:
    """``summed_measures`` and the distinct orders."""
    return [*summed_measures(), distinct_orders().alias("orders")]


def measures_with_orders(rows: DataFrame, keys: Sequence[str], measures: Sequence[Column]) -> DataFrame:
    """``measures`` of each group and its distinct ``orders`` (a NULL key counts once); NULL is a group.

    Orders are counted apart from the measures. In one aggregation, Spark would keep all measures for
    every order. Both read the rows from a stored table, so these are computed once.
    """
    rows = materialize(rows)
    orders = rows.select(*keys, "_order_key").distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("orders"))
    same = [F.col(f"a.{key}").eqNullSafe(F.col(f"o.{key}")) for key in keys]
    return rows.groupBy(*keys).agg(*measures).alias("a").join(orders.alias("o"), _all(same)).select("a.*", "o.orders")


def with_ratios(df: DataFrame) -> DataFrame:
    """AOV, realized price and margin spread from aggregated measures."""
    return df.withColumns({
        "aov": ratio(F.col("revenue"), F.col("orders")),
        "realized_price": ratio(F.col("revenue"), F.col("list_revenue")),
        "margin_spread": ratio(F.col("max_margin") - F.col("min_margin"), F.col("max_margin")),
    })


def growth(current: Column, prior: Column) -> Column:
    """(current - prior) / prior, a missing current value counting as 0."""
    return ratio(F.coalesce(current, F.lit(0)) - prior, prior)


@dataclass(frozen=True)
class Grain:
    """A reporting period: its key columns, their prior period and their successors."""

    name: str
    keys: tuple[str, ...]
    derive: Callable[[Column], list[Column]]
    prior: Callable[[Callable[[str], Column]], list[Column]]
    successors: Callable[[DataFrame], DataFrame]
    year_of: Callable[[Callable[[str], Column]], Column]


def _next_year(df: DataFrame) -> DataFrame:
    # The same period one year on: year + 1, other period keys unchanged.
    return df.withColumn("year", F.col("year") + 1)


def _day_successors(df: DataFrame) -> DataFrame:
    # Dates whose same-day-last-year is this date: one year on, and 29 February after a
    # 28 February when the next year is a leap year.
    nxt = F.add_months(F.col("Date"), 12)
    options = F.array(nxt, F.date_add(nxt, 1))
    valid = F.filter(options, lambda d: F.add_months(d, -12) == F.col("Date"))
    return df.withColumn("Date", F.explode(valid))


YEAR = Grain("year", ("year",), lambda d: [F.year(d).alias("year")],
             lambda c: [c("year") - 1], _next_year, lambda c: c("year"))
QUARTER = Grain("quarter", ("year", "quarter"),
                lambda d: [F.year(d).alias("year"), F.quarter(d).alias("quarter")],
                lambda c: [c("year") - 1, c("quarter")], _next_year, lambda c: c("year"))
MONTH = Grain("month", ("year", "month_number"),
              lambda d: [F.year(d).alias("year"), F.month(d).alias("month_number")],
              lambda c: [c("year") - 1, c("month_number")], _next_year, lambda c: c("year"))
DAY = Grain("day", ("Date",), lambda d: [d.alias("Date")],
            lambda c: [F.add_months(c("Date"), -12)], _day_successors, lambda c: F.year(c("Date")))

GRAINS = {g.name: g for g in (YEAR, QUARTER, MONTH, DAY)}


def aggregate_kpis(fact: DataFrame, grain: Grain, groups: Sequence[str] = (),
                   date_col: str = "Date") -> DataFrame:
    """Base measures per period and group (groups compare exactly; NULL is a group)."""
    inputs = add_kpi_inputs(fact)
    keyed = inputs.select(*grain.derive(F.col(date_col)), *groups, "_rev", "_profit", "_list",
                          "_contribution", "_order_key", "Units_Sold")
    return measures_with_orders(keyed, [*grain.keys, *groups], summed_measures())


def period_over_period(agg: DataFrame, grain: Grain, groups: Sequence[str] = (),
                       measures: Sequence[str] = ("revenue", "profit"),
                       last_year: int | None = None) -> DataFrame:
    """Add ``<m>_ly`` and ``<m>_yoy`` for each measure, by joining the prior period.

    Output rows are every (period, group) that has rows or whose prior period has, up to
    ``last_year`` (by default the last year present in ``agg``). ``agg`` should already be
    materialized when ``last_year`` is not given, since its span is read from it.
    """
    keys = [*grain.keys, *groups]
    if last_year is None:
        last_year = agg.agg(F.max(grain.year_of(F.col))).first()[0]
    present = agg.select(*keys)
    candidates = present.unionByName(grain.successors(present)).distinct()
    candidates = candidates.where(grain.year_of(F.col) <= F.lit(last_year))

    c = candidates.alias("c")
    cur = agg.alias("a")
    prev = agg.select(*keys, *measures).alias("p")
    cur_cond = [F.col(f"c.{k}") == F.col(f"a.{k}") for k in grain.keys] + \
               [F.col(f"c.{g}").eqNullSafe(F.col(f"a.{g}")) for g in groups]
    prior_keys = grain.prior(lambda k: F.col(f"c.{k}"))
    prev_cond = [pk == F.col(f"p.{k}") for pk, k in zip(prior_keys, grain.keys)] + \
                [F.col(f"c.{g}").eqNullSafe(F.col(f"p.{g}")) for g in groups]

    joined = c.join(cur, on=_all(cur_cond), how="left").join(prev, on=_all(prev_cond), how="left")
    others = [x for x in agg.columns if x not in keys]
    out = joined.select(
        *[F.col(f"c.{k}").alias(k) for k in keys],
        *[F.col(f"a.{x}").alias(x) for x in others],
        *[F.col(f"p.{m}").alias(f"{m}_ly") for m in measures],
    )
    return out.withColumns({f"{m}_yoy": growth(F.col(m), F.col(f"{m}_ly")) for m in measures})


def _all(conds: Sequence[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def kpi_report(fact: DataFrame, grain: Grain | str = YEAR, groups: Sequence[str] = (),
               last_year: int | None = None) -> DataFrame:
    """All dashboard KPIs per period and group, with growth against the prior period."""
    grain = GRAINS[grain] if isinstance(grain, str) else grain
    return report_measures(materialize(aggregate_kpis(fact, grain, groups)), grain, groups, last_year)


def report_measures(agg: DataFrame, grain: Grain, groups: Sequence[str] = (), last_year: int | None = None) -> DataFrame:
    """The report's columns from aggregated ``base_measures``."""
    report = with_ratios(period_over_period(agg, grain, groups, last_year=last_year))
    return report.select(
        *grain.keys, *groups,
        *[F.col(c).cast("double") if c in ("aov", "realized_price", "margin_spread",
                                            "revenue_yoy", "profit_yoy") else F.col(c)
          for c in KPI_COLUMNS],
    )


# Inputs of the KPIs after discount and at list price.
REVENUE_BASES: dict[str, dict[str, str | None]] = {
    "net": {"revenue": "Discount_revenue"},
    "gross": {"revenue": "revenue", "discount": None},
}


def selected_period_report(fact: DataFrame, selected: Callable[[Column], Column], group: str = "Category",
                           image: str = "Image_URL", list_revenue: str = "revenue") -> DataFrame:
    """All dashboard KPIs over the selected days, per group and in total, on each revenue basis.

    ``selected`` tells of a date whether it is chosen (by years, quarters, ranges ...). The
    ``_ly`` measures cover the same days a year earlier, chosen or not; 28 February stands in for
    29 February, once. ``level`` is 0 for groups and 1 for the total, which is computed from rows.
    The fact's lines of both periods are stored first, as each period and basis reads them.
    """
    next_year = F.add_months("Date", 12)
    following = F.filter(F.array(next_year, F.date_add(next_year, 1)), lambda day: F.add_months(day, -12) == F.col("Date"))
    periods = {"now": selected(F.col("Date")), "before": F.exists(following, selected)}
    read = {"Date", "Order_ID", "Units_Sold", "Sale_Price", "Cost_Price", "Applied_Discount", "total_cost", "revenue",
            "Discount_revenue", group, image, list_revenue}
    fact = materialize(fact.where(periods["now"] | periods["before"]).select(*sorted(read)))

    def totals(basis: str, period: str) -> DataFrame:
        rows = add_kpi_inputs(fact.where(periods[period]), list_revenue=list_revenue, **REVENUE_BASES[basis])
        return rows.rollup(group).agg(*base_measures(), F.min(image).alias("image"),
                                      F.grouping_id().cast("int").alias("level")).withColumn("revenue_basis", F.lit(basis))

    reports = []
    for basis in REVENUE_BASES:
        now, before = totals(basis, "now").alias("a"), totals(basis, "before").alias("p")
        same = (F.col("a.level") == F.col("p.level")) & F.col(f"a.{group}").eqNullSafe(F.col(f"p.{group}"))
        either = lambda name: F.coalesce(f"a.{name}", f"p.{name}").alias(name)
        joined = now.join(before, same, "full").select(
            either("revenue_basis"), either("level"), either(group), F.least("a.image", "p.image").alias(image),
            *[f"a.{name}" for name in ("revenue", "profit", "units", "orders", "list_revenue", "min_margin", "max_margin")],
            F.col("p.revenue").alias("revenue_ly"), F.col("p.profit").alias("profit_ly"))
        reports.append(joined)
    both = with_ratios(reduce(DataFrame.unionByName, reports)).withColumns({
        image: F.when(F.col("level") == 0, F.col(image)),
        "revenue_yoy": growth(F.col("revenue"), F.col("revenue_ly")), "profit_yoy": growth(F.col("profit"), F.col("profit_ly"))})
    return both.select("revenue_basis", "level", group, image, *KPI_COLUMNS)


def kpi_rollup(fact: DataFrame, outer: str = "year", inner: str = "Category") -> DataFrame:
    """Revenue, profit, units, orders and AOV per (outer, inner), per outer and overall.

    Every total is computed from the rows it covers (an order spanning two inner groups
    counts once in its outer total). ``level`` is 0 for detail rows, 1 for outer
    subtotals and 2 for the grand total, which tells totals apart from a NULL group.
    """
    inputs = add_kpi_inputs(fact)
    agg = inputs.rollup(outer, inner).agg(
        F.sum("_rev").cast(MONEY).alias("revenue"),
        F.sum("_profit").cast(MONEY).alias("profit"),
        F.sum("Units_Sold").cast("bigint").alias("units"),
        distinct_orders().alias("orders"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    return agg.select(outer, inner, level.cast("int").alias("level"), "revenue", "profit", "units",
                      "orders", ratio(F.col("revenue"), F.col("orders")).alias("aov"))


def build_calendar(fact: DataFrame, date_col: str = "Date") -> DataFrame:
    """Continuous date dimension over whole years, from the first to the last year with rows."""
    span = fact.agg(F.min(F.year(date_col)).alias("lo"), F.max(F.year(date_col)).alias("hi"))
    days = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(F.make_date("lo", F.lit(1), F.lit(1)), F.make_date("hi", F.lit(12), F.lit(31)))).alias("Date")
    )
    return days.select(
        "Date",
        F.year("Date").alias("year"),
        F.quarter("Date").alias("quarter"),
        F.month("Date").alias("month_number"),
        F.date_format("Date", "MMMM").alias("month_name"),
        F.dayofmonth("Date").alias("day_of_month"),
    )


# The dashboard measures by name, each as an aggregate over rows carrying ``add_kpi_inputs``.
_SUMS = {
    "total_revenue": lambda: F.sum("_rev").cast(MONEY),
    "total_profit": lambda: F.sum("_profit").cast(MONEY),
    "total_units_sold": lambda: F.sum("Units_Sold").cast("bigint"),
    "total_orders": lambda: distinct_orders(),
    "min_sku_margin": lambda: F.min("_contribution").cast(MONEY),
    "max_sku_margin": lambda: F.max("_contribution").cast(MONEY),
}
_RATIOS = {
    "realized_price": lambda: ratio(F.sum("_rev"), F.sum("_list")),
    "average_order_value": lambda: ratio(F.sum("_rev"), distinct_orders()),
    "sku_margin_spread": lambda: ratio(F.max("_contribution") - F.min("_contribution"), F.max("_contribution")),
}
_PRIOR = {"revenue_ly": "revenue", "revenue_yoy": "revenue", "profit_ly": "profit", "profit_yoy": "profit"}
MEASURE_NAMES: tuple[str, ...] = (*_SUMS, *_RATIOS, *_PRIOR)


def measure(fact: DataFrame, name: str, by: Sequence[str] = (), grain: Grain | str = YEAR) -> DataFrame:
    """One dashboard measure of the fact, per ``by`` (an empty ``by`` gives the grand total).

    Sums, counts, extremes and ratios aggregate the rows of each group. The prior-period
    measures (``revenue_ly``, ``revenue_yoy``, ``profit_ly``, ``profit_yoy``) need a period:
    they are computed per ``grain`` and ``by`` against the same period a year earlier.
    """
    rows = add_kpi_inputs(fact)
    if name in _SUMS or name in _RATIOS:
        agg = (_SUMS.get(name) or _RATIOS[name])()
        return rows.groupBy(*by).agg(agg.alias(name))
    if name in _PRIOR:
        grain = GRAINS[grain] if isinstance(grain, str) else grain
        groups = [g for g in by if g not in grain.keys]
        report = kpi_report(fact, grain, groups)
        return report.select(*grain.keys, *groups, name)
    raise ValueError(f"unknown measure {name}; known: {', '.join(MEASURE_NAMES)}")
