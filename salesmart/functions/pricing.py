"""Pricing rules: rate normalization, discount resolution, banding and money per line."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions import rules
from salesmart.functions.text import col

RATE_TYPE = "decimal(11,6)"


def normalize_rate(c: Column | str) -> Column:
    """A rate above 1 is a percentage and is divided by 100; otherwise it is a fraction."""
    x = col(c)
    return F.when(x > 1, x / 100).otherwise(x).cast(RATE_TYPE)


def resolve_discount(promo: Column | str, standard: Column | str,
                     low: Column | str, high: Column | str) -> Column:
    """Promo if present; else the standard rate clamped to [low, high] when both exist.

    The lower bound is tested first, so with inverted bounds a standard rate under ``low``
    gives ``low``. One missing bound disables clamping. A promo is never clamped.
    """
    promo, standard, low, high = col(promo), col(standard), col(low), col(high)
    clamped = (
        F.when(standard < low, low).when(standard > high, high).otherwise(standard)
    )
    return (
        F.when(promo.isNotNull(), promo)
        .when(low.isNotNull() & high.isNotNull(), clamped)
        .otherwise(standard)
        .cast(RATE_TYPE)
    )


def band_discount(c: Column | str, low_max: str = rules.BAND_LOW_MAX,
                  medium_max: str = rules.BAND_MEDIUM_MAX) -> Column:
    """'None' for NULL or not positive, 'Low' up to low_max, 'Medium' up to medium_max, else 'High'."""
    x = col(c)
    return (
        F.when(x.isNull() | (x <= 0), F.lit("None"))
        .when(x <= F.lit(Decimal(low_max)), F.lit("Low"))
        .when(x <= F.lit(Decimal(medium_max)), F.lit("Medium"))
        .otherwise(F.lit("High"))
    )


def discounted_revenue(revenue: Column | str, rate: Column | str) -> Column:
    """Revenue after discount, a NULL rate counting as no discount."""
    return ((F.lit(1) - F.coalesce(col(rate), F.lit(0))) * col(revenue)).cast("decimal(38,6)")


def unit_contribution(sale_price: Column | str, rate: Column | str, cost_price: Column | str) -> Column:
    """Money left per unit after discount and cost."""
    return col(sale_price) * (F.lit(1) - F.coalesce(col(rate), F.lit(0))) - col(cost_price)


def line_financials(price: Column | str, cost: Column | str, units: Column | str) -> dict[str, Column]:
    """Revenue at list price and total cost of a line (decimal(29,2)); shipping plays no part."""
    return {
        "revenue": (col(price) * col(units)).cast("decimal(29,2)"),
        "total_cost": (col(cost) * col(units)).cast("decimal(29,2)"),
    }
