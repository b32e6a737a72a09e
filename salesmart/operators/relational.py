"""Relational building blocks of the pipelines: projection, conditional updates, sorting,
and the two joins that price a sale."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_rename(df: DataFrame, mapping: Mapping[str, Column | str], keep_all: bool = False) -> DataFrame:
    """Select (and rename) columns: output name -> column or input name; ``keep_all`` extends ``*``."""
    cols = [(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in mapping.items()]
    return df.select("*", *cols) if keep_all else df.select(*cols)


def update_where(df: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Rewrite columns on rows meeting ``condition``; every right-hand side sees the old row."""
    return df.withColumns({name: F.when(condition, value).otherwise(F.col(name))
                           for name, value in assignments.items()})


def sort_dataset(df: DataFrame, keys: Sequence[str] = ("Date", "Order_ID")) -> DataFrame:
    """Total order by ``keys`` ascending, NULLs first."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def join_monthly_policy(sales: DataFrame, policies: DataFrame,
                        keys: Sequence[str] = ("_month", "_cat_key")) -> DataFrame:
    """Left join sales to the policy of their month and customer category.

    Not an as-of join: a month without a policy inherits nothing.
    """
    return sales.join(policies, list(keys), "left")


def enrich_products(sales: DataFrame, products: DataFrame, key: str = "_prod_key") -> DataFrame:
    """Left join sales to every product row with their product key.

    A product listed twice gives two rows; an unknown product keeps the sale with NULL
    product columns.
    """
    return sales.join(products, key, "left")
