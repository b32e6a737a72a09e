"""Data quality checks over clean tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """One row with, per named rule, the number of rows where the condition is true."""
    return df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules.items()])


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """A quick look at ``n`` rows; ordered only when ``order_by`` is given."""
    return df.orderBy(*order_by).limit(n) if order_by else df.limit(n)


def profile_parsing(df: DataFrame, pairs: Mapping[str, tuple[Column, Column]]) -> DataFrame:
    """Per cleaned column: raw values present, parsed, failed to parse and filled in.

    ``pairs`` maps a column name to its (raw, cleaned) expressions over the same row.
    All counts come from one pass; the result is stacked into one row per column.
    """
    aggs = []
    for i, (raw, clean) in enumerate(pairs.values()):
        aggs += [
            F.count_if(raw.isNotNull()).alias(f"p{i}"),
            F.count_if(clean.isNotNull()).alias(f"c{i}"),
            F.count_if(raw.isNotNull() & clean.isNull()).alias(f"f{i}"),
            F.count_if(raw.isNull() & clean.isNotNull()).alias(f"m{i}"),
        ]
    wide = df.agg(*aggs)
    structs = [
        F.struct(F.lit(name).alias("column_name"), F.col(f"p{i}").alias("raw_present"),
                 F.col(f"c{i}").alias("parsed"), F.col(f"f{i}").alias("failed"),
                 F.col(f"m{i}").alias("imputed"))
        for i, name in enumerate(pairs)
    ]
    return wide.select(F.inline(F.array(*structs)))
