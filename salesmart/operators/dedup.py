"""Duplicate handling: exact repeats, latest version per key, duplicate key reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of 64 bits in the filter of repeated rows; a power of two.
_FILTER_ROWS = 1 << 20


def dedup_exact(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per group of rows equal on ``keys`` (all columns by default), NULLs equal.

    Aggregates map-side before the shuffle, so many copies of one row cost one row of
    network traffic per task.
    """
    return df.dropDuplicates(list(keys)) if keys else df.dropDuplicates()


def latest_per_key(df: DataFrame, keys: Sequence[str | Column], order_by: Sequence[Column]) -> DataFrame:
    """The first row of each key group under ``order_by`` (put the newest first).

    Spark limits each group to one row on both sides of the shuffle, so a key with many
    versions does not travel whole.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def duplicate_keys(df: DataFrame, key: Column, display: str, count_name: str = "dupes") -> DataFrame:
    """Key groups with more than one row: the smallest spelling of ``display`` and the row count."""
    return (
        df.groupBy(key.alias("_key"))
        .agg(F.min(display).alias(display), F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
        .select(display, count_name)
    )


def possibly_repeated(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """All rows that are equal to another on ``keys`` (NULLs equal), with few of the others.

    Only digests of the rows are grouped. Those that occur again set a bit in a filter of fixed
    size, which is brought to the rows, so unique rows are left out where they are read.
    """
    marked = df.withColumn("_digest", F.xxhash64(*keys))
    place = F.shiftrightunsigned("_digest", 6).bitwiseAND(F.lit(_FILTER_ROWS - 1)).alias("_place")
    bit = F.expr("shiftleft(1L, cast(_digest & 63 as int))")
    repeated = marked.groupBy("_digest").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    bits = repeated.groupBy(place).agg(F.bit_or(bit).alias("_bits"))
    found = marked.select("*", place).join(F.broadcast(bits), "_place")
    return found.where(F.col("_bits").bitwiseAND(bit) != 0).select(*df.columns)
