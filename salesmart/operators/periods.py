"""Approximate distinct counts for any period, from summaries that were stored once.

A summary is a sketch of the keys seen in a block of days. Blocks of 1, 2, 4 and so on days are
stored, so that a period is put together from few of them: four years need about 15, not 1,461.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import materialize

#: The longest blocks have 2 to this power days.
LONGEST_BLOCK = 9
#: Sketches have 2 to this power registers: a standard error of 0.8 %, exact for small periods.
SKETCH_SIZE = 14


def _block(day: Column, level: Column) -> Column:
    """Number of the block of 2 to the ``level`` days that holds this day (days since 1970)."""
    return F.floor(day / F.pow(F.lit(2), level))


def key_summaries(rows: DataFrame, day: str, key: Column) -> DataFrame:
    """(``level``, ``block``, ``keys``): a sketch of the distinct keys of each block of days.

    A NULL key counts as one more key. Rows without a day are left out.
    """
    # The mark keeps empty keys, which sketches would skip, and tells them from NULL.
    marked = F.coalesce(F.concat(F.lit("k"), key.cast("string")), F.lit("null"))
    days = materialize(rows.where(F.col(day).isNotNull()).groupBy(F.unix_date(day).alias("day")).agg(
        F.hll_sketch_agg(marked, SKETCH_SIZE).alias("keys")))
    levels = F.explode(F.sequence(F.lit(0), F.lit(LONGEST_BLOCK))).alias("level")
    return days.select("day", "keys", levels).groupBy("level", _block(F.col("day"), F.col("level")).alias("block")).agg(
        F.hll_union_agg("keys").alias("keys"))


def keys_in_periods(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """``estimate``: about how many distinct keys each period (``first_day``, ``last_day``) had.

    Both days are included; periods may overlap. Repeated periods give one row. A period without
    rows, or whose last day comes before its first, has 0.
    """
    first, end = F.unix_date("first_day"), F.unix_date("last_day") + 1

    def inside(level: Column, block: Column) -> Column:
        size = F.pow(F.lit(2), level)
        return (block * size >= first) & ((block + 1) * size <= end)

    def largest(level: Column) -> Column:
        """The period's blocks of this level that are no half of a larger one within it.

        Below the top level, only the first and the last block can be such.
        """
        size = F.pow(F.lit(2), level)
        low, high = F.ceil(first / size), F.floor(end / size) - 1
        edges = F.filter(F.array_distinct(F.array(low, high)), lambda block: inside(level, block) & ~inside(level + 1, F.floor(block / 2)))
        every = F.when(low <= high, F.sequence(low, high)).otherwise(F.array().cast("array<bigint>"))
        return F.transform(F.when(level < LONGEST_BLOCK, edges).otherwise(every),
                           lambda block: F.struct(level.alias("level"), block.alias("block")))

    asked = periods.select("first_day", "last_day").distinct()
    blocks = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(LONGEST_BLOCK)), largest))
    parts = asked.select("first_day", "last_day", F.inline_outer(blocks))
    return parts.join(summaries, ["level", "block"], "left").groupBy("first_day", "last_day").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("keys")), F.lit(0)).cast("double").alias("estimate"))
