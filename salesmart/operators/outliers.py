"""Values far from what is usual in their group, judged by medians, which outliers can't move."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.joins import materialize

#: Makes the median deviation of normally distributed values comparable with a standard deviation.
NORMAL = 0.6745
#: Slices per unit in which a median is first sought.
SLICES = 1000


def _same_group(groups: Sequence[str]) -> Column:
    return reduce(and_, [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in groups])


def _renamed(df: DataFrame, groups: Sequence[str]) -> DataFrame:
    return df.withColumnsRenamed({name: f"_{name}" for name in groups})


def weighted_median(rows: DataFrame, groups: Sequence[str], value: str, weight: str) -> DataFrame:
    """The exact median of ``value`` per group, each row counting ``weight`` times.

    The middle two of an even count are averaged. Rows are first counted in narrow slices of the
    values. Only the slices that hold the middle are then sorted, so no task sorts a whole group.
    """
    sliced = rows.withColumn("_slice", F.floor(F.col(value) * SLICES))
    counts = sliced.groupBy(*groups, "_slice").agg(F.sum(weight).alias("_here"))
    whole = Window.partitionBy(*groups)
    counts = counts.withColumns({
        "_until": F.sum("_here").over(whole.orderBy("_slice")), "_total": F.sum("_here").over(whole)})
    low, high = F.expr("(_total + 1) div 2"), F.expr("_total div 2 + 1")
    middle = counts.where((F.col("_until") >= low) & (F.col("_until") - F.col("_here") < high)).select(
        *groups, F.col("_slice").alias("_middle"), (F.col("_until") - F.col("_here")).alias("_before"), low.alias("_low"), high.alias("_high"))
    inside = sliced.join(_renamed(middle, groups), _same_group(groups) & (F.col("_slice") == F.col("_middle")))
    upto = F.col("_before") + F.sum(weight).over(Window.partitionBy(*groups, "_slice").orderBy(value))
    reached = inside.withColumn("_upto", upto)
    at = lambda rank: F.min(F.when(F.col("_upto") >= F.col(rank), F.col(value)))
    return reached.groupBy(*groups).agg(((at("_low") + at("_high")) / 2).alias("median"))


def outlying_values(rows: DataFrame, groups: Sequence[str], value: str, weight: str, limit: float = 3.5) -> DataFrame:
    """The rows whose positive ``value`` is far from the median of their group, on a logarithmic scale.

    ``score`` is the distance from the median in units of the group's usual distance, much like a
    number of standard deviations; rows above ``limit`` are returned, with the group's
    ``typical_value``. ``weight`` says how often a row's value occurs. Groups with the same value in
    more than half of their rows have no usual distance, so nothing stands out there. Values that are
    NULL, zero or negative are left out.
    """
    kept = rows.where(F.col(value) > 0).withColumn("_log", F.log(F.col(value).cast("double")))
    medians = _renamed(weighted_median(kept, groups, "_log", weight), groups)
    apart = materialize(kept.join(medians, _same_group(groups)).withColumn("_apart", F.abs(F.col("_log") - F.col("median"))).drop(*medians.columns[:-1]))
    usual = _renamed(weighted_median(apart, groups, "_apart", weight).withColumnRenamed("median", "_usual"), groups)
    scored = apart.join(usual.where("_usual > 0"), _same_group(groups)).withColumn("score", NORMAL * F.col("_apart") / F.col("_usual"))
    return scored.where(F.col("score") > limit).select(*rows.columns, F.exp("median").alias("typical_value"), "score")
