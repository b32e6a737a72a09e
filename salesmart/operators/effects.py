"""The effect of one measure on another, apart from what rows share with others of their group.

A least-squares fit with one coefficient per product, month and so on would need a column for each
product. Here the products' coefficients are removed by arithmetic: only sums per product travel,
and what is left to solve has one row and column per value of the other columns.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import materialize

#: Names of the measure and of the outcome among the features; those of column values start with a digit.
MEASURE, OUTCOME = "measure", "outcome"
#: Below this share of its scale, what other coefficients leave of a measure is rounding.
ROUNDING = 1e-11


def _products_of_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each pair of features, what the absorbed coefficients take from its sum of products."""
    for batch in batches:
        for group, units in batch.groupby("group", dropna=False):
            names, values = np.concatenate(units["names"].to_numpy()), np.concatenate(units["sums"].to_numpy())
            features, column = np.unique(names.astype(str), return_inverse=True)
            sums = np.zeros((len(units), len(features)))
            np.add.at(sums, (np.repeat(np.arange(len(units)), units["names"].map(len)), column), values)
            taken = sums.T @ (sums / units["n"].to_numpy()[:, None])
            one, other = np.nonzero(taken)
            yield pd.DataFrame({"group": group if isinstance(group, str) else None, "one": features[one], "other": features[other],
                                "raw": 0.0, "taken": taken[one, other]})


def _solved(sums: pd.DataFrame) -> pd.DataFrame:
    """The effect and its standard error from one group's sums of products."""
    features, place = np.unique(np.concatenate([sums["one"], sums["other"], [MEASURE, OUTCOME]]).astype(str), return_inverse=True)
    one, other = place[:len(sums)], place[len(sums):2 * len(sums)]
    raw, left = np.zeros((2, len(features), len(features)))
    raw[one, other] = sums["raw"]
    left[one, other] = sums["raw"] - sums["taken"]
    x, y = place[-2:]
    rest = np.setdiff1d(np.arange(len(features)), [x, y])
    # Each value's coefficient is measured in units of its number of rows, so that rare values aren't taken for rounding.
    scale = 1 / np.sqrt(raw[rest, rest])
    sizes, axes = np.linalg.eigh(left[np.ix_(rest, rest)] * scale[:, None] * scale)
    axes, sizes = axes[:, sizes > ROUNDING], sizes[sizes > ROUNDING]
    on_x, on_y = (axes.T @ (left[rest, column] * scale) for column in (x, y))
    own = left[x, x] - on_x @ (on_x / sizes)
    lines, units = sums["lines"].iloc[0], sums["units"].iloc[0]
    effect = error = None
    if own > ROUNDING * raw[x, x]:
        common = left[x, y] - on_x @ (on_y / sizes)
        effect = common / own
        free = lines - units - len(sizes) - 1
        unexplained = left[y, y] - on_y @ (on_y / sizes) - effect * common
        if free > 0:
            error = np.sqrt(max(unexplained, 0.0) / free / own)
    group = sums["group"].iloc[0]
    return pd.DataFrame({"group": [group if isinstance(group, str) else None], "lines": [lines],
                         "effect": pd.array([effect], "Float64"), "std_error": pd.array([error], "Float64")})


def adjusted_effect(rows: DataFrame, group: str, outcome: Column, measure: Column, unit: Column, others: Sequence[Column]) -> DataFrame:
    """Per ``group``: ``lines``, the ``effect`` of ``measure`` on ``outcome``, and its ``std_error``.

    Fits outcome = effect of the unit + one effect for each of ``others`` + effect * measure by least
    squares, every row weighing the same. There may be any number of units (such as products). The
    distinct values of ``others`` (such as months; at least one column) span a matrix that one task solves, so a group may
    have some thousands of them. ``effect`` is NULL where the other effects explain the measure
    completely, ``std_error`` also where no degree of freedom is left. A NULL group is a group; rows
    with any other NULL are left out.
    """
    labels = [f"o{i}" for i in range(len(others))]
    named = rows.select(F.col(group).cast("string").alias("group"), unit.alias("unit"), measure.cast("double").alias("x"),
                        outcome.cast("double").alias("y"), *[column.cast("string").alias(name) for column, name in zip(others, labels)])
    cells = materialize(named.dropna(subset=["unit", "x", "y", *labels]).groupBy("group", "unit", *labels).agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("x"), F.sum("y").alias("y"), F.sum(F.col("x") * F.col("x")).alias("xx"),
        F.sum(F.col("x") * F.col("y")).alias("xy"), F.sum(F.col("y") * F.col("y")).alias("yy")))
    values = [F.concat(F.lit(f"{i} "), name) for i, name in enumerate(labels)]
    x, y = F.lit(MEASURE), F.lit(OUTCOME)

    def both_ways(one: Column, other: Column, value: Column) -> list[Column]:
        return [F.struct(a.alias("one"), b.alias("other"), value.cast("double").alias("raw")) for a, b in ((one, other), (other, one))]

    pairs = [F.struct(x.alias("one"), x.alias("other"), F.col("xx").alias("raw")), F.struct(y.alias("one"), y.alias("other"), F.col("yy").alias("raw")),
             *both_ways(x, y, F.col("xy"))]
    for i, value in enumerate(values):
        pairs.append(F.struct(value.alias("one"), value.alias("other"), F.col("n").cast("double").alias("raw")))
        pairs += both_ways(value, x, F.col("x")) + both_ways(value, y, F.col("y"))
        for earlier in values[:i]:
            pairs += both_ways(value, earlier, F.col("n"))
    direct = cells.select("group", F.inline(F.array(*pairs))).withColumn("taken", F.lit(0.0))

    sums = F.array(*[F.struct(name.alias("name"), value.cast("double").alias("sum")) for name, value in
                     [(x, F.col("x")), (y, F.col("y")), *[(value, F.col("n")) for value in values]]])
    features = cells.select("group", "unit", "n", F.explode(sums).alias("f")).groupBy("group", "unit", "f.name").agg(F.sum("f.sum").alias("sum"))
    units = features.groupBy("group", "unit").agg(F.collect_list("name").alias("names"), F.collect_list("sum").alias("sums"),
                                                  F.sum(F.when(F.col("name").startswith("0 "), F.col("sum"))).alias("n"))
    taken = units.select("group", "names", "sums", "n").mapInPandas(
        _products_of_sums, "group string, one string, other string, raw double, taken double")
    matrix = direct.unionByName(taken).groupBy("group", "one", "other").agg(F.sum("raw").alias("raw"), F.sum("taken").alias("taken"))
    sizes = cells.groupBy("group").agg(F.sum("n").alias("lines"), F.count_distinct("unit").alias("units"))
    solvable = matrix.join(sizes.withColumnRenamed("group", "_group"), F.col("group").eqNullSafe(F.col("_group"))).drop("_group")
    return solvable.groupBy("group").applyInPandas(_solved, "group string, lines long, effect double, std_error double") \
        .withColumnRenamed("group", group)
