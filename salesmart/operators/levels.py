"""Lasting changes of a series: the cuts after which its values keep to another level."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

#: Results that differ by less are the same.
TIE = 1e-9


def level_starts(values: np.ndarray, shortest: int = 3) -> list[int]:
    """Where the levels of a series begin, the first at 0.

    With E the summed squared distances of n values from the mean of their level, the cuts minimize
    n * ln((E + 1) / n) + 2 * cuts * ln(n): each cut must explain enough to be worth it. A level has
    at least ``shortest`` values. Ties go to fewer cuts, then to earlier ones. The work grows with
    the cube of the series' length.
    """
    n = len(values)
    if n < 2 * shortest:
        return [0]
    # spread[i, j]: squared distances from their mean of the values from i to before j, summed up value by value, which keeps small ones exact.
    spread = np.full((n + 1, n + 1), np.inf)
    mean, squares = np.zeros(n), np.zeros(n)
    for end in range(1, n + 1):
        counts = end - np.arange(end)
        off = values[end - 1] - mean[:end]
        mean[:end] += off / counts
        squares[:end] += off * (values[end - 1] - mean[:end])
        long_enough = max(end - shortest + 1, 0)
        spread[:long_enough, end] = squares[:long_enough]
    # least[k][i]: the least spread of the values from i on in k + 1 levels.
    least = [spread[:, n]]
    while (len(least) + 1) * shortest <= n:
        least.append((spread + least[-1]).min(axis=1))
    cost = [n * math.log((rest[0] + 1) / n) + 2 * cuts * math.log(n) for cuts, rest in enumerate(least)]
    cuts = next(cuts for cuts, value in enumerate(cost) if value <= min(cost) + TIE)
    allowed = max(least[cuts][0], n * math.exp((min(cost) + TIE - 2 * cuts * math.log(n)) / n) - 1)
    starts, used = [0], 0.0
    for left in range(cuts - 1, -1, -1):
        total = used + spread[starts[-1]] + least[left]
        cut = int(np.argmax(total <= max(allowed, total.min())))
        used += spread[starts[-1], cut]
        starts.append(cut)
    return starts


def levels(series: Column, shortest: int = 3) -> Column:
    """The levels of an array of numbers: an array of (``start``, ``size``, ``mean``), see ``level_starts``."""

    @pandas_udf("array<int>")
    def cut(batch: pd.Series) -> pd.Series:
        return batch.map(lambda values: level_starts(np.asarray(values, float), shortest))

    def level(start: Column, number: Column, starts: Column) -> Column:
        size = F.coalesce(F.get(starts, number + 1), F.size(series)) - start
        total = F.aggregate(F.slice(series, start + 1, size), F.lit(0.0), lambda sum_, value: sum_ + value)
        return F.struct(start.alias("start"), size.alias("size"), (total / size).alias("mean"))

    return F.transform(F.array(cut(series)), lambda starts: F.transform(starts, lambda start, number: level(start, number, starts)))[0]
