"""Effects, outliers, levels and periods against plain computations."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.functions import month_key, text_key
from salesmart.jobs import analysis
from salesmart.jobs.inputs import MartInputs
from salesmart.operators.effects import adjusted_effect
from salesmart.operators.levels import level_starts
from salesmart.operators.outliers import weighted_median
from salesmart.operators.periods import key_summaries, keys_in_periods
from tests.compare import assert_same_rows, run_reference_sql


def fitted(rows: list[tuple]) -> tuple:
    """Lines, effect and standard error of (unit, other values ..., measure, outcome) by a fit with a column for each value."""
    columns = [np.array(column) for column in zip(*rows)]
    *labels, x, y = columns
    dummies = np.hstack([(label[:, None] == np.unique(label)).astype(float) for label in labels])
    rank = np.linalg.matrix_rank(dummies)
    x, y = x.astype(float), y.astype(float)
    left = x - dummies @ np.linalg.lstsq(dummies, x)[0]
    if left @ left <= 1e-10 * (x @ x):
        return len(rows), None, None
    outcome = y - dummies @ np.linalg.lstsq(dummies, y)[0]
    effect = left @ outcome / (left @ left)
    free = len(rows) - rank - 1
    error = math.sqrt(((outcome - effect * left) ** 2).sum() / free / (left @ left)) if free > 0 else None
    return len(rows), effect, error


def assert_effects(found, groups):
    found = {row[0]: tuple(row)[1:] for row in found}
    assert found.keys() == groups.keys()
    for name, rows in groups.items():
        expected = [None if value is None else pytest.approx(value, rel=1e-5, abs=1e-5) for value in fitted(rows)]
        assert list(found[name]) == expected, name


def test_effects_as_in_a_full_fit(spark):
    rng = random.Random(3)
    groups = {name: [] for name in ("a", "b", None, "same", "few", "zero")}
    for name, rows in groups.items():
        for _ in range(3 if name == "few" else 400):
            unit, month, kind = f"p{rng.randrange(30)}", f"m{rng.randrange(12)}", rng.choice("xyz")
            measure = {"same": int(month[1:]) / 10 + ord(kind), "zero": 0.0}.get(name, rng.choice([0.0, 0.05, 0.1, 0.25]))
            rows.append((unit, month, kind, measure, int(unit[1:]) + 0.7 * measure + rng.gauss(0, 0.1)))
    schema = "g string, unit string, month string, kind string, x double, y double"
    rows = spark.createDataFrame([(name, *row) for name, part in groups.items() for row in part] + [("a", None, "m1", "x", 0.1, 1.0), ("a", "p1", None, "x", 0.1, 1.0)], schema)
    effects = adjusted_effect(rows, "g", F.col("y"), F.col("x"), F.col("unit"), [F.col("month"), F.col("kind")])
    assert_effects(effects.collect(), groups)
    assert effects.where("g = 'a'").first()["effect"] == pytest.approx(0.7, abs=0.2)
    assert adjusted_effect(rows.limit(0), "g", F.col("y"), F.col("x"), F.col("unit"), [F.col("month")]).count() == 0


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_discount_effect_as_in_a_full_fit(spark, request, folder):
    base = request.getfixturevalue(folder)
    rows = MartInputs(spark, base).fact.where("Units_Sold >= 1 and Product_ID is not null and Customer_Type is not null").select(
        "Category", text_key("Product_ID"), month_key("Date"), text_key("Customer_Type"),
        F.coalesce("Applied_Discount", F.lit(0)).cast("double"), F.log("Units_Sold")).collect()
    groups = {}
    for name, *row in rows:
        groups.setdefault(name, []).append(tuple(row))
    assert_effects(analysis.discount_effect_on_units(spark, base).collect(), groups)


def test_weighted_median(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["a", "b", None]), rng.choice([-1.5, 0.0, 0.0001, 0.0002, rng.uniform(-3, 3)]), rng.randint(1, 4)) for _ in range(300)]
    rows += [("two", 1.0, 1), ("two", 5.0, 1), ("one", 7.0, 1)]
    expected = {name: statistics.median([v for g, v, n in rows if g == name for _ in range(n)]) for name in {row[0] for row in rows}}
    found = weighted_median(spark.createDataFrame(rows, "g string, v double, n long"), ["g"], "v", "n").collect()
    assert {row.g: row["median"] for row in found} == pytest.approx(expected) and len(found) == len(expected)


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
@pytest.mark.parametrize("job, sql", [(analysis.outlying_amounts, analysis.OUTLYING_AMOUNTS_SQL),
                                      ])
def test_job_as_in_reference_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    found = job(spark, base)
    columns, expected = run_reference_sql(base, sql)
    assert found.columns == columns and expected
    assert_same_rows([tuple(row) for row in found.collect()], expected)


def best_starts(values: list[float]) -> list[int]:
    """Where levels start, by trying all cuts."""
    n, tried = len(values), []
    for cuts in range(n // 3):
        for chosen in itertools.combinations(range(3, n - 2), cuts):
            edges = [0, *chosen, n]
            parts = [values[a:b] for a, b in itertools.pairwise(edges)]
            if min(map(len, parts)) >= 3:
                spread = sum(statistics.pvariance(part) * len(part) for part in parts)
                tried.append((n * math.log((spread + 1) / n) + 2 * cuts * math.log(n), cuts, edges[:-1]))
    if not tried:
        return [0]
    return min((cuts, starts) for cost, cuts, starts in tried if cost <= min(tried)[0] + 1e-9)[1]


def test_levels_as_in_all_cuts():
    rng = random.Random(6)
    assert level_starts(np.array([])) == level_starts(np.array([1.0, 9.0, 9.0, 1.0, 1.0])) == [0]
    several = 0
    for _ in range(150):
        n, level, values = rng.randint(1, 13), 0, []
        for _ in range(n):
            level = rng.choice([level, level, level, rng.randint(0, 5) * 100])
            values.append(float(level + rng.choice([0, 0, rng.randint(-9, 9)])))
        found = level_starts(np.array(values))
        assert found == best_starts(values), values
        several += len(found) > 2
    assert several > 10


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_level_shifts_cover_all_months(spark, request, folder):
    base = request.getfixturevalue(folder)
    series, first = analysis.monthly_series(spark, base)
    name = lambda number: f"{(first + number) // 12:04d}-{(first + number) % 12 + 1:02d}"
    expected = []
    for category, country, values in series.collect():
        starts, before = level_starts(np.array(values)), None
        for start, end in itertools.pairwise([*starts, len(values)]):
            mean = statistics.fmean(values[start:end])
            expected.append((category, country, name(start), name(end - 1), mean, None if before is None else mean - before))
            before = mean
    assert_same_rows([tuple(row) for row in analysis.revenue_level_shifts(spark, base).collect()], expected)
    total = MartInputs(spark, base).fact.agg(F.sum("Discount_revenue")).first()[0]
    assert sum(sum(row["revenue"]) for row in series.collect()) == pytest.approx(float(total))


def test_keys_in_any_period(spark):
    rng = random.Random(7)
    start = dt.date(2019, 12, 20)
    rows = [(start + dt.timedelta(rng.randrange(1500)), rng.choice([None, "", f"o{rng.randrange(3000)}"])) for _ in range(4000)] + [(None, "x")]
    periods = [(start + dt.timedelta(a), start + dt.timedelta(a + length)) for a, length in
               [(rng.randrange(-50, 1500), rng.choice([-1, 0, 1, 6, 27, 364, 1300])) for _ in range(80)]]
    summaries = key_summaries(spark.createDataFrame(rows, "day date, key string"), "day", F.col("key"))
    found = keys_in_periods(summaries, spark.createDataFrame(periods + periods[:3], "first_day date, last_day date")).collect()
    assert len(found) == len(set(periods))
    for first, last, estimate in found:
        exact = len({key for day, key in rows if day and first <= day <= last})
        assert estimate == pytest.approx(exact, rel=0.05, abs=1e-3), (first, last)
