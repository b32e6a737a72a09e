"""Groups with an excess of events, against trying all combinations."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from salesmart.jobs import reports


def all_combinations(rows: list[tuple], columns: tuple[str, ...], top: int, longest: int) -> list[tuple]:
    """The expected groups; the last field of a row tells whether the event happened."""
    total, happened = len(rows), sum(bool(row[-1]) for row in rows)
    sizes, events = Counter(), Counter()
    for row in rows:
        for length in range(1, longest + 1):
            for chosen in combinations(range(len(columns)), length):
                key = tuple((i, row[i]) for i in chosen)
                sizes[key] += 1
                events[key] += bool(row[-1])
    score = {key: events[key] * total - sizes[key] * happened for key in sizes} | {(): 0}
    good = [key for key in sizes if score[key] > max(0, *(score[key[:i] + key[i + 1:]] for i in range(len(key))))]
    good.sort(key=lambda key: (-score[key], len(key), [(columns[i], value is not None, value or "") for i, value in key]))
    return [([(columns[i], value) for i, value in key], sizes[key], events[key], pytest.approx(score[key] / total)) for key in good[:top]]


def found(groups) -> list[tuple]:
    return [([tuple(c) for c in row["conditions"]], row["rows"], row["events"], row["excess"]) for row in groups.collect()]


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_return_hotspots_as_in_all_combinations(spark, request, folder):
    base = request.getfixturevalue(folder)
    rows = [tuple(row) for row in reports.return_factors(spark, base).collect()]
    assert found(reports.return_hotspots(spark, base)) == all_combinations(rows, reports.RETURN_FACTORS, 20, 3)
