"""Similar texts found by shared words and parts, against comparisons of all pairs."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from salesmart.jobs import matching
from salesmart.operators.similarity import _telling, _weighted, close_spellings, match_by_words
from tests.compare import assert_same_rows, run_reference_sql


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_listings_match_reference_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    _, expected = run_reference_sql(base, matching.MATCH_LISTINGS_TO_PRODUCTS_SQL)
    assert_same_rows([tuple(row) for row in matching.match_listings_to_products(spark, base).collect()], expected)


@pytest.mark.parametrize("least", [0.2, 0.55, 1.0])
def test_words_match_as_in_all_pairs(spark, least):
    rng = random.Random(int(least * 100))
    words = [f"w{i}" for i in range(12)]
    text = lambda: " ".join(rng.choices(words, weights=range(1, 13), k=rng.randint(0, 6))) or None
    left, right = [(i, text()) for i in range(120)], [(i, text()) for i in range(150)]
    known = Counter(word for _, value in right for word in set((value or "").split()))
    weigh = lambda found: sum(math.log(1 + len(right) / (1 + known[word])) for word in found)
    expected = []
    for i, a in left:
        for j, b in right:
            a_words, b_words = set((a or "").split()), set((b or "").split())
            if a_words and b_words and weigh(a_words & b_words) / weigh(a_words | b_words) >= least - 1e-12:
                expected.append((i, j, weigh(a_words & b_words) / weigh(a_words | b_words)))
    found = match_by_words(spark.createDataFrame(left, "a long, x string"), spark.createDataFrame(right, "b long, y string"),
                           "a", "b", "x", "y", least)
    assert expected and found.columns == ["a", "b", "similarity"]
    assert_same_rows([tuple(row) for row in found.collect()], expected)


def test_listing_join_compares_no_cross_product(spark, tiny_dir):
    plan = matching.match_listings_to_products(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_one_common_word_of_several_brings_no_texts_together(spark):
    weights = spark.createDataFrame([("common", 2.0)], "word string, weight double")
    texts = [spark.createDataFrame([(f"common {side}{i} {side}x{i}",) for i in range(20)], "key string") for side in "lr"]
    left, right = (_telling(_weighted(keys, weights, 1.0), 0.55, prefix) for keys, prefix in zip(texts, ("l_", "r_")))
    assert left.join(right, [name for name in left.columns if name in right.columns]).count() == 0


def test_case_punctuation_and_order_do_not_matter(spark):
    left = spark.createDataFrame([(1, "KN94 – Coilover-set, SET"), (2, None), (3, "...")], "a int, x string")
    right = spark.createDataFrame([(1, "coilover set (kn94)"), (2, "Größe ٣"), (3, None), (4, "")], "b int, y string")
    rows = match_by_words(left, right, "a", "b", "x", "y", 0.9).collect()
    assert [(row["a"], row["b"], round(row["similarity"], 9)) for row in rows] == [(1, 1, 1.0)]


def edits(one: str, other: str) -> int:
    row = list(range(len(other) + 1))
    for i, a in enumerate(one, 1):
        before, row[0] = row[0], i
        for j, b in enumerate(other, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (a != b))
    return row[-1]


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_close_spellings_equal_all_pairs(spark, distance):
    rng = random.Random(distance)
    labels = sorted({"".join(rng.choices("abü", k=rng.randint(1, 9))) for _ in range(150)} | {"x" * 400, "x" * 401 + "y"})
    found = close_spellings(spark.createDataFrame([("g", label) for label in labels] + [("h", "x" * 400)], "g string, l string"), "g", "l", distance)
    expected = {("g", a, b, edits(a, b)) for a in labels for b in labels
                if a != b and abs(len(a) - len(b)) <= distance and edits(a, b) <= distance}
    rows = [tuple(row) for row in found.collect()]
    assert len(rows) == len(expected) and set(rows) == expected


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_misspelled_labels_equal_all_pairs(spark, request, folder):
    base = request.getfixturevalue(folder)
    counts: dict = defaultdict(Counter)
    for table, columns in (("sales_log", matching.SALES_LABELS), ("part_inventory", matching.PRODUCT_LABELS)):
        for row in spark.read.parquet(f"{base}/{table}.parquet").select(*columns).collect():
            for column in columns:
                if (row[column] or "").strip(" "):
                    counts[column][row[column].strip(" ").lower()] += 1
    expected = []
    for column, labels in counts.items():
        for label, rows in labels.items():
            close = [(-more, edits(label, other), other) for other, more in labels.items()
                     if more >= 3 * rows and abs(len(other) - len(label)) <= 2 and edits(label, other) <= 2]
            if close:
                more, distance, other = min(close, key=lambda found: (found[0], found[1], found[2].encode()))
                expected.append((column, label, rows, other, -more, distance))
    assert_same_rows([tuple(row) for row in matching.misspelled_labels(spark, base).collect()], expected)
    assert expected
