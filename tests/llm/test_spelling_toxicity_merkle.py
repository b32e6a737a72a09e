"""Spelling variants and Merkle proofs against plain Python versions; toxicity on held-out texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from salesmart.llm import merkle, spelling, toxicity


def edits(one: str, other: str) -> int:
    row = list(range(len(other) + 1))
    for i, a in enumerate(one, 1):
        before, row[0] = row[0], i
        for j, b in enumerate(other, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (a != b))
    return row[-1]


def test_variants_equal_all_pairs(spark):
    rng = random.Random(5)
    # Few letters, repeated ones and letters of two bytes, so that words have many neighbours.
    counts = {"".join(rng.choices("aabbéÿ", k=rng.randint(1, 7))): rng.choice([1, 2, 3, 4, 8, 9, 40]) for _ in range(250)}
    counts |= {"aaaa": 5, "aaaaa": 10, "x" * 3000: 3, "x" * 3001: 9}
    rows = [(word, n) for word, n in counts.items()] + [("aaaa", 1), (None, 4)]
    counts["aaaa"] += 1
    found = {row["word"]: row for row in spelling.group_variants(spark.createDataFrame(rows, "word string, n long")).collect()}
    assert found.keys() == counts.keys()
    short = [word for word in counts if len(word) < 1000]
    near = {word: [other for other in short if abs(len(word) - len(other)) < 2 and edits(word, other) == 1] for word in short}
    near |= {"x" * 3000: ["x" * 3001], "x" * 3001: ["x" * 3000]}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if best and counts[best] >= 2 * counts[word] else None
    for word, row in found.items():
        root = word
        while forms[root]:
            root = forms[root]
        assert tuple(row) == (word, forms[word], root, counts[word], len(near[word]), counts.get(forms[word])), word


def test_node_pairs_are_never_broadcast(spark, tmp_path):
    # Stored words look small to Spark, but each has as many pairs as letters, twice.
    spark.createDataFrame([("brake", 9), ("brakes", 3)], "word string, n long").write.parquet(f"{tmp_path}/words")
    near = spelling.near_words(spark.read.parquet(f"{tmp_path}/words"))
    assert "Broadcast" not in near._jdf.queryExecution().executedPlan().toString()
    assert sorted(near.collect()) == [("brake", "brakes", 3), ("brakes", "brake", 9)]


def test_words_of_texts(spark):
    texts = [("Größe größe, GRÖßE-größe x2größe",), (None,), ("",), ("abcd abcd abcd Hello hello hello1hell÷",)]
    found = spelling.count_words(spark.createDataFrame(texts, "text string"))
    # Only A to Z are lower-cased, so the capital umlaut makes another word, found once.
    assert {tuple(row) for row in found.collect()} == {("größe", 4), ("hello", 3)}


def test_no_words(spark):
    empty = spark.createDataFrame([], "word string, n long")
    assert spelling.group_variants(empty).collect() == []
    with pytest.raises(ValueError):
        spelling.group_variants(empty, dominance=1)


def sha(*values: str) -> str:
    return hashlib.sha256("".join(values).encode()).hexdigest()


def combined(nodes: list[str], arity: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over ``nodes`` and for each of them the siblings on its path, by direct recursion."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[i:i + arity] for i in range(0, len(nodes), arity)]
    root, above = combined([sha(*run) for run in runs], arity)
    return root, [[("".join(run[:i]), "".join(run[i + 1:])), *path] for run, path in zip(runs, above) for i in range(len(run))]


@pytest.mark.parametrize("arity", [2, 3, 5])
def test_manifest_equals_recursion(spark, arity):
    rng = random.Random(arity)
    # Made-up rows: one large source, sources of one row, null and repeated ids, and clashing column names.
    sources = ["hot"] * 60 + [None] * 4 + ["é"] * 3 + ["z", "Z", ""] + ["even"] * 9
    rows = [(rng.choice([None, *range(50)]), source, rng.choice([None, "", "text", "späte Zeile\n"]), i) for i, source in enumerate(sources)]
    rows.append(rows[0])
    frame = spark.createDataFrame(rows, "id long, root string, text string, number long").repartition(7)
    leaves = frame.withColumn("leaf", merkle.leaf_digest("id", "root", "text", "number")).withColumnsRenamed({"root": "source"})
    found = merkle.manifest(leaves, "leaf", group="source", order="id", arity=arity).withColumn("back", merkle.folded_root("leaf"))

    field = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    groups: dict = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, sha(*map(field, row))))
    ordered = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: (sorted(groups[name]), *combined([leaf for *_, leaf in sorted(groups[name])], arity)) for name in ordered}
    root, tops = combined([trees[name][1] for name in ordered], arity)
    expected = Counter((leaf, trees[name][1], root, tuple(path + top))
                       for name, top in zip(ordered, tops) for (*_, leaf), path in zip(trees[name][0], trees[name][2]))
    rows = found.collect()
    assert Counter((row["leaf"], row["subroot"], row["root"], tuple(map(tuple, row["path"]))) for row in rows) == expected
    assert all(row["back"] == root for row in rows)


def test_changed_row_is_noticed(spark):
    rows = spark.range(10).select("id", F.lit("a").alias("source"), merkle.leaf_digest("id").alias("leaf"),
                                  merkle.leaf_digest(F.when(F.col("id") == 4, F.lit(40)).otherwise(F.col("id"))).alias("received"))
    found = merkle.manifest(rows, "leaf", group="source", order="id").withColumn("right", F.expr("true"))
    folded = found.select("id", (merkle.folded_root("received") == F.col("root")).alias("same"))
    assert {row["id"] for row in folded.where("NOT same").collect()} == {4}


def test_manifest_of_one_row_and_of_none(spark):
    one = spark.createDataFrame([(1, None, "x")], "id int, source string, leaf string")
    row = merkle.manifest(one, "leaf", group="source", order="id").withColumn("proof", merkle.proof_digest()).first()
    assert (row["subroot"], row["root"], row["path"], row["proof"]) == ("x", "x", [], sha())
    assert merkle.manifest(one.limit(0), "leaf", group="source", order="id").collect() == []


def toxic_rows():
    rng = random.Random(3)
    # Made-up words; the last three stand for insults.
    plain, insults = ["river", "stone", "walks", "quiet", "garden", "letters", "evening"], ["gromfash", "blurtnik", "zwackel"]
    for number in range(600):
        words = rng.choices(plain, k=rng.randint(20, 60))
        if number % 5 == 0:
            words[rng.randrange(len(words))] = rng.choice(insults).upper() if number % 2 else rng.choice(insults)
        yield number, " ".join(words), int(number % 5 == 0)


def test_toxicity_of_unseen_texts(spark):
    rows = spark.createDataFrame(list(toxic_rows()), "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(rows, rows.where("doc_id < 400"))
    # A column named like the output is replaced.
    scored = toxicity.score_toxicity(rows.where("doc_id >= 400").withColumn("score", F.lit("old")), model)
    assert {(row["toxic"], row["score"] >= 0.7) for row in scored.collect()} == {(0, False), (1, True)}


def test_toxicity_of_odd_rows(spark):
    schema = "doc_id long, text string, toxic int"
    odd = spark.createDataFrame([(1, None, 1), (2, "", 0), (None, "ab", 1), (3, "x" * 3_000_000, 0), (3, "a", 1), (4, "a", 2)], schema)
    model = toxicity.fit_toxicity(odd, odd)
    scores = [row["score"] for row in toxicity.score_toxicity(odd, model).collect()]
    assert len(scores) == 6 and all(0 <= score <= 1 for score in scores)
    none = toxicity.fit_toxicity(odd, odd.limit(0))
    assert {row["score"] for row in toxicity.score_toxicity(odd, none).collect()} == {0.5}
    assert toxicity.score_toxicity(odd.limit(0), model).collect() == []
