"""Learned text operators: held-out accuracy, proper probabilities, and odd rows."""

from __future__ import annotations

import collections
import math
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.compute
import pytest
from pyspark.sql import functions as F

from salesmart.llm import jobs, language, mixing, quality, suffix_tree

SCHEMA = "doc_id long, text string, lang string, score string, label int"


def invented_rows(count: int) -> list[tuple]:
    """Made-up texts in two invented languages; every third is shouted junk, labelled 0."""
    rng = random.Random(5)
    words = {"aa": ["tilo", "vena", "mirat", "sole", "cantu"], "bb": ["grokh", "schtum", "bresk", "wulf", "knirz"]}
    rows = []
    for number in range(count):
        lang = rng.choice(["aa", "bb"])
        text = " ".join(rng.choice(words[lang]) for _ in range(rng.randint(8, 60)))
        junk = number % 3 == 0
        rows.append((number, text.upper().replace(" ", "!! ") if junk else text, lang, "clash", int(not junk)))
    return rows


ODD = [(None, None, None, None, None), (900, "", "aa", None, 1), (901, " \n\t", None, None, 0), (902, "\U0001F600 123 ...", "bb", None, 1),
       (903, "tilo " * 50_000, "aa", None, 1), (903, "tilo " * 50_000, "aa", None, 0)]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(invented_rows(300) + ODD, SCHEMA).cache()


def test_quality_on_held_out_rows(rows):
    model = quality.fit_quality(rows.where("doc_id % 4 != 2"), rows.select("doc_id", "label"), "label")
    scored = quality.score_quality(rows, model).collect()
    assert len(scored) == 306 and all(0 <= row.score <= 1 for row in scored)
    held_out = [row for row in scored if row.doc_id is not None and row.doc_id < 300 and row.doc_id % 4 == 2]
    assert np.mean([(row.score >= 0.5) == row.label for row in held_out]) > 0.97


def test_score_does_not_depend_on_neighbours():
    model = quality.QualityModel(np.random.default_rng(1).normal(size=1 << quality.BUCKET_BITS).astype(np.float32), 0.1)
    texts = [text.encode() for text in ["one two", "", "x", "two two two", "a longer text with words"]]
    np.testing.assert_allclose(model.score(texts), [model.score([text])[0] for text in texts], rtol=1e-5)


def test_language_on_held_out_rows(rows):
    model = language.fit_languages(rows.where("doc_id % 5 != 0"))
    found = {row.doc_id: row for row in language.identify_language(rows, model).collect()}
    right = [found[i].lang_pred == found[i].lang for i in range(0, 300, 5)]
    assert np.mean(right) > 0.97
    assert [found[i].lang_pred for i in (None, 900, 901, 902)] == ["und"] * 4 and found[903].lang_pred == "aa"
    weight = np.ones(model.costs.shape[2])
    weight[-1] = 256 - (model.costs.shape[2] - 1)
    np.testing.assert_allclose((np.exp(-model.costs.astype(float)) * weight).sum(axis=2), 1, atol=1e-4)


def test_text_scores_match_plain_counts(spark, rows):
    documents = rows.select("doc_id", "text", F.lit(1).alias("n_tokens"))
    tree, words = suffix_tree.fit_tree(documents.where("doc_id % 7 != 2"))
    found = suffix_tree.score_texts(documents, tree, words).collect()
    tokens = lambda text: (text or "").encode().lower().split() + [b"\n"]
    counts = collections.Counter(w for row in documents.where("doc_id % 7 != 2").collect() for w in tokens(row.text))
    total = sum(counts.values())
    assert tree.tokens == total and tree.vocabulary == len(counts)
    texts = collections.defaultdict(list)
    for row in documents.collect():
        texts[row.doc_id].append(tokens(row.text))
    for row in found:
        own = texts[row.doc_id][0]
        assert (row.n_tokens, row.n_known) == (len(own), sum(counts[w] > 0 for w in own))
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))
        assert row.score <= 0


def test_contexts_predict_fixed_phrases(spark):
    phrase = "the quick fox jumps over one lazy dog"
    rows = spark.createDataFrame([(i, f"{phrase} {i % 7}") for i in range(60)], "doc_id long, text string")
    tree, words = suffix_tree.fit_tree(rows)
    row = suffix_tree.score_texts(rows.limit(1), tree, words).first()
    assert tree.contexts[0].count() and row.score > row.base_score + 5


def test_contexts_do_not_depend_on_the_size_of_the_corpus(spark):
    phrase = "the quick fox jumps over one lazy dog"
    rows = spark.createDataFrame([(phrase,)] * 8, "text string")
    filler = spark.range(30).select(F.repeat(F.lit("a "), 1_000_000).alias("text"))
    tree, table = suffix_tree.fit_tree(rows.union(filler))
    row = suffix_tree.score_texts(rows.limit(1), tree, table).first()
    assert row.score > row.base_score + 20


def test_counting_memory_does_not_grow_with_the_texts_of_a_task():
    """Every word is different, so that nothing is saved by adding up counts."""
    batches = (pa.RecordBatch.from_pydict({"text": [" ".join(map(str, range(start, start + 250_000)))]})
               for start in range(0, 5_000_000, 250_000))
    tracemalloc.start()
    try:
        counted = sum(pa.compute.sum(batch["n"]).as_py() for batch in suffix_tree.run_counts(batches, 1, None))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert counted == 5_000_000 + 20
    assert peak < 200 << 20


def test_scores_are_alike_whatever_tasks_hold(spark, rows, monkeypatch):
    documents = rows.select("doc_id", "text")
    found = []
    for local_rows in (suffix_tree.LOCAL_ROWS, 100):
        monkeypatch.setattr(suffix_tree, "LOCAL_ROWS", local_rows)
        tree, table = suffix_tree.fit_tree(documents)
        found.append(sorted((row.n_tokens, row.n_known, row.base_score, row.score) for row in suffix_tree.score_texts(documents, tree, table).collect()))
    np.testing.assert_allclose(*found)


def test_only_rows_that_tasks_do_not_hold_are_looked_up(spark, monkeypatch):
    """Most words of the scored texts are unknown, and every row of the table fits into the tasks."""
    words = lambda first: F.concat_ws(" ", F.sequence(F.col("id") * 10_000 + first, F.col("id") * 10_000 + first + 9_999)).alias("text")
    tree, table = suffix_tree.fit_tree(spark.range(30).select(words(0)))
    stored = []
    monkeypatch.setattr(suffix_tree, "written", lambda frame, write=suffix_tree.written: stored.append(write(frame)) or stored[-1])
    scored = suffix_tree.score_texts(spark.range(30).select(words(200_000)), tree, table)
    assert scored.agg(F.sum("n_known")).first()[0] == 100_000 + 30
    assert stored[0].agg(F.sum(F.size("_rest"))).first()[0] == 0


def test_rates_meet_targets_and_toxic_rows_go(spark):
    # Made-up stand-ins: "blorf" plays the part of an insult.
    rows = [(i, text + (" blorf" if i % 10 == 1 else ""), lang, None, None) for i, text, lang, _, _ in invented_rows(600)]
    documents = spark.createDataFrame(rows + [(None, None, None, None, None), (700, "", "aa", None, None)], SCHEMA)
    labels = documents.where("doc_id < 400").select("doc_id", F.expr("int(doc_id % 10 = 1)").alias("toxic"))
    model = jobs.domain_model(documents, labels)
    used = mixing.use_rates(documents, model, {"aa/clean": 0.7, "bb/clean": 0.3})
    tokens = {row.lang: row.n for row in used.groupBy("lang").agg(F.sum(F.col("rate") * F.col("tokens")).alias("n")).collect() if row.lang}
    assert used.count() == 602
    assert tokens["aa"] / sum(tokens.values()) == pytest.approx(0.7, abs=0.02)
    toxic = F.col("doc_id") % 10 == 1
    assert used.where(toxic & (F.col("copies") > 0)).count() == 0
    assert used.where(~toxic & (F.col("copies") == 0) & (F.col("doc_id") < 600)).count() == 0
    mixed = mixing.mix(documents, model, {"aa/clean": 0.7, "bb/clean": 0.3})
    assert mixed.columns == documents.columns and mixed.where(toxic).count() == 0


def test_overlapping_domains_meet_their_targets(spark):
    members = spark.createDataFrame([(0, 0, 100, 1, 0.55, 0.45), (1, 1, 100, 1, 0.45, 0.55)],
                                    "k0 long, k1 long, tokens long, texts long, p0 double, p1 double")
    model = mixing.DomainModel(["a", "b"], members, [0.0, 0.0])
    rates, gap = mixing.fit_rates(members, model, {"a": 0.53, "b": 0.47})
    a, b = rates.agg(F.sum(F.expr("rate * tokens * p0")), F.sum(F.expr("rate * tokens * p1"))).first()
    assert gap <= 1e-3 and a / (a + b) == pytest.approx(0.53, abs=2e-3)
    _, gap = mixing.fit_rates(members, model, {"a": 0.9, "b": 0.1})  # more than any rates can reach
    assert gap > 0.1


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    model = quality.fit_quality(empty, empty, "label")
    assert quality.score_quality(empty, model).count() == 0
    model = language.fit_languages(empty)
    assert language.identify_language(empty, model).count() == 0
    unlabelled = spark.createDataFrame([(1, "some words", None, None, None), (2, None, None, None, None)], SCHEMA)
    assert {(row.lang_pred, row.score) for row in language.identify_language(unlabelled, model).select("lang_pred", F.col("score").cast("double")).collect()} == {("und", 0.0)}
    tree, words = suffix_tree.fit_tree(empty)
    assert suffix_tree.score_texts(empty, tree, words).count() == 0
    assert mixing.mix(empty, mixing.fit_domains(empty, empty, domain="lang"), {"aa": 1.0}).count() == 0


def test_unwanted_domains_take_few_steps(spark, caplog):
    rng = random.Random(8)
    # Made-up memberships in eight domains: mostly one, a little of all others, so that no rates leave the unwanted half without any tokens.
    rows = []
    for key in range(3000):
        odds = [rng.random() * 0.02 for _ in range(8)]
        odds[key % 8] += 1
        rows.append((key, 0, rng.randint(20, 2000), 1, *[value / sum(odds) for value in odds]))
    members = spark.createDataFrame(rows, "k0 long, k1 long, tokens long, texts long, " + ", ".join(f"p{i} double" for i in range(8)))
    model = mixing.DomainModel(list("abcdefgh"), members, [0.0] * 8)
    targets = {"a": 0.4, "b": 0.3, "c": 0.2, "d": 0.1}
    with caplog.at_level("INFO", logger="salesmart.llm.mixing"):
        rates, gap = mixing.fit_rates(members, model, targets)
    assert gap <= 0.005 and rates.where("rate < 0").count() == 0
    assert int(re.search(r"after (\d+) steps", caplog.text)[1]) <= 20
