"""The stages of the corpus pipeline on small rows made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 9))) for _ in range(words))


def frame(spark, texts: list[str | None]):
    return spark.createDataFrame([(i, text, "en", "s", len(text or "")) for i, text in enumerate(texts)], SCHEMA)


def test_stages_in_order():
    assert [name for name, _ in pipeline.STAGES] == ["quality", "near-duplicates", "repeated passages", "mixing", "packing"]


def test_quality_stage_drops_bad_texts(spark, tmp_path):
    good, bad = [prose(i) for i in range(300)], ["buy now %% $$ " * 30 + prose(i, 5) for i in range(300)]
    documents = frame(spark, good + bad)
    documents.selectExpr("doc_id", "int(doc_id < 300) AS quality", "0 AS toxic").write.parquet(f"{tmp_path}/labels.parquet")
    kept = pipeline.keep_good_quality(spark, documents, str(tmp_path))
    assert kept.columns == documents.columns and {row["doc_id"] for row in kept.collect()} == set(range(300))


def test_near_duplicate_stage_keeps_one_of_each(spark):
    texts = [prose(1), prose(2), prose(1), prose(1).upper(), prose(3)]
    kept = pipeline.drop_near_duplicates(spark, frame(spark, texts), "")
    assert sorted(row["doc_id"] for row in kept.collect()) == [0, 1, 4]


@pytest.mark.parametrize("shared", ["x" * 250, "ß" * 150])
def test_passage_stage_cuts_only_what_repeats(spark, shared):
    marked = "written by the author: �, and é"
    texts = [marked, f"é{shared}à �", f"è{shared}ç", shared, None, ""]
    kept = {row["doc_id"]: row for row in pipeline.cut_repeated_passages(spark, frame(spark, texts), "").collect()}
    assert 3 not in kept and kept[0]["text"] == marked
    # à and ç begin with the same byte, which so belongs to the passage; é and è end with different ones.
    assert [kept[i]["text"] for i in (1, 2)] == ["é �", "è"]
    assert all(row["n_chars"] == len(row["text"] or "") for row in kept.values())
