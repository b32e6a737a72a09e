"""Duplicate removal, packing and rule operators against brute-force versions on small rows."""

from __future__ import annotations

import collections
import hashlib
import os
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from salesmart.llm import groups, long_matches, packing, repetition, simhash, url_rules, vectors


def texts_with_copies(seed: int, count: int = 120) -> list[str | None]:
    """Made-up texts: copies, copies with a changed word, shared passages, repeats and odd ones."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 9)))
    passage = " ".join(word() for _ in range(90))
    texts: list[str | None] = [None, "", " \n ", "x", "X", passage, "ab" * 400, "a\x00b\r\nc"]
    while len(texts) < count:
        fresh = [word() for _ in range(rng.randint(1, 300))]
        texts.append(" ".join(fresh))
        if rng.random() < 0.3:
            texts += [texts[-1]] * rng.randint(1, 3)
        if rng.random() < 0.3:
            fresh[rng.randrange(len(fresh))] = word()
            texts.append(" ".join(fresh))
        if rng.random() < 0.2:
            texts.append(f"{word()} {passage[rng.randint(0, 200):]} {word()}")
    return texts


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, "clash") for i, text in enumerate(texts_with_copies(3))] + [(None, "x", None), (5, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, fingerprint string").repartition(5).cache()


def plain_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(documents):
    rows = documents.collect()
    prints = [plain_simhash(row.text) for row in rows]
    pairs = [(i, j) for i in range(len(rows)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    root = groups.roots(len(rows), *np.array(pairs).T)
    least = {r: min(rows[i].doc_id for i in np.flatnonzero(root == r) if rows[i].doc_id is not None) for r in set(root)}
    expected = collections.Counter((row.doc_id, f"{p:016x}", least[r]) for row, p, r in zip(rows, prints, root))
    assert collections.Counter(map(tuple, simhash.group_near_duplicates(documents).collect())) == expected
    kept = simhash.keep_one_of_each(documents)
    assert kept.columns == documents.columns
    assert sorted(row.doc_id for row in kept.collect()) == sorted(least.values())


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 7)
    values = [(1 << a) | (1 << b) for a in range(12) for b in range(a)] + [(1 << 63) - 1]
    prints = spark.createDataFrame([(value,) for value in values], "fingerprint long")
    found = simhash.link_fingerprints(prints).collect()
    assert len(found) == 66 and len({row.root for row in found}) == 1


def test_components_of_a_long_path(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = groups.components(links).collect()
    assert len(found) == 201 and len({row.root for row in found}) == 1


@pytest.mark.parametrize("block_rows", [5, 2_000])
def test_vectors_match_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 16))
    values = np.concatenate([centres, *[centres[:8] + 0.03 * rng.normal(size=(8, 16)) for _ in range(5)], centres[:3]])
    odd = [(None, None), (900, [0.0] * 16), (901, [float("nan")] * 16), (902, [1.0]), (903, None)]
    rows = [(i, value.tolist()) for i, value in enumerate(values)] + odd
    found = {r.vec_id: r for r in vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), recall=1.0).collect()}
    unit = values / np.linalg.norm(values, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    root = groups.roots(len(values), *np.nonzero(near))
    got = [(found[i].n_links, found[i].component_id) for i in range(len(values))]
    links = sum(n for n, _ in got)
    assert links >= 0.9 * (near.sum() - len(values)) and all(n <= m - 1 for (n, _), m in zip(got, near.sum(axis=1)))
    assert [c for _, c in got] == root.tolist()
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i, _ in odd)


@pytest.mark.parametrize("block_rows", [5, 2_000])
def test_vectors_link_within_their_length(spark, monkeypatch, block_rows):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(4)
    values = [rng.normal(size=size) for size, count in ((16, 30), (8, 12), (3, 6), (1, 2)) for _ in range(count)]
    values += [value + 0.01 * rng.normal(size=len(value)) for value in values[::3]] + [values[40], values[45] * 2]
    found = vectors.link_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id long, embedding array<double>"), recall=1.0)
    found = {row.vec_id: (row.n_links, row.component_id) for row in found.collect()}
    near = np.array([[len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.95 for b in values] for a in values])
    root = groups.roots(len(values), *np.nonzero(near))
    assert [found[i] for i in range(len(values))] == list(zip(near.sum(axis=1) - 1, root))


def plain_removal(texts: list[bytes], length: int) -> list[tuple[str, int]]:
    seen = collections.Counter(text[i:i + length] for text in texts for i in range(len(text) - length + 1))
    out = []
    for text in texts:
        cut = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                cut[i:i + length] = True
        out.append((hashlib.sha256(np.frombuffer(text, np.uint8)[~cut].tobytes()).hexdigest(), int(cut.sum())))
    return out


@pytest.mark.parametrize(("length", "index_bytes"), [(200, 1 << 22), (64, 3_000)])
def test_passages_match_brute_force(documents, monkeypatch, length, index_bytes):
    monkeypatch.setattr(long_matches, "INDEX_BYTES", index_bytes)
    expected = plain_removal([(row.text or "").encode() for row in documents.collect()], length)
    found = long_matches.remove_repeated_passages(documents, length=length)
    got = [(row.hash, row.n_removed) for row in found.select(F.sha2("kept", 256).alias("hash"), "n_removed").collect()]
    assert sorted(got) == sorted(expected)


def test_common_passage_in_many_surroundings(spark, monkeypatch):
    monkeypatch.setattr(long_matches, "INDEX_BYTES", 2_000)
    monkeypatch.setattr(long_matches, "SPLIT_BYTES", 4_000)
    rounds = []
    monkeypatch.setattr(long_matches, "written", lambda frame: rounds.append(frame) or groups.written(frame))
    rng = random.Random(8)
    noise = lambda size: "".join(rng.choice("abcdefgh ") for _ in range(size))
    passages = [noise(size) for size in (90, 150, 199, 200, 230, 700)]
    texts = [noise(rng.randint(0, 250)) + rng.choice(passages) + rng.choice(["", "x", noise(30), noise(250)]) for _ in range(400)]
    texts += [noise(100) + passages[1] + "y" * 60 + noise(9), passages[1] + "y" * 60]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    try:
        found = long_matches.remove_repeated_passages(spark.createDataFrame([(t,) for t in texts], "text string").repartition(7))
        got = [(row.hash, row.n_removed) for row in found.select(F.sha2("kept", 256).alias("hash"), "n_removed").collect()]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(got) == sorted(plain_removal([text.encode() for text in texts], 200))
    assert len(rounds) > 3


def test_packing_round_trip(spark, documents):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR doesn't hold the vocabulary")
    encoder = tokenizers.Tokenizer.from_file(path)
    # Made-up texts that hold the vocabulary's added token.
    marked = [(1000, "one  <|endoftext|>\n two<|endoftext|><|endoftext|>"), (1001, "<|endoftext|>"), (1002, "<|endoftext |> <|end")]
    rows = documents.where("doc_id is not null and text is not null").select("doc_id", "text").union(
        spark.createDataFrame(marked, "doc_id long, text string"))
    pieces = packing.pack(rows, path, longest=64).orderBy("doc_id", "start").collect()
    ids = collections.defaultdict(list)
    for piece in pieces:
        assert piece.start == len(ids[piece.doc_id]) and piece.length == len(piece.ids) and piece.length.bit_count() == 1 and piece.length <= 64
        ids[piece.doc_id] += piece.ids
    assert ids == {row.doc_id: encoder.encode(row.text, add_special_tokens=False).ids + [1] for row in rows.collect()}
    assert ids[1001] == [encoder.token_to_id("<|endoftext|>"), 1]
    assert len({piece.sequence_id for piece in pieces}) == len(pieces)


def test_packing_of_long_white_space():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR doesn't hold the vocabulary")
    encoder, encoded = tokenizers.Tokenizer.from_file(path), packing.token_ids(path)
    for text in (" " * 2_000_000, "\n" * 1_500_000 + "a", "a b" * 100_000, " " * (packing.LONG_SPACE - 1) + "b"):
        assert encoded(text) == encoder.encode(text, add_special_tokens=False).ids


def test_repetition_counts(documents):
    for row in repetition.check_repetition(documents).collect():
        words = (row.text or "").encode().split()
        windows = collections.Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        inside = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
        lines = [line for line in (row.text or "").split("\n") if line.encode().split()]
        assert (row.n_words, row.n_repeat_words, row.n_dup_lines) == (len(words), len(inside), len(lines) - len(set(lines)))
        assert row.word_chars == sum(len(word.decode()) for word in words)
        assert row.base_failed == (len(words) < 50 or 100 * len(inside) > 50 * len(words)) and not (row.base_failed and row.kept)


def test_repeated_paragraph_fails_the_rules():
    words = [f"w{i}".encode() for i in range(100)]
    found = repetition.measure([b" ".join(words), b" ".join(words + words)], span_words=8)
    assert found[:, 5].tolist() == [0, 200] and found[:, 6].tolist() == [0, 100]


def test_long_passage_held_twice_fails_by_its_length_alone(spark):
    words = [f"w{i}" for i in range(1_000)]
    texts = {"once": words, "long": words[:860] + words[:140], "short": words[:950] + words[:50],
             "many": words[:860] + [w for i in range(0, 840, 60) for w in words[i:i + 10]]}
    rows = spark.createDataFrame([(name, " ".join(text)) for name, text in texts.items()], "name string, text string")
    found = {row.name: row for row in repetition.check_repetition(rows).collect()}
    assert found["long"].n_spanned_words == 280 and found["many"].n_spanned_words == 280
    assert {name: row.kept for name, row in found.items()} == {"once": True, "long": False, "short": True, "many": True}


def test_url_rules(spark):
    rules = [url_rules.prefix_rule("net", "/", "block"), url_rules.prefix_rule("example.net", "/en/", "allow"),
             url_rules.Rule(None, "*-bets.**", "block", 0)]
    cases = {
        "http://a.Example.NET/en/x?q#f": ("example.net/en/", "allow"), "http://example.net/EN/": ("net/", "block"),
        "http://net/": ("net/", "block"), "http://net": (None, "allow"), "http://planet/": (None, "allow"),
        "x://org/a.net/": (None, "allow"), "http://big-bets.org": (None, "block"), "no scheme": (None, "allow"),
        "http://" + "a." * 3_000 + "net/": ("net/", "block"), None: (None, "allow"), "": (None, "allow"),
    }
    rows = spark.createDataFrame([(url, "clash") for url in cases], "url string, rule string")
    found = url_rules.judge_urls(rows, rules).collect()
    assert {row.url: (row.rule, row.verdict) for row in found} == cases
    assert url_rules.judge_urls(rows.limit(0), rules).count() == 0


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.group_near_duplicates(empty).count() == 0
    assert simhash.keep_one_of_each(empty).count() == 0
    assert long_matches.remove_repeated_passages(empty).count() == 0
    assert repetition.check_repetition(empty).count() == 0
    assert vectors.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
