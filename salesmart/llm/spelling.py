"""Grouping of spelling variants by a dictionary of trie-node pairs.

Every beginning of a word is a node of the trie of all words, and every ending one of the trie of
the reversed words. Nodes are numbered by the letters on their path, so that all tasks number them
alike and no trie is ever held in one place. A word with a letter skipped is the pair of the nodes
around the gap; a whole word is the pair of any of its beginnings with the ending right after it.
Words that differ by one replaced letter share a pair with a gap at the same place, and a word that
lacks a letter of another shares its whole pair with the other's gap. So one equijoin on the two
numbers finds exactly the words one edit apart.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.groups import written
from salesmart.llm.texts import RangeHashes, blocks, joined, text_bytes

#: Words are maximal runs of Latin letters.
LETTERS = r"[A-Za-zÀ-ÿ]+"


def count_words(documents: DataFrame, text: str = "text", least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """The distinct words of all texts with their number of occurrences, ``word`` and ``n``.

    Only A to Z are lower-cased. Shorter and rarer words are left out; a null text has no words.
    """
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    words = documents.select(F.explode(F.regexp_extract_all(lowered, F.lit(LETTERS), F.lit(0))).alias("word"))
    return (words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= least_count))


def _node_pairs(words: list[bytes]) -> Iterator[pa.RecordBatch]:
    """For each word its pairs of nodes: ``before`` and ``after`` a skipped letter, or without a gap.

    Of equal letters in a row only the gap at the last one is marked ``single``, since the others
    leave the same word.
    """
    for first, end in blocks(words):
        data, starts, ends = joined(words[first:end], b"\0")
        nodes = RangeHashes(data)
        letters = np.flatnonzero((data & 0xC0) != 0x80)  # the first byte of every character
        following = np.append(letters[1:], len(data))
        owner = np.searchsorted(starts, letters, side="right") - 1
        inside = (owner >= 0) & (letters < ends[owner])
        letters, following, owner = letters[inside], following[inside], owner[inside]
        value = nodes.of(letters, following)
        single = np.ones(len(letters), bool)
        single[:-1] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
        everyone = np.arange(len(starts))
        gaps = (nodes.of(starts[owner], letters), nodes.of(following, ends[owner]))
        whole = (np.append(gaps[0], nodes.of(starts, ends)), np.append(nodes.of(letters, ends[owner]), nodes.of(ends, ends)))
        for (before, after), owners, is_gap, is_single in (
                (gaps, owner, True, single), (whole, np.append(owner, everyone), False, np.zeros(len(letters) + len(starts), bool))):
            yield pa.RecordBatch.from_arrays(
                [pa.array(before.view(np.int64)), pa.array(after.view(np.int64)), pa.array(np.full(len(before), is_gap)),
                 pa.array(is_single), pa.array(owners + first)], ["before", "after", "gap", "single", "row"])


def near_words(words: DataFrame) -> DataFrame:
    """Every two of the distinct ``words`` (word, n) exactly one inserted, deleted or replaced
    character apart, in both directions: ``word``, ``near`` and ``near_n``.

    At most one word for each letter of the alphabet shares a gap, so no pair of nodes is crowded.
    """
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in _node_pairs(text_bytes(batch["word"])):
                rows = found["row"]
                yield pa.RecordBatch.from_arrays([*found.columns[:4], batch["word"].take(rows), batch["n"].take(rows)],
                                                 ["before", "after", "gap", "single", "word", "n"])

    found = words.select("word", "n").mapInArrow(pairs, "before long, after long, gap boolean, single boolean, word string, n long")
    gaps = found.where("gap").select("before", "after", "single", "word", "n")
    others = found.select("before", "after", "gap", F.col("word").alias("near"), F.col("n").alias("near_n"))
    # Spark takes the pairs for as small as the words and would send them all to every executor.
    others = others.hint("merge")
    # Node numbers may coincide by chance, so the two words themselves are compared as well.
    alike = (gaps.join(others, ["before", "after"]).where("(gap OR single) AND word <> near")
             .where(F.levenshtein("word", "near", 1) == 1))
    # A replaced letter is found from both sides, a missing one only from the longer word.
    sides = F.array(F.struct("word", "near", "near_n"),
                    F.when(~F.col("gap"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))))
    return alike.select(F.inline(F.filter(sides, lambda side: side.isNotNull())))


def group_variants(words: DataFrame, dominance: float = 2.0) -> DataFrame:
    """Find for each of ``words`` (word, n) the word that it is probably a misspelling of.

    ``form`` is the most frequent word one edit away (of equally frequent ones the first in code
    point order) if that is at least ``dominance`` times as frequent, which must exceed 1; else
    null. ``root`` follows the forms to the last one, ``n_near`` counts all words one edit away, and
    ``form_n`` is the form's count. Repeated words add up; null ones are left out.
    """
    if dominance <= 1:
        raise ValueError("a form must be more frequent than its variants")
    words = written(words.where("word IS NOT NULL AND n > 0").groupBy("word").agg(F.sum("n").cast("long").alias("n")))
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    frequent = -F.col("best.rank") >= F.lit(dominance) * F.col("n")
    forms = written(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(frequent, F.col("best.near")).alias("form"),
        F.when(frequent, -F.col("best.rank")).alias("form_n")))
    # Each round doubles the steps that a root is ahead; counts rise along the way, so it ends soon.
    roots = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"), F.lit(True).alias("moved"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = written(roots.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if roots.where("moved").isEmpty():
            break
    return (forms.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
