"""Language-model scoring with a probabilistic suffix tree over words.

The root of the tree is the smoothed distribution of single words, over the whole vocabulary.
Contexts are added where they are frequent and where a divergence test shows that the words
after them differ from what the next shorter context predicts. A text is scored word by word from
the longest context in the tree; words that a context doesn't list get its left-over probability,
spread as the shorter context has it.

The tree lies in a distributed table with one row for each word and frequent sequence, keyed by a
64-bit hash. Its ``score`` is what an occurrence adds to the log-probability of a text: by its last
word, compared with the shorter context, and as the context of the next word. A text's score is
thus a plain sum over its sequences. Tasks hold the most frequent rows, a bounded number, and bit
filters of all keys and of those of the other rows; sequences that may be in these are joined with the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.groups import written
from salesmart.llm.texts import RangeHashes, blocks, joined, text_bytes, word_ranges

#: Stands for the end of a text, which also precedes it.
_END_HASH = np.uint64(1)
#: Sequences counted in one go before they are handed to Spark, which adds up the counts. Sorting
#: them takes about 100 bytes each, in every task.
_COUNTED_AT_ONCE = 1 << 20
#: Tasks hold at most so many rows of the tree's table.
LOCAL_ROWS = 1 << 21
#: 64-bit words of a filter.
_FILTER_WORDS = 1 << 21
#: The filter of the rows that tasks don't hold reads the upper half of a key, so that a key which
#: passes the filter of all rows by chance seldom passes both.
_UPPER = 32


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of an end mark and of all words of each text with an end mark; places of the end marks."""
    data, starts, ends = joined([text.lower() for text in texts], b"\n")
    first, last = word_ranges(data)
    bounds = np.searchsorted(first, np.append(starts, len(data)))
    return np.insert(RangeHashes(data).of(first, last), bounds, _END_HASH), bounds + np.arange(len(bounds))


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key is in the sorted table, and whether it is there."""
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    place = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return place, table[place] == keys


def _followed(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Key of a context (0 if empty) and the next word: the context's, rotated by 23 bits, xor the word's."""
    return (context << np.uint64(23) | context >> np.uint64(41)) ^ word


def _followed_column(context: str, word: str) -> Column:
    """The same for columns."""
    return F.shiftleft(context, 23).bitwiseOR(F.shiftrightunsigned(context, 41)).bitwiseXOR(F.col(word))


def sequences(hashes: np.ndarray, marks: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the contexts of all runs of ``length`` words within a text, and where the runs end.

    An end mark may only begin or end a run. The block's first mark only precedes its first text.
    """
    if length == 1:
        return np.zeros(len(hashes) - 1, np.uint64), np.arange(1, len(hashes))
    count = max(len(hashes) - length + 1, 0)
    context = np.zeros(count, np.uint64)
    for at in range(length - 1):
        context = _followed(context, hashes[at:at + count])
    inner = np.zeros(len(hashes) + 1, np.int64)
    inner[marks + 1] = 1
    inner = np.cumsum(inner)
    places = np.flatnonzero(inner[length - 1:length - 1 + count] == inner[1:1 + count])
    return context[places], places + length - 1


def _filter(keys: DataFrame, start: int = 0) -> np.ndarray:
    """A bit for each ``key``, chosen by the key's own bits from ``start`` on; others may share it."""
    word = F.shiftrightunsigned("key", start + 6).bitwiseAND(F.lit(_FILTER_WORDS - 1)).alias("word")
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {start}) & 63 as int))")
    table = keys.select(word, bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(_FILTER_WORDS, np.uint64)
    bits[table["word"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
    return bits


def _passes(bits: np.ndarray, keys: np.ndarray, start: int = 0) -> np.ndarray:
    keys = keys >> np.uint64(start)
    words = bits[(keys >> np.uint64(6)) & np.uint64(_FILTER_WORDS - 1)]
    return (words >> (keys & np.uint64(63)) & np.uint64(1)).astype(bool)


@dataclass
class SuffixTree:
    """``contexts``: for each length from one word on, the contexts in the tree (``context``, ``factor``).

    ``keys`` (sorted), ``base`` and ``score`` are the most frequent rows of the tree's table, and
    ``bits`` a filter of all its keys. ``outside`` is a filter of the other rows' keys.
    """

    tokens: int
    vocabulary: int
    depth: int
    contexts: list[DataFrame] = field(default_factory=list)
    keys: np.ndarray | None = None
    base: np.ndarray | None = None
    score: np.ndarray | None = None
    bits: np.ndarray | None = None
    outside: np.ndarray | None = None

    def root(self, count: int | Column) -> float | Column:
        """Add-one probability of a word with this count."""
        return (count + 1.0) / (self.tokens + self.vocabulary + 1.0)


def run_counts(batches: Iterator[pa.RecordBatch], length: int, shorter: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """(``context``, ``word``, ``n``) of the runs of ``length`` words in these texts; a run may come more than once.

    A task holds a bounded number of runs, however many its texts have.
    """
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def summed() -> pa.RecordBatch:
        contexts, words = map(np.concatenate, zip(*held))
        held.clear()
        _, first, counts = np.unique(_followed(contexts, words), return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(contexts[first].view(np.int64)), pa.array(words[first].view(np.int64)),
                                           pa.array(counts)], ["context", "word", "n"])

    for batch in batches:
        values = text_bytes(batch["text"])
        for first, end in blocks(values):
            hashes, marks = _tokens(values[first:end])
            contexts, places = sequences(hashes, marks, length)
            if length > 1:
                good = _passes(shorter, contexts)
                contexts, places = contexts[good], places[good]
                last = np.zeros(len(places), np.uint64)
                for back in range(length - 2, -1, -1):
                    last = _followed(last, hashes[places - back])
                good = _passes(shorter, last)
                contexts, places = contexts[good], places[good]
            held.append((contexts, hashes[places]))
            if sum(len(contexts) for contexts, _ in held) >= _COUNTED_AT_ONCE:
                yield summed()
    if held:
        yield summed()


def _counted(texts: DataFrame, length: int, shorter: np.ndarray | None) -> DataFrame:
    """(``context``, ``word``, ``n``) of all runs of ``length`` words, summed over the corpus.

    Runs whose first or last ``length`` - 1 words don't pass the filter ``shorter`` are left out.
    """
    shared = texts.sparkSession.sparkContext.broadcast(shorter)
    found = texts.mapInArrow(lambda batches: run_counts(batches, length, shared.value), "context long, word long, n long")
    return found.groupBy("context", "word").agg(F.sum("n").alias("n"))


def _level(found: DataFrame, below: DataFrame, divergence: float, discount: float = 0.75) -> tuple[DataFrame, DataFrame]:
    """Keep the contexts whose next words diverge from the shorter context's, and smooth them.

    ``below`` has the sequences that are one word shorter: ``key``, the key without the first word
    (``shorter``), ``n``, and the log10 probability of the last word (``chance``). Returns the same
    for ``found``, with the ``score`` that an occurrence adds, and the contexts.
    """
    sizes = below.select(F.col("key").alias("context"), F.col("shorter").alias("rest"), F.col("n").alias("size"))
    grams = found.join(sizes, "context").select("context", "n", "size", _followed_column("context", "word").alias("key"),
                                                _followed_column("rest", "word").alias("shorter"))
    grams = written(grams.join(below.select(F.col("key").alias("shorter"), F.col("chance").alias("before")), "shorter"))
    expected = F.pow(F.lit(10.0), "before")
    tested = grams.groupBy("context", "size").agg(
        F.count(F.lit(1)).alias("words"), F.sum("n").alias("listed"), F.least(F.sum(expected), F.lit(1 - 1e-9)).alias("expected"),
        F.sum(F.col("n") * F.log(F.col("n") / (F.col("size") * expected))).alias("gain"))
    rest = F.col("size") - F.col("listed")
    gain = F.col("gain") + F.when(rest > 0, rest * F.log(rest / (F.col("size") * (1 - F.col("expected"))))).otherwise(0.0)
    left = 1 - (F.col("listed") - discount * F.col("words")) / F.col("size")
    contexts = written(tested.where(gain > divergence * F.col("words")).select("context", F.log10(left / (1 - F.col("expected"))).alias("factor")))
    own = F.log10((F.col("n") - discount) / F.col("size"))
    level = grams.join(contexts, "context", "left").select(
        "key", "shorter", "n", F.when(F.col("factor").isNull(), F.col("before")).otherwise(own).alias("chance"),
        F.coalesce(own - F.col("before") - F.col("factor"), F.lit(0.0)).alias("score"))
    return written(level), contexts


def _free_shuffles(frame: DataFrame) -> None:
    """Let Spark drop the shuffle files of finished jobs, which it does once their plans are collected."""
    frame.sparkSession.sparkContext._jvm.System.gc()


def fit_tree(documents: DataFrame, text: str = "text", depth: int = 2, least: int = 5,
             divergence: float = 5.0) -> tuple[SuffixTree, DataFrame]:
    """The tree, and its distributed table (``key``, ``n``, ``known``, ``base``, ``score``).

    Contexts and the words that they list occur together ``least`` times, however large the corpus
    is. A context stays if its log-likelihood gain is over ``divergence`` for each word that it
    lists. ``depth`` is the longest context in words. ``base`` and ``score`` of a word are compared
    with those of an unknown one, so that whatever isn't in the table adds nothing.
    """
    texts = documents.select(F.col(text).alias("text"))
    words = written(_counted(texts, 1, None).select(F.col("word").alias("key"), "n"))
    tokens, vocabulary = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    tree = SuffixTree(tokens, vocabulary, depth)
    chance = F.log10(tree.root(F.col("n")))
    base = chance - F.log10(F.lit(tree.root(0)))
    levels = [words.select("key", F.lit(0).cast("long").alias("shorter"), "n", chance.alias("chance"), base.alias("score"))]
    for length in range(2, depth + 2):
        below = levels[-1].where(F.col("n") >= least)
        found = written(_counted(texts, length, _filter(below)).where(F.col("n") >= least))
        level, contexts = _level(found, below, divergence)
        levels.append(level)
        tree.contexts.append(contexts)
        _free_shuffles(texts)
    rows = []
    for number, level in enumerate(levels):
        if number < depth:
            level = level.join(tree.contexts[number].withColumnRenamed("context", "key"), "key", "left").withColumn(
                "score", F.col("score") + F.coalesce("factor", F.lit(0.0)))
        known = F.lit(int(number == 0)).alias("known")
        rows.append(level.select("key", "n", known, (base if number == 0 else F.lit(0.0)).alias("base"), "score")
                    .where("known = 1 or score <> 0"))
    table = rows[0]
    for more in rows[1:]:
        table = table.union(more)
    table = written(table)
    size = F.floor(4 * F.log2("n"))
    held, lowest = 0, 4 * 64
    for row in sorted(table.groupBy(size.alias("size")).count().collect(), reverse=True):
        held += row["count"]
        if held > LOCAL_ROWS:
            break
        lowest = row["size"]
    local = table.where(size >= lowest).select("key", "base", "score").toArrow()
    keys = local["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    tree.keys, tree.base, tree.score = keys[order], local["base"].to_numpy()[order], local["score"].to_numpy()[order]
    tree.bits, tree.outside = _filter(table), _filter(table.where(size < lowest), _UPPER)
    _free_shuffles(texts)
    return tree, table


def score_texts(documents: DataFrame, tree: SuffixTree, table: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``base_score`` and ``score`` to every row.

    Tokens are the words of the text, A-Z in lower case, and one end. ``base_score`` is its log10
    probability by single words, ``score`` by the whole tree. An empty or null text has only its
    end. Columns of these names are replaced; repeated rows stay. The text itself is not returned.
    """
    added = ["n_tokens", "n_known", "base_score", "score"]
    rows = documents.drop(*[name for name in added if name != text]).withColumnRenamed(text, "_text")
    others = [name for name in rows.columns if name != "_text"]
    shared = documents.sparkSession.sparkContext.broadcast((tree.depth, tree.keys, tree.base, tree.score, tree.bits, tree.outside))
    unknown = float(np.log10(tree.root(0)))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        depth, known_keys, bases, scores, bits, outside = shared.value
        for batch in batches:
            texts = text_bytes(batch["_text"])
            for first, end in blocks(texts):
                hashes, marks = _tokens(texts[first:end])
                sizes = np.diff(marks)
                owner = np.repeat(np.arange(end - first), sizes)
                total = lambda owners, values=None: np.bincount(owners, values, end - first)
                known, base, score = np.zeros(end - first, np.int64), sizes * unknown, sizes * unknown
                rest_keys, rest_owners = [], []
                for length in range(1, depth + 2):
                    contexts, places = sequences(hashes, marks, length)
                    keys, owners = _followed(contexts, hashes[places]), owner[places - 1]
                    maybe = _passes(bits, keys)
                    keys, owners = keys[maybe], owners[maybe]
                    at, held = _find(known_keys, keys)
                    rest = np.flatnonzero(~held)
                    rest = rest[_passes(outside, keys[rest], _UPPER)]
                    rest_keys.append(keys[rest])
                    rest_owners.append(owners[rest])
                    at, owners = at[held], owners[held]
                    score += total(owners, scores[at])
                    if length == 1:
                        known += total(owners)
                        base += total(owners, bases[at])
                keys, owners = np.concatenate(rest_keys), np.concatenate(rest_owners)
                edges = np.append(0, np.cumsum(total(owners)))
                lists = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(keys[np.argsort(owners, kind="stable")].view(np.int64)))
                part = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays([*(part[name] for name in others), *map(pa.array, (sizes, known, base, score)), lists],
                                                 [*others, *added, "_rest"])

    fields = "".join(f"`{name}` {rows.schema[name].dataType.simpleString()}, " for name in others)
    part = written(rows.mapInArrow(scored, fields + "n_tokens long, n_known long, base_score double, score double, _rest array<long>")
                   .withColumn("_row", F.monotonically_increasing_id()))
    used = (part.select("_row", F.explode("_rest").alias("key")).join(table.select("key", "known", "base", F.col("score").alias("more")), "key")
            .groupBy("_row").agg(F.sum("known").alias("_known"), F.sum("base").alias("_base"), F.sum("more").alias("_more")))
    plus = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    return part.join(used, "_row", "left").select(
        *others, "n_tokens", plus("n_known", "_known"), plus("base_score", "_base"), plus("score", "_more"))
