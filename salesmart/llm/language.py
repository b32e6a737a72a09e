"""Language identification by prediction by partial matching (PPM).

For each language, a byte context tree with contexts of up to three bytes holds how often each
byte followed. A byte's probability comes from the longest known context; bytes not seen there
share the escape probability (method C), spread as the next shorter context has it, without the
bytes already counted. The statistics are frozen after training, so the code length of a text
under each language is exact: the sum of one table entry for each byte. The shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.texts import blocks, extended, joined, text_bytes

UNDETERMINED = "und"
#: Line ends before each text serve as the context of its first bytes.
GAP = b"\n" * 3
ORDER = 3


@dataclass(frozen=True)
class LanguageModel:
    """``symbols``: byte to symbol; ``contexts``: three symbols to a table row; ``costs``: nats."""

    languages: list[str]
    symbols: np.ndarray
    contexts: np.ndarray
    costs: np.ndarray

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Nats needed to write each text in each language."""
        out = np.zeros((len(texts), len(self.languages)))
        size = self.costs.shape[2]
        for first, end in blocks(texts):
            data, starts, ends = joined(texts[first:end], GAP)
            code = self.symbols[data]
            context = (code[:-3] * size + code[1:-2]) * size + code[2:-1]
            entry = self.contexts[context] * size + code[3:]
            bounds = np.stack([starts, ends], axis=1).ravel() - ORDER
            full = ends > starts
            for column, costs in enumerate(self.costs):
                values = np.append(costs.ravel()[entry], np.float32(0))
                out[first:end, column] = np.where(full, np.add.reduceat(values, bounds, dtype=np.float64)[::2], 0)
        return out

    def predict(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest language of each text and its probability, all languages equally likely before."""
        lengths = self.code_lengths(texts)
        odds = np.exp(lengths.min(axis=1, keepdims=True) - lengths)
        return lengths.argmin(axis=1), 1 / odds.sum(axis=1)


def _expand(counts: np.ndarray, shorter: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Next-byte probabilities of contexts from their counts and from the shorter contexts'."""
    total, kinds = counts.sum(axis=1, keepdims=True), (counts > 0).sum(axis=1, keepdims=True)
    unseen = np.where(counts > 0, 0, shorter)
    left = (unseen * weight).sum(axis=1, keepdims=True)
    escape = np.where(left > 0, kinds / np.maximum(total + kinds, 1), 0)
    seen = counts / np.maximum(total, 1) * (1 - escape)
    return np.where(total > 0, seen + unseen * escape / np.where(left > 0, left, 1), shorter)


def build_model(languages: list[str], language: np.ndarray, grams: np.ndarray, counts: np.ndarray) -> LanguageModel:
    """The frozen trees as tables, from counts of four-byte sequences (big-endian) by language."""
    parts = np.stack([(grams >> np.uint32(shift)) & np.uint32(255) for shift in (24, 16, 8, 0)]).astype(np.int64)
    known = np.unique(np.append(parts, ord("\n")))
    size = len(known) + 1  # the last symbol stands for every byte never seen
    symbols = np.full(256, size - 1, np.int64)
    symbols[known] = np.arange(size - 1)
    weight = np.append(np.ones(size - 1), 256 - len(known))
    a, b, c, d = symbols[parts]
    # Rows: the empty context, then the known contexts of one, two and three symbols.
    two, three = np.unique(b * size + c), np.unique((a * size + b) * size + c)
    start_two, start_three = 1 + size, 1 + size + len(two)
    shorter_row = np.concatenate([[0], np.zeros(size, int), 1 + two % size,
                                  start_two + np.searchsorted(two, three % size**2)])
    everything = np.arange(size**2)
    place = np.minimum(np.searchsorted(two, everything), len(two) - 1)
    row_of_two = np.where(two[place] == everything, start_two + place, 1 + everything % size)
    contexts = np.tile(row_of_two, size).astype(np.int32)
    contexts[three] = start_three + np.arange(len(three))
    rows_at = [np.zeros_like(a), 1 + c, start_two + np.searchsorted(two, b * size + c),
               start_three + np.searchsorted(three, (a * size + b) * size + c)]
    rows = start_three + len(three)
    costs = np.empty((len(languages), rows, size), np.float32)
    for number in range(len(languages)):
        own = language == number
        table = np.zeros((rows, size))
        for level in rows_at:
            np.add.at(table, (level[own], d[own]), counts[own])
        chance = np.empty_like(table)
        chance[:1] = _expand(table[:1], np.full((1, size), 1 / 256), weight)
        for begin, end in ((1, start_two), (start_two, start_three), (start_three, rows)):
            chance[begin:end] = _expand(table[begin:end], chance[shorter_row[begin:end]], weight)
        costs[number] = -np.log(np.maximum(chance, 1e-12))
    return LanguageModel(languages, symbols, contexts, costs)


def fit_languages(documents: DataFrame, language: str = "lang", id_column: str = "doc_id", text: str = "text",
                  sample: int = 1_000) -> LanguageModel:
    """Train on at most ``sample`` documents of each language, chosen pseudo-randomly by id.

    Rows with a null id or language are left out; of a repeated id one row is used. Without any
    labelled text the model knows no language.
    """
    rank = Window.partitionBy("language").orderBy(F.xxhash64("id"), "id")
    labelled = documents.select(F.col(id_column).alias("id"), F.col(language).alias("language")).dropna()
    # Of a frequent language only rows of low hashes, about twice as many as needed, are ranked.
    share = labelled.groupBy("language").agg((2.0 * sample / F.count(F.lit(1))).alias("share"))
    chosen = (labelled.join(F.broadcast(share), "language")
              .where(F.shiftrightunsigned(F.xxhash64("id"), 11) < F.col("share") * float(1 << 53))
              .withColumn("place", F.row_number().over(rank)).where(F.col("place") <= sample)
              .groupBy("id").agg(F.min("language").alias("language")))
    rows = (documents.select(F.col(id_column).alias("id"), F.lower(text).alias("text"))
            .join(F.broadcast(chosen), "id").dropDuplicates(["id"]).select("language", "text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, texts = np.array(batch["language"].to_pylist(), object), text_bytes(batch["text"])
            for name in set(languages):
                own = [texts[i] for i in np.flatnonzero(languages == name)]
                for first, end in blocks(own):
                    data, starts, ends = joined(own[first:end], GAP)
                    wide = data.astype(np.uint32)
                    grams = (wide[:-3] << np.uint32(24)) | (wide[1:-2] << np.uint32(16)) | (wide[2:-1] << np.uint32(8)) | wide[3:]
                    inside = np.concatenate([np.arange(s, e) for s, e in zip(starts, ends)]) - ORDER
                    found, counts = np.unique(grams[inside], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(found), pa.string()), pa.array(found.astype(np.int64)), pa.array(counts)],
                        ["language", "gram", "n"])

    found = (rows.mapInArrow(count, "language string, gram long, n long")
             .groupBy("language", "gram").agg(F.sum("n").alias("n")).toPandas())
    if found.empty:
        return LanguageModel([], np.zeros(256, np.int64), np.zeros(1, np.int32), np.zeros((0, 1, 1), np.float32))
    languages = sorted(found["language"].unique())
    numbers = found["language"].map({name: i for i, name in enumerate(languages)}).to_numpy()
    return build_model(languages, numbers, found["gram"].to_numpy(np.uint32), found["n"].to_numpy(float))


def identify_language(documents: DataFrame, model: LanguageModel, text: str = "text",
                      output: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add the language of every whole text and its probability.

    A text that is null or has no letter gets ``und`` and probability 0, as does every text if the
    model knows no language. Columns already named
    like the two added ones are replaced; repeated rows stay.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    lowered = "_lowered_text"
    documents = documents.drop(output, score)
    schema = extended(documents.schema, f"{output} string, {score} double")

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = pa.array([*model.languages, UNDETERMINED])
        for batch in batches:
            lettered = np.array([bool(model.languages) and any(map(str.isalpha, value or "")) for value in batch[lowered].to_pylist()], bool)
            best, chance = model.predict(text_bytes(batch[lowered])) if model.languages else np.zeros((2, len(batch)), int)
            best = np.where(lettered, best, len(model.languages))
            columns = [*batch.columns[:-1], names.take(pa.array(best)), pa.array(np.where(lettered, chance, 0.0))]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return documents.withColumn(lowered, F.lower(text)).mapInArrow(identified, schema)
