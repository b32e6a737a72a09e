"""Quality classifier: supervised subword embeddings.

Words, word pairs and character 3- and 4-grams are hashed to learned vectors. A document is the average of
its vectors; a softmax layer turns that into class probabilities. Training is stochastic
gradient descent in numpy on a bounded sample of labelled documents.

For scoring, the output layer is applied to the vectors beforehand. Average and output layer are
both linear, so each feature then adds one number, and whole texts are scored by table lookup.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.texts import RangeHashes, blocks, extended, joined, mixed, text_bytes, word_ranges

#: White space around every text: character n-grams may reach into it, but not beyond.
GAP = b" " * 6
BUCKET_BITS = 17


def _features(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed features of each kind, with the first feature of every text."""
    data, starts, ends = joined(texts, GAP)
    shift = np.uint32(32 - BUCKET_BITS)
    wide = data.astype(np.uint32)
    three = (wide[:-3] << np.uint32(16)) | (wide[1:-2] << np.uint32(8)) | wide[2:-1]
    four = (three << np.uint32(8)) | wide[3:]
    # An n-gram belongs to the text that it starts in or at most two bytes before.
    bounds = np.stack([starts - 2, ends], axis=1).ravel()
    yield (three * np.uint32(0x9E3779B1)) >> shift, bounds
    yield (four * np.uint32(0x85EBCA6B)) >> shift, bounds
    first, last = word_ranges(data)
    words = RangeHashes(data).of(first, last)
    bounds = np.searchsorted(first, np.stack([starts, ends], axis=1).ravel())
    top = np.uint64(64 - BUCKET_BITS)
    yield (words >> top).astype(np.uint32), bounds
    # Word pairs; every word that follows itself gives the same feature.
    pairs = bounds.copy()
    pairs[1::2] = np.maximum(bounds[::2], bounds[1::2] - 1)
    yield (mixed((words[:-1] ^ words[1:]) + np.uint64(1)) >> top).astype(np.uint32), pairs


def _bags(texts: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each text its distinct features and their shares."""
    kinds = list(_features(texts))
    out = []
    for row in range(len(texts)):
        found, counts = np.unique(np.concatenate([k[b[2 * row]:b[2 * row + 1]] for k, b in kinds]), return_counts=True)
        out.append((found, (counts / counts.sum()).astype(np.float32)))
    return out


@dataclass(frozen=True)
class QualityModel:
    """The number that each feature adds to the log-odds of label 1, and the prior log-odds."""

    weights: np.ndarray
    bias: float

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability of label 1 for each text; an empty text has no words and gets the prior."""
        total, count = np.zeros(len(texts)), np.zeros(len(texts))
        for first, end in blocks(texts):
            for features, bounds in _features(texts[first:end]):
                values = np.append(self.weights[features], np.zeros(2, np.float32))
                sizes = np.diff(bounds)[::2]
                sums = np.add.reduceat(values, bounds, dtype=np.float64)[::2]
                total[first:end] += np.where(sizes > 0, sums, 0)
                count[first:end] += sizes
        return 1 / (1 + np.exp(-(self.bias + total / np.maximum(count, 1))))


def train(bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, dimensions: int = 8,
          epochs: int = 12, rate: float = 2.0, seed: int = 7) -> QualityModel:
    """Fit vectors and softmax layer by stochastic gradient descent with a falling rate."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (1 << BUCKET_BITS, dimensions)).astype(np.float32) / dimensions
    output = np.zeros((2, dimensions), np.float32)
    counts = np.bincount(labels, minlength=2) + 1.0
    bias = np.log(counts / counts.sum())
    steps, step = max(1, epochs * len(bags)), 0
    for _ in range(epochs):
        for row in rng.permutation(len(bags)):
            features, shares = bags[row]
            hidden = shares @ vectors[features]
            logits = output @ hidden + bias
            error = np.exp(logits - logits.max())
            error = error / error.sum()
            error[labels[row]] -= 1
            pace = rate * (1 - step / steps)
            back = error @ output
            output -= (pace * np.outer(error, hidden)).astype(np.float32)
            # Scaled by the largest share, so that rare but telling features learn as well.
            vectors[features] -= np.outer(shares / shares.max(), pace * 0.1 * back).astype(np.float32)
            step += 1
    return QualityModel(vectors @ (output[1] - output[0]), float(bias[1] - bias[0]))


def fit_quality(documents: DataFrame, labels: DataFrame, label: str, id_column: str = "doc_id",
                text: str = "text", sample: int = 4_000) -> QualityModel:
    """Learn ``label`` (0 or 1) from at most ``sample`` labelled documents.

    The sample is a fixed pseudo-random choice by id. Null ids and labels other than 0 and 1 are
    left out, as are ids with contradictory labels; of a repeated id one row is used. Without any
    labelled document every score is one half.
    """
    chosen = (labels.select(F.col(id_column), F.col(label).cast("int").alias("label"))
              .where(F.col(id_column).isNotNull() & F.col("label").isin(0, 1))
              .groupBy(id_column).agg(F.min("label").alias("label"), F.max("label").alias("most"))
              .where("label = most").drop("most")
              .orderBy(F.xxhash64(id_column), id_column).limit(sample))
    rows = (documents.select(id_column, F.col(text).alias("text")).join(F.broadcast(chosen), id_column)
            .dropDuplicates([id_column]))

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_bytes(batch["text"])
            for first, end in blocks(texts):
                found = _bags(texts[first:end])
                yield pa.RecordBatch.from_arrays([
                    batch[id_column].slice(first, end - first), batch["label"].slice(first, end - first),
                    pa.array([f.tobytes() for f, _ in found], pa.binary()),
                    pa.array([s.tobytes() for _, s in found], pa.binary()),
                ], ["id", "label", "features", "shares"])

    def learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = sorted((str(row["id"]), row["label"], row["features"], row["shares"])
                       for batch in batches for row in batch.to_pylist())
        model = train([(np.frombuffer(f, np.uint32), np.frombuffer(s, np.float32)) for _, _, f, s in found],
                      np.array([label for _, label, _, _ in found], np.int64))
        yield pa.RecordBatch.from_arrays([pa.array([model.weights.tobytes()]), pa.array([model.bias])], ["weights", "bias"])

    id_type = rows.schema[id_column].dataType.simpleString()
    # The sample is bounded, so one task can learn from all of it; the driver gets the weights only.
    model = (rows.mapInArrow(bags, f"id {id_type}, label int, features binary, shares binary").repartition(1)
             .mapInArrow(learned, "weights binary, bias double").first())
    return QualityModel(np.frombuffer(model["weights"], np.float32), model["bias"])


def score_quality(documents: DataFrame, model: QualityModel, text: str = "text", output: str = "score") -> DataFrame:
    """Add the probability of label 1 of every whole text, in ``output``.

    A null text counts as empty. A column already named ``output`` is replaced; repeated rows
    stay and get equal scores.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    documents = documents.drop(output)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(shared.value.score(text_bytes(batch[text])), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, output])

    return documents.mapInArrow(scored, extended(documents.schema, f"{output} double"))
