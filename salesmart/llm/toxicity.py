"""Toxicity classifier: character n-grams scaled by naive Bayes log-count ratios.

A text is the set of its hashed character 4-, 6- and 8-grams. Each n-gram is scaled by how much
more often toxic texts have it than others, as a logarithm, and a logistic regression on the scaled
n-grams gives the probability. Telling n-grams so start large, and the regression only corrects
what they have in common. It is fitted by stochastic gradient descent in numpy on a bounded sample
of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.texts import IS_SPACE, blocks, extended, joined, text_bytes

SIZES = (4, 6, 8)
#: Hashed n-grams of each size.
BUCKET_BITS = 20
#: White space around every text, so that n-grams see where its first and last words begin and end.
GAP = b" "

_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[ord("A"):ord("Z") + 1] += 32
_FOLDED[IS_SPACE] = ord(" ")


def _features(texts: list[bytes]) -> Iterator[np.ndarray]:
    """The distinct n-grams of each text, as bucket numbers; a null or empty text has none."""
    last = np.zeros(len(SIZES) << BUCKET_BITS, np.int32)
    places = np.arange(0, dtype=np.int32)
    for first, end in blocks(texts):
        data, starts, ends = joined(texts[first:end], GAP)
        wide = _FOLDED[data].astype(np.uint64)
        kinds = []
        for number, size in enumerate(SIZES):
            count = max(len(wide) - size + 1, 0)
            gram = np.zeros(count, np.uint64)
            for place in range(size):
                gram = (gram << np.uint64(8)) | wide[place:place + count]
            hashed = (gram * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS)
            kinds.append(hashed.astype(np.int32) + np.int32(number << BUCKET_BITS))
        for start, stop in zip(starts, ends):
            own = np.concatenate([kind[start - 1:max(stop + 2 - size, start - 1)] for kind, size in zip(kinds, SIZES)])
            if stop == start:
                own = own[:0]
            if len(places) < len(own):
                places = np.arange(len(own), dtype=np.int32)
            # Of equal n-grams only the one that wrote last finds its own place again.
            last[own] = places[:len(own)]
            yield own[last[own] == places[:len(own)]]


@dataclass(frozen=True)
class ToxicityModel:
    """What each n-gram adds to the log-odds of label 1, and the log-odds without any."""

    weights: np.ndarray
    bias: float

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability of label 1 for each text; an empty one gets that of a text without n-grams."""
        odds = np.array([self.weights[own].sum(dtype=np.float64) for own in _features(texts)]) + self.bias
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def log_count_ratios(bags: list[np.ndarray], labels: np.ndarray, smoothing: float = 100.0,
                     least_texts: int = 5) -> np.ndarray:
    """For each n-gram the log of its share among toxic texts' n-grams over its share among others'.

    ``smoothing`` texts that have the n-gram as often as all do are added, so that rare n-grams say
    little; those in fewer than ``least_texts`` texts say nothing.
    """
    counts = np.stack([np.bincount(np.concatenate([np.zeros(0, np.int32), *[b for b, other in zip(bags, labels) if other == label]]),
                                   minlength=len(SIZES) << BUCKET_BITS) for label in (0, 1)])
    totals = counts.sum(axis=1, keepdims=True) + 1
    others, toxic = np.log(counts / totals + smoothing / totals.sum())
    return np.where(counts.sum(axis=0) >= least_texts, toxic - others, 0).astype(np.float32)


def train(bags: list[np.ndarray], labels: np.ndarray, epochs: int = 10, rate: float = 0.5,
          decay: float = 1e-4, seed: int = 7) -> ToxicityModel:
    """Logistic regression on n-grams scaled by their log-count ratios, with a falling rate.

    Both labels weigh the same in all, however rare one is. Steps are scaled by the size of the
    text's scaled n-grams, so that long texts don't overshoot; ``decay`` shrinks the weights.
    """
    if len(set(labels.tolist())) < 2:
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        return ToxicityModel(np.zeros(len(SIZES) << BUCKET_BITS, np.float32), float(np.log(share / (1 - share))))
    rng = np.random.default_rng(seed)
    ratios = log_count_ratios(bags, labels)
    bags = [bag[ratios[bag] != 0] for bag in bags]
    weight, bias, scale = np.zeros(len(ratios), np.float32), 0.0, 1.0  # the true weights are scale * weight
    importance = len(labels) / (2 * np.bincount(labels, minlength=2))
    values = [ratios[bag] for bag in bags]
    lengths = [float(value @ value) + 1 for value in values]
    steps, step = epochs * len(bags), 0
    for _ in range(epochs):
        for row in rng.permutation(len(bags)):
            odds = scale * float(weight[bags[row]] @ values[row]) + bias
            error = labels[row] - 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
            pace = rate * (1 - step / steps) * min(importance[labels[row]], 10.0)
            scale *= 1 - decay * rate * (1 - step / steps)
            change = pace * 10 * error / lengths[row]
            weight[bags[row]] += np.float32(change / scale) * values[row]
            bias += change
            step += 1
    return ToxicityModel((scale * weight * ratios).astype(np.float32), float(bias))


def fit_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic", id_column: str = "doc_id",
                 text: str = "text", sample: int = 4_000) -> ToxicityModel:
    """Learn ``label`` (0 or 1) from at most ``sample`` labelled documents.

    Half of the sample is kept for each label, chosen pseudo-randomly by id, since toxic texts are
    rare. Null ids and labels other than 0 and 1 are left out, as are ids with contradictory labels; of a
    repeated id one row is used. With no more than one label, every text gets the share of label 1.
    """
    known = (labels.select(F.col(id_column).alias("id"), F.col(label).cast("int").alias("label"))
             .where(F.col("id").isNotNull() & F.col("label").isin(0, 1))
             .groupBy("id").agg(F.min("label").alias("label"), F.max("label").alias("most")).where("label = most").drop("most"))
    halves = [known.where(F.col("label") == value).orderBy(F.xxhash64("id"), "id").limit(sample // 2) for value in (0, 1)]
    rows = (documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
            .join(F.broadcast(halves[0].union(halves[1])), "id").dropDuplicates(["id"]))

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([own.tobytes() for own in _features(text_bytes(batch["text"]))], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], found], ["id", "label", "grams"])

    def learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = sorted((str(row["id"]), row["label"], row["grams"]) for batch in batches for row in batch.to_pylist())
        model = train([np.frombuffer(grams, np.int32) for _, _, grams in found],
                      np.array([value for _, value, _ in found], np.int64))
        yield pa.RecordBatch.from_arrays([pa.array([model.weights.tobytes()]), pa.array([model.bias])], ["weights", "bias"])

    id_type = rows.schema["id"].dataType.simpleString()
    # The sample is bounded, so one task can learn from all of it; the driver gets the weights only.
    model = (rows.mapInArrow(bags, f"id {id_type}, label int, grams binary").repartition(1)
             .mapInArrow(learned, "weights binary, bias double").first())
    return ToxicityModel(np.frombuffer(model["weights"], np.float32), model["bias"])


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text", output: str = "score") -> DataFrame:
    """Add the probability that each whole text is toxic, in ``output``.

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
