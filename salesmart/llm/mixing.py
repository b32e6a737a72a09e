"""Mixing a corpus to target weights by soft domain membership.

Domains are not read off a column: a naive Bayes classifier, learned from a table of labelled
documents, gives each document the probabilities of all domains. Document rates (how often each
document is to be used) are then fitted by projected gradient descent on least squares, so that
the expected tokens of every domain match their targets and no rate is negative.

Everything runs as DataFrame expressions; the driver only sees one total for each domain.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.groups import written

#: Words are hashed to so many numbers; this bounds the classifier's table.
BUCKETS = 1 << 16
#: What a change of the rates costs, against missing the targets; keeps the fit solvable when targets can't be met.
DAMPING = 1e-7
#: The fit takes 10 to 20 steps, each one pass over the memberships, and ends after so many in any case.
MOST_STEPS = 60
#: A number that no word has; it stands once in every text, to count texts that are alike.
TEXT_MARKER = -1


@dataclass(frozen=True)
class DomainModel:
    """``weights``: for each telling word what its presence adds to the log-odds of each domain, w0,
    w1 ...; ``priors``: the log-probability of each domain for a text with none of these words."""

    domains: list[str]
    weights: DataFrame
    priors: list[float]


def _buckets(text: str) -> Column:
    """The hashed words of a text: runs of letters and digits, in lower case."""
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda word: F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int"))


def _marked(buckets: Column) -> Column:
    """The distinct words of a text, after the marker."""
    return F.concat(F.array(F.lit(TEXT_MARKER)), F.array_distinct(buckets))


def fit_domains(documents: DataFrame, labelled: DataFrame, id_column: str = "doc_id", text: str = "text",
                domain: str = "domain", sample: int = 20_000, significance: float = 5.0) -> DomainModel:
    """Learn the domains of ``labelled`` (id, domain) from at most ``sample`` of its documents.

    Null ids and domains are left out; an id with several domains counts for the smallest. A
    word's presence or absence counts only if the number of texts with it is twice or half what its
    overall share predicts, ``significance`` standard deviations off, and one in a hundred texts
    of the domain, so that long texts don't add up noise.
    """
    chosen = (labelled.select(F.col(id_column).alias("id"), F.col(domain).alias("domain")).dropna()
              .groupBy("id").agg(F.min("domain").alias("domain")).orderBy(F.xxhash64("id"), "id").limit(sample))
    words = (documents.select(F.col(id_column).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")
             .select("domain", F.explode(_marked(_buckets("text"))).alias("bucket")))
    counts = written(words.groupBy("domain", "bucket").agg(F.count(F.lit(1)).alias("n")))
    texts = {row["domain"]: row["n"] for row in counts.where(F.col("bucket") == TEXT_MARKER).collect()}
    domains, total = sorted(texts), sum(texts.values())
    table = counts.where(F.col("bucket") != TEXT_MARKER).groupBy("bucket").pivot("domain", domains or [""]).agg(F.sum("n")).fillna(0)
    present = [F.col(f"`{name}`") for name in domains]
    odds = lambda count, of: F.log((count + 0.5) / (F.lit(of + 0.5) - count))
    absent = lambda count, of: F.log((F.lit(of + 0.5) - count) / (of + 1.0))
    weights, constants = [], []
    for name, count in zip(domains, present):
        size, overall = texts[name], sum(present)
        expected = overall * F.lit(size / total)
        telling = ((F.abs(count - expected) > significance * F.sqrt(expected))
                   & (F.greatest(count, expected) > 2 * F.least(count, expected)) & (F.greatest(count, expected) >= 0.01 * size))
        weights.append(F.when(telling, odds(count, size) - odds(overall, total)).otherwise(0.0))
        constants.append(F.when(telling, absent(count, size) - absent(overall, total)).otherwise(0.0))
    numbers = range(len(domains))
    table = written(table.select("bucket", F.lit(0).alias("texts"), *[w.alias(f"w{i}") for i, w in enumerate(weights)],
                                 *[c.alias(f"c{i}") for i, c in enumerate(constants)]))
    offsets = table.agg(F.lit(0), *[F.sum(f"c{i}") for i in numbers]).first()[1:]
    table = table.where(sum((F.abs(f"w{i}") for i in numbers), F.lit(0.0)) > 0).select("bucket", "texts", *[f"w{i}" for i in numbers])
    marker = table.sparkSession.range(1).select(F.lit(TEXT_MARKER), F.lit(1), *[F.lit(0.0)] * len(domains))
    return DomainModel(domains, written(table.union(marker)),
                       [math.log(texts[name] / total) + (offset or 0.0) for name, offset in zip(domains, offsets)])


def crossed(one: DomainModel, other: DomainModel) -> DomainModel:
    """The pairs of two models' domains, named ``one/other``, as if both were independent."""
    pairs = [(i, j) for i in range(len(one.domains)) for j in range(len(other.domains))]
    value = lambda name: F.coalesce(F.col(name), F.lit(0.0))
    weights = one.weights.join(other.weights.toDF("bucket", "_", *[f"v{j}" for j in range(len(other.domains))]), "bucket", "full").select(
        "bucket", F.coalesce("texts", "_").alias("texts"), *[(value(f"w{i}") + value(f"v{j}")).alias(f"x{i}_{j}") for i, j in pairs])
    return DomainModel([f"{one.domains[i]}/{other.domains[j]}" for i, j in pairs],
                       written(weights.toDF("bucket", "texts", *[f"w{n}" for n in range(len(pairs))])),
                       [one.priors[i] + other.priors[j] for i, j in pairs])


def _text_key(text: str) -> list[Column]:
    """128 bits that stand for a text, as two columns; null and empty texts are alike."""
    value = F.coalesce(F.col(text), F.lit(""))
    return [F.xxhash64(value).alias("k0"), F.xxhash64(value, F.lit(1)).alias("k1")]


def memberships(documents: DataFrame, model: DomainModel, text: str = "text") -> DataFrame:
    """One row per distinct text: its key, ``tokens`` (words), ``texts`` (rows that have it) and
    ``p0``, ``p1`` ..., the probability of each domain.

    A text without any words gets the model's priors.
    """
    words = documents.select(*_text_key(text), _buckets(text).alias("buckets"))
    words = words.select("k0", "k1", F.size("buckets").cast("long").alias("tokens"),
                         F.explode(_marked(F.col("buckets"))).alias("bucket"))
    numbers = range(len(model.domains))
    # The weights have at most BUCKETS + 1 rows, so they can be sent to every task.
    sums = (words.join(F.broadcast(model.weights), "bucket").groupBy("k0", "k1")
            .agg(F.max("tokens").alias("tokens"), F.sum("texts").alias("texts"), *[F.sum(f"w{i}").alias(f"w{i}") for i in numbers]))
    scores = sums.select("k0", "k1", "tokens", "texts", *[
        (F.col(f"w{i}") / F.col("texts") + F.lit(model.priors[i])).alias(f"s{i}") for i in numbers])
    odds = {i: sum(F.exp(F.col(f"s{j}") - F.col(f"s{i}")) for j in numbers) for i in numbers}
    return written(scores.select("k0", "k1", "tokens", "texts", *[(1 / odds[i]).alias(f"p{i}") for i in numbers]))


def fit_rates(members: DataFrame, model: DomainModel, targets: Mapping[str, float],
              tolerance: float = 1e-3) -> tuple[DataFrame, float]:
    """``members``, the memberships of a corpus, with the ``rate`` of each row; and the remaining gap.

    The expected tokens of domain k, the sum of rate * tokens * pk, shall be in proportion to
    ``targets``; a domain without target gets none. The total is the smallest for which no wanted
    domain has to shrink. Fitted are the least squares of what the domains miss, with ``DAMPING``
    times the squared change of the rates. Stops when all domains are within ``tolerance`` of the
    total, or at the best fit, if no rates can meet the targets. The gap is that of the worst
    domain, as a share of the total.

    This is projected gradient descent that keeps the sum of its steps: all rates start at 1, the
    sum is taken off and what falls below zero is set to zero. So the driver holds one number per
    domain, and a document that was dropped too early comes back. Domains overlap, and a step that
    mends one moves others; the gradient is therefore divided by the matrix of what the domains
    share among the documents still in use.
    """
    shares = [F.col(f"p{i}") for i in range(len(model.domains))]
    cells = [(i, j) for i in range(len(shares)) for j in range(i + 1)]

    def rated(steps: np.ndarray) -> DataFrame:
        taken = sum((share * F.lit(float(part)) for share, part in zip(shares, steps)), F.lit(0.0))
        return members.withColumn("rate", F.greatest(F.lit(0.0), 1 - taken))

    def measured(steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each domain's expected tokens, and the tokens that each two domains share in rows of positive rate."""
        mass = F.col("tokens") * F.col("texts")
        used = F.when(F.col("rate") > 0, mass).otherwise(0)
        sums = [F.sum(F.col("rate") * mass * share) for share in shares] + [F.sum(used * shares[i] * shares[j]) for i, j in cells]
        found = np.array([value or 0.0 for value in rated(steps).agg(*sums).first()])
        common = np.zeros((len(shares), len(shares)))
        for (i, j), value in zip(cells, found[len(shares):]):
            common[i, j] = common[j, i] = value
        return found[:len(shares)], common

    steps = np.zeros(len(shares))
    now, common = measured(steps) if shares else (steps, np.zeros((0, 0)))
    wanted = np.array([max(0.0, targets.get(name, 0.0)) for name in model.domains])
    total = max((mass / share for mass, share in zip(now, wanted) if share > 0), default=0.0)
    goal, damping = wanted * total, DAMPING * now + 1e-12 * total
    for count in range(MOST_STEPS + 1):
        gap = float(np.abs(now - goal).max(initial=0.0)) / (total or 1.0)
        slope = now - goal - damping * steps
        if gap <= tolerance or np.abs(slope).max(initial=0.0) <= tolerance / 10 * total or count == MOST_STEPS:
            break
        steps = steps + np.linalg.solve(common + np.diag(damping), slope)
        now, common = measured(steps)
    logging.getLogger(__name__).log(logging.INFO if gap <= tolerance else logging.WARNING,
                                    "Domains are within %.2g of the total from their targets after %d steps", gap, count)
    return written(rated(steps)), gap


def use_rates(documents: DataFrame, model: DomainModel, targets: Mapping[str, float], text: str = "text") -> DataFrame:
    """Add to each document ``tokens``, ``p0`` ..., its fitted ``rate`` and ``copies``.

    ``copies`` is the rate as a whole number; its fraction is decided by a hash of the text, so
    that texts that are alike are used alike. Input columns of these names are replaced.
    """
    members = memberships(documents, model, text)
    fitted, _ = fit_rates(members, model, targets)
    chance = F.pmod("k1", F.lit(1000)) / 1000
    rated = fitted.withColumn("rate", F.round("rate", 3)).withColumn(
        "copies", (F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("long")).cast("int")).drop("texts")
    k0, k1 = _text_key(text)
    rows = documents.drop(*[name for name in rated.columns if name != text]).withColumns({"k0": k0, "k1": k1})
    return rows.join(rated, ["k0", "k1"]).drop("k0", "k1")


def mix(documents: DataFrame, model: DomainModel, targets: Mapping[str, float], text: str = "text") -> DataFrame:
    """The documents, each repeated by its fitted rate; those of rate zero go. Columns stay as given."""
    renamed = documents.toDF(*[f"c{i}" for i in range(len(documents.columns))])
    rows = use_rates(renamed, model, targets, f"c{documents.columns.index(text)}").where("copies > 0")
    return (rows.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(*renamed.columns).toDF(*documents.columns))
