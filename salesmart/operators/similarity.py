"""Finding similar texts without comparing all pairs: word overlap and edit distance.

Both operators first find candidates by an equijoin on something that similar texts must share, and
then compare the candidates exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import materialize

#: Keeps rounding from losing a pair whose similarity equals the limit.
ROUNDING = 1e-9


def word_key(text: Column | str) -> Column:
    """The distinct lower-cased words of a text in order, joined by spaces; NULL without any.

    Words are runs of letters and digits of any script, so texts that differ in case, punctuation, word
    order and repeated words have the same key.
    """
    words = F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), F.lit(0)), F.lower)
    return F.nullif(F.array_join(F.array_sort(F.array_distinct(words)), " "), F.lit(""))


def _weighted(keys: DataFrame, weights: DataFrame, unknown: float) -> DataFrame:
    """Each key's words with their weights, heaviest first, and their summed weight."""
    words = keys.select("key", F.explode(F.split("key", " ")).alias("word")).join(weights, "word", "left")
    weight = F.coalesce("weight", F.lit(unknown))
    return words.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct((-weight).alias("order"), "word"))).alias("words"), F.sum(weight).alias("total"))


def _telling(texts: DataFrame, least: float, prefix: str) -> DataFrame:
    """One row for each two words of a text that a similar text may have as the heaviest common ones.

    The first word and those from the second on would reach the share ``least`` of the text's weight.
    ``second`` is empty where ``word`` does so by itself.
    """
    total = lambda words: F.aggregate(words, F.lit(0.0), lambda sum_, word: sum_ - word["order"])
    texts = texts.withColumn("rest", F.transform("words", lambda _, place: total(F.slice("words", place + 1, F.size("words")))))

    def pairs(word: Column, place: Column) -> Column:
        enough = lambda next_: F.coalesce(F.get("rest", next_), F.lit(0.0)) - word["order"] >= F.col("total") * least - ROUNDING
        return F.transform(F.filter(F.sequence(place + 1, F.size("words")), enough), lambda next_: F.struct(
            word["word"].alias("word"), F.coalesce(F.get("words", next_)["word"], F.lit("")).alias("second")))

    return texts.select(F.inline(F.flatten(F.transform("words", pairs))),
                        *[F.col(name).alias(prefix + name) for name in ("key", "words", "total")])


def match_by_words(left: DataFrame, right: DataFrame, left_id: str, right_id: str, left_text: str, right_text: str,
                   least: float) -> DataFrame:
    """Pairs of ``left`` and ``right`` rows whose texts share words: both ids and ``similarity``.

    ``similarity`` is the weight of the words in both texts over that of the words in either, at
    least ``least`` (above 0). A word found in k of the P rows of ``right`` weighs ln(1 + P / (1 + k)), so
    rare words count more. Texts without words match nothing.

    Texts with the same words are compared once. Two similar texts must share two of each other's
    heavier words, or one that weighs enough alone, so only texts with such words in common meet: a
    frequent word brings nobody together by itself unless a text has little else.
    """
    if not 0 < least <= 1:
        raise ValueError("the least similarity must be above 0 and at most 1")
    lefts = materialize(left.select(F.col(left_id).alias("left_id"), word_key(left_text).alias("key")).where("key IS NOT NULL"))
    rights = materialize(right.select(F.col(right_id).alias("right_id"), word_key(right_text).alias("key")))
    rows = float(rights.count())
    rights = rights.where("key IS NOT NULL")
    copies = rights.groupBy("key").agg(F.count(F.lit(1)).alias("copies"))
    weights = materialize(copies.select(F.explode(F.split("key", " ")).alias("word"), "copies").groupBy("word")
                          .agg(F.log(1 + rows / (1 + F.sum("copies"))).alias("weight")))
    unknown = math.log1p(rows)
    one = _telling(_weighted(lefts.select("key").distinct(), weights, unknown), least, "l_")
    other = _telling(_weighted(copies.select("key"), weights, unknown), least, "r_")
    common = F.array_intersect("l_words", "r_words")
    shared = F.aggregate("common", F.lit(0.0), lambda sum_, word: sum_ - word["order"])
    similar_size = (F.col("l_total") >= F.col("r_total") * least - ROUNDING) & (F.col("r_total") >= F.col("l_total") * least - ROUNDING)
    # Texts that share several heavy words meet several times; the two heaviest ones count.
    heaviest = (F.get("common", F.lit(0))["word"] == F.col("word")) & (F.coalesce(F.get("common", F.lit(1))["word"], F.lit("")) == F.col("second"))
    pairs = (one.join(other, ["word", "second"]).where(similar_size).withColumn("common", common).where(heaviest)
             .withColumn("shared", shared)
             .select("l_key", "r_key", (F.col("shared") / (F.col("l_total") + F.col("r_total") - F.col("shared"))).alias("similarity"))
             .where(F.col("similarity") >= least - ROUNDING))
    return (pairs.join(lefts.withColumnRenamed("key", "l_key"), "l_key").join(rights.withColumnRenamed("key", "r_key"), "r_key")
            .select(F.col("left_id").alias(left_id), F.col("right_id").alias(right_id), "similarity"))


def close_spellings(labels: DataFrame, group: str, label: str, distance: int = 2) -> DataFrame:
    """Pairs of labels of one ``group`` at most ``distance`` edits apart: ``group``, ``label``, ``other``, ``distance``.

    An edit inserts, deletes or replaces one character. ``labels`` must not repeat a label in a group.
    Both orders of a pair are found.

    A label is cut into one part more than there may be edits, so a close one has some part unchanged,
    moved by no more places than there are edits. Only labels that share a part in such a place are compared.
    """
    parts = distance + 1
    length = F.length("label")
    rows = labels.select(F.col(group).alias("group"), F.col(label).alias("label"))

    def begin(size: Column, part: Column) -> Column:
        return F.floor(size * part / parts).cast("int")

    index = rows.select("group", "label", length.alias("size"), F.explode(F.sequence(F.lit(0), F.lit(distance))).alias("part"))
    first, end = begin(F.col("size"), F.col("part")), begin(F.col("size"), F.col("part") + 1)
    index = index.select("group", F.col("label").alias("other"), "size", "part", F.substr("label", first + 1, end - first).alias("piece"))
    # The same parts, for every length that a close label may have, wherever edits may have moved them to.
    probes = rows.withColumn("size", F.explode(F.sequence(F.greatest(length - distance, F.lit(1)), length + distance)))
    probes = probes.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(distance))))
    probes = probes.withColumns({"first": first, "width": end - first})
    last_place = length - F.col("width")
    probes = probes.where(last_place >= 0).withColumn("place", F.explode(F.filter(
        F.sequence(F.col("first") - distance, F.col("first") + distance), lambda place: (place >= 0) & (place <= last_place))))
    probes = probes.select("group", "label", "size", "part", F.substr("label", F.col("place") + 1, F.col("width")).alias("piece")).distinct()
    close = (probes.join(index, ["group", "size", "part", "piece"]).where("label <> other")
             .withColumn("distance", F.levenshtein("label", "other", distance)).where("distance >= 0"))
    return (close.select("group", "label", "other", "distance").distinct()
            .withColumnsRenamed({"group": group, "label": label}))
