"""Grouped work shared by the near-duplicate operators: blocks of large groups, links, components."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import shared_dir


def written(frame: DataFrame) -> DataFrame:
    """The frame as a table in the shared folder: computed once, and safe when executors are lost."""
    path = f"{shared_dir(frame.sparkSession)}/corpus/{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def paired_blocks(rows: DataFrame, key: str, member: str, block_rows: int) -> DataFrame:
    """Deal the rows of each ``key`` into blocks in which every two of them meet.

    A group of up to ``block_rows`` rows is one block. A larger one is cut into parts of about
    that size, and each pair of parts is a block. Adds ``part``, ``low`` and ``high``: in a block
    with ``low < high`` only rows of different parts are to be compared. The result is sorted by
    block within its partitions.
    """
    large = (rows.groupBy(key).agg(F.count(F.lit(1)).alias("parts")).where(F.col("parts") > block_rows)
             .withColumn("parts", F.ceil(F.col("parts") / block_rows).cast("int")))
    dealt = (rows.join(large, key, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("part", F.pmod(F.xxhash64(member), F.col("parts")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
             .drop("parts", "other"))
    return dealt.repartition(key, "low", "high").sortWithinPartitions(key, "low", "high")


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold whole groups of the sorted rows, with the first row of each group and the end."""
    rest: pa.Table | None = None

    def starts(table: pa.Table) -> np.ndarray:
        new = np.zeros(len(table), bool)
        new[:1] = True
        for key in keys:
            values = table[key].to_numpy()
            new[1:] |= values[1:] != values[:-1]
        return np.flatnonzero(new)

    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        begins = starts(table)
        if len(begins) > 1:
            yield table.slice(0, begins[-1]), begins
            table = table.slice(begins[-1])
        rest = table
    if rest is not None and len(rest):
        yield rest, np.append(starts(rest), len(rest))


def roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``count`` items the smallest item that it is linked with, directly or not."""
    label = np.arange(count)
    while len(left):
        low = np.minimum(label[left], label[right])
        after = label.copy()
        np.minimum.at(after, label[left], low)
        np.minimum.at(after, label[right], low)
        after = after[after]
        if (after == label).all():
            break
        label = after
    return label


def components(links: DataFrame) -> DataFrame:
    """Connected components of links ``a`` - ``b``: one row (``node``, ``root``) for each linked node.

    Each round every node joins its neighbour of the smallest random rank, or stays if its own is
    smaller; the links are then drawn between the joined nodes. A constant share of the nodes goes
    in each round, whatever the shape of the graph, and all state lies in written tables.
    """
    steps: list[DataFrame] = []
    links = written(links.where("a <> b").select("a", "b").distinct())
    while not links.isEmpty():
        rank = lambda name: F.struct(F.xxhash64(F.col(name), F.lit(len(steps))).alias("r"), F.col(name).alias("n"))
        both = links.union(links.select("b", "a"))
        step = written(both.groupBy("a").agg(F.min(rank("b")).alias("best"))
                       .select(F.col("a").alias("node"), F.least("best", rank("a"))["n"].alias("root")))
        steps.append(step)
        links = written(links.join(step.toDF("a", "x"), "a").join(step.toDF("b", "y"), "b")
                        .where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
    if not steps:
        return links.toDF("node", "root")
    found = steps.pop()
    while steps:
        found = (steps.pop().join(found.toDF("root", "last"), "root", "left")
                 .select("node", F.coalesce("last", "root").alias("root")))
    return found
