"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each row.

Every row is a leaf. The leaves of a group (for example a source) stand in order, and every few
consecutive nodes become the digest of their digests until one is left; the groups' digests are
then combined in the same way. A node finds its siblings by self-joins on their computed numbers,
and the first node of every run emits the parent. With the siblings on its path a single row can be
checked against the root, without any other row.

A digest is the SHA-256 of its inputs one after the other, as lower-case hexadecimal text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.groups import written


def digest(*values: Column) -> Column:
    """SHA-256 of the values' texts one after the other; a null value adds nothing."""
    return F.sha2(F.concat(*[F.coalesce(value, F.lit("")) for value in values]), 256)


def leaf_digest(*columns: Column | str) -> Column:
    """The digest of a row: each value's length in bytes, a colon and the value; ``-`` for null."""
    parts = []
    for column in columns:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return digest(*parts)


def numbered(rows: DataFrame, group: str, order: list[str], output: str) -> DataFrame:
    """Number the rows of each ``group`` from 0 on in ``order``, null first.

    All rows are sorted across tasks and counted by task, so no group has to fit into one.
    """
    keys = [F.col(name).asc_nulls_first() for name in (group, *order)]
    placed = written(rows.orderBy(*keys).withColumn("_place", F.monotonically_increasing_id()))
    task = F.shiftright("_place", 33)
    # One row for each group in a task; all that a window sees is the tasks that share a group.
    parts = placed.groupBy(F.col(group).alias("_group"), task.alias("_task")).agg(
        F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy("_group").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("_group", "_task", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"))
    return (placed.join(parts, F.col(group).eqNullSafe(F.col("_group")) & (task == F.col("_task")))
            .select(*rows.columns, (F.col("_place") + F.col("_shift")).alias(output)))


def _combined(nodes: DataFrame, arity: int) -> tuple[list[DataFrame], DataFrame]:
    """All levels of the trees over ``nodes`` (tree, number, digest), and each tree's root.

    A level has its nodes' siblings to the ``left`` and to the ``right``, one after the other. Nodes
    that are alone in their tree are its root and have no level above.
    """
    sizes = nodes.groupBy("tree").agg(F.count(F.lit(1)).alias("nodes"))
    level = nodes.join(sizes, "tree")
    levels = []
    while True:
        place = F.col("number") % arity
        found = level
        for offset in range(1, arity):
            sibling = level.select("tree", F.col("number").alias("_number"), F.col("digest").alias(f"_{offset}"))
            computed = F.col("number") - place + (place + offset) % arity
            found = found.withColumn("_number", computed).join(sibling, ["tree", "_number"], "left").drop("_number")
        # The sibling at an offset stands to the right unless it wraps around.
        right = F.concat(*[F.when(place + offset < arity, F.coalesce(f"_{offset}", F.lit(""))).otherwise("") for offset in range(1, arity)])
        left = F.concat(*[F.when(place + offset >= arity, F.coalesce(f"_{offset}", F.lit(""))).otherwise("") for offset in range(1, arity)])
        found = written(found.select("tree", "number", "digest", "nodes", left.alias("left"), right.alias("right")))
        levels.append(found)
        if found.where("nodes > 1").isEmpty():
            break
        level = found.where((F.col("nodes") > 1) & (place == 0)).select(
            "tree", F.floor(F.col("number") / arity).alias("number"), digest(F.col("digest"), F.col("right")).alias("digest"),
            F.ceil(F.col("nodes") / arity).alias("nodes"))
    roots = reduce(DataFrame.union, [found.where("nodes = 1").select("tree", "digest") for found in levels])
    return levels, roots


def _paths(levels: list[DataFrame], above: DataFrame, arity: int) -> DataFrame:
    """For every node of the lowest level the siblings on its way up, and what ``above`` (tree, root,
    path) says of its tree."""
    found = None
    for level in reversed(levels):
        alone = level.where("nodes = 1").select("tree", "number").join(above, "tree")
        if found is None:
            found = alone
            continue
        parent = found.withColumnsRenamed({"number": "_parent"})
        joined = (level.where("nodes > 1").withColumn("_parent", F.floor(F.col("number") / arity))
                  .join(parent, ["tree", "_parent"]))
        found = joined.select("tree", "number", *[name for name in above.columns if name not in ("tree", "path")],
                              F.concat(F.array(F.struct("left", "right")), "path").alias("path")).unionByName(alone)
    return found


def manifest(rows: DataFrame, leaf: str, group: str, order: str, arity: int = 3) -> DataFrame:
    """Add to every row ``subroot``, the digest of its ``group``; ``root``, that of all rows; and
    ``path``, the siblings' digests to the left and right of its way to the root.

    ``leaf`` names the column with the rows' digests. Leaves ascend by ``order``, then by ``leaf``, and
    groups ascend as well, null first. Other columns are carried along, such as the digest of a
    received copy; columns named like the added ones are replaced. An empty table has no rows in its manifest.
    """
    added = ["subroot", "root", "path"]
    kept = rows.select(F.struct(*[F.col(f"`{name}`") for name in rows.columns if name not in added]).alias("row"))
    keys = kept.select("row", F.col(f"row.`{group}`").alias("group"), F.col(f"row.`{order}`").alias("order"),
                       F.col(f"row.`{leaf}`").alias("digest"))
    leaves = numbered(written(keys), "group", ["order", "digest"], "number")
    groups = numbered(leaves.select("group").distinct().withColumn("all", F.lit(0)), "all", ["group"], "tree")
    groups = written(groups.select("group", "tree"))
    # Only the sources' names are joined here; Spark broadcasts them while they are small.
    leaves = written(leaves.join(groups.withColumnRenamed("group", "_group"), F.col("group").eqNullSafe(F.col("_group")))
                     .select("row", "tree", "number", "digest"))
    levels, subroots = _combined(leaves.select("tree", "number", "digest"), arity)
    subroots = written(subroots.withColumn("all", F.lit(0)))
    upper, roots = _combined(subroots.select(F.col("all").alias("tree"), F.col("tree").alias("number"), "digest"), arity)
    start = roots.select("tree", F.col("digest").alias("root"),
                         F.array().cast("array<struct<left: string, right: string>>").alias("path"))
    tops = _paths(upper, start, arity).select(F.col("number").alias("tree"), "root", "path")
    above = written(tops.join(subroots.select("tree", F.col("digest").alias("subroot")), "tree"))
    paths = _paths(levels, above, arity)
    return leaves.join(paths, ["tree", "number"]).select("row.*", *added)


def proof_digest(path: str = "path") -> Column:
    """One digest for all siblings on a row's path, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def folded_root(leaf: str, path: str = "path") -> Column:
    """The root that follows from a row's digest and the siblings on its path.

    It equals the manifest's root exactly if the row is the one that the manifest was made from.
    """
    return F.aggregate(path, F.col(leaf), lambda below, step: digest(step["left"], below, step["right"]))
