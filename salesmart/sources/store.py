"""Published tables: each write lands in a new version folder and is then committed.

A table lives at ``<root>/<name>/``. A publish writes the rows to
``data/version=<id>/`` and afterwards appends one commit record to ``_commits/``.
Readers take the newest committed version, so a run stopped halfway leaves the previous
table in force and a rerun never mixes old and new rows. Nothing is deleted: earlier
versions stay until an operator's retention job removes them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.session import shared_dir

_COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("committed_at", T.LongType()),
    T.StructField("source", T.StringType()),
])


def tables_root(spark: SparkSession) -> str:
    """Folder of the published tables inside the shared working folder."""
    return f"{shared_dir(spark)}/salesmart-tables"


def new_version_id() -> str:
    """Sortable, unique version id: milliseconds since the epoch and a random suffix."""
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:12]}"


def _records(spark: SparkSession, schema: T.StructType, path: str) -> DataFrame:
    """Commit records below ``path``; none if nothing was committed yet.

    Only a missing path means that. A log that cannot be read raises, so that a storage
    failure is never taken for an empty table.
    """
    try:
        return spark.read.schema(schema).json(f"{path}/*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def publish_table(df: DataFrame, root: str, name: str,
                  partition_by: Sequence[str] = (), source: str | None = None) -> str:
    """Write ``df`` as a new version of table ``name`` and commit it; returns the data path.

    ``source`` records what the rows were built from (see ``current_version``).
    """
    spark = df.sparkSession
    version = new_version_id()
    path = f"{root}/{name}/data/version={version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    commit = spark.createDataFrame([(version, int(time.time() * 1000), source)], _COMMIT_SCHEMA)
    commit.coalesce(1).write.mode("errorifexists").json(f"{root}/{name}/_commits/{version}")
    return path


def current_version(spark: SparkSession, root: str, name: str, source: str | None = None) -> str | None:
    """Newest committed version id of a table, or None when it was never published.

    With ``source``, the newest version only counts if it was built from that source.
    """
    commits = _records(spark, _COMMIT_SCHEMA, f"{root}/{name}/_commits")
    row = commits.orderBy(F.col("version").desc()).select("version", "source").first()
    if row is None or (source is not None and row["source"] != source):
        return None
    return row["version"]


def read_table(spark: SparkSession, root: str, name: str,
               columns: Sequence[str] | None = None, version: str | None = None) -> DataFrame:
    """Read the newest committed version of a published table (or the given version)."""
    version = version or current_version(spark, root, name)
    if version is None:
        raise FileNotFoundError(f"table {name} has no committed version under {root}")
    df = spark.read.parquet(f"{root}/{name}/data/version={version}")
    return df.select(*columns) if columns else df


def replace_table(df: DataFrame, root: str, name: str, partition_by: Sequence[str] = (),
                  columns: Sequence[str] | None = None, source: str | None = None) -> DataFrame:
    """Publish ``df`` as the new content of ``name`` and return the table as stored.

    Reading the written files back cuts the lineage, so later steps start from storage
    and a lost executor costs only the work after the write.
    """
    path = publish_table(df, root, name, partition_by, source)
    out = df.sparkSession.read.parquet(path)
    cols = columns or df.columns
    types = dict(df.dtypes)
    return out.select(*[F.col(c).cast(types[c]).alias(c) for c in cols])


def add_column_if_missing(df: DataFrame, name: str, type_name: str = "string") -> DataFrame:
    """Add a nullable column only when ``df`` has none of that name (case-insensitive)."""
    if name.lower() in (c.lower() for c in df.columns):
        return df
    return df.withColumn(name, F.lit(None).cast(type_name))


def insert_select(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Shape ``df`` to a typed table layout by column name; text converts with try_cast."""
    present = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        src = present.get(field.name.lower())
        value = F.col(src).try_cast(field.dataType) if src else F.lit(None).cast(field.dataType)
        cols.append(value.alias(field.name))
    return df.select(*cols)


def retype_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Retype columns in place with ``try_cast`` (unconvertible values become NULL)."""
    return df.withColumns({name: F.col(name).try_cast(t) for name, t in types.items()})


def trim_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Strip leading and trailing spaces from ``columns``."""
    return df.withColumns({c: F.trim(F.col(c)) for c in columns})


def export_dataset(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = (),
                   sort_by: Sequence[str] = ()) -> str:
    """Write ``df`` for reporting tools into a new folder ``path`` (Parquet or CSV with header).

    ``sort_by`` gives the files a total order (a range-partitioned sort); ``partition_by``
    splits them into one folder per value.
    """
    from salesmart.sources.raw import CSV_OPTIONS

    if sort_by:
        df = df.orderBy(*[F.col(c).asc_nulls_first() for c in sort_by])
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).option("nullValue", "").csv(path)
    else:
        writer.format(fmt).save(path)
    return path


_BATCH_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("attempt", T.StringType()),
])


def append_batch(df: DataFrame, root: str, name: str, batch_id: int) -> None:
    """Append one micro-batch's rows to table ``name`` exactly once.

    A batch replayed after a failure finds its commit record and adds nothing; a failed
    attempt leaves an uncommitted folder that readers ignore.
    """
    spark = df.sparkSession
    log = f"{root}/{name}/_batches"
    if not _records(spark, _BATCH_SCHEMA, log).where(F.col("batch_id") == batch_id).isEmpty():
        return
    attempt = uuid.uuid4().hex
    df.write.mode("errorifexists").parquet(f"{root}/{name}/data/batch={batch_id:012d}/attempt={attempt}")
    spark.createDataFrame([(batch_id, attempt)], _BATCH_SCHEMA).coalesce(1).write.mode("errorifexists") \
        .json(f"{log}/{batch_id:012d}-{attempt}")


def read_appended(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """All committed batches of an appended table (one committed attempt per batch)."""
    commits = _records(spark, _BATCH_SCHEMA, f"{root}/{name}/_batches") \
        .groupBy("batch_id").agg(F.min("attempt").alias("attempt")).collect()
    paths = [f"{root}/{name}/data/batch={r.batch_id:012d}/attempt={r.attempt}" for r in commits]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
