"""Tables computed once, and join conditions.

Joins are left to Spark: it broadcasts a side whose measured bytes are small, and splits the
partitions of hot keys (one product or one customer type can carry a large share of all lines).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from salesmart.session import shared_dir


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a table in the shared folder and read it back.

    Later steps start from the written files: the work is not repeated when the result
    is used twice, and a lost executor only costs the work after the write. (An eager
    ``checkpoint()`` would compute the plan twice, once to count and once to write.)
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/salesmart-work/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def null_safe_condition(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column | None:
    """Join condition equating ``columns`` of both sides, NULL matching NULL."""
    cond = None
    for c in columns:
        part = left[c].eqNullSafe(right[c])
        cond = part if cond is None else (cond & part)
    return cond
