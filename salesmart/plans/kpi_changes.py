"""A KPI table per category and year that is kept current from changes instead of rebuilt.

A change adds or withdraws one sales line. Sums can be corrected by subtracting, but distinct
orders and the lowest and highest margin cannot, so the table also keeps how many lines each order
and each margin has. These parts are stored by year; a batch of changes reads and replaces the
years that it touches.

Every batch ends with one commit record. It names the batch and the version of each year's parts,
so a batch that stopped halfway changes nothing, and one that is applied again is recognized.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.operators import kpis
from salesmart.operators.joins import materialize
from salesmart.plans.cleaning import clean_sales_columns
from salesmart.plans.fact import priced_sales
from salesmart.sources.store import new_version_id

#: Summed measures; each with the number of lines that have it, since a sum over none is NULL.
SUMS = {"revenue": "_rev", "profit": "_profit", "units": "Units_Sold", "list_revenue": "_list"}
GROUP = ["year", "Category"]
#: What a part counts lines by: the whole group, its orders, or its margins.
WHOLE, ORDER, MARGIN = "whole", "order", "margin"

PARTS = ("year int, Category string, kind string, order_key string, margin decimal(38,6), lines bigint, "
         + ", ".join(f"{name} {'bigint' if name == 'units' else kpis.MONEY}, {name}_lines bigint" for name in SUMS))
MEASURES = ("year int, Category string, revenue decimal(38,6), profit decimal(38,6), units bigint, list_revenue decimal(38,6), "
            "orders bigint, min_margin decimal(38,6), max_margin decimal(38,6)")

_COMMIT = T.StructType([
    T.StructField("version", T.StringType()), T.StructField("batch", T.StringType()),
    T.StructField("years", T.MapType(T.StringType(), T.StringType())),
])


def _merged(parts: DataFrame) -> DataFrame:
    """One row for each part, lines and sums added up."""
    numbers = [name for name in parts.columns if name not in (*GROUP, "kind", "order_key", "margin")]
    types = dict(parts.dtypes)
    return parts.groupBy(*GROUP, "kind", "order_key", "margin").agg(*[F.sum(name).cast(types[name]).alias(name) for name in numbers])


def signed_parts(lines: DataFrame, change: str) -> DataFrame:
    """The parts that fact ``lines`` add (``change`` 1) or take away (-1)."""
    rows = kpis.add_kpi_inputs(lines)
    signed = lambda value: F.when(F.col(change) < 0, -value).otherwise(value)
    measures = {}
    for name, source in SUMS.items():
        value = F.col(source).cast("bigint" if name == "units" else kpis.MONEY)
        measures[name] = F.coalesce(signed(value), F.lit(0).cast("bigint" if name == "units" else kpis.MONEY))
        measures[f"{name}_lines"] = F.when(value.isNotNull(), F.col(change)).otherwise(0).cast("bigint")

    def part(kind: str, order: Column, margin: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), order.alias("order_key"), margin.cast(kpis.MONEY).alias("margin"))

    none = F.lit(None)
    kinds = F.array(part(WHOLE, none.cast("string"), none), part(ORDER, F.col("_order_key"), none),
                    part(MARGIN, none.cast("string"), F.col("_contribution")))
    found = rows.select(*GROUP, F.col(change).cast("bigint").alias("lines"), F.inline(kinds), *[c.alias(n) for n, c in measures.items()])
    # Sums are only kept for whole groups.
    whole = lambda name: F.when(F.col("kind") == WHOLE, F.col(name)).alias(name)
    return _merged(found.select(*GROUP, "kind", "order_key", "margin", "lines", *map(whole, measures)))


def measures_of(parts: DataFrame) -> DataFrame:
    """The aggregated KPI measures per year and category that the parts stand for."""
    held = lambda kind, value: F.when((F.col("kind") == kind) & (F.col("lines") > 0), value)
    sums = [F.max(held(WHOLE, F.when(F.col(f"{name}_lines") > 0, F.col(name)))).alias(name) for name in SUMS]
    found = parts.groupBy(*GROUP).agg(
        F.max(held(WHOLE, F.col("lines"))).alias("lines"), *sums, F.count(held(ORDER, F.lit(1))).alias("orders"),
        F.min(held(MARGIN, F.col("margin"))).alias("min_margin"), F.max(held(MARGIN, F.col("margin"))).alias("max_margin"))
    return found.where("lines > 0").drop("lines")


class KpiTable:
    """The KPI table below ``root``, with its parts and its log of applied batches."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, f"{root.rstrip('/')}/kpi_by_category_year"

    def _commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(_COMMIT).json(f"{self.root}/commits/*")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], _COMMIT)

    def _versions(self) -> dict[str, str]:
        """The version in force for each year."""
        latest = self._commits().orderBy(F.col("version").desc()).first()
        return dict(latest["years"]) if latest else {}

    def _read(self, table: str, fields: str, versions: dict[str, str]) -> DataFrame:
        """The rows of the given years; Spark opens no file of another year or version."""
        if not versions:
            return self.spark.createDataFrame([], fields)
        chosen = F.lit(False)
        for year, version in versions.items():
            chosen = chosen | ((F.col("year") == int(year)) & (F.col("version") == version))
        stored = self.spark.read.schema(f"{fields}, version string").parquet(f"{self.root}/{table}")
        return stored.where(chosen).select(*T.StructType.fromDDL(fields).names)

    def apply(self, batch: str, changes: DataFrame, clean_discounts: DataFrame, clean_inventory: DataFrame) -> bool:
        """Apply raw sales rows with a ``change`` of 1 (added) or -1 (withdrawn); false if ``batch`` was applied before.

        A withdrawal takes away one of the rows equal to it; one that comes before its addition
        cancels it later. Discounts and products must be those that earlier batches were priced with,
        and batches must be applied one after the other.
        """
        if not self._commits().where(F.col("batch") == batch).isEmpty():
            return False
        priced = [priced_sales(clean_sales_columns(changes.where(F.col("change") == sign)), clean_discounts, clean_inventory)
                  .withColumn("change", F.lit(sign)) for sign in (1, -1)]
        new = materialize(signed_parts(priced[0].unionByName(priced[1]), "change"))
        # A fact has a handful of years; their numbers are all that the driver gets.
        touched = {str(row["year"]) for row in new.select("year").distinct().collect()}
        versions, version = self._versions(), new_version_id()
        before = self._read("parts", PARTS, {year: found for year, found in versions.items() if year in touched})
        parts = _merged(new.unionByName(before)).where((F.col("kind") == WHOLE) | (F.col("lines") != 0))
        parts.repartition("year", F.pmod(F.xxhash64("order_key", "margin"), F.lit(64))).write.partitionBy("year").parquet(
            f"{self.root}/parts/version={version}")
        versions |= dict.fromkeys(touched, version)
        measures = measures_of(self._read("parts", PARTS, dict.fromkeys(touched, version)))
        measures.repartition("year").write.partitionBy("year").parquet(f"{self.root}/measures/version={version}")
        record = self.spark.createDataFrame([(version, batch, versions)], _COMMIT)
        record.coalesce(1).write.json(f"{self.root}/commits/{version}")
        return True

    def report(self) -> DataFrame:
        """The KPI table after all applied batches, with growth against the year before."""
        return kpis.report_measures(self._read("measures", MEASURES, self._versions()), kpis.YEAR, ["Category"])
