"""The raw tables of one source folder and the clean tables and fact derived from them.

A job asks for what it needs (``inputs.fact``, ``inputs.clean_sales`` ...); each is a lazy
plan built once per job, so a job reading the fact twice shares one plan.
"""

from __future__ import annotations

import hashlib
import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions import rules
from salesmart.plans import cleaning, fact
from salesmart.sources import raw
from salesmart.sources.store import current_version, read_table, tables_root


#: Raw tables that the fact is built from.
FACT_SOURCES = ("sales_log", "discount_log", "part_inventory", "category_images")


def mart_root(spark: SparkSession, base_dir: str) -> str:
    """Folder of the published tables built from ``base_dir``, below the shared folder."""
    folder = base_dir if "://" in base_dir else os.path.abspath(base_dir)
    digest = hashlib.sha1(folder.encode("utf-8")).hexdigest()[:12]
    return f"{tables_root(spark)}/{digest}"


class MartInputs:
    """Lazy raw, clean and fact DataFrames for the tables under ``base_dir``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")

    @property
    def root(self) -> str:
        return mart_root(self.spark, self.base_dir)

    @cached_property
    def raw_sales(self) -> DataFrame:
        return raw.read_sales_log(self.spark, self.base_dir)

    @cached_property
    def raw_discounts(self) -> DataFrame:
        return raw.read_discount_log(self.spark, self.base_dir)

    @cached_property
    def raw_inventory(self) -> DataFrame:
        return raw.read_part_inventory(self.spark, self.base_dir)

    @cached_property
    def raw_images(self) -> DataFrame:
        return raw.read_category_images(self.spark, self.base_dir)

    @cached_property
    def clean_sales(self) -> DataFrame:
        return cleaning.clean_sales(self.raw_sales)

    @cached_property
    def typed_sales(self) -> DataFrame:
        """Clean sales lines with the review score as given, which saves the pass over all scores."""
        return cleaning.clean_sales_columns(self.raw_sales)

    @cached_property
    def clean_discounts(self) -> DataFrame:
        return cleaning.clean_discounts(self.raw_discounts)

    @cached_property
    def clean_inventory(self) -> DataFrame:
        return cleaning.clean_inventory(self.raw_inventory, self.raw_images)

    @cached_property
    def policies(self) -> DataFrame:
        return fact.effective_policies(self.clean_discounts)

    @cached_property
    def priced(self) -> DataFrame:
        """Fact rows with their match flags."""
        return fact.priced_sales(self.typed_sales, self.clean_discounts, self.clean_inventory)

    @cached_property
    def source_fingerprint(self) -> str:
        """What the fact is built from: the files of the raw tables, and the version of the rules."""
        files = raw.files_fingerprint(self.spark, self.base_dir, FACT_SOURCES)
        return f"rules {rules.RULES_VERSION}, files {files}"

    def built_fact(self) -> DataFrame:
        """The fact computed from the raw tables."""
        return self.priced.select(*fact.FACT_COLUMNS)

    @cached_property
    def fact(self) -> DataFrame:
        """The published fact when it was built from the current raw files, else built now."""
        version = current_version(self.spark, self.root, "sales_fact", source=self.source_fingerprint)
        if version is not None:
            stored = read_table(self.spark, self.root, "sales_fact", version=version)
            return stored.select(*[F.col(c).cast(fact.FACT_TYPES[c]).alias(c) for c in fact.FACT_COLUMNS])
        return self.built_fact()

    @cached_property
    def dated_sales(self) -> DataFrame:
        """Sales lines with a usable order date; review scores are as given."""
        return self.typed_sales.where(F.col("Order_Date").isNotNull())

    @cached_property
    def scored_sales(self) -> DataFrame:
        """As ``dated_sales``, with missing review scores filled in."""
        return self.clean_sales.where(F.col("Order_Date").isNotNull())
