"""The corpus pipeline: from raw documents to training sequences.

``STAGES`` are run in order; each works on what the one before it kept, which is written as
Parquet in between. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import jobs, long_matches, mixing, packing, quality, simhash
from salesmart.llm.groups import written


def keep_good_quality(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = jobs.quality_model(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = quality.score_quality(documents, model, output="quality_score")
    return scored.where(f"quality_score >= {jobs.GOOD_SCORE}").drop("quality_score")


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_of_each(documents)


def cut_repeated_passages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Cut out passages of 200 bytes that occur elsewhere; documents of which nothing is left go.

    A character that a cut goes through is dropped; texts without a cut stay as they are.
    ``n_chars`` follows the new text.
    """
    rest = long_matches.remove_repeated_passages(documents, length=200, whole_characters=True)
    rest = rest.withColumn("text", F.col("kept").cast("string"))
    rest = rest.where("n_removed = 0 or length(text) > 0")
    if "n_chars" in documents.columns:
        rest = rest.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return rest.select(*documents.columns)


def mix_sources(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Repeat documents so that languages reach their target weights; toxic ones get no weight."""
    model = jobs.domain_model(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return mixing.mix(documents, model, jobs.TARGET_WEIGHTS)


def pack_sequences(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Training sequences of power-of-two lengths, with their token ids."""
    return packing.pack(documents, jobs.tokenizer_path())


STAGES = [
    ("quality", keep_good_quality),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        documents = written(stage(spark, documents, folder))
    return STAGES[-1][1](spark, documents, folder)
