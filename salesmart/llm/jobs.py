"""Corpus jobs: each applies one operator to a whole table of a data folder.

``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``pages``
(page_id, url) and ``embeddings`` (vec_id, embedding) are Parquet files or folders below it.
Learned models are judged on held-out rows, which are chosen by crc32 of the id.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import language, long_matches, mixing, packing, quality, repetition, simhash, suffix_tree, toxicity, url_rules, vectors
from salesmart.llm.texts import id_remainder

#: Documents of at least this score count as good.
GOOD_SCORE = 0.7

#: Documents of at least this score count as toxic.
TOXIC_SCORE = 0.7

#: Rules for whole hosts and their sections; the longest that fits a URL decides.
HOST_RULES = [
    url_rules.prefix_rule("net", "/", "block"),
    url_rules.prefix_rule("example.net", "/en/", "allow"),
    url_rules.prefix_rule("example.com", "/de/", "block"),
    url_rules.prefix_rule("org", "/fr/", "allow"),
]
#: Betting and casino hosts and program downloads are blocked where no host rule fits.
WILDCARD_RULES = [url_rules.Rule(None, pattern, "block", 0) for pattern in ("*-bets.**", "*casino**", "**.exe")]

#: Shares of the corpus by language; toxic documents get none.
TARGET_WEIGHTS = {"en/clean": 0.55, "de/clean": 0.17, "fr/clean": 0.17, "es/clean": 0.11}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out(divisor: int, remainder: int):
    return F.coalesce(id_remainder("doc_id", divisor) == remainder, F.lit(False)).alias("held_out")


def tokenizer_path() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def quality_model(documents: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """The quality classifier, without the documents held out for judging it."""
    return quality.fit_quality(documents, labels.where(id_remainder("doc_id", 4) != 2), "quality")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether it counts as good."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    model = quality_model(documents, _table(spark, folder, "labels"))
    return quality.score_quality(documents, model).select(
        "doc_id", _held_out(4, 2), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, and whether it counts as toxic."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").where(id_remainder("doc_id", 3) != 1)
    return toxicity.score_toxicity(documents, toxicity.fit_toxicity(documents, labels)).select(
        "doc_id", _held_out(3, 1), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.fit_languages(documents.where(id_remainder("doc_id", 5) != 0))
    return (language.identify_language(documents.select("doc_id", "text"), model)
            .select("doc_id", _held_out(5, 0), "lang_pred", "score"))


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it passes the rules."""
    return repetition.check_repetition(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95."""
    return vectors.link_vectors(_table(spark, folder, "embeddings"), similarity=0.95)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most four bits."""
    return simhash.group_near_duplicates(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token sequences of power-of-two lengths, with a checksum for the ids."""
    return packing.pack(_table(spark, folder, "documents"), tokenizer_path(), with_ids=False)


def domain_model(documents: DataFrame, labels: DataFrame) -> mixing.DomainModel:
    """Domains of the mixture: every language, with clean and with toxic texts apart."""
    tone = F.when(F.col("toxic") == 1, "toxic").when(F.col("toxic") == 0, "clean").alias("domain")
    languages = labels.select("doc_id").join(documents.select("doc_id", F.col("lang").alias("domain")), "doc_id")
    return mixing.crossed(mixing.fit_domains(documents, languages),
                          mixing.fit_domains(documents, labels.select("doc_id", tone)))


def mixture_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document is used so that the corpus meets ``TARGET_WEIGHTS``."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = domain_model(documents, _table(spark, folder, "labels"))
    named = [F.col(f"p{i}").alias("p_" + name.replace("/", "_")) for i, name in enumerate(model.domains)]
    return (mixing.use_rates(documents.select("doc_id", "text"), model, TARGET_WEIGHTS)
            .select("doc_id", "tokens", *named, "rate", "copies"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path and verdict of every page's URL."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return (url_rules.judge_urls(pages, HOST_RULES + WILDCARD_RULES)
            .select("page_id", "host", "path", "rule", "verdict"))


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of every document by single words and by the suffix tree."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    tree, words = suffix_tree.fit_tree(documents.where(id_remainder("doc_id", 7) != 2))
    return (suffix_tree.score_texts(documents, tree, words)
            .select("doc_id", _held_out(7, 2), "n_tokens", "n_known", F.lit(tree.tokens).cast("long").alias("train_tokens"),
                    "base_score", "score"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur elsewhere."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return (long_matches.remove_repeated_passages(documents, length=200)
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))
