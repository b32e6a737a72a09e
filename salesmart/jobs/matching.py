"""Jobs that find similar texts: supplier listings of catalogue products, and misspelled labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions import trim_spaces
from salesmart.jobs.clean import UPSERT_PRODUCT_DIMENSION_SQL, product_dimension
from salesmart.jobs.inputs import MartInputs
from salesmart.operators.joins import materialize
from salesmart.operators.similarity import close_spellings, match_by_words
from salesmart.sources.raw import scan_table

#: Label columns whose spellings are compared, by raw table.
SALES_LABELS = ("Customer_Type", "Country", "Payment_Method", "Agent")
PRODUCT_LABELS = ("Brand", "Category", "Country_of_Origin", "Performance_Tier")


def match_listings_to_products(spark: SparkSession, base_dir: str, least: float = 0.55) -> DataFrame:
    """Supplier listings with the catalogue products that their titles describe.

    Titles and names are compared by their words, rare ones counting more; see ``match_by_words``.
    """
    listings = scan_table(spark, base_dir, "supplier_listings").select("Listing_ID", "Listing_Title")
    products = product_dimension(spark, base_dir, publish=False).select("Product_ID", "Product_Name")
    return match_by_words(listings, products, "Listing_ID", "Product_ID", "Listing_Title", "Product_Name", least)


def label_counts(table: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Rows for each trimmed, lower-cased label of each column; blank ones are left out."""
    cells = F.array(*[F.struct(F.lit(name).alias("column_name"), F.lower(trim_spaces(name)).alias("label")) for name in columns])
    return table.select(F.inline(cells)).where("label <> ''").groupBy("column_name", "label").agg(F.count(F.lit(1)).alias("rows"))


def suggest_spellings(counts: DataFrame, dominance: int = 3, distance: int = 2) -> DataFrame:
    """For each label (column_name, label, rows) the frequent one that it probably misspells.

    That is one of the same column, at most ``distance`` edits away, with at least ``dominance`` times
    the rows: the one with most rows, then the closest, then the first in byte order. Labels without one are left out.
    """
    counts = materialize(counts)
    others = counts.select("column_name", F.col("label").alias("other"), F.col("rows").alias("other_rows"))
    pairs = (close_spellings(counts, "column_name", "label", distance)
             .join(counts, ["column_name", "label"]).join(others, ["column_name", "other"])
             .where(F.col("other_rows") >= dominance * F.col("rows")))
    best = F.min(F.struct((-F.col("other_rows")).alias("rank"), "distance", "other")).alias("best")
    return pairs.groupBy("column_name", "label", "rows").agg(best).select(
        "column_name", "label", "rows", F.col("best.other").alias("suggestion"), (-F.col("best.rank")).alias("suggestion_rows"),
        F.col("best.distance").alias("distance"))


def misspelled_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels of sales and products that look like misspellings of a more frequent one."""
    m = MartInputs(spark, base_dir)
    return suggest_spellings(label_counts(m.raw_sales, SALES_LABELS).union(label_counts(m.raw_inventory, PRODUCT_LABELS)))


_WORDS = r"list_distinct(list_transform(regexp_extract_all({0}, '[\p{{L}}\p{{N}}]+'), lambda x: lower(x)))"

MATCH_LISTINGS_TO_PRODUCTS_SQL = f"""WITH dim AS ({UPSERT_PRODUCT_DIMENSION_SQL}),
product_words AS (SELECT Product_ID, unnest({_WORDS.format('Product_Name')}) AS word FROM dim),
listing_words AS (SELECT Listing_ID, unnest({_WORDS.format('Listing_Title')}) AS word FROM supplier_listings),
found AS (SELECT word, count(*) AS k FROM product_words GROUP BY word),
weighted_products AS (
    SELECT Product_ID, word, ln(1 + (SELECT count(*) FROM dim) / (1 + k)) AS weight FROM product_words JOIN found USING (word)),
weighted_listings AS (
    SELECT Listing_ID, word, ln(1 + (SELECT count(*) FROM dim) / (1 + coalesce(k, 0))) AS weight
    FROM listing_words LEFT JOIN found USING (word)),
both_texts AS (
    SELECT Listing_ID, Product_ID, sum(p.weight) AS shared
    FROM weighted_listings l JOIN weighted_products p USING (word) GROUP BY ALL),
listing_totals AS (SELECT Listing_ID, sum(weight) AS total FROM weighted_listings GROUP BY ALL),
product_totals AS (SELECT Product_ID, sum(weight) AS total FROM weighted_products GROUP BY ALL)
SELECT Listing_ID, Product_ID, shared / (l.total + p.total - shared) AS similarity
FROM both_texts JOIN listing_totals l USING (Listing_ID) JOIN product_totals p USING (Product_ID)
WHERE shared / (l.total + p.total - shared) >= 0.55"""
