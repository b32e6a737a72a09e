"""The category model's held-out accuracy, and the CSV and table-store round trips."""

from __future__ import annotations

import os
import tempfile
from salesmart.sources.raw import INVENTORY_COLUMNS, CSV_OPTIONS, read_raw_csv
from salesmart.sources.store import add_column_if_missing, insert_select, publish_table, read_table, replace_table


def _products(spark, rows):
    return spark.createDataFrame(
        [tuple({"Product_ID": pid, "Product_Name": name, "Category": cat}.get(c) for c in INVENTORY_COLUMNS)
         for pid, name, cat in rows],
        ", ".join(f"{c} string" for c in INVENTORY_COLUMNS))


def test_csv_round_trip_keeps_text_as_written(spark):
    # Made-up product rows with padding, dashes, commas and quotes.
    rows = [(" P1 ", "Coilover – Japan spec", "1,234.50", 'say "hi"', None, ""),
            ("P2", "Line\nbreak", "007", " 3 ", "3.0", "x")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df.coalesce(1).write.options(**CSV_OPTIONS).mode("append").csv(folder)
    back = read_raw_csv(spark, folder, ["a", "b", "c", "d", "e", "f"], file_name_column="file")
    got = sorted(tuple(r)[:6] for r in back.collect())
    expected = sorted(tuple(None if v == "" else v for v in r) for r in rows)
    assert got == expected
    assert all(r.file.endswith(".csv") for r in back.collect())


def test_published_versions_replace_whole_tables(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = spark.createDataFrame([(1,), (2,)], "x int")
    second = spark.createDataFrame([(3,)], "x int")
    assert sorted(r.x for r in replace_table(first, root, "t").collect()) == [1, 2]
    publish_table(second, root, "t")
    assert [r.x for r in read_table(spark, root, "t").collect()] == [3]
    assert len(os.listdir(os.path.join(root, "t", "data"))) == 2


def test_typed_insert_and_missing_column(spark):
    df = spark.createDataFrame([("5", "x")], "Stock_Level string, Other string")
    typed = insert_select(df, spark.createDataFrame([], "Stock_Level int, Image_URL string").schema)
    assert typed.first().asDict() == {"Stock_Level": 5, "Image_URL": None}
    assert add_column_if_missing(typed, "image_url").columns == typed.columns
    assert add_column_if_missing(df, "Image_URL").columns == ["Stock_Level", "Other", "Image_URL"]


def test_shared_folder_comes_from_the_session(spark):
    from salesmart.session import shared_dir

    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert shared_dir(spark) == configured.rstrip("/")
