"""Runnable jobs. Each takes a SparkSession and the folder holding the raw tables
(``sales_log``, ``discount_log``, ``part_inventory``, ``category_images`` as Parquet) and
returns its result as a DataFrame; jobs that maintain tables publish them below the
session's shared folder (``spark.checkpoint.dir``)."""
