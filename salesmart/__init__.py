"""salesmart: sales cleaning, pricing and KPI jobs for a car-parts exporter, built on Spark.

The library turns three messy landed tables (sales lines, discount policy approvals and the
product inventory) into typed clean tables, a priced sales fact carrying the discount that
applied to every line, and dashboard KPIs such as revenue, profit, year-over-year growth,
realized price, average order value and margin spread.

Everything is a lazy Spark plan built from ``pyspark.sql.functions``: column rules live in
``salesmart.functions``, reusable DataFrame operators in ``salesmart.operators``, readers
and writers in ``salesmart.sources``, the end-to-end pipelines in ``salesmart.plans``,
streaming variants in ``salesmart.streaming`` and runnable jobs over a folder of raw tables
in ``salesmart.jobs``.
"""

__version__ = "0.1.0"
