"""Tick table partitioned by calendar month, laid out for product and time lookups.

Rows are range-partitioned on month, product and time, so each file holds a
contiguous run of ticks of one month, sorted by product and newest time first;
Parquet min/max statistics then let a product or time filter skip most row
groups.  Adaptive execution merges small ranges, so a month has few files, and
a product with very many ticks is spread over several.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def month_layout(ticks: DataFrame) -> DataFrame:
    """Ticks (product_id, timestamp, price) with ``month``, partitioned and sorted for writing by month."""
    rows = ticks.select("product_id", "timestamp", "price", F.date_format("timestamp", "yyyy-MM").alias("month"))
    layout = ["month", "product_id", F.col("timestamp").desc()]
    return rows.repartitionByRange(*layout).sortWithinPartitions(*layout)


def read_month_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the table back; ``month`` comes from the folder names as text."""
    return (
        spark.read.option("basePath", path)
        .schema("product_id string, timestamp timestamp, price decimal(20,6), month string")
        .parquet(path)
        .select("product_id", "timestamp", "price", "month")
    )
