"""Typed reads of the raw input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import ensure_utc
from tidemark.types import LEDGER_SCHEMA, LINE_SCHEMA, SOURCE_ROW, TICK_SCHEMA


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` (and pin the session to UTC, the library's time zone)."""
    ensure_utc(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _conform(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def raw_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Tick messages: product_id, timestamp, price, received_at."""
    return _conform(read_table(spark, folder, "price_update"), TICK_SCHEMA)


def source_row() -> F.Column:
    """File and row number of a row read from Parquet, in a batch or a stream."""
    return F.concat_ws("#", "_metadata.file_path", F.col("_metadata.row_index").cast("string")).alias(SOURCE_ROW)


def raw_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Trade messages: id, user_id, product_id, timestamp, three amounts, received_at, source_row."""
    rows = read_table(spark, folder, "cashflow")
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LEDGER_SCHEMA.fields], source_row())


def raw_lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Raw text lines of bulk files: file_name, line_no, line."""
    return _conform(read_table(spark, folder, name), LINE_SCHEMA)
