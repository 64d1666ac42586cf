"""Bulk loads of headerless tab-separated tick and trade files.

The files arrive as rows of ``(file_name, line_no, line)``.  Each line is
cleaned (one trailing carriage return, a byte-order mark on line 1), split on
tabs and validated field by field with JVM-side expressions; invalid lines are
reported with their file and line number instead of being stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.ids import derived_uuid
from tidemark.functions.parsing import NULL_MARKER, clean_line, is_uuid, parse_money, parse_timestamp


def _fields(lines: DataFrame) -> DataFrame:
    text = clean_line(F.col("line"), F.col("line_no"))
    return lines.withColumn("_f", F.split(text, "\t", -1))


def parse_tick_lines(lines: DataFrame) -> DataFrame:
    """All lines with parsed fields and a ``reason`` (NULL for a valid tick line)."""
    f = F.col("_f")
    parsed = _fields(lines).select(
        "file_name",
        "line_no",
        "line",
        F.size(f).alias("_n"),
        F.get(f, 0).alias("product_id"),
        parse_timestamp(F.get(f, 1)).alias("timestamp"),
        F.get(f, 2).alias("_price_text"),
    ).withColumn("price", parse_money(F.col("_price_text")))
    reason = (
        F.when(F.col("_n") != 3, F.lit("field count"))
        .when(~is_uuid(F.col("product_id")), F.lit("product_id"))
        .when(F.col("timestamp").isNull(), F.lit("timestamp"))
        .when(F.col("price").isNull(), F.lit("price"))
    )
    return parsed.withColumn("reason", reason).drop("_n", "_price_text")


def load_tick_lines(lines: DataFrame) -> DataFrame:
    """Valid ticks, one per ``(product_id, timestamp)``: the first line by file and line number wins."""
    valid = parse_tick_lines(lines).where(F.col("reason").isNull())
    return (
        valid.groupBy("product_id", "timestamp")
        .agg(F.min(F.struct("file_name", "line_no", "price")).alias("_w"))
        .select("product_id", "timestamp", "_w.price", "_w.file_name", "_w.line_no")
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Invalid lines with file, line number and the first failing check."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def parse_cashflow_lines(lines: DataFrame) -> DataFrame:
    """All lines with parsed trade fields and a ``reason`` (NULL for a valid line)."""
    f = F.col("_f")
    amounts = ["units_delta", "execution_price", "user_money"]
    base = _fields(lines).select(
        "file_name",
        "line_no",
        "line",
        F.size(f).alias("_n"),
        F.get(f, 0).alias("user_id"),
        F.get(f, 1).alias("product_id"),
        parse_timestamp(F.get(f, 2)).alias("timestamp"),
        *[F.get(f, 3 + i).alias(f"_{a}_text") for i, a in enumerate(amounts)],
    )
    for a in amounts:
        base = base.withColumn(a, F.when(F.col(f"_{a}_text") != F.lit(NULL_MARKER), parse_money(F.col(f"_{a}_text"))))
    bad_amount = None
    for a in amounts:
        cond = (F.col(f"_{a}_text") != F.lit(NULL_MARKER)) & F.col(a).isNull()
        bad_amount = cond if bad_amount is None else bad_amount | cond
    reason = (
        F.when(F.col("_n") != 6, F.lit("field count"))
        .when(~is_uuid(F.col("user_id")), F.lit("user_id"))
        .when(~is_uuid(F.col("product_id")), F.lit("product_id"))
        .when(F.col("timestamp").isNull(), F.lit("timestamp"))
        .when(bad_amount, F.lit("amount"))
    )
    return base.withColumn("reason", reason).drop("_n", *[f"_{a}_text" for a in amounts])


def load_cashflow_lines(lines: DataFrame) -> DataFrame:
    """One trade per valid line, repeated lines included, with an id derived from file and line.

    The id depends only on ``(file_name, line_no)``, so reloading a file
    yields the same ids and appending it again adds nothing.
    """
    valid = parse_cashflow_lines(lines).where(F.col("reason").isNull())
    return valid.select(
        derived_uuid(F.lit("line"), F.col("file_name"), F.col("line_no")).alias("id"),
        "user_id",
        "product_id",
        "timestamp",
        "units_delta",
        "execution_price",
        "user_money",
        "file_name",
        "line_no",
    )
