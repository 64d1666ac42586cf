"""Column expressions that validate and parse text fields of bulk files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tidemark.types import MONEY

# A 36-character UUID text in 8-4-4-4-12 hex groups, no white space.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"
# 'YYYY-MM-DD HH:MM:SS' with an optional fraction of one to six digits.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
# A finite decimal number, plain or with an exponent ('3.2e-05'); no NaN, no comma.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
# Marker for a missing value.
NULL_MARKER = "\\N"


def clean_line(line: Column, line_no: Column) -> Column:
    """Drop one trailing carriage return, and a byte-order mark at the start of line 1."""
    no_cr = F.regexp_replace(line, r"\r\z", "")
    return F.when(line_no == 1, F.regexp_replace(no_cr, "^\\uFEFF", "")).otherwise(no_cr)


def is_uuid(field: Column) -> Column:
    return F.coalesce(field.rlike(UUID_PATTERN), F.lit(False))


def parse_timestamp(field: Column) -> Column:
    """UTC timestamp of a well-formed field; NULL when malformed or not a real date."""
    return F.when(field.rlike(TIMESTAMP_PATTERN), F.try_to_timestamp(field, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]")))


def parse_money(field: Column) -> Column:
    """A finite number rounded to six decimals half away from zero; NULL when malformed.

    The text is read exactly as a decimal (exponent form included) before
    rounding, never through a float.
    """
    wide = F.when(field.rlike(NUMBER_PATTERN), F.coalesce(
        field.try_cast(DecimalType(38, 24)),
        field.try_cast(DecimalType(38, 12)),
    ))
    return F.round(wide, 6).try_cast(MONEY)
