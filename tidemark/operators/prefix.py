"""Running sums that stay parallel when one key holds most of the rows.

A plain ``sum().over(partitionBy(key).orderBy(t))`` sends every row of a key
to one task.  ``chunked_running_sums`` cuts each key's rows into coarse time
chunks: chunk totals are summed with partial aggregation, a short window over
the chunks of a key gives each chunk its starting offset, and the running sum
inside a chunk is added to that offset.  Only one chunk of one key ever sits
in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Accumulator type: exact to 12 decimals with room for a sum of two values.
ACC = DecimalType(37, 12)


def chunked_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    values: Sequence[str],
    chunk: str,
) -> DataFrame:
    """Add running sums of ``values`` per ``keys`` in ``order`` (unique per key).

    ``chunk`` is a column that never decreases with ``order`` inside a key,
    such as a day number.  The result keeps every input column; each value
    column is replaced by its running sum as ``decimal(38,12)``.
    """
    keys = list(keys)
    offsets = df.groupBy(*keys, chunk).agg(*[F.sum(v).alias(v) for v in values])
    before = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = offsets.select(
        *keys,
        chunk,
        *[F.coalesce(F.sum(v).over(before), F.lit(0)).cast(ACC).alias(f"_offset_{v}") for v in values],
    )
    within = Window.partitionBy(*keys, chunk).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = df.join(offsets, [*keys, chunk])
    others = [c for c in df.columns if c not in values]
    return joined.select(
        *others,
        *[
            (F.col(f"_offset_{v}") + F.sum(v).over(within).cast(ACC)).alias(v)
            for v in values
        ],
    )
