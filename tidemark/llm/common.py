"""Helpers shared by the text operators."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tidemark.session import checkpoint_root

#: Python handles at most about so many bytes of text at a time, however large the Arrow batch is.
SLICE_BYTES = 1_000_000

#: Rows and bytes of one Arrow batch.
BATCH_LIMITS = {"spark.sql.execution.arrow.maxRecordsPerBatch": 1000, "spark.sql.execution.arrow.maxBytesPerBatch": 8_000_000}

#: A table of ids with at most so many rows (16 bytes each) may be copied to every executor.
SMALL_ROWS = 1_000_000


def held_out(doc_id: Column) -> Column:
    """Whether a row belongs to the fold that no classifier learns from; never null."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def text_slices(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in order, null as empty, in lists of about SLICE_BYTES; one empty list for no rows."""
    if not len(texts):
        yield []
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
        yield [t or "" for t in texts.slice(start, stop - start).to_pylist()]
        start = stop


def text_pieces(text: str, cut: re.Pattern, size: int = SLICE_BYTES) -> Iterator[str]:
    """The whole text in pieces of at least ``size`` characters (the last one aside), each ending after a match of ``cut``."""
    start = 0
    while len(text) - start > size and (found := cut.search(text, start + size)):
        yield text[start : found.end()]
        start = found.end()
    yield text[start:]


def small_batches() -> None:
    """Keep the session's Arrow batches small: long texts would otherwise fill an executor's memory outside its heap."""
    spark = SparkSession.getActiveSession()
    for key, most in BATCH_LIMITS.items():
        now = int(spark.conf.get(key).rstrip("b"))
        if not 0 < now <= most:
            spark.conf.set(key, str(most))


def text_function(returns: str, start: Callable[[], Callable[[list[str]], pa.Array]]):
    """A column function over texts. ``start`` runs once a task and gives the function for a list of texts."""

    small_batches()

    @arrow_udf(returns)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = start()
        for batch in batches:
            yield pa.concat_arrays([kernel(texts) for texts in text_slices(batch)])

    return apply


def struct_array(**columns: pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(columns.values()), names=list(columns))


def materialised(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, where every executor can read it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def join_ids(rows: DataFrame, ids: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join wide ``rows`` with a narrow table of ids: by a copy on each executor if its counted size allows, else by shuffle."""
    small = ids.limit(SMALL_ROWS + 1).count() <= SMALL_ROWS
    return rows.join(F.broadcast(ids) if small else ids, key, how)


def rows_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """One row of ``docs`` for each of the few ``ids``, with their columns; of rows with one id, the smallest.

    Only the ids travel to the documents, and only their rows come back.
    """
    found = docs.join(F.broadcast(ids), "doc_id")
    others = [c for c in docs.columns if c != "doc_id"]
    kept = found.groupBy(*ids.columns).agg(F.min(F.struct(*others)).alias("__row"))
    return kept.select(*ids.columns, "__row.*")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> list[Row]:
    """Up to ``per_class`` training rows of each class (0 and 1), chosen by a hash of the id, with the class as ``label``.

    Held-out rows, null ids and null labels are left out; an id labelled both ways counts as 1.
    """
    known = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
    )
    zeros, ones = (known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for value in (0, 1))
    return sorted(rows_of(docs, zeros.unionByName(ones)).collect(), key=lambda row: row["doc_id"])
