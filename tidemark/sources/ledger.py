"""Trade ingest: validate raw trade messages, give id-less trades an id, drop replays.

Rows sharing a non-null ``id`` are one trade; the earliest-received copy wins
(then the lowest execution price) and later copies are rejected.  Each row
without an id is its own trade.  Its id comes from the file and row it was read
from (``source_row``), so twins stay two trades however the rows are cut into
batches, and a retry assigns the same ids again.  Messages without that column get
ids from their content and their number among identical rows of the batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.ids import derived_uuid
from tidemark.sources.ticks import first_wins
from tidemark.types import LEDGER_COLUMNS, SOURCE_ROW

_CONTENT = ["user_id", "product_id", "timestamp", "units_delta", "execution_price", "user_money", "received_at"]


def is_valid_trade() -> F.Column:
    return F.col("timestamp").isNotNull() & F.col("user_id").isNotNull() & F.col("product_id").isNotNull()


def quarantined_trades(raw: DataFrame) -> DataFrame:
    """Messages that cannot be stored: a null timestamp, user_id or product_id."""
    return raw.where(~is_valid_trade())


def _with_generated_ids(rows: DataFrame) -> DataFrame:
    """Ids for id-less rows, so that each stays its own trade."""
    if SOURCE_ROW in rows.columns:
        return rows.withColumn("id", derived_uuid(F.lit("trade"), F.col(SOURCE_ROW)))
    w = Window.partitionBy(*_CONTENT).orderBy(F.lit(1))
    return rows.withColumn(
        "id", derived_uuid(F.lit("trade"), *[F.col(c) for c in _CONTENT], F.row_number().over(w))
    )


def _first_received() -> Column:
    """Among messages with one id, the least is the trade that counts."""
    return F.struct(
        "received_at",
        F.col("execution_price").isNull().alias("_price_missing"),
        "execution_price",
        "user_id",
        "product_id",
        "timestamp",
        F.col("units_delta").isNull().alias("_units_missing"),
        "units_delta",
        F.col("user_money").isNull().alias("_money_missing"),
        "user_money",
    )


def stored_trades(raw: DataFrame, keep_arrival: bool = False) -> DataFrame:
    """One row per stored trade, values as received (nulls and zero units kept).

    ``keep_arrival`` keeps the winning message's ``received_at``.
    """
    valid = raw.where(is_valid_trade())
    keyed = valid.where(F.col("id").isNotNull())
    winners = keyed.groupBy("id").agg(F.min(_first_received()).alias("_w")).select(
        "id",
        *[F.col(f"_w.{c}").alias(c) for c in _CONTENT],
    )
    unkeyed = _with_generated_ids(valid.where(F.col("id").isNull()))
    out = winners.unionByName(unkeyed.select("id", *_CONTENT))
    cols = list(LEDGER_COLUMNS) + (["received_at"] if keep_arrival else [])
    return out.select(*cols)


def offered_trades(raw: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """The valid messages of ``raw`` and the trades of ``stored``, as ``judged_trades`` takes them."""
    valid = raw.where(is_valid_trade())
    own = valid.where(F.col("id").isNotNull()).withColumn("_named", F.lit(True))
    given = _with_generated_ids(valid.where(F.col("id").isNull())).withColumn("_named", F.lit(False))
    cols = ["id", *_CONTENT]
    offered = own.select(*cols, "_named").unionByName(given.select(*cols, "_named")).withColumn("_kept", F.lit(False))
    if stored is None:
        return offered
    return offered.unionByName(stored.select(*cols, F.lit(True).alias("_named"), F.lit(True).alias("_kept")))


def judged_trades(offered: DataFrame, dealt_by: Sequence[str] = ()) -> DataFrame:
    """The messages among ``offered`` that are to be stored (``_new``), and those that reuse an id.

    A message with a used id loses by other values than the trade's, or as a copy in the same batch; a single exact copy
    of a stored trade doesn't.  Nor is a message without an id of its own ever reported.  ``dealt_by`` as in ``judged_ticks``.
    """
    return first_wins(offered, [*dealt_by, "id"], _first_received()).where(F.col("_new") | F.col("_named")).drop("_named")


def new_trades(offered: DataFrame, ledger: DataFrame) -> DataFrame:
    """Of the trades that a batch offers, those whose id is not in ``ledger`` yet."""
    return offered.join(ledger.select("id"), "id", "left_anti")
