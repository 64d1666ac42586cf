"""Trade requests entered by name: resolve them and complete the missing amount."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.decimals import exact_product, ratio_money, round_money
from tidemark.functions.ids import derived_uuid
from tidemark.operators.prices import with_market_price


def trade_autofill(requests: DataFrame, users: DataFrame, products: DataFrame, ticks: DataFrame) -> DataFrame:
    """Turn requests giving units or money into complete trades at the market price of their time.

    Names resolve by exact equality.  status is 'incomplete' (no units and no
    money), 'unknown_user', 'unknown_product', 'no_price' (no tick at or before
    the time) or 'ok'.  For 'ok' rows: execution_price is the market price;
    given units, user_money is the given money or units * price; given only
    money, units_delta = money / price.  Other rows carry no amounts.
    """
    req = (
        requests.join(users.select(F.col("name").alias("user_name"), "user_id"), "user_name", "left")
        .join(products.select(F.col("name").alias("product_name"), "product_id"), "product_name", "left")
    )
    priced = with_market_price(req.select("request_id", "user_id", "product_id", "timestamp", "units", "money"), ticks, "_price")
    units, money, price = F.col("units"), F.col("money"), F.col("_price")
    status = (
        F.when(units.isNull() & money.isNull(), F.lit("incomplete"))
        .when(F.col("user_id").isNull(), F.lit("unknown_user"))
        .when(F.col("product_id").isNull(), F.lit("unknown_product"))
        .when(price.isNull(), F.lit("no_price"))
        .otherwise(F.lit("ok"))
    )
    ok = F.col("status") == "ok"
    units_delta = F.when(units.isNotNull(), round_money(units)).otherwise(ratio_money(money, price))
    user_money = F.when(money.isNotNull(), round_money(money)).otherwise(round_money(exact_product(units, price)))
    return priced.withColumn("status", status).select(
        "request_id",
        "user_id",
        "product_id",
        "timestamp",
        F.when(ok, units_delta).alias("units_delta"),
        F.when(ok, price).alias("execution_price"),
        F.when(ok, user_money).alias("user_money"),
        "status",
    )


def booked_trades(completed: DataFrame) -> DataFrame:
    """Ledger trades of the completed ('ok') requests; the id depends on the request alone, so booking twice adds nothing."""
    return completed.where(F.col("status") == "ok").withColumn("id", derived_uuid(F.lit("request"), F.col("request_id")))
