"""Column names and Spark types shared by every operator."""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Every quantity, price and amount is stored as decimal(20,6).
MONEY = DecimalType(20, 6)

POSITION = ["user_id", "product_id"]

# The six running totals of a position, in output order.
TOTALS = ["buy_units", "sell_units", "buy_cost", "sell_proceeds", "deposits", "withdrawals"]

# Position valuation columns that follow the totals, in output order.
POSITION_METRICS = [
    "units",
    "net_investment",
    "fees",
    "price",
    "market_value",
    "avg_buy_cost",
    "cost_basis",
    "unrealized_returns",
]

POSITION_COLUMNS = ["user_id", "product_id", "timestamp", *TOTALS, *POSITION_METRICS]

# Portfolio columns after user_id and timestamp, in output order.
PORTFOLIO_VALUES = [
    "deposits",
    "withdrawals",
    "buy_cost",
    "sell_proceeds",
    "buy_units",
    "sell_units",
    "net_investment",
    "fees",
    "avg_buy_cost",
    "market_value",
    "cost_basis",
    "unrealized_returns",
]
PORTFOLIO_SUMMED = [c for c in PORTFOLIO_VALUES if c != "avg_buy_cost"]
PORTFOLIO_COLUMNS = ["user_id", "timestamp", *PORTFOLIO_VALUES]

TICK_SCHEMA = StructType(
    [
        StructField("product_id", StringType()),
        StructField("timestamp", TimestampType()),
        StructField("price", MONEY),
        StructField("received_at", TimestampType()),
    ]
)

LEDGER_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("user_id", StringType()),
        StructField("product_id", StringType()),
        StructField("timestamp", TimestampType()),
        StructField("units_delta", MONEY),
        StructField("execution_price", MONEY),
        StructField("user_money", MONEY),
        StructField("received_at", TimestampType()),
    ]
)

# Optional column of raw trade messages: where each one was read from.
SOURCE_ROW = "source_row"

LEDGER_COLUMNS = [
    "id",
    "user_id",
    "product_id",
    "timestamp",
    "units_delta",
    "execution_price",
    "user_money",
]

LINE_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)
