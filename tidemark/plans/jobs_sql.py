"""Independent DuckDB statements of what the jobs in ``jobs`` return.

Tests run these over the same raw tables (registered as views under their
table names, session time zone UTC) and compare them with the Spark results.
They are written in a different shape from the Spark plans: DuckDB's
``ASOF JOIN`` for as-of lookups and an explicit user-by-product grid for
portfolio sums.  Decimal quotients are computed on integers with half away
from zero rounding, because DuckDB divides decimals as floating point.
"""

from __future__ import annotations

NOW = "TIMESTAMPTZ '2025-04-01 00:00:00+00'"


def _div6(n: str, d: str) -> str:
    """round(n / d) for integer expressions, half away from zero, as micro-units -> decimal."""
    return (
        f"(CASE WHEN ({d}) = 0 THEN NULL ELSE CAST("
        f"(CASE WHEN (({n}) < 0) <> (({d}) < 0) THEN -1 ELSE 1 END) * "
        f"((2 * abs({n}) + abs({d})) // (2 * abs({d}))) AS DECIMAL(38,0)) * 0.000001 END)::DECIMAL(20,6)"
    )


def _int(expr: str, scale: int) -> str:
    return f"CAST(({expr}) * {10 ** scale} AS HUGEINT)"


STORED_TICKS = """
stored_ticks AS (
    SELECT DISTINCT ON (product_id, timestamp) product_id, timestamp, price, received_at
    FROM price_update
    WHERE timestamp IS NOT NULL AND price IS NOT NULL AND product_id IS NOT NULL
    ORDER BY product_id, timestamp, received_at, price
)"""

STORED_TRADES = """
stored_trades AS (
    SELECT * FROM (
        SELECT DISTINCT ON (id) id, user_id, product_id, timestamp, units_delta, execution_price, user_money, received_at
        FROM cashflow
        WHERE id IS NOT NULL AND timestamp IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL
        ORDER BY id, received_at, execution_price NULLS LAST, user_id, product_id, timestamp,
                 units_delta NULLS LAST, user_money NULLS LAST
    )
    UNION ALL
    SELECT id, user_id, product_id, timestamp, units_delta, execution_price, user_money, received_at
    FROM cashflow
    WHERE id IS NULL AND timestamp IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL
)"""

COMPONENTS = """
components AS (
    SELECT user_id, product_id, timestamp,
        CASE WHEN units_delta > 0 THEN units_delta ELSE 0 END AS buy_units,
        CASE WHEN units_delta < 0 THEN -units_delta ELSE 0 END AS sell_units,
        CASE WHEN units_delta > 0 THEN units_delta * coalesce(execution_price, 0) ELSE 0 END AS buy_cost,
        CASE WHEN units_delta < 0 THEN -units_delta * coalesce(execution_price, 0) ELSE 0 END AS sell_proceeds,
        CASE WHEN units_delta > 0 THEN coalesce(user_money, 0) ELSE 0 END AS deposits,
        CASE WHEN units_delta < 0 THEN -coalesce(user_money, 0) ELSE 0 END AS withdrawals
    FROM stored_trades
)"""

TOTALS_LIST = "buy_units, sell_units, buy_cost, sell_proceeds, deposits, withdrawals"
_TOT = ["buy_units", "sell_units", "buy_cost", "sell_proceeds", "deposits", "withdrawals"]

CUMULATIVE = (
    """
same_instant AS (
    SELECT user_id, product_id, timestamp, count(*) AS trades, """
    + ", ".join(f"sum({c}) AS {c}" for c in _TOT)
    + """
    FROM components GROUP BY user_id, product_id, timestamp
),
totals AS (
    SELECT user_id, product_id, timestamp, """
    + ", ".join(
        f"round(sum({c}) OVER (PARTITION BY user_id, product_id ORDER BY timestamp), 6)::DECIMAL(20,6) AS {c}" for c in _TOT
    )
    + """
    FROM same_instant
)"""
)


def _buckets(width_seconds: int, name: str = "buckets") -> str:
    w = width_seconds * 1_000_000
    return f"""
{name} AS (
    SELECT product_id,
        timestamp - to_microseconds(epoch_us(timestamp) % {w}) + to_microseconds({w}) AS timestamp,
        arg_max(price, timestamp) AS price
    FROM stored_ticks GROUP BY 1, 2
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


def _metrics_select(prefix: str = "") -> str:
    p = prefix
    units = f"({p}buy_units - {p}sell_units)"
    mv = f"round({units} * {p}price, 6)::DECIMAL(20,6)"
    cb = _div6(_int(f"{units} * {p}buy_cost", 12), _int(f"{p}buy_units", 6))
    return f"""
        {p}buy_units, {p}sell_units, {p}buy_cost, {p}sell_proceeds, {p}deposits, {p}withdrawals,
        {units}::DECIMAL(20,6) AS units,
        ({p}deposits - {p}withdrawals)::DECIMAL(20,6) AS net_investment,
        ({p}deposits - {p}buy_cost + {p}withdrawals - {p}sell_proceeds)::DECIMAL(20,6) AS fees,
        {p}price,
        {mv} AS market_value,
        {_div6(_int(f"{p}buy_cost", 6) + " * 1000000", _int(f"{p}buy_units", 6))} AS avg_buy_cost,
        {cb} AS cost_basis,
        ({mv} - {cb})::DECIMAL(20,6) AS unrealized_returns"""


_WIDTH = {"15min": 900, "1h": 3600, "1d": 86400}
_RETENTION = {"15min": "INTERVAL 7 DAY", "1h": "INTERVAL 30 DAY", "1d": None}


def _timeline_ctes(suffix: str) -> list[str]:
    return [
        STORED_TICKS,
        STORED_TRADES,
        COMPONENTS,
        CUMULATIVE,
        _buckets(_WIDTH[suffix]),
        """
positions AS (SELECT DISTINCT user_id, product_id FROM totals),
timeline AS (
    SELECT b.user_id, b.product_id, b.timestamp, b.price, t.timestamp AS cashflow_timestamp,
        t.buy_units, t.sell_units, t.buy_cost, t.sell_proceeds, t.deposits, t.withdrawals
    FROM (SELECT p.user_id, p.product_id, b.timestamp, b.price FROM buckets b JOIN positions p USING (product_id)) b
    ASOF JOIN totals t ON t.user_id = b.user_id AND t.product_id = b.product_id AND b.timestamp >= t.timestamp
)""",
    ]


def position_timeline(suffix: str) -> str:
    return _with(*_timeline_ctes(suffix)) + "\nSELECT user_id, product_id, timestamp, cashflow_timestamp FROM timeline"


def _position_metrics_cte(suffix: str) -> str:
    ret = _RETENTION[suffix]
    where = f"WHERE timestamp >= {NOW} - {ret}" if ret else ""
    return f"""
metrics AS (
    SELECT user_id, product_id, timestamp, {_metrics_select()}
    FROM timeline {where}
)"""


def position_metrics(suffix: str) -> str:
    return _with(*_timeline_ctes(suffix), _position_metrics_cte(suffix)) + "\nSELECT * FROM metrics"


_PORTFOLIO_SUMS = [
    "deposits", "withdrawals", "buy_cost", "sell_proceeds", "buy_units", "sell_units",
    "net_investment", "fees", "market_value", "cost_basis", "unrealized_returns",
]


def _portfolio_from(source: str) -> str:
    sums = ",\n        ".join(f"sum(x.{c})::DECIMAL(20,6) AS {c}" for c in _PORTFOLIO_SUMS)
    return f"""
grid AS (SELECT DISTINCT user_id, timestamp FROM metrics),
held AS (SELECT DISTINCT user_id, product_id FROM {source}),
carried AS (
    SELECT g.user_id AS grid_user, g.timestamp AS grid_time, x.*
    FROM (SELECT g.user_id, g.timestamp, h.product_id FROM grid g JOIN held h USING (user_id)) g
    ASOF JOIN {source} x ON x.user_id = g.user_id AND x.product_id = g.product_id AND g.timestamp >= x.timestamp
),
portfolio AS (
    SELECT grid_user AS user_id, grid_time AS timestamp,
        {sums}
    FROM carried AS x
    GROUP BY grid_user, grid_time
)"""


_PORTFOLIO_OUT = (
    "user_id, timestamp, deposits, withdrawals, buy_cost, sell_proceeds, buy_units, sell_units, "
    "net_investment, fees, "
    + _div6(_int("buy_cost", 6) + " * 1000000", _int("buy_units", 6))
    + " AS avg_buy_cost, market_value, cost_basis, unrealized_returns"
)


def portfolio_timeline(suffix: str) -> str:
    return (
        _with(*_timeline_ctes(suffix), _position_metrics_cte(suffix), _portfolio_from("metrics"))
        + f"\nSELECT {_PORTFOLIO_OUT} FROM portfolio"
    )


def _opening_cte(suffix: str) -> str:
    return f"""
last_before AS (
    SELECT product_id, max(timestamp) AS timestamp FROM buckets
    WHERE timestamp < {NOW} - {_RETENTION[suffix]} GROUP BY product_id
),
opening AS (
    SELECT t.user_id, t.product_id, t.timestamp, {_metrics_select('t.')}
    FROM timeline t JOIN last_before l ON l.product_id = t.product_id AND l.timestamp = t.timestamp
)"""


def opening_positions(suffix: str) -> str:
    return _with(*_timeline_ctes(suffix), _opening_cte(suffix)) + "\nSELECT * FROM opening"


def portfolio_timeline_carry_in(suffix: str) -> str:
    return (
        _with(
            *_timeline_ctes(suffix),
            _position_metrics_cte(suffix),
            _opening_cte(suffix),
            "\nsparse AS (SELECT * FROM metrics UNION ALL BY NAME SELECT * FROM opening)",
            _portfolio_from("sparse"),
        )
        + f"\nSELECT {_PORTFOLIO_OUT} FROM portfolio"
    )


CUMULATIVE_CASHFLOW = _with(STORED_TRADES, COMPONENTS, CUMULATIVE) + "\nSELECT * FROM totals"

SAME_TIMESTAMP_TOTALS = (
    _with(STORED_TRADES, COMPONENTS, CUMULATIVE)
    + "\nSELECT user_id, product_id, timestamp, trades, "
    + ", ".join(f"round({c}, 6)::DECIMAL(20,6) AS {c}" for c in _TOT)
    + " FROM same_instant"
)

LATEST_TOTALS = (
    _with(STORED_TRADES, COMPONENTS, CUMULATIVE)
    + "\nSELECT DISTINCT ON (user_id, product_id) * FROM totals ORDER BY user_id, product_id, timestamp DESC"
)

OVERSOLD_POSITIONS = _with(STORED_TRADES, COMPONENTS, CUMULATIVE) + "\nSELECT * FROM totals WHERE sell_units > buy_units"

CUMULATIVE_CASHFLOW_RANGE = (
    _with(STORED_TRADES, COMPONENTS, CUMULATIVE)
    + "\nSELECT * FROM totals WHERE timestamp > TIMESTAMPTZ '2025-02-01 00:00:00+00' "
    "AND timestamp <= TIMESTAMPTZ '2025-03-01 00:00:00+00'"
)

LEDGER_WATERMARKS = (
    _with(STORED_TRADES)
    + "\nSELECT user_id, product_id, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp, "
    "count(*) AS trades FROM stored_trades GROUP BY ALL"
)

TRADE_ECONOMICS = (
    _with(STORED_TRADES)
    + "\nSELECT user_id, product_id, timestamp, units_delta, "
    "round(units_delta * execution_price, 6)::DECIMAL(20,6) AS execution_money, "
    "round(user_money - units_delta * execution_price, 6)::DECIMAL(20,6) AS fee, "
    + _div6(_int("user_money", 6) + " * 1000000", _int("units_delta", 6))
    + " AS user_price FROM stored_trades"
)

FEES_PAID = (
    _with(STORED_TRADES, COMPONENTS, CUMULATIVE)
    + """
SELECT f.user_id, f.product_id, f.fees_paid, (l.deposits - l.buy_cost + l.withdrawals - l.sell_proceeds)::DECIMAL(20,6) AS fees
FROM (SELECT user_id, product_id,
        round(sum(CASE WHEN units_delta IS NOT NULL AND execution_price IS NOT NULL AND user_money IS NOT NULL
                       THEN user_money - units_delta * execution_price END), 6)::DECIMAL(20,6) AS fees_paid
      FROM stored_trades GROUP BY ALL) f
JOIN (SELECT DISTINCT ON (user_id, product_id) * FROM totals ORDER BY user_id, product_id, timestamp DESC) l
USING (user_id, product_id)"""
)

LATEST_PRICES = (
    _with(STORED_TICKS)
    + "\nSELECT DISTINCT ON (product_id) product_id, timestamp, price FROM stored_ticks ORDER BY product_id, timestamp DESC"
)

MARKET_HOURS_TICKS = (
    _with(STORED_TICKS)
    + """
SELECT product_id, timestamp, price FROM stored_ticks
WHERE isodow(timestamp) <= 5
  AND epoch_us(timestamp) % 86400000000 BETWEEN 34200000000 AND 57600000000"""
)

PRICE_AT_TRADE = (
    _with(STORED_TICKS, STORED_TRADES)
    + """
SELECT t.user_id, t.product_id, t.timestamp, t.units_delta, k.timestamp AS market_timestamp, k.price AS market_price
FROM stored_trades t ASOF LEFT JOIN stored_ticks k ON k.product_id = t.product_id AND t.timestamp >= k.timestamp"""
)


def price_buckets(suffix: str) -> str:
    return _with(STORED_TICKS, _buckets(_WIDTH[suffix])) + "\nSELECT * FROM buckets"


POSITION_TIMELINE_RANGE_1H = (
    _with(*_timeline_ctes("1h"))
    + "\nSELECT user_id, product_id, timestamp, cashflow_timestamp FROM timeline "
    "WHERE timestamp >= TIMESTAMPTZ '2025-02-01 00:00:00+00' AND timestamp < TIMESTAMPTZ '2025-03-01 00:00:00+00'"
)

_LATEST_POSITION = """
latest_position AS (
    SELECT l.user_id, l.product_id, greatest(l.timestamp, k.timestamp) AS timestamp, """ + _metrics_select("") + """
    FROM (SELECT DISTINCT ON (user_id, product_id) * FROM totals ORDER BY user_id, product_id, timestamp DESC) l
    JOIN (SELECT DISTINCT ON (product_id) product_id, timestamp, price FROM stored_ticks ORDER BY product_id, timestamp DESC) k
    USING (product_id)
)"""

POSITION_LATEST = _with(STORED_TICKS, STORED_TRADES, COMPONENTS, CUMULATIVE, _LATEST_POSITION) + "\nSELECT * FROM latest_position"

PORTFOLIO_LATEST = (
    _with(STORED_TICKS, STORED_TRADES, COMPONENTS, CUMULATIVE, _LATEST_POSITION)
    + "\n, portfolio AS (SELECT user_id, max(timestamp) AS timestamp, "
    + ", ".join(f"sum({c})::DECIMAL(20,6) AS {c}" for c in _PORTFOLIO_SUMS)
    + " FROM latest_position GROUP BY user_id)"
    + f"\nSELECT {_PORTFOLIO_OUT} FROM portfolio"
)

LAST_PORTFOLIO_POINT_15MIN = (
    _with(*_timeline_ctes("15min"), _position_metrics_cte("15min"), _portfolio_from("metrics"))
    + f"\n, out AS (SELECT {_PORTFOLIO_OUT} FROM portfolio)"
    + "\nSELECT DISTINCT ON (user_id) * FROM out ORDER BY user_id, timestamp DESC"
)

SIMPLE_ROI = (
    _with(STORED_TICKS, STORED_TRADES, COMPONENTS, CUMULATIVE, _LATEST_POSITION)
    + "\nSELECT user_id, product_id, market_value, net_investment, "
    "CASE WHEN net_investment = 0 THEN NULL ELSE (market_value - net_investment)::DOUBLE / net_investment::DOUBLE END AS roi "
    "FROM latest_position"
)

PORTFOLIO_ROI_1D = (
    _with(*_timeline_ctes("1d"), _position_metrics_cte("1d"), _portfolio_from("metrics"))
    + "\nSELECT user_id, timestamp, market_value, net_investment, "
    "CASE WHEN net_investment = 0 THEN NULL ELSE (market_value - net_investment)::DOUBLE / net_investment::DOUBLE END AS roi "
    "FROM portfolio"
)


def _core_statements() -> dict[str, str]:
    out = {
        "cumulative_cashflow": CUMULATIVE_CASHFLOW,
        "same_timestamp_totals": SAME_TIMESTAMP_TOTALS,
        "latest_totals": LATEST_TOTALS,
        "oversold_positions": OVERSOLD_POSITIONS,
        "cumulative_cashflow_range": CUMULATIVE_CASHFLOW_RANGE,
        "ledger_watermarks": LEDGER_WATERMARKS,
        "trade_economics": TRADE_ECONOMICS,
        "fees_paid": FEES_PAID,
        "latest_prices": LATEST_PRICES,
        "market_hours_ticks": MARKET_HOURS_TICKS,
        "price_at_trade": PRICE_AT_TRADE,
        "position_timeline_range_1h": POSITION_TIMELINE_RANGE_1H,
        "position_latest": POSITION_LATEST,
        "portfolio_latest": PORTFOLIO_LATEST,
        "last_portfolio_point_15min": LAST_PORTFOLIO_POINT_15MIN,
        "simple_roi": SIMPLE_ROI,
        "portfolio_roi_1d": PORTFOLIO_ROI_1D,
    }
    for s in ("15min", "1h", "1d"):
        out[f"price_buckets_{s}"] = price_buckets(s)
        out[f"position_timeline_{s}"] = position_timeline(s)
        out[f"position_metrics_{s}"] = position_metrics(s)
        out[f"portfolio_timeline_{s}"] = portfolio_timeline(s)
    for s in ("15min", "1h"):
        out[f"opening_positions_{s}"] = opening_positions(s)
        out[f"portfolio_timeline_carry_in_{s}"] = portfolio_timeline_carry_in(s)
    return out


# --- statements for the remaining jobs --------------------------------------

CUT = "TIMESTAMPTZ '2025-03-01 00:00:00+00'"


def _stored_trades_from(name: str, source: str) -> str:
    return STORED_TRADES.replace("stored_trades AS (", f"{name} AS (", 1).replace("FROM cashflow", f"FROM {source}")


def _stored_ticks_from(name: str, source: str) -> str:
    return STORED_TICKS.replace("stored_ticks AS (", f"{name} AS (", 1).replace("FROM price_update", f"FROM {source}")


def _totals_over(trades_cte: str, name: str) -> str:
    """Running totals over another stored-trades CTE, named ``name``."""
    comp = COMPONENTS.replace("components AS (", f"{name}_components AS (", 1).replace("FROM stored_trades", f"FROM {trades_cte}")
    cum = (
        CUMULATIVE.replace("same_instant AS (", f"{name}_same_instant AS (", 1)
        .replace("FROM components", f"FROM {name}_components")
        .replace("totals AS (", f"{name} AS (", 1)
        .replace("FROM same_instant", f"FROM {name}_same_instant")
    )
    return comp + "," + cum


_OLD_TRADES = (
    "\nold_cashflow AS (SELECT * FROM cashflow WHERE received_at < " + CUT + "),"
    + _stored_trades_from("old_trades", "old_cashflow")
)
_OLD_TICKS = (
    "\nold_price_update AS (SELECT * FROM price_update WHERE received_at < " + CUT + "),"
    + _stored_ticks_from("old_ticks", "old_price_update")
)

INGEST_PRICE_UPDATE = _with(STORED_TICKS) + "\nSELECT product_id, timestamp, price FROM stored_ticks"

WRITE_TICKS_BY_MONTH = _with(STORED_TICKS) + "\nSELECT product_id, timestamp, price, strftime(timestamp, '%Y-%m') AS month FROM stored_ticks"

TICK_GAPS = (
    _with(STORED_TICKS)
    + """
, days AS (
    SELECT d FROM range(TIMESTAMP '2025-01-02', TIMESTAMP '2025-04-01', INTERVAL 1 DAY) t(d) WHERE isodow(d) <= 5
),
slots AS (SELECT CAST(d + INTERVAL 16 HOUR - k * INTERVAL 15 MINUTE AS TIMESTAMPTZ) AS slot FROM days, range(0, 27) r(k)),
spans AS (SELECT product_id, min(timestamp) AS first, max(timestamp) AS last FROM stored_ticks GROUP BY 1)
SELECT s.product_id, c.slot FROM spans s JOIN slots c ON c.slot BETWEEN s.first AND s.last
WHERE NOT EXISTS (
    SELECT 1 FROM stored_ticks t WHERE t.product_id = s.product_id
      AND t.timestamp BETWEEN c.slot - INTERVAL 1 SECOND AND c.slot + INTERVAL 1 SECOND
)"""
)

PRICE_GAP_FILL_15MIN = (
    _with(STORED_TICKS, _buckets(900))
    + """
, grid AS (SELECT DISTINCT timestamp FROM buckets),
firsts AS (SELECT product_id, min(timestamp) AS first FROM buckets GROUP BY 1),
dense AS (SELECT f.product_id, g.timestamp FROM firsts f JOIN grid g ON g.timestamp >= f.first)
SELECT d.product_id, d.timestamp, b.price, x.price IS NULL AS is_filled
FROM dense d
ASOF JOIN buckets b ON b.product_id = d.product_id AND d.timestamp >= b.timestamp
LEFT JOIN buckets x ON x.product_id = d.product_id AND x.timestamp = d.timestamp"""
)


def _percentiles(fractions: str) -> str:
    return f"""
, ranked AS (SELECT timestamp, row_number() OVER (ORDER BY timestamp) AS rn, count(*) OVER () AS n FROM totals),
fr AS (SELECT * FROM (VALUES {fractions}) v(fraction))
SELECT f.fraction::DOUBLE AS fraction,
    (SELECT min(timestamp) FROM ranked r WHERE r.rn >= greatest(1, ceil(f.fraction * r.n))) AS cutoff
FROM fr f"""


PERCENTILE_CUTOFF = _with(STORED_TRADES, COMPONENTS, CUMULATIVE) + _percentiles("(0.25), (0.5), (0.75), (1.0)")

TRIM_CACHES = (
    _with(STORED_TRADES, COMPONENTS, CUMULATIVE)
    + _percentiles("(0.5)").replace("SELECT f.fraction::DOUBLE AS fraction,", ", cut AS (SELECT f.fraction::DOUBLE AS fraction,", 1)
    + ")\nSELECT * FROM totals WHERE timestamp < (SELECT cutoff FROM cut)"
)

DIRTY_POSITIONS = (
    _with(STORED_TRADES, _OLD_TRADES)
    + f"""
SELECT user_id, product_id, min(timestamp) AS repair_from, count(*) AS late_trades
FROM stored_trades
WHERE received_at >= {CUT} AND timestamp <= (SELECT max(timestamp) FROM old_trades)
GROUP BY user_id, product_id"""
)

REPAIR_LATE_TRADES = (
    _with(STORED_TRADES, COMPONENTS, CUMULATIVE, _OLD_TRADES)
    + "\nSELECT * FROM totals WHERE timestamp <= (SELECT max(timestamp) FROM old_trades)"
)

REFRESH_TOTALS = (
    _with(STORED_TRADES, COMPONENTS, CUMULATIVE, _OLD_TRADES, _totals_over("old_trades", "old_totals"))
    + """
, seed AS (SELECT DISTINCT ON (user_id, product_id) * FROM old_totals ORDER BY user_id, product_id, timestamp DESC),
fresh AS (
    SELECT c.* FROM components c LEFT JOIN seed s USING (user_id, product_id)
    WHERE s.timestamp IS NULL OR c.timestamp > s.timestamp
),
fresh_instant AS (SELECT user_id, product_id, timestamp, """
    + ", ".join(f"sum({c}) AS {c}" for c in _TOT)
    + """ FROM fresh GROUP BY ALL),
fresh_running AS (SELECT user_id, product_id, timestamp, """
    + ", ".join(f"sum({c}) OVER (PARTITION BY user_id, product_id ORDER BY timestamp) AS {c}" for c in _TOT)
    + """ FROM fresh_instant)
SELECT * FROM old_totals
UNION ALL
SELECT f.user_id, f.product_id, f.timestamp, """
    + ", ".join(f"round(coalesce(s.{c}, 0) + f.{c}, 6)::DECIMAL(20,6) AS {c}" for c in _TOT)
    + """
FROM fresh_running f LEFT JOIN seed s USING (user_id, product_id)
WHERE f.timestamp > (SELECT max(timestamp) FROM old_totals)"""
)


def _index(suffix: str) -> str:
    ret = _RETENTION[suffix]
    lower = f" AND timestamp >= {NOW} - {ret}" if ret else ""
    return (
        f"SELECT '{suffix}' AS granularity, user_id, product_id, timestamp, cashflow_timestamp FROM timeline "
        f"WHERE timestamp < (SELECT max(timestamp) FROM buckets){lower}"
    )


def _index_query(suffix: str) -> str:
    return "(" + _with(*_timeline_ctes(suffix)) + "\n" + _index(suffix) + ")"


REFRESH_TIMELINES = "\nUNION ALL\n".join(_index_query(s) for s in ("15min", "1h", "1d"))

REFRESH_ALL = (
    "(" + _with(STORED_TRADES, COMPONENTS, CUMULATIVE)
    + "\nSELECT 'totals' AS cache, count(*) AS rows, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp FROM totals)"
    + "".join(
        f"\nUNION ALL\n(SELECT 'timeline_{s}' AS cache, count(*) AS rows, min(timestamp) AS first_timestamp, "
        f"max(timestamp) AS last_timestamp FROM {_index_query(s)})"
        for s in ("15min", "1h", "1d")
    )
)


def _bucket_refresh(suffix: str) -> str:
    w = _WIDTH[suffix]
    inside = (
        f"timestamp - to_microseconds({w * 1_000_000}) >= TIMESTAMPTZ '2025-03-01 00:00:00+00' "
        "AND timestamp <= TIMESTAMPTZ '2025-03-31 23:59:00+00'"
    )
    old_buckets = _buckets(w, "old_buckets").replace("FROM stored_ticks", "FROM old_ticks")
    return (
        "("
        + _with(STORED_TICKS, _OLD_TICKS, _buckets(w), old_buckets)
        + f"\nSELECT '{suffix}' AS granularity, product_id, timestamp, price FROM old_buckets WHERE NOT ({inside})"
        + f"\nUNION ALL SELECT '{suffix}' AS granularity, product_id, timestamp, price FROM buckets WHERE {inside})"
    )


REFRESH_PRICE_BUCKETS = "\nUNION ALL\n".join(_bucket_refresh(s) for s in ("15min", "1h", "1d"))


def _late_buckets(suffix: str) -> str:
    w = _WIDTH[suffix]
    old_buckets = _buckets(w, "old_buckets").replace("FROM stored_ticks", "FROM old_ticks")
    return (
        "("
        + _with(STORED_TICKS, _OLD_TICKS, _buckets(w), old_buckets)
        + f"\nSELECT '{suffix}' AS granularity, n.product_id, n.timestamp, o.price AS old_price, n.price AS new_price"
        + "\nFROM buckets n LEFT JOIN old_buckets o USING (product_id, timestamp)"
        + "\nWHERE o.price IS NULL OR o.price <> n.price)"
    )


LATE_TICK_BUCKETS = "\nUNION ALL\n".join(_late_buckets(s) for s in ("15min", "1h", "1d"))

_RETURN_CHAIN = """
, prev AS (
    SELECT user_id, product_id, timestamp, market_value, net_investment,
        lag(market_value) OVER w AS prev_mv, lag(net_investment) OVER w AS prev_ni
    FROM metrics WINDOW w AS (PARTITION BY user_id, product_id ORDER BY timestamp)
),
periods AS (
    SELECT *, CASE WHEN prev_mv IS NULL OR prev_mv = 0 OR market_value IS NULL OR net_investment IS NULL OR prev_ni IS NULL
                   THEN NULL
                   ELSE (market_value - (net_investment - prev_ni))::DOUBLE / prev_mv::DOUBLE - 1 END AS period_return
    FROM prev
),
return_chain AS (
    SELECT user_id, product_id, timestamp, market_value, period_return,
        coalesce(product(1 + period_return) OVER (PARTITION BY user_id, product_id ORDER BY timestamp), 1.0) AS cumulative_return_factor
    FROM periods
)"""

TIME_WEIGHTED_RETURN_1D = (
    _with(*_timeline_ctes("1d"), _position_metrics_cte("1d"))
    + _RETURN_CHAIN
    + "\nSELECT *, cumulative_return_factor - 1 AS current_return FROM return_chain"
)

VALUE_WEIGHTED_RETURN_1D = (
    _with(*_timeline_ctes("1d"), _position_metrics_cte("1d"))
    + _RETURN_CHAIN
    + """
, rows AS (SELECT *, cumulative_return_factor - 1 AS current_return FROM return_chain),
grid AS (SELECT DISTINCT user_id, timestamp FROM rows),
held AS (SELECT DISTINCT user_id, product_id FROM rows),
carried AS (
    SELECT g.user_id AS grid_user, g.timestamp AS grid_time, x.market_value, x.current_return
    FROM (SELECT g.user_id, g.timestamp, h.product_id FROM grid g JOIN held h USING (user_id)) g
    ASOF JOIN rows x ON x.user_id = g.user_id AND x.product_id = g.product_id AND g.timestamp >= x.timestamp
)
SELECT grid_user AS user_id, grid_time AS timestamp, sum(market_value)::DECIMAL(20,6) AS market_value,
    CASE WHEN sum(CASE WHEN current_return IS NOT NULL THEN market_value END) = 0 THEN NULL
         ELSE sum(current_return * market_value::DOUBLE) / sum(CASE WHEN current_return IS NOT NULL THEN market_value END)::DOUBLE
    END AS portfolio_return
FROM carried GROUP BY grid_user, grid_time"""
)

TRADE_AUTOFILL = (
    _with(STORED_TICKS)
    + """
, resolved AS (
    SELECT r.request_id, u.user_id, p.product_id, r.timestamp, r.units, r.money
    FROM trade_requests r
    LEFT JOIN user_directory u ON u.name = r.user_name
    LEFT JOIN product_directory p ON p.name = r.product_name
),
priced AS (
    SELECT r.*, k.price FROM resolved r
    ASOF LEFT JOIN stored_ticks k ON k.product_id = r.product_id AND r.timestamp >= k.timestamp
),
status AS (
    SELECT *, CASE WHEN units IS NULL AND money IS NULL THEN 'incomplete'
                   WHEN user_id IS NULL THEN 'unknown_user'
                   WHEN product_id IS NULL THEN 'unknown_product'
                   WHEN price IS NULL THEN 'no_price'
                   ELSE 'ok' END AS status
    FROM priced
)
SELECT request_id, user_id, product_id, timestamp,
    CASE WHEN status <> 'ok' THEN NULL WHEN units IS NOT NULL THEN round(units, 6)::DECIMAL(20,6)
         ELSE """
    + _div6(_int("money", 6) + " * 1000000", _int("price", 6))
    + """ END AS units_delta,
    CASE WHEN status = 'ok' THEN price END AS execution_price,
    CASE WHEN status <> 'ok' THEN NULL WHEN money IS NOT NULL THEN round(money, 6)::DECIMAL(20,6)
         ELSE round(units * price, 6)::DECIMAL(20,6) END AS user_money,
    status
FROM status"""
)

_UUID_RE = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"
_TS_RE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
_NUM_RE = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def _clean_lines(table: str) -> str:
    return f"""
cleaned AS (
    SELECT file_name, line_no,
        string_split(CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\\r$', ''), '^\\x{{FEFF}}', '')
                          ELSE regexp_replace(line, '\\r$', '') END, chr(9)) AS f
    FROM {table}
)"""


def _ts(field: str) -> str:
    return f"CASE WHEN regexp_matches({field}, '{_TS_RE}') THEN CAST(TRY_CAST({field} AS TIMESTAMP) AS TIMESTAMPTZ) END"


def _num(field: str) -> str:
    return (
        f"CASE WHEN regexp_matches({field}, '{_NUM_RE}') THEN "
        f"TRY_CAST(round(coalesce(TRY_CAST({field} AS DECIMAL(38,24)), TRY_CAST({field} AS DECIMAL(38,12))), 6) AS DECIMAL(20,6)) END"
    )


BULK_LOAD_TICK_FILES = (
    "WITH " + _clean_lines("tick_lines")
    + f"""
, parsed AS (
    SELECT file_name, line_no, len(f) AS n, f[1] AS product_id, {_ts('f[2]')} AS timestamp, {_num('f[3]')} AS price
    FROM cleaned
),
valid AS (
    SELECT * FROM parsed
    WHERE n = 3 AND regexp_matches(product_id, '{_UUID_RE}') AND timestamp IS NOT NULL AND price IS NOT NULL
)
SELECT DISTINCT ON (product_id, timestamp) product_id, timestamp, price, file_name, line_no
FROM valid ORDER BY product_id, timestamp, file_name, line_no"""
)

BULK_LOAD_CASHFLOW_FILES = (
    "WITH " + _clean_lines("cashflow_lines")
    + f"""
, parsed AS (
    SELECT file_name, line_no, len(f) AS n, f[1] AS user_id, f[2] AS product_id, {_ts('f[3]')} AS timestamp,
        f[4] AS u_text, f[5] AS p_text, f[6] AS m_text,
        CASE WHEN f[4] = '\\N' THEN NULL ELSE {_num('f[4]')} END AS units_delta,
        CASE WHEN f[5] = '\\N' THEN NULL ELSE {_num('f[5]')} END AS execution_price,
        CASE WHEN f[6] = '\\N' THEN NULL ELSE {_num('f[6]')} END AS user_money
    FROM cleaned
)
SELECT user_id, product_id, timestamp, units_delta, execution_price, user_money, file_name, line_no
FROM parsed
WHERE n = 6 AND regexp_matches(user_id, '{_UUID_RE}') AND regexp_matches(product_id, '{_UUID_RE}')
  AND timestamp IS NOT NULL
  AND (u_text = '\\N' OR units_delta IS NOT NULL)
  AND (p_text = '\\N' OR execution_price IS NOT NULL)
  AND (m_text = '\\N' OR user_money IS NOT NULL)"""
)

# Where the first message received wins, mirrored arrival times let the last one win.
_CORRECTED = """
last_trades AS (SELECT * REPLACE (-epoch_us(received_at) AS received_at) FROM cashflow),
last_ticks AS (SELECT * REPLACE (-epoch_us(received_at) AS received_at) FROM price_update)"""
_CORRECTED_METRICS = position_metrics("1d").replace("FROM cashflow", "FROM last_trades").replace("FROM price_update", "FROM last_ticks")
_RESTATED = ["price", "units", "fees", "market_value", "unrealized_returns"]

RESTATE_CORRECTIONS = (
    _with(_CORRECTED, f"\nbefore AS ({position_metrics('1d')})", f"\nafterwards AS ({_CORRECTED_METRICS})")
    + "\nSELECT user_id, product_id, timestamp, "
    + ", ".join(f"before.{c} AS old_{c}, afterwards.{c} AS new_{c}" for c in _RESTATED)
    + "\nFROM before FULL JOIN afterwards USING (user_id, product_id, timestamp)\nWHERE "
    + " OR ".join(f"before.{c} IS DISTINCT FROM afterwards.{c}" for c in ["price", *_TOT])
)

RETIRE_OLD_PRICES = (
    _with(STORED_TICKS, *(_buckets(width, f"buckets_{s}") for s, width in _WIDTH.items()))
    + """
SELECT 'raw' AS source, product_id, timestamp, price FROM stored_ticks
QUALIFY timestamp >= TIMESTAMPTZ '2025-02-14 12:00:00+00' OR timestamp = max(timestamp) OVER (PARTITION BY product_id)"""
    + "".join(f"\nUNION ALL SELECT '{s}', product_id, timestamp, price FROM buckets_{s} WHERE timestamp >= TIMESTAMPTZ '2018-05-15 12:00:00+00'" for s in _WIDTH)
)

_MORE = {
    "restate_corrections": RESTATE_CORRECTIONS,
    "retire_old_prices": RETIRE_OLD_PRICES,
    "ingest_price_update": INGEST_PRICE_UPDATE,
    "write_ticks_by_month": WRITE_TICKS_BY_MONTH,
    "tick_gaps": TICK_GAPS,
    "price_gap_fill_15min": PRICE_GAP_FILL_15MIN,
    "percentile_cutoff": PERCENTILE_CUTOFF,
    "trim_caches": TRIM_CACHES,
    "dirty_positions": DIRTY_POSITIONS,
    "repair_late_trades": REPAIR_LATE_TRADES,
    "refresh_totals": REFRESH_TOTALS,
    "refresh_timelines": REFRESH_TIMELINES,
    "refresh_all": REFRESH_ALL,
    "refresh_price_buckets": REFRESH_PRICE_BUCKETS,
    "late_tick_buckets": LATE_TICK_BUCKETS,
    "time_weighted_return_1d": TIME_WEIGHTED_RETURN_1D,
    "value_weighted_return_1d": VALUE_WEIGHTED_RETURN_1D,
    "trade_autofill": TRADE_AUTOFILL,
    "bulk_load_tick_files": BULK_LOAD_TICK_FILES,
    "bulk_load_cashflow_files": BULK_LOAD_CASHFLOW_FILES,
    "stream_tick_ingest": INGEST_PRICE_UPDATE,
    "stream_cashflow_repair": CUMULATIVE_CASHFLOW,
    "stream_latest_positions": POSITION_LATEST,
}


def all_statements() -> dict[str, str]:
    """Statement per job name."""
    out = _core_statements()
    out.update(_MORE)
    return out


def _bucket_stream(suffix: str) -> str:
    w = _WIDTH[suffix]
    return (
        "("
        + _with(STORED_TICKS, "\nkept_ticks AS (SELECT * FROM stored_ticks WHERE received_at <= timestamp + INTERVAL 31 DAY)",
                _buckets(w).replace("FROM stored_ticks", "FROM kept_ticks"))
        + f"\nSELECT '{suffix}' AS granularity, product_id, timestamp, price FROM buckets)"
    )


STREAM_PRICE_BUCKETS = "\nUNION ALL\n".join(_bucket_stream(s) for s in ("15min", "1h", "1d"))
_MORE["stream_price_buckets"] = STREAM_PRICE_BUCKETS
_MORE["sql_table_functions"] = CUMULATIVE_CASHFLOW_RANGE
_MORE["cached_position_metrics_15min"] = position_metrics("15min")
