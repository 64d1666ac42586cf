"""Ready-made jobs over a folder of input tables.

Each function takes a session and the folder holding the raw tables
(``price_update``, ``cashflow``, ...) and returns the job's result as a lazy
DataFrame.  Raw messages are validated and deduplicated exactly as ingest
stores them, then fed to the operators.  The valuation date and the late-data
cut of the sample dataset are the defaults below; every operator takes them
as arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tidemark.config import DEFAULT_GRANULARITIES, Granularity, granularities_from, granularity, utc
from tidemark.operators import ledger as L
from tidemark.operators import money_weighted as MW
from tidemark.operators import portfolio as PF
from tidemark.operators import prices as PR
from tidemark.operators import returns as RT
from tidemark.operators import statements as ST
from tidemark.operators import timelines as TL
from tidemark.operators.percentiles import approx_cutoffs, exact_cutoffs
from tidemark.plans.caches import timeline_index, trim_to_fraction
from tidemark.plans.realtime import realtime_timeline as realtime_timeline_of
from tidemark.plans.sql_functions import register_sql_functions
from tidemark.session import computed_once, run_folder
from tidemark.sources.store import TableStore
from tidemark.sources.ledger import stored_trades
from tidemark.sources.tables import raw_ticks, raw_trades, read_table
from tidemark.sources.ticks import stored_ticks

# Valuation instant of the sample dataset: retention windows end here.
NOW = utc(2025, 4, 1)
# Arrival cut: messages received before it form the "old" state of cache jobs.
ARRIVAL_CUT = utc(2025, 3, 1)


def ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Stored ticks: one validated, first-received price per product and time."""
    return stored_ticks(raw_ticks(spark, folder))


def tick_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Raw tick messages, for operators that fold validation and dedup into their own aggregate."""
    return raw_ticks(spark, folder)


def trades(spark: SparkSession, folder: str) -> DataFrame:
    return stored_trades(raw_trades(spark, folder))


_CONFIGURED: dict[str, tuple[Granularity, ...]] = {}


def configured(spark: SparkSession, folder: str) -> tuple[Granularity, ...]:
    """Granularities of the folder's configuration table (read once per folder); the defaults if there is no such table."""
    if folder not in _CONFIGURED:
        try:
            table = read_table(spark, folder, "granularity")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return DEFAULT_GRANULARITIES
        _CONFIGURED[folder] = granularities_from(table)
    return _CONFIGURED[folder]


def _g(spark: SparkSession, folder: str, suffix: str) -> Granularity:
    return granularity(suffix, configured(spark, folder))


# --- prices -----------------------------------------------------------------

def price_buckets_job(suffix: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return PR.price_buckets(tick_messages(spark, folder), _g(spark, folder, suffix))

    job.__name__ = f"price_buckets_{suffix}"
    job.__doc__ = f"Last price of each product per {suffix} bucket, labelled with the bucket end."
    return job


price_buckets_15min = price_buckets_job("15min")
price_buckets_1h = price_buckets_job("1h")
price_buckets_1d = price_buckets_job("1d")


def latest_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Newest stored tick of every product."""
    return PR.latest_prices(tick_messages(spark, folder))


def market_hours_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Stored ticks inside weekday market hours."""
    return PR.market_hours_ticks(ticks(spark, folder))


# --- ledger -----------------------------------------------------------------

def cumulative_cashflow(spark: SparkSession, folder: str) -> DataFrame:
    """Running buy and sell totals of every position at each distinct trade time."""
    return L.cumulative_cashflow(trades(spark, folder))


def same_timestamp_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Trades sharing user, product and instant collapsed into six amounts."""
    return L.same_timestamp_totals(trades(spark, folder))


def latest_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Newest running-total row of every position."""
    return L.latest_totals(trades(spark, folder))


def ledger_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    """First and last trade time and trade count of every position."""
    return L.ledger_watermarks(trades(spark, folder))


def trade_economics(spark: SparkSession, folder: str) -> DataFrame:
    """Execution money, fee and effective unit price of every trade."""
    return L.trade_economics(trades(spark, folder))


def fees_paid(spark: SparkSession, folder: str) -> DataFrame:
    """True total fees of each position next to the netted fees figure."""
    return L.fees_paid(trades(spark, folder))


def oversold_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Running-total rows with more units sold than bought."""
    return L.oversold_positions(L.cumulative_cashflow(trades(spark, folder)))


def cumulative_cashflow_range(spark: SparkSession, folder: str) -> DataFrame:
    """Running totals of February 2025: after < timestamp <= before."""
    return L.cumulative_cashflow_between(trades(spark, folder), after=utc(2025, 2, 1), before=utc(2025, 3, 1))


# --- timelines --------------------------------------------------------------

def position_timeline_job(suffix: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return TL.position_timeline(tick_messages(spark, folder), trades(spark, folder), _g(spark, folder, suffix))

    job.__name__ = f"position_timeline_{suffix}"
    job.__doc__ = f"Timeline index at {suffix} buckets: the latest running total as of each bucket end."
    return job


position_timeline_15min = position_timeline_job("15min")
position_timeline_1h = position_timeline_job("1h")
position_timeline_1d = position_timeline_job("1d")


def position_timeline_range_1h(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly timeline index of February 2025: after <= timestamp < before."""
    return TL.position_timeline(
        tick_messages(spark, folder), trades(spark, folder), _g(spark, folder, "1h"), after=utc(2025, 2, 1), before=utc(2025, 3, 1)
    )


def position_metrics_job(suffix: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return TL.position_metrics(tick_messages(spark, folder), trades(spark, folder), _g(spark, folder, suffix), NOW)

    job.__name__ = f"position_metrics_{suffix}"
    job.__doc__ = f"Valuation of every position at each {suffix} bucket end inside the retention window."
    return job


position_metrics_15min = position_metrics_job("15min")
position_metrics_1h = position_metrics_job("1h")
position_metrics_1d = position_metrics_job("1d")


def position_metrics_range_15min(
    spark: SparkSession, folder: str, user_id: str | None = None, product_id: str | None = None,
    after: dt.datetime | None = utc(2025, 2, 1), before: dt.datetime | None = utc(2025, 3, 1),
) -> DataFrame:
    """Valuations at 15-minute bucket ends with after <= timestamp < before, in reading order; February 2025 unless told otherwise."""
    return TL.position_metrics(
        tick_messages(spark, folder), trades(spark, folder), _g(spark, folder, "15min"), NOW, user_id, product_id, after, before, in_order=True
    )


def opening_positions_job(suffix: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return TL.opening_positions(tick_messages(spark, folder), trades(spark, folder), _g(spark, folder, suffix), NOW)

    job.__name__ = f"opening_positions_{suffix}"
    job.__doc__ = f"Each position's valuation at its product's last {suffix} bucket before the retention window."
    return job


opening_positions_15min = opening_positions_job("15min")
opening_positions_1h = opening_positions_job("1h")


def position_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Current valuation of every position from its newest totals and newest tick."""
    return TL.position_latest(tick_messages(spark, folder), trades(spark, folder))


# --- portfolios -------------------------------------------------------------

def portfolio_timeline_job(suffix: str, carry_in: bool = False):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        t, tr, g = tick_messages(spark, folder), trades(spark, folder), _g(spark, folder, suffix)
        sparse = TL.position_metrics(t, tr, g, NOW)
        opening = TL.opening_positions(t, tr, g, NOW) if carry_in else None
        return PF.portfolio_timeline(sparse, opening)

    kind = "portfolio_timeline_carry_in" if carry_in else "portfolio_timeline"
    job.__name__ = f"{kind}_{suffix}"
    job.__doc__ = f"Gap-filled portfolio valuation of every user at {suffix} bucket ends" + (
        ", counting holdings from before the retention window." if carry_in else "."
    )
    return job


portfolio_timeline_15min = portfolio_timeline_job("15min")
portfolio_timeline_1h = portfolio_timeline_job("1h")
portfolio_timeline_1d = portfolio_timeline_job("1d")
portfolio_timeline_carry_in_15min = portfolio_timeline_job("15min", carry_in=True)
portfolio_timeline_carry_in_1h = portfolio_timeline_job("1h", carry_in=True)
portfolio_timeline_carry_in_1d = portfolio_timeline_job("1d", carry_in=True)


def portfolio_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Current valuation of every user's whole portfolio."""
    return PF.portfolio_latest(TL.position_latest(tick_messages(spark, folder), trades(spark, folder)))


def last_portfolio_point_15min(spark: SparkSession, folder: str) -> DataFrame:
    """Newest row of each user's 15-minute portfolio timeline."""
    return PF.last_point(portfolio_timeline_15min(spark, folder))


# --- prices and trades, more ------------------------------------------------

def price_at_trade(spark: SparkSession, folder: str) -> DataFrame:
    """Every trade with the newest tick of its product at or before it."""
    return PR.price_at_trade(trades(spark, folder), tick_messages(spark, folder))


def price_gap_fill_15min(spark: SparkSession, folder: str) -> DataFrame:
    """Dense 15-minute prices: missing buckets repeat the previous price."""
    return PR.price_gap_fill(PR.price_buckets(tick_messages(spark, folder), _g(spark, folder, "15min")))


# First and last day of the sample dataset's trading calendar.
CALENDAR_DAYS = (utc(2025, 1, 2).date(), utc(2025, 3, 31).date())


def tick_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Expected 15-minute market ticks each product is missing."""
    calendar = PR.trading_calendar(spark, *CALENDAR_DAYS)
    return PR.tick_gaps(tick_messages(spark, folder), calendar)


# --- returns ----------------------------------------------------------------

def time_weighted_return_1d(spark: SparkSession, folder: str) -> DataFrame:
    """Daily time-weighted return of every position."""
    return RT.time_weighted_return(position_metrics_1d(spark, folder))


def time_weighted_return_by_trade(spark: SparkSession, folder: str) -> DataFrame:
    """Time-weighted return of every position from trade to trade and to each day's end."""
    return ST.time_weighted_return_by_trade(trades(spark, folder), tick_messages(spark, folder), _g(spark, folder, "1d"))


def monthly_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly statement of every position: holdings, value, money in and out, gain and return."""
    return ST.monthly_statements(trades(spark, folder), tick_messages(spark, folder), _g(spark, folder, "1d"))


def value_weighted_return_1d(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's daily portfolio return, weighted by position market value."""
    return RT.value_weighted_return(time_weighted_return_1d(spark, folder))


def simple_roi(spark: SparkSession, folder: str) -> DataFrame:
    """Simple return on investment of every position now."""
    return RT.simple_roi(position_latest(spark, folder), ["user_id", "product_id"])


def portfolio_roi_1d(spark: SparkSession, folder: str) -> DataFrame:
    """Daily simple return on investment of each user's portfolio."""
    return RT.simple_roi(portfolio_timeline_1d(spark, folder), ["user_id", "timestamp"])


def money_weighted_return(spark: SparkSession, folder: str) -> DataFrame:
    """The one rate at which each user's money in and out grows to the portfolio's current value."""
    return MW.money_weighted_return(portfolio_latest(spark, folder), trades(spark, folder), PR.latest_prices(tick_messages(spark, folder)))


def holdings_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every current position with its user's and product's name and its time-weighted return so far."""
    return RT.holdings_report(
        position_latest(spark, folder),
        time_weighted_return_1d(spark, folder),
        read_table(spark, folder, "user_directory"),
        read_table(spark, folder, "product_directory"),
    )


# --- percentiles ------------------------------------------------------------

def percentile_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Exact discrete percentiles of the running-totals timestamps: one for each position and distinct trade time."""
    return exact_cutoffs(L.same_timestamp_totals(trades(spark, folder)), "timestamp", [0.25, 0.5, 0.75, 1.0])


def approx_percentile_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate percentiles of the running-totals timestamps."""
    return approx_cutoffs(L.same_timestamp_totals(trades(spark, folder)), "timestamp", [0.25, 0.5, 0.75])


def realtime_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """15-minute timeline mixing cached rows, bucketed rows and raw events of the open bucket.

    The cache is the stored index of the older half of the retention window.
    """
    t, tr, g = tick_messages(spark, folder), trades(spark, folder), _g(spark, folder, "15min")
    store = TableStore(spark, run_folder(spark, "realtime"))
    store.write("timeline_15min", trim_to_fraction(computed_once(timeline_index(tr, t, g, NOW)), 0.5))
    index = store.read("timeline_15min").drop("granularity")
    return realtime_timeline_of(t, tr, g, NOW, index)


def sql_table_functions(spark: SparkSession, folder: str) -> DataFrame:
    """Register the SQL table functions and call one with named time arguments.

    Returns ``cumulative_cashflow`` for February 2025 through SQL, the same
    rows as the ``cumulative_cashflow_range`` job.
    """
    register_sql_functions(spark, ticks(spark, folder), trades(spark, folder), configured(spark, folder), NOW)
    return spark.sql(
        "SELECT * FROM cumulative_cashflow(p_after => TIMESTAMP '2025-02-01 00:00:00', "
        "p_before => TIMESTAMP '2025-03-01 00:00:00')"
    )
