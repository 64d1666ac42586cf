"""Plan shape: no Python in the hot path, no cartesian products, filters reach the scan."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import at, trade_frame
from tidemark.config import granularity
from tidemark.plans import jobs, stored_jobs

HEADLINE = [
    "position_metrics_15min",
    "position_metrics_1d",
    "portfolio_timeline_1h",
    "cumulative_cashflow",
    "position_latest",
    "price_at_trade",
    "price_gap_fill_15min",
    "tick_gaps",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", HEADLINE)
def test_no_python_udf_and_no_cartesian_product(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)


def test_retention_window_reaches_the_tick_scan(spark, data_dir):
    plan = _plan(jobs.position_metrics_15min(spark, os.path.join(data_dir, "sf0.001")))
    assert "GreaterThanOrEqual(timestamp," in plan


@pytest.mark.parametrize("name", ["position_metrics_1h", "portfolio_timeline_1h"])
def test_ticks_are_scanned_once(spark, data_dir, name):
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # adaptive plans show reuse only after they ran
    try:
        plan = _plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("price_update.parquet") == 1


def test_rows_are_sorted_for_reading_before_their_metrics(spark, data_dir):
    """Sorting runs what lies below it twice, so the costly metrics come after it."""
    rows = jobs.position_metrics_range_15min(spark, os.path.join(data_dir, "sf0.001"))
    above, below = rows._jdf.queryExecution().optimizedPlan().toString().split("Sort [", 1)
    assert "cost_basis" in above and "cost_basis" not in below


@pytest.mark.parametrize("name", ["portfolio_timeline_15min", "portfolio_timeline_carry_in_15min", "portfolio_timeline_carry_in_1h", "last_portfolio_point_15min"])
def test_portfolio_rows_are_dealt_to_a_set_number_of_tasks(spark, data_dir, name):
    assert "REPARTITION_BY_NUM" in _plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))


def _tasks(df) -> int:
    return df.select(F.spark_partition_id()).distinct().count()


def test_cached_metrics_resolve_trade_messages_once(spark, data_dir):
    assert "cashflow.parquet" not in _plan(stored_jobs.cached_position_metrics_15min(spark, os.path.join(data_dir, "sf0.001")))


def test_repairs_resolve_trade_messages_once(spark, tmp_path):
    t, cut = at("10:00"), stored_jobs.ARRIVAL_CUT
    early, late = cut - dt.timedelta(days=1), cut + dt.timedelta(days=1)
    rows = [("x", "u", "A", t, 1, 10, 10, early), ("x", "u", "A", t, 2, 10, 20, late), ("y", "u", "A", t, 3, 10, 30, late)]
    trade_frame(spark, rows).write.parquet(str(tmp_path / "cashflow.parquet"))
    old, everything = stored_jobs._old_and_all_trades(spark, str(tmp_path))
    assert all("Aggregate" not in _plan(trades) for trades in (old, everything))
    assert [r.units_delta for r in old.collect()] == [1]
    assert sorted(r.units_delta for r in everything.collect()) == [1, 3]
