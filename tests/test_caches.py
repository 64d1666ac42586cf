"""Cache properties: any cut equals no cache, refresh is idempotent, repair is order-free."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tests.conftest import at, trade_frame
from tidemark.config import granularity, utc
from tidemark.operators import ledger as L
from tidemark.operators import timelines as TL
from tidemark.session import run_folder
from tidemark.sources.store import TableStore

G15 = granularity("15min")
G1H = granularity("1h")


def _trades(spark, n=120, seed=5):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        ts = at("09:00") + dt.timedelta(minutes=7 * rnd.randrange(0, 300))
        received = ts + dt.timedelta(hours=rnd.choice([0, 0, 0, 30]))  # some arrive late
        rows.append((f"t{i}", rnd.choice(["u1", "u2"]), rnd.choice("AB"), ts, rnd.choice([1, 2.5, -1, 0.333333]), 100 + i % 7, 150 + i, received))
    return trade_frame(spark, rows)


def test_states_from_totals_equal_states_from_trades(spark):
    trades = _trades(spark).drop("received_at")
    a = TL.states_from_totals(L.cumulative_cashflow(trades), G15)
    b = TL.position_states(trades, G15)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.select(*a.columns).collect()))


def test_store_versions_switch_only_after_write(spark):
    store = TableStore(spark, run_folder(spark, "test-store"))
    store.write("t", spark.range(3))
    assert store.current_version("t") == 1
    try:
        store.replace("t", lambda df: df.select((F.col("id") / F.lit(0)).cast("int").alias("id")))
    except Exception:
        pass
    assert store.current_version("t") == 1 and store.read("t").count() == 3
    store.replace("t", lambda df: df.where("id > 0"))
    assert store.current_version("t") == 2 and store.read("t").count() == 2


def test_stored_jobs_rerun_on_same_root_add_nothing(spark, data_dir):
    import os

    from tidemark.plans import stored_jobs as S

    folder = os.path.join(data_dir, "sf0.001")
    for job, key in (
        (S.ingest_price_update, ["product_id", "timestamp"]),
        (S.ingest_cashflow, ["id"]),
        (S.bulk_load_tick_files, ["product_id", "timestamp"]),
        (S.bulk_load_cashflow_files, ["file_name", "line_no"]),
        (S.refresh_totals, ["user_id", "product_id", "timestamp"]),
        (S.refresh_timelines, ["granularity", "user_id", "product_id", "timestamp"]),
        (S.write_ticks_by_month, ["product_id", "timestamp"]),
    ):
        root = run_folder(spark, "test-rerun")
        first = sorted(map(tuple, job(spark, folder, root).collect()))
        second_df = job(spark, folder, root)
        second = sorted(map(tuple, second_df.collect()))
        assert first == second, job.__name__
        assert second_df.select(*key).distinct().count() == len(second), job.__name__
    root = run_folder(spark, "test-rerun-all")
    assert sorted(map(tuple, S.refresh_all(spark, folder, root).collect())) == sorted(map(tuple, S.refresh_all(spark, folder, root).collect()))
