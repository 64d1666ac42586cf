"""Operators against brute-force versions on small made-up rows with awkward cases."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from tests.conftest import DAY, at, tick_frame, trade_frame
from tidemark.config import granularity
from tidemark.operators import ledger as L
from tidemark.operators import prices as PR
from tidemark.operators.asof import asof_lookup, crowded_bins, interval_join
from tidemark.operators.prefix import chunked_running_sums

G15 = granularity("15min")


def _random_trades(spark, n=300, seed=7):
    rnd = random.Random(seed)
    base = at("09:00")
    rows = []
    for i in range(n):
        user = rnd.choice(["u1", "u2", "hot"] + ["hot"] * 5)  # one user holds most trades
        product = rnd.choice(["A", "B", "C"])
        ts = base + dt.timedelta(minutes=rnd.choice([0, 15, 30]) + 15 * rnd.randrange(0, 400), seconds=rnd.choice([0, 0, 7]))
        units = rnd.choice([None, 0, 1.5, -2, 3.000001, -0.5, 10])
        price = rnd.choice([None, 100, 101.25, 99.999999])
        money = rnd.choice([None, 150.123456, -75, 0])
        rows.append((f"id{i}", user, product, ts, units, price, money))
    rows.append(rows[3][:1] + rows[3][1:])  # an exact replay of one trade
    return trade_frame(spark, rows)


def test_chunked_running_sums_equal_plain_window(spark):
    from pyspark.sql import Window

    trades = _random_trades(spark)
    comp = L.trade_components(trades).groupBy("user_id", "product_id", "timestamp").agg(F.sum("buy_cost").alias("v"))
    tiny_chunk = comp.withColumn("_c", F.floor(F.unix_micros("timestamp") / F.lit(3_600_000_000)))
    chunked = chunked_running_sums(tiny_chunk, ["user_id", "product_id"], "timestamp", ["v"], "_c")
    w = Window.partitionBy("user_id", "product_id").orderBy("timestamp")
    plain = comp.withColumn("v", F.sum("v").over(w))
    a = sorted((r.user_id, r.product_id, r.timestamp, r.v) for r in chunked.collect())
    b = sorted((r.user_id, r.product_id, r.timestamp, r.v) for r in plain.collect())
    assert a == b


def test_cumulative_cashflow_matches_brute_force(spark):
    trades = _random_trades(spark)
    got = {(r.user_id, r.product_id, r.timestamp): r for r in L.cumulative_cashflow(trades).collect()}
    raw = [r for r in trades.collect()]
    for key, r in got.items():
        before = [t for t in raw if (t.user_id, t.product_id) == key[:2] and t.timestamp <= key[2]]
        buys = [t for t in before if t.units_delta is not None and t.units_delta > 0]
        cost = sum((t.units_delta * (t.execution_price or 0) for t in buys), Decimal(0))
        assert r.buy_cost == cost.quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
        assert r.buy_units == sum((t.units_delta for t in buys), Decimal(0))
    assert len(got) == len({(t.user_id, t.product_id, t.timestamp) for t in raw})


def test_interval_join_matches_brute_force(spark):
    rnd = random.Random(3)
    states = [("u%d" % (i % 3), rnd.choice("PQ"), at("00:00") + dt.timedelta(hours=rnd.randrange(0, 200))) for i in range(40)]
    states = list({(u, p, t): None for u, p, t in states})
    points = list({(rnd.choice("PQR"), at("00:00") + dt.timedelta(hours=rnd.randrange(0, 220))): None for _ in range(60)})
    s = spark.createDataFrame(states, "user_id string, product_id string, state_time timestamp")
    p = spark.createDataFrame(points, "product_id string, point_time timestamp")
    got = sorted((r.user_id, r.product_id, r.point_time, r.state_time) for r in interval_join(s, p, ["product_id"], ["user_id"], "state_time", "point_time").collect())
    want = []
    for prod, pt in points:
        for user in {u for u, pp, _ in states if pp == prod}:
            cands = [t for u, pp, t in states if u == user and pp == prod and t <= pt]
            if cands:
                want.append((user, prod, pt.replace(tzinfo=None), max(cands).replace(tzinfo=None)))
    assert got == sorted(want)


def test_asof_lookup_keeps_every_left_row(spark):
    left = spark.createDataFrame(
        [("A", at("10:00"), 1), ("A", at("10:00"), 2), ("A", at("09:00"), 3), (None, at("10:00"), 4), ("B", at("12:00"), 5), ("A", at("23:59"), 6)],
        "k string, t timestamp, n int",
    )
    right = spark.createDataFrame([("A", at("10:00"), 7), ("A", at("09:30"), 8), ("B", at("13:00"), 9), ("A", at("01:00") , 10)], "k string, rt timestamp, v int")
    got = sorted((r.n, r.v) for r in asof_lookup(left, right, ["k"], "t", "rt", ["v"], bin_micros=3_600_000_000).collect())
    assert got == [(1, 7), (2, 7), (3, 10), (4, None), (5, None), (6, 7)]


def test_asof_lookup_spreads_a_crowded_hour(spark):
    """Most rows of one key fall into a few minutes; smaller parts don't change what is found."""
    rnd = random.Random(3)
    times = [at("10:00") + dt.timedelta(milliseconds=int(600_000 * rnd.random() ** 3)) for _ in range(900)] + [at("08:30"), at("13:10"), at("13:20")]
    right = spark.createDataFrame([("A", t, i) for i, t in enumerate(sorted(set(times[::2])))], "k string, rt timestamp, v int")
    left = spark.createDataFrame([("A", t, i) for i, t in enumerate(times[1::2])] + [("B", at("10:00"), -1)], "k string, t timestamp, n int")
    found = [sorted(map(tuple, asof_lookup(left, right, ["k"], "t", "rt", ["v"], most_rows=most).collect())) for most in (50, 10**6)]
    assert found[0] == found[1] and len(found[0]) == left.count()

    hour = right.select("k", F.lit(0).alias("_bin"), F.floor(F.unix_seconds("rt") % 3600).alias("_slot")).where("_slot < 600")
    (cuts,) = [r._cuts for r in crowded_bins(hour, ["k"], 50).collect()]
    sizes = [hour.where(F.col("_slot").between(a, b - 1)).count() for a, b in zip(sorted(cuts), [*sorted(cuts)[1:], 3600])]
    assert len(sizes) > 5 and sum(sizes) == hour.count()


def test_price_at_trade_counts_tick_at_same_instant(spark):
    ticks = tick_frame(spark, [("A", at("10:00"), 1), ("A", at("10:05"), 2)])
    trades = trade_frame(spark, [("1", "u", "A", at("10:05"), 1, 2, 2), ("2", "u", "A", at("09:59"), 1, 1, 1), ("3", "u", "Z", at("10:05"), 1, 1, 1)])
    got = sorted((r.timestamp.strftime("%H:%M"), r.product_id, r.market_price) for r in PR.price_at_trade(trades, ticks).collect())
    assert got == [("09:59", "A", None), ("10:05", "A", Decimal("2.000000")), ("10:05", "Z", None)]


def test_price_at_trade_takes_messages_as_ingest_stores_them(spark):
    """Resends and invalid messages don't count, whichever comes first in the input."""
    first, resent = ("A", at("10:00"), 3, at("10:01")), ("A", at("10:00"), 9, at("11:00"))
    messages = [resent, first, ("A", at("10:00"), 4, at("10:01")), ("A", at("10:04"), None), ("A", None, 5, at("10:00"))]
    trades = trade_frame(spark, [("1", "u", "A", at("10:05"), 1, 2, 2), ("2", "u", "A", at("10:05", DAY + dt.timedelta(days=3)), 1, 2, 2)])
    found = PR.price_at_trade(trades, tick_frame(spark, messages)).collect()
    assert [r.market_price for r in found] == [3, 3] and {r.market_timestamp for r in found} == {r.market_timestamp for r in found[:1]}


def test_price_buckets_boundary_tick_opens_next_bucket(spark):
    ticks = tick_frame(spark, [("A", at("12:30"), 1), ("A", at("12:29:59"), 2)])
    got = sorted((r.timestamp.strftime("%H:%M"), r.price) for r in PR.price_buckets(ticks, G15).collect())
    assert got == [("12:30", Decimal("2.000000")), ("12:45", Decimal("1.000000"))]


def test_gap_fill_repeats_previous_price(spark):
    buckets = spark.createDataFrame(
        [("A", at("10:15"), Decimal(1)), ("A", at("11:00"), Decimal(2)), ("B", at("10:30"), Decimal(5))],
        "product_id string, timestamp timestamp, price decimal(20,6)",
    )
    got = sorted((r.product_id, r.timestamp.strftime("%H:%M"), int(r.price), r.is_filled) for r in PR.price_gap_fill(buckets).collect())
    assert got == [("A", "10:15", 1, False), ("A", "10:30", 1, True), ("A", "11:00", 2, False), ("B", "10:30", 5, False), ("B", "11:00", 5, True)]


def test_tick_gaps_tolerate_one_second(spark):
    day = dt.date(2025, 3, 3)
    ticks = tick_frame(spark, [("A", at("09:30:01", day), 1), ("A", at("09:59:59", day), 1), ("A", at("10:15:02", day), 1), ("A", at("10:30", day), 1)])
    cal = PR.trading_calendar(spark, day, day)
    got = sorted(r.slot.strftime("%H:%M") for r in PR.tick_gaps(ticks, cal).collect())
    assert got == ["09:45", "10:15"]


def test_market_hours_inclusive_ends(spark):
    sat = dt.date(2025, 3, 8)
    ticks = tick_frame(spark, [("A", at("09:30"), 1), ("A", at("16:00"), 1), ("A", at("16:00:01"), 1), ("A", at("09:29:59"), 1), ("A", at("12:00", sat), 1)])
    got = sorted(r.timestamp.strftime("%H:%M:%S") for r in PR.market_hours_ticks(ticks).collect())
    assert got == ["09:30:00", "16:00:00"]


def test_folded_buckets_equal_buckets_from_ticks(spark):
    """Coarse buckets from finer ones, and buckets from parts of the ticks in any order."""
    rnd = random.Random(9)
    rows = [(rnd.choice("AB"), at("00:00") + dt.timedelta(seconds=rnd.randrange(0, 5 * 86400)), rnd.randrange(1, 500)) for _ in range(400)]
    rows = list({(p, t): (p, t, px) for p, t, px in rows}.values())
    ticks = tick_frame(spark, rows)
    gs = [granularity("15min"), granularity("1h"), granularity("1d")]
    early, late = (PR.newest_by_bucket(PR.as_bucket_ticks(ticks.where(side)), gs[0]) for side in ("price < 250", "price >= 250"))
    folded = late.unionByName(early)
    for g in gs:
        folded = PR.newest_by_bucket(folded, g)
        assert sorted(map(tuple, folded.select("product_id", "timestamp", "price").collect())) == sorted(map(tuple, PR.price_buckets(ticks, g).collect())), g.suffix


def test_late_messages_create_and_change_buckets_of_every_width(spark):
    late = at("23:00")
    messages = tick_frame(spark, [
        ("tin", at("10:02"), 1), ("tin", at("10:10"), 2), ("tin", at("10:12"), 3, late),  # a newer tick comes late
        ("tin", at("11:01"), 4), ("tin", at("11:01"), 9, late),  # a late resend doesn't replace the first price
        ("tin", at("11:20"), 4, late),  # a bucket of its own, and the hour's price stays 4
        ("oak", at("10:00"), 5, late),
    ])
    found = PR.late_changes(messages, (granularity("15min"), granularity("1h")), at("20:00"))
    rows = {(r.granularity, r.product_id, r.timestamp.strftime("%H:%M"), r.old_price, r.new_price) for r in found.collect()}
    assert rows == {
        ("15min", "tin", "10:15", 2, 3), ("1h", "tin", "11:00", 2, 3), ("15min", "tin", "11:30", None, 4),
        ("15min", "oak", "10:15", None, 5), ("1h", "oak", "11:00", None, 5),
    }
