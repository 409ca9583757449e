"""Orders during broadcasts and broadcast series on small invented schedules."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from lapak.operators.airtime import broadcast_series, orders_during_broadcasts, placed_orders

SESSIONS = ("export_file string, sheet_row long, creator string, started_at_ts timestamp_ntz, duration_minutes long, "
            "gmv double, viewers double, live_orders double")
NIGHT = datetime(2024, 5, 1, 23, 50)


def _sessions(spark, runs):
    """Rows from (creator, minutes after NIGHT or None, duration)."""
    return spark.createDataFrame(
        [("f", i, c, None if at is None else NIGHT + timedelta(minutes=at), d, 10.0, 2.0, 1.0) for i, (c, at, d) in enumerate(runs)], SESSIONS)


def _orders(spark, minutes):
    return spark.createDataFrame([(f"o{i}", NIGHT + timedelta(minutes=m)) for i, m in enumerate(minutes)], "order_id string, placed_at timestamp_ntz")


def _on_air(spark, runs, minutes):
    found = orders_during_broadcasts(_orders(spark, minutes), _sessions(spark, runs))
    return {r.sheet_row: (r.orders_on_air, r.order_share) for r in found.collect()}


def test_a_broadcast_takes_its_start_but_not_its_end(spark):
    got = _on_air(spark, [("a", 0, 30), ("b", 0, 0), ("a", None, 30), ("c", 30, 5)], [-1, 0, 10, 29.99, 30])
    assert got == {0: (3, 3.0), 1: (0, 0.0), 3: (1, 1.0)}


def test_orders_are_shared_by_the_broadcasts_on_air(spark):
    rng = random.Random(5)
    runs = [(f"c{rng.randrange(4)}", rng.randrange(0, 3000), rng.choice([0, 5, 60, 900])) for _ in range(60)]
    minutes = [rng.randrange(-50, 4000) for _ in range(300)]
    met = {m: [i for i, (_, at, d) in enumerate(runs) if at <= m < at + d] for m in minutes}
    got = _on_air(spark, runs, minutes)
    for i in range(len(runs)):
        mine = [m for m in minutes if i in met[m]]
        assert got[i] == (len(mine), pytest.approx(sum(1 / len(met[m]) for m in mine), abs=1e-9))
    assert sum(share for _, share in got.values()) == pytest.approx(sum(bool(met[m]) for m in minutes))


def test_orders_and_broadcasts_are_not_joined_with_each_other(spark):
    plan = orders_during_broadcasts(_orders(spark, [1]), _sessions(spark, [("a", 0, 30)]))._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_an_order_counts_from_its_earliest_readable_time(spark):
    rows = [("a", NIGHT), ("a", NIGHT - timedelta(hours=1)), ("a", None), ("b", None), (None, NIGHT)]
    got = placed_orders(spark.createDataFrame(rows, "order_id string, created_ts timestamp_ntz")).collect()
    assert [tuple(r) for r in got] == [("a", NIGHT - timedelta(hours=1))]


def test_series_join_up_to_the_limit(spark):
    runs = [("a", 0, 60), ("a", 90, 10), ("a", 131, 10),     # pauses of exactly 30 minutes, and of 31
            ("b", 0, 600), ("b", 5, 10), ("b", 620, 1),      # within a longer one, and after it
            ("c", 0, 0), ("c", 0, 0), ("c", None, 5), ("b ", 0, 1)]
    got = {(r.creator, (r.series_start - NIGHT).total_seconds() / 60, (r.series_end - NIGHT).total_seconds() / 60, r.session_count, r.gmv_sum)
           for r in broadcast_series(_sessions(spark, runs)).collect()}
    assert got == {("a", 0, 100, 2, 20.0), ("a", 131, 141, 1, 10.0), ("b", 0, 621, 3, 30.0), ("c", 0, 0, 2, 20.0), ("b ", 0, 1, 1, 10.0)}


def test_series_equal_a_sweep(spark):
    rng = random.Random(9)
    runs = sorted((f"c{rng.randrange(3)}", rng.randrange(0, 9000), rng.choice([0, 20, 45, 2000])) for _ in range(120))
    want, end = [], None
    for creator, at, length in runs:
        if not want or want[-1][0] != creator or at > end + 15:
            want.append([creator, at, 0])
            end = at + length
        end = max(end, at + length)
        want[-1][2] += 1
    got = broadcast_series(_sessions(spark, runs), pause=15)
    assert sorted([r.creator, (r.series_start - NIGHT).total_seconds() / 60, r.session_count] for r in got.collect()) == want
    assert broadcast_series(_sessions(spark, runs).limit(0)).count() == 0
