"""Streaming jobs reach the batch result whatever the arrival order, across a
stop and restart. All rows are invented."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lapak.operators import live, profit
from lapak.plans.live import sessions_of
from lapak.streaming import live as live_stream
from tests.builders import  live_rows


def _line(order, row, sku="A", name="Wallet", var="Black", qty=1, status="Selesai", file="pesanan_1.xlsx"):
    return (order, status, sku, name, var, qty, None, None, file, row)


def _pay(order, row, amount, day, file="pendapatan_1.xlsx"):
    return (order, "Order", Decimal(amount), datetime(2024, 7, day, 12), datetime(2024, 8, 1), file, row)


# Arrival batches: the payout of O1 that is first in file order arrives last;
# O2's settlement arrives before its lines; O3 is never settled; a line lands twice.
LINE_BATCHES = [
    [_line("O1", 3, qty=2), _line("O1", 4, sku="B", name="Bag", var="Red")],
    [_line("O2", 5, qty=3), _line("O3", 6), _line("O1", 4, sku="B", name="Bag", var="Red")],
    [_line("O4", 7, var=None), _line("O5", 8, status="selesai")],
]
PAY_BATCHES = [
    [_pay("O2", 2, 500, 2), _pay("O1", 9, -50, 9)],
    [_pay("O4", 3, 70, 3)],
    [_pay("O1", 1, 300, 1), _pay("O5", 4, 10, 4)],
]


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(folder)


def test_live_trend_stream_matches_batch(spark, tmp_path):
    base = str(tmp_path)
    recs = [{"creator": f"c{i % 3}", "gmv": str(100 + i), "viewers": str(10 + i), "live_orders": "1",
             "started_at": f"2024-07-0{1 + i % 4} 10:00:00", "sheet_row": 4 + i} for i in range(12)]
    recs.append(dict(recs[0]))  # the same place landing again
    batches = [recs[8:], recs[:4], recs[4:8]]
    for i, b in enumerate(batches):
        live_rows(spark, b).coalesce(1).write.mode("overwrite").parquet(f"{base}/in/b={i}")
        q = live_stream.live_daily_trend_stream(live_stream.read_live_stream(spark, f"{base}/in"),
                                                f"{base}/out", f"{base}/ck")
        q.awaitTermination()
    got = live_stream.read_live_daily_trend(spark, f"{base}/out")
    want = live.live_daily_trend(sessions_of(live_rows(spark, recs)))
    assert sorted(got.collect()) == sorted(want.collect())
