"""Overdue payouts from streams that stop and restart. All orders are invented."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from lapak.streaming.payouts import OPEN_SCHEMA, OverdueOrders, overdue_payouts_stream

LINES = "order_id string, order_status string, created_time string"
PAYOUTS = "order_adjustment_id string, settled_time timestamp_ntz"
DAY = datetime(2024, 2, 1)


def _after(days):
    return DAY + timedelta(days=days)


def _line(order, day=0, status="Selesai"):
    return order, status, None if day is None else str(_after(day))


# On day 40, orders of up to day 9 are due after 30 days.
LANDINGS = {
    "lines": [[_line("paid"), _line("late"), _line("never"), _line("never", 1), _line("open", 20), _line("other", 0, "selesai"), _line(None)],
              [_line("back"), _line("edge"), _line("undated", None), _line("just", 10)],
              [_line("never", 5), _line("old", -50)]],
    "payouts": [[("paid", _after(3)), ("late", _after(31)), ("old", _after(-45))],
                [("late", _after(39)), (None, _after(40)), ("never", _after(35))],
                [("back", _after(2)), ("edge", _after(30)), ("unknown", _after(1))]],
}


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_each_unpaid_order_is_reported_once(spark, tmp_path, order):
    for no, part in enumerate(order):
        streams = []
        for name, schema, at in (("lines", LINES, part), ("payouts", PAYOUTS, order[-1 - no])):
            spark.createDataFrame(LANDINGS[name][at], schema).coalesce(1).write.parquet(f"{tmp_path}/{name}/n={no}")
            streams.append(spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{tmp_path}/{name}"))
        overdue_payouts_stream(*streams, f"{tmp_path}/out", f"{tmp_path}/checkpoint").awaitTermination()
    got = sorted(tuple(r) for r in OverdueOrders(f"{tmp_path}/out").read(spark).collect())
    assert got == [("late", _after(0), _after(30)), ("never", _after(0), _after(30))]
    waiting = OverdueOrders(f"{tmp_path}/out").open.read(spark).where("order_id is not null")
    assert {r.order_id for r in waiting.collect()} == {"open", "just"}


def test_a_batch_goes_through_the_state_of_orders_once(spark, tmp_path):
    reads = spark.sparkContext.accumulator(0)

    def read(order):
        reads.add(1)
        return order

    rows = [("late", _after(0), None), ("open", _after(20), None), (None, None, _after(40))]
    changed = spark.createDataFrame(rows, OPEN_SCHEMA).withColumn("order_id", F.udf(read).asNondeterministic()("order_id"))
    orders = OverdueOrders(str(tmp_path))
    orders.add(changed, 0, 30)
    assert [r.order_id for r in orders.read(spark).collect()] == ["late"]
    assert reads.value == len(rows)
