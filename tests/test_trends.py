"""Subtotals, unusual days and distinct counts over periods. All sales are invented."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from lapak.operators import trends
from tests.builders import COSTS_SCHEMA
from tests.test_cost_history import LINES

DAY = datetime(2024, 1, 10, 12)


def _lines(spark, rows):
    """Lines from (order, sku, name, variation, quantity, days after DAY or None)."""
    return spark.createDataFrame([(o, s, n, v, q, Decimal(10), None if d is None else DAY + timedelta(days=d), "f", i)
                                  for i, (o, s, n, v, q, d) in enumerate(rows)], LINES)


def test_a_null_key_is_no_subtotal(spark):
    lines = _lines(spark, [("1", "s", "n", "v", 2, 0), ("1", "s", "n", None, 1, 0), ("2", None, "n", "v", None, None), ("3", "s", None, None, 4, 40)])
    costs = spark.createDataFrame([("n", Decimal(3))], COSTS_SCHEMA)
    rows = trends.profit_subtotals(lines, costs).collect()
    by_level = {level: [r for r in rows if r.level == level] for level in trends.LEVELS}
    assert [len(v) for v in by_level.values()] == [1, 2, 3, 4, 4]
    everything = by_level["all"][0]
    assert everything[5:] == (3, 7, 40, 9, 31)
    for level in by_level.values():
        assert all(sum(r[c] for r in level) == everything[c] for c in ("total_qty", "revenue", "total_cost", "profit"))
    assert {(r.seller_sku, r.total_orders) for r in by_level["sku"]} == {("s", 2), (None, 1)}
    assert {r.month for r in by_level["month"]} == {date(2024, 1, 1), date(2024, 2, 1), None}
    assert trends.profit_subtotals(lines.limit(0), costs).count() == 0


def test_an_order_counts_once_for_each_subtotal(spark, capsys):
    lines = _lines(spark, [("1", "s", "n", "v", 1, 0), ("1", "s", "n", "v", 1, 0), ("1", "s", "n", "w", 1, 0), ("1", "s", "m", "v", 1, 0),
                           ("1", "t", "n", "v", 1, 40), ("2", "s", "n", "v", 1, 0), ("2", None, "n", "v", 1, 0)])
    totals = trends.profit_subtotals(lines, spark.createDataFrame([], COSTS_SCHEMA))
    got = {(r.level, r.seller_sku, r.product_name, r.variation): r.total_orders for r in totals.where("level <> 'month'").collect()}
    assert got[("all", None, None, None)] == 2
    assert (got[("sku", "s", None, None)], got[("sku", "t", None, None)], got[("sku", None, None, None)]) == (2, 1, 1)
    assert (got[("product", "s", "n", None)], got[("product", "s", "m", None)], got[("variation", "s", "n", "v")]) == (2, 1, 2)
    # order numbers aren't repeated for each level
    totals.explain()
    expands = [line for line in capsys.readouterr().out.splitlines() if "Expand" in line]
    assert expands and not any("order_id" in line for line in expands)


def _outliers(spark, quantities, last=None):
    rows = [(str(d), "s", "n", "v", q, d) for d, q in quantities.items()]
    rows += [("x", "s", "other", "v", 1, last)] if last is not None else []
    return {((r.sales_date - DAY.date()).days, r.quantity, r.usual_quantity, r.deviation)
            for r in trends.product_sales_outliers(_lines(spark, rows)).collect() if r.product_name == "n"}


def test_unusual_days_stand_out_from_28_before(spark):
    steady = dict.fromkeys(range(28), 5)
    assert _outliers(spark, {**steady, 28: 8}) == set()  # exactly 3 over
    assert _outliers(spark, {**steady, 28: 9}) == {(28, 9, 5.0, 4.0)}
    assert _outliers(spark, {**steady, 27: 500}) == set()  # within the first 28 days
    # a day without sales is judged too, if any product sold later
    assert _outliers(spark, steady) == set()
    assert (28, 0, 5.0, -5.0) in _outliers(spark, steady, last=30)
    assert _outliers(spark, {0: 1, 100: 4}, last=200) == {(100, 4, 0.0, 4.0)}


def test_ranges_count_each_order_once(spark):
    rows = [(f"o{i % 900}", "s", f"n{i % 40}" if i % 7 else None, "v", 1, i % 30) for i in range(3000)]
    lines = _lines(spark, rows)
    daily = trends.daily_distincts(lines.union(lines))
    ranges = [(date(2024, 1, 10), date(2024, 1, 10)), (date(2024, 1, 12), date(2024, 1, 25)), (date(2023, 1, 1), date(2025, 1, 1)),
              (date(2020, 1, 1), date(2020, 2, 1)), (date(2020, 1, 1), date(2020, 2, 1))]
    got = {(r.start_date, r.end_date): (r.order_count, r.product_count) for r in trends.distinct_in_ranges(daily, ranges).collect()}
    assert len(got) == 4 and got[ranges[3]] == (0, 0)
    for (start, end), counts in got.items():
        inside = [r for r in rows if start <= (DAY + timedelta(days=r[5])).date() <= end]
        for count, exact in zip(counts, (len({r[0] for r in inside}), len({r[2] for r in inside} - {None})), strict=True):
            assert abs(count - exact) <= max(1, 0.05 * exact)
    default = trends.distinct_in_ranges(daily)
    assert default.count() == 30 and default.where(F.date_diff("end_date", "start_date") != 27).count() == 0
