"""Table-level helpers: schema normalisation, cleaners, order-time columns,
first lines per order, cost edits and product order counts. All rows are invented."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lapak.operators import live, profit, settlement
from lapak.sources.workbooks import LIVE_EXPORT
from tests.builders import golden_profit_tables


def test_normalize_schema(spark):
    df = spark.createDataFrame([("a", "1", "2", "3", "x")], ["Kreator ", " gmv", "Penonton", "Pesanan SKU (LIVE)", "Lain"])
    out = live.normalize_schema(df, dict(LIVE_EXPORT.columns), live.REQUIRED_COLUMNS)
    assert out.columns == ["creator", "gmv", "viewers", "live_orders", "Lain"]
    with pytest.raises(live.MissingColumnsError) as err:
        live.normalize_schema(df.drop("Penonton"), dict(LIVE_EXPORT.columns), live.REQUIRED_COLUMNS)
    assert err.value.missing == ["viewers"]


def test_cleaners_and_fill(spark):
    df = spark.createDataFrame([("a", "Rp 1.500", "12,5%", "1h 5m", "2024/07/01 10:00", None)],
                               "creator string, gmv string, ctr string, duration_text string, started_at string, "
                               "likes double")
    out = live.clean_timestamps(live.clean_durations(live.clean_percentages(
        live.clean_numeric_columns(df, ["gmv"]), ["ctr"])))
    row = live.fill_missing_metrics(out).first()
    assert (row.gmv, row.ctr, row.duration_minutes, row.likes) == (1.5, 12.5, 65, 0.0)
    assert row.started_at_ts == datetime(2024, 7, 1, 10, 0)
    assert live.drop_blank_sessions(spark.createDataFrame([(None,), ("b",)], "creator string")).count() == 1


def test_order_time_column_and_dates(spark):
    assert settlement.order_time_column(["Date", "Order Date", "Created time"]) == "Date"
    assert settlement.order_time_column(["order creation time"]) is None
    df = spark.createDataFrame([("1", "2024-07-01 10:00:00"), ("2", "01/07/2024 10:00")],
                               ["order_id", "Order Creation Time"])
    rows = settlement.resolve_order_date(df).orderBy("order_id").collect()
    assert rows[0].order_ts == datetime(2024, 7, 1, 10) and rows[1].order_ts is None
    assert settlement.resolve_order_date(df.drop("Order Creation Time")).first().order_date is None


def test_unique_orders_keeps_first_line(spark):
    lines, _, _ = golden_profit_tables(spark)
    first = {r.order_id: r.sheet_row for r in settlement.unique_orders(lines).collect()}
    assert first["O1"] == 3 and len(first) == 10


def test_product_orders_option(spark):
    lines, pays, catalog = golden_profit_tables(spark)
    settled = settlement.settled_lines(lines, pays)
    rows = {(r.seller_sku, r.product_name, r.variation): r.total_orders
            for r in profit.product_profit(settled, catalog, with_orders=True).collect()}
    assert rows[("A", "Wallet", "Black")] == 2


def test_warnings_come_from_the_query_itself(spark, caplog):
    import time
    import logging
    from lapak.functions.observe import warn_on
    df = spark.range(5).where("id > 10")
    with caplog.at_level(logging.WARNING, logger="lapak"):
        observed = warn_on(df, {"empty": (F.count(F.lit(1)) == 0, "nothing matched (made-up check)"),
                                "never": (F.count(F.lit(1)) < 0, "never logged")})
        assert observed.collect() == []
        for _ in range(50):
            if "nothing matched" in caplog.text:
                break
            time.sleep(0.1)
    assert "nothing matched (made-up check)" in caplog.text and "never logged" not in caplog.text


def test_split_sku_cost_and_session_rates(spark):
    lines, pays, catalog = golden_profit_tables(spark)
    settled = settlement.settled_lines(lines, pays)
    unit = {r.seller_sku: r.unit_cost for r in profit.sku_unit_cost(settled, catalog).collect()}
    assert unit == {"A": Decimal(16000), "B": Decimal(35000), "C": Decimal(4000), "D": Decimal(0)}
    split = profit.profit_split(spark.createDataFrame([(Decimal(-1000),)], "profit decimal(38,2)")).first()
    assert (split.share_60, split.share_40) == (-600.0, -400.0)
    rows = spark.createDataFrame([(30.0, 0, 4.0, 0.0), (45.0, 90, 2.0, 8.0)],
                                 "avg_watch_time double, duration_minutes long, products_sold double, "
                                 "products_added double")
    got = [(r.retention_rate, r.product_conversion)
           for r in live.product_conversion(live.retention_rate(rows)).collect()]
    assert got == [(0.0, 0.0), (50.0, 25.0)]
    hist = live.metric_histogram(spark.createDataFrame([(float(i),) for i in range(40)], "x double"), "x").collect()
    assert len(hist) == 20 and all(r.row_count == 2 for r in hist)


def test_order_date_from_a_timestamp_column(spark):
    df = spark.createDataFrame([("1", datetime(2024, 7, 1, 23, 30)), ("2", None)],
                               "order_id string, `Order created time(UTC)` timestamp_ntz")
    rows = settlement.resolve_order_date(df).orderBy("order_id").collect()
    assert rows[0].order_ts == datetime(2024, 7, 1, 23, 30) and str(rows[0].order_date) == "2024-07-01"
    assert rows[1].order_ts is None and rows[1].order_date is None
