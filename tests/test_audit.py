"""Hand-computed cases for the audit jobs, the hot-order join and strict text parsing."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lapak.functions.cleaning import clean_percentage, parse_timestamp
from lapak.operators import audit, live, settlement
from lapak.plans import live as live_jobs

D = Decimal
LINES = ("order_id string, seller_sku string, product_name string, variation string, quantity long, "
         "settlement_amount decimal(18,2), order_created_utc timestamp_ntz, export_file string, sheet_row long")


def _costs(spark, rows):
    return spark.createDataFrame(rows, "product_name string, unit_cost decimal(18,2)")


def test_cost_catalog_gaps(spark):
    lines = spark.createDataFrame([
        ("1", "s", "Tas  Kecil ", "v", 2, D(10), None, "f", 1), ("2", "s", "Tas  Kecil ", "v", None, None, None, "f", 2),
        ("3", "s", "Topi", "v", 1, D(5), None, "f", 3), ("4", "s", None, "v", 1, D(5), None, "f", 4),
        ("5", "s", "Lain", "v", 1, D(7), None, "f", 5)], LINES)
    costs = _costs(spark, [("tas kecil", D(3)), ("TAS kecil", D(4)), ("Topi", D(1))])
    got = sorted(tuple(r) for r in audit.cost_catalog_gaps(lines, costs).collect())
    assert got == [("Lain", 1, D(7), None, None), ("Tas  Kecil ", 2, D(10), "TAS kecil", D(4))]


def test_monthly_profit_changes(spark):
    jan, mar, apr = (dt.datetime(2024, m, 9) for m in (1, 3, 4))
    lines = spark.createDataFrame([
        ("1", "s", "a", "v", 2, D(10), jan, "f", 1), ("2", "s", "a", "v", 1, D(5), mar, "f", 2),
        ("3", "s", "b", "v", 1, D(8), apr, "f", 3), ("4", "s", "a", None, 1, D(8), apr, "f", 4),
        ("5", "s", "a", "v", 1, D(8), None, "f", 5)], LINES)
    got = audit.monthly_profit_changes(lines, _costs(spark, [("a", D(1))])).orderBy("product_name", "month").collect()
    assert [(r.product_name, r.month.month, r.total_qty, r.profit, r.previous_profit, r.profit_change) for r in got] == [
        ("a", 1, 2, D(8), D(0), D(8)), ("a", 2, 0, D(0), D(8), D(-8)), ("a", 3, 1, D(4), D(0), D(4)),
        ("a", 4, 0, D(0), D(4), D(-4)), ("b", 4, 1, D(8), D(0), D(8))]


def test_payout_reconciliation(spark):
    lines = spark.createDataFrame([("1", "Selesai", "f", 1), ("1", "Selesai", "f", 1), ("1", "Selesai", "f", 2), ("2", "Selesai", "f", 3),
                                   ("3", "selesai", "f", 4), (None, "Selesai", "f", 5)],
                                  "order_id string, order_status string, export_file string, sheet_row long")
    paid = spark.createDataFrame([("1", D(5), "g", 2), ("1", None, "f", 9), ("1", D(-2), "h", 1), ("1", D(-2), "h", 1), ("3", D(4), "g", 3)],
                                 "order_adjustment_id string, settlement_amount decimal(18,2), export_file string, sheet_row long")
    got = sorted(tuple(r) for r in audit.payout_reconciliation(lines, paid).collect())
    assert got == [("1", "matched", 2, 3, None, D(3)), ("2", "unpaid", 1, 0, None, D(0)), ("3", "no completed order", 0, 1, D(4), D(0))]


def test_a_hot_order_is_split(spark):
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        hot = F.when(F.col("id") % 4 > 0, "hot").otherwise(F.col("id").cast("string"))
        lines = spark.range(0, 60_000, 1, 8).select(
            hot.alias("order_id"), F.lit("Selesai").alias("order_status"), F.sha2(F.col("id").cast("string"), 256).alias("seller_sku"),
            F.lit("p").alias("product_name"), F.lit("v").alias("variation"), F.lit(1).cast("long").alias("quantity"),
            F.lit("f").alias("export_file"), F.col("id").alias("sheet_row"))
        paid = lines.select("order_id").distinct().select(
            F.col("order_id").alias("order_adjustment_id"), F.lit(1).cast("decimal(18,2)").alias("settlement_amount"),
            F.lit(None).cast("timestamp_ntz").alias("order_created_utc"), F.lit("g").alias("export_file"), F.lit(1).cast("long").alias("sheet_row"))
        joined = settlement.settled_lines(lines, paid)
        assert len(joined.collect()) == 60_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


@pytest.mark.parametrize(("text", "value"), [("12,5%", 12.5), (" 12.5 ", 0.0), ("12.5\n", 0.0), ("12,5 %", 0.0)])
def test_rates_take_the_whole_text(spark, text, value):
    assert spark.createDataFrame([(text,)], "t string").select(clean_percentage(F.col("t"))).first()[0] == value


def test_times_take_the_whole_text(spark):
    df = spark.createDataFrame([("2024-01-01 00:00:00\n",), ("2024-01-01 00:00:00",)], "t string")
    assert [r[0] for r in df.select(parse_timestamp(F.col("t"))).collect()] == [None, dt.datetime(2024, 1, 1)]


def test_exports_with_required_columns_only(spark):
    rows = [(f"c{i % 3}", str(100 * i), str(10 + i), str(i), "live_202401_00001.xlsx", i + 4) for i in range(12)]
    raw = spark.createDataFrame(rows, "creator string, gmv string, viewers string, live_orders string, export_file string, sheet_row long")
    sessions = live_jobs.sessions_of(raw).cache()
    for job in (live.scored_sessions, live.live_overview, live.live_daily_trend, live.top_creators, live.live_audience_kpis,
                live.live_product_kpis, live.live_metric_histogram, live.low_performers, live.creator_leaderboard):
        job(sessions).collect()
    assert {r.engagement_rate for r in sessions.collect()} == {0.0}
