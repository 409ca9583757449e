"""Incremental daily live-selling trend as live export rows land.

Each arriving row is cleaned on its own (every cleaning rule is row-local),
repeated places are dropped by a streaming deduplication on
(export_file, sheet_row), and a streaming aggregation keeps per-day totals.
Changed days are merged into a keyed snapshot table per micro-batch, so rows
for old dates arriving late update their day, and a restart from the
checkpoint neither loses nor double-counts rows. Scores are not part of this
job: they need the whole export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lapak.operators.live import clean_live_sessions
from lapak.streaming.tables import KeyedSnapshots

LIVE_SESSIONS_SCHEMA = ", ".join(
    ["creator_id string", "creator string", "nickname string", "started_at string", "duration_text string"]
    + [f"{c} string" for c in ("gmv_gross", "products_added", "products_sold", "orders_created", "live_orders",
                               "units_sold", "buyers", "avg_price", "click_order_rate", "gmv", "viewers",
                               "views", "avg_watch_time", "comments", "shares", "likes", "new_followers",
                               "product_views", "product_clicks", "ctr")]
    + ["export_file string", "sheet_row bigint"])
DAILY_TREND_SCHEMA = ("live_date date, session_count bigint, gmv_sum double, viewers_sum double, "
                      "orders_sum double")


def read_live_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LIVE_SESSIONS_SCHEMA).option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def live_daily_trend_stream(raw: DataFrame, out: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Start the stream keeping per-day session count and GMV, viewer and order sums under ``out``."""
    clean = clean_live_sessions(raw, deduplicate=False).dropDuplicates(["export_file", "sheet_row"])
    daily = (clean.where(F.col("started_at_ts").isNotNull())
             .groupBy(F.to_date("started_at_ts").alias("live_date"))
             .agg(F.count(F.lit(1)).cast("long").alias("session_count"),
                  F.coalesce(F.sum("gmv"), F.lit(0.0)).alias("gmv_sum"),
                  F.coalesce(F.sum("viewers"), F.lit(0.0)).alias("viewers_sum"),
                  F.coalesce(F.sum("live_orders"), F.lit(0.0)).alias("orders_sum")))
    table = KeyedSnapshots(out, ("live_date",), DAILY_TREND_SCHEMA)
    writer = (daily.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: table.merge(df, bid)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_live_daily_trend(spark: SparkSession, out: str) -> DataFrame:
    return KeyedSnapshots(out, ("live_date",), DAILY_TREND_SCHEMA).read(spark)
