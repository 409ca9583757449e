"""Completed orders that weren't paid in time, as order and settlement exports land.

Spark keeps each order's time and first payout as a streaming aggregation. An
order that is neither paid nor due yet waits in a small table of open orders.
The newest payout of all is the clock: once it passes an order's deadline, the
order is reported and stops waiting. Each batch thus touches only the orders
that it changes and those that wait.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lapak.functions.cleaning import parse_timestamp
from lapak.operators.settlement import completed_orders
from lapak.streaming.tables import ChangeLog, KeyedSnapshots

OPEN_SCHEMA = "order_id string, placed_at timestamp_ntz, paid_at timestamp_ntz"
REPORT_SCHEMA = "order_id string, placed_at timestamp_ntz, deadline timestamp_ntz, overdue boolean"


def _orders(lines: DataFrame, settlements: DataFrame) -> DataFrame:
    """Each order's earliest time and first payout. The row without an order has the newest payout of all."""
    none = F.lit(None).cast("timestamp_ntz")
    placed = completed_orders(lines).select("order_id", parse_timestamp(F.col("created_time")).alias("placed_at"),
                                            none.alias("paid_at"), none.alias("newest"))
    paid = settlements.select(F.explode(F.array("order_adjustment_id", F.lit(None))).alias("order_id"), none.alias("placed_at"),
                              F.col("settled_time").alias("paid_at"), F.col("settled_time").alias("newest"))
    events = placed.where("placed_at is not null").unionByName(paid)
    return events.groupBy("order_id").agg(F.min("placed_at").alias("placed_at"), F.min("paid_at").alias("first"), F.max("newest").alias("newest")).select(
        "order_id", "placed_at", F.when(F.col("order_id").isNull(), F.col("newest")).otherwise(F.col("first")).alias("paid_at"))


class OverdueOrders:
    """The open orders and the reports under one folder."""

    def __init__(self, path: str) -> None:
        self.changed = ChangeLog(f"{path.rstrip('/')}/changed", ("order_id",), OPEN_SCHEMA)
        self.open = KeyedSnapshots(f"{path.rstrip('/')}/open", ("order_id",), OPEN_SCHEMA)
        self.reports = ChangeLog(f"{path.rstrip('/')}/reports", ("order_id",), REPORT_SCHEMA)

    def add(self, changed: DataFrame, batch_id: int, days: float) -> None:
        """Take in a batch's changed orders. A replayed batch starts from the same open orders as at first."""
        spark = changed.sparkSession
        # they are read several times, and each time would go through the state of all orders
        self.changed.append(changed, batch_id)
        changed = self.changed.rows(spark, batch_id, batch_id)
        waiting = self.open.read(spark, before=batch_id)
        same = F.col("w.order_id").eqNullSafe(F.col("c.order_id"))
        rows = changed.unionByName(waiting.alias("w").join(changed.select("order_id").alias("c"), same, "left_anti"))
        newest = rows.where("order_id is null").agg(F.max("paid_at").alias("newest"))
        deadline = F.col("placed_at") + F.expr(f"interval '1' second * {float(days) * 86400}")
        judged = rows.crossJoin(F.broadcast(newest)).withColumn("deadline", deadline).withColumns({
            "due": F.coalesce(F.col("deadline") < F.col("newest"), F.lit(False)),
            "overdue": F.coalesce(F.col("paid_at") > F.col("deadline"), F.lit(True))})
        # a payout in time can land after its order was reported, and withdraws it
        self.reports.append(judged.where("order_id is not null and due").select("order_id", "placed_at", "deadline", "overdue"), batch_id)
        still = "order_id is null or (placed_at is not null and not due and overdue)"
        self.open.replace(judged.where(still).select("order_id", "placed_at", "paid_at"), batch_id)
        self.changed.drop_written(spark, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """Every order that got no payout in time, once."""
        return self.reports.read(spark).where("overdue").drop("overdue")


def overdue_payouts_stream(lines: DataFrame, settlements: DataFrame, out: str, checkpoint: str, days: float = 30,
                           available_now: bool = True) -> StreamingQuery:
    """Start the stream that reports completed orders without a payout within ``days`` days.

    Any settlement row of an order counts as its payout, whatever its type and
    amount. An order is due once a payout of any order is newer than its deadline. Exports may
    land in any order.
    """
    table = OverdueOrders(out)
    writer = (_orders(lines, settlements).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(lambda batch, batch_id: table.add(batch, batch_id, days)))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()
