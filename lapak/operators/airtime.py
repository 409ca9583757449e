"""Live broadcasts in time: the orders placed while they ran, and series of broadcasts.

Orders and broadcasts are never joined with each other, since many broadcasts
run at once and every order would meet all of them. Instead the moments at
which anything starts, ends or is ordered form one time line with running
totals, and a broadcast takes the difference between its two ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapak.functions.ordering import ranked

# Shares are summed as decimals, so that a difference of large totals stays exact.
_SHARE = "decimal(38,15)"


def ends_at(start: str = "started_at_ts", minutes: str = "duration_minutes") -> Column:
    """When a broadcast ends."""
    return F.expr(f"{start} + {minutes} * interval '1' minute")


def placed_orders(dated_lines: DataFrame) -> DataFrame:
    """Each order with its earliest readable time, ``placed_at``; orders without one are left out."""
    return (dated_lines.where("order_id is not null and created_ts is not null")
            .groupBy("order_id").agg(F.min("created_ts").alias("placed_at")))


def orders_during_broadcasts(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """The orders placed while each broadcast was on air.

    ``orders_on_air`` counts them. ``order_share`` splits each order evenly
    between the broadcasts on air at that moment, so the shares add up to the
    orders placed during any broadcast. A broadcast is on air from its start up to,
    but not including, its end; without a duration it never is.
    """
    runs = sessions.where("started_at_ts is not null").withColumn("_end", ends_at())
    aired = runs.where("duration_minutes > 0")
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    moments = (orders.select(F.col("placed_at").alias("at"), one.alias("orders"), zero.alias("change"))
               .union(aired.select("started_at_ts", zero, one)).union(aired.select("_end", zero, -one))
               .groupBy("at").agg(F.sum("orders").alias("orders"), F.sum("change").alias("change")))
    on_air = ranked(moments, [F.col("at")], running={"on_air": F.col("change")})
    during = F.when(F.col("on_air") > 0, F.col("orders")).otherwise(zero)
    share = during.cast(_SHARE) / F.greatest("on_air", one)
    line = ranked(on_air.drop("position"), [F.col("at")], running={"orders_upto": during, "share_upto": share.cast(_SHARE)})
    # totals before each moment, so that the start counts and the end doesn't
    before = line.select("at", (F.col("orders_upto") - during).alias("orders"), (F.col("share_upto") - share.cast(_SHARE)).alias("share"))

    def totals(name: str) -> DataFrame:
        return before.select(*[F.col(c).alias(f"_{name}_{c}") for c in before.columns])

    # without a duration, neither end finds a moment of its own that matters
    found = (runs.join(totals("from"), F.col("started_at_ts") == F.col("_from_at"), "left")
             .join(totals("to"), F.col("_end") == F.col("_to_at"), "left"))
    gained = {c: F.when(F.col("duration_minutes") > 0, F.col(f"_to_{c}") - F.col(f"_from_{c}")).otherwise(F.lit(0)) for c in ("orders", "share")}
    return found.select("export_file", "sheet_row", "creator", "started_at_ts", "duration_minutes", "live_orders",
                        gained["orders"].cast("long").alias("orders_on_air"), gained["share"].cast("double").alias("order_share"))


def _merged(runs: DataFrame, keys: list[str], pause: float) -> DataFrame:
    """Join runs of the same keys that overlap or stand at most ``pause`` minutes apart."""
    # session windows of equal start and end don't touch, so the gap is longer by the least unit of time
    length = F.expr("timestampdiff(microsecond, series_start, series_end)") + int(pause * 60_000_000) + 1
    gap = F.make_interval(secs=(length.cast("decimal(24,6)") / 1_000_000).cast("decimal(18,6)"))
    return (runs.groupBy(*keys, F.session_window("series_start", gap)).agg(
        F.min("series_start").alias("series_start"), F.max("series_end").alias("series_end"),
        *[F.sum(c).alias(c) for c in ("session_count", "gmv_sum", "viewers_sum", "orders_sum")]).drop("session_window"))


def broadcast_series(sessions: DataFrame, pause: float = 30) -> DataFrame:
    """A creator's broadcasts joined into series, with the totals of each.

    A broadcast belongs to a series if it starts at most ``pause`` minutes after the
    latest end in it so far. Broadcasts are joined within each day first, so
    that a creator with very many is shared out by day, and then across days.
    """
    runs = sessions.where("started_at_ts is not null").select(
        "creator", F.col("started_at_ts").alias("series_start"), ends_at().alias("series_end"), F.lit(1).cast("long").alias("session_count"),
        F.col("gmv").alias("gmv_sum"), F.col("viewers").alias("viewers_sum"), F.col("live_orders").alias("orders_sum"))
    daily = _merged(runs.withColumn("_day", F.to_date("series_start")), ["creator", "_day"], pause)
    return _merged(daily.drop("_day"), ["creator"], pause).select("creator", "series_start", "series_end", "session_count", "gmv_sum", "viewers_sum", "orders_sum")
