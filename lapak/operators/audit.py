"""Checks on what the profit report leaves out or takes for granted: products
without a cost, lines and payouts that don't meet, how profit moved from month
to month, and what is bought together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapak.functions.joins import splittable_join
from lapak.functions.numbers import MONEY
from lapak.functions.ordering import FILE_ORDER
from lapak.operators.profit import PRODUCT_KEYS, attach_unit_cost
from lapak.operators.settlement import COMPLETED_STATUS, completed_orders, first_settlement
from lapak.session import written


def _sum(column: str, kind: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast(kind).alias(column)


def _plain(name: Column) -> Column:
    """A product name without differences of case and spacing."""
    return F.trim(F.regexp_replace(F.lower(name), " +", " "))


def cost_catalog_gaps(lines: DataFrame, costs: DataFrame) -> DataFrame:
    """Sold products without a catalog entry, with the entry probably meant.

    The suggestion is the first entry, in binary order, that differs from the
    product's name only by case and spaces.
    """
    sold = (lines.where(F.col("product_name").isNotNull()).groupBy("product_name")
            .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("total_qty"),
                 F.coalesce(F.sum("settlement_amount"), F.lit(0)).cast(MONEY).alias("revenue")))
    gaps = sold.join(costs.select("product_name"), "product_name", "left_anti")
    meant = (costs.groupBy(_plain(F.col("product_name")).alias("_plain"))
             .agg(F.min(F.struct("product_name", F.col("unit_cost").cast("decimal(18,2)").alias("unit_cost"))).alias("_meant")))
    return gaps.withColumn("_plain", _plain(F.col("product_name"))).join(meant, "_plain", "left").select(
        "product_name", "total_qty", "revenue", F.col("_meant.product_name").alias("suggested_name"),
        F.col("_meant.unit_cost").alias("suggested_cost"))


def monthly_profit_changes(lines: DataFrame, costs: DataFrame) -> DataFrame:
    """Each product's profit by month and its change from the month before.

    A product also has a row for the month after its last sale, so that a
    product which stops selling shows its loss of profit, but not after the
    last month of the data. Lines without an order time or product key are
    left out.
    """
    month = F.trunc(F.col("order_created_utc").cast("date"), "month")
    whole = F.col("order_created_utc").isNotNull()
    for key in PRODUCT_KEYS:
        whole = whole & F.col(key).isNotNull()
    keys = [*PRODUCT_KEYS, "month"]
    sold = lines.where(whole).withColumn("month", month).groupBy(*keys).agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("total_qty"),
        F.coalesce(F.sum("settlement_amount"), F.lit(0)).cast(MONEY).alias("revenue"))
    profit = (F.col("revenue") - (F.col("total_qty") * F.col("unit_cost")).cast(MONEY)).cast(MONEY)
    sold = attach_unit_cost(sold, costs).select(*keys, "total_qty", "revenue", profit.alias("profit"))
    none = F.lit(0).cast(MONEY)
    after = sold.select(*PRODUCT_KEYS, F.add_months("month", 1).alias("month"), F.lit(0).cast("long").alias("total_qty"),
                        none.alias("revenue"), none.alias("profit"), F.col("profit").alias("previous_profit"))
    both = sold.withColumn("previous_profit", none).unionByName(after).groupBy(*keys).agg(
        _sum("total_qty", "long"), *[_sum(c, MONEY) for c in ("revenue", "profit", "previous_profit")])
    last = F.broadcast(sold.agg(F.max("month").alias("_last")))
    return both.join(last, F.col("month") <= F.col("_last")).drop("_last").withColumn(
        "profit_change", (F.col("profit") - F.col("previous_profit")).cast(MONEY))


def payout_reconciliation(order_lines: DataFrame, settlements: DataFrame) -> DataFrame:
    """Every order number with its completed lines, its payout rows, the first
    amount (which the profit report counts) and the sum of all later ones.
    Rows landed twice at the same place count once."""
    place = F.struct(*FILE_ORDER)
    lines = (completed_orders(order_lines).select("order_id", *FILE_ORDER).distinct()
             .groupBy("order_id").agg(F.count(F.lit(1)).alias("line_count")))
    rows = settlements.where(F.col("order_adjustment_id").isNotNull()).select(
        F.col("order_adjustment_id").alias("order_id"), "settlement_amount", *FILE_ORDER).distinct()
    paid = rows.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("settlement_count"), F.sum("settlement_amount").alias("_all"),
        F.min(F.struct(place.alias("place"), "settlement_amount")).alias("_first"))
    both = lines.join(paid, "order_id", "full_outer")
    first = F.col("_first.settlement_amount")
    later = F.coalesce(F.col("_all"), F.lit(0)) - F.coalesce(first, F.lit(0))
    state = (F.when(F.col("line_count").isNull(), "no completed order")
             .when(F.col("settlement_count").isNull(), "unpaid").otherwise("matched"))
    return both.select("order_id", state.alias("state"), F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"),
                       F.coalesce("settlement_count", F.lit(0)).cast("long").alias("settlement_count"),
                       first.cast("decimal(18,2)").alias("first_amount"), later.cast(MONEY).alias("later_amount"))


def segment_sessions(sessions: DataFrame, segments: DataFrame) -> DataFrame:
    """Each session with its creator's segment; null where there are no segments."""
    return splittable_join(sessions, segments.select("creator", "segment_id", "segment_name"), ["creator"], "left")


def excluded_lines(order_lines: DataFrame, settlements: DataFrame) -> DataFrame:
    """Completed order lines that no row of the product profit counts, with the first reason.

    ``status``: the order status differs from the exact text by case or outer
    spaces. ``order number``: there is none. ``settlement``: no settlement
    names the order. ``product``: SKU, name or variation is missing. The amount is
    that of the order's first settlement, whatever the reason.
    """
    meant = F.lower(F.trim("order_status")) == COMPLETED_STATUS.lower()
    columns = ("order_id", "order_status", *PRODUCT_KEYS, "quantity")
    lines = order_lines.where(meant).select(*FILE_ORDER, *columns).distinct()
    first = first_settlement(settlements, ("settlement_amount",)).select(
        F.col("order_adjustment_id").alias("order_id"), "settlement_amount", F.lit(True).alias("_settled"))
    reason = (F.when(F.col("order_status") != COMPLETED_STATUS, "status").when(F.col("order_id").isNull(), "order number")
              .when(F.col("_settled").isNull(), "settlement")
              .when(F.greatest(*[F.col(key).isNull() for key in PRODUCT_KEYS]), "product"))
    return (splittable_join(lines, first, ["order_id"], "left", null_safe=False).withColumn("reason", reason)
            .where("reason is not null").select(*FILE_ORDER, *columns, "settlement_amount", "reason"))


def products_bought_together(order_lines: DataFrame) -> DataFrame:
    """How many completed orders hold each two products, and how that compares with chance.

    ``lift`` is the number of such orders over the number expected if products were bought
    independently of each other; above 1 they attract each other.
    """
    baskets = written(completed_orders(order_lines).where("product_name is not null").select("order_id", "product_name").distinct(), "baskets")
    pairs = splittable_join(baskets.withColumnRenamed("product_name", "product_a"), baskets.withColumnRenamed("product_name", "product_b"),
                            ["order_id"]).where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("pair_orders"))
    sold = baskets.groupBy("product_name").agg(F.count(F.lit(1)).alias("orders"))
    for side in ("a", "b"):
        pairs = pairs.join(sold.select(F.col("product_name").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")), f"product_{side}")
    orders = F.broadcast(baskets.agg(F.count_distinct("order_id").alias("_n")))
    lift = F.col("pair_orders").cast("double") * F.col("_n") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.crossJoin(orders).select("product_a", "product_b", "pair_orders", "orders_a", "orders_b", lift.alias("lift"))
