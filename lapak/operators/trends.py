"""Sales over time: subtotals by month, unusual days, and distinct counts over periods."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapak.functions.numbers import MONEY
from lapak.operators.profit import attach_unit_cost

# From the whole business down; each level adds one key.
LEVELS = {"all": None, "sku": "seller_sku", "product": "product_name", "variation": "variation", "month": "month"}
# Days that a day's sales are compared with.
USUAL_DAYS = 28
# Of a sketch's 2 ^ 14 places; its counts are within 5 % with near certainty.
SKETCH_SIZE = 14


def profit_subtotals(lines: DataFrame, costs: DataFrame) -> DataFrame:
    """Profit at five levels in one table: all, SKU, product, variation and month.

    ``level`` tells a subtotal from a group whose key is null. Lines are first
    added up for each order and product. An order's rows are then sorted by these keys, and it
    counts for a group on its first row there. So orders are added up like money, and no
    task keeps order numbers to tell them apart at each level.
    """
    keys = [k for k in LEVELS.values() if k]
    by_order = lines.withColumn("month", F.trunc("order_created_utc", "month")).groupBy(*keys, "order_id").agg(
        F.sum("quantity").alias("qty"), F.sum("settlement_amount").cast(MONEY).alias("amount"))
    costed = attach_unit_cost(by_order, costs).withColumn("cost", F.col("qty") * F.col("unit_cost"))
    in_order = Window.partitionBy("order_id").orderBy(*keys)
    costed = costed.withColumn("_before", F.lag(F.struct(*keys)).over(in_order))
    new = [F.col("_before").isNull()]
    for k in keys:
        new.append(new[-1] | ~F.col(k).eqNullSafe(F.col(f"_before.{k}")))
    counted = [f"_orders{n}" for n in range(len(LEVELS))]
    costed = costed.withColumns({c: (F.col("order_id").isNotNull() & first).cast("long") for c, first in zip(counted, new, strict=True)}).drop("_before", "order_id")
    sets = [[F.col(k) for k in keys[:n]] for n in range(len(keys) + 1)]
    # each key that a level lacks sets one bit of the grouping number, the last key the lowest
    level = F.create_map(*[F.lit(x) for n, name in enumerate(LEVELS) for x in ((1 << len(keys) - n) - 1, name)])
    totals = costed.groupingSets(sets, *keys).agg(
        F.grouping_id().cast("int").alias("_set"), *[F.sum(c).alias(c) for c in counted], F.coalesce(F.sum("qty"), F.lit(0)).cast("long").alias("total_qty"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("revenue"), F.coalesce(F.sum("cost"), F.lit(0)).cast(MONEY).alias("total_cost"))
    orders = F.create_map(*[x for n, c in enumerate(counted) for x in (F.lit((1 << len(keys) - n) - 1), F.col(c))])
    return totals.select(level[F.col("_set")].alias("level"), *keys, orders[F.col("_set")].alias("total_orders"), "total_qty", "revenue", "total_cost",
                         (F.col("revenue") - F.col("total_cost")).cast(MONEY).alias("profit"))


def product_sales_outliers(lines: DataFrame, limit: float = 3.0) -> DataFrame:
    """Days on which a product sold far more or less than in the 28 days before.

    ``deviation`` is the distance from their mean in standard deviations, but at
    least 1 unit each. Days without sales count as 0, in the mean and as days to be
    judged. A product's first 28 days, and days after the last with any
    sales at all, aren't judged.
    """
    sold = lines.where("product_name is not null and order_created_utc is not null").groupBy(
        "product_name", F.to_date("order_created_utc").alias("day")).agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("quantity"))
    last = sold.agg(F.max("day").alias("_last"))
    days = Window.partitionBy("product_name").orderBy("day")
    # after a day with sales come those without, as long as their 28 days before hold any
    until = F.least(F.coalesce(F.date_sub(F.lead("day").over(days), 1), "_last"), F.date_add("day", USUAL_DAYS), "_last")
    every = (sold.crossJoin(F.broadcast(last)).withColumn("_first", F.min("day").over(days)).withColumn("_until", until)
             .select("product_name", "_first", "quantity", F.posexplode(F.sequence("day", "_until")).alias("_after", "sales_date"))
             .withColumn("quantity", F.when(F.col("_after") == 0, F.col("quantity")).otherwise(F.lit(0)).cast("long")))
    before = (Window.partitionBy("product_name").orderBy(F.unix_date("sales_date")).rangeBetween(-USUAL_DAYS, -1))
    total, squares = F.coalesce(F.sum("quantity").over(before), F.lit(0)), F.coalesce(
        F.sum(F.col("quantity").cast("decimal(19,0)") * F.col("quantity")).over(before), F.lit(0))
    judged = every.withColumns({"_total": total, "_squares": squares}).where(F.col("sales_date") >= F.date_add("_first", USUAL_DAYS))
    # whole numbers until the root, so that equal days have no deviation at all
    spread = F.sqrt((USUAL_DAYS * F.col("_squares") - F.col("_total").cast("decimal(19,0)") * F.col("_total")).cast("double")) / USUAL_DAYS
    usual = F.col("_total") / F.lit(float(USUAL_DAYS))
    deviation = F.round((F.col("quantity") - usual) / F.greatest(spread, F.lit(1.0)), 6)
    return judged.select("product_name", "sales_date", "quantity", usual.alias("usual_quantity"), deviation.alias("deviation")).where(F.abs("deviation") > limit)


def daily_distincts(lines: DataFrame) -> DataFrame:
    """A row for each day with lines: sketches of its orders and of its products."""
    return lines.where("order_created_utc is not null").groupBy(F.to_date("order_created_utc").alias("sales_date")).agg(
        F.hll_sketch_agg("order_id", SKETCH_SIZE).alias("orders"), F.hll_sketch_agg("product_name", SKETCH_SIZE).alias("products"))


def distinct_in_ranges(daily: DataFrame, ranges: Sequence[tuple[date, date]] | None = None) -> DataFrame:
    """Distinct orders and products in ranges of days, from ``daily_distincts`` alone.

    Both dates of a range are inclusive. By default there is a range for each day
    with lines, the 28 days that end on it. Counts are estimates, within 5 %.
    """
    if ranges is None:
        wanted = daily.select(F.date_sub("sales_date", USUAL_DAYS - 1).alias("start_date"), F.col("sales_date").alias("end_date"))
    else:
        wanted = daily.sparkSession.createDataFrame(list(ranges), "start_date date, end_date date").distinct()
    days = wanted.where("start_date <= end_date").select("*", F.explode(F.sequence("start_date", "end_date")).alias("sales_date"))
    merged = days.join(daily, "sales_date").groupBy("start_date", "end_date").agg(
        *[F.hll_sketch_estimate(F.hll_union_agg(c)).alias(c) for c in ("orders", "products")])
    return wanted.join(merged, ["start_date", "end_date"], "left").select(
        "start_date", "end_date", F.coalesce("orders", F.lit(0)).alias("order_count"), F.coalesce("products", F.lit(0)).alias("product_count"))
