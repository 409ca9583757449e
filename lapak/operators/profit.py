"""Profit by product, SKU and day, and the headline totals.

Inputs are settled lines (``lapak.operators.settlement.settled_lines``) and a
cost catalog of ``product_name`` -> ``unit_cost``.

Rules that define the reported numbers:

* revenue per product, SKU or day sums the settlement carried by each line, so
  a multi-line order counts its whole settlement once per line; headline totals
  count each order once, so product revenue can exceed total revenue;
* a product is keyed by (seller_sku, product_name, variation) and a line with
  any of them null leaves the product table (its revenue still reaches the
  headline total, its cost does not);
* costs match the exact product name; an unknown name costs 0;
* margins are rounded half-even to 2 places, and zero revenue gives an
  infinite margin with the sign of the profit (null when the profit is 0 too).

Product and SKU tables attach costs after aggregation, so the catalog joins
the (small) aggregate rather than every line. The headline totals instead
cost lines inside one per-order aggregate, so they read the lines once. Every
catalog join is left to the optimizer: a catalog under the broadcast
threshold is broadcast, a larger one is shuffled (with adaptive skew
handling), so its size is checked by the planner rather than assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapak.functions.numbers import MONEY, PROFIT_SHARES, margin_pct, ratio_or_zero, share
from lapak.functions.ordering import FILE_ORDER

PRODUCT_KEYS = ("seller_sku", "product_name", "variation")
PRODUCT_COLUMNS = PRODUCT_KEYS + ("total_qty", "revenue", "total_cost", "profit", "margin_pct",
                                  "share_60", "share_40")


def _sum_or_zero(col: str, dtype: str) -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast(dtype)


def attach_unit_cost(df: DataFrame, costs: DataFrame, name_col: str = "product_name") -> DataFrame:
    """Add ``unit_cost`` looked up by exact product name; unknown names cost 0."""
    catalog = costs.select(F.col("product_name").alias("_cost_name"), F.col("unit_cost").alias("_unit_cost"))
    joined = df.join(catalog, F.col(name_col) == F.col("_cost_name"), "left")
    return joined.drop("_cost_name").withColumn(
        "unit_cost", F.coalesce(F.col("_unit_cost"), F.lit(0).cast("decimal(18,2)")).cast("decimal(18,2)")
    ).drop("_unit_cost")


def with_profit_columns(df: DataFrame, shares: tuple[float, float] = PROFIT_SHARES) -> DataFrame:
    """total_cost, profit, margin_pct and the two profit shares from total_qty, revenue and unit_cost."""
    total_cost = (F.col("total_qty") * F.col("unit_cost")).cast(MONEY)
    out = df.withColumn("total_cost", total_cost)
    out = out.withColumn("profit", (F.col("revenue") - F.col("total_cost")).cast(MONEY))
    return out.withColumns({
        "margin_pct": margin_pct(F.col("profit"), F.col("revenue")),
        "share_60": share(F.col("profit"), shares[0]),
        "share_40": share(F.col("profit"), shares[1]),
    })


def profit_split(df: DataFrame, shares: tuple[float, float] = PROFIT_SHARES) -> DataFrame:
    """Split ``profit`` (or a loss) into ``share_60`` and ``share_40``, unrounded."""
    return df.withColumns({"share_60": share(F.col("profit"), shares[0]),
                           "share_40": share(F.col("profit"), shares[1])})


def sku_unit_cost(lines: DataFrame, costs: DataFrame) -> DataFrame:
    """Each SKU's unit cost: the catalog cost of its first non-null product name
    in file order (0 when that name has no entry or there is none)."""
    first = (lines.where(F.col("seller_sku").isNotNull())
             .groupBy("seller_sku")
             .agg(F.min(F.when(F.col("product_name").isNotNull(), F.struct(*FILE_ORDER, "product_name")))
                  .alias("_first")))
    named = first.select("seller_sku", F.col("_first.product_name").alias("first_product_name"))
    return attach_unit_cost(named, costs, "first_product_name")


def product_profit(lines: DataFrame, costs: DataFrame,
                   shares: tuple[float, float] = PROFIT_SHARES, with_orders: bool = False) -> DataFrame:
    """Quantity, revenue, cost, profit, margin and profit shares per product.

    A product is (seller_sku, product_name, variation), none of them null.
    ``with_orders`` adds ``total_orders``, the distinct orders per product.
    """
    keyed = lines.where(F.col("seller_sku").isNotNull() & F.col("product_name").isNotNull()
                        & F.col("variation").isNotNull())
    aggs = [_sum_or_zero("quantity", "long").alias("total_qty"),
            _sum_or_zero("settlement_amount", MONEY).alias("revenue")]
    if with_orders:
        aggs.append(F.count_distinct("order_id").alias("total_orders"))
    totals = keyed.groupBy(*PRODUCT_KEYS).agg(*aggs)
    costed = with_profit_columns(attach_unit_cost(totals, costs), shares)
    extra = ("total_orders",) if with_orders else ()
    return costed.select(*PRODUCT_COLUMNS, *extra)


def sku_profit(lines: DataFrame, costs: DataFrame,
               shares: tuple[float, float] = PROFIT_SHARES) -> DataFrame:
    """Quantity, distinct orders, revenue, cost and profit per seller SKU.

    A SKU is costed by its first non-null product name in file order among its
    settled lines, so a SKU sold under two names takes the earlier one's cost.
    """
    first_name = F.min(F.when(F.col("product_name").isNotNull(),
                              F.struct(*FILE_ORDER, "product_name")))
    totals = (lines.where(F.col("seller_sku").isNotNull())
              .groupBy("seller_sku")
              .agg(_sum_or_zero("quantity", "long").alias("total_qty"),
                   F.count_distinct("order_id").alias("total_orders"),
                   _sum_or_zero("settlement_amount", MONEY).alias("revenue"),
                   first_name.alias("_first")))
    named = totals.withColumn("_first_name", F.col("_first.product_name")).drop("_first")
    costed = with_profit_columns(attach_unit_cost(named, costs, "_first_name"), shares)
    return costed.select("seller_sku", "total_qty", "total_orders", "revenue", "unit_cost",
                         "total_cost", "profit", "margin_pct", "share_60", "share_40")


def daily_sales(lines: DataFrame) -> DataFrame:
    """Units, distinct orders and line-level revenue per order day.

    The day is the calendar date of the matched settlement's order time; lines
    without one leave. No gap filling.
    """
    dated = lines.where(F.col("order_created_utc").isNotNull())
    return (dated.groupBy(F.to_date("order_created_utc").alias("order_date"))
            .agg(_sum_or_zero("quantity", "long").alias("total_qty"),
                 F.count_distinct("order_id").alias("total_orders"),
                 _sum_or_zero("settlement_amount", MONEY).alias("revenue")))


def order_totals(lines: DataFrame, costs: DataFrame | None = None) -> DataFrame:
    """One row: distinct orders, revenue counting each order's settlement once,
    total quantity, first and last order time, and (with ``costs``) the
    product-level cost.

    Everything comes from one per-order aggregate, which reuses the settled
    lines' partitioning (they were joined on the order id), so the lines are
    read once. The product-level cost is additive over lines: a product's cost
    is its quantity times one unit cost, so summing quantity × unit cost over
    lines with a full product key gives the same total as summing products.
    """
    keyed = F.col("seller_sku").isNotNull() & F.col("product_name").isNotNull() & F.col("variation").isNotNull()
    aggs = [F.max("settlement_amount").alias("_amount"), F.sum("quantity").alias("_qty"),
            F.min("order_created_utc").alias("_first"), F.max("order_created_utc").alias("_last")]
    rows = lines
    if costs is not None:
        rows = attach_unit_cost(lines, costs)
        aggs.append(F.sum(F.when(keyed, F.coalesce(F.col("quantity"), F.lit(0)) * F.col("unit_cost")))
                    .alias("_cost"))
    per_order = rows.groupBy("order_id").agg(*aggs)
    out = [F.count(F.lit(1)).cast("long").alias("total_orders"),
           _sum_or_zero("_amount", MONEY).alias("total_revenue"),
           _sum_or_zero("_qty", "long").alias("total_qty"),
           F.min("_first").alias("period_start"), F.max("_last").alias("period_end")]
    if costs is not None:
        out.append(_sum_or_zero("_cost", MONEY).alias("total_cost"))
    return per_order.agg(*out)


def _headline(totals: DataFrame, shares: tuple[float, float]) -> DataFrame:
    return totals.withColumn("total_profit", (F.col("total_revenue") - F.col("total_cost")).cast(MONEY)) \
        .withColumns({
            "share_60": share(F.col("total_profit"), shares[0]),
            "share_40": share(F.col("total_profit"), shares[1]),
            "avg_order_value": ratio_or_zero(F.col("total_revenue"), F.col("total_orders")),
            "margin_pct": ratio_or_zero(F.col("total_profit"), F.col("total_revenue"), 100.0),
        })


def business_kpis(lines: DataFrame, costs: DataFrame,
                  shares: tuple[float, float] = PROFIT_SHARES) -> DataFrame:
    """Dashboard headline: orders, revenue (each order once), product-level
    cost, profit, shares, average order value and unrounded margin."""
    out = _headline(order_totals(lines, costs), shares)
    return out.select("total_orders", "total_revenue", "total_cost", "total_profit",
                      "share_60", "share_40", "avg_order_value", "margin_pct")


def report_period(lines: DataFrame) -> DataFrame:
    """Earliest and latest order time of the lines, and 'dd/MM/yyyy - dd/MM/yyyy'."""
    span = lines.agg(F.min("order_created_utc").alias("period_start"),
                     F.max("order_created_utc").alias("period_end"))
    label = F.concat(F.date_format("period_start", "dd/MM/yyyy"), F.lit(" - "),
                     F.date_format("period_end", "dd/MM/yyyy"))
    return span.withColumn("period_label", label)


def report_overview(lines: DataFrame, costs: DataFrame,
                    shares: tuple[float, float] = PROFIT_SHARES) -> DataFrame:
    """Report overview: totals with SKU-level cost, profit per order, shares and period.

    Costs here come from the SKU table, which can differ from the product-level
    cost of ``business_kpis`` when a SKU has several names or null variations.
    """
    cost = sku_profit(lines, costs, shares).agg(_sum_or_zero("total_cost", MONEY).alias("total_cost"))
    out = _headline(order_totals(lines).crossJoin(cost), shares)
    out = out.withColumn("profit_per_order", ratio_or_zero(F.col("total_profit"), F.col("total_orders")))
    label = F.concat(F.date_format("period_start", "dd/MM/yyyy"), F.lit(" - "),
                     F.date_format("period_end", "dd/MM/yyyy"))
    out = out.withColumn("period_label", label)
    return out.select("total_orders", "total_qty", "total_revenue", "total_cost", "total_profit",
                      "share_60", "share_40", "profit_per_order", "avg_order_value", "margin_pct",
                      "period_start", "period_end", "period_label")
