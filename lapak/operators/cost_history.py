"""Unit costs over time: what the catalog held at any moment, and what changed.

The catalog's edits give each product a history of spans, from one edit to the
next. Order lines look up the span in which they were placed. Before a
product's first edit and from its last one on, its name alone tells the cost;
in between, spans are dealt to the days that they touch, so a line meets the
spans of its own day only, however often the product was edited.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapak.functions.numbers import MONEY, margin_pct
from lapak.operators.costs import COST_TYPE, apply_cost_edits, valid_edits
from lapak.operators.profit import PRODUCT_KEYS


def catalog_at(catalog: DataFrame, edits: DataFrame, time: datetime | None) -> DataFrame:
    """The catalog once the edits up to ``time``, inclusive, are applied; all of them without a time."""
    return apply_cost_edits(catalog, edits if time is None else edits.where(F.col("edited_at") <= F.lit(time)))


def cost_spans(edits: DataFrame) -> DataFrame:
    """``product_name``, ``valid_from``, ``valid_to`` and ``unit_cost`` from each edit to the next.

    The last span of a name has no end. ``unit_cost`` is null where the name has
    no entry. Edits apply in ascending ``edit_seq``, also where their times say otherwise.
    """
    state = F.struct("edit_seq", "action", F.col("unit_cost").cast(COST_TYPE).alias("unit_cost"))
    at_once = valid_edits(edits).groupBy("product_name", F.col("edited_at").alias("valid_from")).agg(F.max(state).alias("_edit"))
    history = Window.partitionBy("product_name").orderBy("valid_from")
    return (at_once.withColumn("valid_to", F.lead("valid_from").over(history))
            .withColumn("_edit", F.max("_edit").over(history.rowsBetween(Window.unboundedPreceding, 0)))
            .select("product_name", "valid_from", "valid_to", F.when(F.col("_edit.action") == "upsert", F.col("_edit.unit_cost")).alias("unit_cost")))


def attach_cost_at(lines: DataFrame, catalog: DataFrame, edits: DataFrame, at: str = "order_created_utc") -> DataFrame:
    """Add ``unit_cost``, the cost of the line's product at the time ``at``.

    ``catalog`` is the one before all edits. A line without a time counts as
    before every edit; a product without an entry at that time costs 0.
    """
    spans = cost_spans(edits)
    last = F.max_by(F.col("unit_cost"), F.col("valid_from"))
    edited = spans.groupBy("product_name").agg(F.min("valid_from").alias("_first"), F.max("valid_from").alias("_last"), last.alias("_after"))
    names = (catalog.select("product_name", F.col("unit_cost").cast(COST_TYPE).alias("_before"))
             .join(edited, "product_name", "full").withColumnRenamed("product_name", "_name"))
    between = spans.where("valid_to is not null").select(
        F.col("product_name").alias("_edited"), "valid_from", "valid_to", F.col("unit_cost").alias("_between"),
        F.explode(F.sequence(F.to_date("valid_from"), F.to_date("valid_to"))).alias("_span_day"))

    time = F.col(at)
    rows = lines.join(names, F.col("product_name") == F.col("_name"), "left")
    rows = rows.withColumn("_day", F.when((time >= F.col("_first")) & (time < F.col("_last")), F.to_date(time)))
    rows = rows.join(between, (F.col("product_name") == F.col("_edited")) & (F.col("_day") == F.col("_span_day"))
                     & (time >= F.col("valid_from")) & (time < F.col("valid_to")), "left")
    cost = (F.when(F.col("_day").isNotNull(), F.col("_between")).when(time >= F.col("_last"), F.col("_after")).otherwise(F.col("_before")))
    return rows.select(*lines.columns, F.coalesce(cost, F.lit(0)).cast(COST_TYPE).alias("unit_cost"))


def profit_at_order_cost(lines: DataFrame, catalog: DataFrame, edits: DataFrame) -> DataFrame:
    """Profit per product with each line costed as its order was placed.

    Without edits this is ``product_profit``; an edit after all orders changes nothing.
    """
    keyed = lines.where(" and ".join(f"{key} is not null" for key in PRODUCT_KEYS))
    cost = F.coalesce("quantity", F.lit(0)) * F.col("unit_cost")
    totals = attach_cost_at(keyed, catalog, edits).groupBy(*PRODUCT_KEYS).agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("total_qty"),
        F.coalesce(F.sum("settlement_amount"), F.lit(0)).cast(MONEY).alias("revenue"), F.sum(cost).cast(MONEY).alias("total_cost"))
    profit = totals.withColumn("profit", (F.col("revenue") - F.col("total_cost")).cast(MONEY))
    return profit.withColumn("margin_pct", margin_pct(F.col("profit"), F.col("revenue")))


def catalog_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Names whose entry differs between two versions of the catalog: ``added``, ``removed`` or ``changed``."""
    old = before.select(F.col("product_name").alias("_old_name"), F.col("unit_cost").cast(COST_TYPE).alias("old_cost"))
    new = after.select(F.col("product_name").alias("_new_name"), F.col("unit_cost").cast(COST_TYPE).alias("new_cost"))
    both = old.join(new, F.col("_old_name") == F.col("_new_name"), "full")
    change = (F.when(F.col("_old_name").isNull(), "added").when(F.col("_new_name").isNull(), "removed")
              .when(~F.col("old_cost").eqNullSafe(F.col("new_cost")), "changed"))
    return both.select(F.coalesce("_old_name", "_new_name").alias("product_name"), change.alias("change"), "old_cost", "new_cost").where("change is not null")
