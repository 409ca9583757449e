"""Match completed order lines to settlements.

Every profit figure starts here. An order line counts when its status is
exactly ``Selesai`` (completed; case- and space-sensitive) and it has an order
id. Each such line is joined to the *first* settlement row of its order in file
order; later adjustments, refunds and reimbursements are dropped, not added.
Every line of a multi-line order carries the order's whole settlement amount,
so per-product and per-day revenue count that amount once per line, while the
headline totals count each order once.

Rows landed twice (same export file and sheet row) are identical copies and
count once.

Shuffles: copies of a line are removed before the join with a partial
(map-side) aggregation, so even a file landed many times is collapsed before
it moves; the first settlement per order is likewise a partial aggregation on
the order id. The join gives both sides an exchange of their own
(``splittable_join``), so adaptive execution can split an order id that holds a
large share of the lines.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapak.functions.cleaning import DEFAULT_TIME_FORMATS, parse_timestamp
from lapak.functions.joins import splittable_join
from lapak.functions.observe import warn_on
from lapak.functions.ordering import FILE_ORDER

log = logging.getLogger(__name__)

# Order status of a completed order in the marketplace export.
COMPLETED_STATUS = "Selesai"

SETTLED_LINE_COLUMNS = ("order_id", "seller_sku", "product_name", "variation", "quantity",
                        "settlement_amount", "order_created_utc", "export_file", "sheet_row")
SETTLEMENT_COLUMNS = ("order_adjustment_id", "record_type", "settlement_amount",
                      "order_created_utc", "settled_time", "export_file", "sheet_row")


def completed_orders(order_lines: DataFrame, status: str = COMPLETED_STATUS) -> DataFrame:
    """Lines whose status equals ``status`` exactly and that have an order id."""
    return order_lines.where((F.col("order_status") == F.lit(status)) & F.col("order_id").isNotNull())


def first_settlement(settlements: DataFrame,
                     columns: Sequence[str] = SETTLEMENT_COLUMNS[1:5]) -> DataFrame:
    """The first settlement row of each order id in file order.

    Returns ``order_adjustment_id``, the requested ``columns`` of that row and
    its ``export_file``/``sheet_row``. Rows with a null id are left out.
    The minimum of a struct led by the file position is a partial aggregate,
    so each map task keeps one row per id before the shuffle.
    """
    extra = [c for c in columns if c not in FILE_ORDER]
    first = (settlements
             .where(F.col("order_adjustment_id").isNotNull())
             .groupBy("order_adjustment_id")
             .agg(F.min(F.struct(*FILE_ORDER, *extra)).alias("_first")))
    return first.select("order_adjustment_id", *[F.col(f"_first.{c}").alias(c) for c in extra],
                        F.col("_first.export_file").alias("export_file"),
                        F.col("_first.sheet_row").alias("sheet_row"))


def settled_lines(order_lines: DataFrame, settlements: DataFrame,
                  status: str = COMPLETED_STATUS) -> DataFrame:
    """Completed order lines joined to their order's first settlement.

    One row per settled line (one copy per export_file, sheet_row) with
    order_id, seller_sku, product_name, variation, quantity, settlement_amount,
    order_created_utc, export_file and sheet_row. Lines without a settlement
    and settlements without a line drop out; a null order id matches nothing.
    """
    lines = completed_orders(order_lines, status).select(
        "order_id", "seller_sku", "product_name", "variation", "quantity", *FILE_ORDER).distinct()
    first = first_settlement(settlements, ("settlement_amount", "order_created_utc")).select(
        F.col("order_adjustment_id").alias("order_id"), "settlement_amount", "order_created_utc")
    return splittable_join(lines, first, ["order_id"], null_safe=False).select(*SETTLED_LINE_COLUMNS)


def unique_orders(lines: DataFrame) -> DataFrame:
    """The first line of each order in file order, so each order's settlement
    counts once. A partial aggregation on the order id."""
    others = [c for c in lines.columns if c not in ("order_id", *FILE_ORDER)]
    first = lines.groupBy("order_id").agg(F.min(F.struct(*FILE_ORDER, *others)).alias("_first"))
    return first.select("order_id", *[F.col(f"_first.{c}").alias(c) for c in lines.columns if c != "order_id"]) \
        .select(*lines.columns)


# Export headers that may carry the order time, in order of preference.
ORDER_TIME_CANDIDATES = ("Order created time(UTC)", "Order creation time", "Order Creation Time",
                         "Creation Time", "Date", "Order Date", "Order created time", "Created time")


def order_time_column(columns: Sequence[str],
                      candidates: Sequence[str] = ORDER_TIME_CANDIDATES) -> str | None:
    """The first candidate header present in ``columns``, compared exactly
    (case matters: two candidates differ only by case)."""
    present = set(columns)
    return next((c for c in candidates if c in present), None)


def resolve_order_date(lines: DataFrame, formats: Sequence[str] = DEFAULT_TIME_FORMATS,
                       candidates: Sequence[str] = ORDER_TIME_CANDIDATES) -> DataFrame:
    """Add ``order_ts`` and ``order_date`` from the first order-time column
    present. Text is parsed with ``formats``; timestamp columns pass through.
    With no such column both are null, so daily reports come out empty."""
    name = order_time_column(lines.columns, candidates)
    if name is None:
        ts = F.lit(None).cast("timestamp_ntz")
    elif dict(lines.dtypes)[name] == "string":
        ts = parse_timestamp(F.col(f"`{name}`"), formats)
    else:
        ts = F.col(f"`{name}`").cast("timestamp_ntz")
    return lines.withColumns({"order_ts": ts, "order_date": F.to_date(ts)})


def warn_if_unmatched(settled: DataFrame) -> DataFrame:
    """``settled`` observed so that a warning is logged, when the caller's
    action runs, if no completed order line matched a settlement."""
    return warn_on(settled, {"unmatched": (F.count(F.lit(1)) == 0,
                                           "no completed order line matched a settlement")})


def report_if_unmatched(settled: DataFrame) -> bool:
    """Log a warning and return True when no order line matched a settlement."""
    empty = settled.isEmpty()
    if empty:
        log.warning("no completed order line matched a settlement")
    return empty


def resolve_order_dates(order_lines: DataFrame,
                        formats: Sequence[str] = DEFAULT_TIME_FORMATS) -> DataFrame:
    """Order creation time text parsed with an explicit format list.

    One row per place (export_file, sheet_row): order_id, created_ts (first
    matching format, else null, never an error) and order_date.
    """
    parsed = order_lines.select(*FILE_ORDER, "order_id", "created_time").distinct()
    ts = parse_timestamp(F.col("created_time"), formats)
    return parsed.select(*FILE_ORDER, "order_id", ts.alias("created_ts"),
                         F.to_date(ts).alias("order_date"))
