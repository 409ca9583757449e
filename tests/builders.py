"""Small invented tables for tests, built row by row (every value is made up)."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

ORDER_LINES_SCHEMA = (
    "order_id string, order_status string, seller_sku string, product_name string, variation string, "
    "quantity bigint, created_time string, buyer_message string, export_file string, sheet_row bigint")
SETTLEMENTS_SCHEMA = (
    "order_adjustment_id string, record_type string, settlement_amount decimal(18,2), "
    "order_created_utc timestamp_ntz, settled_time timestamp_ntz, export_file string, sheet_row bigint")
COSTS_SCHEMA = "product_name string, unit_cost decimal(18,2)"


def golden_profit_tables(spark):
    """Eleven order lines, eleven settlement rows and four costs covering the profit rules:
    a two-line order, an order settled twice, a cancelled order, a SKU sold under two
    names, a null variation, a product without cost, an unsettled order, zero and
    negative revenue, a wrong-case status and a settlement without lines."""
    lines = [
        ("O1", "Selesai", "A", "Wallet", "Black", 2),
        ("O1", "Selesai", "B", "Bag", "Red", 1),
        ("O2", "Selesai", "A", "Wallet", "Black", 1),
        ("O3", "Dibatalkan", "A", "Wallet", "Black", 5),
        ("O4", "Selesai", "A", "Wallet Plus", "Brown", 1),
        ("O5", "Selesai", "C", "Strap", None, 3),
        ("O6", "Selesai", "D", "Pouch", "Blue", 1),
        ("O7", "Selesai", "B", "Bag", "Red", 1),
        ("O8", "Selesai", "B", "Bag", "Green", 1),
        ("O9", "selesai", "A", "Wallet", "Black", 1),
        ("O10", "Selesai", "C", "Strap", "Long", 1),
    ]
    order_rows = [(o, s, sku, n, v, q, None, None, "pesanan_202407_00000.xlsx", i + 3)
                  for i, (o, s, sku, n, v, q) in enumerate(lines)]
    pays = [
        ("O1", 100000, datetime(2024, 7, 1, 9)), ("O2", 30000, datetime(2024, 7, 1, 23, 59, 59)),
        ("O2", -5000, datetime(2024, 7, 3, 8)), ("O3", 150000, datetime(2024, 7, 1, 10)),
        ("O4", 40000, datetime(2024, 7, 2)), ("O5", 24000, datetime(2024, 7, 2, 11)),
        ("O6", 10000, datetime(2024, 7, 2, 12)), ("O8", 0, datetime(2024, 7, 3, 9)),
        ("O9", 30000, datetime(2024, 7, 3, 10)), ("O10", -2000, datetime(2024, 7, 3, 11)),
        ("X1", 7000, datetime(2024, 7, 3, 12)),
    ]
    settle_rows = [(o, "Order", Decimal(a), t, datetime(2024, 7, 10), "pendapatan_202407_00000.xlsx", i + 2)
                   for i, (o, a, t) in enumerate(pays)]
    costs = [("Wallet", Decimal(16000)), ("Wallet Plus", Decimal(20000)), ("Bag", Decimal(35000)),
             ("Strap", Decimal(4000))]
    return (spark.createDataFrame(order_rows, ORDER_LINES_SCHEMA),
            spark.createDataFrame(settle_rows, SETTLEMENTS_SCHEMA),
            spark.createDataFrame(costs, COSTS_SCHEMA))


LIVE_COLUMNS = ("creator_id", "creator", "nickname", "started_at", "duration_text", "gmv_gross", "products_added",
                "products_sold", "orders_created", "live_orders", "units_sold", "buyers", "avg_price",
                "click_order_rate", "gmv", "viewers", "views", "avg_watch_time", "comments", "shares", "likes",
                "new_followers", "product_views", "product_clicks", "ctr")
LIVE_SCHEMA = ", ".join([f"{c} string" for c in LIVE_COLUMNS] + ["export_file string", "sheet_row bigint"])


def live_rows(spark, records: list[dict], drop: tuple[str, ...] = ()):
    """Raw live export rows from dicts of text values; missing metrics are null."""
    rows = []
    for i, rec in enumerate(records):
        rows.append(tuple(rec.get(c) for c in LIVE_COLUMNS) + (rec.get("export_file", "live_202407_00000.xlsx"),
                                                                rec.get("sheet_row", i + 4)))
    df = spark.createDataFrame(rows, LIVE_SCHEMA)
    return df.drop(*drop) if drop else df
