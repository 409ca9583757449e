"""The profit report bundle: six report tables written to one folder.

Settled lines are written once (to the shared working folder) and
every table is built from them; the top-10 table is read back from the
written products table, so no table's lineage is recomputed. Each table is
Parquet under ``<out>/<table>`` and a rerun replaces it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapak.functions.numbers import MONEY
from lapak.operators import costs as cost_ops
from lapak.operators import portfolio, profit, settlement
from lapak.session import work_folder, written
from lapak.sources import cost_catalog, workbooks
from lapak.sources.tables import COST_CATALOG, ORDER_LINES, SETTLEMENTS, read_table

REPORT_TABLES = ("overview", "products", "skus", "daily", "top10", "costs")


def _write(df: DataFrame, path: str) -> int:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path).count()


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path)
    except AnalysisException:
        return False
    return True


def profit_report_bundle_of(order_lines: DataFrame, settlements: DataFrame, costs: DataFrame,
                            out: str) -> DataFrame:
    """Write overview, products, skus, daily, top10 and costs (skipped for an
    empty catalog) under ``out``; return table_name and rows written."""
    spark = order_lines.sparkSession
    base = out.rstrip("/")
    lines = written(settlement.settled_lines(order_lines, settlements), "settled-lines")
    settlement.report_if_unmatched(lines)
    counts = [("overview", _write(profit.report_overview(lines, costs), f"{base}/overview")),
              ("products", _write(profit.product_profit(lines, costs), f"{base}/products"))]
    products = spark.read.parquet(f"{base}/products")
    counts += [("skus", _write(profit.sku_profit(lines, costs), f"{base}/skus")),
               ("daily", _write(profit.daily_sales(lines), f"{base}/daily")),
               ("top10", _write(portfolio.top_products_by_profit(products, 10), f"{base}/top10"))]
    if not costs.isEmpty():
        counts.append(("costs", _write(cost_ops.cost_list(costs), f"{base}/costs")))
    elif _exists(spark, f"{base}/costs"):
        # an earlier run's costs no longer hold; the table stays, without rows
        _write(cost_ops.cost_list(costs), f"{base}/costs")
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def profit_report_bundle(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    return profit_report_bundle_of(read_table(spark, tables, ORDER_LINES), read_table(spark, tables, SETTLEMENTS),
                                   read_table(spark, tables, COST_CATALOG), out or work_folder(spark, "profit-report"))


def profit_report_from_exports(spark: SparkSession, orders: str, settlements: str, catalog: str,
                               out: str) -> DataFrame:
    """From a seller's raw files to the report.

    ``orders`` and ``settlements`` are folders of export workbooks, ``catalog``
    is the JSON cost catalog. The workbooks are decoded once, to Parquet in the
    shared folder; the report tables are then written under ``out``. Returns
    table_name, row_count and revenue (the sum over the written table, null for
    costs) for each.
    """
    lines = written(workbooks.ingest_orders(spark, orders), "order-lines")
    payouts = written(workbooks.ingest_settlements(spark, settlements), "settlements")
    costs = written(cost_catalog.load_cost_catalog(spark, catalog), "cost-catalog")
    rows = []
    for table, count in profit_report_bundle_of(lines, payouts, costs, out).collect():
        revenue = None
        if table != "costs":
            column = "total_revenue" if table == "overview" else "revenue"
            total = spark.read.parquet(f"{out.rstrip('/')}/{table}").agg(F.sum(column).cast(MONEY))
            revenue = total.na.fill(0).first()[0]
        rows.append((table, count, revenue))
    return spark.createDataFrame(rows, f"table_name string, row_count bigint, revenue {MONEY}")
