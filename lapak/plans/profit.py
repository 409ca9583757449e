"""Profit jobs over a folder of landed tables: ``job(spark, tables) -> DataFrame``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lapak.operators import audit, cost_history, portfolio, profit, settlement, trends
from lapak.session import work_folder, written
from lapak.sources.tables import COST_CATALOG, COST_EDITS, ORDER_LINES, SETTLEMENTS, read_table


def _settled(spark: SparkSession, tables: str) -> DataFrame:
    return settlement.settled_lines(read_table(spark, tables, ORDER_LINES),
                                    read_table(spark, tables, SETTLEMENTS))


def _costs(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, COST_CATALOG)


def _products(spark: SparkSession, tables: str) -> DataFrame:
    return profit.product_profit(_settled(spark, tables), _costs(spark, tables))


def settled_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Settled lines; warns when no completed line matched a settlement."""
    return settlement.warn_if_unmatched(_settled(spark, tables))


def first_settlement(spark: SparkSession, tables: str) -> DataFrame:
    return settlement.first_settlement(read_table(spark, tables, SETTLEMENTS),
                                       settlement.SETTLEMENT_COLUMNS[1:5])


def resolve_order_dates(spark: SparkSession, tables: str) -> DataFrame:
    return settlement.resolve_order_dates(read_table(spark, tables, ORDER_LINES))


def product_profit(spark: SparkSession, tables: str) -> DataFrame:
    return _products(spark, tables)


def product_profit_with_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Product profit with the distinct orders per product."""
    return profit.product_profit(_settled(spark, tables), _costs(spark, tables), with_orders=True)


def sku_profit(spark: SparkSession, tables: str) -> DataFrame:
    return profit.sku_profit(_settled(spark, tables), _costs(spark, tables))


def daily_sales(spark: SparkSession, tables: str) -> DataFrame:
    return profit.daily_sales(_settled(spark, tables))


def business_kpis(spark: SparkSession, tables: str) -> DataFrame:
    return profit.business_kpis(_settled(spark, tables), _costs(spark, tables))


def report_overview(spark: SparkSession, tables: str) -> DataFrame:
    # both the orders' and the SKUs' totals read the lines
    return profit.report_overview(written(_settled(spark, tables), "settled-lines"), _costs(spark, tables))


def top_products_by_profit(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    return portfolio.top_products_by_profit(_products(spark, tables), k)


def top_products_by_revenue(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    return portfolio.top_products_by_revenue(_products(spark, tables), k)


def products_by_margin(spark: SparkSession, tables: str) -> DataFrame:
    return portfolio.products_by_margin(_products(spark, tables))


def filter_products(spark: SparkSession, tables: str, min_revenue: float = 0, min_profit: float = 0,
                    min_margin: float = 0) -> DataFrame:
    return portfolio.filter_products(_products(spark, tables), min_revenue, min_profit, min_margin)


def filtered_reconciliation(spark: SparkSession, tables: str, min_revenue: float = 0, min_profit: float = 0,
                            min_margin: float = 0) -> DataFrame:
    return portfolio.filtered_reconciliation(_settled(spark, tables), _costs(spark, tables), min_revenue, min_profit, min_margin)


def executive_summary(spark: SparkSession, tables: str) -> DataFrame:
    return portfolio.executive_summary(_settled(spark, tables), _costs(spark, tables))


def revenue_pareto(spark: SparkSession, tables: str) -> DataFrame:
    return portfolio.revenue_pareto(_products(spark, tables))


def top_revenue_share(spark: SparkSession, tables: str) -> DataFrame:
    return portfolio.top_revenue_share(_products(spark, tables))


def product_quadrants(spark: SparkSession, tables: str) -> DataFrame:
    return portfolio.product_quadrants(_products(spark, tables))


def quadrant_summary(spark: SparkSession, tables: str) -> DataFrame:
    return portfolio.quadrant_summary(_products(spark, tables))


def quadrant_members(spark: SparkSession, tables: str) -> DataFrame:
    return portfolio.quadrant_members(_products(spark, tables))


def product_review_flags(spark: SparkSession, tables: str) -> DataFrame:
    return portfolio.product_review_flags(_products(spark, tables))


def portfolio_health(spark: SparkSession, tables: str) -> DataFrame:
    return portfolio.portfolio_health(_products(spark, tables))


def margin_statistics(spark: SparkSession, tables: str) -> DataFrame:
    return portfolio.margin_statistics(_products(spark, tables))


def margin_histogram(spark: SparkSession, tables: str) -> DataFrame:
    return portfolio.margin_histogram(_products(spark, tables))


def distribution_summary(spark: SparkSession, tables: str) -> DataFrame:
    return portfolio.distribution_summary(_products(spark, tables))


def format_profit_table(spark: SparkSession, tables: str, style: str = "rupiah") -> DataFrame:
    """The product table as display text, in ``rupiah`` or ``dotted`` style."""
    return portfolio.format_profit_table(_products(spark, tables), style=style)


def cost_catalog_gaps(spark: SparkSession, tables: str) -> DataFrame:
    return audit.cost_catalog_gaps(_settled(spark, tables), _costs(spark, tables))


def monthly_profit_changes(spark: SparkSession, tables: str) -> DataFrame:
    return audit.monthly_profit_changes(_settled(spark, tables), _costs(spark, tables))


def payout_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    return audit.payout_reconciliation(read_table(spark, tables, ORDER_LINES), read_table(spark, tables, SETTLEMENTS))


def profit_at_order_cost(spark: SparkSession, tables: str) -> DataFrame:
    """Product profit with the costs that were valid when the orders were placed."""
    return cost_history.profit_at_order_cost(_settled(spark, tables), _costs(spark, tables), read_table(spark, tables, COST_EDITS))


def profit_subtotals(spark: SparkSession, tables: str) -> DataFrame:
    return trends.profit_subtotals(_settled(spark, tables), _costs(spark, tables))


def product_sales_outliers(spark: SparkSession, tables: str) -> DataFrame:
    return trends.product_sales_outliers(_settled(spark, tables))


def distinct_sales_by_period(spark: SparkSession, tables: str, ranges: Sequence[tuple[date, date]] | None = None) -> DataFrame:
    """Distinct orders and products in ranges of days, from daily sketches that are written first."""
    return trends.distinct_in_ranges(written(trends.daily_distincts(_settled(spark, tables)), "daily-distincts"), ranges)


def profit_report_exclusions(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Completed order lines that the product profit leaves out, written to a table of their own, ``out``."""
    path = out or work_folder(spark, "excluded-lines")
    left_out = audit.excluded_lines(read_table(spark, tables, ORDER_LINES), read_table(spark, tables, SETTLEMENTS))
    left_out.write.mode("overwrite").parquet(path)
    return spark.read.schema(left_out.schema).parquet(path)


def products_bought_together(spark: SparkSession, tables: str) -> DataFrame:
    return audit.products_bought_together(read_table(spark, tables, ORDER_LINES))
