"""Read the seller's landed tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDER_LINES = "order_lines"
SETTLEMENTS = "settlements"
COST_CATALOG = "cost_catalog"
COST_EDITS = "cost_edits"
LIVE_SESSIONS = "live_sessions"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; projections and filters applied later reach the scan."""
    return spark.read.parquet(table_path(folder, name))
