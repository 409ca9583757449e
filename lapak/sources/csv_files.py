"""CSV sinks with a header row that round-trip text and doubles exactly.

Spark trims leading and trailing spaces of CSV values by default; creator
names with trailing spaces must survive, so trimming is turned off both ways.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with a header, replacing earlier output at ``path``."""
    df.write.mode("overwrite").options(**_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files written by ``write_csv`` and parse them to ``schema``."""
    return spark.read.options(**_OPTIONS).schema(schema).csv(path)
