"""The cost catalog as JSON: one object mapping product name to unit cost.

The loader reads every file under a path (a single ``.json`` file or a folder
of shards) as one JSON object each and explodes the entries. A missing path
is an empty catalog; a file that is not an object of names to numbers fails
the job rather than silently becoming an empty catalog. Names keep their
exact text: non-ASCII characters are written literally, spaces are kept.

A catalog that is edited in place keeps its versions in a folder inside its
own. A version counts once its name is logged there, after all of its files
are written, so a job that dies halfway leaves the catalog as it was.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CATALOG_SCHEMA = "product_name string, unit_cost decimal(18,2)"
ENTRIES_TYPE = "map<string,decimal(18,2)>"

# A name, a colon, a number and the comma before the next entry.
ENTRY = r'"(?:[^"\\]|\\.)*+"\s*:\s*-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?(?=\s*[,}])\s*(?:,(?=\s*"))?'

# Entries per written JSON object; bounds the size of any one group and file.
ENTRIES_PER_FILE = 100_000

VERSIONS = "_versions"
VERSION_SCHEMA = "number bigint, folder string"


def _if_there(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` gives, or None if its path doesn't exist."""
    try:
        return read()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def _version(spark: SparkSession, path: str, number: int | None = None) -> tuple[int, str]:
    """Number and folder of a version of the catalog, by default the last; 0 and ``path`` are the catalog as first written."""
    if path.endswith(".json") or number == 0:
        return 0, path
    log = _if_there(lambda: spark.read.schema(VERSION_SCHEMA).json(f"{path}/{VERSIONS}/log"))
    log = log.where(F.col("number") == number) if log and number else log
    last = log.orderBy(F.desc("number"), "folder").first() if log else None
    if number and not last:
        raise ValueError(f"the cost catalog under {path} has no version {number}")
    return (last.number, f"{path}/{VERSIONS}/{last.folder}") if last else (0, path)


def load_cost_catalog(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """Read catalog JSON at ``path``, its last version unless another is named: one row
    per name, product_name and unit_cost."""
    current = _version(spark, path.rstrip("/"), version)[1]
    found = _if_there(lambda: spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(current))
    if found is None:
        return spark.createDataFrame([], CATALOG_SCHEMA)
    # Spark's readers pass over files without any bytes
    if found.select("path").count() < len(found.inputFiles()):
        raise ValueError(f"an empty cost catalog file under {path} is not a JSON object of product names to numbers")
    files = found.select(F.decode("content", "UTF-8").alias("value"))
    # without its entries, a valid file is an empty object; the JSON reader alone
    # would take an empty file, trailing text, nulls and quoted numbers
    rest = F.regexp_replace(F.regexp_replace("value", ENTRY, ""), r"\s+", "")
    entries = F.when(rest == "{}", F.from_json("value", ENTRIES_TYPE))
    checked = F.when(entries.isNull(), F.raise_error(F.lit(
        "cost catalog file is not a JSON object of product names to numbers"))).otherwise(entries)
    return files.select(F.explode(checked).alias("product_name", "unit_cost"))


def export_cost_catalog(costs: DataFrame, path: str) -> int:
    """Write the catalog as JSON object files under ``path``, replacing earlier output.

    Entries are spread over hash buckets of about ``ENTRIES_PER_FILE`` names;
    each bucket becomes one file holding one object. Returns the bucket count.
    """
    rows = costs.count()
    buckets = max(1, math.ceil(rows / ENTRIES_PER_FILE))
    bucketed = costs.select("product_name", F.col("unit_cost").cast("decimal(18,2)").alias("unit_cost"),
                            F.pmod(F.xxhash64("product_name"), F.lit(buckets)).alias("bucket"))
    objects = bucketed.groupBy("bucket").agg(
        F.to_json(F.map_from_entries(F.collect_list(F.struct("product_name", "unit_cost")))).alias("value"))
    objects.repartition(buckets, "bucket").write.mode("overwrite").partitionBy("bucket").text(path)
    return buckets


def replace_cost_catalog(costs: DataFrame, path: str) -> int:
    """Make ``costs`` the catalog at the folder ``path``, as a new version, and return its number.

    ``costs`` may be derived from the catalog itself. Earlier versions stay on
    disk and can be loaded by number.
    """
    spark, path = costs.sparkSession, path.rstrip("/")
    number, folder = _version(spark, path)[0] + 1, uuid.uuid4().hex
    export_cost_catalog(costs, f"{path}/{VERSIONS}/{folder}")
    spark.createDataFrame([(number, folder)], VERSION_SCHEMA).coalesce(1).write.mode("append").json(f"{path}/{VERSIONS}/log")
    return number
