"""Global ordering without a single-task window.

A window with no ``partitionBy`` runs in one task, which does not scale. Here
rows are dealt to ranges of the *whole* sort order and sorted there, so even
rows that share their leading values are spread over many tasks. The sorted
rows are written once to the session's shared folder; places and running sums
within a range become global ones by adding the totals of the ranges before,
a table with one row for each range.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapak.session import written

# "File order" of landed rows: the export workbook's name, then its sheet row.
FILE_ORDER = ("export_file", "sheet_row")


def ranked(df: DataFrame, order: Sequence[Column], *, position: str = "position",
           running: Mapping[str, Column] | None = None, partition_by: Sequence[str] = ()) -> DataFrame:
    """Number the rows of ``df`` 1..n along ``order`` and add running sums.

    ``order`` must be a total order within each ``partition_by`` group (add
    key columns as tie-breakers). ``running`` maps output names to numeric
    expressions summed from the first row of the group up to and including the
    current one. With ``partition_by``, numbering restarts in each group.
    ``df`` is computed once, when this is called.
    """
    running, groups = dict(running or {}), list(partition_by)
    values = {f"_val_{name}": expr for name, expr in running.items()}
    sort = [F.col(g).asc() for g in groups] + list(order)
    placed = written((df.withColumns(values) if values else df).repartitionByRange(*sort).sortWithinPartitions(*sort)
                     .withColumn("_at", F.monotonically_increasing_id()), "ranked")
    # the upper bits of such an id are the number of the range
    placed = placed.withColumn("_range", F.shiftright("_at", 33))
    keys = ["_range", *groups]
    inside = Window.partitionBy(*keys).orderBy("_at")
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"),
                                       *[F.sum(f"_val_{name}").alias(f"_sum_{name}") for name in running])
    prefix = totals.select(*[F.col(k).alias(f"_k{k}") for k in keys], F.sum("_n").over(before).alias("_before"),
                           *[F.sum(f"_sum_{name}").over(before).alias(f"_pre_{name}") for name in running])
    match = F.lit(True)
    for key in keys:
        match = match & F.col(key).eqNullSafe(F.col(f"_k{key}"))
    numbered = placed.withColumns({"_rn": F.row_number().over(inside), **{
        f"_run_{name}": F.sum(f"_val_{name}").over(upto) for name in running}})
    out = numbered.join(F.broadcast(prefix) if not groups else prefix, match)

    def plus(prior: Column, here: Column) -> Column:
        return F.when(prior.isNull(), here).when(here.isNull(), prior).otherwise(prior + here)

    return out.select(*df.columns, plus(F.col("_before"), F.col("_rn")).cast("long").alias(position),
                      *[plus(F.col(f"_pre_{name}"), F.col(f"_run_{name}")).alias(name) for name in running])


def top_k(df: DataFrame, order: Sequence[Column], k: int, *, position: str = "position",
          position_type: str = "int") -> DataFrame:
    """The first ``k`` rows along ``order``, numbered 1..k.

    The sort is a distributed top-k (each partition keeps its best k); the
    numbering window then runs over at most ``k`` rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast(position_type))
