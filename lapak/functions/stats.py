"""Distribution statistics as DataFrame jobs: equal-width histograms and exact
quantiles with linear interpolation."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapak.functions.numbers import nan_to_null
from lapak.session import written


def equal_width_histogram(values: DataFrame, value: str = "value", bins: int = 20,
                          group: str | None = None) -> DataFrame:
    """Bin counts over ``bins`` equal-width bins between the least and greatest value.

    A value x goes to bin least(floor((x - lo) / w) + 1, bins) with
    w = (hi - lo) / bins, so the last bin is closed. Every bin 1..bins is
    returned, empty ones included; when lo = hi there is one bin holding every
    value. Null values are ignored. Output: [group,] bin, bin_low, bin_high, row_count.
    """
    keys = [group] if group else []
    v = values.select(*keys, F.col(value).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    bounds = v.groupBy(*keys).agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    # without groups the bounds are one row and safe to broadcast; with groups
    # the planner decides from the size of the per-group table
    binned = v.join(bounds, keys) if keys else v.crossJoin(F.broadcast(bounds))
    bin_of = (F.when(F.col("_hi") == F.col("_lo"), F.lit(1))
              .otherwise(F.least(F.floor((F.col("_x") - F.col("_lo")) / width) + 1, F.lit(bins))))
    counts = binned.groupBy(*keys, bin_of.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("row_count"))

    scaffold = (bounds.crossJoin(F.broadcast(
        values.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))))
        .where((F.col("_hi") > F.col("_lo")) | (F.col("bin") == 1)))
    out = scaffold.join(counts, keys + ["bin"], "left").select(
        *keys, "bin",
        F.when(F.col("_hi") == F.col("_lo"), F.col("_lo"))
         .otherwise(F.col("_lo") + (F.col("bin") - 1) * width).alias("bin_low"),
        F.when(F.col("_hi") == F.col("_lo"), F.col("_hi"))
         .otherwise(F.col("_lo") + F.col("bin") * width).alias("bin_high"),
        F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"))
    return out


def interpolate(lo_value: Column, hi_value: Column, h: Column) -> Column:
    """Linear interpolation between the values at positions floor(h) and ceil(h).

    lo + (hi - lo) × f is exactly lo when both ends are equal, so a quantile
    falling inside a run of equal values equals them; the weighted form is
    used only for infinite ends, where the difference is undefined.
    """
    frac = h - F.floor(h)
    infinite = (F.abs(lo_value) == float("inf")) | (F.abs(hi_value) == float("inf"))
    return nan_to_null(F.when((frac == 0) | (lo_value == hi_value), lo_value)
                       .when(infinite, (F.lit(1.0) - frac) * lo_value + frac * hi_value)
                       .otherwise(lo_value + (hi_value - lo_value) * frac))


@dataclass
class _Search:
    """A value range that holds a quantile: how many values lie below it and within it."""

    column: str
    name: str
    prob: float
    low: float = -math.inf
    high: float = math.inf
    below: int = 0
    inside: int = 0

    def place(self, n: int) -> float:
        return 1 + (n - 1) * self.prob

    def within(self) -> Column:
        return F.col(self.column).between(F.lit(self.low), F.lit(self.high))


def _narrowed(values: DataFrame, searches: list[_Search], n: dict[str, int], margin: float) -> None:
    """Cut ranges down around their quantiles: estimate two values on either side, then count exactly."""
    estimates = values.agg(*[F.percentile_approx(
        F.when(s.within(), F.col(s.column)),
        [min(max((s.place(n[s.column]) - s.below) / s.inside + d, 0.0), 1.0) for d in (-margin, margin)], round(10 / margin)).alias(str(i))
        for i, s in enumerate(searches)]).first()
    closer = [replace(s, low=estimates[i][0], high=estimates[i][1]) for i, s in enumerate(searches)]
    counts = values.agg(*[c for i, s in enumerate(closer) for c in (
        F.count_if(F.col(s.column) < F.lit(s.low)).alias(f"below{i}"), F.count_if(s.within()).alias(f"inside{i}"))]).first()
    for i, s in enumerate(searches):
        below, inside = counts[f"below{i}"], counts[f"inside{i}"]
        if below < math.floor(s.place(n[s.column])) and math.ceil(s.place(n[s.column])) <= below + inside:
            s.low, s.high, s.below, s.inside = closer[i].low, closer[i].high, below, inside


def column_quantiles(df: DataFrame, columns: Sequence[str], probs: Mapping[str, float], *, stored: bool = False,
                     few: int = 10_000) -> DataFrame:
    """Exact quantiles of several numeric columns, a row for each.

    The p-quantile of n sorted values v1..vn sits at position 1 + (n - 1) × p,
    interpolated linearly. No value is sorted or moved to find it: for all
    quantiles at once, the range of values that holds it is narrowed by
    counting, until ``few`` values or a single one are left; only those are
    gathered. Returns ``metric`` (the column's name), ``n``, one column per entry of
    ``probs`` (null when there are no values) and, for each, ``above_<name>``, the
    number of values strictly greater. With ``stored``, ``df`` is a written table and is
    read as it is; otherwise its columns are written first, so it is computed once.
    """
    values = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    values = values if stored else written(values, "quantile-values")
    n = values.agg(*[F.count(c).alias(c) for c in columns]).first().asDict()
    searches = [_Search(c, name, float(p), inside=n[c]) for c in columns if n[c] for name, p in probs.items()]
    margin = 1e-3
    while margin >= 1e-5 and (wide := [s for s in searches if s.inside > few and s.low < s.high]):
        sizes = [s.inside for s in wide]
        _narrowed(values, wide, n, margin)
        if sizes == [s.inside for s in wide]:
            margin /= 10  # very many rows share the values at both ends, so look closer
    ranges = sorted({(s.column, s.low, s.high) for s in searches})
    inside = F.explode(F.array(*[F.struct(F.lit(i).alias("range"), F.when(F.col(c).between(F.lit(low), F.lit(high)), F.col(c)).alias("v"))
                                 for i, (c, low, high) in enumerate(ranges)])).alias("x")
    found = values.select(inside).select("x.*").where("v is not null").groupBy("range", "v").count().orderBy("range", "v").collect() if ranges else []

    rows = []
    for column in columns:
        row: list[float | int | str | None] = [column, n[column]]
        for name in probs:
            s = next((s for s in searches if (s.column, s.name) == (column, name)), None)
            if s is None:
                row += [None, None, None, 0]
                continue
            counted = [(r.v, r["count"]) for r in found if ranges[r.range] == (s.column, s.low, s.high)]
            upto = list(accumulate((c for _, c in counted), initial=s.below))[1:]
            place = s.place(n[column])
            low, high = (counted[bisect_left(upto, k)][0] for k in (math.floor(place), math.ceil(place)))
            # a quantile between two values has all after the lower one above it, unless it is infinite
            above = 0 if low < high == math.inf else n[column] - upto[bisect_left(upto, math.floor(place))]
            row += [low, high, place, above]
        rows.append(tuple(row))
    schema = "metric string, n long" + "".join(f", `lo_{p}` double, `hi_{p}` double, `at_{p}` double, `above_{p}` long" for p in probs)
    found_rows = df.sparkSession.createDataFrame(rows, schema)
    return found_rows.select("metric", "n", *[interpolate(F.col(f"lo_{p}"), F.col(f"hi_{p}"), F.col(f"at_{p}")).alias(p) for p in probs],
                             *[f"above_{p}" for p in probs])


def exact_quantiles(values: DataFrame, value: str, probs: Mapping[str, float],
                    count_above: str | None = None, *, stored: bool = False) -> DataFrame:
    """Exact quantiles of one numeric column, as one row; see ``column_quantiles``.

    With ``count_above`` naming one of them, ``above_<name>`` counts the values
    strictly greater than that quantile.
    """
    found = column_quantiles(values, [value], probs, stored=stored)
    return found.select("n", *probs, *([f"above_{count_above}"] if count_above else []))
