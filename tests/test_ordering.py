"""The bucketed global ranking equals a plain window over the same order."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lapak.functions.ordering import ranked, top_k
from lapak.functions.stats import column_quantiles, equal_width_histogram, exact_quantiles


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_ranked_matches_window(spark, seed):
    rnd = random.Random(seed)
    # many ties on the leading key, one value holding a third of the rows
    rows = [(rnd.choice([0.0, 0.0, 0.0, 1.5, -2.0, 7.25, float(rnd.randint(-50, 50))]),
             f"k{rnd.randint(0, 9)}", i) for i in range(300)]
    df = spark.createDataFrame(rows, "v double, k string, id int").repartition(5)
    order = [F.col("v").desc(), F.col("k").asc(), F.col("id").asc()]
    got = ranked(df, order, running={"run": F.col("v")})
    w = Window.orderBy(*order)
    want = df.select("id", F.row_number().over(w).alias("position"),
                     F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"))
    assert sorted(got.select("id", "position", "run").collect()) == sorted(want.collect())


def test_ranked_by_text_and_groups(spark):
    names = ["b", "a", "a ", "A", "É", "e", "ab", "abc", "x" * 30, "x" * 29 + "y", ""]
    df = spark.createDataFrame([(n, i % 2) for i, n in enumerate(names)], "name string, g int")
    got = ranked(df, [F.col("name").asc()], partition_by=["g"])
    for g in (0, 1):
        mine = [r.name for r in got.where(F.col("g") == g).orderBy("position").collect()]
        assert mine == sorted(n for i, n in enumerate(names) if i % 2 == g)


def test_top_k_numbers_rows(spark):
    df = spark.createDataFrame([(i % 4, i) for i in range(20)], "v int, id int")
    rows = top_k(df, [F.col("v").desc(), F.col("id").asc()], 5).collect()
    assert [(r.position, r.id) for r in rows] == [(1, 3), (2, 7), (3, 11), (4, 15), (5, 19)]


def test_exact_quantiles_interpolate(spark):
    values = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    row = exact_quantiles(df, "x", {"q1": 0.25, "med": 0.5, "p75": 0.75}).first()
    s = sorted(values)

    def q(p):
        h = (len(s) - 1) * p
        lo = int(h)
        return s[lo] + (h - lo) * (s[min(lo + 1, len(s) - 1)] - s[lo])
    assert (row.q1, row.med, row.p75) == (pytest.approx(q(0.25)), pytest.approx(q(0.5)), pytest.approx(q(0.75)))


def test_histogram_counts_add_up(spark):
    df = spark.createDataFrame([(float(i % 17),) for i in range(100)] + [(None,)], "x double")
    rows = equal_width_histogram(df, "x").collect()
    assert len(rows) == 20 and sum(r.row_count for r in rows) == 100
    single = equal_width_histogram(spark.createDataFrame([(2.0,), (2.0,)], "x double"), "x").collect()
    assert [(r.bin, r.row_count) for r in single] == [(1, 2)]


def test_ranked_spreads_equal_leading_values(spark):
    # every row has the same revenue and a code with the same beginning
    df = spark.createDataFrame([(5.0, f"SKU-00{i:05d}") for i in range(20_000)], "v double, k string").repartition(6)
    got = ranked(df, [F.col("v").desc(), F.col("k").asc()], running={"run": F.col("v")})
    wrong = got.where((F.concat(F.lit("SKU-00"), F.lpad((F.col("position") - 1).cast("string"), 5, "0")) != F.col("k"))
                      | (F.col("run") != 5.0 * F.col("position")))
    assert wrong.count() == 0 and got.count() == 20_000
    tasks = df.repartitionByRange(8, F.col("v").desc(), F.col("k").asc()).select(F.spark_partition_id()).distinct().count()
    assert tasks == 8


def test_ranked_of_no_rows(spark):
    assert ranked(spark.range(0), [F.col("id").asc()]).count() == 0



def test_text_keys_with_shared_prefixes(spark):
    names = [f"MERAKI LANE - item {i:03d}" for i in range(50)] + ["MERAKI", "MERAKJ", "A", "MERAKI LANE"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = ranked(df, [F.col("name").asc()])
    assert [r.name for r in got.orderBy("position").collect()] == sorted(names)


def test_count_above_quantile(spark):
    values = [0.0] * 30 + [1.0, 2.0, 2.0, 5.0, 9.0] + [None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    row = exact_quantiles(df, "x", {"p": 0.75, "q": 0.9}, count_above="q").first()
    assert row.n == 35 and row.p == 0.0
    assert row.above_q == sum(1 for v in values if v is not None and v > row.q)


@pytest.mark.parametrize("few", [1, 20, 10_000])
def test_column_quantiles_equal_sorting(spark, few):
    """Also where one value holds most rows, where infinities do, and without any values."""
    rng = random.Random(few)
    columns = {"wide": [rng.gauss(0, 10.0 ** rng.randrange(9)) for _ in range(3000)],
               "same": [0.0] * 1600 + [rng.random() for _ in range(200)] + [1.0] * 1200,
               "ends": [float("-inf")] * 900 + [float("inf")] * 1300 + [rng.random() for _ in range(700)] + [None] * 100,
               "none": [None] * 3000}
    df = spark.createDataFrame(list(zip(*columns.values(), strict=True)), ", ".join(f"{c} double" for c in columns)).repartition(3)
    probs = {"least": 0.0, "q1": 0.25, "median": 0.5, "q9": 0.9, "most": 1.0}
    for row in column_quantiles(df, list(columns), probs, few=few).collect():
        values = sorted(v for v in columns[row.metric] if v is not None)
        assert row.n == len(values)
        for name, p in probs.items():
            place = (len(values) - 1) * p
            low, high = (values[math.floor(place)], values[math.ceil(place)]) if values else (None, None)
            want = low if low == high else low + (high - low) * (place % 1)
            assert row[name] == (want if want is None else pytest.approx(want))
            assert row[f"above_{name}"] == sum(v > row[name] for v in values)
