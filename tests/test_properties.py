"""Properties that hold for any input: the number cleaner agrees with Python's
own number reading, results do not depend on partitioning, scores stay in
0-100, shares add up and quadrants partition the products with a margin."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lapak.functions.cleaning import clean_number, clean_percentage
from lapak.operators import portfolio, profit, settlement
from lapak.plans.live import sessions_of
from lapak.sources.tables import read_table

TEXT = st.text(alphabet="0123456789.,- RpK%ms", max_size=12)


def _python_reading(text):
    if text is None:
        return 0.0
    kept = re.sub(r"[^0-9.,\-]", "", text).replace(",", ".")
    try:
        return float(kept)
    except ValueError:
        return 0.0


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=40))
def test_clean_number_reads_like_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(clean_number(F.col("v"))).collect()]
    assert got == [_python_reading(t) for t in texts]


RATE_TEXT = st.text(alphabet="0123456789.,-% ", max_size=10)


def _python_rate(text):
    plain = (text or "").replace("%", "").replace(",", ".")
    return float(plain) if re.fullmatch(r"-?([0-9]+(\.[0-9]*)?|\.[0-9]+)", plain) else 0.0


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.none(), RATE_TEXT), min_size=1, max_size=40))
def test_clean_percentage_reads_like_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(clean_percentage(F.col("v"))).collect()]
    assert got == [_python_rate(t) for t in texts]


def test_product_profit_ignores_partitioning(spark, odd_tables):
    lines = read_table(spark, odd_tables, "order_lines")
    pays = read_table(spark, odd_tables, "settlements")
    costs = read_table(spark, odd_tables, "cost_catalog")
    base = profit.product_profit(settlement.settled_lines(lines, pays), costs)
    shuffled = profit.product_profit(
        settlement.settled_lines(lines.repartition(7, "sheet_row"), pays.repartition(3)), costs.repartition(2))
    assert base.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(base).count() == 0


def test_scores_in_range_and_shares_add_up(spark, odd_tables):
    scores = sessions_of(read_table(spark, odd_tables, "live_sessions")).agg(
        F.min("score").alias("lo"), F.max("score").alias("hi")).first()
    assert (scores.lo, scores.hi) == (0.0, 100.0)
    lines = settlement.settled_lines(read_table(spark, odd_tables, "order_lines"),
                                     read_table(spark, odd_tables, "settlements"))
    products = profit.product_profit(lines, read_table(spark, odd_tables, "cost_catalog"))
    off = products.where(F.abs(F.col("share_60") + F.col("share_40") - F.col("profit").cast("double"))
                         > 1e-6 * F.greatest(F.lit(1.0), F.abs(F.col("profit").cast("double"))))
    assert off.count() == 0
    quads = portfolio.product_quadrants(products)
    assert quads.where(F.col("quadrant").isNotNull()).count() == products.where(F.col("margin_pct").isNotNull()).count()
    summary = portfolio.quadrant_summary(products).collect()
    assert sum(r.product_count for r in summary) == products.where(F.col("margin_pct").isNotNull()).count()
