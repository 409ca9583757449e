"""Worked profit cases over invented rows covering the matching and costing rules."""

from __future__ import annotations

from datetime import date

import pytest

from lapak.operators import portfolio, profit, settlement
from tests.builders import golden_profit_tables


@pytest.fixture(scope="module")
def golden(spark):
    lines, pays, costs = golden_profit_tables(spark)
    settled = settlement.settled_lines(lines, pays)
    return settled, costs


def test_settled_lines_counts(golden):
    settled, _ = golden
    rows = settled.collect()
    assert len(rows) == 8
    assert len({r.order_id for r in rows}) == 7
    assert sum(r.quantity for r in rows) == 11
    # O2 keeps its first settlement, not the later adjustment
    assert {r.settlement_amount for r in rows if r.order_id == "O2"} == {30000}


def test_product_profit_golden(golden):
    settled, costs = golden
    got = {(r.seller_sku, r.product_name, r.variation): (r.total_qty, float(r.revenue), float(r.total_cost),
                                                         float(r.profit), r.margin_pct)
           for r in profit.product_profit(settled, costs).collect()}
    assert got == {
        ("A", "Wallet", "Black"): (3, 130000.0, 48000.0, 82000.0, 63.08),
        ("A", "Wallet Plus", "Brown"): (1, 40000.0, 20000.0, 20000.0, 50.0),
        ("B", "Bag", "Green"): (1, 0.0, 35000.0, -35000.0, float("-inf")),
        ("B", "Bag", "Red"): (1, 100000.0, 35000.0, 65000.0, 65.0),
        ("C", "Strap", "Long"): (1, -2000.0, 4000.0, -6000.0, 300.0),
        ("D", "Pouch", "Blue"): (1, 10000.0, 0.0, 10000.0, 100.0),
    }


def test_shares_add_up_to_profit(golden):
    settled, costs = golden
    for r in profit.product_profit(settled, costs).collect():
        assert r.share_60 + r.share_40 == pytest.approx(float(r.profit))


def test_two_cost_totals(golden):
    settled, costs = golden
    kpi = profit.business_kpis(settled, costs).first()
    assert (kpi.total_orders, float(kpi.total_revenue), float(kpi.total_cost), float(kpi.total_profit)) == \
        (7, 202000.0, 142000.0, 60000.0)
    assert (kpi.share_60, kpi.share_40) == pytest.approx((36000.0, 24000.0))
    overview = profit.report_overview(settled, costs).first()
    assert (float(overview.total_revenue), float(overview.total_cost), float(overview.total_profit)) == \
        (202000.0, 150000.0, 52000.0)
    assert overview.period_label == "01/07/2024 - 03/07/2024"


def test_daily_sales(golden):
    settled, _ = golden
    got = {r.order_date: (r.total_qty, r.total_orders, float(r.revenue))
           for r in profit.daily_sales(settled).collect()}
    assert got == {date(2024, 7, 1): (4, 2, 230000.0), date(2024, 7, 2): (5, 3, 74000.0),
                   date(2024, 7, 3): (2, 2, -2000.0)}


def test_reconciliation_share_and_quadrants(golden):
    settled, costs = golden
    rec = portfolio.filtered_reconciliation(settled, costs).first()
    assert rec.filtered_count == 4 and float(rec.filtered_revenue) == 280000.0
    assert rec.coverage_pct == pytest.approx(138.61, abs=0.01)
    products = profit.product_profit(settled, costs)
    share = portfolio.top_revenue_share(products).first()
    assert share.top_count == 1 and share.top_share_pct == pytest.approx(46.76, abs=0.01)
    quads = portfolio.product_quadrants(products).collect()
    assert {q.median_qty for q in quads} == {1.0}
    assert all(q.median_margin == pytest.approx(64.04) for q in quads)
    counts = {r.quadrant: r.product_count for r in portfolio.quadrant_summary(products).collect()}
    assert counts == {"Star": 3, "Workhorse": 3, "Niche": 0, "Problem": 0}


def test_no_match_is_reported_and_empty(spark, golden):
    _, costs = golden
    lines, pays, _ = golden_profit_tables(spark)
    none = settlement.settled_lines(lines, pays.where("order_adjustment_id = 'X1'"))
    assert settlement.report_if_unmatched(none)
    kpi = profit.business_kpis(none, costs).first()
    assert (kpi.total_orders, float(kpi.total_revenue), kpi.avg_order_value, kpi.margin_pct) == (0, 0.0, 0.0, 0.0)
    period = profit.report_overview(none, costs).first()
    assert period.period_start is None and period.period_label is None


def test_dotted_display_style(spark, golden):
    settled, costs = golden
    from pyspark.sql import functions as F
    long_name = settled.withColumn("product_name", F.when(F.col("product_name") == "Wallet",
                                                          F.lit("Wallet Kulit Asli Premium Edisi Terbatas"))
                                   .otherwise(F.col("product_name")))
    rows = {r.seller_sku + "/" + r.variation: r for r in
            portfolio.format_profit_table(profit.product_profit(long_name, costs), style="dotted").collect()}
    wallet = rows["A/Black"]
    assert wallet.name_text == "Wallet Kulit Asli Pr..." and wallet.revenue_text == "130.000"
    assert wallet.qty_text == "3" and wallet.margin_text == "100.0%"
    assert rows["B/Green"].margin_text == "-inf%" and rows["B/Green"].profit_text == "-35.000"
    rupiah = {r.seller_sku + "/" + r.variation: r for r in
              portfolio.format_profit_table(profit.product_profit(settled, costs)).collect()}
    assert rupiah["A/Black"].profit_text == "Rp 82,000" and rupiah["A/Black"].margin_text == "63.1%"
    with pytest.raises(ValueError):
        portfolio.format_profit_table(profit.product_profit(settled, costs), style="plain")


def test_pareto_distribution_and_health(golden):
    """Six products: revenues 130000, 100000, 40000, 10000, 0 and -2000."""
    products = profit.product_profit(*golden)
    curve = [(r.position, float(r.cumulative_revenue), round(r.cumulative_pct, 2)) for r in portfolio.revenue_pareto(products).orderBy("position").collect()]
    assert curve == [(1, 130000.0, 46.76), (2, 230000.0, 82.73), (3, 270000.0, 97.12), (4, 280000.0, 100.72), (5, 280000.0, 100.72), (6, 278000.0, 100.0)]
    boxes = {r.metric: tuple(r)[1:] for r in portfolio.distribution_summary(products).collect()}
    assert boxes == {"revenue": (6, 2500.0, 25000.0, 85000.0, -2000.0, 130000.0, 0), "profit": (6, -2000.0, 15000.0, 53750.0, -35000.0, 82000.0, 0),
                     "total_qty": (6, 1.0, 1.0, 1.0, 1.0, 1.0, 1)}
    health = portfolio.portfolio_health(products).first()
    assert tuple(health)[:5] == (6, 4, 5, 1, 1) and health.top20_share_pct == pytest.approx(46.76, abs=0.01)
    margins = portfolio.margin_statistics(products).first()
    assert tuple(margins) == (6, float("-inf"), pytest.approx(64.04), float("-inf"), 300.0)
    assert portfolio.distribution_summary(products.limit(0)).count() == 0
