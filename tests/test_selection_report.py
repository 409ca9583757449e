"""The dashboard report follows the selection in every output."""

from __future__ import annotations

import logging

import pytest

from lapak.plans import live


def test_figures_of_all_sessions_equal_their_own_jobs(spark, small_tables, tmp_path, caplog):
    with caplog.at_level(logging.WARNING):
        figures = live.live_selection_report(spark, small_tables, str(tmp_path), creators=[])
        got = {r.figure: r.value for r in figures.collect()}
    assert len(got) == 27 and figures.count() == 27
    for job in (live.live_kpis, live.live_revenue_kpis, live.live_audience_kpis, live.live_product_kpis):
        for name, value in job(spark, small_tables).first().asDict().items():
            assert got[name] == pytest.approx(value)
    assert any("score below 40" in r.message for r in caplog.records)


def test_every_output_holds_the_selection_only(spark, small_tables, tmp_path):
    for _ in range(2):  # a rerun replaces the first run's output
        got = {r.figure: r.value for r in live.live_selection_report(spark, small_tables, str(tmp_path)).collect()}
    names = {r.creator for r in live.first_creators(spark, small_tables).collect()}
    sessions = live.filter_sessions(spark, small_tables, creators=sorted(names))
    assert got["session_count"] == sessions.count()
    for table in ("creator_efficiency", "creator_products", "top_creators"):
        assert {r.creator for r in spark.read.parquet(f"{tmp_path}/{table}").collect()} <= names
    written = spark.read.option("header", True).option("multiLine", True).option("ignoreTrailingWhiteSpace", False)
    assert written.csv(f"{tmp_path}/sessions").count() == sessions.count()
    assert sorted(int(r["rank"]) for r in written.csv(f"{tmp_path}/leaderboard").collect()) == list(range(1, len(names) + 1))
    assert spark.read.parquet(f"{tmp_path}/daily_trend").groupBy().sum("session_count").first()[0] <= sessions.count()


def test_an_empty_selection_has_zero_sums_and_no_means(spark, small_tables, tmp_path):
    got = {r.figure: r.value for r in live.live_selection_report(spark, small_tables, str(tmp_path), score_range=(101, 102)).collect()}
    assert {name for name, value in got.items() if value == 0} == {
        "session_count", "gmv_sum", "viewers_sum", "orders_sum", "total_orders", "order_value", "new_followers_sum", "products_added_sum", "products_sold_sum"}
    assert all(value in (0, None) for value in got.values())


def test_each_figure_and_download_takes_the_selection(spark, small_tables, tmp_path):
    chosen = {"score_range": (40, 100)}
    count = live.filter_sessions(spark, small_tables, **chosen).count()
    assert 0 < count < live.scored_sessions(spark, small_tables).count()
    assert live.live_kpis(spark, small_tables, **chosen).first().session_count == count
    assert live.export_sessions(spark, small_tables, str(tmp_path), **chosen).count() == count
    creators = live.creator_leaderboard(spark, small_tables, **chosen).count()
    assert live.creator_efficiency(spark, small_tables, **chosen).count() == creators
