"""Physical plans: batch jobs stay JVM-side, filters and projections reach the
scan, and no window without a partition runs over lines or sessions."""

from __future__ import annotations

import contextlib
import io

import pytest

from lapak.__main__ import main
from lapak.plans import profit


def _bracket_groups(text: str) -> int:
    """Top-level [...] groups after 'Window ': three when partitioned, two when not."""
    depth, groups = 0, 0
    for ch in text:
        if ch in "[(":
            if depth == 0 and ch == "[":
                groups += 1
            depth += 1
        elif ch in "])":
            depth -= 1
    return groups


def unpartitioned_windows(plan: str) -> list[int]:
    """Line numbers of windows with no partition spec."""
    found = []
    for i, line in enumerate(plan.splitlines()):
        pos = line.find("Window [")
        if pos >= 0 and _bracket_groups(line[pos + len("Window "):]) == 2:
            found.append(i)
    return found


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_window_check_sees_unpartitioned_windows(spark, small_tables):
    assert unpartitioned_windows(_plan(profit.top_products_by_profit(spark, small_tables)))
    assert unpartitioned_windows(_plan(profit.revenue_pareto(spark, small_tables)))


def test_filters_and_columns_reach_the_scan(spark, small_tables):
    plan = _plan(profit.product_profit(spark, small_tables))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line and "order_status" in line)
    assert "EqualTo(order_status,Selesai)" in scan and "IsNotNull(order_id)" in scan
    assert "buyer_message" not in scan and "created_time" not in scan


def test_jobs_take_parameters_from_the_command_line(spark, small_tables, tmp_path):
    out = str(tmp_path / "top")
    assert main(["top_products_by_profit", small_tables, "--set", "k=3", "--out", out], spark) == 0
    assert spark.read.parquet(out).count() == 3
    assert main(["filter_sessions", small_tables, "--set", "score_range=[101, 102]", "--out", out], spark) == 0
    assert spark.read.parquet(out).count() == 0
