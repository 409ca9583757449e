"""Costs as they were when orders were placed, and changes between catalog versions. All edits are invented."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from lapak.operators.cost_history import attach_cost_at, catalog_at, catalog_changes, cost_spans, profit_at_order_cost
from lapak.operators.profit import product_profit
from lapak.sources.cost_catalog import load_cost_catalog
from tests.builders import COSTS_SCHEMA

DAY = datetime(2024, 3, 1)
EDITS = "edit_seq long, action string, product_name string, unit_cost decimal(18,2), edited_at timestamp_ntz"
LINES = ("order_id string, seller_sku string, product_name string, variation string, quantity long, settlement_amount decimal(18,2), "
         "order_created_utc timestamp_ntz, export_file string, sheet_row long")


def _edits(spark, *rows):
    """Edits from (name, hours after DAY, cost or None to delete)."""
    return spark.createDataFrame([(i, "delete" if cost is None else "upsert", name, None if cost is None else Decimal(cost), DAY + timedelta(hours=at))
                                  for i, (name, at, cost) in enumerate(rows)], EDITS)


def _lines(spark, *rows):
    """One order for each (name, hours after DAY or None)."""
    return spark.createDataFrame([(f"o{i}", "s", name, "v", 2, Decimal(100), None if at is None else DAY + timedelta(hours=at), "f", i)
                                  for i, (name, at) in enumerate(rows)], LINES)


def _costs(spark, **costs):
    return spark.createDataFrame([(n, Decimal(c)) for n, c in costs.items()], COSTS_SCHEMA)


def test_a_line_takes_the_cost_of_its_moment(spark):
    edits = _edits(spark, ("bag", 1, 20), ("bag", 2, 30), ("bag", 2, 35), ("bag", 80, None), ("bag", 90, 50), ("new", 5, 7), ("", 1, 1))
    lines = _lines(spark, ("bag", None), ("bag", 0.5), ("bag", 1), ("bag", 1.9), ("bag", 2), ("bag", 50), ("bag", 85), ("bag", 90), ("bag", 9999),
                   ("new", 4), ("new", 5), ("other", 5), ("unknown", 5), (None, 5))
    got = attach_cost_at(lines, _costs(spark, bag=10, other=3), edits)
    assert got.columns == [*lines.columns, "unit_cost"]
    assert [int(r.unit_cost) for r in got.orderBy("sheet_row").collect()] == [10, 10, 20, 20, 35, 35, 0, 50, 50, 0, 7, 3, 0, 0]


def test_equals_the_catalog_at_every_moment(spark):
    """Edits whose times don't follow their numbers, too."""
    rng = random.Random(2)
    edits = _edits(spark, *[(rng.choice("abc"), rng.randrange(100), rng.choice([None, 1, 2, 3, 4, -1])) for _ in range(60)])
    catalog, moments = _costs(spark, a=9, d=8), [rng.randrange(-5, 110) for _ in range(12)]
    lines = _lines(spark, *[(name, at) for at in moments for name in "abcd"])
    got = {(r.product_name, r.order_created_utc): r.unit_cost for r in attach_cost_at(lines, catalog, edits).collect()}
    for at in moments:
        held = {r.product_name: r.unit_cost for r in catalog_at(catalog, edits, DAY + timedelta(hours=at)).collect()}
        assert all(got[n, DAY + timedelta(hours=at)] == held.get(n, 0) for n in "abcd")


def test_edits_after_all_orders_change_nothing(spark):
    lines = _lines(spark, ("bag", 1), ("bag", 2), ("cap", 3), (None, 1))
    catalog = _costs(spark, bag=10)
    plain = {tuple(r) for r in product_profit(lines, catalog).drop("share_60", "share_40").collect()}
    for edits in (_edits(spark, ("bag", 4, 99), ("cap", 5, 1)), _edits(spark, ("bag", 4, 99)).limit(0)):
        assert {tuple(r) for r in profit_at_order_cost(lines, catalog, edits).collect()} == plain


def test_spans_follow_each_other(spark):
    spans = cost_spans(_edits(spark, ("a", 1, 5), ("a", 3, None))).orderBy("valid_from").collect()
    assert [(r.valid_to, r.unit_cost) for r in spans] == [(DAY + timedelta(hours=3), Decimal("5.00")), (None, None)]


def test_changes_lead_from_one_version_to_the_other(spark):
    before, after = _costs(spark, same=1, gone=2, dearer=3), _costs(spark, same=1, dearer=4, fresh=5)
    got = {r.product_name: (r.change, r.old_cost, r.new_cost) for r in catalog_changes(before, after).collect()}
    assert got == {"gone": ("removed", 2, None), "dearer": ("changed", 3, 4), "fresh": ("added", None, 5)}
    back = {r.product_name: (r.change, r.old_cost, r.new_cost) for r in catalog_changes(after, before).collect()}
    assert back == {"gone": ("added", None, 2), "dearer": ("changed", 4, 3), "fresh": ("removed", 5, None)}
