"""Order states from a stream of changes. All rows are invented."""

from __future__ import annotations

import os

import pytest

from lapak.streaming.changes import CHANGES_SCHEMA, OrderStates, order_states_stream


def _change(seq, order, action="upsert", status="Dikirim"):
    return (seq, 0, action, order, None if action == "delete" else status, None, None)


@pytest.mark.parametrize("fold_every", [1, 2, 99])
def test_late_changes_never_revive_an_order(spark, tmp_path, fold_every):
    landings = [[_change(5, "A", "delete"), _change(3, "B", status="new"), _change(9, None)],
                [_change(4, "A"), _change(2, "B", status="old"), _change(8, "B", "note")],
                [_change(6, "C"), _change(6, "C"), _change(1, "A")]]
    out = str(tmp_path / "out")
    for i, rows in enumerate(landings):
        spark.createDataFrame(rows, CHANGES_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "in" / f"n={i}"))
        landed = spark.readStream.schema(CHANGES_SCHEMA).option("recursiveFileLookup", "true").parquet(str(tmp_path / "in"))
        order_states_stream(landed, out, str(tmp_path / "checkpoint"), fold_every).awaitTermination()
    got = {(r.order_id, r.order_status, r.change_seq) for r in OrderStates(out).read(spark).collect()}
    assert got == {("B", "new", 3), ("C", "Dikirim", 6)}
    assert sum(d.startswith("batch=") for d in os.listdir(f"{out}/log")) == {1: 0, 2: 2, 99: 3}[fold_every]
