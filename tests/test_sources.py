"""Round trips for the readers and writers: workbooks, the JSON catalog and CSV exports."""

from __future__ import annotations

import io
import os
import zipfile
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lapak.operators.settlement import ORDER_TIME_CANDIDATES
from lapak.plans import live as live_jobs
from lapak.plans import reports
from lapak.sources import cost_catalog, csv_files, workbooks
from tests.xlsx_builder import build


def _write(folder, name, content):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "wb") as fh:
        fh.write(content)


def test_order_workbooks(spark, tmp_path):
    heads = [" Order ID", "Order Status ", "Seller SKU", "Product Name", "Variation", "Quantity", "Created Time",
             "Buyer Message", "Unused"]
    _write(tmp_path, "pesanan_202407_00000.xlsx", build({
        1: heads, 2: ["description"] * 9,
        3: ["576000000000000001", "Selesai", "SKU-1", "Tas  Kulit – É ", "Hitam,M", 2, "2024-07-01 10:00:00",
            "made-up note 🙂", "x"],
        5: ["576000000000000002", "selesai", None, None, None, None, "", None, None]}))
    _write(tmp_path, "pesanan_202408_00000.xlsx", build({
        1: heads[:6], 3: ["576000000000000003", "Dikirim", "SKU-2", "Topi", "Biru", 1]}))
    rows = {(r.export_file, r.sheet_row): r for r in workbooks.ingest_orders(spark, str(tmp_path)).collect()}
    assert set(rows) == {("pesanan_202407_00000.xlsx", 3), ("pesanan_202407_00000.xlsx", 5),
                         ("pesanan_202408_00000.xlsx", 3)}
    first = rows[("pesanan_202407_00000.xlsx", 3)]
    assert (first.order_id, first.product_name, first.quantity, first.buyer_message) == \
        ("576000000000000001", "Tas  Kulit – É ", 2, "made-up note 🙂")
    second = rows[("pesanan_202407_00000.xlsx", 5)]
    assert (second.seller_sku, second.quantity, second.created_time) == (None, None, "")
    assert rows[("pesanan_202408_00000.xlsx", 3)].created_time is None


def test_a_row_is_whole_wherever_the_sheet_is_cut():
    texts = [[f"{n} <&> é", "x" * 5_000, n, None, ""] for n in range(1, 60)]
    rows = list(workbooks.iter_rows(build(dict(enumerate(texts, 1)))))
    assert rows == [(n, {0: a, 1: b, 2: str(n), 4: ""}) for n, (a, b, *_) in enumerate(texts, 1)]


def _by_cell(pieces):
    return [(int(row), int(column), text) for rows, columns, texts in pieces
            for row, column, text in zip(rows, columns, texts.to_pylist(), strict=True)]


def _sheet(rows: str) -> bytes:
    """A workbook of two made-up rows, with ``rows`` behind them."""
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(build({1: ["A & <b>", "c"], 2: [45474.5, " d "]}, {(2, 0)}))) as old, zipfile.ZipFile(out, "w") as new:
        for name in old.namelist():
            new.writestr(name, old.read(name).replace(b"</sheetData>", f"{rows}</sheetData>".encode()))
    return out.getvalue()


@pytest.mark.parametrize(("rows", "usual"), [
    ('<row r="3"><c r="A3"/><c r="AB3" s="1"><v>soon</v></c><c r="AC3" t="e"><v>#REF!</v></c></row>', True),
    ('<row r="3"><c r="B3" t="inlineStr"><is><t>x&#10;&#x1F642;&amp;lt;\r\n</t></is></c><c r="C3" s="1"><v></v></c></row>', True),
    ('<row r="3"><c r="A3" t="str"><v>7</v></c><c r="B3" t="b" s="1"><v>1</v></c></row><row r="9"><c r="A9"><v>0.10</v></c></row>', True),
    ('<row r="3"><c r="A3" t="inlineStr"><is><t>1 > 0 &gt; é</t></is></c><c r="XFD3" t="str"><v>a>b</v></c></row>', True),
    ('<row r="3"> <c r="A3"> <v>5</v></c><c r="B3"><v/></c></row>', False),
    ('<row r="3"><c r="A3"><f>1+1</f><v>2</v></c></row><row r="4"><c r="A4"><v>5</v></c></row>', False),
    ('<row r="3"><c r="A3" t="inlineStr"><is><r><t>two </t></r><r><t>runs</t></r></is></c></row>', False),
    ('<row r="3"><c r="A3" t="inlineStr"><is><t><![CDATA[<c r="B3"/>]]></t></is></c></row>', False),
    ('<row r="3"><c t="str" r="A3"><v>x</v></c><c r="B3"></c></row>', False),
])
def test_cells_taken_apart_together_are_those_read_one_by_one(rows, usual, monkeypatch):
    content = _sheet(rows)
    one_by_one = [(row, column, text) for row, cells in workbooks.iter_rows(content) for column, text in cells.items()]
    for size in (1 << 22, 150):
        monkeypatch.setattr(workbooks, "_PIECE", size)
        assert _by_cell(workbooks.sheet_cells(content)) == one_by_one
    if usual:
        monkeypatch.setattr(workbooks, "iter_rows", None)    # not needed
        assert _by_cell(workbooks.sheet_cells(content)) == one_by_one


def test_usual_cells_are_taken_apart_without_a_python_object_for_each(monkeypatch):
    content = build({row: [row, "Tas – É", row / 4, "Topi"] for row in range(1, 301)})
    array, lists = pa.array, []

    def noted(values, *args, **kwargs):
        lists.append(len(values) if isinstance(values, list) else 0)
        return array(values, *args, **kwargs)

    monkeypatch.setattr(pa, "array", noted)
    assert sum(len(rows) for rows, _, _ in workbooks.sheet_cells(content)) == 1200
    assert max(lists) < 10


def test_missing_headers_are_named(spark, tmp_path):
    _write(tmp_path, "pesanan_x.xlsx", build({1: ["Order ID", "Seller SKU", "Variation"], 3: ["1", "a", "b"]}))
    with pytest.raises(workbooks.MissingHeadersError) as err:
        workbooks.ingest_orders(spark, str(tmp_path))
    assert err.value.missing == ["Order Status", "Product Name", "Quantity"]


def test_settlement_workbook_dates(spark, tmp_path):
    serial = (datetime(2024, 7, 1, 9, 30, 15) - datetime(1899, 12, 30)).total_seconds() / 86400
    _write(tmp_path, "pendapatan_1.xlsx", build(
        {1: ["Order/adjustment ID", "Type", "Total settlement amount", "Order created time(UTC)"],
         2: ["576000000000000001", "Order", 12345.5, serial]}, dates={(2, 3)}))
    row = workbooks.ingest_settlements(spark, str(tmp_path)).first()
    assert row.settlement_amount == Decimal("12345.50")
    assert row.order_created_utc == datetime(2024, 7, 1, 9, 30, 15)


def test_live_workbook_keeps_unknown_and_renamed(spark, tmp_path):
    heads = ["Kreator ", "gmv", "Penonton", "Pesanan SKU (LIVE)", " Catatan"]
    _write(tmp_path, "live_1.xlsx", build({1: ["title"], 2: ["notes"], 3: heads,
                                           4: ["a", "Rp 1.000", "10", "1", "made-up"], 5: [None] * 5}))
    df = workbooks.ingest_live_sessions(spark, str(tmp_path))
    assert df.columns == ["export_file", "sheet_row", "creator", "live_orders", "gmv", "viewers", "Catatan"]
    assert df.count() == 1


def test_catalog_json_round_trip(spark, tmp_path):
    names = [("Tas  Kulit", Decimal("1000.50")), ("Tas  Kulit ", Decimal("0.00")), ("tas kulit", Decimal(7)),
             ("MÉRAKI – Topi", Decimal("26000"))]
    costs = spark.createDataFrame(names, cost_catalog.CATALOG_SCHEMA)
    out = str(tmp_path / "catalog")
    cost_catalog.export_cost_catalog(costs, out)
    cost_catalog.export_cost_catalog(costs, out)
    back = sorted(tuple(r) for r in cost_catalog.load_cost_catalog(spark, out).collect())
    assert back == sorted(names)
    text = "".join(open(os.path.join(d, f), encoding="utf-8").read()
                   for d, _, fs in os.walk(out) for f in fs if f.endswith(".txt"))
    assert "MÉRAKI" in text and "\\u" not in text


def test_catalog_missing_and_corrupt(spark, tmp_path):
    assert cost_catalog.load_cost_catalog(spark, str(tmp_path / "absent")).count() == 0
    (tmp_path / "bad").mkdir()
    # deliberately corrupted catalog text, made up for the test
    (tmp_path / "bad" / "c.json").write_text('{"a": "not a number"', encoding="utf-8")
    with pytest.raises(Exception, match="not a JSON object"):
        cost_catalog.load_cost_catalog(spark, str(tmp_path / "bad")).collect()


def test_csv_round_trip_keeps_text(spark, tmp_path):
    rows = [("a, \"quoted\" name ", 1.0 / 3.0), ("É🙂", 12345678.0), (" lead", None)]
    df = spark.createDataFrame(rows, "creator string, value double")
    csv_files.write_csv(df, str(tmp_path / "out"))
    back = csv_files.read_csv(spark, str(tmp_path / "out"), "creator string, value double").collect()
    assert set(map(tuple, back)) == set(rows)


def test_live_bundle_writes_both_outputs(spark, small_tables, tmp_path):
    out = str(tmp_path / "bundle")
    first = {r.output_name: r.row_count for r in live_jobs.live_report_bundle(spark, small_tables, out).collect()}
    again = {r.output_name: r.row_count for r in live_jobs.live_report_bundle(spark, small_tables, out).collect()}
    assert first == again and set(first) == {"sessions", "leaderboard"}
    sessions = csv_files.read_csv(spark, f"{out}/sessions", live_jobs.EXPORT_SESSION_SCHEMA)
    scored = live_jobs.scored_sessions(spark, small_tables)
    assert sessions.count() == first["sessions"] == scored.count()
    assert sessions.drop("segment_name").exceptAll(scored).count() == 0


def test_catalog_export_in_several_shards(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cost_catalog, "ENTRIES_PER_FILE", 3)
    names = [(f"Produk {i:02d} É ", Decimal(1000 + i)) for i in range(10)]
    costs = spark.createDataFrame(names, cost_catalog.CATALOG_SCHEMA)
    out = str(tmp_path / "sharded")
    assert cost_catalog.export_cost_catalog(costs, out) == 4
    files = [f for d, _, fs in os.walk(out) for f in fs if f.endswith(".txt")]
    assert len(files) >= 2
    back = sorted(tuple(r) for r in cost_catalog.load_cost_catalog(spark, out).collect())
    assert back == sorted(names)


@pytest.mark.parametrize("text", ["", "{\"a\":1} x", "{\"a\":null}", "{\"a\":\"12\"}", "{\"a\":true}", "[1]", "{\"a\":1 \"b\":2}", "{\"a\":1,}"])
def test_corrupt_catalogs_fail(spark, tmp_path, text):
    # deliberately corrupted catalog text, made up for the test
    (tmp_path / "costs.json").write_text(text, encoding="utf-8")
    with pytest.raises(Exception, match="not a JSON object"):
        cost_catalog.load_cost_catalog(spark, str(tmp_path / "costs.json")).collect()


def test_catalog_entries_with_odd_names(spark, tmp_path):
    (tmp_path / "costs.json").write_text(' {"a \\"b\\": 1, {": 12.5 ,\n "": 0, "é,": 1e2}\n', encoding="utf-8")
    got = {r.product_name: float(r.unit_cost) for r in cost_catalog.load_cost_catalog(spark, str(tmp_path)).collect()}
    assert got == {'a "b": 1, {': 12.5, "": 0.0, "é,": 100.0}


def test_settlement_order_time_under_any_header(spark, tmp_path):
    amount = ["Order/adjustment ID", "Total settlement amount"]
    for i, head in enumerate(ORDER_TIME_CANDIDATES):
        _write(tmp_path, f"pendapatan_{i}.xlsx", build({1: [*amount, head], 2: ["1", 5, f"2024-07-0{i + 1} 10:00:00"]}))
    _write(tmp_path, "pendapatan_8.xlsx", build({1: amount, 2: ["1", 5]}))
    _write(tmp_path, "pendapatan_9.xlsx", build({1: [*amount, "Date", "Order creation time"],
                                                 2: ["1", 5, "2024-08-01 00:00:00", "2024-08-02 00:00:00"]}))
    got = {r.export_file[11]: r.order_created_utc for r in workbooks.ingest_settlements(spark, str(tmp_path)).collect()}
    want = {str(i): datetime(2024, 7, i + 1, 10) for i in range(8)}
    assert got == want | {"8": None, "9": datetime(2024, 8, 2)}


def test_unreadable_amount_fails(spark, tmp_path):
    # a deliberately damaged amount, made up for the test
    _write(tmp_path, "pendapatan_1.xlsx", build({1: ["Order/adjustment ID", "Total settlement amount"], 2: ["1", "12x"]}))
    with pytest.raises(Exception, match="settlement_amount is not a number: 12x"):
        workbooks.ingest_settlements(spark, str(tmp_path)).collect()


def test_profit_report_from_files_without_order_times(spark, tmp_path):
    _write(tmp_path / "orders", "pesanan_1.xlsx", build({
        1: ["Order ID", "Order Status", "Seller SKU", "Product Name", "Variation", "Quantity"],
        3: ["1", "Selesai", "A", "Tas", "Hitam", 2], 4: ["2", "Selesai", "B", "Topi", "Biru", 1]}))
    _write(tmp_path / "payouts", "pendapatan_1.xlsx", build({
        1: ["Order/adjustment ID", "Total settlement amount"], 2: ["1", 100], 3: ["2", 50.5], 4: ["1", -30]}))
    (tmp_path / "costs.json").write_text('{"Tas": 10}', encoding="utf-8")
    for _ in range(2):
        got = reports.profit_report_from_exports(spark, *(str(tmp_path / p) for p in ("orders", "payouts", "costs.json", "out")))
        total = Decimal("150.50")
        assert {tuple(r) for r in got.collect()} == {
            ("overview", 1, total), ("products", 2, total), ("skus", 2, total), ("daily", 0, Decimal(0)),
            ("top10", 2, total), ("costs", 1, None)}


def test_live_report_from_required_columns_only(spark, tmp_path):
    heads = ["Kreator", "GMV yang didapat dari LIVE (Rp)", "Penonton", "Pesanan SKU (LIVE)"]
    _write(tmp_path / "in", "live_1.xlsx", build({3: heads} | {
        4 + i: [f"c{i % 5}", str(100 * i), str(10 + i), "1"] for i in range(15)}))
    board = live_jobs.live_report_from_exports(spark, str(tmp_path / "in"), str(tmp_path / "out"), creators=["c1", "c4"])
    assert [r.creator for r in board.orderBy("rank").collect()] == ["c4", "c1"]
    sessions = csv_files.read_csv(spark, str(tmp_path / "out" / "sessions"), live_jobs.EXPORT_SESSION_SCHEMA)
    assert sessions.count() == 6 and sessions.where("segment_name is null").count() == 0
