"""Read folders of spreadsheet exports (``.xlsx``) into DataFrames.

Workbooks are read with Spark's ``binaryFile`` source and decoded on the
executors, file by file (cell values only: shared and inline strings, numbers,
cached formula results and date cells). Cells in their usual form are taken
apart many at a time with Arrow; ``xml.parsers.expat`` reads whatever else a
sheet may hold. Every value comes out as text; typing happens afterwards with
Spark casts, so ids keep all their digits and numbers never pick up exponents.

A first, cheap pass reads only each file's header row. It checks the required
headers (naming every missing one) and fixes the output schema, so the second
pass can decode every data row straight into typed columns. Headers are
trimmed and mapped to column names; a header that already is a column name is
accepted as it is.

Each row keeps its place: ``export_file`` (the workbook's file name) and
``sheet_row`` (its 1-based row number in the sheet).
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from functools import cache
from itertools import batched, islice
from xml.etree import ElementTree as ET
from xml.parsers import expat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapak.operators.settlement import ORDER_TIME_CANDIDATES
from lapak.session import written

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL, _VALUE, _TEXT, _INLINE = (f"{_NS[1:]}{tag}" for tag in ("c", "v", "t", "is"))
# Built-in number formats that display dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47} | set(range(27, 37)) | set(range(50, 59))
_EXCEL_EPOCH = datetime(1899, 12, 30)
_LAST_SERIAL = 2_958_465    # 31 December 9999
_BATCH = 10_000
# Bytes of a sheet that are read at a time: row by row, and in pieces of many rows.
_CHUNK, _PIECE = 1 << 13, 1 << 22

_REFERENCE = re.compile("&(?:#([0-9]+)|#x([0-9A-Fa-f]+)|([a-z]+));")
_NAMED = {"lt": "<", "gt": ">", "amp": "&", "quot": '"', "apos": "'"}

# Row number, column (from 0) and text of cells, in the sheet's order.
Cells = tuple[np.ndarray, np.ndarray, pa.Array]


@dataclass(frozen=True)
class ExportLayout:
    """Where the header sits, which headers map to which columns, and what is required."""

    header_row: int
    first_data_row: int
    columns: Mapping[str, str]                 # header text -> column name, in output order; the first of a column wins
    required: Sequence[str]                    # column names that must be present
    types: Mapping[str, str] = field(default_factory=dict)   # column name -> Spark type
    keep_unknown: bool = False                 # keep headers that map to no column


# Order export headers and our column names.
ORDER_EXPORT = ExportLayout(
    header_row=1, first_data_row=3,
    columns={"Order ID": "order_id", "Order Status": "order_status", "Seller SKU": "seller_sku",
             "Product Name": "product_name", "Variation": "variation", "Quantity": "quantity",
             "Created Time": "created_time", "Buyer Message": "buyer_message"},
    required=("order_id", "order_status", "seller_sku", "product_name", "variation", "quantity"),
    types={"quantity": "bigint"})

# Settlement (income) export headers and our column names.
SETTLEMENT_EXPORT = ExportLayout(
    header_row=1, first_data_row=2,
    columns={"Order/adjustment ID": "order_adjustment_id", "Type": "record_type",
             "Total settlement amount": "settlement_amount",
             **dict.fromkeys(ORDER_TIME_CANDIDATES, "order_created_utc"), "Settlement time": "settled_time"},
    required=("order_adjustment_id", "settlement_amount"),
    types={"settlement_amount": "decimal(18,2)", "order_created_utc": "timestamp_ntz",
           "settled_time": "timestamp_ntz"})

# Live broadcast export headers (Indonesian, as exported) and our column names.
LIVE_EXPORT = ExportLayout(
    header_row=3, first_data_row=4,
    columns={
        "ID Kreator": "creator_id",
        "Kreator": "creator",
        "Nama panggilan": "nickname",
        "Waktu Live": "started_at",
        "Durasi": "duration_text",
        "Nilai barang dagangan bruto (LIVE) (Rp)": "gmv_gross",
        "Produk yang ditambahkan": "products_added",
        "Produk Terjual": "products_sold",
        "Pesanan SKU yang dibuat": "orders_created",
        "Pesanan SKU (LIVE)": "live_orders",
        "Produk yang terjual dari LIVE": "units_sold",
        "Pembeli": "buyers",
        "Harga Rata-Rata (Rp)": "avg_price",
        "GMV yang didapat dari LIVE (Rp)": "gmv",
        "Penonton": "viewers",
        "Dilihat": "views",
        "Durasi menonton rata-rata (Siaran LIVE)": "avg_watch_time",
        "Komentar": "comments",
        "Live Dibagikan": "shares",
        "Suka pada LIVE": "likes",
        "Pengikut baru (Video kreator)": "new_followers",
        "Produk Dilihat": "product_views",
        "Klik Produk": "product_clicks",
        "Rasio pesanan per klik (LIVE)": "click_order_rate",
        "CTR": "ctr",
    },
    required=("creator", "gmv", "viewers", "live_orders"),
    keep_unknown=True)


class MissingHeadersError(ValueError):
    """Raised when export files lack required headers; names every missing one."""

    def __init__(self, missing: Sequence[str]):
        self.missing = list(missing)
        super().__init__("missing required headers: " + ", ".join(self.missing))


# ---------------------------------------------------------------- decoding

@cache
def _column_index(letters: str) -> int | None:
    """From 0 for A; none for what isn't a column."""
    if not re.fullmatch("[A-Z]+", letters):
        return None
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(elem) -> str:
    return "".join(t.text or "" for t in elem.iter(f"{_NS}t"))


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    sheet = wb.find(f"{_NS}sheets/{_NS}sheet")
    rid = sheet.get(f"{_REL_NS}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG_REL_NS}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else "xl/" + target
    raise ValueError("workbook has no first sheet")


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
    return [_text_of(si) for si in root.iter(f"{_NS}si")]


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date or time."""
    if "xl/styles.xml" not in zf.namelist():
        return set()
    root = ET.fromstring(zf.read("xl/styles.xml"))
    custom = {}
    for fmt in root.iter(f"{_NS}numFmt"):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", fmt.get("formatCode", ""))
        custom[int(fmt.get("numFmtId"))] = bool(re.search(r"[yYdDhHsS]|m", code))
    xfs = root.find(f"{_NS}cellXfs")
    out = set()
    if xfs is not None:
        for i, xf in enumerate(xfs.findall(f"{_NS}xf")):
            fid = int(xf.get("numFmtId", "0"))
            if fid in _DATE_FORMAT_IDS or custom.get(fid, False):
                out.add(i)
    return out


def _serial_to_text(v: str) -> str | None:
    try:
        seconds = round(float(v) * 86400)
    except ValueError:
        return None
    return (_EXCEL_EPOCH + timedelta(seconds=seconds)).strftime("%Y-%m-%d %H:%M:%S")


def _cell_text(kind: str, style: str, raw: str | None, strings: list[str], dates: set[int]) -> str | None:
    if raw is None or kind == "e":
        return None
    if kind == "s":
        return strings[int(raw)]
    return _serial_to_text(raw) if kind not in ("str", "b") and int(style) in dates else raw


def iter_rows(content: bytes) -> Iterator[tuple[int, dict[int, str | None]]]:
    """Yield (row number, {column index: text}) for each row of the first sheet.

    The XML parser's own events are used, without a tree: an object for each
    element would cost more than all else.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        strings, dates = _shared_strings(zf), _date_styles(zf)
        rows: list[tuple[int, dict[int, str | None]]] = []
        row, cells, texts = None, {}, []
        column = kind = style = None
        parser = expat.ParserCreate(namespace_separator="}")
        parser.buffer_text = True

        def start(tag: str, attributes: dict[str, str]) -> None:
            nonlocal row, cells, texts, column, kind, style
            if tag == _CELL:
                ref = attributes.get("r", "")
                letters = ref.rstrip("0123456789")
                column = _column_index(letters) if letters != ref else None
                if column is not None and (at := int(ref[len(letters):])) != row:
                    row, cells = at, {}
                    rows.append((row, cells))
                kind, style, texts = attributes.get("t", "n"), attributes.get("s", "0"), None
            elif tag == _INLINE and kind == "inlineStr":
                texts = []
            elif tag == _TEXT and kind == "inlineStr" and texts is not None:
                parser.CharacterDataHandler = texts.append
            elif tag == _VALUE and kind != "inlineStr":
                texts = []
                parser.CharacterDataHandler = texts.append

        def end(tag: str) -> None:
            if tag == _TEXT or tag == _VALUE:
                parser.CharacterDataHandler = None
            elif tag == _CELL and column is not None:
                if kind == "inlineStr":
                    cells[column] = None if texts is None else "".join(texts)
                else:
                    cells[column] = _cell_text(kind, style, "".join(texts) if texts else None, strings, dates)

        parser.StartElementHandler, parser.EndElementHandler = start, end
        with zf.open(_first_sheet_path(zf)) as sheet:
            while chunk := sheet.read(_CHUNK):
                parser.Parse(chunk, False)
                # the last row may go on in the next chunk
                yield from rows[:-1]
                del rows[:-1]
            parser.Parse(b"", True)
            yield from rows


def _character(reference: re.Match) -> str:
    decimal, hexadecimal, name = reference.groups()
    return _NAMED[name] if name else chr(int(decimal or hexadecimal, 10 if decimal else 16))


def _serials_to_texts(serials: pa.Array) -> pa.Array:
    try:
        days = pc.cast(serials, pa.float64()).to_numpy(zero_copy_only=False)
    except pa.ArrowInvalid:
        days = np.array([np.nan])
    if not ((days >= 0) & (days < _LAST_SERIAL)).all():
        return pa.array([None if v is None else _serial_to_text(v) for v in serials.to_pylist()], pa.string())
    times = np.datetime64(_EXCEL_EPOCH, "s") + np.rint(days * 86400).astype("timedelta64[s]")
    return pc.cast(pa.array(times), pa.string())


def _row_pieces(zf: zipfile.ZipFile) -> Iterator[bytes | None]:
    """The XML of the first sheet's rows in pieces of whole rows; none where it can't be cut like this."""
    with zf.open(_first_sheet_path(zf)) as sheet:
        head, found, rest = sheet.read(_PIECE).partition(b"<sheetData>")
        if not found or re.search(b"""encoding=["'](?!utf-8["'])""", head, re.IGNORECASE):
            yield None
            return
        while more := sheet.read(_PIECE):
            end = max(rest.rfind(b"</row>"), 0)
            yield rest[:end]
            rest = rest[end:] + more
        rows, ended, _ = rest.partition(b"</sheetData>")
        yield rows if ended else None


def _texts_between(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The texts between places in ``data``; each starts where the one before ends or later."""
    places = np.append(np.stack([starts, ends], axis=1).ravel(), len(data)).astype(np.int32)
    pieces = pa.StringArray.from_buffers(2 * len(starts), pa.py_buffer(places), pa.py_buffer(data))
    return pieces.take(pa.array(np.arange(0, len(pieces), 2)))


def _cell_places(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number and column (from 0) of the cell references that start ``at`` these places, and where they end."""
    found = []
    for first, last, base, one in (b"AZ\x1a\x01", b"09\x0a\x00"):
        number = np.zeros(len(at), np.int64)
        while (more := ((char := data.take(at, mode="clip")) >= first) & (char <= last)).any():
            number = np.where(more, number * base + char - first + one, number)
            at = at + more
        found.append(number)
    return found[1], found[0] - 1, at


def _plain_cells(xml: bytes, strings: pa.Array, dates: set[int]) -> Cells | None:
    """The cells of some rows; none if any of them has another form than the usual one.

    Texts are cut out of ``xml`` by the places of its tags, so that no Python
    object is made for a cell.
    """
    if b"<!" in xml:
        return None
    if b"\r" in xml:
        xml = xml.replace(b"\r\n", b"\n").replace(b"\r", b"\n")
    data = np.frombuffer(xml, np.uint8)
    tags, ends = np.flatnonzero(data == ord("<")), np.flatnonzero(data == ord(">"))
    if len(ends) > len(tags):    # some are in texts
        ends = ends.take(np.searchsorted(ends, tags), mode="clip")
    if len(ends) < len(tags) or (tags > ends).any() or (ends[:-1] > tags[1:]).any():
        return None

    def letter(tag: np.ndarray, n: int) -> np.ndarray:
        return data.take(tags.take(tag, mode="clip") + n, mode="clip")

    cells = np.flatnonzero(data.take(tags + 1, mode="clip") == ord("c"))
    if any((letter(cells, n) != char).any() for n, char in enumerate(b' r="', 2)):
        return None
    rows, columns, heads_at = _cell_places(data, tags[cells] + 6)
    # tags around the text: none in an empty cell, <v>, or <is><t>
    empty, inner = data[ends[cells] - 1] == ord("/"), letter(cells + 1, 1)
    inline = ~empty & (inner == ord("i")) & (letter(cells + 2, 1) == ord("t"))
    depth = np.where(empty, 0, np.where(inline, 2, 1))
    last = cells + 2 * depth + 1
    closed = (inline | (inner == ord("v"))) & (letter(last, 1) == ord("/")) & (letter(last, 2) == ord("c"))
    joined = tags.take(cells + 1, mode="clip") == ends[cells] + 1
    if not (empty | closed & joined).all() or (columns < 0).any() or (data[heads_at] != ord('"')).any():
        return None
    starts = ends[cells + depth] + 1
    texts = _texts_between(data, starts, np.where(empty, starts, tags.take(cells + depth + 1, mode="clip")))
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:    # not UTF-8
        return None
    if b"&" in xml:
        coded = pc.match_substring(texts, "&")
        different = texts.filter(coded).dictionary_encode()
        plain = pa.array([_REFERENCE.sub(_character, text) for text in different.dictionary.to_pylist()], pa.string())
        texts = pc.replace_with_mask(texts, coded, plain.take(different.indices))
    if not inline.all():
        texts = pc.if_else(pc.or_(pa.array(inline), pc.not_equal(texts, "")), texts, None)
    heads = _texts_between(data, heads_at, ends[cells]).dictionary_encode()
    kinds = heads.indices.to_numpy()
    for n, head in enumerate(heads.dictionary.to_pylist()):
        kind, style = (re.search(f' {name}="([^"]*)"', head) for name in "ts")
        kind, style = kind[1] if kind else "n", style[1] if style else "0"
        here = kinds == n
        if (inline[here] != (kind == "inlineStr")).any() and not head.endswith("/"):
            return None
        if kind in ("s", "e") or kind not in ("inlineStr", "str", "b") and int(style) in dates:
            here = pa.array(here)
            raw = texts.filter(here)
            if kind == "s":
                raw = strings.take(pc.cast(raw, pa.int64()))
            else:
                raw = pa.nulls(len(raw), pa.string()) if kind == "e" else _serials_to_texts(raw)
            texts = pc.replace_with_mask(texts, here, raw)
    return rows, columns, texts


def _row_starts(numbers: np.ndarray) -> np.ndarray:
    """Whether each cell is the first of its row."""
    return np.diff(numbers, prepend=-1) != 0


def sheet_cells(content: bytes) -> Iterator[Cells]:
    """The cells that ``iter_rows`` finds, in pieces of whole rows.

    Python's work for each cell would cost more than all else, so usual cells
    are taken apart together. From the first piece with others on,
    ``iter_rows`` goes on.
    """
    done = 0
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        strings, dates = pa.array(_shared_strings(zf), pa.string()), _date_styles(zf)
        for xml in _row_pieces(zf):
            cells = None if xml is None else _plain_cells(xml, strings, dates)
            if cells is None:
                break
            done += int(_row_starts(cells[0]).sum())
            yield cells
        else:
            return
    for rows in batched(islice(iter_rows(content), done, None), _BATCH):
        flat = [(row, column, text) for row, cells in rows for column, text in cells.items()]
        numbers, columns, texts = zip(*flat, strict=True)
        yield np.array(numbers), np.array(columns), pa.array(texts, pa.string())


def _header_cells(content: bytes, header_row: int) -> dict[int, str | None]:
    """The cells of the header row; none if the sheet has no such row."""
    for row, cells in iter_rows(content):
        if row >= header_row:
            return cells if row == header_row else {}
    return {}


def _rows_of(cells: Cells, places: Sequence[int | None], first_row: int) -> tuple[np.ndarray, list[pa.Array]]:
    """The numbers of the rows from ``first_row`` on that have a text at one of ``places``, and their texts at each place."""
    numbers, columns, texts = cells
    starts = _row_starts(numbers)
    wanted = np.full(max(columns.max(initial=0), *[p or 0 for p in places]) + 1, -1)
    for n, place in enumerate(places):
        if place is not None:
            wanted[place] = n
    place = wanted[columns]
    used = place >= 0
    at = np.full((int(starts.sum()), len(places)), -1)
    at[np.cumsum(starts)[used] - 1, place[used]] = np.flatnonzero(used)
    filled = np.append(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False) > 0, False)
    rows = numbers[starts]
    kept = filled[at].any(axis=1) & (rows >= first_row)
    at = at[kept]
    return rows[kept], [texts.take(pa.array(column, mask=column < 0)) for column in at.T]


def _file_name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


def _places(headers: Mapping[int, str | None], layout: ExportLayout, columns: Sequence[str]) -> dict[int, str]:
    """The column that each cell of the header row stands over. Of several
    headers for one column, the one that the layout lists first wins."""
    ranks = {header: n for n, header in enumerate(layout.columns)}
    found: dict[str, tuple[int, int]] = {}
    for i, header in headers.items():
        text = (header or "").strip()
        column = _resolve(text, layout) or (text if layout.keep_unknown else None)
        if column in columns:
            place = (ranks.get(text, len(ranks)), i)
            found[column] = min(found.get(column, place), place)
    return {i: column for column, (_, i) in found.items()}


def _typed(column: str, dtype: str | None) -> Column:
    """A decoded column in its type. Unreadable times are null; an unreadable
    number fails the job, because money would vanish with it."""
    text = F.col(f"`{column}`")
    if dtype is None:
        return text
    if dtype == "timestamp_ntz":
        return text.try_cast(dtype).alias(column)
    number = text.try_cast("decimal(38,6)" if dtype == "bigint" else dtype)
    unreadable = F.raise_error(F.concat(F.lit(f"{column} is not a number: "), text))
    return F.when(F.trim(text) != "", F.coalesce(number, unreadable)).cast(dtype).alias(column)


def _resolve(header: str, layout: ExportLayout) -> str | None:
    """Column name of a header: trimmed header text mapped, or an already-mapped name."""
    text = header.strip()
    if text in layout.columns:
        return layout.columns[text]
    if text in layout.columns.values():
        return text
    return None


# ---------------------------------------------------------------- jobs

def _binary_files(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
            .option("recursiveFileLookup", "true").load(path).select("path", "content"))


def read_headers(spark: SparkSession, path: str, layout: ExportLayout) -> DataFrame:
    """One row per (export_file, header text) of each workbook's header row."""
    header_row = layout.header_row

    def headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for p, content in zip(batch["path"], batch["content"]):
                cells = _header_cells(bytes(content), header_row)
                out += [(_file_name(p), i, h) for i, h in sorted(cells.items()) if h is not None]
            yield pd.DataFrame(out, columns=["export_file", "col", "header"])

    return _binary_files(spark, path).mapInPandas(
        headers, "export_file string, col int, header string")


def output_columns(spark: SparkSession, path: str, layout: ExportLayout) -> list[str]:
    """Validate headers across all files and return the output column names.

    Only the distinct trimmed header texts travel to the driver (a bounded
    set), never rows. Every known column is returned, null where no workbook
    has it; layouts that keep unknown headers return only columns that exist,
    unless the folder has no workbooks.
    """
    headers = written(read_headers(spark, path, layout).select("export_file", F.trim("header").alias("h")), "export-headers")
    distinct = [r["h"] for r in headers.select("h").distinct().collect()]
    mapped = {h: _resolve(h, layout) for h in distinct}
    known_names = list(dict.fromkeys(layout.columns.values()))
    if not distinct:
        return known_names
    pairs = [x for h, c in mapped.items() if c is not None for x in (F.lit(h), F.lit(c))]
    to_column = F.create_map(*pairs) if pairs else F.create_map().cast("map<string,string>")
    per_file = (headers.withColumn("c", to_column[F.col("h")])
                .groupBy("export_file").agg(F.collect_set("c").alias("cols")))
    required = list(layout.required)
    lacking = per_file.select(F.explode(F.array_except(
        F.array(*[F.lit(c) for c in required]), F.col("cols"))).alias("m")).distinct().collect()
    missing = sorted({r["m"] for r in lacking}, key=required.index)
    if missing:
        reverse = {v: k for k, v in layout.columns.items()}
        raise MissingHeadersError([reverse.get(c, c) for c in missing])
    if not layout.keep_unknown:
        return known_names
    return ([c for c in known_names if c in mapped.values()]
            + sorted(h for h, c in mapped.items() if c is None and h))


def read_exports(spark: SparkSession, path: str, layout: ExportLayout) -> DataFrame:
    """Decode every workbook under ``path`` into one typed DataFrame.

    Columns: export_file, sheet_row, then the mapped columns in layout order
    (then unknown headers when the layout keeps them). Rows above the first
    data row never appear, nor do rows whose cells are all blank.
    """
    columns = output_columns(spark, path, layout)
    header_row, first_data_row = layout.header_row, layout.first_data_row

    names = ["export_file", "sheet_row", *columns]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p, content in zip(batch["path"], batch["content"], strict=True):
                name, workbook = _file_name(p.as_py()), content.as_py()
                where = {column: i for i, column in _places(_header_cells(workbook, header_row), layout, columns).items()}
                places = [where.get(column) for column in columns]
                for cells in sheet_cells(workbook):
                    rows, texts = _rows_of(cells, places, first_data_row)
                    if len(rows):
                        yield pa.RecordBatch.from_arrays([pa.repeat(name, len(rows)), pa.array(rows), *texts], names)

    text_schema = ", ".join(["export_file string", "sheet_row bigint"] + [f"`{c}` string" for c in columns])
    raw = _binary_files(spark, path).mapInArrow(decode, text_schema)
    return raw.select("export_file", "sheet_row", *[_typed(c, layout.types.get(c)) for c in columns])


def ingest_orders(spark: SparkSession, path: str) -> DataFrame:
    """Order export workbooks: header on row 1, a description row 2, data from row 3."""
    return read_exports(spark, path, ORDER_EXPORT)


def ingest_settlements(spark: SparkSession, path: str) -> DataFrame:
    """Settlement export workbooks: header on row 1, data from row 2.

    The order time may stand under any of ``ORDER_TIME_CANDIDATES``, another
    one in each workbook, and is null where there is none."""
    return read_exports(spark, path, SETTLEMENT_EXPORT)


def ingest_live_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Live export workbooks: a title and notes on rows 1-2, header on row 3."""
    return read_exports(spark, path, LIVE_EXPORT)
