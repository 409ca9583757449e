"""Build tiny .xlsx files for reader tests: a shared-strings table, inline
strings, numbers and one date-time style. All cell values are made up."""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"


def build(rows: dict[int, list], dates: set[tuple[int, int]] = frozenset()) -> bytes:
    strings: list[str] = []
    cells_xml = []
    for r in sorted(rows):
        cells = []
        for i, v in enumerate(rows[r]):
            ref = f"{chr(65 + i)}{r}"
            if v is None:
                continue
            if isinstance(v, (int, float)):
                style = ' s="1"' if (r, i) in dates else ""
                cells.append(f'<c r="{ref}"{style}><v>{v}</v></c>')
            elif i % 2:
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(v)}</t></is></c>')
            else:
                strings.append(v)
                cells.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
        cells_xml.append(f'<row r="{r}">{"".join(cells)}</row>')
    sst = "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in strings)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{_MAIN}" xmlns:r="http://schemas.openxmlformats.org/'
                    'officeDocument/2006/relationships"><sheets><sheet name="S" sheetId="1" r:id="rId1"/>'
                    '</sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                    '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{_MAIN}">{sst}</sst>')
        zf.writestr("xl/styles.xml", f'<styleSheet xmlns="{_MAIN}"><cellXfs><xf numFmtId="0"/>'
                    '<xf numFmtId="22"/></cellXfs></styleSheet>')
        zf.writestr("xl/worksheets/sheet1.xml",
                    f'<worksheet xmlns="{_MAIN}"><sheetData>{"".join(cells_xml)}</sheetData></worksheet>')
    return buf.getvalue()
