"""A minimal .xlsx writer, so tests can build workbooks without a spreadsheet library.

Cells are written either through the shared-strings table or as inline
strings; ``None`` leaves the cell out. The XML is put together column by
column in Arrow, so that large workbooks are written quickly, too.
"""

import io
import zipfile
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.compute as pc

_CONTENT_TYPES = """<?xml version="1.0" encoding="UTF-8" standalone="yes"?>
<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">
<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>
<Default Extension="xml" ContentType="application/xml"/>
<Override PartName="/xl/workbook.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>
<Override PartName="/xl/worksheets/sheet1.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>
<Override PartName="/xl/sharedStrings.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sharedStrings+xml"/>
</Types>"""
_ROOT_RELS = """<?xml version="1.0" encoding="UTF-8" standalone="yes"?>
<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">
<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" Target="xl/workbook.xml"/>
</Relationships>"""
_WB_RELS = """<?xml version="1.0" encoding="UTF-8" standalone="yes"?>
<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">
<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="worksheets/sheet1.xml"/>
<Relationship Id="rId2" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/sharedStrings" Target="sharedStrings.xml"/>
</Relationships>"""
_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _col_letters(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _escaped(texts: pa.Array) -> pa.Array:
    for plain, reference in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ("\r", "&#13;")):
        texts = pc.replace_substring(texts, plain, reference)
    return texts


def workbook_bytes(sheet: str, header: list[str], rows: list[list], inline: bool = False) -> bytes:
    columns = list(zip(*rows)) if rows else [()] * len(header)
    return columns_workbook(sheet, header, [pa.array([None if v is None else str(v) for v in c], pa.string()) for c in columns], inline)


def _is_number(column: pa.Array) -> bool:
    """Whether all values can stand in number cells, which have no NaN and no infinity."""
    return pa.types.is_integer(column.type) or pa.types.is_floating(column.type) and pc.all(pc.is_finite(column)).as_py() is not False


def columns_workbook(sheet: str, header: list[str], columns: list[pa.Array], inline: bool = False) -> bytes:
    """A workbook from one array per column: numbers in number cells, all else as text."""
    height = len(columns[0])
    row = pa.array(range(2, height + 2)).cast(pa.string())
    texts = [pa.array(header, pa.string()), *[c.cast(pa.string()) for c in columns if not _is_number(c)]]
    shared = pa.array([], pa.string())
    if inline:
        texts, before, after = [_escaped(t) for t in texts], '" t="inlineStr"><is><t xml:space="preserve">', "</t></is></c>"
    else:
        coded, lengths = pa.concat_arrays(texts).dictionary_encode(), [len(t) for t in texts]
        shared, places = _escaped(coded.dictionary), coded.indices.cast(pa.string())
        texts = [places.slice(sum(lengths[:i]), n) for i, n in enumerate(lengths)]
        before, after = '" t="s"><v>', "</v></c>"
    names, *texts = texts
    cells = []
    for i, c in enumerate(columns):
        parts = ('"><v>', c.cast(pa.string()), "</v></c>") if _is_number(c) else (before, texts.pop(0), after)
        cells.append(pc.fill_null(pc.binary_join_element_wise(f'<c r="{_col_letters(i)}', row, *parts, ""), ""))
    first = "".join(f'<c r="{_col_letters(i)}1{before}{name}{after}' for i, name in enumerate(names.to_pylist()))
    xml_rows = [f'<row r="1">{first}</row>', *pc.binary_join_element_wise('<row r="', row, '">', *cells, "</row>", "").to_pylist()]
    sheet_xml = f'<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="{_MAIN}"><sheetData>{"".join(xml_rows)}</sheetData></worksheet>'
    sst = "".join(pc.binary_join_element_wise('<si><t xml:space="preserve">', shared, "</t></si>", "").to_pylist())
    sst_xml = f'<?xml version="1.0" encoding="UTF-8"?><sst xmlns="{_MAIN}" count="{len(shared)}" uniqueCount="{len(shared)}">{sst}</sst>'
    wb_xml = (
        f'<?xml version="1.0" encoding="UTF-8"?><workbook xmlns="{_MAIN}" xmlns:r="{_REL}">'
        f'<sheets><sheet name="{escape(sheet)}" sheetId="1" r:id="rId1"/></sheets></workbook>'
    )
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as z:
        z.writestr("[Content_Types].xml", _CONTENT_TYPES)
        z.writestr("_rels/.rels", _ROOT_RELS)
        z.writestr("xl/workbook.xml", wb_xml)
        z.writestr("xl/_rels/workbook.xml.rels", _WB_RELS)
        z.writestr("xl/worksheets/sheet1.xml", sheet_xml)
        z.writestr("xl/sharedStrings.xml", sst_xml)
    return buf.getvalue()
