"""Read one named sheet from a folder of ``.xlsx`` workbooks.

Spark has no spreadsheet source, so the workbooks are read as binary files
and each one is opened inside a task (an ``.xlsx`` file is a zip archive of
XML parts). A workbook cannot be split, so the work spreads by file: many
workbooks read in parallel, one task per group of files. A sheet is unpacked
and passed on piece by piece, so a full one needs no more memory than a short one,
apart from its shared strings.

Within the sheet, the first row holds the column names; every later row is a
record. Cells are read as text: shared strings, inline strings and plain
values alike; a missing cell is null. Text keeps its spaces and Unicode.

Most sheets hold nothing but plain cells. Their rows are matched by one regular
expression, many times faster than an XML parser builds them. The first piece with
anything else (formulas, formatted text, comments) hands the sheet to the parser.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from itertools import islice
from typing import IO
from xml.etree import ElementTree as ET

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starload.operators.publish import final_name

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")
#: A cell that may be missing, with the type and text of its value.
_PLAIN_CELL = (
    r'(?:<c r="%s[0-9]+"(?: s="[0-9]+")?(?:/>|(?: t="([a-zA-Z]+)")?>'
    r'(?:<v>|<is><t(?: xml:space="preserve")?>)([^<]*)(?:</v>|</t></is>)</c>))?'
)
_PLAIN_STRING = re.compile(r'<si><t(?: xml:space="preserve")?>([^<]*)</t></si>')
_REFERENCE = re.compile(r"&(?:#x([0-9a-fA-F]+)|#([0-9]+)|(amp|lt|gt|quot|apos));")
_NAMED = {"amp": "&", "lt": "<", "gt": ">", "quot": '"', "apos": "'"}
PIECE_BYTES = 4 << 20


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(node: ET.Element) -> str:
    """All text runs of a string item, concatenated (rich text keeps its pieces)."""
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _sheet_part(z: zipfile.ZipFile, sheet: str) -> str | None:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    rid = None
    for s in wb.iterfind("m:sheets/m:sheet", _NS):
        if s.get("name") == sheet:
            rid = s.get(f"{{{_NS['r']}}}id")
    if rid is None:
        return None
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iterfind("rel:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    return None


def _column_letters(index: int) -> str:
    letters, index = "", index + 1
    while index:
        index, last = divmod(index - 1, 26)
        letters = chr(65 + last) + letters
    return letters


def _decoded(text: str) -> str:
    """``text`` as an XML parser returns it: line ends as one newline, references replaced."""
    if "\r" in text:
        text = text.replace("\r\n", "\n").replace("\r", "\n")
    return _REFERENCE.sub(lambda m: _NAMED[m[3]] if m[3] else chr(int(m[1], 16) if m[1] else int(m[2])), text)


def _decoded_all(texts: list[str] | tuple[str, ...]) -> pa.Array:
    return pa.array([_decoded(t) if "&" in t or "\r" in t else t for t in texts], pa.string())


def _shared_strings(z: zipfile.ZipFile) -> pa.Array:
    if "xl/sharedStrings.xml" not in z.namelist():
        return pa.array([], pa.string())
    part = z.read("xl/sharedStrings.xml")
    if b"<si>" in part and b"<!" not in part:
        plain = _PLAIN_STRING.findall(part.decode())
        if len(plain) == part.count(b"<si"):
            return _decoded_all(plain)
    return pa.array([_text_of(si) for si in ET.fromstring(part).iterfind("m:si", _NS)], pa.string())


def _parsed_rows(sheet: IO[bytes], shared: pa.Array) -> Iterator[list[str | None]]:
    """The rows of any sheet as lists of cell texts (None for a missing cell)."""
    for _, row in ET.iterparse(sheet):
        if row.tag != f"{{{_NS['m']}}}row":
            continue
        cells: dict[int, str | None] = {}
        for pos, c in enumerate(row.iterfind("m:c", _NS)):
            ref = c.get("r")
            col = _column_index(_CELL_REF.match(ref).group(1)) if ref else pos
            kind = c.get("t")
            if kind == "inlineStr":
                node = c.find("m:is", _NS)
                cells[col] = _text_of(node) if node is not None else None
            else:
                v = c.find("m:v", _NS)
                if v is None:
                    cells[col] = None
                elif kind == "s":
                    cells[col] = shared[int(v.text)].as_py()
                else:
                    cells[col] = v.text
        width = max(cells) + 1 if cells else 0
        yield [cells.get(i) for i in range(width)]
        row.clear()


def _plain_pieces(sheet: IO[bytes], width: int) -> Iterator[list[tuple[str, ...]] | None]:
    """Type and text of each cell, row by row, for one piece of the sheet after
    another; None, and no more, where a piece holds anything but plain cells."""
    cells = "".join(_PLAIN_CELL % _column_letters(i) for i in range(width))
    plain_row = re.compile(f"<row(?: [^<>]*)?(?:/>|>{cells}</row>)")
    rest = b""
    while piece := sheet.read(PIECE_BYTES):
        rest += piece
        last = b"</sheetData>" in rest
        end = rest.rfind(b"</sheetData>" if last else b"</row>")
        if end < 0 or b"<!" in rest:
            break
        end += 0 if last else len(b"</row>")
        text, rest = rest[:end], rest[end:]
        rows = plain_row.findall(text.decode())
        if len(rows) != text.count(b"<row"):
            break
        yield rows
        if last:
            return
    yield None


def _cell_texts(kinds: tuple[str, ...], values: tuple[str, ...], shared: pa.Array) -> pa.Array:
    kind, value = pa.array(kinds, pa.string()), _decoded_all(values)
    # A value without text is null, but an inline string without text is an empty one.
    texts = pc.if_else(pc.or_(pc.not_equal(value, ""), pc.equal(kind, "inlineStr")), value, None)
    is_shared = pc.equal(kind, "s")
    if not pc.any(is_shared).as_py():
        return texts
    return pc.if_else(is_shared, shared.take(pc.if_else(is_shared, value, None).cast(pa.int64())), texts)


def sheet_batches(content: bytes, sheet: str, columns: list[str]) -> Iterator[pa.RecordBatch]:
    """The sheet's records, some thousands at a time, with ``columns`` as text."""
    schema = pa.schema([(c, pa.string()) for c in columns])
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        part = _sheet_part(z, sheet)
        if part is None:
            return
        shared = _shared_strings(z)
        with z.open(part) as f:
            header = next(_parsed_rows(f, shared), None)
        if header is None:
            return
        where = {name: i for i, name in enumerate(header) if name is not None}
        done = 0
        with z.open(part) as f:
            for rows in _plain_pieces(f, len(header)):
                if rows is None:
                    break
                records = rows if done else rows[1:]
                done += len(rows)
                if records:
                    cells = list(zip(*records)) if header else []
                    found = {c: _cell_texts(cells[2 * where[c]], cells[2 * where[c] + 1], shared) for c in columns if c in where}
                    yield pa.record_batch([found.get(c, pa.nulls(len(records), pa.string())) for c in columns], schema=schema)
            else:
                return
        with z.open(part) as f:
            records = islice(_parsed_rows(f, shared), max(done, 1), None)
            while some := list(islice(records, 10_000)):
                texts = [[r[where[c]] if c in where and where[c] < len(r) else None for r in some] for c in columns]
                yield pa.record_batch([pa.array(t, pa.string()) for t in texts], schema=schema)


def read_workbooks(spark: SparkSession, path: str, sheet: str, columns: list[str]) -> DataFrame:
    """Rows of ``sheet`` from every ``.xlsx`` under ``path``, all columns as text.

    The header row names the columns; ``columns`` fixes the output schema and
    order, and a column missing from a workbook's header reads as null.
    """
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for files in batches:
            for content in files.column("content"):
                yield from sheet_batches(content.as_py(), sheet, columns)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path)
    return files.select("content").mapInArrow(parse, schema)


def ingest_workbooks(spark: SparkSession, path: str, sheet: str, columns: list[str]) -> DataFrame:
    """Read ``sheet`` from every workbook and register it as a temporary view.

    A spreadsheet importer names the table after the sheet with a trailing
    '$' (``prod_dimen$``); the view takes the final name without it.
    """
    df = read_workbooks(spark, path, sheet, columns)
    df.createOrReplaceTempView(final_name(f"{sheet}$"))
    return df
