"""Reading sheets piece by piece, plain ones and others."""

import io
import tracemalloc
import zipfile

import pyarrow as pa
import pytest

from starload.sources import workbook
from xlsx_files import columns_workbook, workbook_bytes

SHEET = "xl/worksheets/sheet1.xml"


def _records(content, columns):
    return [tuple(r.values()) for b in workbook.sheet_batches(content, "s", columns) for r in b.to_pylist()]


def _with_rows(xml_rows):
    """A workbook with sheet ``s`` whose rows below the header ``a, b`` are given as XML."""
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(workbook_bytes("s", ["a", "b"], [["shared", None]]))) as old, zipfile.ZipFile(out, "w") as new:
        for name in old.namelist():
            part = old.read(name)
            new.writestr(name, part.replace(b"</sheetData>", xml_rows.encode() + b"</sheetData>") if name == SHEET else part)
    return out.getvalue()


def test_a_longer_sheet_needs_no_more_memory(monkeypatch):
    monkeypatch.setattr(workbook, "PIECE_BYTES", 1 << 16)

    def peak(rows):
        content = columns_workbook("s", ["a", "b"], [pa.array([f"text {i}" for i in range(rows)]), pa.array(range(rows))], inline=True)
        tracemalloc.start()
        read = sum(b.num_rows for b in workbook.sheet_batches(content, "s", ["a", "b"]))
        most = tracemalloc.get_traced_memory()[1] - len(content)
        tracemalloc.stop()
        assert read == rows
        return most

    peak(2_000)
    assert peak(40_000) < 2 * peak(4_000)


@pytest.mark.parametrize("piece", [150, 1 << 20])
@pytest.mark.parametrize(
    ("xml", "want"),
    [
        ('<c r="A4" s="3"/><c r="B4"><v>2.5</v></c>', (None, "2.5")),
        ('<c r="A4" t="inlineStr"><is><t></t></is></c><c r="B4" t="s"><v>0</v></c>', ("", "a")),
        ('<c r="A4" t="str"><v>&lt;&#65;&#x42;&amp;lt;&#13;\r\n</v></c>', ("<AB&lt;\r\n", None)),
        ('<c r="A4"><f>1+1</f><v>2</v></c>', ("2", None)),
        ('<c r="A4" t="inlineStr"><is><r><t>two </t></r><r><t>runs</t></r></is></c>', ("two runs", None)),
        ('<!-- </row> --><c r="B4" t="str"><v><![CDATA[<row>]]></v></c>', (None, "<row>")),
        ("<c><v>1</v></c><c><v>2</v></c><c><v>3</v></c>", ("1", "2")),
    ],
)
def test_plain_and_other_cells(monkeypatch, piece, xml, want):
    # Small pieces end between the rows, so the parser takes over in the middle of the sheet.
    monkeypatch.setattr(workbook, "PIECE_BYTES", piece)
    plain = "".join(f'<row r="{i}"><c r="A{i}"><v>{i}</v></c></row>' for i in range(5, 25))
    content = _with_rows(f'<row r="3"/>{plain}<row r="4" spans="1:2">{xml}</row>{plain}')
    numbers = [(str(i), None) for i in range(5, 25)]
    assert _records(content, ["a", "b"]) == [("shared", None), (None, None), *numbers, want, *numbers]
    assert _records(content, ["b", "other"])[22] == (want[1], None)


def test_numbers_and_line_ends_survive_a_workbook():
    columns = [pa.array(["x\r\ny", None, "", "ä & <b>"]), pa.array([0.1, None, -1e300, 5e-324]), pa.array([1.0, float("nan"), None, float("inf")])]
    for inline in (False, True):
        got = _records(columns_workbook("s", ["a", "b", "c"], columns, inline), ["a", "b", "c"])
        assert [r[0] for r in got] == columns[0].to_pylist()
        assert [None if r[1] is None else float(r[1]) for r in got] == columns[1].to_pylist()
        assert [r[2] for r in got] == ["1", "nan", None, "inf"]
