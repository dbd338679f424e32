"""File formats: hand-assembled dBASE and workbook bytes, round trips and the CSV scan."""

from __future__ import annotations

import datetime as dt
import io
import os
import struct
import tempfile
import zipfile

import pytest
from pyspark.sql.types import StructType

from tidystage.sources.csv import csv_scan
from tidystage.sources.dbf import dbf_scan, read_dbf
from tidystage.sources.xlsx import xlsx_scan
from tidystage.sources.xlsx_codec import read_first_sheet, write_workbook


def _dbf(rows, deleted_at=()):
    fields = [(b"VALUE", b"N", 4), (b"COUNT", b"N", 8), (b"NAME", b"C", 6), (b"DAY", b"D", 8), (b"OK", b"L", 1)]
    rec_len = 1 + sum(f[2] for f in fields)
    head_len = 32 + 32 * len(fields) + 1
    out = bytearray(struct.pack("<BBBBIHH20x", 3, 124, 1, 1, len(rows), head_len, rec_len))
    for name, kind, length in fields:
        out += struct.pack("<11sc4xBB14x", name, kind, length, 0)
    out += b"\r"
    for i, (v, c, n, d, ok) in enumerate(rows):
        out += b"*" if i in deleted_at else b" "
        out += (str(v).rjust(4) if v is not None else " " * 4).encode()
        out += str(c).rjust(8).encode() + n.ljust(6).encode() + d.encode() + ok.encode()
    out += b"\x1a"
    return bytes(out)


def test_dbf_decoder_skips_deleted_records():
    data = _dbf([(0, 10, "a", "20200101", "T"), (5, 3, "bb", "20200102", "F"), (7, 1, "c", "        ", "?"),
                 (None, 2, "d", "20200104", "Y")], deleted_at={1})
    names, recs = read_dbf(data)
    assert names == ["VALUE", "COUNT", "NAME", "DAY", "OK"]
    assert recs == [[0, 10, "a", dt.date(2020, 1, 1), True], [7, 1, "c", None, None],
                    [None, 2, "d", dt.date(2020, 1, 4), True]]


def test_dbf_scan_reads_many_files(spark):
    folder = tempfile.mkdtemp(prefix="dbf-")
    os.makedirs(os.path.join(folder, "raw"))
    for name, rows in (("a", [(0, 9, "x", "20200101", "T"), (3, 4, "y", "20200101", "T")]),
                       ("b", [(1, 1, "z", "20200101", "T")])):
        with open(os.path.join(folder, "raw", f"{name}_canopy.dbf"), "wb") as f:
            f.write(_dbf(rows, deleted_at={0} if name == "a" else ()))
    got = sorted(map(tuple, dbf_scan(spark, folder, StructType.fromDDL("VALUE bigint, COUNT bigint")).collect()))
    assert got == [("raw/a_canopy.dbf", 0, 3, 4), ("raw/b_canopy.dbf", 0, 1, 1)]


@pytest.mark.parametrize("range_bytes", [27, 400, 5000])
def test_dbf_scan_of_large_tables_in_ranges(spark, tmp_path, range_bytes):
    tables = {"a": ([(i, i * 7, "x", "20200101", "T") for i in range(40)], {0, 3, 4, 20, 39}),
              "b": ([(1, 1, "z", "20200101", "T")], ()), "none": ([], ())}
    want = []
    for name, (rows, deleted) in tables.items():
        (tmp_path / f"{name}.dbf").write_bytes(_dbf(rows, deleted))
        want += [(f"{name}.dbf", i, *r[:2]) for i, r in enumerate(r for j, r in enumerate(rows) if j not in deleted)]
    got = dbf_scan(spark, str(tmp_path), StructType.fromDDL("VALUE bigint, COUNT bigint"), range_bytes=range_bytes)
    assert sorted(map(tuple, got.collect())) == sorted(want)


def _hand_xlsx():
    # A workbook assembled by hand: shared strings, a sparse row, a date-formatted number.
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel}><sheets><sheet name="S" sheetId="1" r:id="rId7"/>'
                                      f'</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId7" Type="x" Target="worksheets/data.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst {ns}><si><t>name</t></si><si><t>pay</t></si>'
                                           f'<si><r><t>Ann </t></r><r><t>Lee</t></r></si><si><t>hired</t></si></sst>')
        z.writestr("xl/styles.xml", f'<styleSheet {ns}><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs>'
                                    f'</styleSheet>')
        z.writestr("xl/worksheets/data.xml",
                   f'<worksheet {ns}><sheetData>'
                   f'<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>3</v></c></row>'
                   f'<row r="2"><c r="A2" t="s"><v>2</v></c><c r="B2"><v>52000.5</v></c>'
                   f'<c r="C2" s="1"><v>36896</v></c></row>'
                   f'<row r="3"><c r="B3"><v>7</v></c></row>'
                   f'</sheetData></worksheet>')
    return buf.getvalue()


def test_hand_assembled_workbook():
    header, rows = read_first_sheet(_hand_xlsx())
    assert header == ["name", "pay", "hired"]
    assert rows == [["Ann Lee", 52000.5, dt.datetime(2001, 1, 5)], [None, 7.0, None]]


def test_workbook_round_trip():
    # Made-up cell values including white space, quotes and markup characters.
    rows = [["  padded ", 1.5, dt.date(2020, 2, 29), True, None], ['say "hi" <b>&', -2.0, None, False, "x"]]
    header, back = read_first_sheet(write_workbook(["a", "b", "c", "d", "e"], rows))
    assert header == ["a", "b", "c", "d", "e"]
    assert back[0][:2] == rows[0][:2] and back[0][2] == dt.datetime(2020, 2, 29) and back[0][3] is True
    assert back[1] == ['say "hi" <b>&', -2.0, None, False, "x"]


def test_xlsx_scan(spark):
    folder = tempfile.mkdtemp(prefix="xlsx-")
    with open(os.path.join(folder, "w.xlsx"), "wb") as f:
        f.write(_hand_xlsx())
    got = [tuple(r) for r in xlsx_scan(spark, folder, StructType.fromDDL("name string, pay double")).collect()]
    assert got == [("w.xlsx", 1, "Ann Lee", 52000.5), ("w.xlsx", 2, None, 7.0)]


def test_csv_scan_tokens_and_types(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "t.csv")
    # Made-up delivered table: quoted commas, NA tokens, UNKNOWN and currency text, no final newline.
    with open(path, "w") as f:
        f.write('University,acres,"Royalties, FY",held\n'
                'Alpha,143684,"$450,000",UNKNOWN\n'
                'Beta,150525,N/A,441.6\n'
                ' Gamma ,89321,$0,\n'
                'Delta,1,NaN,"42,572"')
    df = csv_scan(spark, path)
    assert df.columns == ["University", "acres", "Royalties, FY", "held"]
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["string", "bigint", "string", "string"]
    rows = [tuple(r) for r in df.collect()]
    assert rows == [("Alpha", 143684, "$450,000", "UNKNOWN"), ("Beta", 150525, None, "441.6"),
                    (" Gamma ", 89321, "$0", None), ("Delta", 1, None, "42,572")]
