"""Staged copies are replaced only by whole new ones, and the county table is built from them."""

from __future__ import annotations

import datetime as dt

import pytest

from tidystage.plans import county
from tidystage.sources.csv import read_text_csv
from tidystage.sources.staging import headed_parts, stage_sources, staged_copy

# Made-up deliveries in place of a web server.
COVID = (b'date,county,state,fips,cases,deaths\n2020-03-01,"Do\xc3\xb1a, Ana ",N,2,1,\n2020-03-01,"DO\xc3\x91A, ANA ",N,1,1,\n'
         b'2020-03-02,"Do\xc3\xb1a, Ana ",N,,5,1.0\n2020-03-02,Unknown,N,,9,9\n2020-03-02,"""B"" x",N,,3,0')
MASKS = b"COUNTYFP,NEVER,RARELY,SOMETIMES,FREQUENTLY,ALWAYS\n1,0.1,,0.2,0.3,0.4\n"
SOURCES = {"univ_covid": "https://example.org/u", "covid": "https://example.org/c", "maskuse": "https://example.org/m"}


def web(**pages):
    def read(url):
        page = pages[url[-1]]
        for i in range(0, len(page), 7):
            yield page[i:i + 7]
        if page.endswith(b"..."):
            raise OSError("connection lost")
    return read


@pytest.mark.parametrize("size", [1, 10, 60, 10_000])
def test_parts_are_cut_between_records(size):
    body = b'a,b\n1,"x\ny"\n2,"say ""hi""\n"\n\n3,z'
    parts = list(headed_parts((body[i:i + 3] for i in range(0, len(body), 3)), size))
    assert all(p.startswith(b"a,b\n") and p.count(b'"') % 2 == 0 for p in parts)
    assert b"".join(p[4:] for p in parts) == body[4:] and (len(parts) > 2) == (size < 15)


def test_bodies_that_break_off_or_are_empty():
    assert list(headed_parts([b"a,b"])) == [b"a,b"]
    for body in (b"", b'a,b\n1,"x'):
        with pytest.raises(ValueError):
            list(headed_parts([body]))


def test_county_table_from_downloads(spark, tmp_path):
    raw, out = str(tmp_path / "raw"), str(tmp_path / "out")
    table, report = county.refresh_county_table(spark, SOURCES, raw, out, web(c=COVID, m=MASKS))
    assert [(r["name"], r.rows) for r in report.collect()] == [("univ_covid", None), ("covid", 5), ("maskuse", 1)]
    want = {("doña, ana ", "n", 5, 1, dt.date(2020, 3, 2), 1, 0.1, None, 0.2, 0.3, 0.4),
            ('"b" x', "n", 3, 0, dt.date(2020, 3, 2), None, None, None, None, None, None)}
    assert set(map(tuple, table.collect())) == want
    assert read_text_csv(spark, out).count() == 2

    # The next day one download breaks off and the other lacks a column: both earlier copies stay.
    before = [staged_copy(spark, raw, name) for name in ("covid", "maskuse")]
    table, report = county.refresh_county_table(spark, SOURCES, raw, out, web(c=COVID + b"\n...", m=b"error\nbusy\n"))
    assert all(r.error for r in report.collect())
    assert [staged_copy(spark, raw, name) for name in ("covid", "maskuse")] == before
    assert set(map(tuple, table.collect())) == want

    # A whole new delivery replaces its copy.
    table, _ = county.refresh_county_table(spark, SOURCES, raw, out, web(c=COVID.replace(b",5,1.0", b",8,2"), m=MASKS))
    assert {r.cases for r in table.collect()} == {8, 3}


def test_no_table_without_any_copy(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        county.refresh_county_table(spark, SOURCES, str(tmp_path / "raw"), str(tmp_path / "out"), web(c=COVID))
    assert not (tmp_path / "out").exists()


def test_local_sources(spark, tmp_path):
    (tmp_path / "x.csv").write_bytes(COVID)
    report = stage_sources(spark, {"covid": str(tmp_path / "x.csv")}, str(tmp_path / "raw")).collect()
    assert [(r["name"], r.rows, r.error) for r in report] == [("covid", 5, None)]
    assert read_text_csv(spark, staged_copy(spark, str(tmp_path / "raw"), "covid")).where("county = '\"B\" x'").count() == 1
