"""Pseudonyms keep their format and link equal values; everything else stays."""

import re

from pyspark.sql import functions as F

from tests.llm.rows import documents, odd_texts
from tidystage.llm.pseudonyms import DAYS_HIGH, DAYS_LOW, feistel, pseudonymize

# Personal data made up for the test.
CARD, PHONE, ADDRESS, DATE, MAIL = "4041894974608795", "+1 (212) 555-0147", "152.143.123.131", "1984-02-29", "ann.b+c@mail.example.com"


def test_feistel_is_one_to_one(spark):
    pairs = spark.range(96 * 487).select(feistel(F.col("id") % 96, F.floor(F.col("id") / 96), F.lit(96), F.lit(487), "k").alias("p"))
    got = pairs.agg(F.count_distinct("p"), F.min("p.a"), F.max("p.a"), F.min("p.b"), F.max("p.b")).first()
    assert tuple(got) == (96 * 487, 0, 95, 0, 486)


def test_values_are_replaced_in_their_format(spark):
    text = f"a {CARD} b {PHONE}, c {ADDRESS}. d {DATE} e {MAIL}. f 4041894974608796 999.1.1.1 é{DATE}"
    texts = odd_texts() + [text, "pay " + CARD + "###", "a2"]
    got = {r.doc_id: r for r in pseudonymize(documents(spark, texts, "pieces"), "key").collect()}
    plain = len(odd_texts())
    assert all(got[i].text == t for i, t in enumerate(texts[:plain]))
    new = got[plain].text
    shape = (r"a (\d{16}) b (\+1 \(\d{3}\) \d{3}-\d{4}), c ((?:\d{1,3}\.){3}\d{1,3})\. d (\d{4}-\d\d-\d\d) e "
             r"([a-p]{12}@mail\.example\.com)\. f 4041894974608796 999\.1\.1\.1 é(\d{4}-\d\d-\d\d)")
    found = re.fullmatch(shape, new)
    assert found and not any(v in new for v in (CARD, PHONE, ADDRESS, DATE, MAIL))
    assert found[4] == found[6] and all(int(x) < 256 for x in found[3].split("."))
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(found[1]))]
    assert sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    assert got[plain + 1].text == f"pay {found[1]}###"
    assert got[plain].pieces == "x" and got[plain + 2].text == "a2"


def test_values_beside_other_numbers(spark):
    # Personal data made up for the test.
    values = [CARD, "4041 8949 7460 8795", "4041-8949-7460-8795", "3782 822463 10005", PHONE, "+33 1 23 45 67 89", "+49 30 123456",
              ADDRESS, DATE, MAIL]
    plain = ["12/27", "2024 x", "x 123"]
    alone = dict(zip(values + plain, [r.text for r in pseudonymize(documents(spark, values + plain), "key").orderBy("doc_id").collect()]))
    assert all((alone[v] == v) == (v in plain) for v in alone)
    pairs = [(a, b) for a in alone for b in alone]
    got = pseudonymize(documents(spark, [f"{a} {b}" for a, b in pairs]), "key").orderBy("doc_id").collect()
    assert [r.text for r in got] == [f"{alone[a]} {alone[b]}" for a, b in pairs]
    numbers = [f"{CARD} 123", f"12 {CARD}", "4041 8949 7460 8795 123", "12 4041 8949 7460 8795", f"{PHONE} 42"]
    hidden = [r.text for r in pseudonymize(documents(spark, numbers), "key").orderBy("doc_id").collect()]
    spaced = alone["4041 8949 7460 8795"]
    assert hidden == [f"{alone[CARD]} 123", f"12 {alone[CARD]}", f"{spaced} 123", f"12 {spaced}", f"{alone[PHONE]} 42"]


def test_all_years_and_national_forms(spark):
    # Personal data made up for the test.
    dates = ["1900-01-01", "1919-12-31", "2048-01-01", "2099-12-31", "1984/02/29", "29.02.1984", "29/02/1984", "02/29/1984", "9.2.1984"]
    phones = [PHONE, "(212) 555-0147", "212-555-0147", "+33 1 23 45 67 89", "01 23 45 67 89", "030 1234567", "020 7946 0958", "612 34 56 78"]
    kept = ["2023-02-29", "31.04.1999", "1.2.3", "version 10.12.2024.5", "12 345 678"]
    rows = pseudonymize(documents(spark, dates + phones + kept), "key").orderBy("doc_id").collect()
    new = dict(zip(dates + phones + kept, [r.text for r in rows]))
    assert all((new[v] == v) == (v in kept) for v in new), new
    for v in dates[:8] + phones:
        assert re.sub("[0-9]", "9", new[v]) == re.sub("[0-9]", "9", v)
    digits = lambda v: re.sub("[^0-9]", "", new[v])
    assert digits(PHONE)[1:] == digits("(212) 555-0147") == digits("212-555-0147")
    assert digits("+33 1 23 45 67 89")[2:] == digits("01 23 45 67 89")[1:]
    year, month, day = re.findall("[0-9]+", new["1984/02/29"])
    assert new["29.02.1984"] == f"{day}.{month}.{year}" and new["02/29/1984"] == f"{month}/{day}/{year}"
    assert DAYS_HIGH * DAYS_LOW == 73049  # days from 1900 to 2099


def test_every_notation_of_a_phone_number_gets_the_same_digits(spark):
    # Phone and social security numbers and mail addresses made up for the test.
    phones = [["+33 1 23 45 67 89", "+33123456789", "+33.1.23.45.67.89"], ["+34 612 34 56 78", "+34612345678"],
              ["+358 40 123 4567", "+358401234567"], ["+1 212 555 0147", "+12125550147"]]
    other = ["078-05-1120", "ann@müller.example", "000-12-3456", "2078-05-1120"]
    texts = [p for same in phones for p in same] + other
    new = dict(zip(texts, [r.text for r in pseudonymize(documents(spark, texts), "key").orderBy("doc_id").collect()]))
    for same, code in zip(phones, ("+33", "+34", "+358", "+1")):
        assert len({re.sub("[^0-9]", "", new[p]) for p in same}) == 1
        assert all(new[p] != p and new[p].startswith(code) for p in same)
    assert re.fullmatch(r"\d{3}-\d\d-\d{4}", new[other[0]]) and new[other[0]] != other[0]
    assert re.fullmatch("[a-p]{12}@müller.example", new[other[1]])
    assert [new[t] for t in other[2:]] == other[2:]
