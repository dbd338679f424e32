"""Personal data replaced by keyed pseudonyms of the same format, in Spark expressions only.

Card numbers, phone numbers, network addresses and dates are validated, read as two numbers and
permuted by a Feistel network: each round adds a keyed hash of one half to the other, which is
one-to-one whatever the key. So equal values get equal pseudonyms in every document, and different
values of one kind get different ones. The local part of an e-mail address becomes twelve letters
of a keyed hash. A phone number keeps its country code and gets the same digits however it is spaced. Dates are read day first unless only the other order is possible; two dates written
in different orders may get the same pseudonym. Dates with the month's name, and phone numbers without
'+' that are one row of digits or three groups of three, look like other text and stay. So do
bank account numbers, network addresses of the longer form, and social security numbers without hyphens.
"""

from __future__ import annotations

import os
import secrets
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidystage.llm.texts import read_documents

ROUNDS = 8
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[\p{L}0-9-]+(?:\.[\p{L}0-9-]+)+"
ADDRESS = r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\.?[0-9])"
#: Year first, or day or month first, with the same sign twice.
DATE = "(?:" + "|".join(
    [rf"(?<![0-9{x}])(?:19|20)[0-9]{{2}}{x}[0-9]{{2}}{x}[0-9]{{2}}(?![0-9{x}])" for x in "-/"]
    + [rf"(?<![0-9])(?<![0-9][./-])[0-9]{{1,2}}{x}[0-9]{{1,2}}{x}(?:19|20)[0-9]{{2}}(?![./-]?[0-9])" for x in (r"\.", "/", "-")]) + ")"
#: Cards are printed in one piece or in groups parted by the same sign throughout. Groups of four are
#: matched as a whole run, in which the check sum then finds the cards. A run, and a phone number of
#: open length, ends before a group that begins another value, a fraction or a time.
_OTHER = rf"{ADDRESS}|{DATE}|[0-9]+[/:,][0-9]|[0-9]{{4}}[ -][0-9]{{6}}[ -][0-9]{{4}}"
RUN = "|".join(rf"[0-9]{{4}}(?:{x}(?!{_OTHER})[0-9]{{4}}){{2}}{x}(?!{_OTHER})(?:[0-9]{{1,3}}(?![0-9])|[0-9]{{4}}"
               rf"(?:{x}(?!{_OTHER}|[0-9]{{4}}(?:{y}[0-9]{{4}}){{3}})[0-9]{{4}})*(?:{x}(?!{_OTHER})[0-9]{{1,3}}(?![0-9]))?)"
               for x, y in (" -", "- "))
CARD = ("(?<![0-9])(?:[0-9]{13,19}|" + RUN + "|" + "|".join(
    f"[0-9]{{4}}{x}[0-9]{{6}}{x}[0-9]{{4,5}}|[0-9]{{6}}{x}[0-9]{{13}}" for x in " -") + ")(?![0-9])")
#: Digits after the country code, where a country's numbers all have the same length.
PHONE_DIGITS = {10: "1|7|30|44|52|57|58|63|90|91|92|98", 9: "27|31|33|34|41|48|56|61|212|213|351|380|420|966", 8: "45|47|65"}
_GROUP = rf"(?!{_OTHER}|{CARD})[0-9]{{2,4}}"
PHONE = (r"\+(?:" + "|".join(rf"(?:{codes})(?:[ .-]?\(?[0-9]\)?){{{n}}}(?<=[0-9])" for n, codes in PHONE_DIGITS.items())
         + r"|(?:39|43|49)[ .-]?\(?[0-9]{2,5}\)?[ .-]?[0-9]{5,8}(?![0-9])"  # an area code and one piece
         + rf"|[0-9]{{1,3}}[ .-]?\(?{_GROUP}\)?(?:[ .-]?{_GROUP}){{2,3}})(?![0-9])")
#: Phone numbers without a country code: three, three and four digits, or a leading 0, or three and three pairs.
NATIONAL = (r"(?<![0-9A-Za-z+])(?<![0-9][ .,/-])(?:(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ .-])[2-9][0-9]{2}[ .-][0-9]{4}"
            r"|0[1-9](?:(?: [0-9]{2}){4}|(?:\.[0-9]{2}){4}|(?:-[0-9]{2}){4})|[6-9][0-9]{2}(?: [0-9]{2}){3}"
            r"|(?:\(0[1-9][0-9]{1,4}\) ?|0[1-9][0-9]{1,4}(?: ?[/-] ?| ))(?:[0-9]{5,8}|[0-9]{3,4}[ -][0-9]{3,4}))(?![0-9]|[.,/:-][0-9])")
#: Social security numbers: three, two and four digits; some ranges are never given out.
SOCIAL = r"(?<![0-9])(?<![0-9]-)(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?!-?[0-9])"
ANY = "|".join((EMAIL, ADDRESS, DATE, PHONE, CARD, NATIONAL, SOCIAL))
#: Country codes of one and two digits; all others have three.
SHORT_CODES = "1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
#: Dates are permuted among all days from 1900 to 2099, which make a grid of 17 by 4297.
FIRST_DAY, DAYS_HIGH, DAYS_LOW = "1900-01-01", 17, 4297


def feistel(high: Column, low: Column, highs: Column, lows: Column, key: str) -> Column:
    """A keyed permutation of the pairs (high, low) with 0 <= high < highs and 0 <= low < lows."""
    def noise(i, x, size):
        digest = F.substring(F.sha2(F.concat_ws(":", F.lit(key), highs, lows, i, x), 256), 1, 15)
        return F.pmod(F.conv(digest, 16, 10).cast("long"), size)

    start = F.struct(high.cast("long").alias("a"), low.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, lambda s, i: F.when(
        i % 2 == 0, F.struct(F.pmod(s.a + noise(i, s.b, highs), highs).alias("a"), s.b.alias("b"))).otherwise(
        F.struct(s.a.alias("a"), F.pmod(s.b + noise(i, s.a, lows), lows).alias("b"))))


def _permuted_digits(digits: Column, key: str) -> Column:
    """Digits permuted among all strings of digits of the same length."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    size = lambda k: F.rpad(F.lit("1"), k + 1, "0").cast("long")
    moved = feistel(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, n), size(half), size(n - half), key)
    return F.concat(F.lpad(moved.a.cast("string"), half, "0"), F.lpad(moved.b.cast("string"), n - half, "0"))


def _check_sum(digits: Column) -> Column:
    """The sum by which card numbers are checked: every second digit from the right counts double."""
    return F.aggregate(F.split(F.reverse(digits), ""), F.struct(F.lit(0).alias("n"), F.lit(0).alias("i")), lambda s, d: F.struct(
        (s.n + F.when(s.i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0))).alias("n"),
        (s.i + 1).alias("i"))).n


def _in_place(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced, one by one, by those given."""
    return F.aggregate(F.split(value, ""), F.struct(F.lit("").alias("out"), F.lit(1).alias("i")), lambda s, c: F.when(
        c.rlike("[0-9]"), F.struct(F.concat(s.out, F.substring(digits, s.i, F.lit(1))).alias("out"), (s.i + 1).alias("i"))).otherwise(
        F.struct(F.concat(s.out, c).alias("out"), s.i.alias("i")))).out


def _card(value: Column, key: str) -> Column:
    """The pseudonym of a card number with the same spacing; null if its check sum is wrong."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    body = F.concat(F.substring(digits, 1, 1), _permuted_digits(F.substring(digits, F.lit(2), F.length(digits) - 2), key))
    check = F.pmod(-_check_sum(F.concat(body, F.lit("0"))), F.lit(10)).cast("string")
    return F.when(_check_sum(digits) % 10 == 0, _in_place(value, F.concat(body, check)))


def _cards_in_run(value: Column, key: str) -> Column:
    """A run of groups of four digits with each card in it replaced; a last shorter group may end a card."""
    none = F.array().cast("array<string>")

    def step(s, group):
        groups = F.concat(s.open, F.array(group))
        last = lambda n: F.when(F.size(groups) >= n, _card(F.array_join(F.slice(groups, -n, n), " "), key))
        long = F.when(F.length(group) < 4, last(5))
        found = F.transform(F.array(F.struct(long.alias("long"), F.when(long.isNull(), last(4)).alias("short"))), lambda x: F.when(
            F.coalesce(x.long, x.short).isNull(), F.struct(s.done.alias("done"), groups.alias("open"))).otherwise(F.struct(
                F.concat(s.done, F.slice(groups, F.lit(1), F.size(groups) - F.when(x.long.isNull(), 4).otherwise(5)),
                         F.array(F.coalesce(x.long, x.short))).alias("done"), none.alias("open"))))
        return F.get(found, F.lit(0))

    return F.aggregate(F.split(value, "[ -]"), F.struct(none.alias("done"), none.alias("open")), step,
                       lambda s: F.replace(F.array_join(F.concat(s.done, s.open), " "), F.lit(" "), F.substring(value, 5, 1)))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one matched value; values that fail their check stay as they are."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    letters = F.translate(F.sha2(F.concat_ws(":", F.lit(key), F.lower(value)), 256), "0123456789", "ghijklmnop")
    email = F.concat(F.substring(letters, 1, 12), F.lit("@"), F.substring_index(value, "@", -1))

    octets = F.transform(F.split(value, r"\."), lambda x: x.cast("int"))
    moved = feistel(F.get(octets, F.lit(0)) * 256 + F.get(octets, F.lit(1)), F.get(octets, F.lit(2)) * 256 + F.get(octets, F.lit(3)),
                    F.lit(65536), F.lit(65536), key)
    parts = [F.floor(moved.a / 256), moved.a % 256, F.floor(moved.b / 256), moved.b % 256]
    address = F.when(F.forall(octets, lambda x: x < 256), F.concat_ws(".", *[p.cast("string") for p in parts]))

    parts = F.transform(F.split(value, "[./-]"), lambda x: F.lpad(x, F.greatest(F.length(x), F.lit(2)), F.lit("0")))
    first, second, third = (F.get(parts, F.lit(i)) for i in range(3))
    year_first, month_first = F.length(first) == 4, second > "12"
    written = F.when(year_first, F.concat_ws("-", first, second, third)).when(
        month_first, F.concat_ws("-", third, first, second)).otherwise(F.concat_ws("-", third, second, first))
    day = F.datediff(F.try_to_timestamp(written, F.lit("yyyy-MM-dd")).cast("date"), F.lit(FIRST_DAY).cast("date"))
    other = feistel(F.floor(day / DAYS_LOW), day % DAYS_LOW, F.lit(DAYS_HIGH), F.lit(DAYS_LOW), key)
    new = F.date_add(F.lit(FIRST_DAY).cast("date"), (other.a * DAYS_LOW + other.b).cast("int"))
    date = F.when(year_first, F.date_format(new, "yyyy-MM-dd")).when(
        month_first, F.date_format(new, "MM-dd-yyyy")).otherwise(F.date_format(new, "dd-MM-yyyy"))
    date = F.replace(F.when(F.length(value) < 10, F.regexp_replace(date, r"\b0", "")).otherwise(date),
                     F.lit("-"), F.regexp_extract(value, "[./-]", 0))

    card = F.when(value.rlike(f"^(?:{RUN})$"), _cards_in_run(value, key)).otherwise(_card(value, key))

    code = F.length(F.regexp_extract(digits, f"^(?:{SHORT_CODES})", 0))
    country = F.when(code > 0, code).otherwise(3)
    country = F.when(value.startswith("+"), country).otherwise(digits.startswith("0").cast("int"))
    phone = _in_place(value, F.concat(F.substring(digits, F.lit(1), country),
                                      _permuted_digits(F.substring(digits, country + 1, F.length(digits)), key)))
    return F.coalesce(F.when(value.contains("@"), email).when(value.startswith("+") | value.rlike(f"^(?:{NATIONAL})$"), phone)
                      .when(value.rlike(f"^(?:{SOCIAL})$"), _in_place(value, _permuted_digits(digits, key)))
                      .when(value.rlike(f"^(?:{ADDRESS})$"), address).when(value.rlike(f"^(?:{DATE})$"), date)
                      .otherwise(card), value)


def pseudonymize(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced and all other columns as they were.

    Null and empty texts stay as they are. ``key`` is a secret: with it, values can be traced
    back. Texts are matched whole, wherever a value stands in them.
    """
    body = F.col(text)
    pieces, values = F.split(body, ANY, -1), F.regexp_extract_all(body, F.lit(ANY), F.lit(0))
    joined = F.array_join(F.zip_with(pieces, values, lambda p, v: F.concat(p, F.when(v.isNull(), "").otherwise(pseudonym(v, key)))), "")
    return docs.withColumn(text, F.when(body.rlike("[0-9@]"), joined).otherwise(body))


@cache
def session_key() -> str:
    """The secret in the environment variable ``PSEUDONYM_KEY``; without it, a random one for this process.

    Set the variable where pseudonyms must stay the same from one run to the next.
    """
    return os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32)


def pseudonymized_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its personal data replaced, and the new length."""
    docs = read_documents(spark, root)
    return pseudonymize(docs, session_key()).withColumn("n_chars", F.length("text").cast("long"))
