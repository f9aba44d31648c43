"""Pseudonyms keep formats and links between documents.  All personal data and secrets here are made up for the tests."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from deskpulse.llm.pseudonyms import _iban_check, luhn_digit, permute, permute_text, pseudonymise, replace_all
from tests.llm.rows import DOCS, odd_documents

KEY = b"key for the tests"
VALUES = {
    "email": ["Jane.Doe+x@mail.example.com", "a@b.org"],
    "card": ["4111 1111 1111 1111", "4111111111111111", "3782-822463-10005"],
    "phone": ["+44 20 7946 0958", "(555) 010-1234", "555-010-1234"],
    "ip": ["192.168.0.1", "8.8.8.8"],
    "ssn": ["123-45-6789"],
    "iban": ["GB82 WEST 1234 5698 7654 32", "DE89370400440532013000"],
    "date": ["1984-02-29", "31/12/1999", "01.02.2003"],
    "secret": ["hunter2hunter2", "0123456789abcdef"],
}


@pytest.mark.parametrize("size", [1, 2, 3, 10, 1000, 4097])
def test_permutations_use_every_value_once(size):
    assert sorted(permute(v, size, KEY, "x") for v in range(size)) == list(range(size))


def test_texts_keep_their_shape():
    new = permute_text("Ab-12 é", KEY, "x")
    assert re.fullmatch(r"[A-Z][a-z]-\d\d é", new) and new != "Ab-12 é"


def test_values_are_replaced_in_their_format():
    for kind, values in VALUES.items():
        for value in values:
            before = "token=" if kind == "secret" else "see "
            text, counts = replace_all(f"{before}{value}, and {before}{value}.", KEY)
            assert counts == {kind: 2}, (kind, value, text)
            first, second = re.fullmatch(f"{before}(.*), and {before}(.*)\\.", text).groups()
            assert first == second != value
            shape = lambda s: re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "0", s)))
            assert kind in ("ip", "secret") or shape(first) == shape(value)
            digits = re.sub(r"\D", "", first)
            if kind == "card":
                assert luhn_digit(digits[:-1]) == digits[-1]
            if kind == "iban":
                plain = first.replace(" ", "")
                assert _iban_check(plain[:2], plain[4:]) == int(plain[2:4])
            if kind == "ip":
                assert max(map(int, first.split("."))) < 256
            if kind == "date":
                parts = [int(p) for p in re.split(r"\D", first)]
                date(*(parts if parts[0] > 31 else reversed(parts)))


def test_other_numbers_and_words_stay():
    for text in ["version 1.2.3.4.5 and 999.1.1.1", "order 4111 1111 1111 1112", "on 2023-02-30", "in 1984", "1,234,567.89",
                 "a token of thanks", "tokens: 12", "sizes 10-20-30", "user@host", "000-12-3456"]:
        assert replace_all(text, KEY) == (text, {})


def test_values_are_found_before_and_inside_other_groups():
    for kind, before, value, after in [
        ("iban", "", "ES91 2100 0418 4502 0005 1332", " BIC"), ("iban", "", "BE68 5390 0754 7034", " EUR"),
        ("iban", "", "AT611904300234573201", " BIC"), ("card", "ID12 ", "4111 1111 1111 1111", ""),
        ("phone", "", "+44 20 7946 0958", " 2024"),
    ]:
        text, counts = replace_all(before + value + after, KEY)
        assert counts == {kind: 1} and text.startswith(before) and text.endswith(after) and value not in text, text
        assert text == before + replace_all(value, KEY)[0] + after


def test_month_first_dates_and_timestamps():
    days = [f"{month:02d}/{day}/{year}" for year in (1990, 2024) for month in range(1, 13) for day in range(13, 29)]
    new = [replace_all(f"born {day}.", KEY) for day in days]
    assert all(counts == {"date": 1} for _, counts in new) and len({text for text, _ in new}) == len(days)
    assert all(int(text[5:7]) <= 12 < int(text[8:10]) for text, _ in new)
    text, counts = replace_all("at 2024-01-02T10:00:00Z", KEY)
    assert counts == {"date": 1} and text == f"at {replace_all('2024-01-02', KEY)[0]}T10:00:00Z"
    assert replace_all("13/13/1990 and 02/30/1990", KEY)[1] == {}


def test_table(spark):
    rows = odd_documents() + [(400, "mail a@b.org", "en", "s", 1), (401, "again a@b.org!", "en", "s", 1)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("pii", F.lit("theirs"))
    found = pseudonymise(docs, "text", KEY.decode()).collect()
    assert len(found) == len(rows)
    assert sorted(str(r.text) for r in found if not r.pii) == sorted(str(r[1]) for r in rows[:-2])
    one, two = (next(r.text for r in found if r.doc_id == i) for i in (400, 401))
    assert one.split()[1] == two.split()[1][:-1] != "a@b.org"
    assert pseudonymise(docs.limit(0), "text", "k").collect() == []


def test_one_value_has_one_pseudonym_however_written():
    from datetime import date, timedelta

    from deskpulse.llm.pseudonyms import pseudonym

    seen = set()
    for n in range(0, 73_000, 97):
        day = date(1900, 1, 1) + timedelta(days=n)
        new = pseudonym("date", day.strftime("%Y-%m-%d"), b"key")
        year, month, dom = new.split("-")
        assert pseudonym("date", day.strftime("%d.%m.%Y"), b"key") == f"{dom}.{month}.{year}"
        if day.day > 12:
            assert pseudonym("date", day.strftime("%m/%d/%Y"), b"key") == f"{month}/{dom}/{year}"
        seen.add(new)
    assert len(seen) == len(range(0, 73_000, 97))
    digits = lambda text: "".join(ch for ch in pseudonym("phone", text, b"key") if ch.isdigit())
    assert digits("+44 20 7946 0958") == digits("+442079460958") == digits("+44-20-7946-0958")
    assert digits("+442079460958").startswith("44")
    assert digits("+1 555 123 4567") == "1" + digits("555-123-4567") == "1" + digits("(555) 123-4567")
