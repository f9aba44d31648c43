"""Personal data in texts, replaced by keyed pseudonyms of the same format.

What is found is first validated (check digits, number ranges, calendar), then
read as one number within the set of values of its format, and moved to
another member of that set by a keyed Feistel permutation.  Equal values get
equal pseudonyms in every document and on every machine, different values
never share one, and only the holder of the key could undo them.
"""

from __future__ import annotations

import re
from datetime import date
from functools import lru_cache
from hashlib import shake_256

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()
KINDS = ("secret", "email", "iban", "date", "ip", "ssn", "card", "phone")
FOUND = re.compile(
    r"""
    (?i:\b(?:api_?key|secret|token|password|passwd)\b["']?\s*[=:]\s*["']?)(?P<secret>[\w+/.\-]{7,}[\w+/])
  | (?P<email>[A-Za-z0-9._%+\-]+@(?:[A-Za-z0-9\-]+\.)+[A-Za-z]{2,})
  | (?<!\w)(?P<iban>[A-Z]{2}\d{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?)(?!\w)
  | (?<![\w.\-/])(?P<date>\d{4}-\d{2}-\d{2}|\d{2}[/.]\d{2}[/.]\d{4})(?:(?=T\d{2})|(?![\w\-/]))
  | (?<![\w.])(?P<ip>\d{1,3}(?:\.\d{1,3}){3})(?!\.?\w)
  | (?<![\w\-])(?P<ssn>\d{3}-\d{2}-\d{4})(?![\w\-])
  | (?<![\w+])(?P<card>\d{13,19}|\d{4}[ \-]\d{4}[ \-]\d{4}[ \-]\d{4}|\d{4}[ \-]\d{6}[ \-]\d{5})(?!\w)
  | (?<!\w)(?P<phone>\+\d{1,3}(?:[ .\-]?\(?\d{1,4}\)?){2,5}|\(?\d{3}\)?[ .\-]\d{3}[.\-]\d{4})(?!\w)
    """,
    re.VERBOSE,
)
#: Characters of an IBAN by country.
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}.items() for country in countries.split()}
#: Telephone country codes of two digits; 1 and 7 have one, all others three.
TWO_DIGIT_COUNTRIES = set("20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66 "
                          "81 82 84 86 90 91 92 93 94 95 98".split())
LIKELY = re.compile(r"@|\d\.?\d|(?i:secret|passw|token|key)")


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """Keyed permutation of range(size): a balanced Feistel network, repeated until the value is in range."""
    half = max(1, -(-(size - 1).bit_length() // 2))
    mask, width = (1 << half) - 1, -(-half // 8)
    while True:
        left, right = value >> half, value & mask
        for step in range(ROUNDS):
            seed = b"%b|%b|%d|%d|%d" % (key, kind.encode(), size, step, right)
            left, right = right, left ^ (int.from_bytes(shake_256(seed).digest(width), "big") & mask)
        value = left << half | right
        if value < size:
            return value


def _alphabet(ch: str, hexadecimal: bool) -> str:
    if hexadecimal and ch in "0123456789abcdef":
        return "0123456789abcdef"
    for letters in ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"):
        if ch in letters:
            return letters
    return ""


def permute_text(text: str, key: bytes, kind: str) -> str:
    """Permute a text among all texts with digits, small and capital letters in the same places."""
    plain_hex = kind == "secret" and re.fullmatch("[0-9a-f]+", text) is not None
    sets = [_alphabet(ch, plain_hex) for ch in text]
    value, size = 0, 1
    for ch, letters in zip(text, sets):
        if letters:
            value, size = value * len(letters) + letters.index(ch), size * len(letters)
    value = permute(value, size, key, kind) if size > 1 else value
    out = []
    for ch, letters in zip(reversed(text), reversed(sets)):
        if letters:
            value, digit = divmod(value, len(letters))
            ch = letters[digit]
        out.append(ch)
    return "".join(reversed(out))


def _refill(shape: str, digits: str) -> str:
    """`shape` with its digits replaced in order."""
    new = iter(digits)
    return "".join(next(new) if ch.isdigit() else ch for ch in shape)


def luhn_digit(digits: str) -> str:
    """Check digit to put behind `digits`."""
    doubled = (int(d) * (2 if i % 2 == 0 else 1) for i, d in enumerate(reversed(digits)))
    return str(-sum(d - 9 if d > 9 else d for d in doubled) % 10)


def _card(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if luhn_digit(digits[:-1]) != digits[-1]:
        return None
    body = permute_text(digits[:-1], key, "card")
    return _refill(text, body + luhn_digit(body))


def _iban_check(country: str, account: str) -> int:
    return 98 - int("".join(str(int(ch, 36)) for ch in f"{account}{country}00")) % 97


def _iban(text: str, key: bytes) -> str | None:
    plain = text.replace(" ", "")
    country, account = plain[:2], plain[4:]
    if not 15 <= len(plain) <= 34 or _iban_check(country, account) != int(plain[2:4]):
        return None
    account = permute_text(account, key, "iban" + country)
    new = iter(f"{country}{_iban_check(country, account):02d}{account}")
    return "".join(ch if ch == " " else next(new) for ch in text)


def _ip(text: str, key: bytes) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, permute(int.from_bytes(bytes(parts), "big"), 2**32, key, "ip").to_bytes(4, "big")))


def _valid_ssn(digits: str) -> bool:
    return digits[:3] not in ("000", "666") and digits[0] != "9" and digits[3:5] != "00" and digits[5:] != "0000"


def _ssn(text: str, key: bytes) -> str | None:
    digits = text.replace("-", "")
    if not _valid_ssn(digits):
        return None
    while not _valid_ssn(digits := permute_text(digits, key, "ssn")):
        pass
    return _refill(text, digits)


def _date(text: str, key: bytes) -> str | None:
    parts = [int(p) for p in re.split(r"\D", text)]
    year_first = parts[0] > 31
    month_first = not year_first and "/" in text and parts[1] > 12
    year, month, day = parts if year_first else (parts[2], parts[0], parts[1]) if month_first else (parts[2], parts[1], parts[0])
    try:
        at = date(year, month, day).toordinal()
    except ValueError:
        return None
    if not FIRST_DAY <= at <= LAST_DAY:
        return None
    while True:
        at = FIRST_DAY + permute(at - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date")
        new = date.fromordinal(at)
        if (new.day > 12) == (day > 12):  # else month/day/year could turn into what reads as day/month/year
            break
    return _refill(text, new.strftime("%Y%m%d" if year_first else "%m%d%Y" if month_first else "%d%m%Y"))


def _phone(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if not 8 <= len(digits) <= 15:
        return None
    # Numbers without a plus are North American, whose country code is 1.
    shown = 0 if text[0] != "+" else 1 if digits[0] in "17" else 2 if digits[:2] in TWO_DIGIT_COUNTRIES else 3
    country = digits[:shown] or "1"
    return _refill(text, digits[:shown] + permute_text(digits[shown:], key, "phone" + country))


def _email(text: str, key: bytes) -> str:
    name, _, ending = text.rpartition(".")
    return f"{permute_text(name, key, 'email')}.{ending}"


def _secret(text: str, key: bytes) -> str:
    return permute_text(text, key, "secret")


REPLACE = {"secret": _secret, "email": _email, "iban": _iban, "date": _date, "ip": _ip, "ssn": _ssn, "card": _card,
           "phone": _phone}


@lru_cache(maxsize=100_000)
def pseudonym(kind: str, text: str, key: bytes) -> str | None:
    """Pseudonym of one value, or None if it isn't valid for its kind."""
    return REPLACE[kind](text, key)


def _readings(kind: str, found: str) -> list[str]:
    """What was found, and its beginnings up to a gap, as a word or number after an IBAN or phone number may look like its end."""
    if kind not in ("iban", "phone") or kind == "iban" and found[:2] not in IBAN_LENGTHS:
        return [found]
    readings = [found, *(found[: gap.start()] for gap in reversed(list(re.finditer(r"(?<=[\w)])[ .\-]", found))))]
    if kind == "iban":
        readings.sort(key=lambda value: len(value.replace(" ", "")) != IBAN_LENGTHS[found[:2]])
    return readings


def replace_all(text: str, key: bytes) -> tuple[str, dict[str, int]]:
    """The text with pseudonyms in place of personal data, and how many of each kind."""
    counts: dict[str, int] = {}
    if not LIKELY.search(text):
        return text, counts

    out, done, at = [], 0, 0
    while match := FOUND.search(text, at):
        kind = match.lastgroup
        for value in _readings(kind, match[kind]):
            new = pseudonym(kind, value, key)
            if new is not None:
                counts[kind] = counts.get(kind, 0) + 1
                out += text[done : match.start(kind)], new
                done = at = match.start(kind) + len(value)
                break
        else:
            at = match.start() + 1  # another value may begin inside what isn't valid
    return "".join(out) + text[done:], counts


def pseudonymise(docs: DataFrame, text: str, key: str) -> DataFrame:
    """Replace personal data in column `text`; adds pii, a map from kind to number of replaced values.

    Kinds are e-mail addresses, payment cards with a right check digit, phone
    numbers, IPv4 addresses, US social security numbers, IBANs, calendar dates
    from 1900 to 2099, and values assigned to names like token or password.
    Dates with slashes are day/month/year, or month/day/year if only that is valid.
    A date, phone number, card or IBAN has one pseudonym however it is written.
    Values that fail validation stay as they are.  Null texts stay null; they
    and texts without personal data have an empty map.  A column named pii in
    the input is replaced.
    """
    secret = key.encode()

    @F.pandas_udf("text string, pii map<string,int>")
    def replace(texts: pd.Series) -> pd.DataFrame:
        done = [(None, {}) if t is None else replace_all(t, secret) for t in texts]
        return pd.DataFrame({"text": [t for t, _ in done], "pii": [c for _, c in done]}, dtype=object)

    kept = [c for c in docs.columns if c != "pii"]
    replaced = docs.select(F.struct(*kept).alias("_doc"), replace(F.col(text)).alias("_new"))
    columns = [F.col("_new.text").alias(c) if c == text else F.col("_doc").getField(c).alias(c) for c in kept]
    return replaced.select(*columns, F.col("_new.pii").alias("pii"))
