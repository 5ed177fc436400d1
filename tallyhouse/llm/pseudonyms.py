"""Pseudonyms for personal data that keep each value's format and link equal values."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from datetime import date, timedelta
from functools import cache
from ipaddress import IPv6Address, ip_address

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.permutation import permute

KINDS = ["email", "secret", "iban", "card", "ip", "social", "date", "phone"]

_FIRST_DAY, _DAYS = date(1900, 1, 1), 73_049
_DATE_ORDERS = {"-": ("ymd", "dmy", "mdy"), "/": ("ymd", "dmy", "mdy"), ".": ("dmy", "ymd")}
_MONTHS = "january february march april may june july august september october november december".split()
_MONTH = r"(?i:jan(?:uary)?|feb(?:ruary)?|mar(?:ch)?|apr(?:il)?|may|june?|july?|aug(?:ust)?|sep(?:t(?:ember)?)?|oct(?:ober)?|nov(?:ember)?|dec(?:ember)?)"
_PATTERN = re.compile(
    r"""
    (?P<email>(?<![\w.+%-])[\w.+%-]+@[^\W_](?:[\w-]*\.)+[^\W\d_]{2,})
  | (?P<secret>(?:(?<=AKIA)[0-9A-Z]{16}|(?<=ghp_)[0-9A-Za-z]{36}|(?<=sk-)[0-9A-Za-z_-]{20,})(?!\w)
      | (?i:(?<=token)|(?<=secret)|(?<=passwd)|(?<=password)|(?<=key))["']?\s{0,3}[=:]\s{0,3}["']?(?=[^\W\d_]*\d)[0-9A-Za-z_+/-]{16,}={0,2})
  | (?P<iban>(?<!\w)[A-Z]{2}\d{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?(?!\w))
  | (?P<card>(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-]))
  | (?P<ip>(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)|(?<![\w:.])(?:[0-9A-Fa-f]{1,4}:){1,7}(?::?[0-9A-Fa-f]{1,4}){1,7}(?![\w:]))
  | (?P<social>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))
  | (?P<date>(?<![\w./-])(?:\d{4}(?P<a>[./-])\d{1,2}(?P=a)\d{1,2}|\d{1,2}(?P<b>[./-])\d{1,2}(?P=b)\d{4})(?:(?=[Tt]\d)|(?![\w/-]|\.\d))
      | (?<!\w)(?:\d{1,2}(?:(?i:st|nd|rd|th))?(?:[ ]of)?[ /-]MONTH\.?,?[ /-]\d{4}|MONTH\.?[ -]\d{1,2}(?:(?i:st|nd|rd|th))?,?[ -]\d{4}|\d{4}[ /-]MONTH\.?[ /-]\d{1,2})(?:(?=[Tt]\d)|(?!\w)))
  | (?P<phone>(?<![\w+])\+\d(?:[ ().-]{0,2}\d){7,14}(?!\w|[.-]\d)|(?<![\w+.-])(?<!\d[ ])(?:\(\d{2,5}\)[ .-]?|0\d{1,4}[ .-]|\d{2,4}[.-])\d{2,4}(?:[ .-]?\d{2,4}){1,3}(?![\w]|[.-]\d)
      |(?i:(?<=phone)|(?<=mobile)|(?<=call)|(?<=tel)|(?<=fax))\.?:?[ ]{1,3}\d(?:[ .-]?\d){8,13}(?!\w|[.-]\d))
    """.replace("MONTH", _MONTH),
    re.VERBOSE,
)
_SUSPECT = re.compile(r"[\d@]")


def pseudonymised(docs: DataFrame, key: bytes, text_column: str = "text") -> DataFrame:
    """Replace personal data in a text column by pseudonyms and add pseudonyms_found, a map from kind to count.

    Found are e-mail and IP addresses, payment card numbers and other
    unbroken numbers of 13 to 19 digits, bank account numbers, social-security numbers, phone numbers, calendar dates from
    1900 to 2099 in numbers or with English month names, and access tokens. Each value moves within its own format by a
    permutation under the key: letters stay letters, check digits and dates stay
    valid, and equal values get equal pseudonyms in all documents. The holder of
    the key can undo it.

    Null texts stay null. Other columns, repeated rows and clean texts are unchanged.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found = [], []
            for text in batch.column(at).to_pylist():
                counts: Counter[str] = Counter()
                texts.append(pseudonymise(text, key, counts) if text and _SUSPECT.search(text) else text)
                found.append(list(counts.items()))
            columns = [pa.array(texts, pa.string()) if i == at else x for i, x in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found, pa.map_(pa.string(), pa.int32()))], [*batch.schema.names, added])

    at, added = docs.columns.index(text_column), "pseudonyms_found"
    return docs.mapInArrow(rewrite, docs.select("*", F.lit(None).cast("map<string,int>").alias(added)).schema)


def pseudonymise(text: str, key: bytes, counts: Counter[str] | None = None) -> str:
    """A text with its personal data replaced; counts receives how many values of each kind there were."""

    # All scripts' digits are read as 0 to 9 and written back in their own script.
    others = {ord(x): str(int(x)) for x in set(text) if x.isdecimal() and x > "9"} if not text.isascii() else {}
    plain = text.translate(others)

    def replace(match: re.Match) -> str:
        new = replace_plain(match)
        old = text[match.start() : match.end()]
        if new == match[0]:
            return old
        if old == match[0]:
            return new
        zero = next(ord(x) - int(x) for x in old if ord(x) in others)
        return "".join(chr(zero + int(x)) if "0" <= x <= "9" else x for x in new)

    def replace_plain(match: re.Match) -> str:
        kind = match.lastgroup if match.lastgroup in _REPLACE else next(k for k in KINDS if match[k])
        new = _REPLACE[kind](match[0], key + kind.encode())
        if new is None:
            return match[0]
        if counts is not None:
            counts[kind] += 1
        return new

    if not others:
        return _PATTERN.sub(replace_plain, text)
    out, at = [], 0
    for match in _PATTERN.finditer(plain):
        out += [text[at : match.start()], replace(match)]
        at = match.end()
    return "".join([*out, text[at:]])


@cache
def _other_letters(block: int, lower: bool, upper: bool) -> str:
    """The letters among 64 characters of another alphabet that are written alike."""
    return "".join(x for x in map(chr, range(64 * block, 64 * block + 64)) if x.isalpha() and (x.islower(), x.isupper()) == (lower, upper))


def _classes(text: str) -> list[str]:
    lower, upper, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    return [
        next((c for c in (lower, upper, digits) if x in c), "") if x.isascii() or not x.isalpha() else _other_letters(ord(x) // 64, x.islower(), x.isupper())
        for x in text
    ]


def _characters(text: str, key: bytes, alphabet: str = "") -> str:
    """Permute the letters and digits of a text among those of their kind, or of one alphabet."""
    classes = [alphabet if x in alphabet else c for x, c in zip(text, _classes(text), strict=True)]
    value, bound = 0, 1
    for x, c in zip(text, classes, strict=True):
        if c:
            value, bound = value * len(c) + c.index(x), bound * len(c)
    value = permute(value, bound, key) if bound > 1 else value
    out = []
    for x, c in zip(reversed(text), reversed(classes), strict=True):
        if c:
            value, place = divmod(value, len(c))
            x = c[place]
        out.append(x)
    return "".join(reversed(out))


def _digits(text: str, new: str) -> str:
    """A text with its digits replaced in order."""
    source = iter(new)
    return "".join(next(source) if x in "0123456789" else x for x in text)


def _email(text: str, key: bytes) -> str:
    head, dot, top = text.rpartition(".")
    return _characters(head, key) + dot + top


def _secret(text: str, key: bytes) -> str:
    start = re.search(r"""[^\s=:"']+$""", text).start()
    value = text[start:]
    return text[:start] + _characters(value, key, "0123456789abcdef" if re.fullmatch("[0-9a-f]+", value) else "")


def _luhn_digit(digits: str) -> str:
    total = sum(int(x) if i % 2 else sum(divmod(2 * int(x), 10)) for i, x in enumerate(reversed(digits)))
    return str(-total % 10)


def _card(text: str, key: bytes) -> str | None:
    """Cards keep a right check digit. Other long numbers name accounts or people too; they stay numbers without the right check digit."""
    digits = re.sub(r"\D", "", text)
    body = digits[:-1]
    if _luhn_digit(body) != digits[-1]:
        wrong = lambda n: _luhn_digit(str(n // 10).zfill(len(body))) != str(n % 10)
        return _digits(text, str(permute(int(digits), 10 ** len(digits), key, wrong)).zfill(len(digits))) if text == digits else None
    low = 10 ** (len(body) - 1) if body[0] != "0" else 0
    new = str(low + permute(int(body) - low, 10 ** len(body) - low, key)).zfill(len(body))
    return _digits(text, new + _luhn_digit(new))


def _iban_rest(country: str, account: str) -> int:
    return int("".join(str(int(x, 36)) for x in f"{account}{country}00")) % 97


def _iban(text: str, key: bytes) -> str | None:
    plain = text.replace(" ", "")
    country, account = plain[:2], plain[4:]
    if not 15 <= len(plain) <= 34 or 98 - _iban_rest(country, account) != int(plain[2:4]):
        return None
    new = _characters(account, key)
    source = iter(f"{country}{98 - _iban_rest(country, new):02}{new}")
    return "".join(x if x == " " else next(source) for x in text)


def _ip(text: str, key: bytes) -> str | None:
    if ":" in text:
        try:
            return str(IPv6Address(permute(int(IPv6Address(text)), 1 << 128, key)))
        except ValueError:
            return None
    parts = [int(x) for x in text.split(".")]
    if max(parts) > 255:
        return None
    return str(ip_address(permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key)))


def _social(text: str, key: bytes) -> str | None:
    valid = lambda n: n // 10**6 not in (0, 666) and n // 10**6 < 900 and n // 10**4 % 100 and n % 10**4
    value = int(text.replace("-", ""))
    return _digits(text, f"{permute(value, 10**9, key, valid):09}") if valid(value) else None


def _moved(day: date, key: bytes) -> date | None:
    at = (day - _FIRST_DAY).days
    return _FIRST_DAY + timedelta(permute(at, _DAYS, key)) if 0 <= at < _DAYS else None


def _named_date(text: str, key: bytes) -> str | None:
    """A date with a month name, which stays short or long and in its case."""
    words = re.findall(r"\d+|[^\W\d_]+", text)
    year, day = sorted((x for x in words if x.isdecimal()), key=len, reverse=True)
    month = next(i for i, name in enumerate(_MONTHS, 1) for x in words if x[:3].lower() == name[:3])
    try:
        new = _moved(date(int(year), month, int(day)), key)
    except ValueError:
        return None
    if new is None:
        return None
    ending = "th" if new.day in (11, 12, 13) else {1: "st", 2: "nd", 3: "rd"}.get(new.day % 10, "th")

    def replace(match: re.Match) -> str:
        word = match[0]
        if word.isdecimal():
            return str(new.year if len(word) == 4 else new.day).zfill(len(word))
        if word.lower() == "of":
            return word
        name = _MONTHS[new.month - 1]
        other = ending if len(word) == 2 else name if word.lower() in _MONTHS else name[:3]
        return other.upper() if word.isupper() else other.title() if word.istitle() else other

    return re.sub(r"\d+|[^\W\d_]+", replace, text)


def _date(text: str, key: bytes) -> str | None:
    if re.search(r"[^\W\d_]", text):
        return _named_date(text, key)
    mark = re.search(r"\D", text)[0]
    parts = text.split(mark)
    for order in _DATE_ORDERS[mark]:
        if len(parts[order.index("y")]) == 4:
            try:
                new = _moved(date(*(int(parts[order.index(x)]) for x in "ymd")), key)
            except ValueError:
                continue
            if new:
                values = {"y": new.year, "m": new.month, "d": new.day}
                return mark.join(str(values[x]).zfill(len(old)) for x, old in zip(order, parts, strict=True))
    return None


def _phone(text: str, key: bytes) -> str | None:
    """Permute all digits but a leading country code, which counts for the length."""
    head = re.match(r"\+\d{1,3}(?=\D)|", text)[0]
    digits = re.sub(r"\D", "", text[len(head) :])
    if not (8 if text[0] == "+" else 9) <= len(digits) + max(0, len(head) - 1) <= 15:
        return None
    return head + _digits(text[len(head) :], str(permute(int(digits), 10 ** len(digits), key)).zfill(len(digits)))


_REPLACE: dict[str, Callable[[str, bytes], str | None]] = {
    "email": _email, "secret": _secret, "iban": _iban, "card": _card, "ip": _ip, "social": _social, "date": _date, "phone": _phone,
}
