"""Format-preserving pseudonyms for personal data in text.

Telephone, card, account and social security numbers, IP addresses, dates and
e-mail addresses are found by their form and validated.  A keyed Feistel
network then permutes each kind within its own valid values, so the text keeps
its form, equal values stay equal in all documents, and without the key nothing
leads back.  Telephone numbers with codes that aren't assigned and IP addresses
outside the public ranges are replaced too, by others of their sort.
"""

from __future__ import annotations

import datetime
import hashlib
import re
from collections.abc import Callable
from functools import lru_cache
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

ROUNDS = 8


def permute(value: int, size: int, kind: str, key: bytes) -> int:
    """A keyed permutation of the integers from 0 to ``size`` - 1, a different one for each kind."""
    width = isqrt(size - 1) + 1
    height = (size + width - 1) // width
    label = f"{kind}/{size}/".encode()

    def mixed(round_: int, half: int) -> int:
        digest = hashlib.blake2b(label + f"{round_}/{half}".encode(), key=key[:64], digest_size=32).digest()
        return int.from_bytes(digest)

    while True:
        left, right = divmod(value, height)
        for k in range(0, ROUNDS, 2):
            left = (left + mixed(k, right)) % width
            right = (right + mixed(k + 1, left)) % height
        value = left * height + right
        if value < size:  # else walk on along the cycle, which leads back inside
            return value


def _refill(form: str, digits: str) -> str:
    """``form`` with its digits replaced one by one."""
    new = iter(digits)
    return "".join(next(new) if c.isdigit() else c for c in form)


def luhn(digits: str) -> int:
    """The check digit that makes ``digits`` a card number."""
    total = sum(sum(divmod(int(d) * (2 - k % 2), 10)) for k, d in enumerate(reversed(digits)))
    return -total % 10


def card(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if not 13 <= len(digits) <= 19 or luhn(digits[:-1]) != int(digits[-1]) or len(set(digits)) == 1:
        return None
    size = 10 ** (len(digits) - 2)
    body = digits[0] + str(permute(int(digits[1:-1]), size, "card", key)).zfill(len(digits) - 2)
    return _refill(text, body + str(luhn(body)))


def iban(text: str, key: bytes) -> str | None:
    packed = text.replace(" ", "")
    number = lambda s: int("".join(str(int(c, 36)) for c in s))
    if number(packed[4:] + packed[:4]) % 97 != 1:
        return None
    digits = re.sub(r"\D", "", packed[4:])
    body = _refill(packed[4:], str(permute(int(digits), 10 ** len(digits), "iban", key)).zfill(len(digits)))
    new = iter(packed[:2] + f"{98 - number(body + packed[:2] + '00') % 97:02d}" + body)
    return "".join(c if c == " " else next(new) for c in text)


def phone(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if not 10 <= len(digits) <= 15:
        return None
    if text[0] != "+" or digits[0] == "1":
        head, (area, exchange, line) = digits[:-10], (int(digits[-10:-7]), int(digits[-7:-4]), int(digits[-4:]))
        if head not in ("", "1"):
            return None
        assigned = lambda n: n // 10_000_000 >= 200 and n // 10_000 % 1000 >= 200  # area and exchange codes start with 2 to 9
        if not assigned(number := int(digits[-10:])):
            while assigned(number := permute(number, 10**10, "phone", key)):
                pass
            return _refill(text, f"{head}{number:010d}")
        new = permute(((area - 200) * 800 + exchange - 200) * 10_000 + line, 800 * 800 * 10_000, "phone", key)
        return _refill(text, f"{head}{new // 8_000_000 + 200}{new // 10_000 % 800 + 200}{new % 10_000:04d}")
    head = len(re.match(r"\+(\d{1,3})", text)[1])
    rest = digits[head:]
    size = 10 ** (len(rest) - 1)
    first = max(1, int(rest[0]))
    return _refill(text, digits[:head] + str(first) + str(permute(int(rest[1:]), size, "phone", key)).zfill(len(rest) - 1))


def social(text: str, key: bytes) -> str | None:
    area, group, serial = map(int, re.split(r"[- ]", text))
    valid = lambda a, g, s: 0 < a < 900 and a != 666 and g > 0 and s > 0
    if not valid(area, group, serial):
        return None
    number = area * 1_000_000 + group * 10_000 + serial
    while True:
        number = permute(number, 900_000_000, "social", key)
        if valid(number // 1_000_000, number // 10_000 % 100, number % 10_000):
            return _refill(text, f"{number:09d}")


def address(text: str, key: bytes) -> str | None:
    parts = list(map(int, text.split(".")))
    if max(parts) > 255:
        return None
    public = lambda first: 0 < first < 224 and first not in (10, 127)
    number = int.from_bytes(bytes(parts))
    while True:
        number = permute(number, 2**32, "address", key)
        if public(number >> 24) == public(parts[0]):
            return ".".join(map(str, number.to_bytes(4)))


def date(text: str, key: bytes) -> str | None:
    """A calendar date of 1900 to 2099, written year first or last; 13 to 31 in the middle make it month first."""
    a, mark, b, c = re.fullmatch(r"(\d+)([-./])(\d+)[-./](\d+)", text).groups()
    order = "ymd" if len(a) == 4 else "mdy" if int(b) > 12 or mark == "/" and int(a) <= 12 else "dmy"
    try:
        day = datetime.date(**{{"y": "year", "m": "month", "d": "day"}[k]: int(v) for k, v in zip(order, (a, b, c))})
    except ValueError:
        return None
    start = datetime.date(1900, 1, 1)
    days = (datetime.date(2100, 1, 1) - start).days
    if not 0 <= (day - start).days < days:
        return None
    shape = re.sub(r"\d+", "{}", text).format(*order)
    # These are read in their order only because the day is over 12, and so must the new one be.
    late_day = order != "ymd" and (order == "mdy") != (mark == "/")
    while True:
        day = start + datetime.timedelta(permute((day - start).days, days, "date", key))
        if day.day > 12 or not late_day:
            return day.strftime(shape.replace("y", "%Y").replace("m", "%m").replace("d", "%d"))


def email(text: str, key: bytes) -> str | None:
    """Letters and digits before the top-level domain, each within its own alphabet."""
    body, dot, top = text.lower().rpartition(".")
    alphabet = lambda c: "0123456789" if c in "0123456789" else "abcdefghijklmnopqrstuvwxyz" if "a" <= c <= "z" else ""
    number, size = 0, 1
    for c in body:
        if digits := alphabet(c):
            number, size = number * len(digits) + digits.index(c), size * len(digits)
    number, out = permute(number, size, "email/" + re.sub("[a-z]", "a", re.sub("[0-9]", "9", body)), key), []
    for c in reversed(body):
        digits = alphabet(c)
        out.append(digits[number % len(digits)] if digits else c)
        number //= len(digits) or 1
    return "".join(reversed(out)) + dot + top


#: Kinds in the order in which they are tried, with their written forms.
KINDS: dict[str, tuple[str, Callable[[str, bytes], str | None]]] = {
    "iban": (r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?", iban),
    "date": (r"\d{4}-\d{2}-\d{2}|\d{4}/\d{2}/\d{2}|\d{2}[./-]\d{2}[./-]\d{4}", date),
    "address": (r"\d{1,3}(?:\.\d{1,3}){3}", address),
    "social": (r"\d{3}-\d{2}-\d{4}", social),
    "phone": (r"\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4}", phone),
    "card": (r"\d(?:[ -]?\d){12,18}", card),
}
_EMAIL = re.compile(r"[A-Za-z0-9][A-Za-z0-9._%+-]*+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}")
_DIGIT = re.compile(r"[0-9]")
_NUMBERS = {kind: re.compile(rf"(?<![\w.+-])(?:{form})(?![\w-]|\.\d)") for kind, (form, _) in KINDS.items()}
#: Kinds whose form can run on into the digits or capitals that follow a number.
_GROUPED = {kind: re.compile(KINDS[kind][0]) for kind in ("iban", "phone", "card")}
_START = re.compile(r"(?<![\w.+-])(?=[A-Z]{2}\d\d|[+(]?\d)")


@lru_cache(maxsize=100_000)
def pseudonym(kind: str, value: str, key: bytes) -> str | None:
    """The stand-in for a found value, or None if it isn't valid."""
    return email(value, key) if kind == "email" else KINDS[kind][1](value, key)


def _number(kind: str, text: str, at: int, key: bytes) -> tuple[int, str] | None:
    """End and stand-in of the longest valid number of this kind that starts at ``at`` and ends with a group."""
    form = _NUMBERS[kind]
    if (m := form.match(text, at)) and (new := pseudonym(kind, m[0], key)):
        return m.end(), new
    if kind in _GROUPED and (m := _GROUPED[kind].match(text, at)):
        for end in range(m.end() - 1, at, -1):
            if text[end] in " .-" and form.fullmatch(text, at, end) and (new := pseudonym(kind, text[at:end], key)):
                return end, new
    return None


def replace_personal(text: str | None, key: bytes) -> tuple[str | None, list[tuple[str, int, int]]]:
    """The text with pseudonyms, and kind, start and length of each in the new text."""
    if not text or not _DIGIT.search(text) and "@" not in text:
        return text, []
    found: list[tuple[int, int, str, str]] = []
    if "@" in text:
        found = [(m.start(), m.end(), "email", pseudonym("email", m[0], key)) for m in _EMAIL.finditer(text)]
    taken, end = iter([*found, (len(text) + 1, 0, "", "")]), 0
    next_ = next(taken)
    numbers = []
    for start in _START.finditer(text):
        at = start.start()
        while next_[1] and next_[1] <= at:
            next_ = next(taken)
        if at < end or next_[0] <= at:
            continue
        for kind in KINDS:
            if number := _number(kind, text, at, key):
                end, new = number
                numbers.append((at, end, kind, new))
                break
    out, spans, last, length = [], [], 0, 0
    for start, stop, kind, new in sorted(found + numbers):
        out += [text[last:start], new]
        length += start - last
        spans.append((kind, length, len(new)))
        length += len(new)
        last = stop
    return "".join([*out, text[last:]]), spans


def with_pseudonyms(text: Column | str, key: str) -> Column:
    """``struct<text, spans>`` of a text column.

    ``spans`` lists kind, start and length (in characters) of each pseudonym in
    the new text.  Null stays null, and a text without valid personal data stays
    as it is; both have no spans.
    """
    secret = hashlib.blake2b(key.encode()).digest()

    @arrow_udf("struct<text: string, spans: array<struct<kind: string, start: int, length: int>>>")
    def replace(texts: pa.Array) -> pa.Array:
        new, spans = zip(*(replace_personal(text, secret) for text in texts.to_pylist())) if len(texts) else ((), ())
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("length", pa.int32())])
        spans = [[{"kind": k, "start": a, "length": n} for k, a, n in one] for one in spans]
        return pa.StructArray.from_arrays([pa.array(new, pa.string()), pa.array(spans, pa.list_(kind))], ["text", "spans"])

    return replace(text)
