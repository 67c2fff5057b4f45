"""Line and field expressions for landed CSV text.

Everything here builds ``pyspark.sql.Column`` expressions from built-in
functions, so parsing stays inside whole-stage code generation; no Python
runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal literal once surrounding white space is trimmed: optional
# sign, digits, an optional fraction, an optional exponent (18, 27.5, -3, 3.5e3).
NUMBER_PATTERN = r"^\s*[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\s*$"

# A whole number once surrounding white space is trimmed: optional sign and digits.
WHOLE_PATTERN = r"^\s*[+-]?[0-9]+\s*$"

_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_trailing_cr(line: Column | str) -> Column:
    """Remove one carriage return at the very end of the text, if present."""
    return F.regexp_replace(_col(line), r"\r\z", "")


def drop_leading_bom(line: Column | str) -> Column:
    """Remove one byte-order mark (U+FEFF) at the start of the text."""
    return F.regexp_replace(_col(line), "^\ufeff", "")


def ascii_lower(text: Column | str) -> Column:
    """Lower-case A-Z only; other characters are left alone."""
    return F.translate(_col(text), _ASCII_UPPER, _ASCII_LOWER)


def trim_space(text: Column | str) -> Column:
    """Trim white space (blank, tab, line breaks) at both ends."""
    return F.regexp_replace(_col(text), r"^\s+|\s+\z", "")


def header_token(line: Column | str) -> Column:
    """The comparable first field of a line, used to recognise header copies.

    One leading BOM and one trailing CR are removed, then the text before the
    first comma is taken, every double quote is removed, white space is
    trimmed and ASCII letters are lower-cased.
    """
    text = drop_trailing_cr(drop_leading_bom(line))
    first = F.substring_index(text, ",", 1)
    return ascii_lower(trim_space(F.translate(first, '"', "")))


def split_fields(line: Column | str) -> Column:
    """Split a line at every comma after dropping one trailing CR.

    Quotes are not honoured; an empty line gives one empty field.
    """
    return F.split(drop_trailing_cr(line), ",", -1)


def field(fields: Column, position: int) -> Column:
    """Zero-based field of a split line; null when the line is shorter."""
    return F.get(fields, position)


def is_number(text: Column | str) -> Column:
    """True when the text is a finite decimal literal (see NUMBER_PATTERN)."""
    return parse_number(text).isNotNull()


def parse_number(text: Column | str) -> Column:
    """The value of a finite decimal literal as a double, else null.

    The pattern guards the format; Spark's cast (which trims white space and
    rounds correctly) gives the value, and overflow to infinity is rejected.
    """
    c = _col(text)
    value = c.try_cast("double")
    return F.when(c.rlike(NUMBER_PATTERN) & (F.abs(value) < F.lit(float("inf"))), value)


def parse_whole(text: Column | str) -> Column:
    """The value of a whole number as a 32-bit integer, else null."""
    c = _col(text)
    return F.when(c.rlike(WHOLE_PATTERN), c.try_cast("int"))


def unquote(text: Column | str) -> Column:
    """Remove one enclosing pair of double quotes; nothing else changes."""
    c = _col(text)
    enclosed = (F.length(c) >= 2) & c.startswith('"') & c.endswith('"')
    return F.when(enclosed, F.substring(c, F.lit(2), F.length(c) - 2)).otherwise(c)


def ordinal_code(value: Column, codes: dict[str, float], other: float) -> Column:
    """Fixed ordinal coding with a catch-all code (null falls to the catch-all)."""
    expr = None
    for text, code in codes.items():
        cond = value == F.lit(text)
        expr = F.when(cond, F.lit(float(code))) if expr is None else expr.when(cond, F.lit(float(code)))
    return expr.otherwise(F.lit(float(other)))


def flag_unless(value: Column, negative: str = "no") -> Column:
    """0.0 when the value is exactly ``negative``, 1.0 otherwise (null included)."""
    return F.when(value == F.lit(negative), F.lit(0.0)).otherwise(F.lit(1.0))
