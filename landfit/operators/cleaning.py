"""Typed tables from data lines, with a quarantine reason for every reject.

Each ``parse_*`` function keeps the line and adds ``reason`` (null for a clean
line) and the typed columns, in one projection.  Clean and quarantined tables
are two filters over it, so they split the data lines exactly, by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfit.functions import text
from landfit.sources.layouts import CARS, CLIENTS, PRICES, LineLayout

# Horsepower is unknown when the field is exactly this token; it is then filled
# with a fixed value (not a statistic of the data).
HORSEPOWER_UNKNOWN = "?"
HORSEPOWER_FILL = 80.0

# Fixed ordinal codes, with 3.0 for anything else (missing included).
MARITAL_CODES = {"married": 1.0, "single": 2.0}
EDUCATION_CODES = {"primary": 1.0, "secondary": 2.0}
OTHER_CODE = 3.0

CARS_NUMERIC = ("mpg", "cylinders", "displacement", "horsepower", "weight",
                "acceleration", "modelyear")
CLIENTS_NUMERIC = ("age", "balance", "day", "duration", "campaign", "pdays", "previous")

CLEAN_CARS_COLUMNS = ("file_name", "line_no", "mpg", "cylinders", "displacement",
                      "horsepower", "weight", "acceleration", "modelyear", "name")
CLEAN_CLIENTS_COLUMNS = ("file_name", "line_no", "age", "balance", "in_default",
                         "education", "loan", "married", "outcome")
CLEAN_PRICES_COLUMNS = ("file_name", "line_no", "make", "fuel_type", "aspiration", "doors",
                        "body", "drive", "cylinders", "hp", "rpm", "mpg_city", "mpg_hwy", "price")
BAD_LINES_COLUMNS = ("file_name", "line_no", "line", "reason")


def _reason(n_fields: Column, width: int, checks: list[tuple[str, Column]]) -> Column:
    """too_few_fields, else bad_<first failing check in position order>, else null."""
    expr = F.when(n_fields < width, F.lit("too_few_fields"))
    for name, ok in checks:
        expr = expr.when(~ok, F.lit(f"bad_{name}"))
    return expr


# --- single-step column operators over split fields ---------------------------------

def cast_numeric(fields: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """Lenient number parsing: each named field as a double, or null."""
    return fields.select("file_name", "line_no", *[text.parse_number(n).alias(n) for n in names])


def impute_sentinel(fields: DataFrame, column: str = "horsepower",
                    sentinel: str = HORSEPOWER_UNKNOWN, fill: float = HORSEPOWER_FILL) -> DataFrame:
    """Replace the exact ``sentinel`` text in one field by ``fill``; parse the rest."""
    hit = F.coalesce(F.col(column) == F.lit(sentinel), F.lit(False))
    return fields.select(
        "file_name", "line_no",
        F.when(hit, F.lit(fill)).otherwise(text.parse_number(column)).alias(column),
        hit.alias("filled"),
    )


def encode_ordinal(fields: DataFrame) -> DataFrame:
    """Marital status and education as fixed codes 1, 2, 3."""
    return fields.select(
        "file_name", "line_no",
        text.ordinal_code(text.unquote("marital"), MARITAL_CODES, OTHER_CODE).alias("married"),
        text.ordinal_code(text.unquote("education"), EDUCATION_CODES, OTHER_CODE).alias("education"),
    )


def encode_flag(fields: DataFrame) -> DataFrame:
    """Default, loan and outcome as 0/1 flags: exactly no gives 0."""
    return fields.select(
        "file_name", "line_no",
        text.flag_unless(text.unquote("in_default")).alias("in_default"),
        text.flag_unless(text.unquote("loan")).alias("loan"),
        text.flag_unless(text.unquote("y")).alias("outcome"),
    )


# --- whole-line parsers ----------------------------------------------------------------
#
# A line is split once into ``_f``; the reject reason and the typed values are
# projections of that array.

def with_fields(lines: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """key, line, extra columns and ``_f``, the line split at every comma.

    ``_f`` is produced by a generator (``inline`` of a one-element array).  A
    filter on the parse results, such as ``reason IS NULL``, is pushed down to
    just above the generator and reads ``_f``; without it Catalyst would
    substitute the split into the pushed filter and split each line once per
    field it checks.
    """
    fields = F.struct(text.split_fields("line").alias("_f"))
    return lines.select("file_name", "line_no", "line", *extra, F.inline(F.array(fields)))


def _get(i: int) -> Column:
    return text.field(F.col("_f"), i)


def _missing(c: Column) -> Column:
    return (c == F.lit("?")) | (c == F.lit(""))


def _checks(layout: LineLayout) -> list[tuple[str, Column]]:
    """(name, acceptable) for the checked fields of a layout, in position order."""
    def number(name: str) -> Column:
        return text.parse_number(_get(layout.position(name))).isNotNull()

    def whole(name: str) -> Column:
        return text.parse_whole(_get(layout.position(name))).isNotNull()

    if layout is CARS:
        hp = _get(CARS.position("horsepower"))
        return [(n, number(n) | (hp == F.lit(HORSEPOWER_UNKNOWN)) if n == "horsepower" else number(n))
                for n in CARS_NUMERIC]
    if layout is CLIENTS:
        return [("age", number("age")), ("balance", number("balance"))]
    return [
        ("hp", whole("hp") | _missing(_get(PRICES.position("hp")))),
        ("rpm", whole("rpm")),
        ("mpg_city", whole("mpg_city")),
        ("mpg_hwy", whole("mpg_hwy")),
        ("price", whole("price") | _missing(_get(PRICES.position("price")))),
    ]


def reason_column(layout: LineLayout) -> Column:
    """too_few_fields, bad_<first failing field> or null, computed from ``_f``."""
    return _reason(F.size("_f"), layout.width, _checks(layout))


def typed_columns(layout: LineLayout) -> list[Column]:
    """The typed clean columns (without the key), computed from ``_f``."""
    if layout is CARS:
        hp = _get(CARS.position("horsepower"))
        out = []
        for n in CARS_NUMERIC:
            if n == "horsepower":
                out.append(F.when(hp == F.lit(HORSEPOWER_UNKNOWN), F.lit(HORSEPOWER_FILL))
                           .otherwise(text.parse_number(hp)).alias(n))
            else:
                out.append(text.parse_number(_get(CARS.position(n))).alias(n))
        return out + [_get(CARS.position("name")).alias("name")]
    if layout is CLIENTS:
        def value(name: str) -> Column:
            return text.unquote(_get(CLIENTS.position(name)))
        return [
            text.parse_number(_get(CLIENTS.position("age"))).alias("age"),
            text.parse_number(_get(CLIENTS.position("balance"))).alias("balance"),
            text.flag_unless(value("in_default")).alias("in_default"),
            text.ordinal_code(value("education"), EDUCATION_CODES, OTHER_CODE).alias("education"),
            text.flag_unless(value("loan")).alias("loan"),
            text.ordinal_code(value("marital"), MARITAL_CODES, OTHER_CODE).alias("married"),
            text.flag_unless(value("y")).alias("outcome"),
        ]
    return ([_get(i).alias(name) for i, name in enumerate(PRICES.fields[:7])]
            + [text.parse_whole(_get(PRICES.position(n))).alias(n)
               for n in ("hp", "rpm", "mpg_city", "mpg_hwy", "price")])


def parse(data_lines: DataFrame, layout: LineLayout, extra: tuple[str, ...] = ()) -> DataFrame:
    """Lines with ``reason`` and the typed columns of the layout."""
    return with_fields(data_lines, extra).select(
        "file_name", "line_no", "line", *extra, reason_column(layout).alias("reason"),
        *typed_columns(layout))


def parse_cars(data_lines: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Survey lines with ``reason`` and the typed car columns."""
    return parse(data_lines, CARS, extra)


def parse_clients(data_lines: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Contact lines with ``reason`` and the typed client columns."""
    return parse(data_lines, CLIENTS, extra)


def parse_prices(data_lines: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Price-list lines with ``reason`` and the typed price columns."""
    return parse(data_lines, PRICES, extra)


PARSERS = {CARS.table: parse_cars, CLIENTS.table: parse_clients, PRICES.table: parse_prices}
CLEAN_COLUMNS = {CARS.table: CLEAN_CARS_COLUMNS, CLIENTS.table: CLEAN_CLIENTS_COLUMNS,
                 PRICES.table: CLEAN_PRICES_COLUMNS}


def clean_rows(parsed: DataFrame, layout: LineLayout) -> DataFrame:
    """The accepted lines of a parsed table, as the typed clean table."""
    return parsed.where(F.col("reason").isNull()).select(*CLEAN_COLUMNS[layout.table])


def bad_rows(parsed: DataFrame) -> DataFrame:
    """The rejected lines of a parsed table, with their reason."""
    return parsed.where(F.col("reason").isNotNull()).select(*BAD_LINES_COLUMNS)


def clean_or_fail(parsed: DataFrame, layout: LineLayout) -> DataFrame:
    """The clean table, or a ValueError that names the first rejected line.

    All lines are checked before the table is returned, so no row of a dirty
    input is ever read.
    """
    rejected = parsed.where(F.col("reason").isNotNull())
    first = rejected.agg(F.min(F.struct("file_name", "line_no", "reason")).alias("line")).first()["line"]
    if first is not None:
        raise ValueError(f"unparseable {layout.table} line: {first.file_name}:{first.line_no} ({first.reason})")
    return clean_rows(parsed, layout)
