"""From current lines to fields: header removal, comma splitting, CSV records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfit.functions import text
from landfit.sources.layouts import LineLayout


def is_header(line: F.Column, layout: LineLayout) -> F.Column:
    """True for every copy of the layout's header line, wherever it stands."""
    return text.header_token(line) == F.lit(layout.header)


def drop_header(current: DataFrame, layout: LineLayout, extra: tuple[str, ...] = ()) -> DataFrame:
    """Current lines that are not header copies; empty and junk lines are kept."""
    return current.where(~is_header(F.col("line"), layout)).select("file_name", "line_no", "line", *extra)


def split_fields(data_lines: DataFrame, layout: LineLayout) -> DataFrame:
    """Fields of each data line by position, split at every comma.

    Quotes are not honoured; ``n_fields`` counts all fields (an empty line has
    one), and fields beyond the layout's width are ignored.
    """
    fields = text.split_fields("line")
    return data_lines.select(
        "file_name", "line_no",
        F.size(fields).alias("n_fields"),
        *[text.field(fields, i).alias(name) for i, name in enumerate(layout.fields)],
    )


# The CSV parser fails on lines of over 20,480 fields; shorter texts can't have as many.
LONG_LINE = 20_000
# A quoted field, which may hold commas and doubled quotes, or text up to a comma.
_CSV_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"[^,]*+|[^,]*+)'


def _first_fields(line: F.Column, width: int) -> F.Column:
    """A long line up to its ``width``-th field; others as they are."""
    cut = F.regexp_extract(line, f"^(?:{_CSV_FIELD},){{0,{width - 1}}}{_CSV_FIELD}", 0)
    return F.when(F.length(line) > LONG_LINE, cut).otherwise(line)


def csv_records(data_lines: DataFrame, layout: LineLayout) -> DataFrame:
    """Each data line read as one standard CSV record with all-text fields.

    A quoted field may hold commas and doubled quotes; enclosing quotes are
    dropped.  Empty fields (quoted or not) and missing fields are null, extra
    fields are ignored, and empty lines give no row.  Parsing uses Spark's CSV
    parser through ``from_csv`` with an explicit schema, so nothing is inferred.
    """
    schema = ", ".join(f"`{name}` string" for name in layout.fields)
    body = text.drop_trailing_cr("line")
    record = F.from_csv(_first_fields(body, layout.width), schema, {
        "mode": "PERMISSIVE",
        "quote": '"',
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    })
    parsed = data_lines.where(body != "").select("file_name", "line_no", record.alias("r"))
    return parsed.select(
        "file_name", "line_no",
        *[F.nullif(F.col("r").getField(name), F.lit("")).alias(name) for name in layout.fields],
    )
