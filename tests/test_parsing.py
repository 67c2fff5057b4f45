"""Edge cases of line handling and parsing, on rows the tests build themselves."""

from __future__ import annotations

import csv
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from landfit.functions import text
from landfit.operators import cleaning
from landfit.operators.current import current_lines
from landfit.operators.lines import csv_records, drop_header, split_fields
from landfit.sources.landing import LANDING_SCHEMA
from landfit.sources.layouts import CARS, CLIENTS, PRICES

from table_checks import data_dir

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def lines_df(spark, rows):
    """(file_name, line_no, line[, landed_at]) rows as a landing DataFrame."""
    full = [(r[0], r[1], r[2], r[3] if len(r) > 3 else T0) for r in rows]
    return spark.createDataFrame(full, LANDING_SCHEMA)


def values(spark, exprs, inputs):
    df = spark.createDataFrame([(v,) for v in inputs], "v string")
    return [tuple(r) for r in df.select(*exprs).collect()]


def test_number_parsing(spark):
    got = values(spark, [text.parse_number("v")],
                 [" 1 ", "1e3", "abc", "27.5", "-3", "2.1E3", "\t32\t", "1.2k", "4O", "-", "NA", "n/a",
                  "?", "", None, "+5", "1e400", "5.", ".5", "1,5"])
    assert [g[0] for g in got] == [1.0, 1000.0, None, 27.5, -3.0, 2100.0, 32.0, None, None, None, None, None,
                                   None, None, None, 5.0, None, None, None, None]


def test_whole_numbers(spark):
    got = values(spark, [text.parse_whole("v")], ["12", " 7 ", "-3", "1.5", "?", "", "x1", "99999999999"])
    assert [g[0] for g in got] == [12, 7, -3, None, None, None, None, None]


def test_header_token_variants(spark):
    inputs = ["MPG,CYLINDERS", "\ufeffMPG,CYLINDERS", '"mpg","cylinders"\r', "  Mpg ,x", "mpg", "mpgx,1",
              "18,8,307", "", "\ufeff\ufeffMPG,x"]
    got = values(spark, [text.header_token("v") == F.lit("mpg")], inputs)
    assert [g[0] for g in got] == [True, True, True, True, True, False, False, False, False]


def test_header_ascii_case_only(spark):
    # U+212A KELVIN SIGN lower-cases to 'k' in Unicode, but only ASCII case is ignored.
    got = values(spark, [text.header_token("v")], ["MA\u212aE,x", "MAKE,x"])
    assert got == [("ma\u212ae",), ("make",)]


def test_current_lines_latest_delivery_wins(spark):
    rows = [
        ("f.csv", 1, "old", T0),
        ("f.csv", 1, "new", T0 + dt.timedelta(days=3)),
        ("f.csv", 1, "new", T0 + dt.timedelta(days=3)),   # exact repeat of one delivery
        ("f.csv", 2, "only", T0),
        ("g.csv", 1, "late\r", T0 + dt.timedelta(days=20)),
        ("g.csv", 1, "early", T0),
    ]
    got = sorted(tuple(r) for r in current_lines(lines_df(spark, rows)).collect())
    assert got == [("f.csv", 1, "new", T0 + dt.timedelta(days=3)), ("f.csv", 2, "only", T0),
                   ("g.csv", 1, "late\r", T0 + dt.timedelta(days=20))]


def test_drop_header_removes_every_copy(spark):
    rows = [("a.csv", 1, "MPG,CYLINDERS,DISPLACEMENT"), ("a.csv", 2, "18,8,307"),
            ("a.csv", 3, "\ufeffMPG,CYLINDERS\r"), ("a.csv", 4, ""), ("a.csv", 5, "   "),
            ("h.csv", 1, "mpg,cylinders")]
    got = sorted((r.file_name, r.line_no) for r in drop_header(lines_df(spark, rows), CARS).collect())
    assert got == [("a.csv", 2), ("a.csv", 4), ("a.csv", 5)]


def test_split_fields_counts_and_nulls(spark):
    rows = [("a", 1, ""), ("a", 2, "1,2,3,4,5,6,7,name,extra"), ("a", 3, '1,2,3,4,5,6,7,"x, y"\r'),
            ("a", 4, "1,2")]
    got = {r.line_no: r for r in split_fields(lines_df(spark, rows), CARS).collect()}
    assert got[1].n_fields == 1 and got[1].mpg == "" and got[1].cylinders is None
    assert got[2].n_fields == 9 and got[2].name == "name"
    assert got[3].n_fields == 9 and got[3].name == '"x'
    assert got[4].n_fields == 2 and got[4].displacement is None


def test_csv_records_match_python_csv(spark):
    # Made-up lines with quoting edge cases, checked against Python's csv module.
    samples = ['a,"b,c",d', '"x""y",,""', "1,2", "  sp ,x", 'p,"q",r\r', ",,,", '"",x']
    rows = [("t", i + 1, s) for i, s in enumerate(samples)]
    got = {r.line_no: tuple(r)[2:5] for r in csv_records(lines_df(spark, rows), CARS).collect()}
    for i, s in enumerate(samples):
        body = s[:-1] if s.endswith("\r") else s
        fields = next(csv.reader(io.StringIO(body)))
        expected = tuple((fields[j] if j < len(fields) and fields[j] != "" else None) for j in range(3))
        assert got[i + 1] == expected, s


def test_csv_records_of_a_very_wide_line(spark):
    wide = 'a,"b, ""c""",d,4,5,6,7,"n, m"' + "," * 25_000
    (row,) = csv_records(lines_df(spark, [("t", 1, wide)]), CARS).collect()
    assert tuple(row)[2:] == ("a", 'b, "c"', "d", "4", "5", "6", "7", "n, m")


def test_csv_records_skip_empty_lines(spark):
    rows = [("t", 1, ""), ("t", 2, "\r"), ("t", 3, " ")]
    got = [(r.line_no, r.mpg) for r in csv_records(lines_df(spark, rows), CARS).collect()]
    assert got == [(3, " ")]


def test_encode_ordinal_and_flag(spark):
    # Made-up contact fields: marital, education, default, loan and outcome variants.
    df = spark.createDataFrame(
        [("married", "primary", "no", "no", "no"), ('"married"', '"secondary"', '"no"', '"no"', '"no"'),
         ("single", "tertiary", "yes", "NO", "Yes"), ("divorced", "unknown", "NO", "No", ""),
         ("Married", "Secondary", "", "no ", None), (None, None, None, None, None),
         (" married", '"', '"', "'no'", '""')],
        "marital string, education string, in_default string, loan string, y string")
    df = df.select(F.lit("f").alias("file_name"), F.lit(1).alias("line_no"), "*")
    codes = [tuple(r)[2:] for r in cleaning.encode_ordinal(df).collect()]
    assert codes == [(1.0, 1.0), (1.0, 2.0), (2.0, 3.0), (3.0, 3.0), (3.0, 3.0), (3.0, 3.0), (3.0, 3.0)]
    flags = [tuple(r)[2:] for r in cleaning.encode_flag(df).collect()]
    assert flags == [(0.0, 0.0, 0.0), (0.0, 0.0, 0.0), (1.0, 1.0, 1.0), (1.0, 1.0, 1.0),
                     (1.0, 1.0, 1.0), (1.0, 1.0, 1.0), (1.0, 1.0, 1.0)]


def test_car_reasons_follow_field_order(spark):
    rows = [
        ("c", 1, "18,8,307,130,3504,12,70,ok"),
        ("c", 2, "18,8,307,?,3504,12,70,filled"),
        ("c", 3, "18,8,307, ?,3504,12,70,spaced"),
        ("c", 4, "n/a,x,307,130,3504,12,70,both bad"),
        ("c", 5, "18,8,307,130,3.5e3,12,70"),
        ("c", 6, "18,8,307,unknown,abc,12,70,hp first"),
        ("c", 7, ""),
        ("c", 8, '18,8,307,130,3504,12,70,"quoted, name"'),
    ]
    parsed = {r.line_no: r for r in cleaning.parse_cars(lines_df(spark, rows)).collect()}
    assert parsed[1].reason is None and parsed[1].horsepower == 130.0
    assert parsed[2].reason is None and parsed[2].horsepower == 80.0
    assert parsed[3].reason == "bad_horsepower"
    assert parsed[4].reason == "bad_mpg"
    assert parsed[5].reason == "too_few_fields"
    assert parsed[6].reason == "bad_horsepower"
    assert parsed[7].reason == "too_few_fields"
    assert parsed[8].reason is None and parsed[8].name == '"quoted'


def test_price_rules(spark):
    rows = [
        ("p", 1, "a,gas,std,two,sedan,rwd,four,?,5000,30,35,"),
        ("p", 2, "a,gas,std,two,sedan,rwd,four,100,5000,30,35,?"),
        ("p", 3, "a,gas,std,?,sedan,rwd,four,100,50x0,30,35,9000"),
        ("p", 4, "a,gas,std,two,sedan,rwd,four, ,5000,30,35,9000"),
        ("p", 5, "a,gas,std,two,sedan,rwd,four,100,5000,30,35,9000.5"),
    ]
    parsed = {r.line_no: r for r in cleaning.parse_prices(lines_df(spark, rows)).collect()}
    assert parsed[1].reason is None and parsed[1].hp is None and parsed[1].price is None
    assert parsed[2].reason is None and parsed[2].hp == 100 and parsed[2].price is None
    assert parsed[3].reason == "bad_rpm"
    assert parsed[4].reason == "bad_hp"
    assert parsed[5].reason == "bad_price"


@pytest.mark.parametrize("layout", [CARS, CLIENTS, PRICES], ids=lambda l: l.table)
def test_clean_and_bad_split_data_lines(spark, layout):
    from landfit.plans import pipeline
    tables = data_dir("odd")
    parsed = pipeline.parsed(spark, tables, layout)
    data = pipeline.data_lines(spark, tables, layout).select("file_name", "line_no")
    clean = cleaning.clean_rows(parsed, layout).select("file_name", "line_no")
    bad = cleaning.bad_rows(parsed).select("file_name", "line_no")
    assert clean.join(bad, ["file_name", "line_no"]).count() == 0
    assert clean.unionByName(bad).exceptAll(data).count() == 0
    assert data.exceptAll(clean.unionByName(bad)).count() == 0


def test_strict_load_fails_naming_a_line(spark):
    rows = [("ok.csv", 2, "18,8,307,130,3504,12,70,fine"), ("bad.csv", 7, "18,8,307,130")]
    parsed = cleaning.parse_cars(lines_df(spark, rows))
    with pytest.raises(Exception, match="bad.csv:7"):
        cleaning.clean_or_fail(parsed, CARS).collect()
    good = cleaning.parse_cars(lines_df(spark, rows[:1]))
    assert cleaning.clean_or_fail(good, CARS).count() == 1
