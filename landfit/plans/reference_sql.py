"""Reference SQL (DuckDB dialect) for the queries whose result is fully fixed.

Each constant computes, with plain SQL over the landing tables registered as
views under their own names, the same rows as the Spark job of the same name.
They exist to test the jobs: the Spark code is the implementation, and these
statements are an independent statement of what it must return.  Queries
whose output is only bounded (sketched quartiles, thinned curves, fits) have
no statement here and are tested against brute-force computations instead.
"""

from __future__ import annotations

# --- shared fragments -------------------------------------------------------------------

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_NUMBER = r"^\s*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*$"
_WHOLE = r"^\s*([+-]?[0-9]+)\s*$"


def _num(v: str) -> str:
    x = f"TRY_CAST(NULLIF(regexp_extract({v}, '{_NUMBER}', 1), '') AS DOUBLE)"
    return f"(CASE WHEN isfinite({x}) THEN {x} END)"


def _whole(v: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({v}, '{_WHOLE}', 1), '') AS INTEGER)"


def _unquote(v: str) -> str:
    return (f"(CASE WHEN length({v}) >= 2 AND starts_with({v}, '\"') AND ends_with({v}, '\"') "
            f"THEN substr({v}, 2, length({v}) - 2) ELSE {v} END)")


def _flag(v: str) -> str:
    return f"(CASE WHEN {_unquote(v)} = 'no' THEN 0.0 ELSE 1.0 END)::DOUBLE"


def _code(v: str, first: str, second: str) -> str:
    u = _unquote(v)
    return f"(CASE WHEN {u} = '{first}' THEN 1.0 WHEN {u} = '{second}' THEN 2.0 ELSE 3.0 END)::DOUBLE"


def _current(table: str) -> str:
    return f"""SELECT file_name, line_no, line, landed_at FROM (
  SELECT file_name, line_no, line, landed_at,
         row_number() OVER (PARTITION BY file_name, line_no ORDER BY landed_at DESC, line DESC) AS rn
  FROM {table}) WHERE rn = 1"""


def _header_token(line: str) -> str:
    body = f"regexp_replace(regexp_replace({line}, '^\\x{{FEFF}}', ''), '\\r$', '')"
    first = f"replace(split_part({body}, ',', 1), '\"', '')"
    trimmed = f"regexp_replace({first}, '^\\s+|\\s+$', '', 'g')"
    return f"translate({trimmed}, '{_UPPER}', '{_LOWER}')"


def _data_lines(table: str, header: str) -> str:
    return (f"SELECT file_name, line_no, line FROM ({_current(table)}) "
            f"WHERE {_header_token('line')} <> '{header}'")


def _with_fields(table: str, header: str) -> str:
    return (f"SELECT file_name, line_no, line, "
            f"string_split(regexp_replace(line, '\\r$', ''), ',') AS f FROM ({_data_lines(table, header)})")


def _split(table: str, header: str, names: tuple[str, ...]) -> str:
    cols = ", ".join(f"f[{i + 1}] AS {n}" for i, n in enumerate(names))
    return (f"SELECT file_name, line_no, CAST(len(f) AS INTEGER) AS n_fields, {cols} "
            f"FROM ({_with_fields(table, header)})")


_CAR_FIELDS = ("mpg", "cylinders", "displacement", "horsepower", "weight", "acceleration",
               "modelyear", "name")
_CLIENT_FIELDS = ("age", "job", "marital", "education", "in_default", "balance", "housing", "loan",
                  "contact", "day", "month", "duration", "campaign", "pdays", "previous", "poutcome", "y")
_PRICE_FIELDS = ("make", "fuel_type", "aspiration", "doors", "body", "drive", "cylinders", "hp", "rpm",
                 "mpg_city", "mpg_hwy", "price")


def _reason(width: int, checks: list[tuple[str, str]]) -> str:
    parts = [f"WHEN len(f) < {width} THEN 'too_few_fields'"]
    parts += [f"WHEN NOT ({ok}) THEN 'bad_{name}'" for name, ok in checks]
    return "CASE " + " ".join(parts) + " END"


def _f(i: int) -> str:
    return f"f[{i + 1}]"


_CAR_REASON = _reason(8, [
    ("mpg", f"{_num(_f(0))} IS NOT NULL"),
    ("cylinders", f"{_num(_f(1))} IS NOT NULL"),
    ("displacement", f"{_num(_f(2))} IS NOT NULL"),
    ("horsepower", f"{_num(_f(3))} IS NOT NULL OR {_f(3)} = '?'"),
    ("weight", f"{_num(_f(4))} IS NOT NULL"),
    ("acceleration", f"{_num(_f(5))} IS NOT NULL"),
    ("modelyear", f"{_num(_f(6))} IS NOT NULL"),
])
_CLIENT_REASON = _reason(17, [
    ("age", f"{_num(_f(0))} IS NOT NULL"),
    ("balance", f"{_num(_f(5))} IS NOT NULL"),
])


def _opt_whole(i: int) -> str:
    return f"{_whole(_f(i))} IS NOT NULL OR {_f(i)} = '?' OR {_f(i)} = ''"


_PRICE_REASON = _reason(12, [
    ("hp", _opt_whole(7)),
    ("rpm", f"{_whole(_f(8))} IS NOT NULL"),
    ("mpg_city", f"{_whole(_f(9))} IS NOT NULL"),
    ("mpg_hwy", f"{_whole(_f(10))} IS NOT NULL"),
    ("price", _opt_whole(11)),
])

_PARSED_CARS = f"""SELECT file_name, line_no, line, {_CAR_REASON} AS reason,
  {_num(_f(0))} AS mpg, {_num(_f(1))} AS cylinders, {_num(_f(2))} AS displacement,
  CASE WHEN {_f(3)} = '?' THEN 80.0::DOUBLE ELSE {_num(_f(3))} END AS horsepower,
  {_num(_f(4))} AS weight, {_num(_f(5))} AS acceleration, {_num(_f(6))} AS modelyear,
  {_f(7)} AS name
FROM ({_with_fields('mpg_lines', 'mpg')})"""

_PARSED_CLIENTS = f"""SELECT file_name, line_no, line, {_CLIENT_REASON} AS reason,
  {_num(_f(0))} AS age, {_num(_f(5))} AS balance, {_flag(_f(4))} AS in_default,
  {_code(_f(3), 'primary', 'secondary')} AS education, {_flag(_f(7))} AS loan,
  {_code(_f(2), 'married', 'single')} AS married, {_flag(_f(16))} AS outcome
FROM ({_with_fields('bank_lines', 'age')})"""

_PARSED_PRICES = f"""SELECT file_name, line_no, line, {_PRICE_REASON} AS reason,
  {', '.join(f'{_f(i)} AS {n}' for i, n in enumerate(_PRICE_FIELDS[:7]))},
  {_whole(_f(7))} AS hp, {_whole(_f(8))} AS rpm, {_whole(_f(9))} AS mpg_city,
  {_whole(_f(10))} AS mpg_hwy, {_whole(_f(11))} AS price
FROM ({_with_fields('price_lines', 'make')})"""

_CLEAN_CARS_COLS = ("file_name, line_no, mpg, cylinders, displacement, horsepower, weight, "
                    "acceleration, modelyear, name")
_CLEAN_CLIENTS_COLS = "file_name, line_no, age, balance, in_default, education, loan, married, outcome"
_CLEAN_PRICES_COLS = ("file_name, line_no, make, fuel_type, aspiration, doors, body, drive, cylinders, "
                      "hp, rpm, mpg_city, mpg_hwy, price")

# --- current lines, headers, fields -------------------------------------------------------

MPG_CURRENT_LINES = _current("mpg_lines")
BANK_CURRENT_LINES = _current("bank_lines")
PRICE_CURRENT_LINES = _current("price_lines")

DROP_HEADER_CARS = _data_lines("mpg_lines", "mpg")
DROP_HEADER_CLIENTS = _data_lines("bank_lines", "age")
DROP_HEADER_PRICES = _data_lines("price_lines", "make")

SPLIT_FIELDS_CARS = _split("mpg_lines", "mpg", _CAR_FIELDS)
SPLIT_FIELDS_CLIENTS = _split("bank_lines", "age", _CLIENT_FIELDS)

CAST_NUMERIC_CARS = f"""SELECT file_name, line_no, {', '.join(f'{_num(_f(i))} AS {n}' for i, n in enumerate(_CAR_FIELDS[:7]))}
FROM ({_with_fields('mpg_lines', 'mpg')})"""

CAST_NUMERIC_CLIENTS = f"""SELECT file_name, line_no, {', '.join(f'{_num(_f(i))} AS {n}' for i, n in
    [(0, 'age'), (5, 'balance'), (9, 'day'), (11, 'duration'), (12, 'campaign'), (13, 'pdays'), (14, 'previous')])}
FROM ({_with_fields('bank_lines', 'age')})"""

IMPUTE_SENTINEL_HORSEPOWER = f"""SELECT file_name, line_no,
  CASE WHEN {_f(3)} = '?' THEN 80.0::DOUBLE ELSE {_num(_f(3))} END AS horsepower,
  coalesce({_f(3)} = '?', false) AS filled
FROM ({_with_fields('mpg_lines', 'mpg')})"""

ENCODE_ORDINAL_CLIENTS = f"""SELECT file_name, line_no, {_code(_f(2), 'married', 'single')} AS married,
  {_code(_f(3), 'primary', 'secondary')} AS education
FROM ({_with_fields('bank_lines', 'age')})"""

ENCODE_FLAG_CLIENTS = f"""SELECT file_name, line_no, {_flag(_f(4))} AS in_default, {_flag(_f(7))} AS loan,
  {_flag(_f(16))} AS outcome
FROM ({_with_fields('bank_lines', 'age')})"""

# --- clean tables and quarantine ----------------------------------------------------------

CLEAN_CARS = f"SELECT {_CLEAN_CARS_COLS} FROM ({_PARSED_CARS}) WHERE reason IS NULL"
CLEAN_CLIENTS = f"SELECT {_CLEAN_CLIENTS_COLS} FROM ({_PARSED_CLIENTS}) WHERE reason IS NULL"
CLEAN_PRICES = f"SELECT {_CLEAN_PRICES_COLS} FROM ({_PARSED_PRICES}) WHERE reason IS NULL"

BAD_LINES_CARS = f"SELECT file_name, line_no, line, reason FROM ({_PARSED_CARS}) WHERE reason IS NOT NULL"
BAD_LINES_CLIENTS = f"SELECT file_name, line_no, line, reason FROM ({_PARSED_CLIENTS}) WHERE reason IS NOT NULL"
BAD_LINES_PRICES = f"SELECT file_name, line_no, line, reason FROM ({_PARSED_PRICES}) WHERE reason IS NOT NULL"

CSV_ROUNDTRIP_CARS = CLEAN_CARS

# --- profiles ---------------------------------------------------------------------------


def _select_numeric(names: tuple[str, ...]) -> str:
    rows = ", ".join(f"('{n}', {i})" for i, n in enumerate(names))
    return f"SELECT column_name, CAST(ordinal AS INTEGER) AS ordinal FROM (VALUES {rows}) t(column_name, ordinal)"


_CAR_NUMERIC = _CAR_FIELDS[:7]
_CLIENT_NUMERIC = ("age", "balance", "in_default", "education", "loan", "married", "outcome")
_PRICE_NUMERIC = ("hp", "rpm", "mpg_city", "mpg_hwy", "price")

SELECT_NUMERIC_CARS = _select_numeric(_CAR_NUMERIC)
SELECT_NUMERIC_CLIENTS = _select_numeric(_CLIENT_NUMERIC)


def _correlation(clean: str, target: str, names: tuple[str, ...]) -> str:
    parts = []
    for n in names:
        y, x = f"{target}::DOUBLE", f"{n}::DOUBLE"
        r = (f"CASE WHEN regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
             f"THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END")
        if n == target:
            r = f"CASE WHEN ({r}) IS NOT NULL THEN 1.0::DOUBLE END"
        parts.append(f"SELECT '{n}' AS feature, ({r})::DOUBLE AS correlation FROM ({clean})")
    return " UNION ALL ".join(parts)


TARGET_CORRELATION_CARS = _correlation(CLEAN_CARS, "mpg", _CAR_NUMERIC)
TARGET_CORRELATION_CLIENTS = _correlation(CLEAN_CLIENTS, "outcome", _CLIENT_NUMERIC)
TARGET_CORRELATION_PRICES = _correlation(CLEAN_PRICES, "price", _PRICE_NUMERIC)


def _describe(clean: str, names: tuple[str, ...]) -> str:
    parts = []
    for n in names:
        x = f"{n}::DOUBLE"
        parts.append(
            f"SELECT '{n}' AS column_name, count({x}) AS n, avg({x}) AS mean, stddev_samp({x}) AS stddev, "
            f"min({x}) AS min, quantile_cont({x}, 0.25) AS p25, quantile_cont({x}, 0.5) AS p50, "
            f"quantile_cont({x}, 0.75) AS p75, max({x}) AS max FROM ({clean})")
    return " UNION ALL ".join(parts)


DESCRIBE_CARS = _describe(CLEAN_CARS, _CAR_NUMERIC)
DESCRIBE_CLIENTS = _describe(CLEAN_CLIENTS, _CLIENT_NUMERIC)
DESCRIBE_PRICES = _describe(CLEAN_PRICES, _PRICE_NUMERIC)


def _bin(v: str, lo: str, hi: str) -> str:
    return f"CAST(CASE WHEN {hi} = {lo} THEN 0 ELSE least(19, floor(20.0 * ({v} - {lo}) / ({hi} - {lo}))) END AS INTEGER)"


def _grid(clean: str, features: tuple[str, ...], y: str) -> str:
    parts = []
    for feat in features:
        pairs = f"SELECT {feat}::DOUBLE AS x, {y}::DOUBLE AS y FROM ({clean}) WHERE {feat} IS NOT NULL AND {y} IS NOT NULL"
        parts.append(
            f"SELECT '{feat}' AS feature, {_bin('x', 'x_lo', 'x_hi')} AS x_bin, {_bin('y', 'y_lo', 'y_hi')} AS y_bin "
            f"FROM ({pairs}) p, (SELECT min(x) AS x_lo, max(x) AS x_hi, min(y) AS y_lo, max(y) AS y_hi FROM ({pairs})) b")
    cells = " UNION ALL ".join(parts)
    return f"SELECT feature, x_bin, y_bin, count(*) AS n FROM ({cells}) GROUP BY ALL"


SCATTER_GRID_CARS = _grid(CLEAN_CARS, ("acceleration", "displacement", "weight", "cylinders", "horsepower"), "mpg")
SCATTER_GRID_PRICES = _grid(CLEAN_PRICES, ("hp", "rpm", "mpg_city", "mpg_hwy"), "price")


def _class_grid(clean: str, features: tuple[str, ...], label: str) -> str:
    parts = []
    for feat in features:
        pairs = f"SELECT {feat}::DOUBLE AS x, {label}::DOUBLE AS label FROM ({clean}) WHERE {feat} IS NOT NULL AND {label} IS NOT NULL"
        parts.append(
            f"SELECT '{feat}' AS feature, {_bin('x', 'x_lo', 'x_hi')} AS x_bin, label "
            f"FROM ({pairs}) p, (SELECT min(x) AS x_lo, max(x) AS x_hi FROM ({pairs})) b")
    cells = " UNION ALL ".join(parts)
    return f"SELECT feature, x_bin, label, count(*) AS n FROM ({cells}) GROUP BY ALL"


CLASS_DISTRIBUTION_CLIENTS = _class_grid(
    CLEAN_CLIENTS, ("age", "balance", "in_default", "education", "loan", "married"), "outcome")

# --- features and splits --------------------------------------------------------------

ASSEMBLE_FEATURES_CARS = (f"SELECT file_name, line_no, mpg AS label, [acceleration, displacement, weight] AS features "
                          f"FROM ({CLEAN_CARS})")
ASSEMBLE_FEATURES_CLIENTS = (f"SELECT file_name, line_no, outcome AS label, "
                             f"[age, balance, in_default, education, loan, married] AS features FROM ({CLEAN_CLIENTS})")


def _split_unit(key_text: str) -> str:
    return f"(('0x' || substr(md5({key_text}), 1, 8))::BIGINT / 4294967296.0)"


def _assignment(clean: str, share: float) -> str:
    unit = _split_unit("'42:' || CAST(line_no AS VARCHAR) || ':' || file_name")
    return (f"SELECT file_name, line_no, CASE WHEN {unit} < {share} THEN 'train' ELSE 'test' END AS split "
            f"FROM ({clean})")


TRAIN_TEST_SPLIT_CARS = _assignment(CLEAN_CARS, 0.6)
TRAIN_TEST_SPLIT_CLIENTS = _assignment(CLEAN_CLIENTS, 0.7)
SPLIT_COUNTS_CARS = f"SELECT split, count(*) AS n FROM ({TRAIN_TEST_SPLIT_CARS}) GROUP BY split"
SPLIT_COUNTS_CLIENTS = f"SELECT split, count(*) AS n FROM ({TRAIN_TEST_SPLIT_CLIENTS}) GROUP BY split"

# --- published models ------------------------------------------------------------------


def _coef(model: str, term: str) -> str:
    return f"(SELECT coefficient FROM model_terms WHERE model_name = '{model}' AND term = '{term}')"


_MPG_PREDICTION = (f"{_coef('mpg_linear_v1', 'intercept')} + {_coef('mpg_linear_v1', 'acceleration')} * acceleration"
                   f" + {_coef('mpg_linear_v1', 'displacement')} * displacement"
                   f" + {_coef('mpg_linear_v1', 'weight')} * weight")

LINREG_PREDICT_MPG = f"SELECT file_name, line_no, mpg, {_MPG_PREDICTION} AS prediction FROM ({CLEAN_CARS})"

REGRESSION_R2_MPG = f"""SELECT count(*) AS n,
  1 - sum((mpg - prediction) * (mpg - prediction)) / NULLIF(var_pop(mpg) * count(*), 0) AS r2
FROM ({LINREG_PREDICT_MPG})"""

PREVIEW_PREDICTIONS_CARS = (f"SELECT file_name, line_no, mpg, acceleration, displacement, weight, "
                            f"{_MPG_PREDICTION} AS prediction FROM ({CLEAN_CARS}) "
                            f"ORDER BY file_name, line_no LIMIT 20")

_OUTCOME_MARGIN = (f"{_coef('outcome_logistic_v1', 'intercept')}"
                   + "".join(f" + {_coef('outcome_logistic_v1', t)} * {t}" for t in
                             ("age", "balance", "in_default", "education", "loan", "married")))

LOGREG_PREDICT_CLIENTS = f"""SELECT file_name, line_no, outcome, margin, probability,
  CASE WHEN probability > 0.5 THEN 1.0 ELSE 0.0 END::DOUBLE AS prediction
FROM (SELECT *, 1.0 / (1.0 + exp(-margin)) AS probability
      FROM (SELECT file_name, line_no, outcome, {_OUTCOME_MARGIN} AS margin FROM ({CLEAN_CLIENTS})))"""

PREVIEW_PREDICTIONS_CLIENTS = f"SELECT * FROM ({LOGREG_PREDICT_CLIENTS}) ORDER BY file_name, line_no LIMIT 20"

ROC_CURVE_CLIENTS = f"""WITH s AS (
  SELECT round(margin, 9) AS score, sum(CASE WHEN outcome = 1.0 THEN 1 ELSE 0 END) AS pos,
         sum(CASE WHEN outcome = 1.0 THEN 0 ELSE 1 END) AS neg
  FROM ({LOGREG_PREDICT_CLIENTS}) GROUP BY ALL),
t AS (SELECT sum(pos) AS p, sum(neg) AS n FROM s),
c AS (SELECT score, sum(pos) OVER (ORDER BY score DESC) AS cp, sum(neg) OVER (ORDER BY score DESC) AS cn FROM s)
SELECT NULL::DOUBLE AS threshold, 0.0::DOUBLE AS fpr, 0.0::DOUBLE AS tpr FROM t WHERE p > 0 AND n > 0
UNION ALL
SELECT 1 / (1 + exp(-score)) AS threshold, cn / n AS fpr, cp / p AS tpr FROM c, t WHERE p > 0 AND n > 0"""

AUC_CLIENTS = f"""WITH s AS (
  SELECT margin AS score, sum(CASE WHEN outcome = 1.0 THEN 1 ELSE 0 END) AS pos,
         sum(CASE WHEN outcome = 1.0 THEN 0 ELSE 1 END) AS neg
  FROM ({LOGREG_PREDICT_CLIENTS}) GROUP BY margin),
c AS (SELECT pos, neg, sum(pos) OVER (ORDER BY score DESC) AS cp FROM s),
t AS (SELECT coalesce(sum(pos), 0) AS p, coalesce(sum(neg), 0) AS n FROM s)
SELECT CAST(p AS BIGINT) AS n_pos, CAST(n AS BIGINT) AS n_neg,
  CASE WHEN p > 0 AND n > 0 THEN (SELECT sum(neg * (cp - pos / 2.0)) FROM c) / (p::DOUBLE * n::DOUBLE) END AS auc
FROM t"""

VALIDATE_MODEL_TERMS = """WITH expected(model_name, terms) AS (VALUES
  ('mpg_linear_v1', ['intercept', 'acceleration', 'displacement', 'weight']),
  ('outcome_logistic_v1', ['intercept', 'age', 'balance', 'in_default', 'education', 'loan', 'married'])),
m AS (
  SELECT t.model_name, count(*) AS terms, count(DISTINCT t.term) AS distinct_terms,
         list_sort(list(DISTINCT t.term)) AS present,
         coalesce(any_value(e.terms), []::VARCHAR[]) AS expected,
         bool_and(coalesce(t.position = list_position(e.terms, t.term) - 1, false)) AS positions_ok,
         bool_and(t.coefficient IS NOT NULL AND NOT isnan(t.coefficient)) AS coefficients_ok
  FROM model_terms t LEFT JOIN expected e USING (model_name) GROUP BY t.model_name)
SELECT model_name, terms,
  list_sort(list_filter(expected, lambda x: NOT list_contains(present, x))) AS missing,
  list_sort(list_filter(present, lambda x: NOT list_contains(expected, x))) AS unexpected,
  len(list_filter(expected, lambda x: NOT list_contains(present, x))) = 0
    AND len(list_filter(present, lambda x: NOT list_contains(expected, x))) = 0
    AND terms = distinct_terms AND positions_ok AND coefficients_ok AS valid
FROM m"""

# --- landing monitoring --------------------------------------------------------------

_ALL_LINES = " UNION ALL ".join(
    f"SELECT '{t}' AS source, file_name, line_no, line, landed_at FROM {t}"
    for t in ("bank_lines", "mpg_lines", "price_lines"))

REDELIVERY_REPORT = f"""SELECT source, file_name, line_no, count(DISTINCT landed_at) AS deliveries,
  count(DISTINCT line) AS versions, min(landed_at) AS first_landed, max(landed_at) AS last_landed,
  arg_max(line, landed_at) AS current_line, count(DISTINCT line) > 1 AS changed
FROM ({_ALL_LINES}) GROUP BY source, file_name, line_no HAVING count(DISTINCT landed_at) >= 2"""

LANDING_VOLUME_BY_DAY = f"""WITH a AS ({_ALL_LINES}),
v AS (SELECT source, CAST(timezone('UTC', landed_at) AS DATE) AS day, count(*) AS rows,
             count(DISTINCT file_name) AS files, CAST(sum(strlen(line)) AS BIGINT) AS bytes
      FROM a GROUP BY ALL),
f AS (SELECT source, CAST(timezone('UTC', min(landed_at)) AS DATE) AS day FROM a GROUP BY source, file_name, line_no),
n AS (SELECT source, day, count(*) AS new_lines FROM f GROUP BY ALL)
SELECT v.source, v.day, v.rows, v.files, coalesce(n.new_lines, 0) AS new_lines, v.bytes
FROM v LEFT JOIN n USING (source, day)"""


def _audit(table: str, header: str, reason: str) -> str:
    per_line = f"""SELECT file_name, line_no, count(*) AS rows, count(DISTINCT landed_at) AS deliveries,
      count(DISTINCT line) AS texts, min(landed_at) AS first_landed, max(landed_at) AS last_landed,
      arg_max(line, landed_at) AS line
    FROM {table} GROUP BY file_name, line_no"""
    flagged = f"""SELECT *, string_split(regexp_replace(line, '\\r$', ''), ',') AS f,
      {_header_token('line')} = '{header}' AS is_header FROM ({per_line})"""
    return f"""SELECT '{table}' AS source, file_name, CAST(sum(rows) AS BIGINT) AS rows,
  count(*) AS line_numbers, CAST(sum(CASE WHEN is_header THEN 1 ELSE 0 END) AS BIGINT) AS header_lines,
  CAST(sum(CASE WHEN deliveries >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS redelivered,
  CAST(sum(CASE WHEN texts >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS corrected,
  CAST(sum(CASE WHEN NOT is_header AND ({reason}) IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS bad_lines,
  min(first_landed) AS first_landed, max(last_landed) AS last_landed
FROM ({flagged}) GROUP BY file_name"""


LANDING_FILE_AUDIT = " UNION ALL ".join([
    _audit("bank_lines", "age", _CLIENT_REASON),
    _audit("mpg_lines", "mpg", _CAR_REASON),
    _audit("price_lines", "make", _PRICE_REASON),
])

BANK_QUARANTINE_SUMMARY = f"SELECT file_name, reason, count(*) AS n FROM ({BAD_LINES_CLIENTS}) GROUP BY ALL"

OUTCOME_GAINS_CLIENTS = f"""WITH r AS (
  SELECT *, (10 * (row_number() OVER (ORDER BY round(margin, 9) DESC, file_name, line_no) - 1) // count(*) OVER () + 1)::INT AS group_no
  FROM ({LOGREG_PREDICT_CLIENTS})),
g AS (SELECT group_no, count(*) AS n, count(*) FILTER (outcome = 1.0) AS positives, avg(probability) AS mean_probability
      FROM r GROUP BY group_no)
SELECT *, positives / n AS response_rate,
  (positives / n) / nullif(sum(positives) OVER () / sum(n) OVER (), 0) AS lift,
  sum(positives) OVER (ORDER BY group_no) / nullif(sum(positives) OVER (), 0) AS captured
FROM g"""

MODEL_PERFORMANCE_BY_MONTH = f"""WITH s AS (
  SELECT 'mpg_linear_v1' AS model_name, landed_at, mpg AS label, prediction AS score
  FROM ({LINREG_PREDICT_MPG}) JOIN ({MPG_CURRENT_LINES}) USING (file_name, line_no)
  UNION ALL
  SELECT 'outcome_logistic_v1', landed_at, outcome, probability
  FROM ({LOGREG_PREDICT_CLIENTS}) JOIN ({BANK_CURRENT_LINES}) USING (file_name, line_no))
SELECT model_name, date_trunc('month', landed_at AT TIME ZONE 'UTC')::DATE AS month, count(*) AS n,
  avg(label) AS mean_label, avg(score) AS mean_score, sqrt(avg((label - score) ** 2)) AS rmse
FROM s GROUP BY ALL"""

# --- rank correlations, exact shares, comparable prices --------------------------------------


def _rank_correlation(clean: str, target: str, names: tuple[str, ...]) -> str:
    parts = []
    for n in names:
        ranks = ", ".join(f"rank() OVER (ORDER BY {c}) + (count(*) OVER (PARTITION BY {c}) - 1) / 2.0 AS {side}" for c, side in ((n, "x"), (target, "y")))
        parts.append(f"SELECT '{n}' AS feature, CASE WHEN regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 THEN corr(y, x) END AS correlation "
                     f"FROM (SELECT {ranks} FROM ({clean}) WHERE {n} IS NOT NULL AND {target} IS NOT NULL)")
    return " UNION ALL ".join(parts)


RANK_CORRELATION_CARS = _rank_correlation(CLEAN_CARS, "mpg", _CAR_NUMERIC)
RANK_CORRELATION_CLIENTS = _rank_correlation(CLEAN_CLIENTS, "outcome", _CLIENT_NUMERIC)

STRATIFIED_SPLIT_CLIENTS = f"""SELECT file_name, line_no, outcome,
  CASE WHEN row_number() OVER (PARTITION BY outcome ORDER BY substr(md5('42:' || CAST(line_no AS VARCHAR) || ':' || file_name), 1, 12))
    <= floor(0.7 * count(*) OVER (PARTITION BY outcome) + 0.5) THEN 'train' ELSE 'test' END AS split
FROM ({CLEAN_CLIENTS})"""

_NUMBER_WORDS = ("two", "three", "four", "five", "six", "seven", "eight", "nine", "ten", "eleven", "twelve")


def _plain(v: str) -> str:
    return f"lower(regexp_replace(replace({v}, '\"', ''), '^\\s+|\\s+$', '', 'g'))"


COMPARABLE_PRICES_CARS = f"""WITH listed AS (
  SELECT {_plain('make')} AS make, hp, price, CASE {_plain('cylinders')} {' '.join(f"WHEN '{w}' THEN {k}" for k, w in enumerate(_NUMBER_WORDS, 2))} END AS cylinders
  FROM ({CLEAN_PRICES}) WHERE hp IS NOT NULL AND price IS NOT NULL),
cars AS (SELECT file_name, line_no, cylinders, horsepower, NULLIF(regexp_extract({_plain('name')}, '^\\S+'), '') AS make FROM ({CLEAN_CARS}))
SELECT c.file_name, c.line_no, count(l.price) AS comparables, quantile_cont(l.price::DOUBLE, 0.25) AS p25_price,
  quantile_cont(l.price::DOUBLE, 0.5) AS median_price, quantile_cont(l.price::DOUBLE, 0.75) AS p75_price
FROM cars c LEFT JOIN listed l ON c.make = l.make AND c.cylinders = l.cylinders AND abs(l.hp - c.horsepower) <= 10
GROUP BY c.file_name, c.line_no"""
