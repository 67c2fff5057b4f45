"""Published model coefficients: validation and loading for scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfit.operators.linear import Coefficients

MPG_MODEL = "mpg_linear_v1"
OUTCOME_MODEL = "outcome_logistic_v1"

# Terms each published model must carry, in position order (the intercept is position 0).
EXPECTED_TERMS = {
    MPG_MODEL: ("intercept", "acceleration", "displacement", "weight"),
    OUTCOME_MODEL: ("intercept", "age", "balance", "in_default", "education", "loan", "married"),
}


def _expected_terms(model_name: F.Column) -> F.Column:
    pairs = []
    for name, terms in EXPECTED_TERMS.items():
        pairs += [F.lit(name), F.array(*[F.lit(t) for t in terms])]
    found = F.element_at(F.create_map(*pairs), model_name)
    return F.coalesce(found, F.array().cast("array<string>"))


def validate_model_terms(model_terms: DataFrame) -> DataFrame:
    """One row per model name: terms, missing, unexpected and valid.

    A model is valid when it carries exactly its expected terms, each once at
    its expected position, and no coefficient is null or NaN.
    """
    expected = _expected_terms(F.col("model_name"))
    # Zero-based expected position of the row's term; -1 when the term is not expected.
    expected_position = F.array_position(expected, F.col("term")) - 1
    rows = model_terms.select(
        "model_name", "term",
        (F.col("position") == expected_position).alias("position_ok"),
        (F.col("coefficient").isNotNull() & ~F.isnan("coefficient")).alias("coefficient_ok"),
        expected.alias("expected"),
    )
    per_model = rows.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("terms"),
        F.array_sort(F.collect_set("term")).alias("present"),
        F.count_distinct("term").alias("distinct_terms"),
        F.min(F.coalesce(F.col("position_ok"), F.lit(False)).cast("int")).alias("positions_ok"),
        F.min(F.col("coefficient_ok").cast("int")).alias("coefficients_ok"),
        F.first("expected").alias("expected"),
    )
    missing = F.array_sort(F.array_except("expected", "present"))
    unexpected = F.array_sort(F.array_except("present", "expected"))
    valid = ((F.size(missing) == 0) & (F.size(unexpected) == 0)
             & (F.col("terms") == F.col("distinct_terms"))
             & (F.col("positions_ok") == 1) & (F.col("coefficients_ok") == 1))
    return per_model.select(
        "model_name", F.col("terms").cast("bigint").alias("terms"),
        missing.alias("missing"), unexpected.alias("unexpected"), valid.alias("valid"))


def published_coefficients(model_terms: DataFrame, model_name: str) -> Coefficients:
    """The coefficients of a valid published model, in position order.

    Raises ValueError naming the problem when the model is absent or invalid.
    Only the model's few term rows reach the driver.
    """
    terms = model_terms.where(F.col("model_name") == F.lit(model_name))
    check = validate_model_terms(terms).collect()
    if not check:
        raise ValueError(f"model {model_name} is not among the published model terms")
    status = check[0]
    if not status["valid"]:
        raise ValueError(
            f"model {model_name} is not usable: missing {list(status['missing'])}, "
            f"unexpected {list(status['unexpected'])}, {status['terms']} term rows")
    values = {r["term"]: r["coefficient"] for r in terms.select("term", "coefficient").collect()}
    return [(t, float(values[t])) for t in EXPECTED_TERMS[model_name]]
