"""Row-level rules as SQL UDFs. They expand to built-in expressions and need no Python workers."""

from pyspark.sql import SparkSession

from threadtone.functions.comments import SUBMISSION_PREFIX, US_STATES
from threadtone.functions.logistic import DEFAULT_THRESHOLDS
from threadtone.functions.text import CLEANING_PASSES


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _terms_expression() -> str:
    cleaned = r"concat(' ', replace(replace(lower(text), '\n', ' '), '\t', ' '), ' ')"
    for pattern, replacement in CLEANING_PASSES:
        cleaned = f"regexp_replace({cleaned}, {_quote_sql_literal(pattern)}, {_quote_sql_literal(replacement)})"
    # Phrase boundaries become null tokens, so n-grams that span one are null and get filtered out.
    return f"""
        transform(
            array(transform(split({cleaned}, ' '), word -> CASE WHEN word <> '' THEN word END)),
            slots -> filter(
                concat(
                    slots,
                    transform(slots, (word, i) -> word || '_' || get(slots, i + 1)),
                    transform(
                        slots,
                        (word, i) -> word || '_' || get(slots, i + 1) || '_' || get(slots, i + 2))),
                term -> term IS NOT NULL))[0]"""


def register_functions(spark: SparkSession) -> list[str]:
    """Register the row-level rules as temporary SQL functions and return their names.

    ``terms(text)`` returns unigrams, bigrams and trigrams, ``state_of(flair)`` returns the US
    state or ``''``, and ``without_kind(id)`` strips the first three characters of an id.
    ``positive_flag(p)`` and ``negative_flag(p)`` return 1 above the default thresholds, otherwise
    0. All functions except ``state_of`` return null for null input.

    Spark does not support SQL UDFs inside ``explode``, ``ORDER BY`` or a lambda. To use a result
    there, alias it in a select list first.
    """
    states = ", ".join(map(_quote_sql_literal, US_STATES))
    definitions = {
        "terms": ("text STRING", "ARRAY<STRING>", _terms_expression()),
        "state_of": ("flair STRING", "STRING", f"if(flair IN ({states}), flair, '')"),
        "without_kind": (
            "id STRING",
            "STRING",
            f"substr(id, {len(SUBMISSION_PREFIX) + 1})",
        ),
    }
    for target, threshold in DEFAULT_THRESHOLDS.items():
        definitions[f"{target}_flag"] = (
            "p DOUBLE",
            "INT",
            f"CAST(p > {threshold}D AS INT)",
        )
    for name, (parameter, return_type, body) in definitions.items():
        header = f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({parameter}) RETURNS {return_type}"
        spark.sql(f"{header} RETURN {body}")
    return list(definitions)
