"""DuckDB reference queries for :mod:`threadtone.plans.ingest`."""

from pyspark.sql.types import StructType

from threadtone.plans.shared_sql import LABEL
from threadtone.sources.schemas import COMMENTS, LABELS, SUBMISSIONS

_NUMERIC_FIELDS = ("score", "created_utc", "retrieved_on")
_IS_BLANK = r"regexp_full_match(raw_line, '[ \t]*')"
_JSON_OBJECT = r"""
    CASE WHEN json_valid(raw_line) AND regexp_matches(raw_line, '^[ \t]*\{') THEN raw_line END"""


def parsed_lines_sql(lines_table: str, schema: StructType) -> str:
    """Build a subquery of each line's typed fields and ``verdict`` (good, blank or error code)."""
    text_exprs = {
        name: f"json_extract_string({_JSON_OBJECT}, '$.{name}')"
        for name in schema.names
    }
    numeric_exprs = {
        name: f"TRY_CAST(regexp_extract({text_exprs[name]}, '^-?[0-9]+$') AS BIGINT)"
        for name in _NUMERIC_FIELDS
    }
    select_list = ", ".join(
        f"{expr} AS {name}" for name, expr in (text_exprs | numeric_exprs).items()
    )
    cast_failed = " OR ".join(
        f"{text_exprs[n]} IS NOT NULL AND {numeric_exprs[n]} IS NULL"
        for n in _NUMERIC_FIELDS
    )
    return f"""(
        SELECT *, {select_list},
               CASE WHEN {_IS_BLANK} THEN 'blank' WHEN {_JSON_OBJECT} IS NULL THEN 'malformed'
                    WHEN {text_exprs["id"]} IS NULL OR {text_exprs["retrieved_on"]} IS NULL THEN 'missing_key'
                    WHEN {cast_failed} THEN 'bad_number' ELSE 'good' END AS verdict
        FROM {lines_table})"""


COMMENT_LINES = parsed_lines_sql("comment_dump_lines", COMMENTS)
SUBMISSION_LINES = parsed_lines_sql("submission_dump_lines", SUBMISSIONS)

INGEST_COMMENT_DUMP = f"""
    SELECT {", ".join(COMMENTS.names)} FROM {COMMENT_LINES} WHERE verdict = 'good'"""

INGEST_SUBMISSION_DUMP = f"""
    SELECT {", ".join(SUBMISSIONS.names)} FROM {SUBMISSION_LINES} WHERE verdict = 'good'"""

_LABEL_FIELDS = ", ".join(
    f"""nullif(trim(fields[{position}], '"'), '') AS {name}"""
    for position, name in enumerate(LABELS.names, start=1)
)

INGEST_LABEL_FILES = f"""
    WITH split AS (
        SELECT regexp_extract_all(raw_line || ',', '("[^"]*"|[^,]*),', 1) AS fields
        FROM label_file_lines WHERE NOT {_IS_BLANK})
    SELECT *, {LABEL} AS label FROM (SELECT {_LABEL_FIELDS} FROM split)"""

DUMP_REJECTED_LINES = f"""
    SELECT source, line_id, file_name, verdict AS reason, raw_line
    FROM (SELECT 'comments' AS source, * FROM {COMMENT_LINES}
          UNION ALL BY NAME SELECT 'submissions' AS source, * FROM {SUBMISSION_LINES})
    WHERE verdict NOT IN ('good', 'blank')"""

DUMP_SCHEMA_PROFILE = f"""
    WITH objects AS (
        SELECT source, {_JSON_OBJECT} AS object, count(*) OVER (PARTITION BY source) AS total
        FROM (SELECT 'comments' AS source, raw_line FROM comment_dump_lines
              UNION ALL SELECT 'submissions', raw_line FROM submission_dump_lines)
        WHERE {_JSON_OBJECT} IS NOT NULL),
    fields AS (SELECT *, unnest(list_distinct(json_keys(object))) AS field_name FROM objects),
    typed AS (
        SELECT source, field_name, total,
               CASE json_type(object, '/' || replace(replace(field_name, '~', '~0'), '/', '~1'))
                    WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer'
                    WHEN 'UBIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'decimal'
                    WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
                    WHEN 'OBJECT' THEN 'object' ELSE 'null' END AS json_type
        FROM fields)
    SELECT source, field_name, json_type, count(*) AS n_lines, count(*) / total AS share
    FROM typed GROUP BY source, field_name, json_type, total"""
