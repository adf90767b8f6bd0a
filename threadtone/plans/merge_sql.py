"""DuckDB reference queries for :mod:`threadtone.plans.merge`."""

from pyspark.sql.types import StructType

from threadtone.plans.ingest_sql import COMMENT_LINES, SUBMISSION_LINES
from threadtone.plans.shared_sql import latest
from threadtone.sources.schemas import COMMENTS, SUBMISSIONS


def _merged(table: str, lines_subquery: str, schema: StructType) -> str:
    return f"""
        SELECT {", ".join(f"winner.{name}" for name in schema.names)},
               CASE WHEN archived.id IS NULL THEN 'inserted'
                    WHEN line_id IS NULL THEN 'kept' ELSE 'updated' END AS status,
               archived.score AS previous_score
        FROM (SELECT *
              FROM (SELECT * FROM {table}
                    UNION ALL BY NAME SELECT * FROM {lines_subquery} WHERE verdict = 'good')
              QUALIFY row_number() OVER (
                  PARTITION BY id ORDER BY retrieved_on DESC, line_id DESC NULLS FIRST) = 1) winner
        LEFT JOIN {latest(table)} archived ON archived.id = winner.id"""


MERGE_COMMENT_DUMP = f"""
    SELECT * EXCLUDE (previous_score) FROM ({_merged("forum_comments", COMMENT_LINES, COMMENTS)})"""

MERGE_SUBMISSION_DUMP = _merged("forum_submissions", SUBMISSION_LINES, SUBMISSIONS)
