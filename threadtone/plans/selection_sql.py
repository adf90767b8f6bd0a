"""DuckDB reference queries for :mod:`threadtone.plans.selection`."""

from threadtone.plans.shared_sql import LABEL, MONTH, NOT_QUOTE_OR_SARCASM, STATE

DROP_QUOTES_AND_SARCASM = (
    f"SELECT id, link_id, body FROM forum_comments WHERE {NOT_QUOTE_OR_SARCASM}"
)

STATE_FROM_FLAIR = f"SELECT id, author_flair_text, {STATE} AS state FROM forum_comments"

JOIN_COMMENTS_TO_SUBMISSIONS = """
    SELECT c.id, s.id AS submission_id, c.created_utc, title, c.score AS comment_score,
           s.score AS submission_score
    FROM forum_comments c JOIN forum_submissions s ON substr(link_id, 4) = s.id"""

CANDIDATE_FUNNEL = f"""
    WITH judged AS (
        SELECT {MONTH} AS month,
               (SELECT count(*) FROM forum_submissions s WHERE s.id = substr(link_id, 4)) AS pairs,
               body
        FROM forum_comments),
    sorted AS (
        SELECT *, CASE WHEN body IS NULL THEN 'null_body' WHEN body LIKE '&gt%' THEN 'quote'
                       WHEN body LIKE '%/s%' THEN 'sarcasm' WHEN pairs = 0 THEN 'no_submission'
                       ELSE 'kept' END AS outcome
        FROM judged)
    SELECT month, outcome, count(*) AS n_comments,
           sum(if(outcome = 'kept', pairs, 0))::BIGINT AS n_candidates
    FROM sorted GROUP BY month, outcome"""


def _check_sql(name: str, table: str, failure_condition: str) -> str:
    return f"""
        SELECT '{name}' AS check_name, count(*) AS n_checked, count(*) FILTER (fails) AS n_failed
        FROM (SELECT {failure_condition} AS fails FROM {table} own)"""


def _match_count_sql(table: str, column: str, value: str) -> str:
    return f"(SELECT count(*) FROM {table} other WHERE other.{column} = {value})"


_COMMENTS = "forum_comments"
_SUBMISSIONS = "forum_submissions"
_LABELS = "comment_labels"
_SUBMISSION_ID = "substr(own.link_id, 4)"
_IS_INVALID_TIMESTAMP = (
    "created_utc IS NULL OR created_utc <= 0 OR created_utc > retrieved_on"
)

ARCHIVE_INTEGRITY_CHECKS = " UNION ALL ".join(
    [
        _check_sql(
            "comment_repeated_id",
            _COMMENTS,
            _match_count_sql(_COMMENTS, "id", "own.id") + " > 1",
        ),
        _check_sql("comment_null_body", _COMMENTS, "body IS NULL"),
        _check_sql("comment_bad_time", _COMMENTS, _IS_INVALID_TIMESTAMP),
        _check_sql(
            "comment_no_submission",
            _COMMENTS,
            _match_count_sql(_SUBMISSIONS, "id", _SUBMISSION_ID) + " = 0",
        ),
        _check_sql(
            "submission_repeated_id",
            _SUBMISSIONS,
            _match_count_sql(_SUBMISSIONS, "id", "own.id") + " > 1",
        ),
        _check_sql("submission_null_title", _SUBMISSIONS, "title IS NULL"),
        _check_sql(
            "label_repeated_id",
            _LABELS,
            _match_count_sql(_LABELS, "comment_id", "own.comment_id") + " > 1",
        ),
        _check_sql(
            "label_no_comment",
            _LABELS,
            _match_count_sql(_COMMENTS, "id", "own.comment_id") + " = 0",
        ),
        _check_sql("label_invalid", _LABELS, f"{LABEL} IS NULL"),
    ]
)
