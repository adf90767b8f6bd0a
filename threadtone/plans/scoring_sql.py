"""DuckDB reference queries for :mod:`threadtone.plans.scoring`."""

from threadtone.plans.ingest_sql import INGEST_COMMENT_DUMP
from threadtone.plans.merge_sql import MERGE_SUBMISSION_DUMP
from threadtone.plans.shared_sql import SCORED, scoring_ctes

_FLAGGED_ROWS = """
    SELECT id, submission_id, created_utc, title, state, comment_score, submission_score, pos, neg
    FROM candidates"""

COMMENT_PROBABILITIES = f"""
    WITH {SCORED}
    SELECT id, retrieved_on, n_known, p_positive, p_negative
    FROM forum_comments JOIN newest_odds USING (body)"""

SCORE_COMMENTS = f"WITH {SCORED} {_FLAGGED_ROWS}"

SCORE_DUMP_FILES = f"""
    WITH delivered AS ({INGEST_COMMENT_DUMP}), merged AS ({MERGE_SUBMISSION_DUMP}),
    {scoring_ctes("delivered", "merged")} {_FLAGGED_ROWS}"""
