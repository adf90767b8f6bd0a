"""DuckDB reference queries for :mod:`threadtone.plans.reports`."""

from threadtone.plans.shared_sql import SCORED, SHARES

REPORTS = f"""{SCORED},
    by_title AS (SELECT title, {SHARES} FROM candidates GROUP BY 1),
    by_day AS (SELECT strftime(day, '%Y-%-m-%-d') AS date, {SHARES} FROM candidates GROUP BY 1),
    by_state AS (SELECT state, {SHARES} FROM candidates WHERE state <> '' GROUP BY 1),
    by_comment_score AS (SELECT comment_score, {SHARES} FROM candidates GROUP BY 1),
    by_submission_score AS (SELECT submission_score, {SHARES} FROM candidates GROUP BY 1),
    top_positive AS (
        SELECT row_number() OVER (ORDER BY positive DESC, title NULLS LAST)::INT AS place, *
        FROM by_title QUALIFY place <= 10),
    top_negative AS (
        SELECT row_number() OVER (ORDER BY negative DESC, title NULLS LAST)::INT AS place, *
        FROM by_title QUALIFY place <= 10),
    published(report, group_key, n_comments, positive, negative) AS (
        SELECT 'title', * FROM by_title
        UNION ALL SELECT 'day', * FROM by_day
        UNION ALL SELECT 'state', * FROM by_state
        UNION ALL SELECT 'comment_score', * FROM by_comment_score
        UNION ALL SELECT 'submission_score', * FROM by_submission_score
        UNION ALL SELECT 'top_positive', * EXCLUDE (place) FROM top_positive
        UNION ALL SELECT 'top_negative', * EXCLUDE (place) FROM top_negative)"""

SENTIMENT_BY_TITLE = f"WITH {REPORTS} SELECT * FROM by_title"
SENTIMENT_BY_DAY = f"WITH {REPORTS} SELECT * FROM by_day"
SENTIMENT_BY_STATE = f"WITH {REPORTS} SELECT * FROM by_state"
SENTIMENT_BY_COMMENT_SCORE = f"WITH {REPORTS} SELECT * FROM by_comment_score"
SENTIMENT_BY_SUBMISSION_SCORE = f"WITH {REPORTS} SELECT * FROM by_submission_score"
TOP_POSITIVE_TITLES = f"WITH {REPORTS} SELECT * FROM top_positive"
TOP_NEGATIVE_TITLES = f"WITH {REPORTS} SELECT * FROM top_negative"
PUBLISH_SENTIMENT_REPORTS = f"WITH {REPORTS} SELECT * FROM published"
