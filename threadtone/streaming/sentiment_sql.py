"""DuckDB reference queries for the final results of :mod:`threadtone.streaming.sentiment`."""

from threadtone.plans.shared_sql import SCORED, SHARES, latest, scoring_ctes

STREAM_SCORE_COMMENTS = f"""
    WITH {scoring_ctes(submissions=latest("forum_submissions"))}
    SELECT DISTINCT id, retrieved_on, submission_id, created_utc, title, state, comment_score,
           submission_score, pos, neg
    FROM candidates"""

STREAM_DAILY_SENTIMENT = (
    f"WITH {SCORED} SELECT day, {SHARES} FROM candidates GROUP BY day"
)

STREAM_STATE_WINDOWS = f"""
    WITH {SCORED}
    SELECT state, day - age::INT AS window_start, {SHARES}
    FROM (SELECT *, unnest(range(7)) AS age FROM candidates WHERE state <> '' AND day IS NOT NULL)
    GROUP BY 1, 2"""

STREAM_TOP_TITLES = f"""
    WITH {SCORED},
    busy AS (
        SELECT title, {SHARES} FROM candidates WHERE title IS NOT NULL
        GROUP BY title HAVING count(*) >= 20)
    SELECT ranking,
           row_number() OVER (PARTITION BY ranking ORDER BY share DESC, title)::INT AS place,
           title, n_comments, positive, negative
    FROM (SELECT *, unnest(['positive', 'negative']) AS ranking,
                 unnest([positive, negative]) AS share FROM busy)
    QUALIFY place <= 10"""
