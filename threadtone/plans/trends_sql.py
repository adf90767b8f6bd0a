"""DuckDB reference queries for :mod:`threadtone.plans.trends`."""

from threadtone.plans.shared_sql import SCORED, SHARES

_DAYS = f"{SCORED}, days AS (SELECT day, {SHARES} FROM candidates WHERE day IS NOT NULL GROUP BY 1)"


def _window_shares_sql(min_lag: int, max_lag: int) -> str:
    """Build a subquery of sentiment shares from ``min_lag`` to ``max_lag`` days before each day."""
    return f"""(
        SELECT day + age::INT AS day, {SHARES}
        FROM (SELECT day, pos, neg, unnest(generate_series({min_lag}, {max_lag})) AS age FROM candidates)
        GROUP BY 1)"""


def _shift(target: str) -> str:
    baseline = f"before.{target}"
    return f"""
        (days.{target} - {baseline}) / nullif(sqrt({baseline} * (1 - {baseline}) / days.n_comments), 0)"""


ROLLING_WEEKLY_SENTIMENT = f"""
    WITH {_DAYS}
    SELECT day, days.n_comments, week.n_comments AS n_window, week.positive, week.negative
    FROM days JOIN {_window_shares_sql(0, 6)} week USING (day)"""

SENTIMENT_SHIFT_DAYS = f"""
    WITH {_DAYS},
    busiest AS (
        SELECT day, title FROM candidates WHERE title IS NOT NULL GROUP BY day, title
        QUALIFY row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, title) = 1)
    SELECT day, days.n_comments, {_shift("positive")} AS positive_shift,
           {_shift("negative")} AS negative_shift, title AS busiest_title
    FROM days LEFT JOIN {_window_shares_sql(1, 28)} before USING (day) LEFT JOIN busiest USING (day)"""

STATE_MONTH_ROLLUP = f"""
    WITH {SCORED}
    SELECT coalesce(state, 'all') AS state, coalesce(month, 'all') AS month, {SHARES},
           avg(pos) - avg(neg) AS difference
    FROM candidates WHERE state <> '' GROUP BY CUBE (state, month) HAVING count(*) > 0"""

TOP_BUSY_TITLES = f"""
    WITH {SCORED},
    busy AS (
        SELECT month, title, {SHARES} FROM candidates
        WHERE title IS NOT NULL AND day IS NOT NULL GROUP BY month, title HAVING count(*) >= 20)
    SELECT month, ranking,
           row_number() OVER (PARTITION BY month, ranking ORDER BY share DESC, title)::INT AS place,
           title, n_comments, positive, negative
    FROM (SELECT *, unnest(['positive', 'negative']) AS ranking,
                 unnest([positive, negative]) AS share FROM busy)
    QUALIFY place <= 10"""

MONTHLY_DRIVING_TERMS = f"""
    WITH {SCORED},
    used AS (
        SELECT month, term, count(*) AS n_comments FROM candidates JOIN held ON body = text
        GROUP BY month, term),
    pushes AS (
        SELECT used.*, unnest(['positive', 'negative']) AS target,
               n_comments * unnest([pos_weight, neg_weight]) AS push
        FROM used JOIN saved_model_terms USING (term)
        WHERE model_id = (SELECT max(model_id) FROM saved_models))
    SELECT month, target,
           row_number() OVER (PARTITION BY month, target ORDER BY push DESC, term)::INT AS place,
           term, n_comments, push
    FROM pushes WHERE push > 0 QUALIFY place <= 20"""

AUTHOR_TURNOVER_SENTIMENT = f"""
    WITH {SCORED},
    present AS (
        SELECT author, date_trunc('month', day) AS start, avg(pos) AS pos, avg(neg) AS neg
        FROM candidates WHERE day IS NOT NULL AND author <> '[deleted]' GROUP BY 1, 2),
    past AS (SELECT * REPLACE (start + INTERVAL 1 MONTH AS start) FROM present)
    SELECT strftime(start, '%Y-%m') AS month,
           CASE WHEN past.pos IS NULL THEN 'joined' WHEN present.pos IS NULL THEN 'left'
                ELSE 'stayed' END AS cohort,
           count(*) AS n_authors,
           avg(past.pos) AS positive_before, avg(past.neg) AS negative_before,
           avg(present.pos) AS positive, avg(present.neg) AS negative
    FROM present FULL JOIN past USING (author, start)
    WHERE start IN (SELECT start FROM present INTERSECT SELECT start FROM past)
    GROUP BY 1, 2"""

SUBJECT_SENTIMENT_BY_MONTH = f"""
    WITH {SCORED},
    chosen AS (
        SELECT * FROM subject_models WHERE subject IN ('a', 'b')
        QUALIFY model_id = max(model_id) OVER (PARTITION BY subject)),
    sums AS (
        SELECT text AS body, model_id, sum(pos_weight) AS pos_sum, sum(neg_weight) AS neg_sum
        FROM held JOIN subject_model_terms USING (term) GROUP BY ALL),
    flags AS (
        SELECT month, 'main' AS subject, pos, neg FROM candidates
        UNION ALL
        SELECT month, subject,
               (1 / (1 + exp(-pos_intercept - coalesce(pos_sum, 0))) > 0.2)::INT,
               (1 / (1 + exp(-neg_intercept - coalesce(neg_sum, 0))) > 0.25)::INT
        FROM (SELECT month, body, unnest(['a', 'b']) AS subject FROM candidates)
        JOIN chosen USING (subject) LEFT JOIN sums USING (body, model_id))
    SELECT month, subject, count(*) AS n_comments, sum(pos)::BIGINT AS n_pos,
           sum(neg)::BIGINT AS n_neg, avg(pos) AS positive, avg(neg) AS negative,
           (rank() OVER (PARTITION BY month ORDER BY sum(pos - neg) DESC))::INT AS place
    FROM flags GROUP BY month, subject"""
