"""DuckDB reference queries for :mod:`threadtone.plans.breakdowns`."""

from threadtone.plans.shared_sql import SCORED, SHARES, latest, tokenize_ctes

TITLE_WORD_SENTIMENT = f"""
    WITH title_words AS (
        WITH {tokenize_ctes("SELECT title FROM forum_submissions")}
        SELECT DISTINCT text AS title, word FROM words),
    {SCORED}
    SELECT word, count(DISTINCT submission_id) AS n_submissions, {SHARES}
    FROM candidates JOIN title_words USING (title) GROUP BY word HAVING n_submissions >= 10"""

AUTHOR_WEIGHTED_STATE_SENTIMENT = f"""
    WITH {SCORED},
    authors AS (
        SELECT state, author, {SHARES} FROM candidates
        WHERE state <> '' AND author <> '[deleted]' GROUP BY state, author)
    SELECT state, count(*) AS n_authors, sum(n_comments)::BIGINT AS n_comments,
           avg(positive) AS positive, avg(negative) AS negative,
           max(n_comments) / sum(n_comments) AS top_author_share
    FROM authors GROUP BY state"""

STATE_SENTIMENT_MARGINS = f"""
    WITH {SCORED},
    known AS (SELECT * FROM candidates WHERE state <> '' AND author <> '[deleted]'),
    states AS (SELECT state, {SHARES} FROM known GROUP BY state),
    authors AS (
        SELECT state, n_comments, positive, negative, sum(pos - positive) AS pos_excess,
               sum(neg - negative) AS neg_excess
        FROM known JOIN states USING (state)
        GROUP BY state, n_comments, positive, negative, author)
    SELECT state, count(*) AS n_authors, n_comments,
           positive, 1.96 * sqrt(n_authors * var_samp(pos_excess)) / n_comments AS positive_margin,
           negative, 1.96 * sqrt(n_authors * var_samp(neg_excess)) / n_comments AS negative_margin
    FROM authors GROUP BY state, n_comments, positive, negative"""

SARCASM_RULE_COMPARISON = rf"""
    WITH {SCORED}
    SELECT CASE WHEN regexp_matches(body, '(^|[\s\v])/s\b') THEN 'marked'
                WHEN body LIKE '%/s%' THEN 'incidental' ELSE 'unmarked' END AS kind, {SHARES}
    FROM pairs WHERE body NOT LIKE '&gt%' GROUP BY 1"""

SENTIMENT_BY_REPLY_DEPTH = f"""
    WITH RECURSIVE parents AS {latest("forum_comments")},
    depths AS (
        SELECT id, 1 AS depth FROM parents WHERE starts_with(parent_id, 't3_')
        UNION ALL
        SELECT parents.id, depth + 1 FROM depths JOIN parents ON parent_id = 't1_' || depths.id),
    flags AS (WITH {SCORED} SELECT id, pos, neg FROM candidates)
    SELECT depth, {SHARES} FROM flags LEFT JOIN depths USING (id) GROUP BY depth"""


def _mean_rank(column: str) -> str:
    return f"""
        rank() OVER (PARTITION BY score_kind, target ORDER BY {column})
        + (count(*) OVER (PARTITION BY score_kind, target, {column}) - 1) / 2"""


SCORE_SENTIMENT_CORRELATION = f"""
    WITH {SCORED},
    points AS (
        SELECT score_kind, score, unnest(['positive', 'negative']) AS target,
               unnest([pos, neg]) AS flag
        FROM (SELECT unnest(['comment', 'submission']) AS score_kind,
                     unnest([comment_score, submission_score]) AS score, pos, neg FROM candidates)
        WHERE score IS NOT NULL),
    ranked AS (
        SELECT *, {_mean_rank("score")} AS score_rank, {_mean_rank("flag")} AS flag_rank
        FROM points),
    cases(score_kind, target) AS (
        VALUES ('comment', 'positive'), ('comment', 'negative'),
               ('submission', 'positive'), ('submission', 'negative'))
    SELECT score_kind, target, count(score) AS n_comments,
           nullif(corr(score, flag), 'NaN') AS pearson,
           nullif(corr(score_rank, flag_rank), 'NaN') AS spearman,
           avg(score) FILTER (flag = 1) AS mean_flagged,
           avg(score) FILTER (flag = 0) AS mean_unflagged
    FROM cases LEFT JOIN ranked USING (score_kind, target) GROUP BY score_kind, target"""
