"""DuckDB reference queries for :mod:`threadtone.plans.features`."""

from threadtone.plans.shared_sql import LABEL, LABELED, NOT_QUOTE_OR_SARCASM, TERMS

_VOCABULARY = f"""{TERMS}, {LABELED},
    counts AS (
        SELECT term, count(*) AS doc_count, sum(times)::BIGINT AS term_count,
               sum(positive)::BIGINT AS n_positive, sum(negative)::BIGINT AS n_negative
        FROM labeled JOIN (SELECT text, term, count(*) AS times FROM grams GROUP BY ALL)
             ON body = text
        GROUP BY term HAVING count(*) >= 10),
    vocabulary AS (
        SELECT *, (row_number() OVER (ORDER BY term_count DESC, term) - 1)::INT AS term_index
        FROM counts QUALIFY term_index < 262144),
    vectors AS (
        SELECT text AS body, (SELECT count(*) FROM vocabulary)::INT AS vector_size,
               coalesce(list(term_index ORDER BY term_index) FILTER (term_index >= 0), [])
                   AS indices
        FROM texts LEFT JOIN (held JOIN vocabulary USING (term)) USING (text) GROUP BY text)"""

LABEL_TARGETS = f"""
    SELECT *, coalesce(label = 1, false)::INT AS positive,
           coalesce(label = -1, false)::INT AS negative
    FROM (SELECT comment_id, {LABEL} AS label FROM comment_labels)"""

LABEL_AGREEMENT = f"""
    WITH judgments AS (
        SELECT row_number() OVER () AS number, subject, comment_id, {LABEL} AS stance
        FROM (SELECT comment_id, unnest(['a', 'b', 'main']) AS subject,
                     unnest([label_a, label_b, label_main]) AS label_main FROM comment_labels)
        WHERE stance IS NOT NULL),
    compared AS (
        SELECT subject, comment_id, own.stance, avg((own.stance = other.stance)::INT) AS matching
        FROM judgments own JOIN judgments other USING (subject, comment_id)
        WHERE own.number <> other.number GROUP BY subject, comment_id, own.stance, own.number),
    chances AS (
        SELECT *, (count(*) OVER (PARTITION BY subject, stance) - 1)
                  / (count(*) OVER (PARTITION BY subject) - 1) AS chance
        FROM compared)
    SELECT subject, count(DISTINCT comment_id) AS n_comments, count(*) AS n_labels,
           avg(matching) AS agreement, 1 - (1 - agreement) / nullif(1 - avg(chance), 0) AS alpha
    FROM chances GROUP BY subject"""

WEEKLY_LABEL_QUALITY = f"""
    WITH judgments AS (
        SELECT arrival_id, comment_id, {LABEL} AS stance,
               date_trunc('week', make_timestamp(arrived_at * 1000000))::DATE AS week
        FROM label_arrivals),
    pairs AS (
        SELECT own.week, own.arrival_id, own.stance, other.stance AS other_stance,
               1 / count(*) OVER (PARTITION BY own.arrival_id) AS weight
        FROM judgments own JOIN judgments other USING (comment_id)
        WHERE own.week <> other.week AND own.stance IS NOT NULL AND other.stance IS NOT NULL),
    chances AS (
        SELECT *, count(DISTINCT arrival_id) OVER (PARTITION BY week, stance)
                  / count(DISTINCT arrival_id) OVER (PARTITION BY week) AS chance
        FROM pairs),
    compared AS (
        SELECT week, count(DISTINCT arrival_id) AS n,
               sum(weight * (stance = other_stance)::INT) / sum(weight) AS agreement,
               sum(weight * coalesce(chance, 0)) / sum(weight) AS by_chance
        FROM pairs LEFT JOIN (SELECT DISTINCT week, stance AS other_stance, chance FROM chances)
             USING (week, other_stance)
        GROUP BY week)
    SELECT week, n_labels, n_readable, coalesce(n, 0) AS n_compared, agreement,
           (agreement - by_chance) / nullif(1 - by_chance, 0) AS kappa
    FROM (SELECT week, count(*) AS n_labels, count(stance) AS n_readable FROM judgments GROUP BY 1)
    LEFT JOIN compared USING (week)"""

LABELED_COMMENTS = f"""
    WITH {TERMS}, {LABELED}
    SELECT id, terms, positive, negative FROM labeled JOIN term_lists ON body = text"""

LABELED_VOCABULARY = f"""
    WITH {_VOCABULARY}
    SELECT term, term_index, doc_count, term_count FROM vocabulary"""

TRAINING_VECTORS = f"""
    WITH {_VOCABULARY}
    SELECT id, vector_size, indices, positive, negative FROM labeled JOIN vectors USING (body)"""

CANDIDATE_VECTORS = f"""
    WITH {_VOCABULARY}
    SELECT c.id, s.id AS submission_id, vector_size, indices
    FROM forum_comments c JOIN forum_submissions s ON substr(link_id, 4) = s.id
    JOIN vectors USING (body) WHERE {NOT_QUOTE_OR_SARCASM}"""

TERM_LABEL_ASSOCIATION = f"""
    WITH {_VOCABULARY}
    SELECT term, doc_count, n_positive, n_negative,
           n_positive / doc_count / (SELECT nullif(avg(positive), 0) FROM labeled) AS positive_lift,
           n_negative / doc_count / (SELECT nullif(avg(negative), 0) FROM labeled) AS negative_lift
    FROM vocabulary"""
