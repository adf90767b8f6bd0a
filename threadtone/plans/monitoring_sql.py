"""DuckDB reference queries for :mod:`threadtone.plans.monitoring`."""

from threadtone.plans.shared_sql import LABEL, LABELED, SCORED

_PREDICTIONS = f"""{SCORED}, {LABELED},
    predictions AS (
        SELECT model_id, unnest(['positive', 'negative']) AS target,
               unnest([positive, negative]) AS truth, unnest([z_positive, z_negative]) AS z,
               unnest([p_positive, p_negative]) AS p
        FROM labeled JOIN odds USING (body)),
    newest AS (SELECT * FROM predictions WHERE model_id = (SELECT max(model_id) FROM saved_models))
"""

SAVED_MODEL_AUC = f"""
    WITH {_PREDICTIONS},
    ranked AS (
        SELECT *, rank() OVER (PARTITION BY model_id, target ORDER BY z)
                  + (count(*) OVER (PARTITION BY model_id, target, z) - 1) / 2 AS mean_rank
        FROM predictions)
    SELECT model_id, target, count(z) AS n_rows, count(*) FILTER (truth = 1) AS n_true,
           (sum(truth * mean_rank) - n_true * (n_true + 1) / 2)
               / nullif(n_true * (n_rows - n_true), 0) AS auc,
           avg(ln(1 + exp(if(truth = 1, -z, z)))) AS log_loss
    FROM (SELECT model_id, unnest(['positive', 'negative']) AS target FROM saved_models)
    LEFT JOIN ranked USING (model_id, target) GROUP BY model_id, target"""

THRESHOLD_SWEEP = f"""
    WITH {_PREDICTIONS},
    counts AS (
        SELECT target, threshold_pct,
               count(*) FILTER (p > threshold_pct / 100 AND truth = 1) AS tp,
               count(*) FILTER (p > threshold_pct / 100 AND truth = 0) AS fp,
               count(*) FILTER (p <= threshold_pct / 100 AND truth = 1) AS fn,
               count(*) FILTER (p <= threshold_pct / 100 AND truth = 0) AS tn
        FROM (SELECT target, unnest(range(5, 100, 5))::INT AS threshold_pct
              FROM (VALUES ('positive'), ('negative')) targets(target))
        LEFT JOIN newest USING (target) GROUP BY target, threshold_pct)
    SELECT *, tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall,
           2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
    FROM counts"""

PROBABILITY_CALIBRATION = f"""
    WITH {_PREDICTIONS}
    SELECT target, least(floor(p * 10), 9)::INT AS band, count(*) AS n_rows,
           avg(p) AS mean_probability, avg(truth) AS true_share, avg((p - truth) ** 2) AS brier
    FROM newest GROUP BY target, band"""

CORRECTED_MONTHLY_SENTIMENT = f"""
    WITH {SCORED},
    judged AS (
        SELECT unnest(['positive', 'negative']) AS target, unnest([pos, neg]) AS flagged,
               unnest([label IS NOT DISTINCT FROM 1, label IS NOT DISTINCT FROM -1])::INT AS truth
        FROM candidates JOIN (SELECT comment_id AS id, {LABEL} AS label FROM comment_labels)
        USING (id)),
    rates AS (
        SELECT target, avg(flagged) FILTER (truth = 1) AS recall,
               avg(flagged) FILTER (truth = 0) AS false_alarm_rate
        FROM judged GROUP BY target),
    months AS (
        SELECT unnest(['positive', 'negative']) AS target, month, count(*) AS n_comments,
               unnest([avg(pos), avg(neg)]) AS flagged_share
        FROM candidates GROUP BY month)
    SELECT *, CASE WHEN recall IS NULL OR false_alarm_rate IS NULL THEN NULL
                   WHEN recall <= false_alarm_rate THEN NULL
                   WHEN flagged_share <= false_alarm_rate THEN 0
                   WHEN flagged_share >= recall THEN 1
                   ELSE (flagged_share - false_alarm_rate) / (recall - false_alarm_rate)
              END AS corrected_share
    FROM months LEFT JOIN rates USING (target)"""

COMPARE_SAVED_MODELS = f"""
    WITH {SCORED},
    flags AS (
        SELECT model_id, month, unnest(['positive', 'negative']) AS target,
               unnest([pos = 1, neg = 1]) AS by_new,
               unnest([p_positive > 0.2, p_negative > 0.25]) AS by_old
        FROM candidates JOIN odds USING (body)
        WHERE model_id < (SELECT max(model_id) FROM saved_models))
    SELECT model_id, month, target, count(*) AS n_comments,
           count(*) FILTER (by_new AND NOT by_old) AS n_gained,
           count(*) FILTER (by_old AND NOT by_new) AS n_lost,
           count(*) FILTER (by_old AND by_new) AS n_both, avg((by_old = by_new)::INT) AS agreement
    FROM flags GROUP BY model_id, month, target"""

VOCABULARY_COVERAGE_BY_MONTH = f"""
    WITH {SCORED},
    sizes AS (SELECT text AS body, len(list_distinct(terms)) AS size FROM term_lists)
    SELECT month, count(*) AS n_comments, sum(size)::BIGINT AS n_terms,
           sum(n_known)::BIGINT AS n_known, sum(n_known) / nullif(sum(size), 0) AS coverage,
           count(*) FILTER (n_known = 0) AS n_blind
    FROM dated JOIN newest_odds USING (body) JOIN sizes USING (body) GROUP BY month"""
