"""DuckDB reference query for :mod:`threadtone.plans.backfill`."""

from threadtone.plans.shared_sql import SCORED

RESUME_MONTHLY_SCORING = f"""
    WITH {SCORED}
    SELECT month, count(*) AS n_comments, count(DISTINCT id) AS n_ids, sum(pos)::BIGINT AS n_pos,
           sum(neg)::BIGINT AS n_neg
    FROM candidates GROUP BY month"""
