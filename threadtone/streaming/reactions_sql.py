"""DuckDB reference query for the final result of :mod:`threadtone.streaming.reactions`."""

from threadtone.plans.shared_sql import SCORED, SHARES

STREAM_FIRST_DAY_REACTIONS = f"""
    WITH {SCORED}
    SELECT submission_id, {SHARES}, min(created_utc - opened_utc) AS first_delay
    FROM candidates WHERE created_utc - opened_utc BETWEEN 0 AND 86399 GROUP BY submission_id"""
