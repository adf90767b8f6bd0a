"""DuckDB reference queries for the final results of :mod:`threadtone.streaming.ingest`."""

from threadtone.plans.ingest_sql import COMMENT_LINES
from threadtone.plans.shared_sql import latest

STREAM_INGEST_COMMENT_DUMP = f"""
    SELECT file_name, count(*) FILTER (verdict = 'good') AS n_good,
           count(*) FILTER (verdict NOT IN ('good', 'blank')) AS n_bad,
           count(*) FILTER (verdict = 'blank') AS n_blank,
           max(retrieved_on) FILTER (verdict = 'good') AS last_retrieved_on
    FROM {COMMENT_LINES} GROUP BY file_name"""

STREAM_LATEST_COMMENTS = f"""
    SELECT * FROM {latest("forum_comments")}
    JOIN (SELECT id, count(DISTINCT retrieved_on) AS n_versions FROM forum_comments GROUP BY id)
    USING (id)"""
