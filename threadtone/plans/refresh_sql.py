"""DuckDB reference query for :mod:`threadtone.plans.refresh`."""

from threadtone.plans.merge_sql import MERGE_COMMENT_DUMP, MERGE_SUBMISSION_DUMP
from threadtone.plans.shared_sql import SHARES, scoring_ctes

REFRESH_DAILY_SENTIMENT = f"""
    WITH merged_comments AS ({MERGE_COMMENT_DUMP}), merged_submissions AS ({MERGE_SUBMISSION_DUMP}),
    {scoring_ctes("merged_comments", "merged_submissions")}
    SELECT day, {SHARES} FROM candidates GROUP BY day"""
