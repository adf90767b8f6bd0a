"""DuckDB reference queries for :mod:`threadtone.plans.charts`."""

from threadtone.plans.reports_sql import REPORTS

_CHARTS = f"""{REPORTS},
    days AS (SELECT date::DATE AS day, positive, negative FROM by_day WHERE date <> '2018-12-31'),
    drawn AS (
        SELECT region_name AS state, count(*) AS n_shapes FROM map_shapes
        WHERE region_name NOT IN ('District of Columbia', 'Puerto Rico') GROUP BY 1),
    states AS (
        SELECT state, n_shapes, positive, negative, positive - negative AS difference,
               (positive - negative + 1) / 2 AS difference_shade, n_comments IS NULL AS missing
        FROM drawn LEFT JOIN by_state USING (state)),
    scatter AS (
        SELECT report, group_key, unnest(['Positive', 'Negative']) AS series,
               unnest([positive, negative]) AS share, n_comments
        FROM published WHERE report LIKE '%score' AND group_key IS NOT NULL)"""

DAILY_SERIES = f"""
    WITH {_CHARTS}
    SELECT day, row_number() OVER (ORDER BY day)::INT AS place,
           (day - lag(day) OVER (ORDER BY day))::INT AS gap_days, positive, negative
    FROM days"""

STATE_MAP_REPORT = f"WITH {_CHARTS} SELECT * FROM states"

SCORE_SCATTER_SERIES = f"""
    WITH {_CHARTS}
    SELECT replace(report, '_score', '') AS score_kind, group_key::BIGINT AS score, series, share,
           n_comments
    FROM scatter"""

CHART_TABLES_FROM_REPORTS = f"""
    WITH {_CHARTS}
    SELECT 'state' AS chart, state AS x, unnest(['Positive', 'Negative', 'Difference']) AS series,
           unnest([positive, negative, difference]) AS share,
           unnest([positive, negative, difference_shade]) AS shade
    FROM states
    UNION ALL
    SELECT 'day', day::VARCHAR, unnest(['Positive', 'Negative']), unnest([positive, negative]), NULL
    FROM days
    UNION ALL SELECT report, group_key, series, share, NULL FROM scatter"""
