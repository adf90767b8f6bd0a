"""DuckDB reference query for :mod:`threadtone.plans.export`."""

from threadtone.plans.shared_sql import SCORED

EXPORT_PORTABLE_MODELS = f"""
    WITH {SCORED}
    SELECT model_id, id, retrieved_on, z_positive, z_negative, (p_positive > 0.2)::INT AS pos,
           (p_negative > 0.25)::INT AS neg
    FROM forum_comments JOIN odds USING (body)"""
