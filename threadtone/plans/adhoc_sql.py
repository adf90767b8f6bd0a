"""DuckDB reference implementation of the query in :mod:`threadtone.plans.adhoc`."""

from threadtone.plans.shared_sql import SCORED, ngram_ctes, tokenize_ctes

SQL_HEADLINE_OVERLAP = f"""
    WITH headlines AS (
        WITH {tokenize_ctes("SELECT title FROM forum_submissions WHERE title IS NOT NULL")}, {ngram_ctes()}
        SELECT text AS title, list_distinct(terms) AS title_terms FROM term_lists),
    {SCORED}
    SELECT id, submission_id, state, pos, neg, len(title_terms)::INT AS n_title_terms,
           list_sort(list_filter(title_terms, lambda term: list_contains(terms, term)))
               AS shared_terms
    FROM candidates JOIN term_lists ON body = text LEFT JOIN headlines USING (title)"""
