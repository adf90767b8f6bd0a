"""DuckDB reference queries for :mod:`threadtone.plans.text`."""

from threadtone.plans.shared_sql import TERMS, ngram_ctes, tokenize_ctes

COMMENT_NGRAMS = f"""
    WITH {TERMS}
    SELECT id, terms FROM forum_comments LEFT JOIN term_lists ON body = text"""

STRIP_URLS = f"""
    WITH {TERMS}
    SELECT id,
           CASE WHEN body IS NOT NULL
                THEN coalesce(array_to_string([piece FOR piece IN cut IF piece <> ''], ' '), '')
           END AS cleaned,
           len(list_filter(pieces, lambda piece, place: piece <> cut[place]))::INT AS n_links
    FROM forum_comments LEFT JOIN texts ON body = text"""

SENTENCE_TOKENS = f"""
    WITH {TERMS}
    SELECT id, flatten(list_transform(words, lambda word, place: [word] || marks[place])) AS tokens,
           len(words)::INT AS n_words
    FROM forum_comments LEFT JOIN texts ON body = text"""

NGRAMS_WITH_CONTRACTIONS = f"""
    WITH {tokenize_ctes("SELECT body FROM forum_comments")},
    respelled AS (
        SELECT * REPLACE (coalesce(spelled, word) AS word)
        FROM words LEFT JOIN contraction_forms ON word = bare),
    {ngram_ctes("respelled")},
    replaced AS (
        SELECT text, count(bare)::INT AS n_replaced
        FROM texts LEFT JOIN respelled USING (text) GROUP BY text)
    SELECT id, terms, n_replaced
    FROM forum_comments LEFT JOIN (term_lists JOIN replaced USING (text)) ON body = text"""

NGRAM_FREQUENCIES = f"""
    WITH {TERMS},
    per_text AS (SELECT text, n, term, count(*) AS times FROM grams GROUP BY ALL)
    SELECT n, term, count(*) AS n_comments, sum(times)::BIGINT AS occurrences
    FROM forum_comments JOIN per_text ON body = text
    GROUP BY n, term HAVING count(*) >= 10"""
