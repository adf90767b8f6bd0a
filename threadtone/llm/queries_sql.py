"""DuckDB reference implementations of the SQL-expressible queries in :mod:`threadtone.llm.queries`.

They implement the definitions directly, without sketches, ranges or automata.
"""

from string import ascii_lowercase, ascii_uppercase


def _ascii_lower_sql(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


SUBSTRING_DEDUP = r"""
    WITH split AS (
        SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    words AS (
        SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split),
    windows AS (
        SELECT *, list(word) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS passage
        FROM words),
    repeats AS (
        SELECT *, len(passage) = 20
                  AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS again
        FROM windows),
    judged AS (
        SELECT *, bool_or(again) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS cut
        FROM repeats)
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (cut) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT cut), ''))
               AS kept_sha256
    FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""

LINE_DEDUP = rf"""
    WITH split AS (
        SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
    lines AS (
        SELECT doc_id, generate_subscripts(lines, 1) AS place, unnest(lines) AS line FROM split),
    keyed AS (
        SELECT *, {_ascii_lower_sql(r"regexp_replace(line, '^[\s\v]+|[\s\v]+$', '', 'g')")} AS key
        FROM lines),
    shared AS (
        SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
        GROUP BY key HAVING count(DISTINCT doc_id) >= 5),
    judged AS (
        SELECT *, coalesce(doc_id <> keeper, false) AS cut FROM keyed LEFT JOIN shared USING (key))
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (cut) AS n_dropped,
           sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT cut), ''))
               AS kept_sha256
    FROM judged GROUP BY doc_id"""

_NORMAL_WORDS = rf"""
    regexp_extract_all({_ascii_lower_sql("coalesce(text, '')")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_DECONTAMINATION = f"""
    WITH items AS (SELECT item_id::VARCHAR AS item_id, {_NORMAL_WORDS} AS words FROM benchmark),
    windows AS (
        SELECT item_id, unnest([words[i:i + 12] FOR i IN range(1, greatest(len(words) - 11, 2))])
            AS passage
        FROM items WHERE len(words) > 0),
    split AS (SELECT doc_id, {_NORMAL_WORDS} AS words FROM documents),
    ahead AS (
        SELECT *, list(word) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS coming
        FROM (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word
              FROM split)),
    hits AS (
        SELECT doc_id, item_id, unnest(range(place, place + len(passage))) AS hit
        FROM ahead JOIN windows ON word = passage[1] AND coming[:len(passage)] = passage),
    totals AS (
        SELECT doc_id, count(DISTINCT hit) AS hit, list_sort(list(DISTINCT item_id)) AS item_ids
        FROM hits GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit,
           coalesce(len(item_ids), 0) AS n_items,
           sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
           n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM split LEFT JOIN totals USING (doc_id)"""

URL_VERDICTS = f"""
    WITH parsed AS (
        SELECT page_id, {_ascii_lower_sql("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages),
    rules(domain, prefix, ruling) AS (
        VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'),
               ('www.example.com', '/en/', 'allow'), ('net', '/es/', 'block'),
               ('net', '/fr/', 'block'))
    SELECT page_id, host, path, domain || prefix AS rule, coalesce(ruling, 'allow') AS verdict
    FROM parsed LEFT JOIN rules
        ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""
