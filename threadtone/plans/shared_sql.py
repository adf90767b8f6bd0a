"""Common table expressions (CTEs) shared by the DuckDB reference queries.

They implement the definitions directly (token by token, pair by pair) rather than mirroring the
Spark plans, so they provide an independent check of the Spark results.
"""

from threadtone.functions.comments import US_STATES

_PUNCTUATION = r"[!-$&-/:-@\[-`{-~]"
_URL_PATTERN = (
    r"(?s)(^|[^\pL\pN_])(?:https?://|www[0-9]{0,3}[.]|[a-z0-9][a-z0-9.-]*[.][a-z]{2,4}/).*"
    r"|([\pL\pN_])[.-][a-z0-9.-]*[.][a-z]{2,4}/.*"
)
_STATES = ", ".join(f"'{state}'" for state in US_STATES)

DAY = "CAST(make_timestamp(created_utc * 1000000) AS DATE)"
MONTH = f"coalesce(strftime({DAY}, '%Y-%m'), 'unknown')"
NOT_QUOTE_OR_SARCASM = "body NOT LIKE '&gt%' AND body NOT LIKE '%/s%'"
STATE = f"CASE WHEN author_flair_text IN ({_STATES}) THEN author_flair_text ELSE '' END"
SHARES = "count(*) AS n_comments, avg(pos) AS positive, avg(neg) AS negative"
LABEL = r"""
    list_filter(
        [TRY_CAST(regexp_extract(label_main, '^[\s\v]*([+-]?[0-9]+)[\s\v]*$', 1) AS INT)],
        lambda value: value BETWEEN -1 AND 1)[1]"""


def tokenize_ctes(text_query: str) -> str:
    """Build the CTEs ``texts`` (one row per distinct text) and ``words`` (one row per word)."""
    return rf"""
    split AS (
        SELECT text, regexp_extract_all(lower(text), '[^ \t\n]+') AS pieces
        FROM (SELECT DISTINCT * FROM ({text_query}) AS given(text))),
    unlinked AS (
        SELECT *, [regexp_replace(piece, '{_URL_PATTERN}', '\1\2') FOR piece IN pieces] AS cut FROM split),
    stemmed AS (
        SELECT *, list_filter([regexp_replace(piece, '^{_PUNCTUATION}+', '') FOR piece IN cut],
                              lambda piece: piece <> '') AS stems
        FROM unlinked),
    texts AS (
        SELECT *, [regexp_replace(stem, '{_PUNCTUATION}+$', '') FOR stem IN stems] AS words,
               [regexp_extract_all(regexp_extract(stem, '{_PUNCTUATION}+$'), '[.!?,;:]')
                FOR stem IN stems] AS marks
        FROM stemmed),
    words AS (
        SELECT text, generate_subscripts(words, 1) AS place, unnest(words) AS word,
               len(unnest(marks)) > 0 AS ends_phrase
        FROM texts)"""


def ngram_ctes(words_table: str = "words") -> str:
    """Build the CTEs ``grams`` (occurrences), ``term_lists`` and ``held`` (distinct per text)."""
    return f"""
    neighbours AS (
        SELECT *, lead(word) OVER reading AS second, lead(word, 2) OVER reading AS third,
               lead(ends_phrase) OVER reading AS second_ends
        FROM {words_table} WINDOW reading AS (PARTITION BY text ORDER BY place)),
    grams AS (
        SELECT text, 1 AS n, place, word AS term FROM neighbours
        UNION ALL
        SELECT text, 2, place, word || '_' || second FROM neighbours
        WHERE second IS NOT NULL AND NOT ends_phrase
        UNION ALL
        SELECT text, 3, place, word || '_' || second || '_' || third FROM neighbours
        WHERE third IS NOT NULL AND NOT ends_phrase AND NOT second_ends),
    term_lists AS (
        SELECT text, coalesce(list(term ORDER BY n, place) FILTER (n IS NOT NULL), []) AS terms
        FROM texts LEFT JOIN grams USING (text) GROUP BY text),
    held AS (SELECT DISTINCT text, term FROM grams)"""


def scoring_ctes(
    comments: str = "forum_comments", submissions: str = "forum_submissions"
) -> str:
    """Build per-body ``odds`` and ``newest_odds``, flagged ``pairs``, eligible ``candidates``."""
    return f"""{tokenize_ctes(f"SELECT body FROM {comments}")}, {ngram_ctes()},
    matches AS (
        SELECT text, model_id, count(*) AS n_known, sum(pos_weight) AS pos, sum(neg_weight) AS neg
        FROM held JOIN saved_model_terms USING (term) GROUP BY ALL),
    odds AS (
        SELECT text AS body, model_id, coalesce(n_known, 0)::INT AS n_known,
               pos_intercept + coalesce(pos, 0) AS z_positive,
               neg_intercept + coalesce(neg, 0) AS z_negative,
               1 / (1 + exp(-z_positive)) AS p_positive, 1 / (1 + exp(-z_negative)) AS p_negative
        FROM (SELECT text, unnest((SELECT list(model_id) FROM saved_models)) AS model_id FROM texts)
        JOIN saved_models USING (model_id) LEFT JOIN matches USING (text, model_id)),
    newest_odds AS (SELECT * FROM odds WHERE model_id = (SELECT max(model_id) FROM saved_models)),
    dated AS (SELECT *, {DAY} AS day, {MONTH} AS month, {STATE} AS state FROM {comments}),
    pairs AS (
        SELECT c.* EXCLUDE (score), c.score AS comment_score, s.id AS submission_id, s.title,
               s.score AS submission_score, s.created_utc AS opened_utc,
               (p_positive > 0.2)::INT AS pos, (p_negative > 0.25)::INT AS neg
        FROM dated c JOIN {submissions} s ON substr(c.link_id, 4) = s.id
        JOIN newest_odds USING (body)),
    candidates AS (SELECT * FROM pairs WHERE {NOT_QUOTE_OR_SARCASM})"""


def latest(table: str) -> str:
    """Build a subquery that keeps the most recently retrieved row per id of an archive table."""
    row_number = "row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC)"
    return f"(SELECT * FROM {table} QUALIFY {row_number} = 1)"


TERMS = f"{tokenize_ctes('SELECT body FROM forum_comments')}, {ngram_ctes()}"
SCORED = scoring_ctes()
LABELED = f"""
    labeled AS (
        SELECT id, body, ({LABEL} IS NOT DISTINCT FROM 1)::INT AS positive,
               ({LABEL} IS NOT DISTINCT FROM -1)::INT AS negative
        FROM comment_labels JOIN forum_comments ON comment_id = id WHERE body IS NOT NULL)"""
