"""Test the tokenizer against worked examples and a pure-Python reference implementation.

All texts are synthetic, and many are random fuzz inputs.
"""

import random
import re
import time

import pytest
from pyspark.sql.functions import col, expr

from threadtone.functions import text
from threadtone.functions.sql_rules import register_functions
from threadtone.operators import ngrams
from threadtone.runtime import create_inline_table

WORKED_EXAMPLES = {
    "Good\nmorning. the vote is today!!": (
        "good morning the vote is today good_morning the_vote vote_is is_today the_vote_is "
        "vote_is_today"
    ),
    "hello . world": "hello world hello_world",
    "hello. world": "hello world",
    "50% off... %": "50% off % 50%_off",
    "see [this](http://a.test/x) now": "see this now see_this this_now see_this_now",
    'He said "no."  Then left': "he said no then left he_said said_no then_left he_said_no",
    "try a.test/x or a.test, don't": "try or a.test don't try_or or_a.test try_or_a.test",
    "": "",
    "  \ta": "a",
    "don't -- stop": "don't stop don't_stop",
    "www2.x.test/y a": "a",
    "a\N{NO-BREAK SPACE}b “q”": "a\N{NO-BREAK SPACE}b “q” a\N{NO-BREAK SPACE}b_“q”",
    "a\rb c": "a\rb c a\rb_c",
    "&gt; quoted &amp; more": "gt quoted amp more quoted_amp",
    "éhttp://x awww.x": "éhttp://x awww.x éhttp://x_awww.x",
}

_CHARACTERS = " \t\n\r..,!?;:--__//%()'\"\\$#&aab1ÉİΣß中²🙂𐐀\u0301\u00a0\u2028"
_NOISE = [*_CHARACTERS, "www", "http://", ".com/", " "]
_LINK_START = re.compile(r"\b(https?://|www[0-9]{0,3}[.]|[a-z0-9.-]+[.][a-z]{2,4}/)")


def reference_tokenize(body):
    """Return the expected text without links, link count, tokens and terms."""
    link_splits = [
        _LINK_START.split(chunk) for chunk in re.findall("[^ \t\n]+", body.lower())
    ]
    chunks = [parts[0] for parts in link_splits if parts[0]]
    tokens, phrases = [], [[]]
    for chunk in chunks:
        if word := chunk.strip(text.TRIMMED_PUNCTUATION):
            punctuation = [
                c for c in chunk.rpartition(word)[2] if c in text.SENTENCE_MARKS
            ]
            tokens += [word, *punctuation]
            phrases[-1].append(word)
            phrases += [[]] if punctuation else []
    terms = [
        "_".join(phrase[start : start + n])
        for n in (1, 2, 3)
        for phrase in phrases
        for start in range(len(phrase) - n + 1)
    ]
    return " ".join(chunks), sum(len(parts) > 1 for parts in link_splits), tokens, terms


def make_bodies_df(spark, texts):
    return create_inline_table(spark, zip(texts), "body string").repartition(2)


def tokenize_texts(spark, texts):
    body = col("body")
    transforms = [text.without_links, text.link_count, text.tokens, text.terms]
    rows = (
        make_bodies_df(spark, texts)
        .select(body, *[func(body) for func in transforms])
        .collect()
    )
    return {body: tuple(results) for body, *results in rows}


def test_worked_examples(spark):
    actual = tokenize_texts(spark, WORKED_EXAMPLES)
    assert {
        body: " ".join(terms) for body, (*_, terms) in actual.items()
    } == WORKED_EXAMPLES


def test_sentence_punctuation_is_tokenized_after_its_word(spark):
    [(_, _, tokens, _)] = tokenize_texts(spark, ["(Why)?! - 50%"]).values()
    assert tokens == ["why", "?", "!", "50%"]


def test_null_text_returns_nulls(spark):
    assert tokenize_texts(spark, [None]) == {None: (None, None, None, None)}


def test_tokenizer_matches_reference_on_random_input(spark):
    rng = random.Random(0)
    random_texts = {
        "".join(rng.choices(_NOISE, k=rng.randrange(25))) for _ in range(20_000)
    }
    for body, results in tokenize_texts(spark, random_texts).items():
        assert results == reference_tokenize(body), repr(body)


def test_sql_terms_function_matches_dataframe_api(spark):
    rng = random.Random(2)
    random_texts = [
        "".join(rng.choices(_NOISE, k=rng.randrange(40))) for _ in range(3000)
    ]
    register_functions(spark)
    bodies_df = make_bodies_df(spark, [*WORKED_EXAMPLES, *random_texts, None])
    rows = bodies_df.select(expr("terms(body)"), text.terms(col("body"))).collect()
    assert [row[0] for row in rows] == [row[1] for row in rows]


def test_very_long_tokens_are_processed_in_linear_time(spark):
    texts = [
        unit * 300_000 + " /"
        for unit in ["a", "a.", "a-1", "!", "a!!", "é.", "/", "www"]
    ]
    start_time = time.monotonic()
    assert len(tokenize_texts(spark, texts)) == len(texts)
    assert time.monotonic() - start_time < 60


def test_term_occurrences_returns_each_ngram_with_its_length(spark):
    bodies_df = make_bodies_df(spark, ["a_b a b. c", None])
    rows = ngrams.term_occurrences(
        bodies_df, text.normalize_text(col("body"))
    ).collect()
    assert sorted(rows) == [
        (1, "a"),
        (1, "a_b"),
        (1, "b"),
        (1, "c"),
        (2, "a_b"),
        (2, "a_b_a"),
        (3, "a_b_a_b"),
    ]


@pytest.mark.parametrize(
    "n_unused", [0, ngrams.MAX_INLINE_REPLACEMENTS], ids=["inline", "joined"]
)
def test_spelling_replacements_are_not_chained(spark, n_unused):
    replacements = [
        ("dont", "don't"),
        ("don't", "again"),
        *[(f"w{n}", "x") for n in range(n_unused)],
    ]
    spellings_df = create_inline_table(
        spark, replacements, "bare string, spelled string"
    )
    bodies_df = make_bodies_df(spark, ["I DONT. dont", "plain", "", None])
    normalized_df = ngrams.with_normalized_terms(
        bodies_df, text.normalize_text(col("body")), spellings_df
    )
    assert {
        row.body: (row.terms, row.n_replaced) for row in normalized_df.collect()
    } == {
        "I DONT. dont": (["i", "don't", "don't", "i_don't"], 2),
        "plain": (["plain"], 0),
        "": ([], 0),
        None: (None, None),
    }
