"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import re

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    lower,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from threadtone.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_contamination,
)
from threadtone.runtime import create_inline_table

BENCHMARK_ITEMS = [
    (2, generate_text("first", 30)),
    (10, f"{generate_text('first', 14)}? {generate_text('second', 20)}"),
    (10, "Seven, EIGHT"),
    (3, "É"),
    (None, "nameless item"),
    (4, None),
    (5, "?!"),
    (6, "ha ha ha"),
    (6, "ha ha ha"),
]


def extract_normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def reference_contamination(doc_id, text):
    doc_words = extract_normalized_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        item = extract_normalized_words(item)
        ngram_size = min(13, len(item))
        ngrams = {
            tuple(item[n : n + ngram_size]) for n in range(len(item) - ngram_size + 1)
        } - {()}
        for start in range(len(doc_words)):
            if tuple(doc_words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                item_ids.add(item_id)
    sorted_ids = sorted(map(str, item_ids - {None}))
    return (
        doc_id,
        len(doc_words),
        len(hit_positions),
        sorted_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(doc_words),
    )


def benchmark(spark, items=BENCHMARK_ITEMS):
    return with_conflicting_columns(
        create_inline_table(spark, items, "item_id long, text string")
    )


@pytest.mark.parametrize("rule", [OverlapRule(), OverlapRule(automaton_bytes=120)])
def test_matches_reference_with_single_or_multiple_automata(spark, rule):
    texts = [
        f"{generate_text(n, 7 * n)} -- {generate_text('first', n).title()}!"
        for n in range(10, 32)
    ]
    texts += [f"seven_eight {generate_text(0, n)}" for n in (38, 39)]
    texts += [
        "seventy eight seven eighty",
        "ha ha ha ha, ho ha ha",
        "a NAMELESS item",
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        f"{generate_text(1, 50_000)} {BENCHMARK_ITEMS[1][1]} seven eight ha ha ha"
    ]
    rows = [*enumerate(texts), (None, "seven eight"), (None, "seven eight"), (0, "É")]
    result = find_contamination(documents(spark, rows), benchmark(spark), rule)
    assert_same_rows(
        result.drop("spans").collect(), [reference_contamination(*row) for row in rows]
    )


def test_question_and_answer_spans_map_to_original_text(spark):
    benchmark_df = create_inline_table(
        spark,
        [("q1", "How far is Ærø?", "Nine miles")],
        "item_id string, q string, a string",
    )
    text = "🙂 Ünd — (HOW  far,\nis Ærø)? So: nine-miles"
    actual = find_contamination(
        documents(spark, [text]), benchmark_df, OverlapRule(["q", "a"])
    ).first()
    passages = [text[span.start : span.end] for span in actual.spans]
    assert passages == ["HOW  far,\nis Ærø", "nine-miles"]
    assert [span[:2] for span in actual.spans] == [(3, 7), (8, 10)]


def test_finds_all_ngrams_of_item_exceeding_automaton_size(spark):
    item_words = generate_text("long item", 1513).split()
    corpus = documents(
        spark, [" ".join(item_words[start : start + 13]) for start in range(1502)]
    )
    benchmark_df = benchmark(spark, [(1, " ".join(item_words))])
    rule = OverlapRule(automaton_bytes=3000)
    actual = sorted(find_contamination(corpus, benchmark_df, rule).collect())
    assert [row.n_hit for row in actual] == [13] * 1501 + [0]


def test_uncontaminated_rows_pass_through_unchanged(spark):
    corpus = documents(spark, ["seven eight", "eight seven", None])
    clean_df = drop_contaminated(corpus, benchmark(spark))
    assert clean_df.dtypes == corpus.dtypes
    assert_same_rows(clean_df.collect(), corpus.where("doc_id > 0").collect())


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            documents(spark, ["seven eight"]), benchmark(spark, [])
        ).count()
        == 1
    )
    assert find_contamination(documents(spark, []), benchmark(spark)).collect() == []
