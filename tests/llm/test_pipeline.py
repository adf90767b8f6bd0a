"""Tests for the five pipeline stages on a synthetic corpus with one injected defect per stage."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from threadtone.runtime import create_inline_table

LANGUAGES = {"aa": "tha ner on ing st re", "bb": "ción ez ll ña que os"}
FOOTER = generate_text("footer", 15, LANGUAGES["aa"])
QUESTION = generate_text("question", 30, LANGUAGES["aa"])


def generate_clean_text(doc_id, n_words=100):
    return generate_text(doc_id, n_words, LANGUAGES["bb" if doc_id % 4 == 3 else "aa"])


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    texts = {n: generate_clean_text(n) for n in range(60)}
    texts |= {n: f"{texts[n]}\n{FOOTER}" for n in range(0, 24, 4)}
    texts |= {100: "12 34 56", 101: None, 102: f"{generate_clean_text(102)} {QUESTION}"}
    # Document -4 only becomes a duplicate after its footer is removed.
    texts |= {
        104: texts[1].capitalize().replace(" ", "  ", 3),
        -4: f"{texts[5]}\n{FOOTER}",
    }
    rows = [(n, text, "bb" if n % 4 == 3 else "aa", "web") for n, text in texts.items()]
    path = tmp_path_factory.mktemp("corpus")
    documents(spark, rows).write.parquet(f"{path}/documents.parquet")
    benchmark_df = create_inline_table(
        spark, [(1, QUESTION)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_pipeline_removes_defects_and_keeps_clean_documents(spark, folder, tmp_path):
    corpus_pipeline.main([folder, f"{tmp_path}/mix"])
    mixed_df = spark.read.parquet(f"{tmp_path}/mix")
    assert mixed_df.dtypes == spark.read.parquet(f"{folder}/documents.parquet").dtypes
    expected = {n: generate_clean_text(n) for n in range(60)}
    expected |= {-4: expected.pop(5), 20: f"{expected[20]}\n{FOOTER}"}
    assert sorted((row.doc_id, row.text) for row in mixed_df.collect()) == sorted(
        expected.items()
    )


def test_mix_stage_upsamples_higher_weighted_source(spark, folder):
    corpus_df = documents(
        spark, [(n, "three short words", None, "xy"[n % 2]) for n in range(60)]
    )
    mixed_df = corpus_pipeline.mix_to_weights(spark, corpus_df, folder)
    assert Counter(row.source for row in mixed_df.collect()) == {"x": 20, "y": 40}


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_cases_and_empty_input(spark, folder, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    input_df = documents(
        spark,
        [*EDGE_CASE_TEXTS, (None, None), *[(None, generate_clean_text(0), "aa")] * 2],
    )
    result_df = stage(spark, input_df, folder)
    assert result_df.dtypes == input_df.dtypes
    assert set() < set(result_df.collect()) <= set(input_df.collect())
    assert stage(spark, documents(spark, []), folder).collect() == []
