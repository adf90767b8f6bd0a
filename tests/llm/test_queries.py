"""Tests that run the queries on the sample corpus with production settings."""

import zlib

import duckdb
import pandas as pd
import pytest

from tests.llm.corpora import words
from tests.support import assert_same_rows
from threadtone.llm import queries, queries_sql
from threadtone.llm.__main__ import main


@pytest.fixture(scope="module")
def corpus(data_root):
    return f"{data_root}/sf0.01"


def join_documents(result_df, corpus_dir):
    joined_pdf = pd.read_parquet(f"{corpus_dir}/documents.parquet").merge(
        result_df.toPandas(), how="outer"
    )
    assert joined_pdf.doc_id.is_unique and joined_pdf.notna().all(axis=None)
    return joined_pdf


def compute_folds(doc_ids, n_folds):
    return doc_ids.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % n_folds)


@pytest.mark.parametrize(
    "name",
    ["substring_dedup", "line_dedup", "benchmark_decontamination", "url_verdicts"],
)
def test_query_matches_reference_sql(spark, corpus, name):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark", "pages"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{corpus}/{table}.parquet'")
        expected = conn.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    actual = getattr(queries, name)(spark, corpus).toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(
        *([row.values() for row in t.to_pylist()] for t in (actual, expected))
    )


def test_source_mix_is_within_tolerance_of_targets(spark, corpus):
    result_pdf = join_documents(queries.source_mix(spark, corpus), corpus)
    source_totals = result_pdf.groupby("source").agg(
        {"size": "sum", "taken": "sum", "target": "max"}
    )
    assert source_totals.target.sum() == pytest.approx(source_totals["size"].sum())
    assert source_totals.taken.to_numpy() == pytest.approx(
        source_totals.target.to_numpy(), rel=0.03
    )
    assert (result_pdf.taken <= 3 * result_pdf["size"]).all()


def test_class_model_outperforms_unigram_model_on_held_out_texts(spark, corpus):
    result_pdf = join_documents(queries.class_lm_scores(spark, corpus), corpus)
    assert result_pdf.held_out.equals(compute_folds(result_pdf.doc_id, 7) == 2)
    assert result_pdf.n_tokens.tolist() == [
        len(words(text)) + 1 for text in result_pdf.text
    ]
    assert set(result_pdf.train_tokens) == {
        result_pdf.n_known[~result_pdf.held_out].sum()
    }
    assert (result_pdf.score > result_pdf.base_score)[result_pdf.held_out].mean() > 0.95


def test_language_id_accuracy_on_held_out_texts(spark, corpus):
    result_pdf = join_documents(queries.language_id(spark, corpus), corpus)
    assert result_pdf.held_out.equals(compute_folds(result_pdf.doc_id, 4) == 2)
    assert (result_pdf.lang_pred == result_pdf.lang)[result_pdf.held_out].mean() > 0.95
    assert result_pdf.score.between(0, 1).all() and result_pdf.rejected.mean() < 0.03


def test_duplicates_share_fingerprint_and_component(spark, corpus):
    result_pdf = join_documents(queries.simhash_dedup(spark, corpus), corpus)
    assert result_pdf.fingerprint.str.fullmatch("[0-9a-f]{16}").all()
    assert (
        result_pdf.groupby("text")[["fingerprint", "component_id"]].nunique() == 1
    ).all(axis=None)
    assert result_pdf.component_id.equals(
        result_pdf.groupby("component_id").doc_id.transform("min")
    )


def test_token_counts_flags_documents_over_limit(spark, corpus, tmp_path):
    main(["token_counts", corpus, f"{tmp_path}/counts"])
    result_pdf = join_documents(spark.read.parquet(f"{tmp_path}/counts"), corpus)
    assert result_pdf.over_limit.any() and result_pdf.over_limit.equals(
        result_pdf.n_tokens > 4096
    )


def test_embedding_dedup_returns_one_row_per_embedding(spark, corpus):
    result_df = queries.embedding_dedup(spark, corpus)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
    ids = pd.read_parquet(f"{corpus}/embeddings.parquet").vec_id
    assert sorted(row.vec_id for row in result_df.collect()) == sorted(ids)
