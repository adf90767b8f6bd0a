import random
from collections import Counter
from dataclasses import replace
from itertools import pairwise, product
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, lower, generate_text, words
from tests.support import assert_same_rows
from tests.test_small_changes import get_shuffle_sizes
from threadtone.llm.class_lm import (
    END_TOKEN,
    ClassModelSettings,
    join_word_counts,
    score_documents,
    train_class_model,
    hash_word_suffixes,
)
from threadtone.llm.word_classes import (
    PRIOR_TOKENS,
    estimate_class_probabilities,
    exchange_classes,
    likelihood_gain,
    log_likelihood,
    move_gains,
)

SMALL_MODEL_SETTINGS = ClassModelSettings(
    n_classes=6, frequent_words=12, n_endings=8, max_sweeps=20, head_words=30
)
GRAMMAR = [["the", "a", "one"], ["cat", "dog", "owl", "fox"], ["runs", "naps", "eats"]]


def generate_sentences(seed, n_sentences):
    rng = random.Random(seed)
    return " ".join(rng.choice(pos_words) for pos_words in GRAMMAR * n_sentences)


def tokens(text):
    return [*words(lower(text)), END_TOKEN]


def word_classes(model):
    return dict(model.vocabulary.select("word", "class").collect())


def make_reference_scorer(train_texts, model):
    """Build a reference scorer from raw counts, reusing only the model's class assignments."""
    counts = Counter(token for text in train_texts for token in tokens(text))
    class_by_word = word_classes(model)
    assert class_by_word.keys() == counts.keys()

    def get_class(word):
        suffix_bucket = hash_word_suffixes(
            pa.array([word]), SMALL_MODEL_SETTINGS.n_endings
        )[0]
        return class_by_word.get(word, model.ending_classes[suffix_bucket])

    def get_class_bigrams(text):
        return pairwise(map(get_class, [END_TOKEN, *tokens(text)]))

    bigram_counts = Counter(
        bigram for text in train_texts for bigram in get_class_bigrams(text)
    )
    class_counts = Counter(right for _, right in bigram_counts.elements())
    n_words = Counter(map(get_class, counts))
    totals = class_counts + n_words + Counter(model.ending_classes)

    def score(doc_id, text):
        log_prob = 0.0
        for word, (left, right) in zip(tokens(text), get_class_bigrams(text)):
            prior = PRIOR_TOKENS * totals[right] / totals.total()
            log_prob += log10(
                (bigram_counts[left, right] + prior)
                / (class_counts[left] + PRIOR_TOKENS)
            )
            log_prob += log10((counts[word] + 1) / totals[right])
        freqs = [counts[token] for token in tokens(text)]
        base_score = sum(
            log10((count + 1) / (counts.total() + len(counts) + 1)) for count in freqs
        )
        return (
            doc_id,
            len(freqs),
            sum(map(bool, freqs)),
            base_score,
            log_prob,
            10 ** (-log_prob / len(freqs)),
        )

    return score


def generate_pair_counts(n_units):
    units = np.random.default_rng(0).zipf(1.3, 3000) % n_units
    bigram_counts = np.zeros((n_units, n_units))
    np.add.at(bigram_counts, (np.roll(units, 1), units), 1)
    return bigram_counts


def test_exchange_clustering_reaches_local_optimum():
    bigram_counts = generate_pair_counts(25)
    classes = exchange_classes(bigram_counts, 5, max_sweeps=100)
    best_likelihood = log_likelihood(bigram_counts, classes)
    assert best_likelihood > log_likelihood(
        bigram_counts, exchange_classes(bigram_counts, 5, max_sweeps=0)
    )
    for unit, target_class in product(range(1, 25), range(1, 5)):
        new_classes = np.where(np.arange(25) == unit, target_class, classes)
        assert log_likelihood(bigram_counts, new_classes) <= best_likelihood + 1e-6


def test_move_gain_equals_log_likelihood_delta():
    bigram_counts = generate_pair_counts(60)
    classes = np.arange(60) % 5
    off_diagonal = bigram_counts - np.diag(bigram_counts.diagonal())
    one_hot = np.eye(6)[classes]
    contexts = np.column_stack(
        [off_diagonal @ one_hot, off_diagonal.T @ one_hot, bigram_counts.diagonal()]
    )
    gains = move_gains(one_hot.T @ bigram_counts @ one_hot, classes, contexts)
    for word, target_class in product(range(60), range(6)):
        new_classes = np.where(np.arange(60) == word, target_class, classes)
        delta = log_likelihood(bigram_counts, new_classes) - log_likelihood(
            bigram_counts, classes
        )
        assert gains[word, target_class] == pytest.approx(delta, abs=1e-8)


def test_rare_words_with_same_suffix_are_clustered_by_context(spark):
    long_noun = "w" * 100 + "on"
    rare_word_texts = [
        "yon cat runs",
        "the lion naps",
        "a dog beckon",
        f"one {long_noun} eats",
    ]
    train_df = documents(
        spark, [generate_sentences(n, 6) for n in range(200)] + rare_word_texts
    )
    settings = replace(
        SMALL_MODEL_SETTINGS, n_classes=4, frequent_words=10, head_words=10
    )
    class_by_word = word_classes(train_class_model(train_df, settings))
    actual = [class_by_word[word] for word in ("yon", "lion", "beckon", long_noun)]
    assert actual == [class_by_word[word] for word in ("the", "cat", "runs", "cat")]
    assert len(set(actual)) == 3


def test_word_classes_are_locally_optimal_regardless_of_tile_size(spark, monkeypatch):
    train_texts = [
        f"{generate_sentences(n, 3)} {generate_text(n, 4)} so so" for n in range(15)
    ]
    class_by_word = word_classes(
        train_class_model(documents(spark, train_texts), SMALL_MODEL_SETTINGS)
    )
    vocabulary = list(class_by_word)
    classes = np.array([*class_by_word.values()])
    bigram_counts = np.zeros((len(vocabulary), len(vocabulary)))
    for left, right in pairwise(
        [END_TOKEN, *(token for text in train_texts for token in tokens(text))]
    ):
        bigram_counts[vocabulary.index(left), vocabulary.index(right)] += 1
    best_likelihood = log_likelihood(bigram_counts, classes)
    for word, target_class in product(
        np.flatnonzero(classes), range(1, SMALL_MODEL_SETTINGS.n_classes)
    ):
        new_classes = np.where(
            np.arange(len(vocabulary)) == word, target_class, classes
        )
        assert log_likelihood(bigram_counts, new_classes) <= best_likelihood + 1e-6

    monkeypatch.setattr("threadtone.llm.word_exchange.TILE_TOKENS", 20)
    assert (
        word_classes(
            train_class_model(documents(spark, train_texts), SMALL_MODEL_SETTINGS)
        )
        == class_by_word
    )


def test_shuffle_files_do_not_accumulate_across_move_batches(spark, monkeypatch):
    initial_shuffles = get_shuffle_sizes(spark).keys()
    snapshots = []

    def likelihood_gain_spy(old, new):
        snapshots.append(get_shuffle_sizes(spark).keys() - initial_shuffles)
        return likelihood_gain(old, new)

    monkeypatch.setattr(
        "threadtone.llm.word_exchange.likelihood_gain", likelihood_gain_spy
    )
    train_df = documents(
        spark, [f"{generate_sentences(n, 5)} {generate_text(n, 8)}" for n in range(60)]
    )
    train_class_model(train_df, replace(SMALL_MODEL_SETTINGS, max_sweeps=3))
    assert len(snapshots) >= 4
    # Allow two shuffles each for the current and candidate class assignments.
    assert max(len(shuffles - snapshots[0]) for shuffles in snapshots) <= 4


def test_probabilities_sum_to_one():
    bigram_counts = generate_pair_counts(8)
    classes = np.array([0, 1, 1, 2, 4, 4, 2, 2])
    n_words = np.array([1, 1, 1, 1, 1, 9, 4, 1])
    model = estimate_class_probabilities(bigram_counts, classes, n_words)
    assert (
        np.allclose(model.transitions.sum(axis=1), 1)
        and not model.transitions[:, 3].any()
    )
    assert np.allclose(
        np.bincount(classes, bigram_counts.sum(axis=1) + n_words), model.totals
    )


@pytest.mark.parametrize("head_words", [12, 10_000])
def test_scores_match_reference_regardless_of_broadcast_size(
    spark, many_tasks, monkeypatch, head_words
):
    monkeypatch.setattr("threadtone.llm.class_lm._BATCH_BYTES", 1000)
    monkeypatch.setattr("threadtone.llm.class_lm._MAX_COUNT", 200)
    train_texts = [
        f"{generate_sentences(n, 5)} {generate_text(n, 8)}" for n in range(60)
    ] + EDGE_CASE_TEXTS * 2
    model = train_class_model(
        documents(spark, train_texts),
        replace(SMALL_MODEL_SETTINGS, head_words=head_words),
    )
    holdout_texts = [
        f"{generate_sentences(n, 2).upper()}\n{generate_text(n, 30)}"
        for n in range(60, 70)
    ]
    rows = [
        *enumerate(train_texts + holdout_texts),
        (None, generate_text(0, 5000)),
        (0, train_texts[0]),
    ]
    score = make_reference_scorer(train_texts, model)
    actual = score_documents(documents(spark, rows), model).collect()
    assert_same_rows(actual, [score(*row) for row in rows])


@pytest.mark.parametrize("n_letters", [4, 500])
def test_word_count_join_spreads_hot_key_across_tasks(spark, many_tasks, n_letters):
    hot_word = "w" * n_letters
    tokens_df = spark.range(0, 4000, 1, 1).select(
        col("id").alias("row"), lit(hot_word).alias("word")
    )
    vocabulary_df = spark.createDataFrame(
        [(hot_word, 7), (f"{hot_word}s", 9)], "word string, count long"
    )
    actual = (
        join_word_counts(tokens_df, vocabulary_df)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted(row[:2] for row in actual) == [(row, 7) for row in range(4000)]
    assert max(Counter(row.task for row in actual).values()) < len(actual) / 3


def test_frequent_words_outside_broadcast_vocabulary_are_scored_by_count(
    spark, many_tasks
):
    long_word = "w" * 500
    train_texts = [
        f"{generate_sentences(n, 5)} {generate_text(n, 8)} {long_word}"
        for n in range(60)
    ] + ["seldom"]
    model = train_class_model(documents(spark, train_texts), SMALL_MODEL_SETTINGS)
    rows = [
        (n, f"seldom {generate_text(n, 3)} {long_word} unseen {long_word}s seldom")
        for n in range(200)
    ]
    score = make_reference_scorer(train_texts, model)
    actual = score_documents(documents(spark, rows), model).collect()
    assert_same_rows(actual, [score(*row) for row in rows])


def test_model_learns_parts_of_speech_and_word_order(spark):
    train_df = documents(spark, [generate_sentences(n, 6) for n in range(200)])
    model = train_class_model(train_df, replace(SMALL_MODEL_SETTINGS, n_classes=4))
    class_by_word = word_classes(model)
    assert sorted(
        [*{class_by_word[word] for word in pos_words}] for pos_words in GRAMMAR
    ) == [[1], [2], [3]]

    text = generate_sentences("held out", 6)
    holdout_df = documents(spark, [text, " ".join(reversed(text.split()))])
    fluent, reverse = sorted(score_documents(holdout_df, model).collect())
    assert fluent.base_score == pytest.approx(reverse.base_score)
    assert fluent.score > fluent.base_score > reverse.score


def test_gibberish_has_higher_perplexity_than_text_with_many_rare_words(spark):
    model = train_class_model(
        documents(spark, [generate_text(n, 30) for n in range(50)]),
        SMALL_MODEL_SETTINGS,
    )
    holdout_df = documents(
        spark,
        [
            generate_text("fluent", 300),
            generate_text("gibberish", 300, "xq zv jk wp qqy"),
        ],
    )
    fluent, gibberish = sorted(score_documents(holdout_df, model).collect())
    assert gibberish.n_known == 1 and gibberish.perplexity > 2 * fluent.perplexity


def test_empty_training_and_scoring_input(spark):
    model = train_class_model(documents(spark, []), SMALL_MODEL_SETTINGS)
    assert score_documents(documents(spark, []), model).collect() == []
    row = score_documents(documents(spark, ["two words"]), model).first()
    assert row[:4] == (0, 3, 0, 0.0) and -10 < row.score < 0
