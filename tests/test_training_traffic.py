"""Tests that large-vocabulary training collects model weights, but not gradients, to the driver."""

import json
import random
from contextlib import contextmanager
from functools import cache

import pytest

from tests.archives import comment, label, lines, submission, write_archive
from threadtone.plans import experiments, study, training

N_COMMENTS = 60
N_WORDS = 200
# Nearly every token starts a unigram, a bigram and a trigram, and each weight takes eight bytes.
BYTES_PER_CLASSIFIER = 8 * 3 * N_COMMENTS * N_WORDS


@pytest.fixture(scope="module")
def wordy_archive(tmp_path_factory):
    """Write synthetic comments, each labeled ten times so that all terms enter the vocabulary."""
    rng, comments, labels = random.Random(0), [], []
    for n in range(N_COMMENTS):
        body = " ".join(f"w{rng.randrange(100_000)}" for _ in range(N_WORDS))
        comments.append(comment(f"c{n}", body))
        labels += [label(f"c{n}", *rng.choices(["1", "0", "-1"], k=3))] * 10
    return write_archive(
        tmp_path_factory.mktemp("wordy"),
        forum_comments=comments,
        forum_submissions=[submission("s1")],
        comment_labels=labels,
        comment_dump_lines=lines(comments),
        submission_dump_lines=lines([submission("s1")]),
        label_file_lines=lines(",".join(row.values()) for row in labels),
    )


@contextmanager
def logged_events(spark, folder):
    """Yield a list that is populated on exit with the Spark events logged inside the block."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    events = []
    conf = context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    context.addSparkListener(listener)
    try:
        yield events
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    events += map(json.loads, (folder / "events").read_text().splitlines())


def get_result_size_in_classifiers(events):
    """Return the total task result size as a multiple of the size of one classifier's weights."""
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    return (
        sum(metrics["Result Size"] for metrics in task_metrics) / BYTES_PER_CLASSIFIER
    )


@pytest.fixture(scope="module")
def collected(spark, wordy_archive, tmp_path_factory):
    """Return a memoized query runner that reports :func:`get_result_size_in_classifiers`."""

    @cache
    def measure_result_size(query):
        with logged_events(spark, tmp_path_factory.mktemp("log")) as events:
            query(spark, wordy_archive)
        return get_result_size_in_classifiers(events)

    return measure_result_size


def test_ngram_order_comparison_collects_no_gradients(collected):
    assert 0 < collected(experiments.ngram_order_comparison) < 4 * 36


def test_all_feature_sets_share_one_cached_copy_of_examples(
    spark, wordy_archive, tmp_path
):
    with logged_events(spark, tmp_path) as events:
        experiments.score_feature_gain(spark, wordy_archive)
    stages = [event["Stage Info"] for event in events if "Stage Info" in event]
    # Checkpointing truncates an RDD's lineage, so use its first occurrence in the log.
    rdds = {
        rdd["RDD ID"]: rdd for stage in reversed(stages) for rdd in stage["RDD Info"]
    }
    cached_root_ids, descendant_ids = set(), set()
    for rdd_id, rdd in sorted(rdds.items()):
        if (cached_root_ids | descendant_ids).intersection(rdd["Parent IDs"]):
            descendant_ids.add(rdd_id)
        elif rdd["Storage Level"]["Use Memory"]:
            cached_root_ids.add(rdd_id)
    assert len(cached_root_ids) == 1
    assert get_result_size_in_classifiers(events) < 4 * 48


def test_training_all_subjects_collects_no_gradients(collected):
    assert 0 < collected(training.all_subject_models) < 4 * 36


def test_grid_search_collects_no_gradients(collected):
    assert 0 < collected(experiments.penalty_grid_search) < 2 * 42


def test_grid_search_keeps_fold_classifiers_on_executors(collected):
    assert 2 < collected(experiments.penalty_grid_search) < 20


def test_study_from_files_collects_no_gradients(collected):
    assert 0 < collected(study.sentiment_study_from_files) < 4 * 12


def test_reload_and_score_collects_no_gradients(collected):
    assert 0 < collected(training.reload_models_and_score) < 4 * 12


def test_training_both_classifiers_collects_no_gradients(collected):
    assert 0 < collected(training.train_sentiment_models) < 4 * 12


def test_threshold_tuning_collects_no_gradients(collected):
    assert 0 < collected(experiments.tune_flag_thresholds) < 4 * 12


def test_train_and_score_collects_no_gradients(collected):
    assert 0 < collected(training.train_and_score_archive) < 4 * 12


def test_heldout_evaluation_collects_no_gradients(collected):
    assert 0 < collected(training.heldout_evaluation) < 4 * 12


def test_fit_to_convergence_collects_no_gradients(collected):
    assert 0 < collected(training.logistic_fit_to_convergence) < 6 * 2


def test_training_keeps_fold_classifiers_on_executors(collected):
    assert 2 < collected(training.train_sentiment_models) < 12


def test_study_from_files_keeps_fold_classifiers_on_executors(collected):
    assert 2 < collected(study.sentiment_study_from_files) < 14


def test_reload_and_score_keeps_fold_classifiers_on_executors(collected):
    assert 2 < collected(training.reload_models_and_score) < 18


def test_threshold_tuning_keeps_fold_classifiers_on_executors(collected):
    assert 2 < collected(experiments.tune_flag_thresholds) < 12


def test_train_and_score_keeps_fold_classifiers_on_executors(collected):
    assert 2 < collected(training.train_and_score_archive) < 12


def test_heldout_evaluation_keeps_fold_classifiers_on_executors(collected):
    assert 2 < collected(training.heldout_evaluation) < 12
