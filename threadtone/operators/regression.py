"""Distributed training of multiple logistic regressions on a shared set of examples.

The examples are cached once, in *chunks*, for all regressions. Each pass over them has three steps:

1. Every active regression sends its trial weights to the chunks.
2. Each task aggregates the loss and gradient over its chunks and returns the partial results.
3. Every regression performs an optimizer step.

Only the final weights are collected to the driver, and prediction-only runs skip that too. Spark
ML would cache a copy of the examples per regression and collect every vocabulary-sized gradient
to the driver.
"""

import math
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched, chain, count
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, inline, unwrap_udt
from pyspark.sql.types import BooleanType, NumericType

from threadtone.functions.descent import LbfgsOptimizer
from threadtone.functions.term_batches import sum_weights
from threadtone.operators.models import Classifier
from threadtone.runtime import cached, materialize, shared_folder, create_inline_table

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Optimizer state takes about 200 bytes per weight: 50 MB per task, 500 MB across all executors.
WEIGHTS_PER_TASK = 2**18
WEIGHTS_AT_ONCE = 10 * WEIGHTS_PER_TASK
# Below this many examples, a gradient costs more to shuffle than to compute.
MIN_EXAMPLES_PER_TASK = 125_000
CHUNK_BYTES = 16 * 2**20
PASSES_PER_CHECKPOINT = 20

_PREDICTIONS = (
    "number int, fold int, weight array<bigint>, z array<double>, truth array<int>"
)


@dataclass(frozen=True)
class RegressionSpec:
    """A regression of the binary ``target`` on terms and numeric ``columns``, fitted on ``folds``.

    ``share`` is the positive rate of the target. Features are standardized before the L2
    ``penalty`` is applied, using ``divisor`` as the variance denominator.
    """

    target: str
    folds: tuple[int, ...]
    columns: tuple[str, ...]
    n_terms: int
    share: float
    divisor: float
    penalty: float
    max_iterations: int
    tolerance: float


class _Moments(NamedTuple):
    """Per-feature mean and sum of squared deviations over ``n_rows`` rows."""

    n_rows: float
    means: np.ndarray
    squares: np.ndarray

    def merge(self, other: "_Moments") -> "_Moments":
        n_rows = self.n_rows + other.n_rows
        delta = other.means - self.means
        other_fraction = other.n_rows / n_rows
        sum_squares = (
            self.squares + other.squares + delta**2 * (self.n_rows * other_fraction)
        )
        return _Moments(n_rows, self.means + delta * other_fraction, sum_squares)


class _Loss(NamedTuple):
    """Summed log loss and its gradient with respect to the weights, with the intercept last."""

    value: float
    gradient: np.ndarray

    def merge(self, other: "_Loss") -> "_Loss":
        return _Loss(self.value + other.value, self.gradient + other.gradient)


class _ExampleBatch:
    """A batch of examples from a single fold, as NumPy arrays."""

    def __init__(self, batch: pa.RecordBatch):
        self.batch = batch
        self.fold = batch["fold"][0].as_py()
        self.weights = self.values("weight")
        self.indices = batch["terms"].flatten().to_numpy().astype(np.intp)
        self.lengths = batch["terms"].value_lengths().to_numpy().astype(np.intp)
        self._filled = np.flatnonzero(self.lengths)
        self._starts = (np.cumsum(self.lengths) - self.lengths)[self._filled]

    def values(self, column: str) -> np.ndarray:
        return self.batch[column].to_numpy(zero_copy_only=False).astype(float)

    def sums(self, term_values: np.ndarray) -> np.ndarray:
        """Sum ``term_values`` over the terms of each example."""
        sums = np.zeros(len(self.lengths))
        sums[self._filled] = np.add.reduceat(term_values[self.indices], self._starts)
        return sums

    def add_to(self, term_totals: np.ndarray, example_values: np.ndarray) -> None:
        """Add each example's value to ``term_totals`` at its term indices, in place."""
        np.add.at(term_totals, self.indices, np.repeat(example_values, self.lengths))


def _compute_moments(spec: RegressionSpec, batches: list[_ExampleBatch]) -> _Moments:
    weights = np.concatenate([b.weights for b in batches])
    doc_counts = np.zeros(spec.n_terms)
    for batch in batches:
        batch.add_to(doc_counts, batch.weights)
    n_rows = weights.sum()
    means = [doc_counts / n_rows]
    sum_squares = [doc_counts * (n_rows - doc_counts) / n_rows]
    for column in spec.columns:
        values = np.concatenate([batch.values(column) for batch in batches])
        if not np.isfinite(values).all():
            raise ValueError(
                f"The feature {column} must be a finite number in every example."
            )
        # Shift by the first value so a constant column has zero variance despite rounding error.
        means.append(values[0] + weights @ (values - values[0]) / n_rows)
        sum_squares.append(weights @ (values - means[-1]) ** 2)
    return _Moments(n_rows, np.hstack(means), np.hstack(sum_squares))


def _compute_loss(
    spec: RegressionSpec, batches: list[_ExampleBatch], weights: np.ndarray
) -> _Loss:
    total_loss = 0.0
    gradient = np.zeros(len(weights))
    n_terms = spec.n_terms
    for batch in batches:
        dense_features = np.array(
            [*map(batch.values, spec.columns), np.ones(len(batch.weights))]
        )
        signs = 1 - 2 * batch.values(spec.target)
        neg_margins = signs * (batch.sums(weights) + weights[n_terms:] @ dense_features)
        losses = np.logaddexp(0, neg_margins)
        errors = batch.weights * signs * np.exp(neg_margins - losses)
        total_loss += (batch.weights * losses).sum()
        batch.add_to(gradient, errors)
        gradient[n_terms:] += dense_features @ errors
    return _Loss(total_loss, gradient)


class _FitState:
    """Training state of one regression between passes. The first pass computes feature moments."""

    def __init__(self, spec: RegressionSpec):
        self.regression = spec
        self.descent = None
        self.done = False

    def _unscaled(self, point: np.ndarray) -> np.ndarray:
        weights = point[:-1] * self.scales
        return np.append(weights, point[-1] - weights @ self.means)

    def request(self) -> tuple[RegressionSpec, np.ndarray | None]:
        return self.regression, (
            self._unscaled(self.descent.trial) if self.descent else None
        )

    def result(self) -> tuple[np.ndarray, list[float]]:
        return self._unscaled(self.descent.point), self.descent.values

    def advance(self, aggregate: _Moments | _Loss) -> None:
        spec = self.regression
        if self.descent:
            point = self.descent.trial[:-1]
            mean_gradient = aggregate.gradient / self.n_rows
            scaled_gradient = (
                mean_gradient[:-1] - mean_gradient[-1] * self.means
            ) * self.scales
            self.descent.observe(
                aggregate.value / self.n_rows + spec.penalty * (point @ point) / 2,
                np.append(scaled_gradient + spec.penalty * point, mean_gradient[-1]),
            )
        else:
            self.n_rows, self.means, sum_squares = aggregate
            stddevs = np.sqrt(sum_squares / spec.divisor)
            self.scales = np.divide(
                1, stddevs, out=np.zeros(len(stddevs)), where=stddevs > 0
            )
            log_odds = math.log(spec.share / (1 - spec.share))
            initial_point = np.append(np.zeros(len(stddevs)), log_odds)
            self.descent = LbfgsOptimizer(
                initial_point, spec.max_iterations, spec.tolerance
            )
        self.done = self.descent.done


def _pack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk = []
    for batch in batches:
        for fold in pc.unique(batch["fold"]):
            chunk.append(batch.filter(pc.equal(batch["fold"], fold)))
            if sum(fold_batch.nbytes for fold_batch in chunk) >= CHUNK_BYTES:
                yield pa.record_batch({"chunk": [pickle.dumps(chunk)]})
                chunk = []
    if chunk:
        yield pa.record_batch({"chunk": [pickle.dumps(chunk)]})


def _merge_partial_result(
    totals: dict, number: int, partial_result: _Moments | _Loss
) -> None:
    totals[number] = (
        totals[number].merge(partial_result) if number in totals else partial_result
    )


def _compute_partial_results(
    pairs: Iterable[tuple[list, list]],
) -> Iterable[tuple[int, _Moments | _Loss]]:
    """Aggregate each regression's requested moments or loss over the chunks in a partition."""
    totals = {}
    for requests, chunk in pairs:
        batches = list(map(_ExampleBatch, chunk))
        for number, (spec, weights) in requests:
            train_batches = [batch for batch in batches if batch.fold in spec.folds]
            if train_batches and weights is None:
                _merge_partial_result(
                    totals, number, _compute_moments(spec, train_batches)
                )
            elif train_batches:
                _merge_partial_result(
                    totals, number, _compute_loss(spec, train_batches, weights)
                )
    return totals.items()


def _update_fit_states(
    messages: Iterable[tuple[int, Any]],
) -> Iterable[tuple[int, _FitState]]:
    """Merge the partial results in ``messages`` and apply them to the fit states it contains."""
    states, totals = {}, {}
    for number, message in messages:
        if isinstance(message, tuple):
            _merge_partial_result(totals, number, message)
        else:
            states[number] = message
    for number, total in totals.items():
        states[number].advance(total)
    return states.items()


def _predict(pairs: Iterable[tuple[list, list]]) -> Iterator[tuple]:
    """Yield one ``_PREDICTIONS`` row per fitted regression and held-out batch."""
    for models, chunk in pairs:
        for number, (spec, weights) in models:
            for batch in chunk:
                if (fold := batch["fold"][0].as_py()) in spec.folds:
                    continue
                # Use the same summation order as model scoring so that the same examples tie.
                sums = sum_weights(batch["terms"], weights[np.newaxis]).field("sums")
                z = sums.flatten().to_numpy() + weights[-1]
                for column, weight in zip(spec.columns, weights[spec.n_terms :]):
                    z += (
                        batch[column].to_numpy(zero_copy_only=False).astype(float)
                        * weight
                    )
                labels = batch[spec.target].to_pylist()
                yield number, fold, batch["weight"].to_pylist(), z.tolist(), labels


def _fit_concurrently[Result](
    chunks: RDD,
    regressions: Sequence[tuple[int, RegressionSpec]],
    n_groups: int,
    finalize: Callable[[RDD], Result],
) -> Result:
    """Fit the numbered ``regressions`` together and apply ``finalize`` to their final states.

    The regressions are split across ``n_groups`` tasks for each partition of ``chunks``.
    """
    n_tasks = max(
        1, math.ceil(sum(spec.n_terms for _, spec in regressions) / WEIGHTS_PER_TASK)
    )
    initial_states = chunks.context.parallelize(
        [(n, _FitState(spec)) for n, spec in regressions], 1
    )

    def build_requests(states: RDD) -> RDD:
        requests = states.flatMapValues(
            lambda state: [] if state.done else [state.request()]
        )
        return requests.partitionBy(n_groups, int)

    states = prev_states = initial_states.partitionBy(n_tasks, int)
    requests = build_requests(initial_states)
    try:
        for n_passes in count(1):
            partials = (
                requests.glom()
                .cartesian(chunks)
                .mapPartitions(_compute_partial_results)
            )
            # Both sides are co-partitioned, so the union keeps the states in their partitions.
            messages = states.union(partials.partitionBy(n_tasks, int))
            prev_states, states = states, messages.mapPartitions(
                _update_fit_states, preservesPartitioning=True
            )
            states.persist(StorageLevel.MEMORY_AND_DISK_DESER)
            if n_passes % PASSES_PER_CHECKPOINT == 0:
                states.checkpoint()
            requests = build_requests(states)
            n_active = requests.count()
            # Cleanup stops at cached RDDs, so it only removes this pass's shuffle files.
            messages.cleanShuffleDependencies()
            prev_states.unpersist()
            if not n_active:
                return finalize(states)
    finally:
        prev_states.unpersist()
        states.unpersist()


def _fit_in_batches[Result](
    chunks: RDD,
    n_examples: int,
    regressions: Mapping[int, RegressionSpec],
    finalize: Callable[[RDD], Result],
) -> list[Result]:
    """Fit in memory-bounded batches, unpersisting each batch's states after ``finalize``."""
    cores = chunks.context.defaultParallelism
    n_terms = max(1, *(spec.n_terms for spec in regressions.values()))
    results = []
    with cached(chunks):
        # Populate the cache first so the tasks of every pass are scheduled with data locality.
        chunks.count()
        for spec_batch in batched(
            regressions.items(), max(1, WEIGHTS_AT_ONCE // n_terms)
        ):
            # With fewer partitions, run more tasks per partition to keep all cores busy.
            parallelism = min(
                cores, 1 + len(spec_batch) * n_examples // MIN_EXAMPLES_PER_TASK
            )
            n_groups = min(
                len(spec_batch), max(1, parallelism // chunks.getNumPartitions())
            )
            results.append(_fit_concurrently(chunks, spec_batch, n_groups, finalize))
    return results


def build_example_chunks(vectors: DataFrame, n_examples: int) -> RDD:
    """Pack the binary ``terms`` vector and numeric and boolean columns into size-bounded chunks.

    ``vectors`` has ``n_examples`` rows and must include ``fold`` and ``weight`` columns.
    """
    shared_folder(vectors.sparkSession)
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    numeric_cols = [
        f.name
        for f in vectors.schema
        if isinstance(f.dataType, NumericType | BooleanType)
    ]
    examples = vectors.select(
        unwrap_udt("terms")["indices"].alias("terms"), *numeric_cols
    )
    examples = examples.coalesce(min(cores, 1 + n_examples // MIN_EXAMPLES_PER_TASK))
    return examples.mapInArrow(_pack_chunks, "chunk binary").rdd.map(
        lambda row: pickle.loads(row[0])
    )


def fit_regressions(
    chunks: RDD, n_examples: int, regressions: Sequence[RegressionSpec]
) -> list[Classifier]:
    """Fit one classifier per regression, using L-BFGS on the regularized mean log loss.

    ``chunks`` is the output of :func:`build_example_chunks`.
    """
    if not regressions:
        return []

    def collect_results(states: RDD) -> list[tuple]:
        results = states.mapValues(lambda state: state.result()).collectAsMap()
        return [results[number] for number in sorted(results)]

    batch_results = _fit_in_batches(
        chunks, n_examples, dict(enumerate(regressions)), collect_results
    )
    return [
        Classifier(
            intercept=float(weights[-1]),
            weights=weights[: spec.n_terms],
            column_weights=dict(zip(spec.columns, weights[spec.n_terms : -1].tolist())),
            objective_history=tuple(history),
        )
        for spec, (weights, history) in zip(regressions, chain(*batch_results))
    ]


def predict_held_out_folds(
    spark: SparkSession,
    chunks: RDD,
    n_examples: int,
    regressions: Mapping[int, RegressionSpec],
) -> DataFrame:
    """Fit the numbered regressions and score their held-out examples, entirely on the executors.

    Returns one row per regression and held-out example: ``number``, ``fold``, ``weight``, the
    log-odds ``z`` and the label as ``truth``.
    """

    def predict(states: RDD) -> DataFrame:
        models = states.mapValues(lambda state: (state.regression, state.result()[0]))
        rows = models.glom().cartesian(chunks).mapPartitions(_predict)
        return materialize(
            spark.createDataFrame(rows, _PREDICTIONS, verifySchema=False)
        )

    batch_results = (
        _fit_in_batches(chunks, n_examples, regressions, predict) if regressions else []
    )
    predictions = reduce(
        DataFrame.union, batch_results, create_inline_table(spark, [], _PREDICTIONS)
    )
    return predictions.select(
        "number", "fold", inline(arrays_zip("weight", "z", "truth"))
    )
