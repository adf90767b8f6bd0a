"""Logistic classifiers over binary term features, with broadcast and join-based scoring."""

import hashlib
import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    struct,
    unwrap_udt,
    xxhash64,
)

from threadtone.functions.logistic import DEFAULT_THRESHOLDS
from threadtone.functions.term_batches import get_vocabulary_indices, sum_weights
from threadtone.functions.text import slots_to_terms, word_slots
from threadtone.operators.lookup import with_dictionary_matches
from threadtone.operators.vocabulary import Vocabulary

_MATCH_SCHEMA = "struct<n_known: int, sums: array<double>>"


@dataclass(frozen=True, eq=False)
class Classifier:
    """Log-odds coefficients: an intercept, term presence weights and numeric column weights."""

    intercept: float
    weights: np.ndarray
    column_weights: Mapping[str, float] = field(default_factory=dict)
    objective_history: tuple[float, ...] = ()


@dataclass(frozen=True, eq=False)
class TermModel:
    """Named classifiers that share one bounded vocabulary and score rows without a shuffle.

    ``notes`` holds training metadata and is saved with the model.
    """

    vocabulary: Vocabulary
    classifiers: Mapping[str, Classifier]
    thresholds: Mapping[str, float] = field(default_factory=DEFAULT_THRESHOLDS.copy)
    notes: Mapping[str, Any] = field(default_factory=dict)

    @property
    def intercepts(self) -> dict[str, float]:
        """Each classifier's log-odds for a text with no in-vocabulary terms."""
        return {
            name: classifier.intercept for name, classifier in self.classifiers.items()
        }

    @cached_property
    def _shared_weights(self) -> Broadcast:
        matrix = np.stack(
            [classifier.weights for classifier in self.classifiers.values()]
        )
        return SparkSession.active().sparkContext.broadcast(matrix)

    def score(self, df: DataFrame, cleaned_text: Column) -> DataFrame:
        """Add ``n_known`` (distinct known term count) and log-odds ``z_<name>`` per classifier."""
        vocabulary = self.vocabulary.shared
        weights = self._shared_weights

        @arrow_udf(_MATCH_SCHEMA)
        def sum_term_weights(texts: pa.Array) -> pa.Array:
            return sum_weights(
                get_vocabulary_indices(texts, *vocabulary.value), weights.value
            )

        return self._with_log_odds(df, sum_term_weights(cleaned_text))

    def score_vectors(self, df: DataFrame, vectors: Column) -> DataFrame:
        """Like :meth:`score`, but for texts already vectorized by :meth:`Vocabulary.vectors`."""
        weights = self._shared_weights

        @arrow_udf(_MATCH_SCHEMA)
        def sum_vector_weights(indices: pa.Array) -> pa.Array:
            return sum_weights(indices, weights.value)

        return self._with_log_odds(
            df, sum_vector_weights(unwrap_udt(vectors)["indices"])
        )

    def _with_log_odds(self, df: DataFrame, match_stats: Column) -> DataFrame:
        score_cols = {"n_known": col("_match.n_known")}
        for index, (name, classifier) in enumerate(self.classifiers.items()):
            z = col("_match.sums")[index] + classifier.intercept
            for column, weight in classifier.column_weights.items():
                z += col(column) * weight
            score_cols[f"z_{name}"] = z
        return (
            df.withColumn("_match", match_stats).withColumns(score_cols).drop("_match")
        )

    def with_term_ids(self, df: DataFrame, cleaned_text: Column) -> DataFrame:
        """Add ``term_ids``: the ``term_id`` in :meth:`weight_table` of each known term."""
        return df.withColumn("term_ids", self.vocabulary.indices(cleaned_text))

    def weight_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per term with ``term_id``, ``term`` and a weight column per classifier."""
        columns = {
            "term_id": np.arange(len(self.vocabulary), dtype=np.int32),
            "term": self.vocabulary.terms,
            **{
                name: classifier.weights
                for name, classifier in self.classifiers.items()
            },
        }
        return spark.createDataFrame(pa.table(columns))

    def digest(self) -> str:
        """Return an order-independent hash of the terms and their weights."""
        weights = [
            self.classifiers[name].weights.tolist() for name in sorted(self.classifiers)
        ]
        rows = sorted(zip(self.vocabulary.terms.to_pylist(), *weights))
        return hashlib.sha256(
            json.dumps([self.vocabulary.max_n, rows]).encode()
        ).hexdigest()


@dataclass(frozen=True, eq=False)
class TableModel:
    """A join-based equivalent of :class:`TermModel` for vocabularies too large to broadcast.

    ``weights`` has one row per ``term`` and a weight column for each key of ``intercepts``.
    """

    weights: DataFrame
    intercepts: Mapping[str, float]
    thresholds: Mapping[str, float] = field(default_factory=DEFAULT_THRESHOLDS.copy)

    def _with_matches(
        self, df: DataFrame, cleaned_text: Column, aggregate: Column
    ) -> DataFrame:
        return with_dictionary_matches(
            df,
            cleaned_text,
            lambda text: slots_to_terms(word_slots(text)),
            self.weights,
            aggregate,
        )

    def score(self, df: DataFrame, cleaned_text: Column) -> DataFrame:
        """See :meth:`TermModel.score`."""
        sums = array(*map(F.sum, self.intercepts)).alias("sums")
        match_stats = struct(count("*").cast("int").alias("n_known"), sums).alias(
            "_match"
        )
        score_cols = {"n_known": coalesce("_match.n_known", lit(0))}
        for index, (name, intercept) in enumerate(self.intercepts.items()):
            score_cols[f"z_{name}"] = (
                coalesce(col("_match.sums")[index], lit(0.0)) + intercept
            )
        return (
            self._with_matches(df, cleaned_text, match_stats)
            .withColumns(score_cols)
            .drop("_match")
        )

    def with_term_ids(self, df: DataFrame, cleaned_text: Column) -> DataFrame:
        """See :meth:`TermModel.with_term_ids`. The term itself is used as the ID."""
        matched = self._with_matches(
            df, cleaned_text, collect_list("term").alias("term_ids")
        )
        return matched.withColumn("term_ids", coalesce("term_ids", array()))

    def weight_table(self, spark: SparkSession) -> DataFrame:
        """See :meth:`TermModel.weight_table`."""
        return self.weights.select(col("term").alias("term_id"), "*")

    def digest(self) -> str:
        """See :meth:`TermModel.digest`."""
        row_hash = xxhash64("term", *sorted(self.intercepts)).cast("decimal(38, 0)")
        return str(self.weights.agg(F.sum(row_hash)).first()[0])


Model = TermModel | TableModel
