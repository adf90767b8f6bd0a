"""Feature vocabulary selection and text vectorization."""

from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, asc, col, desc, lit, pmod, xxhash64

from threadtone.functions.term_batches import to_binary_vectors, get_vocabulary_indices
from threadtone.functions.text import MAX_N
from threadtone.operators.ranking import top, top_per_group

MIN_DOC_COUNT = 10
MAX_TERMS = 2**18

_NUM_SHARDS = 64


def select_top_terms(
    counts: DataFrame, min_doc_count: int = MIN_DOC_COUNT, max_terms: int = MAX_TERMS
) -> DataFrame:
    """Select the most frequent terms in at least ``min_doc_count`` rows and add ``term_index``.

    ``counts`` is the output of ``term_counts``. Ties are broken by ascending term, so the indices
    are deterministic. Each of a fixed number of shards is first limited to ``max_terms``, which
    bounds the size of the final merge.
    """
    sort_keys = [desc("term_count"), asc("term")]
    frequent_terms = counts.where(col("doc_count") >= min_doc_count)
    shard = pmod(xxhash64("term"), lit(_NUM_SHARDS))
    top_terms = top(
        top_per_group(frequent_terms, [shard], max_terms, sort_keys),
        max_terms,
        sort_keys,
    )
    return top_terms.select(*counts.columns, (col("place") - 1).alias("term_index"))


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """Terms in index order, capped at ``MAX_TERMS`` so they are safe to broadcast."""

    terms: pa.Array
    max_n: int = MAX_N

    def __post_init__(self):
        if len(self.terms) > MAX_TERMS:
            raise ValueError(f"A vocabulary holds at most {MAX_TERMS} terms.")

    def __len__(self) -> int:
        return len(self.terms)

    @classmethod
    def from_table(cls, table: DataFrame, max_n: int = MAX_N) -> "Vocabulary":
        """Build a vocabulary from the output of :func:`select_top_terms`."""
        rows = table.select("term", "term_index").limit(MAX_TERMS + 1).toArrow()
        return cls(rows.sort_by("term_index")["term"].combine_chunks(), max_n)

    @cached_property
    def shared(self) -> Broadcast:
        """Broadcast variable holding ``(terms, max_n)``, sent to each executor once."""
        return SparkSession.active().sparkContext.broadcast((self.terms, self.max_n))

    def indices(self, cleaned_text: Column) -> Column:
        """Return the sorted indices of the distinct vocabulary terms in ``cleaned_text``."""
        broadcast_vocab = self.shared

        @arrow_udf("array<int>")
        def term_indices(texts: pa.Array) -> pa.Array:
            return get_vocabulary_indices(texts, *broadcast_vocab.value)

        return term_indices(cleaned_text)

    def vectors(self, cleaned_text: Column) -> Column:
        """Encode ``cleaned_text`` as a sparse Spark ML vector with 1 for each term it contains."""
        broadcast_vocab, size = self.shared, len(self)

        @arrow_udf(VectorUDT())
        def term_vectors(texts: pa.Array) -> pa.Array:
            return to_binary_vectors(
                get_vocabulary_indices(texts, *broadcast_vocab.value), size
            )

        return term_vectors(cleaned_text)
