"""A Brown class-based bigram language model for scoring documents by perplexity.

P(word | previous word) = P(class | previous class) * P(word | class). Exchange clustering assigns
each training word a class based on its contexts. It is initialized by clustering *units*: the most
frequent words individually, and the remaining words bucketed by suffix. An out-of-vocabulary word
gets the class that best fits the contexts of the singleton words in its suffix bucket.

All unigrams and bigrams in the training text are counted. The vocabulary grows with the corpus, so
it stays distributed: its size-limited head is broadcast to the tasks that scan the texts, and tail
words get their counts and classes through a join, with salting for hot keys.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sha2,
    struct,
    when,
)

from threadtone.llm.batches import ArrayCodec, split_batches_by_size, runs
from threadtone.llm.columns import document_id_as_long, text_or_empty
from threadtone.llm.tables import write_staging_table
from threadtone.llm.word_classes import (
    ClassProbabilities,
    estimate_class_probabilities,
    exchange_classes,
    assign_unknown_classes,
)
from threadtone.llm.word_exchange import exchange_words
from threadtone.operators.joins import skew_join

# Words are never empty, so the end token cannot collide with one.
END_TOKEN = ""

# Tokenization uses about 15x the memory of the text.
_BATCH_BYTES = 3 * 2**20
_MAX_HEAD_WORD_BYTES = 64
# Tasks flush their 32-bit counts after this many tokens to prevent overflow.
_MAX_COUNT = 2**31
# A token's provisional class from the head lookup, and its 1-based index in ``other_words``.
_TOKEN_DTYPE = np.dtype([("class", "<u2"), ("other", "<u4")])


@dataclass(frozen=True)
class ClassModelSettings:
    """Settings for clustering words into ``n_classes`` classes in up to ``max_sweeps`` sweeps.

    Initial classes come from ``frequent_words`` words and ``n_endings`` suffix buckets. Each pair
    of these units takes 4 bytes in a counting task and 8 during clustering. ``head_words`` limits
    the broadcast part of the vocabulary and does not affect scores. To limit its size in bytes too,
    words over 64 bytes are excluded from it and initialized by suffix, regardless of frequency.
    """

    n_classes: int = 64
    frequent_words: int = 2048
    n_endings: int = 1024
    max_sweeps: int = 5
    head_words: int = 2**18

    def __post_init__(self) -> None:
        if (
            self.n_classes < 2
            or self.n_endings < 1
            or self.head_words < self.frequent_words
        ):
            raise ValueError(
                "Give two classes, one ending, and a head with all frequent words."
            )

    @property
    def first_ending(self) -> int:
        """The unit index of suffix bucket 0, which follows the end token and the frequent words."""
        return 1 + self.frequent_words

    @property
    def n_units(self) -> int:
        """The total number of units."""
        return self.first_ending + self.n_endings


@dataclass(frozen=True)
class ClassModel:
    """A trained class-based bigram model.

    ``vocabulary`` contains every training ``word`` with its ``count`` and ``class``.
    ``head`` has the same columns and contains the end token followed by the most frequent words.
    ``ending_classes`` maps each suffix bucket to the class used for out-of-vocabulary words.
    """

    settings: ClassModelSettings
    vocabulary: DataFrame
    n_tokens: int
    n_distinct: int
    head: pa.Table
    ending_classes: np.ndarray
    probabilities: ClassProbabilities


class _TokenBatch(NamedTuple):
    """The distinct ``words`` of a batch, with each token's dictionary code and row index."""

    words: pa.Array
    codes: np.ndarray
    rows: np.ndarray


def _tokenize(texts: pa.Array) -> _TokenBatch:
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    # A trailing space makes the split emit the empty end token; an empty text already yields one.
    terminated = pc.if_else(
        pc.equal(trimmed, ""),
        END_TOKEN,
        pc.binary_join_element_wise(trimmed, END_TOKEN, " "),
    )
    token_lists = pc.ascii_split_whitespace(terminated)
    encoded = token_lists.flatten().dictionary_encode()
    rows = pc.list_parent_indices(token_lists).to_numpy()
    return _TokenBatch(encoded.dictionary, encoded.indices.to_numpy(), rows)


def _dictionary_encode_tokens(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.DictionaryArray]:
    for batch in split_batches_by_size(batches, _BATCH_BYTES):
        tokens = _tokenize(batch["text"])
        yield pa.DictionaryArray.from_arrays(tokens.codes, tokens.words)


def hash_word_suffixes(words: pa.Array, n_buckets: int) -> np.ndarray:
    """Assign each word to a bucket by hashing its last two bytes."""
    padded = pc.binary_join_element_wise(b"  ", words.cast(pa.binary()), b"")
    suffixes = pc.binary_slice(padded, -2, 2**31 - 1).cast(pa.binary(2))
    suffix_codes = np.frombuffer(suffixes.buffers()[1], "<u2", len(words)).astype(
        np.int64
    )
    return (suffix_codes * 2654435761 % 2**32 * n_buckets) >> 32


def _get_head_indices(words: pa.Array, head: pa.Table) -> np.ndarray:
    """Return the row index of each word in ``head``, or -1 if it is missing."""
    return pc.index_in(words, head["word"]).fill_null(-1).to_numpy()


def _map_words_to_units(
    words: pa.Array, frequent_words: pa.Table, settings: ClassModelSettings
) -> np.ndarray:
    head_indices = _get_head_indices(words, frequent_words)
    suffix_units = settings.first_ending + hash_word_suffixes(words, settings.n_endings)
    return np.where(head_indices >= 0, head_indices, suffix_units)


def _build_vocabulary(texts: DataFrame) -> DataFrame:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, _BATCH_BYTES):
            tokens = _tokenize(batch["text"])
            yield pa.record_batch(
                {"word": tokens.words, "count": np.bincount(tokens.codes)}
            )

    partial_counts = texts.mapInArrow(count_words, "word string, count long")
    return write_staging_table(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "vocabulary"
    )


def _build_head_vocabulary(
    vocabulary: DataFrame, n_tokens: int, n_texts: int, n_words: int
) -> pa.Table:
    # At most 2^24 words can be this frequent, which bounds the sort input for any corpus size.
    is_eligible = octet_length("word").between(1, _MAX_HEAD_WORD_BYTES)
    is_eligible &= col("count") > n_tokens // 2**24
    top_words = (
        vocabulary.where(is_eligible).orderBy(desc("count"), "word").limit(n_words)
    )
    words = top_words.toArrow()
    end_token_row = pa.Table.from_pylist(
        [{"word": END_TOKEN, "count": n_texts, "class": 0}], words.schema
    )
    return pa.concat_tables([end_token_row, words]).combine_chunks()


def _pack_bigram_counts(counts: np.ndarray) -> pa.RecordBatch:
    codec = ArrayCodec()
    units = np.flatnonzero(counts.any(axis=1))
    successor_counts = [codec.pack(counts[unit], np.int64) for unit in units]
    return pa.record_batch({"unit": units, "followers": successor_counts})


def _sum_bigram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codec, total = ArrayCodec(), 0
    for batch in batches:
        unit = batch["unit"][:1]
        total = sum(
            (codec.unpack(packed, np.int64) for packed in batch["followers"]), total
        )
    yield pa.record_batch({"unit": unit, "followers": [codec.pack(total, np.int64)]})


def _count_unit_bigrams(
    texts: DataFrame, frequent_words: pa.Table, settings: ClassModelSettings
) -> np.ndarray:
    """Count how often each unit (rows) is followed by each unit (columns) across ``texts``."""
    n_units = settings.n_units
    schema = "unit long, followers binary"

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((n_units, n_units), np.uint32)
        n_counted = 0
        for batch in split_batches_by_size(batches, _BATCH_BYTES):
            if n_counted > _MAX_COUNT:
                yield _pack_bigram_counts(counts)
                counts[:], n_counted = 0, 0
            tokens = _tokenize(batch["text"])
            units = _map_words_to_units(tokens.words, frequent_words, settings)[
                tokens.codes
            ]
            np.add.at(
                counts.reshape(-1), np.roll(units, 1) * n_units + units, np.uint32(1)
            )
            n_counted += len(units)
        if n_counted:
            yield _pack_bigram_counts(counts)

    partial_counts = texts.mapInArrow(count_bigrams, schema)
    merged_counts = (
        partial_counts.groupBy("unit")
        .applyInArrow(_sum_bigram_counts, schema)
        .toArrow()
    )
    bigram_counts = np.zeros((n_units, n_units))
    codec = ArrayCodec()
    for unit, packed in zip(
        merged_counts["unit"].to_pylist(), merged_counts["followers"]
    ):
        bigram_counts[unit] = codec.unpack(packed, np.int64)
    return bigram_counts


def train_class_model(
    documents: DataFrame, settings: ClassModelSettings = ClassModelSettings()
) -> ClassModel:
    """Train a class-based bigram model on the ``text`` column.

    Each text is ASCII-lowercased, split on ASCII whitespace and terminated with the end token.
    Null text is treated as empty, and duplicate rows are all counted. For empty input, the counts
    are 0 and the probabilities are those of a model trained on a single empty text.
    """
    texts = documents.select(text_or_empty().alias("text"))
    vocabulary = _build_vocabulary(texts)
    n_end_tokens = F.sum(when(col("word") == END_TOKEN, col("count"))).alias("n_ends")
    totals = vocabulary.agg(count("*"), F.sum("count"), n_end_tokens).first()
    n_distinct, n_tokens, n_texts = (total or 0 for total in totals)

    n_classes = settings.n_classes
    max_sweeps = settings.max_sweeps
    frequent_words = _build_head_vocabulary(
        vocabulary, n_tokens, n_texts, settings.frequent_words
    )
    unit_classes = exchange_classes(
        _count_unit_bigrams(texts, frequent_words, settings), n_classes, max_sweeps
    )

    @arrow_udf("long")
    def get_initial_class(words: pa.Array) -> pa.Array:
        return pa.array(
            unit_classes[_map_words_to_units(words, frequent_words, settings)]
        )

    @arrow_udf("long")
    def get_suffix_bucket(words: pa.Array) -> pa.Array:
        return pa.array(hash_word_suffixes(words, settings.n_endings))

    singleton_bucket = when(col("count") == 1, get_suffix_bucket("word"))
    initial_vocabulary = vocabulary.withColumns(
        {"class": get_initial_class("word"), "pool": singleton_bucket}
    )
    clustered_vocabulary, class_bigrams, singleton_contexts = exchange_words(
        texts,
        _dictionary_encode_tokens,
        initial_vocabulary,
        n_tokens,
        n_classes,
        settings.n_endings,
        max_sweeps,
    )
    class_sizes = np.zeros(n_classes)
    for class_id, n_known in clustered_vocabulary.groupBy("class").count().collect():
        class_sizes[class_id] = n_known
    if not n_texts:
        class_bigrams[0, 0] = class_sizes[0] = 1

    def estimate(suffix_classes: np.ndarray) -> ClassProbabilities:
        """Estimate probabilities, adding one unknown word to the class of each suffix bucket."""
        n_unknown = np.bincount(suffix_classes, minlength=n_classes)
        return estimate_class_probabilities(
            class_bigrams, np.arange(n_classes), class_sizes + n_unknown
        )

    suffix_classes = unit_classes[settings.first_ending :]
    suffix_classes = assign_unknown_classes(
        estimate(suffix_classes), suffix_classes, singleton_contexts
    )
    head = _build_head_vocabulary(
        clustered_vocabulary, n_tokens, n_texts, settings.head_words
    )
    return ClassModel(
        settings,
        clustered_vocabulary,
        n_tokens,
        n_distinct,
        head,
        suffix_classes,
        estimate(suffix_classes),
    )


def _look_up_head(documents: DataFrame, model: ClassModel) -> DataFrame:
    """Encode each text's ``tokens`` using only the head; count tail words in ``other_words``."""
    broadcast_head = documents.sparkSession.sparkContext.broadcast(model.head)
    suffix_classes = model.ending_classes

    def look_up_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, head = ArrayCodec(), broadcast_head.value
        for batch in split_batches_by_size(batches, _BATCH_BYTES):
            words, codes, rows = _tokenize(batch["text"])
            head_indices = _get_head_indices(words, head)
            in_head = head_indices >= 0
            fallback_classes = suffix_classes[
                hash_word_suffixes(words, len(suffix_classes))
            ]
            class_ids = np.where(
                in_head, head["class"].to_numpy()[head_indices], fallback_classes
            )
            counts = np.where(in_head, head["count"].to_numpy()[head_indices], 0)

            is_tail = ~in_head[codes]
            row_word_keys = (rows * len(words) + codes)[is_tail]
            row_word_keys, inverse, tail_counts = np.unique(
                row_word_keys, return_inverse=True, return_counts=True
            )
            offsets = row_word_keys.searchsorted(
                np.arange(len(batch) + 1) * len(words)
            ).astype(np.int32)
            tail_words = words.take(row_word_keys % len(words))
            tail_entries = pa.StructArray.from_arrays(
                [tail_words, tail_counts], ["word", "n"]
            )
            tokens, n_tokens = np.zeros(len(codes), _TOKEN_DTYPE), np.bincount(rows)
            tokens["class"] = class_ids[codes]
            tokens["other"][is_tail] = 1 + inverse - offsets[rows[is_tail]]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": n_tokens,
                    "n_known": np.bincount(
                        rows[counts[codes] > 0], minlength=len(batch)
                    ),
                    "log_counts": np.bincount(rows, np.log10(counts + 1)[codes]),
                    "tokens": [
                        codec.pack(tokens[row_slice], _TOKEN_DTYPE)
                        for _, row_slice in runs(rows)
                    ],
                    "other_words": pa.ListArray.from_arrays(offsets, tail_entries),
                }
            )

    schema = """doc_id long, n_tokens long, n_known long, log_counts double, tokens binary,
        other_words array<struct<word: string, n: long>>"""
    texts = documents.select(document_id_as_long(), text_or_empty().alias("text"))
    return texts.mapInArrow(look_up_tokens, schema)


def _word_key() -> Column:
    """Return a bounded-size join key for ``word``.

    Long words are hashed and prefixed with a space, so the key cannot collide with a real word.
    """
    is_short = octet_length("word") <= _MAX_HEAD_WORD_BYTES
    return when(is_short, col("word")).otherwise(concat(lit(" "), sha2("word", 256)))


def join_word_counts(occurrences: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Inner join ``occurrences`` to the vocabulary, replacing each ``word`` with its ``count``.

    A tail word can still appear in most texts: it may be too long for the head, or common only in
    the texts being scored. These hot keys are salted to avoid skew.
    """
    occurrences, vocabulary = (
        df.withColumn("word", _word_key()) for df in (occurrences, vocabulary)
    )
    return skew_join(occurrences, vocabulary, "word", left_keys=occurrences).drop(
        "word"
    )


def _compute_score_corrections(
    head_scores: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Return the in-vocabulary tail words of each ``row`` and their log10 score contribution."""
    occurrences = head_scores.select(
        "row", posexplode("other_words").alias("other", "use")
    )
    known_words = join_word_counts(
        occurrences.select("row", "other", "use.*"), vocabulary
    )
    return known_words.groupBy("row").agg(
        F.sum("n").alias("n_found"),
        F.sum(col("n") * log10(col("count") + 1)).alias("gain"),
        collect_list(struct("other", "class")).alias("found"),
    )


def _class_score(probabilities: ClassProbabilities) -> Column:
    """Compute the class-dependent score of ``tokens``, applying class overrides from ``found``."""

    @arrow_udf("double")
    def compute_class_score(
        packed_tokens: pa.Array, tail_matches: pa.Array
    ) -> pa.Array:
        codec, scores = ArrayCodec(), []
        tail_indices, tail_classes = (
            field.to_numpy() for field in tail_matches.flatten().flatten()
        )
        ends = np.cumsum(tail_matches.value_lengths().fill_null(0).to_numpy())
        for packed, start, end in zip(packed_tokens, [0, *ends], ends):
            tokens = codec.unpack(packed, _TOKEN_DTYPE)
            overrides = np.full(len(tokens) + 1, -1)
            overrides[1 + tail_indices[start:end]] = tail_classes[start:end]
            overrides = overrides[tokens["other"]]
            class_ids = np.where(overrides < 0, tokens["class"], overrides)
            transitions = probabilities.transitions[
                np.append(0, class_ids[:-1]), class_ids
            ]
            scores.append(np.log10(transitions / probabilities.totals[class_ids]).sum())
        return pa.array(scores, pa.float64())

    return compute_class_score("tokens", "found")


def score_documents(documents: DataFrame, model: ClassModel) -> DataFrame:
    """Score each document with ``model``.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.
    ``score`` is the log10 probability of the text including its end token, and ``perplexity`` is
    the inverse probability per token. ``base_score`` is a baseline score from a unigram model of
    the training text with add-one smoothing. ``n_known`` counts the in-vocabulary tokens.

    Null or blank text is scored as just the end token. Null IDs and duplicate rows are scored
    normally, and empty input returns no rows.
    """
    with_row_ids = _look_up_head(documents, model).withColumn(
        "row", monotonically_increasing_id()
    )
    head_scores = write_staging_table(with_row_ids, "head-scores")
    corrected = head_scores.join(
        _compute_score_corrections(head_scores, model.vocabulary), "row", "left"
    )
    n_tokens = col("n_tokens")
    gain = coalesce("gain", lit(0.0))
    log_total = float(np.log10(model.n_tokens + model.n_distinct + 1))
    return corrected.select(
        "doc_id",
        n_tokens,
        (col("n_known") + coalesce("n_found", lit(0))).alias("n_known"),
        (col("log_counts") + gain - n_tokens * log_total).alias("base_score"),
        (col("log_counts") + gain + _class_score(model.probabilities)).alias("score"),
    ).withColumn("perplexity", F.pow(10.0, -col("score") / n_tokens))
