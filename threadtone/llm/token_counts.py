"""Exact token counting that skips the merge step for most of the text.

Before any document is read, the vocabulary is checked for strings that encode to exactly one token
on their own. Pre-tokens matching those strings count as 1; only the rest go through the model's
merges, once per batch of texts.

A ``tokenizers`` file defines its own pre-tokenizer. A SentencePiece model is also checked to ensure
that no piece spans a word and the spaces after it, so texts can safely be split at that boundary.
"""

import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from threadtone.llm.batches import split_batches_by_size
from threadtone.llm.columns import document_id_as_long, text_bytes

BATCH_BYTES = 8 * 2**20

# SentencePiece represents a space as U+2581.
_SPACE = "▁"
_CROSS_PRE_TOKEN_PATTERN = re.compile(f"[^{_SPACE}]{_SPACE}")

# Protobuf for ``normalizer_spec {add_dummy_prefix: false remove_extra_whitespaces: false}``.
# Appending it to a serialized model overrides those two settings.
_PRESERVE_WHITESPACE_PROTO = b"\x1a\x04\x18\x00\x20\x00"


def _pre_token_encoder(model: bytes) -> SentencePieceProcessor:
    """Create an encoder that preserves the whitespace of already normalized text."""
    return SentencePieceProcessor(model_proto=model + _PRESERVE_WHITESPACE_PROTO)


@dataclass(frozen=True)
class VerifiedTokenizer:
    """A serialized model, the pre-tokens that encode to one token, and its token counter class."""

    model: bytes
    whole_tokens: list[str]
    counter: Callable[[bytes, list[str]], Callable[[list[bytes]], np.ndarray]]


def load_verified_tokenizer(
    file_name: str, tokenizer_dir: str | None = None
) -> VerifiedTokenizer:
    """Load a SentencePiece ``.model`` or ``tokenizers`` ``.json`` and find single-token strings.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable. Only the calling
    process reads the file. Models with pieces that span words are rejected because their pre-tokens
    cannot be encoded independently. Models with BPE dropout are also rejected.
    """
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError("Name the folder of the tokenizer, or set TOKENIZER_DIR.")
    verify = {".model": _verify_sentencepiece_model, ".json": _verify_json_model}.get(
        Path(file_name).suffix
    )
    if not verify:
        raise ValueError(
            f"{file_name} is not a SentencePiece model or a tokenizers file."
        )
    return verify(Path(tokenizer_dir, file_name).read_bytes())


def _verify_sentencepiece_model(model: bytes) -> VerifiedTokenizer:
    encoder = _pre_token_encoder(model)
    pieces = encoder.id_to_piece(list(range(encoder.get_piece_size())))
    if cross_word_piece := next(filter(_CROSS_PRE_TOKEN_PATTERN.search, pieces), None):
        raise ValueError(f"The piece {cross_word_piece!r} spans two words.")
    encoded = encoder.encode(pieces, num_threads=1)
    whole_tokens = [
        piece
        for piece_id, piece in enumerate(pieces)
        if encoded[piece_id] == [piece_id]
    ]
    return VerifiedTokenizer(model, whole_tokens, TokenCounter)


def _verify_json_model(model: bytes) -> VerifiedTokenizer:
    tokenizer = Tokenizer.from_buffer(model)
    subword_model = tokenizer.model
    if getattr(subword_model, "dropout", None):
        raise ValueError("A tokenizer with dropout has no fixed counts.")
    suffix = getattr(subword_model, "end_of_word_suffix", None) or ""
    words = {
        token.removesuffix(suffix)
        for token in tokenizer.get_vocab(with_added_tokens=False)
    }
    whole_tokens = sorted(
        word for word in words if len(subword_model.tokenize(word)) == 1
    )
    return VerifiedTokenizer(model, whole_tokens, JsonTokenCounter)


def _pre_tokenize(normalized_texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each run of spaces and return the pre-tokens and per-text offsets."""
    joined = b"".join(normalized_texts)
    data, (first, second, third) = np.frombuffer(joined, np.uint8), _SPACE.encode()
    spaces = np.flatnonzero(
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    text_bounds = np.cumsum([0, *map(len, normalized_texts)])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = True
    is_boundary[spaces + 3] = False
    is_boundary[text_bounds] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = pa.py_buffer(boundaries), pa.py_buffer(joined)
    return pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, *buffers
    ), boundaries.searchsorted(text_bounds)


class TokenCounter:
    """Counts tokens in a batch of UTF-8 texts using a SentencePiece model."""

    def __init__(self, model: bytes, whole_tokens: list[str]):
        self._normalise = SentencePieceProcessor(model_proto=model).normalize
        self._encoder = _pre_token_encoder(model)
        self._whole_tokens = pa.array(whole_tokens, pa.large_string())

    def __call__(self, texts: list[bytes]) -> np.ndarray:
        normalized = [
            self._normalise(text.decode(errors="replace")).encode() for text in texts
        ]
        pre_tokens, offsets = _pre_tokenize(normalized)
        dict_encoded = pre_tokens.dictionary_encode()
        needs_merging = pc.invert(pc.is_in(dict_encoded.dictionary, self._whole_tokens))
        token_counts = np.ones(len(dict_encoded.dictionary), np.int64)
        if to_encode := dict_encoded.dictionary.filter(needs_merging).to_pylist():
            token_ids = self._encoder.encode(to_encode, num_threads=1)
            token_counts[np.asarray(needs_merging)] = [len(ids) for ids in token_ids]
        cumulative_counts = np.append(
            0, np.cumsum(token_counts[dict_encoded.indices.to_numpy()])
        )
        return np.diff(cumulative_counts[offsets])


class JsonTokenCounter:
    """Counts tokens in a batch of UTF-8 texts using a ``tokenizers`` JSON model."""

    def __init__(self, model: bytes, whole_tokens: list[str]):
        self._library = tokenizer = Tokenizer.from_buffer(model)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        variants = {*added_tokens, *map(self._normalise, added_tokens)}
        self._find_added = re.compile(
            "|".join(map(re.escape, variants)) or "(?!)"
        ).search
        self._whole_tokens = frozenset(whole_tokens)

    def __call__(self, texts: list[bytes]) -> np.ndarray:
        pre_tokenizer = self._library.pre_tokenizer
        subword_model = self._library.model
        whole_tokens = self._whole_tokens
        count_subwords = cache(lambda word: len(subword_model.tokenize(word)))

        def count_text_tokens(text: str) -> int:
            normalized = self._normalise(text)
            # Added tokens have their own splitting rules, so fully encode any text containing one.
            if (
                pre_tokenizer is None
                or self._find_added(text)
                or self._find_added(normalized)
            ):
                return len(self._library.encode(text, add_special_tokens=False))
            words = pre_tokenizer.pre_tokenize_str(normalized)
            return sum(
                1 if word in whole_tokens else count_subwords(word) for word, _ in words
            )

        return np.array(
            [count_text_tokens(text.decode(errors="replace")) for text in texts],
            np.int64,
        )


def count_tokens(documents: DataFrame, tokenizer: VerifiedTokenizer) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes`` and ``n_tokens``, excluding BOS and EOS tokens.

    Counts match encoding each text in full, without truncation or padding. A literal special token
    in the text is treated as ordinary text by SentencePiece and as one token by ``tokenizers``.
    Null and empty texts count as 0. Null ids and duplicate rows are counted normally, and empty
    input returns no rows. No shuffle is required.
    """
    sc = documents.sparkSession.sparkContext
    tokenizer_broadcast = sc.broadcast((tokenizer.model, tokenizer.whole_tokens))
    make_counter = tokenizer.counter

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counter = make_counter(*tokenizer_broadcast.value)
        for batch in split_batches_by_size(batches, BATCH_BYTES):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "n_tokens": counter(batch["text"].to_pylist()),
                }
            )

    texts = documents.select(document_id_as_long(), text_bytes().alias("text"))
    return texts.mapInArrow(
        count_partition_tokens, "doc_id long, n_bytes long, n_tokens long"
    )
