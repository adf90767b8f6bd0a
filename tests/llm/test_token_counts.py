import random

import pytest
from hypothesis import given, settings, strategies
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows
from threadtone.llm.token_counts import (
    TokenCounter,
    count_tokens,
    load_verified_tokenizer,
)

TEXT_FRAGMENTS = [
    " ",
    " ",
    "    ",
    "▁",
    "\n",
    "\t",
    *"the ing Zq é 中 🙂 7 <s> <0x0A>".split(),
]


@pytest.fixture(scope="module")
def tokenizer():
    return load_verified_tokenizer("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(tokenizer):
    return SentencePieceProcessor(model_proto=tokenizer.model)


@pytest.fixture(scope="module")
def counter(tokenizer):
    return TokenCounter(tokenizer.model, tokenizer.whole_tokens)


def test_whole_tokens_exclude_special_and_byte_tokens(tokenizer):
    whole_tokens = set(tokenizer.whole_tokens)
    assert {"▁the", "▁▁▁▁", "ing"} <= whole_tokens
    assert not {"<s>", "</s>", "<unk>", "<0x0A>"} & whole_tokens


@settings(max_examples=300, deadline=None, database=None)
@given(
    strategies.lists(
        strategies.text()
        | strategies.lists(strategies.sampled_from(TEXT_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_batch_counts_match_sentencepiece(counter, library, texts):
    expected = [len(library.encode(text)) for text in texts]
    assert counter([text.encode() for text in texts]).tolist() == expected


def test_handles_edge_cases_and_empty_input(spark, tokenizer, library):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 100_000), " " * 1000]
    rows = [*enumerate(texts), (None, "the end"), (None, "the end")]
    expected = [
        (doc_id, len((t or "").encode()), len(library.encode(t or "")))
        for doc_id, t in rows
    ]
    assert_same_rows(
        count_tokens(documents(spark, rows), tokenizer).collect(), expected
    )
    assert count_tokens(documents(spark, []), tokenizer).collect() == []


@pytest.mark.parametrize("file_name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_json_tokenizer_counts_match_hugging_face(spark, file_name):
    verified_tokenizer = load_verified_tokenizer(file_name)
    rng = random.Random(0)
    assert "the" in verified_tokenizer.whole_tokens
    fragments = [
        *TEXT_FRAGMENTS,
        "'s",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
        "e\u0301",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(2000)]
    texts += [*EDGE_CASE_TEXTS, generate_text(0, 20_000)]
    encode = Tokenizer.from_buffer(verified_tokenizer.model).encode
    expected = [len(encode(text or "", add_special_tokens=False)) for text in texts]
    rows = sorted(count_tokens(documents(spark, texts), verified_tokenizer).collect())
    assert [row.n_tokens for row in rows] == expected


def test_rejects_unsupported_tokenizer_format():
    with pytest.raises(ValueError, match="not a SentencePiece model"):
        load_verified_tokenizer("byte_bpe_50k.tiktoken")
