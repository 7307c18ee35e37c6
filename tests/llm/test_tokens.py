"""Tests comparing token counts and byte-level BPE with reference libraries run on full texts."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stowline.llm.byte_bpe import ByteBpe, encode_text, read_encoding
from stowline.llm.queries import resolve_tokenizer_file
from stowline.llm.token_counts import count_tokens, encode_in_chunks
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, prose
from tests.tables import to_multiset

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    " ",
    "\x1c",
    "'",
    "'ll",
    "s",
    "the",
    "1",
    "!",
    "。",
    "東",
    "🙂",
    "<|endoftext|>",
]
tricky_texts = st.lists(
    st.sampled_from([*TEXT_FRAGMENTS, "a" * 90, " " * 70]), min_size=20, max_size=150
).map("".join)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def vocabulary(request):
    return resolve_tokenizer_file(request.param)


@pytest.fixture(scope="module")
def tokenizer(vocabulary):
    return Tokenizer.from_file(vocabulary)


@pytest.fixture(scope="module")
def encoding():
    return read_encoding(resolve_tokenizer_file("byte_bpe_50k.tiktoken"))


def varied_rows():
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        prose(rng, 30_000),
        "z" * 50_000,
        "東京。" * 12_000,
        "a" + " " * 40_000 + "b",
    ]
    texts += ["".join(rng.choices(TEXT_FRAGMENTS, k=60)) for _ in range(300)]
    return [*enumerate(texts), (None, "twice"), (None, "twice")]


@settings(max_examples=300)
@given(text=tricky_texts, chunk=st.integers(60, 200), overlap=st.integers(1, 59))
def test_encode_in_chunks_matches_full_text_encoding(tokenizer, text, chunk, overlap):
    expected_ids = tokenizer.encode(text, add_special_tokens=False).ids
    assert encode_in_chunks(tokenizer, text, chunk, overlap).tolist() == expected_ids


def test_chunk_size_grows_only_without_shared_token_boundary(tokenizer):
    class TokenizerSpy:
        get_added_tokens_decoder = tokenizer.get_added_tokens_decoder
        sizes = []

        def encode(self, text, **options):
            self.sizes.append(len(text))
            return tokenizer.encode(text, **options)

    text = prose(random.Random(1), 3000)
    encode_in_chunks(TokenizerSpy(), text, 1000, 100)
    assert max(TokenizerSpy.sizes) == 1000
    encode_in_chunks(TokenizerSpy(), text + "q" * 3000 + text, 1000, 100)
    assert 3000 < max(TokenizerSpy.sizes) < 10_000


def test_token_counts_match_reference_tokenizer(spark, vocabulary, tokenizer):
    rows = varied_rows()
    expected = [
        (doc_id, len(tokenizer.encode(text or "", add_special_tokens=False)))
        for doc_id, text in rows
    ]
    assert to_multiset(
        count_tokens(create_documents_df(spark, rows), vocabulary).drop("text")
    ) == to_multiset(expected)


@settings(max_examples=500)
@given(text=tricky_texts, piece=st.integers(1, 40))
def test_encode_text_matches_full_text_encoding(encoding, text, piece):
    assert encode_text(encoding, text, piece).tolist() == encoding.encode_ordinary(text)


def test_encodes_whitespace_run_too_long_for_tiktoken(encoding):
    text = "a" + " " * 1_200_000 + "b"
    assert encode_text(encoding, text, 16_384).tolist() == [64, *[220] * 1_199_999, 275]


def test_token_ids_match_tiktoken_and_round_trip(spark, encoding):
    rows = varied_rows()
    bpe = ByteBpe(spark, resolve_tokenizer_file("byte_bpe_50k.tiktoken"))
    expected = [
        (doc_id, encoding.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert to_multiset(
        bpe.decode(bpe.encode(create_documents_df(spark, rows))).drop("text")
    ) == to_multiset(expected)


def test_decoding_keeps_partial_characters_and_skips_nulls(spark, encoding):
    partial_char_ids = encoding.encode_ordinary("🙂")[:1]
    token_ids_df = spark.createDataFrame(
        [(partial_char_ids,), (None,), ([64, None, 65],)], "token_ids array<int>"
    )
    decoded_df = ByteBpe(spark, resolve_tokenizer_file("byte_bpe_50k.tiktoken")).decode(
        token_ids_df
    )
    assert to_multiset(decoded_df.select("decoded")) == to_multiset(
        [(b"\xf0\x9f",), (b"",), (b"ab",)]
    )
