import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from airledger.llm.queries import default_tokenizer, token_counts
from airledger.llm.token_counts import count_tokens
from airledger.llm.tokenizing import create_encoder
from tests.llm.support import make_edge_case_rows, generate_text, read_sample_rows
from tests.support import sort_nulls_first, to_sorted_tuples

FRAGMENTS = [*" \n\t\r\x0b\x1c \u0085 　'.,<|>1aZsé漢😀", "'ll", "  ", "<|endoftext|>"]


def count(tokenizer, text):
    return len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pretoken_encoding_matches_full_text_encoding(name):
    tokenizer_json = (
        Path(default_tokenizer()).with_name(name).read_text(encoding="utf-8")
    )
    encoder = create_encoder(tokenizer_json)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=600, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
        )
    )
    def check_token_ids(texts):
        ids, offsets = encoder.token_ids(pa.array(texts))
        actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
        assert actual == [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]

    check_token_ids()


def test_rejects_tokenizer_that_cannot_encode_splits_independently():
    unsupported_tokenizer = Tokenizer.from_file(default_tokenizer())
    unsupported_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True
    )
    with pytest.raises(ValueError, match="independently"):
        create_encoder(unsupported_tokenizer.to_str()).check_cuts()


@pytest.mark.parametrize("common_size", [0, 50, 500_000])
def test_counts_match_reference_tokenizer_for_any_broadcast_size(
    corpus, tokenizer, common_size
):
    rows = [
        *make_edge_case_rows(),
        (1, "a\n\n<|endoftext|>  b"),
        *((k, generate_text(k, 40, 30)) for k in range(2, 9)),
    ]
    expected = sort_nulls_first(
        (doc_id, len((text or "").encode()), count(tokenizer, text))
        for doc_id, text in rows
    )
    assert (
        to_sorted_tuples(count_tokens(corpus(rows), default_tokenizer(), common_size))
        == expected
    )


def test_sentencepiece_counts_match_reference_tokenizer(corpus):
    model_path = str(Path(default_tokenizer()).with_name("piece_bpe_32k.model"))
    reference_tokenizer = SentencePieceProcessor(model_file=model_path)
    rng = random.Random(1)
    fragments = [*FRAGMENTS, "\N{LOWER ONE EIGHTH BLOCK}", "<s>", " the"]
    rows = [
        *make_edge_case_rows(),
        *((k, "".join(rng.choices(fragments, k=k % 20))) for k in range(2_000)),
    ]
    expected = sort_nulls_first(
        (doc_id, len(reference_tokenizer.encode(text or ""))) for doc_id, text in rows
    )
    assert (
        to_sorted_tuples(count_tokens(corpus(rows), model_path), "doc_id", "n_tokens")
        == expected
    )


def test_handles_empty_corpus_and_null_text(corpus):
    assert count_tokens(corpus([]), default_tokenizer()).count() == 0
    assert to_sorted_tuples(count_tokens(corpus([(1, None)]), default_tokenizer())) == [
        (1, 0, 0)
    ]


def test_query_matches_reference_counts_on_sample_data(spark, sample, tokenizer):
    counts = [
        (doc_id, count(tokenizer, text))
        for doc_id, text in read_sample_rows("documents", "doc_id", "text")
    ]
    expected = sort_nulls_first(
        (doc_id, n_tokens, n_tokens > 1024) for doc_id, n_tokens in counts
    )
    assert (
        to_sorted_tuples(
            token_counts(spark, sample), "doc_id", "n_tokens", "over_limit"
        )
        == expected
    )
