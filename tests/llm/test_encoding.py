"""Test that fragment-based encoding produces the same token IDs as the underlying tokenizer."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from gridledger.llm.encoding import Encoder, tokenizer_path
from gridledger.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tests.llm.brute_force import encode_text

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x1c\x85\xa0 ᠎    　",
    *"ab.,'s1éΣİ漢\N{COMBINING ACUTE ACCENT}\N{GRINNING FACE}\x00\x7f",
    "'ll",
    "<|endoftext|>",
]
TEXTS_STRATEGY = st.lists(
    st.none()
    | st.text()
    | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join),
    max_size=8,
)


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, WORD_TOKENIZER])
def file_and_encoder(request) -> tuple[str, Encoder]:
    path = tokenizer_path(request.param)
    return path, Encoder(Tokenizer.from_file(path))


@settings(max_examples=400)
@given(texts=TEXTS_STRATEGY)
def test_token_ids_match_reference_tokenizer(file_and_encoder, texts):
    path, encoder = file_and_encoder
    assert encoder.cuts_texts
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == [
        encode_text(path, text) for text in texts
    ]


def test_falls_back_to_whole_texts_for_unsupported_pre_tokenizer(byte_tokenizer):
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = Encoder(tokenizer)
    text = "one, two.\nthree"
    assert not encoder.cuts_texts
    assert encoder.encode(pa.array([text])).to_pylist() == [tokenizer.encode(text).ids]
