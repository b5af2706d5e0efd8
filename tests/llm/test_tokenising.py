"""Tests that word-by-word tokenisation produces the same token IDs as encoding the full text."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crosswave.errors import InputError
from crosswave.llm import tokenising
from crosswave.llm.tokenising import CachingEncoder, get_encoder, read_tokenizer
from tests.llm.brute_force import encode_text, tokenizer

DEFINITION = tokenizer().to_str()
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u2003\u3000",
    *"aé7'.,中ア😀",
    "  ",
    " the",
    "'s",
    "\n\n",
    "<|endoftext|>",
]


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_mixed_whitespace_and_scripts_match_full_text_encoding(texts):
    actual = get_encoder(DEFINITION).encode(
        pa.array(["cut off", *texts], pa.string())[1:], 1
    )
    assert [ids.tolist() for ids in actual] == [encode_text(text, 1) for text in texts]


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenising, "REMEMBERED_BYTES", 10)
    for text in ("one two", "two three one"):
        assert get_encoder(DEFINITION).encode(pa.array([text]), 7)[
            0
        ].tolist() == encode_text(text, 7)


def test_invalid_utf8_decodes_to_replacement_characters():
    # Deliberately corrupted text.
    [ids] = CachingEncoder(DEFINITION).encode(
        pa.array([b"one \xff two\xc3 three"]).view(pa.string()), 1
    )
    assert ids.tolist() == encode_text("one \ufffd two\ufffd three", 1)


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    other_tokenizer = tokenizer("word_bpe_49k.json")
    text = "Two  WORDS\nand more"
    [ids] = CachingEncoder(other_tokenizer.to_str()).encode(pa.array([text]), 0)
    assert ids.tolist() == [
        *other_tokenizer.encode(text, add_special_tokens=False).ids,
        0,
    ]


def test_missing_tokenizer_raises_descriptive_error(spark, tmp_path, monkeypatch):
    with pytest.raises(InputError, match="tokenizer not found"):
        read_tokenizer(spark, str(tmp_path / "none.json"))
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(InputError, match="TOKENIZER_DIR"):
        read_tokenizer(spark)
