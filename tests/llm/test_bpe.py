"""Test chunked BPE encoding (tree concatenation) against ``tokenizers`` run on the full text."""

from __future__ import annotations

from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import assert_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, make_dataframe
from tillhouse.llm import bpe

# Synthetic fragments whose encoding changes when a chunk boundary falls inside or next to them.
EDGE_CASE_FRAGMENTS = [
    *"'sa1!é😀漢 \n\xa0",
    "'re",
    "  ",
    "\n\n",
    "the",
    "====",
    "<|endoftext|>",
    "<|",
    "\0",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.default_tokenizer())


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary(Path(bpe.default_tokenizer()).read_text(encoding="utf-8"))


def encode_in_chunks(
    vocabulary: bpe.Vocabulary, text: str, leaf_bytes: int
) -> list[int]:
    encoded_chunks = [
        vocabulary.encode(chunk) for chunk in bpe.split_into_chunks(text, leaf_bytes)
    ]
    return vocabulary.concatenate(encoded_chunks).tolist()


@settings(deadline=None, max_examples=300)
@given(
    runs=st.lists(
        st.tuples(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=5),
            st.integers(1, 150),
        )
    ),
    leaf_bytes=st.integers(5, 900),
)
def test_chunked_encoding_matches_full_text_encoding(
    vocabulary, library, runs, leaf_bytes
):
    text = "".join("".join(fragments) * repeats for fragments, repeats in runs)
    assert encode_in_chunks(vocabulary, text, leaf_bytes) == library.encode(text).ids


@pytest.mark.parametrize("unit", ["a", "0", "=", "\n", "ab"])
def test_window_expands_when_chunk_boundary_shifts_later_tokens(
    vocabulary, library, unit
):
    text = "x " + unit * 40_001
    assert encode_in_chunks(vocabulary, text, 5000) == library.encode(text).ids


def test_encodes_very_long_whitespace_run(vocabulary, library):
    text = " " * 1_100_000 + "x"
    assert vocabulary.encode(text).tolist() == library.encode(text).ids


def test_every_token_encodes_to_itself_so_id_and_pair_merges_agree(library):
    base_vocab = library.get_vocab(with_added_tokens=False).items()
    assert all(
        [part.id for part in library.model.tokenize(token)] == [token_id]
        for token, token_id in base_vocab
    )


@pytest.mark.parametrize("leaf_bytes", [bpe.LEAF_BYTES, 150])
def test_encode_decode_round_trips_every_row(spark, library, leaf_bytes):
    codec = bpe.Codec(spark)
    encoded_df = codec.encode(documents(spark, EDGE_CASE_ROWS), leaf_bytes)
    expected = [
        (doc_id, library.encode(text or "").ids, text or "")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows(encoded_df.withColumn("decoded", codec.decode("token_ids")), expected)


def test_decoding_invalid_utf8_matches_reference_tokenizer(spark, library):
    ids = [*library.encode("a😀").ids[:-1], 50256]
    ids_df = make_dataframe(spark, "ids array<int>", [(ids,), (None,)])
    decoded_df = ids_df.select(bpe.Codec(spark).decode("ids"))
    assert collect_rows(decoded_df) == [
        (library.decode(ids, skip_special_tokens=False),),
        (None,),
    ]


def test_empty_input_returns_no_rows(spark):
    assert bpe.Codec(spark).encode(documents(spark, [])).isEmpty()


def test_rejects_non_byte_level_vocabulary(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Codec(
            spark, str(Path(bpe.default_tokenizer()).with_name("word_bpe_49k.json"))
        )
