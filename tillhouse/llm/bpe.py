"""Byte-level BPE encoding and decoding, with divide-and-conquer encoding of long texts.

A long text is recursively split in half, ignoring word boundaries, until the leaf chunks are small.
The chunks are encoded in parallel across the cluster, then merged bottom-up: a window around each
boundary is re-encoded, doubling in size until it aligns with the tokens on both sides. The token
ids are identical to those from encoding the whole text at once.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Sequence
from functools import cached_property

import numpy as np
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillhouse.llm.corpus import doc_id, text_key, whole_text
from tillhouse.llm.tasks import make_array_udf, map_rows

LEAF_BYTES = 1 << 15
INITIAL_BOUNDARY_WINDOW = 64

# Byte-level BPE pre-tokenization regex. Merges never cross pre-token boundaries.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Vocabulary files store these bytes as code points starting at 256, and all others as Latin-1.
UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]

CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def default_tokenizer() -> str:
    """Return the path of the 50,000-token vocabulary file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _is_plain_byte_bpe(spec: dict) -> bool:
    """Check that the spec needs only ``PRETOKENIZER_PATTERN`` splitting and merges in id order."""
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    if model.get("type") != "BPE" or pre_tokenizer.get("type") != "ByteLevel":
        return False
    unsupported = [
        spec.get("normalizer"),
        pre_tokenizer["add_prefix_space"],
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get, ["dropout", "continuing_subword_prefix", "end_of_word_suffix"]
    )
    for token in spec["added_tokens"]:
        unsupported += map(token.get, ["single_word", "lstrip", "rstrip"])
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return not any(unsupported) and merge_ids == sorted(merge_ids)


class Vocabulary:
    """A byte-level BPE vocabulary, built from a ``tokenizers`` JSON definition.

    Special token strings in the input are encoded as special tokens, but none are added. Encoders
    are built lazily, so broadcast the instance before first use, while it is still small.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        if not _is_plain_byte_bpe(spec):
            raise ValueError(
                "Only byte-level BPE vocabularies without a normaliser are supported"
            )
        to_byte = dict(enumerate(UNPRINTABLE_BYTES, start=256))
        self._definition = tokenizer_json.encode()
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self._ranks = {
            token.translate(to_byte).encode("latin-1"): rank
            for token, rank in spec["model"]["vocab"].items()
            if token not in self._special
        }
        tokens = self._ranks | {
            token.encode(): rank for token, rank in self._special.items()
        }
        self._sizes = np.zeros(max(tokens.values()) + 1, np.int64)
        self._sizes[list(tokens.values())] = list(map(len, tokens))

    @cached_property
    def _coder(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "byte-bpe",
            pat_str=PRETOKENIZER_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens=self._special,
        )

    @cached_property
    def _patient_coder(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, text: str) -> np.ndarray:
        """Encode a text to token ids without chunking."""
        try:
            return self._coder.encode_to_numpy(text, allowed_special="all").view(
                np.int32
            )
        except ValueError:
            # tiktoken's regex fails on a million consecutive spaces, so fall back to tokenizers.
            ids = self._patient_coder.encode(text, add_special_tokens=False).ids
            return np.array(ids, np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, including special tokens. Invalid UTF-8 becomes U+FFFD."""
        return self._coder.decode(ids.tolist())

    def _edges(self, ids: np.ndarray) -> np.ndarray:
        return np.concatenate(([0], np.cumsum(self._sizes[ids])))

    def _mend(self, ids: np.ndarray, boundary: int, radius: int) -> np.ndarray | None:
        """Re-encode ``2 * radius`` tokens on each side of a chunk boundary and splice them in.

        Like a chunk, the window may be mis-tokenized at its ends. The old and new encodings must
        therefore agree on the token midway between each end and the boundary, where neither split
        can change a pre-token. A sequence is the BPE encoding of its text if every adjacent pair
        is, so splicing at a shared token is exact. Returns None if the encodings do not align.
        """
        window_start = max(boundary - 2 * radius, 0)
        window_end = min(boundary + 2 * radius, len(ids))
        old_ids = ids[window_start:window_end]
        window_bytes = self._coder.decode_bytes(old_ids.tolist())
        aligned_bytes = window_bytes.lstrip(CONTINUATION_BYTES)
        new_ids = self.encode(aligned_bytes.decode(errors="ignore"))
        old_offsets = self._edges(old_ids)
        new_offsets = self._edges(new_ids) + len(window_bytes) - len(aligned_bytes)

        def find_new_index(old_index: int) -> int | None:
            span = old_offsets[old_index - window_start : old_index - window_start + 2]
            index = int(np.searchsorted(new_offsets, span[0]))
            return (
                index if np.array_equal(new_offsets[index : index + 2], span) else None
            )

        head, start = (
            (boundary - radius, find_new_index(boundary - radius))
            if window_start
            else (0, 0)
        )
        has_suffix = window_end < len(ids)
        tail, stop = (
            (boundary + radius, find_new_index(boundary + radius))
            if has_suffix
            else (window_end, len(new_ids))
        )
        if start is None or stop is None:
            return None
        return np.concatenate([ids[:head], new_ids[start:stop], ids[tail:]])

    def concatenate(self, chunks: Sequence[np.ndarray]) -> np.ndarray:
        """Merge the token ids of consecutive chunks into the encoding of the full text."""
        if len(chunks) == 1:
            return chunks[0]
        middle = len(chunks) // 2
        left = self.concatenate(chunks[:middle])
        right = self.concatenate(chunks[middle:])
        ids = np.concatenate([left, right])
        radius = INITIAL_BOUNDARY_WINDOW
        while (merged := self._mend(ids, len(left), radius)) is None:
            radius *= 2
        return merged


def split_into_chunks(text: str, leaf_bytes: int) -> list[str]:
    """Recursively bisect a text at character boundaries into chunks of at most ``leaf_bytes``."""
    if len(text) < 2 or len(text.encode()) <= leaf_bytes:
        return [text]
    middle = len(text) // 2
    return split_into_chunks(text[:middle], leaf_bytes) + split_into_chunks(
        text[middle:], leaf_bytes
    )


def _build_round_trip_result(vocabulary: Vocabulary, ids: np.ndarray) -> tuple:
    return (
        len(ids),
        ids,
        hashlib.sha256(ids.astype("<u4")).hexdigest(),
        vocabulary.decode(ids),
    )


class Codec:
    """BPE encoder and decoder for DataFrames. Only the driver needs to read the vocabulary file."""

    def __init__(self, spark: SparkSession, tokenizer_path: str | None = None):
        with open(tokenizer_path or default_tokenizer(), encoding="utf-8") as file:
            self._vocabulary = spark.sparkContext.broadcast(Vocabulary(file.read()))
        self._spark = spark

    def encode(self, docs: DataFrame, leaf_bytes: int = LEAF_BYTES) -> DataFrame:
        """Return ``doc_id`` and ``token_ids`` for each document. Empty text gives an empty array.

        Only texts larger than ``leaf_bytes`` are shuffled; the rest are encoded as a single chunk.
        """
        return self._encode(
            docs, leaf_bytes, lambda _, ids: (ids,), "token_ids array<int>"
        )

    def decode(self, token_ids: Column | str) -> Column:
        """Decode a column of token ids to text, preserving nulls."""
        vocab_bc = self._vocabulary
        decode_udf = make_array_udf(
            self._spark, lambda ids: vocab_bc.value.decode(ids), "string"
        )
        return decode_udf(token_ids)

    def round_trip(self, docs: DataFrame, leaf_bytes: int = LEAF_BYTES) -> DataFrame:
        """Encode and decode in the same task, so callers can verify that encoding is lossless.

        Returns ``doc_id``, ``n_tokens``, ``token_ids``, ``ids_sha256`` (the digest of the ids as
        little-endian 32-bit integers) and the ``decoded`` text.
        """
        result_schema = (
            "n_tokens long, token_ids array<int>, ids_sha256 string, decoded string"
        )
        return self._encode(docs, leaf_bytes, _build_round_trip_result, result_schema)

    def _encode(
        self,
        docs: DataFrame,
        leaf_bytes: int,
        build_result: Callable[[Vocabulary, np.ndarray], tuple],
        result_schema: str,
    ) -> DataFrame:
        vocab_bc = self._vocabulary
        key_schema = "doc_id long, text_key long"

        def encode_document(key, text):
            yield key, *build_result(vocab_bc.value, vocab_bc.value.encode(text))

        def split_document(key, text_hash, text):
            return [
                (key, text_hash, *chunk)
                for chunk in enumerate(split_into_chunks(text, leaf_bytes))
            ]

        def encode_chunk(key, text_hash, chunk_index, text, row_count):
            yield key, text_hash, row_count, chunk_index, vocab_bc.value.encode(
                text
            ).tobytes()

        def merge_chunks(key, _, row_count, chunks):
            parts = [np.frombuffer(chunk["ids"], np.int32) for chunk in chunks]
            yield [key] * row_count, *build_result(
                vocab_bc.value, vocab_bc.value.concatenate(parts)
            )

        texts = docs.select(doc_id(), whole_text())
        is_long = F.octet_length("text") > leaf_bytes
        long_texts = texts.filter(is_long).select(
            "doc_id", text_key().alias("text_key"), "text"
        )
        chunks = map_rows(
            long_texts, split_document, f"{key_schema}, place int, text string"
        )
        # The groupBy redistributes chunks across partitions and deduplicates them before encoding.
        chunks = chunks.groupBy(chunks.columns).count()
        chunks = map_rows(
            chunks, encode_chunk, f"{key_schema}, copies int, place int, ids binary"
        )
        chunks_by_doc = chunks.groupBy("doc_id", "text_key", "copies").agg(
            F.sort_array(F.collect_list(F.struct("place", "ids"))).alias("leaves")
        )
        encoded_long = map_rows(
            chunks_by_doc, merge_chunks, f"doc_id array<long>, {result_schema}"
        )
        encoded_short = map_rows(
            texts.filter(~is_long), encode_document, f"doc_id long, {result_schema}"
        )
        return encoded_short.union(
            encoded_long.withColumn("doc_id", F.explode("doc_id"))
        )
