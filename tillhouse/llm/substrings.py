"""Passage-level deduplication across a corpus, using sliding spans of sentences.

Each sentence anchors a forward and a backward span, each covering the fewest sentences that contain
``span_words`` words. Spans are grouped by hash across the corpus, and all but the first occurrence
are removed. Any repeated sequence of whole sentences with at least that many words is therefore
removed entirely, while short sentences that recur by chance are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.characters import (
    CAPITAL,
    LINE_BREAK,
    SPACE,
    STOP,
    UNSPACED,
    code_points,
    classify_chars,
)
from tillhouse.llm.corpus import (
    doc_id,
    doc_sort_key,
    text_key,
    unique_column_name,
    whole_text,
    with_join_keys,
)
from tillhouse.llm.tasks import Batches, map_batches, make_row_udf

SPAN_WORDS = 50
SPAN_BATCH_SIZE = 1 << 18

# A 96-bit hash makes a collision unlikely even across a trillion spans.
SPAN_DTYPE = np.dtype(
    [
        ("hash", "i8"),
        ("check", "i4"),
        ("order", "i8"),
        ("text_key", "i8"),
        ("start", "i4"),
        ("end", "i4"),
        ("salt", "i8"),
    ]
)
SPAN_SCHEMA = (
    "hash long, check int, order long, text_key long, start int, end int, salt long"
)


def find_sentence_boundaries(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sentence starts, ends and word offsets, with the total word count as a final offset.

    A sentence ends at a line break, at terminal punctuation followed by whitespace, or before a
    capitalised word, because pasted text often has no full stop before it. Over-splitting is
    harmless, as spans are measured in words. In scripts without spaces, each character is a word.
    """
    char_flags = classify_chars(code_points(f" {text} "))
    non_space = char_flags[1:-1] & SPACE == 0
    is_boundary = (char_flags[:-1] | char_flags[1:]) & (SPACE | UNSPACED) != 0
    starts = np.flatnonzero(non_space & is_boundary[:-1])
    ends = np.flatnonzero(non_space & is_boundary[1:]) + 1
    is_sentence_start = np.ones(len(starts) + 1, bool)
    is_sentence_start[1:-1] = (
        char_flags[starts[1:] + 1] & CAPITAL | char_flags[ends[:-1]] & STOP
    )
    is_sentence_start[
        np.searchsorted(starts, np.flatnonzero(char_flags & LINE_BREAK != 0))
    ] = True
    word_offsets = np.flatnonzero(is_sentence_start)
    return starts[word_offsets[:-1]], ends[word_offsets[1:] - 1], word_offsets


def text_spans(text: str, span_words: int) -> np.ndarray:
    """Return each span's hash and code-point range. Hashes ignore whitespace between sentences."""
    starts, ends, word_offsets = find_sentence_boundaries(text)
    bounds = np.arange(len(word_offsets))
    lower = np.r_[
        bounds, np.searchsorted(word_offsets, word_offsets - span_words, "right") - 1
    ]
    upper = np.r_[np.searchsorted(word_offsets, word_offsets + span_words), bounds]
    valid = (lower >= 0) & (upper < len(bounds))
    lower, upper = np.divmod(
        np.unique(lower[valid] * len(bounds) + upper[valid]), len(bounds)
    )

    sentences = (
        text[start:end].encode() for start, end in zip(starts.tolist(), ends.tolist())
    )
    digests = b"".join(map(xxhash.xxh3_128_digest, sentences))
    digest_slices = (
        digests[16 * a : 16 * b] for a, b in zip(lower.tolist(), upper.tolist())
    )
    hashes = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, digest_slices)), np.int64
    )
    spans = np.zeros(len(lower), SPAN_DTYPE)
    spans["hash"], spans["check"] = hashes[::2], hashes[1::2] >> 32
    spans["start"], spans["end"] = starts[lower], ends[upper - 1]
    return spans


def _salt_local_duplicates(spans: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Salt spans that duplicate an earlier one in this chunk, as they need no global comparison.

    This limits skew: however common a passage is, each chunk sends one copy to the unsalted key.
    """
    hash_order = np.argsort(spans["hash"])
    adjacent_matches = np.flatnonzero(np.diff(spans["hash"][hash_order]) == 0)
    candidates = hash_order[np.union1d(adjacent_matches, adjacent_matches + 1)]
    sort_keys = ["hash", "check", "order", "text_key", "start"]
    candidates = candidates[
        np.lexsort([spans[name][candidates] for name in reversed(sort_keys)])
    ]
    previous = spans[candidates[:-1]]
    current = spans[candidates[1:]]
    duplicates = candidates[1:][
        previous[["hash", "check"]] == current[["hash", "check"]]
    ]
    spans["salt"][duplicates] = (spans["order"] + spans["text_key"] + spans["start"])[
        duplicates
    ] << 1 | 1
    spans = np.delete(spans, candidates[1:][previous == current])
    yield from pa.table({name: spans[name] for name in SPAN_DTYPE.names}).to_batches(
        1 << 16
    )


def _extract_spans(docs: DataFrame, span_words: int) -> DataFrame:
    def hash_spans(batches: Batches) -> Batches:
        chunk = bytearray()
        for batch in batches:
            for sort_key, checksum, text in zip(*batch.to_pydict().values()):
                spans = text_spans(text, span_words)
                spans["order"], spans["text_key"] = sort_key, checksum
                chunk += spans.tobytes()
                if len(chunk) >= SPAN_BATCH_SIZE * SPAN_DTYPE.itemsize:
                    yield from _salt_local_duplicates(np.frombuffer(chunk, SPAN_DTYPE))
                    chunk = bytearray()
        yield from _salt_local_duplicates(np.frombuffer(chunk, SPAN_DTYPE))

    texts = docs.select(
        doc_sort_key().alias("order"), text_key().alias("text_key"), whole_text()
    )
    return map_batches(texts, hash_spans, SPAN_SCHEMA)


def _with_duplicate_spans(
    docs: DataFrame, spans_col: str, span_words: int
) -> DataFrame:
    """Add a column of each document's duplicate spans as packed (start, end) longs; null if none."""
    if span_words < 1:
        raise ValueError("span_words must be at least 1")
    hash_window = Window.partitionBy("hash", "check", "salt").orderBy(
        "order", "text_key", "start"
    )
    ranked = _extract_spans(docs, span_words).withColumn(
        "rank", F.rank().over(hash_window)
    )
    duplicates = (
        ranked.filter("rank > 1 OR salt != 0")
        .groupBy("order", "text_key")
        .agg(F.collect_set(F.expr("shiftleft(bigint(start), 32) + end")))
    )
    keyed_docs, keys = with_join_keys(docs)
    return keyed_docs.join(duplicates.toDF(*keys, spans_col), keys, "left").drop(*keys)


def remove_spans(
    text: str, spans: list[tuple[int, int]]
) -> tuple[str, list[tuple[int, int]]]:
    """Return the remaining text and the removed ranges, merging overlapping or adjacent spans.

    Whitespace is also removed from one side of each range, preferring to keep a line break.
    """
    merged = []
    for start, end in sorted(spans):
        if merged and not text[merged[-1][1] : start].strip():
            start, end = merged[-1][0], max(end, merged.pop()[1])
        merged.append((start, end))
    bounds = [0, *(offset for span in merged for offset in span), len(text)]
    segments = [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
    for i in range(len(merged)):
        before, after = segments[i], segments[i + 1]
        whitespace = after[: len(after) - len(after.lstrip())]
        if before.strip() and ("\n" in whitespace or whitespace == after):
            segments[i] = before.rstrip()
        else:
            segments[i + 1] = after[len(whitespace) :]
    return (
        "".join(segments) if any(segment.strip() for segment in segments) else ""
    ), merged


def _deduplicate_text(docs: DataFrame, spans_col: str) -> Column:
    """Return a struct of the new ``text`` and ``removed`` ranges; only affected texts reach Python."""

    def remove_packed_spans(text: str | None, spans: list[int] | None) -> tuple:
        return (
            remove_spans(text, [divmod(span, 1 << 32) for span in spans])
            if spans
            else (None, [])
        )

    result_type = "struct<text string, removed array<struct<start int, end int>>>"
    affected_text = F.when(F.col(spans_col).isNotNull(), whole_text())
    return make_row_udf(docs.sparkSession, remove_packed_spans, result_type)(
        affected_text, spans_col
    )


def find_repeated_passages(docs: DataFrame, span_words: int = SPAN_WORDS) -> DataFrame:
    """Return each document's ``doc_id``, deduplicated ``text``, ``removed_chars`` and ``removed``.

    ``removed`` lists code-point ranges in the original text. The first occurrence of a span is
    chosen by lowest ``doc_id``, then lowest position, so duplicates within a document are removed
    too. Rows with the same ID and text are treated as one document and get the same result.
    Texts without duplicates, including nulls, are returned unchanged.
    """
    with_spans = _with_duplicate_spans(
        docs.select(doc_id(), "text"), "repeats", span_words
    )
    deduplicated = with_spans.withColumn(
        "edit", _deduplicate_text(with_spans, "repeats")
    )
    return deduplicated.select(
        "doc_id",
        F.coalesce("edit.text", "text").alias("text"),
        F.expr(
            "aggregate(edit.removed, 0L, (n, cut) -> n + cut.end - cut.start) AS removed_chars"
        ),
        "edit.removed",
    )


def drop_repeated_passages(docs: DataFrame, span_words: int = SPAN_WORDS) -> DataFrame:
    """Remove duplicate passages from ``text`` and drop rows that become empty as a result."""
    spans_col = unique_column_name(docs, "repeats")
    result_col = unique_column_name(docs, "rest")
    with_spans = _with_duplicate_spans(docs, spans_col, span_words)
    deduplicated = with_spans.withColumn(
        result_col, _deduplicate_text(with_spans, spans_col)["text"]
    )
    # Filter with explode, because a where clause would evaluate the UDF a second time.
    non_empty = F.filter(F.array(result_col), lambda text: ~text.eqNullSafe(""))
    deduplicated = deduplicated.withColumn(result_col, F.explode(non_empty))
    return deduplicated.withColumn("text", F.coalesce(result_col, "text")).drop(
        spans_col, result_col
    )
