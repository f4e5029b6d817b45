"""Deduplication of long passages using content-defined chunking.

A rolling gear hash is computed over the bytes, and a chunk boundary is placed before each word
where the hash is the minimum of a sliding window of words. Boundaries therefore depend only on
nearby text: an insertion does not shift later ones, and a duplicate passage produces the same
chunks wherever it occurs. Chunks are deduplicated by digest, and sufficiently long runs of
duplicate chunks are removed.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from girolake.functions import columns
from girolake.lake.scratch import checkpoint_to_parquet, working_space
from girolake.llm.documents import (
    DOC_KEY,
    WHITESPACE,
    join_on_doc_key,
    select_keyed_texts,
    remove_spans,
)
from girolake.llm.words import (
    TokenizedTexts,
    build_normalization_table,
    hash_spans,
    mix64,
    split_words,
    iter_text_blocks,
)

# A random 32-bit number per byte value. The hash shifts four bits per byte, so it spans eight bytes.
_GEAR_HASH_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)
_GEAR_SHIFT, _GEAR_BYTES = 4, 8

# Number of preceding words included in a chunk's digest. This covers the gear hash window at the
# boundary, and keeps chunks of one or two common words from matching by chance.
_LEAD_WORDS = 4

_NORMALIZATION_TABLE = build_normalization_table(WHITESPACE, ignore_case=False)
_CHUNK_SCHEMA = "doc long, text_hash long, digest long, first_word int, end_word int, start int, end int"


def deduplicate_substrings(
    docs: DataFrame, min_words: int = 50, max_chunk_words: int = 10
) -> DataFrame:
    """Remove duplicate passages from ``text``, keeping the first occurrence by id and position.

    Every duplicate of ``min_words`` or more is removed, except for up to ``max_chunk_words`` at
    each end. Passages shorter than ``min_words`` minus those two margins are never removed. Smaller
    chunks narrow the margins but shuffle more data. Matching is case-sensitive and treats all
    whitespace characters as equivalent.

    ``removed_spans`` holds word and UTF-8 byte offsets into the original text, and
    ``n_removed_words`` is their total word count. All rows are kept, and null text stays null. Rows
    with the same ``doc_id``, including null, are not deduplicated against each other.
    """
    min_span_words = min_words - 2 * max_chunk_words + 1
    if min_span_words <= _LEAD_WORDS:
        raise ValueError("chunks of this size are too long for passages of min_words")

    with working_space(docs.sparkSession):
        duplicate_chunks = _find_duplicate_chunks(
            checkpoint_to_parquet(chunk_texts(docs, max_chunk_words))
        )
        spans = checkpoint_to_parquet(
            _find_duplicate_spans(duplicate_chunks, min_span_words), lasting=True
        )

    removed_word_count = "aggregate(removed_spans, 0L, (total, span) -> total + span.end_word - span.first_word)"
    return join_on_doc_key(docs, spans).withColumns(
        {
            "text": F.expr(remove_spans("text", "removed_spans")),
            "removed_spans": F.expr("coalesce(removed_spans, array())"),
            "n_removed_words": F.expr(f"coalesce({removed_word_count}, 0)"),
        }
    )


def chunk_texts(docs: DataFrame, max_chunk_words: int) -> DataFrame:
    """Return one row per chunk, with its 64-bit ``digest`` and the word and byte ranges hashed."""

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.select(DOC_KEY)
            for block in iter_text_blocks(batch["text"]):
                text_indices, chunks = _chunk_block(
                    split_words(block, _NORMALIZATION_TABLE), max_chunk_words
                )
                yield pa.record_batch(
                    {name: keys[name].take(text_indices) for name in DOC_KEY} | chunks
                )
                keys = keys.slice(len(block))

    return select_keyed_texts(docs).mapInArrow(chunk_partition, _CHUNK_SCHEMA)


def _chunk_block(
    words: TokenizedTexts, max_words: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Chunk a block of texts and return each chunk's text index, along with the chunk columns."""
    boundaries = _find_chunk_boundaries(words, max_words)
    text_indices = words.text_of(boundaries[:-1])
    word_offsets = words.bounds[text_indices]
    byte_offsets = words.origins[text_indices]
    start_words = np.maximum(boundaries[:-1] - _LEAD_WORDS, word_offsets)
    end_words = boundaries[1:]
    start_bytes = words.starts[start_words]
    end_bytes = words.ends[end_words - 1]
    positions = {
        "first_word": start_words - word_offsets,
        "end_word": end_words - word_offsets,
        "start": start_bytes - byte_offsets,
        "end": end_bytes - byte_offsets,
    }
    digests = {"digest": hash_spans(words.data, start_bytes, end_bytes).view(np.int64)}
    return text_indices, digests | {
        name: values.astype(np.int32) for name, values in positions.items()
    }


def _find_chunk_boundaries(words: TokenizedTexts, window_size: int) -> np.ndarray:
    """Return the index of each chunk's first word, followed by the total word count."""
    gear_hashes = np.zeros(len(words.starts), np.uint32)
    for lookback in range(_GEAR_BYTES, 0, -1):
        gear_hashes = (gear_hashes << _GEAR_SHIFT) + _GEAR_HASH_TABLE[
            words.data[words.starts - lookback]
        ]

    # Zeros at text edges force a boundary there and keep adjacent texts from affecting each other.
    gear_hashes = np.pad(gear_hashes, (0, 1))
    gear_hashes[words.bounds] = 0
    window_minima = _reduce_sliding_window(
        np.minimum, np.pad(gear_hashes, window_size - 1), window_size
    )
    return np.flatnonzero(
        gear_hashes == _reduce_sliding_window(np.maximum, window_minima, window_size)
    )


def _reduce_sliding_window(
    reducer: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    num_windows = len(values) - window_size + 1
    return reduce(
        reducer,
        (values[offset : offset + num_windows] for offset in range(window_size)),
    )


def _find_duplicate_chunks(chunks: DataFrame) -> DataFrame:
    """Return the chunks that are not the first occurrence of their digest.

    Digests are counted with a partial aggregate. Duplicate digests are checkpointed before the join
    so that adaptive query execution can split the skewed partitions caused by very common passages.
    """
    digest_counts = chunks.groupBy("digest").agg(
        *columns(owner="min(doc)", copies="count(*)")
    )
    duplicate_digests = checkpoint_to_parquet(
        digest_counts.filter("copies > 1").drop("copies")
    )
    occurrence_number = (
        "row_number() OVER (PARTITION BY doc, text_hash, digest ORDER BY end_word)"
    )
    candidates = (
        chunks.join(duplicate_digests, "digest").repartition(*DOC_KEY).distinct()
    )
    return candidates.selectExpr("*", f"{occurrence_number} AS place").filter(
        "doc > owner OR place > 1"
    )


def _find_duplicate_spans(duplicate_chunks: DataFrame, min_words: int) -> DataFrame:
    """Merge contiguous duplicate chunks into spans and keep those of at least ``min_words``.

    Returns one row for each document that has such a span.
    """
    over_clause = "OVER (PARTITION BY doc, text_hash ORDER BY end_word)"
    span_bounds = columns(
        first_word="min(first_word)",
        end_word="max(end_word)",
        start="min(start)",
        end="max(end)",
    )
    spans = "sort_array(collect_list(struct(first_word, end_word, start, end)))"
    return (
        duplicate_chunks.selectExpr(
            "*", f"first_word > lag(end_word) {over_clause} AS follows_gap"
        )
        .selectExpr("*", f"count_if(follows_gap) {over_clause} AS run")
        .groupBy(*DOC_KEY, "run")
        .agg(*span_bounds)
        .filter(f"end_word - first_word >= {min_words}")
        .groupBy(DOC_KEY)
        .agg(*columns(removed_spans=spans))
    )
