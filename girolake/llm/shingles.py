"""Word shingling, and ranking of shingles by approximate document frequency."""

from collections.abc import Iterator
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from girolake.llm.documents import WHITESPACE
from girolake.llm.words import (
    build_normalization_table,
    hash_windows,
    split_words,
    iter_text_blocks,
)

_NORMALIZATION_TABLE = build_normalization_table(WHITESPACE, ignore_case=True)

# Per-task counters are summed in strips (contiguous slices) of at least 2 ** _MIN_STRIP_BITS.
_MIN_STRIP_BITS = 8


def iter_shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted, distinct hashes of ``shingle_size`` consecutive words.

    A shorter text yields a single shingle of all its words. A text with no words yields an empty set.
    """
    for block in iter_text_blocks(texts):
        words = split_words(block, _NORMALIZATION_TABLE)
        word_hashes = words.hashes()
        window_hashes = hash_windows(word_hashes, shingle_size)
        for start, end in pairwise(words.bounds.tolist()):
            if end - start < shingle_size:
                yield hash_windows(word_hashes[start:end], max(end - start, 1))
            else:
                shingles = np.sort(window_hashes[start : end - shingle_size + 1])
                yield shingles[np.append(True, shingles[1:] != shingles[:-1])]


def hash_shingle_set(shingles: np.ndarray) -> int:
    """Return a signed 64-bit hash of an entire shingle set."""
    return int.from_bytes(blake2b(shingles, digest_size=8).digest(), signed=True)


def count_shingles(texts: DataFrame, shingle_size: int, sketch_bits: int) -> np.ndarray:
    """Estimate shingle document frequencies in a sketch of 2 ** ``sketch_bits`` shared counters.

    The sketch size is independent of the corpus size, so it is safe to broadcast.
    """
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    strip_size = 1 << max(sketch_bits - num_partitions.bit_length(), _MIN_STRIP_BITS)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(1 << sketch_bits, np.int64)
        for batch in batches:
            for shingles in iter_shingle_sets(batch["text"], shingle_size):
                counters[_get_counter_indices(shingles, counters)] += 1
        for strip_id, counts in enumerate(counters.reshape(-1, strip_size)):
            if counts.any():
                yield _serialize_strip(strip_id, counts)

    def merge_counts(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(strip_size, np.int64)
        for batch in batches:
            for counts in batch["counts"]:
                totals += np.frombuffer(counts.as_buffer(), np.int32)
        yield _serialize_strip(key[0].as_py(), totals)

    schema = "strip long, counts binary"
    partial_counts = texts.select("text").mapInArrow(count_partition, schema)
    sketch = np.zeros(1 << sketch_bits, np.int32).reshape(-1, strip_size)
    for strip_id, counts in (
        partial_counts.groupBy("strip").applyInArrow(merge_counts, schema).collect()
    ):
        sketch[strip_id] = np.frombuffer(counts, np.int32)
    return sketch.ravel()


def get_rarest_shingles(
    shingles: np.ndarray, count: int, sketch: np.ndarray
) -> np.ndarray:
    """Return the ``count`` shingles with the lowest estimated frequency, breaking ties by hash."""
    if count >= len(shingles):
        return shingles
    sort_keys = sketch[_get_counter_indices(shingles, sketch)].astype(
        np.int64
    ) << 32 | np.arange(len(shingles))
    return shingles[np.partition(sort_keys, count)[:count] & 0xFFFFFFFF]


def _get_counter_indices(shingles: np.ndarray, counters: np.ndarray) -> np.ndarray:
    return shingles.view(np.int64) & (len(counters) - 1)


def _serialize_strip(strip_id: int, counts: np.ndarray) -> pa.RecordBatch:
    packed = np.minimum(counts, np.iinfo(np.int32).max).astype(np.int32).tobytes()
    return pa.record_batch({"strip": [strip_id], "counts": [packed]})
