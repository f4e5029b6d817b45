"""Tokenize and hash the texts of an Arrow batch with NumPy, in cache-sized blocks."""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Small enough for a block's arrays to fit in the CPU cache.
_BLOCK_BYTES = 1 << 19

# Padding between texts, so that an 8-byte read around a word never overlaps another text.
_MARGIN = b" " * 8

# SplitMix64 constants.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIXING_STEPS = (
    (30, np.uint64(0xBF58476D1CE4E5B9)),
    (27, np.uint64(0x94D049BB133111EB)),
)


@dataclass(frozen=True)
class TokenizedTexts:
    """A block of tokenized texts, stored as one byte buffer with word offsets.

    Attributes:
        data: Normalized bytes of all texts.
        origins: Start offset of each text in ``data``.
        starts: Start offset of each word in ``data``.
        ends: End offset (exclusive) of each word in ``data``.
        bounds: Word index boundaries; text ``i`` contains words ``bounds[i]:bounds[i + 1]``.
    """

    data: np.ndarray
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Map each word index to the index of the text that contains it."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1


def build_normalization_table(separators: Iterable[str], ignore_case: bool) -> bytes:
    """Build a byte table that maps ASCII ``separators`` to spaces and optionally lowercases A-Z."""
    replacements = dict.fromkeys(separators, " ")
    if ignore_case:
        replacements.update(
            zip(string.ascii_uppercase, string.ascii_lowercase, strict=True)
        )
    return bytes.maketrans(
        "".join(replacements).encode(), "".join(replacements.values()).encode()
    )


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = _BLOCK_BYTES
) -> Iterator[list[bytes]]:
    """Yield UTF-8 encoded texts in order, in blocks of roughly ``block_bytes``.

    A text is never split across blocks. Nulls become empty byte strings.
    """
    block, size = [], 0
    for text in texts.cast(pa.large_binary()):
        block.append(text.as_py() or b"")
        size += len(block[-1])
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def split_words(texts: list[bytes], normalization_table: bytes) -> TokenizedTexts:
    """Normalize the texts and tokenize them on spaces."""
    data = np.frombuffer(
        _MARGIN.join([b"", *texts, b""]).translate(normalization_table), np.uint8
    )
    in_word = data != ord(" ")
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    text_offsets = np.cumsum(
        [len(_MARGIN), *(len(text) + len(_MARGIN) for text in texts)]
    )
    return TokenizedTexts(
        data, text_offsets[:-1], starts, ends, np.searchsorted(starts, text_offsets)
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty span by mixing and summing its 8-byte chunks."""
    chunk_counts = (ends - starts + 7) >> 3
    first_chunk = np.cumsum(chunk_counts) - chunk_counts
    offsets = np.repeat(starts - 8 * first_chunk, chunk_counts) + np.arange(
        0, 8 * chunk_counts.sum(), 8
    )
    remaining = (np.repeat(ends, chunk_counts) - offsets).view(np.uint64)
    values = np.ndarray(len(data) - 7, "<u8", data, strides=1)[offsets]
    values <<= 64 - 8 * np.minimum(remaining, 8)
    return np.add.reduceat(mix64(values + remaining * _GOLDEN_RATIO_64), first_chunk)


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` consecutive hashes."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    window_hashes = hashes[:num_windows].copy()
    for offset in range(1, window_size):
        window_hashes *= _GOLDEN_RATIO_64
        window_hashes += hashes[offset : offset + num_windows]
    return window_hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    for shift, multiplier in _MIXING_STEPS:
        values = (values ^ (values >> shift)) * multiplier
    return values ^ (values >> 31)
