"""Detect and remove benchmark contamination in training documents.

Benchmark items are tokenized into words and indexed in a generalized suffix automaton. Each
document is streamed through it to find the longest match ending at each word. A match counts as
contamination once it covers a *window*: an n-gram with a fixed number of words, or a fixed
fraction of a shorter item.

Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from girolake.functions import columns
from girolake.lake.scratch import checkpoint_to_parquet
from girolake.llm.automaton import SuffixAutomaton, build_automaton
from girolake.llm.documents import (
    DOC_KEY,
    join_on_doc_key,
    find_interval_gaps,
    select_keyed_texts,
    split_by_key_bitmap,
    make_temp_column_prefix,
    with_struct_fields,
    remove_spans,
)
from girolake.llm.words import (
    TokenizedTexts,
    build_normalization_table,
    hash_windows,
    split_words,
    iter_text_blocks,
)
from girolake.operators.reshape import union_all
from girolake.operators.windows import (
    WindowFrame,
    Running,
    with_running_aggregates_by_range,
)

_NORMALIZATION_TABLE = build_normalization_table(
    (chr(code) for code in range(128) if not chr(code).isalnum()), ignore_case=True
)
_NO_WINDOW = -1

_SPAN_TYPE = pa.struct(
    dict.fromkeys(("first_word", "end_word", "start", "end"), pa.int32())
)
_SCAN_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "longest_match": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
        "item_ids": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class DecontaminationConfig:
    """Contamination thresholds and the size limit for each automaton.

    Attributes:
        words: A match of this many words always counts as contamination.
        item_share: A match covering this fraction of an item also counts as contamination.
        automaton_bytes: Maximum bytes of item text per automaton, exceeded by at most one item.
            Each automaton is sent to every executor. Larger benchmarks require one corpus scan
            per automaton.
    """

    words: int = 10
    item_share: float = 1.0
    automaton_bytes: int = 4 << 20

    def window(self, item_word_count: int) -> int:
        """Return the minimum match length that counts as contamination for an item of this size."""
        return max(min(self.words, math.ceil(self.item_share * item_word_count)), 1)


DEFAULT_DECONTAMINATION_CONFIG = DecontaminationConfig()


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    config: DecontaminationConfig = DEFAULT_DECONTAMINATION_CONFIG,
) -> DataFrame:
    """Return one row per document describing its overlap with ``items`` (``item_id``, ``text``).

    ``n_hit`` is how many of the document's ``n_words`` fall in a matched window, and ``item_ids``
    lists the matched items in sorted order. ``spans`` gives the word and UTF-8 byte offsets of the
    matches, and ``longest_match`` is the length of the longest contaminating match, or 0.
    Null texts have no words. Items with a null ID are matched but not listed, and duplicate items
    or rows count once.
    """
    texts = select_keyed_texts(docs)
    scans = [
        checkpoint_to_parquet(_scan_texts(texts, _build_item_index(batch, config)))
        for batch in _iter_item_batches(items, config)
    ]
    gaps_expr = find_interval_gaps("spans.first_word", "spans.end_word", "int(n_words)")
    return (
        union_all(scans)
        .groupBy(*DOC_KEY, "doc_id")
        .agg(
            *columns(
                n_words="max(n_words)",
                longest_match="max(longest_match)",
                spans="sort_array(flatten(collect_set(spans)))",
                item_ids="sort_array(array_distinct(flatten(collect_set(item_ids))))",
            )
        )
        .select(
            *columns(
                "*",
                n_hit=f"aggregate({gaps_expr}, n_words, (n, gap) -> n - gap.length)",
            )
        )
    )


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    config: DecontaminationConfig = DEFAULT_DECONTAMINATION_CONFIG,
    max_hit_share: float = 0.5,
) -> DataFrame:
    """Remove the spans found by :func:`find_contamination` from ``text``, preserving all columns.

    A document is dropped if more than ``max_hit_share`` of its words are contaminated. Clean rows,
    including duplicates and rows without words, pass through unchanged.
    """
    match_col = make_temp_column_prefix(docs)
    match_expr = (
        f"struct(spans, n_hit > {max_hit_share}D * n_words AS is_spoilt) AS {match_col}"
    )
    contamination = find_contamination(docs, items, config)
    matches = checkpoint_to_parquet(
        contamination.where("n_hit > 0").selectExpr(*DOC_KEY, match_expr)
    )
    candidate_docs, clean_docs = split_by_key_bitmap(docs, matches)
    retained_docs = join_on_doc_key(candidate_docs, matches).where(
        f"{match_col}.is_spoilt IS NOT TRUE"
    )
    decontaminated_docs = retained_docs.withColumn(
        "text", F.expr(remove_spans("text", f"{match_col}.spans"))
    )
    return clean_docs.union(decontaminated_docs.drop(match_col))


@dataclass(frozen=True)
class _Windows:
    """The distinct windows in a batch of benchmark items, indexed by window ID.

    Attributes:
        longest_at: For each automaton state, the longest window that can end there.
        shorter: For each window, the longest window that is a proper suffix of it.
        words: The length of each window in words.
        item_ids: The IDs of the items that contain each window.
    """

    longest_at: np.ndarray
    shorter: np.ndarray
    words: np.ndarray
    item_ids: pa.ListArray

    def ending(self, state: int, match_length: int) -> Iterator[int]:
        """Yield the IDs of windows that are suffixes of the match with this state and length."""
        window_id = self.longest_at[state]
        while window_id != _NO_WINDOW:
            if self.words[window_id] <= match_length:
                yield window_id
            window_id = self.shorter[window_id]


@dataclass(frozen=True)
class _ItemIndex:
    """A search index over a batch of items. Automaton symbols are indices into ``vocabulary``.

    ``pairs`` holds the items' bigram hashes, and ``shortest_window`` holds the length of the
    shortest window containing each word.
    """

    automaton: SuffixAutomaton
    windows: _Windows
    vocabulary: pd.Index
    pairs: pd.Index
    shortest_window: np.ndarray

    def findings(self, tokens: TokenizedTexts) -> Iterator[tuple]:
        """Yield a ``_SCAN_RESULT_TYPE`` tuple of benchmark matches for each text in a block."""
        hashes = tokens.hashes()
        symbols = self.vocabulary.get_indexer(hashes)
        is_hit = np.zeros(len(symbols), bool)
        matched_windows = defaultdict(set)
        longest_match = defaultdict(int)
        for text_idx, start, end in self._stretches(tokens, hashes, symbols):
            matches = self.automaton.longest_matches(symbols[start:end].tolist())
            for match_end, (state, match_length) in enumerate(matches, start + 1):
                for window_id in self.windows.ending(state, match_length):
                    is_hit[match_end - self.windows.words[window_id] : match_end] = True
                    matched_windows[text_idx].add(window_id)
                    longest_match[text_idx] = max(longest_match[text_idx], match_length)

        for text_idx, word_count in enumerate(np.diff(tokens.bounds).tolist()):
            if text_idx in matched_windows:
                item_ids = (
                    self.windows.item_ids.take(list(matched_windows[text_idx]))
                    .flatten()
                    .unique()
                )
                yield word_count, longest_match[text_idx], _find_matched_spans(
                    tokens, text_idx, is_hit
                ), item_ids.to_pylist()
            else:
                yield word_count, 0, [], []

    def _stretches(
        self, tokens: TokenizedTexts, hashes: np.ndarray, symbols: np.ndarray
    ) -> list[list[int]]:
        """Return the text index, start word and end word of each span that could contain a window.

        A match cannot cross a bigram that is absent from the items, so spans between two such
        bigrams can be skipped if they are too short to contain a window.
        """
        is_known_bigram = np.zeros(len(symbols) + 1, bool)
        is_known_bigram[1:-1] = self.pairs.get_indexer(hash_windows(hashes, 2)) >= 0
        is_known_bigram[tokens.bounds] = False
        boundaries = np.flatnonzero(~is_known_bigram)
        starts, ends = boundaries[:-1], boundaries[1:]
        min_lengths = np.append(self.shortest_window, len(symbols) + 1)[symbols]
        is_candidate = ends - starts >= np.minimum.reduceat(min_lengths, starts)
        starts = starts[is_candidate]
        ends = ends[is_candidate]
        return np.column_stack([tokens.text_of(starts), starts, ends]).tolist()


def _find_matched_spans(
    tokens: TokenizedTexts, text_idx: int, is_hit: np.ndarray
) -> list[tuple[int, int, int, int]]:
    word_offset = tokens.bounds[text_idx]
    byte_offset = tokens.origins[text_idx]
    text_hits = is_hit[word_offset : tokens.bounds[text_idx + 1]]
    boundaries = np.flatnonzero(
        np.diff(text_hits, prepend=False, append=False)
    ).reshape(-1, 2)
    return [
        (
            start,
            end,
            tokens.starts[word_offset + start] - byte_offset,
            tokens.ends[word_offset + end - 1] - byte_offset,
        )
        for start, end in boundaries
    ]


def _iter_item_batches(
    items: DataFrame, config: DecontaminationConfig
) -> Iterator[pa.Table]:
    """Lazily collect distinct items in size-bounded batches. Always produces at least one batch."""
    distinct_items = items.selectExpr("string(item_id) AS item_id", "text").distinct()
    offset_agg = {"before": Running("sum", "octet_length(text)", WindowFrame.BEFORE)}
    items_with_offsets = with_running_aggregates_by_range(
        distinct_items, ["item_id", "xxhash64(text)"], offset_agg
    )
    batched_items = checkpoint_to_parquet(
        items_with_offsets.selectExpr(
            "*", f"nvl(before, 0) DIV {config.automaton_bytes} part"
        )
    )
    [max_batch_id] = batched_items.selectExpr("coalesce(max(part), 0)").first()
    return (
        batched_items.where(f"part = {batch_id}").toArrow()
        for batch_id in range(max_batch_id + 1)
    )


def _build_item_index(items: pa.Table, config: DecontaminationConfig) -> _ItemIndex:
    tokens = split_words(
        [text for block in iter_text_blocks(items["text"]) for text in block],
        _NORMALIZATION_TABLE,
    )
    hashes = tokens.hashes()
    vocabulary, symbols = np.unique(hashes, return_inverse=True)
    sequences = [symbols[start:end].tolist() for start, end in pairwise(tokens.bounds)]
    automaton = build_automaton(sequences)

    shortest_window = np.full(len(vocabulary), config.words)
    item_ids_by_window = defaultdict(list)
    for item_id, sequence in zip(items["item_id"].to_pylist(), sequences, strict=True):
        window_length = config.window(len(sequence))
        shortest_window[sequence] = np.minimum(shortest_window[sequence], window_length)
        for state, match_length in automaton.longest_matches(
            sequence, at_most=window_length
        ):
            if match_length == window_length:
                item_ids_by_window[state, window_length] += (
                    [] if item_id is None else [item_id]
                )

    bigram_hashes = pd.Index(np.unique(hash_windows(hashes, 2)))
    windows = _build_linked_windows(automaton, item_ids_by_window)
    return _ItemIndex(
        automaton, windows, pd.Index(vocabulary), bigram_hashes, shortest_window
    )


def _build_linked_windows(
    automaton: SuffixAutomaton, item_ids_by_window: dict[tuple[int, int], list[str]]
) -> _Windows:
    """Assign an ID to each ``(state, length)`` window and link it to its longest suffix window."""
    window_keys = sorted(item_ids_by_window)
    windows_by_state = defaultdict(list)
    for window_id, (state, _) in enumerate(window_keys):
        windows_by_state[state].append(window_id)

    longest_at = np.full(len(automaton.depth), _NO_WINDOW, np.int32)
    suffix_links = np.empty(len(window_keys), np.int32)
    for state in np.argsort(automaton.depth)[1:].tolist():
        longest_window = longest_at[automaton.fallback[state]]
        for window_id in windows_by_state.get(state, ()):
            suffix_links[window_id], longest_window = longest_window, window_id
        longest_at[state] = longest_window

    lengths = np.array([length for _, length in window_keys], np.int32)
    item_ids = pa.array(
        [item_ids_by_window[key] for key in window_keys], pa.list_(pa.string())
    )
    return _Windows(longest_at, suffix_links, lengths, item_ids)


def _scan_texts(texts: DataFrame, index: _ItemIndex) -> DataFrame:
    @F.arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan_batch(batch: pa.Array) -> pa.Array:
        blocks = (
            split_words(block, _NORMALIZATION_TABLE)
            for block in iter_text_blocks(batch)
        )
        return pa.array(
            [result for tokens in blocks for result in index.findings(tokens)],
            _SCAN_RESULT_TYPE,
        )

    return with_struct_fields(texts, scan_batch("text")).drop("text")
