"""Tests for executor-side helpers against brute-force implementations."""

import random

import numpy as np
import pytest

from girolake.llm.automaton import build_automaton
from girolake.llm.incidence import label_components, count_pairwise_overlaps
from girolake.llm.language import LANE_BYTES, count_phrases
from girolake.llm.words import build_normalization_table, split_words
from tests.llm.corpus import reference_connected_components


def random_bytes(rng: random.Random, alphabet: bytes, max_length: int) -> bytes:
    return bytes(rng.choices(alphabet, k=rng.randint(0, max_length)))


def test_word_hashes_are_equal_iff_words_are_equal():
    rng = random.Random(1)
    texts = [random_bytes(rng, b"aaaaaaaaaaaaA\x00b \n", 200) for _ in range(300)]
    words = split_words(texts, build_normalization_table(" \n", ignore_case=True))
    expected_words = [word for text in texts for word in text.lower().split()]

    assert np.diff(words.bounds).tolist() == [len(text.split()) for text in texts]
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(expected_words, hashes, strict=True)))
        == len(set(expected_words))
        == len(set(hashes))
    )


@pytest.mark.parametrize("at_most", [3, 1000])
def test_automaton_finds_longest_match_within_single_sequence(at_most):
    rng = random.Random(2)
    for _ in range(200):
        sequences = [random_bytes(rng, b"abc", 12) for _ in range(4)]
        text = random_bytes(rng, b"aaabbbcccd", 40)
        matches = build_automaton(sequences).longest_matches(text, at_most)
        for end, (_, length) in enumerate(matches, 1):
            lengths = (
                n
                for n in range(end + 1)
                if any(text[end - n : end] in seq for seq in sequences)
            )
            assert length == min(max(lengths), at_most)


def test_cross_parsing_is_greedy_within_each_chunk():
    def reference_phrase_count(chunk: bytes, reference: bytes) -> int:
        count, start = 0, 0
        while start < len(chunk):
            end = start + 1
            while end < len(chunk) and chunk[start : end + 1] in reference:
                end += 1
            count, start = count + 1, end
        return count

    rng = random.Random(3)
    references = [
        b" " + random_bytes(rng, alphabet, 900) for alphabet in (b"ab ", b"abcde ")
    ]
    texts = [
        b"",
        b"a" * LANE_BYTES,
        *(random_bytes(rng, b"aabbc z", 700) for _ in range(30)),
    ]
    chunked_texts = [
        [t[n : n + LANE_BYTES] for n in range(0, len(t), LANE_BYTES)] for t in texts
    ]

    counts = count_phrases(
        texts, [build_automaton([reference]) for reference in references]
    )
    assert counts.tolist() == [
        [
            sum(reference_phrase_count(chunk, reference) for chunk in chunks)
            for chunks in chunked_texts
        ]
        for reference in references
    ]


def test_counts_pairwise_overlaps_in_sparse_and_dense_columns():
    rng = random.Random(4)
    common, rare = range(5000), range(90_000)
    sets = [{*rng.sample(common, 2500), *rng.sample(rare, 99)} for _ in range(40)]
    sets.append(set())
    counts = count_pairwise_overlaps(
        [np.array(sorted(values), np.uint64) for values in sets]
    )
    for a, b in np.ndindex(counts.shape):
        assert a == b or counts[a, b] == len(sets[a] & sets[b])


def test_component_labels_match_reference():
    adjacency = np.random.default_rng(5).random((200, 200)) < 0.003
    adjacency |= adjacency.T
    expected = reference_connected_components(
        {node: set(np.flatnonzero(row)) for node, row in enumerate(adjacency)}
    )
    assert dict(enumerate(label_components(adjacency))) == expected
