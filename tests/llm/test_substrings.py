"""Tests that substring deduplication removes long duplicate spans and preserves all other text."""

import random
from collections import defaultdict

import pytest

from girolake.llm.queries import deduplicated_passages, read_table
from girolake.llm.substrings import chunk_texts, deduplicate_substrings
from tests.llm.corpus import (
    assert_conflicting_columns_unchanged,
    documents,
    random_words,
    with_conflicting_columns,
)
from tests.support import rows_by_key, records


def removed_word_positions(row: dict) -> set[int]:
    spans = row["removed_spans"]
    return {
        position
        for span in spans
        for position in range(span["first_word"], span["end_word"])
    }


def test_removes_long_duplicates_at_any_offset_and_keeps_short_ones(spark):
    rng = random.Random(1)
    rows, duplicate_spans = [], {}
    for length in [50] * 150 + [30] * 50 + [400]:
        passage = random_words(rng, length)
        for copy_index in range(3):
            prefix, suffix = (
                random_words(rng, rng.choice([0, 1, 7, 40])) for _ in "ba"
            )
            if copy_index and length >= 50:
                duplicate_spans[len(rows)] = range(len(prefix), len(prefix) + length)
            rows.append((len(rows), rng.choice(" \n").join(prefix + passage + suffix)))

    result = rows_by_key(deduplicate_substrings(documents(spark, rows)), "doc_id")

    for doc_id, text in rows:
        row = result[doc_id]
        passage = duplicate_spans.get(doc_id, range(0))
        removed = removed_word_positions(row)
        assert set(passage[10:-10]) <= removed <= set(passage)
        assert row["n_removed_words"] == len(removed)
        assert row["text"].split() == [
            w for n, w in enumerate(text.split()) if n not in removed
        ]
        assert removed or row["text"] == text


def test_insertion_changes_only_nearby_chunks(spark):
    words = random_words(random.Random(2), 2000)
    docs = documents(
        spark, enumerate(map(" ".join, [words, [*words[:99], "new", *words[99:]]]))
    )
    digests = defaultdict(set)
    for chunk in records(chunk_texts(docs, 10)):
        digests[chunk["doc"]].add(chunk["digest"])
    assert len(digests[0]) >= 200
    assert 1 <= len(digests[0] - digests[1]) <= 6


def test_handles_edge_case_rows(spark):
    rng = random.Random(3)
    passage, repeated, long_text = (
        " ".join(random_words(rng, n)) for n in (60, 60, 100_000)
    )
    rows = [
        (1, passage),
        (1, passage),
        (None, passage),
        (2, None),
        (3, ""),
        (4, f"{repeated} {repeated}"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (5, long_text), (6, long_text), (6, long_text)])
    )
    result = records(deduplicate_substrings(docs.selectExpr("*", "0 AS removed_spans")))

    assert_conflicting_columns_unchanged(result)
    texts = defaultdict(list)
    for row in result:
        texts[row["doc_id"]].append(row["text"])
    [deduplicated] = texts.pop(4)
    assert deduplicated.startswith(repeated)
    assert len(deduplicated.split()) <= 80
    assert texts == {
        1: [passage] * 2,
        None: [""],
        2: [None],
        3: [""],
        5: [long_text],
        6: ["", ""],
    }


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_preserves_row_count_for_empty_table_and_null_text(spark, rows):
    assert deduplicate_substrings(documents(spark, rows)).count() == len(rows)


def test_deduplicates_every_repeated_fifty_word_window_in_corpus(spark, regular):
    result = rows_by_key(deduplicated_passages(spark, regular), "doc_id")
    seen = set()
    for doc_id, row in sorted(
        rows_by_key(read_table(spark, regular), "doc_id").items()
    ):
        words = row["text"].split()
        removed = removed_word_positions(result[doc_id])
        for start in range(len(words) - 49):
            window_hash = hash(tuple(words[start : start + 50]))
            assert window_hash not in seen or removed.issuperset(
                range(start + 10, start + 40)
            )
            seen.add(window_hash)
