"""Tests for the blocked Jaccard similarity join against a brute-force all-pairs comparison."""

import random

import pytest

from girolake.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similarity_groups,
)
from girolake.llm.queries import near_duplicate_groups
from tests.llm.corpus import (
    assert_conflicting_columns_unchanged,
    documents,
    apply_random_edits,
    random_words,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import assert_tables_equal, expected_result, rows_by_key, records


def shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, 1))
        if words
    }


def edge_case_texts() -> list[str | None]:
    """Generate near-threshold clusters and chains, shared passages, exact ties and very short texts."""
    rng = random.Random(1)
    word_lists = []
    for length, copies in ((12, 20), (66, 30), (135, 150), (900, 10)):
        original, max_edits = random_words(rng, length), length // 30 + 1
        word_lists += [
            apply_random_edits(rng, original, rng.randint(0, max_edits))
            for _ in range(copies)
        ]
    chain = random_words(rng, 300)
    passage = random_words(rng, 80)
    word_lists += [chain[start : start + 100] for start in range(0, 200, 7)]
    word_lists += [passage + random_words(rng, rng.randint(1, 30)) for _ in range(40)]
    for num_shingles, num_shared in (
        (20, 17),
        (20, 16),
        (200, 170),
        (200, 169),
        (140, 119),
    ):
        words = random_words(rng, num_shingles + 3)
        word_lists += [words, words[: num_shared + 3]]
    rng.shuffle(word_lists)
    return [
        *map(" ".join, word_lists),
        None,
        "",
        " \n",
        "a b",
        "A\tB",
        "a b c",
        "É",
        "é",
        "x " * 99,
    ]


@pytest.mark.parametrize(("count_links", "panel_rows"), [(True, 40), (False, 6)])
def test_links_and_groups_match_brute_force_with_small_blocks(
    spark, count_links, panel_rows
):
    shingle_sets = {
        doc_id: shingles(text, 4) for doc_id, text in enumerate(edge_case_texts())
    }
    adjacency = {
        a: {
            b
            for b, set_b in shingle_sets.items()
            if 100 * len(set_a & set_b) >= 85 * len(set_a | set_b) > 0
        }
        - {a}
        for a, set_a in shingle_sets.items()
    }
    config = SimilarityConfig(
        4, 0.85, 0.1, sketch_bits=10, panel_rows=panel_rows, panel_entries=4000
    )
    docs = documents(spark, enumerate(edge_case_texts()))
    rows = rows_by_key(find_similarity_groups(docs, config, count_links), "doc_id")

    assert {
        n: (r["n_shingles"], r.get("n_links"), r["component_id"])
        for n, r in rows.items()
    } == {
        n: (
            len(shingle_sets[n]),
            len(adjacency[n]) if count_links else None,
            component_id,
        )
        for n, component_id in reference_connected_components(adjacency).items()
    }


def test_near_duplicate_groups_match_reference_sql(spark, regular):
    assert_tables_equal(
        near_duplicate_groups(spark, regular),
        expected_result(regular, "near_duplicate_groups"),
    )


def test_keeps_one_row_per_group_with_edge_case_rows(spark):
    rng = random.Random(2)
    text_a, text_b, text_c, long_text = (
        " ".join(random_words(rng, n)) for n in (60, 60, 60, 100_000)
    )
    expected = [
        (1, text_a),
        (1, text_b),
        (None, text_c),
        (3, None),
        (4, None),
        (5, ""),
        (6, long_text),
    ]
    duplicates = [
        (1, text_a),
        (2, f"{text_a} more"),
        (None, text_b),
        (None, text_c),
        (7, f"new {long_text}"),
    ]
    docs = with_conflicting_columns(documents(spark, duplicates + expected))

    deduplicated_df = drop_near_duplicates(docs)
    rows = records(deduplicated_df)

    assert deduplicated_df.columns == docs.columns
    assert_conflicting_columns_unchanged(rows)
    assert len(rows) == len(expected)
    assert {(row["doc_id"], row["text"]) for row in rows} == set(expected)
