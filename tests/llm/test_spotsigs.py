"""Tests for spot signatures and similarity matching against a brute-force reference."""

import random
import re

import pytest

from girolake.llm.spotsigs import (
    STOP_WORDS,
    add_signatures,
    fingerprint_to_hex,
    group_by_similarity,
    jaccard_similarity,
)
from tests.llm.corpus import (
    assert_conflicting_columns_unchanged,
    documents,
    apply_random_edits,
    random_words,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import rows_by_key, get_physical_plan, records


def spot_signatures(text: str | None) -> set[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    signatures = set()
    for position, word in enumerate(words):
        content_words = [
            token for token in words[position + 1 :] if token not in STOP_WORDS
        ]
        if word in STOP_WORDS and content_words:
            signatures.add((word, *content_words[:5:2]))
    return signatures or {
        (word, *words[n + 1 : n + 6 : 2]) for n, word in enumerate(words)
    }


def random_prose(rng: random.Random, count: int) -> list[str]:
    stop_words = sorted(STOP_WORDS)
    return [
        rng.choice([word, word, rng.choice(stop_words)])
        for word in random_words(rng, count)
    ]


def texts() -> list[str | None]:
    rng = random.Random(1)
    variants = []
    for length in (20, 90, 100, 200, 210):
        original = random_prose(rng, length)
        variants += [
            apply_random_edits(rng, original, rng.randint(0, 6)) for _ in range(25)
        ]
    samples = [" ".join(words) for words in variants]
    return [
        *samples,
        samples[0].upper().replace(" ", ", "),
        None,
        "",
        "?!",
        "of the",
        "home | shop",
    ]


def test_signatures_match_brute_force(spark):
    docs = with_conflicting_columns(documents(spark, enumerate(texts())))
    result = add_signatures(docs.selectExpr("*", "0 AS signatures"))
    assert "Python" not in get_physical_plan(result)
    rows = records(result)
    assert_conflicting_columns_unchanged(rows)

    pairs = [(set(row["signatures"]), spot_signatures(row["text"])) for row in rows]
    for hashes_a, ref_a in pairs:
        assert all(
            len(hashes_a & hashes_b) == len(ref_a & ref_b) for hashes_b, ref_b in pairs
        )


@pytest.mark.parametrize(
    ("one", "other", "at_least", "wanted"),
    [
        ("1, 2, 3", "2, 3, 4, 5", 0, 0.4),
        ("1, 2, 3, 4", "1, 2, 3, 4, 5", 0.8, 0.8),
        ("1, 2, 3", "1, 2, 3, 4, 5", 0.8, 0),
        ("", "1", 0, 0),
        ("", "", 0.8, 1),
    ],
)
def test_jaccard_similarity_matches_known_values(spark, one, other, at_least, wanted):
    array_exprs = (
        f"CAST(array({elements}) AS ARRAY<LONG>)" for elements in (one, other)
    )
    assert (
        spark.sql(f"SELECT {jaccard_similarity(*array_exprs, at_least)}").first()[0]
        == wanted
    )


def test_fingerprint_covers_end_of_very_long_text(spark):
    text = " ".join(random_prose(random.Random(2), 100_000))
    docs = documents(spark, [(None, text), (None, text), (1, f"{text} the end")])
    original, duplicate, extended = records(
        add_signatures(docs).selectExpr(f"{fingerprint_to_hex('signatures')} AS text")
    )
    assert original == duplicate != extended


@pytest.mark.parametrize("panel_entries", [512, 2])
def test_groups_match_all_pairs_comparison(spark, panel_entries):
    signatures = dict(enumerate(map(spot_signatures, texts())))
    adjacency = {
        a: {
            b
            for b, right in signatures.items()
            if left and 5 * len(left & right) >= 4 * len(left | right)
        }
        for a, left in signatures.items()
    }
    rows = [*enumerate(texts()), (0, texts()[0]), (None, texts()[0])]
    docs = with_conflicting_columns(documents(spark, rows))
    groups = group_by_similarity(docs, panel_entries=panel_entries)

    assert groups.count() == len(rows)
    actual = {
        doc_id: row["group_id"]
        for doc_id, row in rows_by_key(groups.distinct(), "doc_id").items()
    }
    assert actual == reference_connected_components(adjacency) | {None: 0}


def test_empty_table_has_no_groups(spark):
    assert group_by_similarity(documents(spark, [])).count() == 0
