"""Tests for contamination detection against a brute-force n-gram search, and for span removal."""

import random
import re

from girolake.llm.decontamination import (
    DecontaminationConfig,
    decontaminate,
    find_contamination,
)
from girolake.llm.queries import benchmark_overlap
from tests.llm.corpus import (
    assert_conflicting_columns_unchanged,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_tables_equal, expected_result, rows_by_key, records


def make_items(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def reference_contamination(
    text: str | None, items: list[tuple], ngram_size: int
) -> tuple[int, int, list[str]]:
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        width = min(ngram_size, len(item_words))
        ngrams = [
            item_words[n : n + width]
            for n in range(len(item_words) - width + 1)
            if item_words
        ]
        for start in (n for n in range(len(words)) if words[n : n + width] in ngrams):
            hit_positions.update(range(start, start + width))
            matched_ids.add(item_id)
    return len(words), len(hit_positions), sorted(map(str, matched_ids - {None}))


def test_benchmark_overlap_matches_reference_sql(spark, regular):
    assert_tables_equal(
        benchmark_overlap(spark, regular), expected_result(regular, "benchmark_overlap")
    )


def test_finds_overlapping_long_and_short_items_across_automata(spark):
    rng = random.Random(1)

    def random_text(min_words: int, max_words: int) -> str:
        words = rng.choices(
            ["a", "A", "b", "é", "É7"], k=rng.randint(min_words, max_words)
        )
        return "".join(word + rng.choice([" ", "_", ",\n"]) for word in words)

    items = [
        *((n, random_text(3, 12)) for n in range(40)),
        (7, random_text(5, 5)),
        (None, random_text(4, 4)),
    ]
    items += [items[0], (100, None), (101, "?"), (102, "solo"), (103, "b solo")]
    texts = [
        *(random_text(0, 40) for _ in range(300)),
        None,
        "",
        "a b solo",
        "b",
        "solo",
    ]
    docs = documents(spark, [*enumerate(texts), (0, texts[0])])

    config = DecontaminationConfig(words=6, automaton_bytes=400)
    rows = rows_by_key(
        find_contamination(docs, make_items(spark, items), config), "doc_id"
    )

    assert {
        n: (row["n_words"], row["n_hit"], row["item_ids"]) for n, row in rows.items()
    } == {n: reference_contamination(text, items, 6) for n, text in enumerate(texts)}


def test_removes_spans_at_length_and_coverage_thresholds(spark):
    question = (
        "One two three, four five six sévèn eight nine ten eleven twelve 13 14 15 16?"
    )
    filler = "Ünrelated words. " * 50_000
    cases = [
        (1, f"{filler}{question} End", f"{filler}? End"),
        (2, f"{filler}ONE two three four five six sévèn eight nine!", None),
        (3, "Some more of é: red green blue, so on", "Some more of é: , so on"),
        (None, "Only red green is too little", None),
        (None, "Only red green is too little", None),
        (4, None, None),
        (5, "", None),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*cases, (6, f"Mostly {question}")])
    )
    items = make_items(spark, [(1, question), (2, "red green blue black")])

    cleaned_df = decontaminate(
        docs.withColumnRenamed("lang", "cut"),
        items,
        DecontaminationConfig(item_share=0.75),
    )
    rows = records(cleaned_df)

    assert_conflicting_columns_unchanged(rows)
    assert sorted(repr((row["doc_id"], row["text"])) for row in rows) == sorted(
        repr((doc_id, cleaned_text or text)) for doc_id, text, cleaned_text in cases
    )


def test_longest_match_can_exceed_ngram_size(spark):
    items = make_items(spark, [(1, "a b c d e f")])
    docs = documents(spark, [(1, "a b c x b c d e f")])
    [row] = records(find_contamination(docs, items, DecontaminationConfig(words=3)))
    assert (row["n_hit"], row["longest_match"]) == (8, 5)


def test_empty_benchmark_produces_no_matches(spark):
    [row] = records(
        find_contamination(documents(spark, [(1, "two words")]), make_items(spark, []))
    )
    assert (row["n_words"], row["n_hit"], row["item_ids"]) == (2, 0, [])
