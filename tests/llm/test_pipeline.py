"""End-to-end tests for the corpus pipeline stages."""

import random
from collections import Counter

import corpus_pipeline
from girolake.lake.scratch import checkpoint_to_parquet
from tests.llm.corpus import (
    assert_conflicting_columns_unchanged,
    documents,
    with_conflicting_columns,
)
from tests.support import rows_by_key, records

SYLLABLES = {
    "aa": ["ka", "ta", "mo", "ri", "nu", "so"],
    "bb": ["zel", "wig", "fey", "bch", "él"],
}


def random_text(lang: str, rng: random.Random, num_words: int = 80) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(num_words)
    )


def write_corpus(docs, items, folder) -> str:
    docs.write.parquet(f"{folder}/documents.parquet")
    items.withColumnRenamed("doc_id", "item_id").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    rng = random.Random(1)
    question = random_text("aa", rng, 12)
    sources = ["big"] * 40 + ["small"] * 5 + [None] * 15
    langs = ["aa", "bb"] * 30
    clean_rows = [
        (n, random_text(lang, rng), lang, sources[n]) for n, lang in enumerate(langs)
    ]
    clean_rows += [
        (None, random_text("aa", rng), None, "big"),
        (60, random_text("bb", rng, 9000), "bb"),
    ]
    bad_rows_by_stage = {
        "language_id": [(70, None, "aa"), (71, "", "aa"), (72, "1 2 3", None)],
        "near_duplicates": [
            clean_rows[0],
            (80, clean_rows[1][1], "bb"),
            (81, f"{clean_rows[2][1]} kata", "aa"),
        ],
        "decontamination": [(90, f"{random_text('aa', rng)} {question}", "aa")],
    }
    rows = [
        *clean_rows,
        *(row for bad_rows in bad_rows_by_stage.values() for row in bad_rows),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    folder = write_corpus(docs, documents(spark, [(1, question)]), tmp_path)

    stages = dict(corpus_pipeline.STAGES)
    schema = docs.dtypes
    expected_counts = Counter(row[:2] for row in rows)
    for name, bad_rows in bad_rows_by_stage.items():
        docs = checkpoint_to_parquet(stages[name](spark, docs, folder))
        expected_counts -= Counter(row[:2] for row in bad_rows)
        assert (
            Counter((row["doc_id"], row["text"]) for row in records(docs))
            == expected_counts
        )

    mixed_df = checkpoint_to_parquet(stages["mixing"](spark, docs, folder))
    copies = Counter(row["doc_id"] for row in records(mixed_df))
    assert mixed_df.dtypes == schema
    assert {copies[n] for n in range(40)} == {0, 1}
    assert {copies[n] for n in range(40, 45)} == {3}

    sharded_rows = rows_by_key(
        stages["sharding"](spark, mixed_df, folder), "shard", "slot"
    )
    assert Counter(row["doc_id"] for row in sharded_rows.values()) == copies
    assert_conflicting_columns_unchanged(list(sharded_rows.values()))


def test_empty_corpus_produces_empty_shards(spark, tmp_path):
    empty_df = documents(spark, [])
    result = corpus_pipeline.run(spark, write_corpus(empty_df, empty_df, tmp_path))
    assert result.columns == [*empty_df.columns, "row_number", "shard", "slot"]
    assert result.count() == 0
