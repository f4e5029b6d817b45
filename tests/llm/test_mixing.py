"""Tests for data mixing: budget allocation against an iterative reference, and sampling properties."""

import random
from collections import Counter, defaultdict

import pytest

from girolake.lake.scratch import checkpoint_to_parquet
from girolake.llm.mixing import apply_mix, plan_mix, assign_weights_round_robin
from girolake.session import settings
from tests.llm.corpus import (
    assert_conflicting_columns_unchanged,
    documents,
    with_conflicting_columns,
)
from tests.support import rows_by_key, get_physical_plan, records


def reference_allocation(sizes: dict, weights: dict) -> dict:
    targets: dict = {}
    while True:
        uncapped = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(uncapped.values())
        capped = {
            s: 3 * sizes[s]
            for s, weight in uncapped.items()
            if weight * scale > 3 * sizes[s]
        }
        if not capped:
            return targets | {
                source: weight * scale for source, weight in uncapped.items()
            }
        targets |= capped


def test_sources_approximate_capped_targets_with_even_repetition(spark):
    rng = random.Random(1)
    counts = {"Z": 300, "a": 2, "b": 30, "c": 45, "é": 110, None: 9}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (n, "w \t" * rng.randint(1, 20), None, source)
        for n, source in enumerate(sources)
    ]
    rows += [(-1, None, None, "d"), (-2, "", None, "Z"), (None, "no id", None, "a")]
    docs = with_conflicting_columns(documents(spark, [*rows, rows[0], rows[300]]))

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        plan = plan_mix(docs, assign_weights_round_robin(docs, (1, 2, 3)))
    plan_by_id = rows_by_key(plan, "doc_id")

    assert {n: row["size"] for n, row in plan_by_id.items()} == {
        n: len((text or "").split()) for n, text, *_ in rows
    }
    by_source = defaultdict(list)
    for row in plan_by_id.values():
        by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in by_source.items()
    }
    targets = reference_allocation(
        sizes, {"Z": 1, "a": 2, "b": 3, "c": 1, "d": 2, "é": 3, None: 1}
    )
    for source, source_rows in by_source.items():
        assert source_rows[0]["source_size"] == sizes[source]
        assert source_rows[0]["target"] == pytest.approx(targets[source])
        assert (
            abs(
                sum(row["size"] * row["copies"] for row in source_rows)
                - targets[source]
            )
            <= 10
        )
        copies = [row["copies"] for row in source_rows]
        assert max(copies) <= min(3, min(copies) + 1)

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        mixed_df = apply_mix(docs, checkpoint_to_parquet(plan))
        assert get_physical_plan(mixed_df).count("Exchange") == 2
    mixed_rows = records(mixed_df)
    assert_conflicting_columns_unchanged(mixed_rows)
    actual_copies = Counter(row["doc_id"] for row in mixed_rows)
    assert all(
        actual_copies[doc_id] == row["copies"] for doc_id, row in plan_by_id.items()
    )


def test_sampling_is_quality_weighted_and_independent_of_partitioning(spark):
    docs = documents(spark, [(n, "one word", None, "web") for n in range(6000)])
    weights = spark.sql("SELECT 'web' AS source, 1 AS weight")

    def sample_doc_ids(df) -> set[int]:
        plan = plan_mix(
            df, weights, budget_share=0.1, quality="array(0, 1, 4)[int(doc_id % 3)]"
        )
        return set(rows_by_key(plan.filter("copies > 0"), "doc_id"))

    sampled_ids = sample_doc_ids(docs)
    by_quality = Counter(doc_id % 3 for doc_id in sampled_ids)
    assert len(sampled_ids) == 600
    assert by_quality[0] == 0
    assert 3 < by_quality[2] / by_quality[1] < 4.5
    assert sample_doc_ids(docs.repartition(5, "doc_id")) == sampled_ids


@pytest.mark.parametrize("rows", [[], [(1, "word " * 200_000, None, "unlisted")]])
def test_samples_no_rows_from_empty_input_or_unweighted_source(spark, rows):
    docs = documents(spark, rows)
    plan = plan_mix(docs, spark.sql("SELECT 'web' AS source, 1 AS weight"))
    assert [(row["size"], row["copies"]) for row in records(plan)] == [
        (200_000, 0)
    ] * len(rows)
