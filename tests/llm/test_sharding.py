"""Tests that the Feistel shuffle is a deterministic, invertible permutation written in order."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from girolake.llm.feistel import FeistelCipher
from girolake.llm.sharding import assign_shards, shard_slot_to_row_number, write_shards
from girolake.session import settings
from tests.llm.corpus import (
    assert_conflicting_columns_unchanged,
    documents,
    with_conflicting_columns,
)
from tests.support import rows_by_key, get_physical_plan

ROWS = [
    *((n, f"text {n % 7}") for n in range(700)),
    *[(3, "one of many identical rows")] * 300,
    (None, "no id"),
    (None, None),
    (-1, ""),
    (-2, "long " * 200_000),
]


@pytest.fixture(scope="module")
def placed(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        return assign_shards(with_conflicting_columns(documents(spark, ROWS)), shards=8)


def test_cipher_is_an_invertible_permutation_for_each_domain_size(spark):
    def keyed_hash(arguments: str) -> str:
        return f"xxhash64({arguments})"

    numbers = spark.range(1, 130).selectExpr(
        "id AS n", "explode(sequence(0, id - 1)) AS x"
    )
    permuted = numbers.selectExpr(
        "*", f"{FeistelCipher(keyed_hash).number('x', 'n')} AS y"
    )
    restored = permuted.selectExpr(
        "*", f"{FeistelCipher(keyed_hash, inverse=True).number('y', 'n')} AS back"
    )
    rows = rows_by_key(restored, "n", "y")
    assert set(rows) == {(n, y) for n in range(1, 130) for y in range(n)}
    assert all(row["back"] == row["x"] for row in rows.values())


def test_rows_get_unique_slots_in_balanced_shuffled_shards(placed):
    assert "Python" not in get_physical_plan(placed)
    rows = rows_by_key(placed, "shard", "slot")
    assert set(rows) == {(n % 8, n // 8) for n in range(len(ROWS))}
    assert Counter((row["doc_id"], row["text"]) for row in rows.values()) == Counter(
        ROWS
    )
    assert_conflicting_columns_unchanged(list(rows.values()))
    slots, row_numbers = np.array(
        [(row["slot"], row["row_number"]) for row in rows.values()]
    ).T
    assert abs(np.corrcoef(slots, row_numbers)[0, 1]) < 0.1


def test_order_depends_on_seed_not_input_order_or_partitioning(spark, placed):
    docs = with_conflicting_columns(documents(spark, ROWS[::-1])).repartition(5, "text")
    assert rows_by_key(assign_shards(docs, 8), "shard", "slot") == rows_by_key(
        placed, "shard", "slot"
    )
    assert rows_by_key(assign_shards(docs, 8, seed=1), "shard", "slot") != rows_by_key(
        placed, "shard", "slot"
    )


def test_shard_and_slot_map_back_to_row_number(placed):
    result = placed.withColumn(
        "traced", shard_slot_to_row_number("shard", "slot", len(ROWS), 8)
    )
    assert result.filter("traced = row_number").count() == len(ROWS)


def test_shard_files_are_written_in_slot_order(spark, placed, tmp_path):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_shards(placed.select("doc_id", "shard", "slot"), str(tmp_path / "out"))
    for shard in range(8):
        files = sorted(tmp_path.glob(f"out/shard={shard}/*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(ROWS[shard::8])))


@pytest.mark.parametrize("rows", [[], [(1, "alone")]])
def test_overwrites_shard_column_in_empty_and_single_row_tables(spark, rows):
    result = assign_shards(documents(spark, rows).selectExpr("*", "'old' AS shard"), 8)
    assert list(rows_by_key(result, "shard", "slot")) == [(0, 0)] * len(rows)
