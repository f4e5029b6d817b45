"""Tests for generic operators against brute-force results and under data skew."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from girolake.operators import skew
from girolake.operators.components import connected_components
from girolake.operators.joins import lookup_join
from girolake.operators.skew import SKEW_THRESHOLD_SETTING
from girolake.operators.versions import latest, version_struct_expr, version_string_expr
from girolake.operators.windows import (
    ROW_NUMBER,
    WindowFrame,
    Running,
    with_running_aggregates_by_key,
    with_running_aggregates_by_range,
)
from girolake.session import settings
from girolake.sources.catalog import SOURCES
from girolake.sources.extracts import read_full_extract
from tests.support import rows_by_key, get_physical_plan, records

FUNCTIONS = {"sum": sum, "min": min, "max": max}
AGGREGATES = {
    f"{function}_{frame.name}": Running(function, "value", frame)
    for function in FUNCTIONS
    for frame in WindowFrame
}
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
MANY_PARTITIONS_SETTINGS = {"spark.sql.shuffle.partitions": "24"}


def events() -> list[dict]:
    rng = random.Random(3)
    return [
        {
            "id": i,
            "key": rng.choice(["hot", "hot", None, f"k{rng.randrange(40)}"]),
            "time": rng.choice(
                [None, 77, rng.randrange(-300, 300), rng.randrange(300)]
            ),
            "value": rng.choice([None, rng.randrange(-50, 50)]),
        }
        for i in range(400)
    ]


def assert_running_values(actual_by_id: dict, group: list[dict]) -> None:
    group = sorted(
        group, key=lambda row: (row["time"] is not None, row["time"], row["id"])
    )
    for i, row in enumerate(group):
        frame_ends = {
            WindowFrame.BEFORE: i,
            WindowFrame.THROUGH: i + 1,
            WindowFrame.ALL: len(group),
        }
        for name, agg in AGGREGATES.items():
            values = [
                r["value"]
                for r in group[: frame_ends[agg.frame]]
                if r["value"] is not None
            ]
            expected = FUNCTIONS[agg.function](values) if values else None
            assert actual_by_id[row["id"]][name] == expected


def largest_task_share(df) -> float:
    with_partition_id_df = df.selectExpr("*", "spark_partition_id() AS task")
    partition_sizes = Counter(row["task"] for row in records(with_partition_id_df))
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize(
    ("crowded_from", "listed"), [(1000, 99), (100, 99), (5, 99), (2, 3)]
)
def test_running_aggregates_by_key_are_exact_for_any_number_of_hot_keys(
    spark, monkeypatch, crowded_from, listed
):
    monkeypatch.setattr(skew, "MAX_LISTED_GROUPS", listed)
    rows = events()
    with settings(spark, {SKEW_THRESHOLD_SETTING: str(crowded_from)}):
        result_df = with_running_aggregates_by_key(
            spark.createDataFrame(pa.Table.from_pylist(rows)),
            key="key",
            order=["time", "id"],
            aggregates=AGGREGATES,
        )
    assert result_df.columns == [*rows[0], *AGGREGATES]
    assert ("Join" in get_physical_plan(result_df)) == (crowded_from < len(rows))
    actual_by_id = rows_by_key(result_df, "id")
    for key in {row["key"] for row in rows}:
        assert_running_values(actual_by_id, [row for row in rows if row["key"] == key])


def test_running_aggregates_over_entire_table(spark):
    rows = events()
    with settings(spark, LARGE_TABLE_SETTINGS):
        df = spark.createDataFrame(pa.Table.from_pylist(rows))
        result_df = with_running_aggregates_by_range(df, ["time", "id"], AGGREGATES)
        assert_running_values(rows_by_key(result_df, "id"), rows)


def test_hot_key_with_tied_timestamps_is_distributed_across_partitions(spark):
    df = spark.range(20_000).selectExpr(
        "concat('rcpt_', id) AS name", "if(id % 2 = 0, -1, id) AS key", "0 AS time"
    )
    with settings(
        spark,
        LARGE_TABLE_SETTINGS
        | MANY_PARTITIONS_SETTINGS
        | {SKEW_THRESHOLD_SETTING: "1000"},
    ):
        numbered_df = with_running_aggregates_by_key(
            df, "key", ["time", "name"], {"place": ROW_NUMBER}
        )
        assert largest_task_share(numbered_df) < 0.2


def test_latest_partially_deduplicates_before_shuffle(spark):
    df = spark.range(100).selectExpr("id % 3 AS key", "id AS time")
    _, before_shuffle = get_physical_plan(latest(df, ["key"], ["time"])).split(
        "Exchange"
    )
    assert "WindowGroupLimit" in before_shuffle


@pytest.mark.parametrize("hot_key", ["NULL", "'7'"])
def test_lookup_join_distributes_null_and_hot_keys(spark, hot_key):
    df = spark.range(0, 40_000, numPartitions=16).selectExpr(
        "string(id) AS row_id", f"if(id % 2 = 0, {hot_key}, string(id)) AS key"
    )
    lookup_df = spark.range(1000).selectExpr("string(id) AS key").groupBy("key").count()
    with settings(spark, LARGE_TABLE_SETTINGS | {SKEW_THRESHOLD_SETTING: "1000"}):
        joined_df = lookup_join(df, lookup_df, key="key", row_id="row_id")
        assert largest_task_share(joined_df) < 0.2
        match_count = 500 if hot_key == "NULL" else 20_500
        assert tuple(joined_df.selectExpr("count(*)", "count(count)").first()) == (
            40_000,
            match_count,
        )


def test_lookup_join_salts_hot_keys_beyond_list_limit(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_LISTED_GROUPS", 2)
    df = spark.range(40_000).selectExpr("id AS row_id", "id % 4 AS key")
    lookup_df = spark.range(4).selectExpr("id AS key", "id AS detail")
    with settings(spark, LARGE_TABLE_SETTINGS | {SKEW_THRESHOLD_SETTING: "1000"}):
        joined_df = lookup_join(df, lookup_df, key="key", row_id="row_id")
        rows = records(
            joined_df.selectExpr("key", "detail", "spark_partition_id() AS task")
        )
    assert len(rows) == 40_000
    assert all(row["detail"] == row["key"] for row in rows)
    assert max(Counter((row["key"], row["task"]) for row in rows).values()) < 5000


@pytest.mark.parametrize("source", SOURCES.values(), ids=SOURCES)
def test_version_string_and_struct_sort_identically_for_each_data_type(
    spark, hostile, source
):
    df = read_full_extract(spark, hostile, source)
    rank_checks = [
        f"rank() OVER (ORDER BY {version_struct_expr(df, ['id'], [order_col])})"
        f" = rank() OVER (ORDER BY {version_string_expr(df, ['id'], [order_col])})"
        for order_col in {
            field.dataType: field.name for field in source.schema
        }.values()
    ]
    assert all(all(row) for row in df.selectExpr(*rank_checks).collect())


def test_connected_components_of_chain_star_ring_and_pair(spark):
    nodes = [f"n{i}" for i in random.Random(5).sample(range(1000), 132)]
    chain = nodes[:40]
    star = nodes[40:120]
    ring = nodes[120:130]
    pair = nodes[130:]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((star[0], leaf) for leaf in star),
        *zip(ring, ring[1:] + ring[:1], strict=True),
        tuple(pair),
        tuple(reversed(pair)),
    ]
    edges_df = spark.createDataFrame(
        pa.Table.from_pylist([{"a": a, "b": b} for a, b in edges])
    )

    components: dict[str, list[str]] = {}
    for row in records(connected_components(edges_df)):
        components.setdefault(row["component"], []).append(row["node"])

    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, [chain, star, ring, pair])
    )
