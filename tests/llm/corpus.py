"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Names that collide with the operators' internal columns, plus some that need quoting.
CONFLICTING_COLUMNS = (
    "doc",
    "TEXT_HASH",
    "_work0",
    "size",
    "words",
    "lines",
    "row",
    "spans",
    "a.b",
    "c`d",
)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with up to three partitions from ``(doc_id, text[, lang[, source]])`` rows."""
    records = [dict(zip(SCHEMA.names, row, strict=False)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA)).coalesce(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add each of ``CONFLICTING_COLUMNS``, with its own name as the value."""
    return docs.selectExpr(
        "*",
        *(f"'{name}' AS `{name.replace('`', '``')}`" for name in CONFLICTING_COLUMNS),
    )


def assert_conflicting_columns_unchanged(rows: list[dict]) -> None:
    """Assert that the columns added by :func:`with_conflicting_columns` are unchanged."""
    assert rows
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def random_words(rng: random.Random, count: int) -> list[str]:
    """Generate random words with a negligible chance of repeated sequences."""
    letters = "abcdefghijklmnopqrstuvwxyzéß"
    return ["".join(rng.choices(letters, k=rng.randint(3, 11))) for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = random_words(rng, rng.randint(0, 1))
    return words


def reference_connected_components(adjacency: dict[int, set[int]]) -> dict[int, int]:
    """Map each node to the smallest node id in its connected component."""
    component_ids: dict[int, int] = {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack.extend(adjacency[node])
    return component_ids
