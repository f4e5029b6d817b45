"""Test helpers for comparing results and inspecting query plans."""

import math
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from inspect import getmembers, isfunction
from io import StringIO
from pathlib import Path
from threading import Lock
from types import ModuleType

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from girolake import plain_sql
from girolake.lake.store import TableStore
from tests.made_up import to_arrow_table

_OUTPUT_CAPTURE_LOCK = Lock()


def list_queries(module: ModuleType, exclude: Sequence[str] = ()) -> list[Callable]:
    """Return the public functions defined in a module, except those named in ``exclude``."""
    return [
        function
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__
        and name[0] != "_"
        and name not in exclude
    ]


def frame(spark: SparkSession, source_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from raw rows using the source's schema."""
    return spark.createDataFrame(to_arrow_table(source_name, rows))


def records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    return _as_arrow(result).to_pylist()


def rows_by_key(result: DataFrame | pa.Table, *keys: str) -> dict:
    """Index rows by the given key columns, asserting that the key is unique."""
    rows = records(result)
    by_key = {
        tuple(row[k] for k in keys) if keys[1:] else row[keys[0]]: row for row in rows
    }
    assert len(by_key) == len(rows)
    return by_key


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a DuckDB query against a folder of Parquet extracts."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for file in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        return pa.table(connection.sql(sql))


def expected_result(folder: str, name: str) -> pa.Table:
    """Compute the expected result for ``name`` from its reference SQL."""
    return run_sql(folder, plain_sql.build_statement(name))


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    actual = _as_arrow(actual)
    expected = _as_arrow(expected)
    assert actual.schema.names == expected.schema.names, (
        actual.schema.names,
        expected.schema.names,
    )
    for field, expected_field in zip(actual.schema, expected.schema, strict=True):
        assert (
            field.type == expected_field.type
        ), f"{field.name} is {field.type}, not {expected_field.type}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        mismatched = [
            name for name in row if not _values_equal(row[name], expected_row[name])
        ]
        assert not mismatched, f"{mismatched} differ:\n{row}\n{expected_row}"


def assert_matches_sql(spark: SparkSession, folder: str, query: Callable) -> None:
    """Assert that a query's result matches the reference SQL of the same name."""
    assert_tables_equal(query(spark, folder), expected_result(folder, query.__name__))


def run_queries(
    spark: SparkSession, folder: str, queries: list[Callable]
) -> dict[Callable, Future]:
    """Run queries concurrently to save time. Each future returns ``(rows, plan)`` or raises."""

    def run(query: Callable) -> tuple[pa.Table, str]:
        result = query(spark, folder)
        return result.toArrow(), get_physical_plan(result)

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {query: pool.submit(run, query) for query in queries}


def assert_correct_and_scalable(future: Future, folder: str, query: Callable) -> None:
    """Check a :func:`run_queries` result against its reference SQL and for unscalable operators."""
    rows, plan = future.result()
    assert_tables_equal(rows, expected_result(folder, query.__name__))
    for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, or the final adaptive plan if an action has already run."""
    with _OUTPUT_CAPTURE_LOCK, redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


@contextmanager
def stop_at_publish(
    is_moment: Callable[[dict], bool], afterwards: bool = False
) -> Iterator[None]:
    """Inject and expect a failure before or after a publish whose metadata matches ``is_moment``."""
    original_publish = TableStore.publish

    def publish_or_fail(store: TableStore, *tables, **metadata) -> None:
        if afterwards or not is_moment(metadata):
            original_publish(store, *tables, **metadata)
        if is_moment(metadata):
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(TableStore, "publish", publish_or_fail)
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    fields = {
        field.name: (
            pa.timestamp("us", "UTC")
            if pa.types.is_timestamp(field.type)
            else field.type
        )
        for field in table.schema
    }
    return table.cast(pa.schema(fields))


def _sorted_rows(table: pa.Table) -> list[dict]:
    sort_columns = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    return sorted(
        table.to_pylist(), key=lambda row: [repr(row[name]) for name in sort_columns]
    )


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
