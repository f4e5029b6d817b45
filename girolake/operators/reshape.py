"""Helpers to unpivot columns, union tables and fill gaps in daily time series."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from girolake.functions import columns, literal


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by name. With ``fill_missing``, missing columns are filled with nulls."""
    dfs = list(dfs)
    if len(dfs) <= 1:
        return dfs[0]
    # Spark analyses the plan after every union, so a balanced tree is faster than a linear chain.
    middle = len(dfs) // 2
    left_df, right_df = (
        union_all(half, fill_missing) for half in (dfs[:middle], dfs[middle:])
    )
    return left_df.unionByName(right_df, fill_missing)


def explode_groupings(
    rows: DataFrame, label_col: str, value_col: str, groupings: Mapping[str, str]
) -> DataFrame:
    """Repeat each row per grouping, with its name in ``label_col`` and its value in ``value_col``.

    Grouping by these two columns then computes several groupings in one pass over the input.
    """
    stack_args = ", ".join(
        f"{literal(name)}, {expr}" for name, expr in groupings.items()
    )
    return rows.selectExpr(
        "*", f"stack({len(groupings)}, {stack_args}) AS (`{label_col}`, `{value_col}`)"
    )


def fill_missing_days(
    daily_df: DataFrame,
    series_cols: Sequence[str] = (),
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Add a row with null values for every missing ``date_day`` in each series.

    Each series spans its own first to last day unless wider bounds are given. ``daily_df`` has one
    row per series and day, so a window partition is bounded by the number of calendar days.
    """
    partition_clause = f"PARTITION BY {', '.join(series_cols)}" if series_cols else ""
    window = f"OVER ({partition_clause} ORDER BY date_day)"
    date_ranges = daily_df.select(
        *columns(
            "*",
            _from=f"if(row_number() {window} = 1, least({literal(start_date)}, date_day), date_day)",
            _to=f"coalesce(lead(date_day) {window} - 1, greatest({literal(end_date)}, date_day))",
        )
    )
    value_cols = [
        name for name in daily_df.columns if name not in (*series_cols, "date_day")
    ]
    return date_ranges.selectExpr("*", "explode(sequence(_from, _to)) AS _day").select(
        *columns(
            *series_cols,
            **{name: f"if(_day = date_day, {name}, NULL)" for name in value_cols},
        ),
        *columns(date_day="_day"),
    )


def constant_table(
    spark: SparkSession, schema: pa.Schema, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame from local rows, embedded in the plan instead of parallelized."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))
