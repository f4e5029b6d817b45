"""Skew-aware window aggregates that spread hot keys across tasks.

Spark evaluates each window partition in a single task, which fails when one sender or payment
accounts for a large part of a table. Here such groups are range-partitioned into consecutive
slices of their sort order. The window is evaluated per slice, then combined with a carry-over
computed from one row of partial aggregates per slice. The result is identical to a plain window.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import Enum
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from girolake.functions import columns
from girolake.lake.scratch import checkpoint_to_parquet
from girolake.operators.skew import find_hot_keys


class WindowFrame(Enum):
    """Frame bounds for a window's ``ROWS BETWEEN`` clause."""

    BEFORE = "UNBOUNDED PRECEDING AND 1 PRECEDING"
    THROUGH = "UNBOUNDED PRECEDING AND CURRENT ROW"
    ALL = "UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class Running:
    """A window aggregate of ``value`` that can be merged from partial aggregates."""

    function: Literal["sum", "min", "max"]
    value: str
    frame: WindowFrame = WindowFrame.THROUGH

    def over(self, keys: Sequence[str], order: Sequence[str]) -> str:
        """Return the plain SQL window expression."""
        partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
        window = f"{partition_clause} ORDER BY {', '.join(order)} ROWS BETWEEN {self.frame.value}"
        return f"{self.function}({self.value}) OVER ({window})"

    def across_slices(self, partial_col: str) -> "Running":
        """Return the aggregate that computes a slice's carry-over from its group's partials."""
        frame = WindowFrame.ALL if self.frame is WindowFrame.ALL else WindowFrame.BEFORE
        return Running(self.function, partial_col, frame)

    def combine(self, local_col: str, carry_col: str) -> str:
        """Return SQL that merges a slice-local result with its carry-over; both may be null."""
        if self.frame is WindowFrame.ALL:
            return f"coalesce({carry_col}, {local_col})"
        if self.function == "sum":
            return f"coalesce({local_col} + {carry_col}, {local_col}, {carry_col})"
        return f"{'least' if self.function == 'min' else 'greatest'}({local_col}, {carry_col})"


ROW_NUMBER = Running("sum", "1")
GROUP_SIZE = Running("sum", "1", WindowFrame.ALL)


def with_running_aggregates_by_key(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    aggregates: Mapping[str, Running],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add window ``aggregates`` partitioned by ``key`` and sorted by ``order`` ascending.

    Null is treated as a regular key. Only rows with hot keys are range-partitioned; the rest use a
    plain window. Hot keys are detected in ``sized_by``, a cheaper table with a similar key
    distribution, which defaults to ``df``.
    """
    hot_keys = find_hot_keys(df if sized_by is None else sized_by, key)
    if not hot_keys:
        return _with_window_aggregates(df, [key], order, aggregates)
    is_hot_key = "true" if hot_keys.unlisted_tasks else hot_keys.include(key)
    non_skewed_df = _with_window_aggregates(
        df.filter(f"NOT ({is_hot_key})"), [key], order, aggregates
    )
    return non_skewed_df.unionByName(
        with_running_aggregates_by_range(
            df.filter(is_hot_key), order, aggregates, [key]
        )
    )


def with_running_aggregates_by_range(
    df: DataFrame,
    order: Sequence[str],
    aggregates: Mapping[str, Running],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add window ``aggregates`` in ascending ``order``, over the whole table or within ``keys``.

    Each slice is a range partition. Spark samples the range bounds nondeterministically, so the
    slices are checkpointed: a retried task must see the same rows in the same slice.
    """
    partitioned_df = df.repartitionByRange(*columns(*keys, *order))
    sliced_df = checkpoint_to_parquet(
        partitioned_df.withColumn("_slice", F.spark_partition_id())
    )
    slice_keys = [*keys, "_slice"]
    local_df = _with_window_aggregates(sliced_df, slice_keys, order, aggregates)

    partial_aggs = {
        f"{name}_part": f"{agg.function}({agg.value})"
        for name, agg in aggregates.items()
    }
    carry_aggs = {
        f"{name}_rest": agg.across_slices(f"{name}_part")
        for name, agg in aggregates.items()
    }
    partials_df = sliced_df.groupBy(*slice_keys).agg(*columns(**partial_aggs))
    carry_df = _with_window_aggregates(
        partials_df, keys, ["_slice"], carry_aggs
    ).select(*columns(*carry_aggs, **{f"_of_{name}": name for name in slice_keys}))

    join_cond = F.expr(" AND ".join(f"{name} <=> _of_{name}" for name in slice_keys))
    merged_cols = {
        name: F.expr(agg.combine(name, f"{name}_rest")).cast(
            local_df.schema[name].dataType
        )
        for name, agg in aggregates.items()
    }
    joined_df = local_df.join(carry_df, join_cond, "left")
    return joined_df.withColumns(merged_cols).drop("_slice", *carry_df.columns)


def _with_window_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, Running],
) -> DataFrame:
    window_exprs = {name: agg.over(keys, order) for name, agg in aggregates.items()}
    return df.select(*columns("*", **window_exprs))
