"""Ordering and deduplication of record versions.

Versions are compared column by column, with nulls lowest and strings ordered by code point. Each
task reduces its rows to one per key before the shuffle, so even a record with a billion duplicates
causes no skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType, StringType, TimestampType

from girolake.functions import columns


def version_order_columns(
    df: DataFrame, key_cols: Sequence[str], recency_cols: Sequence[str]
) -> list[str]:
    """Return the quoted non-key columns in the order used to compare versions.

    ``recency_cols`` come first. The remaining columns, in schema order, act as tiebreakers, so the
    selected version does not depend on input row order.
    """
    tiebreakers = [
        name for name in df.columns if name not in (*key_cols, *recency_cols)
    ]
    return [f"`{name}`" for name in (*recency_cols, *tiebreakers)]


def version_struct_expr(
    df: DataFrame, key_cols: Sequence[str], recency_cols: Sequence[str]
) -> str:
    """Return SQL for a version struct, so ``max`` can find the latest version without a window."""
    return f"struct({', '.join(version_order_columns(df, key_cols, recency_cols))})"


def version_string_expr(
    df: DataFrame, key_cols: Sequence[str], recency_cols: Sequence[str]
) -> str:
    """Return SQL that encodes a version as printable ASCII, for use outside Spark.

    The encoding preserves the sort order of :func:`version_struct_expr`.
    """
    parts = []
    for column in version_order_columns(df, key_cols, recency_cols):
        match df.schema[column.strip("`")].dataType:
            case StringType():
                hex_expr = f"hex({column})"
            case TimestampType():
                hex_expr = _sortable_hex_expr(f"unix_micros({column})")
            case DecimalType(scale=scale):
                hex_expr = _sortable_hex_expr(f"{column} * {10**scale}")
            case _:
                hex_expr = _sortable_hex_expr(column)
        parts.append(f"coalesce('+' || {hex_expr}, '')")
    return f"concat_ws(' ', {', '.join(parts)})"


def latest(
    df: DataFrame, key_cols: Sequence[str], recency_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key_cols``, keeping the entire latest row for each key."""
    return greatest(df, key_cols, version_order_columns(df, key_cols, recency_cols))


def greatest(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_cols`` values for each key.

    Spark optimizes the ``row_number() = 1`` filter into a group limit before and after the shuffle.
    """
    order_by = ", ".join(f"{column} DESC" for column in order_cols)
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(key_cols)} ORDER BY {order_by})"
    )
    return (
        df.selectExpr("*", f"{row_number_expr} AS _place")
        .filter("_place = 1")
        .drop("_place")
    )


def compute_changelog(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    key_cols: Sequence[str],
    recency_cols: Sequence[str],
) -> DataFrame:
    """Return the versions that ``incoming_df`` supersedes (``sign`` -1) or makes current (1).

    Stale and duplicate rows produce no changes.
    """
    version_expr = version_struct_expr(incoming_df, key_cols, recency_cols)
    existing_versions = existing_df.select(
        *columns(*key_cols, version=version_expr, is_stored="true")
    )
    incoming_versions = incoming_df.select(
        *columns(*key_cols, version=version_expr, is_stored="false")
    )
    return (
        existing_versions.union(incoming_versions)
        .groupBy(*key_cols)
        .agg(*columns(before="max(if(is_stored, version, NULL))", after="max(version)"))
        .filter("NOT before <=> after")
        .selectExpr(*key_cols, "stack(2, -1, before, 1, after) AS (sign, version)")
        .filter("version IS NOT NULL")
        .selectExpr(*key_cols, "version.*", "sign")
    )


def _sortable_hex_expr(number_expr: str) -> str:
    """Return SQL for a 16-digit hex encoding, with the sign bit flipped so negatives sort first."""
    return f"lpad(hex(bigint({number_expr}) ^ shiftleft(1L, 63)), 16, '0')"
