"""Skew-aware many-to-one joins between two large tables.

Rows with a hot key are salted, and the matching lookup row is replicated once per salt. Adaptive
query execution (AQE) cannot be relied on for this: it does not split a skewed join when one side
comes directly from an aggregate. Without hot keys, these are plain joins.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from girolake.operators.skew import Crowds, find_hot_keys

# Salts hash to arbitrary tasks, so several per task are needed to balance the load.
_SALTS_PER_TASK = 16
_MAX_SALTS = 4096


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    row_id: str,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Left join ``df`` to ``lookup_df``, which has at most one row per ``key``.

    ``row_id`` distinguishes rows that share a join key. It also distributes null-key rows, which
    never match, across partitions. Hot keys are detected in ``sized_by``, a cheaper table with a
    similar key distribution, which defaults to ``df``.
    """
    salted_df, salt_cond = _salt_lookup_side(
        lookup_df, key, row_id, df if sized_by is None else sized_by
    )
    join_cond = (
        f"coalesce({key}, {row_id}) = _key AND {key} IS NOT NULL AND {salt_cond}"
    )
    return df.join(salted_df, F.expr(join_cond), "left").drop("_key", "_salt")


def _salt_lookup_side(
    lookup_df: DataFrame, key: str, row_id: str, sized_by: DataFrame
) -> tuple[DataFrame, str]:
    """Return the lookup table, keyed by ``_key`` and salted if needed, and the salt condition."""
    lookup_df = lookup_df.withColumnRenamed(key, "_key")
    hot_keys = find_hot_keys(sized_by, key).without_null()
    if not hot_keys:
        return lookup_df, "true"
    salted_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, {_salt_count_expr(hot_keys, '_key')} - 1)) AS _salt"
    )
    return salted_df, f"pmod(hash({row_id}), {_salt_count_expr(hot_keys, key)}) = _salt"


def _salt_count_expr(hot_keys: Crowds, key: str) -> str:
    """Return SQL for a key's salt count. If the hot key list is truncated, all keys are salted."""
    num_salts = min(
        math.ceil(max(hot_keys.listed.values()) * _SALTS_PER_TASK), _MAX_SALTS
    )
    return f"if({hot_keys.include(key)}, {num_salts}, {max(math.ceil(hot_keys.unlisted_tasks), 1)})"
