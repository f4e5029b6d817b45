"""Tests comparing approximate distinct counts with exact counts."""

from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from girolake.kpis.queries import kpi_active_senders_approx
from girolake.quality.queries import profile_columns
from tests.support import rows_by_key


def is_close(estimate: int, exact: int) -> bool:
    return (
        estimate == 0 if exact == 0 else abs(estimate - exact) <= max(2, 0.05 * exact)
    )


@pytest.fixture(params=["large", "hostile", "empty"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_column_profile(spark, folder):
    profile = rows_by_key(profile_columns(spark, folder), "table_name", "column_name")

    assert len(profile) == 40
    for (table, column), stats in profile.items():
        values = pq.read_table(f"{folder}/{table}.parquet", columns=[column])[
            column
        ].to_pylist()
        non_null = [value for value in values if value is not None]
        numbers = [float(value) for value in non_null if type(value) in (Decimal, int)]
        timestamps = [value for value in non_null if isinstance(value, datetime)]
        assert is_close(stats.pop("distinct_count"), len(set(non_null)))
        assert stats == {
            "table_name": table,
            "column_name": column,
            "row_count": len(values),
            "null_count": len(values) - len(non_null),
            "max_length": max(
                (len(v) for v in non_null if isinstance(v, str)), default=None
            ),
            "min_number": min(numbers, default=None),
            "max_number": max(numbers, default=None),
            "min_time": min(timestamps, default=None),
            "max_time": max(timestamps, default=None),
        }
