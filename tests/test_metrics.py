"""Tests for metric layer queries and request validation."""

import re
import shutil

import pytest
from girolake.metrics import (
    MetricRequestError,
    query_metrics,
    validate_metrics,
)
from girolake.warehouse import Warehouse
from tests.support import assert_tables_equal, get_physical_plan


@pytest.fixture
def warehouse(spark, hostile) -> Warehouse:
    return Warehouse.open(spark, hostile)


def test_ungrouped_metrics_from_different_sources_return_single_row(warehouse):
    metrics = ["returning_senders", "active_senders", "new_senders"]
    [row] = query_metrics(warehouse, metrics).collect()
    assert row.returning_senders == row.active_senders - row.new_senders


def test_metrics_match_mart_at_same_grain(warehouse):
    rates = ["dispute_rate", "refund_rate"]
    metrics_df = query_metrics(
        warehouse, rates, ["metric_time__month", "payment_method__method"]
    )
    mart_df = warehouse["mart_risk"].select("payment_month", "payment_method", *rates)
    assert_tables_equal(metrics_df.toDF(*mart_df.columns), mart_df)


def test_validation_triggers_no_spark_jobs(spark, warehouse):
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    job_ids_before = set(get_job_ids())
    validate_metrics(warehouse)
    assert set(get_job_ids()) <= job_ids_before


def test_payment_metric_grouped_by_payment_dimensions_needs_no_join(warehouse):
    group_by = ["payment_method__payment_method_category", "metric_time__quarter"]
    assert "Join" not in get_physical_plan(
        query_metrics(warehouse, ["fraud_failure_rate"], group_by)
    )


@pytest.mark.parametrize(
    ("request_parts", "complaint"),
    [
        ({"metrics": []}, "no metric"),
        ({"metrics": ["profit"]}, "unknown metric profit"),
        ({"metrics": ["tpv_usd", "tpv_usd"]}, "twice"),
        ({"metrics": ["tpv_usd"], "group_by": ["user_id"]}, "unknown dimension"),
        (
            {"metrics": ["tpv_usd"], "group_by": ["user__cohort_month__day"]},
            "unknown dimension",
        ),
        ({"metrics": ["tpv_usd"], "order_by": ["-take_rate"]}, "cannot order"),
        (
            {"metrics": ["success_rate"], "group_by": ["corridor__subregion"]},
            "payments have no",
        ),
        (
            {"metrics": ["success_rate"], "where": "corridor__subregion = ''"},
            "payments have no",
        ),
        ({"metrics": ["success_rate"], "where": "amount_usd > 100"}, "not a condition"),
        ({"metrics": ["tpv_usd"], "where": "user_id IS NOT NULL"}, "not a condition"),
        ({"metrics": ["tpv_usd"], "where": "country = 'MX'"}, "not a condition"),
        (
            {"metrics": ["tpv_usd"], "where": "corridor__country_code ="},
            "not a condition",
        ),
        (
            {"metrics": ["retry_rate"], "group_by": ["payment_method__method"]},
            "attempts have no",
        ),
    ],
)
def test_invalid_requests_are_rejected(warehouse, request_parts, complaint):
    with pytest.raises(MetricRequestError, match=complaint):
        query_metrics(warehouse, **request_parts)
