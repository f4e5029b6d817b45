"""Tests for warehouse models against reference SQL and manually calculated results."""

from datetime import date
from decimal import Decimal
from hashlib import md5

import pytest

from girolake.models import queries
from girolake.models.calendar import Calendar
from girolake.operators.skew import SKEW_THRESHOLD_SETTING
from girolake.warehouse import Warehouse
from tests.made_up import at, disbursement, payment, receipt
from tests.support import (
    frame,
    rows_by_key,
    get_physical_plan,
    list_queries,
    records,
    run_queries,
)


def make_warehouse(
    spark, payments=(), receipts=(), disbursements=(), **options
) -> Warehouse:
    return Warehouse.of(
        payments=frame(spark, "payments", list(payments)),
        receipts=frame(spark, "receipts", list(receipts)),
        disbursements=frame(spark, "disbursements", list(disbursements)),
        **options,
    )


@pytest.fixture(scope="module")
def outcomes(spark, extracts):
    return run_queries(spark, extracts, list_queries(queries))


def test_deduplication_keeps_entire_latest_row_and_breaks_ties_deterministically(spark):
    versions = [
        payment("p", status="refunded", amount=None, updated_at=at("2026-03-05")),
        payment("p", status="failed", amount=None, updated_at=at("2026-03-05")),
        payment("p", status="started", updated_at=None),
        payment("p"),
    ]
    for rows in (versions, versions[::-1] * 2):
        [current] = records(make_warehouse(spark, rows)["stg_payments"])
        assert (current["status"], current["amount_usd"]) == ("REFUNDED", None)


def test_retried_payment_is_counted_once_using_latest_attempt(spark):
    warehouse = make_warehouse(
        spark,
        [payment("p")],
        [
            receipt("first", "p"),
            receipt(
                "second",
                "p",
                destination_currency="usd",
                created_at=at("2026-03-02 11:00"),
            ),
        ],
        [
            disbursement("d-first", status="Rejected"),
            disbursement("d-second", updated_at=at("2026-03-02 11:30:59")),
        ],
    )
    [transfer] = records(warehouse["fct_transfers"])
    assert transfer["receipt_id"] == "second"
    assert transfer["minutes_to_complete"] == 90
    assert transfer["corridor_key"] == md5(b"MX|USD").hexdigest()
    assert transfer["payment_created_date_key"] == 20260302
    [day] = records(warehouse["mart_finance_daily"])
    assert (day["corridor_name"], day["tpv_usd"], day["fee_revenue_usd"]) == (
        "MX-USD",
        103,
        3,
    )


def test_amount_mismatches_are_classified_in_order_of_precedence(spark):
    cases = {
        "equal": ("103", "3", None),
        "zero": ("0", "3", "NEGATIVE_OR_ZERO_AMOUNT"),
        "no fee": ("103", "0", "FEE_NOT_RECORDED"),
        "a cent less": ("102.99", "3", "RECEIPT_HIGHER"),
        "a cent more": ("103.01", "3", "OTHER"),
    }
    warehouse = make_warehouse(
        spark,
        [
            payment(name, amount=Decimal(amount))
            for name, (amount, _, _) in cases.items()
        ],
        [receipt(name, name, fee=Decimal(fee)) for name, (_, fee, _) in cases.items()],
    )
    transfers = rows_by_key(warehouse["trf_transfers"], "payment_id")
    for name, (_, _, expected_type) in cases.items():
        assert transfers[name]["amount_mismatch_type"] == expected_type


def test_negative_duration_is_null_for_disbursements_but_kept_for_transfers(spark):
    early_payout = disbursement("d-r", updated_at=at("2026-03-02 09:58:01"))
    warehouse = make_warehouse(
        spark, [payment("p")], [receipt("r", "p")], [early_payout]
    )
    assert records(warehouse["fct_disbursements"])[0]["minutes_since_creation"] is None
    assert records(warehouse["fct_transfers"])[0]["minutes_to_complete"] == -1


def test_calendar_sets_date_range_of_daily_marts(spark):
    times = [
        "2024-02-27 23:59:59.999999",
        "2024-02-28",
        "2024-03-03 23:59:59",
        "2024-03-04",
    ]
    warehouse = make_warehouse(
        spark,
        [payment(time, created_at=at(time)) for time in times],
        calendar=Calendar.parse("2024-02-28/2024-03-03"),
    )
    assert set(rows_by_key(warehouse["mart_payment_conversion"], "date_day")) == {
        date(2024, 2, 28),
        date(2024, 3, 3),
    }
    days = rows_by_key(warehouse["dim_date"], "date_key")
    assert [key for key, day in days.items() if day["is_month_end"]] == [20240229]
    assert [key for key, day in days.items() if day["is_weekend"]] == [
        20240302,
        20240303,
    ]
    assert min(rows_by_key(warehouse["time_spine"], "date_day")) == at("2024-02-28")


def test_calendar_rejects_end_date_before_start_date():
    with pytest.raises(ValueError, match="before"):
        Calendar.parse("2026-02-01/2026-01-01")


def test_finance_mart_skips_disbursement_scan_and_attempt_window(spark, regular):
    plan = get_physical_plan(queries.mart_finance_daily(spark, regular))
    assert plan.count("FileScan") == 2
    assert "windowspecdefinition(payment_id" not in plan
    assert "beneficiary_id" not in plan


def test_models_that_use_payments_twice_deduplicate_them_once(spark, regular):
    mart_df = queries.mart_user_daily(spark, regular)
    mart_df.collect()
    assert get_physical_plan(mart_df).count("FileScan") == 2
