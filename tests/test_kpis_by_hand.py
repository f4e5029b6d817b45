"""Boundary tests for KPI reports, using manually calculated expected values."""

from datetime import date
from decimal import Decimal
from itertools import count

import pytest

from girolake.kpis import queries as kpis
from girolake.models import codes
from girolake.quality.queries import check_payment_amounts
from tests.made_up import at, disbursement, payment, receipt, write_extracts
from tests.support import records


@pytest.fixture
def report(spark, tmp_path):
    """Run a query on raw input rows and return the selected columns as a set of tuples."""
    folders = (tmp_path / str(i) for i in count())

    def run(query, output_cols: str, **tables: list[dict]) -> set[tuple]:
        rows = records(
            query(spark, write_extracts(next(folders), **tables)).select(
                output_cols.split()
            )
        )
        return {tuple(row.values()) for row in rows}

    return run


def with_receipts(*payments: dict) -> dict[str, list[dict]]:
    return {
        "payments": [*payments],
        "receipts": [receipt(p["id"], p["id"]) for p in payments],
    }


def test_exactly_thirty_minutes_breaches_sla(report):
    end_times = [
        at("2026-03-02 10:32:59"),
        at("2026-03-02 10:33"),
        at("2026-03-02 10:02"),
        None,
    ]
    assert report(
        kpis.kpi_sla,
        "completed_count timed_count within_target_count sla_compliance",
        receipts=[receipt(str(n), None) for n in range(4)],
        disbursements=[
            disbursement(f"d-{n}", updated_at=end) for n, end in enumerate(end_times)
        ],
    ) == {(4, 2, 1, 0.5)}


def test_pareto_cuts_off_at_exactly_half_of_volume_despite_ties(report):
    volumes = {"d": 30, "b": 20, "a": 20, "c": 20, "e": 10, "idle": 0}
    assert report(
        kpis.kpi_pareto_50,
        "user_id tpv_rank cumulative_share sender_share",
        payments=[
            payment(name, user_id=name, amount=Decimal(v))
            for name, v in volumes.items()
        ],
    ) == {("d", 1, 0.3, 0.2), ("a", 2, 0.5, 0.4)}


def test_exactly_sixty_inactive_days_is_not_churn(report):
    days_by_user = {"back": ["01-01", "03-03"], "prompt": ["01-01", "03-02"]}
    days_by_user |= {"gone": ["01-01"], "recent": ["01-02"]}
    payments = (
        payment(user_id + day, user_id=user_id, created_at=at(f"2026-{day}"))
        for user_id, days in days_by_user.items()
        for day in days
    )
    assert report(
        kpis.kpi_churn,
        "user_id gap_days is_reactivated tpv_before_usd",
        **with_receipts(*payments),
    ) == {("back", 61, True, 103), ("gone", 61, False, 103)}


def test_fraud_inherits_corridor_from_highest_transfer_id_on_timestamp_tie(report):
    fraud = {
        "status": "FAILED",
        "detailed_status": codes.FAILURE_CATEGORIES["FRAUD_RISK"][0],
    }
    guatemala = {"destination_country_code": "GT", "destination_currency": "GTQ"}
    assert report(
        kpis.kpi_fraud_by_corridor,
        "corridor_name payments_count inherited_count fraud_failed_count",
        payments=[
            payment("a", **fraud),
            payment("b"),
            payment("c"),
            payment("too early", **fraud, created_at=at("2026-03-02 09:59:59.999999")),
        ],
        receipts=[receipt("b", "b"), receipt("c", "c", **guatemala)],
    ) == {("MX-MXN", 1, 0, 0), ("GT-GTQ", 2, 1, 1), ("UNKNOWN", 1, 0, 1)}


def test_growth_is_null_after_missing_month(report):
    volumes = {1: 100, 2: 150, 4: 300}
    payments = (
        payment(str(month), amount=Decimal(volume), created_at=at(f"2026-0{month}-15"))
        for month, volume in volumes.items()
    )
    rows = report(
        kpis.kpi_tpv_growth, "grain period_start tpv_growth", **with_receipts(*payments)
    )
    growth = {start.month: rate for grain, start, rate in rows if grain == "month"}
    assert growth == {1: None, 2: 0.5, 4: None}


def test_amount_check_tolerates_one_cent_difference(report):
    amounts = ("102.98", "102.99", "103.01", "103.02")
    tables = with_receipts(
        *(payment(amount, amount=Decimal(amount)) for amount in amounts)
    )
    assert report(check_payment_amounts, "payment_id", **tables) == {
        ("102.98",),
        ("103.02",),
    }


def test_normalizes_state_names_and_groups_non_states_separately(report):
    raw_states = [
        "TX",
        "tx",
        "Texas",
        " us-tx",
        "New York",
        "00",
        "nuevo león",
        "",
        None,
    ]
    payments = [
        payment(str(n), type="CASH", location_of_request_state_code=raw_state)
        for n, raw_state in enumerate(raw_states)
    ]
    assert report(
        kpis.kpi_success_by_state, "request_state payments_count", payments=payments
    ) == {
        ("TX", 4),
        ("NY", 1),
        ("NOT_A_STATE", 2),
        ("UNKNOWN", 2),
    }


def test_failure_recovery_requires_strictly_later_success_within_24_hours(report):
    success_times = {
        "at once": ["03-02 10:00"],
        "just in time": ["03-03 10:00"],
        "too late": ["03-03 10:00:00.000001"],
        "tied": ["03-02 11:00", "03-02 11:00"],
    }
    payments = [payment(name, user_id=name, status="FAILED") for name in success_times]
    payments += [
        payment(
            f"{name} {method}", user_id=name, type=method, created_at=at(f"2026-{time}")
        )
        for name, times in success_times.items()
        for time, method in zip(times, ["CARD", "ACH"], strict=False)
    ]
    output_cols = (
        "failed_count recovered_count other_method_count unrecovered_amount_usd"
    )
    assert report(kpis.kpi_failure_recovery, output_cols, payments=payments) == {
        (4, 2, 1, 206)
    }


def test_exchange_rates_are_weighted_and_compared_to_last_non_null_rate(report):
    receipt_values = [
        (1, 100, 0, 10),
        (1, 250, 50, 20),
        (2, 100, 0, 0),
        (4, 100, 0, 35),
    ]
    receipts = [
        receipt(
            str(n),
            str(n),
            created_at=at(f"2026-03-0{day}"),
            amount_charged=Decimal(principal),
            promotion_amount=Decimal(promotion),
            exchange_rate=Decimal(rate),
        )
        for n, (day, principal, promotion, rate) in enumerate(receipt_values)
    ]
    assert report(
        kpis.kpi_corridor_fx,
        "date_day converted_usd avg_rate previous_rate rate_ratio",
        payments=[payment(str(n)) for n in range(4)],
        receipts=receipts,
    ) == {
        (date(2026, 3, 1), 400, 17.5, None, None),
        (date(2026, 3, 2), 0, None, 17.5, None),
        (date(2026, 3, 4), 100, 35, 17.5, 2),
    }


def test_payout_reconciliation_reports_each_finding_type(report):
    cases = {
        "PAID_TWICE": ("SUCCESSFUL", ["PAID", "PAID"]),
        "PAID_WITHOUT_CHARGE": (None, ["PAID"]),
        "NO_PAYOUT": ("SUCCESSFUL", []),
        "IN_FLIGHT": ("SUCCESSFUL", ["FAILED", "ON_HOLD"]),
        "UNDELIVERED": ("SUCCESSFUL", ["ON_HOLD", "CANCELLED"]),
        "UNKNOWN": ("SUCCESSFUL", ["MYSTERY"]),
        "sound": ("SUCCESSFUL", ["PAID", "FAILED"]),
        "never charged": ("FAILED", ["FAILED"]),
    }
    attempts = [
        (name, n, state)
        for name, (_, states) in cases.items()
        for n, state in enumerate(states)
    ]
    assert report(
        kpis.reconcile_payouts,
        "payment_id finding",
        payments=[payment(name, status=status) for name, (status, _) in cases.items()],
        receipts=[receipt(f"{name}{n}", name) for name, n, _ in attempts],
        disbursements=[
            disbursement(f"d-{name}{n}", status=state) for name, n, state in attempts
        ],
    ) == {(name, name) for name in cases if name.isupper()}
