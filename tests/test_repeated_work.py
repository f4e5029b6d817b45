"""Tests for per-job table scan counts and the correctness of shared scans on edge-case rows.

All payments, receipts and payouts here are synthetic test data.
"""

import re
from collections import Counter
from collections.abc import Iterator
from datetime import date

import pytest

from girolake.functions import columns
from girolake.incremental.defects import DefectMonitor
from girolake.incremental.transfers import TransferFact
from girolake.operators import skew
from girolake.session import settings
from girolake.sources.extracts import Extract, list_extracts
from tests.made_up import (
    EXTRACT_DAYS,
    at,
    disbursement,
    payment,
    receipt,
    write_extracts,
)
from tests.support import frame, get_physical_plan

FIRST, SECOND, _ = EXTRACT_DAYS
EARLIER = at("2026-01-01")
LATER = at("2026-04-01")


def make_extract(spark, day: date | None, **rows: list[dict]) -> Extract:
    source_names = ("payments", "receipts", "disbursements")
    return Extract(
        day, {name: frame(spark, name, rows.get(name, [])) for name in source_names}
    )


def transfer(name: str) -> dict[str, list[dict]]:
    payout_rows = {
        "receipts": [receipt(name, name)],
        "disbursements": [disbursement(f"d-{name}")],
    }
    return {"payments": [payment(name)], **payout_rows}


def count_full_scans(plans: list[str], folder: object) -> Counter:
    """Count full scans of each table in ``folder`` across the given physical plans."""
    scans = (line for plan in plans for line in plan.splitlines() if "FileScan" in line)
    pattern = rf"{re.escape(str(folder))}/(\w+)"
    return Counter(
        name
        for scan in scans
        if "EqualTo(_write" not in scan
        for name in re.findall(pattern, scan)
    )


@pytest.fixture
def plans(spark, monkeypatch) -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written during the test."""
    captured_plans = []
    df_class = type(spark.range(0))
    get_writer = df_class.write.fget

    def capture_plan(df):
        captured_plans.append(get_physical_plan(df))
        return get_writer(df)

    monkeypatch.setattr(df_class, "write", property(capture_plan))
    with settings(spark, {"spark.sql.maxMetadataStringLength": "999"}):
        yield captured_plans


def test_defect_checks_share_lookups(spark, tmp_path, monkeypatch, plans):
    job = DefectMonitor(spark, str(tmp_path))
    calls = []
    sample_hot_keys = skew._sample_crowds
    monkeypatch.setattr(
        skew,
        "_sample_crowds",
        lambda *args: calls.append(args) or sample_hot_keys(*args),
    )

    job.apply(make_extract(spark, None, **transfer("old")))
    assert count_full_scans(
        [plan for plan in plans if "check_name" in plan], tmp_path
    ) == {
        "payments_versions": 2,
        "receipts_versions": 3,
        "disbursements_versions": 2,
    }
    plans.clear()
    job.apply(make_extract(spark, FIRST, **transfer("new")))

    assert count_full_scans(plans, tmp_path) == {
        "payments_versions": 1,
        "receipts_versions": 2,
        "disbursements_versions": 1,
        "receipts_by_payment": 1,
        "receipts_by_disbursement": 1,
        "defects": 1,
    }
    assert len(calls) == 2


def test_defect_monitor_handles_null_keys_and_duplicate_stale_and_reassigned_receipts(
    spark, tmp_path
):
    initial_rows = {
        "payments": [
            payment(name) for name in ("loses", "gains", "keeps", "unlinked", "keeps")
        ],
        "receipts": [
            receipt("moves", "loses"),
            receipt("stays", "keeps"),
            receipt("orphan", None),
            receipt("blank", "unlinked", disbursement_id=None),
        ],
        "disbursements": [
            disbursement(name, updated_at=None) for name in ("d-moves", "d-stays")
        ],
    }
    reassigned = receipt("moves", "gains", disbursement_id="", created_at=LATER)
    stale = receipt("stays", "loses", disbursement_id=None, created_at=EARLIER)
    payouts = [disbursement(""), disbursement("d-orphan", updated_at=EARLIER)]

    job = DefectMonitor(spark, str(tmp_path))
    job.apply(make_extract(spark, None, **initial_rows))
    job.apply(
        make_extract(
            spark,
            FIRST,
            receipts=[reassigned, reassigned, stale],
            disbursements=payouts,
        )
    )
    job.apply(make_extract(spark, SECOND))

    assert sorted(map(tuple, job.defects().drop("record_type").collect())) == [
        ("gains", "SUCCESSFUL_PAYMENT_WITHOUT_RECEIPT", None, FIRST),
        ("loses", "SUCCESSFUL_PAYMENT_WITHOUT_RECEIPT", FIRST, None),
        ("moves", "DISBURSEMENT_TIMESTAMPS", None, FIRST),
        ("orphan", "DISBURSEMENT_TIMESTAMPS", FIRST, None),
        ("stays", "DISBURSEMENT_TIMESTAMPS", None, None),
        ("unlinked", "RECEIPT_WITHOUT_DISBURSEMENT", None, None),
    ]


def test_initial_load_deduplicates_each_source_once(spark, tmp_path, plans):
    folder = write_extracts(tmp_path / "in", **transfer("p"))
    job = TransferFact(spark, str(tmp_path / "state"))
    job.apply(*list_extracts(spark, folder, job.sources))

    assert count_full_scans(plans, folder) == {
        "payments": 1,
        "receipts": 1,
        "disbursements": 1,
    }
    assert sum(plan.count("Window [") for plan in plans) == 3
    assert not any("HashAggregate" in plan for plan in plans)


@pytest.mark.parametrize(("size", "listed"), [(2000, 10), (2000, 2), (0, 10)])
def test_precomputed_hot_keys_match_per_column_detection(
    spark, monkeypatch, size, listed
):
    monkeypatch.setattr(skew, "MAX_LISTED_GROUPS", listed)
    keys = {
        "hot": "if(id % 5 = 0, '', string(id))",
        "few": "nullif(id % 3, 0)",
        "even": "id",
    }
    precomputed_df, baseline_df = (
        spark.range(size).select(*columns(**keys)) for _ in range(2)
    )
    with settings(spark, {skew.SKEW_THRESHOLD_SETTING: "100"}):
        skew.precompute_hot_keys(precomputed_df, list(keys))
        hot_keys = {key: skew.find_hot_keys(precomputed_df, key) for key in keys}
        assert hot_keys == {key: skew.find_hot_keys(baseline_df, key) for key in keys}
    assert [key for key in keys if hot_keys[key]] == (["hot", "few"] if size else [])
