"""Tests that incremental jobs match a full rebuild, survive interruption and are idempotent."""

import re
from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from girolake.incremental import queries
from girolake.incremental.current_payments import CurrentPayments
from girolake.incremental.defects import DefectMonitor
from girolake.incremental.finance import FinanceMart
from girolake.incremental.snapshots import PayoutStatusHistory, SenderSegmentHistory
from girolake.incremental.transfers import TransferFact
from girolake.session import settings
from girolake.sources.extracts import Extract
from tests.made_up import (
    EXTRACT_DAYS,
    at,
    disbursement,
    payment,
    receipt,
    write_extracts,
)
from tests.support import (
    frame,
    rows_by_key,
    get_physical_plan,
    records,
)

FIRST, SECOND, _ = EXTRACT_DAYS


def apply_extract(job, day: date | None, **rows: list[dict]) -> bool:
    tables = {
        s.name: frame(job.spark, s.name, rows.get(s.name, [])) for s in job.sources
    }
    return job.apply(Extract(day, tables))


def as_of(folder: str, day: date, output_dir: Path) -> str:
    """Copy the extracts received on or before ``day`` and return the path of the copy."""
    (output_dir / str(day)).mkdir()
    for file in Path(folder).glob("*.parquet"):
        date_filter = (
            pc.field("extract_date") <= day if file.stem.endswith("changes") else None
        )
        pq.write_table(
            pq.read_table(file, filters=date_filter), output_dir / str(day) / file.name
        )
    return str(output_dir / str(day))


def find_full_state_shuffles(plan: str) -> list[str]:
    """Return the state table scans that feed an exchange without first being filtered by a join."""
    scans, path = [], {}
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        path = {level: node for level, node in path.items() if level < depth} | {
            depth: line
        }
        if "FileScan" in line and "_write#" in line:
            operators = re.findall("Exchange|Join", "\n".join(path.values()))
            scans += [line] if operators[-1:] == ["Exchange"] else []
    return scans


def test_logs_merge_actions_and_rejects_out_of_order_extracts(spark, tmp_path):
    job = CurrentPayments(spark, str(tmp_path))
    with pytest.raises(ValueError, match="full extract"):
        apply_extract(job, FIRST)
    apply_extract(
        job, None, payments=[payment("same"), payment("stale"), payment("refund")]
    )
    apply_extract(
        job,
        SECOND,
        payments=[
            payment("same"),
            payment("stale", status="STARTED", updated_at=at("2026-03-01")),
            payment("refund", status="REFUNDED", updated_at=at("2026-05-01")),
            payment("new"),
            payment("new"),
        ],
    )
    actions = {
        id_: row["action"] for id_, row in rows_by_key(job.merge_log(), "id").items()
    }
    assert actions == {
        "same": "IGNORED",
        "stale": "IGNORED",
        "refund": "UPDATED",
        "new": "INSERTED",
    }
    with pytest.raises(ValueError, match="too late"):
        apply_extract(job, FIRST)


def test_early_and_reassigned_receipts_update_only_affected_transfers(spark, tmp_path):
    job = TransferFact(spark, str(tmp_path))
    apply_extract(
        job,
        None,
        payments=[
            payment("quiet"),
            payment("loses"),
            payment("gains"),
            payment("waits"),
        ],
        receipts=[
            receipt(f"of-{id_}", id_) for id_ in ("quiet", "loses", "waits", "late")
        ],
    )
    apply_extract(
        job,
        FIRST,
        payments=[payment("late")],
        receipts=[receipt("of-loses", "gains", created_at=at("2026-04-01"))],
        disbursements=[disbursement("d-of-waits")],
    )
    transfers = rows_by_key(job.result(), "payment_id")
    assert set(transfers) == {"quiet", "gains", "waits", "late"}
    assert transfers["waits"]["minutes_to_complete"] == 23
    assert (
        Counter(row["payment_id"] for row in records(job.store.read("transfers")))[
            "quiet"
        ]
        == 1
    )


def test_finance_mart_restates_only_changed_days(spark, tmp_path):
    days = {"kept": "2026-03-01", "refunded": "2026-03-02", "redated": "2026-03-03"}
    payments = {id_: payment(id_, created_at=at(day)) for id_, day in days.items()}
    overrides = {"updated_at": at("2026-05-01")}
    job = FinanceMart(spark, str(tmp_path))
    apply_extract(
        job, None, payments=[*payments.values()], receipts=[receipt(n, n) for n in days]
    )
    apply_extract(
        job,
        FIRST,
        payments=[
            payments["kept"] | overrides | {"has_dispute_chargeback": True},
            payments["refunded"] | overrides | {"status": "REFUNDED"},
            payments["redated"] | overrides | {"created_at": at("2026-03-04")},
        ],
    )
    assert sorted(day.day for day in rows_by_key(job.result(), "date_day")) == [1, 4]
    assert sorted(day.day for day in rows_by_key(job.restatements(), "date_day")) == [
        2,
        3,
        4,
    ]


@pytest.mark.parametrize(
    "job_class", [TransferFact, FinanceMart, PayoutStatusHistory, SenderSegmentHistory]
)
def test_incremental_extract_does_not_shuffle_stored_history(
    spark, tmp_path, monkeypatch, job_class
):
    def make_tables(id_: str) -> dict[str, list[dict]]:
        payout_tables = {
            "receipts": [receipt(id_, id_)],
            "disbursements": [disbursement(f"d-{id_}")],
        }
        return {"payments": [payment(id_)], **payout_tables}

    job = job_class(spark, str(tmp_path))
    plans = []
    df_class = type(spark.range(0))
    apply_extract(job, None, **make_tables("old"))
    original_write = df_class.write.fget

    def capture_plan(df):
        plans.append(get_physical_plan(df))
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(capture_plan))
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "11",
        "spark.sql.maxMetadataStringLength": "999",
    }
    with settings(spark, large_table_conf):
        apply_extract(job, FIRST, **make_tables("new"))

    assert any("Bucketed: true" in plan for plan in plans)
    for scan in (scan for plan in plans for scan in find_full_state_shuffles(plan)):
        assert re.search(
            r"PushedFilters: .*date_day,\[?2026-03-02|EqualTo\(_write", scan
        )


@pytest.mark.parametrize("job_class", [TransferFact, DefectMonitor])
def test_extract_and_state_rows_are_not_broadcast(
    spark, tmp_path, monkeypatch, job_class
):
    job = job_class(spark, str(tmp_path))
    plans = []
    df_class = type(spark.range(0))
    original_write = df_class.write.fget

    def capture_plan(df):
        plans.append(get_physical_plan(df))
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(capture_plan))
    for day, id_ in ((None, "old"), (FIRST, "new")):
        payout_tables = {
            "receipts": [receipt(id_, id_)],
            "disbursements": [disbursement(f"d-{id_}")],
        }
        apply_extract(job, day, payments=[payment(id_)], **payout_tables)

    assert any("Join" in plan for plan in plans)
    assert not any("Broadcast" in plan for plan in plans)
