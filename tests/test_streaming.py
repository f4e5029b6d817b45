"""Test that streaming results are independent of file order, batch size and restarts."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from girolake.lake import store
from girolake.sources import archive
from girolake.streaming import queries
from girolake.streaming.alerts import MissingPayouts, StuckPayouts
from girolake.streaming.conversion import ConversionStream
from girolake.streaming.landing import LandingStream
from girolake.warehouse import Warehouse
from tests.made_up import to_arrow_table, at, disbursement, payment, receipt
from tests.support import (
    assert_tables_equal,
    expected_result,
    rows_by_key,
    list_queries,
    run_queries,
    stop_at_publish,
)


@pytest.fixture(scope="module")
def scattered(hostile, tmp_path_factory) -> str:
    """Randomly split each table from the `hostile` fixture into three Parquet files."""
    output_dir = tmp_path_factory.mktemp("scattered")
    for file in Path(hostile).glob("*.parquet"):
        table = pq.read_table(file)
        indices = random.Random(1).sample(range(table.num_rows), table.num_rows)
        (output_dir / file.name).mkdir()
        for part in range(3):
            pq.write_table(
                table.take(indices[part::3]), output_dir / file.name / f"{part}.parquet"
            )
    return str(output_dir)


def write_stream_input(input_dir: Path, source_name: str, *rows: dict) -> Path:
    table_dir = input_dir / f"{source_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    final_path = table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    # Write to a hidden file, then rename, so a running stream never reads a partial file.
    staging_path = final_path.with_stem(f"_{final_path.stem}")
    pq.write_table(to_arrow_table(source_name, list(rows)), staging_path)
    return staging_path.rename(final_path)


@pytest.fixture(scope="module")
def outcomes(spark, extracts):
    return run_queries(spark, extracts, list_queries(queries))


def test_landing_stream_loads_raw_tables_exactly_once(
    spark, hostile, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "FOLDERS_PER_MERGE", 2)
    landing_dir = archive.restore_exports(archive.read_archive(spark, hostile))

    def run_stream():
        return LandingStream(spark, str(tmp_path), files_per_batch=6).catch_up(
            landing_dir
        )

    with stop_at_publish(lambda metadata: metadata.get("batch") == 1, afterwards=True):
        run_stream()

    assert_tables_equal(run_stream(), expected_result(hostile, "stream_landing_files"))
    warehouse = Warehouse.open(spark, str(tmp_path))
    assert_tables_equal(
        warehouse["payments"], expected_result(hostile, "scan_payments")
    )
    rejected_counts = expected_result(hostile, "land_raw_files")[
        "rejected_lines"
    ].to_pylist()
    assert warehouse["quarantine"].count() == sum(rejected_counts)


def test_alert_fires_after_deadline_and_clears_on_late_arriving_file(spark, tmp_path):
    input_dir = tmp_path / "in"
    job = MissingPayouts(spark, str(tmp_path / "state"))
    write_stream_input(input_dir, "payments", payment("p"))
    write_stream_input(
        input_dir, "receipts", receipt("other", None, created_at=at("2026-03-02 11:00"))
    )
    assert job.catch_up(str(input_dir)).isEmpty()

    write_stream_input(
        input_dir,
        "receipts",
        receipt("other", None, created_at=at("2026-03-02 11:00:01")),
    )
    assert job.catch_up(str(input_dir)).first().alert_type == "MISSING"

    late_file = write_stream_input(
        input_dir, "receipts", receipt("own", "p", created_at=at("2026-03-02 11:00"))
    )
    os.utime(late_file, (1e9, 1e9))
    assert job.catch_up(str(input_dir)).isEmpty()


def test_batch_does_not_rewrite_alerts_for_other_payments(spark, tmp_path):
    job = MissingPayouts(spark, str(tmp_path / "state"))
    for payment_id in ("first", "second"):
        write_stream_input(tmp_path / "in", "payments", payment(payment_id))
        write_stream_input(
            tmp_path / "in",
            "receipts",
            receipt(payment_id, payment_id, created_at=at("2026-03-03")),
        )
        alerts_df = job.catch_up(str(tmp_path / "in"))
    assert (
        alerts_df.where("alert_type = 'LATE'").count()
        == job.store.read("cases").count()
        == 2
    )


def test_missing_input_directory_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="mistyped"):
        StuckPayouts(spark, str(tmp_path / "state")).catch_up(
            str(tmp_path / "mistyped")
        )


def test_running_stream_permanently_clears_alert_for_completed_payout(spark, tmp_path):
    input_dir = tmp_path / "in"
    on_hold_version = disbursement(
        "d", status="ON_HOLD", updated_at=at("2026-03-02 12:00")
    )
    write_stream_input(
        input_dir,
        "disbursements",
        on_hold_version,
        disbursement("other", updated_at=at("2026-03-03 12:05")),
    )
    job = StuckPayouts(spark, str(tmp_path / "state"))
    query = job.start(str(input_dir), every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert (
            rows_by_key(job.result(), "disbursement_id")["d"]["stuck_minutes"]
            == 24 * 60 + 5
        )
        for version in (
            disbursement("d", updated_at=at("2026-03-04")),
            on_hold_version,
        ):
            write_stream_input(input_dir, "disbursements", version)
            query.processAllAvailable()
            assert job.result().isEmpty()
    finally:
        query.stop()


def test_conversion_retracts_superseded_versions_without_pandas_state_operator(
    spark, tmp_path
):
    def make_payment_version(minute: int, status: str) -> dict:
        return payment("p", status=status, updated_at=at(f"2026-03-02 10:{minute}"))

    job = ConversionStream(spark, str(tmp_path / "state"))
    batches = [
        ([make_payment_version(20, "FAILED"), payment("other")], (2, 1, 1, 0)),
        (
            [
                make_payment_version(30, "SUCCESSFUL"),
                make_payment_version(40, "REFUNDED"),
            ],
            (2, 1, 0, 1),
        ),
        (
            [make_payment_version(40, "REFUNDED"), make_payment_version(10, "FAILED")],
            (2, 1, 0, 1),
        ),
    ]
    for rows, expected_counts in batches:
        for row in rows:
            write_stream_input(tmp_path / "in", "payments", row)
        query = job.start(str(tmp_path / "in"))
        query.awaitTermination()

        count_columns = (
            f"{name}_count" for name in ("payments", "successful", "failed", "refunded")
        )
        assert job.result().select(*count_columns).collect() == [expected_counts]
        [state_operator] = query.lastProgress.stateOperators
        assert "Pandas" not in state_operator.operatorName
        assert state_operator.numRowsUpdated == len({row["id"] for row in rows})
