"""Tests for loading CSV exports. The malformed lines are synthetic test data."""

import csv
import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pytest

from girolake.lake.store import TableStore
from girolake.session import settings
from girolake.sources import archive, queries
from girolake.sources.landing import RejectedLineError, land
from tests.made_up import LINES_SCHEMA, at, csv_header, csv_line, payment, write_export
from tests.support import (
    assert_correct_and_scalable,
    rows_by_key,
    list_queries,
    records,
    run_queries,
)


@pytest.fixture(scope="module")
def outcomes(spark, extracts):
    return run_queries(spark, extracts, list_queries(queries))


@pytest.mark.parametrize("query", list_queries(queries))
def test_landing_matches_reference_sql(outcomes, extracts, query):
    assert_correct_and_scalable(outcomes[query], extracts, query)


def test_loads_valid_rows_and_quarantines_rejects_with_file_and_reason(spark, tmp_path):
    text = ' "a", b\\ ñ\r💸\\'
    valid_row = payment(
        "good", amount="2.345", reason=text, created_at="2026-03-01 23:30:00-06:00"
    )
    rejected = {
        "p,1,USD": "wrong number of fields",
        "   ": "wrong number of fields",
        csv_line("payments", payment("")): "no id",
        csv_header("payments"): "amount is no decimal(18,2)",
        csv_line(
            "payments", payment("p", amount="1,000")
        ): "amount is no decimal(18,2)",
        csv_line(
            "payments", payment("p", total_intents=2**63)
        ): "total_intents is no bigint",
        csv_line(
            "payments", payment("p", updated_at="17:02:44")
        ): "updated_at is no timestamp",
    }
    lines = [csv_line("payments", valid_row), "", *rejected]
    write_export(tmp_path / "in", "payments", "march.csv", lines, line_end="\r\n")

    store = land(spark, str(tmp_path / "in"), str(tmp_path / "out"))

    [loaded] = records(store.read("payments"))
    assert (loaded["amount"], loaded["reason"]) == (Decimal("2.35"), text)
    assert loaded["created_at"] == at("2026-03-02 05:30")
    quarantine = records(store.read("quarantine"))
    assert {row["line"]: row["reject_reason"] for row in quarantine} == rejected
    assert all(row["file"].endswith("/march.csv") for row in quarantine)
    [counts] = records(store.read("line_counts").drop("file", "source"))
    assert counts == {
        "total_lines": 10,
        "skipped_lines": 2,
        "loaded_rows": 1,
        "rejected_lines": 7,
    }
    assert store.read("receipts").isEmpty()


def test_arbitrary_text_round_trips_through_export_and_landing(spark, tmp_path):
    rng = random.Random(11)
    alphabet = [*'""",,\\ \t\r#a\0\ufeff\uffff\u2028', "💸"]

    def random_text() -> str:
        return "".join(rng.choices(alphabet, k=rng.randrange(1, 7)))

    rows = [
        payment(
            random_text(), reason=random_text(), type=random_text(), total_intents=n
        )
        for n in range(3000)
    ]
    rows.append(payment("long", reason='x,"' * 400_000, total_intents=-1))
    quoting_modes = [csv.QUOTE_MINIMAL, csv.QUOTE_ALL]
    lines = [csv_line("payments", row, rng.choice(quoting_modes)) for row in rows]
    write_export(
        tmp_path / "in", "payments", "any.csv", [*lines, "," * 50_000, '"unclosed,']
    )

    store = land(spark, str(tmp_path / "in"), str(tmp_path / "out"))

    loaded = rows_by_key(store.read("payments"), "total_intents")
    mismatches = [
        row
        for row in rows
        if not row.items() <= loaded.get(row["total_intents"], {}).items()
    ]
    assert not mismatches
    assert store.read("quarantine").count() == 2


def test_multi_partition_load_skips_only_header_and_is_idempotent(spark, tmp_path):
    ids = [f"p{i}" for i in range(300)]
    lines = [csv_line("payments", payment(payment_id)) for payment_id in ids]
    write_export(tmp_path / "in", "payments", "long.csv", lines)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        for _ in range(2):
            store = land(
                spark, str(tmp_path / "in"), str(tmp_path / "out"), strict=True
            )
            assert sorted(rows_by_key(store.read("payments"), "id")) == sorted(ids)


def test_strict_landing_fails_on_malformed_line_and_preserves_existing_tables(
    spark, tmp_path
):
    folders = str(tmp_path / "in"), str(tmp_path / "out")
    write_export(
        tmp_path / "in", "payments", "1.csv", [csv_line("payments", payment("first"))]
    )
    land(spark, *folders, strict=True)
    write_export(
        tmp_path / "in",
        "payments",
        "2.csv",
        [csv_line("payments", payment("next")), "x"],
    )

    with pytest.raises(RejectedLineError, match="2.csv: wrong number of fields"):
        land(spark, *folders, strict=True)

    assert list(rows_by_key(TableStore(spark, folders[1]).read("payments"), "id")) == [
        "first"
    ]


def test_restored_export_preserves_line_order_across_part_files(spark, tmp_path):
    lines = [csv_line("payments", payment(f"p{i}")) for i in range(25)]
    rows = [
        {
            "file_name": "a.csv",
            "line_no": line_no,
            "source_table": "payments",
            "line_text": line,
        }
        for line_no, line in enumerate(lines, 1)
    ]
    exports_df = spark.createDataFrame(pa.Table.from_pylist(rows[::-1], LINES_SCHEMA))

    folder = archive.restore_exports(
        exports_df, str(tmp_path / "in"), lines_per_part=10
    )

    part_files = sorted(Path(folder).rglob("part-*"))
    assert len(part_files) == 3
    assert [
        line for part in part_files for line in part.read_text().splitlines()
    ] == lines
    store = land(spark, folder, str(tmp_path / "out"))
    [counts] = records(archive.counts_by_export(exports_df, store.read("line_counts")))
    assert (counts["file_name"], counts["skipped_lines"], counts["loaded_rows"]) == (
        "a.csv",
        1,
        24,
    )


def test_landing_preserves_embedded_newline_in_archived_line(spark, tmp_path):
    text = "two\nlines, 100%0A"
    line = {"line_no": 2, "line_text": csv_line("payments", payment("p", reason=text))}
    rows = [{"file_name": "a.csv", "source_table": "payments", **line}]
    folder = archive.restore_exports(
        spark.createDataFrame(pa.Table.from_pylist(rows, LINES_SCHEMA))
    )
    assert land(spark, folder, str(tmp_path)).read("payments").first().reason == text


def test_flat_export_source_is_inferred_from_file_name(spark, tmp_path):
    lines = [csv_header("payments"), csv_line("payments", payment("p"))]
    (tmp_path / "data").mkdir()
    (tmp_path / "data" / "payments.csv").write_text("\n".join(lines))
    assert (
        land(spark, str(tmp_path / "data"), str(tmp_path / "out"))
        .read("payments")
        .count()
        == 1
    )
