"""Streaming alerts for charges without a payout and for stuck payouts."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from girolake.functions import columns, minutes_between, one_of
from girolake.incremental.source_history import SourceHistory
from girolake.lake.keyed import KeyedTable, MergedTable
from girolake.lake.scratch import checkpoint_to_parquet
from girolake.lake.store import Table
from girolake.models.codes import OPEN_PAYOUT_GROUPS
from girolake.models.staging import stg_disbursements
from girolake.operators.versions import version_struct_expr
from girolake.sources.catalog import DISBURSEMENTS, PAYMENTS, RECEIPTS
from girolake.streaming.job import FILES_PER_BATCH, StreamJob

ALERTS = "alerts"
WATCHED = "watched"


class _TimeoutMonitor(StreamJob):
    """Base class for jobs that track open cases and alert on those that exceed a timeout.

    Timeouts use stream time, the maximum event time seen so far. Wall-clock time is never used,
    so replaying the files produces the same alerts.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_folder: str,
        files_per_batch: int,
        limit: timedelta,
    ):
        super().__init__(spark, state_folder, files_per_batch)
        self._limit = limit // timedelta(microseconds=1)
        self._now: int | None = self.store.notes.get("stream_time")

    def _progress(self) -> dict:
        return {"stream_time": self._now}

    def _advance(self, df: DataFrame, event_time: str) -> None:
        """Advance stream time to the maximum ``event_time`` in ``df``, if that is later."""
        [[latest]] = df.selectExpr(f"unix_micros(max({event_time}))").collect()
        self._now = max(
            (time for time in (self._now, latest) if time is not None), default=None
        )

    def _exceeds_limit(self, start: str, end: str) -> str:
        return f"(unix_micros({end}) - unix_micros({start}) > {self._limit})"


class StuckPayouts(_TimeoutMonitor):
    """Alerts on payout attempts that have been in progress or on hold for longer than ``limit``.

    Spark's state store holds the latest version of each attempt and emits only those whose keys
    appear in the batch, so a stale version cannot reopen a finished payout.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        state_folder: str,
        files_per_batch: int = FILES_PER_BATCH,
        limit: timedelta = timedelta(hours=24),
    ):
        super().__init__(spark, state_folder, files_per_batch, limit)

    def result(self) -> DataFrame:
        return self.store.read(ALERTS)

    def _read(self, folder: str) -> DataFrame:
        versions = self._versions(
            folder, DISBURSEMENTS, DISBURSEMENTS.name, DISBURSEMENTS.changes
        )
        latest_versions = versions.groupBy("id").agg(
            *columns(
                version=f"max({version_struct_expr(versions, ['id'], DISBURSEMENTS.recency)})",
                latest_time="max(greatest(created_at, updated_at))",
            )
        )
        return latest_versions.selectExpr("id", "version.*", "latest_time")

    def _apply(self, batch: DataFrame) -> Sequence[Table]:
        latest_versions = checkpoint_to_parquet(batch)
        self._advance(latest_versions, "latest_time")
        attempts = stg_disbursements(latest_versions).select(
            *columns(
                "disbursement_id", "user_id", "provider", "status", "status_group"
            ),
            *columns(last_change_at="coalesce(updated_at, created_at)"),
        )
        is_open = f"{one_of('status_group', OPEN_PAYOUT_GROUPS)} AND last_change_at IS NOT NULL"
        cases = attempts.filter(is_open)
        if ALERTS in self.store:
            existing = (
                self.store.read(ALERTS)
                .union(self.store.read(WATCHED))
                .select(cases.columns)
            )
            cases = cases.unionByName(
                existing.join(attempts, "disbursement_id", "left_anti")
            )

        now = _timestamp_literal(self._now)
        with_age = cases.select(
            *columns("*", stuck_minutes=minutes_between("last_change_at", now))
        )
        target_table = (
            f"if({self._exceeds_limit('last_change_at', now)}, '{ALERTS}', '{WATCHED}')"
        )
        schemas = dict.fromkeys([ALERTS, WATCHED], with_age.schema)
        routed = with_age.select(*columns("*", table=target_table))
        return list(self.store.write_routed("cases", routed, schemas).values())


class MissingPayouts(_TimeoutMonitor):
    """Flags successful charges with no receipt within ``limit`` as MISSING or LATE.

    A stream-stream join could not retract an alert or handle a receipt that is reassigned to
    another payment. Instead, each batch re-evaluates the affected payments against the full history
    and writes only the changed cases. Whether a case is overdue is evaluated at read time.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_folder: str,
        files_per_batch: int = FILES_PER_BATCH,
        limit: timedelta = timedelta(minutes=60),
    ):
        super().__init__(spark, state_folder, files_per_batch, limit)
        self._history = SourceHistory(self.store, [PAYMENTS, RECEIPTS])
        self._cases = MergedTable(self.store, "cases", ["payment_id"])

    def result(self) -> DataFrame:
        now = _timestamp_literal(self.store.notes["stream_time"])
        return self._cases.current().filter(self._exceeds_limit("created_at", now))

    def _keyed_tables(self) -> Sequence[KeyedTable]:
        return [self._cases, *self._history.tables]

    def _read(self, folder: str) -> DataFrame:
        payments, receipts = (
            self._versions(folder, source, source.name).selectExpr(
                f"struct(*) AS {source.name}"
            )
            for source in (PAYMENTS, RECEIPTS)
        )
        return payments.unionByName(receipts, allowMissingColumns=True)

    def _apply(self, batch: DataFrame) -> Sequence[Table]:
        self._advance(batch, "coalesce(payments.created_at, receipts.created_at)")
        changes = {
            name: batch.filter(f"{name} IS NOT NULL").select(f"{name}.*")
            for name in batch.columns
        }
        self._history.add(changes)
        affected = (
            self._history.touched_payments(changes) if self._cases.exists else None
        )

        first_receipts = (
            self._history.stg_receipts(affected)
            .groupBy("payment_id")
            .agg(*columns(first_receipt_at="min(created_at)"))
        )
        cases = (
            self._history.stg_payments(affected)
            .filter("status = 'SUCCESSFUL' AND created_at IS NOT NULL")
            .join(first_receipts, "payment_id", "left")
            .filter(
                f"{self._exceeds_limit('created_at', 'first_receipt_at')} IS NOT FALSE"
            )
            .select(
                *columns(
                    "payment_id",
                    "user_id",
                    "amount_usd",
                    "created_at",
                    "first_receipt_at",
                ),
                *columns(alert_type="if(first_receipt_at IS NULL, 'MISSING', 'LATE')"),
            )
        )
        return [
            self._cases.merge(
                cases, None if affected is None else self._cases.current(affected)
            )
        ]


def _timestamp_literal(microseconds: int | None) -> str:
    return f"timestamp_micros({'NULL' if microseconds is None else microseconds})"
