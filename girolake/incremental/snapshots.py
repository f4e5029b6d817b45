"""SCD Type 2 history tables for sources that expose only their current state."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from girolake.functions import columns, literal, utc_day
from girolake.incremental.job import IncrementalJob
from girolake.incremental.source_history import get_version_log
from girolake.lake.keyed import MergedTable, TallyTable
from girolake.lake.scratch import checkpoint_to_parquet
from girolake.lake.store import Table
from girolake.models import status_history
from girolake.models.staging import PAYMENT_COLUMNS
from girolake.models.status_history import STATE_KEY, STATE_RECENCY
from girolake.operators.versions import latest, compute_changelog
from girolake.session import run_concurrently
from girolake.sources.catalog import DISBURSEMENTS, PAYMENTS
from girolake.sources.extracts import Extract

NEW_FOR_DAYS = 30
ACTIVE_FOR_DAYS = 60


class PayoutStatusHistory(IncrementalJob):
    """Maintains status history, with one row per payout attempt and version timestamp.

    Validity periods use event time, so a late-arriving version splits the period it falls into.
    Stored rows retain the full raw version to break ties between versions with equal timestamps.
    """

    sources = (DISBURSEMENTS,)

    def __init__(self, spark: SparkSession, state_folder: str):
        super().__init__(spark, state_folder)
        self._periods = MergedTable(
            self.store,
            "payout_status_history",
            STATE_KEY,
            ["disbursement_id"],
            salted=True,
        )
        self.keyed_tables = [self._periods]

    def result(self) -> DataFrame:
        return status_history.with_normalized_status(self._periods.current()).select(
            *columns(*STATE_KEY, "valid_to", is_current="valid_to IS NULL"),
            *columns("status", "status_group", "provider"),
        )

    def _start(self, extract: Extract) -> Sequence[Table]:
        versions = status_history.get_timestamped_versions(
            extract.tables["disbursements"]
        )
        return [self._periods.merge(_periods(versions))]

    def _update(self, extract: Extract) -> Sequence[Table]:
        incoming = status_history.get_timestamped_versions(
            extract.tables["disbursements"]
        )
        existing = checkpoint_to_parquet(
            self._periods.current(incoming.select("disbursement_id").distinct())
        )
        versions = incoming.unionByName(existing.drop("valid_to"))
        return [self._periods.merge(_periods(versions), replacing=existing)]


def _periods(versions: DataFrame) -> DataFrame:
    deduplicated = latest(versions, STATE_KEY, STATE_RECENCY)
    return status_history.with_valid_to(deduplicated, sized_by=versions)


class SenderSegmentHistory(IncrementalJob):
    """Maintains one row per sender and validity period of their segment (NEW, ACTIVE or INACTIVE).

    Segments are recorded as of each extract, so history is never restated. A segment can change
    through elapsed time alone, so every run evaluates all senders but writes only the changes.
    Segments come from payment counts per sender and success date, which each extract updates.
    The counts and the history are both bucketed by sender, so neither is shuffled.
    """

    sources = (PAYMENTS,)
    takes_late_rows = False

    def __init__(self, spark: SparkSession, state_folder: str):
        super().__init__(spark, state_folder)
        store, sender_key = self.store, ["user_id"]
        self._payments = get_version_log(store, PAYMENTS)
        self._days = TallyTable(
            store, "sender_days", [*sender_key, "success_day"], sender_key
        )
        self._periods = MergedTable(
            store, "sender_segments", [*sender_key, "valid_from"], sender_key
        )
        self.keyed_tables = [self._payments, self._days, self._periods]

    def result(self) -> DataFrame:
        return self._stored().select(*columns("*", is_current="valid_to IS NULL"))

    def _start(self, extract: Extract) -> Sequence[Table]:
        payments = self._payments.add(extract.tables["payments"])
        changelog = self._payments.current(state=payments).selectExpr("*", "1 AS sign")
        return [payments, self._days.add(_compute_sender_day_deltas(changelog))]

    def _update(self, extract: Extract) -> Sequence[Table]:
        incoming = extract.tables["payments"]
        existing = self._payments.current(incoming.select("id").distinct())
        deltas = _compute_sender_day_deltas(
            compute_changelog(existing, incoming, ["id"], PAYMENTS.recency)
        )
        writes = [
            partial(self._payments.add, incoming),
            partial(self._days.add, deltas),
        ]
        payments, sender_days = run_concurrently(self.spark, writes)
        segment_changes = (
            self._stored()
            .filter("valid_to IS NULL")
            .join(
                compute_sender_segments(
                    self._days.current(state=sender_days), extract.day
                ),
                "user_id",
                "full",
            )
            .filter("NOT segment <=> segment_now")
        )
        extract_date = literal(extract.day)
        period_upserts = segment_changes.selectExpr(
            "user_id",
            f"stack(2, valid_from, {extract_date}, segment, {extract_date}, NULL, segment_now)"
            " AS (valid_from, valid_to, segment)",
        )
        return [
            payments,
            sender_days,
            self._periods.merge(period_upserts.filter("segment IS NOT NULL")),
        ]

    def _stored(self) -> DataFrame:
        if self._periods.exists:
            return self._periods.current()
        null_string = "string(NULL)"
        null_date = "date(NULL)"
        empty_df = self.spark.range(0)
        return empty_df.select(
            *columns(
                user_id=null_string,
                valid_from=null_date,
                valid_to=null_date,
                segment=null_string,
            )
        )


def compute_sender_segments(sender_days: DataFrame, as_of: date) -> DataFrame:
    """Compute each sender's ``segment_now`` on ``as_of`` from their successful payment dates."""
    segment_expr = (
        f"CASE WHEN min(success_day) >= {literal(as_of - timedelta(NEW_FOR_DAYS))} THEN 'NEW'"
        f" WHEN max(success_day) >= {literal(as_of - timedelta(ACTIVE_FOR_DAYS))} THEN 'ACTIVE'"
        " ELSE 'INACTIVE' END"
    )
    return sender_days.groupBy("user_id").agg(*columns(segment_now=segment_expr))


def _compute_sender_day_deltas(changelog: DataFrame) -> DataFrame:
    """Convert raw payments with a ``sign`` to count deltas; the day is null unless successful."""
    success_day = (
        f"if({PAYMENT_COLUMNS['status']} = 'SUCCESSFUL', {utc_day('created_at')}, NULL)"
    )
    changes_with_sender = changelog.filter("user_id IS NOT NULL")
    return changes_with_sender.select(
        *columns("user_id", success_day=success_day, tally="sign")
    )
