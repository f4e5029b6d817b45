"""Queries that run each incremental job from empty state over all extracts in a folder."""

from pyspark.sql import DataFrame, SparkSession

from girolake.incremental.current_payments import CurrentPayments
from girolake.incremental.defects import DefectMonitor
from girolake.incremental.finance import FinanceMart
from girolake.incremental.snapshots import PayoutStatusHistory, SenderSegmentHistory
from girolake.incremental.transfers import TransferFact
from girolake.lake.scratch import new_scratch_path


def upsert_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current payments after upserting every extract on id."""
    return CurrentPayments(spark, new_scratch_path(spark, "payments")).catch_up(folder)


def incremental_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the transfer fact table after applying every extract."""
    return TransferFact(spark, new_scratch_path(spark, "transfers")).catch_up(folder)


def incremental_finance_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily finance mart after restating the days affected by each extract."""
    return FinanceMart(spark, new_scratch_path(spark, "finance")).catch_up(folder)


def snapshot_disbursement_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the status history of every payout attempt."""
    return PayoutStatusHistory(spark, new_scratch_path(spark, "statuses")).catch_up(
        folder
    )


def snapshot_user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the activity segment history of every sender."""
    return SenderSegmentHistory(spark, new_scratch_path(spark, "segments")).catch_up(
        folder
    )


def monitor_defects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the opened, resolved and remaining defect counts per extract and check."""
    return DefectMonitor(spark, new_scratch_path(spark, "defects")).catch_up(folder)
