"""Streaming jobs as one-off queries that start from empty state and process the whole folder."""

from pyspark.sql import DataFrame, SparkSession

from girolake.lake.files import count_input_files
from girolake.lake.scratch import new_scratch_path
from girolake.sources import archive
from girolake.sources.catalog import DISBURSEMENTS, PAYMENTS, Source
from girolake.sources.extracts import read_full_extract
from girolake.streaming.alerts import MissingPayouts, StuckPayouts
from girolake.streaming.conversion import ConversionStream
from girolake.streaming.landing import LandingStream


def stream_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the archived CSV exports as a stream and return control totals per source and day."""
    landing_folder = archive.restore_exports(archive.read_archive(spark, folder))
    return LandingStream(spark, new_scratch_path(spark, "raw")).catch_up(landing_folder)


def stream_payment_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily conversion metrics, updated incrementally as payments change."""
    batch_size = _get_replay_batch_size(spark, folder, PAYMENTS)
    return ConversionStream(
        spark, new_scratch_path(spark, "conversion"), batch_size
    ).catch_up(folder)


def stream_payout_not_created(spark: SparkSession, folder: str) -> DataFrame:
    """Return successful charges with no receipt within an hour."""
    return MissingPayouts(spark, new_scratch_path(spark, "missing-payouts")).catch_up(
        folder
    )


def stream_stuck_payouts(spark: SparkSession, folder: str) -> DataFrame:
    """Return payout attempts that have been in progress or on hold for over a day."""
    batch_size = _get_replay_batch_size(spark, folder, DISBURSEMENTS)
    return StuckPayouts(
        spark, new_scratch_path(spark, "stuck-payouts"), batch_size
    ).catch_up(folder)


def _get_replay_batch_size(spark: SparkSession, folder: str, source: Source) -> int:
    """Return the full extract's file count (at least 1) as the batch size for replays."""
    return max(1, count_input_files(read_full_extract(spark, folder, source)))
