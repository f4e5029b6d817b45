"""Builds exposed as queries. Each writes a new warehouse to the shared folder and reports on it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from girolake.functions import columns, literal, period_start, total
from girolake.lake.scratch import new_scratch_path
from girolake.models.calendar import OBSERVED
from girolake.operators.reshape import union_all
from girolake.plans.dictionary import publish_dictionary
from girolake.sources import archive, landing
from girolake.sources.catalog import SOURCES
from girolake.sources.extracts import RawInput
from girolake.warehouse import Warehouse

# Marts that cover every calendar day, mapped to their record count column.
_DAILY_MARTS = {
    "mart_finance_daily": "transfers_count",
    "mart_user_daily": "transfers_count",
    "mart_payment_conversion": "payments_count",
    "mart_payout_performance": "attempts_count",
}


def _load_raw_tables(spark: SparkSession, input_dir: str) -> str:
    landing_dir = archive.restore_exports(archive.read_archive(spark, input_dir))
    return landing.land(spark, landing_dir, new_scratch_path(spark, "raw")).root
