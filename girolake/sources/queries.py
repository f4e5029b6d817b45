"""Landing queries that run against a folder containing the CSV export archive."""

from pyspark.sql import DataFrame, SparkSession

from girolake.lake.scratch import new_scratch_path
from girolake.lake.store import TableStore
from girolake.sources import archive, landing
from girolake.sources.catalog import DISBURSEMENTS, PAYMENTS, RECEIPTS, Source
from girolake.sources.csv_lines import QUARANTINE


def land_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """Land the exports of all sources and return each export's line counts by outcome."""
    exports = archive.read_archive(spark, folder)
    store = landing.land(
        spark, archive.restore_exports(exports), new_scratch_path(spark, "raw")
    )
    return archive.counts_by_export(exports, store.read(landing.LINE_COUNTS))


def scan_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid, typed rows of the payment exports."""
    return _scan(spark, folder, PAYMENTS)


def scan_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid, typed rows of the receipt exports."""
    return _scan(spark, folder, RECEIPTS)


def scan_disbursements(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid, typed rows of the disbursement exports."""
    return _scan(spark, folder, DISBURSEMENTS)


def _scan(spark: SparkSession, folder: str, source: Source) -> DataFrame:
    """Load one source directly from the archive and quarantine its rejected lines."""
    lines = archive.to_landing_lines(archive.read_archive(spark, folder)).filter(
        f"source = '{source.name}'"
    )
    store = TableStore(spark, new_scratch_path(spark, "raw"))
    written = landing.write_lines(store, lines, [source])
    store.publish(written[source.name], written[QUARANTINE])
    return store.read(source.name)
