"""The current payments table, maintained by upserting each extract on id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from girolake.functions import columns, literal
from girolake.incremental.job import IncrementalJob
from girolake.lake.keyed import MergedTable
from girolake.lake.store import Table
from girolake.operators.versions import version_struct_expr
from girolake.sources.catalog import PAYMENTS
from girolake.sources.extracts import Extract

MERGE_LOG = "merge_log"
_EXTRACT_DATE_COLUMNS = ("first_extract_date", "version_extract_date")


class CurrentPayments(IncrementalJob):
    """Maintains the latest raw row per payment, with first-seen dates for the payment and version.

    Both dates are null for the full extract. A stale version never replaces a newer one.
    """

    sources = (PAYMENTS,)

    def __init__(self, spark: SparkSession, state_folder: str):
        super().__init__(spark, state_folder)
        self._payments = MergedTable(self.store, "merged_payments", ["id"])
        self.keyed_tables = [self._payments]

    def result(self) -> DataFrame:
        return self._payments.current()

    def merge_log(self) -> DataFrame:
        """Return the merge action (INSERTED, UPDATED or IGNORED) per incremental extract and id.

        An extract with late-arriving rows is merged again, so its ids are logged again.
        """
        return self.store.read(MERGE_LOG)

    def _start(self, extract: Extract) -> Sequence[Table]:
        return [self._payments.merge(_get_latest_versions(_add_extract_dates(extract)))]

    def _update(self, extract: Extract) -> Sequence[Table]:
        incoming_ids = extract.tables["payments"].select("id").distinct()
        existing = self._payments.current(among=incoming_ids)
        merged = self._payments.merge(
            _get_latest_versions(existing.union(_add_extract_dates(extract))),
            replacing=existing,
        )

        actions = (
            self._payments.changes(merged)
            .groupBy("id")
            .agg(*columns(action="if(bool_and(is_new), 'INSERTED', 'UPDATED')"))
        )
        log_entries = incoming_ids.join(actions, "id", "left").select(
            *columns("id", extract_date=f"date({literal(extract.day)})"),
            *columns(action="coalesce(action, 'IGNORED')"),
        )
        return [merged, self.store.appended(self.store.write(MERGE_LOG, log_entries))]


def _add_extract_dates(extract: Extract) -> DataFrame:
    date_exprs = dict.fromkeys(
        _EXTRACT_DATE_COLUMNS, f"CAST({literal(extract.day)} AS DATE)"
    )
    return extract.tables["payments"].select(*columns("*", **date_exprs))


def _get_latest_versions(df: DataFrame) -> DataFrame:
    """Return the latest version of each id, breaking ties by earliest extract."""
    version = version_struct_expr(
        df.drop(*_EXTRACT_DATE_COLUMNS), ["id"], PAYMENTS.recency
    )
    tiebreaker = "version_extract_date IS NULL, -unix_date(version_extract_date)"
    latest_versions = df.groupBy("id").agg(
        *columns(
            winner=f"max(struct({version} AS version, {tiebreaker}, version_extract_date))",
            earliest="min(struct(first_extract_date))",
        )
    )
    value_cols = (
        f"winner.version.{name}" for name in PAYMENTS.schema.names if name != "id"
    )
    return latest_versions.selectExpr(
        "id", *value_cols, "earliest.*", "winner.version_extract_date"
    )
