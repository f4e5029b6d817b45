"""Version history of each source, and lookups for the payments affected by a batch."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from girolake.lake.keyed import KeyedTable, LinkTable, VersionLog
from girolake.lake.scratch import checkpoint_to_parquet
from girolake.lake.store import TableStore
from girolake.models import staging
from girolake.models.transformations import (
    reconciled_payments,
    trf_transfers,
    with_payout,
)
from girolake.operators.reshape import union_all
from girolake.session import run_concurrently
from girolake.sources.catalog import Source


def get_version_log(store: TableStore, source: Source) -> VersionLog:
    """Return the version log of a source."""
    return VersionLog(store, f"{source.name}_versions", ["id"], source.recency)


class SourceHistory:
    """Stores every source record so that it can be joined to late-arriving related records.

    Narrow link tables map payments and disbursements to their receipts, so every lookup uses its
    table's bucketing key. Methods that take a ``scope`` return the records for its keys, or all
    records if it is None.
    """

    def __init__(self, store: TableStore, sources: Sequence[Source]):
        self._store = store
        self.logs = {source.name: get_version_log(store, source) for source in sources}
        self._links = {
            "payments": LinkTable(store, "receipts_by_payment", ["payment_id", "id"])
        }
        if "disbursements" in self.logs:
            key_columns = ["disbursement_id", "id"]
            self._links["disbursements"] = LinkTable(
                store, "receipts_by_disbursement", key_columns
            )

    @property
    def tables(self) -> list[KeyedTable]:
        """All version logs and link tables."""
        return [*self.logs.values(), *self._links.values()]

    def add(self, batch: Mapping[str, DataFrame]) -> None:
        """Store a batch. This is idempotent, so it can be committed before downstream results."""
        writes = [partial(log.add, batch[name]) for name, log in self.logs.items()]
        spark = self._store.spark
        is_initial_load = not self.logs["receipts"].exists
        receipts, log_states = batch["receipts"], {}
        if is_initial_load:
            # A new log holds the batch with one row per id, so its links need no deduplication.
            # Later batches are cheaper to re-read than to find among all the log's files.
            log_states = dict(
                zip(self.logs, run_concurrently(spark, writes), strict=True)
            )
            writes = []
            receipts = self.logs["receipts"].current(state=log_states["receipts"])
        for link_table in self._links.values():
            writes.append(
                partial(link_table.add, receipts, may_repeat=not is_initial_load)
            )
        self._store.publish(*log_states.values(), *run_concurrently(spark, writes))

    def touched_receipts(self, batch: Mapping[str, DataFrame]) -> DataFrame:
        """Return all stored versions of the receipts in a batch or linked to its disbursements.

        Earlier versions are included because reassigning a receipt also affects its old payment.
        """
        receipt_dfs = [batch["receipts"]]
        if link_table := self._links.get("disbursements"):
            receipt_dfs.append(
                link_table.current(
                    _select_distinct_ids(
                        batch["disbursements"], "id AS disbursement_id"
                    )
                )
            )
        ids = union_all(df.select("id") for df in receipt_dfs)
        return self.logs["receipts"].versions(_select_distinct_ids(ids, "id"))

    def touched_payments(
        self, batch: Mapping[str, DataFrame], receipts: DataFrame | None = None
    ) -> DataFrame:
        """Return each ``payment_id`` whose transfer may be affected by an already stored batch.

        Pass the result of :meth:`touched_receipts` as ``receipts`` to avoid repeating that lookup.
        """
        receipts = self.touched_receipts(batch) if receipts is None else receipts
        linked_ids = receipts.select("payment_id")
        return checkpoint_to_parquet(
            _select_distinct_ids(
                linked_ids.union(batch["payments"].select("id")), "payment_id"
            )
        )

    def stg_payments(self, scope: DataFrame | None = None) -> DataFrame:
        """Stage the current version of each ``payment_id`` in scope."""
        ids = None if scope is None else scope.toDF("id")
        return staging.stg_payments(self.logs["payments"].current(ids))

    def stg_receipts(self, scope: DataFrame | None = None) -> DataFrame:
        """Stage the current version of each receipt ever linked to a ``payment_id`` in scope."""
        ids = (
            None
            if scope is None
            else self._links["payments"].current(scope).select("id")
        )
        return staging.stg_receipts(self.logs["receipts"].current(ids))

    def stg_disbursements(self, scope: DataFrame | None = None) -> DataFrame:
        """Stage the current version of each ``disbursement_id`` in scope."""
        ids = (
            None
            if scope is None
            else _select_distinct_ids(scope, "disbursement_id AS id")
        )
        return staging.stg_disbursements(self.logs["disbursements"].current(ids))

    def reconciled(self, scope: DataFrame, stg_payments: DataFrame) -> DataFrame:
        """Reconcile the scope's staged payments and checkpoint the transfers, without payouts."""
        # Both sides of the join grow with the data, so neither may be broadcast.
        payments = stg_payments.hint("merge")
        return checkpoint_to_parquet(
            reconciled_payments(payments, self.stg_receipts(scope))
        )

    def trf_transfers(
        self, scope: DataFrame | None = None, sized_by: DataFrame | None = None
    ) -> DataFrame:
        """Return the transfer, if any, for each ``payment_id`` in scope.

        Calls that pass the same receipts as ``sized_by`` share one scan for skewed disbursements.
        """
        # Both sides of these joins grow with the data, so neither may be broadcast.
        if scope is None:
            skew_source = (
                self.logs["receipts"].versions() if sized_by is None else sized_by
            )
            payments = self.stg_payments().hint("merge")
            receipts = self.stg_receipts()
            disbursements = self.stg_disbursements().hint("merge")
            return trf_transfers(payments, receipts, disbursements, skew_source)
        reconciled = self.reconciled(scope, self.stg_payments(scope))
        return with_payout(
            reconciled, self.stg_disbursements(reconciled).hint("merge"), sized_by
        )


def _select_distinct_ids(df: DataFrame, id_expr: str) -> DataFrame:
    return df.selectExpr(id_expr).dropna().distinct()
