"""Incremental updates of the transfer fact table from payments, receipts and payouts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from girolake.incremental.job import IncrementalJob
from girolake.incremental.source_history import SourceHistory
from girolake.lake.keyed import MergedTable
from girolake.lake.store import Table
from girolake.models.facts import fct_transfers
from girolake.sources.catalog import DISBURSEMENTS, PAYMENTS, RECEIPTS
from girolake.sources.extracts import Extract


class TransferFact(IncrementalJob):
    """Recomputes only the payments an extract affects, with the same result as a full rebuild."""

    sources = (PAYMENTS, RECEIPTS, DISBURSEMENTS)

    def __init__(self, spark: SparkSession, state_folder: str):
        super().__init__(spark, state_folder)
        self._history = SourceHistory(self.store, self.sources)
        self._fact = MergedTable(self.store, "transfers", ["payment_id"])
        self.keyed_tables = [self._fact, *self._history.tables]

    def result(self) -> DataFrame:
        return self._fact.current()

    def _start(self, extract: Extract) -> Sequence[Table]:
        self._history.add(extract.tables)
        return [self._fact.merge(fct_transfers(self._history.trf_transfers()))]

    def _update(self, extract: Extract) -> Sequence[Table]:
        self._history.add(extract.tables)
        affected_payment_ids = self._history.touched_payments(extract.tables)
        transfers = fct_transfers(self._history.trf_transfers(affected_payment_ids))
        return [self._fact.merge(transfers, replacing=affected_payment_ids)]
