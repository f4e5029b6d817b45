"""The daily finance mart, with past days restated when late-arriving facts change them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from girolake.functions import columns, literal, utc_day
from girolake.incremental.job import IncrementalJob
from girolake.incremental.source_history import SourceHistory
from girolake.lake.keyed import MergedTable
from girolake.lake.store import Table
from girolake.models.attributes import CORRIDOR_CODES
from girolake.models.calendar import DEFAULT_CALENDAR, Calendar
from girolake.models.marts import counts_as_revenue, mart_finance_daily
from girolake.models.transformations import reconciled_payments
from girolake.sources.catalog import PAYMENTS, RECEIPTS
from girolake.sources.extracts import Extract

RESTATEMENTS = "restatements"
_GRAIN = ("date_day", "country_code", "currency_code", "payment_method")
_AMOUNTS = (
    "payment_amount_usd",
    "amount_charged_usd",
    "fee_usd",
    "promotion_amount_usd",
)


class FinanceMart(IncrementalJob):
    """Recomputes only the days an extract affects, with the same result as a full rebuild.

    Distinct sender counts are non-additive, so they cannot be updated with deltas. Instead, the
    job keeps a narrow ledger of revenue transfers and re-aggregates the affected days from it.
    The ledger files are sorted by date, so the scan skips unaffected days.
    Each ``calendar`` requires its own state folder.
    """

    sources = (PAYMENTS, RECEIPTS)

    def __init__(
        self,
        spark: SparkSession,
        state_folder: str,
        calendar: Calendar = DEFAULT_CALENDAR,
    ):
        super().__init__(spark, state_folder)
        self._calendar = calendar
        self._history = SourceHistory(self.store, self.sources)
        self._ledger = MergedTable(
            self.store, "ledger", ["payment_id"], sorted_by="date_day"
        )
        self._mart = MergedTable(self.store, "finance_daily", _GRAIN)
        self.keyed_tables = [self._ledger, self._mart, *self._history.tables]

    def result(self) -> DataFrame:
        return self._mart.current()

    def restatements(self) -> DataFrame:
        """Return restated days per incremental extract, counting ledger rows removed and added."""
        return self.store.read(RESTATEMENTS)

    def _start(self, extract: Extract) -> Sequence[Table]:
        self._history.add(extract.tables)
        ledger = self._ledger.merge(self._entries(None))
        entries = self._ledger.current(state=ledger)
        return [ledger, self._mart.merge(mart_finance_daily(entries, self._calendar))]

    def _update(self, extract: Extract) -> Sequence[Table]:
        self._history.add(extract.tables)
        affected_ids = self._history.touched_payments(extract.tables)
        ledger = self._ledger.merge(
            self._entries(affected_ids), self._ledger.current(among=affected_ids)
        )

        changed_days = (
            self._ledger.changes(ledger)
            .groupBy(*columns(extract_date=f"date({literal(extract.day)})"), "date_day")
            .agg(*columns(withdrawn="count_if(NOT is_new)", entered="count_if(is_new)"))
        )
        restatement = self.store.write(RESTATEMENTS, changed_days)
        restated_days = [row.date_day for row in self.store.read(restatement).collect()]
        is_restated = (
            f"date_day IN ({', '.join(map(literal, restated_days or [None]))})"
        )
        mart = self._mart.merge(
            mart_finance_daily(
                self._ledger.current_where(is_restated, ledger), self._calendar
            ),
            replacing=self._mart.current_where(is_restated),
        )
        return [ledger, mart, self.store.appended(restatement)]

    def _entries(self, payment_ids: DataFrame | None) -> DataFrame:
        history = self._history
        transfers = reconciled_payments(
            history.stg_payments(payment_ids), history.stg_receipts(payment_ids)
        )
        return transfers.filter(counts_as_revenue(self._calendar)).select(
            *columns(
                "payment_id",
                "user_id",
                "payment_status",
                "payment_method",
                *CORRIDOR_CODES,
            ),
            *columns(
                *_AMOUNTS, "payment_created_at", date_day=utc_day("payment_created_at")
            ),
        )
