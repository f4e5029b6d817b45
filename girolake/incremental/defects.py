"""Track data quality defects across loads for source system owners."""

import logging
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from girolake.functions import columns, literal
from girolake.incremental.job import IncrementalJob
from girolake.incremental.source_history import SourceHistory
from girolake.lake.keyed import MergedTable
from girolake.lake.scratch import checkpoint_to_parquet
from girolake.lake.store import Table
from girolake.models.facts import fct_payments
from girolake.models.marts import DEFECT_CHECKS
from girolake.models.staging import current_receipts, stg_receipts
from girolake.models.transformations import with_payout
from girolake.operators.joins import lookup_join
from girolake.operators.reshape import constant_table, explode_groupings, union_all
from girolake.sources.catalog import DISBURSEMENTS, PAYMENTS, RECEIPTS
from girolake.sources.extracts import Extract

log = logging.getLogger(__name__)

DEFECT_COUNTS = "defect_counts"

_RECORD_KEY = ["record_type", "record_id"]
_CHECK_NAMES = [name for checks in DEFECT_CHECKS.values() for name in checks]
_COUNTS_SCHEMA = pa.schema(
    {
        "extract_date": "date32",
        "check_name": "string",
        "affected_records": "int64",
        "previous_records": "int64",
        "opened_records": "int64",
        "resolved_records": "int64",
        "is_alert": "bool",
    }
)


class DefectMonitor(IncrementalJob):
    """Tracks the defects that each extract introduces and those its late-arriving data resolves.

    Uses the same checks as the data quality mart and rechecks only the records an extract
    affects. An increase in a defect count logs a warning but does not fail the job.
    """

    sources = (PAYMENTS, RECEIPTS, DISBURSEMENTS)
    takes_late_rows = False

    def __init__(self, spark: SparkSession, state_folder: str):
        super().__init__(spark, state_folder)
        self._history = SourceHistory(self.store, self.sources)
        merge_key = [*_RECORD_KEY, "check_name", "opened_on"]
        self._defects = MergedTable(
            self.store, "defects", merge_key, found_by=_RECORD_KEY
        )
        self._open_counts: dict[str, int] = {}
        self.keyed_tables = [self._defects, *self._history.tables]

    def result(self) -> DataFrame:
        return self.store.read(DEFECT_COUNTS)

    def defects(self) -> DataFrame:
        """Return all payment and receipt defects, with the extracts that opened and resolved them.

        ``opened_on`` is null for the full extract, and ``resolved_on`` is null for open defects.
        """
        return self._defects.current()

    def _progress(self) -> dict:
        return {"open_defects": self._open_counts}

    def _start(self, extract: Extract) -> Sequence[Table]:
        history = self._history
        history.add(extract.tables)
        receipts = history.stg_receipts()
        receipt_versions = history.logs["receipts"].versions()
        initial_defects = _find_defects(
            history.trf_transfers(sized_by=receipt_versions),
            _payments(history.stg_payments(), receipts),
            _join_disbursements(
                receipts, history.stg_disbursements(), sized_by=receipt_versions
            ),
        )
        defects = self._defects.merge(
            initial_defects.select(
                *columns("*", opened_on="date(NULL)", resolved_on="date(NULL)")
            )
        )
        self._open_counts = {
            name: opened for name, (opened, _) in self._moves(defects).items()
        }
        empty_df = constant_table(self.spark, _COUNTS_SCHEMA, [])
        return [defects, self.store.write(DEFECT_COUNTS, empty_df)]

    def _update(self, extract: Extract) -> Sequence[Table]:
        self._history.add(extract.tables)
        defects = self._defects.merge(self._opened_and_resolved(extract))

        counts = []
        for name, (opened, resolved) in self._moves(defects).items():
            previous = self.store.notes["open_defects"][name]
            current = self._open_counts[name] = previous + opened - resolved
            counts.append(
                (
                    extract.day,
                    name,
                    current,
                    previous,
                    opened,
                    resolved,
                    current > previous,
                )
            )
            if current > previous:
                log.warning(
                    "%s grew from %d to %d records on %s",
                    name,
                    previous,
                    current,
                    extract.day,
                )
        counts_df = constant_table(self.spark, _COUNTS_SCHEMA, counts)
        return [
            defects,
            self.store.appended(self.store.write(DEFECT_COUNTS, counts_df)),
        ]

    def _opened_and_resolved(self, extract: Extract) -> DataFrame:
        history = self._history
        # Each lookup is a full table scan, so checkpoint its result and reuse it across checks.
        receipt_versions = checkpoint_to_parquet(
            history.touched_receipts(extract.tables)
        )
        payment_ids = history.touched_payments(extract.tables, receipt_versions)
        payments = checkpoint_to_parquet(history.stg_payments(payment_ids))
        reconciled = history.reconciled(payment_ids, payments)
        payout_ids = receipt_versions.select("disbursement_id").union(
            reconciled.select("disbursement_id")
        )
        disbursements = checkpoint_to_parquet(history.stg_disbursements(payout_ids))
        affected_keys = payment_ids.selectExpr("'payment'", "payment_id").union(
            receipt_versions.selectExpr("'receipt'", "id")
        )

        previous_defects = self._defects.current(
            affected_keys.toDF(*_RECORD_KEY)
        ).filter("resolved_on IS NULL")
        current_defects = _find_defects(
            with_payout(reconciled, disbursements.hint("merge"), payout_ids),
            _payments(payments, reconciled),
            _join_disbursements(
                stg_receipts(current_receipts(receipt_versions)),
                disbursements,
                payout_ids,
            ),
        )
        extract_date = literal(extract.day)
        return (
            previous_defects.selectExpr("*", "true AS was_open")
            .join(
                current_defects.selectExpr("*", "true AS is_open"),
                [*_RECORD_KEY, "check_name"],
                "full",
            )
            .filter("NOT was_open <=> is_open")
            .select(
                *columns(*_RECORD_KEY, "check_name"),
                *columns(
                    opened_on=f"if(was_open, opened_on, {extract_date})",
                    resolved_on=f"if(was_open, {extract_date}, NULL)",
                ),
            )
        )

    def _moves(self, defects: Table) -> dict[str, tuple[int, int]]:
        """Count the defects that a write opened and resolved, per check."""
        counts_expr = "struct(count_if(resolved_on IS NULL), count(resolved_on))"
        counts_df = (
            self._defects.changes(defects)
            .groupBy("check_name")
            .agg(*columns(counts_expr))
        )
        return dict.fromkeys(_CHECK_NAMES, (0, 0)) | dict(counts_df.collect())


def _payments(payments: DataFrame, receipts: DataFrame) -> DataFrame:
    """Build the payment fact. One receipt per payment is enough to check that a receipt exists."""
    # Both sides of this join and the next grow with the data, so neither may be broadcast.
    return fct_payments(payments.hint("merge"), receipts)


def _join_disbursements(
    receipts: DataFrame, disbursements: DataFrame, sized_by: DataFrame
) -> DataFrame:
    """Join each receipt id to the disbursement that the receipt references."""
    receipt_keys = receipts.select("receipt_id", "disbursement_id")
    return lookup_join(
        receipt_keys,
        disbursements.hint("merge"),
        "disbursement_id",
        "receipt_id",
        sized_by,
    )


def _find_defects(
    transfers: DataFrame, payments: DataFrame, payouts: DataFrame
) -> DataFrame:
    """Return one row per currently failing check for each given payment or receipt."""
    populations = {
        "TRANSFERS": ("payment", transfers),
        "SUCCESSFUL_PAYMENTS": ("payment", payments.filter("is_successful")),
        "DISBURSEMENTS": ("receipt", payouts.filter("status_group IS NOT NULL")),
    }

    def find_failures(population: str) -> DataFrame:
        record_type, records = populations[population]
        issue_exprs = {
            name: check.issue_type for name, check in DEFECT_CHECKS[population].items()
        }
        failed = explode_groupings(records, "check_name", "issue", issue_exprs).filter(
            "issue IS NOT NULL"
        )
        key_cols = columns(
            record_type=literal(record_type), record_id=f"{record_type}_id"
        )
        return failed.select(*key_cols, "check_name")

    return union_all(map(find_failures, DEFECT_CHECKS))
