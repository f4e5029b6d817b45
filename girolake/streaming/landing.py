"""Streaming ingestion of CSV exports, with control totals for reconciliation with the sender."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from girolake.functions import columns, literal, total, utc_day
from girolake.lake.store import Table
from girolake.operators.reshape import union_all
from girolake.sources import landing
from girolake.sources.catalog import SOURCES
from girolake.sources.csv_lines import QUARANTINE
from girolake.streaming.job import StreamJob

CONTROL_TOTALS = "control_totals"


class LandingStream(StreamJob):
    """Appends new exports to the raw and quarantine tables and updates daily totals per source.

    The state folder can be used as the input to a build or to any query.
    """

    def result(self) -> DataFrame:
        return self.store.read(CONTROL_TOTALS)

    def _read(self, folder: str) -> DataFrame:
        return landing.read_export_lines(self._reader(), folder)

    def _apply(self, batch_df: DataFrame) -> Sequence[Table]:
        batch_tables = landing.write_lines(
            self.store, landing.with_line_numbers(batch_df)
        )
        partial_totals = [
            self.store.read(batch_tables[name]).select(
                *columns(
                    source_table=literal(name),
                    created_day=utc_day("created_at"),
                    loaded_rows="1L",
                    amount_total=source.control_amount,
                    latest_created_at="created_at",
                )
            )
            for name, source in SOURCES.items()
        ]
        if CONTROL_TOTALS in self.store:
            partial_totals.append(self.result())
        totals_df = (
            union_all(partial_totals)
            .groupBy("source_table", "created_day")
            .agg(
                *columns(
                    loaded_rows="sum(loaded_rows)",
                    amount_total=total("amount_total"),
                    latest_created_at="max(latest_created_at)",
                )
            )
        )
        appended_tables = [
            self.store.appended(batch_tables[name]) for name in (*SOURCES, QUARANTINE)
        ]
        return [*appended_tables, self.store.write(CONTROL_TOTALS, totals_df)]
