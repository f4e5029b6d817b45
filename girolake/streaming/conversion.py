"""Daily conversion metrics from a stream of payment versions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from girolake.functions import columns, or_unknown, ratio, total_or_zero, utc_day
from girolake.lake.store import Table
from girolake.models.staging import PAYMENT_COLUMNS
from girolake.sources.catalog import PAYMENTS
from girolake.streaming.job import StreamJob
from girolake.streaming.revisions import build_changelog_stream

DAILY_CONVERSION = "daily_conversion"

# The condition under which a payment counts toward each metric for its day and payment method.
_COUNT_CONDITIONS = {
    "payments_count": "true",
    "successful_count": "outcome = 'SUCCESSFUL'",
    "failed_count": "outcome = 'FAILED'",
    "refunded_count": "outcome = 'REFUNDED'",
}


class ConversionStream(StreamJob):
    """Maintains daily conversion metrics, counting only the latest version of each payment.

    Streaming aggregations do not support retractions, so the state store tracks each payment's
    contribution. A newer version retracts the previous contribution before adding its own.
    """

    output_mode = "update"

    def result(self) -> DataFrame:
        return self.store.read(DAILY_CONVERSION)

    def _read(self, folder: str) -> DataFrame:
        return build_changelog_stream(
            self._versions(folder, PAYMENTS, PAYMENTS.name, PAYMENTS.changes),
            PAYMENTS,
            date_day=utc_day("created_at"),
            payment_method=or_unknown(PAYMENT_COLUMNS["payment_method"]),
            outcome=PAYMENT_COLUMNS["status"],
            amount_usd=PAYMENT_COLUMNS["amount_usd"],
        )

    def _apply(self, batch: DataFrame) -> Sequence[Table]:
        metrics = batch.filter("date_day IS NOT NULL").select(
            *columns(
                "date_day",
                "payment_method",
                **{
                    name: f"if({cond}, sign, 0)"
                    for name, cond in _COUNT_CONDITIONS.items()
                },
                successful_amount_usd="if(outcome = 'SUCCESSFUL', sign * amount_usd, 0)",
            )
        )
        if DAILY_CONVERSION in self.store:
            metrics = metrics.unionByName(self.result().drop("success_rate"))
        totals = (
            metrics.groupBy("date_day", "payment_method")
            .agg(
                *columns(
                    **{name: f"sum({name})" for name in _COUNT_CONDITIONS},
                    successful_amount_usd=total_or_zero("successful_amount_usd"),
                )
            )
            .filter("payments_count > 0")
            .select(
                *columns("*", success_rate=ratio("successful_count", "payments_count"))
            )
        )
        return [self.store.write(DAILY_CONVERSION, totals)]
