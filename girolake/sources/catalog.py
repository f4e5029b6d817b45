"""Central catalog of sources. All readers use these schemas instead of schema inference."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
MONEY = DecimalType(18, 2)
EXCHANGE_RATE = DecimalType(18, 9)
TIMESTAMP = TimestampType()


def schema_of(**types: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType([StructField(name, dtype) for name, dtype in types.items()])


@dataclass(frozen=True)
class Source:
    """A source table of the transfer service. All versions of a record share the same ``id``.

    Attributes:
        name: The raw table with the full extract.
        changes: The table of incremental extracts, which has an additional ``extract_date``.
        schema: The table schema, in CSV column order.
        recency: The ordering columns that determine the latest version of a record.
        control_amount: The column summed for control totals.
        header_lines: The number of header lines to skip in each CSV export.
    """

    name: str
    changes: str
    schema: StructType
    recency: tuple[str, ...]
    control_amount: str
    header_lines: int = 1

    @property
    def folder(self) -> str:
        """The folder for this source's CSV exports, relative to the landing folder."""
        return f"source={self.name}"


PAYMENTS = Source(
    name="payments",
    changes="payment_changes",
    schema=schema_of(
        id=TEXT,
        amount=MONEY,
        currency=TEXT,
        user_id=TEXT,
        status=TEXT,
        detailed_status=TEXT,
        error_code=TEXT,
        reason=TEXT,
        type=TEXT,
        total_intents=LongType(),
        location_of_request_state_code=TEXT,
        has_dispute_chargeback=BooleanType(),
        created_at=TIMESTAMP,
        updated_at=TIMESTAMP,
    ),
    recency=("updated_at", "created_at"),
    control_amount="amount",
)

RECEIPTS = Source(
    name="receipts",
    changes="receipt_changes",
    schema=schema_of(
        id=TEXT,
        destination_country_code=TEXT,
        destination_currency=TEXT,
        amount_charged=MONEY,
        fee=MONEY,
        exchange_rate=EXCHANGE_RATE,
        promotion_amount=MONEY,
        destination_amount=MONEY,
        user_id=TEXT,
        payment_id=TEXT,
        disbursement_id=TEXT,
        beneficiary_id=TEXT,
        created_at=TIMESTAMP,
    ),
    recency=("created_at",),
    control_amount="amount_charged",
)

DISBURSEMENTS = Source(
    name="disbursements",
    changes="disbursement_changes",
    schema=schema_of(
        id=TEXT,
        user_id=TEXT,
        type=TEXT,
        status=TEXT,
        raw_status=TEXT,
        provider_status=TEXT,
        amount=MONEY,
        disbursement_provider=TEXT,
        payer_destination_name=TEXT,
        destination_country=TEXT,
        destination_currency=TEXT,
        created_at=TIMESTAMP,
        updated_at=TIMESTAMP,
    ),
    recency=("updated_at", "created_at"),
    control_amount="amount",
)

SOURCES = {source.name: source for source in (PAYMENTS, RECEIPTS, DISBURSEMENTS)}
