"""Builders for raw test rows. All senders, payments and malformed lines are synthetic."""

import csv
import io
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from girolake.models import codes
from girolake.sources.catalog import SOURCES

EXTRACT_DAYS = (date(2026, 5, 4), date(2026, 6, 1), date(2026, 8, 3))

LINES_SCHEMA = pa.schema(
    {
        "file_name": "string",
        "line_no": "int64",
        "source_table": "string",
        "line_text": "string",
    }
)


def at(text: str) -> datetime:
    """Parse an ISO date or timestamp as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def payment(payment_id: str, **changes) -> dict:
    """Build a payment row, defaulting to a successful card payment of 103 USD."""
    defaults = {
        "id": payment_id,
        "amount": Decimal(103),
        "currency": "USD",
        "user_id": "ana",
        "status": "SUCCESSFUL",
        "type": "CARD",
        "has_dispute_chargeback": False,
        "created_at": at("2026-03-02 10:00"),
        "updated_at": at("2026-03-02 10:01"),
    }
    return defaults | changes


def receipt(receipt_id: str, payment_id: str | None, **changes) -> dict:
    """Build a receipt for 100 USD plus a 3 USD fee, linked to disbursement ``d-<receipt_id>``."""
    defaults = {
        "id": receipt_id,
        "destination_country_code": "MX",
        "destination_currency": "MXN",
        "amount_charged": Decimal(100),
        "fee": Decimal(3),
        "exchange_rate": Decimal(18),
        "promotion_amount": Decimal(0),
        "destination_amount": Decimal(1800),
        "user_id": "ana",
        "payment_id": payment_id,
        "disbursement_id": f"d-{receipt_id}",
        "beneficiary_id": "beto",
        "created_at": at("2026-03-02 10:02"),
    }
    return defaults | changes


def disbursement(disbursement_id: str, **changes) -> dict:
    """Build a disbursement row, defaulting to a bank payout completed in twenty minutes."""
    defaults = {
        "id": disbursement_id,
        "user_id": "ana",
        "type": "BANK",
        "status": "PAID",
        "amount": Decimal(1800),
        "disbursement_provider": "RAIL 1",
        "payer_destination_name": "PAYER 1",
        "destination_country": "MX",
        "destination_currency": "MXN",
        "created_at": at("2026-03-02 10:03"),
        "updated_at": at("2026-03-02 10:23"),
    }
    return defaults | changes


def to_arrow_table(source_name: str, rows: list[dict]) -> pa.Table:
    """Convert rows to an Arrow table with the source's schema."""
    return pa.Table.from_pylist(rows, to_arrow_schema(SOURCES[source_name].schema))


def write_extracts(folder: Path, **tables: list[dict]) -> str:
    """Write all extract tables to ``folder`` as Parquet; omitted tables are written empty."""
    schemas = {"landing_lines": LINES_SCHEMA}
    for source in SOURCES.values():
        schemas[source.name] = to_arrow_schema(source.schema)
        schemas[source.changes] = schemas[source.name].append(
            pa.field("extract_date", "date32")
        )
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in schemas.items():
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def csv_header(source_name: str) -> str:
    """Return the header line for a source's CSV export."""
    return ",".join(SOURCES[source_name].schema.names)


def csv_line(source_name: str, row: dict, quoting: int = csv.QUOTE_MINIMAL) -> str:
    """Serialize a row as a CSV line in the source's column order."""
    buffer = io.StringIO()
    values = [row.get(name) for name in SOURCES[source_name].schema.names]
    csv.writer(buffer, quoting=quoting).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


def write_export(
    landing_dir: Path,
    source_name: str,
    file_name: str,
    lines: list[str],
    line_end: str = "\n",
) -> None:
    """Write a CSV export, including its header, to the landing directory."""
    file = landing_dir / SOURCES[source_name].folder / file_name
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(line_end.join([csv_header(source_name), *lines, ""]).encode())


def generate_adversarial_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows from small pools of edge-case values, with one hot key per ID column."""
    rng = random.Random(seed)
    pools = _build_adversarial_pools(rng)

    def generate_rows(source_name: str, count: int) -> list[dict]:
        rows: list[dict] = []
        for _ in range(count):
            row = {
                name: None if name != "id" and rng.random() < 0.08 else rng.choice(pool)
                for name, pool in pools[source_name].items()
            }
            if rows and rng.random() < 0.25:
                changed_columns = rng.sample(sorted(row), rng.randrange(3))
                row = rng.choice(rows) | {name: row[name] for name in changed_columns}
            rows.append(row)
        return rows

    tables: dict[str, list[dict]] = {"landing_lines": []}
    for source in SOURCES.values():
        source_rows = generate_rows(source.name, 1500)
        tables[source.name] = source_rows[:1100]
        tables[source.changes] = [
            row | {"extract_date": rng.choice(EXTRACT_DAYS)}
            for row in source_rows[1100:]
        ]
        tables["landing_lines"] += _generate_adversarial_lines(
            rng, source.name, generate_rows(source.name, 500)
        )
    return tables


def _build_adversarial_pools(rng: random.Random) -> dict[str, dict[str, list]]:
    def make_ids(prefix: str, count: int) -> list[str]:
        edge_cases = ["", prefix.upper() + "1", prefix + "～", prefix + "\U0001f4b8"]
        return (
            [f"{prefix}{n}" for n in range(count)]
            + edge_cases
            + [f"{prefix}-hot"] * (count // 4)
        )

    def to_decimals(*amounts: str) -> list[Decimal]:
        return [Decimal(amount) for amount in amounts]

    days = [at("2025-11-20") + timedelta(days=rng.randrange(260)) for _ in range(30)]
    days += [at("2026-01-01"), at("2027-01-01"), at("2026-04-04"), at("2026-03-05")]
    days += [at("2026-07-01"), at("2026-07-04")]
    offsets = (
        -1,
        0,
        0,
        59_999_999,
        60_000_001,
        1_800_000_000,
        3_600_000_000,
        3_600_000_001,
    )
    timestamps = [
        day + timedelta(microseconds=offset) for day in days for offset in offsets
    ]
    user_ids = make_ids("u", 90)
    countries = [
        "MX",
        "MX",
        "MX",
        "mx",
        "GT",
        "CR",
        "DO",
        "BR",
        "XX",
        "",
        " MX",
        "A|B",
        "A",
    ]
    currencies = ["MXN", "MXN", "mxn", "USD", "GTQ", "", "C", "B|C"]
    failure_codes = [
        code for group in codes.FAILURE_CATEGORIES.values() for code in group
    ]
    statuses = [
        status for group in codes.PAYOUT_STATUS_GROUPS.values() for status in group
    ]
    statuses += ["Paid"] * 12 + ["failed", "PAID ", "unknown", "", "on_hold"]
    return {
        "payments": {
            "id": make_ids("p", 700),
            "amount": to_decimals(
                "103", "103", "103.01", "102.98", "100", "0", "-5", "9999999.99"
            ),
            "currency": ["USD", "usd", "US$", ""],
            "user_id": user_ids,
            "status": ["SUCCESSFUL"] * 8
            + ["Successful", "FAILED", "failed", "REFUNDED", "X", ""],
            "detailed_status": [
                *failure_codes,
                "failed_due_to_stolen_card",
                "none",
                "NEW",
                "",
            ],
            "error_code": ["51", "D-17"],
            "reason": ['said "no", twice', "back\\slash\\", " ñ → 💸 "],
            "type": [
                "CARD",
                "CARD",
                "card",
                "APPLE_PAY",
                "CASH",
                "ach",
                " CARD",
                "unknown",
            ],
            "total_intents": [1, -2, 2**62],
            "location_of_request_state_code": ["tx", "TX", "CA", "nuevo león", ""],
            "has_dispute_chargeback": [False, False, True],
            "created_at": timestamps,
            "updated_at": timestamps[:24],
        },
        "receipts": {
            "id": make_ids("r", 1100),
            "destination_country_code": countries,
            "destination_currency": currencies,
            "amount_charged": to_decimals("100", "100", "100", "0", "-130", "48.50"),
            "fee": to_decimals("3", "3", "3", "0", "-3.49"),
            "exchange_rate": to_decimals(
                "18", "18.000100000", "18.000100001", "0", "999999999.5"
            ),
            "promotion_amount": to_decimals("0", "0", "0", "20", "-5"),
            "destination_amount": to_decimals(
                "1800", "1800", "1800.01", "0", "9999999999999999.99"
            ),
            "user_id": user_ids,
            "payment_id": make_ids("p", 720),
            "disbursement_id": make_ids("d", 420),
            "beneficiary_id": [f"b{n}" for n in range(2500)] + ["u1", "b-hot"] * 12,
            "created_at": timestamps,
        },
        "disbursements": {
            "id": make_ids("d", 400),
            "user_id": user_ids,
            "type": ["BANK", "bank", "CASH DELIVERY", "ATM", "unknown"],
            "status": statuses,
            "raw_status": statuses,
            "provider_status": ["0007", 'account "closed", ask sender', "x" * 3000],
            "amount": to_decimals("1800", "1800", "1799", "-9999999999999999.99"),
            "disbursement_provider": [
                "RAIL 1",
                "RAIL 1",
                "Rail 1",
                "UNKNOWN",
                "A|B",
                "A",
            ],
            "payer_destination_name": ["PAYER 1", "Caja Ñandú, 2", "C", "B|C"],
            "destination_country": [
                "MX",
                "mx\u00a0",
                "\tGT\n",
                "\u2003Costa Rica ",
                "",
                " ",
            ],
            "destination_currency": currencies,
            "created_at": timestamps,
            "updated_at": timestamps,
        },
    }


def _generate_adversarial_lines(
    rng: random.Random, source_name: str, rows: list[dict]
) -> list[dict]:
    """Generate CSV lines, about 25% corrupted, with edge-case file names and line numbering."""
    amount_column = SOURCES[source_name].control_amount
    edge_case_overrides = [
        {"id": None},
        {amount_column: "N/A"},
        {amount_column: "1,000"},
        {amount_column: "2.345"},
        {amount_column: "-2.345"},
        {amount_column: "9" * 17},
        {"created_at": "pending"},
        {"created_at": "2026-02-30 10:00:00+00:00"},
        {"created_at": "2026-03-01 23:30:00-06:00"},
        {"has_dispute_chargeback": "maybe"},
        {"has_dispute_chargeback": "tRUE"},
        {"total_intents": "1.5"},
    ]

    def make_line(row: dict) -> str | None:
        text = csv_line(
            source_name, row, rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        )
        if rng.random() < 0.15:
            return csv_line(source_name, row | rng.choice(edge_case_overrides))
        if rng.random() < 0.12:
            truncated = text[: text.rindex(",")]
            return rng.choice(
                [None, "", " ", text + ",", truncated, csv_header(source_name)]
            )
        return text

    files = [
        (f"data/{source_name}/first.csv", source_name, 1),
        (f"_{source_name} 100%/año=2026#?.csv.gz", source_name, 1),
        (source_name * 60, source_name, 2),
        (f"from-zero-{source_name}", source_name, 0),
        (f"misfiled-{source_name}.csv", source_name.upper(), 1),
    ]
    return [
        {
            "file_name": name,
            "line_no": line_no,
            "source_table": table,
            "line_text": make_line(row),
        }
        for file_index, (name, table, first_line_no) in enumerate(files)
        for line_no, row in enumerate(rows[file_index :: len(files)], first_line_no)
    ]
