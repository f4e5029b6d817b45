"""Tests that data quality checks count failures correctly without shuffling long IDs."""

import re
from decimal import Decimal

from girolake.quality import suite
from girolake.quality.checks import relationship, run_checks, unique
from girolake.warehouse import Warehouse
from tests.made_up import payment, receipt
from tests.support import frame, get_physical_plan

ONE, TWO, RETRIED, UNKNOWN = (f"{'0' * 200}{number}" for number in range(4))


def test_long_ids_are_compared_by_short_keys(spark):
    payments = [
        payment(ONE),
        *(payment(id_, amount=Decimal(1)) for id_ in (TWO, RETRIED)),
    ]
    payment_ids = [ONE, TWO, RETRIED, RETRIED, UNKNOWN, UNKNOWN, UNKNOWN, None, None]
    warehouse = Warehouse.of(
        payments=frame(spark, "payments", payments),
        receipts=frame(
            spark,
            "receipts",
            [receipt(str(n), id_) for n, id_ in enumerate(payment_ids)],
        ),
    )
    checks = [
        unique("stg_receipts", "payment_id"),
        relationship("stg_receipts", "payment_id", ("stg_payments", "payment_id")),
        *(check for check in suite.AMOUNT_CHECKS if check.comparison),
    ]
    results = run_checks(warehouse, checks)

    assert {
        row.test_name: (row.failures, row.failing_rows) for row in results.collect()
    } == {
        "unique": (2, 5),
        "relationships": (3, 3),
        "payment_amount_matches_receipt": (1, 1),
    }
    assert not re.search(
        r"Exchange hashpartitioning\(.*value#", get_physical_plan(results)
    )
