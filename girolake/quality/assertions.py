"""Business rule assertions and reports for amounts, grains, rates and totals."""

from collections.abc import Collection, Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from girolake.functions import columns, literal, short_key, total_or_zero
from girolake.functions.money import TOTAL_TYPE
from girolake.models.transformations import reconciled_payments
from girolake.operators.reshape import constant_table, explode_groupings, union_all

NEGATIVE_PAYMENT = "amount_usd < 0"

# A principal of 0 is valid only when a promotion covers the whole transfer.
IMPOSSIBLE_RECEIPT = (
    "least(amount_charged_usd, fee_usd, promotion_amount_usd) < 0"
    " OR least(exchange_rate, destination_amount_local) <= 0"
    " OR (amount_charged_usd = 0 AND promotion_amount_usd = 0)"
)

SINGLE_RECEIPT_MISMATCH = "attempts_count = 1 AND abs(amount_diff_usd) > 0.01"

# Columns that should uniquely identify a row in each mart.
MART_GRAINS = {
    "mart_finance_daily": ("date_day", "corridor_name", "payment_method"),
    "mart_payment_conversion": ("date_day", "payment_method"),
    "mart_payout_performance": ("date_day", "provider", "corridor_name"),
    "mart_user_cohorts": ("cohort_month", "activity_month"),
    "mart_user_daily": ("user_id", "date_day"),
    "mart_risk": ("payment_month", "payment_method"),
    "mart_data_quality": ("month", "check_name", "issue_type"),
}

# Rate columns in each mart, expected to be in [0, 1].
MART_RATES = {
    "mart_finance_daily": ("take_rate",),
    "mart_payment_conversion": ("success_rate", "refund_rate"),
    "mart_payout_performance": ("completion_rate", "retry_rate"),
    "mart_user_cohorts": ("retention_rate",),
    "mart_risk": ("dispute_rate", "refund_rate", "fraud_failure_rate"),
    "mart_data_quality": ("affected_pct",),
}

# Totals to reconcile: (table, expression) for the actual total, then for the expected total.
RECONCILED_TOTALS = {
    "transfers_tpv": (
        ("fct_transfers", "payment_amount_usd"),
        ("fct_payments", "if(has_receipt, amount_usd, 0)"),
    ),
    "finance_tpv": (
        ("mart_finance_daily", "tpv_usd"),
        ("fct_transfers", "if(is_successful_payment, payment_amount_usd, 0)"),
    ),
    "conversion_payments": (
        ("mart_payment_conversion", "payments_count"),
        ("fct_payments", "1"),
    ),
    "risk_payments": (("mart_risk", "payments_count"), ("fct_payments", "1")),
    "payout_attempts": (
        ("mart_payout_performance", "attempts_count"),
        ("fct_disbursements", "1"),
    ),
    "cohort_month_zero": (
        ("mart_user_cohorts", "if(months_since_cohort = 0, active_users, 0)"),
        ("mart_user_cohorts", "if(months_since_cohort = 0, cohort_users, 0)"),
    ),
}

_STATUS = "if(failures = 0, 'PASS', 'ERROR')"


def outside_unit_interval(rate: str) -> str:
    """Return a SQL predicate matching rates outside [0, 1]. Null rates do not match."""
    return f"({rate} < 0 OR {rate} > 1)"


def invalid_amounts(stg_payments: DataFrame, stg_receipts: DataFrame) -> DataFrame:
    """Return payments with a negative amount and receipts with an invalid amount or rate."""
    invalid_payments = stg_payments.filter(NEGATIVE_PAYMENT).select(
        *columns(
            test_name="'payments_amount_non_negative'",
            record_id="payment_id",
            amount_usd="amount_usd",
        )
    )
    invalid_receipts = stg_receipts.filter(IMPOSSIBLE_RECEIPT).select(
        *columns(
            test_name="'receipts_amounts_valid'",
            record_id="receipt_id",
            amount_usd="amount_charged_usd",
        )
    )
    return invalid_payments.unionByName(invalid_receipts)


def single_receipt_amounts(
    stg_payments: DataFrame, stg_receipts: DataFrame
) -> DataFrame:
    """Return each single-receipt payment's difference from principal plus fee.

    Used to count mismatches. A single receipt needs no attempt ordering, so only amounts and
    short keys are shuffled.
    """
    join_key = F.struct(*columns(**short_key(["payment_id"])))
    receipts = stg_receipts.filter("payment_id IS NOT NULL").select(
        join_key.alias("payment_id"),
        *columns("amount_charged_usd", "fee_usd", created_at="0", receipt_id="0"),
    )
    reconciled = reconciled_payments(
        stg_payments.withColumn("payment_id", join_key), receipts
    )
    return reconciled.filter("attempts_count = 1").select(
        "attempts_count", "amount_diff_usd"
    )


def single_receipt_mismatches(reconciled_payments: DataFrame) -> DataFrame:
    """Return single-receipt payments that differ from principal plus fee by more than a cent."""
    return reconciled_payments.filter(SINGLE_RECEIPT_MISMATCH).select(
        *columns("payment_id", "receipt_id", amount_usd="payment_amount_usd"),
        *columns("expected_amount_usd", "amount_diff_usd"),
    )


def grain_report(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Report the row count and number of duplicate grain keys for each mart."""
    return union_all(
        marts[name]
        .groupBy(*grain)
        .agg(*columns(occurrences="count(*)"))
        .agg(
            *columns(
                model=literal(name),
                row_count="coalesce(sum(occurrences), 0)",
                failures="count_if(occurrences > 1)",
            )
        )
        for name, grain in MART_GRAINS.items()
    ).select(*columns("*", status=_STATUS))


def rate_report(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Report the min, max and number of values outside [0, 1] for each mart rate column."""

    def summarize_rates(name: str) -> DataFrame:
        stats_exprs = {
            rate: f"named_struct('failures', count_if({outside_unit_interval(rate)}),"
            f" 'min_rate', min({rate}), 'max_rate', max({rate}))"
            for rate in MART_RATES[name]
        }
        summary = marts[name].agg(*columns(**stats_exprs))
        by_rate = explode_groupings(
            summary, "column_name", "found", {rate: rate for rate in stats_exprs}
        )
        return by_rate.selectExpr(f"{literal(name)} AS model", "column_name", "found.*")

    return union_all(map(summarize_rates, MART_RATES)).select(
        *columns("*", status=_STATUS)
    )


def get_reconciliation_models(
    totals: Iterable[str] = RECONCILED_TOTALS,
) -> tuple[str, ...]:
    """Return the distinct model names used by the given ``RECONCILED_TOTALS`` entries."""
    return tuple(
        dict.fromkeys(model for name in totals for model, _ in RECONCILED_TOTALS[name])
    )


def reconciled_totals(
    *tables: DataFrame, totals: Collection[str] = RECONCILED_TOTALS
) -> DataFrame:
    """Compare the actual and expected values for each of ``totals``.

    ``tables`` must match the models returned by :func:`get_reconciliation_models`, in order.
    """
    stacked_dfs = []
    for name, table in zip(get_reconciliation_models(totals), tables, strict=True):
        entries = [
            f"{literal(check_name)}, {side == 0}, CAST({value_expr} AS {TOTAL_TYPE})"
            for check_name in totals
            for side, (model, value_expr) in enumerate(RECONCILED_TOTALS[check_name])
            if model == name
        ]
        stack_expr = f"stack({len(entries)}, {', '.join(entries)}) AS (check_name, is_actual, value)"
        stacked_dfs.append(table.selectExpr(stack_expr))

    check_rows = [(check_name,) for check_name in totals]
    checks_df = constant_table(
        tables[0].sparkSession, pa.schema({"check_name": "string"}), check_rows
    )
    return (
        union_all(stacked_dfs)
        .unionByName(checks_df, allowMissingColumns=True)
        .groupBy("check_name")
        .agg(
            *columns(
                actual=total_or_zero("if(is_actual, value, NULL)"),
                expected=total_or_zero("if(is_actual, NULL, value)"),
                difference="actual - expected",
                passed="actual = expected",
            )
        )
    )
