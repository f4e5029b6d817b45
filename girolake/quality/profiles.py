"""Source data profiling: column statistics, referential integrity and consistency."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType, StructField, TimestampType

from girolake.functions import columns, literal, ratio, total
from girolake.functions.sketches import estimate_distinct_count, distinct_sketch
from girolake.models import attributes
from girolake.models.transformations import ATTEMPT_ORDER
from girolake.operators.joins import lookup_join
from girolake.operators.reshape import explode_groupings, union_all


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each column's nulls, approximate distinct count and range in one scan per table."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        summary = df.agg(
            *columns(**{field.name: _column_stats_expr(field) for field in df.schema})
        )
        by_column = explode_groupings(
            summary, "column_name", "found", {c: f"`{c}`" for c in df.columns}
        )
        return by_column.selectExpr(
            f"{literal(name)} AS table_name", "column_name", "found.*"
        )

    return union_all(profile_table(name, df) for name, df in tables.items())


def _column_stats_expr(field: StructField) -> str:
    column = f"`{field.name}`"

    def stat_if_type(input_type: type, stat_expr: str, result_type: str) -> str:
        return f"CAST({stat_expr if isinstance(field.dataType, input_type) else 'NULL'} AS {result_type})"

    statistics = {
        "row_count": "count(*)",
        "null_count": f"count(*) - count({column})",
        "distinct_count": estimate_distinct_count(distinct_sketch(column)),
        "max_length": stat_if_type(StringType, f"max(length({column}))", "BIGINT"),
        "min_number": stat_if_type(NumericType, f"min({column})", "DOUBLE"),
        "max_number": stat_if_type(NumericType, f"max({column})", "DOUBLE"),
        "min_time": stat_if_type(TimestampType, f"min({column})", "TIMESTAMP"),
        "max_time": stat_if_type(TimestampType, f"max({column})", "TIMESTAMP"),
    }
    return (
        f"struct({', '.join(f'{sql} AS {name}' for name, sql in statistics.items())})"
    )


def count_duplicate_rows(
    payments: DataFrame, receipts: DataFrame, disbursements: DataFrame
) -> DataFrame:
    """Count the duplicate or superseded rows in each raw source."""
    sources = {"payment": payments, "receipt": receipts, "disbursement": disbursements}
    return union_all(
        _aggregate_checks(
            df, **{f"surplus_{entity}_rows": "count(*) - count(DISTINCT id)"}
        )
        for entity, df in sources.items()
    )


def audit_relationships(
    stg_payments: DataFrame,
    stg_receipts: DataFrame,
    stg_disbursements: DataFrame,
    rough_receipts: DataFrame | None = None,
) -> DataFrame:
    """Count current records with broken references, sender mismatches or invalid timestamps."""
    joined_df = stg_receipts
    for name, table in (("payment", stg_payments), ("disbursement", stg_disbursements)):
        lookup_df = table.selectExpr(
            f"{name}_id", f"struct(user_id, created_at) AS {name}"
        )
        joined_df = lookup_join(
            joined_df, lookup_df, f"{name}_id", "receipt_id", sized_by=rough_receipts
        )
    receipt_issues = _count_by_condition(
        joined_df,
        receipt_null_link="payment_id IS NULL OR disbursement_id IS NULL",
        receipt_missing_payment="payment_id IS NOT NULL AND payment IS NULL",
        receipt_missing_disbursement="disbursement_id IS NOT NULL AND disbursement IS NULL",
        payment_user_differs="payment.user_id != user_id",
        disbursement_user_differs="disbursement.user_id != user_id",
        receipt_before_payment="created_at < payment.created_at",
        disbursement_before_receipt=(
            "unix_micros(created_at) - unix_micros(disbursement.created_at) > 60000000"
        ),
    )

    receipt_counts = stg_receipts.groupBy("disbursement_id").agg(
        *columns(receipts="count(*)")
    )
    disbursement_issues = _count_by_condition(
        stg_disbursements.join(receipt_counts, "disbursement_id", "left"),
        disbursement_without_receipt="receipts IS NULL",
        disbursement_with_many_receipts="receipts > 1",
        disbursement_updated_null="updated_at IS NULL",
        disbursement_updated_before_created="updated_at < created_at",
    )

    beneficiaries = (
        stg_receipts.filter("beneficiary_id IS NOT NULL")
        .groupBy("beneficiary_id")
        .agg(*columns(is_shared="min(user_id) != max(user_id)"))
    )
    beneficiary_issues = _count_by_condition(
        beneficiaries, beneficiary_with_many_users="is_shared"
    )
    return union_all([receipt_issues, disbursement_issues, beneficiary_issues])


def _count_by_condition(rows: DataFrame, **conditions: str) -> DataFrame:
    return _aggregate_checks(
        rows,
        **{name: f"count_if({condition})" for name, condition in conditions.items()},
    )


def _aggregate_checks(rows: DataFrame, **aggregates: str) -> DataFrame:
    summary = rows.agg(*columns(**aggregates))
    return summary.unpivot([], list(aggregates), "check_name", "affected")


def attempts_histogram(fct_payments: DataFrame) -> DataFrame:
    """Return the distribution of payout attempt counts for each payment status."""
    histogram = fct_payments.groupBy(
        *columns("payment_status", receipts_count="payout_attempts_count")
    ).agg(*columns(payments_count="count(*)", amount_usd=total("amount_usd")))
    status_total = "sum(payments_count) OVER (PARTITION BY payment_status)"
    return histogram.select(
        *columns("*", share_of_status=ratio("payments_count", status_total))
    )


def amount_reconciliation(
    stg_payments: DataFrame, stg_receipts: DataFrame
) -> DataFrame:
    """Reconcile payments against their latest receipt and the sum of all their receipts.

    Results are split into single-attempt and retried payments. ``overstatement`` is the relative
    error introduced by summing all receipts.
    """
    charged_amount = "amount_charged_usd + fee_usd"
    receipt_totals = stg_receipts.groupBy("payment_id").agg(
        *columns(
            attempt_group="if(count(*) = 1, 'SINGLE', 'RETRIED')",
            last_receipt=f"max_by({charged_amount}, struct({', '.join(ATTEMPT_ORDER)}))",
            all_receipts=f"sum({charged_amount})",
        )
    )
    return (
        stg_payments.join(receipt_totals, "payment_id")
        .groupBy("attempt_group")
        .agg(
            *columns(
                payments_count="count(*)",
                equal_to_last="count_if(amount_usd = last_receipt)",
                equal_to_sum="count_if(amount_usd = all_receipts)",
                equal_to_neither="count(*) - count_if(amount_usd IN (last_receipt, all_receipts))",
                payments_usd=total("amount_usd"),
                last_receipts_usd=total("last_receipt"),
                all_receipts_usd=total("all_receipts"),
                overstatement=ratio("all_receipts_usd - payments_usd", "payments_usd"),
            )
        )
    )


def exchange_rate_report(trf_payment_receipts: DataFrame) -> DataFrame:
    """Compare quoted amounts with the converted and disbursed amounts, per currency."""
    # Use BETWEEN: subtracting from the product would exceed precision 38 and lose a decimal place.
    converted_amount = "(amount_charged_usd + promotion_amount_usd) * exchange_rate"
    quoted_amount = "destination_amount_local"
    return (
        trf_payment_receipts.select(
            *columns(
                "destination_currency",
                "exchange_rate",
                follows_rule=f"{converted_amount} BETWEEN {quoted_amount} - 0.01 AND {quoted_amount} + 0.01",
                payout_gap=f"CAST(abs({quoted_amount} - disbursement_amount_local) AS DECIMAL(20, 2))",
            )
        )
        .groupBy("destination_currency")
        .agg(
            *columns(
                receipts_count="count(*)",
                rule_checked="count(follows_rule)",
                rule_broken="count_if(NOT follows_rule)",
                payout_checked="count(payout_gap)",
                payout_differs="count_if(payout_gap > 0)",
                max_payout_gap="max(payout_gap)",
                min_rate="min(exchange_rate)",
                max_rate="max(exchange_rate)",
            )
        )
    )


def provider_status_report(stg_disbursements: DataFrame) -> DataFrame:
    """Summarize payout statuses by provider and flag conflicts with the provider's raw status."""
    aggregates = {
        "attempts_count": "count(*)",
        "first_seen_at": "min(created_at)",
        "last_seen_at": "max(created_at)",
    }
    status_columns = ("status", "raw_status", "status_group")
    return (
        stg_disbursements.groupBy(
            *columns(*status_columns, provider=attributes.PROVIDER)
        )
        .agg(*columns(**aggregates))
        .select(
            *columns(
                "provider",
                *status_columns,
                raw_status_group=attributes.payout_status_group("raw_status"),
                is_conflict="status_group != raw_status_group"
                " AND 'UNMAPPED' NOT IN (status_group, raw_status_group)",
            ),
            *columns(*aggregates),
        )
    )
