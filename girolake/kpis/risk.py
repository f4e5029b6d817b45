"""Risk KPIs: disputes by sender, fraud by corridor, and revenue at risk."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from girolake.functions import columns, or_unknown, ratio, total_or_zero, utc_month
from girolake.lake.scratch import checkpoint_to_parquet
from girolake.models import attributes
from girolake.operators.windows import Running, with_running_aggregates_by_key


def rank_senders_by_disputes(mart_user_daily: DataFrame) -> DataFrame:
    """Rank senders with at least one dispute by dispute count. Ties share a rank."""
    senders = checkpoint_to_parquet(
        mart_user_daily.groupBy("user_id")
        .agg(
            *columns(
                transfers_count="sum(transfers_count)",
                disputed_count="sum(disputed_count)",
                first_day_disputed_count="sum(if(is_first_payment_day, disputed_count, 0))",
                promotion_cost_usd=total_or_zero("promotion_cost_usd"),
            )
        )
        .filter("disputed_count > 0")
    )
    # Derive ranks from a histogram to avoid a global sort of senders. k distinct counts require
    # k(k+1)/2 disputes, so the histogram is small enough to broadcast even at a trillion disputes.
    histogram = senders.groupBy("disputed_count").agg(*columns(tied="count(*)"))
    ranks = histogram.select(
        *columns(
            "disputed_count",
            share_of_disputes=ratio(
                "disputed_count", "sum(disputed_count * tied) OVER ()"
            ),
            dispute_rank="sum(tied) OVER (ORDER BY disputed_count DESC) - tied + 1",
        )
    )
    return senders.join(F.broadcast(ranks), "disputed_count").select(
        *columns(
            *senders.columns, dispute_rate=ratio("disputed_count", "transfers_count")
        ),
        *columns("share_of_disputes", "dispute_rank"),
    )


def compute_fraud_by_corridor(
    stg_payments: DataFrame, transfers: DataFrame, sizing_df: DataFrame | None = None
) -> DataFrame:
    """Aggregate fraud failures by corridor.

    Blocked payments rarely have a receipt, so they usually lack a corridor. They inherit it from
    the sender's latest transfer at or before their timestamp. This as-of join is implemented as a
    running maximum per sender, which avoids generating payment-transfer pairs.
    """
    corridors = transfers.select(
        *columns("payment_id", own=f"named_struct('name', {attributes.CORRIDOR_NAME})")
    )
    is_fill_source = (
        "own IS NOT NULL AND user_id IS NOT NULL AND created_at IS NOT NULL"
    )
    transfer_expr = (
        f"if({is_fill_source}, struct(created_at, payment_id, own.name AS name), NULL)"
    )
    # Transfers sort first on equal timestamps; the remaining order does not affect the result.
    tiebreaker = "if(own IS NULL, 1024, 0) + pmod(hash(payment_id), 1024)"
    enriched_payments = with_running_aggregates_by_key(
        stg_payments.join(corridors, "payment_id", "left"),
        key="user_id",
        order=["created_at", tiebreaker],
        aggregates={"latest": Running("max", transfer_expr)},
        sized_by=stg_payments if sizing_df is None else sizing_df,
    )
    is_fraud = attributes.has_failure_category("FRAUD_RISK")
    return enriched_payments.groupBy(
        *columns(corridor_name=or_unknown("if(own IS NULL, latest.name, own.name)"))
    ).agg(
        *columns(
            payments_count="count(*)",
            inherited_count="count_if(own IS NULL AND latest IS NOT NULL)",
            fraud_failed_count=f"count_if({is_fraud})",
            fraud_amount_usd=total_or_zero(f"if({is_fraud}, amount_usd, NULL)"),
            fraud_failure_rate=ratio("fraud_failed_count", "payments_count"),
        )
    )


def compute_revenue_at_risk(stg_payments: DataFrame, transfers: DataFrame) -> DataFrame:
    """Sum unsuccessful payments, disputed payments and their promotions, and amount mismatches."""
    receipts = transfers.select("payment_id", "promotion_amount_usd", "amount_diff_usd")
    return (
        stg_payments.join(receipts, "payment_id", "left")
        .groupBy(
            *columns(
                month=utc_month("created_at"), payment_method=attributes.PAYMENT_METHOD
            )
        )
        .agg(
            *columns(
                failed_amount_usd=total_or_zero(
                    "if(status = 'SUCCESSFUL', 0, amount_usd)"
                ),
                disputed_amount_usd=total_or_zero(
                    "if(has_dispute_chargeback, amount_usd, 0)"
                ),
                disputed_promotion_usd=total_or_zero(
                    "if(has_dispute_chargeback, promotion_amount_usd, 0)"
                ),
                loss_exposure_usd="disputed_amount_usd + disputed_promotion_usd",
                mismatch_usd=total_or_zero("abs(amount_diff_usd)"),
                total_at_risk_usd="failed_amount_usd + loss_exposure_usd + mismatch_usd",
            )
        )
    )
