"""Classification task definitions. Features use only data available at record creation time."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from girolake.functions import columns, utc_day
from girolake.models import attributes
from girolake.operators.joins import lookup_join
from girolake.warehouse import Warehouse


@dataclass(frozen=True)
class ClassificationTask:
    """The dataset, label, features and baseline of a binary classification task.

    Each feature has a prior scale: the expected magnitude of its weights, in log-odds. A smaller
    scale means stronger regularization, so more examples are needed to move a weight away from 0.

    Attributes:
        examples: Builds the dataset with ``created_at``, ``amount_usd``, label and features.
        identity: The key columns that identify a scored record.
        label: The boolean target column; null while the outcome is unknown.
        categories: Categorical features and their prior scales, most predictive first.
        numbers: Numeric features and their prior scales. These features are never null.
        baseline_by: Grouping columns for the baseline, which predicts each group's positive rate
            in the training set.
        baseline_smoothing: The pseudocount added to each class when computing baseline rates.
    """

    examples: Callable[[Warehouse], DataFrame]
    identity: tuple[str, ...]
    label: str
    categories: Mapping[str, float]
    numbers: Mapping[str, float]
    baseline_by: tuple[str, ...] = ()
    baseline_smoothing: int = 0


def _log_amount_expr(amount_col: str) -> str:
    """Return SQL for log2(amount / 128 USD), clipped to [-4, 8] and rounded to the nearest 1/16."""
    return f"round(log2(least(greatest({amount_col}, 8), 32768) / 128) * 16) / 16"


def _payout_examples(warehouse: Warehouse) -> DataFrame:
    label_expr = "map('FAILED', true, 'COMPLETED', false)[disbursement_status_group]"
    return warehouse["payouts"].select(
        *columns(
            "receipt_id",
            created_at="disbursement_created_at",
            amount_usd="amount_charged_usd",
            is_failed=label_expr,
            provider=attributes.PROVIDER,
            payer=attributes.PAYER_NAME,
            method=attributes.PAYOUT_METHOD,
            corridor=attributes.CORRIDOR_NAME,
            earlier_attempts="least(attempt_number - 1, 3)",
            amount_doublings=f"round({_log_amount_expr('amount_charged_usd')})",
        )
    )


def _dispute_examples(warehouse: Warehouse) -> DataFrame:
    transfers = warehouse["reconciled_payments"].filter("payment_status = 'SUCCESSFUL'")
    users = warehouse["dim_user"].select("user_id", "first_successful_payment_date")
    is_first_day = f"{utc_day('payment_created_at')} = first_successful_payment_date"
    joined = lookup_join(
        transfers, users, "user_id", "payment_id", warehouse["rough_payments"]
    )
    return joined.select(
        *columns(
            "payment_id",
            created_at="payment_created_at",
            amount_usd="payment_amount_usd",
            is_disputed="has_dispute_chargeback IS TRUE",
            method=attributes.PAYMENT_METHOD,
            has_promotion="if(promotion_amount_usd > 0, 1, 0)",
            is_first_payment_day=f"if({is_first_day}, 1, 0)",
            amount_doublings=_log_amount_expr("payment_amount_usd"),
        )
    )


PAYOUT_FAILURE = ClassificationTask(
    examples=_payout_examples,
    identity=("receipt_id", "provider"),
    label="is_failed",
    categories={"provider": 1.5, "payer": 0.2, "method": 0.2, "corridor": 0.2},
    numbers={"earlier_attempts": 0.5, "amount_doublings": 0.2},
    baseline_by=("provider",),
    baseline_smoothing=1,
)

DISPUTE = ClassificationTask(
    examples=_dispute_examples,
    identity=("payment_id",),
    label="is_disputed",
    categories={"method": 0.5},
    numbers={
        "has_promotion": 0.7,
        "is_first_payment_day": 0.7,
        "amount_doublings": 1.0,
    },
)
