"""Tests for the risk models, evaluated on held-out data."""

import math
from datetime import date

import pandas as pd
import pytest

from girolake.scoring import queries
from girolake.scoring.model import RiskModel
from girolake.scoring.tasks import PAYOUT_FAILURE
from girolake.scoring.training import load_model, train
from tests.made_up import at, disbursement, payment, receipt, write_extracts
from tests.support import expected_result, rows_by_key, records

CUTOFF = date(2026, 7, 1)


def log_loss(labels: list[bool], probabilities: list[float]) -> float:
    pairs = zip(labels, probabilities, strict=True)
    return -sum(math.log(p if label else 1 - p) for label, p in pairs) / len(labels)


def area_under_curve(labels: list[bool], scores: list[float]) -> float:
    n_pos = sum(labels)
    n_neg = len(labels) - sum(labels)
    return (pd.Series(scores).rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def split(rows: list[dict]) -> tuple[list[dict], list[dict]]:
    dated_rows = [row for row in rows if row["date_day"]]
    train_rows = [row for row in dated_rows if row["date_day"] < CUTOFF]
    return train_rows, [row for row in dated_rows if row["date_day"] >= CUTOFF]


def split_finished_attempts(folder: str) -> tuple[list[dict], list[dict]]:
    attempts = records(expected_result(folder, "described_attempts"))
    return split(
        [
            a
            for a in attempts
            if a["disbursement_status_group"] in ("COMPLETED", "FAILED")
        ]
    )


def split_successful_transfers(folder: str) -> tuple[list[dict], list[dict]]:
    return split(
        [
            t
            for t in records(expected_result(folder, "described_transfers"))
            if t["succeeded"]
        ]
    )


def test_holdout_labels_do_not_leak_into_scores(spark, tmp_path):
    def compute_scores(holdout_statuses: list[str]) -> dict[str, float]:
        statuses = ["FAILED", "PAID", "PAID", "PAID"] * 5 + holdout_statuses
        folder = write_extracts(
            tmp_path / holdout_statuses[0],
            receipts=[receipt(f"r{n}", f"p{n}") for n in range(len(statuses))],
            disbursements=[
                disbursement(
                    f"d-r{n}",
                    status=status,
                    disbursement_provider=f"RAIL {n % 2}",
                    created_at=at("2026-06-30 23:59:59" if n < 20 else "2026-07-01"),
                )
                for n, status in enumerate(statuses)
            ],
        )
        predictions_df = queries.predict_payout_failure(spark, folder)
        return dict(predictions_df.select("provider", "failure_probability").collect())

    scores_by_provider = compute_scores(["FAILED", "PAID"])
    assert scores_by_provider == compute_scores(["PAID", "FAILED"])
    assert scores_by_provider["RAIL 0"] > scores_by_provider["RAIL 1"]


@pytest.mark.parametrize("size", [10, 10**10])
def test_fit_handles_providers_that_always_or_never_fail(spark, size):
    train_df = spark.sql(f"""
        SELECT *, 'P' AS payer, 'BANK' AS method, string(NULL) AS corridor,
            0 AS earlier_attempts, 0D AS amount_doublings, {size}L AS examples
        FROM VALUES ('never', 0L), ('half', {size // 2}L), ('always', {size}L)
            AS outcomes(provider, positives)
        """)
    scores = rows_by_key(
        RiskModel.fit(PAYOUT_FAILURE, train_df).score(train_df), "provider"
    )
    never, half, always = (
        scores[name]["probability"] for name in ("never", "half", "always")
    )
    assert 0 < never < 0.2 and 0.8 < always < 1
    assert half == pytest.approx(0.5, abs=0.01)


def test_low_volume_providers_are_scored_accurately_with_high_payer_cardinality(spark):
    train_df = spark.sql("""
        SELECT *, 'BANK' AS method, 'MX-MXN' AS corridor, 0 earlier_attempts, 0D amount_doublings
        FROM (
            SELECT 'large' provider, 'P' || id payer, 500L examples, 50L positives FROM range(5000)
            UNION ALL VALUES ('bad', 'P0', 100L, 90L), ('good', 'P0', 100L, 1L)
        )
        """)
    low_volume_df = train_df.where("provider != 'large'")
    scores = rows_by_key(
        RiskModel.fit(PAYOUT_FAILURE, train_df).score(low_volume_df), "provider"
    )
    assert scores["bad"]["probability"] == pytest.approx(0.9, abs=0.1)
    assert scores["good"]["probability"] == pytest.approx(0.01, abs=0.01)


def test_probability_defaults_to_half_without_training_data(spark, tmp_path):
    folder = write_extracts(
        tmp_path,
        payments=[payment("p", created_at=at("2026-08-01"))],
        receipts=[receipt("r", "p")],
    )
    assert queries.predict_dispute(
        spark, folder
    ).first().dispute_probability == pytest.approx(0.5)
