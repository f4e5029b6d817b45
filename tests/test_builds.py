"""Tests for warehouse builds: model selection, the quality gate and interrupted runs."""

import pytest

from girolake.kpis.queries import kpi_pareto_50
from girolake.models.lineage import (
    MODELS,
    get_upstream_models,
    group_by_dependency_level,
)
from girolake.plans import queries
from tests.made_up import disbursement, payment, receipt, write_extracts


def transfers(folder, *ids: str, payout_status: str = "PAID") -> str:
    return write_extracts(
        folder,
        payments=[payment(id_) for id_ in ids],
        receipts=[receipt(id_, id_) for id_ in ids],
        disbursements=[disbursement(f"d-{id_}", status=payout_status) for id_ in ids],
    )


def test_dependency_levels_are_topologically_ordered():
    seen: set[str] = set()
    for level in group_by_dependency_level(MODELS):
        assert get_upstream_models(level) <= seen
        seen.update(level)
    assert seen == set(MODELS)
