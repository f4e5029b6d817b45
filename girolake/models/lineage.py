"""Registry of warehouse models, their layers and their dependencies."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from inspect import signature

from pyspark.sql import DataFrame

from girolake.models import calendar, dimensions, facts, marts, staging, transformations


@dataclass(frozen=True)
class Model:
    """Definition of a warehouse table or view.

    Attributes:
        define: Function that builds the model's DataFrame.
        layer: Warehouse layer, or None for an intermediate model used only by other models.
        key: Columns that uniquely identify a row of the table.
        is_view: Whether builds skip materializing the model.
        covered_by: Model that contains all of this model's columns and is read instead of it
            once materialized.
        sorted_by: Date column to sort files by, enabling data skipping for date range scans.
        month_of: Timestamp column used to partition the model by month for metric queries.
        shortcut: Optimized function that returns the same rows with less shuffling. Used only
            when all of its input models are part of the same build, so none of them is stale.
    """

    define: Callable[..., DataFrame]
    layer: str | None = None
    key: Sequence[str] = ()
    is_view: bool = False
    covered_by: str | None = None
    sorted_by: str | None = None
    month_of: str | None = None
    shortcut: Callable[..., DataFrame] | None = None

    @property
    def name(self) -> str:
        """Model name, taken from the ``define`` function."""
        return self.define.__name__

    @property
    def parameters(self) -> tuple[str, ...]:
        """Parameter names of ``define``: raw tables, other models, ``spark`` or ``calendar``."""
        return tuple(signature(self.define).parameters)

    @property
    def shortcut_inputs(self) -> tuple[str, ...]:
        """Names of the raw tables and models read by ``shortcut``; empty if it is not set."""
        return tuple(signature(self.shortcut).parameters) if self.shortcut else ()

    @property
    def parents(self) -> tuple[str, ...]:
        """Names of the direct upstream models in a build."""
        if self.covered_by:
            return (self.covered_by,)
        return tuple(name for name in self.parameters if name in MODELS)


_CORRIDOR = ("country_code", "currency_code")

MODELS = {
    model.name: model
    for model in (
        Model(
            staging.current_payments,
            month_of="created_at",
            shortcut=staging.sifted_payments,
        ),
        Model(staging.current_receipts, shortcut=staging.sifted_receipts),
        Model(staging.current_disbursements, shortcut=staging.sifted_disbursements),
        Model(staging.rough_payments, is_view=True, covered_by="current_payments"),
        Model(staging.rough_receipts, is_view=True, covered_by="current_receipts"),
        Model(staging.stg_payments, "staging", is_view=True),
        Model(staging.stg_receipts, "staging", is_view=True),
        Model(staging.stg_disbursements, "staging", is_view=True),
        Model(staging.receipt_terms, is_view=True, covered_by="stg_receipts"),
        Model(
            transformations.trf_payment_receipts,
            "transformations",
            ["receipt_id"],
            month_of="disbursement_created_at",
            shortcut=transformations.sifted_payment_receipts,
        ),
        Model(
            transformations.trf_transfers,
            "transformations",
            ["payment_id"],
            month_of="payment_created_at",
            shortcut=transformations.transfers_from_attempts,
        ),
        Model(transformations.trf_user_activity, "transformations", ["user_id"]),
        Model(
            transformations.reconciled_payments,
            is_view=True,
            covered_by="trf_transfers",
        ),
        Model(
            transformations.attempt_outcomes,
            is_view=True,
            covered_by="trf_payment_receipts",
        ),
        Model(transformations.payouts, is_view=True),
        Model(transformations.payout_times, is_view=True, covered_by="payouts"),
        Model(calendar.dim_date, "dim", ["date_key"]),
        Model(dimensions.dim_corridor, "dim", _CORRIDOR),
        Model(dimensions.dim_payment_method, "dim", ["payment_method"]),
        Model(
            dimensions.dim_payment_status,
            "dim",
            ["payment_status", "payment_status_detail"],
        ),
        Model(dimensions.dim_disbursement_status, "dim", ["disbursement_status"]),
        Model(
            dimensions.dim_payout_provider,
            "dim",
            ["provider", "payer_name", "disbursement_method"],
        ),
        Model(dimensions.dim_user, "dim", ["user_id"]),
        Model(
            facts.fct_payments,
            "fact",
            ["payment_id"],
            sorted_by="payment_created_date_key",
        ),
        Model(
            facts.fct_disbursements,
            "fact",
            ["receipt_id"],
            sorted_by="disbursement_created_date_key",
        ),
        Model(
            facts.fct_transfers,
            "fact",
            ["payment_id"],
            sorted_by="payment_created_date_key",
        ),
        Model(marts.sender_transfers, is_view=True),
        Model(
            marts.mart_finance_daily, "mart", ["date_day", *_CORRIDOR, "payment_method"]
        ),
        Model(marts.mart_payment_conversion, "mart", ["date_day", "payment_method"]),
        Model(
            marts.mart_payout_performance, "mart", ["date_day", "provider", *_CORRIDOR]
        ),
        Model(marts.mart_user_cohorts, "mart", ["cohort_month", "activity_month"]),
        Model(
            marts.mart_user_daily, "mart", ["user_id", "date_day"], sorted_by="date_day"
        ),
        Model(marts.mart_risk, "mart", ["payment_month", "payment_method"]),
        Model(marts.mart_data_quality, "mart", ["month", "check_name", "issue_type"]),
        Model(calendar.time_spine, "semantic"),
    )
}

LAYERS = tuple(dict.fromkeys(model.layer for model in MODELS.values() if model.layer))

# Models exposed to users as queryable tables.
TABLES = tuple(name for name, model in MODELS.items() if model.key)


def get_models_in_layers(*layers: str) -> list[str]:
    """Return the names of the models in the given layers."""
    return [name for name, model in MODELS.items() if model.layer in layers]


def get_upstream_models(names: Iterable[str]) -> set[str]:
    """Return all direct and transitive upstream models of the given models."""
    parents = {parent for name in names for parent in MODELS[name].parents}
    return parents | get_upstream_models(parents) if parents else parents


def depends_on_calendar(name: str) -> bool:
    """Return whether the table is a model that depends on the calendar, directly or indirectly."""
    lineage = {name} | get_upstream_models([name]) if name in MODELS else ()
    return any("calendar" in MODELS[model_name].parameters for model_name in lineage)


def group_by_dependency_level(names: Iterable[str]) -> list[list[str]]:
    """Topologically sort the given models into levels that depend only on earlier levels."""
    pending, levels = set(names), []
    deps = {
        name: {*get_upstream_models([name]), *MODELS[name].shortcut_inputs}
        for name in pending
    }
    while pending:
        levels.append([name for name in sorted(pending) if not deps[name] & pending])
        pending.difference_update(levels[-1])
    return levels
