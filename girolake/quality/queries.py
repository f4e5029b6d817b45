"""Data quality and profiling queries over a folder of raw extracts or a built warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from girolake.quality import assertions, profiles, suite
from girolake.quality.checks import Check, run_checks
from girolake.sources.catalog import SOURCES
from girolake.warehouse import Warehouse


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicated values in each unique key column."""
    return _run_check_report(spark, folder, suite.UNIQUE_CHECKS).drop(
        "parent_model", "failing_rows"
    )


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls in each required column."""
    return _run_check_report(spark, folder, suite.NOT_NULL_CHECKS).drop(
        "parent_model", "failing_rows"
    )


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Count unexpected values and affected rows for each categorical column."""
    return _run_check_report(spark, folder, suite.ACCEPTED_VALUES_CHECKS).drop(
        "parent_model"
    )


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Count orphaned rows for each foreign key."""
    return _run_check_report(spark, folder, suite.RELATIONSHIP_CHECKS).drop(
        "failing_rows"
    )


def check_totals_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile fact and mart totals to detect double counting and dropped records."""
    warehouse = Warehouse.open(spark, folder)
    tables = (warehouse[name] for name in assertions.get_reconciliation_models())
    return assertions.reconciled_totals(*tables)


def check_mart_grains(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each mart is unique at its declared grain."""
    warehouse = Warehouse.open(spark, folder)
    return assertions.grain_report(
        {name: warehouse[name] for name in assertions.MART_GRAINS}
    )


def check_mart_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each rate in the marts is between 0 and 1."""
    warehouse = Warehouse.open(spark, folder)
    return assertions.rate_report(
        {name: warehouse[name] for name in assertions.MART_RATES}
    )


def check_payment_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return single-receipt payments whose amount does not match principal plus fee."""
    warehouse = Warehouse.open(spark, folder)
    return assertions.single_receipt_mismatches(warehouse["reconciled_payments"])


def check_amounts_valid(spark: SparkSession, folder: str) -> DataFrame:
    """Return payments and receipts with invalid amounts or exchange rates."""
    warehouse = Warehouse.open(spark, folder)
    return assertions.invalid_amounts(
        warehouse["stg_payments"], warehouse["receipt_terms"]
    )


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Profile null counts, distinct counts, ranges and lengths for every raw column."""
    warehouse = Warehouse.open(spark, folder)
    return profiles.column_profile({name: warehouse[name] for name in SOURCES})


def profile_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicates, broken references, sender mismatches and invalid timestamps in sources."""
    warehouse = Warehouse.open(spark, folder)
    duplicate_counts = profiles.count_duplicate_rows(
        *(warehouse[name] for name in SOURCES)
    )
    staging_dfs = (warehouse[f"stg_{name}"] for name in SOURCES)
    return duplicate_counts.unionByName(
        profiles.audit_relationships(*staging_dfs, warehouse["rough_receipts"])
    )


def profile_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of payout attempt counts for each payment status."""
    return profiles.attempts_histogram(Warehouse.open(spark, folder)["fct_payments"])


def profile_amount_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile payments against their latest receipt and the sum of all their receipts."""
    warehouse = Warehouse.open(spark, folder)
    return profiles.amount_reconciliation(
        warehouse["stg_payments"], warehouse["receipt_terms"]
    )


def profile_fx_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether destination amounts match (principal + promotion) * exchange rate."""
    return profiles.exchange_rate_report(
        Warehouse.open(spark, folder)["trf_payment_receipts"]
    )


def profile_payout_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize payout statuses by provider, including unmapped and conflicting statuses."""
    return profiles.provider_status_report(
        Warehouse.open(spark, folder)["stg_disbursements"]
    )


def _run_check_report(
    spark: SparkSession, folder: str, checks: Sequence[Check]
) -> DataFrame:
    return run_checks(Warehouse.open(spark, folder), checks).drop("test_name")
