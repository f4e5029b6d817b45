"""Entry points that run the KPI reports on a folder of raw extracts or a built warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from girolake.kpis import (
    conversion,
    network,
    payouts,
    reliability,
    revenue,
    risk,
    senders,
)
from girolake.models import status_history
from girolake.sources.catalog import SOURCES
from girolake.warehouse import Warehouse


def kpi_tpv_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return growth in volume and transfer count by week, month and year."""
    return revenue.compute_volume_growth(
        Warehouse.open(spark, folder)["reconciled_payments"]
    )


def kpi_cumulative_tpv(spark: SparkSession, folder: str) -> DataFrame:
    """Return gap-filled daily, month-to-date and cumulative volume by country."""
    warehouse = Warehouse.open(spark, folder)
    return revenue.compute_cumulative_volume(
        warehouse["mart_finance_daily"], warehouse.calendar
    )


def kpi_tpv_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return each corridor's and payment method's share of monthly volume."""
    return revenue.compute_volume_shares(
        Warehouse.open(spark, folder)["mart_finance_daily"]
    )


def kpi_top_corridors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five corridors by net revenue, with their share of the total."""
    return revenue.get_top_corridors(
        Warehouse.open(spark, folder)["mart_finance_daily"]
    )


def kpi_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Return volume by weekday, day of the month and month."""
    return revenue.compute_seasonality(
        Warehouse.open(spark, folder)["mart_finance_daily"]
    )


def kpi_growth_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly net revenue change due to sender count and to revenue per sender."""
    return revenue.decompose_revenue_growth(
        Warehouse.open(spark, folder)["mart_user_daily"]
    )


def kpi_segment_profitability(spark: SparkSession, folder: str) -> DataFrame:
    """Return net revenue and disputes by cohort, payment method and corridor."""
    warehouse = Warehouse.open(spark, folder)
    return revenue.compute_segment_profitability(
        warehouse["reconciled_payments"], warehouse["dim_user"]
    )


def kpi_corridor_fx(spark: SparkSession, folder: str) -> DataFrame:
    """Return each corridor's daily exchange rate, rate change and amount sent in local currency."""
    return revenue.compute_weighted_exchange_rates(
        Warehouse.open(spark, folder)["reconciled_payments"]
    )


def kpi_failure_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Return 24-hour recovery rates and unrecovered amounts for failed payments."""
    warehouse = Warehouse.open(spark, folder)
    return conversion.compute_failure_recovery(
        warehouse["stg_payments"], warehouse["rough_payments"]
    )


def kpi_failure_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly breakdown of failed payments by failure category."""
    return conversion.compute_failure_mix(Warehouse.open(spark, folder)["stg_payments"])


def kpi_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Return the funnel of payments created, charged, issued a receipt and paid out."""
    warehouse = Warehouse.open(spark, folder)
    return conversion.compute_conversion_funnel(
        warehouse["stg_payments"], warehouse["trf_transfers"]
    )


def kpi_success_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return success and fraud rates of cash and bank payments by the sender's US state."""
    return conversion.compute_success_by_state(
        Warehouse.open(spark, folder)["stg_payments"]
    )


def kpi_daily_rate_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily success rates per payment method and provider, flagging significant drops."""
    warehouse = Warehouse.open(spark, folder)
    return conversion.detect_daily_rate_drops(
        warehouse["mart_payment_conversion"], warehouse["mart_payout_performance"]
    )


def kpi_provider_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Return providers ranked by failures, overall and within each corridor."""
    return payouts.rank_providers(
        Warehouse.open(spark, folder)["mart_payout_performance"]
    )


def kpi_delivery_tails(spark: SparkSession, folder: str) -> DataFrame:
    """Return the median and tail percentiles of delivery time by provider and corridor."""
    return payouts.compute_delivery_percentiles(
        Warehouse.open(spark, folder)["payout_times"]
    )


def kpi_sla(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of completed payouts that took under 30 minutes."""
    return payouts.compute_sla_compliance(Warehouse.open(spark, folder)["payout_times"])


def kpi_provider_refunds_disputes(spark: SparkSession, folder: str) -> DataFrame:
    """Return completed and cancelled payouts, refunds and disputes by provider."""
    return payouts.compute_provider_refunds_and_disputes(
        Warehouse.open(spark, folder)["trf_transfers"]
    )


def kpi_retry_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outcomes of rerouted retries versus retries with the same provider."""
    return payouts.compute_retry_outcomes(
        Warehouse.open(spark, folder)["trf_payment_receipts"]
    )


def reconcile_payouts(spark: SparkSession, folder: str) -> DataFrame:
    """Return payments that are in flight, undelivered, paid twice or paid without a charge."""
    warehouse = Warehouse.open(spark, folder)
    return payouts.find_unreconciled_payments(
        warehouse["stg_payments"], warehouse["attempt_outcomes"]
    )


def kpi_time_in_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return how long payouts stay in progress or on hold, based on all ingested versions."""
    warehouse = Warehouse.open(spark, folder)
    changes = warehouse["disbursement_changes"].drop("extract_date")
    versions = status_history.get_timestamped_versions(
        warehouse["disbursements"].union(changes)
    )
    return payouts.compute_time_in_status(
        status_history.deduplicate_states(versions), sized_by=versions
    )


def kpi_disputes_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Return a ranking of the senders with disputes."""
    return risk.rank_senders_by_disputes(
        Warehouse.open(spark, folder)["mart_user_daily"]
    )


def kpi_fraud_by_corridor(spark: SparkSession, folder: str) -> DataFrame:
    """Return fraud failures by corridor, using the sender's latest corridor as a fallback."""
    warehouse = Warehouse.open(spark, folder)
    return risk.compute_fraud_by_corridor(
        warehouse["stg_payments"],
        warehouse["reconciled_payments"],
        warehouse["rough_payments"],
    )


def kpi_revenue_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return the amounts at risk from failed payments, disputes and amount mismatches."""
    warehouse = Warehouse.open(spark, folder)
    return risk.compute_revenue_at_risk(
        warehouse["stg_payments"], warehouse["reconciled_payments"]
    )


def kpi_active_senders_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily, weekly and monthly active senders for every day."""
    return senders.compute_rolling_active_senders(
        Warehouse.open(spark, folder)["mart_user_daily"]
    )


def kpi_new_vs_returning(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly metrics for senders' first payment day versus their later days."""
    return senders.compare_new_and_returning(
        Warehouse.open(spark, folder)["mart_user_daily"]
    )


def kpi_time_to_second(spark: SparkSession, folder: str) -> DataFrame:
    """Return the time between each sender's first and second active day."""
    return senders.compute_time_to_second_active_day(
        Warehouse.open(spark, folder)["mart_user_daily"]
    )


def kpi_purchase_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Return senders' purchase frequency in active days per month."""
    return senders.compute_purchase_frequency(
        Warehouse.open(spark, folder)["mart_user_daily"]
    )


def kpi_multi_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the senders who use more than one corridor or payment method."""
    return senders.find_multi_corridor_or_method_senders(
        Warehouse.open(spark, folder)["sender_transfers"]
    )


def kpi_pareto_50(spark: SparkSession, folder: str) -> DataFrame:
    """Return the smallest set of senders that accounts for half of total volume."""
    return senders.get_top_senders_by_volume(Warehouse.open(spark, folder)["dim_user"])


def kpi_clv(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer lifetime value by cohort and month."""
    warehouse = Warehouse.open(spark, folder)
    return senders.compute_lifetime_value(
        warehouse["mart_user_cohorts"],
        warehouse["reconciled_payments"],
        warehouse["dim_user"],
    )


def kpi_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Return inactivity periods of over 60 days, and whether the sender reactivated."""
    return senders.find_inactivity_periods(
        Warehouse.open(spark, folder)["mart_user_daily"]
    )


def kpi_corridor_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return new senders' retention and first payout speed by first corridor."""
    return senders.compute_retention_by_first_corridor(
        Warehouse.open(spark, folder)["trf_transfers"]
    )


def beneficiary_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return clusters of senders connected through shared beneficiaries."""
    warehouse = Warehouse.open(spark, folder)
    return network.sender_clusters(
        warehouse["stg_receipts"], warehouse["rough_receipts"]
    )


def kpi_unreconciled_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly unreconciled amount for each data quality check."""
    return reliability.compute_unreconciled_trend(
        Warehouse.open(spark, folder)["mart_data_quality"]
    )


def kpi_freshness(
    spark: SparkSession, folder: str, as_of: date = date(2026, 9, 23)
) -> DataFrame:
    """Return the age of each source's latest record on the ``as_of`` date."""
    warehouse = Warehouse.open(spark, folder)
    return reliability.compute_freshness(
        {name: warehouse[f"stg_{name}"] for name in SOURCES}, as_of
    )
