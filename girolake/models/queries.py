"""Entry points for querying models from a folder of raw extracts or a built warehouse."""

from pyspark.sql import DataFrame, SparkSession

from girolake.models.calendar import build_observed_calendar
from girolake.sources.catalog import SOURCES
from girolake.warehouse import Warehouse


def stg_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current version of each payment, with clean column names and upper-case codes."""
    return Warehouse.open(spark, folder)["stg_payments"]


def stg_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current version of each receipt, with units in the column names."""
    return Warehouse.open(spark, folder)["stg_receipts"]


def stg_disbursements(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current version of each payout attempt, with its status group."""
    return Warehouse.open(spark, folder)["stg_disbursements"]


def trf_payment_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each payment's numbered payout attempts, joined to their disbursements."""
    return Warehouse.open(spark, folder)["trf_payment_receipts"]


def trf_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each payment with its latest payout attempt, reconciliation results and duration."""
    return Warehouse.open(spark, folder)["trf_transfers"]


def trf_user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lifetime payment activity of each sender."""
    return Warehouse.open(spark, folder)["trf_user_activity"]


def dim_date_observed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date dimension for every year from the earliest to the latest source record."""
    warehouse = Warehouse.open(spark, folder)
    return build_observed_calendar(*(warehouse[name] for name in SOURCES))


def dim_corridor(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct destination country and currency pairs."""
    return Warehouse.open(spark, folder)["dim_corridor"]


def dim_payment_method(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct payment methods, with their categories."""
    return Warehouse.open(spark, folder)["dim_payment_method"]


def dim_payment_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct payment status and detail pairs, with their failure categories."""
    return Warehouse.open(spark, folder)["dim_payment_status"]


def dim_disbursement_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct payout statuses, with their status groups."""
    return Warehouse.open(spark, folder)["dim_disbursement_status"]


def dim_payout_provider(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct combinations of provider, paying institution and payout method."""
    return Warehouse.open(spark, folder)["dim_payout_provider"]


def dim_user(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sender dimension, with cohort, repeat flag and lifetime volume."""
    return Warehouse.open(spark, folder)["dim_user"]


def fct_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the payment fact table, with dimension keys and status flags."""
    return Warehouse.open(spark, folder)["fct_payments"]


def fct_disbursements(spark: SparkSession, folder: str) -> DataFrame:
    """Return the payout attempt fact table, with dimension keys, attempt number and duration."""
    return Warehouse.open(spark, folder)["fct_disbursements"]


def fct_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the transfer fact table, with amounts, milestones and reconciliation flags."""
    return Warehouse.open(spark, folder)["fct_transfers"]


def mart_finance_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily volume, fees, promotions and take rate by corridor and payment method."""
    return Warehouse.open(spark, folder)["mart_finance_daily"]


def mart_payment_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily successes, refunds and failures by payment method."""
    return Warehouse.open(spark, folder)["mart_payment_conversion"]


def mart_payout_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily payout outcomes and delivery times by provider and corridor."""
    return Warehouse.open(spark, folder)["mart_payout_performance"]


def mart_user_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly retention and volume by acquisition cohort."""
    return Warehouse.open(spark, folder)["mart_user_cohorts"]


def mart_user_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return transfer metrics by sender and active day."""
    return Warehouse.open(spark, folder)["mart_user_daily"]


def mart_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly disputes, refunds and fraud failures by payment method."""
    return Warehouse.open(spark, folder)["mart_risk"]


def mart_data_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly source defects, with affected record counts and amounts."""
    return Warehouse.open(spark, folder)["mart_data_quality"]
