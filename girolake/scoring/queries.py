"""Risk scoring queries over a folder of raw extracts or a built warehouse."""

from pyspark.sql import DataFrame, SparkSession

from girolake.lake.scratch import new_scratch_path
from girolake.scoring.tasks import DISPUTE, PAYOUT_FAILURE
from girolake.scoring.training import SCORES, train
from girolake.warehouse import Warehouse


def predict_payout_failure(spark: SparkSession, folder: str) -> DataFrame:
    """Train on earlier payout attempts and predict the failure probability of recent ones."""
    store = train(
        PAYOUT_FAILURE,
        Warehouse.open(spark, folder),
        new_scratch_path(spark, "payout-risk"),
    )
    return store.read(SCORES).withColumnRenamed("probability", "failure_probability")


def predict_dispute(spark: SparkSession, folder: str) -> DataFrame:
    """Train on earlier transfers and predict the dispute probability of recent ones."""
    store = train(
        DISPUTE, Warehouse.open(spark, folder), new_scratch_path(spark, "dispute-risk")
    )
    return store.read(SCORES).withColumnRenamed("probability", "dispute_probability")
