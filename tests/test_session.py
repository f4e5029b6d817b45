"""Tests for running concurrent jobs in one Spark session."""

from functools import partial
from threading import Barrier

from girolake.session import run_concurrently


def test_concurrent_jobs_inherit_isolated_copies_of_local_properties(spark):
    context = spark.sparkContext
    barrier = Barrier(3, timeout=60)

    def run_job(name: str) -> tuple[str, str]:
        context.setLocalProperty("girolake.job", name)
        barrier.wait()
        return context.getLocalProperty("girolake.caller"), context.getLocalProperty(
            "girolake.job"
        )

    context.setLocalProperty("girolake.caller", "test")
    try:
        results = run_concurrently(spark, [partial(run_job, name) for name in "abc"])
    finally:
        context.setLocalProperty("girolake.caller", None)
    assert results == [("test", name) for name in "abc"]
