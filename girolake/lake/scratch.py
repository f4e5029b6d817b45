"""Checkpointing of intermediate results to shared storage, so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from girolake.lake.files import Location
from girolake.session import is_local, settings

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Stack of open temporary_copies() scopes, innermost last. Each lists directories to delete on exit.
_checkpoint_scopes: ContextVar[tuple[list[Location], ...]] = ContextVar(
    "own_copies", default=()
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    Only a session on a single machine may leave the setting out and get a temporary folder.
    """
    context = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or context.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="girolake-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/girolake-{label}-{uuid4().hex}"


def checkpoint_to_parquet(df: DataFrame, lasting: bool = False) -> DataFrame:
    """Eagerly write ``df`` to a Parquet checkpoint and read it back, truncating its lineage.

    Downstream steps get column pruning, and Spark gets size statistics for planning broadcast
    joins. Set ``lasting`` when the checkpoint is the result of the innermost
    :func:`temporary_copies` scope and must outlive it.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "rows")
    df.write.mode("errorifexists").parquet(path)
    if scopes := _checkpoint_scopes.get()[: -1 if lasting else None]:
        scopes[-1].append(Location(spark, path))
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_copies() -> Iterator[None]:
    """On exit, delete the checkpoints that :func:`checkpoint_to_parquet` created in this scope.

    Use for work that persists its results elsewhere, so checkpoints do not accumulate in
    long-running jobs.
    """
    checkpoints: list[Location] = []
    token = _checkpoint_scopes.set((*_checkpoint_scopes.get(), checkpoints))
    try:
        yield
    finally:
        _checkpoint_scopes.reset(token)
        for checkpoint in checkpoints:
            checkpoint.remove()


@contextmanager
def working_space(spark: SparkSession) -> Iterator[None]:
    """Open a :func:`temporary_copies` scope that also cleans up shuffle files after each step.

    For a chain of heavy steps, executor disk usage peaks at the largest step instead of their sum.
    """
    with temporary_copies(), settings(spark, {_SHUFFLE_CLEANUP_SETTING: "true"}):
        yield
