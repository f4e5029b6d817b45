"""Base class for streaming jobs with exactly-once micro-batch processing."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from girolake.lake.buckets import get_bucket_count
from girolake.lake.files import Location
from girolake.lake.keyed import KeyedTable
from girolake.lake.scratch import temporary_copies
from girolake.lake.store import Table, TableStore
from girolake.session import settings
from girolake.sources.catalog import Source

log = logging.getLogger(__name__)

FILES_PER_BATCH = 10_000

# Use RocksDB because per-id state does not fit on the heap. The session may override these defaults.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in ``state_folder``.

    Spark can replay the last batch after a restart. The batch id is committed together with the
    batch's changes, so batches that were already applied are detected and skipped.
    """

    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        state_folder: str,
        files_per_batch: int = FILES_PER_BATCH,
    ):
        self.spark = spark
        self.store = TableStore(spark, state_folder)
        self.files_per_batch = files_per_batch

    def start(self, folder: str, every: str | None = None) -> StreamingQuery:
        """Start streaming from ``folder``.

        ``every`` is a trigger interval such as ``"1 minute"``. If it is omitted, the query stops
        after processing all available files.
        """
        Location(self.spark, folder).require()
        writer = (
            self._read(folder)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.store.root}/_checkpoint")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(self._on_batch)
        )
        conf = {
            key: self.spark.conf.get(key, default)
            for key, default in _STATE_SETTINGS.items()
        }
        conf["spark.sql.shuffle.partitions"] = str(get_bucket_count(self.spark))
        with settings(self.spark, conf):
            return writer.start()

    def catch_up(self, folder: str) -> DataFrame:
        """Process the files added since the last run and return the output table."""
        self.start(folder).awaitTermination()
        if "batch" not in self.store.notes:
            # No files have arrived yet. Apply an empty batch so that readers get empty tables.
            empty_df = self.spark.createDataFrame([], self._read(folder).schema)
            self.store.publish(*self._apply(empty_df), **self._progress())
        return self.result()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current snapshot of the output table."""

    @abstractmethod
    def _read(self, folder: str) -> DataFrame:
        """Build the streaming DataFrame for ``folder``."""

    @abstractmethod
    def _apply(self, batch_df: DataFrame) -> Sequence[Table]:
        """Write a micro-batch's changes and return the tables to publish."""

    def _progress(self) -> dict:
        """Return the progress metadata to commit with the batch that was just applied."""
        return {}

    def _keyed_tables(self) -> Sequence[KeyedTable]:
        """Return the tables that need periodic compaction."""
        return ()

    def _reader(self) -> DataStreamReader:
        # By default, Spark ignores files over a week older than the newest, such as restored files.
        return self.spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch,
            maxFileAge="36500d",
            recursiveFileLookup=True,
        )

    def _versions(self, folder: str, source: Source, *table_names: str) -> DataFrame:
        """Read the given tables as a single stream, using the source's declared schema."""
        table_glob = "{" + ",".join(table_names) + "}"
        return (
            self._reader()
            .schema(source.schema)
            .parquet(f"{folder}/{table_glob}.parquet")
        )

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self.store.notes.get("batch", -1):
            # Stateful operators only commit their state if their output is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with temporary_copies():
            updated_tables = self._apply(batch_df)
        self.store.publish(*updated_tables, batch=batch_id, **self._progress())
        log.info("applied batch %d to %s", batch_id, self.store.root)
        for table in self._keyed_tables():
            table.compact()
        self.store.compact()
