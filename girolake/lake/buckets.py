"""Parquet directories bucketed by a join key, so joins on that key do not shuffle them.

Spark only reads bucketing metadata from the catalog. Each directory is therefore registered as an
external table in a dedicated namespace while it is opened or written, then unregistered.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from girolake.functions import literal
from girolake.lake.files import Location
from girolake.lake.scratch import get_checkpoint_dir
from girolake.session import is_local

BUCKETS_SETTING = "spark.girolake.buckets"
NAMESPACE_SETTING = "spark.girolake.namespace"
NAMESPACE_DEFAULT = "girolake_state"


def get_bucket_count(spark: SparkSession) -> int:
    """Return the bucket count for new persistent state, by default the shuffle partition count."""
    default = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if is_local(spark):
        default = min(default, spark.sparkContext.defaultParallelism)
    return int(spark.conf.get(BUCKETS_SETTING, str(default)))


@dataclass(frozen=True)
class BucketedFolder:
    """A Parquet dataset at ``path`` with a fixed ``schema``. Each file holds one bucket of ``key``.

    Rows within a file are sorted by ``order``, which defaults to the bucket key.
    """

    path: str
    schema: StructType
    key: Sequence[str]
    buckets: int
    order: Sequence[str] = ()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the directory's current contents as a bucketed table."""
        with self._declared(spark) as table:
            return spark.table(table)

    def append(self, df: DataFrame) -> None:
        """Append ``df``, writing one file per bucket that receives rows."""
        bucketed_df = df.select(self.schema.names).repartition(self.buckets, *self.key)
        with self._declared(df.sparkSession) as table:
            bucketed_df.write.insertInto(table)

    @contextmanager
    def _declared(self, spark: SparkSession) -> Iterator[str]:
        namespace = spark.conf.get(NAMESPACE_SETTING, NAMESPACE_DEFAULT)
        db_location = literal(f"{get_checkpoint_dir(spark)}/{namespace}")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION {db_location}")
        table = f"{namespace}.folder_{uuid4().hex}"
        bucket_cols = ", ".join(self.key)
        spark.sql(
            f"CREATE TABLE {table} ({self.schema.toNullable().toDDL()}) USING parquet"
            f" CLUSTERED BY ({bucket_cols}) SORTED BY ({', '.join(self.order) or bucket_cols})"
            f" INTO {self.buckets} BUCKETS"
            f" LOCATION {literal(Location(spark, self.path).absolute)}"
        )
        try:
            yield table
        finally:
            spark.sql(f"DROP TABLE {table}")
