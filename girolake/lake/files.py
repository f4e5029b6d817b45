"""File utilities for any Hadoop-compatible file system available to the Spark session.

PySpark has no API for these operations, so this is the only module that calls into the JVM.
"""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from girolake.functions import digest_of


class Location:
    """A path on local disk, HDFS or an object store, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def absolute(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def require(self) -> None:
        """Raise if the path does not exist, so a mistyped path is not treated as empty input."""
        if not self.exists():
            raise FileNotFoundError(f"{self._text} does not exist")

    def children(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            child.getPath().getName() for child in self._system.listStatus(self._path)
        )

    def create_folder(self) -> None:
        """Create this directory if it does not exist."""
        self._system.mkdirs(self._path)

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small file atomically by writing to a temporary path and renaming it."""
        if self.exists():
            raise FileExistsError(self._text)
        temp_path = Location(self._spark, f"{self._text}.{uuid4().hex}.draft")._path
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._path):
            raise OSError(f"could not create {self._text}")

    def remove(self) -> None:
        """Delete this directory recursively. Use only on directories the current job created."""
        self._system.delete(self._path, True)


def fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return a digest of the path, size and modification time of files at or under ``paths``."""
    files = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    return files.selectExpr(
        digest_of("xxhash64(path, length, modificationTime)")
    ).first()[0]


def count_input_files(df: DataFrame) -> int:
    """Count input files, avoiding the JVM call per file name of ``DataFrame.inputFiles``."""
    return len(df._jdf.inputFiles())
