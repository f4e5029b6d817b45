"""Read a folder of Parquet extracts, where each table is a file or folder ``<name>.parquet``."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import product, starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructField, StructType

from girolake.functions import columns, digest_of, literal, row_hash
from girolake.lake.files import Location, fingerprint_files
from girolake.lake.store import TableStore
from girolake.operators.reshape import union_all
from girolake.sources.catalog import SOURCES, Source


@dataclass(frozen=True)
class RawInput:
    """The input locations of the raw tables.

    Attributes:
        folders: Folders of extracts or landed tables, whose rows are unioned.
        through: If set, include the first folder's incremental extracts on or before this date.
    """

    folders: Sequence[str]
    through: date | None = None

    @classmethod
    def from_note(cls, data: Mapping) -> "RawInput":
        """Deserialize the metadata produced by :meth:`as_note`."""
        return cls(
            data["folders"], data["through"] and date.fromisoformat(data["through"])
        )

    def as_note(self, spark: SparkSession) -> dict:
        """Return JSON-serializable metadata with absolute paths, valid in any working directory."""
        folders = [Location(spark, folder).absolute for folder in self.folders]
        return {
            "folders": folders,
            "through": self.through and self.through.isoformat(),
        }

    def readers(self, spark: SparkSession) -> dict[str, Callable[[], DataFrame]]:
        """Return a reader function for each raw table, keyed by table name."""
        readers = {}
        for source in SOURCES.values():
            readers[source.name] = partial(self._read, spark, source)
            readers[source.changes] = partial(
                read_changes, spark, self.folders[0], source
            )
        return readers

    def fingerprint(self, spark: SparkSession) -> str:
        """Return a fingerprint that changes when an input file is added, removed or rewritten."""
        incremental_sources = SOURCES.values() if self.through else ()
        paths = [
            _path(self.folders[0], source.changes) for source in incremental_sources
        ]
        for store, name in product(self._stores(spark), SOURCES):
            paths += (
                store.paths(store.tables[name])
                if name in store
                else [_path(store.root, name)]
            )
        return fingerprint_files(spark, paths)

    def _read(self, spark: SparkSession, source: Source) -> DataFrame:
        dfs = [
            (
                store.read(source.name)
                if source.name in store
                else read_full_extract(spark, store.root, source)
            )
            for store in self._stores(spark)
        ]
        if self.through:
            changes = read_changes(spark, self.folders[0], source)
            filtered_changes = changes.filter(
                f"extract_date <= {literal(self.through)}"
            )
            dfs.append(filtered_changes.drop("extract_date"))
        return union_all(dfs)

    def _stores(self, spark: SparkSession) -> list[TableStore]:
        return [TableStore(spark, folder) for folder in self.folders]


@dataclass(frozen=True)
class Extract:
    """A full extract or a daily incremental extract of the sources.

    Attributes:
        day: The extract date, or None for the full extract.
        tables: The extracted rows, keyed by source name.
        folder: The folder of extracts that it belongs to, if any.
        files: A fingerprint of the underlying files, if the extract is file-backed.
    """

    day: date | None
    tables: Mapping[str, DataFrame]
    folder: str | None = None
    files: str | None = None

    def digest(self) -> str:
        """Return a content checksum that is independent of row order and file layout."""
        tables = self.tables.values()
        hashes = union_all(
            df.select(*columns(hash=row_hash(df.columns))) for df in tables
        )
        return hashes.selectExpr(digest_of("hash")).first()[0]


def read_full_extract(spark: SparkSession, folder: str, source: Source) -> DataFrame:
    """Read the full extract of a source."""
    return spark.read.schema(source.schema).parquet(_path(folder, source.name))


def read_changes(spark: SparkSession, folder: str, source: Source) -> DataFrame:
    """Read all incremental extracts of a source, including the ``extract_date`` column."""
    schema = StructType([*source.schema, StructField("extract_date", DateType())])
    return spark.read.schema(schema).parquet(_path(folder, source.changes))


def list_extracts(
    spark: SparkSession, folder: str, sources: Sequence[Source]
) -> list[Extract]:
    """List the full extract, then the incremental ones by date. Scans only ``extract_date``."""
    full_tables = {
        source.name: read_full_extract(spark, folder, source) for source in sources
    }
    full_fingerprint = fingerprint_files(
        spark, [_path(folder, name) for name in full_tables]
    )

    changes = {source.name: read_changes(spark, folder, source) for source in sources}
    file_hash = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"
    hashes = union_all(
        df.select(*columns("extract_date", file=file_hash)) for df in changes.values()
    )
    fingerprints = (
        hashes.distinct()
        .groupBy("extract_date")
        .agg(*columns(digest_of("file")))
        .collect()
    )

    def build_extract(day: date, fingerprint: str) -> Extract:
        date_filter = f"extract_date = {literal(day)}"
        tables = {
            name: df.filter(date_filter).drop("extract_date")
            for name, df in changes.items()
        }
        return Extract(day, tables, folder, fingerprint)

    return [
        Extract(None, full_tables, folder, full_fingerprint),
        *starmap(build_extract, sorted(fingerprints)),
    ]


def _path(folder: str, table: str) -> str:
    return f"{folder}/{table}.parquet"
