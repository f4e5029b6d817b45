"""A Parquet table store with atomic multi-table commits.

Spark's overwrite mode deletes a table before its replacement is complete, and covers only one
table at a time. Instead, jobs write to new directories and then publish a release: a small JSON
manifest that lists the current directories and records the job's progress::

    <root>/<table>/<id>/part-*.parquet
    <root>/_releases/00000007.json

Readers use the latest release, so they never see partial output from an interrupted job.
Nothing is overwritten or deleted. A store supports a single writing job at a time.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from girolake.functions import columns, utc_month
from girolake.lake.files import Location

# Partition column for month-partitioned tables.
MONTH_PARTITION_COLUMN = "stored_month"

# Compact an append-only table once this many trailing directories share a compaction level.
FOLDERS_PER_MERGE = 16

# Snappy, Spark's default, has no entropy coding, so it cannot compress strings such as IDs.
_COMPRESSION = "zstd"


@dataclass(frozen=True)
class Table:
    """Metadata for one table snapshot. ``folders`` are relative to the store root."""

    name: str
    folders: Sequence[str]
    schema: Mapping[str, Any]
    properties: Mapping[str, Any] = field(default_factory=dict)


class TableStore:
    """The published tables under ``root`` and their commit metadata (``notes``).

    Loads the latest release unless ``release`` selects an earlier one.
    """

    def __init__(self, spark: SparkSession, root: str, release: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables: dict[str, Table] = {}
        self.drafts: dict[str, Table] = {}
        self.notes: dict[str, Any] = {}
        self._releasing = Lock()

        names = Location(spark, f"{self.root}/_releases").children()
        versions = [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]
        self._number = release or max(versions, default=0)
        if versions:
            manifest = json.loads(self._release_file(self._number).read_text())
            self.tables = {
                table["name"]: Table(**table) for table in manifest["tables"]
            }
            self.drafts = {
                table["name"]: Table(**table) for table in manifest["drafts"]
            }
            self.notes = manifest["notes"]

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, table: str | Table, with_month: bool = False) -> DataFrame:
        """Read a published table by name, or a :class:`Table` that may not be published yet.

        Month-partitioned tables include ``MONTH_PARTITION_COLUMN`` only if ``with_month`` is set.
        """
        if isinstance(table, str):
            if table not in self:
                raise KeyError(f"{self.root} has no table {table}")
            table = self.tables[table]
        schema = StructType.fromJson(table.schema)
        paths = self.paths(table)
        if not table.properties.get("month_of"):
            return self.spark.read.schema(schema).parquet(*paths)
        rows = self.spark.read.schema(
            schema.add(MONTH_PARTITION_COLUMN, "date")
        ).parquet(*paths)
        return rows if with_month else rows.drop(MONTH_PARTITION_COLUMN)

    def paths(self, table: Table) -> list[str]:
        """Return the full paths of a table's data directories."""
        return [f"{self.root}/{folder}" for folder in table.folders]

    def write(self, name: str, rows: DataFrame, **properties: Any) -> Table:
        """Stage ``rows`` as a new snapshot that replaces the table ``name`` once published.

        If the ``month_of`` property names a timestamp, the output is partitioned by its UTC month.
        """
        folder = f"{name}/{uuid4().hex}"
        writer = rows.write
        if timestamp_col := properties.get("month_of"):
            df_with_month = rows.select(
                *columns("*", **{MONTH_PARTITION_COLUMN: utc_month(timestamp_col)})
            )
            writer = df_with_month.sortWithinPartitions(
                MONTH_PARTITION_COLUMN, timestamp_col
            ).write.partitionBy(MONTH_PARTITION_COLUMN)
        writer.parquet(f"{self.root}/{folder}", compression=_COMPRESSION)
        return Table(name, [folder], rows.schema.jsonValue(), properties)

    def write_routed(
        self, group: str, rows: DataFrame, schemas: Mapping[str, StructType]
    ) -> dict[str, Table]:
        """Write multiple tables in one pass, routing each row by its ``table`` column.

        Each table exposes only the columns in its schema.
        """
        folder = f"{group}/{uuid4().hex}"
        rows.write.partitionBy("table").parquet(
            f"{self.root}/{folder}", compression=_COMPRESSION
        )
        entries = Location(self.spark, f"{self.root}/{folder}").children()
        partitions = {
            entry.removeprefix("table="): [f"{folder}/{entry}"] for entry in entries
        }
        return {
            name: Table(name, partitions.get(name, []), schema.jsonValue())
            for name, schema in schemas.items()
        }

    def appended(self, table: Table) -> Table:
        """Return a snapshot that appends the newly written ``table`` to its published version."""
        published = self.tables.get(table.name, replace(table, folders=[]))
        levels = published.properties.get("ranks", [0] * len(published.folders))
        properties = {"ranks": levels + [0] * len(table.folders)}
        return replace(
            table, folders=[*published.folders, *table.folders], properties=properties
        )

    def compact(self) -> None:
        """Run tiered compaction on the small directories of append-only tables.

        A merged directory moves up one level (stored in ``ranks``), so both the directory count
        and write amplification grow only logarithmically with the number of appends.
        """
        for name, table in self.tables.items():
            levels = table.properties.get("ranks", [])
            while (
                levels
                and (merge_count := levels.count(levels[-1])) >= FOLDERS_PER_MERGE
            ):
                tail_df = self.read(
                    replace(table, folders=table.folders[-merge_count:])
                )
                compacted = self.write(name, tail_df.hint("rebalance"))
                levels = [*levels[:-merge_count], levels[-1] + 1]
                folders = [*table.folders[:-merge_count], *compacted.folders]
                table = replace(table, folders=folders, properties={"ranks": levels})
                self.publish(table)

    def keep_draft(self, table: Table) -> None:
        """Record a staged table without publishing it, so a restarted job can resume from it."""
        with self._releasing:
            self._release(self.tables, self.drafts | {table.name: table}, self.notes)

    def publish(self, *tables: Table, **notes: Any) -> None:
        """Commit ``tables`` and ``notes`` atomically, leaving all others unchanged."""
        updates = {table.name: table for table in tables}
        with self._releasing:
            drafts = {
                name: draft
                for name, draft in self.drafts.items()
                if name not in updates
            }
            self._release(self.tables | updates, drafts, self.notes | notes)

    def pin(self, pin_name: str) -> dict:
        """Return notes that, once published, retain the current release under ``pin_name``."""
        return {"pins": self.notes.get("pins", {}) | {pin_name: self._number}}

    def unpin(self, pin_name: str) -> dict:
        """Return notes that, once published, undo :meth:`pin`."""
        pins = self.notes.get("pins", {})
        return {"pins": {name: pins[name] for name in pins if name != pin_name}}

    def pinned(self, pin_name: str) -> "TableStore | None":
        """Return the store as of the pinned release, or ``None`` if the pin does not exist."""
        release = self.notes.get("pins", {}).get(pin_name)
        return TableStore(self.spark, self.root, release) if release else None

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned directories. Delete them only while no job is writing."""
        referenced = {
            "/".join(folder.split("/")[:2])
            for store in (self, *map(self.pinned, self.notes.get("pins", {})))
            for table in (*store.tables.values(), *store.drafts.values())
            for folder in table.folders
        }
        return [
            f"{self.root}/{group}/{folder}"
            for group in sorted({folder.split("/")[0] for folder in referenced})
            for folder in Location(self.spark, f"{self.root}/{group}").children()
            if f"{group}/{folder}" not in referenced
        ]

    def _release(
        self, tables: dict[str, Table], drafts: dict[str, Table], notes: dict
    ) -> None:
        manifest = {
            "tables": list(tables.values()),
            "drafts": list(drafts.values()),
            "notes": notes,
        }
        self._release_file(self._number + 1).create_text(
            json.dumps(manifest, default=vars)
        )
        self._number += 1
        self.tables, self.drafts, self.notes = tables, drafts, notes

    def _release_file(self, number: int) -> Location:
        return Location(self.spark, f"{self.root}/_releases/{number:08d}.json")
