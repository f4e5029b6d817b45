"""Load CSV exports into typed raw tables, counting every line as loaded, skipped or rejected.

The input is either one path (file or folder) per source, or a shared landing folder in which a
source's exports are located anywhere under ``source=<name>/`` or are named ``<name>.csv``.

Each export starts with the header lines of its source, except under a ``header=false`` folder,
which holds the continuation parts of a split export. A record never spans lines, so Spark can
split a large file across tasks. Under an ``escaped=true`` folder, ``%0A`` encodes a line feed
within a record and ``%25`` a percent sign.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from girolake.functions import columns, literal
from girolake.lake.files import Location
from girolake.lake.store import Table, TableStore
from girolake.operators.reshape import union_all
from girolake.sources.catalog import SOURCES, TEXT, Source, schema_of
from girolake.sources.csv_lines import QUARANTINE, SKIPPED, classify_lines

LINE_COUNTS = "line_counts"

_ORIGIN_SCHEMA = schema_of(file=TEXT, source=TEXT)
_REJECTED_SCHEMA = schema_of(file=TEXT, source=TEXT, reject_reason=TEXT, line=TEXT)


class RejectedLineError(ValueError):
    """Raised when a line fails validation in strict mode."""


def land(
    spark: SparkSession,
    exports: str | Mapping[str, str],
    output_folder: str,
    strict: bool = False,
) -> TableStore:
    """Overwrite the raw tables from ``exports``: a landing folder, or a path for each source.

    Rejected lines go to the ``quarantine`` table, and ``line_counts`` records each file's loaded,
    skipped and rejected counts. All tables are published atomically, so reruns are idempotent,
    even after an interruption. A missing path raises without changing any table; with ``strict``,
    so does a rejected line.
    """
    store = TableStore(spark, output_folder)
    written = write_lines(store, with_line_numbers(_read_all_lines(spark, exports)))
    if strict and (rejected := store.read(written[QUARANTINE]).first()):
        raise RejectedLineError(f"{rejected.file}: {rejected.reject_reason}")
    counts = store.write(LINE_COUNTS, _count_lines(store, written))
    store.publish(
        counts, *(table for name, table in written.items() if name != SKIPPED)
    )
    return store


def read_export_lines(
    reader: DataFrameReader | DataStreamReader, path: str, source: str | None = None
) -> DataFrame:
    """Recursively read the lines at a path, as a batch or a stream, with file and source metadata.

    If ``source`` is omitted, it is inferred from each file's folder or name.
    """
    rules = {f"contains(file, '/{src.folder}/')": name for name, src in SOURCES.items()}
    rules |= {f"endswith(file, '/{name}.csv')": name for name in SOURCES}
    source_cases = " ".join(
        f"WHEN {condition} THEN '{name}'" for condition, name in rules.items()
    )
    line = r"if(endswith(value, '\r'), left(value, length(value) - 1), value)"
    unescaped = rf"replace(replace({line}, '%0A', '\n'), '%25', '%')"
    return reader.text(path, lineSep="\n", recursiveFileLookup=True).select(
        *columns(
            file="_metadata.file_path",
            block_start="_metadata.file_block_start",
            source=literal(source) if source else f"CASE {source_cases} END",
            line=f"if(contains(file, '/escaped=true/'), {unescaped}, {line})",
        )
    )


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add ``line_no`` to the first block of each file, the only block that can contain a header.

    Only these blocks are shuffled, so no task receives more than one input split of a file.
    """
    may_have_header = "block_start = 0 AND NOT contains(file, '/header=false/')"
    indexed = lines.filter(may_have_header).selectExpr(
        "*", "monotonically_increasing_id() AS nth"
    )
    line_no_expr = "row_number() OVER (PARTITION BY source, file ORDER BY nth)"
    first_blocks = indexed.select(
        *columns("file", "source", "line", line_no=line_no_expr)
    )
    other_blocks = lines.filter(f"NOT ({may_have_header})").select(
        "file", "source", "line"
    )
    return first_blocks.unionByName(other_blocks, allowMissingColumns=True)


def write_lines(
    store: TableStore,
    lines: DataFrame,
    sources: Sequence[Source] = tuple(SOURCES.values()),
) -> dict[str, Table]:
    """Parse each line once and route it to its raw table, ``quarantine`` or ``skipped``."""
    schemas = {source.name: source.schema for source in sources}
    schemas |= {QUARANTINE: _REJECTED_SCHEMA, SKIPPED: _ORIGIN_SCHEMA}
    return store.write_routed("landed", classify_lines(lines, sources), schemas)


def _read_all_lines(spark: SparkSession, exports: str | Mapping[str, str]) -> DataFrame:
    paths = {None: exports} if isinstance(exports, str) else exports
    if not isinstance(exports, str) and set(paths) != set(SOURCES):
        raise ValueError(f"give one path for each of {', '.join(SOURCES)}")
    for path in paths.values():
        Location(spark, path).require()
    return union_all(
        read_export_lines(spark.read, path, source) for source, path in paths.items()
    )


def _count_lines(store: TableStore, written: dict[str, Table]) -> DataFrame:
    """Count lines per input file and outcome, using the lineage columns of the written tables."""
    lineage = union_all(
        store.read(Table(name, table.folders, _ORIGIN_SCHEMA.jsonValue())).selectExpr(
            "*", f"{literal(name)} AS fate"
        )
        for name, table in written.items()
    )
    return lineage.groupBy("file", "source").agg(
        *columns(
            total_lines="count(*)",
            skipped_lines=f"count_if(fate = '{SKIPPED}')",
            loaded_rows="count_if(fate = source)",
            rejected_lines=f"count_if(fate = '{QUARANTINE}')",
        )
    )
