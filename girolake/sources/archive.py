"""Read and restore archived CSV exports, which are stored as one table with a row per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType

from girolake.functions import columns, one_of
from girolake.lake.files import Location
from girolake.lake.scratch import new_scratch_path
from girolake.sources.catalog import SOURCES, TEXT, schema_of

_SCHEMA = schema_of(
    file_name=TEXT, line_no=LongType(), source_table=TEXT, line_text=TEXT
)

# Folder names combine the end of the file name, for readability, with a hash, for uniqueness.
_EXPORT_ID = "md5(concat(length(source_table), ':', source_table, file_name))"
_EXPORT_FOLDER = (
    f"concat(replace(right(url_encode(file_name), 70), '%', '_'), '-', {_EXPORT_ID})"
)

LINES_PER_PART = 100_000


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``landing_lines`` table from a folder of extracts."""
    return spark.read.schema(_SCHEMA).parquet(f"{folder}/landing_lines.parquet")


def to_landing_lines(archive: DataFrame) -> DataFrame:
    """Rename the archive's columns to match lines read from a landing folder."""
    return archive.select(
        *columns("line_no", file="file_name", source="source_table", line="line_text")
    )


def restore_exports(
    archive: DataFrame,
    landing_folder: str | None = None,
    lines_per_part: int = LINES_PER_PART,
) -> str:
    """Write the exports back as CSV files in a new landing folder, and return its path.

    Large exports are split into parts written in parallel; only the part with line 1 has a header.
    Exports from unknown sources are also written, so they appear in the landing line counts.
    """
    landing_folder = landing_folder or new_scratch_path(archive.sparkSession, "landing")
    parts = archive.select(
        *columns(
            "line_no",
            source=f"if({one_of('source_table', SOURCES)}, source_table, 'unknown')",
            export=_EXPORT_FOLDER,
            part=f"ceil(line_no / {lines_per_part:d})",
            # Double a trailing carriage return, because landing strips one.
            text=r"if(endswith(line_text, '\r'), line_text || '\r', coalesce(line_text, ''))",
        )
    )
    partition_cols = ("source", "export", "part", "header", "escaped")
    part_window = "OVER (PARTITION BY source, export, part)"
    escaped = r"replace(replace(text, '%', '%25'), '\n', '%0A')"
    (
        parts.selectExpr(
            "*",
            f"string(min(line_no) {part_window} = 1) AS header",
            rf"string(bool_or(contains(text, '\n')) {part_window}) AS escaped",
        )
        .select(*columns("*", line=f"if(escaped = 'true', {escaped}, text)"))
        .sortWithinPartitions(*partition_cols, "line_no")
        .select(*partition_cols, "line")
        .write.partitionBy(*partition_cols)
        .text(landing_folder)
    )
    for source in SOURCES.values():
        Location(
            archive.sparkSession, f"{landing_folder}/{source.folder}"
        ).create_folder()
    return landing_folder


def counts_by_export(archive: DataFrame, line_counts: DataFrame) -> DataFrame:
    """Aggregate the line counts of restored files by original file name and source table."""
    count_cols = [
        name for name in line_counts.columns if name not in ("file", "source")
    ]
    totals = line_counts.groupBy(
        *columns(export="regexp_extract(file, '.*-([0-9a-f]{32})/part=', 1)")
    ).agg(*columns(**{name: f"sum({name})" for name in count_cols}))
    exports = archive.select("file_name", "source_table").distinct()
    return (
        exports.select(*columns("*", export=_EXPORT_ID))
        .join(totals, "export")
        .drop("export")
    )
