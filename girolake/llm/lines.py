"""Incremental line-level deduplication across documents, one batch at a time.

The hashes of all lines seen so far are stored in sorted, bucketed runs. A batch is merge-anti-joined
with the runs, which are scanned but not shuffled, and its unseen hashes become a new run. A full
level is compacted into one run of the next level, so a batch joins a logarithmic number of runs.

A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. A key is assigned to the
lowest ``doc_id`` in the first batch that contains it. That document keeps all its lines with the
key, and they are removed from every other document. Lines with short keys are never removed.
"""

import string
from itertools import count, pairwise
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from girolake.functions import columns, let, literal
from girolake.lake.buckets import BucketedFolder, get_bucket_count
from girolake.lake.scratch import checkpoint_to_parquet, new_scratch_path
from girolake.lake.store import Table, TableStore
from girolake.llm.documents import (
    DOC_KEY,
    WHITESPACE,
    join_on_doc_key,
    select_keyed_texts,
    with_struct_fields,
)
from girolake.operators.reshape import union_all

MIN_KEY_CHARS = 10

_LINES = f"split(coalesce(text, ''), {literal('\n')})"
_RUN_SCHEMA = (
    StructType().add("line_hash", "binary").add("doc", "long").add("batch", "long")
)


class SeenLines:
    """A line hash index in ``folder``. It persists across sessions and commits only complete steps."""

    def __init__(self, spark: SparkSession, folder: str, runs_per_level: int = 3):
        if runs_per_level < 2:
            raise ValueError("a level must hold at least two runs")
        self._store = TableStore(spark, folder)
        self._runs_per_level = runs_per_level
        self._buckets = self._store.notes.get("buckets") or get_bucket_count(spark)

    def deduplicate(
        self, docs: DataFrame, batch_id: int, min_chars: int = MIN_KEY_CHARS
    ) -> DataFrame:
        """Ingest one batch and return it deduplicated, as :func:`deduplicate_lines` does.

        Each batch needs a unique ``batch_id``. Replaying a batch with the same id is idempotent.
        """
        lines = checkpoint_to_parquet(_hash_lines(docs, min_chars))
        return _drop_duplicate_lines(docs, lines, self.claim(lines, batch_id))

    def claim(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """Record and return each ``line_hash`` not seen in an earlier batch, with its lowest ``doc``."""
        committed_batches = self._store.notes.get("batches", [])
        if batch_id in committed_batches:
            return union_all(self.runs()).filter(f"batch = {batch_id}")
        self._compact()
        run = self._write_run(
            self.unseen(lines).withColumn("batch", F.lit(batch_id).cast("long"))
        )
        level = self._level(0, [*self._folders(0), run])
        self._store.publish(
            level, batches=[*committed_batches, batch_id], buckets=self._buckets
        )
        return self._read_run(run)

    def unseen(self, lines: DataFrame) -> DataFrame:
        """Return the rows :meth:`claim` would record. Duplicates are combined before the shuffle."""
        first_occurrences = lines.groupBy("line_hash").agg(*columns(doc="min(doc)"))
        remaining = first_occurrences.repartition(self._buckets, "line_hash")
        for run in self.runs():
            remaining = remaining.join(run.hint("merge"), "line_hash", "left_anti")
        return remaining

    def runs(self) -> list[DataFrame]:
        """Return the current runs of all levels; each hash appears in only one run."""
        levels = self._store.tables.values()
        return [self._read_run(run) for level in levels for run in level.folders]

    def _compact(self) -> None:
        for level in count():
            if len(self._folders(level)) < self._runs_per_level:
                return
            merged_run = self._write_run(
                union_all(map(self._read_run, self._folders(level)))
            )
            next_level = self._level(level + 1, [*self._folders(level + 1), merged_run])
            self._store.publish(self._level(level, []), next_level)

    def _folders(self, level: int) -> list[str]:
        table = self._store.tables.get(f"level_{level}")
        return list(table.folders) if table else []

    def _level(self, level: int, folders: list[str]) -> Table:
        return Table(f"level_{level}", folders, _RUN_SCHEMA.jsonValue())

    def _write_run(self, df: DataFrame) -> str:
        folder = f"runs/{uuid4().hex}"
        self._bucketed(folder).append(df)
        return folder

    def _read_run(self, folder: str) -> DataFrame:
        return self._bucketed(folder).read(self._store.spark)

    def _bucketed(self, folder: str) -> BucketedFolder:
        return BucketedFolder(
            f"{self._store.root}/{folder}", _RUN_SCHEMA, ["line_hash"], self._buckets
        )


def deduplicate_lines(
    docs: DataFrame, batches: int = 4, min_chars: int = MIN_KEY_CHARS
) -> DataFrame:
    """Deduplicate a corpus in ``batches`` ascending id ranges, whose count does not affect results.

    ``text`` holds the remaining lines, ``n_lines`` is the original line count, and ``dropped_lines``
    lists the zero-based indices of removed lines. A null or empty text counts as one empty line and
    is unchanged. Rows with the same ``doc_id``, including null, are not deduplicated against each other.
    """
    spark = docs.sparkSession
    lines = checkpoint_to_parquet(_hash_lines(docs, min_chars))
    seen = SeenLines(spark, new_scratch_path(spark, "lines"))
    first_occurrences = [
        seen.claim(lines.filter(batch_filter), batch_id)
        for batch_id, batch_filter in enumerate(_build_id_range_filters(lines, batches))
    ]
    return _drop_duplicate_lines(docs, lines, union_all(first_occurrences))


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    lines = select_keyed_texts(docs).selectExpr(
        *DOC_KEY, f"posexplode({_LINES}) AS (line_no, line)"
    )
    stripped = f"btrim(line, {literal(WHITESPACE)})"
    key = (
        f"translate({stripped}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    eligible_lines = lines.filter(f"length({stripped}) >= {min_chars}")
    return eligible_lines.select(
        *columns(*DOC_KEY, "line_no", line_hash=f"unhex(md5({key}))")
    )


def _build_id_range_filters(lines: DataFrame, batches: int) -> list[str]:
    """Build predicates that split all ids into contiguous ranges with roughly equal line counts."""
    fractions = [i / batches for i in range(1, batches + 1)]
    [quantiles] = lines.agg(F.percentile_approx("doc", fractions)).first()
    bounds = [
        "NULL",
        *(f"{bound}L" for bound in sorted(set(quantiles or ()))[:-1]),
        "NULL",
    ]
    return [
        f"(doc > {low} AND doc <= {high}) IS NOT FALSE"
        for low, high in pairwise(bounds)
    ]


def _drop_duplicate_lines(
    docs: DataFrame, lines: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    # Including the document in the join key spreads frequent lines across tasks, avoiding skew.
    duplicates = lines.join(first_occurrences, ["line_hash", "doc"], "left_anti")
    dropped = duplicates.groupBy(DOC_KEY).agg(
        *columns(dropped_lines="sort_array(collect_set(line_no))")
    )
    retained_lines = "transform(array_except(sequence(0, size(lines) - 1), gone), number -> lines[number])"
    text = f"if(size(gone) = 0, text, array_join({retained_lines}, {literal('\n')}))"
    outputs = let(
        f"struct({text} AS text, bigint(size(lines)) AS n_lines, gone AS dropped_lines)",
        lines=_LINES,
        gone="coalesce(dropped_lines, array())",
    )
    return with_struct_fields(join_on_doc_key(docs, dropped), F.expr(outputs))
