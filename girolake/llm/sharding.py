"""Deterministic shuffling of a corpus into shards balanced by row count.

Rows are numbered in order of id and content, and a seeded Feistel permutation maps each row number
to a position in the shuffled corpus. Shard and slot are derived from that position, so the mapping
can be computed in either direction without reading any other row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from girolake.functions import columns, let
from girolake.lake.scratch import checkpoint_to_parquet
from girolake.llm.documents import (
    DOC_ID_EXPR,
    make_temp_column_prefix,
    whole_row_hash,
    with_struct_fields,
)
from girolake.llm.feistel import FeistelCipher

# monotonically_increasing_id() is the partition id times this, plus the row's index within it.
_IDS_PER_TASK = 1 << 33


def assign_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add zero-based ``row_number``, ``shard`` and ``slot`` (position within the shard) columns.

    Slots are contiguous and shard sizes differ by at most one. The result depends on the rows and
    the seed, not on their physical layout. Every row gets a unique slot, including duplicates and
    rows with nulls. Empty input produces empty output.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    numbered_docs, num_rows = _add_row_numbers(docs)
    return with_struct_fields(
        numbered_docs, row_number_to_shard_slot("row_number", num_rows, shards, seed)
    )


def write_shards(sharded_docs: DataFrame, output_dir: str) -> None:
    """Write the output of :func:`assign_shards` to a new ``output_dir``, partitioned by shard.

    A shard may span multiple files. Reading them in filename order yields its rows in slot order.
    """
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(output_dir)


def row_number_to_shard_slot(
    row_number: str, num_rows: int, shards: int, seed: int = 0
) -> Column:
    """Map a row number in a corpus of ``num_rows`` rows to a struct of ``shard`` and ``slot``."""
    shard_slot = (
        f"struct(int(position % {shards}) AS shard, position DIV {shards} AS slot)"
    )
    return F.expr(
        let(
            shard_slot,
            position=_build_permutation(seed).number(row_number, str(num_rows)),
        )
    )


def shard_slot_to_row_number(
    shard: str, slot: str, num_rows: int, shards: int, seed: int = 0
) -> Column:
    """Invert :func:`row_number_to_shard_slot`, so a loader can resume or trace a training step."""
    return F.expr(
        _build_permutation(seed, inverse=True).number(
            f"{slot} * {shards}L + {shard}", str(num_rows)
        )
    )


def _build_permutation(seed: int, inverse: bool = False) -> FeistelCipher:
    return FeistelCipher(lambda arguments: f"xxhash64({seed}L, {arguments})", inverse)


def _add_row_numbers(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return the DataFrame with a global ``row_number`` column, and its row count.

    Each task numbers one sorted range partition, offset by the sizes of the preceding partitions.
    Duplicate rows are interchangeable, so the input partition id is a safe tiebreaker. It also
    limits skew by spreading a large group of duplicates across many partitions.
    """
    temp_id_col = make_temp_column_prefix(docs)
    sort_keys = columns(DOC_ID_EXPR, whole_row_hash(docs), temp_id_col)
    partitioned = docs.withColumn(
        temp_id_col, F.spark_partition_id()
    ).repartitionByRange(*sort_keys)
    checkpointed = checkpoint_to_parquet(
        partitioned.sortWithinPartitions(*sort_keys).withColumn(
            temp_id_col, F.monotonically_increasing_id()
        )
    )

    partition_id = f"{temp_id_col} DIV {_IDS_PER_TASK}"
    partition_sizes = checkpointed.groupBy(*columns(task=partition_id)).agg(
        *columns(size="count(*)")
    )
    offset_col = make_temp_column_prefix(checkpointed)
    offsets = partition_sizes.selectExpr(
        f"struct(task, sum(size) OVER (ORDER BY task) - size AS first) {offset_col}"
    )
    # Safe to broadcast: there is one offset per shuffle partition, regardless of the row count.
    joined = checkpointed.join(
        F.broadcast(offsets), F.expr(f"{partition_id} = {offset_col}.task")
    )
    row_number = F.expr(f"{offset_col}.first + {temp_id_col} % {_IDS_PER_TASK}")
    return (
        joined.withColumn("row_number", row_number).drop(temp_id_col, offset_col),
        checkpointed.count(),
    )
