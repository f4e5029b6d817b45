"""Document keys, and helpers for joining operator results back onto document rows.

* A document is identified by its ``doc_id`` and ``text``. Rows that duplicate both count once and
  all get the same result. Where order matters, rows with a null ``doc_id`` sort last.
* Other columns pass through unchanged, regardless of their names, except that an operator's output
  replaces an existing column of the same name.

Operators shuffle narrow rows keyed by ``DOC_KEY`` and join back to the texts only once, at the end.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from girolake.functions import columns, let, row_hash

DOC_KEY = ["doc", "text_hash"]
DOC_ID_EXPR = f"coalesce(doc_id, {2**63 - 1}L)"
TEXT_HASH = "xxhash64(text)"

WHITESPACE = " \t\n\v\f\r"

# Maximum number of 64-bit words in the `split_by_key_bitmap` bitmap, regardless of corpus size.
_BITMAP_WORDS = 1 << 21


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and the ``DOC_KEY`` columns."""
    return docs.select(*columns("doc_id", "text", doc=DOC_ID_EXPR, text_hash=TEXT_HASH))


def whole_row_hash(docs: DataFrame) -> str:
    """Return SQL that hashes all columns, to order rows independently of their physical layout."""
    quoted_names = (f"`{name.replace('`', '``')}`" for name in docs.columns)
    return row_hash(f"string({name})" for name in quoted_names)


def join_on_doc_key(
    docs: DataFrame, results: DataFrame, drop_repeats: bool = False
) -> DataFrame:
    """Left join ``results``, which must have at most one row per ``DOC_KEY``, onto ``docs``.

    With ``drop_repeats``, each document keeps only its row with the highest :func:`whole_row_hash`.
    The deduplication and the join share one shuffle.
    """
    temp_col = make_temp_column_prefix(docs, results)
    join_keys = {
        f"{temp_col}_doc": F.expr(DOC_ID_EXPR),
        f"{temp_col}_text_hash": F.expr(TEXT_HASH),
    }
    keyed = docs.withColumns(join_keys)
    if drop_repeats:
        order_by = f"{whole_row_hash(docs)} DESC"
        row_number = F.expr(
            f"row_number() OVER (PARTITION BY {', '.join(join_keys)} ORDER BY {order_by})"
        )
        keyed = (
            keyed.withColumn(temp_col, row_number)
            .filter(f"{temp_col} = 1")
            .drop(temp_col)
        )
    result_structs = results.select(*DOC_KEY, F.struct("*")).toDF(*join_keys, temp_col)
    joined = keyed.join(result_structs, list(join_keys), "left").drop(*join_keys)
    return _flatten_struct(
        joined, temp_col, [name for name in results.columns if name not in DOC_KEY]
    )


def split_by_key_bitmap(
    docs: DataFrame, results: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into rows whose ``DOC_KEY`` may be in ``results`` and definite non-matches.

    A broadcast bitmap of bounded size acts as a Bloom filter, so non-matches need no shuffle. With
    hundreds of millions of keys the bitmap saturates and the false positive rate rises.
    """

    def get_word_and_mask(key: str) -> tuple[str, str]:
        word_index = f"pmod(xxhash64({key}) >> 6, {_BITMAP_WORDS})"
        return word_index, f"shiftleft(1L, int(xxhash64({key}) & 63))"

    bitmap_col = make_temp_column_prefix(docs)
    word_index, bit_mask = get_word_and_mask(", ".join(DOC_KEY))
    bitmap = results.groupBy(*columns(word=word_index)).agg(
        *columns(bits=f"bit_or({bit_mask})")
    )
    broadcast_bitmap = F.broadcast(bitmap.select(F.struct("*").alias(bitmap_col)))

    word_index, bit_mask = get_word_and_mask(f"{DOC_ID_EXPR}, {TEXT_HASH}")
    joined = docs.join(
        broadcast_bitmap, F.expr(f"{word_index} = {bitmap_col}.word"), "left"
    )
    is_bit_set = f"(({bitmap_col}.bits & {bit_mask}) != 0)"
    return tuple(
        joined.filter(f"{is_bit_set} IS {outcome}").drop(bitmap_col)
        for outcome in ("TRUE", "NOT TRUE")
    )


def with_struct_fields(docs: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns.

    The struct is wrapped in a generator. Otherwise Spark would push a later filter on a field
    down to the scan and recompute the struct for every reference.
    """
    struct_col = make_temp_column_prefix(docs)
    df = docs.withColumn(struct_col, F.explode(F.array(struct_expr)))
    return _flatten_struct(df, struct_col, df.schema[struct_col].dataType.names)


def remove_spans(text: str, spans: str) -> str:
    """Return SQL that removes each span's UTF-8 bytes, ``start`` to ``end``; spans may overlap."""
    gaps = find_interval_gaps(f"{spans}.start", f"{spans}.end", "length(bytes)")
    segments = (
        f"transform({gaps}, gap -> string(substr(bytes, gap.start + 1, gap.length)))"
    )
    remaining_text = let(f"array_join({segments}, '')", bytes=f"binary({text})")
    return f"if(size({spans}) > 0, {remaining_text}, {text})"


def find_interval_gaps(starts: str, ends: str, length: str) -> str:
    """Return SQL for the ``start`` and ``length`` of each uncovered, possibly empty, gap in a range.

    With both arrays sorted, a gap can only lie between the n-th end and the next start.
    """
    gap_starts = f"array(0) || sort_array({ends})"
    gap_ends = f"sort_array({starts}) || array({length})"
    gap = "struct(a AS start, greatest(b - a, 0) AS length)"
    return f"zip_with({gap_starts}, {gap_ends}, (a, b) -> {gap})"


def make_temp_column_prefix(*dfs: DataFrame) -> str:
    """Return a prefix for temporary columns that no existing column name starts with."""
    existing_names = " ".join(name.lower() for df in dfs for name in df.columns)
    return next(
        prefix for i in count() if (prefix := f"_work{i}") not in existing_names
    )


def _flatten_struct(df: DataFrame, struct_col: str, fields: list[str]) -> DataFrame:
    return df.withColumns({name: F.col(struct_col)[name] for name in fields}).drop(
        struct_col
    )
