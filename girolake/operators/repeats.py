"""Duplicate key detection that lets rows with unique keys skip a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from girolake.functions import columns

# Maximum number of 64-bit words in the bitmap, regardless of table size.
BITMAP_WORDS = 2**19


def split_by_duplicate_keys(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those with a guaranteed unique ``key`` and possible duplicates.

    Null is treated as a regular key. Only key hashes are shuffled, and duplicate hashes are marked
    in a broadcast bitmap. All rows with the same key go to the same output, so false positives from
    a saturated bitmap only make the second output larger. ``rows`` is scanned three times and
    should be read directly from files.
    """
    word = f"pmod(shiftright(_hash, 6), {BITMAP_WORDS})"
    mask = "shiftleft(1L, int(_hash & 63))"
    hashed_df = rows.select(*columns("*", _hash=f"xxhash64({key})"))
    duplicate_hashes = hashed_df.groupBy("_hash").count().filter("count > 1")
    bitmap = duplicate_hashes.groupBy(*columns(_word=word)).agg(
        *columns(_bits=f"bit_or({mask})")
    )
    joined_df = hashed_df.join(F.broadcast(bitmap), F.expr(f"{word} = _word"), "left")
    is_unique = F.expr(f"coalesce(_bits & {mask}, 0) = 0")
    return joined_df.filter(is_unique).select(rows.columns), joined_df.filter(
        ~is_unique
    ).select(rows.columns)
