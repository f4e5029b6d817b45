"""Skew detection: find hot keys, which have too many rows for one task.

The results are only used to choose between equivalent plans, so estimates are sufficient.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKEW_THRESHOLD_SETTING = "spark.girolake.crowdedGroupRows"
SKEW_THRESHOLD_DEFAULT = 100_000
MAX_LISTED_GROUPS = 10_000

# Group sizes are estimated from a sample expected to hold at least this many rows per hot key.
_SAMPLED_ROWS_PER_HOT_KEY = 100

# Spark's xxhash64 returns its seed for null input.
_NULL_HASH = 42


@dataclass(frozen=True)
class Crowds:
    """The hot keys of a table, each sized by the number of tasks its rows would fill.

    Attributes:
        listed: Estimated task counts of the largest hot keys, by key hash.
        unlisted_tasks: Upper bound on the task count of any hot key truncated from ``listed``;
            0 if the list is complete.
    """

    listed: Mapping[int, float]
    unlisted_tasks: float = 0.0

    def __bool__(self) -> bool:
        return bool(self.listed)

    def include(self, key: str) -> str:
        """Return a SQL predicate that checks whether ``key`` is a listed hot key."""
        return f"xxhash64({key}) IN ({', '.join(f'{key_hash}L' for key_hash in self.listed)})"

    def without_null(self) -> "Crowds":
        """Return a copy that excludes the null key."""
        listed = {
            key_hash: tasks
            for key_hash, tasks in self.listed.items()
            if key_hash != _NULL_HASH
        }
        return Crowds(listed, self.unlisted_tasks)


_hot_key_cache: WeakKeyDictionary[DataFrame, dict[tuple[str, int], Crowds]] = (
    WeakKeyDictionary()
)
_skew_detection_enabled = ContextVar("is_searching", default=True)


def find_hot_keys(rows: DataFrame, key: str) -> Crowds:
    """Eagerly detect hot keys by scanning the key column and shuffling only a sample.

    The result is cached for the lifetime of ``rows``.
    """
    if not _skew_detection_enabled.get():
        return Crowds({})
    limit = int(
        rows.sparkSession.conf.get(SKEW_THRESHOLD_SETTING, str(SKEW_THRESHOLD_DEFAULT))
    )
    cache = _hot_key_cache.setdefault(rows, {})
    if (key, limit) not in cache:
        cache[key, limit] = _sample_crowds(rows, key, limit)
    return cache[key, limit]


def precompute_hot_keys(rows: DataFrame, keys: Sequence[str]) -> None:
    """Detect hot keys in several columns with one scan and cache them for :func:`find_hot_keys`.

    If they exceed ``MAX_LISTED_GROUPS`` in total, nothing is cached and each column is scanned
    separately on demand.
    """
    if not _skew_detection_enabled.get():
        return
    limit = int(
        rows.sparkSession.conf.get(SKEW_THRESHOLD_SETTING, str(SKEW_THRESHOLD_DEFAULT))
    )
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / limit)
    hashes = F.posexplode(F.array(*map(F.xxhash64, keys))).alias("place", "hash")
    sample = rows.select(*keys).sample(fraction, seed=0).select(hashes)
    sizes = sample.groupBy("place", "hash").agg(
        F.expr(f"count(*) / {limit * fraction}D AS tasks")
    )
    top_groups = (
        sizes.filter("tasks > 1").orderBy(F.desc("tasks")).take(MAX_LISTED_GROUPS + 1)
    )
    if len(top_groups) <= MAX_LISTED_GROUPS:
        for key_index, key in enumerate(keys):
            listed = {
                group.hash: group.tasks
                for group in top_groups
                if group.place == key_index
            }
            _hot_key_cache.setdefault(rows, {})[key, limit] = Crowds(listed)


@contextmanager
def assuming_no_crowds() -> Iterator[None]:
    """Temporarily disable skew detection, for plans that never run or whose skew Spark handles."""
    token = _skew_detection_enabled.set(False)
    try:
        yield
    finally:
        _skew_detection_enabled.reset(token)


def _sample_crowds(rows: DataFrame, key: str, limit: int) -> Crowds:
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / limit)
    sample = rows.selectExpr(f"xxhash64({key}) AS hash").sample(fraction, seed=0)
    sizes = sample.groupBy("hash").agg(
        F.expr(f"count(*) / {limit * fraction}D AS tasks")
    )
    top_groups = (
        sizes.filter("tasks > 1").orderBy(F.desc("tasks")).take(MAX_LISTED_GROUPS + 1)
    )
    unlisted_tasks = (
        top_groups.pop().tasks if len(top_groups) > MAX_LISTED_GROUPS else 0.0
    )
    return Crowds(dict(top_groups), unlisted_tasks)
