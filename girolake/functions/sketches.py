"""Approximate distinct counts in fixed memory, using mergeable HyperLogLog sketches."""

# 2^14 registers: 16 KB per sketch and a standard error of 0.8%.
_REGISTER_BITS = 14


def distinct_sketch(value: str) -> str:
    """Aggregate non-null values into a sketch. Hashing supports any type and empty strings."""
    return f"hll_sketch_agg(if({value} IS NULL, NULL, xxhash64({value})), {_REGISTER_BITS})"


def estimate_distinct_count(sketch: str) -> str:
    """Estimate the number of distinct values in a sketch; 0 if the sketch is null."""
    return f"coalesce(hll_sketch_estimate({sketch}), 0)"
