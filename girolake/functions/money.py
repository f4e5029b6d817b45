"""Expressions for monetary sums (exact decimals) and ratios (doubles)."""

TOTAL_TYPE = "DECIMAL(38, 2)"


def total(amount: str) -> str:
    """Sum the non-null amounts; null if there are none."""
    return f"CAST(sum({amount}) AS {TOTAL_TYPE})"


def total_or_zero(amount: str) -> str:
    """Sum the non-null amounts; 0 if there are none."""
    return f"CAST(coalesce(sum({amount}), 0) AS {TOTAL_TYPE})"


def total_where(condition: str, amount: str) -> str:
    """Sum like :func:`total`, counting rows that do not match ``condition`` as 0."""
    return total(f"if({condition}, {amount}, 0)")


def ratio(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning null on division by zero.

    Dividing high-precision decimals directly would keep only six decimal places.
    """
    return f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"
