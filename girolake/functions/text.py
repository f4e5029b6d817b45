"""Expressions for cleaning codes and building natural and surrogate keys."""

UNKNOWN = "UNKNOWN"


def or_unknown(code: str) -> str:
    """Replace a null ``code`` with UNKNOWN."""
    return f"coalesce({code}, '{UNKNOWN}')"


def strip(text: str) -> str:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes plain spaces."""
    return rf"regexp_replace({text}, r'(?U)\A\s+|\s+\z', '')"


def natural_key(*key_cols: str) -> str:
    """Concatenate the key columns into a non-null composite key."""
    parts = ", ".join(f"coalesce({col}, '_null_')" for col in key_cols)
    return f"concat_ws('|', {parts})"


def surrogate_key(*key_cols: str) -> str:
    """Hash the natural key deterministically, so fact tables need no dimension lookup."""
    return f"md5({natural_key(*key_cols)})"
