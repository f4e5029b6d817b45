"""Line-level parsing and validation of CSV exports.

Spark's CSV reader cannot account for every line. It silently drops blank lines, reads ``1,000`` as
a number, and fails the whole job on a line with thousands of commas. Instead, lines are read as
text and split with built-in functions, and each field is validated against the pattern for its
declared type. One invalid field rejects the whole line.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    LongType,
    StringType,
    TimestampType,
)

from girolake.functions import columns, literal, one_of
from girolake.sources.catalog import Source

QUARANTINE = "quarantine"
SKIPPED = "skipped"

# Matches a quoted field (with inner quotes doubled) or an unquoted field, plus its trailing comma.
_FIELD_PATTERN = literal(r'("(?:[^"]++|"")*+"|[^,]*+),')

_TYPE_PATTERNS = {
    DecimalType: r"[+-]?(\d+(\.\d*)?|\.\d+)",
    LongType: r"[+-]?\d+",
    BooleanType: r"(?i:true|false)",
    TimestampType: r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?([+-]\d\d(:?\d\d){0,2}|Z| UTC)",
}


def classify_lines(lines: DataFrame, sources: Sequence[Source]) -> DataFrame:
    """Parse and validate rows of ``file``, ``source``, ``line`` and ``line_no`` in one pass.

    ``line_no`` may be null for a line that is known not to be a header. The output column ``table``
    routes each line: valid lines go to their source's table with its typed columns populated,
    headers and empty lines to ``SKIPPED``, and the rest to ``QUARANTINE`` with the raw ``line``
    and a ``reject_reason``.
    """
    types = {
        field.name: field.dataType for source in sources for field in source.schema
    }
    parsed = (
        lines.select(*columns("*", fields=_split_fields_expr("line")))
        .select(
            *columns(
                "*",
                **{f"_{name}": _field_by_name_expr(name, sources) for name in types},
            )
        )
        .select(
            *columns(
                "*",
                **{
                    name: _cast_field_expr(f"_{name}", dtype)
                    for name, dtype in types.items()
                },
            )
        )
    )

    header_lines = _case_by_source(
        {s.name: s.header_lines for s in sources}, Source.header_lines
    )
    is_skipped = f"(line_no BETWEEN 1 AND {header_lines} OR nvl(line, '') = '')"
    field_count = _case_by_source(
        {source.name: len(source.schema) for source in sources}
    )
    reject_rules = {
        "unknown source": f"{one_of('source', (source.name for source in sources))} IS NOT TRUE",
        "wrong number of fields": f"size(fields) != {field_count}",
        "no id": "id IS NULL",
        **{
            f"{name} is no {dtype.simpleString()}": f"{name} IS NULL AND _{name} IS NOT NULL"
            for name, dtype in types.items()
            if not isinstance(dtype, StringType)
        },
    }
    reject_cases = " ".join(
        f"WHEN {rule} THEN '{reason}'" for reason, rule in reject_rules.items()
    )
    return parsed.select(
        *columns(
            *types,
            "file",
            "source",
            reject_reason=f"CASE WHEN {is_skipped} THEN NULL {reject_cases} END",
            line="if(reject_reason IS NULL, NULL, line)",
            table=f"if({is_skipped}, '{SKIPPED}', nvl2(reject_reason, '{QUARANTINE}', source))",
        )
    )


def _split_fields_expr(line_col: str) -> str:
    """Return SQL that splits a line into string fields, converting empty fields to null.

    Most lines have no quotes and use a plain split as a fast path.
    """
    unquoted = """replace(substr(field, 2, length(field) - 2), '""', '"')"""
    quote_aware_split = (
        f"transform(regexp_extract_all(concat({line_col}, ','), {_FIELD_PATTERN}),"
        f""" field -> if(startswith(field, '"') AND field LIKE '_%"', {unquoted}, field))"""
    )
    fields = f"""if(contains({line_col}, '"'), {quote_aware_split}, split({line_col}, ','))"""
    return f"transform({fields}, text -> if(octet_length(text) = 0, NULL, text))"


def _field_by_name_expr(name: str, sources: Sequence[Source]) -> str:
    """Return SQL that looks up a named field in ``fields``; null if the line's source lacks it."""
    indices = {
        s.name: s.schema.names.index(name) for s in sources if name in s.schema.names
    }
    return f"get(fields, {_case_by_source(indices)})"


def _cast_field_expr(raw_col: str, dtype: DataType) -> str:
    """Return SQL that casts a string field to its declared type, or to null if it is invalid."""
    if isinstance(dtype, StringType):
        return raw_col
    pattern = literal(f"^{_TYPE_PATTERNS[type(dtype)]}$")
    return f"if({raw_col} RLIKE {pattern}, try_cast({raw_col} AS {dtype.simpleString()}), NULL)"


def _case_by_source(values: Mapping[str, object], default: object = "NULL") -> str:
    cases = " ".join(f"WHEN '{name}' THEN {value}" for name, value in values.items())
    return f"CASE source {cases} ELSE {default} END"
