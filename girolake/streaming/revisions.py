"""Convert a stream of record versions into a changelog of inserts and retractions."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from girolake.functions import columns, literal
from girolake.operators.versions import version_string_expr
from girolake.sources.catalog import Source


def build_changelog_stream(
    versions_df: DataFrame, source: Source, **value_exprs: str
) -> DataFrame:
    """Emit ``value_exprs`` for each record's latest version with ``sign`` 1, and -1 once superseded.

    Spark's state store keeps one entry per id, and a batch reads only the entries for its own ids.
    Stale and duplicate versions produce no output. The stream requires the ``update`` output mode.

    The state is a built-in aggregate, which avoids a Python call per id. Aggregates do not expose
    their previous value, so each entry collects the versions received in every batch and grows
    with each batch that contains its id.
    """

    # Nested so that it is serialised with the task and executors do not need this package.
    # Deduplicating before the shuffle prevents skew from ids with very many versions.
    def deduplicate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.sort_values("version").drop_duplicates("id", keep="last")

    # Encode each version as its sort key and a JSON payload, separated by a tab.
    payload_expr = f"struct({', '.join(f'{expr} AS {name}' for name, expr in value_exprs.items())})"
    version_expr = f"concat({version_string_expr(versions_df, ['id'], source.recency)}, '\\t', to_json({payload_expr}))"
    # In a streaming query this is the batch timestamp, which is stable when a batch is replayed.
    batch_timestamp = "current_timestamp()"
    changes_df = (
        versions_df.select(*columns("id", version=version_expr))
        .mapInPandas(deduplicate_batches, "id string, version string")
        .select(*columns("*", batch=batch_timestamp))
        .groupBy("id")
        .agg(*columns(deliveries="collect_set(struct(version, batch))"))
        .select(*columns("deliveries", this_batch=batch_timestamp))
        .select(
            *columns(
                before="array_max(filter(deliveries, each -> each.batch != this_batch).version)",
                after="array_max(deliveries.version)",
            )
        )
        .where("NOT before <=> after")
    )
    schema = literal(versions_df.select(*columns(**value_exprs)).schema.toDDL())
    parsed_payload = f"from_json(substring_index(version, '\\t', -1), {schema})"
    return (
        changes_df.selectExpr("stack(2, -1, before, 1, after) AS (sign, version)")
        .where("version IS NOT NULL")
        .selectExpr("sign", f"inline(array({parsed_payload}))")
    )
