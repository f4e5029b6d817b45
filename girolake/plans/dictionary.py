"""Data dictionary of a built warehouse, generated from its stored tables."""

from pyspark.sql import DataFrame, SparkSession

from girolake.functions import columns, literal
from girolake.lake.store import TableStore
from girolake.models.lineage import MODELS, TABLES
from girolake.operators.reshape import union_all
from girolake.quality.suite import FOREIGN_KEYS

DICTIONARY = "data_dictionary"


def publish_dictionary(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Publish and return the data dictionary, with one row per table and column.

    Each row holds the data type, key flag, foreign key target, row and null counts, and column
    description. ``table_description`` states the grain of the table.
    """
    store = TableStore(spark, warehouse_dir)
    table_names = [name for name in TABLES if name in store]
    if not table_names:
        raise ValueError(f"{warehouse_dir} holds no built tables")
    dictionary_df = union_all(_entries(store, name) for name in table_names)
    store.publish(store.write(DICTIONARY, dictionary_df.hint("rebalance")))
    return store.read(DICTIONARY)


def _entries(store: TableStore, table_name: str) -> DataFrame:
    """Build the dictionary entries for one table, computing all counts in a single scan."""
    df = store.read(table_name)
    foreign_keys = FOREIGN_KEYS.get(table_name, {})
    entry_exprs = (
        f"struct('{table_name}' AS model, '{field.name}' AS column_name,"
        f" '{field.dataType.simpleString()}' AS data_type,"
        f" {field.name in MODELS[table_name].key} AS is_key,"
        f" string({literal(foreign_keys.get(field.name))}) AS parent_model,"
        f" count(*) AS row_count, count(*) - count({field.name}) AS null_count,"
        f" {literal(field.metadata['comment'])} AS description)"
        for field in df.schema
    )
    grain = literal(store.tables[table_name].properties["description"])
    stats_df = df.agg(*columns(entries=f"array({', '.join(entry_exprs)})"))
    return stats_df.selectExpr("inline(entries)", f"{grain} AS table_description")
