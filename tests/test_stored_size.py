"""Tests for the on-disk size of stored tables."""

from pathlib import Path

from girolake.lake.store import TableStore


def test_long_ids_are_compressed_on_disk(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    df = spark.range(5000, numPartitions=1).selectExpr("sha2(string(id), 256) AS id")
    routed = store.write_routed(
        "all", df.selectExpr("*", "'ids' AS table"), {"ids": df.schema}
    )

    for table in (store.write("ids", df), routed["ids"]):
        [file] = Path(*store.paths(table)).glob("*.parquet")
        assert file.stat().st_size < 0.7 * 5000 * 64
        assert store.read(table).collect() == df.collect()
