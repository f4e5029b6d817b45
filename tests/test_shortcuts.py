"""Tests that shuffle-avoiding build optimizations return the same rows as the model definitions."""

import pytest

from girolake.models.lineage import MODELS
from girolake.operators import repeats
from girolake.operators.skew import SKEW_THRESHOLD_SETTING
from girolake.session import settings
from girolake.warehouse import Warehouse
from tests.made_up import write_extracts
from tests.support import assert_tables_equal


@pytest.mark.parametrize(
    ("words", "fewest_alone"), [(repeats.BITMAP_WORDS, 900), (1, 100)]
)
def test_split_never_classifies_duplicate_keys_as_unique(
    spark, monkeypatch, words, fewest_alone
):
    monkeypatch.setattr(repeats, "BITMAP_WORDS", words)
    df = spark.range(1000).selectExpr(
        "id", "if(id < 100, nullif(id % 50, 0), id) AS key"
    )
    splits = repeats.split_by_duplicate_keys(df, "key")
    unique_ids, possible_duplicate_ids = (
        [row.id for row in split.collect()] for split in splits
    )
    assert sorted(unique_ids + possible_duplicate_ids) == list(range(1000))
    assert min(unique_ids) >= 100
    assert len(unique_ids) >= fewest_alone


@pytest.mark.parametrize(
    "name", [name for name, model in MODELS.items() if model.shortcut]
)
def test_optimized_build_matches_model_definition(spark, hostile, name):
    warehouse = Warehouse.open(spark, hostile)
    model = MODELS[name]
    with settings(spark, {SKEW_THRESHOLD_SETTING: "20"}):
        result_df = model.shortcut(
            *(warehouse[table] for table in model.shortcut_inputs)
        )
    assert_tables_equal(result_df, warehouse[name])
