"""Tests for language identification: held-out accuracy, reference size limits and edge cases."""

import pytest

from girolake.llm.language import (
    identify_language,
    filter_by_language_score,
    train_language_models,
)
from girolake.llm.queries import identified_languages, read_table
from tests.llm.corpus import (
    assert_conflicting_columns_unchanged,
    documents,
    with_conflicting_columns,
)
from tests.support import rows_by_key, records

ENGLISH = "The weather is fine today, and the children are playing in the garden behind the house."
GERMAN = "Das Wetter ist heute schön, und die Kinder spielen im Garten hinter dem Haus."
LABELLED = [
    (1, ENGLISH, "en"),
    (1, ENGLISH, "en"),
    (None, GERMAN, "de"),
    (3, "sans étiquette", None),
    (4, None, "fr"),
    (5, "1234", "es"),
]
UNSEEN = {
    "THE CHILDREN ARE IN THE HOUSE": "en",
    "die Kinder spielen heute": "de",
    "und das Wetter ist schön " * 40_000: "de",
    None: "und",
    "": "und",
    "12 + 34 = 46 …": "und",
}


@pytest.fixture(scope="module")
def languages(spark):
    return train_language_models(with_conflicting_columns(documents(spark, LABELLED)))


def test_held_out_accuracy_meets_threshold(spark, regular):
    labels = rows_by_key(read_table(spark, regular).select("doc_id", "lang"), "doc_id")
    rows = records(identified_languages(spark, regular))
    assert len(rows) == len(labels)
    assert all(0 <= row["score"] <= 1 for row in rows)
    correct = [
        row["lang_pred"] == labels[row["doc_id"]]["lang"]
        for row in rows
        if row["held_out"]
    ]
    assert sum(correct) / len(correct) >= 0.97


def test_trains_only_on_labelled_text_and_orders_by_frequency(languages):
    assert [language.name for language in languages] == ["en", "de"]


def test_reference_size_is_capped(spark):
    [language] = train_language_models(
        documents(spark, LABELLED[:1]), reference_bytes=20
    )
    assert language.reference_bytes == 20
    assert len(language.automaton.depth) <= 40


def test_identifies_language_of_edge_case_rows(spark, languages):
    docs = documents(spark, [(None, text) for text in UNSEEN] * 2).selectExpr(
        "*", "'old' score"
    )
    rows = records(identify_language(with_conflicting_columns(docs), languages))
    assert_conflicting_columns_unchanged(rows)
    assert [row["lang_pred"] for row in rows] == [*UNSEEN.values()] * 2
    assert all(
        r["score"] == 0 if r["lang_pred"] == "und" else r["score"] > 0.9 for r in rows
    )


def test_filters_out_texts_without_letters_or_in_unknown_script(spark, languages):
    rows = enumerate(
        [ENGLISH, "Погода сегодня хорошая, и дети играют в саду", "42", None]
    )
    docs = documents(spark, rows).selectExpr("*", "'old' AS score")
    assert records(filter_by_language_score(docs, languages)) == records(docs.limit(1))
    assert set(rows_by_key(filter_by_language_score(docs, []), "doc_id")) == {0, 1}


def test_handles_empty_input_and_empty_model_list(spark, languages):
    assert train_language_models(documents(spark, [])) == []
    assert identify_language(documents(spark, []), languages).count() == 0
    [row] = records(identify_language(documents(spark, [(1, ENGLISH)]), []))
    assert (row["lang_pred"], row["score"]) == ("und", 0)
