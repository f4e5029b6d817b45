"""Tests for the rule ensemble: held-out accuracy, compiled scoring expressions and edge cases."""

import math
import random

import pytest

from girolake.llm.quality import (
    Condition,
    RuleEnsemble,
    fit_rules,
    score_quality,
    extract_text_features,
)
from girolake.llm.queries import quality_scores, read_table
from tests.llm.corpus import (
    assert_conflicting_columns_unchanged,
    documents,
    random_words,
    with_conflicting_columns,
)
from tests.support import rows_by_key, get_physical_plan, records


def make_labels(spark, rows):
    return spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(str, rows))} AS given(doc_id, quality)"
    )


def test_held_out_recall_is_high_for_both_classes(spark, regular):
    scores = quality_scores(spark, regular)
    assert not any(
        operator in get_physical_plan(scores) for operator in ("Exchange", "Python")
    )
    labels = rows_by_key(read_table(spark, regular, "labels"), "doc_id")
    held_out = [
        row for row in records(scores) if row["held_out"] and row["doc_id"] in labels
    ]
    for label in (0, 1):
        predicted = [
            r["predicted"] for r in held_out if labels[r["doc_id"]]["quality"] == label
        ]
        assert predicted.count(label) / len(predicted) >= 0.9


def test_text_features_match_known_values(spark):
    docs = documents(spark, [(1, "Go go go, now!\nGo 42 #é é é")])
    [row] = records(docs.selectExpr(f"inline(array({extract_text_features('text')}))"))
    assert row["log_words"] == pytest.approx(math.log(10))
    assert row["word_variety"] == pytest.approx(math.log(8) / math.log(10))
    rate_cols = (
        "short_words",
        "stuttered_words",
        "capitals",
        "digits",
        "exclamations",
        "symbols",
    )
    assert [round(row[name] * 9) for name in rate_cols] == [8, 1, 2, 2, 1, 1]


def test_rule_applies_only_when_all_conditions_match(spark):
    rule = (Condition("digits", ">", 0.5), Condition("log_words", "<=", 1.2))
    docs = documents(spark, enumerate(["12 34", "12 34 56", "ab cd", None]))
    scored = rows_by_key(score_quality(docs, RuleEnsemble(-1.0, {rule: 3.0})), "doc_id")
    probabilities = [1 / (1 + math.exp(-log_odds)) for log_odds in (2, -1, -1, -1)]
    assert [scored[n]["score"] for n in range(4)] == pytest.approx(probabilities)


def test_small_ensemble_separates_classes_despite_dirty_rows_and_labels(spark):
    rng = random.Random(1)
    good_rows = [(n, " ".join(random_words(rng, 30 + n))) for n in range(30)]
    spam_rows = [(n, "buy!! " * n) for n in range(30, 60)]
    edge_cases = [
        (60, None),
        (61, ""),
        (None, "no id"),
        good_rows[0],
        (62, "spam!! " * 100_000),
    ]
    docs = with_conflicting_columns(
        documents(spark, good_rows + spam_rows + edge_cases)
    )
    labels = [
        *((n, int(n < 30)) for n in range(60)),
        (0, 1),
        "(60, NULL)",
        "(NULL, 1)",
        (61, 7),
    ]

    model = fit_rules(docs, make_labels(spark, labels), max_examples=50, trees=4)
    scored = records(score_quality(docs, model))

    assert 0 < len(model.weights) <= 12
    assert len(scored) == 65
    assert_conflicting_columns_unchanged(scored)
    score_by_id = {row["doc_id"]: row["score"] for row in scored}
    assert all((score_by_id[n] > 0.5) == (n < 30) for n in (*range(60), 62))
    assert 0 < score_by_id[60] == score_by_id[61] < 1


@pytest.mark.parametrize(("rows", "odds"), [([], 1), ([(1, "one"), (2, "two")], 3)])
def test_model_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, rows, odds):
    docs = documents(spark, rows)
    model = fit_rules(docs, make_labels(spark, [(1, 1), (2, 1)]))
    assert model == RuleEnsemble(math.log(odds), {})
    assert score_quality(docs, model).count() == len(rows)
