"""Tests for line deduplication: reference SQL, edge cases and the lifecycle of stored runs."""

from girolake.llm.lines import SeenLines, deduplicate_lines
from girolake.llm.queries import deduplicated_lines
from tests.llm.corpus import (
    assert_conflicting_columns_unchanged,
    documents,
    with_conflicting_columns,
)
from tests.support import (
    assert_tables_equal,
    expected_result,
    rows_by_key,
    get_physical_plan,
    records,
)


def test_deduplicated_lines_match_reference_sql(spark, regular):
    assert_tables_equal(
        deduplicated_lines(spark, regular),
        expected_result(regular, "deduplicated_lines"),
    )


def test_deduplicates_lines_in_edge_case_rows(spark):
    long_text = "\n".join(f"line number {n}" for n in range(30_000))
    cases = [
        (
            5,
            "\tCOMMON line!\r\nshort\nits very own line\n",
            "short\nits very own line\n",
        ),
        (-1, "common line!\nshort\nCommon Line!", "common line!\nshort\nCommon Line!"),
        (6, "common line!\ncommon line!", ""),
        (6, "common line!\ncommon line!", ""),
        (7, "éééééééééé\nééééééééé", "éééééééééé\nééééééééé"),
        (7, "éééééééééé", "éééééééééé"),
        (8, "éééééééééé\nééééééééé\nÉÉÉÉÉÉÉÉÉÉ", "ééééééééé\nÉÉÉÉÉÉÉÉÉÉ"),
        (None, "its very own line\nnameless line", "nameless line"),
        (9, None, None),
        (10, "", ""),
        (11, long_text, long_text),
        (12, f"first\n{long_text}\nlast", "first\nlast"),
    ]
    docs = with_conflicting_columns(documents(spark, cases)).selectExpr(
        "*", "'old' AS n_lines"
    )
    rows = records(
        deduplicate_lines(docs.withColumnRenamed("lang", "wanted"), batches=2)
    )

    assert len(rows) == len(cases)
    assert all(row["text"] == row["wanted"] for row in rows)
    assert_conflicting_columns_unchanged(rows)
    line_stats = {row["doc_id"]: (row["n_lines"], row["dropped_lines"]) for row in rows}
    assert [line_stats[n] for n in (5, 6, 9, 10)] == [
        (4, [0]),
        (2, [0, 1]),
        (1, []),
        (1, []),
    ]


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(documents(spark, [])).count() == 0


def test_runs_support_compaction_reopening_and_idempotent_replay(spark, tmp_path):
    def process_batch(batch_id: int) -> dict:
        text = "\n".join(f"line of batch {n}" for n in range(batch_id + 1))
        docs = documents(spark, [(100 - batch_id, text), (200, text)])
        result = SeenLines(spark, str(tmp_path), runs_per_level=2).deduplicate(
            docs, batch_id
        )
        return {
            doc_id: row["text"] for doc_id, row in rows_by_key(result, "doc_id").items()
        }

    for batch_id in (0, 1, 2, 3, 4, 1):
        assert process_batch(batch_id) == {
            100 - batch_id: f"line of batch {batch_id}",
            200: "",
        }

    seen_lines = SeenLines(spark, str(tmp_path), runs_per_level=2)
    assert sorted(run.count() for run in seen_lines.runs()) == [1, 4]
    plan = get_physical_plan(
        seen_lines.unseen(
            spark.range(9).selectExpr("binary('x' || id) line_hash", "id doc")
        )
    )
    assert plan.count("SortMergeJoin") == plan.count("Bucketed: true") == 2
    assert "Exchange" not in plan.partition("Range")[2]
