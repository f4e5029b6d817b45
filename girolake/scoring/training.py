"""Model training, scoring and evaluation with a time-based train/test split."""

from collections.abc import Mapping
from datetime import date
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from girolake.functions import columns, ratio, start_of
from girolake.lake.scratch import checkpoint_to_parquet, temporary_copies
from girolake.lake.store import TableStore
from girolake.operators.reshape import constant_table, explode_groupings, union_all
from girolake.scoring.model import RiskModel, aggregate_examples
from girolake.scoring.tasks import ClassificationTask
from girolake.session import run_concurrently
from girolake.warehouse import Warehouse

SCORES = "scores"
REPORT = "report"
WEIGHTS = "weights"
DEFAULT_CUTOFF = date(2026, 7, 1)


@temporary_copies()
def train(
    task: ClassificationTask,
    warehouse: Warehouse,
    output_folder: str,
    cutoff: date = DEFAULT_CUTOFF,
) -> TableStore:
    """Fit on the examples before the UTC day ``cutoff`` and score those from that day on.

    Writes the model's ``weights``, the ``scores``, and a ``report`` with log loss and ROC AUC
    for the model and its baselines, plus the odds ratio of each numeric feature.
    """
    spark = warehouse.spark
    examples = checkpoint_to_parquet(
        task.examples(warehouse).filter(f"{task.label} IS NOT NULL")
    )
    is_train = f"created_at < {start_of(cutoff)}"
    train_counts = aggregate_examples(task, examples.filter(is_train))
    model = RiskModel.fit(task, train_counts)

    scored = model.score(examples.filter(f"NOT {is_train}"))
    odds_ratios = [
        (f"odds_ratio_{name}", model.odds_ratio(name)) for name in task.numbers
    ]
    report = union_all(
        [
            _compute_log_losses(task, scored, train_counts),
            _compute_auc(
                scored,
                task.label,
                {
                    "auc": "round(log_odds, 4)",
                    "auc_by_amount": "double(nvl(amount_usd, 0))",
                },
            ),
            constant_table(
                spark, pa.schema({"figure": "string", "value": "double"}), odds_ratios
            ),
        ]
    )

    store = TableStore(spark, output_folder)
    scores = scored.select(*task.identity, task.label, "probability")
    outputs = {WEIGHTS: model.to_table(), SCORES: scores, REPORT: report}
    written = run_concurrently(
        spark, [partial(store.write, *output) for output in outputs.items()]
    )
    store.publish(*written, cutoff=cutoff.isoformat())
    return store


def load_model(store: TableStore) -> RiskModel:
    """Load the most recently trained model for scoring new records."""
    return RiskModel.from_table(store.read(WEIGHTS))


def _compute_log_losses(
    task: ClassificationTask, scored: DataFrame, train_counts: DataFrame
) -> DataFrame:
    """Compute mean log loss for the model and the baseline (training positive rate per group)."""
    label = task.label
    group_cols = task.baseline_by
    alpha = task.baseline_smoothing
    train_df = train_counts.select(
        *columns(*group_cols, seen="examples", seen_yes="positives")
    )
    test_df = scored.select(
        *columns(
            *group_cols, label, loss=f"-ln(if({label}, probability, 1 - probability))"
        )
    )
    group_stats = (
        train_df.unionByName(test_df, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            *columns(
                rate=ratio(
                    f"nvl(sum(seen_yes), 0) + {alpha}",
                    f"nvl(sum(seen), 0) + {2 * alpha}",
                ),
                yes=f"count_if({label})",
                no=f"count_if(NOT {label})",
                loss="sum(loss)",
            )
        )
    )
    metrics = {
        "log_loss": ratio("sum(loss)", "sum(yes + no)"),
        "baseline_log_loss": ratio(
            "-sum(yes * ln(rate) + no * ln(1 - rate))", "sum(yes + no)"
        ),
    }
    return group_stats.agg(*columns(**metrics)).unpivot(
        [], list(metrics), "figure", "value"
    )


def _compute_auc(
    scored: DataFrame, label: str, score_exprs: Mapping[str, str]
) -> DataFrame:
    """Compute ROC AUC for each score expression, counting tied positive/negative pairs as half.

    Uses a histogram of the scores, whose size depends only on their resolution.
    """
    histogram = (
        explode_groupings(scored, "figure", "score", score_exprs)
        .groupBy("figure", "score")
        .agg(
            *columns(
                yes=f"double(count_if({label}))", no=f"double(count_if(NOT {label}))"
            )
        )
    )
    negatives_below = "sum(no) OVER (PARTITION BY figure ORDER BY score) - no / 2"
    return (
        histogram.select(*columns("*", beaten=negatives_below))
        .groupBy("figure")
        .agg(*columns(value=ratio("sum(yes * beaten)", "sum(yes) * sum(no)")))
    )
