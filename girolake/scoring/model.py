"""A logistic regression model fitted on aggregated examples and stored as a weights table."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from girolake.functions import columns, literal
from girolake.lake.scratch import checkpoint_to_parquet
from girolake.operators.reshape import constant_table, union_all
from girolake.scoring.tasks import ClassificationTask

INTERCEPT = "intercept"

# Clip log-odds so that probabilities never round to exactly 0 or 1.
_MAX_LOG_ODDS = 20

# Round weights so that they do not depend on floating-point summation order across Spark tasks.
_DECIMALS = 9

_WEIGHTS_SCHEMA = pa.schema(
    {"feature": "string", "value": "string", "weight": "double"}
)


def aggregate_examples(task: ClassificationTask, examples: DataFrame) -> DataFrame:
    """Count ``examples`` and ``positives`` per distinct feature combination in one pass.

    Training uses these checkpointed counts and never rescans the individual examples.
    """
    grouped = examples.groupBy(*task.categories, *task.numbers)
    count_exprs = columns(examples="count(*)", positives=f"count_if({task.label})")
    return checkpoint_to_parquet(grouped.agg(*count_exprs))


@dataclass(frozen=True)
class RiskModel:
    """A logistic risk model with weights on the log-odds scale.

    Attributes:
        numbers: The intercept and the weight of each numeric feature.
        categories: The names of the categorical features.
        effects: A ``weight`` per categorical ``feature`` and ``value``, for any cardinality.
    """

    numbers: Mapping[str, float]
    categories: Sequence[str]
    effects: DataFrame

    @classmethod
    def fit(cls, task: ClassificationTask, counts_df: DataFrame) -> "RiskModel":
        """Fit the model to the output of :func:`aggregate_examples`.

        One pseudo-count per class keeps the fit well defined for empty or single-class input.
        Categorical effects are estimated sequentially, each on the residual of the previous
        ones. Their sum is then a fixed offset in a regression on the numeric features.
        """
        schema = pa.schema({"examples": "int64", "positives": "int64"})
        pseudo_counts = constant_table(counts_df.sparkSession, schema, [(2, 1)])
        counts_df = counts_df.unionByName(
            pseudo_counts, allowMissingColumns=True
        ).fillna(0, list(task.numbers))
        num_examples, num_positives = counts_df.selectExpr(
            "sum(examples)", "sum(positives)"
        ).first()
        base_log_odds = math.log(num_positives / (num_examples - num_positives))

        counts_df = counts_df.withColumn("log_odds", F.lit(base_log_odds))
        effects = []
        for feature, prior_std in task.categories.items():
            effects.append(
                checkpoint_to_parquet(
                    _estimate_smoothed_effects(counts_df, feature, prior_std)
                )
            )
            counts_df = _add_effect(counts_df, feature, effects[-1])

        # Scale each feature by its prior standard deviation so that one L2 penalty suits all
        # weights. Spark applies the penalty relative to the summed variance of the examples.
        scaled_features = ", ".join(
            f"{name} * {prior_std}D" for name, prior_std in task.numbers.items()
        )
        features = array_to_vector(F.expr(f"array({scaled_features})"))
        training_df = checkpoint_to_parquet(
            counts_df.select(*columns("*", label="positives / examples"))
        )
        regression = GeneralizedLinearRegression(
            family="binomial",
            weightCol="examples",
            offsetCol="log_odds",
            regParam=num_examples / num_positives / (num_examples - num_positives),
            tol=1e-3,
        ).fit(training_df.withColumn("features", features))

        weights = regression.coefficients.toArray() * list(task.numbers.values())
        numeric_weights = dict(zip(task.numbers, weights.tolist(), strict=True))
        numeric_weights[INTERCEPT] = base_log_odds + regression.intercept
        rounded_weights = {
            name: round(weight, _DECIMALS) for name, weight in numeric_weights.items()
        }
        return cls(rounded_weights, list(task.categories), union_all(effects))

    @classmethod
    def from_table(cls, weights: DataFrame) -> "RiskModel":
        """Load a model from a weights table produced by :meth:`to_table`."""
        effects = weights.filter("value IS NOT NULL")
        numeric_weights = (
            weights.filter("value IS NULL").select("feature", "weight").collect()
        )
        categorical_features = [
            row.feature for row in effects.select("feature").distinct().collect()
        ]
        return cls(dict(numeric_weights), categorical_features, effects)

    def to_table(self) -> DataFrame:
        """Return one ``weight`` row per ``feature`` and ``value`` (null for numeric features)."""
        rows = ((name, None, weight) for name, weight in self.numbers.items())
        return self.effects.union(
            constant_table(self.effects.sparkSession, _WEIGHTS_SCHEMA, rows)
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``log_odds`` and a ``probability`` that lies strictly between 0 and 1."""
        terms = (
            f"{weight}D * {1 if name == INTERCEPT else name}"
            for name, weight in sorted(self.numbers.items())
        )
        scored_df = df.select(*columns("*", log_odds=" + ".join(terms)))
        for feature in sorted(self.categories):
            scored_df = _add_effect(scored_df, feature, self.effects)
        return scored_df.select(*columns("*", probability=_sigmoid_expr("log_odds")))

    def odds_ratio(self, feature: str) -> float:
        """Return the odds ratio for a one-unit increase in a numeric feature."""
        return math.exp(self.numbers[feature])


def _estimate_smoothed_effects(
    counts_df: DataFrame, feature: str, prior_std: float
) -> DataFrame:
    """Estimate each category's log odds ratio relative to the current ``log_odds`` prediction.

    Pseudo-counts at the expected rate shrink the effects of rare categories toward zero. They
    are sized to match a prior with standard deviation ``prior_std``.
    """
    category_stats = counts_df.groupBy(*columns(value=feature)).agg(
        *columns(
            yes="sum(positives)",
            no="sum(examples - positives)",
            odds=f"sum(examples * {_sigmoid_expr('log_odds')}) / sum(examples * {_sigmoid_expr('-log_odds')})",
        )
    )
    smoothed_odds = f"(yes + (1 + odds) / {prior_std**2}D) / (no + (1 + 1 / odds) / {prior_std**2}D)"
    return category_stats.filter("value IS NOT NULL").select(
        *columns(feature=literal(feature)),
        *columns("value", weight=f"round(ln({smoothed_odds} / odds), {_DECIMALS})"),
    )


def _add_effect(df: DataFrame, feature: str, effects: DataFrame) -> DataFrame:
    """Add each row's category weight to ``log_odds``. Null and unseen categories contribute 0."""
    feature_weights = effects.filter(f"feature = {literal(feature)}").selectExpr(
        f"value AS {feature}", "weight"
    )
    joined_df = df.join(feature_weights, feature, "left")
    return joined_df.withColumn("log_odds", F.expr("log_odds + nvl(weight, 0)")).drop(
        "weight"
    )


def _sigmoid_expr(log_odds: str) -> str:
    return f"(1 / (1 + exp(-least(greatest({log_odds}, -{_MAX_LOG_ODDS}), {_MAX_LOG_ODDS}))))"
