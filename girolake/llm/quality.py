"""An interpretable text quality classifier based on a sparse rule ensemble (RuleFit).

Follows Friedman and Popescu, "Predictive learning via rule ensembles" (2008). Shallow trees are
trained on text features, and each root-to-node path becomes a candidate rule. Lasso logistic
regression selects a small subset of the rules. These compile to a single column expression, so
scoring a corpus is a scan with no shuffle and no Python UDF.
"""

import math
import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from girolake.functions import columns, let, literal
from girolake.lake.scratch import checkpoint_to_parquet, temporary_copies
from girolake.llm.documents import with_struct_fields

MAX_EXAMPLES = 20_000


def _char_count_per_word(char_class: str) -> str:
    return f"length(regexp_replace(marks, {literal(f'[^{char_class}]+')}, '')) / n"


# Language-agnostic features of the `words` and `lines` of a text. `n` is the word count, at
# least 1, and `marks` is the text with whitespace and lowercase letters removed.
TEXT_FEATURES = {
    "log_words": "log1p(size(words))",
    "word_length": "length(content) / n",
    "words_per_line": "size(words) / size(lines)",
    "word_variety": "log1p(size(array_distinct(words))) / log1p(n)",
    "line_variety": "size(array_distinct(lines)) / size(lines)",
    "short_words": "size(filter(words, word -> length(word) <= 3)) / n",
    "stuttered_words": "size(filter(words, (word, place) -> word = get(words, place - 1))) / n",
    "capitals": _char_count_per_word(r"\p{Lu}"),
    "digits": _char_count_per_word(r"\p{N}"),
    "stops": _char_count_per_word(".,;:"),
    "exclamations": _char_count_per_word("!?"),
    "symbols": _char_count_per_word(r"\p{S}#%&*@_/\\{}\[\]"),
    "all_marks": "length(marks) / n",
}

_BRANCH_PATTERN = re.compile(
    r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


@dataclass(frozen=True, order=True)
class Condition:
    """A decision tree split condition, such as ``symbols <= 0.4``."""

    statistic: str
    comparison: str
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {self.comparison} {self.threshold!r}D"


type Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log odds of good quality are the intercept plus the matching rules' weights."""

    intercept: float
    weights: Mapping[Rule, float]

    def expression(self, text_expr: str = "text") -> str:
        """Return self-contained Spark SQL for the probability that a text is of good quality."""
        terms = (
            f"if({_rule_to_sql(rule)}, {weight!r}D, 0)"
            for rule, weight in self.weights.items()
        )
        summands = ", ".join([f"{self.intercept!r}D", *terms])
        log_odds = f"aggregate(array({summands}), 0D, (total, term) -> total + term)"
        return let(
            f"1 / (1 + exp(-{log_odds}))", measured=extract_text_features(text_expr)
        )


def extract_text_features(text_expr: str) -> str:
    """Build a SQL struct of ``TEXT_FEATURES`` for the full text, treating null as empty."""
    return let(
        f"struct({', '.join(f'{expr} AS {name}' for name, expr in TEXT_FEATURES.items())})",
        content=f"coalesce({text_expr}, '')",
        words=f"array_remove(split(content, {literal(r'\s+')}), '')",
        n="greatest(size(words), 1)",
        lines=f"split(content, {literal('\n')})",
        marks=f"regexp_replace(content, {literal(r'[a-z\s\p{Ll}\p{Lo}\p{M}]+')}, '')",
    )


@temporary_copies()
def fit_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    trees: int = 32,
    depth: int = 3,
    penalty: float = 0.002,
) -> RuleEnsemble:
    """Fit a rule ensemble to ``labels``, a table of ``doc_id`` and ``quality`` (1 good, 0 poor).

    Samples at most ``max_examples`` labelled documents by a hash of their id. Other label values
    and null ids are ignored, duplicate rows count once, and conflicting labels are both kept.
    If either class is missing, the model has no rules and predicts the smoothed positive rate.
    A higher lasso ``penalty`` selects fewer rules.
    """
    examples = checkpoint_to_parquet(
        _sample_training_examples(docs, labels, max_examples)
    )
    num_positive, num_negative = examples.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    rules = (
        _extract_tree_paths(examples, trees, depth)
        if num_positive and num_negative
        else []
    )
    if not rules:
        return RuleEnsemble(math.log((num_positive + 1) / (num_negative + 1)), {})

    lasso = LogisticRegression(
        regParam=penalty,
        elasticNetParam=1.0,
        standardization=False,
        maxIter=60,
        tol=1e-4,
    ).fit(_with_features(examples, [f"double({_rule_to_sql(rule)})" for rule in rules]))
    weights = zip(rules, lasso.coefficients.toArray().tolist(), strict=True)
    return RuleEnsemble(
        lasso.intercept, {rule: weight for rule, weight in weights if weight}
    )


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add ``score``, the predicted probability of good quality. Null text is scored as empty."""
    return with_struct_fields(docs, F.expr(f"struct({model.expression()} AS score)"))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
    distinct_labels = valid_labels.select(
        *columns("doc_id", label="double(quality)")
    ).distinct()
    sort_keys = columns("xxhash64(doc_id)", "label")
    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(distinct_labels.orderBy(sort_keys).limit(limit)), "doc_id"
    )
    examples = sampled_docs.select(
        *columns("doc_id", "label", measured=extract_text_features("text"))
    )
    return examples.distinct().orderBy(*sort_keys, "measured").limit(limit)


def _extract_tree_paths(examples: DataFrame, trees: int, depth: int) -> list[Rule]:
    """Fit a random forest and return the distinct paths from its roots to inner nodes and leaves."""
    feature_names = list(TEXT_FEATURES)
    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, maxBins=128, seed=0
    ).fit(_with_features(examples, [f"measured.{name}" for name in feature_names]))
    rules, path = set(), {}
    for indent, feature_index, comparison, threshold in _BRANCH_PATTERN.findall(
        forest.toDebugString
    ):
        path = {
            level: condition for level, condition in path.items() if level < len(indent)
        }
        path[len(indent)] = Condition(
            feature_names[int(feature_index)], comparison, float(threshold)
        )
        rules.add(tuple(sorted(path.values())))
    return sorted(rules)


def _with_features(examples: DataFrame, feature_exprs: list[str]) -> DataFrame:
    """Checkpoint feature vectors so training does not ship their expressions on every iteration."""
    vector = array_to_vector(F.expr(f"array({', '.join(feature_exprs)})"))
    return checkpoint_to_parquet(examples.select("label", vector.alias("features")))


def _rule_to_sql(rule: Rule) -> str:
    return " AND ".join(f"measured.{condition}" for condition in rule)
