"""Resample the sources of a corpus to match target mixture weights.

Each source gets a word budget. Its documents are repeated for as many full epochs as fit, and the
remainder is filled by weighted sampling without replacement, following Efraimidis and Spirakis:
each document draws an exponential key divided by its quality, and the lowest keys are selected first.

Only sizes and keys are sorted. Prefix sums are computed over range partitions, so a source that
holds most of the corpus is no slower to process than many small ones.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from girolake.functions import columns, let, literal
from girolake.lake.scratch import checkpoint_to_parquet
from girolake.llm.documents import (
    DOC_ID_EXPR,
    DOC_KEY,
    TEXT_HASH,
    WHITESPACE,
    join_on_doc_key,
    make_temp_column_prefix,
    whole_row_hash,
)
from girolake.operators.versions import greatest
from girolake.operators.windows import (
    ROW_NUMBER,
    WindowFrame,
    Running,
    with_running_aggregates_by_range,
)

# Herdan's lexical diversity: close to 1 for prose of any length, and low for repetitive text.
LEXICAL_DIVERSITY = "try_divide(log1p(size(array_distinct(words))), log1p(size(words)))"


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: float = 3.0,
    quality: str = LEXICAL_DIVERSITY,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document in the mix; ``docs`` needs a ``source`` column.

    Args:
        weights: A ``weight`` per ``source``; null is a valid source. Rows for the same source are
            summed, and a source without a positive weight contributes no documents.
        budget_share: The word budget of the mix, as a fraction of the corpus word count.
        max_epochs: Caps each target at this multiple of its source's size. The excess is
            redistributed to the other sources by weight.
        quality: SQL expression over the columns of ``docs`` and the array ``words``. Documents
            whose quality is null or not positive are sampled last.

    Returns:
        One row per document: ``doc_id``, ``source``, its ``size`` in words (0 for a null text),
        the ``source_size`` and ``target`` of its source, and its number of ``copies``. Documents
        are never split, so a source misses its target by at most half a document. Ties are
        broken by id, and the plan is deterministic for the same rows and seed.
    """
    sampling_keys = checkpoint_to_parquet(_compute_sampling_keys(docs, quality, seed))
    targets = checkpoint_to_parquet(
        _compute_source_targets(sampling_keys, weights, budget_share, max_epochs)
    )
    prefix_sum = {"through": Running("sum", "size")}
    ranked = with_running_aggregates_by_range(
        sampling_keys, ["draw", *DOC_KEY], prefix_sum, keys=["source"]
    )
    plan = _join_on_source(ranked, targets).select(
        *columns(*DOC_KEY, "doc_id", "source", "size", "source_size", "target"),
        *columns(
            epochs="coalesce(floor(try_divide(target, source_size)), 0)",
            copies="int(epochs) + int(epochs * source_size + through - size / 2 < target)",
        ),
    )
    return plan.drop("epochs")


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document's row, unchanged, by its number of ``copies`` in ``plan``."""
    copy_col = make_temp_column_prefix(docs)
    selected = plan.filter("copies > 0").selectExpr(
        *DOC_KEY, f"sequence(1, copies) AS {copy_col}"
    )
    return (
        join_on_doc_key(docs, selected, drop_repeats=True)
        .withColumn(copy_col, F.explode(copy_col))
        .drop(copy_col)
    )


def assign_weights_round_robin(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, ordered by name with nulls last."""
    sources = docs.select("source").distinct()
    ranked = with_running_aggregates_by_range(
        sources, ["source IS NULL", "source"], {"place": ROW_NUMBER}
    )
    weight_array = f"array({', '.join(f'{weight}D' for weight in weights)})"
    return ranked.select(
        *columns("source", weight=f"{weight_array}[int((place - 1) % {len(weights)})]")
    )


def _compute_sampling_keys(docs: DataFrame, quality: str, seed: int) -> DataFrame:
    """Compute each document's ``size`` and sampling key (``draw``)."""
    metrics = let(
        f"struct(bigint(size(words)) AS size, nanvl(double({quality}), 0) AS quality)",
        words=f"array_remove(split(coalesce(text, ''), {literal(f'[{WHITESPACE}]+')}), '')",
    )
    scored = docs.select(
        *columns(
            "doc_id",
            "source",
            doc=DOC_ID_EXPR,
            text_hash=TEXT_HASH,
            row_hash=whole_row_hash(docs),
        ),
        F.expr(f"inline(array({metrics}))"),
    )
    uniform = (
        f"(shiftrightunsigned(xxhash64({seed}L, doc, text_hash), 11) + 1) / {2**53}"
    )
    sampling_key = f"if(quality > 0, -ln({uniform}) / quality, double('inf'))"
    return greatest(scored, DOC_KEY, ["row_hash"]).select(
        *columns(*DOC_KEY, "doc_id", "source", "size", draw=sampling_key)
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's ``source_size`` and allocate its ``target`` by water-filling.

    Sources reach their caps in order of cap-to-weight ratio. For each source, assume that all
    earlier ones are capped and that it shares the remaining budget with the later ones. The highest
    resulting level, in words per unit weight, is where iteratively redistributing the excess converges.
    """
    source_sizes = doc_sizes.groupBy("source").agg(*columns(source_size="sum(size)"))
    positive_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(*columns(weight="sum(weight)"))
    )
    sources = _join_on_source(source_sizes, positive_weights).select(
        *columns("source", "source_size", cap=f"source_size * {max_epochs}D"),
        *columns(weight="coalesce(double(weight), 0)"),
    )
    aggregates = {
        "all_words": Running("sum", "source_size", WindowFrame.ALL),
        "all_weight": Running("sum", "weight", WindowFrame.ALL),
        "capped_words": Running("sum", "cap", WindowFrame.BEFORE),
        "capped_weight": Running("sum", "weight", WindowFrame.BEFORE),
    }
    running_totals = with_running_aggregates_by_range(
        sources, ["weight = 0", "try_divide(cap, weight)", "source"], aggregates
    )
    remaining_budget = f"all_words * {budget_share}D - coalesce(capped_words, 0)"
    level_expr = (
        f"try_divide({remaining_budget}, all_weight - coalesce(capped_weight, 0))"
    )
    [words_per_weight] = (
        running_totals.filter("weight > 0")
        .selectExpr(f"coalesce(max({level_expr}), 0)")
        .first()
    )
    return running_totals.select(
        *columns(
            "source", "source_size", target=f"least(cap, weight * {words_per_weight}D)"
        )
    )


def _join_on_source(df: DataFrame, source_lookup: DataFrame) -> DataFrame:
    renamed = source_lookup.withColumnRenamed("source", "of_source")
    return df.join(renamed, F.expr("source <=> of_source"), "left").drop("of_source")
