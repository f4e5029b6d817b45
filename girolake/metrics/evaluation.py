"""Evaluate queries for named metrics grouped by named dimensions."""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from girolake.functions import columns, literal, period_start
from girolake.lake.store import MONTH_PARTITION_COLUMN
from girolake.metrics.catalog import APPROXIMATE_METRICS, METRICS, Formula, Measure
from girolake.metrics.subjects import SUBJECTS, Subject
from girolake.models.calendar import Calendar
from girolake.operators.joins import lookup_join
from girolake.operators.reshape import explode_groupings, union_all
from girolake.operators.skew import assuming_no_crowds
from girolake.warehouse import Warehouse

# Captures the dimension names in a filter, skipping string literals.
_QUOTED_TEXT = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
_DIMENSION_IN_FILTER = re.compile(rf"{_QUOTED_TEXT}|(\w+__\w+|metric_time)")

_MAX_DAYS_IN_MONTH = 31


class MetricRequestError(ValueError):
    """Raised when a request uses an unknown name or an invalid combination of arguments."""


def query_metrics(
    warehouse: Warehouse,
    metrics: Sequence[str],
    group_by: Sequence[str] = (),
    where: str | None = None,
    order_by: Sequence[str] = (),
    limit: int | None = None,
    period: Calendar | None = None,
) -> DataFrame:
    """Compute ``metrics`` for each combination of ``group_by`` values present in the data.

    ``where`` is a SQL predicate on dimensions, such as ``corridor__subregion = 'Caribbean'``.
    ``order_by`` lists result columns, with a leading ``-`` for descending; nulls sort last.
    Metrics from different subjects are outer-joined on the grouping keys, so a metric is null for
    groups in which its subject has no rows.

    On a materialized warehouse, month partitions are pruned if a ``period`` is given or ``where``
    filters on ``metric_time`` at any grain.
    """
    filter_dimensions = [
        name for name in _DIMENSION_IN_FILTER.findall(where or "") if name
    ]
    output_columns = [*group_by, *metrics]
    if len(set(output_columns)) < len(output_columns):
        raise MetricRequestError("a metric or dimension is requested twice")
    if unknown := [
        name for name in order_by if name.removeprefix("-") not in output_columns
    ]:
        raise MetricRequestError(
            f"cannot order by {', '.join(unknown)}: not in the result"
        )

    def aggregate(subject: Subject, measures: Mapping[str, str]) -> DataFrame:
        df = _rows(
            warehouse, subject, measures, [*group_by, *filter_dimensions], period
        )
        if where:
            _validate_filter(where, df.select(*set(filter_dimensions)))
            df = _prune_month_partitions(
                df.filter(where), subject, where, filter_dimensions
            )
        return df.groupBy(*group_by).agg(*columns(**measures))

    warehouse = warehouse.by_month()
    result = _evaluate(metrics, [*group_by, *filter_dimensions], aggregate, group_by)
    if order_by:
        result = result.orderBy(
            *(
                F.desc(name[1:]) if name[0] == "-" else F.asc_nulls_last(name)
                for name in order_by
            )
        )
    return result if limit is None else result.limit(limit)


def query_metrics_by_level(
    warehouse: Warehouse,
    metrics: Sequence[str],
    label: str,
    member: str,
    levels: Mapping[str, str],
) -> DataFrame:
    """Compute ``metrics`` by each of several dimensions of the same type, in a single pass.

    The ``label`` column holds the ``levels`` key and the ``member`` column the dimension value.
    Rows are pre-aggregated to the finest grain, and only those partial aggregates are exploded
    per level. Approximate metrics are not additive, so requesting one explodes the input rows.
    """
    warehouse, dimensions = warehouse.by_month(), list(levels.values())

    def aggregate(subject: Subject, measures: Mapping[str, str]) -> DataFrame:
        df = _rows(warehouse, subject, measures, dimensions)
        if measures.keys().isdisjoint(APPROXIMATE_METRICS):
            distinct_exprs = {
                n: expr for n in measures if (expr := METRICS[n].distinct_value)
            }
            additive_exprs = {
                name: sql
                for name, sql in measures.items()
                if name not in distinct_exprs
            }
            grouped = df.groupBy(*columns(*dimensions, **distinct_exprs))
            df = grouped.agg(*columns("count(*)", **additive_exprs))
            measures = {name: f"sum({name})" for name in additive_exprs}
            measures |= {name: f"count(DISTINCT {name})" for name in distinct_exprs}
        return (
            explode_groupings(df, label, member, levels)
            .groupBy(label, member)
            .agg(*columns(**measures))
        )

    return _evaluate(metrics, dimensions, aggregate, [label, member])


def allowed_group_bys(metrics: Sequence[str]) -> list[str]:
    """Return the dimensions that all of the given metrics can be grouped and filtered by."""
    first, *others = _group_measures_by_subject(_resolve_dependencies(metrics))
    return [
        name
        for name in first.dimensions
        if all(name in other.dimensions for other in others)
    ]


def validate_metrics(warehouse: Warehouse) -> None:
    """Raise unless every metric and dimension resolves to existing columns. No data is read."""
    measures = _group_measures_by_subject(_resolve_dependencies(METRICS))
    partitioned_warehouse = warehouse.by_month()
    with assuming_no_crowds():
        for subject in SUBJECTS:
            try:
                df = _rows(
                    partitioned_warehouse,
                    subject,
                    measures[subject],
                    subject.dimensions,
                )
                df.agg(*columns(**measures[subject]))
            except AnalysisException as error:
                raise MetricRequestError(
                    f"the metrics of {subject.name} do not resolve"
                ) from error


def _evaluate(
    metrics: Sequence[str],
    dimensions: Sequence[str],
    aggregate: Callable[[Subject, Mapping[str, str]], DataFrame],
    group_keys: Sequence[str],
) -> DataFrame:
    definitions = _resolve_dependencies(metrics)
    by_subject = _group_measures_by_subject(definitions)
    for subject, measures in by_subject.items():
        _validate_dimensions(subject, measures, dimensions)

    result, *others = (
        aggregate(subject, measures) for subject, measures in by_subject.items()
    )
    if others:
        # A union followed by re-aggregation is equivalent to a null-safe full outer join.
        result = union_all([result, *others], fill_missing=True)
        merge_exprs = {
            name: f"max({name})"
            for measures in by_subject.values()
            for name in measures
        }
        result = result.groupBy(*group_keys).agg(*columns(**merge_exprs))

    formulas = {
        name: metric.expression
        for name, metric in definitions.items()
        if isinstance(metric, Formula)
    }
    return result.select(*columns("*", **formulas)).selectExpr(*group_keys, *metrics)


def _resolve_dependencies(metrics: Iterable[str]) -> dict[str, Measure | Formula]:
    """Return the definitions of the metrics and their dependencies, in topological order."""
    resolved: dict[str, Measure | Formula] = {}
    for name in metrics:
        if name not in METRICS:
            raise MetricRequestError(f"unknown metric {name}")
        metric = METRICS[name]
        if isinstance(metric, Formula):
            resolved |= _resolve_dependencies([metric.left, metric.right])
        resolved[name] = metric
    if not resolved:
        raise MetricRequestError("no metric is requested")
    return resolved


def _group_measures_by_subject(
    metrics: Mapping[str, Measure | Formula],
) -> dict[Subject, dict[str, str]]:
    measures: dict[Subject, dict[str, str]] = defaultdict(dict)
    for name, metric in metrics.items():
        if isinstance(metric, Measure):
            measures[metric.subject][name] = metric.expression
    return measures


def _validate_dimensions(
    subject: Subject, measures: Iterable[str], dimensions: Iterable[str]
) -> None:
    for name in dimensions:
        if all(name not in candidate.dimensions for candidate in SUBJECTS):
            raise MetricRequestError(f"unknown dimension {name}")
        if name not in subject.dimensions:
            raise MetricRequestError(
                f"{subject.name} have no {name}, so {', '.join(measures)} cannot be split by it"
            )


def _validate_filter(condition: str, dimensions_df: DataFrame) -> None:
    """Check that a filter resolves against an empty DataFrame with only the dimension columns."""
    empty_df = dimensions_df.sparkSession.createDataFrame([], dimensions_df.schema)
    try:
        empty_df.filter(condition)
    except AnalysisException as error:
        raise MetricRequestError(
            f"not a condition on dimensions: {condition}"
        ) from error


def _prune_month_partitions(
    df: DataFrame, subject: Subject, condition: str, filter_dimensions: Iterable[str]
) -> DataFrame:
    """Prune month partitions in which no day satisfies a day- or week-grain condition.

    The added predicate never drops a matching row, but Spark can evaluate it on the partition
    column.
    """
    grains = {
        name: grain
        for name in filter_dimensions
        if (grain := subject.dimensions[name].grain)
    }
    if not grains or MONTH_PARTITION_COLUMN not in df.columns:
        return df

    def build_day_predicate(offset: int) -> Column:
        def rename_dimension(match: re.Match) -> str:
            return f"{match[0]}_on_{offset}" if match[1] in grains else match[0]

        return F.expr(_DIMENSION_IN_FILTER.sub(rename_dimension, condition))

    days = {
        n: f"least(date_add({MONTH_PARTITION_COLUMN}, {n}), last_day({MONTH_PARTITION_COLUMN}))"
        for n in range(_MAX_DAYS_IN_MONTH)
    }
    candidate_dates = {
        f"{name}_on_{offset}": period_start(day, grain)
        for name, grain in grains.items()
        for offset, day in days.items()
    }
    any_day_matches = reduce(or_, map(build_day_predicate, days))
    return (
        df.select(*columns("*", **candidate_dates))
        .filter(any_day_matches)
        .drop(*candidate_dates)
    )


def _rows(
    warehouse: Warehouse,
    subject: Subject,
    measures: Iterable[str],
    dimensions: Iterable[str],
    period: Calendar | None = None,
) -> DataFrame:
    """Load the subject's rows with a column per dimension, joining other tables only as needed."""
    table = next(
        filter(None, (METRICS[name].wider_table for name in measures)), subject.table
    )
    df = (
        _filter_by_period(warehouse[table], subject, period)
        if period
        else warehouse[table]
    )

    exprs_by_join: dict[tuple[str, str] | None, dict[str, str]] = defaultdict(dict)
    for name in dimensions:
        dimension = subject.dimensions[name]
        partition_expr = (
            dimension.by_month if MONTH_PARTITION_COLUMN in df.columns else None
        )
        exprs_by_join[dimension.via][name] = partition_expr or dimension.expression

    df = df.select(*columns("*", **exprs_by_join.pop(None, {})))
    for (lookup_table, join_key), expressions in exprs_by_join.items():
        lookup_df = warehouse[lookup_table].select(*columns(join_key, **expressions))
        if join_key == subject.row_id:
            df = df.join(lookup_df, join_key, "left")
        elif MONTH_PARTITION_COLUMN in df.columns and warehouse.is_stored(lookup_table):
            # Skew detection would read every month, and Spark can split a skewed join of two scans.
            with assuming_no_crowds():
                df = lookup_join(df, lookup_df, join_key, subject.row_id)
        else:
            df = lookup_join(
                df, lookup_df, join_key, subject.row_id, warehouse[subject.sized_by]
            )
    return df


def _filter_by_period(df: DataFrame, subject: Subject, period: Calendar) -> DataFrame:
    start = literal(period.first_day)
    end = literal(period.last_day)
    if MONTH_PARTITION_COLUMN in df.columns:
        df = df.filter(
            f"{MONTH_PARTITION_COLUMN} BETWEEN {period_start(start, 'month')} AND {end}"
        )
    if subject.instant:
        return df.filter(period.covers(subject.instant))
    return df.filter(
        f"{subject.dimensions['metric_time'].expression} BETWEEN {start} AND {end}"
    )
