"""Metrics layer: define each business metric once and query it at any grain."""

from girolake.metrics.evaluation import (
    MetricRequestError,
    allowed_group_bys,
    query_metrics,
    query_metrics_by_level,
    validate_metrics,
)

__all__ = [
    "MetricRequestError",
    "allowed_group_bys",
    "query_metrics",
    "query_metrics_by_level",
    "validate_metrics",
]
