"""Named metrics, defined once and queryable by any of their dimensions."""

from skyledger.metrics.definitions import FACTS, METRICS
from skyledger.metrics.slicing import BadRequest, metric_cube, query_metrics

__all__ = ["FACTS", "METRICS", "BadRequest", "metric_cube", "query_metrics"]
