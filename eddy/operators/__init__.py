"""DataFrame operators: each takes and returns a DataFrame and works with ``df.transform``."""

from eddy.operators.count_windows import count_window_groups, with_positions
from eddy.operators.custom import apply_to_windows, fold_bounded_groups, map_windows, process_windows
from eddy.operators.iterate import IterationLimitReached, iterate_affine, iterate_recursively, iterate_until
from eddy.operators.joins import (
    as_of_lookup,
    enrich_from_lookup,
    exclude_listed,
    hinted_join,
    latest_versions,
)
from eddy.operators.materialize import checkpointed
from eddy.operators.placing import placed
from eddy.operators.routing import select_route, with_route_labels
from eddy.operators.scan import (
    RunningAgg,
    busy_key_bucket,
    distinct_values,
    prefix_scan,
    running_count,
    running_distinct,
    running_max,
    running_min,
    running_sum,
    running_totals,
)
from eddy.operators.time_windows import (
    gap_session_totals,
    sliding_totals,
    with_gap_sessions,
    with_sliding_windows,
    with_tumbling_window,
)
from eddy.operators.watermarks import closed_at, with_feed_watermark

__all__ = [
    "IterationLimitReached", "RunningAgg", "apply_to_windows", "as_of_lookup", "busy_key_bucket",
    "checkpointed", "closed_at", "count_window_groups", "distinct_values", "enrich_from_lookup",
    "exclude_listed", "fold_bounded_groups", "gap_session_totals", "hinted_join", "iterate_affine",
    "iterate_recursively", "iterate_until", "latest_versions", "map_windows", "placed", "prefix_scan",
    "process_windows", "running_count", "running_distinct", "running_max", "running_min", "running_sum",
    "running_totals", "select_route", "sliding_totals", "with_feed_watermark", "with_gap_sessions",
    "with_positions", "with_route_labels", "with_sliding_windows", "with_tumbling_window",
]
