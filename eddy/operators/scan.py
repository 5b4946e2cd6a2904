"""Running (prefix) aggregates in feed order that do not put a whole key in one task.

A running aggregate per key, such as a running sum per month, is naturally a
window ``partitionBy(key).orderBy(seq)`` with an unbounded-preceding frame. That
plan sends every row of a key to one task, so a key holding a third of the data
becomes a third of the job on one core; with no key at all (a watermark over the
whole feed) the entire table lands in a single task.

``prefix_scan`` splits the work in two levels instead:

1. Rows are partitioned by ``(keys, bucket)``, where ``bucket`` is a coarse,
   non-decreasing function of the order (an arrival-time interval or an id
   range). Each bucket computes its own running values with ordinary window
   functions.
2. Each bucket is summarised to one row (sum, count, min, max of the bucket).
   A window over that summary table, which holds one row per non-empty bucket
   and key, gives every bucket the combined value of all earlier buckets.
3. The summary is joined back on ``(keys, bucket)`` and combined with the
   in-bucket values.

Only one shuffle of the full data happens (by ``(keys, bucket)``); the summary
is partially aggregated before its own small shuffle, and the join back needs
no second shuffle of the large side. The
bucket width bounds the rows per task; the time span over the width bounds the
summary size.

Aggregates whose order is given by a struct (``min``/``max`` of
``struct(value, order..., payload...)``) give arg-min/arg-max with a chosen
tie-break and "first row" fields, all from the same machinery.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_KINDS = {"sum", "count", "min", "max", "rank", "set"}


@dataclass(frozen=True)
class RunningAgg:
    """One running aggregate: output ``name``, ``kind`` and the column it folds."""

    name: str
    kind: str
    expr: Column | None = None

    def __post_init__(self) -> None:
        if self.kind not in _KINDS:
            raise ValueError(f"unknown running aggregate kind {self.kind!r}")


def running_sum(name: str, expr: Column | str) -> RunningAgg:
    return RunningAgg(name, "sum", _c(expr))


def running_count(name: str, expr: Column | str | None = None) -> RunningAgg:
    """Count of non-null ``expr`` (all rows when omitted)."""
    return RunningAgg(name, "count", F.lit(1) if expr is None else _c(expr))


def running_min(name: str, expr: Column | str) -> RunningAgg:
    return RunningAgg(name, "min", _c(expr))


def running_max(name: str, expr: Column | str) -> RunningAgg:
    return RunningAgg(name, "max", _c(expr))


def running_distinct(name: str) -> RunningAgg:
    """Number of distinct order values so far (dense rank of the order)."""
    return RunningAgg(name, "rank", None)


def distinct_values(name: str, expr: Column | str) -> RunningAgg:
    """The distinct values of ``expr`` as an array; for totals only, of groups with few of them."""
    return RunningAgg(name, "set", _c(expr))


def _c(expr: Column | str) -> Column:
    return F.col(expr) if isinstance(expr, str) else expr


def prefix_scan(
    df: DataFrame,
    aggs: Sequence[RunningAgg],
    *,
    order: Sequence[Column | str],
    bucket: Column | str,
    keys: Sequence[str] = (),
    exclusive: bool = False,
    peers: bool = False,
    before: DataFrame | None = None,
) -> DataFrame:
    """Add one column per aggregate holding its running value in ``order`` per ``keys``.

    ``bucket`` must never decrease along ``order`` within a key. With
    ``exclusive`` the value covers strictly earlier rows (null or 0 on the first
    row); with ``peers`` an inclusive value also covers later rows tied on the
    order. Rows whose keys or bucket are null are left out. ``running_distinct`` counts distinct
    order values up to and including the row, whatever the frame options.

    ``bucket`` may name an existing column; it is then kept, so a following
    scan over the same ``(keys, bucket)`` reuses this scan's partitioning
    instead of shuffling again.

    ``before`` holds the totals of all rows that came earlier, one row per key, as
    ``running_totals`` gives them; the running values then continue from there.
    """
    if exclusive and peers:
        raise ValueError("exclusive and peers frames cannot be combined")
    if any(agg.kind == "set" for agg in aggs):
        raise ValueError("sets of distinct values have no running form")
    keys = list(keys)
    order_cols = [_c(o) for o in order]
    named_bucket = isinstance(bucket, str)
    b = bucket if named_bucket else "__eddy_bucket"
    part = [*keys, b]
    w = Window.partitionBy(*part).orderBy(*order_cols)
    if exclusive:
        frame = w.rowsBetween(Window.unboundedPreceding, -1)
    elif peers:
        frame = w.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    else:
        frame = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    local_cols, totals, priors, outs = [], [], [], []
    pw = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    for i, agg in enumerate(aggs):
        loc, tot, pri = f"__eddy_loc{i}", f"__eddy_tot{i}", f"__eddy_pri{i}"
        if agg.kind == "sum":
            local, total, prior = F.sum(agg.expr).over(frame), F.sum(agg.expr), F.sum(tot)
        elif agg.kind == "count":
            local, total, prior = F.count(agg.expr).over(frame), F.count(agg.expr), F.sum(tot)
        elif agg.kind == "min":
            local, total, prior = F.min(agg.expr).over(frame), F.min(agg.expr), F.min(tot)
        elif agg.kind == "max":
            local, total, prior = F.max(agg.expr).over(frame), F.max(agg.expr), F.max(tot)
        else:
            local = F.dense_rank().over(w)
            total = F.count_distinct(F.struct(*order_cols))
            prior = F.sum(tot)
        local_cols.append(local.alias(loc))
        totals.append(total.alias(tot))
        priors.append(prior.over(pw).alias(pri))
        outs.append(_combine(agg.kind, F.col(pri), F.col(loc)).alias(agg.name))

    base = df if named_bucket else df.withColumn(b, bucket)
    base = base.where(reduce(lambda x, y: x & y, [F.col(c).isNotNull() for c in part]))
    if any(agg.kind == "rank" for agg in aggs):
        # Distinct totals need the rows of a bucket together. Placing them
        # explicitly lets the window and the totals share one partitioning;
        # when both read the same columns Spark also reuses the shuffle itself.
        base = base.repartition(*part)
    local_df = base.select("*", *local_cols)
    # Bucket totals come straight from the input: a second scan whose partial
    # aggregation ships one row per (keys, bucket) and task, far less than a
    # second shuffle of the rows.
    summary = base.groupBy(*part).agg(*totals)
    if before is not None:
        # The totals of earlier rows stand in front of a key's first bucket.
        earlier = [F.col(agg.name).alias(f"__eddy_tot{i}") for i, agg in enumerate(aggs)]
        summary = summary.unionByName(before.select(*keys, F.lit(None).alias(b), *earlier))
    prior_df = summary.select(*part, *priors)
    joined = local_df.join(prior_df, on=part, how="inner")
    keep = [F.col(c) for c in df.columns]
    return joined.select(*keep, *outs)


# Keys followed by the sketch of busy keys, and how many of them it may return.
TRACKED_KEYS = 20_000
BUSY_KEYS = 5_000
# Rows of one key that a task puts in order without being split further.
ROWS_AT_ONCE = 100_000


def busy_key_bucket(df: DataFrame, keys: Sequence[str], bucket: Column, rows_at_once: int = ROWS_AT_ONCE) -> Column:
    """``bucket`` (a whole number) for keys with more than ``rows_at_once`` rows, and one bucket for each other key.

    With few rows per key and bucket the table of bucket totals would be nearly as long as
    the data, though only busy keys have to be split. A frequent-items sketch of fixed size
    finds them in one pass over the keys. Which keys are split changes no result.
    """
    key = F.xxhash64(*keys)
    found = df.select(key.alias("key")).agg(F.expr(f"approx_top_k(key, {BUSY_KEYS}, {TRACKED_KEYS})")).first()[0] or []
    busy = [r["item"] for r in found if r["count"] > rows_at_once]
    split = F.when(key.isin(busy), bucket).otherwise(0) if busy else F.lit(0)
    return F.when(bucket.isNotNull(), split.cast("bigint"))


_TOTALS = {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max, "set": F.collect_set}
_MERGED = {**_TOTALS, "count": F.sum, "set": lambda name: F.array_distinct(F.flatten(F.collect_list(name)))}


def partial_totals(aggs: Sequence[RunningAgg]) -> list[Column]:
    """Aggregates of rows, one per running aggregate and named like it; ``merged_totals`` puts several together."""
    return [_TOTALS[agg.kind](agg.expr).alias(agg.name) for agg in aggs]


def merged_totals(aggs: Sequence[RunningAgg]) -> list[Column]:
    """Aggregates over rows of ``partial_totals``."""
    return [_MERGED[agg.kind](agg.name).alias(agg.name) for agg in aggs]


def running_totals(df: DataFrame, aggs: Sequence[RunningAgg], keys: Sequence[str], before: DataFrame | None = None) -> DataFrame:
    """Where the running values of ``aggs`` stand after ``df``: one row per key, ``before`` included.

    A running distinct count has no totals of this kind.
    """
    totals = df.groupBy(*keys).agg(*partial_totals(aggs))
    if before is None:
        return totals
    return totals.unionByName(before.select(*totals.columns)).groupBy(*keys).agg(*merged_totals(aggs))


def _combine(kind: str, prior: Column, local: Column) -> Column:
    if kind in ("count", "rank"):
        return F.coalesce(prior, F.lit(0)).cast("bigint") + F.coalesce(local, F.lit(0))
    if kind == "sum":
        return F.coalesce(prior + local, local, prior)
    if kind == "min":
        return F.least(prior, local)
    return F.greatest(prior, local)
