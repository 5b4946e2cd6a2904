"""Tumbling, sliding and gap-session windows over a time column.

Windows are half-open ``[start, start + size)`` and aligned to the epoch; the
arithmetic runs on epoch microseconds, so results do not depend on the session
time zone. Empty windows produce no row.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddy.functions.timecols import bucket_of, floor_to
from eddy.operators.materialize import checkpointed
from eddy.operators.scan import RunningAgg, merged_totals, partial_totals, prefix_scan, running_max


def with_tumbling_window(
    df: DataFrame, time_us: Column, size_us: int, start: str = "window_start", end: str = "window_end"
) -> DataFrame:
    """Add the start and end timestamps of the tumbling window holding each row."""
    s = floor_to(time_us, size_us)
    return df.withColumn(start, F.timestamp_micros(s)).withColumn(
        end, F.timestamp_micros(s + F.lit(size_us))
    )


def with_sliding_windows(
    df: DataFrame,
    time_us: Column,
    size_us: int,
    slide_us: int,
    start: str = "window_start",
    end: str = "window_end",
) -> DataFrame:
    """One row per (row, window) for every sliding window holding the row.

    Windows start at every multiple of ``slide_us``; a row falls in
    ``ceil(size / slide)`` of them (fewer when size is not a multiple).
    """
    if size_us <= 0 or slide_us <= 0:
        raise ValueError("window size and slide must be positive")
    n = -(-size_us // slide_us)
    last = floor_to(time_us, slide_us)
    starts = F.array(*[last - F.lit(k * slide_us) for k in range(n)])
    out = df.withColumn("__eddy_ws", F.explode(starts))
    out = out.where(F.col("__eddy_ws") + F.lit(size_us) > time_us)
    return (
        out.withColumn(start, F.timestamp_micros(F.col("__eddy_ws")))
        .withColumn(end, F.timestamp_micros(F.col("__eddy_ws") + F.lit(size_us)))
        .drop("__eddy_ws")
    )


def with_gap_sessions(
    df: DataFrame,
    time_us: Column,
    gap_us: int,
    *,
    keys: Sequence[str] = (),
    bucket_us: int,
    session: str = "session_start_us",
) -> DataFrame:
    """Label each row with the start (epoch microseconds) of its gap session.

    Within a key, rows sorted by time form sessions; a new session starts when a
    row is more than ``gap_us`` after the previous row (exactly ``gap_us`` apart
    stays together). The label is the time of the session's first row.

    Sessions are found without sending a key to one task: the previous time of
    each row and the latest session start so far are running maxima computed by
    ``prefix_scan`` over time buckets of ``bucket_us``, so a session may span
    any number of buckets. The start flags are checkpointed between the two
    scans so the second one does not recompute the first.
    """
    t, prev, mark, b = "__eddy_t", "__eddy_prev", "__eddy_mark", "__eddy_sb"
    x = df.withColumn(t, time_us).withColumn(b, bucket_of(F.col(t), bucket_us))
    x = prefix_scan(x, [running_max(prev, t)], order=[t], bucket=b, keys=keys, exclusive=True)
    starts = F.col(prev).isNull() | (F.col(t) - F.col(prev) > F.lit(gap_us))
    x = checkpointed(x.withColumn(mark, F.when(starts, F.col(t))))
    x = prefix_scan(x, [running_max(session, mark)], order=[t], bucket=b, keys=keys, peers=True)
    return x.drop(t, prev, mark, b)


def sliding_totals(
    df: DataFrame,
    time_us: Column,
    size_us: int,
    slide_us: int,
    aggs: Sequence[RunningAgg],
    *,
    keys: Sequence[str] = (),
    watermark_us: Column | None = None,
) -> DataFrame:
    """The totals of ``aggs`` per key and sliding window, with ``window_start`` and ``window_end``.

    Rows are summed up once, in panes of which every window is made, and windows put the
    totals of their panes together. With ``watermark_us`` a row leaves out the windows
    that had closed under it.
    """
    if size_us <= 0 or slide_us <= 0:
        raise ValueError("window size and slide must be positive")
    pane, since = "__eddy_pane", "__eddy_since"
    rows = df.withColumn(pane, floor_to(time_us, gcd(size_us, slide_us)))
    first_open = floor_to(F.col(pane) - size_us, slide_us) + slide_us
    if watermark_us is not None:
        first_open = F.greatest(first_open, floor_to(watermark_us - size_us, slide_us) + slide_us)
    last = floor_to(F.col(pane), slide_us)
    panes = rows.withColumn(since, first_open).where(F.col(since) <= last).groupBy(*keys, pane, since).agg(*partial_totals(aggs))
    windows = panes.withColumn("__eddy_ws", F.explode(F.sequence(F.col(since), last, F.lit(slide_us).cast("bigint"))))
    totals = windows.groupBy(*keys, "__eddy_ws").agg(*merged_totals(aggs))
    start, end = F.timestamp_micros("__eddy_ws"), F.timestamp_micros(F.col("__eddy_ws") + size_us)
    return totals.withColumns({"window_start": start, "window_end": end}).drop("__eddy_ws")


def gap_session_totals(
    df: DataFrame,
    time_us: Column,
    gap_us: int,
    aggs: Sequence[RunningAgg],
    *,
    keys: Sequence[str] = (),
    bucket_us: int,
    open_sessions: DataFrame | None = None,
    open_until_us: int | None = None,
) -> DataFrame:
    """One row per gap session: ``keys``, ``first_us``, ``last_us`` and the totals of ``aggs``.

    Sessions are those of ``with_gap_sessions``. Each bucket of time first sums up its
    own fragments of sessions. Only those within a gap of the bucket's ends can go on
    in another bucket; they meet by key and are put together, two per key and bucket
    at most, while all others are finished where they are.

    ``open_sessions`` are rows of an earlier result that may go on in ``df``. They are
    joined with what begins no later than ``open_until_us``, which has to be at least a
    gap after the last of them.
    """
    t, b, first, spot = "__eddy_t", "__eddy_sb", "first_us", "__eddy_spot"
    rows = df.withColumn(t, time_us).withColumn(b, bucket_of(F.col(t), bucket_us))
    inside = Window.partitionBy(*keys, b).orderBy(t)
    since = F.col(t) - F.lag(t).over(inside)
    rows = rows.withColumn("__eddy_mark", F.when(since.isNull() | (since > gap_us), F.col(t)))
    rows = rows.withColumn(first, F.max("__eddy_mark").over(inside))
    parts = rows.groupBy(*keys, b, first).agg(F.max(t).alias("last_us"), *partial_totals(aggs))
    border = (F.col(first) - F.col(b) * bucket_us < gap_us) | ((F.col(b) + 1) * bucket_us - F.col("last_us") <= gap_us)
    if open_until_us is not None:
        border = border | (F.col(first) <= open_until_us)
    parts = parts.withColumn(spot, F.when(~border, F.col(first))).drop(b)
    if open_sessions is not None:
        parts = parts.unionByName(open_sessions.withColumn(spot, F.lit(None).cast("bigint")).select(*parts.columns))
    along = Window.partitionBy(*keys, spot).orderBy(first)
    reach = F.max("last_us").over(along.rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.withColumn("__eddy_reach", reach)
    opens = F.col("__eddy_reach").isNull() | (F.col(first) - F.col("__eddy_reach") > gap_us)
    parts = parts.withColumn("__eddy_session", F.max(F.when(opens, F.col(first))).over(along))
    whole = parts.groupBy(*keys, spot, "__eddy_session").agg(F.max("last_us").alias("last_us"), *merged_totals(aggs))
    return whole.withColumnRenamed("__eddy_session", first).drop(spot)
