"""Count windows: consecutive groups of ``n`` records per key in feed order.

Each record's position within its key comes from a running count
(``prefix_scan``), so a key holding a large share of the feed is numbered across
many tasks. Group ``g`` holds positions ``g*n + 1`` to ``(g+1)*n``; only
complete groups are emitted. Groups are then ordinary aggregations, partially
combined before the shuffle, and hold at most ``n`` values each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.operators.scan import prefix_scan, running_count


def with_positions(
    df: DataFrame, *, keys: Sequence[str], order: Sequence[Column | str], bucket: Column | str, out: str = "position"
) -> DataFrame:
    """Add the 1-based position of each row within its key in feed order."""
    return prefix_scan(df, [running_count(out)], keys=keys, order=order, bucket=bucket)


def count_window_groups(
    df: DataFrame,
    value: str,
    n: int,
    *,
    keys: Sequence[str],
    order: Sequence[Column | str],
    bucket: Column | str,
    seq: str,
    with_values: bool = False,
) -> DataFrame:
    """Complete groups of ``n`` consecutive rows per key: index, first/last ``seq``, sum.

    With ``with_values`` the group's values in feed order come as an array ``values``.
    """
    if n <= 0:
        raise ValueError("count window size must be positive")
    positioned = with_positions(df, keys=keys, order=order, bucket=bucket)
    grouped = positioned.withColumn("group_index", F.floor((F.col("position") - 1) / F.lit(n)).cast("bigint"))
    aggs = [
        F.count(F.lit(1)).alias("__n"),
        F.min_by(seq, "position").alias("first_seq"),
        F.max_by(seq, "position").alias("last_seq"),
        F.sum(F.col(value).cast("bigint")).alias("total"),
    ]
    if with_values:
        ordered = F.array_sort(F.collect_list(F.struct(F.col("position").alias("p"), F.col(value).alias("v"))))
        aggs.append(F.transform(ordered, lambda e: e["v"]).alias("values"))
    out = grouped.groupBy(*keys, "group_index").agg(*aggs)
    return out.where(F.col("__n") == n).drop("__n")
