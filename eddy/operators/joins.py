"""Joins: strategy-hinted equi-joins, lookups and exclusions.

Except where a caller asks for a strategy, Spark picks it from the measured size
of each side, so a side table that grows with the data is shuffled once it no
longer fits ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.functions.timecols import bucket_of, duration_us
from eddy.operators.scan import busy_key_bucket, prefix_scan, running_max

# Join strategies a caller may ask for, as Spark join hints per side.
STRATEGIES = {
    "broadcast_left": ("broadcast", None),
    "broadcast_right": (None, "broadcast"),
    "shuffle_hash_left": ("shuffle_hash", None),
    "shuffle_hash_right": (None, "shuffle_hash"),
    "merge": ("merge", "merge"),
    "auto": (None, None),
}


def hinted_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    strategy: str = "auto",
) -> DataFrame:
    """Equi-join with a caller-chosen physical strategy; the rows never change."""
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown join strategy {strategy!r}; choose from {sorted(STRATEGIES)}")
    lh, rh = STRATEGIES[strategy]
    if lh:
        left = left.hint(lh)
    if rh:
        right = right.hint(rh)
    return left.join(right, on=on, how=how)


def exclude_listed(df: DataFrame, listed: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is not on the ``listed`` list (exact match).

    The list is reduced to distinct keys. While that is small enough to broadcast,
    the exclusion is a map-side anti join with no shuffle of ``df``.
    """
    ids = listed.select(key).where(F.col(key).isNotNull()).distinct()
    return df.join(ids, on=key, how="left_anti")


def latest_versions(lookup: DataFrame, key: str, version: Sequence[str], value: str) -> DataFrame:
    """One row per ``key``: ``value`` of the greatest ``version`` tuple."""
    best = F.max_by(F.col(value), F.struct(*[F.col(c) for c in version]))
    return lookup.groupBy(key).agg(best.alias(value))


def enrich_from_lookup(
    df: DataFrame,
    lookup: DataFrame,
    df_key: str,
    lookup_key: str,
    values: Sequence[str],
) -> DataFrame:
    """Inner lookup join: rows of ``df`` whose key matches get the lookup's ``values``.

    Rows without a match drop.
    """
    side = lookup.select(F.col(lookup_key).alias("__eddy_lk"), *[F.col(v) for v in values])
    joined = df.join(side, F.col(df_key) == F.col("__eddy_lk"), "inner")
    return joined.drop("__eddy_lk")


def as_of_lookup(
    events: DataFrame,
    versions: DataFrame,
    *,
    event_key: str,
    event_time: str,
    version_key: str,
    version_time: str,
    version_value: str,
    out: str,
    slice_us: int = duration_us(1, "h"),
) -> DataFrame:
    """Attach to each event the latest version of its key published at or before it.

    Versions are never deleted; among versions published at the same time the
    greatest value wins. Events with no version in force yet are dropped.

    Versions and events are put in one order of time per key, where every event sees the
    latest version before it; that version's value is then looked up by key and time. The
    work grows with events plus versions, and a key with most of the events is split
    into slices of time.
    """
    key, at, kind, since = "__eddy_k", "__eddy_at", "__eddy_event", "__eddy_from"
    v = versions.select(
        F.col(version_key).alias(key), F.unix_micros(F.col(version_time)).alias(at), F.col(version_value).alias(out)
    ).where(F.col(key).isNotNull() & F.col(at).isNotNull())
    v = v.groupBy(key, at).agg(F.max(out).alias(out))
    e = events.withColumns({key: F.col(event_key), at: F.unix_micros(F.col(event_time)), kind: F.lit(True)})
    # False comes before true, so a version is in force for events of its own moment.
    feed = e.unionByName(v.select(key, at, F.lit(False).alias(kind)), allowMissingColumns=True)
    slices = busy_key_bucket(e, [key], bucket_of(F.col(at), slice_us))
    seen = prefix_scan(feed, [running_max(since, F.when(~F.col(kind), F.col(at)))], keys=[key], order=[at, kind], bucket=slices)
    in_force = v.withColumnRenamed(at, since)
    return seen.where(F.col(kind) & F.col(since).isNotNull()).join(in_force, [key, since]).select(*events.columns, out)
