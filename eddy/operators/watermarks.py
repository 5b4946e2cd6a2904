"""Event-time watermarks evaluated row by row over a feed in arrival order.

The watermark a record sees is the largest event time among all records that
arrived before it, minus an allowed delay; the first record sees none. A record
is late for a window when a watermark exists and the window has already ended
at it. In a stream this is what decides whether a record still counts; on a
table it is computed exactly, per record, with a running maximum over the feed
order split into arrival buckets (``prefix_scan``), so even a feed with no key
is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.operators.scan import prefix_scan, running_max


def with_feed_watermark(
    df: DataFrame,
    event_us: Column,
    *,
    order: Sequence[Column | str],
    bucket: Column | str,
    delay_us: int = 0,
    out: str = "watermark_us",
) -> DataFrame:
    """Add the watermark (epoch microseconds) each row sees; null for the first row."""
    x = df.withColumn("__eddy_event", event_us)
    x = prefix_scan(x, [running_max("__eddy_maxprev", "__eddy_event")], order=order, bucket=bucket, exclusive=True)
    return x.withColumn(out, F.col("__eddy_maxprev") - F.lit(delay_us)).drop("__eddy_event", "__eddy_maxprev")


def closed_at(end_us: Column, watermark_us: Column) -> Column:
    """True when a watermark exists and a window ending at ``end_us`` has closed under it."""
    return F.coalesce(end_us <= watermark_us, F.lit(False))
