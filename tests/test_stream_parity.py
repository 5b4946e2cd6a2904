"""Streams equal their batch form wherever the deliveries are cut."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from eddy.operators.count_windows import count_window_groups
from eddy.plans.sales import rolling_mean
from eddy.sources.tables import read_table
from eddy.streaming import live
from eddy.streaming.sinks import read_output


def _deliver(df, order_col, fractions, landing, run):
    """Write ``df`` in slices of its ``order_col`` range ending at ``fractions``; run after each."""
    pos = F.unix_micros(F.col(order_col))
    lo, hi = df.agg(F.min(pos), F.max(pos)).first()
    start = lo
    for frac in fractions:
        end = hi + 1 if frac >= 1 else lo + int((hi - lo) * frac)
        df.where((pos >= start) & (pos < end)).write.mode("append").parquet(landing)
        run()
        start = end


@pytest.mark.parametrize("cuts", [[0.5, 1.0], [0.13, 0.2, 0.77, 1.0]])
def test_rolling_stream_parity(spark, odd_dir, cuts):
    base = tempfile.mkdtemp(prefix="eddy-parity-")
    landing, ckpt, state, out = (os.path.join(base, k) for k in ("landing", "ckpt", "state", "out"))
    sales = read_table(spark, odd_dir, "sale_records")
    _deliver(sales, "arrival_time", cuts, landing,
             lambda: live.run_sales_monitor(spark, landing, ckpt, state, out, f"{base}/reports"))
    streamed = live.rolling_profit(spark, out).select("seq", "month", "running_count", "running_mean")
    batch = rolling_mean(sales)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


@pytest.mark.parametrize("cuts", [[0.31, 1.0], [0.05, 0.6, 0.61, 1.0]])
def test_count_window_stream_parity(spark, odd_dir, cuts):
    base = tempfile.mkdtemp(prefix="eddy-parity-")
    landing, ckpt, state, out = (os.path.join(base, k) for k in ("landing", "ckpt", "state", "out"))
    readings = read_table(spark, odd_dir, "sensor_readings")
    _deliver(readings, "arrival_time", cuts, landing,
             lambda: live.run_reading_groups(spark, landing, ckpt, state, out, 10))
    streamed = read_output(spark, out, live.READING_GROUPS_SCHEMA).select("sensor_key", "group_index", F.col("reduced").alias("total"))
    batch = count_window_groups(
        readings.where("reading IS NOT NULL"), "reading", 10, keys=["sensor_key"],
        order=["arrival_time", "seq"], bucket=F.floor(F.unix_micros("arrival_time") / 60_000_000), seq="seq",
    ).select(*streamed.columns)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
