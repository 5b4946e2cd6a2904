"""Approximate distinct visitors stay within their error bounds of the exact count."""

from __future__ import annotations

from eddy.plans import hits
from tests.oracle import duckdb_frame, spark_frame


def test_hourly_visitors_within_bounds(spark, data_root):
    base = f"{data_root}/sf0.01"
    got = spark_frame(hits.hits_site_window_distinct_approx(spark, base))
    exact = duckdb_frame(base, hits.EXACT_HOURLY_VISITORS_DUCKDB)
    for frame in (got, exact):
        frame["window_start"] = frame["window_start"].astype("int64") if frame["window_start"].dtype.kind == "i" else \
            frame["window_start"].map(lambda t: t.tz_localize(None) if getattr(t, "tzinfo", None) else t)
    merged = exact.merge(got, on=["website", "window_start"], how="outer")
    assert merged["approx_visitors"].notna().all() and merged["exact_visitors"].notna().all()
    diff = (merged["approx_visitors"] - merged["exact_visitors"]).abs()
    allowed = (merged["exact_visitors"] * 0.05).round().where(merged["exact_visitors"] >= 20, 1)
    assert (diff <= allowed).all()
    assert (diff / merged["exact_visitors"] <= 0.025).mean() >= 0.95


def test_daily_visitors_batch_form(spark, data_root):
    from pyspark.sql import functions as F

    from eddy.functions.timecols import utc_day

    base = f"{data_root}/sf0.01"
    h = hits.read_hits(spark, base)
    daily = hits.daily_distinct_visitors_approx(h)
    exact = (
        h.where("visitor_id IS NOT NULL")
        .groupBy("website", utc_day("event_time").alias("day"))
        .agg(F.count_distinct("visitor_id").alias("exact"))
    )
    joined = exact.join(daily, ["website", "day"], "full_outer")
    bad = joined.where(
        F.col("exact").isNull() | F.col("approx_visitors").isNull()
        | (F.abs(F.col("approx_visitors") - F.col("exact")) > F.col("exact") * 0.05)
    )
    assert bad.count() == 0
