"""Stream jobs over small hand-built deliveries: resume without loss or repeats,
idempotent merges, drifted files reported, size-capped files, exact watermarks."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from eddy.sources.tables import SCHEMAS
from eddy.streaming import jobs, live
from eddy.streaming.feeds import parquet_feed, run_available
from eddy.streaming.sinks import read_batches, read_output
from eddy.streaming.stateful import map_with_state

T0 = dt.datetime(2026, 5, 1)


def _folders():
    base = tempfile.mkdtemp(prefix="eddy-stream-")
    return {k: os.path.join(base, k) for k in ("landing", "ckpt", "out", "quarantine", "state", "reports")}


def _land(spark, rows, schema_name, landing):
    spark.createDataFrame(rows, SCHEMAS[schema_name]).coalesce(1).write.mode("append").parquet(landing)


def _readings(seqs, key=1):
    return [(s, key, 1000 * s, s, T0 + dt.timedelta(milliseconds=s)) for s in seqs]


def _groups(spark, f):
    rows = read_output(spark, f["out"], live.READING_GROUPS_SCHEMA)
    return sorted((r.group_index, r.reduced) for r in rows.collect())


def test_count_windows_resume_mid_group(spark):
    f = _folders()
    run = lambda: live.run_reading_groups(spark, f["landing"], f["ckpt"], f["state"], f["out"], 10)
    _land(spark, _readings(range(1, 8)), "sensor_readings", f["landing"])
    run()
    assert _groups(spark, f) == []
    _land(spark, _readings(range(8, 24)), "sensor_readings", f["landing"])
    run()
    assert _groups(spark, f) == [(0, 55), (1, 155)]
    run()
    assert _groups(spark, f) == [(0, 55), (1, 155)]


def test_rolling_profit_with_one_file_per_batch(spark):
    f = _folders()
    rows = [(s, "01-01-2026", m, "C", "p", p, T0 + dt.timedelta(seconds=s))
            for s, m, p in [(1, "Jan", 30), (2, "Jan", 10), (3, "Feb", 7), (4, "Jan", None), (5, "Jan", 45)]]
    for i in range(0, 5, 2):
        _land(spark, rows[i:i + 2], "sale_records", f["landing"])
    live.run_sales_monitor(spark, f["landing"], f["ckpt"], f["state"], f["out"], f["reports"], max_files_per_trigger=1)
    got = sorted((r.seq, r.running_sum, r.running_count, r.running_mean) for r in live.rolling_profit(spark, f["out"]).collect())
    assert got == [(1, 30, 1, 30.0), (2, 40, 2, 20.0), (3, 7, 1, 7.0), (5, 85, 3, 85 / 3)]


def test_state_of_a_callers_function(spark):
    """Reports a sensor's reading when it is higher than all in earlier deliveries."""
    f = _folders()

    def records(key, rows, kept):
        top = kept[0] if kept else -1
        higher = rows[rows["reading"] > top]
        return pd.DataFrame({"sensor_key": key[0], "reading": higher["reading"]}), (max(top, int(rows["reading"].max())),)

    for seqs in ([3, 1], [2, 5], [4]):
        _land(spark, _readings(seqs), "sensor_readings", f["landing"])
        found = map_with_state(parquet_feed(spark, f["landing"], SCHEMAS["sensor_readings"]), ["sensor_key"], records, "sensor_key long, reading long", "top long")
        run_available(found.writeStream.format("parquet").option("checkpointLocation", f["ckpt"]), f["out"], spark, 2)
    assert sorted(r.reading for r in spark.read.parquet(f["out"]).collect()) == [1, 3, 5]


def _hit(hit_id, seconds, event_ms=None, website="w", country="US"):
    arrival = T0 + dt.timedelta(seconds=seconds)
    event = T0 + dt.timedelta(milliseconds=event_ms) if event_ms is not None else arrival
    return (hit_id, "v1", "10.0.0.1", "agent", country, website, 5, event, arrival)


def test_dedupe_merge_is_idempotent(spark):
    f = _folders()
    _land(spark, [_hit(1, 1), _hit(2, 2), _hit(2, 2)], "web_hits", f["landing"])
    jobs.run_dedupe_merge(spark, f["landing"], f["ckpt"], f["out"])
    _land(spark, [_hit(2, 2), _hit(3, 3)], "web_hits", f["landing"])
    jobs.run_dedupe_merge(spark, f["landing"], f["ckpt"], f["out"])
    jobs.run_dedupe_merge(spark, f["landing"], f["ckpt"], f["out"])
    merged = jobs.merged_hits(spark, f["out"])
    assert sorted(r.hit_id for r in merged.collect()) == [1, 2, 3]
    assert merged.columns == [fld.name for fld in SCHEMAS["web_hits"].fields]


def test_dedupe_merge_takes_more_tasks_for_more_hits(spark):
    f = _folders()
    _land(spark, [_hit(i % 40, 1) for i in range(50)], "web_hits", f["landing"])
    jobs.run_dedupe_merge(spark, f["landing"], f["ckpt"], f["out"], rows_per_task=1)
    merged = jobs.merged_hits(spark, f["out"])
    assert sorted(r.hit_id for r in merged.collect()) == list(range(40))
    assert len(merged.inputFiles()) > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_file_ingest_reports_drifted_files(spark):
    f = _folders()
    _land(spark, [_hit(1, 1), _hit(2, 2)], "web_hits", f["landing"])
    # A made-up delivery whose country column was renamed upstream.
    drifted = spark.createDataFrame([_hit(3, 3)], SCHEMAS["web_hits"]).withColumnRenamed("country", "cc")
    drifted.coalesce(1).write.mode("append").parquet(f["landing"])
    jobs.run_file_ingest(spark, f["landing"], SCHEMAS["web_hits"], f["ckpt"], f["out"], f["quarantine"])
    assert sorted(r.hit_id for r in read_batches(spark, f["out"]).collect()) == [1, 2]
    reported = read_batches(spark, f["quarantine"]).collect()
    assert len(reported) == 1 and "cc" in reported[0].reason
    jobs.run_file_ingest(spark, f["landing"], SCHEMAS["web_hits"], f["ckpt"], f["out"], f["quarantine"])
    assert read_batches(spark, f["out"]).count() == 2


def test_file_ingest_passes_over_unreadable_files(spark):
    f = _folders()
    _land(spark, [_hit(1, 1)], "web_hits", f["landing"])
    # Made-up broken deliveries: one with damaged content, one with another name ending.
    for name in ("broken.parquet", "hits.txt"):
        with open(os.path.join(f["landing"], name), "w") as file:
            file.write("not a table")
    _land(spark, [_hit(2, 2)], "web_hits", f["landing"])
    jobs.run_file_ingest(spark, f["landing"], SCHEMAS["web_hits"], f["ckpt"], f["out"], f["quarantine"])
    assert sorted(r.hit_id for r in read_batches(spark, f["out"]).collect()) == [1, 2]
    reported = read_batches(spark, f["quarantine"]).collect()
    assert sorted(os.path.basename(r.path) for r in reported) == ["broken.parquet", "hits.txt"]


def test_daily_visitors_count_hits_that_arrive_days_late(spark):
    f = _folders()
    day = 86_400_000
    for hit in (_hit(1, 1, event_ms=5 * day), _hit(2, 2, event_ms=6 * day), _hit(3, 3, event_ms=day)):
        _land(spark, [hit], "web_hits", f["landing"])
        jobs.run_daily_visitors_approx(spark, f["landing"], f["ckpt"], f["out"])
    got = jobs.daily_visitors_approx(spark, f["out"]).collect()
    assert len(got) == 3 and all(r.approx_visitors == 1 for r in got)


def test_batched_sink_caps_files_and_writes_once(spark):
    f = _folders()
    _land(spark, _readings(range(1, 11)), "sensor_readings", f["landing"])
    jobs.run_batched_sink(spark, f["landing"], f["ckpt"], f["out"], threshold=3)
    _land(spark, _readings(range(11, 13)), "sensor_readings", f["landing"])
    jobs.run_batched_sink(spark, f["landing"], f["ckpt"], f["out"], threshold=3)
    out = spark.read.parquet(f["out"])
    assert sorted(r.seq for r in out.collect()) == list(range(1, 13))
    sizes = [pq.ParquetFile(p).metadata.num_rows for p in glob.glob(os.path.join(f["out"], "*.parquet"))]
    assert max(sizes) <= 3


def test_watermarked_counts_drop_late_hits_across_batches(spark):
    f = _folders()
    deliveries = [[(1, 1000), (2, 2000)], [(3, 20000)], [(4, 3000)], [(5, 4000)]]
    for k, batch in enumerate(deliveries):
        _land(spark, [_hit(i, 10 * k + j, event_ms=ms) for j, (i, ms) in enumerate(batch)], "web_hits", f["landing"])
        jobs.run_watermarked_site_counts(spark, f["landing"], f["ckpt"], f["state"], f["out"], size_us=5_000_000)
    result = jobs.close_watermarked_site_counts(spark, f["state"], f["out"])
    got = sorted((r.window_start, r.hit_count, r.late_count) for r in result.collect())
    assert got == [(T0, 2, 2), (T0 + dt.timedelta(seconds=20), 1, 2)]


def test_line_feed_parse_quarantines(spark):
    f = _folders()
    lines = ["1,1000,5", "2,2000,", "3,x,1", "4,4000,7,9", "+5,5000,-1"]
    spark.createDataFrame([(v,) for v in lines], "value string").coalesce(1).write.text(f["landing"])
    jobs.run_line_feed_parse(spark, f["landing"], f["ckpt"], f["out"], f["quarantine"])
    parsed = sorted(tuple(r) for r in read_batches(spark, f["out"]).select("sensor_key", "ts_ms", "reading").collect())
    assert parsed == [(1, 1000, 5), (5, 5000, -1)]
    assert read_batches(spark, f["quarantine"]).count() == 3


def test_running_counts_keep_last_update(spark):
    f = _folders()
    _land(spark, [_hit(1, 1, website="a"), _hit(2, 2, website="a")], "web_hits", f["landing"])

    def feed():
        return spark.readStream.schema(SCHEMAS["web_hits"]).parquet(f["landing"])

    jobs.run_running_counts(spark, feed(), "website", f["ckpt"], f["out"], print_rows=5)
    _land(spark, [_hit(3, 3, website="b"), _hit(3, 3, website="a")], "web_hits", f["landing"])
    jobs.run_running_counts(spark, feed(), "website", f["ckpt"], f["out"])
    updates = read_batches(spark, f["out"])
    assert updates.where(F.col("batch_id") == 1).count() == 2
    assert sorted(tuple(r) for r in jobs.final_counts(spark, f["out"], "website").collect()) == [("a", 3), ("b", 1)]


def test_long_running_count_windows_stop_and_resume(spark):
    f = _folders()
    for seqs in (range(1, 16), range(16, 31)):
        _land(spark, _readings(seqs), "sensor_readings", f["landing"])
        query = live.run_reading_groups(spark, f["landing"], f["ckpt"], f["state"], f["out"], 10, every="1 second")
        query.processAllAvailable()
        query.stop()
    assert _groups(spark, f) == [(0, 55), (1, 155), (2, 255)]
