"""Bucket widths of the two-level scans are an execution detail: results must not
change when a key is cut into many small buckets or kept in one."""

from __future__ import annotations

from eddy.functions.timecols import duration_us
from eddy.plans import hits, readings, sales, staff


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_sales_scans(spark, odd_dir):
    s = sales.read_sales(spark, odd_dir)
    fine, coarse = duration_us(1, "s"), duration_us(30, "d")
    _same(sales.rolling_aggregates(s, fine), sales.rolling_aggregates(s, coarse))
    _same(sales.count_trigger(s, 5, fine), sales.count_trigger(s, 5, coarse))
    _same(sales.arrival_sessions(s, bucket_us=fine), sales.arrival_sessions(s, bucket_us=coarse))


def test_readings_and_staff_scans(spark, odd_dir):
    r = readings.read_readings(spark, odd_dir)
    _same(readings.watermarked(r, 3_500_000, duration_us(1, "s")), readings.watermarked(r, 3_500_000, duration_us(30, "d")))
    gap = duration_us(10, "s")
    _same(readings.event_sessions(r, gap, 3_500_000, bucket_us=duration_us(15, "s"))[0],
          readings.event_sessions(r, gap, 3_500_000, bucket_us=duration_us(30, "d"))[0])
    kept = staff.kept_lines(staff.read_employees(spark, odd_dir), staff.read_excluded(spark, odd_dir))
    _same(staff.running_headcount(kept, 7), staff.running_headcount(kept, 10**9))


def test_hits_scans(spark, odd_dir):
    h = hits.read_hits(spark, odd_dir)
    _same(hits.visitor_sessions(h, bucket_us=duration_us(5, "min")), hits.visitor_sessions(h, bucket_us=duration_us(30, "d")))
    _same(hits.running_distinct_records(h, duration_us(1, "s")), hits.running_distinct_records(h, duration_us(30, "d")))


def test_site_moves_do_not_depend_on_bucket(spark, sf_small):
    h = hits.read_hits(spark, sf_small)
    hourly = sorted(map(tuple, hits.site_moves(h).collect()))
    assert hourly and hourly == sorted(map(tuple, hits.site_moves(h, bucket_us=7 * 60_000_000).collect()))
