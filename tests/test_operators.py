"""Operator edge cases on small tables built here, checked against hand results
or brute force."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from eddy.operators.count_windows import count_window_groups
from eddy.operators.iterate import IterationLimitReached, iterate_affine, iterate_until
from eddy.operators.joins import as_of_lookup, exclude_listed, hinted_join
from eddy.operators.routing import select_route, with_route_labels
from eddy.operators.scan import (
    busy_key_bucket,
    prefix_scan,
    running_count,
    running_distinct,
    running_max,
    running_min,
    running_sum,
)
from eddy.operators.time_windows import (
    gap_session_totals, sliding_totals, with_gap_sessions, with_sliding_windows, with_tumbling_window,
)
from eddy.operators.watermarks import closed_at, with_feed_watermark
from eddy.plans.sales import count_trigger, rolling_aggregates, rolling_mean


def _sales(spark, rows):
    import datetime as dt

    base = dt.datetime(2026, 5, 1)
    data = [
        (seq, "01-01-2026", month, "C1", product, profit, base + dt.timedelta(seconds=seq))
        for seq, month, product, profit in rows
    ]
    return spark.createDataFrame(
        data, "seq long, sale_date string, month string, category string, product string, profit int, arrival_time timestamp"
    )


ROLLING_ROWS = [
    (1, "Jan", "pen", 30), (2, "Jan", "ink", 10), (3, "Feb", "pad", 7), (4, "Jan", "cap", 10),
    (5, "Jan", "map", 45), (6, "Jan", "mug", 45), (7, "Jan", "tag", 4),
]


def test_rolling_aggregates_ties_go_to_earliest(spark):
    out = {r.seq: r for r in rolling_aggregates(_sales(spark, ROLLING_ROWS)).collect()}
    assert [out[s].running_sum for s in range(1, 8)] == [30, 40, 7, 50, 95, 140, 144]
    assert [out[s].min_product for s in range(1, 8)] == ["pen", "ink", "pad", "ink", "ink", "ink", "tag"]
    assert [out[s].max_product for s in range(1, 8)] == ["pen", "pen", "pad", "pen", "map", "map", "map"]
    assert {out[s].first_product for s in (1, 2, 4, 5, 6, 7)} == {"pen"}
    means = {r.seq: r.running_mean for r in rolling_mean(_sales(spark, ROLLING_ROWS)).collect()}
    assert means[4] == pytest.approx(50 / 3) and means[5] == 23.75 and means[7] == 24.0


def test_count_trigger_is_cumulative(spark):
    rows = [tuple(r) for r in count_trigger(_sales(spark, ROLLING_ROWS), 3).select(
        "month", "first_product", "running_profit", "running_count").collect()]
    assert sorted(rows) == [("Jan", "pen", 50, 3), ("Jan", "pen", 144, 6)]


def test_prefix_scan_matches_brute_force(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice("abc"), rng.randint(0, 50), rng.randint(-5, 5)) for i in range(400)]
    df = spark.createDataFrame(rows, "seq long, k string, t long, v long")
    out = prefix_scan(
        df,
        [running_sum("s", "v"), running_count("c"), running_min("mn", "v"), running_max("mx", "v"),
         running_distinct("d")],
        keys=["k"], order=["t", "seq"], bucket=F.floor(F.col("t") / 7),
    ).collect()
    got = {r.seq: (r.s, r.c, r.mn, r.mx, r.d) for r in out}
    for seq, k, t, v in rows:
        before = [r for r in rows if r[1] == k and (r[2], r[0]) <= (t, seq)]
        vals = [r[3] for r in before]
        assert got[seq] == (sum(vals), len(vals), min(vals), max(vals), len({(r[2], r[0]) for r in before}))


def test_prefix_scan_exclusive_max_without_key(spark):
    rows = [(i, (i * 37) % 101) for i in range(200)]
    df = spark.createDataFrame(rows, "seq long, t long")
    out = prefix_scan(df, [running_max("m", "t")], order=["seq"], bucket=F.floor(F.col("seq") / 16),
                      exclusive=True).collect()
    got = {r.seq: r.m for r in out}
    for seq, _ in rows:
        earlier = [t for s, t in rows if s < seq]
        assert got[seq] == (max(earlier) if earlier else None)


def test_running_distinct_repeats_for_duplicates(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a"), (4, "c")], "seq long, v string")
    first = df.groupBy("v").agg(F.min("seq").alias("first_seq"))
    flagged = df.join(first, "v").withColumn("new", (F.col("seq") == F.col("first_seq")).cast("int"))
    out = prefix_scan(flagged, [running_sum("n", "new")], order=["seq"], bucket=F.lit(0))
    assert [r.n for r in out.orderBy("seq").collect()] == [1, 2, 2, 3]


def test_tumbling_window_edges(spark):
    df = spark.createDataFrame([(0,), (4,), (5,)], "ms long")
    w = with_tumbling_window(df, F.col("ms") * 1000, 5000)
    counts = sorted(tuple(r) for r in w.groupBy("window_start").count().select(F.unix_millis("window_start"), "count").collect())
    assert counts == [(0, 2), (5, 1)]


def test_sliding_windows_each_row_twice(spark):
    df = spark.createDataFrame([(3000,)], "ms long")
    w = with_sliding_windows(df, F.col("ms") * 1000, 4_000_000, 2_000_000)
    assert sorted(r[0] for r in w.select(F.unix_millis("window_start")).collect()) == [0, 2000]


def test_gap_sessions_exact_gap_stays_together(spark):
    df = spark.createDataFrame([(0,), (1000,), (2001,), (3001,)], "ms long")
    s = with_gap_sessions(df, F.col("ms") * 1000, 1_000_000, bucket_us=1_500_000)
    sizes = sorted(r[1] for r in s.groupBy("session_start_us").count().collect())
    assert sizes == [2, 2]


def test_gap_sessions_span_many_buckets(spark):
    rows = [(i * 900,) for i in range(50)] + [(100_000,)]
    df = spark.createDataFrame(rows, "ms long")
    s = with_gap_sessions(df, F.col("ms") * 1000, 1_000_000, bucket_us=2_000_000)
    sizes = sorted(r[1] for r in s.groupBy("session_start_us").count().collect())
    assert sizes == [1, 50]


def test_batch_watermark_drops_closed_windows(spark):
    rows = [(1, 1000, 1), (2, 2000, 2), (3, 20000, 4), (4, 3000, 8), (5, 4000, 16)]
    df = spark.createDataFrame(rows, "seq long, ms long, v long")
    wm = with_feed_watermark(df, F.col("ms") * 1000, order=["seq"], bucket=F.lit(0), delay_us=3_500_000)
    w = with_tumbling_window(wm, F.col("ms") * 1000, 5_000_000)
    kept = w.where(~closed_at(F.unix_micros("window_end"), F.col("watermark_us")))
    sums = sorted(tuple(r) for r in kept.groupBy(F.unix_millis("window_start")).agg(F.sum("v")).collect())
    assert sums == [(0, 3), (20000, 4)]


def test_count_windows_reset_and_skip_incomplete(spark):
    rows = [(i, 1, i) for i in range(1, 24)]
    df = spark.createDataFrame(rows, "seq long, key long, v long")
    g = count_window_groups(df, "v", 10, keys=["key"], order=["seq"], bucket=F.floor(F.col("seq") / 4),
                            seq="seq", with_values=True)
    out = sorted((r.group_index, r.total, r.first_seq, r.last_seq) for r in g.collect())
    assert out == [(0, 55, 1, 10), (1, 155, 11, 20)]
    first = g.where("group_index = 0").first()
    text = "".join(f" {v}" for v in first["values"])
    assert text == " 1 2 3 4 5 6 7 8 9 10"


def test_iterate_until_counts_steps(spark):
    df = spark.createDataFrame([(s,) for s in range(6)], "seed long")
    out = iterate_until(df, "seed", lambda v: v + 1, lambda v: v == 10, max_iterations=20, checkpoint_every=3)
    assert sorted((r.seed, r.final_value, r.steps) for r in out.collect()) == [(s, 10, 10 - s) for s in range(6)]


def test_iterate_until_raises_at_limit(spark):
    df = spark.createDataFrame([(10,), (11,)], "seed long")
    with pytest.raises(IterationLimitReached):
        iterate_until(df, "seed", lambda v: v + 1, lambda v: v == 10, max_iterations=5)


def test_iterate_affine_agrees_with_loop(spark):
    df = spark.createDataFrame([(s,) for s in (-3, 0, 4, 10, 11)], "seed long")
    done, never = iterate_affine(df, "seed", 1, 10, max_iterations=100)
    assert sorted((r.seed, r.steps) for r in done.collect()) == [(-3, 13), (0, 10), (4, 6), (10, 0)]
    assert [r.seed for r in never.collect()] == [11]
    with pytest.raises(IterationLimitReached):
        iterate_affine(df, "seed", 1, 10, max_iterations=5)


def test_integer_division_truncates_toward_zero(spark):
    df = spark.createDataFrame([(1, 3), (1, 4), (2, -3), (2, -4)], "k int, v int")
    out = dict(df.groupBy("k").agg(F.expr("sum(CAST(v AS BIGINT)) div count(v)")).collect())
    assert out == {1: 3, 2: -3}


def test_parity_routes_negative_odd(spark):
    df = spark.createDataFrame([(-3,), (0,), (4,), (7,)], "value int")
    routed = with_route_labels(df, {"even": F.col("value") % 2 == 0, "odd": F.col("value") % 2 != 0})
    assert sorted(r.value for r in select_route(routed, "even").collect()) == [0, 4]
    assert sorted(r.value for r in select_route(routed, "odd").collect()) == [-3, 7]


def test_as_of_lookup(spark):
    import datetime as dt

    def t(s):
        return dt.datetime(2026, 5, 1) + dt.timedelta(seconds=s)

    events = spark.createDataFrame([(1, "X", t(1)), (3, "X", t(3)), (5, "X", t(5)), (6, "Y", t(6))],
                                   "id long, k string, at timestamp")
    versions = spark.createDataFrame([("X", "A", t(2)), ("X", "B", t(4)), ("X", "C", t(4))],
                                     "k2 string, v string, pub timestamp")
    out = as_of_lookup(events, versions, event_key="k", event_time="at", version_key="k2",
                       version_time="pub", version_value="v", out="line")
    assert sorted((r.id, r.line) for r in out.collect()) == [(3, "A"), (5, "C")]


def test_exclusion_and_hinted_join_plans(spark):
    people = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id long, name string")
    listed = spark.createDataFrame([(2,), (2,), (9,)], "id long")
    kept = exclude_listed(people, listed, "id")
    assert sorted(r.id for r in kept.collect()) == [1, 3]
    assert "BroadcastHashJoin" in kept._jdf.queryExecution().executedPlan().toString() or "Broadcast" in \
        kept._jdf.queryExecution().toString()
    places = spark.createDataFrame([(1, "X"), (1, "Y"), (4, "Z")], "id long, state string")
    for strategy, op in [("broadcast_left", "BroadcastHashJoin"), ("merge", "SortMergeJoin"),
                         ("shuffle_hash_right", "ShuffledHashJoin")]:
        j = hinted_join(people, places, "id", "inner", strategy)
        assert sorted(tuple(r) for r in j.collect()) == [(1, "a", "X"), (1, "a", "Y")]
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        try:
            assert op in j._jdf.queryExecution().executedPlan().toString()
        finally:
            spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_recursive_iteration_stops_at_the_callers_limit(spark, sf_small):
    from eddy.plans.readings import readings_iterate_sequence

    got = readings_iterate_sequence(spark, sf_small, target=3, max_steps=3).collect()
    assert sorted((r.seed, r.final_value, r.steps) for r in got) == [(0, 3, 3), (1, 3, 2), (2, 3, 1), (3, 3, 0)]
    with pytest.raises(Exception, match="still active after 2 iterations"):
        readings_iterate_sequence(spark, sf_small, target=3, max_steps=2).collect()


def test_sequence_up_to_any_sensor_key(spark, tmp_path):
    from eddy.plans.readings import readings_iterate_sequence

    for largest, want in ((2**63 - 1, [(0, 2, 2**63 - 3), (1, 1, 2**63 - 3), (2, 0, 2**63 - 3)]), (1, [(0, 2, 0), (1, 1, 0)]), (-4, [])):
        rows = spark.range(1).selectExpr("id AS seq", f"{largest}L AS sensor_key", "id AS ts_ms", "id AS reading", "timestamp_seconds(id) AS arrival_time")
        rows.write.parquet(f"{tmp_path}/{largest}/sensor_readings.parquet")
        got = readings_iterate_sequence(spark, f"{tmp_path}/{largest}", target=2).collect()
        assert sorted((r.seed, r.steps, r.above_target) for r in got) == want


def test_busy_keys_are_split_and_others_are_not(spark):
    df = spark.createDataFrame([("busy", i) for i in range(50)] + [(f"k{i}", i) for i in range(20)] + [("late", None)], "k string, v long")
    got = df.select("k", "v", busy_key_bucket(df, ["k"], F.floor(F.col("v") / 10), rows_at_once=30).alias("b")).collect()
    assert all(r.b == (None if r.v is None else r.v // 10 if r.k == "busy" else 0) for r in got)


def test_sliding_totals_and_sessions_equal_labelled_rows(spark):
    """Panes and fragments give what summing up every row per window and session gives, whatever the slices."""
    df = spark.createDataFrame([(i % 2, i * i * 7 % 1000, i) for i in range(200)], "k long, t long, v long").withColumn("wm", F.col("t") - 40 + F.col("v") % 60)
    totals = [running_sum("total", "v"), running_count("n")]
    for size, slide in ((30, 20), (20, 20), (10, 25), (60, 7)):
        rows = with_sliding_windows(df, F.col("t"), size, slide).where(F.unix_micros("window_end") > F.col("wm"))
        want = rows.groupBy("k", "window_start", "window_end").agg(F.sum("v").alias("total"), F.count("*").alias("n"))
        got = sliding_totals(df, F.col("t"), size, slide, totals, keys=["k"], watermark_us=F.col("wm")).select(*want.columns)
        assert sorted(got.collect()) == sorted(want.collect())
    want = with_gap_sessions(df, F.col("t"), 9, keys=["k"], bucket_us=100).groupBy("k", "session_start_us").agg(F.sum("v"), F.count("*"))
    for bucket in (5, 100, 10_000):
        got = gap_session_totals(df, F.col("t"), 9, totals, keys=["k"], bucket_us=bucket).select("k", "first_us", "total", "n")
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
