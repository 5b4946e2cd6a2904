"""Live jobs on small made-up feeds: however a feed is cut, each job gives the rows that follow from the whole feed."""

from __future__ import annotations

import tempfile
from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from eddy.plans.hits import site_windows_processed
from eddy.sources.tables import SCHEMAS
from eddy.streaming import live
from eddy.streaming.sinks import carried, carry, read_output

T0 = datetime(2026, 5, 1, 12)
CUTS = [[1.0], [0.3, 0.35, 1.0]]


def at(seconds: float) -> datetime:
    return T0 + timedelta(seconds=seconds)


class Folders:
    """Folders of one job; any name gives one."""

    def __init__(self):
        self.base = tempfile.mkdtemp(prefix="eddy-live-")

    def __getattr__(self, name: str) -> str:
        return f"{self.base}/{name}"


def deliver(spark, table, rows, cuts, folder):
    """Land ``rows`` slice by slice; the caller runs the job after each."""
    start = 0
    for cut in cuts:
        end = round(len(rows) * cut)
        spark.createDataFrame(rows[start:end], SCHEMAS[table]).write.mode("append").parquet(folder)
        yield
        start = end


def tuples(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("cuts", CUTS)
def test_sales_monitor(spark, cuts):
    profits = [5, None, 5, -3, 8, 8, 2, -3, 9, 1, 0, 7]
    rows = [(i, "d", "May" if i % 4 else "may", f"c{i}", f"p{i}", p, at(i // 2)) for i, p in enumerate(profits)]
    f = Folders()
    for _ in deliver(spark, "sale_records", rows, cuts, f.landing):
        live.run_sales_monitor(spark, f.landing, f.checkpoint, f.state, f.out, f.reports, every=3)
    want, months = [], {}
    for seq, _, month, category, product, profit, _ in rows:
        if profit is not None:
            sales = months.setdefault(month, [])
            sales.append((profit, seq, product, category))
            low, high = min(sales, key=lambda s: s[0]), max(sales, key=lambda s: s[0])
            n = len(sales)
            want.append((seq, month, sales[0][3], sales[0][2], n, sum(s[0] for s in sales), *low[:3], *high[:3], n % 3 == 0))
    assert tuples(read_output(spark, f.out, live.SALES_MONITOR_SCHEMA)) == sorted(want, key=str)
    assert tuples(read_output(spark, f.reports, live.SALES_MONITOR_SCHEMA)) == sorted((w for w in want if w[-1]), key=str)


def hit(i: int, site: str, seconds: float, country: str | None = None, spent: int | None = None) -> tuple:
    return (i, None, "ip", None, country, site, spent, at(0), at(seconds))


def test_late_copy_gets_the_row_of_its_original(spark):
    rows = [hit(1, "a", 0), hit(2, "a", 1), hit(3, "b", 1), hit(4, "a", 2, "US"), hit(5, "a", 90_000), hit(5, "a", 90_000), hit(1, "a", 0), hit(6, "a", 90_001)]
    f = Folders()
    for _ in deliver(spark, "web_hits", rows, [0.5, 0.75, 1.0], f.landing):
        live.run_distinct_hits(spark, f.landing, f.checkpoint, f.state, f.out)
    got = tuples(read_output(spark, f.out, live.DISTINCT_HITS_SCHEMA).select("hit_id", "distinct_so_far"))
    assert got == [(1, 1), (1, 1), (2, 2), (3, 1), (5, 3), (5, 3), (6, 4)]


def test_groups_take_another_fold_and_wait_for_their_last_reading(spark):
    rows = [(i, i % 2, 0, None if i == 4 else 10 * i, at(i)) for i in range(14)]
    f = Folders()
    for _ in deliver(spark, "sensor_readings", rows, [0.2, 0.8, 1.0], f.landing):
        live.run_reading_groups(spark, f.landing, f.checkpoint, f.state, f.out, n=3, combine=lambda kept, r: F.greatest(kept - 1, r))
    assert tuples(read_output(spark, f.out, live.READING_GROUPS_SCHEMA)) == [
        (0, 0, " 0 20 60", 60), (0, 1, " 80 100 120", 120), (1, 0, " 10 30 50", 50), (1, 1, " 70 90 110", 110),
    ]


@pytest.mark.parametrize("list_first", [True, False])
def test_headcount_waits_for_the_list(spark, list_first):
    """An entry counts from the moment after it was listed on; the faster feed makes no difference."""
    lines = [(i, e, "n", "r", "d" if i < 5 else "d2", "c", at(t)) for i, (e, t) in enumerate([("x", 1), ("x", 2), ("x", 3), (None, 3), ("X", 4), ("y", 5), ("x", 9)])]
    entries = [(1, "x", "", "", "", "", at(2)), (2, "y", "", "", "", "", at(5)), (3, "x", "", "", "", "", at(8))]
    f = Folders()
    run = lambda: live.run_evolving_headcount(spark, f.landing, f.list, f.checkpoint, f.state, f.out)
    for table, folder in (("staff_feed", f.landing), ("excluded_employees", f.list)):
        spark.createDataFrame([], SCHEMAS[table]).write.parquet(folder)
    feeds = [("excluded_employees", entries, [0.4, 1.0], f.list), ("staff_feed", lines, [0.3, 1.0], f.landing)]
    for feed in feeds if list_first else feeds[::-1]:
        for _ in deliver(spark, *feed):
            run()
    assert tuples(live.evolving_headcount(spark, f.state, f.out)) == [(0, "d", 1), (1, "d", 2), (3, "d", 3), (4, "d", 4), (5, "d2", 1)]


@pytest.mark.parametrize("cuts", [[1], [3, 4, 5, 7]])
def test_sessions_join_and_set_lines_aside(spark, cuts):
    """20 s lies between two sessions and joins them; 1 s is late by then. The rest can't be read."""
    lines = ["1,0,5", "2,30000,7", "1,15000,1", "1,x,1", "1,50000,2", "3,1000,9", "2,,", "1,9223372036854775807,1"]
    f = Folders()
    ends = [*cuts[:-1], len(lines)]
    for i, (start, end) in enumerate(zip([0, *ends], ends)):
        path = f"{f.landing}/{i}"
        spark.createDataFrame([(x,) for x in lines[start:end]], "value string").coalesce(1).write.text(path)
        live.run_reading_sessions(spark, f"{f.landing}/*", f.checkpoint, f.state, f.out, f.late, f.unreadable, gap_us=15_000_000, delay_us=20_000_000)
    got = live.reading_sessions(spark, f.state, f.out, gap_us=15_000_000).select(F.unix_millis("session_start"), F.unix_millis("session_end"), "total", "reading_count")
    assert tuples(got) == [(0, 45_000, 13, 3), (50_000, 65_000, 2, 1)]
    assert tuples(read_output(spark, f.late, live.LATE_LINES_SCHEMA)) == [(3, 1000, 9, 30_000)]
    assert tuples(read_output(spark, f.unreadable, "line string")) == [("1,9223372036854775807,1",), ("1,x,1",), ("2,,",)]


def longest(hits: pd.DataFrame) -> pd.DataFrame:
    return hits.nlargest(1, "time_spent")[["hit_id"]]


@pytest.mark.parametrize("cuts", CUTS)
def test_python_function_gets_whole_windows(spark, cuts):
    rows = [hit(i, "ab"[i % 2], 3 * i, spent=i * 7 % 10) for i in range(12)]
    f = Folders()
    for _ in deliver(spark, "web_hits", rows, cuts, f.landing):
        live.run_site_windows(spark, f.landing, f.checkpoint, f.state, f.out, longest, "hit_id long")
    whole = site_windows_processed(spark.createDataFrame(rows, SCHEMAS["web_hits"]), longest, "hit_id long")
    assert tuples(live.site_windows(spark, f.state, f.out, longest, "hit_id long")) == tuples(whole)
    best = {}
    for r in rows:
        key = (r[5], (r[8] - T0).seconds // 10)
        best[key] = max(best.get(key, (-1, 0)), (r[6], r[0]))
    assert sorted(r.hit_id for r in whole.collect()) == sorted(i for _, i in best.values())


def test_carried_state_belongs_to_one_batch(spark):
    f = Folders()
    for n in range(3):
        carry(spark.createDataFrame([(n,)] * n, "x long"), f.state, n)
    assert carried(spark, f.state, -1) is None and carried(spark, f.other) is None
    assert [r.x for r in carried(spark, f.state).collect()] == [2, 2] and carried(spark, f.state, 1).count() == 1
    with pytest.raises(RuntimeError):
        carried(spark, f.state, 4)
