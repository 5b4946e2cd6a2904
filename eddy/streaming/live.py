"""Live figures: running values, groups, sessions and windows that go on from one delivery to the next.

Each job reads the files that have landed, in feed order, and stops; the next call goes
on from there. What a micro-batch needs to know of everything before it (totals per
key, unfinished groups, open windows) is small and is carried in the job's ``state``
folder, so a micro-batch is an ordinary distributed query: running values are computed
over slices of time, and a key that holds most of the feed uses many tasks.

Where the feed is cut into files and micro-batches changes nothing. A repeated
micro-batch starts from the same state and overwrites its own output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eddy.functions.timecols import bucket_of, duration_us, micros, utc_day
from eddy.operators.joins import exclude_listed
from eddy.operators.scan import RunningAgg, prefix_scan, running_count, running_max, running_min, running_sum, running_totals
from eddy.operators.time_windows import gap_session_totals
from eddy.operators.watermarks import closed_at, with_feed_watermark
from eddy.plans.hits import is_abroad, longer_than_mean, site_windows_processed
from eddy.sources.tables import SCHEMAS
from eddy.streaming.feeds import LINE_ORDER, ordered_text_feed, parquet_feed, run_available, with_line_order
from eddy.streaming.jobs import parse_reading_lines
from eddy.streaming.sinks import BATCH_COLUMN, carried, carry, read_batch, read_days, read_output, write_batch, write_days

# Time that one task puts in order at once.
SLICE_US = duration_us(1, "min")


def _run(feed: DataFrame, checkpoint: str, callback: Callable[[DataFrame, int], None], every: str | None = None) -> StreamingQuery:
    """Works through what has landed and stops or, with ``every``, looks for more that often until the query is stopped."""
    writer = feed.writeStream.foreachBatch(callback).option("checkpointLocation", checkpoint)
    return run_available(writer) if every is None else writer.trigger(processingTime=every).start()


def _slice(time: str) -> Column:
    return bucket_of(micros(time), SLICE_US)


# ---------------------------------------------------------------- sales so far

SALES_MONITOR_SCHEMA = (
    "seq bigint, month string, first_category string, first_product string, running_count bigint, running_profit bigint, "
    "running_min int, min_seq bigint, min_product string, running_max int, max_seq bigint, max_product string, reported boolean"
)


def _monitored() -> list[RunningAgg]:
    profit, at = F.col("profit"), micros("arrival_time").alias("at")
    return [
        running_count("running_count"),
        running_sum("running_profit", profit.cast("bigint")),
        running_min("first", F.struct(at, "seq", "category", "product")),
        running_min("lowest", F.struct(profit, at, "seq", "product")),
        running_max("highest", F.struct(profit, (-micros("arrival_time")).alias("at"), (-F.col("seq")).alias("before"), "seq", "product")),
    ]


def run_sales_monitor(
    spark: SparkSession, landing: str, checkpoint: str, state: str, output: str, reports: str, every: int = 5,
    max_files_per_trigger: int | None = None,
) -> None:
    """Per sale its month's count, profit, lowest and highest sale so far, to ``output``.

    The rows of each ``every``-th sale of a month go to ``reports`` as well. On ties the
    earliest sale holds the lowest or highest profit. Sales without a profit are skipped.
    """

    def callback(batch: DataFrame, batch_id: int) -> None:
        sales, before = batch.where("profit is not null"), carried(spark, state, batch_id - 1)
        rows = prefix_scan(sales, _monitored(), keys=["month"], order=["arrival_time", "seq"], bucket=_slice("arrival_time"), before=before)
        write_batch(rows.select(
            "seq", "month", F.col("first.category").alias("first_category"), F.col("first.product").alias("first_product"),
            "running_count", "running_profit",
            F.col("lowest.profit").alias("running_min"), F.col("lowest.seq").alias("min_seq"), F.col("lowest.product").alias("min_product"),
            F.col("highest.profit").alias("running_max"), F.col("highest.seq").alias("max_seq"), F.col("highest.product").alias("max_product"),
            (F.col("running_count") % every == 0).alias("reported"),
        ), output, batch_id)
        write_batch(read_batch(spark, output, batch_id).where("reported"), reports, batch_id)
        carry(running_totals(sales, _monitored(), ["month"], before), state, batch_id)

    _run(parquet_feed(spark, landing, SCHEMAS["sale_records"], max_files_per_trigger), checkpoint, callback)


def rolling_profit(spark: SparkSession, output: str) -> DataFrame:
    """The month's profit sum, count and mean so far per sale, from the output of ``run_sales_monitor``."""
    rows = read_output(spark, output, SALES_MONITOR_SCHEMA)
    mean = F.col("running_profit").cast("double") / F.col("running_count")
    return rows.select("seq", "month", F.col("running_profit").alias("running_sum"), "running_count", mean.alias("running_mean"))


# ---------------------------------------------------------------- distinct hits so far

DISTINCT_HITS_SCHEMA = "website string, hit_id bigint, arrival_time timestamp, distinct_so_far bigint"


def run_distinct_hits(spark: SparkSession, landing: str, checkpoint: str, state: str, output: str, counted: Column | None = None) -> None:
    """Per hit from abroad the distinct hits seen so far on its website, to ``output``.

    Equal ``hit_id`` means a copy; however late it comes, it gets the row of its original.
    Copies share their arrival time, so the output itself tells which hits are known: of
    its days only those that a micro-batch touches are read, and of these only files of the
    same time. ``counted`` chooses other hits than those from abroad.
    """
    chosen = (is_abroad() if counted is None else counted) & F.col("arrival_time").isNotNull()
    hit = ["website", "hit_id", "arrival_time"]
    running = [running_count("distinct_so_far")]

    def callback(batch: DataFrame, batch_id: int) -> None:
        hits = batch.where(chosen).groupBy(*hit).agg(F.count("*").alias("copies"))
        days = hits.groupBy(utc_day("arrival_time").alias("day")).agg(F.min("arrival_time").alias("lo"), F.max("arrival_time").alias("hi")).collect()
        if not days:
            carry(carried(spark, state, batch_id - 1) or spark.createDataFrame([], "website string, distinct_so_far bigint"), state, batch_id)
            return
        output_days = lambda before: read_days(spark, output, [r.day for r in days], DISTINCT_HITS_SCHEMA, before)
        seen = output_days(batch_id).where(F.col("arrival_time").between(min(r.lo for r in days), max(r.hi for r in days)))
        hits = hits.join(seen.groupBy(*hit).agg(F.min("distinct_so_far").alias("known")), hit, "left")
        before = carried(spark, state, batch_id - 1)
        new = prefix_scan(
            hits.where("known is null"), running, keys=["website"], order=["arrival_time", "hit_id"], bucket=_slice("arrival_time"), before=before
        )
        rows = new.drop("known").unionByName(hits.where("known is not null").withColumnRenamed("known", "distinct_so_far"))
        rows = rows.select(*hit, "distinct_so_far", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")).drop("copy")
        write_days(rows, output, batch_id, utc_day("arrival_time"))
        counts = output_days(batch_id + 1).where(F.col(BATCH_COLUMN) == batch_id).select("website", "distinct_so_far")
        if before is not None:
            counts = counts.unionByName(before)
        carry(counts.groupBy("website").agg(F.max("distinct_so_far").alias("distinct_so_far")), state, batch_id)

    _run(parquet_feed(spark, landing, SCHEMAS["web_hits"]), checkpoint, callback)


# ---------------------------------------------------------------- groups of readings

READING_GROUPS_SCHEMA = "sensor_key bigint, group_index bigint, values_text string, reduced bigint"


def run_reading_groups(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    state: str,
    output: str,
    n: int = 10,
    combine: Callable[[Column, Column], Column] = lambda total, reading: total + reading,
    every: str | None = None,
) -> StreamingQuery:
    """Lists each sensor's readings in groups of ``n`` and folds them with ``combine``, to ``output``.

    ``combine`` takes what has been folded so far and the next reading, from the first
    reading on. A group is written once it is complete; until then its readings wait.
    With ``every`` (such as ``1 second``) the job keeps running until the returned query is stopped.
    """
    position = [running_count("position")]

    def callback(batch: DataFrame, batch_id: int) -> None:
        readings, before = batch.where("reading is not null"), carried(spark, f"{state}/positions", batch_id - 1)
        placed = prefix_scan(readings, position, keys=["sensor_key"], order=["arrival_time", "seq"], bucket=_slice("arrival_time"), before=before)
        placed = placed.select("sensor_key", "position", "reading")
        waiting = carried(spark, f"{state}/groups", batch_id - 1)
        if waiting is not None:
            waiting = waiting.where(F.size("readings") < n).select("sensor_key", F.inline("readings"))
            placed = placed.unionByName(waiting)
        groups = placed.groupBy("sensor_key", F.expr(f"(position - 1) div {n}").alias("group_index")).agg(
            F.array_sort(F.collect_list(F.struct("position", "reading"))).alias("readings")
        )
        carry(groups, f"{state}/groups", batch_id)
        values = F.col("readings.reading")
        listed = F.array_join(F.transform(values, lambda v: F.concat(F.lit(" "), v.cast("string"))), "")
        folded = F.aggregate(F.slice(values, 2, n), values[0], combine)
        complete = carried(spark, f"{state}/groups", batch_id).where(F.size("readings") == n)
        write_batch(complete.select("sensor_key", "group_index", listed.alias("values_text"), folded.alias("reduced")), output, batch_id)
        carry(running_totals(readings, position, ["sensor_key"], before), f"{state}/positions", batch_id)

    return _run(parquet_feed(spark, landing, SCHEMAS["sensor_readings"]), checkpoint, callback, every)


# ---------------------------------------------------------------- readings far from the usual

OUTLIERS_SCHEMA = "seq bigint, sensor_key bigint, arrival_time timestamp, reading bigint, usual bigint, spread decimal(20,0)"
# Readings of one sensor that a task looks at in a row.
POSITIONS_AT_ONCE = 100_000


def run_reading_outliers(
    spark: SparkSession, landing: str, checkpoint: str, state: str, output: str, recent: int = 15, times: int = 10
) -> None:
    """Readings that lie over ``times`` spreads from what is usual for their sensor, to ``output``.

    Usual is the median of the sensor's ``recent`` readings just before (an odd number),
    spread the median of their distances from it. A sensor's first readings are not judged.
    A busy sensor's readings are judged in stretches; each begins with the last ones of the
    stretch before.
    """
    running = [running_count("position")]

    def callback(batch: DataFrame, batch_id: int) -> None:
        readings, before = batch.where("reading is not null"), carried(spark, f"{state}/positions", batch_id - 1)
        placed = prefix_scan(readings, running, keys=["sensor_key"], order=["arrival_time", "seq"], bucket=_slice("arrival_time"), before=before)
        placed, earlier = placed.drop("ts_ms"), carried(spark, f"{state}/recent", batch_id - 1)
        new = placed.withColumn("new", F.lit(True))
        if earlier is not None:
            new = new.unionByName(earlier.withColumn("new", F.lit(False)))
        stretches = F.expr(f"array_distinct(array(position div {POSITIONS_AT_ONCE}, (position + {recent}) div {POSITIONS_AT_ONCE}))")
        spread_out = new.withColumn("stretch", F.explode(stretches))
        last = Window.partitionBy("sensor_key", "stretch").orderBy("position").rowsBetween(-recent, -1)
        judged = spread_out.withColumn("last", F.sort_array(F.collect_list("reading").over(last)))
        judged = judged.where(f"new and stretch = position div {POSITIONS_AT_ONCE} and size(last) = {recent}")
        distance = lambda v: F.abs(v.cast("decimal(20,0)") - F.col("usual"))
        judged = judged.withColumn("usual", F.col("last")[recent // 2])
        judged = judged.withColumn("spread", F.sort_array(F.transform("last", distance))[recent // 2].cast("decimal(20,0)"))
        outliers = judged.where(distance(F.col("reading")) > F.col("spread") * times)
        write_batch(outliers.select("seq", "sensor_key", "arrival_time", "reading", "usual", "spread"), output, batch_id)

        carry(running_totals(readings, running, ["sensor_key"], before), f"{state}/positions", batch_id)
        newest = carried(spark, f"{state}/positions", batch_id).withColumnRenamed("position", "newest")
        kept = new.drop("new").join(newest, "sensor_key").where(F.col("position") > F.col("newest") - recent)
        carry(kept.drop("newest"), f"{state}/recent", batch_id)

    _run(parquet_feed(spark, landing, SCHEMAS["sensor_readings"]), checkpoint, callback)


# ---------------------------------------------------------------- headcount under a fixed list

STAFF_HEADCOUNT_SCHEMA = "line_no bigint, dept string, headcount bigint"
# Lines of one department that a task puts in order at once.
SLICE_LINES = 200_000


def run_headcount(spark: SparkSession, landing: str, excluded: DataFrame, checkpoint: str, state: str, output: str) -> None:
    """Running count per department of employee lines whose ``emp_id`` isn't on a fixed exclusion list."""
    running = [running_count("headcount")]

    def callback(batch: DataFrame, batch_id: int) -> None:
        kept, before = exclude_listed(batch, excluded, "emp_id"), carried(spark, state, batch_id - 1)
        rows = prefix_scan(kept, running, keys=["dept"], order=["line_no"], bucket=F.expr(f"line_no div {SLICE_LINES}"), before=before)
        write_batch(rows.select("line_no", "dept", "headcount"), output, batch_id)
        carry(running_totals(kept, running, ["dept"], before), state, batch_id)

    _run(parquet_feed(spark, landing, SCHEMAS["employee_records"]), checkpoint, callback)


# ---------------------------------------------------------------- headcount under a changing list

HEADCOUNT_SCHEMA = "line_seq bigint, dept string, headcount bigint"


def _headcounts(lines: DataFrame, listed: DataFrame, before: DataFrame | None) -> DataFrame:
    """The running count of each department over ``lines`` whose employee was not listed before they were read."""
    kept = lines.join(listed.select("emp_id", "listed_from"), "emp_id", "left").where("listed_from is null or listed_from >= read_time")
    counted = prefix_scan(
        kept, [running_count("headcount")], keys=["dept"], order=["read_time", "line_seq"], bucket=_slice("read_time"), before=before
    )
    return counted.select("line_seq", "dept", "headcount")


def run_evolving_headcount(spark: SparkSession, lines_landing: str, list_landing: str, checkpoint: str, state: str, output: str) -> None:
    """Running headcount per department of staff lines, leaving out employees who were on the exclusion list by then.

    Lines and list arrive in two folders, each in its own order and at its own pace. A
    line is judged once the list has come as far as the time at which the line was read;
    until then it waits in ``state``, so it makes no difference which of the two comes
    first. ``evolving_headcount`` judges the lines that still wait when a feed has ended.
    """
    lines = parquet_feed(spark, lines_landing, SCHEMAS["staff_feed"]).select("line_seq", "emp_id", "dept", "read_time")
    entries = parquet_feed(spark, list_landing, SCHEMAS["excluded_employees"]).select("emp_id", "listed_time")

    def callback(batch: DataFrame, batch_id: int) -> None:
        new = batch.where("listed_time is not null").groupBy("emp_id").agg(F.min("listed_time").alias("listed_from"), F.max("listed_time").alias("listed_to"))
        known = carried(spark, f"{state}/listed", batch_id - 1)
        if known is not None:
            new = new.unionByName(known).groupBy("emp_id").agg(F.min("listed_from").alias("listed_from"), F.max("listed_to").alias("listed_to"))
        carry(new, f"{state}/listed", batch_id)
        listed = carried(spark, f"{state}/listed", batch_id)
        until = F.lit(listed.agg(F.max(micros("listed_to"))).first()[0]).cast("bigint")

        waiting, earlier = batch.where("line_seq is not null").drop("listed_time"), carried(spark, f"{state}/waiting", batch_id - 1)
        if earlier is not None:
            waiting = waiting.unionByName(earlier)
        ready = F.coalesce(micros("read_time") <= until, F.lit(False))
        before = carried(spark, f"{state}/counts", batch_id - 1)
        write_batch(_headcounts(waiting.where(ready), listed, before), output, batch_id)
        carry(waiting.where(~ready), f"{state}/waiting", batch_id)
        counts = read_batch(spark, output, batch_id).select("dept", "headcount")
        if before is not None:
            counts = counts.unionByName(before)
        carry(counts.groupBy("dept").agg(F.max("headcount").alias("headcount")), f"{state}/counts", batch_id)

    _run(lines.unionByName(entries, allowMissingColumns=True), checkpoint, callback)


def evolving_headcount(spark: SparkSession, state: str, output: str) -> DataFrame:
    """At the end of both feeds: the rows written so far, and those of lines that waited for more of the list."""
    rows, waiting = read_output(spark, output, HEADCOUNT_SCHEMA), carried(spark, f"{state}/waiting")
    if waiting is None:
        return rows
    return rows.unionByName(_headcounts(waiting, carried(spark, f"{state}/listed"), carried(spark, f"{state}/counts")))


# ---------------------------------------------------------------- sessions of readings

SESSIONS_SCHEMA = "first_us bigint, last_us bigint, total bigint, reading_count bigint"
LATE_LINES_SCHEMA = "sensor_key bigint, ts_ms bigint, reading bigint, watermark_ms bigint"
_LATEST_MS = 2**63 // 1000 - duration_us(1, "d")


def run_reading_sessions(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    state: str,
    output: str,
    late: str,
    unreadable: str,
    gap_us: int = duration_us(10, "s"),
    delay_us: int = duration_us(3500, "ms"),
) -> None:
    """Sums up ``key,time,value`` lines per burst of event time, all sensors together.

    A line is late when its time plus the gap is no later than the watermark it sees, the
    latest time of the lines before it less ``delay_us``. Late lines go to ``late``,
    lines that can't be read to ``unreadable`` with their text. A session is written once no line can
    reach it any more; until then further lines may extend it or join it to another one.
    ``reading_sessions`` gives both kinds. Files are read in the order of their paths.
    """
    totals = [running_sum("total", F.col("reading")), running_count("reading_count")]

    def callback(batch: DataFrame, batch_id: int) -> None:
        lines = with_line_order(batch)
        parsed, rejected = parse_reading_lines(lines, keep=LINE_ORDER)
        in_range = F.abs("ts_ms") < _LATEST_MS
        text = F.concat_ws(",", "sensor_key", "ts_ms", "reading")
        write_batch(rejected.select("line").union(parsed.where(~in_range).select(text)), unreadable, batch_id)

        progress = carried(spark, f"{state}/latest", batch_id - 1)
        latest = progress.first()[0] if progress is not None else None
        seen = with_feed_watermark(
            parsed.where(in_range), F.col("ts_ms") * 1000, order=LINE_ORDER, bucket=F.struct(*LINE_ORDER[:2]), delay_us=delay_us
        )
        if latest is not None:
            seen = seen.withColumn("watermark_us", F.greatest("watermark_us", F.lit(latest - delay_us)))
        is_late = closed_at(F.col("ts_ms") * 1000 + gap_us, F.col("watermark_us"))
        dropped = seen.where(is_late).select("sensor_key", "ts_ms", "reading", F.expr("watermark_us div 1000").alias("watermark_ms"))
        write_batch(dropped, late, batch_id)

        open_sessions = carried(spark, f"{state}/open", batch_id - 1)
        until = open_sessions.agg(F.max("last_us")).first()[0] if open_sessions is not None else None
        sessions = gap_session_totals(
            seen.where(~is_late), F.col("ts_ms") * 1000, gap_us, totals, bucket_us=duration_us(10, "min"),
            open_sessions=open_sessions, open_until_us=None if until is None else until + gap_us,
        )
        newest = parsed.where(in_range).agg(F.max("ts_ms") * 1000).first()[0]
        latest = max((x for x in (latest, newest) if x is not None), default=None)
        # A line that isn't late yet lies less than a gap before the watermark, and reaches a gap further back.
        final = closed_at(F.col("last_us") + 2 * gap_us, F.lit(None if latest is None else latest - delay_us).cast("bigint"))
        carry(sessions.withColumn("final", final), f"{state}/sessions", batch_id)
        sessions = carried(spark, f"{state}/sessions", batch_id)
        write_batch(sessions.where("final").drop("final"), output, batch_id)
        carry(sessions.where("not final").drop("final"), f"{state}/open", batch_id)
        carry(spark.createDataFrame([(latest,)], "latest_us bigint"), f"{state}/latest", batch_id)

    _run(ordered_text_feed(spark, landing), checkpoint, callback)


def reading_sessions(spark: SparkSession, state: str, output: str, gap_us: int = duration_us(10, "s")) -> DataFrame:
    """All sessions as they stand now: finished ones, and those that further lines may still correct."""
    rows, still_open = read_output(spark, output, SESSIONS_SCHEMA), carried(spark, f"{state}/open")
    if still_open is not None:
        rows = rows.unionByName(still_open)
    end = F.timestamp_micros(F.col("last_us") + gap_us).alias("session_end")
    return rows.select(F.timestamp_micros("first_us").alias("session_start"), end, "total", "reading_count")


# ---------------------------------------------------------------- whole windows for a caller's function


def run_site_windows(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    state: str,
    output: str,
    process: Callable = longer_than_mean,
    schema: str | None = None,
    size_us: int = duration_us(10, "s"),
) -> None:
    """Hands all hits of each website and arrival window to ``process`` once the feed has passed the window's end.

    ``process`` and ``schema`` are those of ``site_windows_processed``; what it returns
    goes to ``output``. Hits of open windows wait in ``state``.
    """

    def callback(batch: DataFrame, batch_id: int) -> None:
        hits = batch.select("website", "arrival_time", "hit_id", "time_spent")
        newest = F.lit(hits.agg(F.max(micros("arrival_time"))).first()[0]).cast("bigint")
        waiting = carried(spark, state, batch_id - 1)
        if waiting is not None:
            hits = hits.unionByName(waiting)
        # The window that the newest hit lies in is the first one still open.
        is_open = F.coalesce(micros("arrival_time") >= newest - F.pmod(newest, F.lit(size_us)), F.lit(True))
        write_batch(site_windows_processed(hits.where(~is_open), process, schema, size_us), output, batch_id)
        carry(hits.where(is_open), state, batch_id)

    _run(parquet_feed(spark, landing, SCHEMAS["web_hits"]), checkpoint, callback)


def site_windows(
    spark: SparkSession, state: str, output: str, process: Callable = longer_than_mean, schema: str | None = None, size_us: int = duration_us(10, "s")
) -> DataFrame:
    """At the end of the feed: the rows of all windows, those that were still open included."""
    waiting = carried(spark, state)
    if waiting is None:
        waiting = spark.createDataFrame([], "website string, arrival_time timestamp, hit_id bigint, time_spent int")
    last = site_windows_processed(waiting, process, schema, size_us)
    return read_output(spark, output, last.schema).unionByName(last)
