"""Sensor feed analyses: event-time windows and sessions under a watermark,
late-record reports and per-key count windows.

The feed order is ``(arrival_time, seq)``; event time is ``ts_ms``. The
watermark a reading sees is the largest event time among readings that arrived
before it, minus a delay. Readings with a null value are ignored throughout.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.timecols import bucket_of, duration_us, micros
from eddy.operators.count_windows import count_window_groups
from eddy.operators.iterate import iterate_recursively
from eddy.operators.scan import RunningAgg, busy_key_bucket, running_count, running_sum
from eddy.operators.time_windows import gap_session_totals, sliding_totals, with_tumbling_window
from eddy.operators.watermarks import closed_at, with_feed_watermark
from eddy.sources.generate import number_sequence
from eddy.sources.tables import read_table

# Arrival-time bucket of the watermark scan and event-time bucket of the
# session scans; each bounds the rows a single task sorts.
FEED_BUCKET_US = duration_us(1, "min")
SESSION_BUCKET_US = duration_us(10, "min")
WATERMARK_DELAY_US = duration_us(3500, "ms")


def read_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sensor_readings")


def _event_us() -> Column:
    return F.col("ts_ms") * F.lit(1000)


def watermarked(readings: DataFrame, delay_us: int = 0, bucket_us: int = FEED_BUCKET_US) -> DataFrame:
    """Non-null readings with ``event_us`` and the ``watermark_us`` each one saw."""
    r = readings.where(F.col("reading").isNotNull()).withColumn("event_us", _event_us())
    return with_feed_watermark(
        r,
        F.col("event_us"),
        order=["arrival_time", "seq"],
        bucket=bucket_of(micros("arrival_time"), bucket_us),
        delay_us=delay_us,
    )


def _window_totals(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys, "window_start", "window_end").agg(
        F.sum("reading").alias("total"), F.count(F.lit(1)).alias("reading_count")
    )


def event_tumbling_split(
    readings: DataFrame, size_us: int, delay_us: int = 0, keys: list[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Sum and count per tumbling event-time window, and the readings dropped because
    their window had already closed under the watermark they saw."""
    keys = keys or []
    w = with_tumbling_window(watermarked(readings, delay_us), F.col("event_us"), size_us)
    closed = closed_at(micros("window_end"), F.col("watermark_us"))
    dropped = w.where(closed).select("seq", "sensor_key", "ts_ms", "reading", "window_start", "watermark_us")
    return _window_totals(w.where(~closed), keys), dropped


def event_tumbling(readings: DataFrame, size_us: int, delay_us: int = 0, keys: list[str] | None = None) -> DataFrame:
    """Sum and count per tumbling event-time window, dropping readings whose window had closed."""
    return event_tumbling_split(readings, size_us, delay_us, keys)[0]


def _reading_totals() -> list[RunningAgg]:
    return [running_sum("total", F.col("reading")), running_count("reading_count")]


def event_sliding(readings: DataFrame, size_us: int, slide_us: int, delay_us: int = 0) -> DataFrame:
    """Sum and count per sliding event-time window; a late reading leaves only its closed windows."""
    totals = sliding_totals(
        watermarked(readings, delay_us), F.col("event_us"), size_us, slide_us, _reading_totals(), watermark_us=F.col("watermark_us")
    )
    return totals.select("window_start", "window_end", "total", "reading_count")


def event_sessions(
    readings: DataFrame,
    gap_us: int,
    delay_us: int = 0,
    keys: list[str] | None = None,
    bucket_us: int = SESSION_BUCKET_US,
) -> tuple[DataFrame, DataFrame]:
    """Sessions of kept readings split by event-time gaps over ``gap_us``, and the dropped rows.

    A reading is dropped when a watermark exists and its event time plus the
    gap is at or before it. Sessions end ``gap_us`` after their last reading.
    """
    seen = watermarked(readings, delay_us)
    dropped = closed_at(F.col("event_us") + F.lit(gap_us), F.col("watermark_us"))
    sessions = gap_session_totals(
        seen.where(~dropped), F.col("event_us"), gap_us, _reading_totals(), keys=keys or [], bucket_us=bucket_us
    )
    out = sessions.select(
        *(keys or []),
        F.timestamp_micros("first_us").alias("session_start"),
        F.timestamp_micros(F.col("last_us") + F.lit(gap_us)).alias("session_end"),
        "total",
        "reading_count",
    )
    return out, seen.where(dropped).select("seq", "sensor_key", "event_us", "reading")


def late_rows(readings: DataFrame, delay_us: int = WATERMARK_DELAY_US) -> DataFrame:
    """Readings whose event time is below the watermark they saw, with the lateness."""
    w = watermarked(readings, delay_us)
    wm_ms = F.floor(F.col("watermark_us") / F.lit(1000)).cast("bigint")
    late = w.where(F.col("event_us") < F.col("watermark_us"))
    return late.select(
        "seq",
        "sensor_key",
        "ts_ms",
        wm_ms.alias("watermark_ms"),
        (wm_ms - F.col("ts_ms")).alias("lateness_ms"),
    )


def lateness_profile(readings: DataFrame) -> DataFrame:
    """Per sensor key: readings, how many arrived behind the event-time frontier of
    the feed (the largest event time already seen), and the worst such lag.

    The figures guide the choice of a watermark delay: a delay at least the
    largest lag keeps every reading.
    """
    w = watermarked(readings, 0)
    behind = F.col("event_us") < F.col("watermark_us")
    lag_ms = F.floor((F.col("watermark_us") - F.col("event_us")) / F.lit(1000)).cast("bigint")
    return w.groupBy("sensor_key").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(behind).alias("late_readings"),
        F.max(F.when(behind, lag_ms)).alias("max_lateness_ms"),
    )


def readings_lateness_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return lateness_profile(read_readings(spark, base_dir))


def readings_event_tumbling(spark: SparkSession, base_dir: str) -> DataFrame:
    return event_tumbling(read_readings(spark, base_dir), duration_us(5, "s"))


def readings_event_sliding(spark: SparkSession, base_dir: str) -> DataFrame:
    return event_sliding(read_readings(spark, base_dir), duration_us(4, "s"), duration_us(2, "s"))


def readings_event_session(spark: SparkSession, base_dir: str) -> DataFrame:
    return event_sessions(read_readings(spark, base_dir), duration_us(1, "s"))[0]


def readings_late_session(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-feed 10 s sessions under a 3.5 s watermark, with the number of dropped readings."""
    sessions, dropped = event_sessions(read_readings(spark, base_dir), duration_us(10, "s"), WATERMARK_DELAY_US)
    n_dropped = dropped.count()
    return sessions.withColumn("dropped_count", F.lit(n_dropped).cast("bigint"))


def readings_keyed_tumbling(spark: SparkSession, base_dir: str) -> DataFrame:
    return event_tumbling(
        read_readings(spark, base_dir), duration_us(5, "s"), WATERMARK_DELAY_US, keys=["sensor_key"]
    )


def readings_keyed_session(spark: SparkSession, base_dir: str) -> DataFrame:
    return event_sessions(
        read_readings(spark, base_dir), duration_us(10, "s"), WATERMARK_DELAY_US, keys=["sensor_key"]
    )[0]


def readings_late_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_rows(read_readings(spark, base_dir))


# ---------------------------------------------------------------- count windows


def _count_groups(readings: DataFrame, n: int, with_values: bool = False) -> DataFrame:
    r = readings.where(F.col("reading").isNotNull())
    return count_window_groups(
        r,
        "reading",
        n,
        keys=["sensor_key"],
        order=["arrival_time", "seq"],
        bucket=busy_key_bucket(r, ["sensor_key"], bucket_of(micros("arrival_time"), FEED_BUCKET_US)),
        seq="seq",
        with_values=with_values,
    )


def value_count_window_sum(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    groups = _count_groups(read_readings(spark, base_dir), n)
    return groups.select("sensor_key", "group_index", "first_seq", "last_seq", "total")


def value_count_window_list(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    groups = _count_groups(read_readings(spark, base_dir), n, with_values=True)
    text = F.array_join(F.transform("values", lambda v: F.concat(F.lit(" "), v.cast("string"))), "")
    return groups.select("sensor_key", "group_index", text.alias("values_text"), "total")


def value_count_window_reduce(
    spark: SparkSession,
    base_dir: str,
    n: int = 10,
    combine: Callable[[Column, Column], Column] = lambda acc, v: acc + v,
) -> DataFrame:
    """Fold each complete group left to right with ``combine(accumulator, value)``."""
    groups = _count_groups(read_readings(spark, base_dir), n, with_values=True)
    values = F.col("values")
    reduced = F.aggregate(F.slice(values, 2, n), F.element_at(values, 1), combine)
    return groups.select("sensor_key", "group_index", reduced.alias("reduced"))


# ---------------------------------------------------------------- iteration over a generated sequence


def readings_iterate_sequence(spark: SparkSession, base_dir: str, target: int = 10, max_steps: int = 1000) -> DataFrame:
    """Every number from 0 to the largest sensor key, raised by one until it is ``target``, with the steps it took.

    Numbers above the target never reach it; each row says how many there are. They are
    counted by subtraction: a key may be any 64-bit number. The query fails if a number
    needs more than ``max_steps``.
    """
    largest = read_readings(spark, base_dir).agg(F.max("sensor_key")).first()[0]
    last = -1 if largest is None else max(largest, -1)
    within = min(last, max(target, -1))
    reached = iterate_recursively(number_sequence(spark, 0, within), "value", "final_value + 1", f"final_value = {target}", max_steps)
    return reached.withColumn("above_target", F.lit(last - within).cast("bigint"))


READINGS_ITERATE_SEQUENCE_DUCKDB = """
WITH m AS (SELECT max(sensor_key) AS largest FROM sensor_readings)
SELECT CAST(i AS BIGINT) AS seed, CAST(10 AS BIGINT) AS final_value, CAST(10 - i AS BIGINT) AS steps,
       CAST(greatest(largest - 10, 0) AS BIGINT) AS above_target
FROM m, range(0, 11) t(i) WHERE i <= largest
"""


# ---------------------------------------------------------------- expected results as DuckDB SQL

_WM_DUCKDB = """
WITH r AS (SELECT *, ts_ms * 1000 AS ev FROM sensor_readings WHERE reading IS NOT NULL),
m AS (SELECT *, max(ev) OVER (ORDER BY arrival_time, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - {delay} AS wm
      FROM r)
"""

READINGS_LATENESS_PROFILE_DUCKDB = _WM_DUCKDB.format(delay=0) + """
SELECT sensor_key, count(*) AS readings,
       count(*) FILTER (WHERE wm IS NOT NULL AND ev < wm) AS late_readings,
       CAST(max(CASE WHEN wm IS NOT NULL AND ev < wm THEN (wm - ev) // 1000 END) AS BIGINT) AS max_lateness_ms
FROM m GROUP BY sensor_key
"""

READINGS_EVENT_TUMBLING_DUCKDB = _WM_DUCKDB.format(delay=0) + """,
w AS (SELECT *, ev - (ev % 5000000) AS ws FROM m)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000) AS window_end,
       CAST(sum(reading) AS BIGINT) AS total, count(*) AS reading_count
FROM w WHERE wm IS NULL OR ws + 5000000 > wm GROUP BY ws
"""

READINGS_EVENT_SLIDING_DUCKDB = _WM_DUCKDB.format(delay=0) + """,
w AS (SELECT *, ev - (ev % 2000000) AS ws FROM m UNION ALL SELECT *, ev - (ev % 2000000) - 2000000 AS ws FROM m)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 4000000) AS window_end,
       CAST(sum(reading) AS BIGINT) AS total, count(*) AS reading_count
FROM w WHERE wm IS NULL OR ws + 4000000 > wm GROUP BY ws
"""

_SESSION_DUCKDB = """,
k AS (SELECT * FROM m WHERE wm IS NULL OR ev + {gap} > wm),
f AS (SELECT *, CASE WHEN ev - lag(ev) OVER (PARTITION BY {key} ORDER BY ev) <= {gap} THEN 0 ELSE 1 END AS new_s FROM k),
g AS (SELECT *, sum(new_s) OVER (PARTITION BY {key} ORDER BY ev, new_s DESC
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f)
"""

READINGS_EVENT_SESSION_DUCKDB = _WM_DUCKDB.format(delay=0) + _SESSION_DUCKDB.format(gap=1000000, key="1") + """
SELECT make_timestamp(min(ev)) AS session_start, make_timestamp(max(ev) + 1000000) AS session_end,
       CAST(sum(reading) AS BIGINT) AS total, count(*) AS reading_count
FROM g GROUP BY sid
"""

READINGS_LATE_SESSION_DUCKDB = _WM_DUCKDB.format(delay=3500000) + _SESSION_DUCKDB.format(gap=10000000, key="1") + """
SELECT make_timestamp(min(ev)) AS session_start, make_timestamp(max(ev) + 10000000) AS session_end,
       CAST(sum(reading) AS BIGINT) AS total, count(*) AS reading_count,
       (SELECT count(*) FROM m WHERE wm IS NOT NULL AND ev + 10000000 <= wm) AS dropped_count
FROM g GROUP BY sid
"""

READINGS_KEYED_SESSION_DUCKDB = _WM_DUCKDB.format(delay=3500000) + _SESSION_DUCKDB.format(gap=10000000, key="sensor_key") + """
SELECT sensor_key, make_timestamp(min(ev)) AS session_start, make_timestamp(max(ev) + 10000000) AS session_end,
       CAST(sum(reading) AS BIGINT) AS total, count(*) AS reading_count
FROM g GROUP BY sensor_key, sid
"""

READINGS_KEYED_TUMBLING_DUCKDB = _WM_DUCKDB.format(delay=3500000) + """,
w AS (SELECT *, ev - (ev % 5000000) AS ws FROM m)
SELECT sensor_key, make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000) AS window_end,
       CAST(sum(reading) AS BIGINT) AS total, count(*) AS reading_count
FROM w WHERE wm IS NULL OR ws + 5000000 > wm GROUP BY sensor_key, ws
"""

READINGS_LATE_ROWS_DUCKDB = _WM_DUCKDB.format(delay=3500000) + """
SELECT seq, sensor_key, ts_ms, CAST(wm // 1000 AS BIGINT) AS watermark_ms,
       CAST(wm // 1000 - ts_ms AS BIGINT) AS lateness_ms
FROM m WHERE wm IS NOT NULL AND ev < wm
"""

_GROUPS_DUCKDB = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY sensor_key ORDER BY arrival_time, seq) - 1 AS rn
           FROM sensor_readings WHERE reading IS NOT NULL),
g AS (SELECT sensor_key, rn // 10 AS group_index, count(*) AS c,
             arg_min(seq, rn) AS first_seq, arg_max(seq, rn) AS last_seq,
             CAST(sum(reading) AS BIGINT) AS total,
             string_agg(' ' || CAST(reading AS VARCHAR), '' ORDER BY rn) AS values_text
      FROM r GROUP BY sensor_key, rn // 10)
"""

VALUE_COUNT_WINDOW_SUM_DUCKDB = _GROUPS_DUCKDB + """
SELECT sensor_key, CAST(group_index AS BIGINT) AS group_index, first_seq, last_seq, total FROM g WHERE c = 10
"""

VALUE_COUNT_WINDOW_LIST_DUCKDB = _GROUPS_DUCKDB + """
SELECT sensor_key, CAST(group_index AS BIGINT) AS group_index, values_text, total FROM g WHERE c = 10
"""

VALUE_COUNT_WINDOW_REDUCE_DUCKDB = _GROUPS_DUCKDB + """
SELECT sensor_key, CAST(group_index AS BIGINT) AS group_index, total AS reduced FROM g WHERE c = 10
"""


# ---------------------------------------------------------------- jobs writing outputs


def window_totals_as_lines(totals: DataFrame) -> DataFrame:
    """Window results as text lines ``start_ms,end_ms,total,count``."""
    return totals.select(
        F.concat_ws(
            ",",
            F.unix_millis("window_start").cast("string"),
            F.unix_millis("window_end").cast("string"),
            F.col("total").cast("string"),
            F.col("reading_count").cast("string"),
        ).alias("value")
    )


def run_event_windows(spark: SparkSession, base_dir: str, out_dir: str, mode: str = "errorifexists") -> None:
    """Whole-feed 5 s window totals as text lines, and the dropped late readings in their own output."""
    from eddy.sources.text import write_lines

    totals, dropped = event_tumbling_split(read_readings(spark, base_dir), duration_us(5, "s"))
    write_lines(window_totals_as_lines(totals), f"{out_dir}/windows", mode)
    dropped.write.mode(mode).parquet(f"{out_dir}/late")


def run_late_rows(spark: SparkSession, base_dir: str, out_path: str, mode: str = "errorifexists") -> None:
    """Write the readings that arrived behind the watermark, with their lateness."""
    readings_late_rows(spark, base_dir).write.mode(mode).parquet(out_path)
