"""Streaming jobs over landing folders. Each ``run_*`` call processes every file
available now and stops; calling it again with the same checkpoint resumes
where the previous run ended, so a job may be stopped and restarted between
deliveries without losing or repeating records.

Outputs are Parquet tables: file sinks (exactly once through the sink's commit
log) or batch-partitioned tables written idempotently from ``foreachBatch``.
"""

from __future__ import annotations

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eddy.functions.parsing import strict_long
from eddy.functions.timecols import utc_day
from eddy.operators.placing import ROWS_PER_TASK, placed
from eddy.sources.tables import SCHEMAS
from eddy.streaming.feeds import file_listing_feed, parquet_feed, run_available, text_feed
from eddy.streaming.sinks import (
    batch_table_writer, latest_updates, read_batch, read_batches, read_days, read_output, write_batch, write_days,
)




def _file_sink(df: DataFrame, checkpoint: str):
    return df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")


# ---------------------------------------------------------------- durable file output


def run_batched_sink(
    spark: SparkSession, landing: str, checkpoint: str, output: str, threshold: int
) -> None:
    """Copy the readings feed to ``output`` in files of at most ``threshold`` records.

    The file sink's commit log makes every record appear exactly once across
    restarts; a short remainder is written at once rather than held back.
    """
    if threshold <= 0:
        raise ValueError("threshold must be a positive record count")
    feed = parquet_feed(spark, landing, SCHEMAS["sensor_readings"])
    rows = feed.select("seq", "sensor_key", "ts_ms", "reading")
    run_available(_file_sink(rows, checkpoint).option("maxRecordsPerFile", threshold), output)


# ---------------------------------------------------------------- parsing with quarantine

READING_LINE_FIELDS = 3


def parse_reading_lines(lines: DataFrame, keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """``key,time,value`` lines as typed readings (with the columns ``keep``), and the unparsable lines with their text."""
    parts = F.split(F.col("value"), ",", -1)
    key, ts, reading = (strict_long(F.element_at(parts, i)) for i in (1, 2, 3))
    ok = (F.size(parts) == READING_LINE_FIELDS) & key.isNotNull() & ts.isNotNull() & reading.isNotNull()
    checked = lines.withColumn("__ok", F.coalesce(ok, F.lit(False)))
    parsed = checked.where("__ok").select(
        key.alias("sensor_key"), ts.alias("ts_ms"), reading.alias("reading"), *keep
    )
    rejected = checked.where(~F.col("__ok")).select(F.col("value").alias("line"))
    return parsed, rejected


def run_line_feed_parse(
    spark: SparkSession, landing: str, checkpoint: str, parsed_table: str, quarantine_table: str
) -> None:
    """Parse text files of reading lines as they land; bad lines go to a quarantine table."""

    def outputs(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        parsed, rejected = parse_reading_lines(batch)
        return {parsed_table: parsed, quarantine_table: rejected}

    writer = (
        text_feed(spark, landing).writeStream.foreachBatch(batch_table_writer(outputs))
        .option("checkpointLocation", checkpoint)
    )
    run_available(writer)


# ---------------------------------------------------------------- update streams


def run_running_counts(
    spark: SparkSession, feed: DataFrame, key: str, checkpoint: str, updates_table: str,
    state_partitions: int | None = None, print_rows: int = 0,
) -> None:
    """Running row count per ``key``; each micro-batch stores only the keys it changed.

    With ``print_rows`` each micro-batch also prints up to that many updated counts.
    """

    def outputs(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        if print_rows > 0:
            batch.show(print_rows, truncate=False)
        return {updates_table: batch}

    counts = feed.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(batch_table_writer(outputs))
        .option("checkpointLocation", checkpoint)
    )
    run_available(writer, None, spark, state_partitions)


def final_counts(spark: SparkSession, updates_table: str, key: str) -> DataFrame:
    """Each key's last emitted running count."""
    return latest_updates(read_output(spark, updates_table, f"{key} string, n bigint, batch_id bigint"), [key], "n")


def run_daily_visitors_approx(
    spark: SparkSession, landing: str, checkpoint: str, sketches_table: str, lg_k: int = 14
) -> None:
    """One HyperLogLog sketch of the visitors per website, UTC day and micro-batch, for ``daily_visitors_approx``.

    A sketch has at most ``2**lg_k`` registers (exact coupon lists while small).
    No state is carried between micro-batches, so a hit counts for its day
    however late it arrives.
    """

    def outputs(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        hits = batch.where("visitor_id IS NOT NULL").withColumn("day", utc_day("event_time"))
        visitor = F.concat(F.lit("v"), F.col("visitor_id"))  # sketches skip empty strings
        return {sketches_table: hits.groupBy("website", "day").agg(F.hll_sketch_agg(visitor, lg_k).alias("sketch"))}

    feed = parquet_feed(spark, landing, SCHEMAS["web_hits"])
    run_available(feed.writeStream.foreachBatch(batch_table_writer(outputs)).option("checkpointLocation", checkpoint))


def daily_visitors_approx(spark: SparkSession, sketches_table: str) -> DataFrame:
    """Approximate distinct visitors per website and day over all micro-batches so far."""
    sketches = read_output(spark, sketches_table, "website string, day date, sketch binary")
    return sketches.groupBy("website", "day").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_visitors"))


# ---------------------------------------------------------------- merge and ingest


def run_dedupe_merge(
    spark: SparkSession, landing: str, checkpoint: str, target: str, key: str = "hit_id", rows_per_task: int = ROWS_PER_TASK
) -> None:
    """Merge each increment of hits into ``target``: insert new ids, keep existing rows.

    Copies of a hit share its event time, so the target is laid out by UTC event day,
    then by batch, and an increment lists and reads only the days that it touches. A
    replayed increment compares only with earlier batches and overwrites its own
    files, so rerunning it changes nothing. An increment is spread over tasks of about
    ``rows_per_task`` hits, however large it is.
    """

    def callback(batch: DataFrame, batch_id: int) -> None:
        days = dict(batch.groupBy(utc_day("event_time")).count().collect())
        if days:
            fresh = placed(batch, key, rows=sum(days.values()), rows_per_task=rows_per_task).dropDuplicates([key])
            existing = read_days(spark, target, days, SCHEMAS["web_hits"], batch_id)
            write_days(fresh.join(existing.select(key), key, "left_anti"), target, batch_id, utc_day("event_time"))

    feed = parquet_feed(spark, landing, SCHEMAS["web_hits"])
    run_available(feed.writeStream.foreachBatch(callback).option("checkpointLocation", checkpoint))


def merged_hits(spark: SparkSession, target: str) -> DataFrame:
    """The merged hit table without its layout columns."""
    return read_output(spark, target, SCHEMAS["web_hits"])


# Spark's names for errors that lie in the file itself, so that another attempt would fail as well.
_UNREADABLE = ("FAILED_READ_FILE", "CANNOT_READ_FILE_FOOTER", "UNABLE_TO_INFER_SCHEMA")


def _file_fault(spark: SparkSession, path: str, expected: dict[str, str]) -> str | None:
    """Why a landed file can't be loaded, or None if it can."""
    if not path.endswith(".parquet"):
        return "the name does not end in .parquet"
    try:
        found = _type_map(spark.read.parquet(path).schema)
    except (PySparkException, Py4JJavaError) as error:
        if not any(name in str(error) for name in _UNREADABLE):
            raise
        return "not a readable Parquet file"
    return None if found == expected else f"columns {sorted(found.items())} do not match {sorted(expected.items())}"


def _type_map(schema: T.StructType) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in schema.fields}


def run_file_ingest(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    checkpoint: str,
    target: str,
    rejected_files: str,
    max_files_per_trigger: int = 100,
) -> None:
    """Append every landing Parquet file whose columns match ``schema`` to ``target``.

    Files with other columns, unreadable files and files with another name ending
    are reported in ``rejected_files`` and hold nothing up.

    Only file names flow through the stream; each micro-batch checks the
    listed files' footers against the declared schema, loads the matching ones
    with that schema and reports the others. Progress is in the checkpoint, and
    each batch overwrites its own partitions, so every file lands exactly once.
    """
    expected = _type_map(schema)

    def callback(listing: DataFrame, batch_id: int) -> None:
        paths = [r.path for r in listing.select("path").collect()]
        faults = {path: _file_fault(spark, path, expected) for path in paths}
        good = [path for path, fault in faults.items() if fault is None]
        if good:
            write_batch(spark.read.schema(schema).parquet(*good), target, batch_id)
        report = spark.createDataFrame([x for x in faults.items() if x[1] is not None], "path string, reason string")
        write_batch(report, rejected_files, batch_id)

    feed = file_listing_feed(spark, landing, "*", max_files_per_trigger=max_files_per_trigger)
    run_available(feed.writeStream.foreachBatch(callback).option("checkpointLocation", checkpoint))


# ---------------------------------------------------------------- watermarked windows


def _latest_partition(spark: SparkSession, table: str) -> DataFrame | None:
    """Rows of the newest ``batch_id`` partition; None when there is none."""
    rows = read_batches(spark, table)
    if rows is None:
        return None
    last = rows.agg(F.max("batch_id")).first()[0]
    return None if last is None else rows.where(F.col("batch_id") == last).drop("batch_id")


def run_watermarked_site_counts(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    state_dir: str,
    output: str,
    size_us: int = 10_000_000,
    delay_us: int = 3_500_000,
    bucket_us: int = 60_000_000,
) -> None:
    """Hits per website and event-time window, emitted once the watermark passes each window.

    The watermark a hit sees is the largest event time of all hits that arrived
    before it (earlier micro-batches and earlier rows of its own batch, in
    ``(arrival_time, hit_id)`` order) minus ``delay_us``; a hit whose window has
    closed under it is dropped and counted. Between micro-batches the job keeps
    the largest event time, the running drop count and the counts of windows not
    yet emitted in ``state_dir``; every micro-batch overwrites its own
    partitions, so a replayed batch changes nothing.
    """
    from eddy.functions.timecols import bucket_of, micros
    from eddy.operators.time_windows import with_tumbling_window
    from eddy.operators.watermarks import closed_at, with_feed_watermark

    progress_table, open_table = f"{state_dir}/progress", f"{state_dir}/open"

    def callback(batch: DataFrame, batch_id: int) -> None:
        progress = read_batch(spark, progress_table, batch_id - 1)
        prev = progress.first() if progress is not None else None
        prev_max = prev["max_event_us"] if prev else None
        prev_late = prev["late_total"] if prev else 0

        wm = with_feed_watermark(
            batch, micros("event_time"), order=["arrival_time", "hit_id"],
            bucket=bucket_of(micros("arrival_time"), bucket_us), delay_us=delay_us,
        )
        if prev_max is not None:
            carried = F.lit(prev_max - delay_us)
            wm = wm.withColumn("watermark_us", F.greatest(F.col("watermark_us"), carried))
        w = with_tumbling_window(wm, micros("event_time"), size_us)
        # One micro-batch is read three times below; keep it rather than rescan.
        flagged = w.withColumn("__late", closed_at(micros("window_end"), F.col("watermark_us"))).persist()
        stats = flagged.agg(F.max(micros("event_time")).alias("m"), F.count_if("__late").alias("late")).first()
        known = [v for v in (prev_max, stats["m"]) if v is not None]
        new_max = max(known) if known else None
        fresh = (
            flagged.where(~F.col("__late"))
            .groupBy("website", "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("hit_count"))
        )
        still_open = read_batch(spark, open_table, batch_id - 1)
        merged = fresh if still_open is None else fresh.unionByName(still_open)
        merged = merged.groupBy("website", "window_start", "window_end").agg(F.sum("hit_count").alias("hit_count"))
        if new_max is None:
            done = F.lit(False)
        else:
            done = closed_at(micros("window_end"), F.lit(new_max - delay_us))
        merged = merged.withColumn("__done", done)
        write_batch(merged.where("__done").drop("__done"), output, batch_id)
        write_batch(merged.where(~F.col("__done")).drop("__done"), open_table, batch_id)
        state = spark.createDataFrame(
            [(new_max, int(prev_late + stats["late"]))], "max_event_us bigint, late_total bigint"
        )
        write_batch(state, progress_table, batch_id)
        flagged.unpersist()

    feed = parquet_feed(spark, landing, SCHEMAS["web_hits"])
    run_available(feed.writeStream.foreachBatch(callback).option("checkpointLocation", checkpoint))


def close_watermarked_site_counts(spark: SparkSession, state_dir: str, output: str) -> DataFrame:
    """At end of input: every emitted window plus the still-open ones, with the total dropped."""
    emitted = read_batches(spark, output)
    open_rows = _latest_partition(spark, f"{state_dir}/open")
    progress = _latest_partition(spark, f"{state_dir}/progress")
    late_total = progress.first()["late_total"] if progress is not None else 0
    parts = [p for p in (emitted.drop("batch_id") if emitted is not None else None, open_rows) if p is not None]
    if not parts:
        return spark.createDataFrame([], "website string, window_start timestamp, window_end timestamp, "
                                         "hit_count bigint, late_count bigint")
    result = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return result.withColumn("late_count", F.lit(late_total).cast("bigint"))


# ---------------------------------------------------------------- arrival windows


def run_sales_windows(
    spark: SparkSession, landing: str, checkpoint: str, open_table: str, output: str, size_us: int = 2_000_000
) -> None:
    """Profit and sales per month and arrival window, written once a sale has arrived after the window's end.

    Files land in feed order, so nothing is late. Windows that are still open wait
    in ``open_table``, one row for each month and window, until a later micro-batch
    of this run or the next one closes them. Every micro-batch overwrites its own
    partitions, so a replayed batch changes nothing.
    """
    from eddy.functions.timecols import micros
    from eddy.operators.time_windows import with_tumbling_window
    from eddy.operators.watermarks import closed_at

    keys = ["month", "window_start", "window_end"]

    def callback(batch: DataFrame, batch_id: int) -> None:
        newest = batch.agg(F.max(micros("arrival_time"))).first()[0]
        sales = with_tumbling_window(batch.where("profit IS NOT NULL"), micros("arrival_time"), size_us)
        totals = sales.groupBy(*keys).agg(
            F.min(F.struct("arrival_time", "seq", "category", "product")).alias("first"),
            F.sum(F.col("profit").cast("bigint")).alias("total_profit"), F.count(F.lit(1)).alias("sale_count"),
        )
        waiting = read_batch(spark, open_table, batch_id - 1)
        if waiting is not None:
            totals = totals.unionByName(waiting).groupBy(*keys).agg(
                F.min("first").alias("first"), F.sum("total_profit").alias("total_profit"), F.sum("sale_count").alias("sale_count")
            )
        closed = closed_at(micros("window_end"), F.lit(newest).cast("bigint"))
        totals.persist()
        write_batch(totals.where(closed), output, batch_id)
        write_batch(totals.where(~closed), open_table, batch_id)
        totals.unpersist()

    feed = parquet_feed(spark, landing, SCHEMAS["sale_records"])
    run_available(feed.writeStream.foreachBatch(callback).option("checkpointLocation", checkpoint))


def sales_windows(spark: SparkSession, open_table: str, output: str) -> DataFrame:
    """At the end of the feed: the windows written so far and those still open."""
    first = "first struct<arrival_time:timestamp,seq:bigint,category:string,product:string>"
    schema = f"month string, window_start timestamp, window_end timestamp, {first}, total_profit bigint, sale_count bigint"
    rows, still_open = read_output(spark, output, schema), _latest_partition(spark, open_table)
    if still_open is not None:
        rows = rows.unionByName(still_open)
    return rows.select(
        "month", "window_start", "window_end", F.col("first.category").alias("first_category"),
        F.col("first.product").alias("first_product"), "total_profit", "sale_count",
    )
