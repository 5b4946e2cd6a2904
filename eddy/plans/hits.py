"""Clickstream analyses over web hits: per-site arrival windows split by home or
abroad traffic, re-windowed extremes, running and windowed distinct records,
country enrichment (fixed and evolving), visitor sessions, hourly summaries,
approximate distinct visitors, watermarked event-time counts and a delimited
text round trip.

Hits are redelivered as exact copies sharing ``hit_id``. Arrival order is
``(arrival_time, hit_id)``. Country and website are compared exactly: case and
spaces count, and a null country is never the home country.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.functions.timecols import bucket_of, duration_us, micros, utc_day
from eddy.operators.custom import apply_to_windows
from eddy.operators.joins import as_of_lookup, enrich_from_lookup, latest_versions
from eddy.operators.materialize import checkpointed
from eddy.operators.placing import ROWS_PER_TASK, placed
from eddy.operators.scan import busy_key_bucket, distinct_values, prefix_scan, running_count, running_distinct, running_sum
from eddy.operators.time_windows import gap_session_totals, with_tumbling_window
from eddy.operators.watermarks import closed_at, with_feed_watermark
from eddy.session import work_folder
from eddy.sources.tables import SCHEMAS, read_table
from eddy.sources.text import read_delimited, write_delimited

HOME_COUNTRY = "US"
ABROAD_WINDOW_US = duration_us(5, "ms")
DOMESTIC_WINDOW_US = duration_us(10, "s")
HOUR_US = duration_us(1, "h")
# Arrival-time bucket of the running scans over the feed.
FEED_BUCKET_US = duration_us(1, "min")
# Event-time bucket of the visitor-session scan: a crawler holding a large share
# of all hits is still split into ten-minute slices.
SESSION_BUCKET_US = duration_us(10, "min")
# Log2 of the register count of the HyperLogLog sketches behind the approximate
# distinct counts: a relative standard error of about 0.8%, and small sets are
# kept as exact coupon lists until they grow.
HLL_LG_K = 14

HIT_COLUMNS = [f.name for f in SCHEMAS["web_hits"].fields]


def read_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "web_hits")


def is_home(home: str = HOME_COUNTRY) -> Column:
    """Exact match of the home country; null, other case or padding are not home.

    Written as a plain comparison so the Parquet scan can skip row groups.
    """
    return F.col("country") == F.lit(home)


def is_abroad(home: str = HOME_COUNTRY) -> Column:
    """Anything but the exact home country, a null country included."""
    return F.col("country").isNull() | (F.col("country") != F.lit(home))


def abroad_hits(hits: DataFrame, home: str = HOME_COUNTRY) -> DataFrame:
    return hits.where(is_abroad(home))


def domestic_hits(hits: DataFrame, home: str = HOME_COUNTRY) -> DataFrame:
    return hits.where(is_home(home))


def redeliveries_removed(hits: DataFrame, *columns: str) -> DataFrame:
    """One row per ``hit_id``, with the named columns only.

    A redelivery is an exact copy of its hit, so removing duplicate rows keeps
    one row per id; grouping by the columns in use runs as a hash aggregation that
    collapses copies map-side, so a hit redelivered many times costs one row
    per task. (Keeping the first row per id instead would sort every row.)
    """
    return hits.select("hit_id", *columns).distinct()


# ---------------------------------------------------------------- per-site arrival windows


def site_window_counts(hits: DataFrame, size_us: int) -> DataFrame:
    """Hits per website and tumbling arrival window, copies counted."""
    w = with_tumbling_window(hits, micros("arrival_time"), size_us)
    return w.groupBy("website", "window_start", "window_end").agg(F.count(F.lit(1)).alias("hit_count"))


def rewindow_extreme(counts: DataFrame, largest: bool, out: str) -> DataFrame:
    """The extreme of the counts per website and window, over the windows that ``counts`` has.

    Grouping by its own columns lets Spark keep the rows where the counts put them.
    """
    pick = F.max("hit_count") if largest else F.min("hit_count")
    return counts.groupBy("website", "window_start", "window_end").agg(pick.alias(out))


def site_window_mean_int(hits: DataFrame, size_us: int) -> DataFrame:
    """Whole-number mean time spent per website and arrival window, truncated toward zero."""
    w = with_tumbling_window(hits.where(F.col("time_spent").isNotNull()), micros("arrival_time"), size_us)
    return w.groupBy("website", "window_start", "window_end").agg(
        F.expr("sum(CAST(time_spent AS BIGINT)) div count(time_spent)").alias("mean_time_spent")
    )


def site_window_distinct_records(hits: DataFrame, size_us: int) -> DataFrame:
    """Distinct whole records per website and arrival window; copies add nothing.

    A ``hit_id`` always carries the same record, so distinct ids count distinct records.
    """
    w = with_tumbling_window(hits, micros("arrival_time"), size_us)
    return w.groupBy("website", "window_start", "window_end").agg(
        F.count_distinct("hit_id").alias("distinct_records")
    )


def running_distinct_records(hits: DataFrame, bucket_us: int = FEED_BUCKET_US) -> DataFrame:
    """Per hit in arrival order: distinct records seen so far on its website.

    Copies share ``(arrival_time, hit_id)``, so the count is the dense rank of
    that order within the website, computed over arrival buckets so one busy
    website is spread across tasks.
    """
    scanned = prefix_scan(
        hits,
        [running_distinct("distinct_so_far")],
        keys=["website"],
        order=["arrival_time", "hit_id"],
        bucket=busy_key_bucket(hits, ["website"], bucket_of(micros("arrival_time"), bucket_us)),
    )
    return scanned.select("website", "hit_id", "arrival_time", "distinct_so_far")


def hits_abroad_site_window_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return site_window_counts(abroad_hits(read_hits(spark, base_dir)), ABROAD_WINDOW_US)


def hits_abroad_site_window_max(spark: SparkSession, base_dir: str) -> DataFrame:
    counts = hits_abroad_site_window_count(spark, base_dir)
    return rewindow_extreme(counts, True, "max_hits")


def hits_abroad_site_window_min(spark: SparkSession, base_dir: str) -> DataFrame:
    counts = hits_abroad_site_window_count(spark, base_dir)
    return rewindow_extreme(counts, False, "min_hits")


def hits_abroad_site_window_mean_int(spark: SparkSession, base_dir: str) -> DataFrame:
    return site_window_mean_int(abroad_hits(read_hits(spark, base_dir)), ABROAD_WINDOW_US)


def hits_abroad_running_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    return running_distinct_records(abroad_hits(read_hits(spark, base_dir)))


def hits_domestic_site_window_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return site_window_counts(domestic_hits(read_hits(spark, base_dir)), DOMESTIC_WINDOW_US)


def hits_domestic_site_window_max(spark: SparkSession, base_dir: str) -> DataFrame:
    counts = hits_domestic_site_window_count(spark, base_dir)
    return rewindow_extreme(counts, True, "max_hits")


def hits_domestic_site_window_min(spark: SparkSession, base_dir: str) -> DataFrame:
    counts = hits_domestic_site_window_count(spark, base_dir)
    return rewindow_extreme(counts, False, "min_hits")


def hits_domestic_window_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    return site_window_distinct_records(domestic_hits(read_hits(spark, base_dir)), DOMESTIC_WINDOW_US)


def run_abroad_report(spark: SparkSession, base_dir: str, out_dir: str, mode: str = "errorifexists") -> None:
    """Write counts, maximum, minimum, integer mean and running distinct of abroad hits.

    The raw line is parsed once and the abroad rows are persisted for the five outputs.
    """
    abroad = abroad_hits(read_hits(spark, base_dir)).select("hit_id", "website", "time_spent", "arrival_time").persist()
    try:
        counts = site_window_counts(abroad, ABROAD_WINDOW_US)
        counts.write.mode(mode).parquet(f"{out_dir}/counts")
        rewindow_extreme(counts, True, "max_hits").write.mode(mode).parquet(f"{out_dir}/max")
        rewindow_extreme(counts, False, "min_hits").write.mode(mode).parquet(f"{out_dir}/min")
        site_window_mean_int(abroad, ABROAD_WINDOW_US).write.mode(mode).parquet(f"{out_dir}/mean_int")
        running_distinct_records(abroad).write.mode(mode).parquet(f"{out_dir}/running_distinct")
    finally:
        abroad.unpersist()


def top_site_per_window(hits: DataFrame, size_us: int) -> DataFrame:
    """Per arrival window, the website with the most hits (ties: smallest name)."""
    counts = site_window_counts(hits, size_us)
    best = F.min_by(F.struct("website", "hit_count"), F.struct(-F.col("hit_count"), F.col("website")))
    top = counts.groupBy("window_start", "window_end").agg(best.alias("__top"))
    return top.select("window_start", "window_end", F.col("__top.website").alias("website"),
                      F.col("__top.hit_count").alias("hit_count"))


def hits_top_site_per_window(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_site_per_window(read_hits(spark, base_dir), DOMESTIC_WINDOW_US)


# ---------------------------------------------------------------- country enrichment


def read_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "country_lookup")


def country_enrich(hits: DataFrame, lookup: DataFrame) -> DataFrame:
    """Hits with their country's latest lookup line; hits without a match drop.

    ``enriched_country`` is the country text with every occurrence of the id
    replaced by the whole line.
    """
    reduced = latest_versions(lookup, "country_id", ["updated_time", "line"], "line")
    reduced = reduced.select(
        "country_id", F.col("country_id").alias("matched_id"), F.col("line").alias("country_line")
    )
    joined = enrich_from_lookup(hits, reduced, "country", "country_id", ["matched_id", "country_line"])
    return joined.select(
        "hit_id",
        "arrival_time",
        "website",
        "country",
        "country_line",
        F.replace(F.col("country"), F.col("matched_id"), F.col("country_line")).alias("enriched_country"),
    )


def hits_country_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    return country_enrich(read_hits(spark, base_dir), read_lookup(spark, base_dir))


def evolving_enrich(hits: DataFrame, lookup: DataFrame) -> DataFrame:
    """Hits with the country line in force at their arrival; hits before any version drop."""
    enriched = as_of_lookup(
        hits.select("hit_id", "arrival_time", "website", "country"),
        lookup,
        event_key="country",
        event_time="arrival_time",
        version_key="country_id",
        version_time="updated_time",
        version_value="line",
        out="country_line",
    )
    return enriched.select("hit_id", "arrival_time", "website", "country", "country_line")


def hits_evolving_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    return evolving_enrich(read_hits(spark, base_dir), read_lookup(spark, base_dir))


# ---------------------------------------------------------------- sessions and summaries


def visitor_sessions(
    hits: DataFrame, gap_us: int = duration_us(30, "min"), bucket_us: int = SESSION_BUCKET_US
) -> DataFrame:
    """Per visitor, sessions of event time split by gaps over ``gap_us``.

    Copies count once and hits without a visitor are ignored. A visitor with a
    huge share of the hits is spread over event-time buckets.
    """
    h = redeliveries_removed(hits.where(F.col("visitor_id").isNotNull()), "visitor_id", "event_time", "website", "time_spent")
    totals = [running_count("hits"), distinct_values("__sites", "website"), running_sum("total_time_spent", F.col("time_spent").cast("bigint"))]
    sessions = gap_session_totals(h, micros("event_time"), gap_us, totals, keys=["visitor_id"], bucket_us=bucket_us)
    return sessions.select(
        "visitor_id", F.timestamp_micros("first_us").alias("session_start"), F.timestamp_micros("last_us").alias("session_end"),
        "hits", F.size("__sites").cast("bigint").alias("sites"), "total_time_spent",
    )


def hits_visitor_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return visitor_sessions(read_hits(spark, base_dir))


def site_hourly_summary(hits: DataFrame, late_after_us: int = duration_us(1, "min")) -> DataFrame:
    """Per website and event-time hour, after removing copies: hits, distinct
    visitors, whole-number mean time spent and hits arriving over a minute late."""
    h = with_tumbling_window(
        redeliveries_removed(hits, "website", "visitor_id", "time_spent", "event_time", "arrival_time"), micros("event_time"), HOUR_US
    )
    late = (micros("arrival_time") - micros("event_time")) > F.lit(late_after_us)
    return h.groupBy("website", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct("visitor_id").alias("visitors"),
        F.expr("sum(CAST(time_spent AS BIGINT)) div count(time_spent)").alias("mean_time_spent"),
        F.count_if(late).alias("late_hits"),
    )


def site_engagement(hits: DataFrame, late_after_us: int = duration_us(1, "min")) -> DataFrame:
    """Per website, after removing redeliveries: hits, distinct visitors, total
    valid time spent, hits carrying a negative time spent (a collector's invalid
    marker) and hits that arrived over a minute after they happened."""
    h = redeliveries_removed(hits, "website", "visitor_id", "time_spent", "event_time", "arrival_time")
    late = (micros("arrival_time") - micros("event_time")) > F.lit(late_after_us)
    return h.groupBy("website").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct("visitor_id").alias("visitors"),
        F.sum(F.when(F.col("time_spent") >= 0, F.col("time_spent").cast("bigint"))).alias("total_time_spent"),
        F.count_if(F.col("time_spent") < 0).alias("invalid_time_spent"),
        F.count_if(late).alias("late_hits"),
    )


def hits_site_engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    return site_engagement(read_hits(spark, base_dir))


def site_moves(hits: DataFrame, within_us: int = duration_us(30, "min"), bucket_us: int = HOUR_US) -> DataFrame:
    """Per pair of websites, how often a visitor's next hit after one on the first is on the second.

    A visitor's hits are taken in the order ``(event_time, hit_id)``, redeliveries
    removed; the next one counts within ``within_us``. Hits without a visitor or
    event time are ignored.

    A busy visitor's hits are split by hours. Those near the end of an hour are
    placed in the next one too, where they only serve as predecessors, so no move
    is lost at the border and the rows are shuffled once.
    """
    known = F.col("visitor_id").isNotNull() & F.col("event_time").isNotNull()
    h = redeliveries_removed(hits.where(known), "visitor_id", "event_time", "website")
    at = micros("event_time")
    own = bucket_of(at, bucket_us)
    placed = h.withColumn("__own", own).withColumn(
        "__bucket", F.explode(F.sequence(own, bucket_of(at + F.lit(within_us), bucket_us)))
    )
    order = Window.partitionBy("visitor_id", "__bucket").orderBy("event_time", "hit_id")
    before = F.lag(F.struct("website", at.alias("at"))).over(order)
    moves = placed.withColumn("__before", before).where(
        (F.col("__bucket") == F.col("__own"))
        & (F.col("__before.website") != F.col("website"))
        & (at - F.col("__before.at") <= F.lit(within_us))
    )
    return moves.groupBy(F.col("__before.website").alias("from_site"), F.col("website").alias("to_site")).agg(
        F.count(F.lit(1)).alias("moves"), F.count_distinct("visitor_id").alias("visitors")
    )


def hits_site_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    return site_moves(read_hits(spark, base_dir))


def country_report(hits: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Hits and distinct visitors per day, country and website, per day and country, per day, and in all.

    Copies count once. Countries are compared without outer spaces and in upper case; a
    missing one is ``unknown``. ``level`` names what a row sums up; the columns it sums over are null.
    """
    country = F.translate(F.trim("country"), ascii_lowercase, ascii_uppercase)
    h = hits.select(
        "hit_id", utc_day("event_time").alias("event_day"), F.coalesce(F.nullif(country, F.lit("")), F.lit("unknown")).alias("country"),
        "website", "visitor_id",
    )
    # Copies of a hit share its day and visitor, so they meet where the visitor's day is summed up.
    h = placed(h, "event_day", "visitor_id", rows_per_task=rows_per_task).distinct()
    h = h.groupBy("event_day", "visitor_id", "country", "website").agg(F.count("*").alias("n"))
    # A visitor is counted at the first website of each country and at the first country of the day, so that counts add up.
    day = Window.partitionBy("event_day", "visitor_id").orderBy("country", "website")
    known, before = F.col("visitor_id").isNotNull(), F.lag("country").over(day)
    h = h.withColumns({"of_country": known & ~before.eqNullSafe(F.col("country")), "of_day": known & before.isNull()})
    sites = h.groupBy("event_day", "country", "website").agg(
        F.sum("n").alias("hits"), F.count("visitor_id").alias("of_website"), F.count_if("of_country").alias("of_country"), F.count_if("of_day").alias("of_day")
    )
    sums = sites.rollup("event_day", "country", "website").agg(
        F.grouping_id().alias("summed"), *[F.sum(c).alias(c) for c in ("hits", "of_website", "of_country", "of_day")]
    )
    everyone = hits.agg(F.count_distinct("visitor_id").alias("of_all"))
    level = F.element_at(F.create_map(*[F.lit(x) for pair in REPORT_LEVELS.items() for x in pair]), F.col("summed").cast("int"))
    visitors = F.when(F.col("summed") == 0, F.col("of_website")).when(F.col("summed") == 1, F.col("of_country"))
    visitors = visitors.when(F.col("summed") == 3, F.col("of_day")).otherwise(F.col("of_all"))
    return sums.where("hits is not null").crossJoin(F.broadcast(everyone)).select(
        level.alias("level"), "event_day", "country", "website", "hits", visitors.alias("visitors")
    )


# What a row of the report stands for, by the columns summed over as binary digits.
REPORT_LEVELS = {0: "website", 1: "country", 3: "day", 7: "total"}


def hits_country_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return country_report(read_hits(spark, base_dir))


def visitor_retention(hits: DataFrame) -> DataFrame:
    """How many of the visitors who first came on ``cohort_day`` have a hit ``day_offset`` days later."""
    days = hits.where("visitor_id is not null").select("visitor_id", utc_day("event_time").alias("day")).distinct()
    first = days.groupBy("visitor_id").agg(F.min("day").alias("cohort_day"))
    active = days.join(first, "visitor_id").groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("day_offset")).agg(
        F.count("*").alias("active_visitors")
    )
    size = F.max(F.when(F.col("day_offset") == 0, F.col("active_visitors"))).over(Window.partitionBy("cohort_day"))
    return active.withColumn("cohort_size", size).select(
        "cohort_day", "day_offset", "cohort_size", "active_visitors", (F.col("active_visitors") / F.col("cohort_size")).alias("retention")
    )


def hits_visitor_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return visitor_retention(read_hits(spark, base_dir))


def longer_than_mean(hits: Column) -> Column:
    """Of a window's hits, those that took more time than their mean, with that mean."""
    spent = F.filter(F.transform(hits, lambda h: h["time_spent"]), lambda t: t.isNotNull())
    total = F.aggregate(spent, F.lit(0).cast("bigint"), lambda total, t: total + t)
    # Bound to a variable of its own, the mean is computed once per window.
    return F.flatten(F.transform(F.array(F.try_divide(total, F.size(spent))), lambda mean: F.transform(
        F.filter(hits, lambda h: h["time_spent"] > mean),
        lambda h: F.struct(h["hit_id"].alias("hit_id"), h["time_spent"].alias("time_spent"), mean.alias("mean_time_spent")),
    )))


def site_windows_processed(
    hits: DataFrame, process: Callable = longer_than_mean, schema: str | None = None, size_us: int = DOMESTIC_WINDOW_US
) -> DataFrame:
    """What ``process`` makes of the hits of each website and arrival window.

    It gets ``hit_id`` and ``time_spent`` of a whole window: as an array of rows, or as a
    pandas frame if ``schema`` names the columns that it returns.
    """
    return apply_to_windows(hits, ["website"], micros("arrival_time"), size_us, ["hit_id", "time_spent"], process, schema)


def site_window_process(
    spark: SparkSession, base_dir: str, process: Callable = longer_than_mean, schema: str | None = None
) -> DataFrame:
    """The rows that ``process`` makes of each website's hits in each arrival window."""
    return site_windows_processed(read_hits(spark, base_dir), process, schema)


def hits_site_hourly_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return site_hourly_summary(read_hits(spark, base_dir))


def approx_distinct(col: str, lg_k: int = HLL_LG_K) -> Column:
    """Estimated distinct non-null values of ``col`` from a mergeable HyperLogLog sketch.

    Sketches skip empty strings, so every value gets a character in front.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("v"), F.col(col)), lg_k))


def site_window_distinct_visitors_approx(hits: DataFrame, size_us: int = HOUR_US) -> DataFrame:
    """Approximate distinct visitors per website and event-time window.

    Sketches merge map-side, so each task ships one small sketch per group
    whatever the number of hits, and memory per group stays bounded.
    """
    h = with_tumbling_window(hits.where(F.col("visitor_id").isNotNull()), micros("event_time"), size_us)
    return h.groupBy("website", "window_start", "window_end").agg(approx_distinct("visitor_id").alias("approx_visitors"))


def hits_site_window_distinct_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return site_window_distinct_visitors_approx(read_hits(spark, base_dir))


def daily_distinct_visitors_approx(hits: DataFrame) -> DataFrame:
    """Approximate distinct visitors per website and UTC day of event time."""
    h = hits.where(F.col("visitor_id").isNotNull()).withColumn("day", utc_day("event_time"))
    return h.groupBy("website", "day").agg(approx_distinct("visitor_id").alias("approx_visitors"))


# ---------------------------------------------------------------- watermarked event-time counts


def watermarked_site_counts(
    hits: DataFrame,
    size_us: int = DOMESTIC_WINDOW_US,
    delay_us: int = duration_us(3500, "ms"),
    bucket_us: int = FEED_BUCKET_US,
) -> DataFrame:
    """Hits per website and event-time window under a per-hit watermark.

    The watermark a hit sees is the largest event time among hits that arrived
    before it, minus ``delay_us``; a hit is dropped when its window has closed
    under it. ``late_count`` repeats the total number dropped.
    """
    wm = with_feed_watermark(
        hits,
        micros("event_time"),
        order=["arrival_time", "hit_id"],
        bucket=bucket_of(micros("arrival_time"), bucket_us),
        delay_us=delay_us,
    )
    w = with_tumbling_window(wm, micros("event_time"), size_us)
    late = closed_at(micros("window_end"), F.col("watermark_us")).alias("__late")
    flagged = checkpointed(w.select("website", "window_start", "window_end", late))
    n_late = flagged.where("__late").count()
    kept = flagged.where(~F.col("__late"))
    counts = kept.groupBy("website", "window_start", "window_end").agg(F.count(F.lit(1)).alias("hit_count"))
    return counts.withColumn("late_count", F.lit(n_late).cast("bigint"))


def hits_stream_site_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return watermarked_site_counts(read_hits(spark, base_dir))


# ---------------------------------------------------------------- delimited round trip


def export_and_reload(spark: SparkSession, hits: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write hits as space-delimited lines and read them back with the declared schema."""
    write_delimited(hits.select(*HIT_COLUMNS), path, sep=" ", mode=mode)
    return read_delimited(spark, path, SCHEMAS["web_hits"], sep=" ")


def hits_csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    return export_and_reload(spark, read_hits(spark, base_dir), work_folder(spark, "hits-csv"))


# ---------------------------------------------------------------- expected results as DuckDB SQL

_WIN = """make_timestamp({ws}) AS window_start, make_timestamp({ws} + {size}) AS window_end"""

HITS_ABROAD_SITE_WINDOW_COUNT_DUCKDB = """
WITH h AS (SELECT *, epoch_us(arrival_time) - epoch_us(arrival_time) % 5000 AS ws FROM web_hits
           WHERE country IS NULL OR country <> 'US')
SELECT website, """ + _WIN.format(ws="ws", size=5000) + """, count(*) AS hit_count FROM h GROUP BY website, ws
"""

HITS_ABROAD_SITE_WINDOW_MAX_DUCKDB = HITS_ABROAD_SITE_WINDOW_COUNT_DUCKDB.replace("hit_count", "max_hits")
HITS_ABROAD_SITE_WINDOW_MIN_DUCKDB = HITS_ABROAD_SITE_WINDOW_COUNT_DUCKDB.replace("hit_count", "min_hits")

HITS_ABROAD_SITE_WINDOW_MEAN_INT_DUCKDB = """
WITH h AS (SELECT *, epoch_us(arrival_time) - epoch_us(arrival_time) % 5000 AS ws FROM web_hits
           WHERE (country IS NULL OR country <> 'US') AND time_spent IS NOT NULL)
SELECT website, """ + _WIN.format(ws="ws", size=5000) + """,
       CAST(trunc(CAST(sum(time_spent) AS DOUBLE) / count(*)) AS BIGINT) AS mean_time_spent
FROM h GROUP BY website, ws
"""

HITS_ABROAD_RUNNING_DISTINCT_DUCKDB = """
SELECT website, hit_id, arrival_time,
       dense_rank() OVER (PARTITION BY website ORDER BY arrival_time, hit_id) AS distinct_so_far
FROM web_hits WHERE country IS NULL OR country <> 'US'
"""

HITS_DOMESTIC_SITE_WINDOW_COUNT_DUCKDB = """
WITH h AS (SELECT *, epoch_us(arrival_time) - epoch_us(arrival_time) % 10000000 AS ws FROM web_hits
           WHERE country = 'US')
SELECT website, """ + _WIN.format(ws="ws", size=10000000) + """, count(*) AS hit_count FROM h GROUP BY website, ws
"""

HITS_DOMESTIC_SITE_WINDOW_MAX_DUCKDB = HITS_DOMESTIC_SITE_WINDOW_COUNT_DUCKDB.replace("hit_count", "max_hits")
HITS_DOMESTIC_SITE_WINDOW_MIN_DUCKDB = HITS_DOMESTIC_SITE_WINDOW_COUNT_DUCKDB.replace("hit_count", "min_hits")

HITS_DOMESTIC_WINDOW_DISTINCT_DUCKDB = """
WITH h AS (SELECT *, epoch_us(arrival_time) - epoch_us(arrival_time) % 10000000 AS ws FROM web_hits
           WHERE country = 'US')
SELECT website, """ + _WIN.format(ws="ws", size=10000000) + """, count(DISTINCT hit_id) AS distinct_records
FROM h GROUP BY website, ws
"""

HITS_TOP_SITE_PER_WINDOW_DUCKDB = """
WITH c AS (SELECT epoch_us(arrival_time) - epoch_us(arrival_time) % 10000000 AS ws, website, count(*) AS n
           FROM web_hits GROUP BY 1, 2)
SELECT """ + _WIN.format(ws="ws", size=10000000) + """,
       arg_min(website, row(-n, website)) AS website, max(n) AS hit_count
FROM c GROUP BY ws
"""

HITS_COUNTRY_ENRICH_DUCKDB = """
WITH l AS (SELECT country_id, arg_max(line, row(updated_time, line)) AS line FROM country_lookup GROUP BY country_id)
SELECT h.hit_id, h.arrival_time, h.website, h.country, l.line AS country_line,
       replace(h.country, l.country_id, l.line) AS enriched_country
FROM web_hits h JOIN l ON h.country = l.country_id
"""

HITS_EVOLVING_ENRICH_DUCKDB = """
WITH m AS (
  SELECT h.hit_id, h.arrival_time, h.website, h.country, h.rowid AS rid,
         arg_max(l.line, row(l.updated_time, l.line)) AS country_line
  FROM (SELECT *, row_number() OVER () AS rowid FROM web_hits) h
  JOIN country_lookup l ON h.country = l.country_id AND l.updated_time <= h.arrival_time
  GROUP BY h.hit_id, h.arrival_time, h.website, h.country, h.rowid)
SELECT hit_id, arrival_time, website, country, country_line FROM m
"""

HITS_VISITOR_SESSIONS_DUCKDB = """
WITH d AS (SELECT DISTINCT ON (hit_id) * FROM web_hits WHERE visitor_id IS NOT NULL),
f AS (SELECT *, CASE WHEN epoch_us(event_time) - lag(epoch_us(event_time)) OVER (PARTITION BY visitor_id ORDER BY event_time)
                     <= 1800000000 THEN 0 ELSE 1 END AS new_s FROM d),
g AS (SELECT *, sum(new_s) OVER (PARTITION BY visitor_id ORDER BY event_time, new_s DESC
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f)
SELECT visitor_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS hits,
       count(DISTINCT website) AS sites, CAST(sum(time_spent) AS BIGINT) AS total_time_spent
FROM g GROUP BY visitor_id, sid
"""

HITS_SITE_HOURLY_SUMMARY_DUCKDB = """
WITH d AS (SELECT DISTINCT ON (hit_id) *, epoch_us(event_time) - epoch_us(event_time) % 3600000000 AS ws FROM web_hits)
SELECT website, """ + _WIN.format(ws="ws", size=3600000000) + """, count(*) AS hits,
       count(DISTINCT visitor_id) AS visitors,
       CAST(trunc(CAST(sum(time_spent) AS DOUBLE) / count(time_spent)) AS BIGINT) AS mean_time_spent,
       count(*) FILTER (WHERE epoch_us(arrival_time) - epoch_us(event_time) > 60000000) AS late_hits
FROM d GROUP BY website, ws
"""

HITS_SITE_ENGAGEMENT_DUCKDB = """
WITH d AS (SELECT DISTINCT ON (hit_id) * FROM web_hits)
SELECT website, count(*) AS hits, count(DISTINCT visitor_id) AS visitors,
       CAST(sum(time_spent) FILTER (WHERE time_spent >= 0) AS BIGINT) AS total_time_spent,
       count(*) FILTER (WHERE time_spent < 0) AS invalid_time_spent,
       count(*) FILTER (WHERE epoch_us(arrival_time) - epoch_us(event_time) > 60000000) AS late_hits
FROM d GROUP BY website
"""

HITS_SITE_MOVES_DUCKDB = """
WITH d AS (SELECT DISTINCT ON (hit_id) * FROM web_hits WHERE visitor_id IS NOT NULL AND event_time IS NOT NULL),
     o AS (SELECT *, lag(website) OVER w AS before, lag(event_time) OVER w AS left_at
           FROM d WINDOW w AS (PARTITION BY visitor_id ORDER BY event_time, hit_id))
SELECT before AS from_site, website AS to_site, count(*) AS moves, count(DISTINCT visitor_id) AS visitors
FROM o WHERE before != website AND epoch_us(event_time) - epoch_us(left_at) <= 1800000000 GROUP BY 1, 2
"""

SITE_WINDOW_PROCESS_DUCKDB = """
WITH h AS (SELECT *, epoch_us(arrival_time) - epoch_us(arrival_time) % 10000000 AS ws FROM web_hits),
     m AS (SELECT *, avg(time_spent) OVER (PARTITION BY website, ws) AS mean_time_spent FROM h WHERE ws IS NOT NULL)
SELECT website, """ + _WIN.format(ws="ws", size=10000000) + """, hit_id, time_spent, mean_time_spent
FROM m WHERE time_spent > mean_time_spent
"""

HITS_STREAM_SITE_COUNTS_DUCKDB = """
WITH m AS (SELECT *, epoch_us(event_time) AS ev,
                  max(epoch_us(event_time)) OVER (ORDER BY arrival_time, hit_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3500000 AS wm FROM web_hits),
w AS (SELECT *, ev - ev % 10000000 AS ws FROM m),
k AS (SELECT *, wm IS NOT NULL AND ws + 10000000 <= wm AS late FROM w)
SELECT website, """ + _WIN.format(ws="ws", size=10000000) + """, count(*) AS hit_count,
       (SELECT count(*) FROM k WHERE late) AS late_count
FROM k WHERE NOT late GROUP BY website, ws
"""

HITS_CSV_EXPORT_DUCKDB = """
SELECT hit_id, visitor_id, client_ip, user_agent, country, website, time_spent, event_time, arrival_time FROM web_hits
"""

# Exact distinct visitors per website and hour, the figure the estimate is measured against.
EXACT_HOURLY_VISITORS_DUCKDB = """
WITH h AS (SELECT *, epoch_us(event_time) - epoch_us(event_time) % 3600000000 AS ws FROM web_hits
           WHERE visitor_id IS NOT NULL)
SELECT website, """ + _WIN.format(ws="ws", size=3600000000) + """, count(DISTINCT visitor_id) AS exact_visitors
FROM h GROUP BY website, ws
"""


# ---------------------------------------------------------------- jobs writing outputs


def enriched_as_lines(enriched: DataFrame) -> DataFrame:
    """Enriched hits as text lines ``hit_id,website,enriched_country``."""
    return enriched.select(
        F.concat_ws(",", F.col("hit_id").cast("string"), "website", "enriched_country").alias("value")
    )


def run_domestic_report(spark: SparkSession, base_dir: str, out_dir: str, mode: str = "errorifexists") -> None:
    """Write every hit enriched with its country line as text, and the domestic counts,
    maximum, minimum and windowed distinct records as separate outputs."""
    from eddy.sources.text import write_lines

    all_hits = read_hits(spark, base_dir)
    write_lines(enriched_as_lines(country_enrich(all_hits, read_lookup(spark, base_dir))), f"{out_dir}/enriched", mode)
    domestic = domestic_hits(all_hits).select("hit_id", "website", "arrival_time").persist()
    try:
        counts = site_window_counts(domestic, DOMESTIC_WINDOW_US)
        counts.write.mode(mode).parquet(f"{out_dir}/counts")
        rewindow_extreme(counts, True, "max_hits").write.mode(mode).parquet(f"{out_dir}/max")
        rewindow_extreme(counts, False, "min_hits").write.mode(mode).parquet(f"{out_dir}/min")
        site_window_distinct_records(domestic, DOMESTIC_WINDOW_US).write.mode(mode).parquet(f"{out_dir}/distinct")
    finally:
        domestic.unpersist()


HITS_COUNTRY_REPORT_DUCKDB = """
WITH h AS (SELECT DISTINCT hit_id, CAST(make_timestamp(epoch_us(event_time)) AS DATE) AS event_day, website, visitor_id,
                  coalesce(nullif(translate(trim(country, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), ''), 'unknown') AS country
           FROM web_hits)
SELECT CASE grouping_id(event_day, country, website) WHEN 0 THEN 'website' WHEN 1 THEN 'country' WHEN 3 THEN 'day' ELSE 'total' END AS level,
       event_day, country, website, count(*) AS hits, count(DISTINCT visitor_id) AS visitors
FROM h GROUP BY ROLLUP (event_day, country, website) HAVING count(*) > 0
"""

HITS_VISITOR_RETENTION_DUCKDB = """
WITH d AS (SELECT DISTINCT visitor_id, CAST(make_timestamp(epoch_us(event_time)) AS DATE) AS day FROM web_hits WHERE visitor_id IS NOT NULL),
     c AS (SELECT visitor_id, min(day) AS cohort_day FROM d GROUP BY visitor_id),
     s AS (SELECT cohort_day, count(*) AS cohort_size FROM c GROUP BY cohort_day)
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS day_offset, cohort_size, count(*) AS active_visitors, count(*) / cohort_size AS retention
FROM d JOIN c USING (visitor_id) JOIN s USING (cohort_day) GROUP BY cohort_day, day, cohort_size
"""
