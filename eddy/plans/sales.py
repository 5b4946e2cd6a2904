"""Sales feed analyses: category totals per month, rolling per-month aggregates,
arrival-time windows and sessions, count triggers and validated ingestion.

The sales feed arrives in order ``(arrival_time, seq)``. Every order-sensitive
job takes that order explicitly, because a DataFrame has no row order of its own.
Month is a key "as stored": case and trailing spaces make different keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eddy.functions.parsing import month_name, strict_day_month_year
from eddy.functions.timecols import bucket_of, duration_us, micros
from eddy.operators.scan import RunningAgg, prefix_scan, running_count, running_max, running_min, running_sum
from eddy.operators.time_windows import gap_session_totals, sliding_totals, with_tumbling_window
from eddy.sources.tables import read_table

# Arrival-time bucket of the two-level running scans: bounds the rows one task
# sorts for a month, while two weeks of feed make about 2,000 buckets per month.
SCAN_BUCKET_US = duration_us(10, "min")


def read_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sale_records")


def _feed_bucket(bucket_us: int = SCAN_BUCKET_US) -> Column:
    return bucket_of(micros("arrival_time"), bucket_us)


# ---------------------------------------------------------------- category totals


def profit_by_month(sales: DataFrame, category: str) -> DataFrame:
    """Total profit per month of one category, numbered by ascending total.

    ``position`` orders by total (nulls last), ties by month; the ordering runs
    over the aggregated result, one row per month.
    """
    totals = (
        sales.where(F.col("category") == F.lit(category))
        .groupBy("month")
        .agg(F.sum(F.col("profit").cast("bigint")).alias("total_profit"))
    )
    rank = Window.orderBy(F.col("total_profit").asc_nulls_last(), F.col("month"))
    return totals.withColumn("position", F.row_number().over(rank).cast("int")).orderBy("position")


def profit_by_month_table(spark: SparkSession, base_dir: str, category: str = "Category5") -> DataFrame:
    """Category total per month from the sales table registered and scanned by name."""
    read_sales(spark, base_dir).createOrReplaceTempView("sales")
    return profit_by_month(spark.table("sales"), category)


# The category-total query as SQL text over the registered ``sales`` view.
PROFIT_BY_MONTH_QUERY = """
SELECT month,
       SUM(CAST(profit AS BIGINT)) AS sum1,
       CAST(ROW_NUMBER() OVER (ORDER BY SUM(CAST(profit AS BIGINT)) ASC NULLS LAST, month) AS INT) AS position
FROM sales
WHERE category = :category
GROUP BY month
ORDER BY position
"""

# Declared record type of the SQL result.
MONTH_TOTAL_RECORD = T.StructType(
    [
        T.StructField("month", T.StringType()),
        T.StructField("sum1", T.LongType()),
        T.StructField("position", T.IntegerType()),
    ]
)


def profit_by_month_sql(spark: SparkSession, base_dir: str, category: str = "Category5") -> DataFrame:
    """The category total per month run from SQL text and converted to typed records."""
    read_sales(spark, base_dir).createOrReplaceTempView("sales")
    result = spark.sql(PROFIT_BY_MONTH_QUERY, args={"category": category})
    return result.to(MONTH_TOTAL_RECORD)


def month_totals_as_lines(records: DataFrame) -> DataFrame:
    """Records as text lines ``month,sum1,position`` for a text sink."""
    return records.select(
        F.concat_ws(",", "month", F.col("sum1").cast("string"), F.col("position").cast("string")).alias("value")
    )


# ---------------------------------------------------------------- rolling aggregates


def rolling_aggregates(sales: DataFrame, bucket_us: int = SCAN_BUCKET_US) -> DataFrame:
    """Per month and sale in feed order: running sum, min, max, arg-min and arg-max.

    Sales with a null profit are skipped. On ties the earliest sale holds the
    minimum or maximum. The month's first-sale fields ride along.
    """
    s = sales.where(F.col("profit").isNotNull()).withColumn("__at", micros("arrival_time"))
    profit = F.col("profit")
    scanned = prefix_scan(
        s,
        [
            running_min("__first", F.struct("__at", "seq", "sale_date", "category", "product")),
            running_sum("running_sum", profit.cast("bigint")),
            running_min("__min", F.struct(profit, "__at", "seq", "product")),
            running_max("__max", F.struct(profit, -F.col("__at"), -F.col("seq"), "seq", "product")),
        ],
        keys=["month"],
        order=["arrival_time", "seq"],
        bucket=_feed_bucket(bucket_us),
    )
    return scanned.select(
        "seq",
        "month",
        F.col("__first.sale_date").alias("first_sale_date"),
        F.col("__first.category").alias("first_category"),
        F.col("__first.product").alias("first_product"),
        "running_sum",
        F.col("__min.profit").alias("running_min"),
        F.col("__max.profit").alias("running_max"),
        F.col("__min.seq").alias("min_seq"),
        F.col("__min.product").alias("min_product"),
        F.col("__max.seq").alias("max_seq"),
        F.col("__max.product").alias("max_product"),
    )


def sales_rolling_aggregates(spark: SparkSession, base_dir: str) -> DataFrame:
    return rolling_aggregates(read_sales(spark, base_dir))


def rolling_mean(sales: DataFrame, bucket_us: int = SCAN_BUCKET_US) -> DataFrame:
    """Per month and sale in feed order: running count and mean profit (64-bit sums)."""
    s = sales.where(F.col("profit").isNotNull())
    scanned = prefix_scan(
        s,
        [running_sum("__sum", F.col("profit").cast("bigint")), running_count("running_count")],
        keys=["month"],
        order=["arrival_time", "seq"],
        bucket=_feed_bucket(bucket_us),
    )
    return scanned.select(
        "seq",
        "month",
        "running_count",
        (F.col("__sum").cast("double") / F.col("running_count")).alias("running_mean"),
    )


def sales_rolling_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    return rolling_mean(read_sales(spark, base_dir))


def count_trigger(sales: DataFrame, n: int = 5, bucket_us: int = SCAN_BUCKET_US) -> DataFrame:
    """On every ``n``-th sale of a month: cumulative profit and count, never reset,
    with the month's first sale's fields."""
    s = sales.where(F.col("profit").isNotNull()).withColumn("__at", micros("arrival_time"))
    scanned = prefix_scan(
        s,
        [
            running_min("__first", F.struct("__at", "seq", "sale_date", "category", "product")),
            running_count("running_count"),
            running_sum("running_profit", F.col("profit").cast("bigint")),
        ],
        keys=["month"],
        order=["arrival_time", "seq"],
        bucket=_feed_bucket(bucket_us),
    )
    return scanned.where(F.col("running_count") % n == 0).select(
        "month",
        "running_count",
        "seq",
        F.col("__first.sale_date").alias("first_sale_date"),
        F.col("__first.category").alias("first_category"),
        F.col("__first.product").alias("first_product"),
        "running_profit",
    )


def sales_count_trigger(spark: SparkSession, base_dir: str) -> DataFrame:
    return count_trigger(read_sales(spark, base_dir), 5)


# ---------------------------------------------------------------- arrival-time windows


def _window_summary() -> list[Column]:
    first = F.min(F.struct(micros("arrival_time").alias("at"), "seq", "category", "product"))
    return [
        first.alias("__first"),
        F.sum(F.col("profit").cast("bigint")).alias("total_profit"),
        F.count(F.lit(1)).alias("sale_count"),
    ]


def _window_result(grouped: DataFrame, start: str, end: str) -> DataFrame:
    return grouped.select(
        "month",
        start,
        end,
        F.col("__first.category").alias("first_category"),
        F.col("__first.product").alias("first_product"),
        "total_profit",
        "sale_count",
    )


def arrival_tumbling(sales: DataFrame, size_us: int = duration_us(2, "s")) -> DataFrame:
    """Per month and tumbling window of arrival time: profit sum, count, first sale."""
    s = sales.where(F.col("profit").isNotNull())
    w = with_tumbling_window(s, micros("arrival_time"), size_us)
    grouped = w.groupBy("month", "window_start", "window_end").agg(*_window_summary())
    return _window_result(grouped, "window_start", "window_end")


def sales_arrival_tumbling(spark: SparkSession, base_dir: str) -> DataFrame:
    return arrival_tumbling(read_sales(spark, base_dir))


def _window_totals() -> list[RunningAgg]:
    return [
        running_min("__first", F.struct(micros("arrival_time").alias("at"), "seq", "category", "product")),
        running_sum("total_profit", F.col("profit").cast("bigint")),
        running_count("sale_count"),
    ]


def arrival_sliding(
    sales: DataFrame, size_us: int = duration_us(2, "s"), slide_us: int = duration_us(1, "s")
) -> DataFrame:
    """Per month and sliding window of arrival time: profit sum, count, first sale."""
    s = sales.where(F.col("profit").isNotNull())
    totals = sliding_totals(s, micros("arrival_time"), size_us, slide_us, _window_totals(), keys=["month"])
    return _window_result(totals, "window_start", "window_end")


def sales_arrival_sliding(spark: SparkSession, base_dir: str) -> DataFrame:
    return arrival_sliding(read_sales(spark, base_dir))


def arrival_sessions(
    sales: DataFrame, gap_us: int = duration_us(1, "s"), bucket_us: int = SCAN_BUCKET_US
) -> DataFrame:
    """Per month, bursts of arrivals split by gaps over ``gap_us``: sum, count, first sale."""
    s = sales.where(F.col("profit").isNotNull())
    sessions = gap_session_totals(s, micros("arrival_time"), gap_us, _window_totals(), keys=["month"], bucket_us=bucket_us)
    ends = {"session_start": F.timestamp_micros("first_us"), "session_end": F.timestamp_micros(F.col("last_us") + F.lit(gap_us))}
    return _window_result(sessions.withColumns(ends), "session_start", "session_end")


def sales_arrival_session(spark: SparkSession, base_dir: str) -> DataFrame:
    return arrival_sessions(read_sales(spark, base_dir))


# ---------------------------------------------------------------- validated ingestion


def validate_sales(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the feed into typed valid sales and a quarantine with a reason.

    A sale is valid when ``sale_date`` is a real date written as dd-MM-yyyy,
    ``month`` trimmed is an English month name in any case, and ``profit`` is
    present. The reason names the first failing field in that order.
    """
    checked = sales.withColumn("__date", strict_day_month_year("sale_date")).withColumn(
        "__month", month_name("month")
    )
    reason = (
        F.when(F.col("__date").isNull(), F.lit("sale_date"))
        .when(F.col("__month").isNull(), F.lit("month"))
        .when(F.col("profit").isNull(), F.lit("profit"))
    )
    checked = checked.withColumn("reason", reason)
    valid = checked.where(F.col("reason").isNull()).select(
        "seq",
        F.col("__date").alias("sale_date"),
        F.col("__month").alias("month"),
        "category",
        "product",
        "profit",
    )
    rejected = checked.where(F.col("reason").isNotNull()).select(*sales.columns, "reason")
    return valid, rejected


def sales_ingest_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    return validate_sales(read_sales(spark, base_dir))[0]


# ---------------------------------------------------------------- monthly report


def monthly_report(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Profit per calendar month and category, and the sales set aside.

    A row has the category's share of the month's profit (null if that is 0), the
    change from the calendar month before (null without one) and the product with
    the largest profit, the first by code point among equals. Sales without a
    profit or a real date are set aside.
    """
    dated = sales.withColumn("__day", strict_day_month_year("sale_date"))
    counted = F.col("__day").isNotNull() & F.col("profit").isNotNull()
    products = dated.where(counted).groupBy(F.trunc("__day", "month").alias("month_start"), "category", "product").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("profit").cast("bigint")).alias("profit")
    )
    totals = products.groupBy("month_start", "category").agg(
        F.sum("n").alias("sale_count"), F.sum("profit").alias("total_profit"),
        F.min(F.struct((-F.col("profit")).alias("loss"), "product"))["product"].alias("best_product"),
    )
    month, history = Window.partitionBy("month_start"), Window.partitionBy("category").orderBy("month_start")
    follows = F.lag("month_start").over(history) == F.add_months("month_start", -1)
    report = totals.select(
        "month_start", "category", "sale_count", "total_profit",
        F.try_divide("total_profit", F.sum("total_profit").over(month)).alias("month_share"),
        F.when(follows, F.col("total_profit") - F.lag("total_profit").over(history)).alias("profit_change"),
        "best_product",
    )
    return report, dated.where(~counted).drop("__day")


def sales_monthly_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_report(read_sales(spark, base_dir))[0]


# ---------------------------------------------------------------- expected results as DuckDB SQL
# DuckDB statements over the raw tables registered as views under their own
# names; tests compare each query above with its statement.

PROFIT_BY_MONTH_TABLE_DUCKDB = """
SELECT month, total_profit,
       CAST(row_number() OVER (ORDER BY total_profit ASC NULLS LAST, month) AS INTEGER) AS position
FROM (SELECT month, CAST(sum(profit) AS BIGINT) AS total_profit
      FROM sale_records WHERE category = 'Category5' GROUP BY month)
"""

PROFIT_BY_MONTH_SQL_DUCKDB = """
SELECT month, total_profit AS sum1,
       CAST(row_number() OVER (ORDER BY total_profit ASC NULLS LAST, month) AS INTEGER) AS position
FROM (SELECT month, CAST(sum(profit) AS BIGINT) AS total_profit
      FROM sale_records WHERE category = 'Category5' GROUP BY month)
"""

SALES_ROLLING_AGGREGATES_DUCKDB = """
WITH s AS (SELECT *, epoch_us(arrival_time) AS arr_us FROM sale_records WHERE profit IS NOT NULL)
SELECT seq, month,
       first_value(sale_date) OVER w AS first_sale_date,
       first_value(category) OVER w AS first_category,
       first_value(product) OVER w AS first_product,
       CAST(sum(profit) OVER w AS BIGINT) AS running_sum,
       min(profit) OVER w AS running_min,
       max(profit) OVER w AS running_max,
       arg_min(seq, row(profit, arr_us, seq)) OVER w AS min_seq,
       arg_min(product, row(profit, arr_us, seq)) OVER w AS min_product,
       arg_max(seq, row(profit, -arr_us, -seq)) OVER w AS max_seq,
       arg_max(product, row(profit, -arr_us, -seq)) OVER w AS max_product
FROM s
WINDOW w AS (PARTITION BY month ORDER BY arrival_time, seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

SALES_ROLLING_MEAN_DUCKDB = """
SELECT seq, month,
       count(*) OVER w AS running_count,
       CAST(sum(CAST(profit AS BIGINT)) OVER w AS DOUBLE) / count(*) OVER w AS running_mean
FROM sale_records WHERE profit IS NOT NULL
WINDOW w AS (PARTITION BY month ORDER BY arrival_time, seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

SALES_COUNT_TRIGGER_DUCKDB = """
WITH r AS (
  SELECT seq, month,
         row_number() OVER w AS running_count,
         first_value(sale_date) OVER w AS first_sale_date,
         first_value(category) OVER w AS first_category,
         first_value(product) OVER w AS first_product,
         CAST(sum(profit) OVER w AS BIGINT) AS running_profit
  FROM sale_records WHERE profit IS NOT NULL
  WINDOW w AS (PARTITION BY month ORDER BY arrival_time, seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT month, running_count, seq, first_sale_date, first_category, first_product, running_profit
FROM r WHERE running_count % 5 = 0
"""

_ARRIVAL_WINDOW_TAIL = """
SELECT month, make_timestamp(ws) AS window_start, make_timestamp(ws + {size}) AS window_end,
       arg_min(category, row(arr_us, seq)) AS first_category,
       arg_min(product, row(arr_us, seq)) AS first_product,
       CAST(sum(profit) AS BIGINT) AS total_profit, count(*) AS sale_count
FROM w GROUP BY month, ws
"""

SALES_ARRIVAL_TUMBLING_DUCKDB = """
WITH s AS (SELECT *, epoch_us(arrival_time) AS arr_us FROM sale_records WHERE profit IS NOT NULL),
w AS (SELECT *, arr_us - (arr_us % 2000000) AS ws FROM s)
""" + _ARRIVAL_WINDOW_TAIL.format(size=2000000)

SALES_ARRIVAL_SLIDING_DUCKDB = """
WITH s AS (SELECT *, epoch_us(arrival_time) AS arr_us FROM sale_records WHERE profit IS NOT NULL),
w AS (SELECT *, arr_us - (arr_us % 1000000) AS ws FROM s
      UNION ALL SELECT *, arr_us - (arr_us % 1000000) - 1000000 AS ws FROM s)
""" + _ARRIVAL_WINDOW_TAIL.format(size=2000000)

SALES_ARRIVAL_SESSION_DUCKDB = """
WITH s AS (SELECT *, epoch_us(arrival_time) AS arr_us FROM sale_records WHERE profit IS NOT NULL),
f AS (SELECT *, CASE WHEN arr_us - lag(arr_us) OVER (PARTITION BY month ORDER BY arr_us, seq) <= 1000000
                     THEN 0 ELSE 1 END AS new_session FROM s),
g AS (SELECT *, sum(new_session) OVER (PARTITION BY month ORDER BY arr_us, seq
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f)
SELECT month, make_timestamp(min(arr_us)) AS session_start, make_timestamp(max(arr_us) + 1000000) AS session_end,
       arg_min(category, row(arr_us, seq)) AS first_category, arg_min(product, row(arr_us, seq)) AS first_product,
       CAST(sum(profit) AS BIGINT) AS total_profit, count(*) AS sale_count
FROM g GROUP BY month, sid
"""

SALES_MONTHLY_REPORT_DUCKDB = """
WITH c AS (SELECT *, CASE WHEN regexp_full_match(sale_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
                          THEN CAST(date_trunc('month', try_strptime(sale_date, '%d-%m-%Y')) AS DATE) END AS month_start
           FROM sale_records WHERE profit IS NOT NULL),
     p AS (SELECT month_start, category, product, count(*) AS n, sum(profit) AS profit
           FROM c WHERE month_start IS NOT NULL GROUP BY ALL),
     b AS (SELECT *, row_number() OVER (PARTITION BY month_start, category ORDER BY profit DESC, product NULLS FIRST) AS place FROM p),
     t AS (SELECT month_start, category, CAST(sum(n) AS BIGINT) AS sale_count, CAST(sum(profit) AS BIGINT) AS total_profit,
                  max(product) FILTER (WHERE place = 1) AS best_product FROM b GROUP BY ALL),
     m AS (SELECT month_start, sum(total_profit) AS whole FROM t GROUP BY ALL)
SELECT t.month_start, t.category, t.sale_count, t.total_profit,
       CAST(t.total_profit AS DOUBLE) / nullif(CAST(m.whole AS DOUBLE), 0) AS month_share,
       t.total_profit - e.total_profit AS profit_change, t.best_product
FROM t JOIN m ON t.month_start = m.month_start
LEFT JOIN t AS e ON e.category IS NOT DISTINCT FROM t.category AND e.month_start = t.month_start - INTERVAL 1 MONTH
"""

SALES_INGEST_VALIDATE_DUCKDB = """
WITH c AS (
  SELECT *,
         CASE WHEN regexp_full_match(sale_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
              THEN try_strptime(sale_date, '%d-%m-%Y') END AS d,
         CASE lower(trim(month, ' '))
              WHEN 'january' THEN 'January' WHEN 'february' THEN 'February' WHEN 'march' THEN 'March'
              WHEN 'april' THEN 'April' WHEN 'may' THEN 'May' WHEN 'june' THEN 'June'
              WHEN 'july' THEN 'July' WHEN 'august' THEN 'August' WHEN 'september' THEN 'September'
              WHEN 'october' THEN 'October' WHEN 'november' THEN 'November' WHEN 'december' THEN 'December'
         END AS m
  FROM sale_records)
SELECT seq, CAST(d AS DATE) AS sale_date, m AS month, category, product, profit
FROM c WHERE d IS NOT NULL AND m IS NOT NULL AND profit IS NOT NULL
"""


# ---------------------------------------------------------------- jobs writing outputs


def run_rolling_outputs(spark: SparkSession, base_dir: str, out_dir: str, mode: str = "errorifexists") -> None:
    """Compute the rolling aggregates once and write sum, min, min-by, max and max-by as five outputs."""
    rolling = rolling_aggregates(read_sales(spark, base_dir)).persist()
    try:
        outputs = {
            "sum": ["seq", "month", "first_sale_date", "first_category", "first_product", "running_sum"],
            "min": ["seq", "month", "first_sale_date", "first_category", "first_product", "running_min"],
            "min_by": ["seq", "month", "running_min", "min_seq", "min_product"],
            "max": ["seq", "month", "first_sale_date", "first_category", "first_product", "running_max"],
            "max_by": ["seq", "month", "running_max", "max_seq", "max_product"],
        }
        for name, cols in outputs.items():
            rolling.select(*cols).write.mode(mode).parquet(f"{out_dir}/{name}")
    finally:
        rolling.unpersist()


def run_sales_ingest(spark: SparkSession, base_dir: str, out_dir: str, mode: str = "errorifexists") -> None:
    """Write valid sales to a typed table and rejected ones, with their reason, to a quarantine."""
    valid, rejected = validate_sales(read_sales(spark, base_dir))
    valid.write.mode(mode).parquet(f"{out_dir}/sales")
    rejected.write.mode(mode).parquet(f"{out_dir}/quarantine")


def run_monthly_report(spark: SparkSession, base_dir: str, out_dir: str, mode: str = "errorifexists") -> None:
    """Write the monthly report and, separately, the sales it sets aside."""
    report, aside = monthly_report(read_sales(spark, base_dir))
    report.write.mode(mode).parquet(f"{out_dir}/report")
    aside.write.mode(mode).parquet(f"{out_dir}/quarantine")


def run_profit_by_month_sql(
    spark: SparkSession, base_dir: str, out_path: str, category: str = "Category5", mode: str = "errorifexists"
) -> None:
    """Run the SQL category totals and write the typed records as text lines."""
    from eddy.sources.text import write_lines

    write_lines(month_totals_as_lines(profit_by_month_sql(spark, base_dir, category)), out_path, mode)
