"""Exactly-once sinks for streams.

``batch_table_writer`` turns a DataFrame-producing function into a
``foreachBatch`` callback that writes each micro-batch to its own partition
``batch_id=<n>`` with overwrite: when a batch is replayed after a failure it
replaces its own earlier attempt instead of adding a duplicate, so every table
it writes holds each record exactly once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COLUMN = "batch_id"
DAY_COLUMN = "day"
# What Spark reports for a folder that is missing or holds no file yet.
_NO_TABLE = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")
_CARRIED = "__eddy_carried"


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Replace partition ``batch_id`` of a Parquet table with ``df``."""
    df.write.mode("overwrite").parquet(f"{table}/{BATCH_COLUMN}={batch_id}")


def read_batches(spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
    """Rows of a batch-partitioned table, optionally only of batches before ``before``; None if empty."""
    try:
        df = spark.read.option("basePath", table).parquet(f"{table}/{BATCH_COLUMN}=*")
    except AnalysisException as error:
        if error.getCondition() not in _NO_TABLE:
            raise
        return None
    if before is not None:
        df = df.where(F.col(BATCH_COLUMN) < before)
    return df


def read_batch(spark: SparkSession, table: str, batch_id: int) -> DataFrame | None:
    """Rows that ``write_batch`` wrote for one batch, found without listing the others; None if there are none."""
    try:
        return spark.read.parquet(f"{table}/{BATCH_COLUMN}={batch_id}")
    except AnalysisException as error:
        if error.getCondition() not in _NO_TABLE:
            raise
        return None


def read_output(spark: SparkSession, table: str, schema: str | T.StructType) -> DataFrame:
    """What a job has written to ``table`` so far, with the columns of ``schema``; no rows before its first output."""
    columns = spark.createDataFrame([], schema)
    try:
        rows = spark.read.schema(columns.schema).parquet(table)
    except AnalysisException as error:
        if error.getCondition() not in _NO_TABLE:
            raise
        return columns
    return rows.select(*columns.columns)


def write_days(df: DataFrame, table: str, batch_id: int, day: Column) -> None:
    """Replace what batch ``batch_id`` wrote to a table that is laid out by ``day``, then by batch."""
    placed = df.withColumns({DAY_COLUMN: day, BATCH_COLUMN: F.lit(batch_id)})
    placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY_COLUMN, BATCH_COLUMN).parquet(table)


def read_days(spark: SparkSession, table: str, days: Iterable[date | None], schema: str | T.StructType, before: int) -> DataFrame:
    """Rows of some days, with their ``batch_id``, from batches before ``before``; other days aren't even listed."""
    names = ",".join("__HIVE_DEFAULT_PARTITION__" if day is None else str(day) for day in days)
    rows = read_output(spark, f"{table}/{DAY_COLUMN}={{{names}}}/*", schema)
    number = F.regexp_extract(F.input_file_name(), rf"{BATCH_COLUMN}=(\d+)/", 1).try_cast("bigint")
    return rows.withColumn(BATCH_COLUMN, number).where(F.col(BATCH_COLUMN) < before)


def carry(df: DataFrame, table: str, batch_id: int) -> None:
    """Keep ``df``, where a job stands after batch ``batch_id``, for the next batch.

    Two places are used in turn. The state that a batch starts from stays untouched until
    the batch is done, so a repeated batch finds it again, and nothing piles up.
    """
    mark = df.sparkSession.range(1).select(F.lit(batch_id).cast("bigint").alias(BATCH_COLUMN))
    rows = mark.unionByName(df.withColumns({_CARRIED: F.lit(True), BATCH_COLUMN: F.lit(batch_id).cast("bigint")}), allowMissingColumns=True)
    rows.write.mode("overwrite").parquet(f"{table}/place={batch_id % 2}")


def carried(spark: SparkSession, table: str, batch_id: int | None = None) -> DataFrame | None:
    """What ``carry`` kept after batch ``batch_id``, or after the last one; None if there was no such batch."""
    if batch_id is not None and batch_id < 0:
        return None
    places = "*" if batch_id is None else batch_id % 2
    try:
        rows = spark.read.parquet(f"{table}/place={places}")
    except AnalysisException as error:
        if batch_id is None and error.getCondition() in _NO_TABLE:
            return None
        raise
    newest = rows.agg(F.max(BATCH_COLUMN)).first()[0]
    if batch_id is not None and newest != batch_id:
        raise RuntimeError(f"{table} holds the state after batch {newest}, not {batch_id}; state and checkpoint belong together")
    return rows.where(F.col(_CARRIED) & (F.col(BATCH_COLUMN) == newest)).drop(BATCH_COLUMN, _CARRIED, "place")


def batch_table_writer(outputs: Callable[[DataFrame, int], dict[str, DataFrame]]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` callback writing every named output of a micro-batch idempotently.

    ``outputs(batch_df, batch_id)`` returns ``{table_path: DataFrame}``.
    """

    def callback(batch_df: DataFrame, batch_id: int) -> None:
        for table, df in outputs(batch_df, batch_id).items():
            write_batch(df, table, batch_id)

    return callback


def latest_updates(updates: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The last emitted value per key from an update log partitioned by batch."""
    return updates.groupBy(*keys).agg(F.max_by(value, BATCH_COLUMN).alias(value))
