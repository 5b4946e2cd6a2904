"""File feeds: streams over files landing in a folder, read with a declared schema.

A stream's progress (which files it has read) and its state live in its
checkpoint folder, so stopping and starting the same query again resumes
exactly where it left off without rereading files.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


# Fixed schema of the binary-file source; the content column is never selected, so never read.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def parquet_feed(
    spark: SparkSession, folder: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream Parquet files landing in ``folder`` with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def text_feed(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``\\n``-separated lines of text files landing in ``folder`` (column ``value``)."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder)


# Where a line stands in a feed of text files: the file, the part of it that one task reads, and the line.
LINE_ORDER = ["file_path", "file_block_start", "line_in_task"]


def ordered_text_feed(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Like ``text_feed``, with what ``with_line_order`` needs to put the lines of a micro-batch in order."""
    lines = text_feed(spark, folder, max_files_per_trigger)
    return lines.select("value", "_metadata.file_path", "_metadata.file_block_start")


def with_line_order(batch: DataFrame) -> DataFrame:
    """A micro-batch of ``ordered_text_feed`` with the columns ``LINE_ORDER``: files by path, then lines as they stand."""
    return batch.withColumn("line_in_task", F.monotonically_increasing_id())


def file_listing_feed(
    spark: SparkSession, folder: str, glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the paths of files landing in ``folder`` without reading their contents."""
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder).select("path", "modificationTime", "length")


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Start a stateful query with ``partitions`` state partitions, then restore the session.

    The count is fixed when a query first starts and kept in its checkpoint;
    a keyed state with few keys (months, departments) needs few partitions.
    """
    key = "spark.sql.shuffle.partitions"
    if partitions is None:
        yield
        return
    previous = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def run_available(
    writer: DataStreamWriter, path: str | None = None, spark: SparkSession | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Process everything available now, in as many micro-batches as configured, then stop.

    With ``spark`` and ``partitions`` the query starts with that many state partitions.
    """
    writer = writer.trigger(availableNow=True)
    if spark is not None and partitions is not None:
        with state_partitions(spark, partitions):
            query = writer.start(path) if path else writer.start()
    else:
        query = writer.start(path) if path else writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
