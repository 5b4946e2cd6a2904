"""Generated inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def number_sequence(spark: SparkSession, first: int, last: int, partitions: int | None = None) -> DataFrame:
    """The 64-bit integers from ``first`` to ``last``, both included, as column ``value``."""
    return spark.range(first, last + 1, numPartitions=partitions).withColumnRenamed("id", "value")
