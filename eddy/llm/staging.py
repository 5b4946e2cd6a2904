"""Intermediate tables that several later steps read.

They are written below the folder that the session names in
``spark.checkpoint.dir``, so every executor can read them and a lost executor
takes nothing with it. What was shuffled to make a table is dropped as soon as
the table is written.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from eddy.session import work_folder

_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _written(df: DataFrame, path: str) -> DataFrame:
    conf = df.sparkSession.conf
    before = conf.get(_DROP_SHUFFLES)
    conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        conf.set(_DROP_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet and read back, with its own schema."""
    return _written(df, work_folder(df.sparkSession, name))


@contextmanager
def staged_meanwhile(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like ``staged``, for a large table that nothing reads after the ``with`` block, where it is deleted."""
    spark = df.sparkSession
    path = work_folder(spark, name)
    try:
        yield _written(df, path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
