"""Deal rows over as many tasks as their number needs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

ROWS_PER_TASK = 500_000


def placed(df: DataFrame, *columns: Column | str, rows: int | None = None, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``df`` with rows of equal ``columns`` in one task, and about ``rows_per_task`` rows in each.

    Grouping by these and further columns then needs no other shuffle, and what a task
    holds in memory doesn't grow with the table. ``rows`` is the number of rows, if it is known.
    """
    tasks = -(-(df.count() if rows is None else rows) // rows_per_task)
    return df.repartition(max(tasks, df.sparkSession.sparkContext.defaultParallelism), *columns)
