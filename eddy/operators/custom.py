"""User functions over groups: a per-window process function and an ordered fold.

Prefer built-in aggregates: they combine partially before the shuffle and stay
in generated code. These operators are for logic the built-ins cannot state.
``process_windows`` hands every row of one key and window to a pandas function
through Arrow batches, so one window of one key must fit in a task's memory;
the window size bounds it. ``fold_bounded_groups`` folds groups whose size is
bounded by construction, such as count windows. ``map_windows`` is the form of
``process_windows`` for functions that can be written with array expressions; they
run in the JVM, which suits feeds with very many small windows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eddy.operators.time_windows import with_tumbling_window


def process_windows(
    df: DataFrame,
    keys: Sequence[str],
    time_us: Column,
    size_us: int,
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: T.StructType | str,
) -> DataFrame:
    """Call ``fn`` once per key and tumbling window with all of that window's rows.

    ``fn`` receives the rows plus ``window_start`` and ``window_end`` and may
    return any number of rows of ``schema``.
    """
    windowed = with_tumbling_window(df, time_us, size_us)
    return windowed.groupBy(*keys, "window_start").applyInPandas(fn, schema)


def map_windows(
    df: DataFrame, keys: Sequence[str], time_us: Column, size_us: int, columns: Sequence[str], fn: Callable[[Column], Column]
) -> DataFrame:
    """Call ``fn`` once per key and tumbling window with an array of that window's rows.

    The rows are structs of ``columns``, in no particular order. ``fn`` returns an
    array of structs, empty or of any length; each becomes a row, after the keys,
    ``window_start`` and ``window_end``. Rows without a time belong to no window.
    """
    windowed = with_tumbling_window(df, time_us, size_us).where(F.col("window_start").isNotNull())
    rows = windowed.groupBy(*keys, "window_start", "window_end").agg(F.collect_list(F.struct(*columns)).alias("__eddy_rows"))
    return rows.select(*keys, "window_start", "window_end", F.inline(fn(F.col("__eddy_rows"))))


def apply_to_windows(
    df: DataFrame,
    keys: Sequence[str],
    time_us: Column,
    size_us: int,
    columns: Sequence[str],
    fn: Callable[[Column], Column] | Callable[[pd.DataFrame], pd.DataFrame],
    schema: str | None = None,
) -> DataFrame:
    """The rows that ``fn`` makes of each key's rows in each tumbling window, after the keys, ``window_start`` and ``window_end``.

    Without ``schema``, ``fn`` is a function of an array of rows, as in ``map_windows``.
    With it, ``fn`` is a Python function that gets a pandas frame of ``columns`` and
    returns one with the columns of ``schema``, of any length.
    """
    if schema is None:
        return map_windows(df, keys, time_us, size_us, columns, fn)
    frame = [*keys, "window_start", "window_end"]
    windowed = with_tumbling_window(df, time_us, size_us).where(F.col("window_start").isNotNull()).select(*frame, *columns)

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        made = fn(rows[list(columns)])
        for i, name in enumerate(frame):
            made.insert(i, name, rows[name].iloc[0])
        return made

    made = df.sparkSession.createDataFrame([], schema).schema
    return windowed.groupBy(*keys, "window_start").applyInPandas(run, T.StructType([*windowed.select(*frame).schema, *made]))


def fold_bounded_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    combine: Callable[[Column, Column], Column],
    out: str = "folded",
) -> DataFrame:
    """Fold each group's values in ``order`` with ``combine(accumulator, value)``, left to right.

    The group's values are gathered into one array, so use it only where group
    size is bounded (for example by a count window).
    """
    values = F.transform(
        F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), F.col(value).alias("v")))),
        lambda e: e["v"],
    )
    grouped = df.groupBy(*keys).agg(values.alias("__eddy_values"))
    vals = F.col("__eddy_values")
    folded = F.aggregate(F.slice(vals, 2, F.size(vals)), F.element_at(vals, 1), combine)
    return grouped.select(*keys, folded.alias(out))
