"""Iterate a step over each row until a condition holds, counting the steps.

``iterate_until`` is the general form: a loop of DataFrame passes in which
finished rows leave and the rest take one more step. Lineage is cut with a
reliable ``checkpoint()`` every few passes, so a long loop neither grows its
plan without bound nor depends on executor-local blocks. Reaching
``max_iterations`` with rows still active raises.

``iterate_affine`` answers the common case of a constant increment toward a
target in one pass: the number of steps is ``(target - seed) / increment`` when
that is a whole non-negative number, and the seed never terminates otherwise.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class IterationLimitReached(RuntimeError):
    """Raised when rows are still active after ``max_iterations`` steps."""


def iterate_until(
    df: DataFrame,
    value: str,
    step: Callable[[Column], Column],
    done: Callable[[Column], Column],
    max_iterations: int,
    checkpoint_every: int = 8,
    final: str = "final_value",
    steps: str = "steps",
) -> DataFrame:
    """Apply ``step`` to ``value`` until ``done`` holds; add ``final`` and ``steps``."""
    state = df.withColumn(final, F.col(value)).withColumn(steps, F.lit(0).cast("bigint"))
    finished: list[DataFrame] = []
    for i in range(max_iterations + 1):
        is_done = F.coalesce(done(F.col(final)), F.lit(False))
        finished.append(state.where(is_done))
        state = state.where(~is_done)
        if state.isEmpty():
            break
        if i == max_iterations:
            raise IterationLimitReached(f"rows still active after {max_iterations} iterations")
        state = state.withColumn(final, step(F.col(final))).withColumn(steps, F.col(steps) + 1)
        if (i + 1) % checkpoint_every == 0:
            state = state.checkpoint()
            finished = [_union(finished).checkpoint()]
    return _union(finished)


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


# One pass per step: rows that aren't done yet take the step, all others stay where they are.
RECURSION = """
WITH RECURSIVE stepped (seed, final_value, steps) MAX RECURSION LEVEL {levels} AS (
  SELECT {value}, {value}, 0L FROM {seeds}
  UNION ALL
  SELECT seed, if(steps < {limit}, {step}, raise_error('rows still active after {limit} iterations')), steps + 1L
  FROM stepped WHERE NOT ({done})
)
SELECT seed, final_value, steps FROM stepped WHERE {done}
"""


def iterate_recursively(seeds: DataFrame, value: str, step: str, done: str, max_iterations: int) -> DataFrame:
    """``seed``, ``final_value`` and ``steps`` of every row, by a recursive SQL table.

    ``step`` and ``done`` are SQL expressions of ``final_value``. The rows of all steps count against
    ``spark.sql.cteRecursionRowLimit``, so this suits few seeds or few steps; ``iterate_until`` takes any number.
    The query fails when it runs if a row needs more than ``max_iterations`` steps.
    """
    text = RECURSION.format(levels=max_iterations + 3, value=value, seeds="{seeds}", limit=max_iterations, step=step, done=done)
    return seeds.sparkSession.sql(text, seeds=seeds)


def iterate_affine(
    df: DataFrame,
    value: str,
    increment: int,
    target: int,
    max_iterations: int,
    final: str = "final_value",
    steps: str = "steps",
) -> tuple[DataFrame, DataFrame]:
    """Rows reaching ``target`` by steps of ``increment``, and the rows that never do.

    Equivalent to ``iterate_until`` with ``step = v + increment`` and
    ``done = v == target``; raises when any terminating row needs more than
    ``max_iterations`` steps.
    """
    if increment == 0:
        raise ValueError("increment must not be zero")
    v = F.col(value).cast("bigint")
    gap = F.lit(target).cast("bigint") - v
    reaches = (gap % F.lit(increment) == 0) & (gap / F.lit(increment) >= 0)
    labelled = df.withColumn("__eddy_reaches", F.coalesce(reaches, F.lit(False)))
    done = labelled.where("__eddy_reaches").drop("__eddy_reaches")
    done = done.withColumn(final, F.lit(target).cast("bigint")).withColumn(
        steps, (gap / F.lit(increment)).cast("bigint")
    )
    longest = done.agg(F.max(steps)).first()[0]
    if longest is not None and longest > max_iterations:
        raise IterationLimitReached(f"a row needs {longest} steps, more than {max_iterations}")
    never = labelled.where(~F.col("__eddy_reaches")).drop("__eddy_reaches")
    return done, never
