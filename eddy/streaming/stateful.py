"""A caller's function over the records of each key, with state that outlives restarts.

Sums, counts, extremes, groups and windows have jobs of their own (``live``), which need no
Python on the executors. This is for logic that they can't state.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

Step = Callable[[tuple, pd.DataFrame, tuple | None], tuple[pd.DataFrame, tuple]]


def map_with_state(feed: DataFrame, keys: Sequence[str], step: Step, output: T.StructType | str, state: T.StructType | str) -> DataFrame:
    """The rows that ``step`` makes of a stream's records, given what it kept of earlier records of their key.

    ``step(key, records, kept)`` returns rows of ``output``, any number of them, and what to
    keep, a tuple of ``state``; ``kept`` is None at first. It gets the records of a key in
    parts of limited size, so a key that holds most of a delivery needs no more memory.
    Records of one micro-batch come in no set order.
    """

    def run(key: tuple, parts: Iterator[pd.DataFrame], kept: GroupState) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows, now = step(key, part, kept.get if kept.exists else None)
            kept.update(now)
            yield rows

    return feed.groupBy(*keys).applyInPandasWithState(run, output, state, "append", GroupStateTimeout.NoTimeout)
