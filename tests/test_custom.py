"""User-function operators agree with their built-in equivalents."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from eddy.functions.timecols import micros
from eddy.operators.custom import fold_bounded_groups, process_windows
from eddy.operators.iterate import iterate_until
from eddy.plans import hits
from eddy.sources.generate import number_sequence


def test_window_process_matches_builtin_distinct(spark, sf_small):
    domestic = hits.domestic_hits(hits.read_hits(spark, sf_small))

    def distinct_records(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            {
                "website": [pdf["website"].iloc[0]],
                "window_start": [pdf["window_start"].iloc[0]],
                "distinct_records": [pdf["hit_id"].nunique()],
            }
        )

    custom = process_windows(
        domestic, ["website"], micros("arrival_time"), hits.DOMESTIC_WINDOW_US, distinct_records,
        "website string, window_start timestamp, distinct_records long",
    )
    builtin = hits.site_window_distinct_records(domestic, hits.DOMESTIC_WINDOW_US).drop("window_end")
    assert custom.exceptAll(builtin).count() == 0 and builtin.exceptAll(custom).count() == 0


def test_fold_is_left_to_right_with_accumulator_first(spark):
    df = spark.createDataFrame([(1, i, str(i)) for i in range(1, 6)], "k int, o int, v string")
    out = fold_bounded_groups(df, ["k"], "o", "v", lambda acc, v: F.concat(acc, F.lit("-"), v)).first()
    assert out.folded == "1-2-3-4-5"


def test_sequence_feeds_iteration(spark):
    seeds = number_sequence(spark, 0, 5)
    out = iterate_until(seeds, "value", lambda v: v + 1, lambda v: v == 10, max_iterations=20)
    assert sorted((r.value, r.steps) for r in out.collect()) == [(s, 10 - s) for s in range(6)]
