"""Windows, days and sessions use epoch arithmetic, so the session time zone does
not change any result."""

from __future__ import annotations

from eddy.plans import hits, readings, sales


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.selectExpr(
        *[f"CAST(unix_micros({c}) AS STRING) AS {c}" if t == "timestamp" else
          (f"CAST({c} AS STRING) AS {c}") for c, t in df.dtypes]).collect())


def test_results_ignore_session_time_zone(spark, sf_small):
    queries = [sales.sales_arrival_tumbling, readings.readings_event_session, hits.hits_site_window_distinct_approx]
    before = [_rows(q(spark, sf_small)) for q in queries]
    daily_before = _rows(hits.daily_distinct_visitors_approx(hits.read_hits(spark, sf_small)))
    saved = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = [_rows(q(spark, sf_small)) for q in queries]
        daily_after = _rows(hits.daily_distinct_visitors_approx(hits.read_hits(spark, sf_small)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", saved)
    assert before == after
    assert daily_before == daily_after
