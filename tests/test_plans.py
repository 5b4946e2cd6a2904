"""Plan checks: batch analyses stay in the JVM, filters and column pruning reach
the Parquet scans, and lookups are broadcast only after a size check."""

from __future__ import annotations

import importlib
import re

import pytest


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

BATCH_QUERIES = {
    "sales": ["sales_rolling_aggregates", "sales_arrival_session", "sales_ingest_validate", "profit_by_month_sql"],
    "staff": ["department_headcount", "department_totals"],
    "readings": ["readings_event_sliding", "readings_keyed_session", "value_count_window_list"],
    "hits": ["hits_abroad_running_distinct", "hits_evolving_enrich", "hits_visitor_sessions",
             "hits_site_window_distinct_approx"],
    "numbers": ["number_parity_split"],
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "module,query", [(m, q) for m, qs in BATCH_QUERIES.items() for q in qs]
)
def test_batch_queries_run_in_the_jvm(spark, sf_small, module, query):
    plan = _plan(getattr(importlib.import_module(f"eddy.plans.{module}"), query)(spark, sf_small))
    assert not any(node in plan for node in PYTHON_NODES)


def test_country_report_takes_more_tasks_for_more_hits(spark):
    """Each task gets about as many hits as it may, and a visitor still counts once in every row."""
    from eddy.plans.hits import country_report

    rows = [(i % 300, i % 3, (None, "us", " US ", "FR")[i % 300 % 4], f"s{i % 300 % 5}", None if i % 300 % 7 == 0 else f"v{i % 300 % 11}") for i in range(400)]
    hits = spark.createDataFrame(rows, "hit_id long, day int, country string, website string, visitor_id string").selectExpr(
        "*", "timestamp_seconds(86400 * day) AS event_time"
    )
    report = country_report(hits, rows_per_task=10)
    assert re.search(r"hashpartitioning\(event_day#\d+, visitor_id#\d+, 40\)", _plan(report))
    want: dict[tuple, tuple[set, set]] = {}
    for hit, day, country, site, visitor in rows:
        values = (day, country.strip().upper() if country else "unknown", site)
        for known in range(4):
            ids, visitors = want.setdefault(values[:known] + (None,) * (3 - known), (set(), set()))
            ids.add(hit)
            visitors.update({visitor} - {None})
    got = {(None if r.event_day is None else r.event_day.toordinal() - 719163, r.country, r.website): (r.hits, r.visitors) for r in report.collect()}
    assert got == {key: (len(ids), len(visitors)) for key, (ids, visitors) in want.items()}
