"""Routing: label each row with the outputs it belongs to, then select by label."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_route_labels(df: DataFrame, routes: dict[str, Column], column: str = "labels") -> DataFrame:
    """Add an array of every route label whose predicate holds for the row."""
    labels = F.array(*[F.when(pred, F.lit(name)) for name, pred in routes.items()])
    return df.withColumn(column, F.array_compact(labels))


def select_route(df: DataFrame, label: str, column: str = "labels") -> DataFrame:
    """Rows routed to ``label``."""
    return df.where(F.array_contains(F.col(column), label))
