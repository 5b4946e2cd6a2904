"""Readers and writers round-trip exactly; save modes and strict reads behave."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import types as T
from eddy.sources.tables import SCHEMAS, read_table


def _fresh() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="eddy-io-"), "out")


def test_full_hits_round_trip(spark, odd_dir):
    from eddy.plans import hits

    original = read_table(spark, odd_dir, "web_hits")
    back = hits.export_and_reload(spark, original, _fresh())
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_declared_schema_is_enforced(spark, sf_small):
    assert read_table(spark, sf_small, "web_hits").schema == SCHEMAS["web_hits"]
