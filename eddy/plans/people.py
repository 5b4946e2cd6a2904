"""Person names joined to their places by id, with an optional join strategy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eddy.operators.joins import hinted_join
from eddy.sources.tables import read_table
from eddy.sources.text import read_delimited, write_delimited

# Declared fields of the comma-separated person and place files.
NAME_FIELDS = T.StructType([T.StructField("person_id", T.LongType()), T.StructField("name", T.StringType())])
PLACE_FIELDS = T.StructType([T.StructField("person_id", T.LongType()), T.StructField("state", T.StringType())])


def join_places(names: DataFrame, places: DataFrame, strategy: str = "auto") -> DataFrame:
    """Inner join on ``person_id``: one row per matching (name, place) pair, duplicates kept."""
    joined = hinted_join(names, places, on="person_id", how="inner", strategy=strategy)
    return joined.select("person_id", "name", "state")


def person_location_join(spark: SparkSession, base_dir: str) -> DataFrame:
    names = read_table(spark, base_dir, "person_names")
    places = read_table(spark, base_dir, "person_places")
    return join_places(names, places)


def person_location_join_hinted(
    spark: SparkSession, base_dir: str, strategy: str = "broadcast_left"
) -> DataFrame:
    """The same join with the person side built into a broadcast hash table."""
    names = read_table(spark, base_dir, "person_names")
    places = read_table(spark, base_dir, "person_places")
    return join_places(names, places, strategy=strategy)


def run_person_join(
    spark: SparkSession,
    names_path: str,
    places_path: str,
    output_path: str,
    strategy: str = "auto",
    mode: str = "errorifexists",
) -> DataFrame:
    """Join comma-separated person and place files and write ``id name state`` lines."""
    names = read_delimited(spark, names_path, NAME_FIELDS, sep=",")
    places = read_delimited(spark, places_path, PLACE_FIELDS, sep=",")
    joined = join_places(names, places, strategy)
    write_delimited(joined, output_path, sep=" ", mode=mode)
    return joined


# ---------------------------------------------------------------- expected results as DuckDB SQL

PERSON_LOCATION_JOIN_DUCKDB = """
SELECT n.person_id, n.name, p.state FROM person_names n JOIN person_places p ON n.person_id = p.person_id
"""

PERSON_LOCATION_JOIN_HINTED_DUCKDB = PERSON_LOCATION_JOIN_DUCKDB
