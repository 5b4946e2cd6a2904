"""Integer text lines: strict parsing with an error report, routing to even and
odd outputs, and stepping each value up to a target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.parsing import strict_int
from eddy.operators.iterate import iterate_affine
from eddy.operators.routing import with_route_labels
from eddy.sources.tables import read_table

# Steps allowed before a seed counts as runaway: every 32-bit seed at or below
# the target reaches it within this many steps of +1.
MAX_ITERATIONS = 2**32


def read_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "number_lines")


def parse_numbers(lines: DataFrame) -> DataFrame:
    """Every line with its 32-bit value (null when unreadable) and a validity flag."""
    value = strict_int("text")
    return lines.select("line_no", "text", value.alias("value"), value.isNotNull().alias("valid"))


def number_lines_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_numbers(read_numbers(spark, base_dir))


def parity_routes(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Readable values labelled 'even' or 'odd', and the quarantine of unreadable lines."""
    parsed = parse_numbers(lines)
    readable = parsed.where("valid")
    routed = with_route_labels(
        readable,
        {"even": F.col("value") % 2 == 0, "odd": F.col("value") % 2 != 0},
    )
    labelled = routed.select("line_no", "value", F.element_at("labels", 1).alias("label"))
    quarantine = parsed.where(~F.col("valid")).select("line_no", "text")
    return labelled, quarantine


def number_parity_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return parity_routes(read_numbers(spark, base_dir))[0]


def write_parity_outputs(labelled: DataFrame, out_dir: str, mode: str = "errorifexists") -> None:
    """Even and odd values as two text outputs, ``out_dir/label=even`` and ``label=odd``, in one pass."""
    routed = labelled.select(F.col("value").cast("string").alias("value"), "label")
    routed.write.mode(mode).partitionBy("label").option("lineSep", "\n").text(out_dir)


def iterate_to_target(
    lines: DataFrame, target: int = 10, max_iterations: int = MAX_ITERATIONS
) -> tuple[DataFrame, DataFrame]:
    """Readable values stepped up by one until they equal ``target``.

    Returns the terminating rows ``(line_no, seed, final_value, steps)`` and
    the report of seeds above the target, which never terminate.
    """
    readable = parse_numbers(lines).where("valid").select("line_no", F.col("value").cast("bigint").alias("seed"))
    done, never = iterate_affine(readable, "seed", 1, target, max_iterations)
    return done.select("line_no", "seed", "final_value", "steps"), never


def number_iterate_to_target(spark: SparkSession, base_dir: str) -> DataFrame:
    return iterate_to_target(read_numbers(spark, base_dir))[0]


# ---------------------------------------------------------------- expected results as DuckDB SQL

_PARSED_DUCKDB = """
WITH p AS (SELECT line_no, text,
                  CASE WHEN regexp_full_match(text, '[+-]?[0-9]+') THEN TRY_CAST(text AS INTEGER) END AS value
           FROM number_lines)
"""

NUMBER_LINES_PARSE_DUCKDB = _PARSED_DUCKDB + "SELECT line_no, text, value, value IS NOT NULL AS valid FROM p"

NUMBER_PARITY_SPLIT_DUCKDB = _PARSED_DUCKDB + """
SELECT line_no, value, CASE WHEN value % 2 = 0 THEN 'even' ELSE 'odd' END AS label FROM p WHERE value IS NOT NULL
"""

NUMBER_ITERATE_TO_TARGET_DUCKDB = _PARSED_DUCKDB + """
SELECT line_no, CAST(value AS BIGINT) AS seed, CAST(10 AS BIGINT) AS final_value, CAST(10 - value AS BIGINT) AS steps
FROM p WHERE value IS NOT NULL AND value <= 10
"""


def run_parity_split(spark: SparkSession, base_dir: str, out_dir: str, mode: str = "errorifexists") -> None:
    """Write even and odd values as text and, separately, the lines that hold no number."""
    labelled, unreadable = parity_routes(read_numbers(spark, base_dir))
    write_parity_outputs(labelled, f"{out_dir}/values", mode)
    unreadable.write.mode(mode).parquet(f"{out_dir}/unreadable")


def run_iterate_to_target(spark: SparkSession, base_dir: str, out_dir: str, mode: str = "errorifexists") -> None:
    """Write the terminating seeds and, separately, the report of seeds that never terminate."""
    done, never = iterate_to_target(read_numbers(spark, base_dir))
    done.write.mode(mode).parquet(f"{out_dir}/reached")
    never.write.mode(mode).parquet(f"{out_dir}/never_terminating")
