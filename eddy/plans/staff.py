"""Staff file analyses: cleaned employee lines, the exclusion list, running and
final headcount per department.

The exclusion list is taken whole and matched on ``emp_id`` exactly; it is
reduced to distinct ids and sent to every executor when it fits, so excluding
is a map-side anti join. Running counts follow file order (``line_no``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators.joins import exclude_listed
from eddy.operators.scan import prefix_scan, running_count
from eddy.sources.tables import read_table
from eddy.sources.text import tuple_lines, write_lines

# Lines per bucket of the two-level running count: seven departments would
# otherwise put a seventh of the file each into one task.
LINE_BUCKET = 200_000


def read_employees(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "employee_records")


def read_excluded(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "excluded_employees")


def strip_carriage_return(employees: DataFrame) -> DataFrame:
    """Remove one trailing carriage return (left by Windows line ends) from ``dept_code``."""
    code = F.col("dept_code")
    stripped = F.when(
        code.endswith("\r"), F.expr("substring(dept_code, 1, char_length(dept_code) - 1)")
    ).otherwise(code)
    return employees.select("line_no", "emp_id", "name", "role", "dept", stripped.alias("dept_code"))


def employee_records_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return strip_carriage_return(read_employees(spark, base_dir))


def current_exclusions(excluded: DataFrame) -> DataFrame:
    """One row per listed id: its first listing time and number of listings (upsert-only list)."""
    return excluded.groupBy("emp_id").agg(
        F.min("listed_time").alias("first_listed"), F.count(F.lit(1)).alias("listings")
    )


def excluded_ids_current(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_exclusions(read_excluded(spark, base_dir))


def kept_lines(employees: DataFrame, excluded: DataFrame) -> DataFrame:
    """Employee lines whose id is not on the exclusion list."""
    return exclude_listed(employees, excluded, "emp_id")


def running_headcount(kept: DataFrame, line_bucket: int = LINE_BUCKET) -> DataFrame:
    """Per kept line in file order: the department's count of kept lines so far."""
    scanned = prefix_scan(
        kept,
        [running_count("headcount")],
        keys=["dept"],
        order=["line_no"],
        bucket=F.floor(F.col("line_no") / F.lit(line_bucket)),
    )
    return scanned.select("line_no", "dept", "headcount")


def department_headcount(spark: SparkSession, base_dir: str) -> DataFrame:
    return running_headcount(kept_lines(read_employees(spark, base_dir), read_excluded(spark, base_dir)))


def department_totals_of(kept: DataFrame) -> DataFrame:
    """Per department: kept lines and distinct employees among them."""
    return kept.groupBy("dept").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("emp_id").alias("employees")
    )


def department_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return department_totals_of(kept_lines(read_employees(spark, base_dir), read_excluded(spark, base_dir)))


def write_headcount_lines(headcount: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Running counts as text lines ``(dept,headcount)``."""
    write_lines(tuple_lines(headcount, "dept", "headcount"), path, mode)


# ---------------------------------------------------------------- expected results as DuckDB SQL

EMPLOYEE_RECORDS_CLEAN_DUCKDB = """
SELECT line_no, emp_id, name, role, dept,
       CASE WHEN suffix(dept_code, chr(13)) THEN left(dept_code, length(dept_code) - 1) ELSE dept_code END AS dept_code
FROM employee_records
"""

EXCLUDED_IDS_CURRENT_DUCKDB = """
SELECT emp_id, min(listed_time) AS first_listed, count(*) AS listings FROM excluded_employees GROUP BY emp_id
"""

DEPARTMENT_HEADCOUNT_DUCKDB = """
SELECT line_no, dept, row_number() OVER (PARTITION BY dept ORDER BY line_no) AS headcount
FROM employee_records WHERE emp_id NOT IN (SELECT emp_id FROM excluded_employees WHERE emp_id IS NOT NULL)
"""

DEPARTMENT_TOTALS_DUCKDB = """
SELECT dept, count(*) AS lines, count(DISTINCT emp_id) AS employees
FROM employee_records WHERE emp_id NOT IN (SELECT emp_id FROM excluded_employees WHERE emp_id IS NOT NULL)
GROUP BY dept
"""
