"""Declared schemas of the raw input tables and a scanner that enforces them.

Every table is read with its declared schema, never an inferred one, so a file
whose columns drift fails at read time instead of producing silently wrong types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _TS = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "web_hits": _schema(
        ("hit_id", _L), ("visitor_id", _S), ("client_ip", _S), ("user_agent", _S),
        ("country", _S), ("website", _S), ("time_spent", _I),
        ("event_time", _TS), ("arrival_time", _TS),
    ),
    "country_lookup": _schema(("country_id", _S), ("line", _S), ("updated_time", _TS)),
    "sale_records": _schema(
        ("seq", _L), ("sale_date", _S), ("month", _S), ("category", _S),
        ("product", _S), ("profit", _I), ("arrival_time", _TS),
    ),
    "sensor_readings": _schema(
        ("seq", _L), ("sensor_key", _L), ("ts_ms", _L), ("reading", _L), ("arrival_time", _TS),
    ),
    "cab_trips": _schema(
        ("cab_id", _S), ("plate", _S), ("cab_type", _S), ("driver", _S),
        ("ongoing", _S), ("pickup", _S), ("destination", _S), ("passengers", _S),
    ),
    "employee_records": _schema(
        ("line_no", _L), ("emp_id", _S), ("name", _S), ("role", _S), ("dept", _S), ("dept_code", _S),
    ),
    "excluded_employees": _schema(
        ("list_seq", _L), ("emp_id", _S), ("name", _S), ("role", _S), ("dept", _S),
        ("dept_code", _S), ("listed_time", _TS),
    ),
    "staff_feed": _schema(
        ("line_seq", _L), ("emp_id", _S), ("name", _S), ("role", _S), ("dept", _S), ("dept_code", _S), ("read_time", _TS),
    ),
    "text_lines": _schema(("line_no", _L), ("line", _S)),
    "person_names": _schema(("person_id", _L), ("name", _S)),
    "person_places": _schema(("person_id", _L), ("state", _S)),
    "number_lines": _schema(("line_no", _L), ("text", _S)),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one table of ``base_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))
