"""Column expressions shared by the operators and analyses; all run JVM-side."""
from eddy.functions.timecols import as_timestamp, bucket_of, duration_us, floor_to, micros, utc_day

__all__ = [
    "as_timestamp", "bucket_of", "duration_us", "floor_to", "micros",
     "utc_day",
]
