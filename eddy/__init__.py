"""eddy: batch and streaming analytics on Spark DataFrames.

The library is a set of ``DataFrame -> DataFrame`` operators (``eddy.operators``),
column expressions (``eddy.functions``), readers and writers (``eddy.sources``),
Structured Streaming jobs (``eddy.streaming``) and ready-made analyses of sales,
sensor, taxi, clickstream, staff and text data (``eddy.plans``).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
