"""Cut lineage between stages that read the same intermediate result twice.

A two-level scan reads its input twice (rows and bucket totals). When that
input is itself the output of another scan, each further level would double
the work below it. Writing the intermediate result once with a reliable
``checkpoint()`` (to the shared folder named by ``spark.checkpoint.dir``) makes
every later read a plain file scan, and keeps the job restartable when
executors are lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from eddy.session import checkpoint_root


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the session's checkpoint folder and read back."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
