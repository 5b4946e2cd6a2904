"""Session settings and shared work folders.

Jobs that must write intermediate tables, stream checkpoints or outputs put them
below the folder the cluster names in ``spark.checkpoint.dir``; that folder is
shared by every executor, so a lost executor never takes written state with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job in this library is written for.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "eddy",
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``checkpoint_dir`` is only applied when the deployment has not named one.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared checkpoint folder of this session, as set by the cluster."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and required:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that stage tables or keep stream "
            "state need a folder shared by all executors"
        )
    return root.rstrip("/") if root else None


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/eddy-{name}-{uuid.uuid4().hex[:12]}"
