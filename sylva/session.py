"""Session settings and the shared work folder.

Jobs that publish tables or keep streaming progress need a folder every
executor can reach.  It is taken from ``spark.checkpoint.dir``, the setting a
cluster uses for reliable checkpoints.  A session without it is an error: a
folder of one machine would not survive a lost executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Adaptive execution sizes shuffle partitions at run time (coalescing small
# ones, splitting skewed ones); scans read about 256 MB per task.  Set
# spark.sql.shuffle.partitions to roughly the largest shuffle / 256 MB as the
# starting point adaptive execution coalesces from.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "sylva", master: str | None = None,
                  conf: dict[str, str] | None = None, work_dir: str | None = None) -> SparkSession:
    """Create or get a session with the settings the jobs are tuned for.

    ``work_dir`` is the shared work folder, unless ``conf`` or the cluster sets
    ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder.appName(app_name)
    if work_dir:
        builder = builder.config("spark.checkpoint.dir", work_dir)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    try:
        return spark.sparkContext.getConf().get(key, None)
    except Exception:  # Spark Connect sessions have no SparkContext
        return None


def work_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``."""
    root = _conf(spark, "spark.checkpoint.dir")
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder that all "
            "executors can reach")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write below the shared work folder."""
    root = work_root(spark)
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root + "/rdd-checkpoints")
    except Exception:
        pass
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below the work root for one run of one job."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
