"""Session settings and the shared working folder.

Jobs that write tables or cut lineage need a folder every executor can reach.
On a cluster that is the folder named by ``spark.checkpoint.dir``; the library
reads it from the session and only creates a private folder when the session
runs in local mode and names none (tests, a laptop).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# What one task of a join or report takes.  Rows take about twenty times their
# shuffled size once they are sorted, and one article draws about a tenth of all
# clicks, so with Spark's defaults (64 MB, split from 256 MB on) the task of that
# article sorts several GB.  Where the articles are few enough to be broadcast, the
# task that reads a part of the click log also groups or sorts it: 128 MB of the log,
# Spark's default, are some 8 million clicks.
TASK_SIZE_CONF = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}

# Settings the jobs are designed for: adaptive execution coalesces small
# shuffle partitions, splits skewed join partitions (one article draws about a
# tenth of all clicks) and turns a sort-merge join into a broadcast join at run
# time only when the measured side is below the broadcast threshold.
#
# Partition sizing: the initial shuffle partition count is set high and AQE
# coalesces it to partitions of about ``advisoryPartitionSizeInBytes`` from the
# measured map output, so the same settings fit 1 GB and 100 TB.  When every
# partition of a join's smaller side is measured under 64 MB, AQE replaces the
# sort-merge join by a shuffled hash join, so the click side is not sorted.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "4000",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    **TASK_SIZE_CONF,
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "clicklens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the recommended settings.

    ``master`` is only set when given, so ``spark-submit`` decides on a cluster.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def bound_task_size(spark: SparkSession) -> None:
    """Give a session that was built elsewhere the task sizes of ``TASK_SIZE_CONF``.

    Sizes that the session sets itself stay.  The settings hold for the session,
    as lazy reports are planned when they are used.
    """
    for key, value in TASK_SIZE_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and written tables.

    Uses the checkpoint folder of the session (``spark.checkpoint.dir`` or one
    set with ``setCheckpointDir``).  When none is set and the session runs in
    local mode, a new private folder is created and set as checkpoint folder.
    On a cluster a missing setting is an error: a machine-local folder would
    not be visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors (HDFS, S3, ...)")
    folder = tempfile.mkdtemp(prefix="clicklens-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the working folder."""
    base = work_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
