"""Session construction and shared-storage helpers.

Jobs that write tables, checkpoints or stream progress need a folder every
executor can reach.  On a cluster that is the folder named by
``spark.checkpoint.dir``; it is read from the running session and never
replaced.  Only when it is unset (a laptop or a test) does
:func:`build_session` take one that the caller passes in.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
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
    app_name: str = "playlake",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session configured for the jobs in this package.

    ``checkpoint_dir`` is applied only when the cluster has not named one.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if checkpoint_dir is not None and shared_dir(spark, required=False) is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession, required: bool = True) -> str | None:
    """The cluster-wide folder for checkpoints and job outputs.

    Looks at ``spark.checkpoint.dir`` in the Spark configuration, then at a
    checkpoint folder set on the context.  Raises when neither exists and
    ``required`` is true.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if required:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints"
        )
    return None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable and return the shared folder.

    When the session names no checkpoint folder, the table warehouse (which a
    cluster keeps on shared storage) gets a ``_checkpoints`` subfolder.
    """
    found = shared_dir(spark, required=False)
    if found is not None:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(found)
        return found
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    folder = f"{warehouse}/_checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def list_folders_by_core(spark: SparkSession) -> None:
    """Let one task a core list the folders of a stage or table.

    By default every folder is a task of its own, and the bookkeeping of each
    task goes to the driver: far more than the names of the files.
    """
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(spark.sparkContext.defaultParallelism))


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder, unique to this run, under the shared folder.

    Jobs that land files or write tables for one run put them here so that
    reruns never see each other's output.
    """
    base = ensure_checkpoint_dir(spark)
    return f"{base}/playlake-{name}-{uuid.uuid4().hex[:12]}"
