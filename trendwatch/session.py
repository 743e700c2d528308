"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings the jobs are tuned for. Adaptive execution re-plans joins and
#: shuffle sizes at run time and splits skewed join partitions; the session
#: time zone is pinned so that timestamps render the same on every machine.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "trendwatch",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder the cluster names for checkpoints.

    The folder comes from ``spark.checkpoint.dir`` (or a directory already
    given to ``SparkContext.setCheckpointDir``). On a local master with no
    such setting, a fresh folder is created and registered, so that tests and
    single-machine runs work; on a cluster the setting is required, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder on "
                "shared storage before running jobs that write state")
        configured = tempfile.mkdtemp(prefix="trendwatch-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count (sized for the data on a cluster)."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique path under the checkpoint root for one run of a job.

    Nothing is created; the job that writes there creates the folder.
    """
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored_table(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under the checkpoint root and read it back.

    Unlike a checkpoint, the stored files tell Spark the table's size, so it
    can choose how to join it. The folder goes when the application ends.
    """
    spark = df.sparkSession
    path = work_dir(spark, purpose)
    df.write.parquet(path)
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(path)


def materialize(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used for small intermediate results (per-year summaries, fitted models)
    that several later steps read: they are written to the shared checkpoint
    folder, so later steps neither recompute the input nor depend on
    executor-local state. The result is persisted while the checkpoint is
    written, so the input is computed once rather than once for the count
    and again for the checkpoint files.
    """
    from pyspark import StorageLevel

    checkpoint_root(df.sparkSession)
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return held.checkpoint(eager=True)
    finally:
        held.unpersist()
