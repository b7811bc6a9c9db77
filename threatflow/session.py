"""Session settings and the shared work folder for checkpoints and snapshots."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on.  The session time zone only matters for printing
# zoned timestamps; zoneless event times never go through it.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Many shuffle partitions, coalesced at run time to ~128 MB each, so that a
    # stage's partitions fit in executor memory at any data size.
    "spark.sql.shuffle.partitions": "2000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Remove the files of a Dataset.checkpoint once nothing refers to it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "threatflow", conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings (cluster settings win when given)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


# Used when the session names no checkpoint folder; without a scheme, so it lies
# on the cluster's default file system, which every executor reaches.
DEFAULT_CHECKPOINT_DIR = "/tmp/checkpoints"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Taken from ``spark.checkpoint.dir``, then from the context's checkpoint
    folder; when neither is set, a folder on the default file system becomes
    the context's checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(DEFAULT_CHECKPOINT_DIR)
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        root = fs.makeQualified(path).toString()
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make the session's checkpoint folder the context's one, for ``Dataset.checkpoint``."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a fresh folder under the checkpoint root and read it back.

    Later steps start from the written table: they neither repeat the work
    behind it nor lose it with an executor.
    """
    spark = df.sparkSession
    path = work_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
