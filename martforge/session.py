"""Session helpers: building a session and finding shared scratch space."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. Adaptive execution splits skewed join
# partitions and coalesces small shuffle partitions at run time. Broadcasts
# happen only on measured sizes: the jobs hint dimensions they have measured,
# and adaptive execution converts a join once a shuffle has measured one side
# below 64 MiB; the plan-time estimate (file sizes) never decides alone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streaming deduplication keeps every distinct record it has seen (late
    # repeats of any age must not count twice); RocksDB keeps that state on
    # local disk with checkpointed changelogs instead of in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "martforge", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the folder the cluster names in ``spark.checkpoint.dir``. Only a
    local-mode session without that setting gets a fresh local folder, since
    a machine-local path is not visible to the executors of a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="martforge-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one run's tables."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/martforge-{label}-{uuid.uuid4().hex[:12]}"


# How tables and intermediate results are written. Fingerprints are most of a stored
# row, and their hex digits take half the space once Zstandard has coded them.
PARQUET = {"compression": "zstd"}


def materialize(df, label: str):
    """Write ``df`` once to a new folder under the checkpoint root; read it back.

    Cuts the lineage (a lost executor recomputes from the written files, not
    from the sources) and lets a result that feeds several branches of a plan
    be computed once.
    """
    path = scratch_dir(df.sparkSession, label)
    df.write.options(**PARQUET).parquet(path)
    return df.sparkSession.read.parquet(path)
