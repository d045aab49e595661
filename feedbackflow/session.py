"""Session construction and shared-folder helpers.

Jobs never pick machine-local folders for intermediate data on a cluster: every scratch path is
derived from ``spark.checkpoint.dir``, which a cluster deployment points at shared storage.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed around. Adaptive execution re-plans joins and coalesces
# partitions at runtime, skew handling splits a hot product's partition, the session zone is
# UTC so parsed times and printed values agree, and RocksDB keeps large streaming state off heap.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.windowGroupLimitThreshold": "10000",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "feedbackflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the job defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context), if any."""
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        try:
            value = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            value = None
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    return value or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a private one only for local sessions.

    A cluster must name shared storage in ``spark.checkpoint.dir``; a local session without it
    gets a fresh folder so that tests and single-machine runs work out of the box.
    """
    value = checkpoint_dir(spark)
    if value:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(value)
        return value
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    value = tempfile.mkdtemp(prefix="feedbackflow-ckpt-")
    spark.sparkContext.setCheckpointDir(value)
    spark.conf.set("spark.checkpoint.dir", value)
    return value


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared checkpoint folder for one run of one job."""
    root = ensure_checkpoint_dir(spark)
    return os.path.join(root, "feedbackflow", name, uuid.uuid4().hex)


def pin(df):
    """Materialize ``df`` once in the shared checkpoint folder and cut its lineage.

    Used for small intermediates (page metadata, key lists, lean adjacency tables) that later
    steps read several times: each reader scans the checkpoint instead of re-running the
    upstream plan, and a lost executor re-reads files rather than recomputing them."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df, name: str):
    """Write ``df`` once as Parquet in the shared checkpoint folder and read it back.

    Unlike ``pin`` this keeps columns apart, so later steps read only those they need."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
