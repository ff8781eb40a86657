"""Session settings and the shared work folder.

Jobs that cut lineage or write intermediate tables use the folder named by the session's
``spark.checkpoint.dir``. On a cluster that folder must be shared storage; only a local-mode
session without one gets a fresh private folder, so tests and laptops still work.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "quarry", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution on and UTC as the session zone."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if master.startswith("local"):
        # Broadcast relations are built in the driver, which is the whole JVM in local mode.
        conf["spark.driver.memory"] = "8g"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The folder for reliable checkpoints, taken from the session.

    Uses the checkpoint folder already set on the context, else ``spark.checkpoint.dir``.
    A local session with neither gets a new private folder; a cluster session without one is
    an error, because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quarry-ckpt-"))
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for tables a job writes and reads back."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/quarry-work/{name}-{uuid.uuid4().hex[:12]}"


def freeze(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint so recomputation after executor loss
    sees exactly the same rows (needed where sampling or ordering is not deterministic)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
