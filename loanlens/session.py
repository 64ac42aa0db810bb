"""Spark session settings the library relies on."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings for a local session; on a cluster the deployment supplies its own.
LOCAL_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(app_name: str = "loanlens", cores: str = "*", extra: dict[str, str] | None = None) -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in {**LOCAL_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def application_id(spark: SparkSession) -> str:
    """The running application's id (works for classic and remote sessions)."""
    return spark.conf.get("spark.app.id", "") or ""


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory, set only when the deployment left it unset.

    On a cluster ``spark.checkpoint.dir`` must name shared storage and is used
    as is; a cluster session without it is an error, since a machine-local
    folder would not survive the loss of that machine. A local session
    without one gets a fresh temporary directory.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        # A remote session: the server's own spark.checkpoint.dir applies.
        return spark.conf.get("spark.checkpoint.dir", "") or ""
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="loanlens-checkpoints-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before building lending layers")
    return sc.getCheckpointDir() or ""
