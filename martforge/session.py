"""Session helpers: sensible defaults for batch jobs and a shared folder for lineage cuts."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "martforge",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution on and the web UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _checkpoint_folder(spark: SparkSession) -> str | None:
    """The folder for checkpoints that the session was given, by a setting or by ``SparkContext.setCheckpointDir``."""
    for key in ("spark.checkpoint.dir", "spark.sql.streaming.checkpointLocation"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    own = spark.sparkContext.getCheckpointDir()  # a new folder for each application inside the one that was given
    return own.rstrip("/").rpartition("/")[0] if own else None


def shared_warehouse(spark: SparkSession) -> str:
    """The folder for tables that are kept, which all executors must share: the session's warehouse folder.

    Spark's default for it is on the disk of the machine that started the session. A session with executors of their
    own doesn't use that, but a folder inside the cluster's folder for checkpoints; without one, a cluster is refused.
    """
    path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    master = spark.sparkContext.master
    unset = path.removeprefix("file:").removeprefix("//") == os.path.join(os.getcwd(), "spark-warehouse")
    if not unset or master.partition("[")[0] == "local":
        return path
    shared = _checkpoint_folder(spark)
    if shared:
        return f"{shared}/warehouse"
    if not master.startswith("local"):
        raise ValueError(f"set spark.sql.warehouse.dir or spark.checkpoint.dir to shared storage; {path} is on one machine")
    return path


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and streaming state.

    Uses the folder for checkpoints that the session was given and only without one falls back to a folder inside
    the session's warehouse directory.
    """
    return _checkpoint_folder(spark) or shared_warehouse(spark) + "/_checkpoints"


def write_intermediate(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write an intermediate result once to a new folder under the checkpoint root and
    return it read back, which cuts its lineage. Each call uses a fresh folder, so a
    retried or concurrent run never reads another run's files."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/martforge-{label}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
