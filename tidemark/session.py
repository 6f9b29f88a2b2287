"""Spark session helpers."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC dates, adaptive execution (runtime
# coalescing, skew splitting and broadcast conversion of sides measured small).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state on local disks instead of in executors' memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Cap rendered plan text; jobs with many self-joins otherwise spend
    # driver memory on plan strings.
    "spark.sql.maxPlanStringLength": "200000",
}

# Used only when a session is created here without a memory setting.
LOCAL_DRIVER_MEMORY = "8g"


def build_session(
    master: str | None = None,
    app_name: str = "tidemark",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    conf = dict(conf or {})
    conf.setdefault("spark.driver.memory", LOCAL_DRIVER_MEMORY)
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for materialised tables and streaming checkpoints.

    Uses the cluster's ``spark.checkpoint.dir``. A local master without one
    gets a fresh local folder; a cluster's executors could not share that, so
    there the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if not configured and not (sc.master == "local" or sc.master.startswith("local[")):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="tidemark-"))
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and continue from the written copy.

    Used where a derived table feeds several self-joins, so later plans (and
    recomputation after a lost executor) start from the written data.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
