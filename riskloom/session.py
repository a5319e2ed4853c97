"""Session helpers: the settings every job in this package relies on."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the operators assume. UTC keeps timestamp arithmetic in whole
# UTC days; AQE coalesces small shuffles and splits skewed join partitions.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Per-group top-k windows (the 2,500 license files kept per repository)
    # get a map-side limit before the shuffle, so a repository holding a
    # large share of all files sends at most k rows per map task.
    "spark.sql.optimizer.windowGroupLimitThreshold": "4096",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (one row per package) is kept on local disk by
    # RocksDB rather than in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "riskloom", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's base settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(BASE_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    A cluster names a folder every executor can reach; it is read from the
    session. When it is unset, ``fallback`` is used, or else a folder beside
    the tables of the session's warehouse, which all executors reach too.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    sc.setCheckpointDir(fallback or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints")
    return sc.getCheckpointDir()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a Parquet stage table under the shared checkpoint
    folder and return the table read back.

    Stage outputs (packages, repository facts, licenses, advisories) feed
    several later joins. Reading them back from files cuts the lineage, so
    each consumer starts from the written table instead of recomputing the
    whole upstream plan, a lost executor recomputes only its own stage,
    and later scans prune columns and skip row groups by statistics.
    """
    spark = df.sparkSession
    base = checkpoint_dir(spark)
    path = f"{base.rstrip('/')}/stages/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
