"""Session settings the fleet jobs rely on.

All instants in the fleet tables are UTC; Lima wall time is derived explicitly
as UTC-5 (Peru has no daylight saving). The session time zone is pinned to UTC
so that ``to_date`` and timestamp casts mean UTC, and ANSI mode is on so that a
bad cast fails loudly unless a ``try_*`` function is used on purpose.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

FLEET_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Timestamps written by these jobs stay UTC instants.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Name of the session setting that overrides where jobs write new table versions.
OUTPUT_ROOT_CONF = "spark.flotaspark.outputRoot"


def fleet_session(master: str | None = None, app_name: str = "flotaspark",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the fleet settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false").config(
        "spark.ui.showConsoleProgress", "false")
    for key, value in FLEET_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_fleet_conf(spark)
    return spark


def use_fleet_conf(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings of ``FLEET_CONF`` to an existing session."""
    for key, value in FLEET_CONF.items():
        spark.conf.set(key, value)
    return spark


def use_checkpoints(spark: SparkSession) -> None:
    """Make sure that ``checkpoint()`` has a folder: the cluster's, or one in the work folder."""
    if not spark.sparkContext.getCheckpointDir():
        root = work_root(spark)
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(f"{root}/checkpoints")


def work_root(spark: SparkSession) -> str:
    """Shared folder where jobs write table versions, quarantines and checkpoints.

    Uses ``spark.flotaspark.outputRoot`` when set, else the cluster's checkpoint
    folder (``spark.checkpoint.dir``). Only a local-mode session without either
    gets a fresh temporary folder of its own; on a cluster the setting is required.
    """
    root = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    jsc = spark.sparkContext._jsc
    checkpoint = jsc.getCheckpointDir()
    if checkpoint.isPresent():
        return checkpoint.get().rstrip("/")
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir (or spark.flotaspark.outputRoot) to a shared folder")
    local = tempfile.mkdtemp(prefix="flotaspark-")
    spark.sparkContext.setCheckpointDir(os.path.join(local, "checkpoints"))
    spark.conf.set(OUTPUT_ROOT_CONF, local)
    return local
